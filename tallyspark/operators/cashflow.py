"""Signed cash flows and per-type amount splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.rules import DEFAULT_RULES, LedgerRules


def signed_flow(amount: Column, rules: LedgerRules = DEFAULT_RULES) -> Column:
    """+amount for deposits, -amount for withdrawals and fees, 0 otherwise."""
    ttype = F.col("transaction_type")
    zero = F.lit(0).cast(rules.money_type)
    return (F.when(ttype == F.lit(rules.deposit_type), amount)
             .when(ttype.isin(*rules.outflow_types), zero - amount)
             .otherwise(zero)).cast(rules.money_type)


def add_cash_flows(df: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Add ``ghs_cash_flow`` and ``usd_cash_flow``; amounts keep their sign."""
    return df.withColumns({
        "ghs_cash_flow": signed_flow(F.col("ghs_amount"), rules),
        "usd_cash_flow": signed_flow(F.col("usd_amount"), rules),
    })


def split_deposits_withdrawals(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Unsigned deposit and withdrawal amounts per ledger row, 0 elsewhere.

    Fees are not withdrawals here; the four columns sum to the deposit and
    withdrawal totals of the summary.
    """
    ttype = F.col("transaction_type")
    zero = F.lit(0).cast(rules.money_type)

    def only(kind: str, amount: str) -> Column:
        return F.when(ttype == F.lit(kind), F.col(amount)).otherwise(zero)

    return ledger.select(
        "transaction_id", "transaction_type",
        only(rules.deposit_type, "ghs_amount").alias("ghs_deposit"),
        only(rules.deposit_type, "usd_amount").alias("usd_deposit"),
        only(rules.withdrawal_type, "ghs_amount").alias("ghs_withdrawal"),
        only(rules.withdrawal_type, "usd_amount").alias("usd_withdrawal"))
