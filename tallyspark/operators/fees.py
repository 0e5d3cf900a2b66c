"""Early withdrawal ("breakage") fees.

A withdrawal from a fee-bearing asset before the asset matures is charged a
percentage fee, booked as an extra ledger row. The extra rows are produced
in the same pass with ``explode`` rather than by filtering and re-unioning,
so the input is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import percentage_fee
from tallyspark.rules import DEFAULT_RULES, LedgerRules


def is_early_withdrawal(rules: LedgerRules = DEFAULT_RULES) -> Column:
    """Withdrawal from a fee-bearing asset strictly before the asset matures.

    Applied after the epoch fill, so a missing maturity never charges and a
    missing transaction date (the epoch) does.
    """
    return ((F.col("transaction_type") == F.lit(rules.withdrawal_type))
            & F.col("asset_type").isin(*rules.fee_assets)
            & F.col("assets_maturity_date").isNotNull()
            & (F.col("transaction_date") < F.col("assets_maturity_date")))


def early_withdrawals(cleaned: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """The cleaned rows that incur the fee."""
    return cleaned.filter(is_early_withdrawal(rules))


def fee_amounts(early: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Fees on each early withdrawal's GHS and USD amounts."""
    return early.select(
        "transaction_id", "customer_id", "asset_type", "transaction_date",
        percentage_fee(F.col("ghs_amount"), rules.fee_rate, rules.money_type).alias("ghs_fee"),
        percentage_fee(F.col("usd_amount"), rules.fee_rate, rules.money_type).alias("usd_fee"))


def add_breakage_fees(cleaned: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Every input row plus one fee row per early withdrawal.

    Fee rows copy the withdrawal, are typed as fees and carry the fee in
    place of each amount. ``breakage_fee_applied`` is true on fee rows,
    NULL on the charged withdrawal and false elsewhere.
    """
    early = is_early_withdrawal(rules)
    copies = F.when(early, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    columns = cleaned.columns
    exploded = cleaned.withColumn("_early", early).withColumn("_is_fee", F.explode(copies))
    is_fee = F.col("_is_fee")
    return exploded.withColumns({
        "transaction_type": F.when(is_fee, F.lit(rules.fee_type)).otherwise(F.col("transaction_type")),
        "ghs_amount": F.when(is_fee, percentage_fee(F.col("ghs_amount"), rules.fee_rate, rules.money_type))
                       .otherwise(F.col("ghs_amount")),
        "usd_amount": F.when(is_fee, percentage_fee(F.col("usd_amount"), rules.fee_rate, rules.money_type))
                       .otherwise(F.col("usd_amount")),
        "breakage_fee_applied": F.when(is_fee, F.lit(True))
                                 .when(~F.col("_early"), F.lit(False)),
    }).select(*columns, *[c for c in ["breakage_fee_applied"] if c not in columns])
