"""The job's two reports: the one-row summary and the monthly deposit report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import label_contains, sum_or_zero
from tallyspark.rules import DEFAULT_RULES, LedgerRules

def report_timestamp(as_of: dt.datetime | str | None = None) -> Column:
    """Report stamp ``yyyy-MM-dd HH:mm:ss``: ``as_of`` if given, else now (UTC)."""
    ts = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def summary_columns(as_of=None, rules: LedgerRules = DEFAULT_RULES) -> dict[str, Column]:
    """The summary's columns in order, each as an aggregate over the processed ledger."""
    product = F.col("investment_type")

    def total(amount: str, kind: str | None = None, funding: str | None = None) -> Column:
        wanted = F.lit(True)
        if kind:
            wanted &= F.col("transaction_type") == kind
        if funding:
            wanted &= F.col("funding_source") == funding
        return sum_or_zero(F.when(wanted, F.col(amount)), rules.total_type)

    return {
        "Report_Generation_Date": report_timestamp(as_of),
        "Total_Transactions": F.count("*"),
        "Total_Savings_Transactions": F.count_if(label_contains(product, "savings")),
        "Total_Investment_Transactions": F.count_if(label_contains(product, "investment")),
        "Total_Unique_Customers": F.count_distinct("customer_id"),
        "Total_Sign_Up_Cohort": F.count_distinct("sign_up_cohort"),
        "Total_KYC_Cohort": F.count_distinct("kyc_cohort"),
        "Total_GHS_Deposits": total("ghs_amount", rules.deposit_type),
        "Total_GHS_Withdrawals": total("ghs_amount", rules.withdrawal_type),
        "Total_GHS_Breakage_fees": total("ghs_amount", rules.fee_type),
        "Total_GHS_Maintenance_fees": total("ghs_amount", rules.maintenance_type),
        "Total_USD_Deposits": total("usd_amount", rules.deposit_type),
        "Total_USD_Withdrawals": total("usd_amount", rules.withdrawal_type),
        "Total_USD_Breakage_fees": total("usd_amount", rules.fee_type),
        "Total_USD_Maintenance_fees": total("usd_amount", rules.maintenance_type),
        "Net_GHS_Cash_Flow": total("ghs_cash_flow"),
        "Net_USD_Cash_Flow": total("usd_cash_flow"),
        "Breakage_Fees_Count": F.count_if("breakage_fee_applied"),
        "GHS_Deposit_via_mobile money": total("ghs_amount", rules.deposit_type, rules.default_funding),
        "USD_Deposit_via_mobile money": total("usd_amount", rules.deposit_type, rules.default_funding),
    }


def summary_report(ledger: DataFrame, as_of=None, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """One-row summary of the processed ledger, computed in a single aggregation.

    Fee rows count like any other row.
    """
    return ledger.agg(*[value.alias(name) for name, value in summary_columns(as_of, rules).items()])


def cohort_report(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per transaction month: depositing customers, deposit count, GHS total and mean.

    Undated deposits (NULL month) are left out; ``unknown`` counts as one
    customer; rows are sorted by month.
    """
    deposits = ledger.filter((F.col("transaction_type") == F.lit(rules.deposit_type))
                             & F.col("transaction_cohort").isNotNull())
    total = F.sum("ghs_amount")
    return (deposits.groupBy(F.col("transaction_cohort").alias("Transaction_Cohort"))
            .agg(F.count_distinct("customer_id").alias("Unique_Customers"),
                 F.count(F.lit(1)).alias("Deposit_Count"),
                 total.cast(rules.total_type).alias("Total_Deposit_Amount"),
                 (total.cast("double") / F.count(F.lit(1))).alias("Average_Deposit_Amount"))
            .orderBy("Transaction_Cohort"))
