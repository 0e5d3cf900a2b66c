"""Jobs that report on the processed ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import analytics as A
from tallyspark.operators import holdings as H
from tallyspark.operators.audit import monthly_exchange_rates
from tallyspark.operators.cashflow import split_deposits_withdrawals
from tallyspark.operators.ledger import processed_ledger as build_ledger
from tallyspark.session import prepare_session
from tallyspark.sources.tables import load_ledger_sources, read_table


def _ledger(spark: SparkSession, tables_dir: str, flag_missing: bool = False) -> DataFrame:
    prepare_session(spark)
    return build_ledger(load_ledger_sources(spark, tables_dir), flag_missing=flag_missing)


def top_depositors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten known customers with the largest GHS deposits."""
    return A.top_depositors(_ledger(spark, tables_dir))


def customer_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running GHS and USD balance per customer along the ledger."""
    return A.customer_running_balance(_ledger(spark, tables_dir))


def asset_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset deposits, withdrawals, fees and net flows."""
    return A.asset_flows(_ledger(spark, tables_dir))


def dormant_customers(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Known customers inactive for more than 90 days."""
    return A.dormant_customers(_ledger(spark, tables_dir), as_of)


def customer_cash_flow_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer deposits, withdrawals, fees and net flows."""
    return A.customer_cash_flow_statement(_ledger(spark, tables_dir))


def monthly_net_cash_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month net flows and active customers."""
    return A.monthly_net_cash_flow(_ledger(spark, tables_dir))


def weekly_deposit_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposits per ISO week."""
    return A.weekly_deposit_activity(_ledger(spark, tables_dir))


def signup_cohort_deposit_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit retention matrix by sign-up month and deposit month."""
    return A.signup_cohort_deposit_matrix(_ledger(spark, tables_dir))


def kyc_cohort_deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposits per KYC month."""
    return A.kyc_cohort_deposits(_ledger(spark, tables_dir))


def breakage_fees_by_asset_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breakage fee income per asset and month."""
    return A.breakage_fees_by_asset_month(_ledger(spark, tables_dir))


def product_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Savings and investment rows per month."""
    return A.product_mix_by_month(_ledger(spark, tables_dir))


def funding_source_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and amounts per month and funding source."""
    return A.funding_source_by_month(_ledger(spark, tables_dir))


def maintenance_fees_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly maintenance fee deductions."""
    return A.maintenance_fees_by_month(_ledger(spark, tables_dir))


def daily_ledger_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per transaction type."""
    return A.daily_ledger_totals(_ledger(spark, tables_dir))


def ledger_totals_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per final transaction type."""
    return A.ledger_totals_by_type(_ledger(spark, tables_dir))


def average_deposit_by_investment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit count, total and mean per investment type."""
    return A.average_deposit_by_investment_type(_ledger(spark, tables_dir))


def customer_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and month activity."""
    return A.customer_monthly_activity(_ledger(spark, tables_dir))


def new_vs_returning_depositors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-time and returning depositors per month."""
    return A.new_vs_returning_depositors(_ledger(spark, tables_dir))


def repeat_depositors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with two or more deposits per month."""
    return A.repeat_depositors(_ledger(spark, tables_dir))


def deposit_amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of deposits per month."""
    return A.deposit_amount_percentiles(_ledger(spark, tables_dir))


def deposit_withdrawal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsigned deposit and withdrawal amounts per ledger row."""
    return split_deposits_withdrawals(_ledger(spark, tables_dir))


def deposits_by_funding_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit totals per funding source and currency."""
    return A.deposits_by_funding_source(_ledger(spark, tables_dir))


def missing_customer_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of ledger rows whose customer was missing before cleaning."""
    return A.missing_customer_rate(_ledger(spark, tables_dir, flag_missing=True))


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active customers per month."""
    return A.approx_distinct_customers_by_month(_ledger(spark, tables_dir))


def approx_deposit_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deposit quantiles per month."""
    return A.approx_deposit_quantiles(_ledger(spark, tables_dir))


def month_end_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money held per asset type at each month's end, and by how many customers."""
    return H.month_end_holdings(_ledger(spark, tables_dir))


def balance_reconciliation(spark: SparkSession, tables_dir: str, rate: float | None = None) -> DataFrame:
    """Recorded balances against the balance the ledger implies, per customer.

    Dollars are valued at ``rate`` GHS, by default the latest month's average.
    """
    prepare_session(spark)
    sources = load_ledger_sources(spark, tables_dir)
    rates = (H.latest_rate(monthly_exchange_rates(sources.transactions)) if rate is None
             else spark.createDataFrame([(float(rate),)], "rate double"))
    return H.balance_reconciliation(build_ledger(sources), read_table(spark, tables_dir, "account_balance"),
                                    sources.users, rates)


def deposit_report_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late records have changed each month's deposit report since the month ended."""
    prepare_session(spark)
    return H.deposit_report_restatement(read_table(spark, tables_dir, "wallet_transactions"))


def ledger_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity and flows by month, asset type and transaction type, with all subtotals."""
    return A.ledger_cube(_ledger(spark, tables_dir))
