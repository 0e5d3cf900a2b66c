"""Data-set and data-quality audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import audit as AU
from tallyspark.operators.extract import extract_transactions
from tallyspark.session import prepare_session
from tallyspark.sources.tables import load_all_sources, load_ledger_sources, read_table


def source_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each source table."""
    prepare_session(spark)
    return AU.table_row_counts(load_all_sources(spark, tables_dir))


def source_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and types of each source table, as stored."""
    prepare_session(spark)
    stored = {name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
              for name in load_all_sources(spark, tables_dir)}
    return AU.describe_columns(spark, stored)


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and blank values per source column."""
    prepare_session(spark)
    return AU.column_null_profile(load_all_sources(spark, tables_dir))


def missing_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing transaction ids and customers in the extract."""
    prepare_session(spark)
    return AU.missing_key_audit(extract_transactions(load_ledger_sources(spark, tables_dir)))


def missing_customer_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten kept transaction ids without a customer."""
    prepare_session(spark)
    return AU.missing_customer_sample(extract_transactions(load_ledger_sources(spark, tables_dir)))


def dangling_reference_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful transactions with references that lead nowhere."""
    prepare_session(spark)
    s = load_ledger_sources(spark, tables_dir)
    return AU.dangling_reference_audit(s.transactions, s.savings_plans, s.investment_plans,
                                       s.assets, s.users)


def _transactions(spark, tables_dir):
    prepare_session(spark)
    return read_table(spark, tables_dir, "wallet_transactions")


def duplicate_transaction_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids delivered more than once."""
    return AU.duplicate_transaction_rows(_transactions(spark, tables_dir))


def transaction_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and amounts per month and status."""
    return AU.transaction_status_mix(_transactions(spark, tables_dir))


def monthly_exchange_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded and implied exchange rates per month."""
    return AU.monthly_exchange_rates(_transactions(spark, tables_dir))


def late_transaction_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-recorded transactions per month."""
    return AU.late_transaction_arrivals(_transactions(spark, tables_dir))


def busiest_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty busiest plans."""
    return AU.busiest_plans(_transactions(spark, tables_dir))


def approx_top_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans carrying at least one percent of successful rows."""
    return AU.heavy_hitter_plans(_transactions(spark, tables_dir))
