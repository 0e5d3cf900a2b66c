"""Jobs that follow rates, money and transactions through time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import timelines as T
from tallyspark.operators.closing import close_books, month_end_report, read_books
from tallyspark.operators.ledger import processed_ledger as build_ledger
from tallyspark.operators.unusual import unusual_transactions as find_unusual
from tallyspark.session import prepare_session, run_folder
from tallyspark.sources.tables import load_ledger_sources, read_table


def rate_at_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful transactions, missing exchange rates filled with the latest one before."""
    prepare_session(spark)
    return T.rate_at_transaction(read_table(spark, tables_dir, "wallet_transactions"))


def deposit_holding_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long money stays before it is taken out again, per month of deposit."""
    prepare_session(spark)
    return T.deposit_holding_time(build_ledger(load_ledger_sources(spark, tables_dir)))


def transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded version of each transaction, stored as a table that can be asked for any past state."""
    prepare_session(spark)
    folder = f"{run_folder(spark, 'transaction-history')}/versions"
    T.write_history(T.transaction_versions(read_table(spark, tables_dir, "wallet_transactions")), folder)
    return spark.read.parquet(folder).drop("replaced_in")


def withdrawal_survival(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Share of investment plans still untouched after each number of days, per asset."""
    prepare_session(spark)
    s = load_ledger_sources(spark, tables_dir)
    return T.withdrawal_survival(s.investment_plans, s.assets, s.transactions, as_of)


def month_end_close(spark: SparkSession, tables_dir: str, books_dir: str | None = None) -> DataFrame:
    """Monthly totals in which late transactions count for the month they were recorded in.

    The ledger rows are kept under ``books_dir``, where months closed by an
    earlier run stay as they are; by default a new folder is used.
    """
    prepare_session(spark)
    books_dir = books_dir or f"{run_folder(spark, 'month-end-close')}/books"
    close_books(build_ledger(load_ledger_sources(spark, tables_dir), with_recorded=True), books_dir)
    return month_end_report(read_books(spark, books_dir))


def unusual_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposits and withdrawals far larger than what the customer moved in the 90 days before."""
    prepare_session(spark)
    return find_unusual(build_ledger(load_ledger_sources(spark, tables_dir)))
