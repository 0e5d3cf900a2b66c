"""Jobs about users and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import customers as C
from tallyspark.operators.extract import first_transactions_by_owner
from tallyspark.operators.ledger import processed_ledger as build_ledger
from tallyspark.operators.lookalikes import duplicate_customers as find_lookalikes
from tallyspark.session import prepare_session
from tallyspark.sources.tables import load_ledger_sources, read_table


def _sources(spark, tables_dir):
    prepare_session(spark)
    return load_ledger_sources(spark, tables_dir)


def time_to_first_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from sign-up to first successful transaction, per user."""
    s = _sources(spark, tables_dir)
    return C.time_to_first_transaction(s.users, first_transactions_by_owner(s))


def kyc_completion_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KYC dates and lags per sign-up month."""
    prepare_session(spark)
    return C.kyc_completion_lag(read_table(spark, tables_dir, "users"))


def verified_kyc_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KYC dates only for users whose metadata confirms KYC."""
    prepare_session(spark)
    return C.verified_kyc_dates(read_table(spark, tables_dir, "users"))


def never_transacted_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users owning no successful transaction."""
    s = _sources(spark, tables_dir)
    return C.never_transacted_users(s.users, first_transactions_by_owner(s))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per user."""
    s = _sources(spark, tables_dir)
    return C.customer_profile(s.users, first_transactions_by_owner(s), build_ledger(s),
                              s.savings_plans, s.investment_plans)


def signup_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-up to KYC to transaction to deposit funnel per month."""
    s = _sources(spark, tables_dir)
    return C.signup_funnel(s.users, first_transactions_by_owner(s), build_ledger(s))


def maturity_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Investment plans coming due per month and asset."""
    s = _sources(spark, tables_dir)
    return C.maturity_calendar(s.investment_plans, s.assets)


def duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with nearly the same name as another, probably registered twice."""
    prepare_session(spark)
    return find_lookalikes(read_table(spark, tables_dir, "users"))
