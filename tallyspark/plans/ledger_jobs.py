"""Jobs of the transaction ledger itself and its stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.extract import (
    extract_transactions, first_transactions_by_owner, maintenance_type, resolve_plans_via_pairs,
    successful_transactions as keep_successful,
)
from tallyspark.operators.clean import clean_transactions
from tallyspark.operators.fees import add_breakage_fees, early_withdrawals as select_early, fee_amounts
from tallyspark.operators.ledger import processed_ledger as build_ledger
from tallyspark.operators.reports import cohort_report, summary_report as build_summary
from tallyspark.session import prepare_session
from tallyspark.sources.tables import load_ledger_sources, read_table


def _sources(spark: SparkSession, tables_dir: str):
    prepare_session(spark)
    return load_ledger_sources(spark, tables_dir)


def transaction_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 19-column raw extract of successful transactions."""
    return extract_transactions(_sources(spark, tables_dir))


def cleaned_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract after the id check, fills and funding source."""
    return clean_transactions(transaction_extract(spark, tables_dir))


def ledger_with_breakage_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned extract with one fee row per early withdrawal."""
    return add_breakage_fees(cleaned_extract(spark, tables_dir))


def processed_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final 23-column processed ledger."""
    return build_ledger(_sources(spark, tables_dir))


def deposit_cohort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly deposit report over the processed ledger."""
    return cohort_report(processed_ledger(spark, tables_dir))


def summary_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One-row summary of the processed ledger."""
    return build_summary(processed_ledger(spark, tables_dir), as_of)


def successful_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source transactions whose status is exactly the success status."""
    prepare_session(spark)
    return keep_successful(read_table(spark, tables_dir, "wallet_transactions"))


def maintenance_fee_reclassification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful transactions with their recorded and final type."""
    t = successful_transactions(spark, tables_dir)
    return t.select(F.col("id").alias("transaction_id"), "tx_type",
                    maintenance_type(F.col("metadata"), F.col("tx_type")).alias("transaction_type"))


def transaction_owner_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each successful transaction's owner and whether the owner is a known user."""
    sources = _sources(spark, tables_dir)
    resolved = resolve_plans_via_pairs(sources)
    users = sources.users.select(F.col("id").alias("known_user_id"))
    return (resolved.join(users, resolved["owner_id"] == users["known_user_id"], "left")
            .select(F.col("id").alias("transaction_id"),
                    F.col("p_user_id").alias("plan_user_id"),
                    F.col("ip_user_id").alias("investment_plan_user_id"),
                    "owner_id",
                    F.col("known_user_id").isNotNull().alias("customer_found")))


def investment_type_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each successful transaction's plan option label."""
    resolved = resolve_plans_via_pairs(_sources(spark, tables_dir))
    investment_type = (F.when(F.col("investment_plan_id").isNotNull(), F.col("ip_plan_option"))
                        .when(F.col("plan_id").isNotNull(), F.col("p_plan_option")))
    return resolved.select(F.col("id").alias("transaction_id"), investment_type.alias("investment_type"))


def customer_first_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest successful transaction date and count per owner."""
    return first_transactions_by_owner(_sources(spark, tables_dir))


def early_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawals before their fee-bearing asset matured."""
    return select_early(cleaned_extract(spark, tables_dir)).select(
        "transaction_id", "customer_id", "asset_type", "transaction_date",
        "assets_maturity_date", "ghs_amount", "usd_amount")


def breakage_fee_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fee charged on each early withdrawal."""
    return fee_amounts(select_early(cleaned_extract(spark, tables_dir)))
