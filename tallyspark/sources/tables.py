"""Scans of the source tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyspark.schemas import PLAN_VISITS, SOURCE_SCHEMAS

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def read_plan_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the app's log of plan screens."""
    return spark.read.schema(PLAN_VISITS).parquet(f"{tables_dir}/plan_visits.parquet")


@dataclass(frozen=True)
class LedgerSources:
    """The five tables the ledger is built from."""

    transactions: DataFrame
    savings_plans: DataFrame
    investment_plans: DataFrame
    users: DataFrame
    assets: DataFrame

    def with_transactions(self, transactions: DataFrame) -> "LedgerSources":
        return LedgerSources(transactions, self.savings_plans, self.investment_plans,
                             self.users, self.assets)


def load_ledger_sources(spark: SparkSession, tables_dir: str) -> LedgerSources:
    return LedgerSources(
        transactions=read_table(spark, tables_dir, "wallet_transactions"),
        savings_plans=read_table(spark, tables_dir, "savings_plans"),
        investment_plans=read_table(spark, tables_dir, "investment_plans"),
        users=read_table(spark, tables_dir, "users"),
        assets=read_table(spark, tables_dir, "assets"),
    )


def load_all_sources(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All seven source tables, keyed by table name."""
    return {name: read_table(spark, tables_dir, name) for name in SOURCE_TABLES}


def read_catalog_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a source table registered in the Spark catalog, cast once to its declared schema."""
    qualified = f"{database}.{name}" if database else name
    df = spark.table(qualified)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[name].fields])


def catalog_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """The tables of a catalog database (``SHOW TABLES``), one row each."""
    tables = spark.catalog.listTables(database) if database else spark.catalog.listTables()
    rows = [(t.name.lower(), t.tableType, bool(t.isTemporary)) for t in tables]
    return spark.createDataFrame(rows, "table_name string, table_type string, is_temporary boolean")


def load_catalog_sources(spark: SparkSession, database: str | None = None) -> LedgerSources:
    """The five ledger tables from the Spark catalog instead of Parquet files."""
    return LedgerSources(*(read_catalog_table(spark, n, database) for n in
                           ("wallet_transactions", "savings_plans", "investment_plans", "users", "assets")))
