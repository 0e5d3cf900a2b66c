"""Snapshot job: copy the seven source tables into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import checkpoint_root, prepare_session
from tallyspark.sources.jdbc import jdbc_table, snapshot_tables
from tallyspark.sources.tables import read_table


def database_snapshot_from_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                                lake_dir: str) -> DataFrame:
    """Snapshot the operational database reached at ``url`` into ``lake_dir``."""
    prepare_session(spark)
    return snapshot_tables(spark, lambda t: jdbc_table(spark, url, t, properties), lake_dir)


def database_snapshot(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Snapshot the exported source tables of ``tables_dir`` into the lake.

    Takes the same copy and commit steps as the database snapshot. The lake
    defaults to the folder ``lake`` under the shared checkpoint root; a new
    run there replaces what ``read_snapshot`` returns.
    """
    prepare_session(spark)
    return snapshot_tables(spark, lambda t: read_table(spark, tables_dir, t),
                           lake_dir or f"{checkpoint_root(spark)}/lake")
