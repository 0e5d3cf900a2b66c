"""Relational database sources and lake snapshots of them.

``jdbc_table`` reads a table in parallel id ranges: the bounds come from
one ``MIN/MAX/COUNT`` query and each partition scans its own range (rows
with a NULL id go to the first range). ``snapshot_tables`` copies tables
into the lake with their declared schemas as versioned folders; a table's
new version is only in force once its commit row exists, so a failed copy
leaves the previous snapshot readable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyspark.schemas import SOURCE_SCHEMAS

ROWS_PER_PARTITION = 2_000_000


def jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str = "id", rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Read ``table`` over JDBC, split into parallel ranges of ``partition_column``."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi, "
             f"COUNT(*) AS n FROM {table}) bounds", properties=properties).first()
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    parts = max(1, min(int(bounds["n"]) // rows_per_partition + 1, int(bounds["hi"]) - int(bounds["lo"]) + 1))
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=parts,
                           properties=properties)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast a source table once to its declared schema, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[table].fields])


def _commits(spark: SparkSession, lake_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{lake_dir}/snapshot_log")
    except AnalysisException:
        return None


def snapshot_tables(spark: SparkSession, read_source: Callable[[str], DataFrame], lake_dir: str,
                    tables: list[str] | None = None, stamp: str | None = None) -> DataFrame:
    """Copy each table into ``<lake_dir>/<table>/v=<stamp>`` and commit it.

    Returns one row per table: table_name and row_count, the rows written
    (counted while writing).
    """
    stamp = stamp or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    counts = []
    for table in tables or list(SOURCE_SCHEMAS):
        seen = Observation(f"snapshot_{table}")
        (conform(read_source(table), table).observe(seen, F.count(F.lit(1)).alias("rows"))
         .write.mode("errorifexists").parquet(f"{lake_dir}/{table}/v={stamp}"))
        rows = seen.get["rows"]
        (spark.createDataFrame([(table, stamp, rows)], "table_name string, version string, row_count bigint")
         .coalesce(1).write.mode("errorifexists").parquet(f"{lake_dir}/snapshot_log/run={table}-{stamp}"))
        counts.append((table, rows))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_snapshot(spark: SparkSession, lake_dir: str, table: str) -> DataFrame:
    """The latest committed snapshot of ``table``."""
    commits = _commits(spark, lake_dir)
    latest = None if commits is None else (
        commits.filter(F.col("table_name") == F.lit(table)).agg(F.max("version")).first()[0])
    if latest is None:
        raise ValueError(f"no committed snapshot of {table} under {lake_dir}")
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(f"{lake_dir}/{table}/v={latest}")
