"""Books that are closed at each month's end and never change afterwards.

A transaction recorded after its month has ended is booked in the month in
which it was recorded. So once a month is over, nothing is added to it, and a
later run needs to write only the month that was still open and those after it.
Every run writes to a folder of its own; of each month the latest counts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.columns import month_label
from tallyspark.rules import DEFAULT_RULES, LedgerRules

UNDATED = "undated"


def with_booking_month(ledger: DataFrame) -> DataFrame:
    """Add ``booking_month``: the later of a row's month and the month of its ``recorded_at``."""
    later = F.greatest("transaction_cohort", month_label(F.col("recorded_at")))
    return ledger.withColumn("booking_month", F.coalesce(later, F.lit(UNDATED)))


def _parts(spark: SparkSession, books_dir: str) -> DataFrame | None:
    """The latest ``run`` of each ``booking_month``, or None before the first run."""
    try:
        books = spark.read.parquet(books_dir)
    except AnalysisException:
        return None
    return books.groupBy("booking_month").agg(F.max("run").alias("run"))


def close_books(ledger: DataFrame, books_dir: str) -> None:
    """Write the ledger's rows by booking month, leaving out months that are closed already.

    The last dated month of the run before was still open and is written anew.
    Rows without any date may always change.
    """
    parts, rows, run = _parts(ledger.sparkSession, books_dir), with_booking_month(ledger), 1
    if parts is not None:
        still_open, last_run = parts.agg(F.max(F.when(F.col("booking_month") != UNDATED, F.col("booking_month"))),
                                         F.max("run")).first()
        rows, run = rows.where(F.col("booking_month") >= F.coalesce(F.lit(still_open), F.lit(""))), last_run + 1
    # Each task sorts its rows by month. Rows of a busy plan arrive in one task, so they are dealt out evenly first.
    rows.hint("rebalance", "booking_month").write.partitionBy("booking_month").parquet(f"{books_dir}/run={run}")


def read_books(spark: SparkSession, books_dir: str) -> DataFrame:
    """The ledger rows of all months, each as last written."""
    parts = _parts(spark, books_dir)
    if parts is None:
        raise FileNotFoundError(f"no books in {books_dir}")
    return spark.read.parquet(books_dir).join(parts, ["booking_month", "run"], "left_semi").drop("run")


def month_end_report(books: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Rows and flows per booking month and transaction type, and the part recorded late."""
    late = F.coalesce(F.col("transaction_cohort") < F.col("booking_month"), F.lit(False))
    flow = F.col("ghs_cash_flow")
    return books.groupBy("booking_month", "transaction_type").agg(
        F.count("*").alias("row_count"), F.count_if(late).alias("late_rows"),
        F.sum(flow).cast(rules.total_type).alias("ghs_cash_flow_total"),
        F.sum("usd_cash_flow").cast(rules.total_type).alias("usd_cash_flow_total"),
        F.sum(F.when(late, flow).otherwise(F.lit(0))).cast(rules.total_type).alias("late_ghs_cash_flow"))
