"""Books are written by many tasks, whatever the tasks that the ledger's rows arrive in."""

import os

from pyspark.sql import functions as F

from tallyspark.operators.closing import close_books, read_books


def test_rows_of_one_task_are_dealt_out_by_month(spark, scratch):
    month = F.format_string("2024-%02d", F.col("id") % 12 + 1)
    ledger = spark.range(0, 120, 1, 1).select("id", month.alias("transaction_cohort"), F.lit(None).cast("timestamp").alias("recorded_at"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        close_books(ledger, scratch)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = {f.split("-")[1] for _, _, files in os.walk(scratch) for f in files if f.startswith("part-")}
    assert len(tasks) > 1
    assert read_books(spark, scratch).count() == 120
