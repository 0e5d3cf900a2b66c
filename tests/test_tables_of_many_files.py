"""Jobs that stream a table read it whole, whether it is one file or a folder of files."""

import os

import pytest

from frames import assert_same_rows, spark_rows
from tallyspark.plans import stream_jobs


@pytest.fixture
def both_forms(spark, data_root, scratch):
    """The same small tables, each as one file and as a folder of three."""
    files = os.path.join(data_root, "sf0.001")
    for name in ("wallet_transactions", "plan_visits", "savings_plans", "investment_plans", "users", "assets"):
        (spark.read.parquet(f"{files}/{name}.parquet").repartition(3)
         .write.parquet(f"{scratch}/{name}.parquet"))
    return files, scratch


def _same_from_both(spark, job, both_forms):
    one, many = (spark_rows(job(spark, folder)) for folder in both_forms)
    assert one
    assert_same_rows(many, one)


def test_daily_deposits(spark, both_forms):
    _same_from_both(spark, stream_jobs.streaming_daily_deposits_watermark, both_forms)


def test_deposit_cohorts(spark, both_forms):
    _same_from_both(spark, stream_jobs.streaming_deposit_cohorts, both_forms)


def test_ledger(spark, both_forms):
    _same_from_both(spark, stream_jobs.streaming_ledger, both_forms)


def test_summary_totals(spark, both_forms):
    _same_from_both(spark, stream_jobs.streaming_summary_totals, both_forms)
