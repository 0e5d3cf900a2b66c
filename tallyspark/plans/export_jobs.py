"""The batch reporting run as a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators.export import export_reports
from tallyspark.session import prepare_session
from tallyspark.sources.tables import load_ledger_sources


def transaction_reporting_run(spark: SparkSession, tables_dir: str, output_dir: str = "reports",
                              as_of=None) -> DataFrame:
    """Write ledger, summary and cohort CSVs into the output folder."""
    prepare_session(spark)
    return export_reports(spark, load_ledger_sources(spark, tables_dir), output_dir, as_of)
