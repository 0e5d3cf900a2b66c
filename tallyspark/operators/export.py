"""The reporting run: ledger, summary and monthly deposit report as CSV files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.ledger import processed_ledger
from tallyspark.operators.reports import cohort_report, summary_report
from tallyspark.rules import DEFAULT_RULES, LedgerRules
from tallyspark.session import remove_run_folder, run_folder
from tallyspark.sources.csv_files import write_csv
from tallyspark.sources.tables import LedgerSources

LEDGER_OUTPUT = "final_processed_transactions"
SUMMARY_OUTPUT = "final_transaction_summary_report"
COHORT_OUTPUT = "final_transaction_cohort_analysis"


def run_stamp(now: dt.datetime | None = None) -> str:
    """UTC run stamp ``yyyyMMdd_HHmmss`` shared by all outputs of one run."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


def export_reports(spark: SparkSession, sources: LedgerSources, output_dir: str = "reports",
                   as_of=None, stamp: str | None = None,
                   rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Build the ledger once and write it with its two reports as CSV.

    The ledger is stored as Parquet in the shared checkpoint folder first, so
    the three outputs come from one consistent read of the tables and each
    report reads only its own columns; it is removed at the end, also after a
    failure. Each output is a folder named
    ``<name>_<stamp>``; an existing folder is never overwritten. Row counts
    are observed while writing, without a second pass. Returns one row per
    output: report_name and row_count.
    """
    stamp = stamp or run_stamp()
    staged = run_folder(spark, "ledger")
    try:
        processed_ledger(sources, rules).write.mode("overwrite").parquet(staged)
        ledger = spark.read.parquet(staged)
        counts = {}
        for name, df, single in (
            (LEDGER_OUTPUT, ledger, False),
            (SUMMARY_OUTPUT, summary_report(ledger, as_of, rules), True),
            (COHORT_OUTPUT, cohort_report(ledger, rules), True),
        ):
            seen = Observation(name)
            write_csv(df.observe(seen, F.count(F.lit(1)).alias("rows")),
                      f"{output_dir.rstrip('/')}/{name}_{stamp}", single_file=single)
            counts[name] = seen.get["rows"]
    finally:
        remove_run_folder(spark, staged)
    return spark.createDataFrame(list(counts.items()), "report_name string, row_count bigint")
