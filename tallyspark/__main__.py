"""Command line: run the batch reporting job.

    python -m tallyspark --tables /data/wallet --output-dir reports

Reads the source tables, builds the processed ledger once and writes the
ledger, the summary and the monthly deposit report as time-stamped CSV
folders under the output folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tallyspark.plans.export_jobs import transaction_reporting_run


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyspark", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder with one Parquet file per source table")
    parser.add_argument("--output-dir", default="reports", help="folder for the CSV outputs")
    parser.add_argument("--as-of", default=None, help="report stamp for the summary (default: now, UTC)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tallyspark-reporting-run").getOrCreate()
    transaction_reporting_run(spark, args.tables, args.output_dir, args.as_of).show(truncate=False)


if __name__ == "__main__":
    main()
