"""Streaming and incremental jobs, run to completion over a table.

Each job streams the transaction table of ``tables_dir`` (with the other
tables as they stand) into state kept in a new folder under the shared
checkpoint root, then returns the maintained result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import prepare_session, run_folder, use_rocksdb_state_store
from tallyspark.sources.tables import load_ledger_sources
from tallyspark.streaming import ledger_stream as LS
from tallyspark.streaming.daily_deposits import start_daily_deposits
from tallyspark.streaming.sources import table_files, transaction_stream
from tallyspark.streaming.upsert import apply_batch, read_upserted_ledger, recording_period_batches


def _stream(spark: SparkSession, tables_dir: str):
    prepare_session(spark)
    use_rocksdb_state_store(spark)
    return transaction_stream(spark, table_files(tables_dir, "wallet_transactions")), load_ledger_sources(spark, tables_dir)


def streaming_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed ledger, maintained incrementally over the stream."""
    stream, dims = _stream(spark, tables_dir)
    state = run_folder(spark, "stream-ledger")
    LS.start_ledger_stream(stream, dims, state).awaitTermination()
    return LS.read_stream_ledger(spark, state)


def streaming_deposit_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly deposit report, kept current in streaming state."""
    stream, dims = _stream(spark, tables_dir)
    state = run_folder(spark, "stream-cohorts")
    LS.deposit_cohort_state(stream, dims, state).awaitTermination()
    return LS.read_deposit_cohorts(spark, state)


def streaming_summary_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals per transaction type, kept in streaming state."""
    stream, dims = _stream(spark, tables_dir)
    state = run_folder(spark, "stream-totals")
    LS.type_totals_state(stream, dims, state).awaitTermination()
    return LS.read_type_totals(spark, state)


def streaming_daily_deposits_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished days of deposit totals under a two-day lateness allowance."""
    stream, _ = _stream(spark, tables_dir)
    state = run_folder(spark, "stream-daily")
    start_daily_deposits(stream, f"{state}/days", f"{state}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{state}/days")


def ledger_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after merging the table batch by batch (by recording year)."""
    prepare_session(spark)
    dims = load_ledger_sources(spark, tables_dir)
    state = run_folder(spark, "upsert")
    for name, batch in recording_period_batches(dims.transactions):
        apply_batch(spark, state, batch, name, dims)
    return read_upserted_ledger(spark, state)
