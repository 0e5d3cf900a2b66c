"""The processed ledger and its reports, maintained over a transaction stream.

Every micro-batch is processed with ``foreachBatch`` and written to a
folder keyed by its batch id with overwrite, so a batch that is replayed
after a failure replaces its own output and no row is lost or doubled;
progress lives in the query's checkpoint.

The only cross-row value of a ledger row is the owner's first transaction
date, and a late row can move it earlier. Each batch therefore stores its
ledger rows without that date plus per-owner partial minimums; reading the
ledger combines the partials into one minimum per owner and attaches it.

Per-batch outputs accumulate as the stream runs. ``compact_first_dates``
and ``compact_keyed_totals`` fold every batch up to a given one into a
snapshot (one row per owner or key), written before its commit marker;
readers take the newest committed snapshot plus only the later batches, so
reading costs the snapshot and the recent batches, not the whole history.
Nothing is deleted; older batch folders can be expired by retention.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.operators.extract import first_transactions, resolve_rows
from tallyspark.operators.ledger import attach_first_dates, ledger_of_resolved
from tallyspark.rules import DEFAULT_RULES, LedgerRules
from tallyspark.schemas import LEDGER_COLUMNS
from tallyspark.sources.tables import LedgerSources


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def start_ledger_stream(stream: DataFrame, dims: LedgerSources, state_dir: str,
                        rules: LedgerRules = DEFAULT_RULES,
                        available_now: bool = True) -> StreamingQuery:
    """Start maintaining the ledger of ``stream`` under ``state_dir``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        resolved = resolve_rows(batch, dims, rules).persist()
        try:
            _write_batch(ledger_of_resolved(resolved, rules), f"{state_dir}/rows", batch_id)
            _write_batch(first_transactions(resolved), f"{state_dir}/first_dates", batch_id)
        finally:
            resolved.unpersist()

    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def compacted_upto(spark: SparkSession, state_dir: str, kind: str) -> int | None:
    """The newest batch id folded into a committed snapshot of ``kind``, if any."""
    try:
        marks = spark.read.parquet(f"{state_dir}/compactions/{kind}")
    except AnalysisException:
        return None
    return marks.agg(F.max("upto")).first()[0]


def _batches_since_snapshot(spark: SparkSession, state_dir: str, kind: str,
                            upto: int | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Per-batch outputs of ``kind`` newer than the committed snapshot (and at
    most ``upto``), and that snapshot."""
    batches = spark.read.parquet(f"{state_dir}/{kind}")
    if upto is not None:
        batches = batches.filter(F.col("batch_id") <= F.lit(upto))
    done = compacted_upto(spark, state_dir, kind)
    if done is None:
        return batches, None
    snapshot = spark.read.parquet(f"{state_dir}/compacted/{kind}/upto={done}")
    return batches.filter(F.col("batch_id") > F.lit(done)), snapshot


def _commit_snapshot(spark: SparkSession, state_dir: str, kind: str, snapshot: DataFrame,
                     upto: int) -> None:
    snapshot.write.mode("overwrite").parquet(f"{state_dir}/compacted/{kind}/upto={upto}")
    (spark.createDataFrame([(True,)], "committed boolean").coalesce(1)
     .write.mode("overwrite").parquet(f"{state_dir}/compactions/{kind}/upto={upto}"))


def _last_batch(spark: SparkSession, state_dir: str, kind: str) -> int:
    return spark.read.parquet(f"{state_dir}/{kind}").agg(F.max("batch_id")).first()[0]


def owner_first_dates(spark: SparkSession, state_dir: str, upto: int | None = None) -> DataFrame:
    """One first transaction date per owner, from the snapshot and later partials."""
    batches, snapshot = _batches_since_snapshot(spark, state_dir, "first_dates", upto)
    partials = batches.select("user_id", "first_transaction_date")
    if snapshot is not None:
        partials = partials.unionByName(snapshot)
    return partials.groupBy("user_id").agg(F.min("first_transaction_date").alias("first_transaction_date"))


def compact_first_dates(spark: SparkSession, state_dir: str, upto: int | None = None) -> int:
    """Fold the owners' partial first dates of batches up to ``upto`` into a snapshot.

    ``upto`` defaults to the newest batch written, which is right once the
    query has stopped; while it runs, pass a batch id it has committed
    (``query.lastProgress["batchId"]``). Returns the batch id folded up to.
    """
    upto = _last_batch(spark, state_dir, "first_dates") if upto is None else upto
    _commit_snapshot(spark, state_dir, "first_dates", owner_first_dates(spark, state_dir, upto), upto)
    return upto


def read_stream_ledger(spark: SparkSession, state_dir: str,
                       rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """The ledger as maintained so far, with first transaction dates attached."""
    rows = spark.read.parquet(f"{state_dir}/rows").drop("batch_id")
    return attach_first_dates(rows, owner_first_dates(spark, state_dir), LEDGER_COLUMNS, rules)


def start_keyed_totals_stream(stream: DataFrame, dims: LedgerSources, keys: list[str],
                              aggregates: dict[str, F.Column], state_dir: str,
                              row_filter: F.Column | None = None,
                              rules: LedgerRules = DEFAULT_RULES,
                              available_now: bool = True) -> StreamingQuery:
    """Keep per-key running aggregates of the stream's ledger rows in streaming state.

    The aggregation state lives in the query's checkpoint; each micro-batch
    emits the keys it changed (update mode), which are stored per batch id.
    ``read_keyed_totals`` takes the latest value of every key.
    """
    rows = ledger_of_resolved(resolve_rows(stream, dims, rules), rules)
    if row_filter is not None:
        rows = rows.filter(row_filter)
    totals = rows.groupBy(*keys).agg(*[c.alias(n) for n, c in aggregates.items()])

    def process(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{state_dir}/updates", batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_keyed_totals(spark: SparkSession, state_dir: str, keys: list[str],
                      values: list[str], upto: int | None = None) -> DataFrame:
    """The current value of every key: its update from the latest batch
    (the committed snapshot counting as its batch)."""
    updates, snapshot = _batches_since_snapshot(spark, state_dir, "updates", upto)
    updates = updates.withColumn("batch_id", F.col("batch_id").cast("long"))
    if snapshot is not None:
        done = compacted_upto(spark, state_dir, "updates")
        updates = updates.unionByName(snapshot.withColumn("batch_id", F.lit(done).cast("long")))
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return (updates.groupBy(*keys).agg(latest.alias("_v"))
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))


def compact_keyed_totals(spark: SparkSession, state_dir: str, keys: list[str],
                         values: list[str], upto: int | None = None) -> int:
    """Fold the updates of batches up to ``upto`` into one row per key.

    ``upto`` defaults to the newest batch written (for a stopped query);
    while the query runs, pass a batch id it has committed. Returns the
    batch id folded up to.
    """
    upto = _last_batch(spark, state_dir, "updates") if upto is None else upto
    _commit_snapshot(spark, state_dir, "updates",
                     read_keyed_totals(spark, state_dir, keys, values, upto), upto)
    return upto


def deposit_cohort_state(stream: DataFrame, dims: LedgerSources, state_dir: str,
                         rules: LedgerRules = DEFAULT_RULES, available_now: bool = True) -> StreamingQuery:
    """Per (month, customer) deposit counts and sums, kept in streaming state."""
    deposit = ((F.col("transaction_type") == F.lit(rules.deposit_type))
               & F.col("transaction_cohort").isNotNull())
    return start_keyed_totals_stream(
        stream, dims, ["transaction_cohort", "customer_id"],
        {"deposit_count": F.count(F.lit(1)), "ghs_total": F.sum("ghs_amount")},
        state_dir, deposit, rules, available_now)


_COHORT_KEYS = ["transaction_cohort", "customer_id"]
_COHORT_VALUES = ["deposit_count", "ghs_total"]


def compact_deposit_cohorts(spark: SparkSession, state_dir: str, upto: int | None = None) -> int:
    return compact_keyed_totals(spark, state_dir, _COHORT_KEYS, _COHORT_VALUES, upto)


def read_deposit_cohorts(spark: SparkSession, state_dir: str,
                         rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """The monthly deposit report from the per-customer state."""
    cur = read_keyed_totals(spark, state_dir, _COHORT_KEYS, _COHORT_VALUES)
    total = F.sum("ghs_total")
    return (cur.groupBy(F.col("transaction_cohort").alias("Transaction_Cohort"))
            .agg(F.count(F.lit(1)).alias("Unique_Customers"),
                 F.sum("deposit_count").cast("long").alias("Deposit_Count"),
                 total.cast(rules.total_type).alias("Total_Deposit_Amount"),
                 (total.cast("double") / F.sum("deposit_count")).alias("Average_Deposit_Amount"))
            .orderBy("Transaction_Cohort"))


_TOTAL_VALUES = ["row_count", "ghs_amount_total", "usd_amount_total",
                 "ghs_cash_flow_total", "usd_cash_flow_total"]


def type_totals_state(stream: DataFrame, dims: LedgerSources, state_dir: str,
                      rules: LedgerRules = DEFAULT_RULES, available_now: bool = True) -> StreamingQuery:
    """Per transaction type running rows, amounts and flows, in streaming state."""
    return start_keyed_totals_stream(
        stream, dims, ["transaction_type"],
        {"row_count": F.count(F.lit(1)),
         "ghs_amount_total": F.sum("ghs_amount"), "usd_amount_total": F.sum("usd_amount"),
         "ghs_cash_flow_total": F.sum("ghs_cash_flow"), "usd_cash_flow_total": F.sum("usd_cash_flow")},
        state_dir, None, rules, available_now)


def compact_type_totals(spark: SparkSession, state_dir: str, upto: int | None = None) -> int:
    return compact_keyed_totals(spark, state_dir, ["transaction_type"], _TOTAL_VALUES, upto)


def read_type_totals(spark: SparkSession, state_dir: str,
                     rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    cur = read_keyed_totals(spark, state_dir, ["transaction_type"], _TOTAL_VALUES)
    return cur.select("transaction_type", F.col("row_count").cast("long"),
                      *[F.col(c).cast(rules.total_type) for c in _TOTAL_VALUES[1:]])
