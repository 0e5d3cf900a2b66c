"""Merge batches of new and changed transactions into a persistent ledger.

State lies under one folder, divided into parts by transaction id. Runs of
consecutive ids share a part, so new transactions, and corrections of recent
ones, touch few parts. Applying batch N writes the parts it touches, and no
others, under ``v=N``:

* ``transactions``: the row with the latest ``updated_at`` of every id;
* ``ledger``: their ledger rows, without first transaction dates; a
  transaction that is no longer successful has none;
* ``owners``: the earliest successful transaction of each owner in the part;
* ``commits``: the batch's name and the parts it wrote.

The version in force of a part is the newest one committed. A run that stops
halfway leaves the previous versions in force, and a batch whose name is
already committed is skipped, so repeating or restarting changes nothing.
First transaction dates are combined over all parts on reading. A correction
that moves one therefore rewrites no ledger row outside its own part.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from tallyspark.operators.extract import resolve_pairs, resolve_plans_via_pairs, successful_transactions
from tallyspark.operators.ledger import attach_first_dates, ledger_of_resolved
from tallyspark.rules import DEFAULT_RULES, LedgerRules
from tallyspark.schemas import LEDGER, TRANSACTIONS
from tallyspark.sources.tables import LedgerSources

UPSERT_LEDGER_COLUMNS = [
    "transaction_id", "transaction_type", "customer_id", "first_transaction_date",
    "transaction_date", "ghs_amount", "usd_amount", "breakage_fee_applied",
    "ghs_cash_flow", "usd_cash_flow",
]

#: Number of parts; it bounds the list of versions that a run holds in memory.
PARTS = 1024
#: Consecutive ids that share a part, unless the first batch sets another number.
ID_RUN = 100_000

_STORED = {
    "transactions": TRANSACTIONS,
    "ledger": StructType([LEDGER[c] for c in UPSERT_LEDGER_COLUMNS if c != "first_transaction_date"]),
    "owners": "user_id long, first_transaction_date timestamp",
}
_COMMIT = "batch_name string, version int, id_run long, part int"
_OLDEST = dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)


def _commits(spark: SparkSession, state_dir: str) -> DataFrame:
    try:
        return spark.read.schema(_COMMIT).parquet(f"{state_dir}/commits")
    except AnalysisException:
        return spark.createDataFrame([], _COMMIT)


def _part(id_column: str, id_run: int) -> Column:
    return F.expr(f"CAST(pmod({id_column} DIV {id_run}, {PARTS}) AS INT)").alias("part")


def latest_versions(rows: DataFrame, id_run: int | None = None) -> DataFrame:
    """One row per non-NULL id: the one with the latest ``updated_at``.

    Rows without ``updated_at`` rank lowest; ties are broken by a hash of the
    row so the choice is stable. Exact repeats collapse to one row. With
    ``id_run``, rows are gathered by runs of so many ids, ready to be stored by
    part, so that these wide rows move only once.
    """
    cols, keys = rows.columns, ["id"]
    if id_run:
        rows, keys = rows.withColumn("_run", F.expr(f"id DIV {id_run}")).repartition("_run"), ["_run", "id"]
    order = F.struct(F.coalesce(F.col("updated_at"), F.lit(_OLDEST).cast("timestamp")),
                     F.xxhash64(*cols))
    return (rows.filter(F.col("id").isNotNull())
            .groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_row"))
            .select("_row.*"))


def _versions(spark: SparkSession, state_dir: str) -> dict[int, int]:
    """The version in force of every part, at most ``PARTS`` entries."""
    newest = (_commits(spark, state_dir).filter(F.col("part").isNotNull())
              .groupBy("part").agg(F.max("version").alias("version")))
    return {r["part"]: r["version"] for r in newest.collect()}


def _read_parts(spark: SparkSession, state_dir: str, table: str, versions: dict[int, int]) -> DataFrame:
    """Rows of the given parts; only the folders of these versions are scanned."""
    schema = _STORED[table]
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    folders = StructType([StructField("v", IntegerType()), StructField("part", IntegerType())])
    parts = defaultdict(list)
    for part, version in versions.items():
        parts[version].append(part)
    wanted = F.lit(False)
    for version, held in parts.items():
        wanted = wanted | ((F.col("v") == F.lit(version)) & F.col("part").isin(held))
    if not versions:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(StructType(schema.fields + folders.fields))
            .parquet(f"{state_dir}/{table}").filter(wanted).select(*schema.names))


def _write_parts(rows: DataFrame, state_dir: str, table: str, version: int) -> None:
    """Store rows by their ``part``."""
    (rows.write.mode("overwrite").option("compression", "zstd").partitionBy("part")
     .parquet(f"{state_dir}/{table}/v={version}"))


def _gathered(rows: DataFrame) -> DataFrame:
    """Rows brought together by ``part``, large parts in several tasks."""
    return rows.hint("rebalance", "part")


def _part_owners(current: DataFrame, dims: LedgerSources, id_run: int, rules: LedgerRules) -> DataFrame:
    """The earliest successful transaction of each owner in each part, found by way of their plans."""
    pairs = (successful_transactions(current, rules)
             .groupBy(_part("id", id_run), "plan_id", "investment_plan_id").agg(F.min("created_at").alias("pair_first")))
    return (resolve_pairs(pairs, dims).filter(F.col("owner_id").isNotNull())
            .groupBy("part", F.col("owner_id").alias("user_id")).agg(F.min("pair_first").alias("first_transaction_date")))


def apply_batch(spark: SparkSession, state_dir: str, batch: DataFrame, batch_name: str,
                dims: LedgerSources, rules: LedgerRules = DEFAULT_RULES, id_run: int = ID_RUN) -> int:
    """Merge one batch; returns the version in force afterwards.

    ``id_run`` counts for the first batch of a folder; later ones keep it.
    """
    done = _commits(spark, state_dir).agg(
        F.max("version").alias("version"), F.max("id_run").alias("id_run"),
        F.max(F.col("batch_name") == F.lit(batch_name)).alias("applied")).first()
    version, id_run = done["version"] or 0, done["id_run"] or id_run
    if done["applied"]:
        return version
    new = version + 1
    incoming = batch.select(*TRANSACTIONS.names).filter(F.col("id").isNotNull())
    touched = [r["part"] for r in incoming.select(_part("id", id_run)).distinct().collect()]
    if touched:
        versions = _versions(spark, state_dir)
        held = _read_parts(spark, state_dir, "transactions", {p: versions[p] for p in touched if p in versions})
        _write_parts(latest_versions(held.unionByName(incoming), id_run).select("*", _part("id", id_run)),
                     state_dir, "transactions", new)
        current = _read_parts(spark, state_dir, "transactions", dict.fromkeys(touched, new))
        resolved = (resolve_plans_via_pairs(dims.with_transactions(current), rules, with_users=True)
                    .withColumn("first_transaction_date", F.lit(None).cast("timestamp")))
        _write_parts(_gathered(ledger_of_resolved(resolved, rules)
                               .select(*_STORED["ledger"].names, _part("transaction_id", id_run))), state_dir, "ledger", new)
        _write_parts(_gathered(_part_owners(current, dims, id_run, rules)), state_dir, "owners", new)
    (spark.createDataFrame([(batch_name, new, id_run, part) for part in touched or [None]], _COMMIT)
     .coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/commits/v={new}"))
    return new


def read_upserted_ledger(spark: SparkSession, state_dir: str,
                         rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """The ledger table after all committed batches."""
    if _commits(spark, state_dir).isEmpty():
        raise ValueError(f"no batch has been applied under {state_dir}")
    versions = _versions(spark, state_dir)
    first_dates = (_read_parts(spark, state_dir, "owners", versions)
                   .groupBy("user_id").agg(F.min("first_transaction_date").alias("first_transaction_date")))
    return attach_first_dates(_read_parts(spark, state_dir, "ledger", versions), first_dates,
                              UPSERT_LEDGER_COLUMNS, rules)


def recording_period_batches(transactions: DataFrame) -> list[tuple[str, DataFrame]]:
    """Replay a transaction table as batches by recording year, in order.

    Rows without ``updated_at`` form the first batch. Only the distinct
    years travel to the driver; each batch is a range of ``updated_at``, which
    the scan can use to skip files and row groups.
    """
    recorded = F.col("updated_at")
    years = sorted(r[0] for r in transactions.select(F.year(recorded)).distinct().collect() if r[0] is not None)
    batches = [("recorded-unknown", transactions.filter(recorded.isNull()))]
    for y in years:
        start, end = (F.lit(dt.datetime(n, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp") for n in (y, y + 1))
        batches.append((f"recorded-{y}", transactions.filter((recorded >= start) & (recorded < end))))
    return batches
