"""Ledger upsert against a brute-force pick of current versions."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tallyspark.operators.ledger import processed_ledger
from tallyspark.schemas import TRANSACTIONS
from tallyspark.sources.tables import load_ledger_sources
from tallyspark.streaming.upsert import (
    UPSERT_LEDGER_COLUMNS, apply_batch, latest_versions, read_upserted_ledger,
    recording_period_batches,
)


def test_upsert_equals_ledger_of_current_versions(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    dims = load_ledger_sources(spark, tables)
    state = os.path.join(scratch, "upsert")
    batches = recording_period_batches(dims.transactions)
    for name, batch in batches:
        apply_batch(spark, state, batch, name, dims)
    version = apply_batch(spark, state, batches[-1][1], batches[-1][0], dims)
    assert version == len(batches)

    oldest = dt.datetime.min.replace(tzinfo=None)
    by_id = {}
    for row in dims.transactions.collect():
        if row["id"] is not None:
            by_id.setdefault(row["id"], []).append(row)
    current_rows, ambiguous = [], set()
    for tid, rows in by_id.items():
        key = [(r["updated_at"] or oldest) for r in rows]
        top = max(key)
        winners = {tuple(r) for r, k in zip(rows, key) if k == top}
        if len(winners) > 1:
            ambiguous.add(tid)
        current_rows.append(tuple(next(r for r, k in zip(rows, key) if k == top)))
    current = spark.createDataFrame(current_rows, TRANSACTIONS)
    expected = processed_ledger(dims.with_transactions(current)).select(*UPSERT_LEDGER_COLUMNS)
    got = read_upserted_ledger(spark, state)
    if ambiguous:
        keep = ~got["transaction_id"].isin(list(ambiguous))
        got, expected = got.filter(keep), expected.filter(~expected["transaction_id"].isin(list(ambiguous)))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.groupBy("transaction_id", "transaction_type").count().filter("count > 1").count() == 0


def test_incremental_batches_equal_full_rebuild(spark, data_root, scratch):
    """Later batches that move rows between owners, change their status and
    shift their dates give the same ledger as a rebuild over all versions."""
    tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        tables = os.path.join(data_root, "sf0.001")
    dims = load_ledger_sources(spark, tables)
    t = dims.transactions
    later = F.coalesce(F.col("updated_at"), F.lit(dt.datetime(2020, 1, 1))) + F.expr("INTERVAL 400 DAYS")
    pick = F.pmod(F.xxhash64("id"), F.lit(4))
    changes = t.filter(F.col("id").isNotNull()).withColumns({
        "updated_at": later,
        "status": F.when(pick == 0, F.lit("failed")).when(pick == 1, F.lit("success"))
                   .otherwise(F.col("status")),
        "created_at": F.when(pick == 2, F.col("created_at") - F.expr("INTERVAL 700 DAYS"))
                       .otherwise(F.col("created_at")),
        "plan_id": F.when(pick == 3, F.col("investment_plan_id")).otherwise(F.col("plan_id")),
    }).select(*t.columns)
    fresh = changes.filter(pick == 1).withColumn("id", -F.col("id"))
    state = os.path.join(scratch, "upsert-changes")
    for name, batch in [("base", t), ("changes", changes), ("fresh", fresh), ("changes", changes)]:
        apply_batch(spark, state, batch, name, dims)

    everything = t.unionByName(changes).unionByName(fresh)
    expected = processed_ledger(dims.with_transactions(latest_versions(everything))) \
        .select(*UPSERT_LEDGER_COLUMNS)
    got = read_upserted_ledger(spark, state)
    assert got.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_small_batch_writes_only_the_parts_it_touches(spark, data_root, scratch):
    dims = load_ledger_sources(spark, os.path.join(data_root, "sf0.001"))
    t = dims.transactions
    state = os.path.join(scratch, "upsert-parts")
    apply_batch(spark, state, t, "base", dims, id_run=100)
    one = t.filter(F.col("id").isNotNull()).limit(1).withColumn("status", F.lit("reversed")) \
        .withColumn("updated_at", F.lit(dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)))
    apply_batch(spark, state, one, "correction", dims)
    apply_batch(spark, state, t.limit(0), "empty", dims)

    def parts(version):
        return [f for f in os.listdir(os.path.join(state, "transactions", f"v={version}")) if f.startswith("part=")]

    assert len(parts(1)) > 5 and len(parts(2)) == 1
    expected = processed_ledger(dims.with_transactions(latest_versions(t.unionByName(one)))) \
        .select(*UPSERT_LEDGER_COLUMNS)
    got = read_upserted_ledger(spark, state)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_merging_moves_whole_rows_once(spark, capsys):
    rows = spark.createDataFrame([], TRANSACTIONS)
    latest_versions(rows.unionByName(rows), id_run=100).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
