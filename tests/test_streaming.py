"""Streaming jobs reach the batch result, also across a stop and a replayed batch."""

import os
import shutil
import time

import pyarrow.parquet as pq
import pytest

from tallyspark.operators.analytics import ledger_totals_by_type
from tallyspark.operators.ledger import processed_ledger
from tallyspark.sources.tables import load_ledger_sources


def _land(tables_dir, landing, parts=4):
    """Split the transaction table, in stored order, into files that arrive one by one."""
    table = pq.read_table(os.path.join(tables_dir, "wallet_transactions.parquet"))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return paths


@pytest.fixture
def feed(data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    files = _land(tables, staged)
    return tables, staged, landing, files


def _arrive(files, landing, upto):
    for f in files[:upto]:
        target = os.path.join(landing, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rows_without_plan_and_of_one_busy_plan_are_spread(spark, data_root):
    """Mostly planless rows and one hot plan give the batch ledger, from many tasks."""
    from pyspark.sql import functions as F

    from tallyspark.operators.extract import resolve_rows
    from tallyspark.operators.ledger import ledger_of_resolved

    dims = load_ledger_sources(spark, os.path.join(data_root, "sf0.001"))
    kind = F.pmod(F.xxhash64("id"), F.lit(10))
    hot = dims.savings_plans.agg(F.min("id")).first()[0]
    t = dims.transactions.withColumns({
        "plan_id": F.when(kind < 6, None).when(kind < 9, F.lit(hot)).otherwise(F.col("plan_id")),
        "investment_plan_id": F.when(kind < 9, None).otherwise(F.col("investment_plan_id"))})
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        resolved = resolve_rows(t, dims)
        rows = [r["count"] for r in resolved.groupBy(F.spark_partition_id()).count().collect()]
        assert len(rows) > 4 and max(rows) < sum(rows) / 2
        _same(ledger_of_resolved(resolved),
              processed_ledger(dims.with_transactions(t)).drop("first_transaction_date"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
