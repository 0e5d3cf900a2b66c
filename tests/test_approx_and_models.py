"""Approximate reports against exact counts, and held-out checks of the models."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import analytics as A
from tallyspark.operators import audit as AU
from tallyspark.operators.ledger import processed_ledger
from tallyspark.sources.tables import load_ledger_sources


@pytest.fixture(scope="module")
def sources(spark, data_root):
    return load_ledger_sources(spark, os.path.join(data_root, "sf0.01"))


@pytest.fixture(scope="module")
def ledger(sources):
    return processed_ledger(sources).cache()


def test_approx_distinct_customers(spark, ledger):
    approx = {r.month: r.approx_customers for r in A.approx_distinct_customers_by_month(ledger).collect()}
    exact = {r.month: r.n for r in ledger.filter(F.col("transaction_cohort").isNotNull())
             .groupBy(F.col("transaction_cohort").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        if n <= 100:
            assert approx[month] == n
        assert abs(approx[month] - n) <= 0.05 * n


def test_approx_distinct_is_exact_for_small_groups(spark):
    rows = [(g, f"customer-{g}-{i}") for g in range(1, 101) for i in range(g)]
    df = spark.createDataFrame(rows, "g int, customer_id string") \
              .withColumn("transaction_cohort", F.col("g").cast("string"))
    got = {r.month: r.approx_customers for r in A.approx_distinct_customers_by_month(df).collect()}
    assert all(got[str(g)] == g for g in range(1, 101))


def test_approx_quantiles_within_rank_error(ledger):
    deps = (ledger.filter((F.col("transaction_type") == "deposit") & F.col("transaction_cohort").isNotNull())
            .groupBy("transaction_cohort").agg(F.sort_array(F.collect_list(F.col("ghs_amount").cast("double")))
                                               .alias("vals")).collect())
    values = {r.transaction_cohort: r.vals for r in deps}
    for r in A.approx_deposit_quantiles(ledger).collect():
        vals = values[r.month]
        n = len(vals)
        assert r.deposit_count == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_hitter_plans(sources):
    exact = AU.plan_activity(sources.transactions).collect()
    n = AU.successful_transactions(sources.transactions).count()
    got = {(r.plan_kind, r.plan_id): r.approx_count for r in AU.heavy_hitter_plans(sources.transactions).collect()}
    for r in exact:
        key = (r.plan_kind, r.plan_id)
        if r.row_count >= 0.01 * n:
            assert key in got and abs(got[key] - r.row_count) <= 0.005 * n
        if r.row_count < 0.005 * n:
            assert key not in got


def test_nearest_rank_percentiles_brute_force(spark):
    import random
    from tallyspark.operators.ranks import nearest_rank_percentiles
    rng = random.Random(11)
    # Made-up groups: one holds most rows, values repeat, one group has a single value.
    rows = ([("big", rng.randint(0, 50)) for _ in range(3000)]
            + [("small", rng.randint(-5, 5)) for _ in range(37)] + [("one", 42)])
    df = spark.createDataFrame(rows, "g string, v int").repartition(5)
    # Keep every range slice, as on a large table, so the big group spans
    # several slices instead of being coalesced into one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.g: r for r in nearest_rank_percentiles(
            df, "g", "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99, "top": 1.0}).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for g in ("big", "small", "one"):
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99), ("top", 1.0)):
            rank = -(-int(q * 100) * n // 100)
            assert got[g][name] == vals[rank - 1], (g, name)
        assert got[g].n == n
