"""Audits against brute force, and plan shape of the main jobs."""

import math
import os

import pyarrow.parquet as pq
import pytest

from tallyspark.plans import audit_jobs, ledger_jobs, report_jobs
from tallyspark.sources.tables import SOURCE_TABLES

_ARROW_TO_SQL = {"int64": "bigint", "string": "string", "double": "double", "large_string": "string"}


def _sql_type(arrow_type) -> str:
    name = str(arrow_type)
    if name.startswith("timestamp"):
        return "timestamp"
    if name.startswith("decimal128"):
        return name.replace("decimal128", "decimal").replace(" ", "")
    return _ARROW_TO_SQL[name]


def test_column_types_match_files(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {(r.table_name, r.column_name): (r.ordinal, r.data_type)
           for r in audit_jobs.source_column_types(spark, folder).collect()}
    want = {}
    for t in SOURCE_TABLES:
        schema = pq.read_schema(os.path.join(folder, f"{t}.parquet"))
        for i, field in enumerate(schema, start=1):
            want[(t, field.name)] = (i, _sql_type(field.type))
    assert got == want


def test_null_profile_matches_brute_force(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {(r.table_name, r.column_name): (r.row_count, r.null_count, r.empty_count)
           for r in audit_jobs.column_null_profile(spark, folder).collect()}
    for t in SOURCE_TABLES:
        table = pq.read_table(os.path.join(folder, f"{t}.parquet")).to_pylist()
        for col in pq.read_schema(os.path.join(folder, f"{t}.parquet")).names:
            vals = [row[col] for row in table]
            nulls = sum(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals)
            empties = sum(isinstance(v, str) and v.strip(" \t\n\r\f\v") == "" for v in vals)
            assert got[(t, col)] == (len(vals), nulls, empties), (t, col)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [ledger_jobs.processed_ledger, ledger_jobs.deposit_cohort_report,
                                 report_jobs.customer_running_balance, report_jobs.monthly_net_cash_flow])
def test_plans_stay_in_the_jvm_without_cartesian_joins(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_status_filter_reaches_the_scan(spark, data_root):
    df = ledger_jobs.processed_ledger(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,success)]" in plan


def test_duplicate_versions_respect_null_positions_and_nan(spark):
    from tallyspark import schemas
    from tallyspark.operators.audit import duplicate_transaction_rows
    base = (7, "success", "deposit", "{}", None, 3, None, None, None, None, float("nan"))
    swapped = (7, "success", "deposit", "{}", 3, None, None, None, None, None, float("nan"))
    rows = [base, base, swapped, (8, "failed", None, None, None, None, None, None, None, None, float("nan")),
            (8, "failed", None, None, None, None, None, None, None, None, float("nan")),
            (None, "success", None, None, None, None, None, None, None, None, None),
            (None, "success", None, None, None, None, None, None, None, None, None),
            (9, "success", None, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, schemas.TRANSACTIONS)
    got = {r.id: (r.copies, r.distinct_versions) for r in duplicate_transaction_rows(df).collect()}
    assert got == {7: (3, 2), 8: (2, 1)}


def test_ledger_reads_the_transactions_twice_and_never_shuffles_metadata(spark, data_root, capsys):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        ledger = ledger_jobs.processed_ledger(spark, os.path.join(data_root, "sf0.001"))
        ledger.explain("formatted")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    nodes = capsys.readouterr().out.split("\n\n")
    scans = [n for n in nodes if "Location:" in n and "wallet_transactions" in n]
    shuffles = [n for n in nodes if ") Exchange\n" in n]
    assert len(scans) == 2 and any(") ReusedExchange" in n for n in nodes)
    assert shuffles and not any("metadata#" in n for n in shuffles)


def test_second_snapshot_replaces_the_first(spark, data_root, scratch):
    from tallyspark.plans.snapshot_jobs import database_snapshot
    from tallyspark.sources.jdbc import read_snapshot

    lake = os.path.join(scratch, "lake")
    for sf in ("sf0.01", "sf0.001"):
        database_snapshot(spark, os.path.join(data_root, sf), lake)
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "users.parquet"))
    got = read_snapshot(spark, lake, "users")
    assert got.exceptAll(source).count() == 0 and source.exceptAll(got).count() == 0
