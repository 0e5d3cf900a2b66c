"""Looking back, histories, lookalikes and joined streams against plain Python.

All names and dates here are made up for the tests.
"""

import datetime as dt
import os
import random
import shutil
import time

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, spark_rows
from tallyspark.operators.closing import close_books, month_end_report, read_books, with_booking_month
from tallyspark.operators.ledger import processed_ledger
from tallyspark.operators.lookalikes import duplicate_customers
from tallyspark.operators.timelines import (
    deposit_holding_time, known_transactions, rate_at_transaction, transaction_versions, write_history,
)
from tallyspark.schemas import INVESTMENT_PLANS, TRANSACTIONS, USERS
from tallyspark.session import prepare_session
from tallyspark.sources.tables import load_ledger_sources

DAY = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def after(**span):
    return DAY + dt.timedelta(**span)


@pytest.fixture
def many_slices(spark):
    """Keep every slice apart, as on a large table, so that one group spans several."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_rates_come_from_the_latest_earlier_row(spark):
    rows = [(1, 10.0, 0), (2, None, 0), (3, 12.0, 0), (4, float("nan"), 5), (5, 9.0, 7), (6, None, None), (7, 8.0, None),
            (8, None, -1), (9, None, 7), (None, None, 9)]
    df = spark.createDataFrame(
        [(i, "success", None, None, None, None, None if h is None else after(hours=h), None, None, None, rate)
         for i, rate, h in rows] + [(99, "failed", None, None, None, None, after(hours=4), None, None, None, 1.0)], TRANSACTIONS)
    got = {r.transaction_id: (r.exchange_rate, r.filled, r.rate_date is None) for r in rate_at_transaction(df).collect()}
    assert got == {1: (10.0, False, False), 2: (12.0, True, False), 3: (12.0, False, False), 4: (12.0, True, False),
                   5: (9.0, False, False), 6: (None, False, True), 7: (8.0, False, True), 8: (None, False, True),
                   9: (9.0, True, False), None: (9.0, True, False)}


def test_holding_time_of_overdrawn_and_partly_used_deposits(spark, many_slices):
    flows = [("7", 0, "100.00"), ("7", 10, "-30.00"), ("7", 20, "50.00"), ("7", 30, "-100.00"),
             ("8", 0, "-5.00"), ("8", 4, "10.00"), ("9", 1, "-3.00"), ("unknown", 1, "3.00")]
    ledger = (spark.createDataFrame(flows, "customer_id string, day int, flow string")
              .select("customer_id", F.lit("2024-03").alias("transaction_cohort"),
                      (F.lit(DAY) + F.make_dt_interval("day")).alias("transaction_date"),
                      F.col("flow").cast("decimal(18,2)").alias("ghs_cash_flow")))
    [row] = deposit_holding_time(ledger).collect()
    # 30 for 10 days, 70 for 30 days, 30 of the second deposit for 10 days, and 5 taken out before they came in.
    assert (row.month, float(row.ghs_in), float(row.ghs_out)) == ("2024-03", 160, 135)
    assert row.average_days == pytest.approx((30 * 10 + 70 * 30 + 30 * 10) / 135)


def test_past_states_can_be_looked_up(spark, scratch):
    rng = random.Random(9)
    rows = [(rng.randrange(40), rng.choice(["success", "pending"]), None, None, None, None, after(days=rng.randrange(20)),
             rng.choice([None, *[after(days=d) for d in range(20, 900, 40)]]), None, None, None) for _ in range(300)]
    df = spark.createDataFrame([*rows, rows[0], (None, *rows[0][1:])], TRANSACTIONS)
    folder = os.path.join(scratch, "history")
    write_history(transaction_versions(df), folder)
    history = spark.read.parquet(folder)
    early = dt.datetime.min.replace(tzinfo=dt.timezone.utc)
    for made, known in [(10, 20), (19, 350), (19, 10), (3, 2000)]:
        got = known_transactions(history, after(days=made), after(days=known)).select("id", "status", "created_at").collect()
        want = set()
        for i in {r[0] for r in rows}:
            recorded = [(r[7] or early, r) for r in rows if r[0] == i and (r[7] or early) <= after(days=known)]
            latest = max((t for t, _ in recorded), default=None)
            want |= {(i, r[1], r[6]) for t, r in recorded if t == latest and r[6] <= after(days=made)}
        assert {(r.id, r.status, r.created_at.astimezone(dt.timezone.utc)) for r in got} == want


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most_edits", [1, 2])
def test_lookalikes_match_every_pair_compared(spark, most_edits):
    rng = random.Random(1)
    names = [("".join(rng.choice("ab") for _ in range(rng.randint(1, 5))), "".join(rng.choice("abc") for _ in range(3)))
             for _ in range(120)]
    clean = {i: f"{a} {b}" for i, (a, b) in enumerate(names)}
    raw = {i: (f" {a.upper()}", b.replace("a", "á") + "  ") for i, (a, b) in enumerate(names)}
    raw |= {500: (None, "aaa"), 501: (" ", "aaa"), 502: ("x" * 700, "y")}
    users = spark.createDataFrame([(i, a, b, None, None, None) for i, (a, b) in raw.items()], USERS)
    want = {}
    for i, a in clean.items():
        near = sorted((d, j) for j, b in clean.items() if i != j and (d := edits(a, b)) <= most_edits)
        if near:
            want[i] = (len(near), near[0][1], near[0][0])
    got = {r.user_id: (r.lookalikes, r.closest_user_id, r.distance) for r in duplicate_customers(users, most_edits).collect()}
    assert got == want


def test_closed_months_stay_as_they_are(spark, data_root, scratch):
    prepare_session(spark)
    sources = load_ledger_sources(spark, os.path.join(data_root, "sf0.001"))
    books = os.path.join(scratch, "books")
    files = lambda: {os.path.join(top, f) for top, _, names in os.walk(books) for f in names if f.startswith("part-")}
    until = F.lit(dt.datetime(2024, 9, 10, tzinfo=dt.timezone.utc))
    known = sources.with_transactions(sources.transactions.where(F.col("updated_at") < until))
    close_books(processed_ledger(known, with_recorded=True), books)
    first_files, first = files(), spark_rows(month_end_report(read_books(spark, books)).where("booking_month < '2024-09'"))
    close_books(processed_ledger(sources, with_recorded=True), books)
    added = {f.split("booking_month=")[1][:7] for f in files() - first_files}
    assert first_files <= files() and min(added) == "2024-09"
    report = month_end_report(read_books(spark, books))
    assert spark_rows(report.where("booking_month < '2024-09'")) == first
    assert_same_rows(spark_rows(report), spark_rows(month_end_report(with_booking_month(processed_ledger(sources, with_recorded=True)))))
