"""Properties of the ledger over generated transaction tables (all values made up)."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edge_tables import edge_sources
from tallyspark import schemas
from tallyspark.operators.clean import clean_transactions
from tallyspark.operators.extract import extract_transactions
from tallyspark.operators.fees import early_withdrawals
from tallyspark.operators.ledger import ledger_from_extract
from tallyspark.operators.reports import cohort_report, summary_report

_STATUS = st.sampled_from(["success", "success", "success", "failed", "SUCCESS", None])
_TYPE = st.sampled_from(["deposit", "withdrawal", "internal_transfer", "charge", "Deposit", "", None])
_META = st.sampled_from(["{}", None, '{"x": "Monthly Maintenance Fee Deduction"}', '{"x": "monthly  maintenance"}'])
_TS = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2023, 1, 1), max_value=dt.datetime(2026, 12, 31),
                                        timezones=st.just(dt.timezone.utc)))
_AMOUNT = st.one_of(st.none(), st.integers(-500, 2_000_000).map(lambda c: Decimal(c) / 100))
_ROW = st.tuples(st.one_of(st.none(), st.integers(1, 40)), _STATUS, _TYPE, _META,
                 st.sampled_from([None, 20, 21, 22, 99]), st.sampled_from([None, 10, 11, 12, 13, 14, 98]),
                 _TS, _TS, _AMOUNT, _AMOUNT, st.sampled_from([None, 12.5, float("nan")]))


def _ledger_parts(spark, rows, partitions=None):
    base = edge_sources(spark)
    t = spark.createDataFrame(rows, schemas.TRANSACTIONS)
    if partitions:
        t = t.repartition(partitions)
    extract = extract_transactions(base.with_transactions(t))
    return extract, ledger_from_extract(extract)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(_ROW, min_size=0, max_size=40))
def test_ledger_laws(spark, rows):
    extract, ledger = _ledger_parts(spark, rows)
    cleaned = clean_transactions(extract)
    n_clean, n_early = cleaned.count(), early_withdrawals(cleaned).count()
    assert ledger.count() == n_clean + n_early
    assert ledger.filter(F.col("transaction_type") == "breakage_fee").count() >= n_early
    s = summary_report(ledger, "2025-01-01 00:00:00").first()
    for cur in ("GHS", "USD"):
        assert s[f"Net_{cur}_Cash_Flow"] == (s[f"Total_{cur}_Deposits"] - s[f"Total_{cur}_Withdrawals"]
                                             - s[f"Total_{cur}_Breakage_fees"] - s[f"Total_{cur}_Maintenance_fees"])
    dated = ledger.filter((F.col("transaction_type") == "deposit") & F.col("transaction_cohort").isNotNull())
    total = dated.agg(F.coalesce(F.sum("ghs_amount"), F.lit(0))).first()[0]
    assert sum((r.Total_Deposit_Amount for r in cohort_report(ledger).collect()), Decimal(0)) == total
    # Cleaning is idempotent on what it produces.
    again = clean_transactions(cleaned.drop("funding_source"))
    assert again.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(again).count() == 0


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(_ROW, min_size=1, max_size=40), partitions=st.integers(1, 7))
def test_partitioning_does_not_change_the_ledger(spark, rows, partitions):
    _, one = _ledger_parts(spark, rows, 1)
    _, many = _ledger_parts(spark, rows, partitions)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
