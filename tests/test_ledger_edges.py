"""The ledger stages on hand-built rows covering each awkward rule."""

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from edge_tables import edge_sources
from tallyspark.operators.customers import kyc_verified
from tallyspark.operators.clean import clean_transactions
from tallyspark.operators.extract import extract_transactions
from tallyspark.operators.ledger import processed_ledger
from tallyspark.operators.reports import cohort_report, summary_report
from tallyspark.functions.columns import percentage_fee
from tallyspark.sources.tables import load_ledger_sources

EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module")
def ledger(spark):
    rows = processed_ledger(edge_sources(spark)).collect()
    return rows


def _by_id(rows, tid, kind=None):
    return [r for r in rows if r.transaction_id == tid and (kind is None or r.transaction_type == kind)]


def test_row_counts(spark, ledger):
    src = edge_sources(spark)
    assert extract_transactions(src).count() == 19
    assert clean_transactions(extract_transactions(src)).count() == 18
    assert len(ledger) == 18 + 3
    assert Counter(r.transaction_type for r in ledger)["breakage_fee"] == 3


def test_fee_rows_and_flags(ledger):
    fees = _by_id(ledger, 1, "breakage_fee")
    assert len(fees) == 2
    assert all(f.ghs_amount == Decimal("0.02") and f.usd_amount == Decimal("0.01") for f in fees)
    assert all(f.breakage_fee_applied is True for f in fees)
    assert all(w.breakage_fee_applied is None for w in _by_id(ledger, 1, "withdrawal"))
    undated = _by_id(ledger, 3, "breakage_fee")[0]
    assert (undated.ghs_amount, undated.usd_amount) == (Decimal("0.03"), Decimal("0.00"))
    assert _by_id(ledger, 3, "withdrawal")[0].transaction_date == EPOCH
    for tid in (2, 4, 5, 6):
        assert not _by_id(ledger, tid, "breakage_fee")
        assert all(r.breakage_fee_applied is False for r in _by_id(ledger, tid))


def test_maintenance_phrase(ledger):
    assert _by_id(ledger, 6)[0].transaction_type == "maintenance_fee"
    assert _by_id(ledger, 6)[0].ghs_cash_flow == Decimal("-7.00")
    assert _by_id(ledger, 15)[0].transaction_type == "deposit"
    assert _by_id(ledger, 16)[0].transaction_type == "deposit"


def test_owner_and_type_precedence(ledger):
    r8 = _by_id(ledger, 8)[0]
    assert (r8.customer_id, r8.investment_type) == ("100", "unknown")
    r9 = _by_id(ledger, 9)[0]
    assert (r9.customer_id, r9.investment_type, r9.customer_name) == ("102", "Investment ", " Kofi  Boateng")
    r11 = _by_id(ledger, 11)[0]
    assert (r11.customer_id, r11.customer_name, r11.first_transaction_date) == ("unknown", "unknown", EPOCH)
    assert _by_id(ledger, 12)[0].customer_name == "unknown"


def test_first_transaction_counts_rows_without_id(ledger):
    assert _by_id(ledger, 8)[0].first_transaction_date == dt.datetime(2023, 1, 1)


def test_cash_flows_and_labels(ledger):
    assert _by_id(ledger, 13)[0].ghs_cash_flow == Decimal("0.00")
    assert _by_id(ledger, 14)[0].ghs_cash_flow == Decimal("5.00")
    assert _by_id(ledger, 12)[0].funding_source == "Flex Dollar"
    assert _by_id(ledger, 12)[0].ghs_cash_flow == Decimal("0.00")
    r17 = _by_id(ledger, 17)[0]
    assert (r17.transaction_type, r17.ghs_cash_flow) == ("unknown", Decimal("0.00"))
    r18 = _by_id(ledger, 18)[0]
    assert r18.exchange_rate is None and r18.ghs_amount == Decimal("0.00")


def test_iso_week_and_calendar_month(ledger):
    r = _by_id(ledger, 20)[0]
    assert (r.transaction_cohort, r.week_number) == ("2024-12", 1)
    assert _by_id(ledger, 3, "withdrawal")[0].transaction_cohort is None


def test_summary_laws(spark):
    led = processed_ledger(edge_sources(spark))
    s = summary_report(led, "2025-01-01 00:00:00").first()
    for cur in ("GHS", "USD"):
        net = (s[f"Total_{cur}_Deposits"] - s[f"Total_{cur}_Withdrawals"]
               - s[f"Total_{cur}_Breakage_fees"] - s[f"Total_{cur}_Maintenance_fees"])
        assert s[f"Net_{cur}_Cash_Flow"] == net
        assert s[f"{cur}_Deposit_via_mobile money"] == s[f"Total_{cur}_Deposits"]
    assert s["Breakage_Fees_Count"] == 3
    assert s["Report_Generation_Date"] == "2025-01-01 00:00:00"
    cohorts = cohort_report(led).collect()
    assert [c.Transaction_Cohort for c in cohorts] == sorted(c.Transaction_Cohort for c in cohorts)
    dated = led.filter((F.col("transaction_type") == "deposit") & F.col("transaction_cohort").isNotNull())
    assert sum(c.Total_Deposit_Amount for c in cohorts) == dated.agg(F.sum("ghs_amount")).first()[0]


def test_empty_ledger_reports_zeros(spark):
    led = processed_ledger(edge_sources(spark)).limit(0)
    s = summary_report(led).first()
    assert s["Total_Transactions"] == 0 and s["Net_GHS_Cash_Flow"] == 0
    assert cohort_report(led).count() == 0


def test_fee_rounding_matches_numpy(spark):
    rng = np.random.default_rng(3)
    cents = np.concatenate([np.arange(0, 2001), rng.integers(0, 10_000_000, 20_000)])
    amounts = [Decimal(int(c)) / 100 for c in cents]
    df = spark.createDataFrame([(a,) for a in amounts], "amount decimal(18,2)")
    got = [r[0] for r in df.select(percentage_fee(F.col("amount"), 0.025, "decimal(18,2)")).collect()]
    expected_np = [Decimal(repr(float(x))).quantize(Decimal("0.01")) for x in np.round(cents / 100 * 0.025, 2)]
    assert got == expected_np
    examples = {"0.20": "0.01", "1.00": "0.02", "1.40": "0.03", "4.60": "0.12", "13.80": "0.34", "0.00": "0.00"}
    for amount, fee in examples.items():
        assert got[int(Decimal(amount) * 100)] == Decimal(fee)


def test_text_typed_extract_is_coerced(spark):
    """An extract whose timestamps and numbers arrive as text, as from a CSV source."""
    from tallyspark.operators.clean import coerce_types
    from tallyspark.schemas import EXTRACT_COLUMNS
    ext = extract_transactions(edge_sources(spark))
    as_text = ext.select(*[F.col(c).cast("string").alias(c) for c in EXTRACT_COLUMNS])
    typed = coerce_types(as_text)
    assert dict(typed.dtypes)["ghs_amount"] == "decimal(18,2)"
    assert dict(typed.dtypes)["transaction_date"] == "timestamp"
    cleaned_text, cleaned = clean_transactions(as_text), clean_transactions(ext)
    assert cleaned_text.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(cleaned_text).count() == 0
    # Made-up bad values: they become NULL instead of failing.
    bad = spark.createDataFrame(
        [("not a date", "12.0", "NaN", "inf", "abc"), ("2024-03-01 10:00:00+02:00", "7", "1.5", "2.25", "3.10")],
        "transaction_date string, week_number string, exchange_rate string, ghs_amount string, usd_amount string")
    rows = coerce_types(bad).collect()
    assert rows[0].transaction_date is None and rows[0].week_number == 12
    assert rows[0].exchange_rate is None and rows[0].ghs_amount is None and rows[0].usd_amount is None
    assert rows[1].transaction_date == dt.datetime(2024, 3, 1, 8, 0)
    assert (rows[1].week_number, rows[1].exchange_rate, rows[1].ghs_amount) == (7, 1.5, Decimal("2.25"))


def test_cohort_report_needs_only_its_own_columns(spark):
    led = processed_ledger(edge_sources(spark))
    assert cohort_report(led.drop("kyc_cohort")).collect() == cohort_report(led).collect()
    with pytest.raises(AnalysisException):
        cohort_report(led.drop("ghs_amount"))


@pytest.mark.parametrize("metadata, verified", [
    ('{"kyc_completed": true}', True),
    (' {"kyc_completed": "true", "level": {"n": [1, 2]}} ', True),
    ("{'kyc_completed': true}", False),
    ('{"kyc_completed": true, "x": NaN}', False),
    ('{"kyc_completed": true} trailing', False),
    ('{"kyc_completed": true}, {}', False),
    ('{"user": {"kyc_completed": true}}', False),
    ("", False),
    (None, False),
])
def test_kyc_needs_well_formed_metadata(spark, metadata, verified):
    df = spark.createDataFrame([(metadata,)], "metadata string")
    assert df.select(kyc_verified(df["metadata"])).first()[0] is verified


def test_metadata_is_not_shuffled(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        execution = processed_ledger(load_ledger_sources(spark, f"{data_root}/sf0.001"))._jdf.queryExecution()
        plan = execution.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert shuffled and not [columns for columns in shuffled if "metadata" in columns]
