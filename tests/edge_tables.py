"""A small hand-built set of source tables with the awkward cases of the ledger.

All names, ids and amounts are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from tallyspark import schemas
from tallyspark.sources.tables import LedgerSources


def ts(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def d(x):
    return None if x is None else Decimal(x)


ASSETS = [
    (1, "Risevest Real Estate", ts(2025, 1, 1)),
    (2, "Risevest Fixed Income", None),
    (3, "risevest fixed income", ts(2026, 1, 1)),
    (4, "Risevest Fixed Income", ts(2026, 1, 1)),
]
INVESTMENT_PLANS = [
    (10, 100, 1, "investment", ts(2030, 1, 1), ts(2023, 1, 1)),
    (11, 101, 2, None, ts(2030, 1, 1), ts(2023, 1, 1)),
    (12, None, 3, "fixed investment", None, ts(2023, 1, 1)),
    (13, 102, 4, "Investment ", ts(2026, 6, 1), ts(2023, 1, 1)),
    (14, 999, 1, "investment", ts(2026, 6, 1), ts(2023, 1, 1)),
]
SAVINGS_PLANS = [
    (20, 100, "savings", "rainy day", ts(2023, 1, 1)),
    (21, None, "goal", None, ts(2023, 1, 1)),
    (22, 101, "Savings-Investment", "école", ts(2023, 1, 1)),
]
USERS = [
    (100, "Ama", "Mensah", ts(2022, 7, 15), ts(2022, 8, 1), '{"kyc_completed": true}'),
    (101, None, "Owusu", ts(2022, 9, 1), None, '{"kyc_completed": "true"}'),
    (102, " Kofi ", "Boateng", ts(2023, 2, 1), ts(2023, 1, 20), '{"profile": {"kyc_completed": true}}'),
]
_MAINT_NESTED = '{"note": {"detail": "MONTHLY maintenance FEE deduction"}}'
TRANSACTIONS = [
    # id, status, tx_type, metadata, plan_id, investment_plan_id, created_at, updated_at, amount, usd, rate
    (1, "success", "withdrawal", "{}", None, 10, ts(2024, 6, 1), ts(2024, 6, 1), d("1.00"), d("0.20"), 12.0),
    (2, "success", "withdrawal", "{}", None, 10, ts(2025, 1, 1), ts(2025, 1, 1), d("10.00"), d("1.00"), 12.0),
    (3, "success", "withdrawal", None, None, 10, None, ts(2024, 1, 1), d("1.40"), None, 12.0),
    (4, "success", "withdrawal", "{}", None, 11, ts(2024, 6, 1), ts(2024, 6, 1), d("4.60"), d("0.40"), 12.0),
    (5, "success", "withdrawal", "{}", None, 12, ts(2024, 6, 1), ts(2024, 6, 1), d("13.80"), d("1.10"), 12.0),
    (6, "success", "withdrawal", _MAINT_NESTED, None, 13, ts(2024, 6, 2), ts(2024, 6, 2), d("7.00"), d("0.50"), 14.0),
    (7, "SUCCESS", "deposit", "{}", 20, None, ts(2024, 6, 3), ts(2024, 6, 3), d("99.00"), d("8.00"), 12.0),
    (8, "success", "deposit", "{}", 20, 11, ts(2024, 6, 4), ts(2024, 6, 4), d("50.00"), d("4.00"), 12.5),
    (9, "success", "deposit", "{}", 21, 13, ts(2024, 7, 4), ts(2024, 7, 4), d("30.00"), d("2.00"), 15.0),
    (None, "success", "deposit", "{}", 20, None, ts(2023, 1, 1), ts(2023, 1, 1), d("5.00"), d("0.40"), 12.0),
    (11, "success", "deposit", "{}", None, 14, ts(2024, 8, 1), ts(2024, 8, 1), d("20.00"), d("1.60"), 12.5),
    (12, "success", "internal_transfer", "{}", 22, None, ts(2024, 8, 2), ts(2024, 8, 2), d("3.00"), d("0.25"), 12.0),
    (13, "success", "Deposit", "{}", 20, None, ts(2024, 8, 3), ts(2024, 8, 3), d("8.00"), d("0.60"), 13.0),
    (14, "success", "withdrawal", "{}", 20, None, ts(2024, 8, 4), ts(2024, 8, 4), d("-5.00"), d("-0.40"), 12.5),
    (15, "success", "deposit", '{"d": "Monthly  maintenance fee deduction"}', 20, None,
     ts(2024, 8, 5), ts(2024, 8, 5), d("2.00"), d("0.15"), 13.3),
    (16, "success", "deposit", '{"d": "monthly maintenance-fee deduction"}', 20, None,
     ts(2024, 8, 6), ts(2024, 8, 6), d("2.50"), d("0.20"), 12.5),
    (17, "success", None, "{}", 20, None, ts(2024, 8, 7), ts(2024, 8, 7), d("1.00"), d("0.08"), 12.5),
    (18, "success", "deposit", "{}", 20, None, ts(2024, 8, 8), ts(2024, 8, 8), None, d("0.50"), float("nan")),
    (1, "success", "withdrawal", "{}", None, 10, ts(2024, 6, 1), ts(2024, 6, 1), d("1.00"), d("0.20"), 12.0),
    (20, "success", "deposit", "{}", 20, None, ts(2024, 12, 30, 12), ts(2024, 12, 30, 12), d("40.00"), d("3.00"), 14.0),
]


def edge_sources(spark) -> LedgerSources:
    return LedgerSources(
        transactions=spark.createDataFrame(TRANSACTIONS, schemas.TRANSACTIONS),
        savings_plans=spark.createDataFrame(SAVINGS_PLANS, schemas.SAVINGS_PLANS),
        investment_plans=spark.createDataFrame(INVESTMENT_PLANS, schemas.INVESTMENT_PLANS),
        users=spark.createDataFrame(USERS, schemas.USERS),
        assets=spark.createDataFrame(ASSETS, schemas.ASSETS),
    )
