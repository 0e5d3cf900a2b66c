"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import pandas as pd


def _cell(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, float) and math.isnan(value):
        return "NULL"
    if value is pd.NaT or (not isinstance(value, (str, bytes, list, dict)) and pd.isna(value)):
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return f"ts:{ts.value // 1000}"
    if isinstance(value, dt.date):
        return f"d:{value.isoformat()}"
    if isinstance(value, decimal.Decimal):
        return f"n:{int(value)}" if value == int(value) else f"n:{value.normalize():f}"
    if isinstance(value, (int, float)) or hasattr(value, "item"):
        num = float(value)
        if num == int(num) and abs(num) < 2**53:
            return f"n:{int(num)}"
        return f"n:{num:.9g}"
    return f"s:{value}"


def rows_of(pdf: pd.DataFrame) -> Counter:
    """Multiset of canonical rows of a pandas frame."""
    records = pdf.astype(object).itertuples(index=False, name=None)
    return Counter(tuple(_cell(v) for v in rec) for rec in records)


def spark_rows(df) -> Counter:
    return Counter(tuple(_cell(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    cur = con.execute(sql)
    return Counter(tuple(_cell(v) for v in row) for row in cur.fetchall())


def assert_same_rows(actual: Counter, expected: Counter, limit: int = 5) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())} rows e.g. {list(missing)[:limit]}; "
        f"extra {sum(extra.values())} rows e.g. {list(extra)[:limit]}")
