"""Samples of bounded size for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 40


def hash_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows chosen by a hash of ``key``, or all rows if there are no more.

    Rows are chosen where they are, so nothing is sorted or gathered, and the
    same table always gives the same sample.
    """
    count = rows.count()
    if count <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_SLOTS)) < int(_SLOTS * size / count))
