"""Attaching report-wide values to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global aggregate) to every row.

    Each value becomes a scalar subquery of the same plan, evaluated once;
    the input it shares with ``df`` is computed once too, through exchange
    reuse, instead of by a separate action that would run it twice. Pass
    only global aggregates, which have exactly one row.
    """
    return df.withColumns({c: one_row.select(c).scalar() for c in one_row.columns})
