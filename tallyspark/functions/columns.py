"""Scalar column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def customer_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; NULL if either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def metadata_mentions(metadata: Column, phrase: str) -> Column:
    """True when the metadata text contains ``phrase`` ignoring case.

    The JSON document is searched as plain text, so the phrase is found under
    any key or nesting. NULL metadata gives false.
    """
    return F.coalesce(F.lower(metadata).contains(phrase.lower()), F.lit(False))


def label_contains(label: Column, word: str) -> Column:
    """Case-insensitive substring test on a label; NULL gives false."""
    return F.coalesce(F.lower(label).contains(word.lower()), F.lit(False))


def month_label(ts: Column) -> Column:
    """Calendar month ``yyyy-MM`` of a timestamp in the session zone (UTC)."""
    return F.date_format(ts, "yyyy-MM")


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(ts)


def iso_week_year(ts: Column) -> Column:
    """Week-based year of the ISO week (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), ts).cast("int")


def month_index(label: Column) -> Column:
    """Months since year 0 of a ``yyyy-MM`` label, for month arithmetic."""
    return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int")


def percentage_fee(amount: Column, rate: float, money_type: str) -> Column:
    """``amount * rate`` rounded to cents half to even in binary doubles.

    The product is scaled by 100, rounded to the nearest integer with ties
    to even, and scaled back, which is how NumPy rounds to two places:
    1.00 gives 0.02, 0.20 gives 0.01 and 1.40 gives 0.03.
    """
    return (F.rint(amount.cast("double") * F.lit(rate) * F.lit(100.0)) / F.lit(100.0)).cast(money_type)


def round_half_even_2(value: Column) -> Column:
    """Round a double to two places the NumPy way (scale, rint, unscale)."""
    return F.rint(value * F.lit(100.0)) / F.lit(100.0)


def floor_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded toward negative infinity."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")


def lag_days(start: Column, end: Column) -> Column:
    """Time from ``start`` to ``end`` in days, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(_MICROS_PER_DAY))


def nan_to_null(value: Column) -> Column:
    """Treat NaN as missing."""
    return F.when(~F.isnan(value), value)


def sum_or_zero(value: Column, total_type: str) -> Column:
    """Sum that is 0 rather than NULL over no values, as a money total."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(total_type)


def coerce_timestamp(value: Column, source_type: str) -> Column:
    """A UTC timestamp from a timestamp, date or text value; unparsable text is NULL.

    Text without a zone is read as UTC (the session zone); text with an
    offset is converted to the instant it names.
    """
    if source_type in ("timestamp", "timestamp_ntz", "date"):
        return value.cast("timestamp")
    return F.coalesce(F.try_to_timestamp(F.trim(value.cast("string"))),
                      value.cast("string").try_cast("timestamp"))


def coerce_number(value: Column, target_type: str) -> Column:
    """A number of ``target_type`` from any value; unparsable, NaN and infinite values are NULL.

    Values go through double first, so text such as ``'12.0'`` becomes the
    integer 12.
    """
    as_double = value.try_cast("double")
    finite = F.when(~F.isnan(as_double) & (F.abs(as_double) != F.lit(float("inf"))), as_double)
    if target_type.startswith("decimal"):
        exact = value.try_cast(target_type)
        return F.when(finite.isNotNull(), F.coalesce(exact, finite.try_cast(target_type)))
    return finite.try_cast(target_type)
