"""Gapless numbers within groups, whatever a group's share of the rows."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps among the rows of equal ``group``.

    Each group is dealt into buckets by a hash of ``order``, as many as the
    square root of the row count, so neither a bucket nor the list of a
    group's buckets grows as fast as the table. Rows are numbered inside their
    bucket, after all rows of the buckets before. ``rows`` is read more than
    once and must be stored. ``order`` columns should tell rows apart.
    """
    buckets = isqrt(rows.count()) + 1
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before: Column = F.sum("_n").over(Window.partitionBy(group).orderBy("_bucket")) - F.col("_n")
    offsets = (dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
               .select(F.col(group).alias("_group"), F.col("_bucket").alias("_of"), before.alias("_before")))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return (dealt.withColumn("_place", place)
            .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_of")))
            .withColumn(name, F.col("_before") + F.col("_place"))
            .drop("_bucket", "_place", "_group", "_of", "_before"))
