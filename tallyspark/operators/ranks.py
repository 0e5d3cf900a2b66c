"""Exact nearest-rank percentiles without gathering a group in one task.

The percentile ``q`` of ``n`` ordered values is the value at position
``ceil(q * n)`` (positions from 1). To find it for every group at once:

1. values are counted per (group, value), combining map-side;
2. those counts are range-partitioned on (group, value), so even a group
   holding a third of all rows is spread over many tasks, in order;
3. each task computes running counts within its slice, and the slice
   totals (at most one row per task and group) give each slice's offset;
4. a value's positions are ``offset + running count`` minus its count plus
   one, up to ``offset + running count``; the percentile is the value whose
   positions cover the wanted rank.

No step holds more than one range slice, and the offset table has at most
one row per slice and group. The sliced counts are checkpointed once, so
every reader sees the same slice of every count, whatever is recomputed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_root


def nearest_rank_percentiles(values: DataFrame, group: str, value: str,
                             quantiles: dict[str, float]) -> DataFrame:
    """One row per group: ``n`` and, per name in ``quantiles``, the exact percentile.

    Ranks use exact rational arithmetic (``ceil(q * n)`` for the decimal
    fraction ``q``), so no floating-point rounding moves a rank.
    """
    counts = values.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    checkpoint_root(values.sparkSession)
    ranged = (counts.repartitionByRange(group, value)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    within = Window.partitionBy("_slice", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_run", F.sum("_c").over(within))
    slices = ranged.groupBy("_slice", group).agg(F.sum("_c").alias("_slice_rows"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_slice", group, "_slice_rows",
                           F.coalesce(F.sum("_slice_rows").over(before), F.lit(0)).alias("_offset"))
    sizes = slices.groupBy(group).agg(F.sum("_slice_rows").alias("n"))
    placed = (ranged.join(slices.drop("_slice_rows"), ["_slice", group])
              .withColumn("_last", F.col("_offset") + F.col("_run"))
              .withColumn("_first", F.col("_last") - F.col("_c") + F.lit(1))
              .join(sizes, group))
    picks = []
    for name, q in quantiles.items():
        frac = Fraction(str(q))
        rank = F.floor((F.col("n") * F.lit(frac.numerator) + F.lit(frac.denominator - 1))
                       / F.lit(frac.denominator))
        hit = (F.col("_first") <= rank) & (rank <= F.col("_last"))
        picks.append(F.max(F.when(hit, F.col(value))).alias(name))
    return placed.groupBy(group).agg(F.first("n").alias("n"), *picks)
