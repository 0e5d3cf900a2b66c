"""Running totals along an order without gathering a group in one task.

A window partitioned by customer puts every row of a customer in one task;
the pooled account or the ``unknown`` customer can hold a third of all
rows. Instead:

1. rows are range-partitioned on (group, order), so a hot group is spread
   over many tasks in order, and rows with equal keys share a slice;
2. each task computes running totals within its slice, per group;
3. the slice totals (at most one row per slice and group) give each
   slice's offset: the sum of the group's earlier slices;
4. a row's running total is its slice offset plus its running total within
   the slice.

Rows with equal (group, order) keys are peers and share the total that
includes all of them, as in SQL's default RANGE frame. The sliced rows are
checkpointed once to the shared checkpoint folder, so the running sums and
the slice totals read the same slice id for every row, whatever tasks are
recomputed, and the input is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_root


def running_totals(rows: DataFrame, group: list[str], order: list[str],
                   values: dict[str, str]) -> DataFrame:
    """``rows`` with, per ``name: column`` of ``values``, the running sum of
    ``column`` over the group's rows up to and including the row's peers.

    The group travels as one struct key: a struct is never NULL and struct
    equality treats NULL fields as equal, so NULL groups are kept, and the
    final join is on exactly the keys the slice window is partitioned by, so
    only the small offset table is shuffled for it.
    """
    checkpoint_root(rows.sparkSession)
    keyed = rows.withColumn("_group", F.struct(*group))
    ranged = (keyed.repartitionByRange("_group", *order)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    within = Window.partitionBy("_slice", "_group").orderBy(*order)
    ranged = ranged.withColumns({f"_in_{name}": F.sum(col).over(within) for name, col in values.items()})
    slices = ranged.groupBy("_slice", "_group").agg(
        *[F.sum(col).alias(f"_slice_{name}") for name, col in values.items()])
    before = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        "_slice", "_group",
        *[F.sum(f"_slice_{name}").over(before).alias(f"_before_{name}") for name in values])
    joined = ranged.join(offsets, ["_slice", "_group"], "inner")

    def total(name: str):
        # NULL only when every value so far is NULL, as a plain running sum.
        b, i = F.col(f"_before_{name}"), F.col(f"_in_{name}")
        return F.coalesce(b + i, b, i).alias(name)

    return joined.select(*rows.columns, *[total(name) for name in values])
