"""Running totals over range slices equal a plain window running sum."""

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyspark.operators.running import running_totals


def _rows():
    rng = random.Random(11)
    rows = []
    # One hot group with most rows, so it spans many slices.
    for i in range(3000):
        rows.append(("hot", rng.randrange(400), i % 50, Decimal(rng.randrange(-500, 500)) / 100))
    for g in ["a", "b", "c"]:
        for i in range(60):
            rows.append((g, rng.randrange(40), i, Decimal(rng.randrange(-500, 500)) / 100))
    # Odd rows: repeated keys (peers), NULL values, a NULL group and NULL order keys.
    rows += [("a", 5, 7, Decimal("1.25"))] * 3
    rows += [("b", 3, 1, None), ("b", 0, 0, None), ("c", None, 2, Decimal("2.00"))]
    rows += [(None, 1, 1, Decimal("3.00")), (None, 2, 1, Decimal("4.00")), (None, 2, 1, None)]
    rows += [("only_null", 1, 1, None), ("only_null", 2, 1, None)]
    return rows


def test_running_totals_match_a_plain_window(spark):
    df = spark.createDataFrame(_rows(), "g string, t int, k int, v decimal(18,2)")
    # Keep all 24 range slices, as on a large table, instead of letting AQE
    # coalesce this small input into one partition.
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = running_totals(df, ["g"], ["t", "k"], {"total": "v"})
        plain = Window.partitionBy("g").orderBy("t", "k")
        want = df.withColumn("total", F.sum("v").over(plain))
        assert got.count() == df.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        hot_slices = (df.repartitionByRange("g", "t", "k").withColumn("s", F.spark_partition_id())
                      .filter(F.col("g") == "hot").select("s").distinct().count())
        assert hot_slices > 4
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
