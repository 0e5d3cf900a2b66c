"""Connected components of links between records, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node ``a`` or ``b`` to the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it sees. The
    number of links never grows, and the number of passes grows with the
    logarithm of the longest chain, not with its length. Returns ``node`` and
    ``component`` for every node that has a link; links to oneself or with a
    null end are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.join(smallest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = (larger.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionAll(smallest.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
