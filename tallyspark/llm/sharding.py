"""Sharding documents by a k-d tree over their metadata.

The corpus is split in two again and again, each part along the metadata
dimension in which it is widest, at the median weighted by bytes, until parts
reach the target size. All parts of a level are split by the same queries, with
one row per part, so their number does not matter. Documents with equal texts count as one and stay
together, so a shard can be rewritten or dropped without leaving copies
elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.numbering import number_within
from tallyspark.session import checkpoint_root, remove_run_folder, run_folder

#: Bits of a coordinate; the search for a median settles ``STEP_BITS`` per pass.
COORDINATE_BITS = 48
STEP_BITS = 16
DIMENSIONS = ("language", "source", "length", "age")
#: A table of parts with more rows is joined without being sent to all tasks.
MOST_SENT = 1_000_000


def _coordinate(position: Column, spread: Column) -> Column:
    """A place in 0..1 as an integer; ties are spread by a hash, so any median can be met."""
    coarse = F.least(F.greatest((position * (1 << 20)).cast("long"), F.lit(0)), F.lit((1 << 20) - 1))
    return F.shiftleft(coarse, COORDINATE_BITS - 20) + F.pmod(spread, F.lit(1 << (COORDINATE_BITS - 20)))


def _text_groups(sized: DataFrame) -> DataFrame:
    """One row per different text with its total size and its place in each dimension.

    The first document of a group gives its language, source and age.
    """
    groups = sized.groupBy("text_key").agg(
        F.sum("size").alias("weight"), F.max("size").alias("bytes"), F.min("doc_id").alias("first"),
        F.min("lang").alias("lang"), F.min("source").alias("source"))
    ends = groups.agg(F.min("first").alias("low"), F.max("first").alias("high"), F.max(F.log("bytes")).alias("longest"))
    named = lambda name: F.pmod(F.xxhash64(F.coalesce(name, F.lit(""))), F.lit(1009)) / 1009.0
    places = {
        "language": named("lang"),
        "source": named("source"),
        "length": F.log("bytes") / F.greatest(F.col("longest"), F.lit(1.0)),
        "age": F.coalesce((F.col("first") - F.col("low")) / F.greatest(F.col("high") - F.col("low"), F.lit(1)), F.lit(0.0)),
    }
    spread = F.xxhash64("text_key")
    return (groups.crossJoin(F.broadcast(ends))
            .select("text_key", "weight", *[_coordinate(place, spread).alias(name) for name, place in places.items()]))


def _small(parts: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(parts) if rows <= MOST_SENT else parts


def _widest(groups: DataFrame) -> DataFrame:
    """Each node's ``total`` weight and ``widest`` dimension, null if all its groups lie in one place.

    A dimension's width is its deviation, weighted by bytes.
    """
    place = {d: F.col(d) / float(1 << COORDINATE_BITS) for d in DIMENSIONS}
    mean = lambda value: F.sum(F.col("weight") * value) / F.sum("weight")
    widths = [F.struct(F.when(F.min(d) < F.max(d), F.greatest(mean(x * x) - mean(x) * mean(x), F.lit(0.0))).alias("width"),
                       F.lit(number).alias("number")) for number, (d, x) in enumerate(place.items())]
    best = F.greatest(*widths)
    return (groups.groupBy("node").agg(F.sum("weight").alias("total"), best.alias("best"))
            .select("node", "total", F.when(F.col("best.width").isNotNull(), F.col("best.number")).alias("widest")))


def _medians(groups: DataFrame, nodes: DataFrame, rows: int) -> DataFrame:
    """The weighted ``median`` of each node in its widest dimension; both sides of it hold groups.

    It is narrowed down by histograms of the groups that could still hold it,
    at most ``2**STEP_BITS`` rows per node.
    """
    place = F.element_at(F.array(*DIMENSIONS), F.col("widest") + 1)
    found = nodes.select("node", "widest", "total", F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("below"))
    so_far = Window.partitionBy("node").orderBy("bin")
    for bits in range(COORDINATE_BITS - STEP_BITS, -1, -STEP_BITS):
        bins = (groups.join(_small(found, rows), "node").withColumn("at", place)
                .where((F.col("at") >= F.col("low")) & (F.col("at") < F.col("low") + (1 << (bits + STEP_BITS))))
                .groupBy("node", "widest", "total", "below", F.shiftright("at", bits).alias("bin")).agg(F.sum("weight").alias("own")))
        half = (bins.withColumn("upto", F.col("below") + F.sum("own").over(so_far)).where("2 * upto >= total")
                .groupBy("node", "widest", "total").agg(F.min(F.struct("bin", "upto", "own")).alias("half")))
        found = half.select("node", "widest", "total", F.shiftleft("half.bin", bits).alias("low"),
                            (F.col("half.upto") - F.col("half.own")).alias("below"), F.col("half.own").alias("own"))
    # Halves may be more equal with the group at the median on the right.
    return found.select("node", "widest", (F.col("low") - (2 * F.col("below") + F.col("own") > F.col("total")).cast("int")).alias("median"))


def _grow(groups: DataFrame, target_bytes: int, levels: int | None) -> tuple[DataFrame, str | None]:
    """Split nodes heavier than ``target_bytes``, in at most so many ``levels``; also returns the folder of the result.

    The root is node 1, and the halves of node n are 2 n and 2 n + 1. A node
    whose groups all lie in one place, such as a single text, stays whole. Each
    level is written as a table, since the planner's knowledge about columns
    would double with every level of checkpoints.
    """
    spark, stored = groups.sparkSession, None
    place = F.element_at(F.array(*DIMENSIONS), F.col("widest") + 1)
    while levels is None or levels > 0:
        nodes = _widest(groups).where((F.col("total") > target_bytes) & F.col("widest").isNotNull()).checkpoint()
        rows = nodes.count()
        if not rows:
            break
        half = F.col("node") * 2 + (place > F.col("median")).cast("int")
        folder = run_folder(spark, "shard-tree")
        (groups.join(_small(_medians(groups, nodes, rows), rows), "node", "left")
         .withColumn("node", F.coalesce(half, "node")).drop("widest", "median").write.mode("overwrite").parquet(folder))
        groups = spark.read.parquet(folder)
        if stored:
            remove_run_folder(spark, stored)
        stored = folder
        levels = None if levels is None else levels - 1
    return groups, stored


def _numbered(groups: DataFrame) -> DataFrame:
    """The leaves as ``node`` and ``shard``, from 0 in the order of the tree."""
    return (groups.select("node").distinct()
            .withColumn("shard", F.row_number().over(Window.orderBy(F.bin("node"))) - 1))


def shard_documents(documents: DataFrame, target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """Deal documents to shards of nearly equal size.

    Give either ``target_bytes``, which parts are split down to, or the number
    of ``shards``, a power of two. Only a shard of copies of one text may exceed
    the target; with few texts, some of the ``shards`` stay empty. A document's
    size is the UTF-8 length of its text plus one, so null and empty texts count
    too. Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``,
    its gapless number within the shard. Repeated rows each get a slot; an empty
    table gives no rows.
    """
    if (target_bytes is None) == (shards is None):
        raise ValueError("give either target_bytes or shards")
    if shards is not None and (shards < 1 or shards & (shards - 1)):
        raise ValueError(f"shards must be a power of two, not {shards}")
    if target_bytes is not None and target_bytes < 1:
        raise ValueError(f"target_bytes must be positive, not {target_bytes}")
    checkpoint_root(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    sized = documents.select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.concat_ws(":", F.xxhash64(text), F.crc32(text), F.octet_length(text)).alias("text_key")).checkpoint()
    groups = _text_groups(sized).withColumn("node", F.lit(1).cast("long")).checkpoint()
    groups, folder = _grow(groups, target_bytes or 0, None if shards is None else shards.bit_length() - 1)
    leaves = _numbered(groups).checkpoint()
    dealt = (sized.join(groups.select("text_key", "node").join(_small(leaves, leaves.count()), "node"), "text_key")
             .drop("node").checkpoint())
    if folder:
        remove_run_folder(documents.sparkSession, folder)
    return (number_within(dealt, "shard", ["doc_id", "text_key"], "slot")
            .select("doc_id", "size", "text_crc32", F.col("shard").cast("int"), "slot"))
