"""The trie of conversations that start alike, and what sharing their beginnings would save.

A node is a distinct sequence of first turns. Each prefix of a conversation
gets a digest. A count-min sketch of all digests then screens them: an
estimate of one proves that no other conversation starts so. What follows such
a prefix has one member and no branches, so its nodes are written where they
are. Only prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.joins import attach_scalars
from tallyspark.operators.running import running_totals
from tallyspark.session import checkpoint_root

_BLOCK_BITS = 16
_LEAST_BITS, _MOST_BITS = 16, 28
_IDS_AT_ONCE = 4096
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _place(rows: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Number the turns of each conversation and hash them together with their number."""
    turns = Window.partitionBy("slice", "conv_id").orderBy("turn", "h1", "h2")
    return (rows.join(F.broadcast(spans), ["slice", "conv_id"], how)
            .withColumn("depth", F.row_number().over(turns) + F.coalesce("before", F.lit(0)))
            .withColumn("last", F.lead("h1").over(turns).isNull() & ~F.coalesce("continues", F.lit(False)))
            .withColumn("x1", F.xxhash64(F.lit(1), "depth", "h1", "h2"))
            .withColumn("x2", F.xxhash64(F.lit(2), "depth", "h1", "h2")))


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and turn, with the digest of all turns up to it.

    Turns go in order of ``turn``, null first; those of equal number in a fixed
    but arbitrary order. Null roles and texts count as empty. Returns
    ``conv_id``, ``depth`` (from 1), ``last``, ``chars`` (of the turn's text),
    the digest ``a``, ``b`` and that of the prefix before, ``pa``, ``pb``.

    Only hashes of the texts are shuffled. They are cut into slices in order of
    conversation and turn, so a very long conversation spans several. At most
    one conversation continues from one slice to the next, so what is carried
    over is a table of no more rows than slices.
    """
    checkpoint_root(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = (turns.select("conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("h1"),
                         F.xxhash64(F.lit(2), role, text).alias("h2"), F.char_length(text).alias("chars"))
            .repartitionByRange("conv_id", "turn", "h1", "h2")
            .withColumn("slice", F.spark_partition_id()).checkpoint())
    slices = Window.partitionBy("conv_id").orderBy("slice")
    spans = (rows.groupBy("slice", "conv_id").agg(F.count("*").alias("n"))
             .select("slice", "conv_id", (F.sum("n").over(slices) - F.col("n")).alias("before"),
                     F.lead("n").over(slices).isNotNull().alias("continues"))
             .where("before > 0 OR continues").checkpoint())
    earlier = slices.rowsBetween(Window.unboundedPreceding, -1)
    carried = (_place(rows, spans, "inner").groupBy("slice", "conv_id")
               .agg(F.bit_xor("x1").alias("c1"), F.bit_xor("x2").alias("c2"))
               .select("slice", "conv_id", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c)
                                             for c in ("c1", "c2")]))
    so_far = (Window.partitionBy("slice", "conv_id").orderBy("depth")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    digests = {name: F.bit_xor(x).over(so_far).bitwiseXOR(F.coalesce(c, F.lit(0)))
               for name, x, c in (("a", "x1", "c1"), ("b", "x2", "c2"))}
    return (_place(rows, spans, "left").join(F.broadcast(carried), ["slice", "conv_id"], "left").withColumns(digests)
            .select("conv_id", "depth", "last", "chars", "a", "b", F.col("a").bitwiseXOR(F.col("x1")).alias("pa"),
                    F.col("b").bitwiseXOR(F.col("x2")).alias("pb")))


def _cells(digest: pd.Series, bits: int) -> np.ndarray:
    return digest.to_numpy().view(np.uint64) & np.uint64((1 << bits) - 1)


def count_min(digests: DataFrame, bits: int) -> np.ndarray:
    """A count-min sketch of two rows of ``2**bits`` cells over the columns ``a`` and ``b``.

    Counts stop at two, as only "one" matters. Returned is one bit per cell:
    whether it counted more than one. Tasks send the cells that they filled,
    and each block of cells is added up as a stream.
    """
    block = 1 << min(bits, _BLOCK_BITS)

    def filled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row, column in enumerate("ab"):
                cells, counts = np.unique(_cells(batch[column], bits), return_counts=True)
                cells = np.repeat(cells, np.minimum(counts, 2))
                numbers = (cells >> np.uint64(_BLOCK_BITS)).astype(np.int64)
                edges = np.flatnonzero(np.diff(numbers, prepend=-1, append=-1))
                low = (cells & np.uint64(block - 1)).astype("<u2")
                found += [(row, int(numbers[at]), low[at:end].tobytes()) for at, end in zip(edges, edges[1:])]
            yield pd.DataFrame(found, columns=["row", "block", "cells"])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, counts = None, np.zeros(block, np.int64)
        for batch in batches:
            for row, number, cells in zip(batch["row"], batch["block"], batch["cells"]):
                if at not in (None, (row, number)):
                    yield pd.DataFrame([(*at, np.packbits(counts > 1).tobytes())], columns=["row", "block", "many"])
                    counts[:] = 0
                at = row, number
                counts += np.bincount(np.frombuffer(cells, "<u2"), minlength=block)
        if at:
            yield pd.DataFrame([(*at, np.packbits(counts > 1).tobytes())], columns=["row", "block", "many"])

    many = np.zeros((2, 1 << bits - 3), np.uint8)
    sums = (digests.select("a", "b").mapInPandas(filled, "row int, block long, cells binary")
            .repartition("row", "block").sortWithinPartitions("row", "block")
            .mapInPandas(add, "row int, block long, many binary"))
    for row in sums.toLocalIterator():
        many[row["row"], row["block"] * block // 8:(row["block"] + 1) * block // 8] = np.frombuffer(row["many"], np.uint8)
    return many


def _screen(rows: DataFrame, bits: int | None) -> DataFrame:
    """Add ``sole`` and ``after_sole``: whether the prefix, and the one before it, provably occur once."""
    if bits is None:
        bits = min(max((4 * rows.count()).bit_length(), _LEAST_BITS), _MOST_BITS)
    shared = rows.sparkSession.sparkContext.broadcast(count_min(rows, bits))

    @F.pandas_udf("boolean")
    def sole(a: pd.Series, b: pd.Series) -> pd.Series:
        hits = [row[cells >> np.uint64(3)] >> (np.uint64(7) - (cells & np.uint64(7))).astype(np.uint8) & 1
                for row, cells in zip(shared.value, (_cells(a, bits), _cells(b, bits)))]
        return pd.Series((hits[0] & hits[1]) == 0)

    return (rows.withColumn("sole", sole("a", "b")).withColumn("_before", sole("pa", "pb"))
            .withColumn("after_sole", F.col("_before") & (F.col("depth") > 1)).drop("_before"))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _hash_lists(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each node's list of conversations, of ``a``, ``b`` and ``conv_id``.

    Ids are joined in short stretches first. A hash can't be computed in parts,
    so the stretches of a node then pass through one task, as a stream.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
                if at == (a, b):
                    state.update(b"," + ids.encode())
                else:
                    if at:
                        done.append((*at, state.hexdigest()))
                    at, state = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "listed"])
        if at:
            yield pd.DataFrame([(*at, state.hexdigest())], columns=["a", "b", "listed"])

    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    return (ends.groupBy("a", "b", F.floor(F.col("conv_id") / _IDS_AT_ONCE).alias("stretch")).agg(ids.alias("ids"))
            .repartition("a", "b").sortWithinPartitions("a", "b", "stretch")
            .mapInPandas(digest, "a long, b long, listed string"))


def _subtree_facts(nodes: DataFrame, shared: DataFrame, branches: DataFrame, members: DataFrame) -> DataFrame:
    """Children, leaves, savings and hashed ends of nodes with several members.

    A node's subtree holds the branches of all its members. Of the one that
    names the node, what its own nodes further up save is taken off again.
    """
    above = running_totals(shared, ["conv_id"], ["depth"], {"above": "saves"})
    none = F.lit(0)
    parts = [
        nodes.select(F.col("pa").alias("a"), F.col("pb").alias("b"), F.lit(1), none, none, F.lit(None)),
        members.join(branches, "conv_id").select("a", "b", none, "leaf", "saves", F.lit(None)),
        above.select("a", "b", none, none, F.col("saves") - F.col("above"), F.lit(None)),
        _hash_lists(members.where("last").select("a", "b", "conv_id")).select("a", "b", none, none, none, "listed"),
    ]
    return (parts[0].unionAll(parts[1]).unionAll(parts[2]).unionAll(parts[3])
            .toDF("a", "b", "n_children", "n_leaves", "saved_tokens", "listed").groupBy("a", "b")
            .agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")], F.max("listed").alias("listed")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, sketch_bits: int | None = None) -> DataFrame:
    """The nodes of the trie of conversations, from the root without turns (depth 0).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``;
    ``conversations`` may name further ``conv_id`` that have no turns. A
    conversation is a member of every node that it starts with, and a node is
    named by its smallest member and its ``depth``. Per node:
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes in its subtree, itself included), ``saved_tokens`` (summed
    over the subtree, the characters of each node's last text for every member
    but one) and ``ends_sha256`` (of the ids of the members that end there, in
    order, comma-joined).

    Rows without ``conv_id`` are left out; repeated rows are repeated turns; no
    conversations give no nodes. Digests have 128 bits. The sketch has at least
    four cells per prefix up to 2**28 cells (64 MB sent to each executor);
    beyond that more unshared prefixes are shuffled, with the same result.
    """
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"))
    ids = ids.where("conv_id IS NOT NULL").distinct()
    rows = _screen(prefixes(turns.where("conv_id IS NOT NULL")).checkpoint(), sketch_bits).checkpoint()
    tails, heads = rows.where("after_sole"), rows.where("NOT after_sole")

    nodes = heads.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("chars").alias("chars"),
        F.min("pa").alias("pa"), F.min("pb").alias("pb"), F.count("*").alias("n_convs"),
        F.count_if("last").alias("n_ends"), F.min(F.when(F.col("last"), F.col("conv_id"))).alias("end")).checkpoint()
    shared = nodes.where("n_convs > 1").select(
        "a", "b", "conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saves"))
    leaves = nodes.where("n_ends = n_convs").select("conv_id").unionAll(tails.where("last").select("conv_id"))
    # What each conversation adds to the nodes above its own: a leaf, and what its own nodes save.
    branches = (shared.select("conv_id", F.lit(0).alias("leaf"), "saves")
                .unionAll(leaves.select("conv_id", F.lit(1), F.lit(0)))
                .groupBy("conv_id").agg(F.sum("leaf").alias("leaf"), F.sum("saves").alias("saves")).checkpoint())
    facts = _subtree_facts(nodes, shared, branches, heads.where("NOT sole"))

    turnless = ids.join(rows.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    root = attach_scalars(
        ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")),
        branches.agg(F.greatest(F.sum("leaf"), F.lit(1)).alias("n_leaves"),
                     F.coalesce(F.sum("saves"), F.lit(0)).alias("saved_tokens")))
    root = (attach_scalars(attach_scalars(root, nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"))),
                           _hash_lists(turnless.select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"),
                                                       "conv_id")).agg(F.max("listed").alias("listed")))
            .where("n_convs > 0").withColumns({"depth": F.lit(0), "parent_conv_id": F.lit(None),
                                               "ends_sha256": F.coalesce("listed", _sha256(F.lit("")))}))

    first = attach_scalars(nodes.where("depth = 1"), ids.agg(F.min("conv_id").alias("parent_conv_id")))
    named = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("_named"))
    later = (nodes.where("depth > 1").join(named, ["pa", "pb"], "left")
             .withColumn("parent_conv_id", F.coalesce("_named", "conv_id")))
    alone, ends = F.col("n_convs") == 1, F.col("n_ends")
    inner = (first.unionByName(later.drop("_named")).join(facts, ["a", "b"], "left").withColumns({
        "n_children": F.when(alone, 1 - ends).otherwise(F.col("n_children")),
        "n_leaves": F.when(alone, F.lit(1)).otherwise(F.col("n_leaves")),
        "saved_tokens": F.when(alone, F.lit(0)).otherwise(F.col("saved_tokens")),
        "ends_sha256": F.when(ends == 0, _sha256(F.lit(""))).when(ends == 1, _sha256(F.col("end").cast("string")))
        .otherwise(F.col("listed"))}))
    outer = tails.withColumns({
        "parent_conv_id": F.col("conv_id"), "n_convs": F.lit(1), "n_children": (~F.col("last")).cast("long"),
        "n_leaves": F.lit(1), "saved_tokens": F.lit(0),
        "ends_sha256": _sha256(F.when(F.col("last"), F.col("conv_id").cast("string")).otherwise(F.lit("")))})
    columns = [F.col(name) if name == NODE_COLUMNS[-1] else F.col(name).cast("long").alias(name) for name in NODE_COLUMNS]
    return root.select(*columns).unionAll(inner.select(*columns)).unionAll(outer.select(*columns))
