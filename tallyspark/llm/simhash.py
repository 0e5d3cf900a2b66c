"""Near-duplicate documents by SimHash fingerprints and a covering code.

A fingerprint is 64 bits, each the majority vote of the hashes of a text's
word shingles. Fingerprints that differ in at most two bits are linked, and
linked documents form groups.

Candidates meet at anchors: the codewords of the (63, 57) Hamming code, which
covers the space of 63 bits with radius 1. Two fingerprints at most two bits
apart have a point between them that is one bit from each, and the anchor
nearest to that point lies within radius 1 + 1 of both. So each fingerprint
goes to every anchor within two bits, 32 of them at most, and no link is
missed. An anchor has at most 4,034 distinct fingerprints within two bits
(64th bit free), so no group to compare can outgrow a task, however many
copies the corpus holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.graph import connected_components
from tallyspark.session import checkpoint_root

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
MAX_BITS = 2


def fingerprint(text: str, shingle_words: int) -> int:
    """64 majority bits over the hashes of a text's shingles, repeats included.

    A text with fewer words is one shingle; a text without words gives 0.
    """
    words = WORD.findall(text.encode("utf-8", "replace").translate(LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends[width - 1:].tolist())),
                         dtype="<u8", count=len(starts))
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint of each text as a signed 64-bit integer; null counts as empty."""

    @F.pandas_udf("long")
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t or "", shingle_words) for t in batch], dtype="int64")

    return compute(text)


def _flips() -> list[list[int]]:
    """Per syndrome, the bit masks that turn a word into each codeword within two bits.

    Bit i of a word has check number i + 1, and a codeword's set bits have
    check numbers that cancel. A word with syndrome s becomes a codeword by
    flipping bit s - 1, or any two bits whose check numbers combine to s.
    """
    flips = [[0]]
    for s in range(1, 64):
        pairs = [(1 << (i - 1)) | (1 << ((i ^ s) - 1)) for i in range(1, 64) if i < i ^ s]
        flips.append([1 << (s - 1), *pairs])
    return flips


def anchors(fp: Column) -> Column:
    """All codewords within two bits of a fingerprint's lower 63 bits."""
    low = fp.bitwiseAND((1 << 63) - 1)
    syndrome = F.lit(0)
    for k in range(6):
        checked = sum(1 << i for i in range(63) if (i + 1) >> k & 1)
        parity = F.bit_count(fp.bitwiseAND(F.lit(checked))) % 2
        syndrome = syndrome + parity * (1 << k)
    masks = F.array(*[F.array(*[F.lit(m).cast("long") for m in row]) for row in _flips()])
    return F.transform(F.element_at(masks, syndrome + 1), lambda m: low.bitwiseXOR(m))


def _roots(groups: pd.Series) -> pd.Series:
    """Per group of fingerprints, the smallest one each can reach by links inside the group."""
    found = []
    for group in groups:
        fps = np.asarray(group, dtype=np.int64)
        root, todo = fps.copy(), np.ones(len(fps), dtype=bool)
        for first in np.argsort(fps):
            if not todo[first]:
                continue
            reached, todo[first] = [first], False
            for i in reached:
                near = np.flatnonzero(todo & (np.bitwise_count(fps ^ fps[i]) <= MAX_BITS))
                todo[near] = False
                root[near] = fps[first]
                reached.extend(near.tolist())
        found.append(root)
    return pd.Series(found)


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join distinct fingerprints ``fp`` as all pairs within two bits would.

    Each anchor gives every fingerprint one link at most, to the smallest one
    that it reaches there, instead of all pairs.
    """
    met = (distinct.select("fp", F.explode(anchors(F.col("fp"))).alias("anchor"))
           .groupBy("anchor").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1))
    linked = met.select("fps", F.pandas_udf(_roots, "array<long>")("fps").alias("roots"))
    return (linked.select(F.explode(F.arrays_zip("fps", "roots")).alias("pair"))
            .select(F.col("pair.fps").alias("a"), F.col("pair.roots").alias("b")).where("a <> b"))


def group_near_duplicates(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest document id that links lead to, the
    document's own included. Null and empty texts have fingerprint zero and
    link like any other. Ids should be unique: a repeated row gets a row of
    its own, and a row without an id belongs to its group but never names it.
    """
    checkpoint_root(documents.sparkSession)
    marked = documents.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fp")).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    components = connected_components(fingerprint_links(distinct))
    grouped = (distinct.join(components, distinct.fp == components.node, "left")
               .select("fp", "first", F.coalesce("component", "fp").alias("root")))
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return (marked.join(grouped.join(names, "root").select("fp", "component_id"), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The documents whose id names their group, all columns unchanged.

    Rows that repeat a kept id stay; rows without an id stay only if no
    document of their group has one.
    """
    groups = group_near_duplicates(documents, shingle_words)
    names = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return documents.join(names, documents.doc_id.eqNullSafe(names.kept_id), "left_semi")
