"""Texts as arrays over a small alphabet, for character n-gram models.

A model's alphabet holds the characters most frequent in its training texts.
Symbol 0 marks the boundary of a text and symbol 1 stands for every other
character, so each text, whatever its script, is a sequence of 6-bit symbols
and an n-gram is an integer of 6 n bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 6
SIZE = 1 << BITS
BOUNDARY, RARE = 0, 1
CHUNK_CHARS = 1_500_000


def chunks(texts: list[str], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Slices (start, texts) of at most ``limit`` characters, or of one longer text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, texts[start:]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def learn_alphabet(texts: DataFrame, column: str, lower: bool = False) -> list[int]:
    """The code points most frequent in a column, at most ``SIZE - 2``; ``lower`` counts A to Z as a to z."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in chunks(batch[column].fillna("").tolist()):
                n = np.bincount(code_points("".join(part)), minlength=128)
                if lower:
                    n[97:123] += n[65:91]
                    n[65:91] = 0
                yield pd.DataFrame({"point": np.flatnonzero(n), "n": n[n > 0]})

    counted = (texts.select(column).mapInPandas(count, "point long, n long")
               .groupBy("point").agg(F.sum("n").alias("n"))
               .orderBy(F.desc("n"), "point").limit(SIZE - 2))
    return [row.point for row in counted.collect()]


def symbol_table(alphabet: list[int]) -> np.ndarray:
    """Symbol of every code point."""
    table = np.full(0x110000, RARE, dtype=np.uint8)
    table[np.asarray(alphabet, dtype=np.int64)] = np.arange(len(alphabet)) + 2
    return table


def encode(texts: list[str], table: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram codes that end at each symbol of each text and at its end mark.

    Returns the codes of all texts one after another, and per text the
    position of its first code and of the code after its end mark.
    """
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    return ngrams(table[code_points("".join(texts))], lengths, order)


def ngrams(flat: np.ndarray, lengths: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`encode` for texts that are symbols already, one after another."""
    pad = order - 1
    ends = np.cumsum(lengths + pad) + 1
    starts = ends - lengths - 1
    symbols = np.zeros(int(ends[-1]) + pad, dtype=np.int64) if len(lengths) else np.zeros(0, np.int64)
    symbols[np.arange(len(flat)) + np.repeat(pad * (np.arange(len(lengths)) + 1), lengths)] = flat
    codes = symbols[pad:].copy()
    for back in range(1, order):
        codes |= symbols[pad - back:len(symbols) - back] << (BITS * back)
    return codes, starts - pad, ends - pad


def own_positions(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which codes belong to a text, as opposed to the padding between texts."""
    edge = np.zeros(size + 1, dtype=np.int8)
    np.add.at(edge, starts, 1)
    np.add.at(edge, ends, -1)
    return np.cumsum(edge[:-1]).astype(bool)


def sums_per_text(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[ends] - total[starts]
