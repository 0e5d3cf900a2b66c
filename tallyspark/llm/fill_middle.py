"""Fill-in-the-middle training texts: cut each text in three and move the middle to the end.

Cuts are chosen in lines or characters, texts are moved as UTF-8 bytes. To
convert between the two, only characters of more than one byte are recorded,
with the bytes that each has in excess of one; between them positions differ
by a constant.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"


class Positions:
    """Converts between byte and code point positions of one UTF-8 text."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        first = data[self.at]
        excess = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self.excess_before = np.concatenate(([0], np.cumsum(excess)))
        self.chars_at = self.at - self.excess_before[:-1]
        self.length = len(data) - int(self.excess_before[-1])

    def to_chars(self, byte: int) -> int:
        """The code points before a byte position."""
        return byte - int(self.excess_before[np.searchsorted(self.at, byte)])

    def to_bytes(self, char: int) -> int:
        """The bytes before a code point position."""
        return char + int(self.excess_before[np.searchsorted(self.chars_at, char)])


def _numbers(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at:at + 4], "big") for at in range(0, 16, 4)]


def _rearrange(text: bytes, numbers: list[int], unit: str, percent: int, suffix_first_percent: int) -> tuple:
    """``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of one text."""
    data = np.frombuffer(text, dtype=np.uint8)
    positions = Positions(data)
    if unit == "line":
        ends = np.flatnonzero(data == ord("\n")) + 1
        if len(data) and data[-1] != ord("\n"):
            ends = np.append(ends, len(data))
        n = len(ends)
    else:
        n = positions.length
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    if not text or numbers[2] % 100 >= percent or any(mark in text for mark in marks):
        return n, PLAIN, None, None, text
    cuts = sorted(number % (n + 1) for number in numbers[:2])
    if unit == "line":
        a, b = (int(ends[cut - 1]) if cut else 0 for cut in cuts)
        chars = [positions.to_chars(a), positions.to_chars(b)]
    else:
        chars = cuts
        a, b = map(positions.to_bytes, cuts)
    prefix, middle, suffix = marks[0] + text[:a], marks[2] + text[a:b], marks[1] + text[b:]
    if numbers[3] % 100 < suffix_first_percent:
        return n, SUFFIX_FIRST, chars[0], chars[1] - chars[0], suffix + prefix + middle
    return n, PREFIX_FIRST, chars[0], chars[1] - chars[0], prefix + suffix + middle


def fill_in_middle(documents: DataFrame, unit: str = "line", seed: int = 7, percent: int = 100,
                   suffix_first_percent: int = 50) -> DataFrame:
    """Rearrange whole texts for training a model to fill gaps.

    ``unit`` is ``line`` or ``character``. The cuts and the form of a document
    depend on ``seed`` and its ``doc_id`` alone. ``percent`` of the documents
    are rearranged, of these ``suffix_first_percent`` with the suffix first.
    Empty texts and texts that contain one of the three marks stay plain.

    Returns one row per document: ``doc_id``, ``n`` (units of the text),
    ``form``, ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``.
    A null text counts as empty, a null ``doc_id`` as the empty string;
    repeated rows give equal rows; other columns are not read.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unknown unit: {unit}")
    fields = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
                        ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.binary())])

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows = [(doc_id, *_rearrange(text.as_py() or b"", _numbers(seed, doc_id), unit, percent,
                                         suffix_first_percent))
                    for doc_id, text in zip(ids, batch.column("text"))]
            columns = zip(*rows) if rows else [[] for _ in fields]
            yield pa.record_batch([pa.array(c, field.type) for c, field in zip(columns, fields)], schema=fields)

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(rearrange, _SCHEMA).withColumn("output", F.col("output").cast("string")))


def restored_text(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "|".join(re.escape(mark) for mark in (PREFIX, SUFFIX, MIDDLE)), -1)
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1])).otherwise(output))
