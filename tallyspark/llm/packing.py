"""Packing tokenised documents into training sequences of fixed length.

Only lengths matter for packing, and there are no more different lengths than
tokens in a sequence. So the corpus is reduced to a histogram of lengths, a
plan is made from the histogram alone, and the plan is then dealt out to the
documents by their number among those of equal length.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.numbering import number_within
from tallyspark.session import checkpoint_root

END_ID = 1
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_MARKS_AT_END = re.compile(rb"[!-&(-/:-@\[-`{-~]+$")
#: Bytes that each worker may use by default to remember the tokens of words.
WORD_MEMORY = 240_000_000
_ENTRY_BYTES = 180


@dataclass(frozen=True)
class Run:
    """``per_bin`` pieces of one length in each of ``bins`` consecutive sequences.

    The pieces are those numbered from ``first`` among the pieces of that
    length; in each sequence they start at ``offset``.
    """

    length: int
    first: int
    last: int
    per_bin: int
    sequence: int
    offset: int


class _Tokens:
    """Token ids of texts as little-endian 32-bit numbers, with a memory of words.

    The tokenizer ignores case and never joins text across white space, nor
    letters with the punctuation after them, so each different word is
    tokenized once. Texts that may hold the name of a special token are
    tokenized whole. Half of ``memory`` is for words met lately, half for those
    before.
    """

    def __init__(self, tokenizer_json: str, memory: int = WORD_MEMORY):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}
        self.room = self.half = memory // 2

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.asarray(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, text: str) -> bytes:
        if "<|" in text:
            return self._encode([text])[0]
        words = text.encode("utf-8", "replace").translate(_LOWER).split()
        known = self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            pass
        if self.room < 0:  # forget the words not met since the last time
            self.before, self.known, self.room = known, {}, self.half
            known = self.known
        unknown = {w for w in words if w not in known}
        again = {w: self.before[w] for w in unknown if w in self.before}
        known.update(again)
        new, split = set(), {}
        for word in unknown.difference(again):
            marks = _MARKS_AT_END.search(word)
            if marks and word[:marks.start()].decode().lower().isalpha():
                split[word] = word[:marks.start()], marks[0]
                new.update(split[word])
            else:
                new.add(word)
        new = [w for w in new if w not in known]
        known.update(zip(new, self._encode([w.decode() for w in new])))
        known.update((word, known[letters] + known[marks]) for word, (letters, marks) in split.items())
        self.room -= sum(_ENTRY_BYTES + len(w) + len(known[w]) for w in (*new, *split, *again))
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def _tokens(tokenizer_json: str, memory: int) -> _Tokens:
    """One per worker process, so that its memory of words outlives a task."""
    return _Tokens(tokenizer_json, memory)


def token_pieces(documents: DataFrame, tokenizer_file: str, sequence_length: int,
                 word_memory: int = WORD_MEMORY) -> DataFrame:
    """Tokenise whole texts and cut only those longer than a sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``. A
    null text counts as an empty one, which has just the end mark.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _tokens(shared.value, word_memory)
        end, width = END_ID.to_bytes(4, "little"), 4 * sequence_length
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokens(text or "") + end
                rows += [(doc_id, n, at // 4, min(width, len(ids) - at) // 4, zlib.crc32(ids[at:at + width]))
                         for n, at in enumerate(range(0, len(ids), width))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class _Complements:
    """Lengths in stock, and which one, two or three of them sum to a gap."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.pairs: dict[int, tuple[int, int] | None] = {}

    def _pair(self, gap: int) -> tuple[int, int] | None:
        """Two lengths in stock that fill a gap, the longer as long as possible."""
        pair = self.pairs.get(gap, (0, 0))
        if pair is None or (pair[0] and self.left[pair[0]] and self.left[pair[1]] > (pair[0] == pair[1])):
            return pair
        small = np.arange(1, gap // 2 + 1)
        fits = np.flatnonzero((self.left[small] > (small * 2 == gap)) & (self.left[gap - small] > 0))
        self.pairs[gap] = (int(gap - small[fits[0]]), int(small[fits[0]])) if len(fits) else None
        return self.pairs[gap]

    def fill(self, gap: int) -> tuple[int, ...] | None:
        """The fewest lengths, three at most, that fill a gap exactly."""
        if self.left[gap]:
            return (gap,)
        if pair := self._pair(gap):
            return pair
        for longest in np.flatnonzero(self.left[:gap])[::-1].tolist():
            if longest * 3 < gap:
                return None
            rest = self._pair(gap - longest)
            if rest and self.left[longest] > rest.count(longest):
                return (longest, *rest)
        return None


def plan_sequences(counts: dict[int, int], sequence_length: int) -> list[Run]:
    """Place pieces, given how many there are of each length, in as few sequences as possible.

    From the longest on, each length is combined with one, two or three
    others that fill its gap exactly, in as many sequences as the stock
    allows. What no combination fills goes, longest first, where it leaves the
    smallest gap.
    """
    stock = np.zeros(sequence_length + 1, dtype=np.int64)
    for length, n in counts.items():
        stock[length] = n
    used, sequences, runs = np.zeros_like(stock), 0, []

    def place(length: int, per_bin: int, bins: int, sequence: int, offset: int) -> None:
        first = int(used[length])
        used[length] += per_bin * bins
        runs.append(Run(length, first, int(used[length]), per_bin, sequence, offset))

    complements = _Complements(stock)
    left = complements.left
    for length in range(sequence_length, 0, -1):
        while left[length]:
            left[length] -= 1
            others = complements.fill(sequence_length - length) if length < sequence_length else ()
            left[length] += 1
            if others is None:
                break
            parts = (length, *others)
            bins = min(int(left[p]) // parts.count(p) for p in parts)
            offset = 0
            for part in sorted(set(parts), reverse=True):
                place(part, parts.count(part), bins, sequences, offset)
                left[part] -= parts.count(part) * bins
                offset += parts.count(part) * part
            sequences += bins

    gaps: list[tuple[int, int, int]] = []  # gap, first sequence, sequences
    for length in range(sequence_length, 0, -1):
        while left[length]:
            at = bisect_left(gaps, (length,))
            gap, sequence, bins = gaps.pop(at) if at < len(gaps) else (sequence_length, sequences, int(left[length]))
            fresh = sequence == sequences
            per_bin = min(gap // length, int(left[length]))
            filled = min(bins, int(left[length]) // per_bin)
            place(length, per_bin, filled, sequence, sequence_length - gap)
            left[length] -= per_bin * filled
            if gap > per_bin * length:
                insort(gaps, (gap - per_bin * length, sequence, filled))
            if fresh:
                sequences += filled
            elif bins > filled:
                insort(gaps, (gap, sequence + filled, bins - filled))
    return runs


def pack_documents(documents: DataFrame, tokenizer_file: str, sequence_length: int = 4096,
                   word_memory: int = WORD_MEMORY) -> DataFrame:
    """Pack all documents into sequences of at most ``sequence_length`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. Repeated rows are packed
    each; an empty table gives no rows. With less ``word_memory``, in bytes for
    each Python worker, more words are tokenised again.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    pieces = token_pieces(documents, tokenizer_file, sequence_length, word_memory).checkpoint()
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = spark.createDataFrame(
        [astuple(run) for run in plan_sequences(counts, sequence_length)],
        "run_length long, first long, last long, per_bin long, first_sequence long, first_offset long")
    numbered = number_within(pieces, "length", ["doc_id", "piece"], "number")
    at = F.col("number") - F.col("first")
    return (numbered.join(F.broadcast(runs), (F.col("length") == F.col("run_length"))
                          & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(at / F.col("per_bin"))).alias("sequence_id"),
                    (F.col("first_offset") + at % F.col("per_bin") * F.col("length")).alias("offset")))
