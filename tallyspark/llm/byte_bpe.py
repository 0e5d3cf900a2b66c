"""Byte-level BPE encoding and decoding with a vocabulary of ranked byte strings.

Within a pre-token, always the leftmost of the adjacent pairs with the lowest
rank is merged. Short pre-tokens are merged many at once, a pair of each at a
time. The pairs of long ones wait in one bucket per rank. Bitmaps in several
levels tell which buckets hold any, so the next rank is found by a few
find-first-set steps however long the pre-token is. A pair that a merge has
changed stays in its old bucket and is skipped when its turn comes.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.lookup import HashTable

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The white space characters of Unicode. No pre-token crosses the start of a run of them.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_STRETCH = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_START = re.compile(f"(?<=[^{_SPACE}])[{_SPACE}]")
_AT_ONCE = 500_000
_KNOWN = 500_000
_WORD_BITS = 6
#: Pre-tokens of at most so many bytes are short.
_SHORT = 32
_NONE = np.iinfo(np.int64).max
_SPREAD = np.int64(-0x61C8864680B583EB)


class RankQueue:
    """Positions by rank. Bitmaps over the ranks, in levels of 64-bit words, find the lowest in use."""

    def __init__(self, ranks: int):
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]
        self.levels: list[list[int]] = []
        while not self.levels or len(self.levels[-1]) > 1:
            ranks = (ranks - 1 >> _WORD_BITS) + 1
            self.levels.append([0] * ranks)

    def filled(self, rank: int) -> None:
        """Note that a rank without positions got its first."""
        for words in self.levels:
            bit, rank = 1 << (rank & 63), rank >> _WORD_BITS
            words[rank] |= bit

    def lowest(self) -> int:
        """The lowest rank with positions, or -1."""
        if not self.levels[-1][0]:
            return -1
        rank = 0
        for words in reversed(self.levels):
            word = words[rank]
            rank = rank << _WORD_BITS | (word & -word).bit_length() - 1
        return rank

    def emptied(self, rank: int) -> None:
        """Note that no position of a rank is left."""
        for words in self.levels:
            bit, rank = 1 << (rank & 63), rank >> _WORD_BITS
            words[rank] ^= bit
            if words[rank]:
                return


class PairRanks:
    """The rank of the token that two adjacent tokens make, for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[token[:cut]], ranks[token[cut:]], rank) for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
        first, second, made = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
        keys = self._hashes(first, second)
        order = np.argsort(keys)
        self.table, self.made = HashTable(keys[order]), np.append(made[order], _NONE)

    @staticmethod
    def _hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Different for different pairs, as the factor is odd."""
        return (first << 32 | second) * _SPREAD

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        at, found = self.table.find(self._hashes(first, second))
        return np.where(found, self.made[at], _NONE)


class Encoder:
    """Encodes and decodes texts; remembers a fixed number of short stretches of text."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.queue = RankQueue(max(self.tokens) + 1)
        self.pair_ranks = PairRanks(self.ranks)
        self.byte_ranks = np.array([self.ranks.get(bytes([byte]), -1) for byte in range(256)], dtype=np.int64)
        self.pre_tokens = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each pre-token, as little-endian unsigned 32-bit numbers.

        All go through one queue. The start of a pre-token has no position
        before it, so no pair reaches into the next one.
        """
        data, rank_of, queue = b"".join(pieces), self.ranks.get, self.queue
        buckets, filled, end = queue.buckets, queue.filled, len(data)
        after, before, pair = list(range(1, end + 2)), list(range(-1, end)), [-1] * (end + 1)
        starts = [0, *accumulate(map(len, pieces))]
        for start in starts:
            before[start] = -1
        for at in range(end - 1):
            if before[at + 1] >= 0:
                rank = pair[at] = rank_of(data[at:at + 2], -1)
                if rank >= 0:
                    if not buckets[rank]:
                        filled(rank)
                    buckets[rank].append(at)
        while (rank := queue.lowest()) >= 0:
            bucket, lower = buckets[rank], False
            while bucket and not lower:
                at = heappop(bucket)
                if pair[at] != rank:
                    continue
                gone = after[at]
                right = after[at] = after[gone]
                pair[gone] = pair[at] = -1
                if before[right] >= 0:
                    before[right] = at
                    new = rank_of(data[at:after[right]], -1)
                    if new >= 0:
                        pair[at] = new
                        if waiting := buckets[new]:
                            heappush(waiting, at)
                        else:
                            waiting.append(at)
                            filled(new)
                        lower = new < rank
                left = before[at]
                if left >= 0:
                    new = pair[left] = rank_of(data[left:right], -1)
                    if new >= 0:
                        if waiting := buckets[new]:
                            heappush(waiting, left)
                        else:
                            waiting.append(left)
                            filled(new)
                        lower = lower or new < rank
            if not bucket:
                queue.emptied(rank)
        found = []
        for at, stop in pairwise(starts):
            ids = array("I")
            while at < stop:
                ids.append(rank_of(data[at:after[at]]))
                at = after[at]
            found.append(ids.tobytes())
        return found

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Like :meth:`merge`, for short pre-tokens that are not empty: each turn merges one pair of each of them."""
        found = [b""] * len(pieces)
        tokens = self.byte_ranks[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        sizes, own = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)), np.arange(len(pieces))
        ranks = self.pair_ranks(tokens, np.append(tokens[1:], 0))
        ranks[np.cumsum(sizes) - 1] = _NONE
        while len(own):
            starts = np.cumsum(sizes) - sizes
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == _NONE
            if done.any():
                ended = np.repeat(done, sizes)
                ids, stops = tokens[ended].astype("<u4").tobytes(), (4 * np.cumsum(sizes[done])).tolist()
                for n, start, stop in zip(own[done].tolist(), [0, *stops], stops):
                    found[n] = ids[start:stop]
                tokens, ranks, sizes, own, lowest = tokens[~ended], ranks[~ended], sizes[~done], own[~done], lowest[~done]
                if not len(own):
                    break
                starts = np.cumsum(sizes) - sizes
            places = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            at = places[np.searchsorted(places, starts)]
            tokens[at] = lowest
            rest = np.ones(len(tokens), dtype=bool)
            rest[at + 1] = False
            tokens, ranks, at = tokens[rest], ranks[rest], at - np.arange(len(at))
            sizes = sizes - 1
            stops = np.cumsum(sizes)
            ranks[at] = _NONE
            inner = at[at < stops - 1]
            ranks[inner] = self.pair_ranks(tokens[inner], tokens[inner + 1])
            inner = at[at > stops - sizes]
            ranks[inner - 1] = self.pair_ranks(tokens[inner - 1], tokens[inner])
        return found

    def _learn(self, stretches: set[str]) -> None:
        """Encode stretches of text that start and end where pre-tokens do."""
        known = self.known
        split = {stretch: self.pre_tokens(stretch) for stretch in stretches}
        new = {piece for pieces in split.values() for piece in pieces if piece not in known}
        whole = {piece: piece.encode("utf-8", "replace") for piece in new}
        known.update((piece, self.ranks[data].to_bytes(4, "little")) for piece, data in whole.items()
                     if data in self.ranks)
        rest = [piece for piece in new if piece not in known]
        short = [piece for piece in rest if len(whole[piece]) <= _SHORT]
        known.update(zip(short, self.merge_short([whole[piece] for piece in short])))
        long = [piece for piece in rest if len(whole[piece]) > _SHORT]
        known.update(zip(long, self.merge([whole[piece] for piece in long])))
        known.update((stretch, b"".join(map(known.__getitem__, pieces))) for stretch, pieces in split.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of whole texts, as little-endian unsigned 32-bit numbers."""
        found: list[list[bytes]] = [[] for _ in texts]
        group: list[tuple[int, list[str]]] = []

        def flush() -> None:
            if len(self.known) > _KNOWN:
                self.known.clear()
            new = {stretch for _, stretches in group for stretch in stretches}.difference(self.known)
            if new:
                self._learn(new)
            for n, stretches in group:
                found[n].append(b"".join(map(self.known.__getitem__, stretches)))
            group.clear()

        size = 0
        for n, text in enumerate(texts):
            at = 0
            while at < len(text):
                cut = _START.search(text, at + _AT_ONCE)
                stop = cut.start() if cut else len(text)
                group.append((n, _STRETCH.findall(text, at, stop)))
                size, at = size + stop - at, stop
                if size > _AT_ONCE:
                    flush()
                    size = 0
        flush()
        return [b"".join(parts) for parts in found]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes) -> Encoder:
    """One per worker process, so that what it remembers outlives a task."""
    return Encoder(rank_file)


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """Token ids of every whole text, and the bytes that they decode to.

    ``rank_file`` lists the vocabulary as base64 tokens with their ranks.
    Returns one row per document: ``doc_id``, ``n_tokens``, ``ids`` (binary,
    little-endian unsigned 32-bit numbers) and ``decoded`` (binary). A null
    text counts as empty and has no ids; repeated rows give equal rows; other
    columns are not read. Letters and numbers are told from other characters
    by the installed ``regex`` library's edition of Unicode.
    """
    with open(rank_file, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    fields = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()),
                        ("decoded", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            ids = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
            yield pa.record_batch([batch.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                                   pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())],
                                  schema=fields)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary, decoded binary")
