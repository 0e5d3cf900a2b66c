"""Log probabilities of texts under a probabilistic suffix tree over words.

The tree predicts each word from the words before it. How many it looks back
depends on the context: a longer context is kept only if it is frequent and
predicts the next words better than the shorter one, and only kept contexts are
made longer. The tree has no greatest depth or size; it is a table sharded by
word sequence, which the texts are joined with. Without a context, a known word
has its frequency in the training texts, and a new one is spelled out by a small
tree over characters. Beside that score each text gets a simple baseline, the
probability of its words by frequency alone.

Training texts are those whose id is not held out. A text is its words in
lower case (A to Z), joined by single spaces, and an end mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.lookup import HashTable
from tallyspark.llm.symbols import (
    BITS, BOUNDARY, RARE, SIZE, chunks, code_points, learn_alphabet, sums_per_text, symbol_table,
)
from tallyspark.llm.words import byte_set, word_hashes
from tallyspark.session import checkpoint_root, remove_run_folder, run_folder, shuffles_removed

#: A context of words is kept if it occurs so often and makes the next word more
#: likely by so many nats on average.
LEAST_OCCURRENCES = 20
LEAST_GAIN = 0.05
#: Bits of the filter that spares lookups of sequences the tree does not have.
FILTER_BITS = 27
#: Characters of the texts that are worked on at once.
AT_ONCE = 500_000

#: The spelling of new words looks back so many characters; the alphabet bounds its contexts.
DEPTH = 4
#: Its contexts occur at least so often, and make up at least such a share of all
#: characters, so each length has at most 100,000 of them.
LEAST_PLACES = 1000
LEAST_CHAR_SHARE = 1e-5
LEAST_DIVERGENCE = 0.002
#: Weight, in occurrences, of the shorter context's distribution.
PRIOR = 5.0
#: So many of the most frequent words are sent to all tasks, as are entries of the
#: tree with at least this share of all tokens; the others are joined.
FREQUENT_WORDS = 500_000
FREQUENT_SEQUENCE_SHARE = 2e-7
#: The others are joined in so many passes, so that only a part of them is on disk at once.
PASSES = 3
#: Bits of the place of a frequent word among all of them, and of a pair of such places.
PLACE_BITS = FREQUENT_WORDS.bit_length()
PAIR_BITS = 2 * PLACE_BITS
#: Counts are added up in at least so many parts, as a power of two.
PART_BITS = 8
#: Multiplied by this number, pairs spread evenly over all values of so many bits.
SPREAD = 0x1E3779B97F & ((1 << PAIR_BITS) - 1)

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_LOWER_SPACED = _LOWER[:9] + b" " * 5 + _LOWER[14:]


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; one without an id never is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _lower(texts: list[str]) -> list[bytes]:
    return [t.encode("utf-8", "replace").translate(_LOWER) for t in texts]


def _normal(texts: list[str]) -> list[str]:
    """Texts in lower case, with one space between words and none around them."""
    found = []
    for text in texts:
        words = text.encode("utf-8", "replace").translate(_LOWER_SPACED).strip(b" ")
        while b"  " in words:
            words = words.replace(b"  ", b" ")
        found.append(words.decode())
    return found


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, int)
    return key[first], np.add.reduceat(count[order], first) if len(key) else count


@dataclass(frozen=True)
class Spelling:
    """Kept contexts of characters by length, and each one's smoothed log distribution (base 10).

    The first row of ``logs`` belongs to the empty context; the others follow
    in the order of ``contexts``.
    """

    alphabet: list[int]
    contexts: list[np.ndarray]
    logs: np.ndarray

    def states(self) -> np.ndarray:
        """For every possible context of full length, the row of its longest kept suffix."""
        rows, first = np.zeros(1, dtype=np.int32), 1
        for kept in self.contexts:
            rows = np.tile(rows, SIZE)
            rows[kept] = np.arange(first, first + len(kept))
            first += len(kept)
        return rows


def _symbols(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts with ``DEPTH`` boundaries around each, where they are spaces, and where each text's end mark is.

    The first of the boundaries after a text is its end mark.
    """
    points = code_points(("\0" * DEPTH).join(["", *texts, ""]))
    ends = np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + DEPTH)
    symbols = table[points]
    for place in range(DEPTH):
        symbols[place] = BOUNDARY
        symbols[ends + place] = BOUNDARY
    return symbols, points == 32, ends


def _context_counts(training: DataFrame, alphabet: list[int]) -> DataFrame:
    """How often each sequence of ``DEPTH`` + 1 symbols occurs in the training texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = symbol_table(alphabet)
        for batch in batches:
            keys, counts = [np.zeros(1, np.int32)], [np.zeros(1, np.int64)]
            for _, part in chunks(batch["text"].fillna("").tolist(), 8 * AT_ONCE):
                texts = _normal(part)
                symbols = _symbols(texts, table)[0].astype(np.int32)
                grams = symbols[DEPTH:].copy()
                for back in range(1, DEPTH + 1):
                    grams |= symbols[DEPTH - back:-back] << (BITS * back)
                # Two boundaries at the end lie between texts, or after an empty one.
                grams = np.sort(grams[(grams & ((1 << 2 * BITS) - 1)) != 0])
                first = np.flatnonzero(np.diff(grams, prepend=-1))
                keys.append(grams[first]), counts.append(np.diff(first, append=len(grams)))
                counts[0] += texts.count("")
            gram, n = _merge(keys, counts)
            yield pd.DataFrame({"gram": gram.astype("int64"), "n": n})[n > 0]

    return training.select("text").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def fit_spelling(training: DataFrame) -> Spelling:
    """Grow the tree over characters on all training texts; only kept contexts reach the driver."""
    alphabet = learn_alphabet(training, "text", lower=True)
    grams = _context_counts(training, alphabet).checkpoint()
    symbol, context = F.col("gram").bitwiseAND(SIZE - 1), F.shiftright("gram", BITS)
    levels = [grams.groupBy(F.col("gram").bitwiseAND((1 << (BITS * (k + 1))) - 1).alias("gram")).agg(F.sum("n").alias("n"))
              .select(context.alias("context"), symbol.alias("symbol"), "n") for k in range(DEPTH + 1)]
    root = np.zeros(SIZE)
    for row in levels[0].collect():
        root[row.symbol] = row.n
    least = max(LEAST_PLACES, LEAST_CHAR_SHARE * root.sum())
    logs, contexts = [((root + PRIOR / SIZE) / (root.sum() + PRIOR))[None, :]], []
    shorter, rows = levels[0], np.zeros(1, dtype=np.int64)
    for k in range(1, DEPTH + 1):
        total = levels[k].groupBy("context").agg(F.sum("n").alias("total")).where(F.col("total") >= least)
        own = levels[k].join(total, "context").withColumn("suffix", F.col("context").bitwiseAND((1 << (BITS * (k - 1))) - 1))
        above = shorter.join(shorter.groupBy("context").agg(F.sum("n").alias("above_total")), "context").select(
            F.col("context").alias("suffix"), "symbol", (F.col("n") / F.col("above_total")).alias("above"))
        share = F.col("n") / F.col("total")
        kept = (own.join(above, ["suffix", "symbol"]).groupBy("context")
                .agg(F.sum(share * F.log(share / F.col("above"))).alias("divergence"))
                .where(F.col("divergence") >= LEAST_DIVERGENCE).select("context"))
        table = levels[k].join(kept, "context").toArrow()
        found, row = np.unique(table["context"].to_numpy(), return_inverse=True)
        counts = np.zeros((len(found), SIZE))
        counts[row, table["symbol"].to_numpy()] = table["n"].to_numpy()
        parents = np.concatenate(logs)[rows[found & ((1 << (BITS * (k - 1))) - 1)]]
        rows = np.tile(rows, SIZE)
        rows[found] = np.arange(len(found)) + sum(map(len, logs))
        logs.append((counts + PRIOR * parents) / (counts.sum(axis=1, keepdims=True) + PRIOR))
        contexts.append(found)
        shorter = levels[k]
    table = np.log10(np.concatenate(logs))
    table[:, RARE] -= np.log10(0x110000 - len(alphabet))  # shared evenly by all characters outside the alphabet
    return Spelling(alphabet, contexts, table.astype(np.float32))


def word_counts(training: DataFrame) -> DataFrame:
    """Occurrences ``c`` of each word, by its hash, in the training texts, and those ``before`` another word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside = byte_set(letters_and_digits=False)
        for batch in batches:
            keys, counts = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
            for words, sizes in _words(batch, inside):
                word, n = np.unique(words, return_counts=True)
                last = np.searchsorted(word, words[np.cumsum(sizes)[sizes > 0] - 1])
                keys.append(word), counts.append(np.stack((n, n - np.bincount(last, minlength=len(word))), axis=1))
            word, n = _merge(keys, counts)
            yield pd.DataFrame({"word": word, "n": n[:, 0], "before": n[:, 1]})

    return (training.select("text").mapInPandas(count, "word long, n long, before long")
            .groupBy("word").agg(F.sum("n").alias("c"), F.sum("before").alias("before")))


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Spark's ``xxhash64`` of two longs each."""
    p1, p2, p3, p4, p5 = map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    turn = lambda x, by: (x << np.uint64(by)) | (x >> np.uint64(64 - by))
    found = np.full(len(first), 42, dtype=np.uint64)
    for part in (first, second):
        found = found + p5 + np.uint64(8)
        found = turn(found ^ (turn(part.view(np.uint64) * p2, 31) * p1), 27) * p1 + p4
        found = (found ^ (found >> np.uint64(33))) * p2
        found = (found ^ (found >> np.uint64(29))) * p3
        found ^= found >> np.uint64(32)
    return found.view(np.int64)


def _merge_pairs(context: np.ndarray, shorter: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sum counts by pair; the pairs' hashes come first, in ascending order."""
    key = _joined(context, shorter)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))[:len(key)])
    at = order[first]
    return key[first], context[at], shorter[at], np.add.reduceat(n[order], first) if len(first) else n


def _dealt(hashes: np.ndarray, part_bits: int, *columns: np.ndarray) -> list[list[np.ndarray]]:
    """Columns in the order of ascending ``hashes``, each cut into parts by the hashes' first bits."""
    half = 1 << (part_bits - 1)
    cuts = np.searchsorted(hashes, np.arange(1 - half, half) << (64 - part_bits))
    return [np.split(column, cuts) for column in columns]


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    """The values of all arrays in each column, one after another."""
    return [table[name].combine_chunks().flatten().to_numpy().astype(np.int64) for name in names]


def _sequence_hashes(words: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` words up to each place; each joins those of the two sequences one word shorter."""
    found = [words[ends - back] for back in range(length - 1, -1, -1)]
    while len(found) > 1:
        found = [_joined(first, second) for first, second in zip(found, found[1:])]
    return found[0]


def _places(sizes: np.ndarray) -> np.ndarray:
    """Number of words before each word in its text."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _filter(keys: DataFrame) -> np.ndarray:
    """Bits set for all hashes ``key``; of bounded size, so others may pass too."""
    place = F.shiftright(F.col("key").bitwiseAND((1 << FILTER_BITS) - 1), 6)
    table = (keys.groupBy(place.cast("int").alias("place"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype="<i8")
    bits[table["place"].to_numpy()] = table["bits"].to_numpy()
    return bits.view(np.uint8)


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & ((1 << FILTER_BITS) - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _words(batch: pd.DataFrame, inside: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of texts or of stored stretches, and the number of words in each."""
    if "text" not in batch:
        yield from zip(batch["words"], batch["sizes"])
        return
    for _, part in chunks(batch["text"].fillna("").tolist(), AT_ONCE):
        words, sizes = word_hashes(_lower(part), inside)
        yield words.view(np.int64), sizes


def _sent(rows: DataFrame, values: tuple, sent: list[Broadcast] | None) -> Broadcast:
    """Values for all tasks; ``sent`` takes what can be destroyed once the rows made with it are stored."""
    shared = rows.sparkSession.sparkContext.broadcast(values)
    if sent is not None:
        sent.append(shared)
    return shared


def _stretches(training: DataFrame, tree: np.ndarray, often: np.ndarray, length: int = 2, sent: list[Broadcast] | None = None) -> DataFrame:
    """The parts of the training texts where contexts of more than ``length`` words (two at least) can be, each with the word after it.

    All pairs of words in such a context occur ``often``, and the ``tree`` has its last ``length`` words.
    """
    shared = _sent(training, (tree, often), sent)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, often = shared.value
        inside = byte_set(letters_and_digits=False)
        for batch in batches:
            for words, sizes in _words(batch, inside):
                if len(words) < 4:
                    continue
                pairs = _joined(words[:-1], words[1:])
                inner = _places(sizes) > 0
                linked = np.concatenate(([False], _passes(often, pairs))) & inner
                last = np.flatnonzero(linked[1:-2] & linked[2:-1] & inner[3:]) + 2  # of three linked words with one after them
                last = last[_passes(tree, ~words[last])]
                last = last[_passes(tree, ~pairs[last - 1])]
                starts = np.flatnonzero(~linked)
                run = np.searchsorted(starts, last, side="right") - 1
                if length > 2:
                    last = last[last - starts[run] >= length]
                    for k in range(3, length + 1):
                        last = last[_passes(tree, ~_sequence_hashes(words, last, k))]
                    run = np.searchsorted(starts, last, side="right") - 1
                final = np.flatnonzero(np.diff(run, append=-1))
                starts, lengths = starts[run[final]], last[final] + 2 - starts[run[final]]
                if len(starts):
                    place = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
                    yield pd.DataFrame({"words": [words[place]], "sizes": [lengths]})

    return training.mapInPandas(find, "words array<long>, sizes array<long>")


def _pairs(training: DataFrame, frequent: np.ndarray, contexts: np.ndarray, part_bits: int = PART_BITS,
           sent: list[Broadcast] | None = None) -> DataFrame:
    """Words (``shorter``) that follow a word (``context``) more than once, and how often (``n``).

    Nearly every place of the texts has such a pair to count. So those of
    ``frequent`` words, given as their sorted hashes, travel as numbers of four
    bytes, many in a row. Contexts pass the filter ``contexts``.
    """
    rest_bits = PAIR_BITS - part_bits
    shared = _sent(training, (frequent, contexts), sent)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, contexts = shared.value
        table, inside, parts = HashTable(frequent), byte_set(letters_and_digits=False), np.arange(1 << part_bits)
        for batch in batches:
            keys, counts, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((2, 0), np.int64)]
            for words, sizes in _words(batch, inside):
                first = np.flatnonzero(_places(sizes)[1:] > 0)
                first = first[_passes(contexts, words[first])]
                at, known = table.find(words)
                both = known[first] & known[first + 1]
                others.append(np.stack((words[first[~both]], words[first[~both] + 1])))
                first = first[both]
                pair, n = np.unique((at[first] << PLACE_BITS | at[first + 1]) * SPREAD & ((1 << PAIR_BITS) - 1), return_counts=True)
                keys.append(pair), counts.append(n)
            pair, n = _merge(keys, counts)
            cuts = np.searchsorted(pair, parts[1:] << rest_bits)
            context, shorter = np.concatenate(others, axis=1)
            key, *other = _merge_pairs(context, shorter, np.ones(len(context), np.int64))
            context, shorter, times = _dealt(key, part_bits, *other)
            yield pd.DataFrame({"part": parts, "pair": np.split(pair & ((1 << rest_bits) - 1), cuts), "n": np.split(n, cuts),
                                "context": context, "shorter": shorter, "times": times})

    def add(table: pa.Table) -> pa.Table:
        frequent = shared.value[0]
        pair, n, context, shorter, times = _columns(table, "pair", "n", "context", "shorter", "times")
        pair, n = _merge([pair], [n])
        pair = (pair | table["part"][0].as_py() << rest_bits) * pow(SPREAD, -1, 1 << PAIR_BITS) & ((1 << PAIR_BITS) - 1)
        _, context, shorter, times = _merge_pairs(context, shorter, times)
        n = np.concatenate((n, times))
        found = pa.table({"context": np.concatenate((frequent[pair >> PLACE_BITS], context)),
                          "shorter": np.concatenate((frequent[pair & ((1 << PLACE_BITS) - 1)], shorter)), "n": n})
        return found.filter(pa.array(n > 1))

    return (training.select("text").mapInPandas(count, "part long, pair array<int>, n array<int>, context array<long>, shorter array<long>, times array<int>")
            .groupBy("part").applyInArrow(add, "context long, shorter long, n long"))


def _followers(training: DataFrame, length: int, tree: np.ndarray | None, contexts: np.ndarray | None, part_bits: int = PART_BITS,
               sent: list[Broadcast] | None = None) -> DataFrame:
    """What follows the contexts of ``length`` words more than once.

    ``shorter`` is the sequence of the context without its first word and the
    next word, ``n`` its occurrences after the context. A row without
    ``shorter`` has all occurrences of the context before a word. The ``tree``
    has all shorter contexts at the same place, and every ``shorter`` that is
    repeated; the context itself passes the filter ``contexts``.
    """
    shared = _sent(training, (tree, contexts), sent)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, contexts = shared.value
        inside = byte_set(letters_and_digits=False)
        for batch in batches:
            keys, counts, pairs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((2, 0), np.int64)]
            for words, sizes in _words(batch, inside):
                ends = np.flatnonzero(_places(sizes)[1:] >= length)  # of contexts with a word after them
                for k in range(1, length):
                    ends = ends[_passes(tree, ~_sequence_hashes(words, ends, k))]
                context = _sequence_hashes(words, ends, length)
                if contexts is not None:
                    own = _passes(contexts, context)
                    ends, context = ends[own], context[own]
                every, n = np.unique(context, return_counts=True)
                keys.append(every), counts.append(n)
                shorter = _sequence_hashes(words, ends + 1, length)
                if length > 1:
                    own = _passes(tree, shorter)
                    context, shorter = context[own], shorter[own]
                pairs.append(np.stack((context, shorter)))
            every, n = _merge(keys, counts)
            every, total = _dealt(every, part_bits, every, n)
            context, shorter = np.concatenate(pairs, axis=1)
            key, *pair = _merge_pairs(context, shorter, np.ones(len(context), np.int64))
            context, shorter, n = _dealt(key, part_bits, *pair)
            yield pd.DataFrame({"part": np.arange(1 << part_bits), "every": every, "total": total, "context": context, "shorter": shorter, "n": n})

    def add(table: pa.Table) -> pa.Table:
        every, total, context, shorter, n = _columns(table, "every", "total", "context", "shorter", "n")
        every, total = _merge([every], [total])
        _, context, shorter, n = _merge_pairs(context, shorter, n)
        context, shorter, n = context[n > 1], shorter[n > 1], n[n > 1]
        alone = np.arange(len(every) + len(n)) < len(every)
        return pa.table({"context": np.concatenate((every, context)), "shorter": pa.array(np.concatenate((every, shorter)), mask=alone),
                         "n": np.concatenate((total, n))})

    return (training.mapInPandas(count, "part long, every array<long>, total array<int>, context array<long>, shorter array<long>, n array<int>")
            .groupBy("part").applyInArrow(add, "context long, shorter long, n long"))


def _stored(rows: DataFrame, path: str, sent: list[Broadcast] | None = None) -> DataFrame:
    """Rows read again from a file; the broadcasts ``sent`` for them are destroyed, as each leaves copies on every disk."""
    rows.write.parquet(path)
    while sent:
        sent.pop().destroy()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def grow(training: DataFrame, known: DataFrame, frequent: np.ndarray, tokens: int) -> tuple[DataFrame | None, int, np.ndarray | None]:
    """The tree over words as a table ``key``, ``value``, ``n``, the length of its longest contexts and a filter of its keys.

    ``known`` has each ``word`` with its occurrences ``c``, those ``before``
    another word and its probability ``p``; ``frequent`` has the hashes of the
    most frequent ones. A word's log probability (base 10) is that without context plus, for
    each kept context before it, the values of the context (its hash inverted)
    and of the context with the word. Each different follower leaves one
    occurrence to the shorter context, so a follower seen once needs no row.
    """
    spark = known.sparkSession
    contexts = _filter(known.where(F.col("c") >= LEAST_OCCURRENCES).select(F.col("word").alias("key")))
    if not contexts.any():
        return None, 0, None
    below, tree, length, bits = known.select(F.col("word").alias("shorter"), F.col("p").alias("below")), None, 0, None
    source, stretches, sent = training.select("text"), None, []
    part_bits = max(PART_BITS, (tokens >> 20).bit_length())  # about a million counts a part at most
    while True:
        folder = run_folder(spark, "contexts")
        if length >= 2:
            before, stretches = stretches, run_folder(spark, "contexts")
            source = _stored(_stretches(source, bits, contexts, length, sent), f"{stretches}/words", sent)
            if before:
                remove_run_folder(spark, before)
        if length == 0:
            found = _pairs(source, frequent, contexts, part_bits, sent).unionAll(
                known.where(F.col("before") >= LEAST_OCCURRENCES).select("word", F.lit(None).cast("long"), "before"))
        else:
            found = _followers(source, length + 1, bits, contexts if length == 1 else None, part_bits, sent)
        found = _stored(found, f"{folder}/found", sent)
        total, repeated = F.sum(F.when(F.col("shorter").isNull(), F.col("n"))), F.sum(F.when(F.col("shorter").isNotNull(), F.col("n") - 1))
        totals = (found.groupBy("context").agg(total.alias("total"), (total - repeated).alias("left"))
                  .where((F.col("total") >= LEAST_OCCURRENCES) & F.col("left").isNotNull()))
        odds = 1 + (F.col("n") - 1) / (F.col("left") * F.col("below"))
        grams = _stored(found.where("shorter is not null").join(totals, "context").join(below, "shorter")
                        .select("context", "shorter", "n", "total", "left", "below", odds.alias("odds")), f"{folder}/grams")
        # Each occurrence is predicted from all others; so chance does not pass for a pattern.
        others = F.log((F.col("n") - 2 + F.col("left") * F.col("below")) / ((F.col("total") - 1) * F.col("below")))
        single = (F.col("total") - F.sum("n")) * F.log(F.greatest(F.col("left") - 1, F.lit(0.5)) / (F.col("total") - 1))
        kept = (grams.groupBy("context", "total", "left").agg((F.sum(F.col("n") * others) + single).alias("gain"))
                .where(F.col("gain") >= LEAST_GAIN * F.col("total"))
                .select("context", "total", (F.col("left") / F.col("total")).alias("share")).checkpoint())
        if kept.isEmpty():
            remove_run_folder(spark, folder)
            break
        if length == 0:  # a context is at most as frequent as any two words in it
            contexts = _filter(found.where(F.col("shorter").isNotNull() & (F.col("n") >= LEAST_OCCURRENCES))
                               .select(F.xxhash64("context", "shorter").alias("key")))
        length += 1
        own = (grams.join(kept.drop("total"), "context")
               .select(F.xxhash64("context", "shorter").alias("key"), "n", "odds", (F.col("odds") * F.col("share") * F.col("below")).alias("below"))
               .checkpoint())
        level = (kept.select(F.bitwise_not("context").alias("key"), F.log10("share").alias("value"), F.col("total").alias("n"))
                 .unionAll(own.select("key", F.log10("odds").alias("value"), "n")))
        added = _filter(level)
        tree, bits = (level, added) if tree is None else (tree.unionAll(level), bits | added)
        below = own.select(F.col("key").alias("shorter"), "below")
        remove_run_folder(spark, folder)
    if stretches:
        remove_run_folder(spark, stretches)
    return tree, length, bits


def _word_spans(texts: list[str], sizes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts, and where in them each word starts and ends.

    A word ends with the space or end mark after it. ``sizes`` has the number of words per text.
    """
    symbols, after, ends = _symbols(texts, table)
    filled = sizes > 0
    after[ends[filled]] = True
    stops = np.flatnonzero(after)
    starts = np.concatenate(([0], stops[:-1] + 1)) if len(stops) else stops
    starts[(np.cumsum(sizes) - sizes)[filled]] = np.concatenate(([0], ends[:-1]))[filled] + DEPTH
    return symbols, starts, stops


def _spelled(symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray, states: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Log probability of the spelling of each of the given words."""
    if not len(starts):
        return np.zeros(0)
    lengths = stops - starts + 1
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) + np.repeat(starts - first, lengths)
    context = np.zeros(len(place), dtype=np.int32)
    for back in range(DEPTH, 0, -1):
        context = (context << BITS) | symbols[place - back]
    return np.add.reduceat(logs[states[context], symbols[place]].astype(np.float64), first)


def _lookups(words: np.ndarray, sizes: np.ndarray, longest: int, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the tree that the texts may need, and the words they belong to.

    Without its shorter context the tree has no longer one, and a context with a
    word only if it has the context, and the shorter one with that word.
    """
    place = _places(sizes)
    ends = np.flatnonzero(place[1:] > 0)
    context, shorter, follows = words[ends], words.copy(), np.ones(len(words), dtype=bool)
    ends_at, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for length in range(1, longest + 1):
        own = _passes(bits, ~context)
        ends, context = ends[own], context[own]
        ends_at.append(ends), keys.append(~context)
        own = follows[ends + 1]
        at = ends[own] + 1
        longer = _joined(context[own], shorter[at])
        own = _passes(bits, longer)
        at, longer = at[own], longer[own]
        ends_at.append(at), keys.append(longer)
        follows = np.zeros(len(words), dtype=bool)
        follows[at], shorter[at] = True, longer
        ends = ends[place[ends] >= length]
        context = _sequence_hashes(words, ends, length + 1)
    return np.concatenate(ends_at), np.concatenate(keys)


def _scan(documents: DataFrame) -> tuple[DataFrame, DataFrame, int, float]:
    """Fit the model and score each text as far as its frequent words and sequences go.

    Also returns the values of all others by key, the number of training tokens
    and the logarithm by which the baseline divides each token's count.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    documents = documents.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    training = documents.where("not held_out")
    ends = training.count()
    counts = word_counts(training).checkpoint()
    often = counts.groupBy("c").agg(F.count("*").alias("words")).orderBy(F.desc("c")).toArrow()
    often, each = often["c"].to_numpy(), often["words"].to_numpy()
    words, different, once = int((often * each).sum()), int(each.sum()), int(each[often == 1].sum())
    least = int(often[np.cumsum(each) > FREQUENT_WORDS].max(initial=0)) + 1
    tokens = words + ends
    unit = float(np.log10(tokens + different + (ends > 0) + 1))
    frequent = counts.where(F.col("c") >= least).orderBy("word").toArrow()
    new = (once + 1) / (words + 2)  # the chance that a word is a new one
    tree, longest, bits = grow(training, counts.withColumn("p", F.col("c") * ((1 - new) / max(1, words))), frequent["word"].to_numpy(), tokens)
    common = None
    if tree is not None:
        common = tree.where(F.col("n") >= FREQUENT_SEQUENCE_SHARE * tokens).select("key", "value").orderBy("key").toArrow()
        common = common["key"].to_numpy(), common["value"].to_numpy()
    shared = spark.sparkContext.broadcast((fit_spelling(training), frequent["word"].to_numpy(), frequent["c"].to_numpy(), bits, common))
    end_log = float(np.log10(ends + 1.0))
    last_share = ends / words if words else 0.0
    ready: list = []

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spelled, known, known_counts, bits, common = shared.value
        if not ready:
            ready.extend((symbol_table(spelled.alphabet), spelled.states(), HashTable(known), common and HashTable(common[0])))
        symbols, states, known_words, common_keys = ready
        inside = byte_set(letters_and_digits=False)
        for batch in batches:
            for start, part in chunks(batch["text"].fillna("").tolist(), AT_ONCE):
                texts = _normal(part)
                hashes, sizes = word_hashes([t.encode() for t in texts], inside)
                hashes = hashes.view(np.int64)
                at, hit = known_words.find(hashes)
                c = np.zeros(len(hashes))
                c[hit] = known_counts[at[hit]]
                last = np.cumsum(sizes)
                first = last - sizes
                # The log probability of a word by one occurrence in the training texts; new words are spelled.
                share = np.full(len(hashes), (1 - last_share) * (1 - new) / max(1, words))
                share[last[sizes > 0] - 1] = last_share * (1 - new) / max(1, words)
                values = np.log10(np.maximum(share, 1e-300))
                rare = np.flatnonzero(~hit)
                chars, starts, stops = _word_spans(texts, sizes, symbols)
                spelling = _spelled(chars, starts[rare], stops[rare], states, spelled.logs) + np.log10(new)
                odds = values[rare] - spelling
                values[hit] += np.log10(c[hit])
                values[rare] = spelling
                found = np.concatenate(([0], np.cumsum(hit)))
                cuts = (last - found[last])[:-1]
                ends_at, keys = _lookups(hashes, sizes, longest, bits) if longest else (np.zeros(0, np.int64),) * 2
                if longest:
                    at, own = common_keys.find(keys)
                    values += np.bincount(ends_at[own], common[1][at[own]], len(values))
                    ends_at, keys = ends_at[~own], keys[~own]
                order = np.argsort(ends_at, kind="stable")
                sequences = np.split(keys[order], np.searchsorted(ends_at[order], last[:-1]))
                empty = np.where(sizes == 0, spelled.logs[states[0], BOUNDARY], 0.0)
                rows = batch.iloc[start:start + len(part)]
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].to_numpy(), "held_out": rows["held_out"].to_numpy(), "n_tokens": sizes + 1,
                    "n_known": found[last] - found[first] + (ends > 0),
                    "logs": sums_per_text(np.log10(c + 1), first, last) + end_log,
                    "score": sums_per_text(values, first, last) + empty,
                    "rare": np.split(hashes[rare], cuts), "odds": np.split(odds.astype(np.float32), cuts),
                    "sequences": sequences})

    scanned = (documents.mapInPandas(scan, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                           "logs double, score double, rare array<long>, odds array<float>, sequences array<long>")
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    shared.destroy()
    values = counts.where(F.col("c") < least).select(F.col("word").alias("key"), "c", F.log10("c").alias("value"))
    if tree is not None:
        values = values.unionAll(tree.where(F.col("n") < FREQUENT_SEQUENCE_SHARE * tokens).select("key", F.lit(None).cast("long").alias("c"), "value"))
    return scanned, values, tokens, unit


def score_documents(documents: DataFrame) -> DataFrame:
    """One row per document row with its log probabilities (base 10).

    ``base_score`` sums, over words and end mark, the logarithm of
    (c + 1) / (N + V + 1), where c counts the token in the training texts, N
    all of their tokens and V the different ones. ``score`` is the model's
    probability of the text. Null texts count as empty.

    Frequent words are looked up in a table of bounded size; rare ones, and
    sequences that the tree may have, are joined with their values.
    """
    with shuffles_removed(documents.sparkSession):
        scanned, values, tokens, unit = _scan(documents)
        pairs = scanned.select("row", F.explode(F.arrays_zip("rare", "odds")).alias("w")).select("row", F.col("w.rare").alias("key"), "w.odds")
        pairs = pairs.unionAll(scanned.select("row", F.explode("sequences").alias("key"), F.lit(0.0).cast("float").alias("odds")))
        found = []
        for k in range(PASSES):
            own = F.pmod("key", F.lit(PASSES)) == k
            found.append(pairs.where(own).join(values.where(own), "key").groupBy("row")
                         .agg(F.count("c").alias("more"), F.sum(F.log10(F.col("c") + 1)).alias("more_logs"),
                              F.sum(F.col("odds") + F.col("value")).alias("gain")).checkpoint())
    rare = reduce(DataFrame.unionAll, found).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("more", "more_logs", "gain")))
    none = F.lit(0)
    return scanned.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", none)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", none) - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("score") + F.coalesce("gain", none)).alias("score"))
