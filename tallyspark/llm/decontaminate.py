"""Training documents that contain passages of a benchmark, by spaced seeds.

A seed hashes five words at fixed places of a short window and ignores the
others, so a passage still meets its source when single words were replaced.
Where a document's seed equals one of the benchmark, the two texts are laid
over each other there and compared word by word. Words are runs of letters,
combining marks and digits in lower case, so punctuation and spacing do not matter.

:func:`shared_passages` reports only passages that agree word for word, and how
long they are.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.symbols import chunks
from tallyspark.llm.words import byte_set, word_hashes

#: Places of the hashed words. Together they find every aligned stretch of 13
#: words with at most two replaced.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5))
#: Runs of words for items under 13 words: such an item is cut into one part more
#: than words may be replaced, so one part is always whole.
RUNS = ((0, 1), (0, 1, 2), (0, 1, 2, 3))
#: Shorter items occur in texts by chance, so only a text of the same words counts.
LEAST_WORDS = 5
PASSAGE_WORDS = 13
SIMILARITY = 0.8
BLOCK_WORDS = 2_000_000
FILTER_BITS = 22

_BASE = 0x9E3779B97F4A7C15


def _plain(text: str) -> bytes:
    """The text in lower case; what separates words in it is ASCII."""
    if not text.isascii():
        kinds = {c: unicodedata.category(c) for c in set(text) if c > "\x7f"}
        separators = [c for c, kind in kinds.items() if kind[0] not in "LM" and kind != "Nd"]
        if len(separators) > 20:
            text = text.translate(dict.fromkeys(map(ord, separators), " "))
        else:
            for c in separators:
                text = text.replace(c, " ")
    return text.lower().encode("utf-8", "replace")


def _hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    words, counts = word_hashes([_plain(t) for t in texts], byte_set(letters_and_digits=True))
    return words, np.concatenate(([0], np.cumsum(counts)))


def _seeds(words: np.ndarray, runs: bool) -> Iterator[np.ndarray]:
    """Per mask, the hash of the seed at each word; windows may run over a text's end."""
    for number, places in enumerate(SEEDS + RUNS if runs else SEEDS):
        size = max(0, len(words) - places[-1])
        seed = np.full(size, number + 1, dtype=np.uint64)
        for place in places:
            seed = (seed ^ words[place:place + size]) * np.uint64(0x9E3779B97F4A7C15)
            seed ^= seed >> np.uint64(32)
        yield seed


class _Block:
    """A bounded part of the benchmark, ready for lookups."""

    def __init__(self, items: list[int], texts: list[str]):
        self.items = items
        self.words, self.bounds = _hashes(texts)
        seeds, places = [], []
        sizes = np.diff(self.bounds)
        self.whole: dict[bytes, list[int]] = {}
        for item in np.flatnonzero((sizes > 0) & (sizes < LEAST_WORDS)).tolist():
            self.whole.setdefault(self._sequence(self.words, self.bounds, item), []).append(item)
        short = np.flatnonzero((sizes >= LEAST_WORDS) & (sizes < PASSAGE_WORDS))
        self.runs = len(short) > 0
        for places_in_mask, seed in zip(SEEDS, _seeds(self.words, False)):
            at = np.arange(len(seed))
            whole = at + places_in_mask[-1] < self.bounds[np.searchsorted(self.bounds, at, "right")] if len(at) else at
            seeds.append(seed[whole]), places.append(at[whole])
        if self.runs:
            by_length = dict(zip(map(len, RUNS), list(_seeds(self.words, True))[len(SEEDS):]))
            for first, size in zip(self.bounds[short].tolist(), sizes[short].tolist()):
                parts = 1 + int(size * (1 - SIMILARITY) + 1e-9)
                cuts = [size * part // parts for part in range(parts + 1)]
                for start, end in zip(cuts, cuts[1:]):
                    seed = by_length[min(end - start, len(RUNS[-1]))]
                    seeds.append(seed[first + start:first + start + 1]), places.append(np.array([first + start]))
        order = np.argsort(seeds := np.concatenate(seeds), kind="stable")
        self.seeds, self.places = seeds[order], np.concatenate(places)[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.seeds >> np.uint64(64 - FILTER_BITS)] = True

    @staticmethod
    def _sequence(words: np.ndarray, bounds: np.ndarray, text: int) -> bytes:
        return words[bounds[text]:bounds[text + 1]].tobytes()

    def passages(self, words: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int, int]]:
        """(text, item, equal words) for each text and item that share a passage."""
        diagonals = set()
        for seed in _seeds(words, self.runs):
            at = np.flatnonzero(self.filter[seed >> np.uint64(64 - FILTER_BITS)])
            low = np.searchsorted(self.seeds, seed[at], "left")
            high = np.searchsorted(self.seeds, seed[at], "right")
            hit = high > low
            at, low, count = at[hit], low[hit], (high - low)[hit]
            place = self.places[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
            at = np.repeat(at, count)
            text = np.searchsorted(bounds, at, "right") - 1
            item = np.searchsorted(self.bounds, place, "right") - 1
            diagonals.update(zip(text.tolist(), item.tolist(), (at - place).tolist()))
        best: dict[tuple[int, int], int] = {}
        for text, item, shift in diagonals:
            first, last = self.bounds[item], self.bounds[item + 1]
            start, end = max(first, bounds[text] - shift), min(last, bounds[text + 1] - shift)
            equal = self.words[start:end] == words[start + shift:end + shift]
            width = min(PASSAGE_WORDS, int(last - first))
            if len(equal) < width:
                continue
            sums = np.concatenate(([0], np.cumsum(equal)))
            if (sums[width:] - sums[:-width]).max() >= SIMILARITY * width:
                best[text, item] = max(best.get((text, item), 0), int(equal.sum()))
        if self.whole:
            for text in np.flatnonzero(np.diff(bounds) < LEAST_WORDS).tolist():
                for item in self.whole.get(self._sequence(words, bounds, text), ()):
                    best[text, item] = int(bounds[text + 1] - bounds[text])
        return {(text, item, equal) for (text, item), equal in best.items()}


class _Runs:
    """Hashes of word sequences of any length, each taken from two running sums."""

    def __init__(self, words: np.ndarray):
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(words), base, dtype=np.uint64))))

        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers(_BASE)[:-1], dtype=np.uint64)))
        self.back = powers(pow(_BASE, -1, 1 << 64))

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        found = (self.sums[starts + length] - self.sums[starts]) * self.back[starts]
        return (found ^ (found >> np.uint64(32))) * np.uint64(_BASE)


class _Passages:
    """A bounded part of the benchmark, ready for finding equal passages."""

    def __init__(self, items: list[int], texts: list[str], passage_words: int):
        self.items, self.passage_words = items, passage_words
        words, self.bounds = _hashes(texts)
        self.runs = _Runs(words)
        sizes = np.diff(self.bounds)
        self.by_width: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for width in np.unique(np.minimum(sizes[sizes > 0], passage_words)).tolist():
            owners = np.flatnonzero(sizes >= width if width == passage_words else sizes == width)
            item, starts = self._starts(self.bounds, owners, width)
            found = np.unique(np.rec.fromarrays((self.runs.at(starts, width), item), names="hash,item"))
            self.by_width[width] = found["hash"].copy(), found["item"].copy()

    @staticmethod
    def _starts(bounds: np.ndarray, texts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Where sequences of ``width`` words start in some texts, and in which."""
        counts = np.maximum(bounds[texts + 1] - bounds[texts] - width + 1, 0)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(texts, counts), np.repeat(bounds[texts], counts) + within

    def _longest(self, runs: _Runs, starts: np.ndarray, end: int, item: int) -> int:
        """Length of the longest run that an item shares with a text, among those from given places."""
        low, high = self.passage_words, int(min(end - starts[0], self.bounds[item + 1] - self.bounds[item]))
        while low < high:
            length = (low + high + 1) // 2
            own = np.arange(self.bounds[item], self.bounds[item + 1] - length + 1)
            if np.isin(runs.at(starts[starts + length <= end], length), self.runs.at(own, length)).any():
                low = length
            else:
                high = length - 1
        return low

    def find(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, words of the longest shared run) for each text and item that leaks into it."""
        runs, texts = _Runs(words), np.arange(len(bounds) - 1)
        for width, (hashes, items) in self.by_width.items():
            text, starts = self._starts(bounds, texts, width)
            own = runs.at(starts, width)
            low = np.searchsorted(hashes, own, "left")
            hit = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == own)
            low, count = low[hit], np.searchsorted(hashes, own[hit], "right") - low[hit]
            item = items[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
            text, starts = np.repeat(text[hit], count), np.repeat(starts[hit], count)
            order = np.lexsort((starts, item, text))
            text, item, starts = text[order], item[order], starts[order]
            new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0))
            for first, last in zip(new.tolist(), [*new[1:].tolist(), len(text)]):
                t, i = int(text[first]), int(item[first])
                yield t, i, width if width < self.passage_words else self._longest(runs, starts[first:last], int(bounds[t + 1]), i)


def _blocks(benchmark: DataFrame, prepare: Callable[[list[int], list[str]], object] = _Block) -> Iterator[Broadcast]:
    """The benchmark in blocks of about two million words, each prepared and sent to all tasks."""
    items = benchmark.where("text is not null").select("item_id", "text")
    n_words = items.agg(F.sum(F.size(F.split("text", r"[^\p{L}\p{N}]+")))).first()[0] or 0
    blocks = 1 + n_words // BLOCK_WORDS
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == number).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(prepare([r.item_id for r in rows], [r.text for r in rows]))


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages that documents share with benchmark items.

    Returns ``doc_id``, ``item_id`` and ``equal_words`` for each document row
    and item with an aligned stretch of 13 words, or a whole shorter item, of
    which at least 80% are equal. Items with fewer than five words match only
    documents of just these words; null texts count as empty, and empty ones
    match nothing.

    The benchmark is handled in blocks of about two million words, each sent
    to all tasks; a larger benchmark takes more passes over the documents.
    """
    found = None
    for shared in _blocks(benchmark):

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start, part in chunks(batch["text"].fillna("").tolist()):
                    hits = sorted(shared.value.passages(*_hashes(part)))
                    ids = batch["doc_id"].iloc[[start + text for text, _, _ in hits]].to_numpy()
                    yield pd.DataFrame({"doc_id": ids, "item_id": [shared.value.items[i] for _, i, _ in hits],
                                        "equal_words": [n for _, _, n in hits]})

        part = documents.select("doc_id", "text").mapInPandas(scan, "doc_id long, item_id long, equal_words long")
        found = part if found is None else found.unionAll(part)
    return found


def shared_passages(documents: DataFrame, benchmark: DataFrame, passage_words: int = 13) -> DataFrame:
    """Benchmark items that leak into documents word for word.

    An item leaks if ``passage_words`` of its consecutive words, or all words
    of a shorter one, also stand consecutively in the document. Returns one row
    per ``doc_id`` and ``item_id``, with the length in words of the longest run
    that both share as ``matched_words``. Texts that are null or hold no words
    match nothing; of rows with equal ids the longest match counts.
    """
    found = None
    for shared in _blocks(benchmark, lambda items, texts: _Passages(items, texts, passage_words)):

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start, part in chunks(batch["text"].fillna("").tolist()):
                    hits = list(shared.value.find(*_hashes(part)))
                    ids = batch["doc_id"].iloc[[start + text for text, _, _ in hits]].to_numpy()
                    yield pd.DataFrame({"doc_id": ids, "item_id": [shared.value.items[i] for _, i, _ in hits],
                                        "matched_words": [n for _, _, n in hits]})

        part = documents.select("doc_id", "text").mapInPandas(scan, "doc_id long, item_id long, matched_words int")
        found = part if found is None else found.unionAll(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("matched_words").alias("matched_words"))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per contaminated document: ``doc_id`` and its benchmark items, sorted."""
    return (benchmark_passages(documents, benchmark).groupBy("doc_id")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                 F.max("equal_words").alias("most_equal_words")))


def _leaks(shared: Broadcast, text: Column) -> Column:
    """Whether a text shares a passage with a block of the benchmark."""

    @F.pandas_udf("boolean")
    def leaks(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = np.zeros(len(batch), dtype=bool)
            for start, part in chunks(batch.fillna("").tolist()):
                found[[start + text for text, _, _ in shared.value.passages(*_hashes(part))]] = True
            yield pd.Series(found)

    return leaks(text)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, all columns unchanged.

    Each row is judged by its own text, whatever its id.
    """
    for shared in _blocks(benchmark):
        documents = documents.where(~_leaks(shared, F.col("text")))
    return documents
