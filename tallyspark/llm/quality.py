"""Document quality by the perplexity of a Kneser-Ney model of trusted text.

A character n-gram model with interpolated modified Kneser-Ney smoothing is
fitted on texts that people have marked as good. Text that such a model finds
hard to predict, such as encoding debris, shouting and table fragments, is of
low quality. How well text can be predicted differs by language, so the limit
comes from quantiles of the trusted documents of each language.

The alphabet is open: frequent characters are one symbol each, and every other
one is spelled by the four hexadecimal digits of its UTF-16 units. So the model
tells all characters apart and learns scripts that its training texts contain.
Only the digits 0 to 9 count as one character: which number a text gives says
nothing about its quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.sampling import hash_sample
from tallyspark.llm.symbols import BITS, SIZE, chunks, learn_alphabet, ngrams, own_positions, sums_per_text
from tallyspark.operators.ranks import nearest_rank_percentiles
from tallyspark.session import checkpoint_root

ORDER = 4
PRIOR_CHARS = 50
LEAST_DOCUMENTS = 30
#: Symbols after the text boundary that stand for hexadecimal digits.
DIGITS = 16
#: Log probabilities are multiples of this, so their sums are exact and equal texts score equally.
STEP = 2.0 ** -16
#: Characters scored at once; spelled ones take several symbols each.
PART_CHARS = 500_000


def _symbols(alphabet: list[int]) -> np.ndarray:
    """Symbol of every UTF-16 unit; 0 for those spelled by digits."""
    table = np.zeros(0x10000, dtype=np.uint8)
    table[np.asarray(alphabet, dtype=np.int64)] = np.arange(len(alphabet)) + 1 + DIGITS
    table[ord("0"):ord("9") + 1] = table[ord("0")]
    return table


def _encode(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram codes of all texts, and where each text's first and last codes are."""
    data = [t.encode("utf-16-le", "surrogatepass") for t in texts]
    units = np.frombuffer(b"".join(data), dtype="<u2")
    lengths = np.fromiter(map(len, data), dtype=np.int64, count=len(data)) // 2
    flat = table[units]
    spelled = np.flatnonzero(flat == 0)
    if len(spelled):
        sizes = np.ones(len(flat), dtype=np.int64)
        sizes[spelled] = 4
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        longer = np.empty(bounds[-1], dtype=np.uint8)
        longer[bounds[:-1]] = flat
        for digit in range(4):
            longer[bounds[spelled] + digit] = 1 + (units[spelled] >> (12 - 4 * digit) & 15)
        flat, lengths = longer, np.diff(bounds[np.concatenate(([0], np.cumsum(lengths)))])
    return ngrams(flat, lengths, ORDER)


@dataclass(frozen=True)
class QualityModel:
    """Log probabilities (base 10) of the n-grams of each length, and what perplexity is accepted.

    ``tables[k]`` holds, for n-grams of k + 1 symbols seen in training, their
    codes and log probabilities; ``backoffs[k]`` the log weight that the
    shorter context gets after each seen context of k + 1 symbols. At most
    ``SIZE ** ORDER`` entries, whatever the corpus. ``usual`` is the mean log
    probability of a character of the training texts.
    """

    alphabet: list[int]
    tables: list[tuple[np.ndarray, np.ndarray]]
    backoffs: list[tuple[np.ndarray, np.ndarray]]
    usual: float
    limits: dict[str | None, float]

    def dense(self) -> np.ndarray:
        """Log probability of every possible n-gram of full length."""
        grid = np.full(SIZE, -np.log10(SIZE), dtype=np.float32)
        for k in range(ORDER):
            if k:
                weight = np.zeros(SIZE ** k, dtype=np.float32)
                codes, logs = self.backoffs[k - 1]
                weight[codes] = logs
                grid = (weight.reshape(SIZE, -1, 1) + grid.reshape(1, -1, SIZE)).reshape(-1)
            codes, logs = self.tables[k]
            grid[codes] = logs
        return np.round(grid / STEP) * np.float32(STEP)


def _ngram_counts(texts: DataFrame, alphabet: list[int]) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _symbols(alphabet)
        for batch in batches:
            for _, part in chunks(batch["text"].tolist(), PART_CHARS):
                codes, starts, ends = _encode(part, table)
                gram, n = np.unique(codes[own_positions(starts, ends, len(codes))], return_counts=True)
                yield pd.DataFrame({"gram": gram, "n": n})

    return (texts.mapInPandas(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def _smoothed(counts: DataFrame, k: int, lower: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Interpolated probabilities of k-grams, and the weight each context leaves to (k-1)-grams.

    Count tables, context totals and lower-order probabilities are sharded by
    their n-gram and joined on it.
    """
    seen = {row.n: row.types for row in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("types")).collect()}
    n1, n2, n3, n4 = (max(1, seen.get(i, 0)) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    d1, d2, d3 = (min(max(d, 0.1), i) for i, d in ((0.9, 1 - 2 * y * n2 / n1), (1.9, 2 - 3 * y * n3 / n2), (2.9, 3 - 4 * y * n4 / n3)))
    discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
    grams = counts.withColumn("discount", discount).withColumn("context", F.shiftright("gram", BITS))
    totals = grams.groupBy("context").agg(F.sum("n").alias("total"), F.sum("discount").alias("left"))
    weights = totals.select("context", "total", (F.col("left") / F.col("total")).alias("weight"))
    joined = grams.join(weights, "context")
    own = (F.col("n") - F.col("discount")) / F.col("total")
    if lower is None:
        return joined.select("gram", (own + F.col("weight") / SIZE).alias("p")), weights
    suffix = F.col("gram").bitwiseAND((1 << (BITS * (k - 1))) - 1)
    return (joined.withColumn("suffix", suffix)
            .join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("shorter")), "suffix")
            .select("gram", (own + F.col("weight") * F.col("shorter")).alias("p"))), weights


def _arrays(table: DataFrame, code: str, value: str) -> tuple[np.ndarray, np.ndarray]:
    local = table.select(code, F.log10(value).cast("float").alias("v")).toPandas()
    return local[code].to_numpy(dtype=np.int64), local["v"].to_numpy(dtype=np.float32)


def fit(texts: DataFrame) -> QualityModel:
    """Fit the model on a table of trusted ``text``, without limits yet.

    The highest order uses occurrence counts; each lower one counts the
    distinct symbols that precede an n-gram.
    """
    texts = texts.select(F.coalesce("text", F.lit("")).alias("text"))
    frequent = learn_alphabet(texts.select(F.regexp_replace("text", "[0-9]", "").alias("text")), "text")
    alphabet = [ord("0"), *(point for point in frequent if point < 0x10000)][:SIZE - 1 - DIGITS]
    counts = {ORDER: _ngram_counts(texts, alphabet).checkpoint()}
    for k in range(ORDER - 1, 0, -1):
        mask = (1 << (BITS * k)) - 1
        counts[k] = (counts[k + 1].groupBy(F.col("gram").bitwiseAND(mask).alias("gram"))
                     .agg(F.count("*").alias("n")))
    tables, backoffs, lower = [], [], None
    for k in range(1, ORDER + 1):
        lower, weights = _smoothed(counts[k], k, lower)
        lower = lower.checkpoint()
        tables.append(_arrays(lower, "gram", "p"))
        if k > 1:
            backoffs.append(_arrays(weights, "context", "weight"))
    total = counts[ORDER].join(lower, "gram").agg(F.sum(F.col("n") * F.log10("p"))).first()[0]
    chars = texts.agg(F.sum(F.length("text") + 1)).first()[0]
    return QualityModel(alphabet, tables, backoffs, total / chars if total else 0.0, {})


def fluency(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Mean log probability (base 10) of a text's characters, its end included; null counts as empty.

    A short text says little, so each text is scored as if it followed
    ``PRIOR_CHARS`` characters of usual trusted text.
    """
    shared = spark.sparkContext.broadcast(model)
    ready: list = []

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if not ready:
            ready.extend((_symbols(shared.value.alphabet), shared.value.dense()))
        symbols, logs = ready
        for batch in texts:
            found = [np.zeros(0)]
            for _, part in chunks(batch.fillna("").tolist(), PART_CHARS):
                codes, starts, ends = _encode(part, symbols)
                chars = np.fromiter(map(len, part), dtype=np.int64, count=len(part)) + 1
                total = sums_per_text(logs[codes], starts, ends) + PRIOR_CHARS * shared.value.usual
                found.append(total / (chars + PRIOR_CHARS))
            yield pd.Series(np.concatenate(found))

    return score(text)


def perplexity(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Perplexity per character of a text: ten to the power of its negative :func:`fluency`."""
    return F.pow(F.lit(10.0), -fluency(spark, model, text))


def fit_with_limits(documents: DataFrame, labels: DataFrame,
                    training_documents: int = 4000) -> tuple[QualityModel, DataFrame]:
    """Fit on documents labelled good and set each language's highest accepted perplexity.

    Half of the good documents, chosen by a hash of their id, fit the model;
    about ``training_documents`` of them at most. All of the other half set
    the limits: twice as far above the 95% quantile as that is above the
    median, in logarithms, so a limit rests on many documents and few good
    ones exceed it. A language with fewer than ``LEAST_DOCUMENTS`` of them, or none given,
    uses the limit of all languages together; without any good document,
    everything is accepted. Returns the model and every document's id,
    language and perplexity.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    fits = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    sample = hash_sample(good.where(fits), "doc_id", training_documents)
    model = fit(documents.join(F.broadcast(sample), "doc_id", "left_semi"))
    scored = documents.select("doc_id", "lang", perplexity(spark, model, F.col("text")).alias("perplexity")).checkpoint()
    trusted = scored.join(good.where(~fits), "doc_id", "left_semi").select("lang", "perplexity")
    every = trusted.select(F.lit(None).cast("string").alias("lang"), "perplexity")
    groups = (trusted.where("lang is not null").unionAll(every)
              .select(F.struct("lang").alias("of"), "perplexity"))
    quantiles = nearest_rank_percentiles(groups, "of", "perplexity", {"median": 0.5, "high": 0.95}).where(
        f"of.lang is null or n >= {LEAST_DOCUMENTS}")
    limits = {row.of.lang: row.high ** 3 / row.median ** 2 for row in quantiles.collect()}
    return replace(model, limits=limits), scored


def accepted(model: QualityModel, lang: Column, score: Column) -> Column:
    """Whether a perplexity is within its language's limit."""
    limit = F.lit(model.limits.get(None, float("inf")))
    for name, value in model.limits.items():
        if name is not None:
            limit = F.when(lang == name, value).otherwise(limit)
    return score <= limit


def classify_documents(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """One row per document: ``doc_id``, ``lang``, ``perplexity`` and ``keep``.

    A null text counts as an empty one; repeated rows are each classified.
    """
    model, scored = fit_with_limits(documents, labels, **options)
    return scored.withColumn("keep", accepted(model, F.col("lang"), F.col("perplexity")))


def keep_good_documents(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents whose perplexity is usual for their language, all columns unchanged.

    Texts are scored again while they are filtered, which costs less than
    shuffling them to join the scores.
    """
    model, _ = fit_with_limits(documents, labels, **options)
    score = perplexity(documents.sparkSession, model, F.col("text"))
    return documents.where(accepted(model, F.col("lang"), score))


def rank_documents(documents: DataFrame, labels: DataFrame, reached_by: float = 0.95,
                   training_documents: int = 4000) -> DataFrame:
    """One row per document: ``doc_id``, ``score``, ``limit`` and ``keep``.

    ``score`` is the :func:`fluency` of the text under a model of documents
    labelled good, about ``training_documents`` of them at most; equal texts
    score equally. Labelled documents whose id is a multiple of five are held
    out. ``limit`` is the highest score that at least the share ``reached_by``
    of the good ones among them reach, null if there are none; then every text
    is kept. A null text has no score and is not kept.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    held_out = F.col("doc_id") % 5 == 0
    texts = documents.select("doc_id", "text").where("text is not null")
    sample = hash_sample(good.where(~held_out), "doc_id", training_documents)
    model = fit(texts.join(sample, "doc_id", "left_semi"))
    score = F.when(F.col("text").isNotNull(), fluency(spark, model, F.col("text")))
    scored = documents.select("doc_id", score.alias("score")).checkpoint()
    tested = scored.join(good.where(held_out), "doc_id", "left_semi").select(F.lit(0).alias("all"), (-F.col("score")).alias("cost"))
    found = nearest_rank_percentiles(tested, "all", "cost", {"cost": reached_by}).first()
    limit = F.lit(None if found is None else -found["cost"]).cast("double")
    keep = F.col("score").isNotNull() & F.coalesce(F.col("score") >= limit, F.lit(True))
    return scored.select("doc_id", "score", limit.alias("limit"), keep.alias("keep"))
