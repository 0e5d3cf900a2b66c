"""Personal data in texts, by known formats and by the contexts they occur in.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern. These then serve as seeds: the words that often come right before a
known identifier form patterns ("mail", "call"), and what else follows a
reliable pattern is taken for an identifier too, although its format is not
known. Patterns and identifiers confirm each other in a few passes.

Everything runs as built-in expressions. A text is split at the matches of a
pattern, so the lengths of the parts give each match's place.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_root

#: Possessive quantifiers keep the matches of the plain greedy forms but need no stack.
FORMATS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HINTS = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
CONTEXT = "context"
SPANS = "array<struct<hit:string,start:int,end:int,before:string>>"
SLICE = 256
_GROUP = r"[(+]*+[0-9](?:[0-9().+/-]*[0-9)])?(?=[\s\p{Punct}]|$)"
#: Groups of digits with single spaces between them, or unbroken strings with a
#: digit or an at sign, which identifiers of any format have.
CANDIDATE = rf"(?<!\S)(?:{_GROUP}(?:\x20{_GROUP})++[,;:.!?\"'\]}}>]*+(?!\S)|[^\s0-9@]*+[0-9@]\S*+)"
LEAST_CHARS = 6
LEAST_SEEDS = 5
CONFIDENCE = 0.8
PASSES = 3


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the checksum of up to 20 digits holds; every second one counts double, less 9 above 9."""
    filled = F.lpad(digits, 20, "0")
    doubled = F.translate(filled, "0123456789", "0246813579")
    total = reduce(Column.__add__, [F.substring(doubled if at % 2 else filled, at, 1).cast("int") for at in range(1, 21)])
    return total % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2}|)"
        return hit.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(hit)).between(13, 19) & _passes_luhn(_digits(hit))
    if kind == "phone":
        return F.length(_digits(hit)).between(9, 15)
    return F.lit(True)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _slices(items: Column) -> Column:
    """An array cut into arrays of ``SLICE`` items; one empty array if there are none."""
    return _once(items, lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size(all_) - 1, F.lit(0)) / SLICE).cast("int")),
        lambda n: F.slice(all_, n * SLICE + 1, SLICE)))


def matches(text: Column, pattern: str, hint: str) -> Column:
    """Each match as ``hit``, ``start``, ``end`` and ``before``, the text since the match before it.

    Texts without a match of the cheaper ``hint`` are not searched. An array
    grows by being copied, so matches are placed slice by slice.
    """
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = _once(hits, lambda hits: F.zip_with(F.slice(gaps, 1, F.size(hits)), hits,
                                                lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit"))))
    none = F.array().cast(SPANS)

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(part["hit"].alias("hit"), start.alias("start"), end.alias("end"), part["gap"].alias("before"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    def add_slice(done: Column, parts: Column) -> Column:
        placed = F.aggregate(parts, F.struct(done["at"].alias("at"), none.alias("found")), add)
        return _once(placed, lambda new: F.struct(
            new["at"].alias("at"), F.concat(done["found"], F.array(new["found"])).alias("found")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("found"))
    found = F.flatten(F.aggregate(_slices(parts), start, add_slice, lambda done: done["found"]))
    return F.when(text.rlike(hint), found).otherwise(none)


def _word(before: Column) -> Column:
    """The last word of a text, in lower case."""
    return F.lower(F.regexp_extract(F.right(before, F.lit(80)), r"([^\s\p{Punct}]++)\p{Punct}*+\s*+$", 1))


def _spans(kind: str, text: Column) -> Column:
    """Identifiers of a known format, each with the word before it unless that is part of another identifier."""
    valid = F.filter(matches(text, FORMATS[kind], HINTS[kind]), lambda m: _valid(kind, m["hit"]))
    word = lambda before: F.when(F.right(before, F.lit(80)).rlike(r"[0-9@]\S*+\s*+$"), "").otherwise(_word(before))
    return F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                                                 m["hit"].alias("hit"), word(m["before"]).alias("word")))


def _reaches(spans: Column) -> Column:
    """Spans in slices, each with the stretch of text that it reaches over."""
    return F.transform(_slices(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))),
                       lambda part: F.struct(F.array_min(part["start"]).alias("start"), F.array_max(part["end"]).alias("end"),
                                             part.alias("spans")))


def _touches(reaches: Column, candidate: Column) -> Column:
    """Whether a candidate overlaps a known identifier."""
    meets = lambda s: (s["start"] < candidate["end"]) & (s["end"] > candidate["start"])
    return F.exists(reaches, lambda r: F.coalesce(meets(r), F.lit(False)) & F.exists(r["spans"], meets))


def discover(candidates: DataFrame) -> DataFrame:
    """Identifiers of unknown format: strings ``hit`` that reliable patterns lead to.

    ``candidates`` has ``word`` (what precedes), ``hit`` and ``kind`` (null
    unless the format is known). A pattern's confidence in a kind is the mean
    belief that its different strings are of that kind; a string's belief is
    the best confidence among its patterns. Patterns need ``LEAST_SEEDS``
    different strings of known format.
    """
    edges = (candidates.where("word <> ''").groupBy("word", "hit").agg(F.max("kind").alias("kind")).checkpoint())
    seeds = edges.withColumn("belief", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0))
    believed = seeds
    for _ in range(PASSES):
        kinds = (believed.where("belief > 0").groupBy("word", "kind")
                 .agg(F.sum("belief").alias("sum"), F.sum(F.col("belief").eqNullSafe(1.0).cast("int")).alias("seeds")))
        sizes = edges.groupBy("word").agg(F.count("*").alias("n"))
        patterns = (kinds.join(sizes, "word").where(F.col("seeds") >= LEAST_SEEDS)
                    .select("word", "kind", (F.col("sum") / F.col("n")).alias("confidence"))
                    .where(F.col("confidence") >= CONFIDENCE))
        found = (edges.where("kind is null").select("word", "hit").join(patterns, "word")
                 .groupBy("hit").agg(F.max_by("kind", "confidence").alias("new_kind"), F.max("confidence").alias("new_belief"))
                 .checkpoint())
        believed = (seeds.join(found, "hit", "left")
                    .select("word", "hit", F.coalesce("kind", "new_kind").alias("kind"),
                            F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("new_belief", F.lit(0.0))).alias("belief")))
    return found.select("hit", F.col("new_kind").alias("kind"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(documents: DataFrame) -> DataFrame:
    """One row per document with all spans of personal data.

    Returns ``doc_id``, counts per known format, a digest of those spans, and
    all spans as text: kind, start and end in code points, by kind and start,
    those found by context last. Null texts count as empty. Rows are matched
    by id, which should be unique; a row without an id has only spans of known
    format.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    known = documents.select("doc_id", text.alias("text"), F.concat(*[_spans(kind, text) for kind in FORMATS]).alias("known"))
    candidate = lambda m: F.struct(
        F.regexp_replace(m["hit"], r"^[(\[{<\"']+|[)\]}>\"'.,;:!?]+$", "").alias("hit"), m["start"].alias("start"),
        m["end"].alias("end"), _word(m["before"]).alias("word"), F.lit(None).cast("string").alias("kind"))
    seed = lambda s: F.struct(s["hit"].alias("hit"), s["start"].alias("start"), s["end"].alias("end"), s["word"].alias("word"), s["kind"].alias("kind"))
    unknown = _once(_reaches(F.col("known")), lambda reaches: F.filter(
        matches(F.col("text"), CANDIDATE, "[0-9@]"),
        lambda m: (F.length(m["hit"]) >= LEAST_CHARS) & ~_touches(reaches, m)))
    place = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    scanned = known.select("doc_id", F.transform("known", place).alias("known"),
                           F.concat(F.transform("known", seed), F.transform(unknown, candidate)).alias("candidates")).checkpoint()
    candidates = scanned.where(F.size("candidates") > 0).select("doc_id", F.inline("candidates"))
    found = discover(candidates).select("hit")
    extra = (candidates.where("kind is null and doc_id is not null").join(found, "hit").groupBy("doc_id")
             .agg(F.sort_array(F.collect_set(F.struct(F.lit(CONTEXT).alias("kind"), "start", "end"))).alias("extra")))
    spans = F.when(F.col("extra").isNull(), F.col("known")).otherwise(F.concat("known", "extra"))
    counts = [F.size(F.filter("known", lambda s: s["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in FORMATS]
    return (scanned.select("doc_id", "known").join(extra, "doc_id", "left")
            .select("doc_id", *counts, F.sha2(_listed(F.col("known")), 256).alias("base_sha256"), _listed(spans).alias("spans")))
