"""Secrets in texts: known credential formats, and strings too random to be prose.

Three formats are found by pattern: assignments to a password-like name,
cloud access keys and long hexadecimal strings. Other secrets have no fixed
format but look random, so a window slides over every long unbroken string and
the Shannon entropy of its characters is compared with what the string's
character class allows. Ordinary strings that can reach it are on an allow
list, those made of letters only if their letters follow each other as in words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from math import log2
from operator import eq

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ENTROPY = "entropy"
SPANS = "array<struct<kind:string,start:long,end:long>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
#: Bits per character from which a window of a character class counts as random.
CLASSES = (
    (re.compile(r"[0-9A-Fa-f]+"), 3.0),
    (re.compile(r"[0-9A-Za-z]+"), 3.6),
    (re.compile(r"[0-9A-Za-z+/_=-]+"), 3.7),
)
#: Strings that are no secrets, however varied their characters are.
ALLOWED = tuple(re.compile(p) for p in (
    r"[0-9+/_=-]+",                                                      # numbers, dates, rules
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",               # record ids
))
#: The same, if most of their letter pairs are common.
ALLOWED_WORDS = tuple(re.compile(p) for p in (
    r"[+/_=-]*+([A-Z]?[a-z]++|[A-Z]++)([+/_=-]++([A-Z]?[a-z]++|[A-Z]++|[0-9]{1,4}+))*+[+/_=-]*+",  # words, paths, slugs
    r"[A-Z]?[a-z]++([A-Z][a-z]++)++",                                    # joined words
))
#: Frequent pairs of letters in English, French, German and Spanish words.
COMMON_PAIRS = frozenset(
    "ab ac ad ag ai al am an ar as at au av ay be bl ca ce ch ci ck co ct de di do ea ec ed ee ei el em en er es et eu ev "
    "ex fe fi fo ge gh ha he hi ho ht ia ic id ie if ig il im in io ir is it iv ke la ld le li ll lo ly ma me mi mo mp na "
    "nc nd ne ng ni no ns nt of ol om on op or os ot ou ow pa pe pl po pr qu ra re ri ro rs rt ry sa sc se sh si so ss st "
    "su ta te th ti to tr ts tu ty ue ui ul un ur us ut ve vi wa we wh wi wo".split())


def _marks(inside: str) -> bytes:
    """Byte table that turns characters of a set into x and all others into blanks."""
    return bytes(ord("x") if chr(b) in inside else 32 for b in range(256))


_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_HEX_MARKS = _marks(_DIGITS + "abcdef")
_CANDIDATE_MARKS = _marks(_DIGITS + _LOWER + _LOWER.upper() + "+/_=-")


def reads_like_words(text: str) -> bool:
    """Whether at least half of a string's pairs of neighbouring letters are common in words."""
    letters = text.lower()
    pairs = [a + b for a, b in zip(letters, letters[1:]) if a.isalpha() and b.isalpha()]
    return 2 * sum(map(COMMON_PAIRS.__contains__, pairs)) >= len(pairs)


def _allowed(text: str) -> bool:
    return (any(allowed.fullmatch(text) for allowed in ALLOWED)
            or any(allowed.fullmatch(text) for allowed in ALLOWED_WORDS) and reads_like_words(text))


def random_stretches(text: str, least: float, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Maximal stretches covered by windows whose entropy is at least ``least`` bits.

    Counts are kept while the window slides, so each step costs the same
    whatever the window's width. The entropy of counts c in a window of w is
    log2(w) - sum(c log2 c) / w.
    """
    counts = Counter(text[:window])
    total = sum(c * log2(c) for c in counts.values())
    begin = end = None
    for at in range(len(text) - window + 1):
        if at:
            for char, step in ((text[at - 1], -1), (text[at + window - 1], 1)):
                c = counts[char]
                total += ((c + step) * log2(c + step) if c + step else 0.0) - (c * log2(c) if c else 0.0)
                counts[char] = c + step
        if log2(window) - total / window >= least - 1e-9:
            if begin is None or at > end:
                if begin is not None:
                    yield begin, end
                begin = at
            end = at + window
    if begin is not None:
        yield begin, end


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret by start, then by kind; ends are exclusive.

    Random stretches that touch a secret of a known format are left out.
    """
    if not text:
        return []
    data, found = text.encode("utf-8", "replace"), []
    lowered = data.lower()
    if any(hint.encode() in lowered for hint in _ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    if b"x" * 24 in data.translate(_HEX_MARKS):
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if b"x" * WINDOW in data.translate(_CANDIDATE_MARKS):
        known = list(found)
        for m in _CANDIDATE.finditer(text):
            if _allowed(m[0]):
                continue
            least = next(bits for chars, bits in CLASSES if chars.fullmatch(m[0]))
            for start, end in random_stretches(m[0], least):
                start, end = start + m.start(), end + m.start()
                if all(end <= a or start >= b for _, a, b in known):
                    found.append((ENTROPY, start, end))
    rank = {kind: n for n, kind in enumerate((*KINDS, ENTROPY))}
    return sorted(found, key=lambda s: (s[1], rank[s[0]]))


def secret_spans(text: Column) -> Column:
    """All secrets of a text as an array of kind, start and end in code points; null counts as empty."""

    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in batch])

    return F.pandas_udf(find, SPANS)(text)


def redact(text: str | None) -> str | None:
    """The text with every secret replaced by ``[SECRET]``; overlapping ones by one mark."""
    if not text:
        return text
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_documents(documents: DataFrame) -> DataFrame:
    """The documents with secrets masked in ``text`` and ``n_chars`` counted anew.

    Rows without any secret, and null texts, are unchanged.
    """

    def mask(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(redact, na_action="ignore")

    masked = documents.withColumn("_masked", F.pandas_udf(mask, "string")("text"))
    changed = ~F.col("_masked").eqNullSafe(F.col("text"))
    return (masked.withColumn("n_chars", F.when(changed, F.length("_masked").cast("long")).otherwise(F.col("n_chars")))
            .withColumn("text", F.col("_masked")).drop("_masked"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_report(documents: DataFrame) -> DataFrame:
    """One row per document row with counts per kind, a digest of the known formats and all spans.

    A null text counts as empty; repeated rows give equal rows; an empty table
    gives none. Only ``doc_id`` and ``text`` are read.
    """
    spans = documents.select("doc_id", secret_spans(F.col("text")).alias("s"))
    counts = [F.size(F.filter(F.col("s.kind"), partial(eq, kind))).cast("long").alias(f"n_{kind}")
              for kind in (*KINDS, ENTROPY)]
    base = F.filter("s", lambda s: s["kind"] != ENTROPY)
    return spans.select("doc_id", *counts[:3], F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("s")).alias("spans"), counts[3])
