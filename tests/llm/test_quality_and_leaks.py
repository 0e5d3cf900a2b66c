"""Quality scores and copied benchmark passages against plain versions of the same rules.

All texts are made up for the tests.
"""

import random

import regex

from tallyspark.llm import decontaminate, quality

DOCUMENTS = "doc_id long, text string, item_id long, score double"


def words_of(text):
    return [w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text or "")]


def longest_shared_run(a, b):
    best, row = 0, [0] * (len(b) + 1)
    for x in a:
        row = [0] + [row[j] + 1 if x == y else 0 for j, y in enumerate(b)]
        best = max(best, *row)
    return best


def test_copied_passages_match_a_word_by_word_search(spark):
    rng = random.Random(5)
    vocabulary = ["mill", "Été", "река", "水", "नमस्ते", "42", "x", "Straße"]

    def some(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = [some(n) for n in (40, 30, 13, 14, 12, 6, 3, 1)] + [["mill"] * 50]
    texts = [None, "", "...", "mill", "mill " * 400]
    for item in items[:7]:
        for cut in (0, 1):
            part = item[cut:cut + rng.randint(12, 40)]
            texts.append(rng.choice([" ", "\n", "«—» ", ", "]).join(some(rng.randint(0, 20)) + part + some(5)).upper().replace("STRASSE", "straße"))
    texts += [" ".join(some(300)) for _ in range(5)]
    benchmark = [(i, " ".join(item)) for i, item in enumerate(items)] + [(90, None), (91, "?!")]
    docs = spark.createDataFrame([(i, t, 0, 0.0) for i, t in enumerate(texts)], DOCUMENTS)
    found = decontaminate.shared_passages(docs, spark.createDataFrame(benchmark, "item_id long, text string"))
    wanted = set()
    for d, text in enumerate(texts):
        for i, item in benchmark:
            own = words_of(item)
            run = longest_shared_run(words_of(text), own)
            if own and run >= min(13, len(own)):
                wanted.add((d, i, run))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == wanted
    assert len(wanted) > 30


def test_no_documents_or_no_benchmark_give_no_passages(spark):
    docs = spark.createDataFrame([(1, "an old mill", 0, 0.0)], DOCUMENTS)
    benchmark = spark.createDataFrame([(1, "old mill")], "item_id long, text string")
    assert decontaminate.shared_passages(docs.limit(0), benchmark).count() == 0
    assert decontaminate.shared_passages(docs, benchmark.limit(0)).count() == 0
    assert [tuple(r) for r in decontaminate.shared_passages(docs, benchmark).collect()] == [(1, 1, 2)]


def test_ranked_documents_follow_their_rules(spark):
    rng = random.Random(8)
    words = "the river runs past an old mill where people once ground corn and told stories".split()
    prose = [" ".join(rng.choice(words) for _ in range(40)) for _ in range(100)]
    debris = ["".join(rng.choice("#%&@[]{}|~^ZQXJ") for _ in range(200)) for _ in range(50)]
    odd = [None, "", "水" * 50, prose[0] + " 水火", "水" * 50, "a" * 300_000]
    texts = prose + debris + odd
    docs = spark.createDataFrame([(i, t, 0, 0.0) for i, t in enumerate(texts)], DOCUMENTS).repartition(5)
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(150)] + [(None, 1), (151, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.rank_documents(docs, labels).collect()}
    assert len(rows) == len(texts) and rows[150].score is None and not rows[150].keep
    assert all(r.score is not None for i, r in rows.items() if i != 150)
    tested = sorted((rows[i].score for i in range(0, 100, 5)), reverse=True)
    limit = max(s for s in tested if sum(t >= s for t in tested) >= 0.95 * len(tested))
    assert {r.limit for r in rows.values()} == {limit}
    assert all(r.keep == (r.score is not None and r.score >= limit) for r in rows.values())
    assert min(rows[i].score for i in range(100)) > max(rows[i].score for i in range(100, 150))
    assert rows[152].score == rows[154].score and rows[153].score < rows[0].score
    unlabelled = quality.rank_documents(docs, labels.limit(0)).collect()
    assert all(r.limit is None and r.keep == (r.doc_id != 150) for r in unlabelled)
    assert quality.rank_documents(docs.limit(0), labels).count() == 0


def test_characters_outside_the_alphabet_are_told_apart():
    table = quality._symbols([ord("0"), ord("a")])
    codes = [quality._encode([t], table)[0].tolist() for t in ("a水", "a火", "a7", "a3")]
    assert codes[0] != codes[1] and codes[2] == codes[3]
    together, starts, ends = quality._encode(["a水", "", "𝒳a"], table)
    for text, start, end in zip(["a水", "", "𝒳a"], starts, ends):
        alone, first, last = quality._encode([text], table)
        assert together[start:end].tolist() == alone[first[0]:last[0]].tolist()
