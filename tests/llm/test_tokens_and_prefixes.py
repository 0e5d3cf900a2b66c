"""Byte-level tokens, fill-in-the-middle texts and the conversation trie against plain Python.

All texts and conversations here are made up for the tests.
"""

import hashlib
import random
from array import array
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyspark.llm import byte_bpe, fill_middle
from tallyspark.llm.jobs import byte_tokenizer
from tallyspark.llm.prefix_trie import NODE_COLUMNS, prefix_trie

ALPHABET = " \n\t\r\x0b\x00\x1c\x85\xa0   ab'sdltrevm12.,!é日\U0001f600"
TEXTS = [None, "", " ", "\n", "\n\n", "a", "a\n", "é\n日本\n\U0001f600", "x <S> y\nz", "one\ntwo\nthree " * 50, "don't  stop \n now",
         "ab" * 20_000 + "a" * 20_000, "naïve café\n" * 3000]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    # A repeated row, and columns with names that the operators use themselves.
    return spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, n string, ids string").repartition(3)


@pytest.fixture(scope="module")
def encoder():
    with open(byte_tokenizer(), "rb") as file:
        return byte_bpe.Encoder(file.read())


def reference_tokens(encoder):
    return tiktoken.Encoding("same", pat_str=byte_bpe.SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})


def test_tokens_equal_another_encoder_and_decode_to_the_text(documents, encoder):
    other = reference_tokens(encoder)
    coded = byte_bpe.encode_documents(documents, byte_tokenizer()).collect()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    assert len(coded) == len(TEXTS) + 401
    for row in coded:
        assert list(array("I", row.ids)) == other.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens * 4 == len(row.ids) and bytes(row.decoded) == texts[row.doc_id].encode()


def test_long_texts_are_encoded_in_parts_without_a_trace(encoder, monkeypatch):
    other = reference_tokens(encoder)
    monkeypatch.setattr(byte_bpe, "_AT_ONCE", 40)
    monkeypatch.setattr(byte_bpe, "_KNOWN", 30)
    rng = random.Random(8)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(700)) for _ in range(60)]
    assert [list(array("I", ids)) for ids in encoder.encode(texts)] == [other.encode_ordinary(t) for t in texts]


def test_pre_tokens_merged_together_equal_those_merged_alone(encoder):
    rng = random.Random(6)
    pieces = [bytes(rng.choices(b"aabthein \n\xc3\xa9\xff", k=rng.randint(1, 32))) for _ in range(3000)] + [b"a" * 32, b" the", b"\0"]
    assert encoder.merge_short(pieces) == [encoder.merge([piece])[0] for piece in pieces]
    assert encoder.merge_short([]) == []


def test_rank_queue_gives_the_lowest_rank():
    rng, queue, want = random.Random(2), byte_bpe.RankQueue(70_000), set()
    for _ in range(3000):
        if want and rng.random() < 0.5:
            rank = queue.lowest()
            assert rank == min(want)
            queue.buckets[rank].clear()
            queue.emptied(rank)
            want.discard(rank)
        else:
            rank = rng.randrange(70_000)
            if rank not in want:
                queue.buckets[rank].append(0)
                queue.filled(rank)
                want.add(rank)


@pytest.mark.parametrize("unit", ["line", "character"])
@pytest.mark.parametrize("percent", [100, 40])
def test_rearranged_texts_match_plain_slicing(documents, unit, percent):
    moved = fill_middle.fill_in_middle(documents, unit, seed=3, percent=percent)
    got = moved.withColumn("restored", fill_middle.restored_text(F.col("output"), F.col("form"))).collect()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    assert len(got) == len(TEXTS) + 401
    for row in got:
        text = texts[row.doc_id]
        units = [line + "\n" for line in text.split("\n")] if unit == "line" else list(text)
        if unit == "line":
            units[-1] = units[-1][:-1]
            units = [u for u in units if u]
        digits = hashlib.sha256(f"3:{row.doc_id}".encode()).hexdigest()
        h = [int(digits[8 * i:8 * i + 8], 16) for i in range(4)]
        assert row.n == len(units) and row.restored == text
        if not text or "<S>" in text or h[2] % 100 >= percent:
            assert (row.form, row.prefix_chars, row.middle_chars, row.output) == ("plain", None, None, text)
            continue
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        assert (row.prefix_chars, row.middle_chars) == (len(prefix), len(middle))
        want = (f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert row.output == want and row.form == ("spm" if h[3] % 100 < 50 else "psm")


def test_unknown_units_are_refused(documents):
    with pytest.raises(ValueError):
        fill_middle.fill_in_middle(documents, "word")


def nodes_by_hand(conversations):
    """Every node of the trie, from conversations given as tuples of turns."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[conversations[c][:depth]].append(c)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for k, m in members.items():
        for depth in range(len(k) + 1):
            saved[k[:depth]] += (len(m) - 1) * len(k[-1][1]) if k else 0
            leaves[k[:depth]] += k not in children
    ends = {k: ",".join(str(c) for c in m if conversations[c] == k) for k, m in members.items()}
    return {(m[0], len(k), members[k[:-1]][0] if k else None, len(m), children[k], leaves[k], saved[k],
             hashlib.sha256(ends[k].encode()).hexdigest()) for k, m in members.items()}


@pytest.mark.parametrize("sketch_bits", [None, 5])
def test_trie_matches_brute_force(spark, sketch_bits):
    rng = random.Random(6)
    talks = {c: tuple((rng.choice("ua"), rng.choice(["", "hi", "how are you?", "é日"])) for _ in range(rng.randint(0, 5)))
             for c in range(0, 9000, 13)}
    talks[5] = talks[7] = tuple(("u", str(i % 7)) for i in range(300))
    talks[8] = talks[5][:150] + (("a", "other"),) * 2
    turns = [(c, None if i == 0 else i, role or None, text or None, "z") for c, talk in talks.items()
             for i, (role, text) in enumerate(talk)]
    turns += [(None, 1, "u", "without a conversation", "z")]
    rng.shuffle(turns)
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth string")
    # Many slices, so that the long conversations span several.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
        got = prefix_trie(rows, ids, sketch_bits)
        assert got.columns == NODE_COLUMNS
        got = [tuple(r) for r in got.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(set(got)) and set(got) == nodes_by_hand(talks)


def test_trie_of_nothing_and_of_turnless_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(none).count() == 0
    ids = spark.createDataFrame([(4,), (2,), (4,)], "conv_id long")
    assert [tuple(r) for r in prefix_trie(none, ids).collect()] == [
        (2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())]
