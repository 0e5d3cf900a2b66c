"""Corpus operators against brute force, on small rows that include odd ones.

All texts, credentials and personal data here are made up for the tests.
"""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark import Broadcast
from tokenizers import Tokenizer

from tallyspark.llm import (
    decontaminate, html_text, packing, pii, quality, secrets, sharding, simhash, suffix_tree,
)
from tallyspark.llm.jobs import word_tokenizer
from tallyspark.llm.lookup import HashTable
from tallyspark.llm.words import byte_set, word_hashes
from tallyspark.session import checkpoint_root

WORDS = "the river runs past an old mill where people once ground corn and told long stories about winter".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, fp string"


def prose(rng, words):
    return " ".join(rng.choice(WORDS) for _ in range(words)) + "."


def table(spark, texts):
    """Documents with the given texts and two further columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    found = [prose(rng, rng.randint(1, 60)) for _ in range(60)]
    long = prose(rng, 9000)
    return [*found, found[0], found[0], found[1].upper(), None, "", "  \n", long, long + " end", "é ñ 日本 \U0001f600", "a\x00b\x1cc"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return table(spark, texts).repartition(3).checkpoint()


def test_fingerprints_two_bits_apart_share_an_anchor(spark):
    rng = random.Random(5)
    rows = []
    for n in range(200):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), n % 3):
            b ^= 1 << bit
        rows.append([x - (1 << 64) if x >> 63 else x for x in (a, b)])
    df = spark.createDataFrame(rows, "a long, b long")
    got = df.select(simhash.anchors(df.a).alias("a"), simhash.anchors(df.b).alias("b")).collect()
    assert all(set(r.a) & set(r.b) for r in got) and max(len(r.a) for r in got) <= 32


def test_near_duplicate_groups_match_brute_force(spark, documents, texts):
    got = {r.doc_id: r for r in simhash.group_near_duplicates(documents).collect()}
    fps = [simhash.fingerprint(t or "", 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if ((fps[i] ^ fps[j]) & (1 << 64) - 1).bit_count() <= 2) for i in range(len(texts))]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert got[63].fingerprint == "0" * 16 and got[60].component_id == 0
    kept = simhash.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(group))


def test_quality_rejects_debris_and_keeps_prose(spark):
    rng = random.Random(1)
    good = [prose(rng, rng.randint(5, 80)) for _ in range(200)]
    bad = [re.sub(" ", "#%$ ", prose(rng, 40)).upper() for _ in range(20)]
    docs = table(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(150)] + [(None, 1, 0)], "doc_id long, quality int, toxic int")
    keep = {r.doc_id: r.keep for r in quality.classify_documents(docs, labels).collect()}
    assert not any(keep[i] for i in range(200, 220))
    assert sum(keep[i] for i in range(200)) >= 198
    assert quality.keep_good_documents(docs, labels.limit(0)).count() == docs.count()


def test_benchmark_passages_survive_replaced_words(spark):
    rng = random.Random(2)
    item = "Seven quiet otters carried blue lanterns across the frozen harbour while nobody watched from shore"
    changed = item.upper().replace("BLUE", "red").replace("NOBODY", "someone").replace(" ", ",  ")
    docs = table(spark, [prose(rng, 50) + " " + item + " " + prose(rng, 9), changed, " ".join(item.split()[:8]), None, "", prose(rng, 500)])
    benchmark = spark.createDataFrame([(7, item), (8, "otters carried"), (9, None), (7, item)], "item_id long, text string")
    found = decontaminate.contaminated_documents(docs, benchmark).collect()
    assert {(r.doc_id, *r.item_ids) for r in found} == {(0, 7), (1, 7)}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [2, 3, 4, 5]
    assert decontaminate.contaminated_documents(docs, benchmark.limit(0)).count() == 0
    nameless = docs.selectExpr("cast(null as long) as doc_id", "text")
    assert decontaminate.drop_contaminated(nameless, benchmark).count() == 4


def test_short_benchmark_items_survive_every_allowed_replacement():
    for size in range(5, 13):
        words = [f"word{i}" for i in range(size)]
        block = decontaminate._Block([0, 1], [" ".join(words), "another item"])
        for at in range(size):
            for other in range(size) if size >= 10 else [at]:
                text = "before " + " ".join("x" if i in (at, other) else w for i, w in enumerate(words)) + " after"
                assert {(t, i) for t, i, _ in block.passages(*decontaminate._hashes([text]))} == {(0, 0)}


def test_benchmark_items_of_a_few_words_match_only_whole_texts():
    block = decontaminate._Block([0, 1, 2, 3], ["Winter", "old mill", "", "Old  mill!"])
    texts = ["winter", "the old mill", "(old) MILL", "", "winter winter", "mill old", "old mill old mill old mill"]
    assert block.passages(*decontaminate._hashes(texts)) == {(0, 0, 1), (2, 1, 2), (2, 3, 2)}


def test_long_words_that_swap_distant_bytes_differ():
    long = "a" + "x" * 63 + "b" + "x" * 63 + "c"
    swapped = ["b" + "x" * 63 + "a" + "x" * 63 + "c", "a" + "x" * 63 + "c" + "x" * 63 + "b", "c" + "x" * 63 + "b" + "x" * 63 + "a"]
    hashes, counts = word_hashes([t.encode() for t in [long, *swapped, "short " + long]], byte_set(letters_and_digits=False))
    assert counts.tolist() == [1, 1, 1, 1, 2] and len(set(hashes.tolist())) == 5 and hashes[0] == hashes[5]


def test_secret_spans():
    random_key = "q7Zp2Vx9Lk4Tn8Rb3Ws6Yd1Hf5Jg0Mc"
    text = f'é Password = "abc12_x" AKIA{"Q" * 16} {"0a1b2c" * 4} key {random_key} and secret=token:abcdefgh'
    found = secrets.find_secrets(text)
    assert [k for k, _, _ in found] == ["assign", "access", "hex", "entropy"]
    assert text[found[0][1]:found[0][2]] == 'Password = "abc12_x' and random_key in text[found[3][1]:found[3][2]]
    assert secrets.find_secrets("https a-long-slug-with-many-words-2024 Donaudampfschifffahrtsgesellschaft 12345678901234567890123") == []
    assert secrets.redact(text).count("[SECRET]") == 4 and secrets.redact(None) is None
    window = [random_key[i:i + 20] for i in range(len(random_key) - 19)]
    entropy = [-sum(c / 20 * math.log2(c / 20) for c in Counter(w).values()) for w in window]
    assert list(secrets.random_stretches(random_key, min(entropy))) == [(0, len(random_key))]


def test_redaction_keeps_columns(spark):
    docs = table(spark, ["token=abcdef tail", None, "plain"])
    got = {r.doc_id: r for r in secrets.redact_documents(docs).collect()}
    assert (got[0].text, got[0].n_chars) == ("[SECRET] tail", 13) and got[1].text is None and got[2].text == "plain"


def test_packing_round_trip(spark, documents, texts):
    tokenizer = Tokenizer.from_file(word_tokenizer())
    rows = packing.pack_documents(documents, word_tokenizer(), 512).collect()
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [(p.start, p.length) for p in pieces] == [(a, min(512, len(ids) - a)) for a in range(0, len(ids), 512)]
        assert all(p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes()) for p in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 512 and len(sequences) <= -(-sum(sequences.values()) // 512) + 1
    assert packing.pack_documents(documents.limit(0), word_tokenizer()).count() == 0


def test_personal_data_by_format_and_context(spark):
    rng = random.Random(4)
    known = [f"{prose(rng, 9)} mail: user{i}@mail.example.org {prose(rng, 5)}" for i in range(40)]
    odd = ["mail: user77 at-host9 x", "+1 (555) 010-9999, 10.0.0.255 10.0.0.256 card 4111 1111 1111 1111 é a@b.c", None, "", "9" * 5000]
    got = {r.doc_id: r for r in pii.personal_data(table(spark, known + odd)).collect()}
    assert all(got[i].n_email == 1 for i in range(40)) and got[40].spans == "context:6:12"
    row = got[41]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    assert got[42].spans == got[43].spans == got[44].spans == ""


def test_identifiers_with_spaces_are_seeds_and_are_found(spark):
    # Made-up phone numbers.
    known = [f"please call +1 (017) 555-77{i} {WORDS[i % 9]}" for i in range(10, 50)]
    got = {r.doc_id: r for r in pii.personal_data(table(spark, [*known, "call 0301 23 45 67, or", "room 0301 23 45 67"])).collect()}
    assert all(got[i].n_phone == 1 for i in range(40))
    assert (got[40].spans, got[41].spans) == ("context:5:19", "context:5:18")


def test_word_frequency_score_matches_brute_force(spark, documents, texts):
    got = {r.doc_id: r for r in suffix_tree.score_documents(documents).collect()}
    lower = {c: c + 32 for c in range(65, 91)}
    tokens = [[*re.findall("[^\x20\x09-\x0d]+", (t or "").translate(lower)), None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for t, h in zip(tokens, held) if not h for w in t)
    total = sum(counts.values()) + len(counts) + 1
    for i, words in enumerate(tokens):
        assert got[i].held_out == held[i] and got[i].n_known == sum(counts[w] > 0 for w in words)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in words))
        assert math.isfinite(got[i].score) and got[i].score <= 0
    assert suffix_tree.score_documents(documents.limit(0)).count() == 0


def test_score_depends_on_the_words_before(spark):
    rng = random.Random(7)
    follows = {(a, b): rng.choice(WORDS[:8]) for a in WORDS[:8] for b in WORDS[:8]}

    def story():
        words = rng.choices(WORDS[:8], k=2)
        while len(words) < 60:
            words.append(follows[words[-2], words[-1]] if rng.random() < 0.8 else rng.choice(WORDS[:8]))
        return words

    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 7 == 2]
    texts = {i: story() for i in range(600)}
    for i, j in zip(held[::2], held[1::2]):
        texts[j] = texts[i][::-1]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.score for r in suffix_tree.score_documents(docs).collect()}
    assert all(got[i] > got[j] + 5 for i, j in zip(held[::2], held[1::2]))


def test_only_sequences_the_tree_can_have_are_looked_up():
    words, sizes = np.array([11, 12, 13, 14, 11, 12, 13]), np.array([4, 0, 3])
    two, three, last = (suffix_tree._sequence_hashes(words, np.array([at]), n)[0] for at, n in ((1, 2), (2, 3), (3, 3)))
    shorter = suffix_tree._sequence_hashes(words, np.array([2]), 2)[0]

    def found(*tree):
        bits = np.zeros(1 << (suffix_tree.FILTER_BITS - 3), dtype=np.uint8)
        for key in tree:
            at = int(key) & ((1 << suffix_tree.FILTER_BITS) - 1)
            bits[at >> 3] |= 1 << (at & 7)
        at, keys = suffix_tree._lookups(words, sizes, 2, bits)
        return sorted(zip(at.tolist(), keys.tolist()))

    contexts = [(0, ~11), (1, ~12), (4, ~11), (5, ~12)]
    assert found(~11, ~12, two) == sorted([*contexts, (1, int(two)), (5, int(two))])
    assert found(~11, ~12, two, ~two, shorter, three) == sorted(
        [*contexts, *((at, int(key)) for key, places in ((two, (1, 5)), (~two, (1, 5)), (shorter, (2, 6)), (three, (2, 6))) for at in places)])
    assert found(~11, ~12, ~two, three, last) == sorted([*contexts, (1, int(~two)), (5, int(~two))])


def test_followers_met_once_are_only_counted(spark):
    texts = ["a b", "A  c", "a d\nb", "b a b", "a"]
    every = np.full(1 << (suffix_tree.FILTER_BITS - 3), 255, dtype=np.uint8)
    a, b, c, d = (int(word_hashes([w], byte_set(letters_and_digits=False))[0].view(np.int64)[0]) for w in (b"a", b"b", b"c", b"d"))
    got = suffix_tree._followers(table(spark, texts), 1, None, every).collect()
    assert {tuple(r) for r in got} == {(a, None, 4), (a, b, 2), (b, None, 1), (d, None, 1)} and len(got) == 4


def test_pairs_are_counted_alike_for_frequent_and_other_words(spark):
    texts = ["a b", "A  b", "a c\nb", "b a c", "a", None, "c d c d"]
    every = np.full(1 << (suffix_tree.FILTER_BITS - 3), 255, dtype=np.uint8)
    a, b, c, d = (int(word_hashes([w], byte_set(letters_and_digits=False))[0].view(np.int64)[0]) for w in (b"a", b"b", b"c", b"d"))
    for frequent in ([], [a, c], [a, b, c, d]):
        got = suffix_tree._pairs(table(spark, texts).repartition(3), np.array(sorted(frequent), dtype=np.int64), every).collect()
        assert sorted(map(tuple, got)) == sorted([(a, b, 2), (a, c, 2), (c, d, 2)])


def test_growing_the_tree_leaves_no_broadcasts(spark, monkeypatch):
    made, destroyed = [], []
    send, destroy = type(spark.sparkContext).broadcast, Broadcast.destroy
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: made.append(send(self, value)) or made[-1])
    monkeypatch.setattr(Broadcast, "destroy", lambda self, *a: destroyed.append(self) or destroy(self, *a))
    documents = spark.createDataFrame([(i, "the old mill stands by the river") for i in range(60)], "doc_id long, text string")
    assert suffix_tree.score_documents(documents).count() == 60
    assert made and {*map(id, made)} == {*map(id, destroyed)}


def test_long_contexts_are_sought_only_where_all_pairs_are_frequent(spark):
    words = dict(zip("abcdx", np.array([11, 22, 33, 44, 99])))
    names = {int(h): w for w, h in words.items()}

    def bits(keys):
        found = np.zeros(1 << (suffix_tree.FILTER_BITS - 3), dtype=np.uint8)
        for key in keys:
            at = int(key) & ((1 << suffix_tree.FILTER_BITS) - 1)
            found[at >> 3] |= 1 << (at & 7)
        return found

    def pair(two):
        return suffix_tree._joined(*(np.array([words[w]]) for w in two))[0]

    tree, often = bits([~words["c"], ~pair("bc")]), bits(map(pair, ("ab", "bc", "cd")))
    texts = ["xabcdx", "abc", "abcx", "bcd", "", "xbcabcab"]
    stored = spark.createDataFrame([([int(words[w]) for t in texts for w in t], [len(t) for t in texts])], "words array<long>, sizes array<long>")
    row, = suffix_tree._stretches(stored, tree, often).collect()
    text = "".join(names[w] for w in row.words)
    assert [text[end - n:end] for n, end in zip(row.sizes, np.cumsum(row.sizes))] == ["abcd", "abcx", "abca"]


def test_hashes_are_found_in_a_table():
    rng = np.random.default_rng(5)
    for size in (0, 1, 3, 5000):
        keys = np.unique(np.append(rng.integers(-2**63, 2**63 - 1, size), np.array([2**63 - 1, -2**63])[:size]))
        asked = np.concatenate((keys, rng.integers(-2**63, 2**63 - 1, 1000), np.array([2**63 - 1, -2**63, 0])))
        at, found = HashTable(keys).find(asked)
        assert found.tolist() == np.isin(asked, keys).tolist() and (keys[at[found]] == asked[found]).all()


def test_growing_the_tree_keeps_no_counts_on_disk(spark):
    documents = spark.createDataFrame([(i, "the old mill stands by the river") for i in range(60)], "doc_id long, text string")
    root = checkpoint_root(spark).removeprefix("file:")
    assert suffix_tree.score_documents(documents).count() == 60
    assert not [name for name in os.listdir(root) if name.startswith("contexts-")]


def test_sequence_hashes_match_the_joined_table(spark):
    rows = [(1, -5), (2**62, 7), (-2**63, 0)]
    want = [r[0] for r in spark.createDataFrame(rows, "a long, b long").selectExpr("xxhash64(a, b)").collect()]
    assert suffix_tree._joined(*np.array(rows).T.copy()).tolist() == want


def test_shards_are_even_and_keep_copies_together(spark, texts):
    rng = random.Random(6)
    docs = table(spark, texts[:60] + [prose(rng, 50) for _ in range(600)] + [texts[0]] * 5 + [None, ""])
    rows = sharding.shard_documents(docs, shards=4).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == docs.count() and len(sizes) == 4 and max(sizes.values()) - min(sizes.values()) < 1200
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in rows if r.text_crc32 == zlib.crc32(texts[0].encode())}) == 1
    assert sharding.shard_documents(docs.limit(0), shards=4).count() == 0


def test_main_text_of_unseen_layouts(spark):
    rng = random.Random(9)
    menu = "<nav><ul>" + '<li><a href="/x">more</a></li>' * 5 + "</ul></nav>"
    page = (f"<html><head><title>T</title><script>var a='</p>'</script></head><body>{menu}<article><h1>Mill &amp; river</h1>"
            "<p>{}<br>{}<p>{}</article><div class='comments'><p>{}</p></div><footer>&copy; us</footer>")
    parts = [[prose(rng, 40) for _ in range(4)] for _ in range(40)]
    pages = spark.createDataFrame([(i, "u", page.format(*p)) for i, p in enumerate(parts)] + [(98, "u", None), (99, "u", "<div")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r for r in html_text.extract_pages(pages, layouts=400).collect()}
    want = {i: f"Mill & river\n\n{a} {b}\n\n{c}" for i, (a, b, c, _) in enumerate(parts)}
    assert sum(got[i].text == want[i] for i in want) >= 38
    assert got[98].text == "" and got[98].n_chars == 0


def test_pipeline_runs_on_the_small_tables(spark, data_root):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert packed.count() > 0 and "sequence_id" in packed.columns


def test_shards_are_split_down_to_the_target_size(spark):
    rng = random.Random(16)
    made = [prose(rng, rng.randint(1, 80)) for _ in range(3000)]
    copied = prose(rng, 900)
    docs = table(spark, [*made, *[copied] * 7, None, "", None])
    target = 2500
    rows = sharding.shard_documents(docs, target_bytes=target).collect()
    sizes, texts_in, slots = Counter(), {}, {}
    for r in rows:
        sizes[r.shard] += r.size
        texts_in.setdefault(r.shard, set()).add((r.text_crc32, r.size))
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == docs.count() and sorted(sizes) == list(range(len(sizes))) and len(sizes) > 200
    assert all(size <= target or len(texts_in[shard]) == 1 for shard, size in sizes.items())
    assert sum(len(t) for t in texts_in.values()) == len({(r.text_crc32, r.size) for r in rows})
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Halves of a part above the target are no smaller than half the target less one text.
    assert sum(size < target / 2 - 700 for size in sizes.values()) < 5
    assert sharding.shard_documents(docs.limit(0), target_bytes=10).count() == 0


def test_median_split_matches_brute_force(spark):
    rng = random.Random(17)
    rows = [(str(i), rng.randint(1, 50), *(rng.choice([rng.randrange(1 << 48), 5 << 40]) >> k for k in (9, 0, 3, 20)), 1 + i % 2)
            for i in range(400)]
    groups = spark.createDataFrame(rows, f"text_key string, weight long, {', '.join(f'{d} long' for d in sharding.DIMENSIONS)}, node long")
    nodes = sharding._widest(groups).checkpoint()
    got = {r.node: (r.widest, r.median) for r in sharding._medians(groups, nodes, 2).collect()}
    for node in (1, 2):
        own = [r for r in rows if r[-1] == node]
        at = np.array([r[2:6] for r in own], dtype=float)
        weight = np.array([r[1] for r in own])
        centre = np.average(at, axis=0, weights=weight)
        widest = int(np.argmax(np.average((at - centre) ** 2, axis=0, weights=weight)))
        left = lambda median: sum(r[1] for r in own if r[2 + widest] <= median)
        best = min(abs(2 * left(r[2 + widest]) - weight.sum()) for r in own)
        assert got[node][0] == widest and abs(2 * left(got[node][1]) - weight.sum()) == best


def test_shard_counts_other_than_powers_of_two_are_refused(spark, documents):
    for options in ({"shards": 6}, {"shards": 0}, {"target_bytes": 0}, {}, {"shards": 4, "target_bytes": 9}):
        with pytest.raises(ValueError):
            sharding.shard_documents(documents, **options)
