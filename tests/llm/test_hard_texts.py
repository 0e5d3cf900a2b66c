"""Scans of texts that are long or odd, and reports against plain patterns.

All credentials, addresses and markup here are made up for the tests.
"""

import hashlib
import random
import re
import time

import pytest

from tallyspark.llm import html_text, packing, pii, secrets
from tallyspark.llm.jobs import word_tokenizer

FORMATS = {
    "assign": r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)(?P<rest>[A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+",
}


def plain_secrets(text):
    found = []
    for rank, (kind, pattern) in enumerate(FORMATS.items()):
        for m in re.finditer(pattern, text):
            if len(m["rest"] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                found.append((m.start(), rank, kind, m.end()))
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def luhn(digits):
    return sum(int(d) if n % 2 == 0 else sum(divmod(2 * int(d), 10)) for n, d in enumerate(reversed(digits))) % 10 == 0


def plain_personal(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern, valid in kinds
                    for m in re.finditer(pattern, text) if valid(m[0]))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    parts = ["token=abc123XYZ", 'api_key": "zz', "PASSWORD : 'hunter22x", "AKIA" + "Q7" * 9, "AKIAX", "0123456789abcdef" * 2, "é",
             "a@b.co", "x..y@c-d.e.f,", "1.2.3.4", "1.2.3.456", "10.0.0.1.7", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (017) 555-7713", "+12", "\n", "\U0001f600", "plain words", "2024-01-02"]
    return ["".join(rng.choice(parts) + rng.choice(["", " ", ", "]) for _ in range(rng.choice([3, 12, 700]))) for _ in range(80)] + [None, ""]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")


def digest(listed):
    return hashlib.sha256(listed.encode()).hexdigest()


def test_secret_report_matches_plain_patterns(spark, texts):
    rows = {r.doc_id: r for r in secrets.scan_report(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = plain_secrets(text or "")
        assert rows[i].base_sha256 == digest(want)
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == [want.count(k) for k in ("assign:", "access:", "hex:")]
    assert secrets.scan_report(documents(spark, texts).limit(0)).count() == 0


def test_personal_data_report_matches_plain_patterns(spark, texts):
    rows = {r.doc_id: r for r in pii.personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = plain_personal(text or "")
        assert rows[i].base_sha256 == digest(want)
        assert [rows[i].n_email, rows[i].n_ip, rows[i].n_card, rows[i].n_phone] == [
            want.count(k) for k in ("email:", "ip:", "card:", "phone:")]


def test_random_letters_are_secrets_but_words_are_not():
    for key in ("ABCDE-FGHIJ-KLMNO-PQRST", "qzjxkvwpfyhgbmrtclnd", "ZQXWVKJPHFGDBTMRNCLS"):
        assert [kind for kind, _, _ in secrets.find_secrets(f"see {key} here")] == ["entropy"]
    for words in ("a-path/to/some-file-with-words-2024", "AbstractFactoryBeanProviderImpl", "Geschwindigkeitsbegrenzung",
                  "incomprehensibilities", "INTERNATIONALIZATION_SETTINGS", "anticonstitutionnellement"):
        assert secrets.find_secrets(words) == []


@pytest.mark.parametrize("text", ["a" * 1_000_000 + "1", "abcdefgh" * 125_000 + "1", "Ab" * 500_000 + "1", "a-" * 500_000 + "1" * 9])
def test_long_strings_are_scanned_in_time(text):
    start = time.monotonic()
    secrets.find_secrets(text)
    assert time.monotonic() - start < 30


@pytest.mark.parametrize("part", ["item 12345678 ", "from 10.0.0.1 "])
def test_logs_are_searched_in_time(spark, part):
    start = time.monotonic()
    [row] = pii.personal_data(documents(spark, [part * 70_000])).collect()
    assert row.n_ip == (70_000 if "." in part else 0)
    assert time.monotonic() - start < 60


@pytest.mark.parametrize("part", ["<a ", "<svg>", "<div>", "<!", "</p>"])
def test_broken_markup_is_read_in_time(part):
    start = time.monotonic()
    nodes = html_text.parse("<p>text" + part * (1_000_000 // len(part)) + "</section>" * 1000)
    assert nodes and time.monotonic() - start < 30


def test_text_after_the_last_tag_is_kept_and_open_comments_are_not():
    nodes = html_text.parse("<div>one</div> two < three <!-- four")
    assert "".join(p for p in nodes[0].parts if isinstance(p, str)).split() == ["two", "<", "three"]


def test_little_memory_for_words_changes_no_token():
    with open(word_tokenizer(), encoding="utf-8") as file:
        tokenizer = file.read()
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choice("abcde,.é") for _ in range(rng.randint(1, 9))) for _ in range(200)) for _ in range(50)]
    assert list(map(packing._Tokens(tokenizer, 40_000), texts)) == list(map(packing._Tokens(tokenizer), texts))
