"""Operators on documents against plain Python versions, over small made-up rows with odd ones among them."""

import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest

from ratecraft.llm import decontaminate, hilbert, jaccard, pii, quality, secrets

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["alpha", "Beta", "gamma,", "delta", "é", "of", "the", "zeta."]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    base = prose(60)
    texts = [None, "", " \n\t ", "one", "One two", base, base, base.upper(), base + " tail", base.replace("the", "a", 1), "same line here\n" * 12, prose(3000)]
    texts += [prose(rng.randrange(1, 90)) for _ in range(40)] + ["x " * 500, "mail me: a.b@c-d.org now", "+1 (555) 555-0100", "4111 1111 1111 1111"]
    found = [(k, t, "en", f"s{k % 3}", "clash") for k, t in enumerate(texts)]
    return found + [found[5], (None, base + " other", None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repetition_counts_match_plain_python(docs, rows):
    def plain(text):
        text = text or ""
        words = WORD.findall(text)
        times = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        inside = {j for k in range(len(words) - 7) if times[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)

    found = Counter(tuple(r)[:6] for r in quality.repetition_report(docs).collect())
    assert found == Counter((r[0], *plain(r[1])) for r in rows)
    kept = quality.keep_unrepetitive(docs)
    assert kept.columns == docs.columns and 5 in {r.doc_id for r in kept.collect()} and 10 not in {r.doc_id for r in kept.collect()}


def test_groups_match_all_pairs(docs, rows):
    def shingles(text):
        words = WORD.findall(lower(text))
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}

    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    least = lambda k: min((rows[j][0] for j in range(len(rows)) if root[j] == root[k] and rows[j][0] is not None), default=None)
    expected = Counter((r[0], len(s), least(k) if s else r[0]) for k, (r, s) in enumerate(zip(rows, sets)))
    assert Counter(map(tuple, jaccard.near_equal_texts(docs).collect())) == expected


def test_sketches_differ_no_more_than_their_sets():
    rng = np.random.default_rng(3)
    for size, changed in ((1, 0), (40, 3), (300, 30), (3000, 900)):
        a = np.unique(rng.integers(0, 1 << 47, size, dtype=np.uint64))
        b = np.unique(np.r_[a[changed:], rng.integers(0, 1 << 47, changed, dtype=np.uint64)])
        left, right, none = jaccard._sketches(np.r_[a, b], np.array([0, len(a), len(a) + len(b), len(a) + len(b)]))
        assert sum(int(x).bit_count() for x in (left ^ right).view(np.uint64)) <= len(np.setxor1d(a, b))
        assert left.any() and not none.any()


def test_benchmark_words_match_plain_python(spark, docs, rows):
    items = [(1, rows[11][1][200:420]), (2, rows[20][1]), (3, None), (None, "zeta 1"), (4, "?!"), (2, "the")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = Counter()
    for doc_id, text, *_ in rows:
        words, hit, named = word.findall(lower(text)), set(), set()
        for item, passage in items:
            wanted = word.findall(lower(passage))
            n = min(10, len(wanted))
            windows = {tuple(wanted[k : k + n]) for k in range(len(wanted) - n + 1)} if n else set()
            at = [k for k in range(len(words) - n + 1) if tuple(words[k : k + n]) in windows]
            hit |= {j for k in at for j in range(k, k + n)}
            named |= {str(item)} if at and item is not None else set()
        expected[doc_id, len(words), len(hit), tuple(sorted(named))] += 1
    frame = spark.createDataFrame(items, "item_id long, text string")
    found = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in decontaminate.benchmark_overlap(docs, frame).collect())
    assert found == expected
    assert decontaminate.drop_contaminated(docs, frame).count() == sum(n for key, n in expected.items() if not key[2])


def test_shards_are_even_and_gapless(docs, rows):
    found = hilbert.shard_documents(docs, shards=4).collect()
    places = {s: sorted(r.slot for r in found if r.shard == s) for s in range(4)}
    assert len(found) == len(rows) and max(map(len, places.values())) - min(map(len, places.values())) <= 1
    assert all(slots == list(range(len(slots))) for slots in places.values())


def test_pattern_spans():
    # Made-up values; none belongs to anyone.
    assert [s[0] for s in pii.pattern_spans("a.b@c-d.org 10.0.0.256 10.0.0.255, 4111 1111 1111 1111 +1 (555) 555-0100")] == ["email", "ip", "card", "phone"]
    assert pii.pattern_spans("a@b.c_d@e.f") == [("email", 0, 5, True), ("email", 5, 11, True)]
    text = 'API_KEY: "abcdefghijkl" AKIAABCDEFGHIJKLMN 0123456789abcdef token=short'
    assert [s[0] for s in secrets.pattern_spans(text)] == ["assign", "access", "hex"]


def test_masking_and_added_secrets(spark, docs):
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect() if r.doc_id is not None}
    assert masked[0] is None and masked[1] == "" and masked[53] == "mail me: <EMAIL> now" and masked[55] == "<CARD>"
    made_up = "key Zk3Qx9VbT7LmW2pRs8Yd ordinary-looking-identifier configuration_value_name"  # an invented credential
    extra = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(99, made_up)], "doc_id long, text string"))
    spans = next(r.spans for r in secrets.secret_spans(extra).collect() if r.doc_id == 99)
    assert [(s.kind, made_up[s.start : s.end]) for s in spans] == [("random", "Zk3Qx9VbT7LmW2pRs8Yd")]


def test_random_strings_without_digits_are_told_from_identifiers():
    # All made up: texts to train on, random strings that stand for keys, and identifiers that the texts do not hold.
    texts = ["The service reads each request and returns the current profile of a user, or an error message when the connection is closed. "
             "Every application has a configuration with default values for the maximum number of threads, the timeout and the location of shared files. "
             "International customers may change their language, address and payment settings at any time before the order has been processed."]
    model = secrets.RandomStrings.train(*secrets.labelled_samples(texts))
    hits = lambda tokens: [s >= max(secrets.MIN_RATIO, secrets.MIN_RATE * len(t)) for t, s in zip(tokens, model.scores(tokens).tolist())]
    rng = random.Random(77)
    for letters in (string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters):
        assert np.mean(hits(["".join(rng.choice(letters) for _ in range(20)) for _ in range(500)])) > 0.95
    assert not any(hits(["get_user_settings_by_location", "MAXIMUM_CONNECTION_TIMEOUT", "/usr/local/share/applications", "HttpServletRequestWrapper", "internationalization", "-" * 30]))


def test_random_keys_of_letters_are_found(spark, docs):
    made_up = "key qzvkxwjpfhtgbnry ends"  # an invented credential
    extra = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(99, made_up)], "doc_id long, text string"))
    spans = next(r.spans for r in secrets.secret_spans(extra).collect() if r.doc_id == 99)
    assert [made_up[s.start : s.end] for s in spans] == ["qzvkxwjpfhtgbnry"]


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    for found in (jaccard.near_equal_texts(none), quality.repetition_report(none), decontaminate.benchmark_overlap(none, items), hilbert.shard_documents(none), secrets.secret_spans(none), pii.personal_data(none)):
        assert found.collect() == []
