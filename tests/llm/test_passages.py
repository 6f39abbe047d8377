"""Repeated passages against a plain Python version, over small made-up texts with odd ones among them."""

import hashlib
import random
import re
from collections import Counter

import pytest

from ratecraft.llm import passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(texts, length):
    words = [WORD.findall(t or "") for t in texts]
    times = Counter(tuple(w[k : k + length]) for w in words for k in range(len(w) - length + 1))
    found = []
    for w in words:
        gone = {j for k in range(len(w) - length + 1) if times[tuple(w[k : k + length])] > 1 for j in range(k, k + length)}
        found.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return found


@pytest.mark.parametrize("length", [1, 7, 35, 40])
def test_kept_words_match_plain_python(spark, length):
    rng = random.Random(length)
    prose = lambda n: " ".join(rng.choice(["alpha", "Beta", "é", " ", "of", "the"]) + str(rng.randrange(30)) for _ in range(n))
    shared, licence, base = prose(length + 15), prose(length), prose(90)
    texts = [None, "", " \n\t", "one", base, base, base.replace(" ", "\n"), "a " * 200, "b c " * 60, shared, prose(9000)]
    texts += [prose(rng.randrange(60)) + " " + shared[: rng.randrange(1, len(shared))] + "\x0b" + prose(20) for _ in range(40)]
    texts += [prose(12) + " " + licence + " " + prose(12) for _ in range(80)] + [prose(30) + " " + shared + " mid " + shared]
    rows = [(k, t, 1) for k, t in enumerate(texts)] + [(4, base, 2), (None, "two words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int").repartition(3)
    found = passages.without_repeated_passages(docs, length=length).collect()
    expected = [(r[0], *p) for r, p in zip(rows, plain([r[1] for r in rows], length))]
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found) == Counter(expected)
    assert all(r.kept_sha256 == hashlib.sha256(r.kept.encode()).hexdigest() for r in found)


def test_empty_table_gives_no_rows(spark):
    assert passages.without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_each_level_at_most_doubles():
    for length in range(1, 300):
        found = passages.levels(length)
        assert found[-1] == length and all(a < b <= 2 * a for a, b in zip(found, found[1:]))
