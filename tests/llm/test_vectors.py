"""Vector codes and clusters against plain NumPy versions, over small made-up vectors with odd ones among them."""

import hashlib
import math

import numpy as np
import pytest

from ratecraft.llm import clusters, codebooks
from ratecraft.llm.tables import RunTables

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 0.3, (5, 64))
    held = [(int(k), [float(np.float32(x)) for x in centres[k % 5] + rng.normal(0, 0.1, 64)], int(k % 3) if k % 7 else None, "clash") for k in rng.permutation(300)]
    held += [(1000 + k, [0.25] * 64, 1, None) for k in range(150)]  # a third of the rows are one vector
    held += [held[3], (2000, [-0.0] * 32 + [3.5] * 32, 9, None)]
    odd = [(3000, None, 1, None), (3001, [0.5] * 63 + [NAN], 1, None), (3002, [INF] + [0.5] * 63, 1, None), (3003, [None] + [0.5] * 63, 1, None), (3004, [], 1, None), (3005, [0.5], 1, None)]
    return held, odd


def scaled(rows, scale):
    return np.array([[math.floor(scale * x) for x in r[1]] for r in rows], dtype=np.int64)


def test_codes_match_plain_search(spark, rows):
    held, odd = rows
    parts = scaled(held, 256).reshape(len(held), 16, 4)
    books = parts[sorted(range(len(held)), key=lambda k: (held[k][0], held[k][1]))[:64]].transpose(1, 0, 2).copy()

    def search():
        squares = [((parts[:, p, None] - books[p]) ** 2).sum(2) for p in range(16)]
        return np.stack([s.argmin(1) for s in squares], axis=1), sum(s.min(1) for s in squares)

    for _ in range(2):
        codes, _ = search()
        for p in range(16):
            for e in set(codes[:, p]):
                books[p, e] = parts[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    codes, error = search()
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    by_label = {label: sum(int(e) for e, r in zip(error, held) if r[2] == label) for label in {r[2] for r in held}}
    expected = sorted((r[0], "".join(f"{c:02x}" for c in code), int(e), by_label[r[2]], digest) for r, code, e in zip(held, codes, error))

    coded = codebooks.vector_codes(spark.createDataFrame(held + odd, SCHEMA).repartition(3))
    found = codebooks.with_label_error(coded, RunTables(spark, "test-codes"))
    assert sorted(map(tuple, found.select("vec_id", "code", "error", "label_error", "codebooks_sha256").collect())) == expected


def test_bounds_spare_most_entries_and_keep_ties():
    rng = np.random.default_rng(1)
    entries = rng.integers(-60, 60, (64, 4))
    entries[40] = entries[7]
    parts = np.r_[rng.integers(-60, 60, (500, 4)), entries[[40]], (entries[[3]] + entries[[5]]) // 2]
    pivots = codebooks.choose_pivots(entries)
    squares = ((parts[:, None] - entries) ** 2).sum(2)
    code, best = codebooks.nearest(parts, ((parts[:, None] - pivots) ** 2).sum(2), entries, pivots)
    assert (code == squares.argmin(1)).all() and (best == squares.min(1)).all() and code[500] == 7


@pytest.mark.parametrize("few", [None, 5])
def test_clusters_match_plain_rounds(spark, rows, few):
    held, odd = rows
    held = held[:few]
    points = scaled(held, 1024)
    begin = sorted(range(len(held)), key=lambda k: (hashlib.sha256(f"3:{held[k][0]}".encode()).hexdigest(), held[k][1]))[:8]
    centroids = points[begin]
    nearest = lambda: ((points[:, None] - centroids) ** 2).sum(2)
    for _ in range(10):
        of = nearest().argmin(1)
        centroids = np.array([points[of == c].sum(0) // (of == c).sum() if (of == c).any() else centroids[c] for c in range(len(centroids))])
    expected = sorted((r[0], int(s.argmin()), int(s.min())) for r, s in zip(held, nearest()))
    found, last = clusters.vector_clusters(spark.createDataFrame(held + odd, SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect())) == expected
    assert (last == centroids).all()


def test_stored_distances_spare_most_computations():
    rng = np.random.default_rng(2)
    centres = rng.integers(-300, 300, (8, 64))
    points = centres[rng.integers(0, 8, 2000)] + rng.integers(-40, 40, (2000, 64))
    # The centroids move away and come back, so nothing is in doubt although they moved far in sum.
    history = np.stack([centres, centres + 9, centres])
    squares = ((points[:, None] - centres) ** 2).sum(2)
    cluster, measured = squares.argmin(1), np.zeros(squares.shape, np.int64)
    assert clusters.assign(points, cluster, squares, measured, history) == 0
    assert clusters.assign(points, cluster, squares, measured, np.stack([centres, centres + 30])) < squares.size / 2
    assert (cluster == ((points[:, None] - centres - 30) ** 2).sum(2).argmin(1)).all()


def test_no_complete_vectors_give_no_rows(spark, rows):
    for given in (rows[1], []):
        frame = spark.createDataFrame(given, SCHEMA)
        assert codebooks.vector_codes(frame).count() == 0
        assert clusters.vector_clusters(frame)[0].count() == 0
