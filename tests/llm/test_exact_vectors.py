"""Hard negatives, exact search and whitening against brute force on small tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitpulse.llm import blocks, exact_search, hard_negatives
from transitpulse.llm.whitening import eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<double>, label int, query_id int, best string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    made = [(k, (centres[k % 12] + 0.3 * rng.normal(size=6)).tolist(), k % 4) for k in range(700)]
    made += [(1000 + k, made[0][1], 0) for k in range(300)]  # many copies of one vector
    made += [(2000, [0.0] * 6, 1), (2001, [0.0] * 6, 2)]
    return made


@pytest.fixture(scope="module")
def table(spark, rows):
    """The rows with others that take no part, repeated rows, a shorter vector, and columns whose names operators use inside."""
    odd = [(3000, None, 0), (3001, [1.0, None], 0), (3002, [float("nan")] * 6, 0), (3003, [float("inf")] * 6, 0),
           (None, rows[0][1], 0), (3004, [9.0, 9.0], 0), (3005, [], 0)]
    return spark.createDataFrame([(*r, 7, "x") for r in rows + odd + rows[:50]], SCHEMA).repartition(5)


def whole(rows, scale=256):
    return np.array([r[0] for r in rows]), np.floor(scale * np.array([r[1] for r in rows])).astype(int)


def ranked(scores, ids, allowed, k):
    return sorted((-s, i) for s, i, ok in zip(scores.tolist(), ids.tolist(), allowed) if ok)[:k]


def test_packed_products_are_exact():
    rng = np.random.default_rng(1)
    for high in (1, 2, 100, 10_000, 10_000_000):
        anchors, others = rng.integers(-high, high, (5, 9)), rng.integers(-high, 2 * high, (23, 9))
        packed = hard_negatives.PackedRows(others, int(anchors.min()), int(anchors.max()))
        assert (packed.products(anchors) == anchors @ others.T).all()
        assert (blocks.exact_products(anchors, others) == anchors @ others.T).all()
    assert hard_negatives.PackedRows(np.ones((4, 9), int), -1, 1).fields > 2


def test_hard_negatives_match_brute_force(table, rows, monkeypatch):
    monkeypatch.setattr(blocks, "LEAST_ROWS", 100)  # several blocks
    monkeypatch.setattr(blocks, "ASKED_ROWS", 10)  # several tasks a block
    ids, x = whole(rows)
    label = np.array([r[2] for r in rows])
    want = []
    for a in np.flatnonzero(ids % 40 == 0):
        score = x @ x[a]
        for p, positive in ranked(score, ids, (label == label[a]) & (ids != ids[a]), 5):
            band = (label != label[a]) & (30 * -p <= 100 * score) & (100 * score <= 90 * -p)
            want += [(ids[a], positive, n, i, -p, -s) for n, (s, i) in enumerate(ranked(score, ids, band, 10), 1)]
    anchors = table.filter("vec_id % 40 = 0 and vec_id < 3000")
    found = hard_negatives.mine_hard_negatives(table, anchors)
    assert sorted(map(tuple, found.collect())) == sorted(want)


@pytest.mark.parametrize("first_rows", [20, 4096])
def test_exact_search_misses_nothing(table, rows, monkeypatch, first_rows):
    monkeypatch.setattr(exact_search, "RING_ROWS", 10)
    monkeypatch.setattr(exact_search, "FIRST_ROWS", first_rows)
    monkeypatch.setattr(blocks, "LEAST_ROWS", 100)
    ids, x = whole(rows)
    want = [(q, n, i, -s) for q, v in zip(ids, x) if q % 20 == 0 for n, (s, i) in enumerate(ranked(x @ v, ids, ids != q, 7), 1)]
    found = exact_search.exact_top_k(table, table.filter("vec_id % 20 = 0 and vec_id < 3000"), k=7)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_rings_are_ruled_out_by_the_triangle_inequality(monkeypatch):
    monkeypatch.setattr(exact_search, "FIRST_ROWS", 50)
    rng = np.random.default_rng(2)
    x = np.round(100 * (np.repeat(rng.normal(size=(20, 4)), 200, axis=0) * 5 + 0.1 * rng.normal(size=(4000, 4))))
    index = exact_search.fit_pivots(x, 4000 * 80, float(np.linalg.norm(x, axis=1).max()))
    ring, distance = index.keys(x)
    held = np.unique(ring)
    rings = exact_search.Rings(index, held, *(np.array([f(distance[ring == r]) for r in held]) for f in (len, np.min, np.max)))
    scores = x[:50] @ x.T
    lowest = np.sort(scores, axis=1)[:, -5]
    read = [set(held[a]) | set(held[b]) for a, b in zip(rings.first(x[:50], 5), rings.open(x[:50], lowest, 5))]
    assert all(set(ring[s >= low]) <= own for s, low, own in zip(scores, lowest, read))
    assert np.mean([len(own) for own in read]) < 0.5 * len(held)


def test_few_or_no_rows(table):
    none, three = table.limit(0), table.filter("vec_id < 3").distinct()
    for empty in (none, table.filter("vec_id between 3000 and 3003")):
        assert exact_search.exact_top_k(empty, empty).count() == 0
        assert hard_negatives.mine_hard_negatives(empty, empty).count() == 0
    assert exact_search.exact_top_k(three, three, k=5).count() == 6
    assert exact_search.exact_top_k(three, none).count() == 0


def numbers(table):
    return table.select("vec_id", F.transform("embedding", lambda x: F.floor(x * 64) + 1_000_000).alias("numbers"))


def test_whitening_matches_a_direct_computation(table, rows):
    good = table.filter("coalesce(vec_id, 0) < 3000 and vec_id is not null")
    ids, x = whole(rows + rows[:50], 64)
    x += 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    found = sorted(whiten(numbers(good), components=4).collect(), key=lambda r: r["vec_id"])
    order = np.argsort(ids, kind="stable")
    assert [r["vec_id"] for r in found] == ids[order].tolist() and {r["n"] for r in found} == {n}
    assert [int(r["deviation"]) for r in found] == ((n * x[order] - sums) ** 2).sum(axis=1).tolist()
    white = np.array([r["whitened"] for r in found])
    want = (((n * x - sums) / n) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1]))[order]
    assert np.allclose(white, want * np.sign((white * want).sum(axis=0)), atol=1e-9)
    assert np.allclose(found[0]["explained"], values[:-5:-1] / values.sum()) and found[0]["identity_error"] < 1e-9


def test_whitening_without_variance_or_rows(spark):
    schema = "vec_id long, numbers array<long>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    same = whiten(spark.createDataFrame([(1, [5, 6]), (2, [5, 6]), (None, [5, 6]), (3, None), (4, [None, 1])], schema)).collect()
    assert len(same) == 3 and all(r["whitened"] == [] and r["deviation"] == 0 for r in same)
    line = whiten(spark.createDataFrame([(1, [5, 6]), (2, [7, 6]), (3, [1])], schema)).collect()
    assert sorted((r["vec_id"], len(r["whitened"])) for r in line) == [(1, 1), (2, 1), (3, 0)]


def test_clustered_eigenvalues_are_settled():
    rng = np.random.default_rng(4)
    spread = [np.linspace(1, 2, 40), np.r_[np.ones(5) + 1e-9 * np.arange(5), np.full(10, 2.0), 3 + 1e-6 * np.arange(25)],
              np.r_[np.zeros(10), np.ones(30)], np.zeros(40)]
    for values in spread:
        turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
        a = (turn * values) @ turn.T
        got, x = eigenvectors((a + a.T) / 2)
        assert np.allclose(got, np.sort(values)[::-1], atol=1e-13)
        assert np.abs(a @ x - x * got).max() < 1e-12 and np.abs(x.T @ x - np.eye(40)).max() < 1e-12
