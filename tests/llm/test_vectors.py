"""Vector search, hard negatives and whitening against brute force on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from taskpilot.llm.cell_search import nearest_neighbours
from taskpilot.llm.hard_negatives import mine_hard_negatives
from taskpilot.llm.whitening import leading_components, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, x string, block string, n long"


def made_up_vectors(n=700, d=9, seed=1):
    """(vec_id, vector, label): random ones, a third equal or almost equal to each other, and odd ones."""
    r = random.Random(seed)
    common = [r.gauss(0, 1) for _ in range(d)]
    rows = []
    for i in range(n):
        v = [r.gauss(0, 0.4) for _ in range(d)]
        if i % 3 == 0:
            v = common if i % 2 else [c + r.gauss(0, 0.01) for c in common]
        rows.append((i, v, i % 4))
    odd = [None, [None] * d, [math.nan] * d, [math.inf] + [0.0] * (d - 1), [0.0] * d, [], [1.0]]
    rows += [(1000 + 35 * i, v, 1) for i, v in enumerate(odd)]
    return [*rows, (None, rows[0][1], 1), (2800, rows[1][1], None), (2900, rows[1][1], 3)]


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, "a", "b", "c", 1) for i, v, label in rows], SCHEMA)


def on_grid(rows, scale, d=9):
    good = [r for r in rows if r[0] is not None and r[1] is not None and len(r[1]) == d]
    good = [r for r in good if all(c is not None and math.isfinite(c) for c in r[1])]
    return {r[0]: np.floor(np.float32(r[1]).astype(float) * scale).astype(int) for r in good}


def test_nearest_neighbours_equal_brute_force(spark):
    rows = made_up_vectors()
    df = table(spark, [*rows, rows[5]])
    got = {}
    for r in nearest_neighbours(df, F.col("vec_id"), F.col("embedding"), F.col("id") % 20 == 0, k=7, scale=16).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    x = on_grid(rows, 16)
    for q in (i for i in x if i % 20 == 0):
        best = sorted((-int(x[q] @ v), i) for i, v in x.items() if i != q)[:7]
        assert sorted(got.pop(q)) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert not got


def test_few_and_no_vectors_to_search(spark):
    few = table(spark, [(0, [1.0, 0.5], 1), (20, [0.5, 1.0], 1), (3, None, 1)])
    search = lambda df: nearest_neighbours(df, F.col("vec_id"), F.col("embedding"), F.col("id") % 20 == 0).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in search(few)) == [(0, 1, 20), (20, 1, 0)]
    assert search(few.where("false")) == []
    assert search(few.where("vec_id = 3")) == []


def test_large_components_keep_their_digits(spark):
    """Scores above 2^53 differ in their last digit only."""
    df = table(spark, [(0, [2.0**24, 1.0], 1), (1, [2.0**23, 1.0], 1), (2, [2.0**23, 2.0], 1), (3, [2.0**23, 3.0], 1)])
    got = nearest_neighbours(df, F.col("vec_id"), F.col("embedding"), F.col("id") == 0, k=3, scale=128).collect()
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"])] == [3, 2, 1]


def test_hard_negatives_equal_brute_force(spark):
    rows = made_up_vectors()
    df = table(spark, [*rows, rows[7]])
    anchor = F.col("id") % 10 == 0
    got = mine_hard_negatives(df, F.col("vec_id"), F.col("embedding"), F.col("label"), anchor, 3, 6, (30, 90), 32)
    labels = {r[0]: r[2] for r in rows if r[2] is not None}
    x = {i: v for i, v in on_grid(rows, 32).items() if i in labels}
    want = []
    for a in (i for i in x if i % 10 == 0):
        scores = sorted((-int(x[a] @ v), i) for i, v in x.items() if i != a)
        for p, positive in [s for s in scores if labels[s[1]] == labels[a]][:3]:
            near = [(s, i) for s, i in scores if labels[i] != labels[a] and -30 * p <= -100 * s <= -90 * p][:6]
            want += [(a, positive, n, i, -p, -s) for n, (s, i) in enumerate(near, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert mine_hard_negatives(df.where("false"), F.col("vec_id"), F.col("embedding"), F.col("label"), anchor).collect() == []


@pytest.mark.parametrize("spectrum", [[9, 5, 2, 1.5, 1.1] + [1] * 25, [1e6, 1] + [1.01, 1.0] * 14, list(range(30, 0, -1)), [5, 5, 5, 1] + [0] * 26])
def test_components_equal_a_full_decomposition(spectrum):
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((30, 30)))[0]
    operator = basis @ np.diag(np.array(spectrum, float)) @ basis.T
    values, q = leading_components(lambda v: operator @ v, 30, 4)
    assert np.allclose(values, sorted(spectrum, reverse=True)[:4], rtol=1e-10)
    assert np.allclose(operator @ q, q * values, atol=1e-11 * spectrum[0]) and np.allclose(q.T @ q, np.eye(4))


def test_whitening_equals_a_full_decomposition(spark):
    rows = [(i, [math.floor(8 * c) + 10.0**6 for c in v] if v and None not in v and all(map(math.isfinite, v)) else v, label)
            for i, v, label in made_up_vectors(300, 12) if i is not None]
    df = table(spark, rows)
    got = whiten_vectors(df, F.col("embedding"), {"vec_id": F.col("vec_id"), "x": F.col("label")}, 4).toPandas()
    x = on_grid(rows, 1, 12)
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert set(got.vec_id) == set(x) and len(got) == 4 * len(x) and (got.n == n).all() and got.identity_error.max() < 1e-9
    for component, part in got.groupby("component"):
        e, v = values[-component], vectors[:, -component]
        want = np.array([(x[i] - sums / n) @ v / np.sqrt(e) for i in part.vec_id])
        assert np.allclose(part.whitened * np.sign(part.whitened @ want), want, atol=1e-6)
        assert np.allclose(part.explained, e / values.sum())
        assert part.deviation.tolist() == [int(((n * x[i] - sums) ** 2).sum()) for i in part.vec_id]


def test_nothing_to_whiten(spark):
    df = table(spark, [(1, [3.0, 4.0], 1), (2, [3.0, 4.0], 1), (3, None, 1)])
    for part in (df, df.where("false"), df.where("vec_id = 3")):
        out = whiten_vectors(part, F.col("embedding"), {"vec_id": F.col("vec_id")})
        assert out.columns[:2] == ["vec_id", "component"] and out.collect() == []
