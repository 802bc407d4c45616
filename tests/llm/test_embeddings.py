"""Neighbours and whitening of small made-up embeddings against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from panelmart.llm.neighbours import REACH, chi_square, embedding_neighbours
from panelmart.llm.whitening import whitened_components

EMBEDDINGS = "vec_id bigint, embedding array<float>, label int, id int, vector string, cell int"
NAN, INF = float("nan"), float("inf")
UNUSABLE = [None, [], [1.0, None, 2.0, 0.0], [NAN, 1.0, 0.0, 0.0], [INF, 0.0, 0.0, 0.0], [1.0, 2.0]]


def table(spark, vectors, first=0):
    """Embeddings numbered from ``first``; the other columns bear names that the operators use themselves."""
    return spark.createDataFrame([(i, v, 1, 2, "v", 3) for i, v in enumerate(vectors, first)], EMBEDDINGS)


def made_up(seed, rows, dimensions):
    """A few groups of near vectors, some exact copies, and vectors on their own."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((5, dimensions))
    near = centres[rng.integers(0, 5, rows // 2)] + 0.05 * rng.standard_normal((rows // 2, dimensions))
    alone = rng.standard_normal((rows - rows // 2, dimensions))
    vectors = np.concatenate([near, alone]).astype(np.float32)
    vectors[10:40] = vectors[10]
    return rng.permutation(vectors)


def test_stopping_test_follows_the_distribution():
    draws = (np.random.default_rng(1).standard_normal((200_000, 10)) ** 2).sum(axis=1)
    assert abs((draws <= 9.0).mean() - chi_square(9.0, 10)) < 0.01
    assert abs((draws <= REACH).mean() - 0.98) < 0.002


def test_neighbours_match_brute_force(spark):
    vectors = made_up(2, 1500, 24)
    rows = embedding_neighbours(table(spark, vectors.tolist()), every=10).collect()
    wide = vectors.astype(np.float64)
    wide /= np.linalg.norm(wide, axis=1)[:, None]
    found = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        assert abs(r["score"] - wide[r["query_id"]] @ wide[r["vec_id"]]) < 1e-12
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(found) == list(range(0, 1500, 10))
    hits = 0
    for query, got in found.items():
        cosines = np.round(wide @ wide[query], 12)
        cosines[query] = -2
        assert len(got) == 5
        hits += len(set(got) & set(np.lexsort((np.arange(1500), -cosines))[:5].tolist()))
    assert hits >= 0.95 * 5 * len(found)


def test_neighbours_of_odd_rows(spark):
    vectors = [[1.0, 0.0, 0.0, 0.0], [2.0, 0.0, 0.0, 0.0], [1.0, 0.0, 0.0, 0.0], [0.0, 0.0, 0.0, 0.0], [0.0, 1.0, 0.0, 0.0]]
    got = embedding_neighbours(table(spark, vectors + UNUSABLE)).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 4, 0.0)]
    assert embedding_neighbours(table(spark, UNUSABLE[:4])).collect() == []
    assert embedding_neighbours(table(spark, [])).collect() == []


@pytest.mark.parametrize("dimensions", [3, 12])
def test_whitening_matches_an_eigendecomposition(spark, dimensions):
    vectors = made_up(3, 400, dimensions)
    rows = whitened_components(table(spark, vectors.tolist() + UNUSABLE[:5])).collect()
    kept = min(8, dimensions)
    assert len(rows) == 400 * kept
    steps = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64) + 100_000
    apart = steps - steps.sum(axis=0) / 400
    variances, directions = np.linalg.eigh(apart.T @ apart / 400)
    want = (apart @ directions[:, ::-1] / np.sqrt(variances[::-1]))[:, :kept]
    got = np.zeros((400, kept))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == 400 and r["identity_error"] < 1e-9
        assert r["deviation"] == int(((400 * steps[r["vec_id"]] - steps.sum(axis=0)) ** 2).sum())
        assert abs(r["explained"] - variances[::-1][r["component"] - 1] / variances.sum()) < 1e-12
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9


def test_equal_variances_are_all_found(spark):
    corners = [[float(s * (i == k)) for i in range(6)] for k in range(6) for s in (1, -1)]
    rows = whitened_components(table(spark, corners)).collect()
    assert len(rows) == 12 * 6
    assert max(r["identity_error"] for r in rows) < 1e-9


def test_whitening_without_variance_or_rows(spark):
    assert whitened_components(table(spark, [[1.0, 2.0]] * 3)).collect() == []
    assert whitened_components(table(spark, UNUSABLE[:4])).collect() == []
    flat = whitened_components(table(spark, [[0.0, 1.0, 5.0], [1.0, 1.0, 5.0], [0.0, 1.0, 5.0]])).collect()
    assert {r["component"] for r in flat} == {1}
