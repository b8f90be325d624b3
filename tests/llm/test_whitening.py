"""Whitening of embeddings against NumPy on all rows at once."""

import math

import numpy as np
import pytest

from tidemark.llm.eigen import leading_pairs
from tidemark.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_leading_pairs_of_random_and_clustered_matrices():
    random = np.random.default_rng(1)
    for size in (1, 2, 3, 17, 64):
        q = np.linalg.qr(random.standard_normal((size, size)))[0]
        for values in (random.random(size) * 9, np.repeat([5.0, 5.0 - 1e-9, 1.0], size)[-size:], np.ones(size), np.zeros(size)):
            matrix = (q * values) @ q.T
            found, vectors = leading_pairs(matrix, 4)
            assert np.allclose(found, np.sort(values)[::-1][:4], atol=1e-12)
            assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
            assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_whitening_matches_all_rows_at_once(spark):
    random = np.random.default_rng(2)
    made = (random.standard_normal((120, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(made)]
    # copies, and rows that can't be used
    odd = [(900, None, None), (901, [], None), (902, [1.0, None] * 3, None), (903, [math.nan] * 6, None), (904, [math.inf] * 6, None),
           (905, [1.0, 2.0], None)]
    got = whiten(spark.createDataFrame([*rows, *rows[:40], (None, made[3].tolist(), None), *odd], SCHEMA).repartition(5)).collect()
    assert len(got) == 4 * 161 and {r.vec_id for r in got} == {None, *range(120)}
    x = np.floor(made.astype(float) * 256).astype(np.int64)
    n, sums = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    white = ((x - sums / n) @ vectors[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    mine = np.zeros((120, 4))
    for r in got:
        assert r.n == n and r.identity_error < 1e-9
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)
        if r.vec_id is not None:
            assert r.deviation == sum((n * int(a) - int(s))**2 for a, s in zip(x[r.vec_id], sums))
            mine[r.vec_id, r.component - 1] = r.whitened
    assert np.allclose(mine * np.sign(mine[0]), white * np.sign(white[0]), atol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, None, "a")], [(1, [0.5, 0.25], "a"), (2, [0.5, 0.25], "b")]])
def test_tables_without_variance_give_no_rows(spark, rows):
    found = whiten(spark.createDataFrame(rows, SCHEMA), keep=["vec_id", "n"])
    assert found.collect() == [] and found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_huge_entries_keep_sums_whole(spark):
    rows = [(1, [3e38, 0.0], None), (2, [-3e38, 1.0], None), (3, [0.0, 2.0], None)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.deviation for r in found if r.vec_id == 1} == {None} and all(math.isfinite(r.whitened) for r in found)
