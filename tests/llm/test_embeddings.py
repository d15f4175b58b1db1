"""Whitening and hard negatives against plain numpy versions on built vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm.hard_negatives import hard_negatives
from postlens.llm.whitening import fit_whitening, orthogonal_columns, pivoted_cholesky, whiten, whitened_components

SCHEMA = "id long, label int, vector array<double>, rank string, part string, whitened string, n string"


def frame(spark, vectors, labels=None, first=0):
    return spark.createDataFrame([(first + k, int(labels[k]) if labels is not None else 0, [float(x) for x in v], None, None, None, None)
                                  for k, v in enumerate(vectors)], SCHEMA).repartition(5)


def odd_rows(spark):
    return spark.createDataFrame([(901, 1, None, *[None] * 4), (902, 1, [1.0, None, 3.0], *[None] * 4), (903, 2, [math.nan, 1.0, 1.0], *[None] * 4),
                                  (904, 2, [math.inf, 1.0, 1.0], *[None] * 4), (905, 2, [], *[None] * 4), (906, 2, [1.0, 2.0], *[None] * 4)], SCHEMA)


@pytest.mark.parametrize("size,rank", [(6, 6), (7, 4), (1, 1), (5, 0)])
def test_decomposition_gives_eigenvectors(size, rank):
    rng = np.random.default_rng(size)
    half = rng.normal(size=(size, rank)) * 10.0 ** -np.arange(rank)
    square = half @ half.T
    factor = pivoted_cholesky(square)
    assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, square, rtol=0, atol=1e-12)
    columns = orthogonal_columns(factor)
    values = np.sort((columns ** 2).sum(0))
    assert np.allclose(values, np.linalg.eigvalsh(square)[size - rank:], rtol=1e-9, atol=1e-15)
    assert np.allclose(square @ columns, columns * (columns ** 2).sum(0), atol=1e-12)


def test_whitened_vectors_are_uncorrelated_far_from_the_origin(spark):
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(400, 3)) @ np.diag([900, 70, 5])) + 10_000_000
    rows = frame(spark, vectors).unionByName(odd_rows(spark))
    got = {(r.id, r.component): r for r in whitened_components(rows, "id", "vector").collect()}
    assert len(got) == 1200
    z = np.array([[got[k, c].whitened for c in (1, 2, 3)] for k in range(400)])
    assert np.allclose(z.T @ z / 400, np.eye(3), atol=1e-9) and got[0, 1].identity_error < 1e-9
    values = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    assert np.allclose([got[7, c].explained for c in (1, 2, 3)], values / values.sum(), rtol=1e-9)
    sums = [int(s) for s in vectors.sum(0)]
    assert all(got[k, 1].deviation == sum((400 * int(x) - s) ** 2 for x, s in zip(vectors[k], sums)) for k in range(400))


def test_whitening_without_components(spark):
    for rows in (odd_rows(spark).limit(0), odd_rows(spark).where("id < 903"), frame(spark, [[2, 2, 2]] * 4)):
        got = whitened_components(rows, "id", "vector")
        assert got.collect() == [] and got.columns[:3] == ["id", "component", "n"]


def test_whitening_other_rows_than_the_fitted_ones(spark):
    model = fit_whitening(frame(spark, np.random.default_rng(1).normal(size=(50, 3))), "vector", most=2)
    got = whiten(odd_rows(spark).unionByName(frame(spark, [[0, 0, 0], [0, 0, 0]])), "vector", model)
    rows = got.collect()
    assert got.columns[-1] == "whitened" and [len(r.whitened) for r in rows] == [2, 2] and rows[0].whitened == rows[1].whitened


def plain_negatives(ids, labels, vectors, anchor, positives=5, negatives=3):
    out = []
    for a in np.flatnonzero(anchor):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:positives]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out += [(ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(near[:negatives])]
    return sorted(tuple(map(int, x)) for x in out)


@pytest.mark.parametrize("spread", [40, 3, 1])
def test_hard_negatives_equal_the_plain_version(spark, spread):
    """Many blocks, ties, copies of one vector, zero vectors and vectors that point away from each other."""
    rng = np.random.default_rng(spread)
    centres = rng.normal(size=(6, 12)) * spread
    vectors = np.round(centres[rng.integers(0, 6, 500)] + rng.normal(size=(500, 12)) * spread)
    vectors[100:220] = vectors[100]
    vectors[300:310] = 0
    labels = rng.integers(0, 4, 500)
    labels[499] = 77
    rows = frame(spark, vectors, labels)
    rows = rows.unionByName(rows.where("id % 9 = 0")).unionByName(odd_rows(spark)).unionByName(rows.where("id = 5").withColumn("label", F.lit(None).cast("int")).withColumn("id", F.lit(907).cast("long")))
    got = hard_negatives(rows, F.col("id") % 4 == 0, "id", "label", "vector", row_block=90, anchor_block=40)
    assert sorted(tuple(map(int, r)) for r in got.collect()) == plain_negatives(np.arange(500), labels, vectors, np.arange(500) % 4 == 0)


def test_hard_negatives_without_rows(spark):
    for rows in (odd_rows(spark).limit(0), odd_rows(spark).where("id < 903"), frame(spark, [[1, 2, 3]])):
        assert hard_negatives(rows, F.lit(True), "id", "label", "vector").collect() == []
