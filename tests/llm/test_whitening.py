"""Whitening against plain integer sums and numpy's own covariance."""

import random

import numpy as np
import pytest

from rosterflow.llm.whitening import Whitening, cross_products

SCHEMA = "vec_id long, embedding array<float>, whitened int, n string"


def plain_products(x):
    rows = [[1, *map(int, row)] for row in x]
    return [[sum(r[i] * r[j] for r in rows) for j in range(len(rows[0]))] for i in range(len(rows[0]))]


@pytest.mark.parametrize(("rows", "low", "high"), [(1, -3, 4), (64, 0, 1), (65, -40, 40), (130, 999_000, 1_000_100),
                                                   (70, -2**31, 2**31)])
def test_bit_planes_give_exact_products(rows, low, high):
    x = np.random.default_rng(rows).integers(low, high, (rows, 5), endpoint=True)
    assert cross_products(x).tolist() == plain_products(x)


def made_up_rows(rng, n, width):
    rows = [(i, [rng.gauss(0, 0.3 + 0.1 * j) + (0.5 if i % 3 else 0) for j in range(width)], i, "x") for i in range(n)]
    odd = [(n, None, 0, "a"), (n + 1, [float("nan")] * width, 0, "b"), (n + 2, [None] * width, 0, "c"),
           (n + 3, [float("inf"), *[0.0] * (width - 1)], 0, "d"), (n + 4, [1.0], 0, "e"), (n + 5, [], 0, "f")]
    return rows + [rows[3], (None, rows[4][1], 0, None)] + odd


def test_whitened_rows(spark):
    width, made = 6, made_up_rows(random.Random(2), 300, 6)
    table = spark.createDataFrame(made, SCHEMA).repartition(5)
    model = Whitening.fit(table, components=4)
    x = np.floor(np.array([np.float32(v) for _, v, *_ in made[:302]], float) * 64)
    assert model.n == 302 and model.sums.tolist() == x.sum(axis=0).tolist()
    found = model.apply(table).collect()
    assert len(found) == 302
    z = np.array([r.whitened for r in found])
    assert z.shape == (302, 4)
    error = np.abs(np.cov(z.T, bias=True) - np.eye(4)).max()
    assert error < 1e-9 and model.identity_error < 1e-9
    variances = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    np.testing.assert_allclose(model.explained, variances[:4] / variances.sum(), rtol=1e-9)
    by_id = {i: row for (i, *_), row in zip(made[:302], x, strict=True)}
    sums = x.sum(axis=0)
    for row in found:
        assert int(row.deviation) == int(((302 * by_id[row.vec_id] - sums) ** 2).sum())


def test_dimensions_without_variance_give_no_component(spark):
    table = spark.createDataFrame([(i, [float(i % 2), 1.0, float(i % 2)], 0, "") for i in range(10)], SCHEMA)
    model = Whitening.fit(table)
    assert model.projection.shape == (3, 1)
    assert sorted({round(r.whitened[0], 9) for r in model.apply(table).collect()}) == [-1, 1]
    same = table.limit(1)
    assert [list(r.whitened) for r in Whitening.fit(same).apply(same).collect()] == [[]]


def test_empty_table(spark):
    table = spark.createDataFrame([(1, None, 0, "")], SCHEMA)
    assert Whitening.fit(table).apply(table).count() == 0
