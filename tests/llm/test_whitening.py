"""Whitened embeddings against exact fractions and numpy."""

import math
from fractions import Fraction

import numpy as np
import pytest

from spendlens.llm.whitening import whitened_embeddings

SCHEMA = "vec_id long, embedding array<double>"


def rows_of(spark, vectors):
    return whitened_embeddings(spark.createDataFrame(list(enumerate(vectors)), SCHEMA)).orderBy("vec_id", "component").collect()


def check(spark, vectors):
    steps = [[math.floor(256 * entry) for entry in vector] for vector in vectors]
    distinct = [list(vector) for vector in sorted(set(map(tuple, steps)))]
    count, size = len(distinct), len(distinct[0])
    sums = [sum(column) for column in zip(*distinct)]
    covariance = np.array([
        [float(sum((v[i] - Fraction(sums[i], count)) * (v[j] - Fraction(sums[j], count)) for v in distinct) / count) for j in range(size)]
        for i in range(size)
    ])
    variances, components = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:4]
    got = rows_of(spark, vectors)
    assert [(row.vec_id, row.component) for row in got] == [(v, c + 1) for v in range(len(vectors)) for c in range(len(order))]
    for row in got:
        vector = steps[row.vec_id]
        assert row.n == count
        assert row.deviation == sum((count * entry - total) ** 2 for entry, total in zip(vector, sums))
        place = order[row.component - 1]
        assert row.explained == pytest.approx(variances[place] / variances.sum(), rel=1e-9)
        value = (np.array(vector, float) - np.array(sums, float) / count) @ components[:, place] / math.sqrt(variances[place])
        assert abs(row.whitened) == pytest.approx(abs(value), abs=1e-6)
        assert row.identity_error < 1e-9


def test_equals_exact_covariances(spark):
    random = np.random.default_rng(1)
    vectors = (random.normal(size=(60, 6)) * [1, 2, 3, 4, 5, 6] + [0, 0, 9, 0, -9, 0]).tolist()
    check(spark, vectors + vectors[:20])


def test_large_entries(spark):
    random = np.random.default_rng(2)
    check(spark, (random.normal(size=(30, 3)) * [1e10, 3e9, 1e9] + 1e11).tolist())


def test_far_from_the_origin(spark):
    random = np.random.default_rng(3)
    check(spark, (random.normal(size=(40, 3)) * [1, 2, 4] + 1e8).tolist())


def test_odd_vectors(spark):
    nan, inf = math.nan, math.inf
    vectors = [None, [], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0], [0.0, 1.0], [0.0, 3.0], [0.0, 3.0], [1e300, 0.0]]
    got = rows_of(spark, vectors)
    assert sorted({row.vec_id for row in got}) == [6, 7, 8, 9] and {row.n for row in got} == {3}
    flat = rows_of(spark, [[0.0, 1.0], [0.0, 3.0], [0.0, 3.0]])
    assert [row.whitened is None for row in flat] == [False, True] * 3
    single = rows_of(spark, [[1.0, 2.0]] * 2)
    assert [(row.deviation, row.whitened, row.explained) for row in single] == [(0, None, None)] * 4


def test_no_vectors_and_other_columns(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert whitened_embeddings(table).collect() == []
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 1.0])], SCHEMA).selectExpr("*", "'x' AS steps", "1 AS whitened")
    assert whitened_embeddings(table).count() == 4
