"""Whitened vectors against numpy over Python integers."""

import numpy as np
from pyspark.sql import functions as F

from farebox.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, n string, x int"


def _exact(vectors):
    """(centred vectors times n as Python integers, covariance) of usable vectors."""
    whole = np.array([[int(np.floor(1024 * c)) + 100_000 for c in v] for v in vectors], dtype=object)
    centred = len(whole) * whole - whole.sum(axis=0)
    return centred, (centred.T @ centred / len(whole) ** 3).astype(float)


def test_whitened_vectors_equal_plain_ones(spark):
    rng = np.random.default_rng(3)
    vectors = [list(map(float, v)) for v in rng.normal(size=(300, 12)) * np.arange(1, 13)] + [[0.5] * 12] * 40
    odd = [(900, None), (901, []), (902, [None] + [1.0] * 11), (903, [float("nan")] * 12), (904, [float("inf")] + [0.0] * 11), (905, [1.0, 2.0]), (906, [1e300] * 12)]
    rows = [(i, v, "a", 1) for i, v in list(enumerate(vectors)) + odd]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    centred, covariance = _exact(vectors)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    want = (centred / len(vectors)).astype(float) @ axes / np.sqrt(values)
    got = np.zeros((len(vectors), 8))
    assert len(found) == got.size
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == len(vectors) and r.deviation == (centred[r.vec_id] ** 2).sum()
        assert np.isclose(r.explained, values[r.component - 1] / values.sum(), rtol=1e-12)
    sides = np.sign((got * want[:, :8]).sum(axis=0))
    assert np.allclose(got * sides, want[:, :8], atol=1e-9)
    assert max(r.identity_error for r in found) < 1e-9


def test_sums_beyond_64_bits_stay_exact(spark):
    vectors = [[2.0**39, 1.0], [-(2.0**39), 3.0], [7.0, 2.0**38]]
    found = whiten(spark.createDataFrame([(i, v, "a", 1) for i, v in enumerate(vectors)], SCHEMA)).collect()
    centred, _ = _exact(vectors)
    assert {(r.vec_id, int(r.deviation)) for r in found} == {(i, (c**2).sum()) for i, c in enumerate(centred)}


def test_no_and_equal_vectors(spark):
    none = spark.createDataFrame([(1, None, "a", 1)], SCHEMA)
    assert whiten(none).count() == 0 and whiten(none.limit(0)).count() == 0
    equal = whiten(spark.createDataFrame([(i % 2, [1.0, 2.0], "a", 1) for i in range(4)], SCHEMA))
    assert equal.count() == 8 and equal.where(F.col("whitened").isNotNull() | (F.col("deviation") != 0)).count() == 0
