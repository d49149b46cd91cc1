"""Exact search against every product computed in Python."""

import math

from pyspark.sql import functions as F

from farebox.llm import search

SCHEMA = "vec_id long, embedding array<double>, score string, rank int"


def _plain(rows, asked, k):
    whole = {i: [math.floor(1024 * c) for c in v] for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)}
    for i in filter(asked, whole):
        scores = [(-sum(a * b for a, b in zip(whole[i], v)), j) for j, v in whole.items() if j != i and len(v) == len(whole[i])]
        yield from ((i, rank, j, -score) for rank, (score, j) in enumerate(sorted(scores)[:k], 1))


def _search(spark, rows, asked, k=4):
    vectors = spark.createDataFrame([(i, v, "a", 1) for i, v in rows], SCHEMA).repartition(4)
    return sorted(map(tuple, search.top_products(vectors, asked, k).collect()))


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(search, "GROUP_NUMBERS", 1)  # groups of 1,024, so that several tasks share a query
    rows = [(i, [math.sin(i * j) for j in range(1, 6)]) for i in range(2500)]
    rows += [(i, [0.5] * 5) for i in range(3000, 4200)]  # ties
    rows += [(5000, None), (5001, []), (5010, [math.nan] * 5), (5020, [None] * 5), (5030, [1.0, 2.0]), (5031, [1.0, 3.0]), (5040, [1.0] * 7), (5050, [0.0] * 5)]
    assert _search(spark, rows, F.col("vec_id") % 10 == 0) == sorted(_plain(rows, lambda i: i % 10 == 0, 4))


def test_long_vectors_keep_exact_products(spark):
    rows = [(i, [s * 2.0**p, 1.0]) for i, (s, p) in enumerate([(1, 18), (1, 18), (-1, 18), (1, 10), (1, 3)])] + [(9, [2.0**40, 0.0])]
    want = sorted(_plain(rows[:-1], lambda i: True, 4))  # the last one's own product is too large
    assert _search(spark, rows, F.lit(True)) == want


def test_repeated_ids_and_no_queries(spark):
    rows = [(1, [1.0]), (1, [1.0]), (2, [3.0]), (2, [3.0]), (None, [9.0])]
    assert _search(spark, rows, F.col("vec_id") == 1) == [(1, 1, 2, 3 * 1024**2), (1, 2, 2, 3 * 1024**2)]
    assert _search(spark, rows, F.col("vec_id") == 7) == _search(spark, [], F.lit(True)) == []
