"""Near-duplicate embeddings: every vector against every other, in small integers first.

A vector is scaled to length 1 and rounded to whole numbers from -127 to 127.  How far the
rounding moved it is known exactly, so a product of two rounded vectors bounds their cosine
from above.  Only pairs that this bound leaves open are computed again in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.graph import components, local_roots
from farebox.llm.text import stored
from farebox.sources.tables import load

MIN_COSINE = 0.95
#: Vectors in one tile; a task compares two tiles, and each vector is sent once for every tile.
TILE = 1 << 16
#: Products held at once, and pairs computed again at once.
PRODUCTS = 1 << 23
PAIRS = 1 << 18
#: Covers the rounding of exact products when they are scaled in 32 bits: three roundings of numbers up to 2.
ROUNDING = 1e-5


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, scale, error) of unit vectors: codes * scale lies exactly ``error`` from the vector."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None])
    return codes.astype(np.int8), scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def similar_pairs(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of unit vectors with a product of at least ``least``, block by block."""
    exact = np.float32 if left.shape[1] <= 1024 else np.float64  # holds sums of 127 * 127 without rounding
    codes_l, scale_l, error_l = quantise(left)
    codes_r, scale_r, error_r = quantise(right)
    codes_r, scale_r = codes_r.astype(exact).T, scale_r.astype(exact)
    rows = max(1, PRODUCTS // len(right))
    for top in range(0, len(left), rows):
        part = slice(top, top + rows)
        most = codes_l[part].astype(exact) @ codes_r  # whole numbers, without rounding
        most *= scale_l[part, None].astype(exact)
        most *= scale_r
        # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|
        most += ((1 + error_l[part].max()) * error_r).astype(exact)
        i, j = np.nonzero(most >= (least - ROUNDING - error_l[part])[:, None].astype(exact))
        for at in range(0, len(i), PAIRS):
            a, b = i[at : at + PAIRS] + top, j[at : at + PAIRS]
            near = np.einsum("ij,ij->i", left[a], right[b]) >= least
            yield a[near], b[near]


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = MIN_COSINE) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) for each row of ``vectors``.

    Vectors with a cosine of at least ``least`` are linked.  ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest id reachable and ``kept`` marks its
    row.  Vectors that are null, empty, all zero or hold a null or non-finite number link with
    nothing, as do rows without an id and vectors of different lengths.  Equal vectors are
    compared once and counted as often as they occur.  Where an id stands on different vectors,
    each row has the links of its own.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = "vec_id is not null and size(v) > 0 and forall(v, x -> x is not null and abs(x) < double('infinity')) and exists(v, x -> x <> 0)"
    distinct = stored(
        rows.where(usable).groupBy("v").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors"
    )
    n = distinct.count()
    # a small table still has a pair of tiles for every core
    tiles = max(1, math.ceil(n / TILE), min(math.ceil(n / 1024), math.isqrt(4 * distinct.sparkSession.sparkContext.defaultParallelism)))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"first": batch["first"], "copies": batch["copies"], "dim": batch["v"].map(len), "v": [x.tobytes() for x in batch["v"]]})

    def compare(key: tuple[int, int, int], group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first", ignore_index=True)
        x = np.frombuffer(b"".join(group["v"]), dtype=np.float64).reshape(len(group), key[0])
        x = x / np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        copies, tile = group["copies"].to_numpy(), group["tile"].to_numpy()
        left, right = np.flatnonzero(tile == key[1]), np.flatnonzero(tile == key[2])
        links, root = np.zeros(len(group), np.int64), np.arange(len(group))
        if len(left) and len(right):
            for i, j in similar_pairs(x[left], x[right], least):
                a, b = left[i], right[j]
                if key[1] == key[2]:
                    a, b = a[a < b], b[a < b]
                links += np.bincount(a, copies[b], len(group)).astype(np.int64) + np.bincount(b, copies[a], len(group)).astype(np.int64)
                root = local_roots(len(group), np.append(a, np.arange(len(group))), np.append(b, root))
        first, linked = group["first"].to_numpy(), np.flatnonzero(links)
        return pd.DataFrame({"first": first[linked], "links": links[linked], "root": first[root[linked]]})

    packed = distinct.select("first", "copies", "v").mapInPandas(pack, "first long, copies long, dim int, v binary")
    dealt = packed.withColumn("tile", F.pmod(F.xxhash64("first"), F.lit(tiles)).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    )
    pairs = dealt.groupBy("dim", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
    found = stored(pairs.applyInPandas(compare, "first long, links long, root long"), "vector_links")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("first").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "first")
    known = distinct.join(links, "first", "left").join(reached, "first", "left").select(
        "v", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    # a row without an id must not find the vectors equal to its own
    own = rows.withColumn("v", F.when(F.expr(usable), F.col("v")))
    return own.join(known, "v", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def run_embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and verdict of every stored embedding."""
    return near_duplicates(load(spark, tables_dir, "embeddings"))
