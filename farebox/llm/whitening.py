"""Whitened embeddings: the leading principal components at variance 1, from exact sums.

The covariance of two dimensions is half of what the variance of their sum has over their own
two variances.  So whole numbers are squared and added, never two different ones multiplied,
and the covariance matrix is exact before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.text import stored
from farebox.sources.tables import load

COMPONENTS = 8
#: An entry c counts as the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Larger entries would exceed the exact sums; they count as non-finite.
LARGEST = 2**40
#: Vectors squared at once.
ROWS = 1024


def _matrix(batch: pa.RecordBatch, centre: np.ndarray) -> np.ndarray:
    """The vectors of a batch, less ``centre``."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(centre)) - centre


def _summable(values: np.ndarray, largest: int, terms: int) -> np.ndarray:
    """``values``, as Python integers if ``terms`` squares up to that of ``largest`` might exceed 64 bits."""
    return values if largest**2 * terms < 2**63 else values.astype(object)


def _largest(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))


def _squares(centre: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of squares of every dimension i (as i, i) and of every sum of two dimensions (as i, j)."""
    dims = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((dims, dims), dtype=object)
        for batch in batches:
            vectors = _matrix(batch, centre)
            for top in range(0, len(vectors), ROWS):
                part = vectors[top : top + ROWS]
                part = _summable(part, 2 * _largest(part), len(part))
                for i in range(dims):
                    totals[i, i] += int((part[:, i] ** 2).sum())
                    if i + 1 < dims:
                        totals[i, i + 1 :] += ((part[:, i + 1 :] + part[:, i : i + 1]) ** 2).sum(axis=0)
        i, j = np.triu_indices(dims)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([Decimal(int(t)) for t in totals[i, j]], pa.decimal128(38, 0))],
            ["i", "j", "total"],
        )

    return run


def covariance(vectors: DataFrame, centre: np.ndarray, left: list[int], n: int) -> np.ndarray:
    """Covariance matrix (divisor ``n``) of the column ``x``, correctly rounded to doubles.

    ``centre`` holds a whole number near each dimension's mean and ``left`` the sums of what
    remains after it is taken off.
    """
    dims = len(centre)
    found = vectors.select("x").mapInArrow(_squares(centre), "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    # n * n * variance; one entry for each pair of dimensions, however many vectors there are
    spread = {(r["i"], r["j"]): n * int(r["total"]) - (left[r["i"]] + (left[r["j"]] if r["i"] != r["j"] else 0)) ** 2 for r in found.collect()}
    out = np.empty((dims, dims))
    for (i, j), both in spread.items():
        own = 2 * both if i == j else both - spread[i, i] - spread[j, j]
        out[i, j] = out[j, i] = own / (2 * n * n)
    return out


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row (vec_id, component, n, deviation, whitened, explained, identity_error) for each vector and component.

    Components are the unit eigenvectors of the covariance of all usable vectors, the largest
    eigenvalue first; fewer if the vectors have fewer dimensions.  ``whitened`` is the centred
    vector along the component over the component's standard deviation, ``explained`` the
    component's share of all variance, ``deviation`` the vector's exact squared distance from
    the mean times n * n, and ``identity_error`` how far the covariance of the result is from
    the identity at most.

    Vectors that are null, empty or hold a null, non-finite or very large (``LARGEST``) number
    are dropped, as are vectors of another length than most (the longer at a tie).  A component
    without variance, as where all vectors are equal, has null in ``whitened``.  Repeated rows
    and rows without an id count like any other.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = F.expr(f"size(v) > 0 and forall(v, c -> c is not null and abs(c) < {LARGEST}D)")
    # within the condition, since Spark may move a filter behind the sum, which can overflow
    whole = rows.select("vec_id", F.when(usable, F.expr(f"transform(v, c -> floor({SCALE} * c) + {SHIFT})")).alias("x")).where("x is not null")
    sums = whole.select(F.size("x").alias("dims"), F.posexplode("x")).groupBy("dims", "pos").agg(F.count("*").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    most = sums.groupBy("dims").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("totals")).orderBy(F.desc("n"), F.desc("dims")).first()
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if most is None:
        return spark.createDataFrame([], schema)
    dims, n, total = most["dims"], most["n"], [int(t["total"]) for t in most["totals"]]
    centre = np.array([round(t / n) for t in total], dtype=np.int64)
    left = [t - n * int(c) for t, c in zip(total, centre)]
    whole = whole.where(F.size("x") == dims)

    matrix = covariance(whole, centre, left, n)
    values, axes = np.linalg.eigh(matrix)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varied = values > max(values[0], 0) * dims * np.finfo(float).eps
    scaled = np.where(varied, axes / np.sqrt(np.where(varied, values, 1)), np.nan)
    remainder, largest_left = np.array(left, dtype=object), max(map(abs, left))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = _matrix(batch, centre)
            exact = _summable(part, n * _largest(part) + largest_left, dims) * n - remainder.astype(np.int64 if largest_left < 2**62 else object)
            deviation = [Decimal(int(t)) for t in (exact**2).sum(axis=1)]
            white = (part - (remainder / n).astype(float)) @ scaled
            along = pa.ListArray.from_arrays(np.arange(0, white.size + 1, white.shape[1], dtype=np.int32), pa.array(white.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(deviation, pa.decimal128(38, 0)), along], ["vec_id", "deviation", "along"])

    white = stored(
        whole.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(project, "vec_id long, deviation decimal(38,0), along array<double>"), "whitened"
    )
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1) if varied[i] and varied[j]]
    error = None
    if pairs:
        found = white.agg(*[F.covar_pop(F.col("along")[i], F.col("along")[j]) for i, j in pairs]).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
    trace = float(np.trace(matrix))
    share = F.array(*[F.lit(float(v) / trace if trace else None).cast("double") for v in values])
    return white.select("vec_id", "deviation", F.posexplode("along").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        share[F.col("at")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def run_whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored embeddings along their eight leading components; ``deviation`` is null where it exceeds 64 bits."""
    return whiten(load(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
