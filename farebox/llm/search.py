"""Exact top-k search: the k largest inner products of each query over all vectors.

All products are computed, but none is stored.  Histograms of the products, summed over the
cluster, narrow down each query's k-th largest value; a last pass keeps what lies above it and,
of the products equal to it, those with the smallest ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.text import stored
from farebox.sources.tables import load

K = 10
#: An entry c counts as the whole number floor(SCALE * c).
SCALE = 1024
#: Bars of a histogram: each pass narrows a query's k-th value down by this factor.
BARS = 4096
#: Numbers in one group of vectors, and products held at once.
GROUP_NUMBERS = 1 << 22
PRODUCTS = 1 << 22
#: Most tasks of a pass; beyond that, a task handles several pairs of groups in turn.
MOST_TASKS = 50_000
#: A vector's product with itself stays below this, and so does every product.
LARGEST = 2**60
#: Below every product.
NONE = -(2**62)


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def _products(queries: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Exact products, some queries at a time, in the smallest type that holds every partial sum."""
    most = np.linalg.norm(queries.astype(float), axis=1).max() * np.linalg.norm(vectors.astype(float), axis=1).max() + 1
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    left, right = queries.astype(kind), vectors.astype(kind).T
    step = max(1, PRODUCTS // len(vectors))
    for top in range(0, len(queries), step):
        yield slice(top, top + step), left[top : top + step] @ right


def _pairs(table: pa.Table) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """(queries' columns, ids of the vectors, products) of one pair of groups; own products are ``NONE``."""
    asked = table.filter(table.column("need").is_valid())
    vectors = table.filter(table.column("need").is_null()).sort_by("id")
    if not len(asked) or not len(vectors):
        return
    ids = vectors.column("id").to_numpy()
    columns = {name: asked.column(name).to_numpy() for name in ("id", "least", "need")}
    for part, products in _products(_matrix(asked), _matrix(vectors)):
        queries = {name: values[part] for name, values in columns.items()}
        products[queries["id"][:, None] == ids] = NONE
        yield queries, ids, products


def _histogram(width: int) -> Callable[[pa.Table], pa.Table]:
    """Bars of the products from ``least`` on, for each query; only those that its ``need`` largest fall in."""

    def run(table: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        for queries, ids, products in _pairs(table):
            least, need = queries["least"], int(queries["need"].max())
            products[(products < least[:, None]) | (products >= (least + min(BARS * width, 2 * LARGEST + 2))[:, None])] = NONE
            floor = np.full(len(products), NONE + 1, products.dtype)
            if len(ids) > need:
                # the k-th value overall is no less than the k-th of these vectors
                floor = np.maximum(floor, np.partition(products, len(ids) - need, axis=1)[:, len(ids) - need])
            row, at = np.nonzero((products >= floor[:, None]) & (products > NONE))
            bar = (products[row, at].astype(np.int64) - least[row]) // width
            keys, count = np.unique(row * BARS + bar, return_counts=True)
            found.append(np.stack([queries["id"][keys // BARS], keys % BARS, count]))
        columns = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        return pa.table(dict(zip(("id", "bar", "count"), columns)))

    return run


def _largest(table: pa.Table) -> pa.Table:
    """Products above ``least``, and of those equal to it the ``need`` with the smallest ids."""
    found: list[np.ndarray] = []
    for queries, ids, products in _pairs(table):
        least = queries["least"]
        row, at = np.nonzero((products >= least[:, None]) & (products > NONE))
        score = products[row, at].astype(np.int64)
        equal = score == least[row]
        # ids ascend within a row, so a running count numbers its ties
        ties = np.cumsum(equal)
        before = np.concatenate([[0], ties])[np.searchsorted(row, row)]
        keep = ~equal | (ties - before <= queries["need"][row])
        found.append(np.stack([queries["id"][row], ids[at], score])[:, keep])
    columns = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_products(vectors: DataFrame, asked: Column, k: int = K, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row (query_id, rank, vec_id, score) for each of the ``k`` largest products of each query.

    Queries are the rows for which ``asked`` is true; they are compared with all rows but those
    of their own id.  Equal products rank by the smaller id.  Fewer rows come back where there
    are fewer vectors.  Rows without an id, and vectors that are null, empty, hold a null or
    non-finite number or whose product with themselves exceeds 60 bits, take no part, neither do
    vectors of another length than the query's.  A vector on several rows can be found several
    times; where an id asks with several vectors, the least one asks.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), asked.alias("asks"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.expr("size(v) > 0 and forall(v, c -> c is not null and abs(c) < double('infinity'))")
    square = F.when(finite, F.expr(f"aggregate(v, 0D, (s, c) -> s + pow(double(floor({SCALE} * c)), 2))"))
    sized = rows.where("id is not null").withColumn("square", square)
    # within the condition, since Spark may move a filter behind the cast, which can overflow
    whole = F.when(F.col("square") < LARGEST, F.expr(f"transform(v, c -> int(floor({SCALE} * c)))"))
    table = stored(sized.select("id", F.coalesce("asks", F.lit(False)).alias("asks"), whole.alias("v"), "square").where("v is not null"), "search_vectors")
    size = table.agg(F.count("*").alias("n"), F.count_if("asks").alias("asked"), F.max(F.size("v")).alias("dims"), F.max("square").alias("square")).first()
    if not size["asked"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    group = max(1024, GROUP_NUMBERS // size["dims"])
    across = max(math.ceil(size["n"] / group), min(2 * spark.sparkContext.defaultParallelism, math.ceil(size["n"] / 1024)))
    down = math.ceil(size["asked"] / group)
    bound = int(size["square"]) + 1
    questions = table.where("asks").groupBy("id").agg(F.min("v").alias("v"))
    state = questions.select("id", F.lit(-bound).cast("long").alias("least"), F.lit(k).alias("need"))

    def each(groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))

    def against_all(state: DataFrame) -> DataFrame:
        """Every group of queries beside every group of vectors, one pair of groups under each key."""
        left = questions.join(state, "id").select(
            "id", "v", "least", "need", F.pmod(F.xxhash64("id"), F.lit(down)).alias("i"), each(across).alias("j")
        )
        right = table.select(
            "id", "v", F.lit(None).cast("long").alias("least"), F.lit(None).cast("int").alias("need"),
            each(down).alias("i"), F.pmod(F.xxhash64("id"), F.lit(across)).alias("j"),
        )
        both = left.unionByName(right).withColumn("dims", F.size("v"))
        return both.repartition(min(across * down, MOST_TASKS), "i", "j").groupBy("i", "j", "dims")

    passes = 1
    while BARS**passes <= 2 * bound:
        passes += 1
    for width in (BARS**p for p in reversed(range(passes))):
        bars = against_all(state).applyInArrow(_histogram(width), "id long, bar long, count long").groupBy("id", "bar").agg(F.sum("count").alias("count"))
        down_to = Window.partitionBy("id").orderBy(F.desc("bar"))
        reached = bars.withColumn("above", F.sum("count").over(down_to) - F.col("count")).join(state, "id").where("above < need and above + count >= need")
        narrowed = reached.select("id", (F.col("least") + F.col("bar") * width).alias("lower"), (F.col("need") - F.col("above")).cast("int").alias("fewer"))
        # a query with fewer than k vectors to find never gets there and takes them all
        state = stored(
            state.join(narrowed, "id", "left").select("id", F.coalesce("lower", F.lit(-bound)).alias("least"), F.coalesce("fewer", "need").alias("need")), "search_state"
        )
    found = against_all(state).applyInArrow(_largest, "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_exact_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest products of every hundredth stored embedding."""
    return top_products(load(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
