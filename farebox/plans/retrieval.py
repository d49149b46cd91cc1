"""Document vector store and nearest-neighbour retrieval.

``embed_documents`` rebuilds the store with an MLlib text encoder (tokens -> hashed term
frequencies -> IDF weights -> L2-normalised dense vector), entirely JVM-side.

``nearest_neighbours`` is exact cosine top-k for every stored vector.  Vectors are hashed
into G groups, G set so that a group stays under ``group_rows`` vectors; task (i, j)
receives query group i and stored group j, so every vector is copied at most 2 G times (not
once per small block) and G^2 tasks share the work, one pair of groups each.  Inside a task
the groups are compared tile by tile with matrix products in single precision.  Only pairs
that could, within its rounding, be among a query's k best so far are scored again in double
precision, so task memory is bounded by the group and tile sizes.  A final per-query top-k
merges the G partial winners of each query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.partitioned import stored
from farebox.session import configure, work_path
from farebox.sources import tables

EMBEDDING_DIM = 256


def embed_documents(docs: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """One unit-length vector per document from its whole text."""
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=1),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dim),
            IDF(inputCol="_tf", outputCol="_tfidf"),
            Normalizer(inputCol="_tfidf", outputCol="_vec", p=2.0),
        ]
    )
    prepared = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    model = pipeline.fit(prepared)
    return model.transform(prepared).select("doc_id", vector_to_array("_vec", "float32").alias("embedding"))


def run_embed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the stored document vectors (replacing the previous store)."""
    configure(spark)
    vectors = embed_documents(tables.load(spark, tables_dir, "documents"))
    return stored(vectors, work_path(spark, "vectors", "documents", unique=False))


def _valid_vectors(vectors: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Vectors that have a similarity: not NULL, no NULL element, non-zero finite norm."""
    v = F.col(vec_col)
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    ok = v.isNotNull() & ~F.exists(v, lambda x: x.isNull())
    return vectors.filter(ok).withColumn("norm", norm).filter((F.col("norm") > 0) & (F.col("norm") < math.inf)).select(
        F.col(id_col).alias("id"), F.col(vec_col).alias("vec"), "norm"
    )


GROUP_ROWS = 65_536
TILE_ROWS = 2_048
#: Numbers gathered at once when candidates are scored in double precision.
GATHERED = 1 << 22
WINNERS = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "similarity": pa.float64()})


def _unit(vecs: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return (vecs / norms[:, None]).astype(np.float32)


def _group_pair_top_k(k: int, tile_rows: int):
    def columns(side: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # a missing id counts as the smallest
        ids = pc.fill_null(side["id"].cast(pa.int64()), np.iinfo(np.int64).min)
        return ids.to_numpy(), np.stack(side["vec"].to_numpy()), side["norm"].to_numpy()

    def score(frame: pa.Table) -> pa.Table:
        queries, stored_rows = (frame.filter(pc.field("side") == side) for side in (0, 1))
        if not len(queries) or not len(stored_rows):
            return WINNERS.empty_table()
        (q_ids, qv, q_norm), (s_ids, sv, s_norm) = columns(queries), columns(stored_rows)
        stored_unit = _unit(sv, s_norm)
        # how far a product of two rounded unit vectors can be from their similarity
        error = (qv.shape[1] + 8) * 2.0**-23
        gathered = max(1, GATHERED // max(1, qv.shape[1]))
        parts = []
        for a in range(0, len(q_ids), tile_rows):
            qid, qt, norm = q_ids[a : a + tile_rows], qv[a : a + tile_rows], q_norm[a : a + tile_rows]
            unit = _unit(qt, norm)
            best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float64)  # query's row, id, similarity
            least = np.full(len(qid), -np.inf)  # each query's k-th best similarity so far
            for b in range(0, len(s_ids), tile_rows):
                near = unit @ stored_unit[b : b + tile_rows].T
                floor = least - error
                if b == 0 and near.shape[1] > k:
                    near[qid[:, None] == s_ids[None, :tile_rows]] = -np.inf
                    floor = np.partition(near, -k, axis=1)[:, -k] - 2 * error
                found = np.flatnonzero(near >= floor.astype(np.float32)[:, None])
                for at in range(0, len(found), gathered):
                    i, j = np.divmod(found[at : at + gathered], near.shape[1])
                    j += b
                    exact = np.einsum("ij,ij->i", qt[i].astype(np.float64), sv[j].astype(np.float64)) / (norm[i] * s_norm[j])
                    keep = (exact >= least[i]) & (qid[i] != s_ids[j])
                    best = tuple(map(np.append, best, (i[keep], s_ids[j[keep]], exact[keep])))
                    order = np.lexsort((best[1], -best[2], best[0]))
                    row, _, sims = best = tuple(x[order] for x in best)
                    place = np.arange(len(row)) - np.searchsorted(row, row)
                    least[row[place == k - 1]] = sims[place == k - 1]
                    best = tuple(x[place < k] for x in best)
            parts.append(pa.table([qid[best[0]], *best[1:]], schema=WINNERS))
        return pa.concat_tables(parts)

    return score


def nearest_neighbours(
    vectors: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vec_col: str = "embedding",
    group_rows: int = GROUP_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """For every valid vector, the ``k`` most cosine-similar other vectors (ranked 1..k,
    ties by id ascending)."""
    valid = _valid_vectors(vectors, id_col, vec_col)
    n = valid.count()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    # enough groups to bound task memory; at least sqrt(cores) of them while groups stay
    # larger than one tile, so a small store still spreads over the cores
    groups = max(math.ceil(n / group_rows), min(math.isqrt(parallelism), math.ceil(n / tile_rows)), 1)
    grid = F.sequence(F.lit(0), F.lit(groups - 1))
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")
    query_tasks = F.transform(grid, lambda j: group * groups + j)
    stored_tasks = F.transform(grid, lambda i: i * groups + group)
    as_query = valid.select(F.explode(query_tasks).alias("task"), F.lit(0).alias("side"), "id", "vec", "norm")
    # of equal vectors, only those with the k + 1 smallest ids can be among the k best of another id
    copies = Window.partitionBy("vec").orderBy("id")
    findable = valid.withColumn("copy", F.dense_rank().over(copies)).filter(F.col("copy") <= k + 1)
    as_stored = findable.select(F.explode(stored_tasks).alias("task"), F.lit(1).alias("side"), "id", "vec", "norm")
    # each pair of groups has a partition of its own
    pairs = as_query.unionByName(as_stored).repartitionById(groups * groups, F.col("task"))
    winners = pairs.groupBy("task").applyInArrow(
        _group_pair_top_k(k, tile_rows), "query_id long, vec_id long, similarity double"
    )
    w = Window.partitionBy("query_id").orderBy(F.desc("similarity"), F.asc("vec_id"))
    ranked = winners.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "similarity")


def run_retrieve_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_neighbours(tables.load(spark, tables_dir, "embeddings"))
