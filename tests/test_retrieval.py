import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import functions as F

from farebox.plans import retrieval as r


def _brute_force(pdf, k=5):
    ok = [(i, np.asarray(v, dtype=np.float64)) for i, v in zip(pdf["vec_id"], pdf["embedding"])
          if v is not None and not any(x is None for x in v)]
    ok = [(i, v) for i, v in ok if np.linalg.norm(v) > 0]
    out = []
    for qi, qv in ok:
        sims = sorted(((-(qv @ v) / (np.linalg.norm(qv) * np.linalg.norm(v)), j) for j, v in ok if j != qi))
        out += [(qi, rank + 1, j, -s) for rank, (s, j) in enumerate(sims[:k])]
    return sorted(out)


def test_nearest_neighbours_exact(spark, data_root):
    for name in ("sf0.01", "odd"):
        path = os.path.join(data_root, name, "embeddings.parquet")
        pdf = pd.read_parquet(path)
        want = _brute_force(pdf)
        # small groups and tiles: many group pairs per query and several tiles per task
        for group_rows, tile_rows in ((64, 16), (10_000, 2_048)):
            vectors = spark.read.parquet(path)
            got = sorted(tuple(x) for x in r.nearest_neighbours(vectors, group_rows=group_rows, tile_rows=tile_rows).collect())
            assert [g[:3] for g in got] == [w[:3] for w in want]
            assert all(abs(g[3] - w[3]) < 1e-9 for g, w in zip(got, want))


def _with_copies():
    # made-up vectors: one of them 60 times, an id on two rows, and one that isn't finite
    rng = np.random.default_rng(5)
    vecs = [*rng.normal(size=(60, 8)), *[rng.normal(size=8)] * 60, np.full(8, np.nan)]
    ids = [int(i) for i in rng.permutation(len(vecs))]
    ids[1] = ids[0]
    return [(i, [float(np.float32(x)) for x in v]) for i, v in zip(ids, vecs)]


def test_copies_and_repeated_ids(spark):
    rows = _with_copies()
    finite = [(i, np.array(v)) for i, v in rows if np.isfinite(v).all()]
    want = []
    for q in sorted({i for i, _ in finite}):
        pairs = [(-round(a @ b / np.sqrt((a @ a) * (b @ b)), 12), j) for i, a in finite if i == q for j, b in finite if j != q]
        want += [(q, rank, j, -s) for rank, (s, j) in enumerate(sorted(pairs)[:5], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for group_rows, tile_rows in ((40, 16), (1_000, 64)):
        got = sorted(tuple(x) for x in r.nearest_neighbours(vectors, group_rows=group_rows, tile_rows=tile_rows).collect())
        assert [g[:3] for g in got] == [w[:3] for w in want]
        assert all(abs(g[3] - w[3]) < 1e-9 for g, w in zip(got, want))


def test_work_of_a_task_is_bounded(spark, monkeypatch):
    def count(frame):
        stored = pc.sum(pc.equal(frame["side"], 1)).as_py()
        return pa.table({"query_id": [TaskContext.get().partitionId()], "vec_id": [stored], "similarity": [1.0]})

    monkeypatch.setattr(r, "_group_pair_top_k", lambda *_: count)
    vectors = spark.range(1_000).select(F.col("id").alias("vec_id"), F.array(F.greatest(F.col("id"), F.lit(800)), F.lit(1)).cast("array<float>").alias("embedding"))
    tasks = r.nearest_neighbours(vectors, group_rows=200).collect()
    assert sorted(t.query_id for t in tasks) == list(range(25))  # one pair of groups each
    assert sum(t.vec_id for t in tasks) == 5 * (199 + 6)  # of 801 equal vectors, six can be found


def test_embeddings_are_unit_vectors(spark, sf001):
    out = r.run_embed_documents(spark, sf001)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    assert out.count() == docs.count()
    norms = out.select(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x).alias("n")).collect()
    assert all(abs(n[0] - 1.0) < 1e-4 or n[0] == 0.0 for n in norms)
