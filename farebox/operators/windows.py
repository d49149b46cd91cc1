"""Ranking and neighbour windows that stay balanced when one partition key is hot.

A plain ``Window.partitionBy(zone)`` sends every row of a zone to one task; with a zone
holding a third of the trips that task becomes the job.  The operators here compute the
same values from aggregates that Spark pre-reduces on the map side, and only run
per-row windows over fine-grained keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(
    df: DataFrame, part: str, order: str, rn: str = "rn", rnk: str = "rnk", dense: str = "dense_rnk"
) -> DataFrame:
    """Row number, rank and dense rank of ``order`` (descending) within ``part``.

    Ranks come from the histogram of (part, value) - one row per distinct value, built
    by a partial/final aggregate - so the per-part window runs over distinct values, not
    rows.  Row numbers inside a tie group are assigned per input partition: each task
    numbers its own tied rows, and per-(task, part, value) counts give every task its
    offset.  No task ever holds a whole part.  NULL values rank last, as in SQL.
    """
    keyed = df.withColumn("_pid", F.spark_partition_id())
    hist = keyed.groupBy(part, order).agg(F.count("*").alias("_n"))
    w_vals = Window.partitionBy(part).orderBy(F.col(order).desc_nulls_last())
    ranks = hist.select(
        part,
        order,
        (F.sum("_n").over(w_vals.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.row_number().over(w_vals).alias("_dense"),
    ).select(
        part,
        order,
        (F.coalesce(F.col("_before"), F.lit(0)) + 1).alias("_rank"),
        "_dense",
    )
    per_task = keyed.groupBy(part, order, "_pid").agg(F.count("*").alias("_m"))
    w_task = Window.partitionBy(part, order).orderBy("_pid")
    offsets = per_task.select(
        part,
        order,
        "_pid",
        F.coalesce(F.sum("_m").over(w_task.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_off"
        ),
    )
    w_local = Window.partitionBy("_pid", part, order).orderBy(F.lit(0))
    local = keyed.withColumn("_local", F.row_number().over(w_local))
    offsets = offsets.select(
        F.col(part).alias("_o_part"), F.col(order).alias("_o_val"), F.col("_pid").alias("_o_pid"), "_off"
    )
    ranks = ranks.select(F.col(part).alias("_r_part"), F.col(order).alias("_r_val"), "_rank", "_dense")
    out = local.join(
        offsets,
        local[part].eqNullSafe(offsets["_o_part"])
        & local[order].eqNullSafe(offsets["_o_val"])
        & (local["_pid"] == offsets["_o_pid"]),
    ).join(ranks, local[part].eqNullSafe(ranks["_r_part"]) & local[order].eqNullSafe(ranks["_r_val"]))
    return out.select(
        *df.columns,
        (F.col("_rank") + F.col("_off") + F.col("_local") - 1).cast("int").alias(rn),
        F.col("_rank").cast("int").alias(rnk),
        F.col("_dense").cast("int").alias(dense),
    )


def neighbours(
    df: DataFrame, part: str, ts: str, prev: str, nxt: str, bucket: str = "hour"
) -> DataFrame:
    """Previous and next ``ts`` within ``part`` (NULL at the ends and for rows without a time).

    Rows are windowed per (part, time bucket); the first row of a bucket takes its
    predecessor from the latest time of the part's previous non-empty bucket, the last
    row its successor from the next bucket's earliest time.  Bucket bounds are a small
    aggregate, so a hot part is split across as many tasks as it has buckets.
    Equal times always share a bucket, so ties stay adjacent.
    """
    b = F.date_trunc(bucket, F.col(ts))
    keyed = df.withColumn("_bucket", b)
    bounds = keyed.groupBy(part, "_bucket").agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    wb = Window.partitionBy(part).orderBy("_bucket")
    bounds = bounds.select(
        part,
        "_bucket",
        F.lag("_hi").over(wb).alias("_prev_hi"),
        F.lead("_lo").over(wb).alias("_next_lo"),
    )
    w = Window.partitionBy(part, "_bucket").orderBy(ts)
    within = keyed.select(
        *df.columns,
        "_bucket",
        F.lag(ts).over(w).alias("_p"),
        F.lead(ts).over(w).alias("_n"),
    )
    # NULL parts form one group, as in SQL windows.
    out = within.join(bounds, within[part].eqNullSafe(bounds[part]) & within["_bucket"].eqNullSafe(bounds["_bucket"]))
    return out.select(
        *[within[c] for c in df.columns],
        F.when(within[ts].isNotNull(), F.coalesce(F.col("_p"), F.col("_prev_hi"))).alias(prev),
        F.when(within[ts].isNotNull(), F.coalesce(F.col("_n"), F.col("_next_lo"))).alias(nxt),
    )


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order``: planned as TakeOrderedAndProject, where every
    task keeps only its own best ``k`` before one small merge."""
    return df.orderBy(*order).limit(k)
