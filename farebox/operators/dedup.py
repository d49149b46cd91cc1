"""Keeping one row per key without a per-key sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per ``keys``, the row that is smallest by ``order`` (ascending, NULLs first).

    ``order`` should end with every remaining column so the survivor is fully determined.
    Planned as a hash aggregate of ``min(struct(order..., rest...))``: each map task
    pre-reduces its rows to one per key before the shuffle, so a key holding a third
    of the table costs one row per task on the wire instead of a skewed sort.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_first")
    out = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in list(order) + rest]).select(
        *df.columns
    )
