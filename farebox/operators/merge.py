"""Table changes, as joins or as overwritten partitions: Parquet files are rewritten, never edited."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A batch meant to replace rows by key holds a key more than once."""


def merge_insert_only(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Rows of ``source`` whose ``key`` is not yet in ``target`` (repeats inside the source
    are all kept).  Append the result to the target to complete the merge."""
    seen = target.select(key).distinct()
    return source.join(seen, on=key, how="left_anti").select(*source.columns)


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    dupes = df.groupBy(*keys).count().filter("count > 1").limit(1).count()
    if dupes:
        raise DuplicateKeyError(f"batch holds repeated keys on {list(keys)}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target after replacing matched rows by ``source`` and inserting the rest."""
    assert_unique_keys(source, keys)
    kept = target.join(source.select(*keys), on=list(keys), how="left_anti")
    return kept.select(*target.columns).unionByName(source.select(*target.columns))


def delete_insert(batch: DataFrame, table_dir: str, key: str) -> DataFrame:
    """Delete every stored row whose ``key`` value occurs in ``batch``, then add the batch.

    The table is partitioned by ``key``, so only the files of these values are written.
    ``batch`` must not read the table itself.  Returns the stored rows.
    """
    batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(table_dir)
    return batch.sparkSession.read.schema(batch.schema).parquet(table_dir).select(*batch.columns)


def rows_after_max(target: DataFrame | None, source: DataFrame, col: str) -> DataFrame:
    """Source rows strictly later than the target's largest ``col`` (all rows when there is
    no target yet; none when the target exists but is empty)."""
    if target is None:
        return source
    # as text, which Python's time zone can't shift
    latest = target.agg(F.max(col).cast("string").alias("m")).first()["m"]
    if latest is None:
        return source.limit(0)
    return source.filter(F.col(col) > F.lit(latest).cast(source.schema[col].dataType))

