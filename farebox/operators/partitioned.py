"""Stored tables that change by whole partitions.

Parquet files are never edited.  A change reads the partitions it touches, and writes these
anew; the files of all others stay.  Spark puts the new files in place only once every task has
written its own, so a lost executor leaves the table as it was, and repeating a change gives the
same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farebox.operators.merge import assert_unique_keys
from farebox.sources.files import path_exists

PART = "part"


def stored(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_within: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` in place of what is at ``path`` and read it back, which cuts its lineage.

    ``df`` must not read from ``path`` itself.
    """
    if sort_within:
        df = df.sortWithinPartitions(*partition_by, *sort_within)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@dataclass(frozen=True)
class PartitionedTable:
    """A table at ``path`` whose rows lie in the folder that ``part``, as text, gives for them.

    ``schema`` are its columns without that one.  A table that doesn't exist yet has no rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    part: Column

    def _rows(self) -> DataFrame:
        schema = StructType([*self.schema, StructField(PART, StringType())])
        return self.spark.read.schema(schema).parquet(self.path) if self.exists() else self.spark.createDataFrame([], schema)

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self, condition: Column | None = None) -> DataFrame:
        """All rows, or those for which ``condition`` is true; it may name ``PART``, so that only some partitions are read."""
        rows = self._rows()
        return (rows if condition is None else rows.where(condition)).drop(PART)

    def _named(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names, self.part.cast("string").alias(PART))

    @staticmethod
    def _parts(rows: DataFrame) -> set[str | None]:
        return {r[0] for r in rows.select(PART).distinct().collect()}

    @staticmethod
    def _in(rows: DataFrame, parts: set[str | None]) -> DataFrame:
        known = [p for p in parts if p is not None]
        return rows.where(F.col(PART).isin(known) | (F.col(PART).isNull() if None in parts else F.lit(False)))

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """The rows of a partition together, but a large partition among several writers."""
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            return rows.hint("rebalance", PART)
        # without adaptive execution, ranges of the first column split it; finding them computes the rows once more
        return rows.repartitionByRange(PART, *self.schema.names[:1])

    def _write(self, rows: DataFrame, mode: str = "dynamic") -> None:
        self._dealt(rows).write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(PART).parquet(self.path)

    def create(self, rows: DataFrame) -> DataFrame:
        """Replace the whole table."""
        self._write(self._named(rows), "static")
        return self.read()

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Put ``changes`` in place of the rows with the same ``keys``, which must decide the partition.

        Without changes nothing is written.
        """
        assert_unique_keys(changes, keys)
        fresh = self._named(changes)
        parts = self._parts(fresh)
        if parts:
            named = fresh.select(*[F.col(k).alias(f"_{k}") for k in keys])
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
            self._write(self._in(self._rows(), parts).join(named, same, "left_anti").unionByName(fresh))
        return self.read()

    def replace_where(self, condition: Column, fresh: DataFrame | None = None) -> DataFrame:
        """Remove the rows for which ``condition`` is true, and add ``fresh``.

        As in :meth:`read`, the condition may name ``PART``.
        """
        held = self._rows()
        new = self._named(fresh) if fresh is not None else held.limit(0)
        filled = self._parts(new)
        touched = self._parts(held.where(condition)) | filled
        if touched:
            kept = self._in(held, touched).where(~F.coalesce(condition, F.lit(False)))
            # only partitions without new rows can be left empty
            emptied = touched - filled
            if emptied:
                emptied -= self._parts(self._in(kept, emptied))
            self._write(kept.unionByName(new))
            for part in emptied:
                folder = f"{self.path}/{PART}={'__HIVE_DEFAULT_PARTITION__' if part is None else part}"
                self.spark.createDataFrame([], self.schema).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
        return self.read()


def month_of(column: str | Column) -> Column:
    return F.date_format(column, "yyyy-MM")


def month_within(column: str, start: dt.date, end: dt.date) -> Column:
    """Whether the month in ``column``, as :func:`month_of` gives it, has times in ``[start, end)``."""
    last = F.lit(end).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND")
    return F.col(column).between(month_of(F.lit(start)), month_of(last))


def day_of(column: str) -> Column:
    return F.date_format(column, "yyyy-MM-dd")


def bucket_of(columns: Sequence[str], buckets: int = 32) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(buckets))
