"""Streaming sources over folders (or single files) of Parquet messages."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.files import path_exists

#: Where a topic is first read: "earliest", "latest", or the time from which messages arrived.
Start = str | dt.datetime


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file-source stream of Parquet messages; the schema is taken from the data.

    A single file is read through a glob on its own name with its folder as base path,
    since the file source only lists folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = posixpath.split(path.rstrip("/"))
    return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")


def start_offsets(log: DataFrame, start: Start) -> DataFrame:
    """(partition, first_offset) at which a reader of ``log`` begins.

    For a time this is the lowest offset that arrived at or after it; everything above it is read,
    whatever its time.  A partition without such a message begins after its last one.
    """
    after = F.max("offset") + 1
    first = F.lit(0) if start == "earliest" else after if start == "latest" else F.coalesce(F.min(F.when(F.col("timestamp") >= F.lit(start), F.col("offset"))), after)
    return log.groupBy("partition").agg(first.cast("long").alias("first_offset"))


def read_topic(spark: SparkSession, path: str, topic: str, start: Start = "earliest", start_dir: str | None = None) -> DataFrame:
    """A stream of one topic's messages from ``start`` on.

    The positions found are stored in ``start_dir``, so that a resumed query, which may find more
    messages, begins where it first did.  Partitions that appear later are read whole.
    """
    messages = read_parquet_stream(spark, path).where(F.col("topic") == topic)
    if start == "earliest":
        return messages
    if start_dir is None:
        raise ValueError("a start other than 'earliest' needs a folder for its positions")
    if not path_exists(spark, f"{start_dir}/_SUCCESS"):
        start_offsets(spark.read.parquet(path).where(F.col("topic") == topic), start).write.mode("overwrite").parquet(start_dir)
    # one row for each partition of the topic
    positions = spark.read.schema("partition int, first_offset long").parquet(start_dir)
    return messages.join(positions, "partition", "left").where("first_offset is null or offset >= first_offset").select(*messages.columns)
