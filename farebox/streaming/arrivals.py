"""Monthly trip files loaded by a stream as they arrive in a landing folder.

A file's rows form a partition of its service's table.  A batch replaces whole partitions, so a
batch repeated after a failure, or a file that is delivered again, leaves the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from farebox.session import configure
from farebox.sources.files import CSV_FORMAT, path_exists

#: Files looked at in one batch, so that a large backlog is stored in steps.
FILES_PER_BATCH = 200


def start_file_load(spark: SparkSession, landing_dir: str, service: str, schema: StructType, root: str, every: str = "1 minute") -> StreamingQuery:
    """Start (or resume) loading the files ``<service>_tripdata_*`` that arrive in ``landing_dir``.

    ``schema`` are the file's columns; the table below ``root`` also has ``source_file``.  New
    files are looked for at the interval ``every``.  Files must appear whole, by a rename.
    """
    configure(spark)
    # a file moved here may be much older than the others; it's still new
    options = {**CSV_FORMAT, "multiLine": True, "pathGlobFilter": f"{service}_tripdata_*", "maxFileAge": "36500d", "maxFilesPerTrigger": FILES_PER_BATCH}
    rows = spark.readStream.schema(schema).options(**options).csv(landing_dir).select("*", F.col("_metadata.file_name").alias("source_file"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # a writer for each file, else Spark holds a task's rows to sort them by file; the session is the stream's own
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", FILES_PER_BATCH)
        writer = batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("source_file").parquet(f"{root}/{service}")

    return rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint_{service}").trigger(processingTime=every).start()


def loaded_trips(spark: SparkSession, service: str, schema: StructType, root: str) -> DataFrame:
    """The table of one service; no rows before its first file."""
    schema = StructType([*schema, StructField("source_file", StringType())])
    path = f"{root}/{service}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def load_log(loaded: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """What each file brought: its rows, first and last pickup, and rows picked up before the month in its name.

    ``loaded`` gives each service's table and pickup column, the only one that is read.
    """
    logs = []
    for service, (trips, pickup) in loaded.items():
        month = F.to_timestamp(F.regexp_extract("source_file", r"_(\d{4}-\d{2})\.", 1), "yyyy-MM")
        logs.append(
            trips.groupBy(F.lit(service).alias("service"), "source_file").agg(
                F.count("*").alias("row_count"), F.min(pickup).alias("first_pickup"), F.max(pickup).alias("last_pickup"), F.count_if(F.col(pickup) < month).alias("late_rows")
            )
        )
    return reduce(DataFrame.unionAll, logs)
