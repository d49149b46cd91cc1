"""Structured Streaming queries over the ride topics.

Sources are file streams of the broker log (a Kafka source plugs in the same way: the
decoders only need ``key``, ``value``, ``topic``, ``partition``, ``offset`` and
``timestamp``).  Every query has its own checkpoint folder under
``spark.checkpoint.dir``, so a restarted job resumes where it stopped.

Windows take two queries.  The first marks each message with the watermark that it met on
arrival, which Spark's own watermark, moved between micro-batches, doesn't tell, and appends it
to a log of arrivals.  The second leaves out the late ones and aggregates the rest in Spark's
windows and sessions, whose state Spark keeps.  Its watermark is never ahead of the one that a
message met, so it drops nothing more, and the result doesn't depend on where batches end.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from farebox.operators.partitioned import PartitionedTable, bucket_of, day_of, stored
from farebox.session import configure, work_path
from farebox.sources.files import make_folder, path_exists
from farebox.sources.streams import Start, read_parquet_stream, read_topic
from farebox.streaming import decode
from farebox.streaming.eventtime import late, with_arrival_watermark

#: Process what is there, then stop.  ``{"processingTime": "1 minute"}`` looks again at that interval.
ALL_THERE_IS = {"availableNow": True}
MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stop_cleanly(query: StreamingQuery) -> None:
    """Stop a query that runs at intervals, once it has processed everything that has arrived."""
    query.processAllAvailable()
    query.stop()


@dataclass(frozen=True)
class WindowSpec:
    """An event-time aggregate in windows of ``size``, or in sessions with that gap.

    ``prepare`` turns raw messages into events carrying ``event_time``, the ``keys``, the summed
    columns and the arrival-order columns.  ``sums`` maps output name to input column (``None``
    counts events).  With ``lateness_seconds``, windows take late events for that long after
    they closed, and their rows change with each; else closed windows are final.  ``emit`` then
    says which changes are published: all ("updates"), or from a window's closing on ("closed").
    """

    prepare: Callable[[DataFrame], DataFrame]
    event_time: str
    size: str
    keys: tuple[str, ...]
    sums: tuple[tuple[str, str | None], ...]
    delay_seconds: float = 5.0
    lateness_seconds: float = 0.0
    sessions: bool = False
    emit: str = "closed"

    def window_end(self) -> Column:
        """End of the window that an event falls in, or of a session that it starts."""
        return F.col(self.event_time) + F.expr(f"INTERVAL {self.size}") if self.sessions else F.window(self.event_time, self.size).end

    def arrivals(self, events: DataFrame, latest: int | None = None) -> DataFrame:
        """What is kept of each event, with the watermark that it met and whether it was late."""
        columns = dict.fromkeys([*decode.ARRIVAL_ORDER, self.event_time, *self.keys, *[c for _, c in self.sums if c]])
        framed = events.select(*columns, self.window_end().alias("_end"))
        flagged = with_arrival_watermark(framed, self.event_time, self.delay_seconds, latest)
        return flagged.select(*columns, "watermark", late(F.col("_end"), self.lateness_seconds).alias("late"))

    def aggregate(self, arrivals: DataFrame) -> DataFrame:
        """Windows over a stream of ``arrivals``; its progress reports how many were ``dropped``."""
        counted = arrivals.observe("arrivals", F.count(F.lit(1)).alias("events"), F.count_if("late").alias("dropped"))
        open_for = round((self.delay_seconds + self.lateness_seconds) * 1000)
        kept = counted.where(~F.col("late")).withWatermark(self.event_time, f"{open_for} milliseconds")
        frame = F.session_window(self.event_time, self.size) if self.sessions else F.window(self.event_time, self.size)
        sums = [(F.count("*") if column is None else F.sum(column)).alias(name) for name, column in self.sums]
        grouped = kept.groupBy(frame.alias("_w"), *self.keys).agg(*sums, F.max(self.event_time).alias("latest"))
        return grouped.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *self.keys, *[n for n, _ in self.sums], "latest")


class LatestSeen:
    """The largest event time (in microseconds) up to each batch, in a small file for each."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def until(self, batch_id: int) -> int | None:
        own = f"{self.path}/{batch_id}"
        return self.spark.read.parquet(own).first()["latest"] if path_exists(self.spark, own) else None

    def put(self, batch_id: int, batch: DataFrame, column: str) -> int | None:
        """Add the batch's; a repeated batch leaves the same."""
        own = batch.agg(F.unix_micros(F.max(column)).alias("latest")).first()["latest"]
        latest = max((t for t in (own, self.until(batch_id - 1)) if t is not None), default=None)
        stored(self.spark.createDataFrame([(latest,)], "latest long"), f"{self.path}/{batch_id}")
        return latest


def start_arrivals(spark: SparkSession, spec: WindowSpec, messages: DataFrame, root: str, trigger: dict = ALL_THERE_IS) -> StreamingQuery:
    """Start (or resume) the query that appends a stream of ``messages`` to the log of arrivals below ``root``."""
    seen = LatestSeen(spark, f"{root}/latest_arrivals")

    def write(batch: DataFrame, batch_id: int) -> None:
        own = f"{root}/arrivals/batch_id={batch_id}"
        # a batch is repeated after a failure; the next query may have read what it wrote
        if not path_exists(spark, f"{own}/_SUCCESS"):
            spec.arrivals(spec.prepare(batch), seen.until(batch_id - 1)).write.mode("overwrite").parquet(own)
        seen.put(batch_id, spark.read.parquet(own), spec.event_time)

    return messages.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint_arrivals").trigger(**trigger).start()


def read_arrivals(spark: SparkSession, spec: WindowSpec, root: str) -> DataFrame:
    """The log of arrivals as a stream."""
    schema = spec.arrivals(spec.prepare(spark.createDataFrame([], MESSAGE_SCHEMA))).schema
    make_folder(spark, f"{root}/arrivals")
    return spark.readStream.schema(StructType([*schema, StructField("batch_id", LongType())])).parquet(f"{root}/arrivals")


def window_table(spark: SparkSession, spec: WindowSpec, root: str) -> PartitionedTable:
    """The keyed table of a window stream, partitioned by day."""
    arrivals = spec.arrivals(spec.prepare(spark.createDataFrame([], MESSAGE_SCHEMA)))
    schema = spec.aggregate(arrivals).drop("latest").schema
    return PartitionedTable(spark, f"{root}/table", StructType([StructField(f.name, f.dataType) for f in schema]), day_of("window_start"))


def start_windows(spark: SparkSession, spec: WindowSpec, root: str, trigger: dict = ALL_THERE_IS) -> StreamingQuery:
    """Start (or resume) the query that aggregates the arrivals into the keyed table below ``root``.

    Each batch rewrites only the days that its windows lie in.  What it publishes goes to its own
    part of the folder ``topic``, as messages whose key holds the window's bounds.
    """
    table = window_table(spark, spec, root)
    seen = LatestSeen(spark, f"{root}/latest_windows")
    keys = ["window_start", "window_end", *spec.keys]
    delay = round(spec.delay_seconds * 1e6)

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = stored(batch, f"{root}/changes/{batch_id}")
        table.upsert(changed.drop("latest"), keys)
        due = changed.drop("latest")
        if spec.lateness_seconds and spec.emit == "closed":
            before, now = seen.until(batch_id - 1), seen.put(batch_id, changed, "latest")
            end, low = F.unix_micros("window_end"), (before or 0) - delay
            # windows that closed with this batch, and earlier ones that it corrected
            closing = table.read().where((end > low) & (end <= (now or 0) - delay))
            due = closing.unionByName(due.where(end <= low))
        message = due.select(F.to_json(F.struct(*keys)).alias("key"), F.to_json(F.struct(*[n for n, _ in spec.sums])).alias("value"))
        message.write.mode("overwrite").parquet(f"{root}/topic/batch_id={batch_id}")

    windows = spec.aggregate(read_arrivals(spark, spec, root))
    writer = windows.writeStream.outputMode("update" if spec.lateness_seconds else "append")
    return writer.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint_windows").trigger(**trigger).start()


def run_windows(spark: SparkSession, spec: WindowSpec, topic: str, log_path: str, root: str, start: Start = "earliest") -> DataFrame:
    """Take a window stream over everything in the log that it hasn't read yet; return its table.

    All its tables and checkpoints lie below ``root``; with the same one it resumes.
    """
    configure(spark)
    messages = read_topic(spark, log_path, topic, start, f"{root}/start")
    run_to_end(start_arrivals(spark, spec, messages, root))
    run_to_end(start_windows(spark, spec, root))
    return window_table(spark, spec, root).read()


def recover_windows(spark: SparkSession, spec: WindowSpec, topic: str, log_path: str, root: str, since: dt.datetime) -> DataFrame:
    """Rebuild the table of a window stream from a point in time on, after its checkpoints are lost.

    The topic is read anew from the first message that arrived at or after ``since``, and the
    windows from ``since`` on are replaced; earlier ones, for which messages are missing, stay.
    Return the table.
    """
    anew = run_windows(spark, spec, topic, log_path, work_path(spark, "streams", "recovered"), since)
    affected = F.col("window_start") >= F.lit(since)
    return window_table(spark, spec, root).replace_where(affected, anew.where(affected))


def run_sessions(spark: SparkSession, spec: WindowSpec, topic: str, log_path: str, root: str) -> DataFrame:
    """Append the sessions that close to a table, for everything in the log not read yet.

    A session that has closed isn't opened again by a later batch.
    """
    configure(spark)
    run_to_end(start_arrivals(spark, spec, read_topic(spark, log_path, topic), root))
    sessions = spec.aggregate(read_arrivals(spark, spec, root)).drop("latest")
    writer = sessions.writeStream.format("parquet").option("path", f"{root}/table").option("checkpointLocation", f"{root}/checkpoint_sessions")
    run_to_end(writer.trigger(**ALL_THERE_IS).start())
    return spark.read.schema(sessions.schema).parquet(f"{root}/table")


def late_arrivals(spark: SparkSession, spec: WindowSpec, topic: str, log_path: str, root: str) -> tuple[DataFrame, int]:
    """(table of the late messages, how many the query's progress reports)."""
    configure(spark)
    run_to_end(start_arrivals(spark, spec, read_topic(spark, log_path, topic), root))
    arrivals = read_arrivals(spark, spec, root).observe("arrivals", F.count_if("late").alias("dropped"))
    dropped = arrivals.where("late").select("partition", "offset", F.col(spec.event_time).alias("event_time"), "watermark")
    writer = dropped.writeStream.format("parquet").option("path", f"{root}/late").option("checkpointLocation", f"{root}/checkpoint_late")
    query = run_to_end(writer.trigger(**ALL_THERE_IS).start())
    reported = sum(p.observedMetrics["arrivals"]["dropped"] for p in query.recentProgress if "arrivals" in p.observedMetrics)
    return spark.read.schema(dropped.schema).parquet(f"{root}/late"), reported


def _keyed_messages(batch: DataFrame) -> DataFrame:
    rides = decode.decode_json(batch, decode.RIDE_SCHEMA)
    return rides.withColumn("key", F.col("key").cast("string")).withColumn("msg_time", F.col("timestamp"))


REVENUE_SUMS = (("num_trips", None), ("total_revenue", "total_amount"))
HOURLY_ZONE_REVENUE = WindowSpec(decode.decode_rides, "pickup_datetime", "1 hour", ("PULocationID",), REVENUE_SUMS)
HOURLY_ZONE_CORRECTIONS = WindowSpec(decode.decode_rides, "pickup_datetime", "1 hour", ("PULocationID",), REVENUE_SUMS, lateness_seconds=3600.0)
HOURLY_TIPS = WindowSpec(decode.decode_green_rides, "pickup_datetime", "1 hour", (), (("total_tips", "tip_amount"),))
ZONE_TEN_SECONDS = WindowSpec(decode.decode_rides, "pickup_datetime", "10 seconds", ("PULocationID",), (("num_trips", None),))
ZONE_FIVE_MINUTES = WindowSpec(decode.decode_green_rides, "pickup_datetime", "5 minutes", ("PULocationID",), (("num_trips", None),))
ZONE_SESSIONS = WindowSpec(decode.decode_green_rides, "pickup_datetime", "5 minutes", ("PULocationID",), (("num_trips", None),), sessions=True)
KEY_COUNTS_WITH_GRACE = WindowSpec(
    _keyed_messages, "msg_time", "10 seconds", ("key",), (("count", None),), delay_seconds=0.0, lateness_seconds=5.0, emit="updates"
)


def start_pass_through(spark: SparkSession, source_path: str, root: str, start: Start = "earliest", trigger: dict = ALL_THERE_IS) -> StreamingQuery:
    """Start (or resume) appending decoded rides to the table below ``root``, each exactly once."""
    configure(spark)
    rides = decode.decode_rides(read_topic(spark, source_path, "rides", start, f"{root}/start"))
    view = rides.select(
        "partition", "offset", "PULocationID", "DOLocationID", "trip_distance", "total_amount", "pickup_datetime"
    )
    writer = view.writeStream.format("parquet").option("path", f"{root}/table").option("checkpointLocation", f"{root}/checkpoint")
    return writer.trigger(**trigger).start()


def pass_through(spark: SparkSession, log_path: str) -> DataFrame:
    """Append all decoded rides of the log to a Parquet sink table and return it."""
    root = work_path(spark, "streams", "rides_pass_through")
    run_to_end(start_pass_through(spark, log_path, root))
    return spark.read.parquet(f"{root}/table")


def price_routing(spark: SparkSession, log_path: str) -> DataFrame:
    """Route rides to a 'high' and a 'low' topic folder by total amount."""
    from farebox.streaming.rides import route

    configure(spark)
    root = work_path(spark, "streams", "price_routing")
    rides = decode.decode_rides(read_parquet_stream(spark, log_path).filter(F.col("topic") == "rides"))
    routed = rides.select(
        "partition",
        "offset",
        "total_amount",
        route().alias("route"),
        F.col("key"),
        F.col("value"),
    )
    run_to_end(
        routed.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", f"{root}/topics")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return spark.read.parquet(f"{root}/topics").select("partition", "offset", "total_amount", "route")


def memory_distinct_vendors(spark: SparkSession, log_path: str) -> DataFrame:
    """Keep per-vendor counts in an in-memory table and count vendors with SQL.

    The stream aggregates before the memory sink, so the driver holds one row per
    vendor, never the rides themselves.
    """
    configure(spark)
    root = work_path(spark, "streams", "memory_vendors")
    name = f"vendor_rides_{uuid.uuid4().hex[:8]}"
    rides = decode.decode_delimited(read_parquet_stream(spark, log_path).filter(F.col("topic") == "rides_csv"))
    per_vendor = rides.groupBy("vendor_id").agg(F.count("*").alias("rides"))
    run_to_end(
        per_vendor.writeStream.outputMode("complete")
        .format("memory")
        .queryName(name)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return spark.sql(f"SELECT count(DISTINCT vendor_id) AS distinct_vendors FROM {name}")


def vendor_counts_to_topic(spark: SparkSession, log_path: str) -> DataFrame:
    """Sliding-window vendor counts published as text messages; each micro-batch
    replaces the published snapshot (complete output, its own checkpoint)."""
    from farebox.streaming.rides import sliding_vendor_counts_view, vendor_count_messages

    configure(spark)
    root = work_path(spark, "streams", "vendor_counts_topic")
    topic_dir = f"{root}/topic"
    rides = decode.decode_delimited(read_parquet_stream(spark, log_path).filter(F.col("topic") == "rides_csv"))
    counts = sliding_vendor_counts_view(rides)

    def publish(batch: DataFrame, batch_id: int) -> None:
        stored(vendor_count_messages(batch), topic_dir)

    run_to_end(
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return spark.read.parquet(topic_dir)


def vendor_table(spark: SparkSession, table_dir: str) -> PartitionedTable:
    """The keyed table of running counts, in buckets of vendors."""
    return PartitionedTable(spark, table_dir, StructType.fromDDL("vendor_id int, count long"), bucket_of(["vendor_id"]))


def start_vendor_running_count(
    spark: SparkSession, source_path: str, table_dir: str, changelog_dir: str, checkpoint_dir: str, trigger: dict = ALL_THERE_IS
) -> StreamingQuery:
    """Unbounded ride count per vendor in update mode.

    Each micro-batch emits only the keys whose count changed, with their new count; the
    changes are written to the batch's own part of a changelog topic folder and upserted
    into the keyed table, of which only their buckets are rewritten.  A batch that is replayed
    after a failure repeats both writes with the same result, wherever the failure was.
    """
    from farebox.streaming.rides import vendor_running_count_view

    configure(spark)
    rides = decode.decode_delimited(read_topic(spark, source_path, "rides_csv"))
    table = vendor_table(spark, table_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.upsert(stored(batch.select("vendor_id", "count"), f"{changelog_dir}/batch_id={batch_id}"), ["vendor_id"])

    return (
        vendor_running_count_view(rides).writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def vendor_running_count(spark: SparkSession, log_path: str) -> DataFrame:
    """Run the running count over the whole log; returns the keyed table."""
    root = work_path(spark, "streams", "vendor_running_count")
    run_to_end(
        start_vendor_running_count(spark, log_path, f"{root}/table", f"{root}/changelog", f"{root}/checkpoint")
    )
    return vendor_table(spark, f"{root}/table").read()


UNIQUE_RIDE = (
    "ride string, partition int, offset long, arrived_at timestamp, copies long, pickup_datetime timestamp, dropoff_datetime timestamp, "
    "PULocationID int, DOLocationID int, trip_distance double, total_amount double"
)


def unique_rides_table(spark: SparkSession, root: str) -> PartitionedTable:
    """One row for each ride, in buckets; ``ride`` is the hash of its message."""
    return PartitionedTable(spark, f"{root}/table", StructType.fromDDL(UNIQUE_RIDE), bucket_of(["ride"]))


def start_unique_rides(spark: SparkSession, source_path: str, root: str, trigger: dict = ALL_THERE_IS) -> StreamingQuery:
    """Start (or resume) keeping one row for each ride, though producers send messages again.

    Messages equal in key and value are one ride, which keeps the place of its first arrival and
    the number of its copies.  Spark holds these for every ride, as a copy may come at any time;
    a batch emits the rides that it changed with their new values, so repeating it is harmless.
    """
    configure(spark)
    rides = decode.decode_rides(read_topic(spark, source_path, "rides"))
    # the length keeps a key apart from the value after it
    message = F.sha2(F.concat(F.coalesce(F.length("key"), F.lit(-1)).cast("string").cast("binary"), F.lit(b":"), F.coalesce("key", F.lit(b"")), "value"), 256)
    names = StructType.fromDDL(UNIQUE_RIDE).names
    first = F.min(F.struct(F.col("timestamp").alias("arrived_at"), "partition", "offset", *names[5:])).alias("first")
    known = rides.groupBy(message.alias("ride")).agg(first, F.count("*").alias("copies")).select("ride", "copies", "first.*").select(*names)
    table = unique_rides_table(spark, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(stored(batch, f"{root}/changes/{batch_id}"), ["ride"])

    return known.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint").trigger(**trigger).start()


def with_zone_names(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Rides with the borough and zone of both ends, null where a zone is unknown."""
    named = rides
    for end, column in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        named = named.join(zones.select(F.col("locationid").alias(column), F.col("borough").alias(f"{end}_borough"), F.col("zone").alias(f"{end}_zone")), column, "left")
    return named.select(
        "partition", "offset", "arrived_at", "copies", "pickup_datetime", "dropoff_datetime", "PULocationID", "pickup_borough", "pickup_zone",
        "DOLocationID", "dropoff_borough", "dropoff_zone", "trip_distance", "total_amount",
    )


def pickup_dropoff_join(spark: SparkSession, log_path: str) -> DataFrame:
    """Stream-stream join of drop-offs to pickups in the same zone, published to an
    output topic folder.

    Both sides carry a watermark on message time (5 minutes of grace), so join state is
    evicted once no message within 20 minutes can still arrive.  The join key includes a
    20-minute message bucket (each pickup offered to its own and both neighbouring
    buckets), which spreads a busy zone's state over many keys.
    """
    from farebox.streaming.rides import JOIN_MESSAGE_BOUND, JOIN_PAYLOAD_MINUTES

    configure(spark)
    root = work_path(spark, "streams", "pickup_dropoff_join")
    bucket_s = int(JOIN_MESSAGE_BOUND.total_seconds())
    messages = read_parquet_stream(spark, log_path)
    rides = decode.decode_rides(messages.filter(F.col("topic") == "rides")).filter(F.col("DOLocationID").isNotNull())
    pickups = decode.decode_pickups(messages.filter(F.col("topic") == "pickups")).filter(F.col("PULocationID").isNotNull())
    r = rides.select(
        F.col("partition").alias("ride_partition"),
        F.col("offset").alias("ride_offset"),
        F.col("DOLocationID").cast("long").alias("zone"),
        F.col("timestamp").alias("ride_ts"),
        F.col("dropoff_datetime").alias("lastDropoffTime"),
        F.floor(F.unix_timestamp("timestamp") / bucket_s).alias("bucket"),
    ).withWatermark("ride_ts", "5 minutes")
    p = pickups.select(
        F.col("partition").alias("pickup_partition"),
        F.col("offset").alias("pickup_offset"),
        F.col("PULocationID").alias("zone_p"),
        F.col("timestamp").alias("pickup_ts"),
        F.col("pickup_datetime").alias("pickupTime"),
        F.explode(F.array(*[F.floor(F.unix_timestamp("timestamp") / bucket_s) + d for d in (-1, 0, 1)])).alias("bucket_p"),
    ).withWatermark("pickup_ts", "5 minutes")
    bound = F.expr(f"INTERVAL {int(JOIN_MESSAGE_BOUND.total_seconds())} SECONDS")
    cond = (
        (r["zone"] == p["zone_p"])
        & (r["bucket"] == p["bucket_p"])
        & (r["ride_ts"] >= p["pickup_ts"] - bound)
        & (r["ride_ts"] <= p["pickup_ts"] + bound)
        & (F.abs(F.unix_micros(r["lastDropoffTime"]) - F.unix_micros(p["pickupTime"])) < (JOIN_PAYLOAD_MINUTES + 1) * 60_000_000)
    )
    joined = r.join(p, cond).select(
        "ride_partition", "ride_offset", "pickup_partition", "pickup_offset",
        F.col("zone").alias("PULocationID"), "pickupTime", "lastDropoffTime",
    )
    run_to_end(
        joined.writeStream.format("parquet")
        .option("path", f"{root}/topic")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return spark.read.parquet(f"{root}/topic")


def dropped_by_watermark(spark: SparkSession, source_path: str, size: str = "10 seconds", delay: str = "5 seconds", files_per_batch: int | None = None) -> int:
    """Run Spark's own windowed count (event-time watermark, append mode) over the rides
    topic and return the late rows it dropped, as reported in the query's progress.

    Spark moves its watermark between micro-batches; with one message per batch that is
    the per-message rule, with bigger batches it drops fewer rows.
    """
    configure(spark)
    # a query reports each batch, and a batch reads at least one file
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", len(spark.read.parquet(source_path).inputFiles()) + 100)
    root = work_path(spark, "streams", "late_drops")
    rides = decode.decode_rides(
        read_parquet_stream(spark, source_path, max_files_per_trigger=files_per_batch).filter(F.col("topic") == "rides")
    )
    counts = (
        rides.withWatermark("pickup_datetime", delay)
        .groupBy(F.window("pickup_datetime", size), "PULocationID")
        .count()
    )
    query = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/windows")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    dropped = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            dropped += (op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark)
    return dropped
