"""Ride-stream analytics over the broker log.

Each ``*_view`` function turns decoded messages into the table a long-running stream
query maintains (windowed revenue, sessions, keyed running counts, routing, a stream
join), applying the per-arrival watermark rules of :mod:`farebox.streaming.eventtime`
exactly.  They run over the stored log in one batch job, which is how the streams are
back-filled and checked; :mod:`farebox.streaming.live` runs the same logic as
Structured Streaming queries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.expressions import round_half_up
from farebox.operators.windows import top_k
from farebox.session import configure, work_path
from farebox.sources import tables
from farebox.streaming import decode
from farebox.streaming.eventtime import final_watermark, late_events, sessions_closed, tumbling_closed

WATERMARK_DELAY = 5.0


def _topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return tables.messages(spark, tables_dir, topic)


# --- pass-through, routing and counts ------------------------------------------------


def pass_through_view(rides: DataFrame) -> DataFrame:
    return rides.select(
        "partition", "offset", "PULocationID", "DOLocationID", "trip_distance", "total_amount", "pickup_datetime"
    )


def run_stream_pass_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the append stream into its Parquet sink table and returns the table."""
    from farebox.streaming import live

    return live.pass_through(spark, tables.table_path(tables_dir, "ride_messages"))


def route(total: str = "total_amount", threshold: float = 40.0):
    """'high' for totals of at least ``threshold``, else 'low' (NULL totals too)."""
    return F.when(F.col(total) >= threshold, F.lit("high")).otherwise(F.lit("low"))


def price_routing_view(rides: DataFrame) -> DataFrame:
    return rides.select("partition", "offset", "total_amount", route().alias("route"))


def run_stream_price_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the routing stream into its two topic folders and returns what was routed."""
    from farebox.streaming import live

    return live.price_routing(spark, tables.table_path(tables_dir, "ride_messages"))


def vendor_running_count_view(rides_csv: DataFrame) -> DataFrame:
    return rides_csv.groupBy("vendor_id").agg(F.count("*").alias("count"))


def run_stream_vendor_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the update-mode stream (changelog topic plus keyed table) over the log."""
    from farebox.streaming import live

    return live.vendor_running_count(spark, tables.table_path(tables_dir, "ride_messages"))


def payment_type_counts_view(rides_csv: DataFrame) -> DataFrame:
    return (
        rides_csv.filter(F.col("payment_type").isin(1, 2))
        .groupBy("payment_type")
        .agg(F.count("*").alias("count"))
    )


def run_stream_payment_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_type_counts_view(decode.decode_delimited(_topic(spark, tables_dir, "rides_csv")))


def long_trip_count_view(green: DataFrame, miles: float = 5.0) -> DataFrame:
    """Trips longer than ``miles`` (the unit is miles, whatever a label says)."""
    return green.agg(F.count_if(F.col("trip_distance") > miles).alias("long_trips"))


def run_stream_long_trip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return long_trip_count_view(decode.decode_json(_topic(spark, tables_dir, "green-trips"), decode.GREEN_RIDE_SCHEMA))


def distinct_vendors_view(rides_csv: DataFrame) -> DataFrame:
    return rides_csv.agg(F.countDistinct("vendor_id").alias("distinct_vendors"))


def run_stream_memory_distinct_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the decoded stream into an in-memory table and counts vendors with SQL."""
    from farebox.streaming import live

    return live.memory_distinct_vendors(spark, tables.table_path(tables_dir, "ride_messages"))


# --- event-time windows --------------------------------------------------------------


def hourly_zone_revenue_view(rides: DataFrame, lateness_seconds: float = 0.0, emit_open: bool = False) -> DataFrame:
    out = tumbling_closed(
        rides,
        "pickup_datetime",
        "1 hour",
        ["PULocationID"],
        [F.count("*").alias("num_trips"), F.sum("total_amount").alias("total_revenue")],
        WATERMARK_DELAY,
        lateness_seconds=lateness_seconds,
        emit_open=emit_open,
    )
    return out.select("window_start", "PULocationID", "num_trips", "total_revenue")


def run_stream_hourly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the Structured Streaming query over the log into its keyed upsert table."""
    from farebox.streaming import live

    return live.run_windows(
        spark, live.HOURLY_ZONE_REVENUE, "rides", tables.table_path(tables_dir, "ride_messages"), work_path(spark, "streams", "hourly_zone_revenue")
    ).select("window_start", "PULocationID", "num_trips", "total_revenue")


def run_stream_late_window_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the corrected-windows stream (one hour of allowed lateness) into its keyed table."""
    from farebox.streaming import live

    out = live.run_windows(
        spark, live.HOURLY_ZONE_CORRECTIONS, "rides", tables.table_path(tables_dir, "ride_messages"), work_path(spark, "streams", "late_corrections")
    )
    return out.select("window_start", "PULocationID", "num_trips", "total_revenue")


def late_rides_view(rides: DataFrame) -> DataFrame:
    late = late_events(rides, "pickup_datetime", "10 seconds", WATERMARK_DELAY)
    return late.select("partition", "offset", F.col("pickup_datetime").alias("event_time"), "watermark")


def run_stream_late_events_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the stream that lists late rides and counts them in its progress."""
    from farebox.streaming import live

    late, _ = live.late_arrivals(
        spark, live.ZONE_TEN_SECONDS, "rides", tables.table_path(tables_dir, "ride_messages"), work_path(spark, "streams", "late_rides")
    )
    return late


def window_counts_with_grace_view(rides_msgs: DataFrame) -> DataFrame:
    """Counts per message key in 10 s windows of message time with 5 s of grace."""
    events = rides_msgs.select(
        F.col("key").cast("string").alias("key"), *decode.ARRIVAL_ORDER
    ).withColumn("msg_time", F.col("timestamp"))
    out = tumbling_closed(
        events, "msg_time", "10 seconds", ["key"], [F.count("*").alias("count")], 0.0, lateness_seconds=5.0, emit_open=True
    )
    return out.select("key", "window_start", "window_end", "count")


def run_stream_window_counts_with_grace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the keyed ten-second window stream into its keyed table."""
    from farebox.streaming import live

    out = live.run_windows(
        spark, live.KEY_COUNTS_WITH_GRACE, "rides", tables.table_path(tables_dir, "ride_messages"), work_path(spark, "streams", "key_counts")
    )
    return out.select("key", "window_start", "window_end", "count")


def zone_window_counts_view(green: DataFrame) -> DataFrame:
    out = tumbling_closed(
        green, "pickup_datetime", "5 minutes", ["PULocationID"], [F.count("*").alias("num_trips")], WATERMARK_DELAY
    )
    return out.select("window_start", "PULocationID", "num_trips")


def run_stream_zone_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the five-minute zone window stream, appending closed windows to its table."""
    from farebox.streaming import live

    out = live.run_windows(
        spark, live.ZONE_FIVE_MINUTES, "green-trips", tables.table_path(tables_dir, "ride_messages"), work_path(spark, "streams", "zone_windows")
    )
    return out.select("window_start", "PULocationID", "num_trips")


def hourly_tips_view(green: DataFrame) -> DataFrame:
    out = tumbling_closed(green, "pickup_datetime", "1 hour", [], [F.sum("tip_amount").alias("total_tips")], WATERMARK_DELAY)
    return out.select("window_start", "total_tips")


def run_stream_hourly_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the hourly tip stream, appending closed windows to its table."""
    from farebox.streaming import live

    out = live.run_windows(
        spark, live.HOURLY_TIPS, "green-trips", tables.table_path(tables_dir, "ride_messages"), work_path(spark, "streams", "hourly_tips")
    )
    return out.select("window_start", "total_tips")


def session_counts_view(green: DataFrame, gap_seconds: int = 300) -> DataFrame:
    return sessions_closed(green, "pickup_datetime", gap_seconds, "PULocationID", WATERMARK_DELAY)


def run_stream_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the session stream, appending closed sessions to its table."""
    from farebox.streaming import live

    return live.run_sessions(
        spark, live.ZONE_SESSIONS, "green-trips", tables.table_path(tables_dir, "ride_messages"), work_path(spark, "streams", "session_counts")
    )


def sliding_vendor_counts_view(rides_csv: DataFrame) -> DataFrame:
    """Counts per vendor in 10-minute windows sliding every 5 minutes (nothing dropped)."""
    win = F.window("tpep_pickup_datetime", "10 minutes", "5 minutes")
    return rides_csv.groupBy(win.alias("w"), "vendor_id").agg(F.count("*").alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "vendor_id", "count"
    )


def run_stream_sliding_vendor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_vendor_counts_view(decode.decode_delimited(_topic(spark, tables_dir, "rides_csv")))


def vendor_count_messages(counts: DataFrame) -> DataFrame:
    """Text messages keyed by vendor: 'start, end, count'."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    return counts.select(
        F.col("vendor_id").cast("string").alias("key"),
        F.concat_ws(
            ", ",
            F.date_format("window_start", fmt),
            F.date_format("window_end", fmt),
            F.col("count").cast("string"),
        ).alias("value"),
    )


def run_stream_vendor_counts_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the sliding counts to an output topic folder and returns what was sent."""
    from farebox.streaming import live

    return live.vendor_counts_to_topic(spark, tables.table_path(tables_dir, "ride_messages"))


def reconcile_with_log(stream: DataFrame, rides: DataFrame) -> DataFrame:
    """Each window of the hourly revenue stream beside what the whole log says: 'match',
    'late_lost' where the stream dropped late rides, or 'open'."""
    log = rides.where(F.col("pickup_datetime").isNotNull()).groupBy(F.date_trunc("hour", "pickup_datetime").alias("window_start"), "PULocationID").agg(
        F.count("*").alias("log_trips"), F.sum("total_amount").alias("log_revenue")
    )
    side = stream.select(F.col("window_start").alias("_start"), F.col("PULocationID").alias("_zone"), "num_trips", "total_revenue")
    both = log.join(side, (F.col("window_start") == F.col("_start")) & F.col("PULocationID").eqNullSafe(F.col("_zone")), "left")
    trips = F.coalesce("num_trips", F.lit(0))
    closing = final_watermark(rides, "pickup_datetime", WATERMARK_DELAY)
    still_open = F.col("window_start") + F.expr("INTERVAL 1 HOUR") > (F.lit(None) if closing is None else closing)
    status = F.when(still_open, "open").when(trips == F.col("log_trips"), "match").otherwise("late_lost")
    return both.select(
        "window_start", "PULocationID", trips.alias("stream_trips"), "log_trips", F.col("total_revenue").alias("stream_revenue"), "log_revenue", status.alias("status")
    )


def run_reconcile_stream_with_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_with_log(run_stream_hourly_zone_revenue(spark, tables_dir), decode.decode_rides(_topic(spark, tables_dir, "rides")))


def run_stream_unique_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the stream that keeps one row for each ride, however often it was sent, with its zones."""
    from farebox.streaming import live

    log, root = tables.table_path(tables_dir, "ride_messages"), work_path(spark, "streams", "unique_rides")
    live.run_to_end(live.start_unique_rides(spark, log, root))
    return live.with_zone_names(live.unique_rides_table(spark, root).read(), tables.zones(spark, tables_dir))


# --- stream join ---------------------------------------------------------------------

JOIN_MESSAGE_BOUND = dt.timedelta(minutes=20)
JOIN_PAYLOAD_MINUTES = 10


def pickup_dropoff_join_view(rides: DataFrame, pickups: DataFrame) -> DataFrame:
    """Drop-offs joined to pickups in the same zone: message times at most 20 minutes
    apart and payload times less than 11 whole minutes apart.

    The equi-join key is (zone, 20-minute message bucket), with each pickup offered to
    its own and both neighbouring buckets, so a busy zone is split by time instead of
    meeting all its pickups in one task.
    """
    bucket_s = int(JOIN_MESSAGE_BOUND.total_seconds())
    r = rides.filter(F.col("DOLocationID").isNotNull()).select(
        F.col("partition").alias("ride_partition"),
        F.col("offset").alias("ride_offset"),
        F.col("DOLocationID").cast("long").alias("zone"),
        F.col("timestamp").alias("ride_ts"),
        F.col("dropoff_datetime").alias("lastDropoffTime"),
        F.floor(F.unix_timestamp("timestamp") / bucket_s).alias("bucket"),
    )
    p = pickups.filter(F.col("PULocationID").isNotNull()).select(
        F.col("partition").alias("pickup_partition"),
        F.col("offset").alias("pickup_offset"),
        F.col("PULocationID").alias("zone_p"),
        F.col("timestamp").alias("pickup_ts"),
        F.col("pickup_datetime").alias("pickupTime"),
        F.explode(
            F.array(*[F.floor(F.unix_timestamp("timestamp") / bucket_s) + d for d in (-1, 0, 1)])
        ).alias("bucket_p"),
    )
    cond = (
        (r["zone"] == p["zone_p"])
        & (r["bucket"] == p["bucket_p"])
        & (F.abs(F.unix_micros(r["ride_ts"]) - F.unix_micros(p["pickup_ts"])) <= int(JOIN_MESSAGE_BOUND.total_seconds() * 1e6))
        & (F.abs(F.unix_micros(r["lastDropoffTime"]) - F.unix_micros(p["pickupTime"])) < (JOIN_PAYLOAD_MINUTES + 1) * 60_000_000)
    )
    # Each pickup carries three distinct buckets, so a pair can meet in one of them only.
    return r.join(p, cond).select(
        "ride_partition",
        "ride_offset",
        "pickup_partition",
        "pickup_offset",
        F.col("zone").alias("PULocationID"),
        "pickupTime",
        "lastDropoffTime",
    )


def run_stream_pickup_dropoff_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the stream-stream join and returns what it published to its output topic."""
    from farebox.streaming import live

    return live.pickup_dropoff_join(spark, tables.table_path(tables_dir, "ride_messages"))


# --- reports over stream results -----------------------------------------------------


def window_zone_rollup(hourly: DataFrame) -> DataFrame:
    """Hourly zone windows rolled up per window: zones, trips and rounded revenue."""
    return hourly.groupBy("window_start").agg(
        F.count("*").alias("zones"),
        F.sum("num_trips").cast("long").alias("total_trips"),
        round_half_up(F.sum("total_revenue"), 2).alias("total_revenue"),
    )


def run_window_zone_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    rides = decode.decode_rides(_topic(spark, tables_dir, "rides"))
    return window_zone_rollup(hourly_zone_revenue_view(rides))


def route_session_counts_view(green: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Sessions per pickup/drop-off route in drop-off time: trips of one route whose
    drop-offs are at most ``gap`` apart form one unbroken streak.  Expects rides decoded
    on drop-off time; rides without a drop-off zone have no route and are skipped."""
    routes = green.filter(F.col("DOLocationID").isNotNull())
    return sessions_closed(routes, "dropoff_datetime", gap_seconds, ["PULocationID", "DOLocationID"], WATERMARK_DELAY)


def run_stream_route_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    green = decode.decode_green_rides(_topic(spark, tables_dir, "green-trips"), event_time="dropoff_datetime")
    return route_session_counts_view(green)


def run_longest_route_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five route sessions with the most trips: the longest unbroken streaks."""
    sessions = run_stream_route_sessions(spark, tables_dir)
    return top_k(
        sessions, 5, F.desc("num_trips"), F.asc("window_start"), F.asc("PULocationID"), F.asc("DOLocationID")
    )


def run_longest_zone_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions = run_stream_session_counts(spark, tables_dir)
    return top_k(sessions, 5, F.desc("num_trips"), F.asc("window_start"), F.asc("PULocationID"))


def run_peak_zone_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    windows = run_stream_zone_window_counts(spark, tables_dir)
    return top_k(windows, 5, F.desc("num_trips"), F.asc("window_start"), F.asc("PULocationID"))


def run_peak_tip_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    hours = run_stream_hourly_tips(spark, tables_dir)
    return top_k(hours, 5, F.desc_nulls_last("total_tips"), F.asc("window_start"))


# --- publishing ----------------------------------------------------------------------


def trip_messages(green: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Green trips picked up in ``[start, end)`` as JSON messages, with defaults for
    missing values (0 for passengers, tip and total; -1 for distance), in pickup order."""
    fmt = "yyyy-MM-dd HH:mm:ss"

    def filled(c: str, default: float):
        return F.when(F.col(c).isNull() | F.isnan(F.col(c).cast("double")), F.lit(default)).otherwise(F.col(c))

    rows = green.filter((F.col("lpep_pickup_datetime") >= F.lit(start)) & (F.col("lpep_pickup_datetime") < F.lit(end)))
    value = decode.encode_json(
        [
            F.date_format("lpep_pickup_datetime", fmt).alias("lpep_pickup_datetime"),
            F.date_format("lpep_dropoff_datetime", fmt).alias("lpep_dropoff_datetime"),
            F.col("PULocationID"),
            F.col("DOLocationID"),
            filled("passenger_count", 0).cast("long").alias("passenger_count"),
            filled("trip_distance", -1.0).cast("double").alias("trip_distance"),
            filled("tip_amount", 0.0).cast("double").alias("tip_amount"),
            filled("total_amount", 0.0).cast("double").alias("total_amount"),
        ]
    )
    return rows.select(
        F.lit(None).cast("string").alias("key"), value.alias("value"), F.col("lpep_pickup_datetime").alias("pickup_datetime")
    )


def publish_in_order(messages: DataFrame, topic_dir: str, order: str = "pickup_datetime") -> DataFrame:
    """Write messages to a topic folder in ``order`` (a range-partitioned sort: file i
    holds earlier messages than file i+1, and each file is sorted) and return them."""
    messages.orderBy(order).write.mode("overwrite").parquet(topic_dir)
    return messages.sparkSession.read.parquet(topic_dir).orderBy(order)


def run_publish_trips_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    msgs = trip_messages(
        tables.green(spark, tables_dir),
        dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc),
        dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc),
    )
    return publish_in_order(msgs, work_path(spark, "topics", "green-trips"))


# Reference SQL (DuckDB dialect, over the stored log registered as view ``ride_messages``)
# stating what the stream queries return.  The per-arrival watermark is a running maximum
# over the preceding arrivals.

_RIDES_DECODED_SQL = """
WITH m AS (SELECT "partition", "offset", "timestamp" AS ts, decode(value) AS v, decode(key) AS k
           FROM ride_messages WHERE topic = 'rides'),
d AS (SELECT "partition", "offset", ts, k,
             TRY_CAST(json_extract(v, '$.PULocationID') AS INTEGER) AS PULocationID,
             TRY_CAST(json_extract(v, '$.DOLocationID') AS INTEGER) AS DOLocationID,
             TRY_CAST(json_extract(v, '$.trip_distance') AS DOUBLE) AS trip_distance,
             TRY_CAST(json_extract(v, '$.total_amount') AS DOUBLE) AS total_amount,
             epoch_ms(TRY_CAST(json_extract(v, '$.tpep_pickup_datetime') AS BIGINT)) AS et,
             epoch_ms(TRY_CAST(json_extract(v, '$.tpep_dropoff_datetime') AS BIGINT)) AS dropoff
      FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT')
"""

STREAM_PASS_THROUGH_SQL = _RIDES_DECODED_SQL + """
SELECT "partition", "offset", PULocationID, DOLocationID, trip_distance, total_amount, et AS pickup_datetime FROM d
"""

STREAM_PRICE_ROUTING_SQL = _RIDES_DECODED_SQL + """
SELECT "partition", "offset", total_amount, CASE WHEN total_amount >= 40 THEN 'high' ELSE 'low' END AS route FROM d
"""


def _tumbling_sql(size_ms: int, delay_ms: int, lateness_ms: int, keys: str, aggs: str, emit_open: bool) -> str:
    bucket = f"epoch_ms(CAST(floor(epoch_ms(et) / {size_ms}) * {size_ms} AS BIGINT))"
    closing = "" if emit_open else (
        f"WHERE ws + INTERVAL {size_ms} MILLISECOND <= (SELECT max(et) FROM d) - INTERVAL {delay_ms} MILLISECOND"
    )
    return f"""
, w AS (SELECT *, {bucket} AS ws,
               max(et) OVER (ORDER BY ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL {delay_ms} MILLISECOND AS wm
        FROM d),
kept AS (SELECT * FROM w WHERE NOT coalesce(ws + INTERVAL {size_ms + lateness_ms} MILLISECOND <= wm, false))
SELECT ws AS window_start{keys}, {aggs} FROM kept {closing} GROUP BY ALL
"""


STREAM_HOURLY_ZONE_REVENUE_SQL = _RIDES_DECODED_SQL + _tumbling_sql(
    3_600_000, 5000, 0, ", PULocationID", "count(*) AS num_trips, sum(total_amount) AS total_revenue", False
)
STREAM_LATE_WINDOW_CORRECTIONS_SQL = _RIDES_DECODED_SQL + _tumbling_sql(
    3_600_000, 5000, 3_600_000, ", PULocationID", "count(*) AS num_trips, sum(total_amount) AS total_revenue", True
)
WINDOW_ZONE_ROLLUP_SQL = (
    "WITH hz AS (" + STREAM_HOURLY_ZONE_REVENUE_SQL + """)
SELECT window_start, count(*) AS zones, sum(num_trips) AS total_trips,
       round(CAST(sum(total_revenue) AS DECIMAL(38, 10)), 2)::DOUBLE AS total_revenue
FROM hz GROUP BY 1
"""
)

STREAM_LATE_EVENTS_DROPPED_SQL = _RIDES_DECODED_SQL + """
, w AS (SELECT *, epoch_ms(CAST(floor(epoch_ms(et) / 10000) * 10000 AS BIGINT)) AS ws,
               max(et) OVER (ORDER BY ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL 5 SECOND AS wm
        FROM d)
SELECT "partition", "offset", et AS event_time, wm AS watermark FROM w WHERE ws + INTERVAL 10 SECOND <= wm
"""

_GREEN_DECODED_SQL = """
WITH m AS (SELECT "partition", "offset", "timestamp" AS ts, decode(value) AS v
           FROM ride_messages WHERE topic = 'green-trips'),
j AS (SELECT "partition", "offset", ts,
             TRY_CAST(json_extract(v, '$.PULocationID') AS INTEGER) AS PULocationID,
             TRY_CAST(json_extract(v, '$.trip_distance') AS DOUBLE) AS trip_distance,
             TRY_CAST(json_extract(v, '$.tip_amount') AS DOUBLE) AS tip_amount,
             try_strptime(json_extract_string(v, '$.lpep_pickup_datetime'), '%Y-%m-%d %H:%M:%S') AS et
      FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
d AS (SELECT * FROM j WHERE et IS NOT NULL AND PULocationID IS NOT NULL)
"""

STREAM_ZONE_WINDOW_COUNTS_SQL = _GREEN_DECODED_SQL + _tumbling_sql(
    300_000, 5000, 0, ", PULocationID", "count(*) AS num_trips", False
)
STREAM_HOURLY_TIPS_SQL = _GREEN_DECODED_SQL + _tumbling_sql(3_600_000, 5000, 0, "", "sum(tip_amount) AS total_tips", False)

STREAM_SESSION_COUNTS_SQL = _GREEN_DECODED_SQL + """
, w AS (SELECT *, max(et) OVER (ORDER BY ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 5 SECOND AS wm FROM d),
kept AS (SELECT PULocationID, et FROM w WHERE NOT coalesce(et + INTERVAL 5 MINUTE <= wm, false)),
gaps AS (SELECT *, CASE WHEN lag(et) OVER (PARTITION BY PULocationID ORDER BY et) IS NULL
                         OR et - lag(et) OVER (PARTITION BY PULocationID ORDER BY et) > INTERVAL 5 MINUTE
                        THEN 1 ELSE 0 END AS s FROM kept),
num AS (SELECT *, sum(s) OVER (PARTITION BY PULocationID ORDER BY et, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM gaps)
SELECT min(et) AS window_start, max(et) + INTERVAL 5 MINUTE AS window_end, PULocationID, count(*) AS num_trips
FROM num GROUP BY PULocationID, sid
HAVING max(et) + INTERVAL 5 MINUTE <= (SELECT max(et) FROM d) - INTERVAL 5 SECOND
"""

STREAM_LONG_TRIP_COUNT_SQL = """
WITH m AS (SELECT decode(value) AS v FROM ride_messages WHERE topic = 'green-trips')
SELECT count(*) FILTER (WHERE TRY_CAST(json_extract(v, '$.trip_distance') AS DOUBLE) > 5.0) AS long_trips
FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT'
"""

_CSV_DECODED_SQL = """
WITH m AS (SELECT "partition", "offset", string_split(decode(value), ', ') AS f
           FROM ride_messages WHERE topic = 'rides_csv'),
t AS (SELECT TRY_CAST(f[1] AS INTEGER) AS vendor_id, try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS pickup,
             try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS dropoff, TRY_CAST(f[4] AS INTEGER) AS passenger_count,
             TRY_CAST(f[5] AS DOUBLE) AS trip_distance, TRY_CAST(f[6] AS INTEGER) AS payment_type,
             TRY_CAST(f[7] AS DOUBLE) AS total_amount
      FROM m WHERE len(f) = 7),
d AS (SELECT * FROM t WHERE vendor_id IS NOT NULL AND pickup IS NOT NULL AND dropoff IS NOT NULL
        AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND payment_type IS NOT NULL
        AND total_amount IS NOT NULL)
"""

STREAM_VENDOR_RUNNING_COUNT_SQL = _CSV_DECODED_SQL + "SELECT vendor_id, count(*) AS count FROM d GROUP BY 1"
STREAM_PAYMENT_TYPE_COUNTS_SQL = _CSV_DECODED_SQL + "SELECT payment_type, count(*) AS count FROM d WHERE payment_type IN (1, 2) GROUP BY 1"
STREAM_MEMORY_DISTINCT_VENDORS_SQL = _CSV_DECODED_SQL + "SELECT count(DISTINCT vendor_id) AS distinct_vendors FROM d"
STREAM_SLIDING_VENDOR_COUNTS_SQL = _CSV_DECODED_SQL + """
, b AS (SELECT vendor_id, epoch_ms(CAST(floor(epoch_ms(pickup) / 300000) * 300000 AS BIGINT)) AS s FROM d)
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, vendor_id, count(*) AS count
FROM (SELECT vendor_id, s AS ws FROM b UNION ALL SELECT vendor_id, s - INTERVAL 5 MINUTE FROM b)
GROUP BY 1, 2, 3
"""

LONGEST_ZONE_SESSIONS_SQL = (
    "WITH s AS (" + STREAM_SESSION_COUNTS_SQL + ")\nSELECT * FROM s ORDER BY num_trips DESC, window_start, PULocationID LIMIT 5"
)
PEAK_ZONE_WINDOWS_SQL = (
    "WITH s AS (" + STREAM_ZONE_WINDOW_COUNTS_SQL + ")\nSELECT * FROM s ORDER BY num_trips DESC, window_start, PULocationID LIMIT 5"
)
PEAK_TIP_HOURS_SQL = (
    "WITH s AS (" + STREAM_HOURLY_TIPS_SQL + ")\nSELECT * FROM s ORDER BY total_tips DESC NULLS LAST, window_start LIMIT 5"
)

_GREEN_ROUTES_SQL = """
WITH m AS (SELECT "partition", "offset", "timestamp" AS ts, decode(value) AS v
           FROM ride_messages WHERE topic = 'green-trips'),
j AS (SELECT "partition", "offset", ts,
             TRY_CAST(json_extract(v, '$.PULocationID') AS INTEGER) AS PULocationID,
             TRY_CAST(json_extract(v, '$.DOLocationID') AS INTEGER) AS DOLocationID,
             try_strptime(json_extract_string(v, '$.lpep_dropoff_datetime'), '%Y-%m-%d %H:%M:%S') AS et
      FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
d AS (SELECT * FROM j WHERE et IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)
"""

STREAM_ROUTE_SESSIONS_SQL = _GREEN_ROUTES_SQL + """
, w AS (SELECT *, max(et) OVER (ORDER BY ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 5 SECOND AS wm FROM d),
kept AS (SELECT PULocationID, DOLocationID, et FROM w WHERE NOT coalesce(et + INTERVAL 5 MINUTE <= wm, false)),
gaps AS (SELECT *, CASE WHEN lag(et) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY et) IS NULL
                         OR et - lag(et) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY et) > INTERVAL 5 MINUTE
                        THEN 1 ELSE 0 END AS s FROM kept),
num AS (SELECT *, sum(s) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY et, s DESC ROWS UNBOUNDED PRECEDING) AS sid
        FROM gaps)
SELECT min(et) AS window_start, max(et) + INTERVAL 5 MINUTE AS window_end, PULocationID, DOLocationID,
       count(*) AS num_trips
FROM num GROUP BY PULocationID, DOLocationID, sid
HAVING max(et) + INTERVAL 5 MINUTE <= (SELECT max(et) FROM d) - INTERVAL 5 SECOND
"""

LONGEST_ROUTE_SESSIONS_SQL = (
    "WITH s AS (" + STREAM_ROUTE_SESSIONS_SQL + ")\n"
    "SELECT * FROM s ORDER BY num_trips DESC, window_start, PULocationID, DOLocationID LIMIT 5"
)

STREAM_PICKUP_DROPOFF_JOIN_SQL = _RIDES_DECODED_SQL + """
, p AS (SELECT "partition" pp, "offset" po, "timestamp" pts,
               TRY_CAST(json_extract(decode(value), '$.PULocationID') AS BIGINT) zone,
               try_strptime(json_extract_string(decode(value), '$.tpep_pickup_datetime'), '%Y-%m-%d %H:%M:%S') pickupTime
        FROM ride_messages
        WHERE topic = 'pickups' AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT')
SELECT d."partition" ride_partition, d."offset" ride_offset, pp pickup_partition, po pickup_offset,
       zone PULocationID, pickupTime, dropoff lastDropoffTime
FROM d JOIN p ON d.DOLocationID = p.zone
 AND abs(epoch_us(d.ts) - epoch_us(p.pts)) <= 1200000000
 AND abs(epoch_us(d.dropoff) - epoch_us(p.pickupTime)) < 660000000
"""

STREAM_WINDOW_COUNTS_WITH_GRACE_SQL = """
WITH m AS (SELECT "partition", "offset", "timestamp" AS ts, decode(key) AS k, decode(value) AS v
           FROM ride_messages WHERE topic = 'rides'),
d AS (SELECT * FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
w AS (SELECT *, epoch_ms(CAST(floor(epoch_ms(ts) / 10000) * 10000 AS BIGINT)) AS ws,
             max(ts) OVER (ORDER BY ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
      FROM d)
SELECT k AS key, ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, count(*) AS count
FROM w WHERE NOT coalesce(ws + INTERVAL 15 SECOND <= wm, false) GROUP BY 1, 2, 3
"""

RECONCILE_STREAM_WITH_LOG_SQL = _RIDES_DECODED_SQL + ", s AS (" + STREAM_HOURLY_ZONE_REVENUE_SQL + """),
l AS (SELECT date_trunc('hour', et) ws, PULocationID z, count(*) n, sum(total_amount) r FROM d WHERE et IS NOT NULL GROUP BY 1, 2)
SELECT ws, z, coalesce(num_trips, 0), n, total_revenue, r,
       CASE WHEN ws + INTERVAL 1 HOUR > (SELECT max(et) FROM d) - INTERVAL 5 SECOND THEN 'open' WHEN coalesce(num_trips, 0) = n THEN 'match' ELSE 'late_lost' END
FROM l LEFT JOIN s ON ws = window_start AND z IS NOT DISTINCT FROM PULocationID
"""

STREAM_UNIQUE_RIDES_SQL = """
WITH m AS (SELECT *, timezone('UTC', "timestamp") ts, decode(value) AS v FROM ride_messages WHERE topic = 'rides' AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
f AS (SELECT *, count(*) OVER w copies, row_number() OVER (w ORDER BY ts, "partition", "offset") n FROM m WINDOW w AS (PARTITION BY key, value)),
r AS (SELECT "partition", "offset", ts, copies, epoch_ms(TRY_CAST(json_extract(v, '$.tpep_pickup_datetime') AS BIGINT)) pickup,
             epoch_ms(TRY_CAST(json_extract(v, '$.tpep_dropoff_datetime') AS BIGINT)) dropoff, TRY_CAST(json_extract(v, '$.PULocationID') AS INTEGER) pu,
             TRY_CAST(json_extract(v, '$.DOLocationID') AS INTEGER) "do", TRY_CAST(json_extract(v, '$.trip_distance') AS DOUBLE) distance, TRY_CAST(json_extract(v, '$.total_amount') AS DOUBLE) total
      FROM f WHERE n = 1)
SELECT "partition", "offset", ts, copies, pickup, dropoff, pu, p.borough, p.zone, "do", q.borough, q.zone, distance, total
FROM r LEFT JOIN taxi_zones p ON p.locationid = pu LEFT JOIN taxi_zones q ON q.locationid = "do"
"""
