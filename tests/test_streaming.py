import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from farebox.sources import tables
from farebox.streaming import decode
from farebox.streaming import rides as r

T0 = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
MSG_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def _msgs(spark, topic, payloads, arrivals=None, keys=None):
    # Made-up messages for the tests: one partition, arrival one second apart unless given.
    rows = []
    for i, p in enumerate(payloads):
        at = arrivals[i] if arrivals else T0 + dt.timedelta(seconds=i)
        key = keys[i].encode() if keys else None
        rows.append((key, p.encode(), topic, 0, i, at))
    return spark.createDataFrame(rows, MSG_SCHEMA)


def _ride(pu, pickup, total=10.0, do=1, dropoff=None):
    ms = int(pickup.timestamp() * 1000)
    return json.dumps({"PULocationID": pu, "DOLocationID": do, "trip_distance": 1.0, "total_amount": total,
                       "tpep_pickup_datetime": ms, "tpep_dropoff_datetime": int((dropoff or pickup).timestamp() * 1000)})


def test_late_events_and_withheld_windows(spark):
    secs = [7, 12, 4, 16, 17, 3, 40]
    msgs = _msgs(spark, "rides", [_ride(1, T0 + dt.timedelta(seconds=s)) for s in secs])
    rides = decode.decode_rides(msgs)
    from farebox.streaming.eventtime import tumbling_closed

    out = tumbling_closed(rides, "pickup_datetime", "10 seconds", [], [F.count("*").alias("n")], 5.0)
    got = {(row["window_start"] - T0.replace(tzinfo=None)).seconds: row["n"] for row in out.collect()}
    assert got == {0: 2, 10: 3}
    late = r.late_rides_view(rides).collect()
    assert [row["offset"] for row in late] == [5]
    assert late[0]["watermark"] == (T0 + dt.timedelta(seconds=12)).replace(tzinfo=None)


def test_sessions_join_at_exactly_the_gap(spark):
    times = ["2024-10-01 00:00:00", "2024-10-01 00:05:00", "2024-10-01 00:10:01", "2024-10-01 02:00:00"]
    payloads = [json.dumps({"lpep_pickup_datetime": t, "PULocationID": 7}) for t in times]
    green = decode.decode_green_rides(_msgs(spark, "green-trips", payloads))
    got = sorted((str(x["window_start"]), str(x["window_end"]), x["num_trips"]) for x in r.session_counts_view(green).collect())
    assert got == [("2024-10-01 00:00:00", "2024-10-01 00:10:00", 2), ("2024-10-01 00:10:01", "2024-10-01 00:15:01", 1)]


def test_running_count_and_routing(spark):
    csv = ["2, 2024-10-01 00:00:00, 2024-10-01 00:10:00, 1, 1.5, 1, 39.99",
           "2, 2024-10-01 00:01:00, 2024-10-01 00:10:00, 1, 1.5, 2, 40.00",
           "1, 2024-10-01 00:02:00, bad-time, 1, 1.5, 1, 3",
           "3, 2024-10-01 00:02:00, 2024-10-01 00:10:00, 1"]
    rides = decode.decode_delimited(_msgs(spark, "rides_csv", csv))
    assert sorted(tuple(x) for x in r.vendor_running_count_view(rides).collect()) == [(2, 2)]
    msgs = _msgs(spark, "rides", [_ride(1, T0, 39.99), _ride(1, T0, 40.0), "{truncated"])
    routes = [x["route"] for x in r.price_routing_view(decode.decode_rides(msgs)).orderBy("offset").collect()]
    assert routes == ["low", "high"]


def test_stream_join_bounds(spark):
    drop = T0 + dt.timedelta(hours=1)
    rides = [_ride(1, T0, do=5, dropoff=drop)] * 3
    arrivals = [drop, drop, drop]
    pickups = [
        json.dumps({"PULocationID": 5, "tpep_pickup_datetime": (drop + dt.timedelta(minutes=10, seconds=59)).strftime("%Y-%m-%d %H:%M:%S")}),
        json.dumps({"PULocationID": 5, "tpep_pickup_datetime": (drop + dt.timedelta(minutes=11)).strftime("%Y-%m-%d %H:%M:%S")}),
        json.dumps({"PULocationID": 5, "tpep_pickup_datetime": drop.strftime("%Y-%m-%d %H:%M:%S")}),
    ]
    p_arrivals = [drop, drop, drop + dt.timedelta(minutes=21)]
    rd = decode.decode_rides(_msgs(spark, "rides", rides[:1], arrivals[:1]))
    pk = decode.decode_pickups(_msgs(spark, "pickups", pickups, p_arrivals))
    got = [x["pickup_offset"] for x in r.pickup_dropoff_join_view(rd, pk).collect()]
    assert got == [0]


def test_live_stream_equals_replay_and_survives_restart(spark, sf001):
    expected = r.hourly_zone_revenue_view(decode.decode_rides(tables.messages(spark, sf001, "rides"))).withColumn("total_revenue", F.round("total_revenue", 6))
    live_out = r.run_stream_hourly_zone_revenue(spark, sf001).withColumn("total_revenue", F.round("total_revenue", 6))
    assert live_out.exceptAll(expected).count() == 0 and expected.exceptAll(live_out).count() == 0
    assert expected.count() > 0


def test_memory_table_and_topic(spark, sf001):
    direct = r.distinct_vendors_view(decode.decode_delimited(tables.messages(spark, sf001, "rides_csv"))).first()[0]
    assert r.run_stream_memory_distinct_vendors(spark, sf001).first()[0] == direct
    sent = r.run_stream_vendor_counts_to_topic(spark, sf001)
    expect = r.vendor_count_messages(r.run_stream_sliding_vendor_counts(spark, sf001))
    assert sent.exceptAll(expect).count() == 0 and expect.exceptAll(sent).count() == 0


def test_running_count_emits_changes_per_batch(spark):
    from farebox.session import work_path
    from farebox.streaming import live

    root = work_path(spark, "test_running_count")
    src = f"{root}/input"
    line = "100, 2024-10-01 00:00:00, 2024-10-01 00:10:00, 1, 1.5, 1, 12.5"
    other = "200, 2024-10-01 00:00:00, 2024-10-01 00:10:00, 1, 1.5, 1, 12.5"
    for batch in ([line, other], [line]):
        _msgs(spark, "rides_csv", batch).write.mode("append").parquet(src)
        live.run_to_end(live.start_vendor_running_count(spark, src, f"{root}/table", f"{root}/log", f"{root}/cp"))
    log = sorted((r["batch_id"], r["vendor_id"], r["count"]) for r in spark.read.parquet(f"{root}/log").collect())
    assert [(v, c) for _, v, c in log] == [(100, 1), (200, 1), (100, 2)]
    assert sorted(tuple(r) for r in live.vendor_table(spark, f"{root}/table").read().collect()) == [(100, 2), (200, 1)]


def test_live_streams_equal_their_views(spark, sf001):
    rides = decode.decode_rides(tables.messages(spark, sf001, "rides"))
    green = decode.decode_green_rides(tables.messages(spark, sf001, "green-trips"))
    keyed = decode.decode_json(tables.messages(spark, sf001, "rides"), decode.RIDE_SCHEMA)
    pickups = decode.decode_pickups(tables.messages(spark, sf001, "pickups"))
    pairs = [
        (r.run_stream_late_window_corrections, r.hourly_zone_revenue_view(rides, lateness_seconds=3600.0, emit_open=True)),
        (r.run_stream_window_counts_with_grace, r.window_counts_with_grace_view(keyed)),
        (r.run_stream_zone_window_counts, r.zone_window_counts_view(green)),
        (r.run_stream_hourly_tips, r.hourly_tips_view(green)),
        (r.run_stream_pickup_dropoff_join, r.pickup_dropoff_join_view(rides, pickups)),
    ]
    # sums of doubles depend on their order by their last digits
    rounded = lambda df: df.select(*[F.round(c, 6).alias(c) if t == "double" else c for c, t in df.dtypes])
    for run, view in pairs:
        got, view = rounded(run(spark, sf001)), rounded(view)
        assert got.exceptAll(view).count() == 0 and view.exceptAll(got).count() == 0, run.__name__
        assert view.count() > 0, run.__name__


def test_spark_watermark_with_one_message_per_batch_drops_the_late_one(spark):
    from farebox.session import work_path
    from farebox.streaming import live

    src = work_path(spark, "test_native_drops")
    for i, s in enumerate([7, 12, 4, 16, 17, 3, 40]):
        _msgs(spark, "rides", [_ride(1, T0 + dt.timedelta(seconds=s))]).withColumn("offset", F.lit(i).cast("long")) \
            .coalesce(1).write.mode("append").parquet(src)
    assert live.dropped_by_watermark(spark, src, files_per_batch=1) == 1


def test_stream_queries_match_reference_sql(spark, sf001, data_root):
    import os

    from tests.compare import assert_same, duck

    cases = [
        (r.run_stream_pass_through, r.STREAM_PASS_THROUGH_SQL),
        (r.run_stream_price_routing, r.STREAM_PRICE_ROUTING_SQL),
        (r.run_stream_hourly_zone_revenue, r.STREAM_HOURLY_ZONE_REVENUE_SQL),
        (r.run_stream_late_window_corrections, r.STREAM_LATE_WINDOW_CORRECTIONS_SQL),
        (r.run_window_zone_rollup, r.WINDOW_ZONE_ROLLUP_SQL),
        (r.run_stream_late_events_dropped, r.STREAM_LATE_EVENTS_DROPPED_SQL),
        (r.run_stream_zone_window_counts, r.STREAM_ZONE_WINDOW_COUNTS_SQL),
        (r.run_stream_hourly_tips, r.STREAM_HOURLY_TIPS_SQL),
        (r.run_stream_session_counts, r.STREAM_SESSION_COUNTS_SQL),
        (r.run_stream_long_trip_count, r.STREAM_LONG_TRIP_COUNT_SQL),
        (r.run_stream_vendor_running_count, r.STREAM_VENDOR_RUNNING_COUNT_SQL),
        (r.run_stream_payment_type_counts, r.STREAM_PAYMENT_TYPE_COUNTS_SQL),
        (r.run_stream_memory_distinct_vendors, r.STREAM_MEMORY_DISTINCT_VENDORS_SQL),
        (r.run_stream_sliding_vendor_counts, r.STREAM_SLIDING_VENDOR_COUNTS_SQL),
        (r.run_stream_route_sessions, r.STREAM_ROUTE_SESSIONS_SQL),
        (r.run_longest_route_sessions, r.LONGEST_ROUTE_SESSIONS_SQL),
        (r.run_longest_zone_sessions, r.LONGEST_ZONE_SESSIONS_SQL),
        (r.run_peak_zone_windows, r.PEAK_ZONE_WINDOWS_SQL),
        (r.run_peak_tip_hours, r.PEAK_TIP_HOURS_SQL),
        (r.run_stream_pickup_dropoff_join, r.STREAM_PICKUP_DROPOFF_JOIN_SQL),
        (r.run_stream_window_counts_with_grace, r.STREAM_WINDOW_COUNTS_WITH_GRACE_SQL),
    ]
    for tables_dir in (sf001, os.path.join(data_root, "odd")):
        con = duck(tables_dir)
        for run, sql in cases:
            df = run(spark, tables_dir)
            try:
                assert_same(df, con, sql)
            except AssertionError as exc:
                raise AssertionError(f"{run.__name__} on {tables_dir}: {exc}") from None


def _brute_route_sessions(events, gap=dt.timedelta(minutes=5), delay=dt.timedelta(seconds=5)):
    # events: (route, drop-off time) in arrival order; the per-arrival watermark rule, then
    # gap sessions per route, keeping sessions closed by the final watermark.
    kept, latest = [], None
    for route, t in events:
        if latest is None or t + gap > latest - delay:
            kept.append((route, t))
        latest = t if latest is None else max(latest, t)
    out = []
    for route in {r for r, _ in kept}:
        times = sorted(t for r, t in kept if r == route)
        start, prev, n = times[0], times[0], 0
        for t in times:
            if t - prev > gap:
                out.append((start, prev + gap, *route, n))
                start, n = t, 0
            prev, n = t, n + 1
        out.append((start, prev + gap, *route, n))
    return sorted(s for s in out if s[1] <= latest - delay)


def test_route_sessions_on_dropoff_time_match_brute_force(spark):
    fmt = "%Y-%m-%d %H:%M:%S"
    base = dt.datetime(2024, 10, 1)
    # (pickup zone, drop-off zone, minutes after base of the drop-off); made-up trips.
    plan = [(1, 2, 0), (1, 2, 0), (1, 2, 4), (3, 2, 1), (1, 2, 9), (1, 2, 15), (3, 2, 30),
            (1, 2, 1), (1, None, 16), (3, 2, 33), (1, 2, 60), (3, 2, 61), (1, 2, 120)]
    payloads, events = [], []
    for i, (pu, do, minute) in enumerate(plan):
        drop = base + dt.timedelta(minutes=minute)
        doc = {"PULocationID": pu, "DOLocationID": do, "lpep_dropoff_datetime": drop.strftime(fmt)}
        if i != 3:
            doc["lpep_pickup_datetime"] = (drop - dt.timedelta(minutes=7)).strftime(fmt)
        payloads.append(json.dumps(doc))
        if do is not None:
            events.append(((pu, do), drop))
    green = decode.decode_green_rides(_msgs(spark, "green-trips", payloads), event_time="dropoff_datetime")
    got = sorted(
        (x["window_start"], x["window_end"], x["PULocationID"], x["DOLocationID"], x["num_trips"])
        for x in r.route_session_counts_view(green).collect()
    )
    want = _brute_route_sessions(events)
    assert got == want
    assert (base, base + dt.timedelta(minutes=14), 1, 2, 4) in got


def test_running_count_resumes_after_a_failure_between_its_writes(spark, monkeypatch):
    from farebox.session import work_path
    from farebox.streaming import live

    root = work_path(spark, "test_running_count_failure")
    _msgs(spark, "rides_csv", ["100, 2024-10-01 00:00:00, 2024-10-01 00:10:00, 1, 1.5, 1, 12.5"]).write.parquet(f"{root}/input")
    start = lambda: live.run_to_end(live.start_vendor_running_count(spark, f"{root}/input", f"{root}/table", f"{root}/log", f"{root}/cp"))

    def fail(*args, **kwargs):
        raise OSError("the table can't be written")

    with monkeypatch.context() as patched, pytest.raises(Exception):
        patched.setattr(live.PartitionedTable, "upsert", fail)
        start()
    start()
    assert [tuple(r) for r in live.vendor_table(spark, f"{root}/table").read().collect()] == [(100, 1)]
    assert spark.read.parquet(f"{root}/log").count() == 1


def test_published_trips_have_defaults_for_missing_values(spark):
    # made-up trips, the later one first and without most values
    at = lambda minute: T0 + dt.timedelta(minutes=minute)
    rows = [(at(5), at(9), 1, None, None, None, None, float("nan")), (at(0), at(4), None, 7, 2, 1.5, 0.25, 9.75), (at(60 * 24 * 40), at(0), 1, 1, 1, 1.0, 1.0, 1.0)]
    green = spark.createDataFrame(rows, "lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp, PULocationID int, DOLocationID int, passenger_count int, trip_distance double, tip_amount double, total_amount double")
    from farebox.session import work_path

    sent = r.publish_in_order(r.trip_messages(green, T0, T0 + dt.timedelta(days=31)), work_path(spark, "test_topic")).collect()
    first, second = (json.loads(m.value) for m in sent)
    assert first == {"lpep_pickup_datetime": "2024-10-01 00:00:00", "lpep_dropoff_datetime": "2024-10-01 00:04:00", "DOLocationID": 7,
                     "passenger_count": 2, "trip_distance": 1.5, "tip_amount": 0.25, "total_amount": 9.75}
    assert {k: second[k] for k in ("passenger_count", "trip_distance", "tip_amount", "total_amount")} == {"passenger_count": 0, "trip_distance": -1.0, "tip_amount": 0.0, "total_amount": 0.0}
    assert [m.key for m in sent] == [None, None]
