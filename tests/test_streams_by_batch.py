"""Streams that get their messages in several batches: what each batch publishes and stores."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from farebox.session import work_path
from farebox.sources.streams import start_offsets
from farebox.streaming import live

T0 = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


class Log:
    """A topic's log that grows; the messages are made up."""

    def __init__(self, spark, topic):
        self.spark, self.topic, self.root, self.n = spark, topic, work_path(spark, "test_batches"), 0
        self.path = f"{self.root}/log"

    def add(self, *payloads, key="1", partition=0):
        rows = [(key.encode(), json.dumps(p).encode(), self.topic, partition, self.n + i, T0 + dt.timedelta(seconds=self.n + i)) for i, p in enumerate(payloads)]
        self.n += len(rows)
        self.spark.createDataFrame(rows, live.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def ride(minutes, zone=1):
    return {"PULocationID": zone, "total_amount": 1.0, "tpep_pickup_datetime": int((T0 + dt.timedelta(minutes=minutes)).timestamp() * 1000)}


def green(minutes, zone=1):
    return {"PULocationID": zone, "lpep_pickup_datetime": (T0 + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")}


def hour(text):
    return dt.datetime.fromisoformat(json.loads(text)["window_start"].replace("Z", "+00:00")).hour


def published(spark, root):
    """(hour of the window, trips) of the messages that each batch published."""
    rows = spark.read.parquet(f"{root}/topic").collect()
    batches = {}
    for r in rows:
        batches.setdefault(r.batch_id, []).append((hour(r.key), next(iter(json.loads(r.value).values()))))
    return [sorted(batches[b]) for b in sorted(batches)]


def test_windows_are_published_on_closing_and_on_each_correction(spark):
    log = Log(spark, "rides")
    tables = []
    for batch in ([10, 20, 50], [70], [30, 80], [40, 190], [5, 200]):
        log.add(*[ride(m) for m in batch])
        tables.append({r.window_start.hour: r.num_trips for r in live.run_windows(spark, live.HOURLY_ZONE_CORRECTIONS, "rides", log.path, log.root).collect()})
    # hour 0 closes with the ride at 1:10; those at 0:30 and 0:40 correct it; the one at 0:05 comes over an hour late
    assert published(spark, log.root) == [[(0, 3)], [(0, 4)], [(0, 5), (1, 2)]]
    assert tables == [{0: 3}, {0: 3, 1: 1}, {0: 4, 1: 2}, {0: 5, 1: 2, 3: 1}, {0: 5, 1: 2, 3: 2}]


def test_growing_counts_are_published_with_the_window_in_the_key(spark):
    log = Log(spark, "rides")
    for n in (2, 3):
        log.add(*[ride(1)] * n, key="7")
        table = live.run_windows(spark, live.KEY_COUNTS_WITH_GRACE, "rides", log.path, log.root)
    assert published(spark, log.root) == [[(0, 2)], [(0, 5)]]
    assert [(r.key, r["count"]) for r in table.collect()] == [("7", 5)]
    assert set(json.loads(spark.read.parquet(f"{log.root}/topic").first().key)) == {"window_start", "window_end", "key"}


def test_sessions_are_appended_as_they_close(spark):
    log = Log(spark, "green-trips")
    seen = []
    for batch in ([0, 5, 9], [13, 30], [31, 60]):
        log.add(*[green(m) for m in batch])
        seen.append(sorted((r.window_start.minute, r.window_end.minute, r.num_trips) for r in live.run_sessions(spark, live.ZONE_SESSIONS, "green-trips", log.path, log.root).collect()))
    assert seen == [[], [(0, 18, 4)], [(0, 18, 4), (30, 36, 2)]]


def test_progress_counts_the_late_rides_that_are_listed(spark):
    log = Log(spark, "rides")
    for batch in ([0.1, 5, 0.2], [6, 0.3, 0.4]):
        log.add(*[ride(m) for m in batch])
        listed, reported = live.late_arrivals(spark, live.ZONE_TEN_SECONDS, "rides", log.path, log.root)
        assert reported == {3: 1, 6: 2}[log.n]
    assert sorted(r.offset for r in listed.collect()) == [2, 4, 5]


def test_a_stream_at_intervals_takes_files_as_they_arrive(spark):
    log = Log(spark, "rides")
    log.add(ride(1))
    query = live.start_pass_through(spark, log.path, log.root, trigger={"processingTime": "1 second"})
    query.processAllAvailable()
    log.add(ride(2), ride(3))
    live.stop_cleanly(query)
    assert not query.isActive and spark.read.parquet(f"{log.root}/table").count() == 3


@pytest.mark.parametrize("start, first", [("earliest", {0: 0, 1: 0}), ("latest", {0: 4, 1: 6}), (T0 + dt.timedelta(seconds=2), {0: 2, 1: 4}), (T0 + dt.timedelta(seconds=5), {0: 4, 1: 5})])
def test_start_positions(spark, start, first):
    log = Log(spark, "rides")
    log.add(*[ride(1)] * 4)
    log.add(*[ride(1)] * 2, partition=1)
    assert dict(map(tuple, start_offsets(spark.read.parquet(log.path), start).collect())) == first


def test_a_resumed_reader_keeps_its_start(spark):
    log = Log(spark, "rides")
    log.add(ride(1), ride(2))
    read = lambda: live.run_to_end(live.start_pass_through(spark, log.path, log.root, "latest"))
    read()
    log.add(ride(3))
    log.add(ride(4), partition=5)
    read()
    assert sorted(r.offset for r in spark.read.schema("offset long").parquet(f"{log.root}/table").collect()) == [2, 3]


def test_recovery_keeps_the_windows_before_its_start(spark):
    log = Log(spark, "rides")
    log.add(*[ride(m) for m in (10, 70, 130, 190)])
    live.run_windows(spark, live.HOURLY_ZONE_REVENUE, "rides", log.path, log.root)
    log.add(*[ride(m) for m in (20, 75, 200, 250)])
    table = live.recover_windows(spark, live.HOURLY_ZONE_REVENUE, "rides", log.path, log.root, T0 + dt.timedelta(seconds=2))
    # hour 0 began earlier and stays; the others come from the messages since then, among which 1:15 is late
    assert {r.window_start.hour: r.num_trips for r in table.collect()} == {0: 1, 2: 1, 3: 2}
