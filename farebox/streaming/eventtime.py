"""Event-time rules with a per-message watermark, computed exactly and in parallel.

A stream processor that sees messages one at a time drops an event when, on its
arrival, its window has already closed: ``window_end (+ allowed lateness) <= W - delay``,
``W`` being the largest event time of the messages that arrived before it.  ``W`` is a
running maximum in arrival order.  Here it is computed without a single-task global
window: arrivals are cut into time buckets, each bucket's maximum is taken by an
aggregate, the prefix over the (few) bucket maxima gives every bucket its starting ``W``,
and a window per bucket finishes the job.  The same helper gives running sums (session
numbers) per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.partitioned import stored
from farebox.operators.windows import neighbours
from farebox.session import work_path
from farebox.streaming.decode import ARRIVAL_ORDER


def running_aggregate(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    out: str,
    how: str = "max",
    part: Sequence[str] = (),
    bucket_unit: str = "hour",
    inclusive: bool = False,
) -> DataFrame:
    """Add ``out`` = max or sum of ``value`` over the rows before (or up to, with
    ``inclusive``) each row in ``order`` within ``part``.  ``order[0]`` must be a timestamp;
    it is bucketed by ``bucket_unit`` so no task holds more than one bucket of a part."""
    agg = {"max": F.max, "sum": F.sum}[how]
    keyed = df.withColumn("_b", F.date_trunc(bucket_unit, F.col(order[0])))
    per_bucket = keyed.groupBy(*part, "_b").agg(agg(value).alias("_bv"))
    wb = Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(
        *[F.col(p).alias(f"_p{i}") for i, p in enumerate(part)], F.col("_b").alias("_bb"), agg("_bv").over(wb).alias("_before")
    )
    w = Window.partitionBy(*part, "_b").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    within = keyed.withColumn("_within", agg(value).over(w))
    cond = within["_b"] == before["_bb"]
    for i, p in enumerate(part):
        cond = cond & within[p].eqNullSafe(before[f"_p{i}"])
    joined = within.join(before, cond)
    if how == "max":
        combined = F.greatest(F.col("_before"), F.col("_within"))
    else:
        combined = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_within"), F.lit(0))
    return joined.select(*df.columns, combined.alias(out))


def with_arrival_watermark(
    events: DataFrame, event_time: str, delay_seconds: float, initial_max=None
) -> DataFrame:
    """Add ``watermark`` = (largest event time among earlier arrivals) - delay; NULL for
    the first arrival.  ``initial_max`` carries the largest event time of earlier
    micro-batches into this one, in microseconds since 1970."""
    # minute buckets of arrival time: one task holds at most a minute of the log
    w = running_aggregate(events, event_time, ARRIVAL_ORDER, "_w_max", how="max", bucket_unit="minute")
    if initial_max is not None:
        w = w.withColumn("_w_max", F.greatest(F.col("_w_max"), F.timestamp_micros(F.lit(initial_max))))
    return w.withColumn("watermark", F.col("_w_max") - F.make_dt_interval(secs=F.lit(delay_seconds))).drop(
        "_w_max"
    )


def late(window_end: Column, lateness_seconds: float = 0.0) -> Column:
    """True when the event's window (plus allowed lateness) closed before it arrived."""
    end = window_end + F.make_dt_interval(secs=F.lit(lateness_seconds)) if lateness_seconds else window_end
    return F.coalesce(end <= F.col("watermark"), F.lit(False))


def final_watermark(events: DataFrame, event_time: str, delay_seconds: float) -> Column | None:
    """Watermark after the whole log: largest event time minus the delay (a constant)."""
    latest = events.agg(F.unix_micros(F.max(event_time)).alias("m")).first()["m"]
    return None if latest is None else F.timestamp_micros(F.lit(latest - int(delay_seconds * 1e6)))


def tumbling_closed(
    events: DataFrame,
    event_time: str,
    size: str,
    keys: Sequence[str | Column],
    aggs: Sequence[Column],
    delay_seconds: float,
    lateness_seconds: float = 0.0,
    emit_open: bool = False,
) -> DataFrame:
    """Windowed aggregate as an append-mode stream emits it.

    Late events are dropped by the per-arrival watermark rule; windows still open when
    the log ends (end > final watermark) are withheld unless ``emit_open``.
    """
    win = F.window(event_time, size)
    framed = events.withColumn("_win", win)
    flagged = with_arrival_watermark(framed, event_time, delay_seconds)
    kept = flagged.filter(~late(F.col("_win.end"), lateness_seconds))
    out = kept.groupBy(F.col("_win.start").alias("window_start"), F.col("_win.end").alias("window_end"), *keys).agg(
        *aggs
    )
    if not emit_open:
        closing = final_watermark(events, event_time, delay_seconds)
        if closing is None:
            return out.limit(0)
        out = out.filter(F.col("window_end") <= closing)
    return out


def late_events(events: DataFrame, event_time: str, size: str, delay_seconds: float) -> DataFrame:
    """The events a windowed aggregate would discard, with the watermark they met."""
    framed = events.withColumn("_win", F.window(event_time, size))
    flagged = with_arrival_watermark(framed, event_time, delay_seconds)
    return flagged.filter(late(F.col("_win.end"))).drop("_win")


def sessions_closed(
    events: DataFrame, event_time: str, gap_seconds: int, key: str | Sequence[str], delay_seconds: float
) -> DataFrame:
    """Per-key sessions (events at most ``gap`` apart share one) as append mode emits them.

    An event is dropped when its own session window (time + gap) had closed on arrival.
    Session boundaries come from each event's predecessor in its key (bucketed
    neighbour window) and session numbers from a bucketed running sum, so a hot key is
    spread over its time buckets.  Several key columns are carried as one struct key.
    """
    if not isinstance(key, str):
        keys = list(key)
        packed = events.withColumn("_key", F.struct(*keys))
        out = sessions_closed(packed, event_time, gap_seconds, "_key", delay_seconds)
        return out.select("window_start", "window_end", *[F.col("_key")[k].alias(k) for k in keys], "num_trips")
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    flagged = with_arrival_watermark(events.select(key, event_time, *ARRIVAL_ORDER), event_time, delay_seconds)
    kept = flagged.filter(~late(F.col(event_time) + gap)).select(key, event_time)
    # stored, as every step below reads them
    kept = stored(kept, work_path(events.sparkSession, "streams", "session_events"))
    times = kept.select(key, event_time).distinct()
    with_prev = neighbours(times, key, event_time, "_prev", "_next")
    starts = with_prev.withColumn(
        "_start",
        F.when(F.col("_prev").isNull() | (F.col(event_time) - F.col("_prev") > gap), 1).otherwise(0),
    )
    numbered = running_aggregate(
        starts, "_start", [event_time], "_session", how="sum", part=[key], bucket_unit="hour", inclusive=True
    ).select(F.col(key).alias("_k"), F.col(event_time).alias("_t"), "_session")
    numbered = kept.join(
        numbered, kept[key].eqNullSafe(numbered["_k"]) & (kept[event_time] == numbered["_t"])
    )
    out = numbered.groupBy(key, "_session").agg(
        F.min(event_time).alias("window_start"),
        (F.max(event_time) + gap).alias("window_end"),
        F.count("*").alias("num_trips"),
    )
    closing = final_watermark(events, event_time, delay_seconds)
    if closing is None:
        return out.limit(0).drop("_session")
    return out.filter(F.col("window_end") <= closing).select("window_start", "window_end", key, "num_trips")
