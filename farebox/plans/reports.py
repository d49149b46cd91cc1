"""Batch reports over the raw trip tables: profiles, daily and hourly revenue, rankings,
zone lookups and top-k questions.

Every report aggregates before it joins a lookup where the semantics allow (the zone
lookup then meets one row per zone instead of one per trip), leaves broadcasts
of lookups to Spark and uses ``TakeOrderedAndProject`` for top-k.  Date filters are written as
timestamp ranges on the stored column so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.expressions import base_code, concat_labels, duration_seconds, round_half_up
from farebox.operators.partitioned import stored
from farebox.operators.windows import neighbours, rank_desc, top_k
from farebox.session import work_path
from farebox.sources import tables


def _day_range(col: str, first: dt.date, last: dt.date):
    """``first <= UTC date(col) <= last`` as a pushable timestamp range."""
    lo = dt.datetime.combine(first, dt.time(tzinfo=dt.timezone.utc))
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(tzinfo=dt.timezone.utc))
    return (F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi))


def _zone_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.zones(spark, tables_dir)


# --- yellow profiles ---------------------------------------------------------------------


def trip_profile(yellow: DataFrame) -> DataFrame:
    """First and last pickup date, share of rows paid by card and total tips."""
    return yellow.agg(
        F.min(F.to_date("tpep_pickup_datetime")).alias("first_date"),
        F.max(F.to_date("tpep_pickup_datetime")).alias("last_date"),
        F.try_divide(F.count_if(F.col("payment_type") == 1), F.count("*")).cast("double").alias("card_share"),
        F.sum("tip_amount").alias("total_tips"),
    )


TRIP_PROFILE_SQL = """
SELECT min(CAST(tpep_pickup_datetime AS DATE)) first_date, max(CAST(tpep_pickup_datetime AS DATE)) last_date,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE payment_type = 1) / count(*) END card_share,
       sum(tip_amount) total_tips
FROM yellow_trips
"""


def run_trip_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_profile(tables.yellow(spark, tables_dir))


def daily_zone_max(yellow: DataFrame) -> DataFrame:
    """Per drop-off day and zone: trips, largest total, largest passenger count."""
    return yellow.groupBy(
        F.to_date("tpep_dropoff_datetime").alias("day"), "DOLocationID"
    ).agg(
        F.count("*").alias("count"),
        F.max("total_amount").alias("total_amount"),
        F.max("passenger_count").alias("passenger_count"),
    )


DAILY_ZONE_MAX_SQL = """
SELECT CAST(tpep_dropoff_datetime AS DATE) AS day, DOLocationID, count(*) AS count,
       max(total_amount) AS total_amount, max(passenger_count) AS passenger_count
FROM yellow_trips GROUP BY 1, 2
"""


def run_daily_zone_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_zone_max(tables.yellow(spark, tables_dir))


def max_trip_hours(yellow: DataFrame) -> DataFrame:
    """Longest positive trip in hours, rounded half up to two decimals."""
    secs = duration_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return yellow.filter(F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")).agg(
        round_half_up(F.max(secs) / F.lit(3600.0), 2).alias("max_trip_time_hrs")
    )


MAX_TRIP_HOURS_SQL = """
SELECT round(CAST(max(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 3600.0 AS DECIMAL(38,10)), 2)::DOUBLE
       AS max_trip_time_hrs
FROM yellow_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime
"""


def run_max_trip_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_trip_hours(tables.yellow(spark, tables_dir))


def daily_trip_summary(yellow: DataFrame) -> DataFrame:
    """Trips and mean total per pickup day, busiest day first."""
    return (
        yellow.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
        .agg(F.count("*").alias("trip_count"), F.avg("total_amount").alias("avg_total_amount"))
        .orderBy(F.desc("trip_count"), F.asc("pickup_date"))
    )


DAILY_TRIP_SUMMARY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) pickup_date, count(*) trip_count, avg(total_amount) avg_total_amount
FROM yellow_trips GROUP BY 1 ORDER BY trip_count DESC, pickup_date
"""


def run_daily_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_trip_summary(tables.yellow(spark, tables_dir))


def running_and_moving_daily_revenue(yellow: DataFrame) -> DataFrame:
    """Daily revenue with a running total and a seven-row moving average.

    The window runs over the per-day aggregate (one row per date present), which is
    bounded by the calendar, not by the trip count.
    """
    daily = yellow.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.sum("total_amount").alias("daily_revenue")
    )
    w = Window.orderBy("pickup_date")
    return daily.select(
        "pickup_date",
        "daily_revenue",
        F.sum("daily_revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_revenue"),
        F.avg("daily_revenue").over(w.rowsBetween(-6, 0)).alias("moving_avg_7"),
    )


RUNNING_AND_MOVING_DAILY_REVENUE_SQL = """
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) pickup_date, sum(total_amount) daily_revenue
           FROM yellow_trips GROUP BY 1)
SELECT pickup_date, daily_revenue,
       sum(daily_revenue) OVER (ORDER BY pickup_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) running_revenue,
       avg(daily_revenue) OVER (ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) moving_avg_7
FROM d
"""


def run_running_and_moving_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_and_moving_daily_revenue(tables.yellow(spark, tables_dir))


def source_freshness(yellow: DataFrame, now: dt.datetime, warn_hours: int = 24, error_hours: int = 48) -> DataFrame:
    """Age of the newest pickup against ``now``: 'error' beyond 48 h, 'warn' beyond 24 h, else 'pass', also without any pickup."""
    latest = yellow.agg(F.max("tpep_pickup_datetime").alias("max_loaded_at"))
    age = (F.lit(now).cast("timestamp").cast("long") - F.unix_timestamp("max_loaded_at")).cast("long")
    return latest.select(
        "max_loaded_at",
        age.alias("age_seconds"),
        F.when(age > error_hours * 3600, "error").when(age > warn_hours * 3600, "warn").otherwise("pass").alias(
            "status"
        ),
    )


FRESHNESS_NOW = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)

SOURCE_FRESHNESS_SQL = """
WITH m AS (SELECT max(tpep_pickup_datetime) max_loaded_at FROM yellow_trips)
SELECT max_loaded_at,
       CAST(epoch(TIMESTAMPTZ '2025-01-02 00:00:00+00') - epoch(max_loaded_at) AS BIGINT) age_seconds,
       CASE WHEN epoch(TIMESTAMPTZ '2025-01-02 00:00:00+00') - epoch(max_loaded_at) > 48*3600 THEN 'error'
            WHEN epoch(TIMESTAMPTZ '2025-01-02 00:00:00+00') - epoch(max_loaded_at) > 24*3600 THEN 'warn'
            ELSE 'pass' END status
FROM m
"""


def run_source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_freshness(tables.yellow(spark, tables_dir), FRESHNESS_NOW)


def distinct_vendors_in_range(yellow: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct vendor codes (NULL included) among pickups in an inclusive date range."""
    return yellow.filter(_day_range("tpep_pickup_datetime", first, last)).select("VendorID").distinct()


DISTINCT_VENDORS_IN_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
"""


def run_distinct_vendors_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_vendors_in_range(tables.yellow(spark, tables_dir), dt.date(2024, 3, 1), dt.date(2024, 3, 15))


def approx_distinct_pickup_zones(yellow: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct pickup zones per month (mergeable sketches, so
    the aggregate pre-reduces on the map side)."""
    return yellow.groupBy(F.date_trunc("month", "tpep_pickup_datetime").alias("pickup_month")).agg(
        F.approx_count_distinct("PULocationID", rsd).alias("distinct_zones")
    )


def run_approx_distinct_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_pickup_zones(tables.yellow(spark, tables_dir))


# --- zone lookups --------------------------------------------------------------------


def trip_route_labels(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with 'borough / zone' labels for pickup and drop-off; unmatched IDs drop out."""
    z = zones.select("locationid", concat_labels(["borough", "zone"], " / ").alias("label"))
    pu = z.select(F.col("locationid").alias("_pu"), F.col("label").alias("pickup_loc"))
    do = z.select(F.col("locationid").alias("_do"), F.col("label").alias("dropoff_loc"))
    out = yellow.join(pu, yellow["PULocationID"] == pu["_pu"]).join(do, yellow["DOLocationID"] == do["_do"])
    return out.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount", "pickup_loc", "dropoff_loc")


TRIP_ROUTE_LABELS_SQL = """
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.total_amount,
       coalesce(a.borough, '') || ' / ' || coalesce(a.zone, '') pickup_loc,
       coalesce(b.borough, '') || ' / ' || coalesce(b.zone, '') dropoff_loc
FROM yellow_trips t, taxi_zones a, taxi_zones b
WHERE t.PULocationID = a.locationid AND t.DOLocationID = b.locationid
"""


def run_trip_route_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_route_labels(tables.yellow(spark, tables_dir), tables.zones(spark, tables_dir))


def trips_with_unknown_zones(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips whose pickup or drop-off ID is NOT IN the lookup, with SQL's NULL rules.

    ``x NOT IN (list)`` is NULL when ``x`` is NULL or the list holds a NULL, so a NULL trip
    ID never qualifies and a NULL lookup ID empties the result.  Planned as two checked
    broadcast lookups instead of a null-aware anti join under OR (a nested loop).
    """
    ids = zones.select("locationid")
    if ids.filter(F.col("locationid").isNull()).limit(1).count():
        return yellow.select("tpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount").limit(0)
    known = ids.distinct()
    pu = known.select(F.col("locationid").alias("_pu"))
    do = known.select(F.col("locationid").alias("_do"))
    out = yellow.join(pu, yellow["PULocationID"] == pu["_pu"], "left").join(
        do, yellow["DOLocationID"] == do["_do"], "left"
    )
    unknown_pu = F.col("PULocationID").isNotNull() & F.col("_pu").isNull()
    unknown_do = F.col("DOLocationID").isNotNull() & F.col("_do").isNull()
    return out.filter(unknown_pu | unknown_do).select(
        "tpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount"
    )


TRIPS_WITH_UNKNOWN_ZONES_SQL = """
SELECT tpep_pickup_datetime, PULocationID, DOLocationID, total_amount FROM yellow_trips
WHERE PULocationID NOT IN (SELECT locationid FROM taxi_zones)
   OR DOLocationID NOT IN (SELECT locationid FROM taxi_zones)
"""


def run_trips_with_unknown_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_with_unknown_zones(tables.yellow(spark, tables_dir), tables.zones(spark, tables_dir))


def zones_without_trips(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Every zone with its pickup count (0 when none); trips are counted per zone first."""
    counts = yellow.groupBy("PULocationID").agg(F.count("*").alias("trip_count"))
    z = zones.select("locationid", "zone")
    out = counts.join(z, counts["PULocationID"] == z["locationid"], "right")
    return out.select("locationid", "zone", F.coalesce(F.col("trip_count"), F.lit(0)).alias("trip_count"))


ZONES_WITHOUT_TRIPS_SQL = """
SELECT z.locationid, z.zone, count(t.PULocationID) trip_count
FROM yellow_trips t RIGHT JOIN taxi_zones z ON t.PULocationID = z.locationid
GROUP BY z.locationid, z.zone
"""


def run_zones_without_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones_without_trips(tables.yellow(spark, tables_dir), tables.zones(spark, tables_dir))


def rarest_pickup_zones(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone names by ascending pickup count (zones without trips absent)."""
    per_id = yellow.groupBy("PULocationID").agg(F.count("*").alias("n"))
    z = zones.select("locationid", "zone")
    named = per_id.join(z, per_id["PULocationID"] == z["locationid"])
    return (
        named.groupBy(F.col("zone").alias("Zone"))
        .agg(F.sum("n").cast("long").alias("zfreq"))
        .orderBy(F.asc("zfreq"), F.asc("Zone"))
    )


RAREST_PICKUP_ZONES_SQL = """
SELECT z.zone AS Zone, count(*) zfreq FROM yellow_trips t JOIN taxi_zones z ON t.PULocationID = z.locationid
GROUP BY z.zone ORDER BY zfreq, Zone
"""


def run_rarest_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rarest_pickup_zones(tables.yellow(spark, tables_dir), tables.zones(spark, tables_dir))


# --- green ---------------------------------------------------------------------------


def longest_trip_under(green: DataFrame, limit_miles: float = 100.0) -> DataFrame:
    """Pickup of the longest trip shorter than ``limit_miles`` (ties: earliest pickup)."""
    best = top_k(
        green.filter(F.col("trip_distance") < limit_miles),
        1,
        F.desc("trip_distance"),
        F.asc("lpep_pickup_datetime"),
    )
    return best.select(
        "lpep_pickup_datetime", "trip_distance", F.to_date("lpep_pickup_datetime").alias("pickup_date")
    )


LONGEST_TRIP_DAY_UNDER_100MI_SQL = """
SELECT lpep_pickup_datetime, trip_distance, CAST(lpep_pickup_datetime AS DATE) pickup_date
FROM green_trips WHERE trip_distance < 100 ORDER BY trip_distance DESC, lpep_pickup_datetime LIMIT 1
"""


def run_longest_trip_day_under_100mi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_trip_under(tables.green(spark, tables_dir))


def rank_fares_by_zone(green: DataFrame) -> DataFrame:
    """Row number, rank and dense rank of total amount (descending) per pickup zone."""
    return rank_desc(
        green.select("PULocationID", "lpep_pickup_datetime", "total_amount"), "PULocationID", "total_amount"
    )


RANK_FARES_BY_ZONE_SQL = """
SELECT PULocationID, lpep_pickup_datetime, total_amount,
       rank() OVER (PARTITION BY PULocationID ORDER BY total_amount DESC) rnk,
       dense_rank() OVER (PARTITION BY PULocationID ORDER BY total_amount DESC) dense_rnk
FROM green_trips
"""


def run_rank_fares_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_fares_by_zone(tables.green(spark, tables_dir))


def pickup_gaps_by_zone(green: DataFrame) -> DataFrame:
    """Previous and next pickup time in the same pickup zone."""
    return neighbours(
        green.select("PULocationID", "lpep_pickup_datetime"),
        "PULocationID",
        "lpep_pickup_datetime",
        "prev_pickup",
        "next_pickup",
    )


PICKUP_GAPS_BY_ZONE_SQL = """
SELECT PULocationID, lpep_pickup_datetime,
       lag(lpep_pickup_datetime) OVER (PARTITION BY PULocationID ORDER BY lpep_pickup_datetime) prev_pickup,
       lead(lpep_pickup_datetime) OVER (PARTITION BY PULocationID ORDER BY lpep_pickup_datetime) next_pickup
FROM green_trips
"""


def run_pickup_gaps_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pickup_gaps_by_zone(tables.green(spark, tables_dir))


def top_revenue_zone(green: DataFrame, zones: DataFrame, day: dt.date) -> DataFrame:
    """Zone name with the most revenue on ``day`` (ties: smallest name)."""
    trips = green.filter(_day_range("lpep_pickup_datetime", day, day))
    per_id = trips.groupBy("PULocationID").agg(F.sum("total_amount").alias("s"))
    z = zones.select("locationid", "zone")
    named = per_id.join(z, per_id["PULocationID"] == z["locationid"]).groupBy("zone").agg(
        F.sum("s").alias("total_amount")
    )
    return top_k(named, 1, F.desc("total_amount"), F.asc("zone"))


TOP_REVENUE_ZONE_SQL = """
SELECT z.zone, sum(t.total_amount) total_amount FROM green_trips t JOIN taxi_zones z ON t.PULocationID = z.locationid
WHERE CAST(t.lpep_pickup_datetime AS DATE) = DATE '2024-11-18'
GROUP BY z.zone ORDER BY total_amount DESC, z.zone LIMIT 1
"""


def run_top_revenue_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_revenue_zone(tables.green(spark, tables_dir), tables.zones(spark, tables_dir), dt.date(2024, 11, 18))


def top_tip_destination(green: DataFrame, zones: DataFrame, origin: str) -> DataFrame:
    """Drop-off zone name with the largest single tip among trips from zone name ``origin``."""
    z = zones.select("locationid", "zone")
    origin_ids = z.filter(F.col("zone") == origin).select(F.col("locationid").alias("_o"))
    trips = green.join(origin_ids, green["PULocationID"] == origin_ids["_o"], "left_semi")
    per_do = trips.groupBy("DOLocationID").agg(F.max("tip_amount").alias("m"))
    named = per_do.join(z, per_do["DOLocationID"] == z["locationid"]).groupBy("zone").agg(F.max("m").alias("max_tip"))
    return top_k(named, 1, F.desc_nulls_last("max_tip"), F.asc("zone"))


TOP_TIP_DESTINATION_SQL = """
SELECT d.zone, max(t.tip_amount) max_tip FROM green_trips t
JOIN taxi_zones p ON t.PULocationID = p.locationid JOIN taxi_zones d ON t.DOLocationID = d.locationid
WHERE p.zone = (SELECT zone FROM taxi_zones WHERE locationid = 132)
GROUP BY d.zone ORDER BY max_tip DESC NULLS LAST, d.zone LIMIT 1
"""


def run_top_tip_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    zones = tables.zones(spark, tables_dir)
    origin = zones.filter(F.col("locationid") == 132).select("zone").first()["zone"]
    return top_tip_destination(tables.green(spark, tables_dir), zones, origin)


def hourly_zone_revenue(trips: DataFrame, pickup_col: str, since: dt.datetime) -> DataFrame:
    """Revenue and trips per pickup hour and zone from ``since`` on."""
    return (
        trips.filter(F.col(pickup_col) >= F.lit(since))
        .groupBy(F.date_trunc("hour", pickup_col).alias("hour"), F.col("PULocationID").alias("zone"))
        .agg(F.sum("total_amount").alias("amount"), F.count("*").alias("number_records"))
    )


HOURLY_SINCE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

HOURLY_ZONE_REVENUE_SQL = """
SELECT date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS zone, sum(total_amount) amount,
       count(*) number_records
FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMPTZ '2024-01-01 00:00:00+00' GROUP BY 1, 2
"""


def run_hourly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green service, from 2024-01-01."""
    return hourly_zone_revenue(tables.green(spark, tables_dir), "lpep_pickup_datetime", HOURLY_SINCE)


def join_services_hourly(green_hourly: DataFrame, yellow_hourly: DataFrame) -> DataFrame:
    """Green and yellow hourly results side by side."""
    g, y = (
        hourly.withColumnsRenamed({"amount": f"{service}_amount", "number_records": f"{service}_number_records"})
        for service, hourly in (("green", green_hourly), ("yellow", yellow_hourly))
    )
    return g.join(y, ["hour", "zone"], "full")


def name_hourly_zones(joined: DataFrame, zones: DataFrame) -> DataFrame:
    """The joined hourly results of known zones, with the lookup's columns."""
    z = zones.select(
        F.col("locationid").alias("LocationID"), F.col("borough").alias("Borough"), F.col("zone").alias("Zone"), "service_zone"
    )
    joined = joined.withColumnRenamed("zone", "_zone")
    return joined.join(z, joined["_zone"] == z["LocationID"]).select(
        "hour", "green_amount", "green_number_records", "yellow_amount", "yellow_number_records", *z.columns
    )


COMPARE_SERVICES_HOURLY_SQL = """
WITH g AS (SELECT date_trunc('hour', lpep_pickup_datetime) AS "hour", PULocationID AS zone, sum(total_amount) amount,
                  count(*) n FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMPTZ '2024-01-01 00:00:00+00' GROUP BY 1, 2),
     y AS (SELECT date_trunc('hour', tpep_pickup_datetime) AS "hour", PULocationID AS zone, sum(total_amount) amount,
                  count(*) n FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2024-01-01 00:00:00+00' GROUP BY 1, 2),
     j AS (SELECT coalesce(g.hour, y.hour) AS "hour", coalesce(g.zone, y.zone) zone, g.amount green_amount,
                  g.n green_number_records, y.amount yellow_amount, y.n yellow_number_records
           FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone)
SELECT j.hour, green_amount, green_number_records, yellow_amount, yellow_number_records,
       z.locationid LocationID, z.borough Borough, z.zone Zone, z.service_zone
FROM j JOIN taxi_zones z ON j.zone = z.locationid
"""


def run_compare_services_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the joined hourly result (cutting the lineage) before the zone join."""
    g = hourly_zone_revenue(tables.green(spark, tables_dir), "lpep_pickup_datetime", HOURLY_SINCE)
    y = hourly_zone_revenue(tables.yellow(spark, tables_dir), "tpep_pickup_datetime", HOURLY_SINCE)
    joined = stored(join_services_hourly(g, y), work_path(spark, "revenue_hourly_joined"))
    return name_hourly_zones(joined, tables.zones(spark, tables_dir))


# --- for-hire ------------------------------------------------------------------------


def base_code_labels(fhv: DataFrame) -> DataFrame:
    """Each distinct non-NULL dispatching base with its short label."""
    bases = fhv.select("dispatching_base_num").filter(F.col("dispatching_base_num").isNotNull()).distinct()
    return bases.select("dispatching_base_num", base_code("dispatching_base_num").alias("base_id"))


BASE_CODE_LABELS_SQL = """
WITH b AS (SELECT DISTINCT dispatching_base_num,
                  CASE WHEN regexp_full_match(substr(dispatching_base_num, 2), '[0-9]{1,18}')
                       THEN CAST(substr(dispatching_base_num, 2) AS BIGINT) END n
           FROM fhv_trips WHERE dispatching_base_num IS NOT NULL)
SELECT dispatching_base_num,
       CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END || printf('%03x', n) base_id
FROM b
"""


def run_base_code_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base_code_labels(tables.fhv(spark, tables_dir))


def duration_vs_zone_p90(fhv: DataFrame) -> DataFrame:
    """Each trip's duration beside its pickup zone's exact continuous 90th percentile.

    ``percentile`` keeps a value->count map per zone and merges partial maps, so a hot
    zone (the NULL zone holds most dispatches) is pre-reduced on every task.  The per-zone
    result is stored first: Spark then knows its size and, as it is small, sends it to the
    trips instead of shuffling them (NULL zone is its own group, hence the null-safe join).
    """
    trips = fhv.select(
        "PUlocationID",
        duration_seconds("pickup_datetime", "dropOff_datetime").cast("long").alias("trip_duration"),
    )
    p90 = trips.groupBy("PUlocationID").agg(F.percentile("trip_duration", 0.9).alias("trip_duration_p90"))
    p90 = stored(p90.withColumnRenamed("PUlocationID", "_zone"), work_path(fhv.sparkSession, "zone_duration_p90"))
    out = trips.join(p90, trips["PUlocationID"].eqNullSafe(p90["_zone"]), "left")
    return out.select("PUlocationID", "trip_duration", "trip_duration_p90")


DURATION_VS_ZONE_P90_SQL = """
WITH t AS (SELECT PUlocationID, CAST(epoch(dropOff_datetime) - epoch(pickup_datetime) AS BIGINT) trip_duration FROM fhv_trips)
SELECT PUlocationID, trip_duration,
       quantile_cont(trip_duration, 0.9) OVER (PARTITION BY PUlocationID) trip_duration_p90
FROM t
"""


def run_duration_vs_zone_p90(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_vs_zone_p90(tables.fhv(spark, tables_dir))


def approx_zone_duration_p90(fhv: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 90th percentile duration per pickup zone (rank error <= 1/accuracy)."""
    trips = fhv.select(
        "PUlocationID", duration_seconds("pickup_datetime", "dropOff_datetime").cast("long").alias("d")
    ).filter(F.col("d").isNotNull())
    return trips.groupBy("PUlocationID").agg(F.percentile_approx("d", 0.9, accuracy).cast("long").alias("p90_duration"))


def run_approx_zone_duration_p90(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_zone_duration_p90(tables.fhv(spark, tables_dir))


def top_routes(hv: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent 'pickup / dropoff' zone-name pairs; pairs with a missing
    name form one NULL group.  Trips are counted per ID pair before the name lookup."""
    per_pair = hv.groupBy("PULocationID", "DOLocationID").agg(F.count("*").alias("n"))
    z = zones.select("locationid", "zone")
    pu = z.select(F.col("locationid").alias("_pu"), F.col("zone").alias("_pz"))
    do = z.select(F.col("locationid").alias("_do"), F.col("zone").alias("_dz"))
    named = per_pair.join(pu, per_pair["PULocationID"] == pu["_pu"], "left").join(
        do, per_pair["DOLocationID"] == do["_do"], "left"
    )
    pairs = named.groupBy(F.concat(F.col("_pz"), F.lit(" / "), F.col("_dz")).alias("pu_do_pair")).agg(
        F.sum("n").cast("long").alias("count")
    )
    return top_k(pairs, k, F.desc("count"), F.asc_nulls_first("pu_do_pair"))


TOP_ROUTES_SQL = """
SELECT p.zone || ' / ' || d.zone pu_do_pair, count(*) count FROM hvfhv_trips t
LEFT JOIN taxi_zones p ON t.PULocationID = p.locationid LEFT JOIN taxi_zones d ON t.DOLocationID = d.locationid
GROUP BY 1 ORDER BY count DESC, pu_do_pair NULLS FIRST LIMIT 5
"""


def run_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_routes(tables.hvfhv(spark, tables_dir), tables.zones(spark, tables_dir))


def longest_trips_by_day(hv: DataFrame, k: int = 10) -> DataFrame:
    """Days ranked by their longest trip in minutes (double), top ``k``."""
    minutes = duration_seconds("pickup_datetime", "dropoff_datetime") / F.lit(60.0)
    per_day = hv.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(F.max(minutes).alias("duration"))
    return top_k(per_day, k, F.desc("duration"), F.asc("pickup_date"))


LONGEST_TRIPS_BY_DAY_SQL = """
SELECT CAST(pickup_datetime AS DATE) pickup_date, max((epoch(dropoff_datetime) - epoch(pickup_datetime)) / 60.0) duration
FROM hvfhv_trips GROUP BY 1 ORDER BY duration DESC, pickup_date LIMIT 10
"""


def run_longest_trips_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_trips_by_day(tables.hvfhv(spark, tables_dir))


def trips_on_date(hv: DataFrame, day: dt.date) -> DataFrame:
    """Trips picked up on one calendar day (0 when none)."""
    return hv.filter(_day_range("pickup_datetime", day, day)).agg(F.count("*").alias("trip_count"))


TRIPS_ON_DATE_SQL = """
SELECT count(*) trip_count FROM hvfhv_trips WHERE CAST(pickup_datetime AS DATE) = DATE '2024-02-15'
"""


def run_trips_on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_on_date(tables.hvfhv(spark, tables_dir), dt.date(2024, 2, 15))


def top_dispatching_bases(hv: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` bases with the most trips (ties: base ascending)."""
    per_base = hv.groupBy("dispatching_base_num").agg(F.count("*").alias("count"))
    return top_k(per_base, k, F.desc("count"), F.asc("dispatching_base_num"))


TOP_DISPATCHING_BASES_SQL = """
SELECT dispatching_base_num, count(*) count FROM hvfhv_trips GROUP BY 1 ORDER BY count DESC, dispatching_base_num LIMIT 5
"""


def run_top_dispatching_bases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_dispatching_bases(tables.hvfhv(spark, tables_dir))


# --- raw revenue report ----------------------------------------------------------------


def union_common(frames: dict[str, DataFrame], tag: str) -> DataFrame:
    """Keep the columns all frames share (in the first frame's order), tag each frame's
    rows with its name, then union by name."""
    names = list(frames)
    first = frames[names[0]]
    common = [c for c in first.columns if all(c in frames[n].columns for n in names[1:])]
    out = None
    for name in names:
        part = frames[name].select(*common).withColumn(tag, F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out


RAW_MONEY = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
)


def monthly_revenue_raw(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Revenue per pickup zone ID, month and service over raw rows (no cleaning)."""
    g = green.withColumnsRenamed({"lpep_pickup_datetime": "pickup_datetime", "lpep_dropoff_datetime": "dropoff_datetime"})
    y = yellow.withColumnsRenamed({"tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime"})
    trips = union_common({"green": g, "yellow": y}, "service_type")
    names = {"fare_amount": "revenue_monthly_fare"}
    return trips.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        F.date_trunc("month", "pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        *[F.sum(c).alias(names.get(c, f"revenue_monthly_{c}")) for c in RAW_MONEY],
        F.avg("passenger_count").alias("avg_montly_passenger_count"),
        F.avg("trip_distance").alias("avg_montly_trip_distance"),
    )


MONTHLY_REVENUE_RAW_SQL = """
WITH t AS (
  SELECT PULocationID, lpep_pickup_datetime pickup_datetime, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, passenger_count, trip_distance, 'green' service_type
  FROM green_trips
  UNION ALL
  SELECT PULocationID, tpep_pickup_datetime, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, passenger_count, trip_distance, 'yellow'
  FROM yellow_trips)
SELECT PULocationID revenue_zone, date_trunc('month', pickup_datetime) revenue_month, service_type,
       sum(fare_amount), sum(extra), sum(mta_tax), sum(tip_amount), sum(tolls_amount), sum(improvement_surcharge),
       sum(total_amount), sum(congestion_surcharge), avg(passenger_count), avg(trip_distance)
FROM t GROUP BY 1, 2, 3
"""


def revenue_report_job(spark: SparkSession, green_path: str, yellow_path: str, output_path: str) -> DataFrame:
    """Batch job: read raw green and yellow Parquet, write the report as Parquet
    (overwriting) and return what was written."""
    report = monthly_revenue_raw(spark.read.parquet(green_path), spark.read.parquet(yellow_path))
    report.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def run_monthly_revenue_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    from farebox.session import configure, work_path

    configure(spark)
    return revenue_report_job(
        spark,
        tables.table_path(tables_dir, "green_trips"),
        tables.table_path(tables_dir, "yellow_trips"),
        work_path(spark, "revenue_report"),
    )
