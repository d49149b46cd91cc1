"""Where trips come from and where they go: shares of the services, losses on the way to the
fact, and what new files change in published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.expressions import MONEY
from farebox.operators.partitioned import stored
from farebox.plans import dimensional as d
from farebox.session import work_path
from farebox.sources import tables


def monthly_service_share(pickups: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per month, borough and service, with the service's share of the borough's trips.

    ``pickups`` has one row (service, zone, pickup) for each trip.  Trips without a known zone or
    borough form a group of their own.  They are counted by zone before the zones are looked up.
    """
    month = F.date_trunc("month", "pickup").alias("pickup_month")
    by_zone = pickups.groupBy(month, "zone", "service").agg(F.count("*").alias("trips"))
    boroughs = zones.select(F.col("locationid").alias("zone"), "borough")
    trips = by_zone.join(boroughs, "zone", "left").groupBy("pickup_month", "borough", "service").agg(F.sum("trips").alias("trips"))
    return trips.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("pickup_month", "borough")))


def run_monthly_service_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of all four services."""
    zone = F.trim("PUlocationID")
    sources = [
        (tables.yellow, "yellow", "tpep_pickup_datetime", F.col("PULocationID")),
        (tables.green, "green", "lpep_pickup_datetime", F.col("PULocationID")),
        (tables.fhv, "fhv", "pickup_datetime", F.when(zone.rlike(r"^[+-]?\d+\z"), zone.try_cast("int"))),
        (tables.hvfhv, "fhvhv", "pickup_datetime", F.col("PULocationID")),
    ]
    pickups = None
    for read, service, time, place in sources:
        part = read(spark, tables_dir).select(F.lit(service).alias("service"), place.alias("zone"), F.col(time).alias("pickup"))
        pickups = part if pickups is None else pickups.unionAll(part)
    return monthly_service_share(pickups, tables.zones(spark, tables_dir))


#: DuckDB: shares over all rows of the four trip tables.
MONTHLY_SERVICE_SHARE_SQL = """
WITH p AS (
  SELECT 'yellow' service, PULocationID zone, tpep_pickup_datetime t FROM yellow_trips
  UNION ALL SELECT 'green', PULocationID, lpep_pickup_datetime FROM green_trips
  UNION ALL SELECT 'fhv', TRY_CAST(trim(PUlocationID) AS INTEGER), pickup_datetime FROM fhv_trips
  UNION ALL SELECT 'fhvhv', PULocationID, pickup_datetime FROM hvfhv_trips),
g AS (SELECT date_trunc('month', timezone('UTC', t)) pickup_month, borough, service, count(*) trips
      FROM p LEFT JOIN taxi_zones ON p.zone = locationid GROUP BY 1, 2, 3)
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_month, borough) AS "share" FROM g
"""


class LostTripsError(ValueError):
    """Trips are missing that no cleaning step accounts for."""


def trace_trip_losses(unioned: DataFrame, fact: DataFrame) -> DataFrame:
    """Per service and pickup month: raw trips, those that each cleaning step removed, and those stored.

    ``unioned`` holds the raw trips of all services (vendor_id, pickup_datetime,
    pickup_location_id, service_type, total_amount), those without a vendor included.  Fails if a
    month has trips that are neither removed nor stored.
    """
    month = F.date_trunc("month", "pickup_datetime").alias("pickup_month")
    no_vendor = F.col("vendor_id").isNull()
    # one row for each trip that should be stored, and one for each service, month and zone without a vendor
    keys = unioned.groupBy(*d.TRIP_KEY).agg(F.count("*").alias("n"), F.sum("total_amount").alias("amount"))
    raw = keys.groupBy("service_type", month).agg(
        F.sum("n").alias("raw_rows"),
        F.coalesce(F.sum(F.when(no_vendor, F.col("n"))), F.lit(0)).alias("without_vendor"),
        F.coalesce(F.sum(F.when(~no_vendor, F.col("n") - 1)), F.lit(0)).alias("repeats"),
        F.sum("amount").cast("decimal(28,3)").alias("raw_amount"),
    )
    kept = fact.groupBy("service_type", month).agg(F.count("*").alias("stored_trips"), F.sum("total_amount").alias("stored_amount"))
    both = raw.join(kept, ["service_type", "pickup_month"], "full").select(
        "service_type", "pickup_month",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("raw_rows", "without_vendor", "repeats", "stored_trips")],
        "raw_amount", F.coalesce("stored_amount", F.lit(0)).cast("decimal(28,3)").alias("stored_amount"),
    )
    # a row for each service and month
    traced = stored(both, work_path(fact.sparkSession, "trip_losses"))
    lost = traced.where("raw_rows <> without_vendor + repeats + stored_trips").count()
    if lost:
        raise LostTripsError(f"trips of {lost} services and months are neither removed nor stored")
    return traced


def run_trace_trip_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each cleaning step removes between the raw trips and a full build of the fact."""
    raw = None
    for read, service, prefix in ((tables.green, "Green", "lpep"), (tables.yellow, "Yellow", "tpep")):
        part = read(spark, tables_dir).select(
            F.col("VendorID").alias("vendor_id"), F.col(f"{prefix}_pickup_datetime").alias("pickup_datetime"),
            F.col("PULocationID").alias("pickup_location_id"), F.lit(service).alias("service_type"), F.col("total_amount").cast(MONEY).alias("total_amount"),
        )
        raw = part if raw is None else raw.unionAll(part)
    return trace_trip_losses(raw, d.fact(spark, tables_dir))


TRACE_TRIP_LOSSES_SQL = f"""
WITH r AS (
  SELECT 'Green' service_type, date_trunc('month', timezone('UTC', lpep_pickup_datetime)) pickup_month, VendorID v, CAST(total_amount AS DECIMAL(18,3)) a FROM green_trips
  UNION ALL SELECT 'Yellow', date_trunc('month', timezone('UTC', tpep_pickup_datetime)), VendorID, CAST(total_amount AS DECIMAL(18,3)) FROM yellow_trips),
raw AS (SELECT service_type, pickup_month, count(*) raw_rows, count(*) FILTER (v IS NULL) without_vendor, sum(a) raw_amount FROM r GROUP BY 1, 2),
f AS ({d.FACT_TRIPS_SQL}),
kept AS (SELECT service_type, date_trunc('month', timezone('UTC', pickup_datetime::TIMESTAMPTZ)) pickup_month, count(*) stored_trips, sum(total_amount) stored_amount FROM f GROUP BY 1, 2)
SELECT service_type, pickup_month, raw_rows, without_vendor, raw_rows - without_vendor - coalesce(stored_trips, 0) repeats, coalesce(stored_trips, 0) stored_trips,
       raw_amount, coalesce(stored_amount, 0) stored_amount
FROM raw LEFT JOIN kept USING (service_type, pickup_month)
"""


def revised_revenue(before: DataFrame, after: DataFrame) -> DataFrame:
    """Figures of the monthly revenue mart that are new or differ ``after`` more files were loaded."""
    key = ["pickup_zone", "revenue_month", "service_type"]

    def figures(mart: DataFrame, when: str) -> DataFrame:
        return mart.select(*key, F.col("total_monthly_trips").alias(f"trips_{when}"), F.col("revenue_monthly_total_amount").alias(f"revenue_{when}"))

    both = figures(after, "after").join(figures(before, "before"), key, "left")
    same = F.col("trips_before").eqNullSafe(F.col("trips_after")) & F.col("revenue_before").eqNullSafe(F.col("revenue_after"))
    change = F.when(F.col("trips_before").isNull(), "new").otherwise("revised")
    return both.where(~same).select(*key, change.alias("change"), "trips_before", "trips_after", "revenue_before", "revenue_after")


def run_list_revised_revenue(spark: SparkSession, tables_dir: str, month: str = "2024-12") -> DataFrame:
    """Published revenue figures that the files of ``month`` add or revise."""
    zones, payments = d.dim_zones(tables.zones(spark, tables_dir)), tables.payment_types(spark, tables_dir)
    file_month = F.regexp_extract("source_file", r"_(\d{4}-\d{2})\.", 1)

    def mart(files) -> DataFrame:
        green, yellow = tables.green(spark, tables_dir).where(files), tables.yellow(spark, tables_dir).where(files)
        trips = d.clean_trips(d.union_trips(d.stage_green(green), d.stage_yellow(yellow)), payments)
        return d.monthly_zone_revenue(d.fact_trips(trips, zones))

    return revised_revenue(mart(file_month < month), mart(file_month <= month))


def _list_revised_revenue_sql() -> str:
    earlier = later = d.MONTHLY_ZONE_REVENUE_SQL
    for service in ("green", "yellow"):
        seen = f"FROM (SELECT * FROM {service}_trips WHERE regexp_extract(source_file, '_([0-9]{{4}}-[0-9]{{2}})[.]', 1) @ '2024-12')"
        earlier = earlier.replace(f"FROM {service}_trips", seen.replace("@", "<"))
        later = later.replace(f"FROM {service}_trips", seen.replace("@", "<="))
    return f"""
WITH b AS ({earlier}), a AS ({later})
SELECT a.pickup_zone, a.revenue_month, a.service_type, CASE WHEN b.pickup_zone IS NULL THEN 'new' ELSE 'revised' END change,
       b.total_monthly_trips, a.total_monthly_trips, b.revenue_monthly_total_amount, a.revenue_monthly_total_amount
FROM a LEFT JOIN b ON a.pickup_zone = b.pickup_zone AND a.revenue_month = b.revenue_month AND a.service_type = b.service_type
WHERE b.total_monthly_trips IS DISTINCT FROM a.total_monthly_trips OR b.revenue_monthly_total_amount IS DISTINCT FROM a.revenue_monthly_total_amount
"""


LIST_REVISED_REVENUE_SQL = _list_revised_revenue_sql()
