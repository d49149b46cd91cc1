"""The interval pipeline as a scheduler runs it: each run loads the trip files of its dates,
restages the trips picked up on them and refreshes their rows of the daily payment report.

A run sees only the files loaded so far, so a trip filed in a later month's file is missing until
its pickup month is run again.  Files loaded twice change nothing, as staging keeps each trip once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.partitioned import PART, month_of, month_within
from farebox.plans import ingestion
from farebox.session import configure, work_path
from farebox.sources import tables

#: Raw columns that staging reads, under the names that the trip files give them.
STAGED_COLUMNS = ("VendorID", "PULocationID", "DOLocationID", "fare_amount", "payment_type")
#: What is read of the raw table; each service's files lack the other's times.
RAW_SCHEMA = (
    "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp, "
    "vendor_id int, pu_location_id int, do_location_id int, fare_amount double, payment_type int, taxi_type string, pickup_month string"
)


def month_intervals(start: dt.date, end: dt.date) -> Iterator[tuple[dt.date, dt.date]]:
    """``[start, end)`` cut where months begin."""
    while start < end:
        following = min(end, (start.replace(day=1) + dt.timedelta(days=31)).replace(day=1))
        yield start, following
        start = following


def loaded_trips(raw: DataFrame, service: str, prefix: str) -> DataFrame:
    """The raw table's rows of one service, as staging reads them."""
    times = [f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"]
    return raw.where(F.col("taxi_type") == service).select(*times, *[F.col(ingestion.snake_case(c)).alias(c) for c in STAGED_COLUMNS])


def run_interval(spark: SparkSession, tables_dir: str, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """One run for the dates ``[start, end)``; returns the whole report.

    Below ``root`` lie the raw table, the staged trips and the report, all partitioned by month, so
    that a run reads no trips of other months.  A run without a file for one of its months fails
    before it changes anything.
    """
    for first, _ in month_intervals(start, end):
        rows = ingestion.ingest_trip_months(spark, tables_dir, ["yellow", "green"], first, first, dt.datetime.now(dt.timezone.utc))
        # a month in which one service has no file lacks its times
        pickup = F.coalesce(*[c for c in ("tpep_pickup_datetime", "lpep_pickup_datetime") if c in rows.columns])
        rows.withColumn("pickup_month", month_of(pickup)).write.mode("append").partitionBy("taxi_type", "pickup_month").parquet(f"{root}/raw")
    since, until = (dt.datetime.combine(day, dt.time(), dt.timezone.utc) for day in (start, end))
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{root}/raw").where(month_within("pickup_month", since, until))
    fresh = ingestion.stage_interval(
        loaded_trips(raw, "yellow", "tpep"), loaded_trips(raw, "green", "lpep"), tables.payment_names(spark, tables_dir), since, until
    )
    ingestion.replace_staged(spark, fresh, f"{root}/staged", since, until)
    staged = ingestion.staged_table(spark, f"{root}/staged", fresh.schema).read(month_within(PART, since, until))
    return ingestion.refresh_report(spark, staged, f"{root}/report", start, end)


def run_schedule(spark: SparkSession, tables_dir: str, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """The runs of every month of ``[start, end)``, in ascending order; returns the report."""
    report = None
    for first, following in month_intervals(start, end):
        report = run_interval(spark, tables_dir, root, first, following)
    if report is None:
        raise ValueError(f"no dates from {start} to {end}")
    return report


def run_monthly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily payment report after the twelve monthly runs of 2024."""
    configure(spark)
    return run_schedule(spark, tables_dir, work_path(spark, "monthly"), dt.date(2024, 1, 1), dt.date(2025, 1, 1))


#: DuckDB: the report over trips that were filed by the end of their pickup month.
MONTHLY_REPORTS_SQL = r"""
WITH raw AS (
  SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, PULocationID, DOLocationID, fare_amount, payment_type, VendorID,
         'yellow' AS taxi_type, source_file FROM yellow_trips
  UNION ALL
  SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, payment_type, VendorID, 'green', source_file FROM green_trips),
filed AS (
  SELECT *, timezone('UTC', pickup) AS utc FROM raw
  WHERE VendorID IS NOT NULL AND regexp_full_match(source_file, taxi_type || '_tripdata_2024-\d\d\.csv\.gz')
    AND year(timezone('UTC', pickup)) = 2024 AND substr(source_file, length(taxi_type) + 11, 7) <= strftime(timezone('UTC', pickup), '%Y-%m')),
trips AS (
  SELECT utc, taxi_type, coalesce(payment_type_name, 'unmapped_id') AS payment_name, CAST(fare_amount AS DECIMAL(18,3)) AS fare
  FROM filed LEFT JOIN payment_names ON payment_type = payment_type_id
  QUALIFY row_number() OVER (PARTITION BY pickup, dropoff, PULocationID, DOLocationID, fare ORDER BY taxi_type, payment_name) = 1)
SELECT CAST(utc AS DATE) AS trip_date, taxi_type, payment_name AS payment_type, count(*) AS trip_count, sum(fare) AS total_fare, avg(fare)::DOUBLE AS avg_fare
FROM trips GROUP BY ALL
"""
