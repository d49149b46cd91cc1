"""Loading raw trip files into stored tables: idempotent monthly loads with row
fingerprints, backfills, multi-service ingestion, a partitioned Parquet lake, a
date-partitioned warehouse table, and row-level changes (upsert, delete+insert,
conditional delete, interval refresh).

Stored tables lie below the checkpoint root; a change rewrites the partitions that it touches
(:mod:`farebox.operators.partitioned`), never a file in place.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from farebox.functions.expressions import MONEY, row_fingerprint
from farebox.operators import quality
from farebox.operators.dedup import first_per_key
from farebox.operators.merge import delete_insert, merge_insert_only
from farebox.operators.partitioned import PART, PartitionedTable, month_of, month_within, stored
from farebox.session import configure, work_path
from farebox.sources import tables
from farebox.sources.files import path_exists

# Fingerprint fields per service: vendor (or base), both times, both zones, then fare and
# distance for the metered services.
FINGERPRINT_FIELDS = {
    "yellow": ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount", "trip_distance"),
    "green": ("VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount", "trip_distance"),
    "fhv": ("dispatching_base_num", "pickup_datetime", "dropOff_datetime", "PUlocationID", "DOlocationID"),
}
SERVICE_TABLES = {"yellow": "yellow_trips", "green": "green_trips", "fhv": "fhv_trips", "hvfhv": "hvfhv_trips"}


def month_file(service: str, month: str) -> str:
    """File name of a service-month, e.g. ``yellow_tripdata_2024-03.csv.gz``."""
    return f"{service}_tripdata_{month}.csv.gz"


def month_from_trigger(trigger: dt.date) -> str:
    """Scheduled runs load the month of their trigger date."""
    return trigger.strftime("%Y-%m")


def month_number(day: dt.date) -> int:
    """Months since year 0, so that consecutive months have consecutive numbers."""
    return 12 * day.year + day.month - 1


def month_names(first: int, last: int) -> list[str]:
    """``YYYY-MM`` of the month numbers ``first`` to ``last``, both included."""
    return [f"{n // 12:04d}-{n % 12 + 1:02d}" for n in range(first, last + 1)]


def read_month(raw: DataFrame, service: str, month: str) -> DataFrame:
    """Rows delivered in one service-month file (the filter reaches the scan)."""
    return raw.filter(F.col("source_file") == month_file(service, month))


def fingerprint_rows(rows: DataFrame, service: str) -> DataFrame:
    """Stamp ``unique_row_id`` and ``filename`` in front of the raw columns."""
    raw_cols = [c for c in rows.columns if c != "source_file"]
    return rows.select(
        row_fingerprint(*FINGERPRINT_FIELDS[service]).alias("unique_row_id"),
        F.col("source_file").alias("filename"),
        *raw_cols,
    )


def load_month(spark: SparkSession, raw: DataFrame, service: str, month: str, target_dir: str, staging_root: str) -> DataFrame:
    """Idempotent load of one service-month into the raw target table.

    The month is staged (emptied and refilled), fingerprinted, merged insert-only on
    ``unique_row_id`` (repeats inside the file are all kept on first load) and the
    staging table is dropped.  The target is partitioned by file month, and a load only adds
    files to its own month.  Returns the target after the load.
    """
    staging_dir = f"{staging_root}/{service}_{month.replace('-', '_')}_staging"
    staged = stored(fingerprint_rows(read_month(raw, service, month), service), staging_dir)
    target = spark.read.schema(StructType([*staged.schema, StructField("file_month", StringType())]))
    fresh = merge_insert_only(target.parquet(target_dir), staged, "unique_row_id") if path_exists(spark, target_dir) else staged
    fresh.withColumn("file_month", F.lit(month)).write.mode("append").partitionBy("file_month").parquet(target_dir)
    drop_table(spark, staging_dir)
    return target.parquet(target_dir).drop("file_month")


def drop_table(spark: SparkSession, table_dir: str) -> None:
    """Delete a table folder this job created (never a path it was merely given)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def backfill(spark: SparkSession, raw: DataFrame, service: str, first: str, last: str, target_dir: str) -> DataFrame:
    """Load months ``first``..``last`` in ascending order; re-running adds nothing."""
    out = None
    numbers = [month_number(dt.date.fromisoformat(f"{month}-01")) for month in (first, last)]
    for month in month_names(*numbers):
        out = load_month(spark, raw, service, month, target_dir, f"{target_dir}_staging")
    return out


def run_ingest_monthly_trips(spark: SparkSession, tables_dir: str, month: str = "2024-01") -> DataFrame:
    """Loads one yellow month twice into an empty raw table (the second run adds nothing)."""
    configure(spark)
    root = work_path(spark, "raw", "yellow_tripdata")
    raw = tables.yellow(spark, tables_dir)
    load_month(spark, raw, "yellow", month, f"{root}/table", root)
    return load_month(spark, raw, "yellow", month, f"{root}/table", root)


def run_backfill_trip_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfills yellow 2024-01..2024-06, twice, into an empty raw table."""
    configure(spark)
    root = work_path(spark, "raw", "yellow_backfill")
    raw = tables.yellow(spark, tables_dir)
    backfill(spark, raw, "yellow", "2024-01", "2024-06", f"{root}/table")
    return backfill(spark, raw, "yellow", "2024-01", "2024-06", f"{root}/table")


FHV_EXTERNAL_SCHEMA = (
    "dispatching_base_num string, pickup_datetime timestamp, dropOff_datetime timestamp, "
    "PUlocationID string, DOlocationID string, SR_Flag string, Affiliated_base_number string, source_file string"
)


def external_month_view(spark: SparkSession, path: str, service: str, month: str, schema: str, name: str) -> DataFrame:
    """Declare a typed table over the month's rows without copying them (a view over
    the files with an explicit schema)."""
    scan = spark.read.schema(schema).parquet(path)
    read_month(scan, service, month).createOrReplaceTempView(name)
    return spark.table(name)


def run_ingest_fhv_month(spark: SparkSession, tables_dir: str, month: str = "2024-01") -> DataFrame:
    """Loads one for-hire month twice through an external table into an empty raw table."""
    configure(spark)
    root = work_path(spark, "raw", "fhv_tripdata")
    for _ in range(2):
        ext = external_month_view(
            spark, tables.table_path(tables_dir, "fhv_trips"), "fhv", month, FHV_EXTERNAL_SCHEMA, "fhv_tripdata_ext"
        )
        out = load_month(spark, ext, "fhv", month, f"{root}/table", root)
        spark.catalog.dropTempView("fhv_tripdata_ext")
    return out


# --- multi-service ingestion ---------------------------------------------------------


def snake_case(name: str) -> str:
    """``PULocationID`` -> ``pu_location_id``; names already in snake case are kept."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name).lower()


def snake_case_columns(df: DataFrame) -> DataFrame:
    names = [snake_case(c) for c in df.columns]
    dupes = {n for n in names if names.count(n) > 1}
    if dupes:
        raise ValueError(f"columns collide after snake_case conversion: {sorted(dupes)}")
    return df.toDF(*names)


def ingest_trip_months(
    spark: SparkSession,
    tables_dir: str,
    services: Sequence[str],
    start: dt.date,
    end: dt.date,
    extracted_at: dt.datetime,
) -> DataFrame:
    """Rows of every service-month file from the month of ``start`` to that of ``end``,
    merged by name (absent columns NULL), snake_cased and tagged with the service and
    the extraction time.  Missing files are skipped; no file at all is an error."""
    months = month_names(month_number(start), month_number(end))
    frames = []
    for service in services:
        raw = tables.load(spark, tables_dir, SERVICE_TABLES[service])
        wanted = [month_file(service, m) for m in months]
        present = [r[0] for r in raw.select("source_file").filter(F.col("source_file").isin(wanted)).distinct().collect()]
        if not present:
            continue
        rows = raw.filter(F.col("source_file").isin(present))
        frames.append(snake_case_columns(rows).withColumn("taxi_type", F.lit(service)))
    if not frames:
        raise FileNotFoundError(f"no {list(services)} file between {start} and {end}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    out = out.withColumn("extracted_at", F.lit(extracted_at).cast("timestamp"))
    known = [c for c in INGESTED_COLUMN_ORDER if c in out.columns]
    return out.select(*known, *[c for c in out.columns if c not in known])


# Column order of the ingestion table: both services' time columns together, then the
# shared measures, green-only fields in their place, provenance last.
INGESTED_COLUMN_ORDER = (
    "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "lpep_pickup_datetime", "lpep_dropoff_datetime",
    "passenger_count", "trip_distance", "ratecode_id", "store_and_fwd_flag", "pu_location_id", "do_location_id",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "trip_type", "congestion_surcharge", "source_file", "taxi_type",
    "extracted_at",
)


def run_ingest_trip_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow and green files for 2024, appended to an ingestion table."""
    configure(spark)
    rows = ingest_trip_months(
        spark, tables_dir, ["yellow", "green"], dt.date(2024, 1, 1), dt.date(2024, 12, 31),
        dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
    )
    target = work_path(spark, "raw", "ingested_trips")
    rows.write.mode("append").parquet(target)
    return spark.read.parquet(target)


# Reference SQL (DuckDB): the 2024 files of both services, snake_cased and stamped.
_INGEST_MONTHS_SQL = r"""
SELECT VendorID vendor_id, {yt} tpep_pickup_datetime, {yd} tpep_dropoff_datetime, {gt} lpep_pickup_datetime,
       {gd} lpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID ratecode_id, store_and_fwd_flag,
       PULocationID pu_location_id, DOLocationID do_location_id, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, {ehail} ehail_fee, improvement_surcharge, total_amount, {trip_type} trip_type,
       congestion_surcharge, source_file, '{service}' taxi_type, TIMESTAMPTZ '2025-01-01 00:00:00+00' extracted_at
FROM {service}_trips WHERE regexp_full_match(source_file, '{service}_tripdata_2024-(0[1-9]|1[0-2])\.csv\.gz')
"""

INGEST_TRIP_MONTHS_SQL = _INGEST_MONTHS_SQL.format(
    service="yellow", yt="tpep_pickup_datetime", yd="tpep_dropoff_datetime", gt="NULL::TIMESTAMPTZ",
    gd="NULL::TIMESTAMPTZ", ehail="NULL::DOUBLE", trip_type="NULL::INT",
) + "UNION ALL" + _INGEST_MONTHS_SQL.format(
    service="green", yt="NULL::TIMESTAMPTZ", yd="NULL::TIMESTAMPTZ", gt="lpep_pickup_datetime",
    gd="lpep_dropoff_datetime", ehail="ehail_fee", trip_type="trip_type",
)


def union_all_services_by_name(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Yellow and green rows as one table: columns matched by name, absent ones NULL."""
    merged = yellow.withColumn("service", F.lit("yellow")).unionByName(
        green.withColumn("service", F.lit("green")), allowMissingColumns=True
    )
    cols = [c for c in merged.columns if c != "service"] + ["service"]
    return merged.select(*cols)


# Reference SQL (DuckDB, over the input tables as views): the by-name union written out.
UNION_ALL_SERVICES_BY_NAME_SQL = """
SELECT *, NULL::TIMESTAMPTZ lpep_pickup_datetime, NULL::TIMESTAMPTZ lpep_dropoff_datetime,
       NULL::DOUBLE ehail_fee, NULL::INT trip_type, 'yellow' service
FROM yellow_trips
UNION ALL
SELECT VendorID, NULL, NULL, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
       PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, source_file,
       lpep_pickup_datetime, lpep_dropoff_datetime, ehail_fee, trip_type, 'green'
FROM green_trips
"""


def run_union_all_services_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_all_services_by_name(tables.yellow(spark, tables_dir), tables.green(spark, tables_dir))


# --- lake and warehouse layouts --------------------------------------------------------


def csv_to_parquet_lake(raw: DataFrame, service: str, lake_dir: str) -> None:
    """Write a service's rows partitioned by service, year and month of their file.

    Dynamic partition overwrite replaces only the partitions being written, so a re-run
    of one service leaves the others alone.  There is no shuffle before the write: a
    scan split lies inside one monthly file, so each task writes the month it read, and
    a large month is written by as many tasks as it has splits.
    """
    pattern = r"_(\d{4})-(\d{2})\.csv"
    out = raw.select(
        *[c for c in raw.columns if c != "source_file"],
        F.lit(service).alias("service"),
        F.regexp_extract("source_file", pattern, 1).cast("int").alias("year"),
        F.regexp_extract("source_file", pattern, 2).cast("int").alias("month"),
    )
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "service", "year", "month"
    ).parquet(lake_dir)


def run_csv_to_parquet_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    lake = work_path(spark, "lake")
    csv_to_parquet_lake(tables.yellow(spark, tables_dir), "yellow", lake)
    return spark.read.parquet(lake)


# Reference SQL (DuckDB, over ``yellow_trips``): the lake rows, year and month from the file name.
CSV_TO_PARQUET_LAKE_SQL = r"""
SELECT * EXCLUDE (source_file), 'yellow' service,
       TRY_CAST(regexp_extract(source_file, '_(\d{4})-(\d{2})\.csv', 1) AS INT) "year",
       TRY_CAST(regexp_extract(source_file, '_(\d{4})-(\d{2})\.csv', 2) AS INT) "month"
FROM yellow_trips
"""


def publish_partitioned(raw: DataFrame, table_dir: str, ts: str, cluster_by: Sequence[str], parts: int | None = None) -> DataFrame:
    """Replace a table partitioned by the UTC date of ``ts`` and clustered (sorted) by
    ``cluster_by`` within each date.

    Rows are range-partitioned on (date, keys) so a busy date is split across several
    writer tasks, and each file is sorted, so row-group statistics let readers skip
    data on the clustering keys as well as whole date folders.
    """
    out = raw.withColumn("pickup_date", F.to_date(ts))
    keys = ["pickup_date", *cluster_by, ts]  # the time splits a busy day of one key
    out = out.repartitionByRange(parts, *keys) if parts else out.repartitionByRange(*keys)
    return stored(out, table_dir, partition_by=["pickup_date"], sort_within=cluster_by)


def run_warehouse_partitioned_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External table over the raw yellow files, published date-partitioned by vendor."""
    configure(spark)
    ext = spark.read.parquet(tables.table_path(tables_dir, "yellow_trips"))
    ext.createOrReplaceTempView("yellow_tripdata_ext")
    return publish_partitioned(spark.table("yellow_tripdata_ext"), work_path(spark, "warehouse", "yellow_tripdata_partitioned"), "tpep_pickup_datetime", ["VendorID"])


# Reference SQL: every yellow row with its UTC pickup date.
WAREHOUSE_PARTITIONED_TRIPS_SQL = """
SELECT *, CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) pickup_date FROM yellow_trips
"""


def partition_stats(table: DataFrame) -> DataFrame:
    """Rows per date partition, largest first."""
    return (
        table.groupBy("pickup_date")
        .agg(F.count("*").alias("row_count"))
        .orderBy(F.desc("row_count"), F.asc("pickup_date"))
    )


# Reference SQL: rows per UTC pickup date of the yellow trips, largest first.
PARTITION_STATS_SQL = """
SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) pickup_date, count(*) row_count
FROM yellow_trips GROUP BY 1 ORDER BY row_count DESC, pickup_date
"""


def run_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_stats(run_warehouse_partitioned_trips(spark, tables_dir))


def partition_file_stats(table: DataFrame) -> DataFrame:
    """Per date partition of a stored table: rows, data files and mean file size in
    bytes, largest first.

    File names and sizes come from the scan's ``_metadata`` columns; rows are first
    counted per (date, file) on the map side, so the shuffle carries one row per file.
    """
    per_file = table.groupBy("pickup_date", F.col("_metadata.file_path").alias("file_path")).agg(
        F.count("*").alias("rows"), F.max("_metadata.file_size").alias("file_size")
    )
    return (
        per_file.groupBy("pickup_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("file_count"),
            F.avg("file_size").alias("mean_file_bytes"),
        )
        .orderBy(F.desc("row_count"), F.asc("pickup_date"))
    )


def run_partition_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_file_stats(run_warehouse_partitioned_trips(spark, tables_dir))


# --- row-level changes -----------------------------------------------------------------


def run_delete_insert_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the March yellow file (fares doubled) by deleting its key, twice."""
    configure(spark)
    cols = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount", "total_amount", "source_file"]
    yellow = tables.yellow(spark, tables_dir).select(*cols)
    target_dir = work_path(spark, "raw", "yellow_reload")
    delete_insert(yellow, target_dir, "source_file")
    batch = read_month(yellow, "yellow", "2024-03").withColumn("fare_amount", F.col("fare_amount") * 2)
    for _ in range(2):
        out = delete_insert(batch, target_dir, "source_file")
    return out


# Reference SQL: rows of files not in the batch, plus the batch (March, fares doubled).
DELETE_INSERT_BY_KEY_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount,
       total_amount, source_file
FROM yellow_trips
WHERE source_file NOT IN (SELECT source_file FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-03.csv.gz')
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount * 2,
       total_amount, source_file
FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-03.csv.gz'
"""


def run_delete_matching_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove trips with zero passengers or zero distance from a stored table."""
    configure(spark)
    cols = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "PULocationID", "DOLocationID", "total_amount", "source_file"]
    target_dir = work_path(spark, "raw", "yellow_cleaned")
    trips = tables.yellow(spark, tables_dir).select(*cols)
    table = PartitionedTable(spark, target_dir, trips.schema, month_of("tpep_pickup_datetime"))
    table.create(trips)
    return table.replace_where((F.col("passenger_count") == 0) | (F.col("trip_distance") == 0))


# Reference SQL: the rows a delete keeps (the predicate is not true; NULL keeps the row).
DELETE_MATCHING_TRIPS_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       PULocationID, DOLocationID, total_amount, source_file
FROM yellow_trips WHERE (passenger_count = 0 OR trip_distance = 0) IS NOT TRUE
"""


def run_merge_upsert_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert late-June-onwards trips (new version: total + 1) into trips before July."""
    from farebox.plans.dimensional import cleaned

    configure(spark)
    cols = ["trip_id", "service_type", "pickup_datetime", "pickup_location_id", "vendor_id", "total_amount"]
    trips = cleaned(spark, tables_dir).select(*cols)
    july = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    mid_june = dt.datetime(2024, 6, 15, tzinfo=dt.timezone.utc)
    target_dir = work_path(spark, "marts", "trips_upserted")
    table = PartitionedTable(spark, target_dir, trips.schema, month_of("pickup_datetime"))
    table.create(trips.filter(F.col("pickup_datetime") < F.lit(july)))
    source = trips.filter(F.col("pickup_datetime") >= F.lit(mid_june)).withColumn(
        "total_amount", (F.col("total_amount") + 1).cast(MONEY)
    )
    source = stored(source, work_path(spark, "marts", "trips_batch"))
    for _ in range(2):
        out = table.upsert(source, ["trip_id"])
    return out


def _merge_upsert_trips_sql() -> str:
    from farebox.plans.dimensional import CLEAN_TRIPS_SQL

    return "WITH c AS (" + CLEAN_TRIPS_SQL + """),
t AS (SELECT trip_id, service_type, pickup_datetime, pickup_location_id, vendor_id, total_amount
      FROM c WHERE pickup_datetime < TIMESTAMP '2024-07-01 00:00:00'),
s AS (SELECT trip_id, service_type, pickup_datetime, pickup_location_id, vendor_id,
             CAST(total_amount + 1 AS DECIMAL(18,3)) total_amount
      FROM c WHERE pickup_datetime >= TIMESTAMP '2024-06-15 00:00:00')
SELECT * FROM s
UNION ALL
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.trip_id = t.trip_id)
"""


# Reference SQL: source rows plus the target rows whose trip_id the source lacks.
MERGE_UPSERT_TRIPS_SQL = _merge_upsert_trips_sql()


# --- interval pipeline -------------------------------------------------------------------

INTERVAL_KEY = ("pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount")


def stage_interval(yellow: DataFrame, green: DataFrame, payment_names: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Staged trips of both services picked up in ``[start, end)``: payment names
    attached ('unmapped_id' when missing) and one row per (times, zones, fare), the
    smallest service then payment name surviving."""
    def pick(raw: DataFrame, prefix: str, service: str) -> DataFrame:
        p = F.col(f"{prefix}_pickup_datetime")
        return raw.filter(F.col("VendorID").isNotNull() & (p >= F.lit(start)) & (p < F.lit(end))).select(
            p.alias("pickup_datetime"),
            F.col(f"{prefix}_dropoff_datetime").alias("dropoff_datetime"),
            F.col("PULocationID").alias("pickup_location_id"),
            F.col("DOLocationID").alias("dropoff_location_id"),
            F.col("fare_amount").cast(MONEY).alias("fare_amount"),
            F.lit(service).alias("taxi_type"),
            F.col("payment_type"),
        )

    trips = pick(yellow, "tpep", "yellow").unionByName(pick(green, "lpep", "green"))
    names = payment_names.select(F.col("payment_type_id").alias("_pid"), "payment_type_name")
    labelled = trips.join(names, trips["payment_type"] == names["_pid"], "left").select(
        *INTERVAL_KEY, "taxi_type", F.coalesce(F.col("payment_type_name"), F.lit("unmapped_id")).alias("payment_type_name")
    )
    return first_per_key(labelled, INTERVAL_KEY, ["taxi_type", "payment_type_name"])


def interval_checks(table: DataFrame) -> list[quality.Check]:
    return [
        quality.not_null("pickup_datetime_not_null", "pickup_datetime"),
        quality.scalar("table_not_empty", table, F.count("*") > 0, True),
    ]


YEAR_START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
YEAR_END = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
MARCH = (dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))


def staged_table(spark: SparkSession, target_dir: str, schema: StructType) -> PartitionedTable:
    """The staged trips, partitioned by pickup month, as intervals are months."""
    return PartitionedTable(spark, target_dir, schema, month_of("pickup_datetime"))


def replace_staged(spark: SparkSession, fresh: DataFrame, target_dir: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Delete ``[start, end)`` from the staged table and insert ``fresh``, its recomputed rows.  These are
    stored and checked first: on a violation the job fails and the table stays.  Only the
    interval's months are read and written."""
    checked = stored(fresh, work_path(spark, "staging", "trips_candidate"))
    table = staged_table(spark, target_dir, checked.schema)
    interval = (F.col("pickup_datetime") >= F.lit(start)) & (F.col("pickup_datetime") < F.lit(end))
    # the other intervals' trips matter only if this one has none
    remaining = table.read(~interval) if checked.isEmpty() else checked
    quality.enforce(quality.quality_report(spark, checked, interval_checks(remaining)))
    return table.replace_where(month_within(PART, start, end) & interval, checked)


def refresh_staged(spark: SparkSession, tables_dir: str, target_dir: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Restage the trips of the raw tables that were picked up in ``[start, end)``."""
    fresh = stage_interval(
        tables.yellow(spark, tables_dir), tables.green(spark, tables_dir), tables.payment_names(spark, tables_dir), start, end
    )
    return replace_staged(spark, fresh, target_dir, start, end)


def run_stage_trips_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-year build, then a March refresh; equals a single whole-year build."""
    configure(spark)
    target = work_path(spark, "staging", "trips")
    refresh_staged(spark, tables_dir, target, YEAR_START, YEAR_END)
    return refresh_staged(spark, tables_dir, target, *MARCH)


# Reference SQL (DuckDB, over the input tables as views): the staged year built in one go,
# which the whole-year build followed by the March refresh must equal.
_INTERVAL_SERVICE_SQL = """
SELECT {p}_pickup_datetime pickup_datetime, {p}_dropoff_datetime dropoff_datetime,
       PULocationID pickup_location_id, DOLocationID dropoff_location_id,
       CAST(fare_amount AS DECIMAL(18,3)) fare_amount, '{service}' taxi_type, payment_type
FROM {service}_trips
WHERE VendorID IS NOT NULL AND {p}_pickup_datetime >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND {p}_pickup_datetime < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

STAGE_TRIPS_INTERVAL_SQL = f"""
WITH t AS ({_INTERVAL_SERVICE_SQL.format(p="tpep", service="yellow")}
           UNION ALL {_INTERVAL_SERVICE_SQL.format(p="lpep", service="green")}),
labelled AS (SELECT t.* EXCLUDE (payment_type), coalesce(n.payment_type_name, 'unmapped_id') payment_type_name
             FROM t LEFT JOIN payment_names n ON t.payment_type = n.payment_type_id)
SELECT * FROM labelled
QUALIFY row_number() OVER (
  PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
  ORDER BY taxi_type, payment_type_name) = 1
"""


def daily_payment_report(staged: DataFrame) -> DataFrame:
    """Trips, total fare and mean fare per day, service and payment name."""
    return staged.groupBy(
        F.to_date("pickup_datetime").alias("trip_date"), "taxi_type", F.col("payment_type_name").alias("payment_type")
    ).agg(
        F.count("*").alias("trip_count"),
        F.sum("fare_amount").cast(DecimalType(28, 3)).alias("total_fare"),
        F.avg(F.col("fare_amount").cast("double")).alias("avg_fare"),
    )


def refresh_report(spark: SparkSession, staged: DataFrame, report_dir: str, first: dt.date, end: dt.date) -> DataFrame:
    """Replace report dates ``[first, end)`` with their recomputed rows, once their counts are
    checked.  The table is partitioned by month."""
    fresh = daily_payment_report(
        staged.filter((F.to_date("pickup_datetime") >= F.lit(first)) & (F.to_date("pickup_datetime") < F.lit(end)))
    )
    checked = stored(fresh, work_path(spark, "reports", "trips_report_candidate"))
    quality.enforce(quality.quality_report(spark, checked, [quality.sign("trip_count_non_negative", "trip_count", strict=False)]))
    table = PartitionedTable(spark, report_dir, checked.schema, month_of("trip_date"))
    dates = (F.col("trip_date") >= F.lit(first)) & (F.col("trip_date") < F.lit(end))
    return table.replace_where(month_within(PART, first, end) & dates, checked)


def run_daily_payment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build of the report over the staged year, then a March refresh."""
    staged = run_stage_trips_interval(spark, tables_dir)
    report_dir = work_path(spark, "reports", "trips_report")
    refresh_report(spark, staged, report_dir, dt.date(2024, 1, 1), dt.date(2025, 1, 1))
    return refresh_report(spark, staged, report_dir, dt.date(2024, 3, 1), dt.date(2024, 4, 1))


DAILY_PAYMENT_REPORT_SQL = "WITH staged AS (" + STAGE_TRIPS_INTERVAL_SQL + """)
SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) trip_date, taxi_type, payment_type_name payment_type,
       count(*) trip_count, sum(fare_amount) total_fare, avg(fare_amount)::DOUBLE avg_fare
FROM staged GROUP BY 1, 2, 3
"""


# --- database sink -------------------------------------------------------------------------


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 100_000, properties: dict | None = None) -> None:
    """Recreate ``table`` with the frame's columns and fill it in ``batch_size`` inserts.

    Overwrite mode drops and recreates the table, so reloading a month yields the same
    contents, not twice the rows.
    """
    df.write.mode("overwrite").option("batchsize", batch_size).jdbc(url, table, properties=properties or {})
