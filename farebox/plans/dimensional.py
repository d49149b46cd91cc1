"""The dimensional trip model: staging -> union -> clean -> star schema -> revenue mart.

Each model is a ``DataFrame -> DataFrame`` function, so a full build is one lazy plan per
stored table.  ``build_trip_marts`` stores the dimensions, the incremental fact and the
mart under a run folder and runs the declared checks.

Scale notes: staging is a pushed-down scan + projection; the dedup is a partial/final hash
aggregate (no per-key sort, so a hot key does not serialise one task); Spark broadcasts
the lookups by their size; the mart is one more partial/final aggregate over the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from farebox.functions.expressions import MONEY, duration_minutes, map_codes, surrogate_key, to_money
from farebox.operators import quality
from farebox.operators.contract import enforce_contract
from farebox.operators.dedup import first_per_key
from farebox.operators.merge import rows_after_max
from farebox.operators.partitioned import PartitionedTable, month_of, stored
from farebox.session import work_path
from farebox.sources import tables

GREEN_MONEY = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)
YELLOW_MONEY = tuple(c for c in GREEN_MONEY if c != "ehail_fee")

# Company names of the vendor codes that have one; other codes have no name.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}

TRIP_KEY = ("vendor_id", "pickup_datetime", "pickup_location_id", "service_type")


def _stage(raw: DataFrame, prefix: str, money: tuple[str, ...], green: bool) -> DataFrame:
    cols = [
        F.col("VendorID").cast(IntegerType()).alias("vendor_id"),
        F.col("RatecodeID").cast(IntegerType()).alias("rate_code_id"),
        F.col("PULocationID").cast(IntegerType()).alias("pickup_location_id"),
        F.col("DOLocationID").cast(IntegerType()).alias("dropoff_location_id"),
        F.col(f"{prefix}_pickup_datetime").cast(TimestampType()).alias("pickup_datetime"),
        F.col(f"{prefix}_dropoff_datetime").cast(TimestampType()).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast(StringType()),
        F.col("passenger_count").cast(IntegerType()),
        to_money("trip_distance").alias("trip_distance"),
    ]
    if green:
        cols.append(F.col("trip_type").cast(IntegerType()))
    cols += [to_money(c).alias(c) for c in money]
    cols.append(F.col("payment_type").cast(IntegerType()))
    return raw.filter(F.col("VendorID").isNotNull()).select(*cols)


def stage_green(raw: DataFrame) -> DataFrame:
    """Green trips renamed and typed (19 columns); rows without a vendor dropped."""
    return _stage(raw, "lpep", GREEN_MONEY, green=True)


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Yellow trips renamed and typed (17 columns); rows without a vendor dropped."""
    return _stage(raw, "tpep", YELLOW_MONEY, green=False)


def stage_fhv(raw: DataFrame) -> DataFrame:
    """For-hire dispatches renamed and typed; rows without a dispatching base dropped.

    Zone IDs arrive as text: anything that is not an integer becomes NULL.
    """
    return raw.filter(F.col("dispatching_base_num").isNotNull()).select(
        "dispatching_base_num",
        F.col("pickup_datetime").cast(TimestampType()),
        F.col("dropOff_datetime").cast(TimestampType()).alias("dropoff_datetime"),
        F.expr("try_cast(PUlocationID as int)").alias("pickup_location_id"),
        F.expr("try_cast(DOlocationID as int)").alias("dropoff_location_id"),
        F.col("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


def union_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Bag union of staged green and yellow trips, tagged by service.

    Yellow trips are street hails (trip type 1) and never carry an e-hail fee (0).
    """
    g = green.withColumn("service_type", F.lit("Green"))
    y = (
        yellow.withColumn("trip_type", F.lit(1).cast(IntegerType()))
        .withColumn("ehail_fee", F.lit(0).cast(MONEY))
        .withColumn("service_type", F.lit("Yellow"))
    )
    return g.unionByName(y.select(*g.columns))


CLEAN_COLUMNS = (
    "trip_id",
    "vendor_id",
    "service_type",
    "rate_code_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    *GREEN_MONEY,
    "payment_type",
    "payment_type_description",
)


def clean_trips(unioned: DataFrame, payment_types: DataFrame) -> DataFrame:
    """One trip per (vendor, pickup second, pickup zone, service), with a trip id and a
    payment label.

    The surviving row has the earliest drop-off, then the smallest remaining columns in
    output order (NULLs first).  A missing payment type counts as 0; codes without a
    lookup row read 'Unknown'.
    """
    order = [c for c in CLEAN_COLUMNS if c not in TRIP_KEY and c not in ("trip_id", "payment_type_description")]
    order.remove("dropoff_datetime")
    deduped = first_per_key(unioned, TRIP_KEY, ["dropoff_datetime", *order])
    labels = (
        payment_types.select(
            F.col("payment_type").alias("_pt"), F.col("description").alias("_desc")
        )
    )
    withpay = deduped.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
    joined = withpay.join(labels, withpay["payment_type"] == labels["_pt"], "left")
    return joined.select(
        surrogate_key(*TRIP_KEY).alias("trip_id"),
        *[c for c in CLEAN_COLUMNS if c not in ("trip_id", "payment_type_description")],
        F.coalesce(F.col("_desc"), F.lit("Unknown")).alias("payment_type_description"),
    )


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: one row per lookup row, values unchanged."""
    return zones.select(
        F.col("locationid").cast(IntegerType()).alias("location_id"),
        "borough",
        "zone",
        "service_zone",
    )


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Vendor codes present in the fact, with the company name where one is known."""
    return (
        fact.select("vendor_id")
        .distinct()
        .select("vendor_id", map_codes("vendor_id", VENDOR_NAMES).alias("vendor_name"))
    )


FACT_CONTRACT = StructType(
    [
        StructField("trip_id", StringType()),
        StructField("vendor_id", IntegerType()),
        StructField("service_type", StringType()),
        StructField("rate_code_id", IntegerType()),
        StructField("pickup_location_id", IntegerType()),
        StructField("pickup_borough", StringType()),
        StructField("pickup_zone", StringType()),
        StructField("dropoff_location_id", IntegerType()),
        StructField("dropoff_borough", StringType()),
        StructField("dropoff_zone", StringType()),
        StructField("pickup_datetime", TimestampType()),
        StructField("dropoff_datetime", TimestampType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", MONEY),
        StructField("trip_type", IntegerType()),
        StructField("trip_duration_minutes", LongType()),
        *[StructField(c, MONEY) for c in GREEN_MONEY],
        StructField("payment_type", IntegerType()),
        StructField("payment_type_description", StringType()),
    ]
)


def fact_trips(cleaned: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Cleaned trips with pickup and drop-off borough/zone (NULL when unmatched) and the
    trip duration in minute boundaries crossed."""
    z = zones_dim.select("location_id", "borough", "zone")
    pu = z.select(
        F.col("location_id").alias("_pu_id"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone"),
    )
    do = z.select(
        F.col("location_id").alias("_do_id"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone").alias("dropoff_zone"),
    )
    out = cleaned.join(pu, cleaned["pickup_location_id"] == pu["_pu_id"], "left").join(
        do, cleaned["dropoff_location_id"] == do["_do_id"], "left"
    )
    out = out.withColumn(
        "trip_duration_minutes",
        duration_minutes("pickup_datetime", "dropoff_datetime").cast(LongType()),
    )
    return out.select(*[f.name for f in FACT_CONTRACT.fields])


def load_fact_incremental(
    spark: SparkSession, fact_dir: str, candidate: DataFrame, full_refresh: bool = False
) -> DataFrame:
    """Store the fact under its contract.

    First build (or ``full_refresh``): every candidate row.  Later runs: only trips picked
    up strictly after the stored maximum, upserted on ``trip_id``.  The table is partitioned by
    pickup month; a load writes only the months of its trips, and no file if it has none.
    Returns the stored table.
    """
    candidate = enforce_contract(candidate, FACT_CONTRACT)
    table = PartitionedTable(spark, fact_dir, FACT_CONTRACT, month_of("pickup_datetime"))
    if full_refresh or not table.exists():
        return table.create(candidate)
    # the filter reaches the raw files; what is left is read several times
    fresh = rows_after_max(table.read(), candidate, "pickup_datetime")
    return table.upsert(stored(fresh, work_path(spark, "fact_trips_new")), ["trip_id"])


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue mart: per pickup zone name, month and service, eight money sums, the trip
    count and mean passengers and distance.  Zones without a name fall under
    'Unknown Zone'; zones sharing a name merge."""
    names = {"fare_amount": "revenue_monthly_fare"}
    sums = [
        F.sum(c).alias(names.get(c, f"revenue_monthly_{c}")) for c in GREEN_MONEY
    ]
    return fact.groupBy(
        F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
        F.date_trunc("month", F.col("pickup_datetime")).alias("revenue_month"),
        "service_type",
    ).agg(
        *sums,
        F.count("trip_id").alias("total_monthly_trips"),
        F.avg(F.col("passenger_count").cast("double")).alias("avg_monthly_passenger_count"),
        F.avg(F.col("trip_distance").cast("double")).alias("avg_monthly_trip_distance"),
    )


# ---------------------------------------------------------------------------------------
# Composed plans over the stored inputs.


def staged_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_trips(
        stage_green(tables.green(spark, tables_dir)), stage_yellow(tables.yellow(spark, tables_dir))
    )


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_trips(staged_union(spark, tables_dir), tables.payment_types(spark, tables_dir))


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_trips(cleaned(spark, tables_dir), dim_zones(tables.zones(spark, tables_dir)))


def run_stage_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_green(tables.green(spark, tables_dir))


def run_stage_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_yellow(tables.yellow(spark, tables_dir))


def run_stage_fhv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_fhv(tables.fhv(spark, tables_dir))


def run_union_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_union(spark, tables_dir)


def run_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned(spark, tables_dir)


def run_dim_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_zones(tables.zones(spark, tables_dir))


def run_dim_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_vendors(fact(spark, tables_dir))


def run_fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First incremental build of the fact into an empty table; returns the stored rows."""
    return load_fact_incremental(spark, work_path(spark, "fact_trips"), fact(spark, tables_dir))


def run_monthly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_zone_revenue(fact(spark, tables_dir))


def fact_checks(fact_df: DataFrame, zones_dim: DataFrame, mart: DataFrame) -> list[quality.Check]:
    """The fact's declared data tests (NULLs pass every check but the not-null ones)."""
    return [
        quality.not_null("trip_id_not_null", "trip_id"),
        quality.unique("trip_id_unique", fact_df, ["trip_id"]),
        quality.relationship(
            "pickup_location_relationship", fact_df, "pickup_location_id", zones_dim, "location_id"
        ),
        quality.relationship(
            "dropoff_location_relationship", fact_df, "dropoff_location_id", zones_dim, "location_id"
        ),
        quality.accepted_values("service_type_accepted", "service_type", ["Green", "Yellow"]),
        quality.accepted_values("payment_type_accepted", "payment_type", list(range(7))),
        quality.not_null("total_amount_not_null", "total_amount"),
        quality.unique("mart_key_unique", mart, ["pickup_zone", "revenue_month", "service_type"]),
    ]


def build_trip_marts(
    spark: SparkSession,
    tables_dir: str,
    target_dir: str,
    full_refresh: bool = False,
    fail_on_violation: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Build every model in dependency order into ``target_dir`` and test it.

    Staging and intermediate models are published as temporary views; dimensions and the
    mart and the report of the declared tests are replaced; the fact is loaded incrementally under its column contract.
    Returns ``(mart, check_report)``.  A second run without new raw trips leaves every
    stored table unchanged (the fact takes no rows; the rest rebuild identically).
    """
    g = stage_green(tables.green(spark, tables_dir))
    y = stage_yellow(tables.yellow(spark, tables_dir))
    g.createOrReplaceTempView("stg_green_tripdata")
    y.createOrReplaceTempView("stg_yellow_tripdata")
    unioned = union_trips(spark.table("stg_green_tripdata"), spark.table("stg_yellow_tripdata"))
    unioned.createOrReplaceTempView("int_trips_unioned")
    clean = clean_trips(spark.table("int_trips_unioned"), tables.payment_types(spark, tables_dir))
    clean.createOrReplaceTempView("int_trips")

    zones_dim = stored(dim_zones(tables.zones(spark, tables_dir)), f"{target_dir}/dim_zones")
    fact_df = load_fact_incremental(
        spark, f"{target_dir}/fct_trips", fact_trips(spark.table("int_trips"), zones_dim), full_refresh
    )
    stored(dim_vendors(fact_df), f"{target_dir}/dim_vendors")
    mart = stored(monthly_zone_revenue(fact_df), f"{target_dir}/fct_monthly_zone_revenue")
    report = stored(quality.quality_report(spark, fact_df, fact_checks(fact_df, zones_dim, mart)), f"{target_dir}/check_report")
    if fail_on_violation:
        quality.enforce(report)
    return mart, report


def run_build_trip_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart, _ = build_trip_marts(spark, tables_dir, work_path(spark, "trip_marts"))
    return mart


def run_trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation count per declared check of the freshly built fact, zones and mart."""
    _, report = build_trip_marts(spark, tables_dir, work_path(spark, "trip_marts"))
    return report


def run_orphan_location_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone IDs of the fact missing from the zone dimension, with their row counts."""
    f = fact(spark, tables_dir)
    known = dim_zones(tables.zones(spark, tables_dir)).select("location_id").distinct()
    ids = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("location_id")) for c in ("pickup_location_id", "dropoff_location_id")]
    counts = f.select(F.inline(F.array(*ids))).groupBy("column_name", "location_id").agg(F.count("*").alias("row_count"))
    orphans = counts.filter(F.col("location_id").isNotNull()).join(known, "location_id", "left_anti")
    return orphans.select("column_name", "location_id", "row_count")


def run_schema_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of the unioned trips from the fact's column contract, per column."""
    from farebox.operators.contract import schema_drift

    return schema_drift(spark, staged_union(spark, tables_dir), FACT_CONTRACT)



# Reference SQL (DuckDB dialect, over the input tables registered as views) stating what
# the models return; the test suite compares the Spark plans with it.  Each model's SQL is
# its SELECT over the CTEs of the models it reads.

_MONEY_CASTS_GREEN = ", ".join(f"CAST({c} AS DECIMAL(18,3)) {c}" for c in GREEN_MONEY)
_MONEY_CASTS_YELLOW = ", ".join(f"CAST({c} AS DECIMAL(18,3)) {c}" for c in YELLOW_MONEY)

_STAGE_GREEN = f"""
SELECT CAST(VendorID AS INT) vendor_id, CAST(RatecodeID AS INT) rate_code_id,
       CAST(PULocationID AS INT) pickup_location_id, CAST(DOLocationID AS INT) dropoff_location_id,
       CAST(lpep_pickup_datetime AS TIMESTAMP) pickup_datetime,
       CAST(lpep_dropoff_datetime AS TIMESTAMP) dropoff_datetime, store_and_fwd_flag,
       CAST(passenger_count AS INT) passenger_count, CAST(trip_distance AS DECIMAL(18,3)) trip_distance,
       CAST(trip_type AS INT) trip_type, {_MONEY_CASTS_GREEN}, CAST(payment_type AS INT) payment_type
FROM green_trips WHERE VendorID IS NOT NULL
"""

_STAGE_YELLOW = f"""
SELECT CAST(VendorID AS INT) vendor_id, CAST(RatecodeID AS INT) rate_code_id,
       CAST(PULocationID AS INT) pickup_location_id, CAST(DOLocationID AS INT) dropoff_location_id,
       CAST(tpep_pickup_datetime AS TIMESTAMP) pickup_datetime,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) dropoff_datetime, store_and_fwd_flag,
       CAST(passenger_count AS INT) passenger_count, CAST(trip_distance AS DECIMAL(18,3)) trip_distance,
       {_MONEY_CASTS_YELLOW}, CAST(payment_type AS INT) payment_type
FROM yellow_trips WHERE VendorID IS NOT NULL
"""

STAGE_GREEN_TRIPS_SQL = _STAGE_GREEN
STAGE_YELLOW_TRIPS_SQL = _STAGE_YELLOW

STAGE_FHV_TRIPS_SQL = """
SELECT dispatching_base_num, CAST(pickup_datetime AS TIMESTAMP) pickup_datetime,
       CAST(dropOff_datetime AS TIMESTAMP) dropoff_datetime,
       TRY_CAST(PUlocationID AS INT) pickup_location_id, TRY_CAST(DOlocationID AS INT) dropoff_location_id,
       SR_Flag sr_flag, Affiliated_base_number affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

_UNION_CTE = f"""
WITH g AS ({_STAGE_GREEN}), y AS ({_STAGE_YELLOW}),
unioned AS (
  SELECT *, 'Green' service_type FROM g
  UNION ALL
  SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
         dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, 1 trip_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, CAST(0 AS DECIMAL(18,3)) ehail_fee,
         improvement_surcharge, total_amount, payment_type, 'Yellow' service_type
  FROM y
)
"""

UNION_TRIPS_SQL = _UNION_CTE + "SELECT * FROM unioned"

_CLEAN_CTE = _UNION_CTE + """
, deduped AS (
  SELECT * FROM unioned
  QUALIFY row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
    ORDER BY dropoff_datetime NULLS FIRST, rate_code_id NULLS FIRST, dropoff_location_id NULLS FIRST,
             store_and_fwd_flag NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
             trip_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST,
             tip_amount NULLS FIRST, tolls_amount NULLS FIRST, ehail_fee NULLS FIRST,
             improvement_surcharge NULLS FIRST, total_amount NULLS FIRST, payment_type NULLS FIRST) = 1
),
cleaned AS (
  SELECT md5(concat_ws('-', coalesce(CAST(vendor_id AS VARCHAR), '<null>'),
                       coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '<null>'),
                       coalesce(CAST(pickup_location_id AS VARCHAR), '<null>'),
                       coalesce(service_type, '<null>'))) trip_id,
         vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id,
         pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
         trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
         improvement_surcharge, total_amount, coalesce(d.payment_type, 0) payment_type,
         coalesce(p.description, 'Unknown') payment_type_description
  FROM deduped d LEFT JOIN payment_types p ON coalesce(d.payment_type, 0) = p.payment_type
)
"""

CLEAN_TRIPS_SQL = _CLEAN_CTE + "SELECT * FROM cleaned"

DIM_ZONES_SQL = """
SELECT CAST(locationid AS INT) location_id, borough, zone, service_zone FROM taxi_zones
"""

_FACT_CTE = _CLEAN_CTE + """
, fact AS (
  SELECT c.trip_id, c.vendor_id, c.service_type, c.rate_code_id, c.pickup_location_id,
         pz.borough pickup_borough, pz.zone pickup_zone, c.dropoff_location_id,
         dz.borough dropoff_borough, dz.zone dropoff_zone, c.pickup_datetime, c.dropoff_datetime,
         c.store_and_fwd_flag, c.passenger_count, c.trip_distance, c.trip_type,
         date_diff('minute', date_trunc('minute', c.pickup_datetime),
                   date_trunc('minute', c.dropoff_datetime)) trip_duration_minutes,
         c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.ehail_fee,
         c.improvement_surcharge, c.total_amount, c.payment_type, c.payment_type_description
  FROM cleaned c
  LEFT JOIN taxi_zones pz ON c.pickup_location_id = pz.locationid
  LEFT JOIN taxi_zones dz ON c.dropoff_location_id = dz.locationid
)
"""

FACT_TRIPS_SQL = _FACT_CTE + "SELECT * FROM fact"

DIM_VENDORS_SQL = _FACT_CTE + """
SELECT DISTINCT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END vendor_name
FROM fact
"""

ORPHAN_LOCATION_IDS_SQL = _FACT_CTE + """
SELECT 'pickup_location_id' column_name, pickup_location_id location_id, count(*) row_count FROM fact
WHERE pickup_location_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.locationid = fact.pickup_location_id)
GROUP BY 1, 2
UNION ALL
SELECT 'dropoff_location_id', dropoff_location_id, count(*) FROM fact
WHERE dropoff_location_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.locationid = fact.dropoff_location_id)
GROUP BY 1, 2
"""

MONTHLY_ZONE_REVENUE_SQL = _FACT_CTE + """
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       date_trunc('month', pickup_datetime) AS revenue_month,
       service_type,
       sum(fare_amount) revenue_monthly_fare, sum(extra) revenue_monthly_extra,
       sum(mta_tax) revenue_monthly_mta_tax, sum(tip_amount) revenue_monthly_tip_amount,
       sum(tolls_amount) revenue_monthly_tolls_amount, sum(ehail_fee) revenue_monthly_ehail_fee,
       sum(improvement_surcharge) revenue_monthly_improvement_surcharge,
       sum(total_amount) revenue_monthly_total_amount,
       count(trip_id) total_monthly_trips,
       avg(passenger_count) avg_monthly_passenger_count,
       avg(trip_distance)::DOUBLE avg_monthly_trip_distance
FROM fact
GROUP BY ALL
"""

TRIP_QUALITY_REPORT_SQL = _FACT_CTE + """
, mart AS (SELECT coalesce(pickup_zone, 'Unknown Zone') pickup_zone, date_trunc('month', pickup_datetime) revenue_month,
                  service_type FROM fact GROUP BY ALL),
checks AS (
  SELECT 'trip_id_not_null' check_name, count(*) FILTER (WHERE trip_id IS NULL) violations FROM fact
  UNION ALL SELECT 'trip_id_unique', count(*) FROM (SELECT trip_id FROM fact WHERE trip_id IS NOT NULL
                                                  GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'pickup_location_relationship', count(*) FROM fact f WHERE pickup_location_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.locationid = f.pickup_location_id)
  UNION ALL SELECT 'dropoff_location_relationship', count(*) FROM fact f WHERE dropoff_location_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.locationid = f.dropoff_location_id)
  UNION ALL SELECT 'service_type_accepted', count(*) FILTER (WHERE service_type NOT IN ('Green', 'Yellow')) FROM fact
  UNION ALL SELECT 'payment_type_accepted', count(*) FILTER (WHERE payment_type NOT BETWEEN 0 AND 6) FROM fact
  UNION ALL SELECT 'total_amount_not_null', count(*) FILTER (WHERE total_amount IS NULL) FROM fact
  UNION ALL SELECT 'mart_key_unique', count(*) FROM (SELECT pickup_zone, revenue_month, service_type FROM mart
                                                   GROUP BY ALL HAVING count(*) > 1)
)
SELECT check_name, violations, violations = 0 passed FROM checks
"""
