import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from farebox.plans import dimensional as d
from farebox.session import work_path
from tests.compare import assert_same, duck


def test_monthly_zone_revenue_matches_reference_sql(spark, sf001):
    assert_same(d.run_monthly_zone_revenue(spark, sf001), duck(sf001), d.MONTHLY_ZONE_REVENUE_SQL)


MODEL_SQL = [
    (d.run_stage_green, d.STAGE_GREEN_TRIPS_SQL),
    (d.run_stage_yellow, d.STAGE_YELLOW_TRIPS_SQL),
    (d.run_stage_fhv, d.STAGE_FHV_TRIPS_SQL),
    (d.run_union_trips, d.UNION_TRIPS_SQL),
    (d.run_clean_trips, d.CLEAN_TRIPS_SQL),
    (d.run_dim_zones, d.DIM_ZONES_SQL),
    (d.run_fact_trips, d.FACT_TRIPS_SQL),
    (d.run_dim_vendors, d.DIM_VENDORS_SQL),
    (d.run_orphan_location_ids, d.ORPHAN_LOCATION_IDS_SQL),
    (d.run_trip_quality_report, d.TRIP_QUALITY_REPORT_SQL),
]


def test_models_match_reference_sql_on_clean_and_odd_tables(spark, sf001, data_root):
    import os

    for tables_dir in (sf001, os.path.join(data_root, "odd")):
        con = duck(tables_dir)
        for run, sql in MODEL_SQL:
            try:
                assert_same(run(spark, tables_dir), con, sql)
            except AssertionError as exc:
                raise AssertionError(f"{run.__name__} on {tables_dir}: {exc}") from None


def test_mart_schema(spark, sf0001):
    fields = {f.name: f.dataType.simpleString() for f in d.run_monthly_zone_revenue(spark, sf0001).schema}
    assert fields["revenue_monthly_fare"] == "decimal(28,3)"
    assert fields["total_monthly_trips"] == "bigint"
    assert fields["avg_monthly_trip_distance"] == "double"


def test_clean_keeps_earliest_dropoff_and_labels_payments(spark):
    ts = dt.datetime(2024, 1, 1, 10, 0)
    rows = [
        (1, ts, dt.datetime(2024, 1, 1, 10, 9), 5, None),
        (1, ts, dt.datetime(2024, 1, 1, 10, 5), 5, None),
        (2, ts, dt.datetime(2024, 1, 1, 10, 5), 5, 9),
    ]
    raw = spark.createDataFrame(
        rows, "VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, PULocationID int, payment_type int"
    )
    for c, t in [("RatecodeID", "int"), ("DOLocationID", "int"), ("store_and_fwd_flag", "string"),
                 ("passenger_count", "int"), ("trip_distance", "double")] + [(m, "double") for m in d.YELLOW_MONEY]:
        raw = raw.withColumn(c, F.lit(None).cast(t))
    pay = spark.createDataFrame([(0, "Unknown"), (1, "Credit card")], "payment_type int, description string")
    out = d.clean_trips(d.union_trips(d.stage_green(raw.limit(0).withColumnRenamed("tpep_pickup_datetime", "lpep_pickup_datetime")
                                                    .withColumnRenamed("tpep_dropoff_datetime", "lpep_dropoff_datetime")
                                                    .withColumn("trip_type", F.lit(1)).withColumn("ehail_fee", F.lit(0.0))),
                                      d.stage_yellow(raw)), pay)
    got = {r["vendor_id"]: r for r in out.collect()}
    assert got[1]["dropoff_datetime"] == dt.datetime(2024, 1, 1, 10, 5)
    assert (got[1]["payment_type"], got[1]["payment_type_description"]) == (0, "Unknown")
    assert (got[2]["payment_type"], got[2]["payment_type_description"]) == (9, "Unknown")
    assert got[1]["trip_id"] != got[2]["trip_id"] and len(got[1]["trip_id"]) == 32
    assert got[1]["ehail_fee"] == Decimal("0.000")


def test_later_loads_of_the_fact_take_only_later_trips(spark):
    table = work_path(spark, "fact_loads")

    def load(*trips, **options):
        """Load trips made up for the test: (id, pickup day of 2024, total)."""
        none = dict.fromkeys(d.FACT_CONTRACT.names)
        rows = [none | {"trip_id": i, "pickup_datetime": dt.datetime(2024, 1, 1) + dt.timedelta(days=day - 1), "total_amount": Decimal(total)} for i, day, total in trips]
        candidate = spark.createDataFrame([tuple(r.values()) for r in rows], d.FACT_CONTRACT)
        return sorted((r["trip_id"], int(r["total_amount"])) for r in d.load_fact_incremental(spark, table, candidate, **options).collect())

    assert load(("a", 1, 10), ("b", 2, 20)) == [("a", 10), ("b", 20)]
    assert load(("a", 1, 11), ("b", 2, 20), ("c", 3, 30)) == [("a", 10), ("b", 20), ("c", 30)]
    files = lambda: set(spark.read.parquet(table).inputFiles())
    first = files()
    assert load(("a", 1, 11), ("c", 3, 30)) == [("a", 10), ("b", 20), ("c", 30)]
    assert files() == first  # nothing later, so nothing written
    assert load(("a", 1, 11), ("d", 45, 40)) == [("a", 10), ("b", 20), ("c", 30), ("d", 40)]
    assert first < files()  # February's file is new, January's stay
    assert load(("a", 1, 11), full_refresh=True) == [("a", 11)]
