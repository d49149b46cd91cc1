import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from farebox.plans import reports as r
from tests.compare import assert_same, duck

CASES = [
    ("trip_profile", r.run_trip_profile, r.TRIP_PROFILE_SQL, False),
    ("daily_zone_max", r.run_daily_zone_max, r.DAILY_ZONE_MAX_SQL, False),
    ("max_trip_hours", r.run_max_trip_hours, r.MAX_TRIP_HOURS_SQL, False),
    ("daily_trip_summary", r.run_daily_trip_summary, r.DAILY_TRIP_SUMMARY_SQL, True),
    ("running_and_moving", r.run_running_and_moving_daily_revenue, r.RUNNING_AND_MOVING_DAILY_REVENUE_SQL, False),
    ("source_freshness", r.run_source_freshness, r.SOURCE_FRESHNESS_SQL, False),
    ("distinct_vendors", r.run_distinct_vendors_in_range, r.DISTINCT_VENDORS_IN_RANGE_SQL, False),
    ("route_labels", r.run_trip_route_labels, r.TRIP_ROUTE_LABELS_SQL, False),
    ("unknown_zones", r.run_trips_with_unknown_zones, r.TRIPS_WITH_UNKNOWN_ZONES_SQL, False),
    ("zones_without_trips", r.run_zones_without_trips, r.ZONES_WITHOUT_TRIPS_SQL, False),
    ("rarest_pickup_zones", r.run_rarest_pickup_zones, r.RAREST_PICKUP_ZONES_SQL, True),
    ("longest_under_100", r.run_longest_trip_day_under_100mi, r.LONGEST_TRIP_DAY_UNDER_100MI_SQL, False),
    ("pickup_gaps", r.run_pickup_gaps_by_zone, r.PICKUP_GAPS_BY_ZONE_SQL, False),
    ("top_revenue_zone", r.run_top_revenue_zone, r.TOP_REVENUE_ZONE_SQL, False),
    ("top_tip_destination", r.run_top_tip_destination, r.TOP_TIP_DESTINATION_SQL, False),
    ("hourly_zone_revenue", r.run_hourly_zone_revenue, r.HOURLY_ZONE_REVENUE_SQL, False),
    ("compare_services", r.run_compare_services_hourly, r.COMPARE_SERVICES_HOURLY_SQL, False),
    ("duration_p90", r.run_duration_vs_zone_p90, r.DURATION_VS_ZONE_P90_SQL, False),
    ("top_routes", r.run_top_routes, r.TOP_ROUTES_SQL, True),
    ("longest_trips_by_day", r.run_longest_trips_by_day, r.LONGEST_TRIPS_BY_DAY_SQL, True),
    ("trips_on_date", r.run_trips_on_date, r.TRIPS_ON_DATE_SQL, False),
    ("top_bases", r.run_top_dispatching_bases, r.TOP_DISPATCHING_BASES_SQL, True),
    ("monthly_revenue_raw", r.run_monthly_revenue_raw, r.MONTHLY_REVENUE_RAW_SQL, False),
]


@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, sf001, name, fn, sql, ordered):
    assert_same(fn(spark, sf001), duck(sf001), sql, ordered=ordered)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rank_fares_ranks_and_row_numbers(spark, data_root, tables):
    import os

    path = os.path.join(data_root, tables)
    df = r.run_rank_fares_by_zone(spark, path)
    con = duck(path)
    assert_same(df.drop("rn"), con, r.RANK_FARES_BY_ZONE_SQL)
    # row numbers are a permutation 1..n per zone consistent with the ranks
    bad = df.groupBy("PULocationID").agg(
        F.count("*").alias("n"), F.countDistinct("rn").alias("d"), F.min("rn").alias("lo"), F.max("rn").alias("hi")
    ).filter("n != d or lo != 1 or hi != n")
    assert bad.count() == 0
    assert df.filter((F.col("rn") < F.col("rnk"))).count() == 0


def test_base_codes(spark):
    df = spark.createDataFrame([("B00021",), ("B00009",), ("B05000",), (" b00123 ",), (None,)], "dispatching_base_num string")
    got = {x[0]: x[1] for x in r.base_code_labels(df).collect()}
    assert got == {"B00021": "s/015", "B00009": "a/009", "B05000": "e/1388", " b00123 ": None}


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = {x[0]: x[1] for x in r.run_approx_distinct_pickup_zones(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT date_trunc('month', tpep_pickup_datetime)::TIMESTAMP, count(DISTINCT PULocationID) FROM yellow_trips GROUP BY 1"
    ).fetchall())
    assert len(approx) == len(exact)
    for k, v in exact.items():
        assert abs(approx[k.replace(tzinfo=None) if k.tzinfo else k] - v) <= 0.05 * v


def test_base_code_labels_match_reference_sql(spark, sf001, data_root):
    import os

    from farebox.plans import reports
    from tests.compare import assert_same, duck

    for tables_dir in (sf001, os.path.join(data_root, "odd")):
        assert_same(reports.run_base_code_labels(spark, tables_dir), duck(tables_dir), reports.BASE_CODE_LABELS_SQL)


def test_days_are_utc_wherever_the_driver_is(spark, monkeypatch):
    day = dt.date(2024, 3, 5)
    times = [(dt.datetime(2024, 3, 5, h, tzinfo=dt.timezone.utc),) for h in (0, 12, 23)] + [(dt.datetime(2024, 3, 6, 2, tzinfo=dt.timezone.utc),)]
    trips = spark.createDataFrame(times, "pickup_datetime timestamp")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert r.trips_on_date(trips, day).first()["trip_count"] == 3
    finally:
        monkeypatch.undo()
        time.tzset()


def test_freshness_of_an_empty_source_passes(spark):
    empty = spark.createDataFrame([], "tpep_pickup_datetime timestamp")
    assert r.source_freshness(empty, r.FRESHNESS_NOW).first()["status"] == "pass"
