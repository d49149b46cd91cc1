import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farebox.plans import demand
from farebox.session import work_path
from tests.compare import duck, spark_rows

DECEMBER = dt.date(2024, 12, 1)

#: DuckDB: trips per zone and day of December, and the zone's mean per day of the months before.
ZONE_MEANS = """
WITH t AS (SELECT PULocationID AS id, CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS d FROM yellow_trips),
days AS (SELECT id, d, count(*) AS n FROM t GROUP BY ALL),
means AS (SELECT id, count(*) / 335 AS mean FROM t WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-11-30' GROUP BY 1)
SELECT locationid, CAST(day AS DATE), coalesce(mean, 0), coalesce(n, 0)
FROM (SELECT DISTINCT locationid FROM taxi_zones) CROSS JOIN range(DATE '2024-12-01', DATE '2025-01-01', INTERVAL 1 DAY) r(day)
LEFT JOIN means ON means.id = locationid LEFT JOIN days ON days.id = locationid AND d = day
ORDER BY 1, 2
"""


def test_forecasts_are_near_the_best_constant(spark, sf001, data_root):
    for tables_dir in (sf001, os.path.join(data_root, "odd")):
        got = sorted(map(tuple, demand.run_forecast_zone_demand(spark, tables_dir).collect()))
        want = duck(tables_dir).execute(ZONE_MEANS).fetchall()
        assert [(z, d, n) for z, d, _, n in got] == [(z, d, n) for z, d, _, n in want]
        error = lambda rows: sum((p - n) ** 2 for _, _, p, n in rows)
        assert min(p for _, _, p, _ in got) >= 0 and error(got) <= 1.1 * error(want)


def test_weekly_patterns_are_found_and_later_trips_ignored(spark):
    # Made up: zone 1 has ten trips on Mondays and one on other days, zone 2 two a day, zone 3 none.
    days = spark.range(366).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    trips = days.select(F.explode(F.expr("concat(array_repeat(1, if(weekday(day) = 0, 10, 1)), array(2, 2, null))")).alias("PULocationID"), F.col("day").cast("timestamp").alias("tpep_pickup_datetime"))
    zones = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "locationid int")
    model_dir = work_path(spark, "demand_test")
    got = demand.forecast_month(trips, zones, DECEMBER, model_dir).collect()
    assert len(got) == 3 * 31 and all(abs(r.predicted_trips - r.actual_trips) < 0.6 for r in got)
    history = demand.forecast_month(trips.where("tpep_pickup_datetime < '2024-12-01'"), zones, DECEMBER, model_dir)
    assert {r[:3] for r in spark_rows(history)} == {(r.locationid, r.trip_date, r.predicted_trips) for r in got}
    assert history.agg(F.sum("actual_trips")).first()[0] == 0


def test_short_history_is_refused(spark, sf0001):
    with pytest.raises(ValueError, match="two months"):
        demand.run_forecast_zone_demand(spark, sf0001, dt.date(2024, 2, 1))
    assert demand.run_forecast_zone_demand(spark, sf0001, dt.date(2024, 3, 1)).count() == 265 * 31
