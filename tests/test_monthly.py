import datetime as dt
import os

import pytest

from farebox.plans import ingestion, monthly
from farebox.session import work_path
from tests.compare import assert_same, duck, spark_rows


def test_months_are_cut_where_they_begin():
    days = [dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 5)]
    assert list(monthly.month_intervals(days[0], days[-1])) == list(zip(days, days[1:]))


def test_report_after_each_month_matches_reference_sql(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert_same(monthly.run_monthly_reports(spark, odd), duck(odd), monthly.MONTHLY_REPORTS_SQL)


def test_repeated_runs_and_late_files(spark, sf001):
    root, spring = work_path(spark, "monthly_test"), [dt.date(2024, m, 1) for m in (3, 4, 5)]
    once = spark_rows(monthly.run_schedule(spark, sf001, root, spring[0], spring[1]))
    assert spark_rows(monthly.run_interval(spark, sf001, root, spring[0], spring[1])) == once
    monthly.run_interval(spark, sf001, root, spring[1], spring[2])
    again = monthly.run_interval(spark, sf001, root, spring[0], spring[1])
    march = [r for r in spark_rows(again) if r[0] < spring[1]]
    assert sum(r[3] for r in march) > sum(r[3] for r in once)
    staged = ingestion.run_stage_trips_interval(spark, sf001)
    assert sum(r[3] for r in march) <= staged.where("month(pickup_datetime) = 3").count()


def test_month_without_files_changes_nothing(spark, sf0001):
    root = work_path(spark, "monthly_test")
    with pytest.raises(FileNotFoundError):
        monthly.run_interval(spark, sf0001, root, dt.date(2031, 1, 1), dt.date(2031, 2, 1))
    before = spark_rows(monthly.run_interval(spark, sf0001, root, dt.date(2024, 12, 1), dt.date(2025, 1, 1)))
    with pytest.raises(FileNotFoundError):
        monthly.run_schedule(spark, sf0001, root, dt.date(2025, 1, 1), dt.date(2025, 1, 9))
    assert spark_rows(spark.read.parquet(f"{root}/report").drop("part")) == before


def test_a_run_reads_only_its_own_months(spark, sf0001):
    root = work_path(spark, "monthly_test")
    april = dt.date(2024, 4, 1), dt.date(2024, 5, 1)
    once = spark_rows(monthly.run_interval(spark, sf0001, root, *april))
    for part in ("raw/taxi_type=yellow/pickup_month=2024-02", "staged/part=2024-02", "staged/part=2024-05"):
        # no Parquet file: made up for the test, so that reading it fails
        spark.createDataFrame([("unreadable",)], "value string").write.mode("append").text(f"{root}/{part}")
    assert spark_rows(monthly.run_interval(spark, sf0001, root, *april)) == once
