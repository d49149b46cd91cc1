import datetime as dt

from pyspark.sql import functions as F

from farebox.operators.merge import delete_insert, merge_insert_only, merge_upsert, rows_after_max, DuplicateKeyError
from farebox.plans import ingestion as ing
from farebox.session import work_path
from farebox.sources import tables


def test_insert_only_merge_keeps_source_repeats(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    source = spark.createDataFrame([("a", 2), ("b", 3), ("b", 3)], "k string, v int")
    once = target.unionByName(merge_insert_only(target, source, "k"))
    twice = once.unionByName(merge_insert_only(once, source, "k"))
    assert sorted(tuple(r) for r in twice.collect()) == [("a", 1), ("b", 3), ("b", 3)]


def test_upsert_and_rows_after_max(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    out = merge_upsert(merge_upsert(target, source, ["k"]), source, ["k"])
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1), ("b", 20), ("c", 30)]
    try:
        merge_upsert(target, source.unionByName(source), ["k"])
        raise AssertionError("duplicate keys accepted")
    except DuplicateKeyError:
        pass
    t = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0),)], "ts timestamp")
    s = spark.createDataFrame([(dt.datetime(2024, 1, 1, 9, 59),), (dt.datetime(2024, 1, 1, 10, 0),), (dt.datetime(2024, 1, 1, 10, 1),)], "ts timestamp")
    assert [r[0].minute for r in rows_after_max(t, s, "ts").collect()] == [1]


def test_monthly_load_is_idempotent(spark, sf001):
    out = ing.run_ingest_monthly_trips(spark, sf001)
    month = tables.yellow(spark, sf001).filter(F.col("source_file") == "yellow_tripdata_2024-01.csv.gz")
    assert out.count() == month.count()
    assert out.filter(F.length("unique_row_id") != 32).count() == 0


def test_backfill_matches_month_by_month_rule(spark, sf001):
    out = ing.run_backfill_trip_months(spark, sf001)
    raw = ing.fingerprint_rows(tables.yellow(spark, sf001), "yellow")
    rows = raw.select("filename", "unique_row_id").collect()
    seen, expected = set(), 0
    for month in [f"2024-{m:02d}" for m in range(1, 7)]:
        ids = [r[1] for r in rows if r[0] == ing.month_file("yellow", month)]
        expected += sum(1 for i in ids if i not in seen)
        seen.update(ids)
    assert out.count() == expected


def test_interval_refresh_equals_full_build(spark, sf001):
    refreshed = ing.run_stage_trips_interval(spark, sf001)
    full = ing.stage_interval(tables.yellow(spark, sf001), tables.green(spark, sf001),
                              tables.payment_names(spark, sf001), ing.YEAR_START, ing.YEAR_END)
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0
    report = ing.run_daily_payment_report(spark, sf001)
    once = ing.daily_payment_report(full)
    assert report.exceptAll(once).count() == 0 and once.exceptAll(report).count() == 0


def test_partitioned_table_prunes_dates(spark, sf001):
    table = ing.run_warehouse_partitioned_trips(spark, sf001)
    q = table.filter(F.col("pickup_date").between(dt.date(2024, 3, 1), dt.date(2024, 3, 15))).select("VendorID").distinct()
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    raw = tables.yellow(spark, sf001).filter(F.to_date("tpep_pickup_datetime").between(dt.date(2024, 3, 1), dt.date(2024, 3, 15))).select("VendorID").distinct()
    assert sorted(map(tuple, q.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)


def test_lake_keeps_file_month(spark, sf001):
    lake = ing.run_csv_to_parquet_lake(spark, sf001)
    raw = tables.yellow(spark, sf001)
    assert lake.count() == raw.count()
    bad = lake.filter(F.month("tpep_pickup_datetime") != F.col("month")).count()
    late_rows = raw.filter(F.month("tpep_pickup_datetime") != F.substring("source_file", 22, 2).cast("int")).count()
    assert bad == late_rows


def test_snake_case_names():
    assert [ing.snake_case(n) for n in ["VendorID", "RatecodeID", "PULocationID", "DOLocationID", "tpep_pickup_datetime"]] == [
        "vendor_id", "ratecode_id", "pu_location_id", "do_location_id", "tpep_pickup_datetime"]


def test_delete_keeps_unknown_predicate(spark, sf001):
    out = ing.run_delete_matching_trips(spark, sf001)
    raw = tables.yellow(spark, sf001)
    removed = raw.filter((F.col("passenger_count") == 0) | (F.col("trip_distance") == 0)).count()
    assert out.count() == raw.count() - removed
    assert out.filter(F.col("passenger_count").isNull()).count() > 0


def test_loads_merges_and_interval_refreshes_match_reference_sql(spark, sf001, data_root):
    import os

    from farebox.plans import ingestion
    from tests.compare import assert_same, duck

    cases = [
        (ingestion.run_union_all_services_by_name, ingestion.UNION_ALL_SERVICES_BY_NAME_SQL),
        (ingestion.run_partition_stats, ingestion.PARTITION_STATS_SQL),
        (ingestion.run_delete_matching_trips, ingestion.DELETE_MATCHING_TRIPS_SQL),
        (ingestion.run_stage_trips_interval, ingestion.STAGE_TRIPS_INTERVAL_SQL),
        (ingestion.run_daily_payment_report, ingestion.DAILY_PAYMENT_REPORT_SQL),
        (ingestion.run_merge_upsert_trips, ingestion.MERGE_UPSERT_TRIPS_SQL),
        (ingestion.run_delete_insert_by_key, ingestion.DELETE_INSERT_BY_KEY_SQL),
        (ingestion.run_csv_to_parquet_lake, ingestion.CSV_TO_PARQUET_LAKE_SQL),
        (ingestion.run_warehouse_partitioned_trips, ingestion.WAREHOUSE_PARTITIONED_TRIPS_SQL),
        (ingestion.run_ingest_trip_months, ingestion.INGEST_TRIP_MONTHS_SQL),
    ]
    for tables_dir in (sf001, os.path.join(data_root, "odd")):
        con = duck(tables_dir)
        for run, sql in cases:
            assert_same(run(spark, tables_dir), con, sql)


def test_partition_file_stats_match_the_files_on_disk(spark):
    import os

    import pyarrow.parquet as pq

    # made-up trips over three days, one day busy, plus a trip without a pickup time
    day = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(v, day + dt.timedelta(days=d, minutes=m)) for d, n in ((0, 40), (1, 3), (5, 1)) for m in range(n) for v in (1, 2)]
    rows.append((2, None))
    raw = spark.createDataFrame(rows, "VendorID int, tpep_pickup_datetime timestamp")
    table = ing.publish_partitioned(raw, work_path(spark, "test_partition_files"), "tpep_pickup_datetime", ["VendorID"], parts=4)
    got = {r["pickup_date"]: (r["row_count"], r["file_count"], r["mean_file_bytes"]) for r in ing.partition_file_stats(table).collect()}
    root = os.path.dirname(table.inputFiles()[0].replace("file:", "")).rsplit("/pickup_date=", 1)[0]
    want = {}
    for folder in os.listdir(root):
        if not folder.startswith("pickup_date="):
            continue
        value = folder.split("=", 1)[1]
        date = None if value == "__HIVE_DEFAULT_PARTITION__" else dt.date.fromisoformat(value)
        files = [os.path.join(root, folder, f) for f in os.listdir(os.path.join(root, folder)) if f.endswith(".parquet")]
        files = [f for f in files if pq.ParquetFile(f).metadata.num_rows > 0]
        n_rows = sum(pq.ParquetFile(f).metadata.num_rows for f in files)
        want[date] = (n_rows, len(files), sum(os.path.getsize(f) for f in files) / len(files))
    assert got == want
    assert got[dt.date(2024, 3, 1)][0] == 80 and got[None][0] == 1


def test_month_names_cross_years():
    assert ing.month_names(ing.month_number(dt.date(2023, 11, 30)), ing.month_number(dt.date(2024, 2, 1))) == ["2023-11", "2023-12", "2024-01", "2024-02"]


def test_monthly_load_leaves_files_of_other_months(spark, sf0001):
    from farebox.session import work_path

    target = work_path(spark, "test_months")
    raw = tables.yellow(spark, sf0001)
    ing.load_month(spark, raw, "yellow", "2024-01", target, f"{target}_staging")
    before = set(spark.read.parquet(target).inputFiles())
    ing.load_month(spark, raw, "yellow", "2024-02", target, f"{target}_staging")
    ing.load_month(spark, raw, "yellow", "2024-01", target, f"{target}_staging")
    after = set(spark.read.parquet(target).inputFiles())
    assert before < after and all("2024-02" in f for f in after - before)


def test_reloading_a_key_leaves_the_files_of_others(spark):
    table = work_path(spark, "reloaded")
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "n int, source_file string")
    files = lambda: {f for f in delete_insert(rows.limit(0), table, "source_file").inputFiles() if "source_file=b" in f}
    delete_insert(rows, table, "source_file")
    before = files()
    got = delete_insert(rows.filter("n = 1").withColumn("n", F.lit(9)), table, "source_file")
    assert sorted(map(tuple, got.collect())) == [(3, "b"), (9, "a")]
    assert files() == before != set()
