from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from farebox.session import work_path
from farebox.sources.files import make_folder
from farebox.streaming import arrivals
from farebox.streaming.live import stop_cleanly


def test_files_that_arrive_while_the_load_runs(spark, tmp_path):
    # Made-up trip files: one older than its month, a text with a line break, an empty one, and one of another service.
    files = {
        "fhv_tripdata_2024-02.csv": ['B1,2024-01-31 23:59:59', '"B\n""2",2024-02-01 00:00:00', '"B\n""2",2024-02-01 00:00:00'],
        "fhv_tripdata_2024-01.csv": [',2024-01-05 10:00:00.250000', '"",'], "fhv_tripdata_2024-03.csv": [], "green_tripdata_2024-01.csv": ["x,2024-01-01 00:00:00"],
    }
    root, landing = work_path(spark, "arrivals_test"), tmp_path / "landing"
    make_folder(spark, str(landing))
    schema = StructType.fromDDL("base string, pickup timestamp")
    assert arrivals.loaded_trips(spark, "fhv", schema, root).count() == 0
    for _ in range(2):  # the second time each file comes again, and the load resumes
        query = arrivals.start_file_load(spark, str(landing), "fhv", schema, root, "1 second")
        for name, rows in files.items():
            (tmp_path / name).write_text("\n".join(["base,pickup", *rows, ""]))
            (tmp_path / name).rename(landing / name)
            query.processAllAvailable()
        stop_cleanly(query)
    trips = arrivals.loaded_trips(spark, "fhv", schema, root)
    assert sorted((str(r.base), str(r.pickup)) for r in trips.collect()) == [
        ("", "None"), ('B\n"2', "2024-02-01 00:00:00"), ('B\n"2', "2024-02-01 00:00:00"), ("B1", "2024-01-31 23:59:59"), ("None", "2024-01-05 10:00:00.250000"),
    ]
    log = {r.source_file: (r.row_count, str(r.first_pickup), r.late_rows) for r in arrivals.load_log({"fhv": (trips, "pickup")}).collect()}
    assert log == {"fhv_tripdata_2024-02.csv": (3, "2024-01-31 23:59:59", 1), "fhv_tripdata_2024-01.csv": (2, "2024-01-05 10:00:00.250000", 0)}


def test_rows_are_stored_without_sorting_them(spark, tmp_path, monkeypatch):
    spark.sql(f"CREATE TABLE arrivals_by_file (base STRING, source_file STRING) USING parquet PARTITIONED BY (source_file) LOCATION '{tmp_path}/table'")
    plans, parquet = [], DataFrameWriter.parquet

    def explained(writer, path):
        plans.append(writer._df.sparkSession.sql("EXPLAIN INSERT INTO arrivals_by_file SELECT string(id), string(id) FROM range(3)").first()[0])
        parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explained)
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "fhv_tripdata_2024-01.csv").write_text("base\nB1\n")  # made up
    try:
        stop_cleanly(arrivals.start_file_load(spark, f"{tmp_path}/landing", "fhv", StructType.fromDDL("base string"), work_path(spark, "arrivals_test"), "1 second"))
    finally:
        spark.sql("DROP TABLE arrivals_by_file")
    assert plans and all("Insert" in p and "Sort" not in p for p in plans)
