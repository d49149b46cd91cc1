import datetime as dt
import glob
import os
import uuid

from pyspark.sql import functions as F

from farebox.session import work_path
from farebox.sources import files as fl
from farebox.sources import tables

YELLOW_DDL = (
    "VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, passenger_count int, "
    "trip_distance double, PULocationID int, DOLocationID int, total_amount double"
)


def _yellow(spark, sf):
    return tables.yellow(spark, sf).select(*[c.split()[0] for c in YELLOW_DDL.split(", ")])


def test_csv_round_trip_and_inference(spark, sf0001):
    root = work_path(spark, "files_csv")
    src = _yellow(spark, sf0001)
    src.write.option("header", True).option("timestampFormat", fl.TIMESTAMP_FORMAT).option("compression", "gzip").csv(root)
    back = fl.read_csv(spark, root, YELLOW_DDL)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    inferred = fl.read_csv_inferred(spark, root)
    assert dict(inferred.dtypes)["trip_distance"] == "double" and inferred.count() == src.count()


def test_months_tries_parquet_then_csv_and_skips_missing(spark, sf0001):
    root = work_path(spark, "files_months")
    y = tables.yellow(spark, sf0001)
    y.filter(F.col("source_file").contains("2024-01")).drop("source_file").write.parquet(f"{root}/yellow_tripdata_2024-01.parquet")
    feb = y.filter(F.col("source_file").contains("2024-02")).drop("source_file")
    tmp = f"{root}/_feb_csv"
    feb.coalesce(1).write.option("header", True).option("timestampFormat", fl.TIMESTAMP_FORMAT).option("compression", "gzip").csv(tmp)
    part = [p for p in glob.glob(tmp.replace("file:", "") + "/part-*")][0]
    os.rename(part, f"{root}/yellow_tripdata_2024-02.csv.gz".replace("file:", ""))
    schema = y.drop("source_file").schema
    out = fl.read_months(spark, root, ["yellow", "green"], dt.date(2024, 1, 1), dt.date(2024, 3, 31), {"yellow": schema})
    assert out.count() == y.filter(F.col("source_file").rlike("2024-0[12]")).count()
    try:
        fl.read_months(spark, root, ["green"], dt.date(2024, 1, 1), dt.date(2024, 3, 31))
        raise AssertionError("no files should fail")
    except FileNotFoundError:
        pass


def test_drifting_files_merge_by_name(spark, sf0001):
    root = work_path(spark, "files_drift")
    tables.yellow(spark, sf0001).write.parquet(f"{root}/y")
    tables.green(spark, sf0001).write.parquet(f"{root}/g")
    out = fl.read_drifting(spark, [f"{root}/y", f"{root}/g"])
    assert out.count() == tables.yellow(spark, sf0001).count() + tables.green(spark, sf0001).count()
    assert out.filter(F.col("lpep_pickup_datetime").isNotNull() & F.col("tpep_pickup_datetime").isNotNull()).count() == 0


def test_json_selector(spark, sf0001):
    root = work_path(spark, "files_json")
    pages = tables.load(spark, sf0001, "product_pages")
    pages.filter("page_offset = 0").select("body").limit(1).write.text(root)
    out = fl.read_json(spark, root, "products")
    assert out.count() == 30 and "brand" in out.columns


def test_tables_views_and_writers(spark, sf0001):
    name = f"t_{uuid.uuid4().hex[:8]}"
    loc = work_path(spark, "files_tables")
    src = _yellow(spark, sf0001)
    fl.ensure_table(spark, name, src.schema, loc)
    fl.append_rows(src, name)
    fl.append_rows(src, name)
    assert spark.table(name).count() == 2 * src.count()
    fl.truncate_insert(src, name)
    assert spark.table(name).count() == src.count()
    got = fl.sql_over_views(spark, {"trips": src}, "SELECT count(*) AS n FROM trips WHERE VendorID = :v", {"v": 2}).first()["n"]
    assert got == src.filter("VendorID = 2").count()
    out = work_path(spark, "files_out")
    fl.write_parquet(src, out, files=3)
    assert len(glob.glob(out.replace("file:", "") + "/part-*.parquet")) == 3
    paths = fl.write_dataset({"a": src, "b": src.limit(5)}, work_path(spark, "files_ds"), "taxi")
    assert spark.read.parquet(paths["b"]).count() == 5
    audit = work_path(spark, "files_audit")
    assert fl.write_with_audit(src, work_path(spark, "files_audited"), audit, "trips", "load-1") == src.count()
    assert spark.read.parquet(audit).first()["row_count"] == src.count()
    prov = fl.add_provenance(spark.read.parquet(out), "yellow")
    assert prov.filter(F.col("source_file").startswith("part-")).count() == src.count()


def test_external_csv_table(spark, sf0001):
    root = work_path(spark, "files_ext")
    src = _yellow(spark, sf0001)
    src.write.option("header", True).option("timestampFormat", fl.TIMESTAMP_FORMAT).csv(root)
    t = fl.external_table(spark, f"ext_{uuid.uuid4().hex[:8]}", root, YELLOW_DDL)
    assert t.count() == src.count()


def _write_text(spark, path, *lines):
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(path)


def test_csv_fields_keep_every_character(spark):
    root = work_path(spark, "files_quoted")
    _write_text(spark, root, "a,b,t", 'NA,"say ""x"", y",2024-01-31 08:15:00', ' null ,"two\nlines \\",2024-01-31 08:15:00.000001', ',"",2024-01-31 08:15:00.5', 'é\\,"\r",')
    rows = fl.read_csv(spark, root, "a string, b string, t timestamp", line_breaks=True).collect()
    assert [(r.a, r.b) for r in rows] == [("NA", 'say "x", y'), (" null ", "two\nlines \\"), (None, ""), ("é\\", "\r")]
    assert [r.t and r.t.microsecond for r in rows] == [0, 1, 500_000, None]


def test_types_fit_every_value_of_every_file(spark):
    root = work_path(spark, "files_types")
    header = "i,l,d,t,mixed,spaced,none,day,wide"
    _write_text(spark, f"{root}/m=1", header, "1,1,1,2024-01-01 00:00:00,1,5,,2024-01-01,9223372036854775808", "-7,2147483648,2.5,2024-01-01 00:00:00.25,,6,,,1")
    _write_text(spark, f"{root}/m=2", header, "2147483647,,1e9,,2024-01-01 00:00:00, 7,\"\",,", "3,,NaN,2024-02-30 00:00:00,,,,,")
    got = {r.column_name: (r.inferred_type, r.empty_values) for r in fl.infer_csv_types(spark, root).collect()}
    assert got == {"i": ("int", 0), "l": ("bigint", 2), "d": ("double", 0), "t": ("string", 1), "mixed": ("string", 2),
                   "spaced": ("string", 1), "none": ("string", 4), "day": ("string", 3), "wide": ("double", 2)}
    one = {r.column_name: r.inferred_type for r in fl.infer_csv_types(spark, f"{root}/m=1").collect()}
    assert one["t"] == "timestamp" and one["spaced"] == "int"
