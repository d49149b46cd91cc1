import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.operators.partitioned import PartitionedTable, bucket_of, month_within
from farebox.session import work_path


def _table(spark, part=None):
    return PartitionedTable(spark, work_path(spark, "partitioned"), StructType.fromDDL("k int, v string"), part if part is not None else F.floor(F.col("k") / 10))


def _files(table, part):
    return {f for f in table.spark.read.parquet(table.path).inputFiles() if f"part={part}/" in f}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_changes_write_only_the_partitions_they_touch(spark):
    table = _table(spark)
    rows = lambda *pairs: spark.createDataFrame(pairs, table.schema)
    assert _rows(table.read()) == []
    table.create(rows((1, "a"), (2, "b"), (11, "c"), (None, "n")))
    before = _files(table, 0)
    assert _rows(table.upsert(rows((11, "d"), (12, "e"), (None, "m")), ["k"])) == [(1, "a"), (11, "d"), (12, "e"), (2, "b"), (None, "m")]
    assert _files(table, 0) == before
    before = _files(table, 1)
    assert _rows(table.replace_where(F.col("k") < 2, rows((0, "z")))) == [(0, "z"), (11, "d"), (12, "e"), (2, "b"), (None, "m")]
    assert _files(table, 1) == before


def test_emptied_partitions_and_no_changes(spark):
    table = _table(spark)
    table.create(spark.createDataFrame([(1, "a"), (11, "b"), (None, None)], table.schema))
    assert _rows(table.replace_where(F.col("k") > 5)) == [(1, "a"), (None, None)]
    assert _rows(table.replace_where(F.col("k").isNull())) == [(1, "a")]
    files = set(spark.read.parquet(table.path).inputFiles())
    table.upsert(table.read().limit(0), ["k"])
    table.replace_where(F.col("k") == 99)
    assert set(spark.read.parquet(table.path).inputFiles()) == files


def test_replacing_fills_some_partitions_and_empties_others(spark):
    table = _table(spark)
    table.create(spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (11, "c"), (21, "d"), (None, "n")], table.schema))
    fresh = spark.createDataFrame([(3, None), (31, "e")], table.schema)
    assert _rows(table.replace_where(F.col("k").isin(1, 11) | F.col("v").isNull(), fresh)) == [(2, "b"), (2, "b"), (21, "d"), (3, None), (31, "e"), (None, "n")]
    assert _rows(table.read(F.col("part") == "0")) == [(2, "b"), (2, "b"), (3, None)]


def _counted(spark, table, keys):
    """Rows with these keys, and how many of them Spark has computed so far."""
    made = spark.sparkContext.accumulator(0)

    def row(k):
        made.add(1)
        return k, str(k)

    return spark.createDataFrame(spark.sparkContext.parallelize(keys, 2).map(row), table.schema), made


def test_a_new_table_computes_its_rows_once(spark):
    table = _table(spark)
    rows, made = _counted(spark, table, [*range(40), 7, None])
    assert _rows(table.create(rows)) == sorted([(k, str(k)) for k in [*range(40), 7, None]], key=str)
    assert made.value == 42


def test_changes_compute_the_rows_that_they_write_once(spark):
    table = _table(spark)
    table.create(spark.createDataFrame([(1, "a"), (99, "b"), (None, "n")], table.schema))
    rows, made = _counted(spark, table, range(40))
    assert table.upsert(rows, ["k"]).count() == 42
    assert made.value == 4 * 40  # for repeated keys, partitions, matching keys and the write
    rows, made = _counted(spark, table, range(40))
    assert table.replace_where(F.col("k") < 99, rows).count() == 42
    assert made.value == 2 * 40  # for partitions and the write


def test_months_within_dates(spark):
    months = spark.createDataFrame([("2023-12",), ("2024-01",), ("2024-02",), ("2024-03",), (None,)], "month string")
    within = lambda *days: [m for m, in months.where(month_within("month", *days)).collect()]
    assert within(dt.date(2024, 1, 1), dt.date(2024, 2, 1)) == ["2024-01"]
    assert within(dt.datetime(2023, 12, 31, tzinfo=dt.timezone.utc), dt.datetime(2024, 2, 1, 1, tzinfo=dt.timezone.utc)) == ["2023-12", "2024-01", "2024-02"]


def test_buckets_of_text_keys(spark):
    table = _table(spark, bucket_of(["v"], 4))
    table.create(spark.createDataFrame([(i, str(i)) for i in range(50)], table.schema))
    table.upsert(spark.createDataFrame([(-1, "7"), (99, "99")], table.schema), ["v"])
    assert _rows(table.read().where("v in ('7', '99')")) == [(-1, "7"), (99, "99")] and table.read().count() == 51
