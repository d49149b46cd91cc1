"""File readers and writers: typed and inferred CSV, Parquet trees, JSON documents,
monthly service files, files whose columns drift, external tables, and table sinks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: Quotes are doubled within quotes.  The character for NULL occurs in no text, so that only bare empty fields are NULL.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "nullValue": "\0", "timestampFormat": f"{TIMESTAMP_FORMAT}[.SSSSSS]"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: StructType | str, line_breaks: bool = False) -> DataFrame:
    """Typed CSV (plain or gzip) with a header.

    Empty fields are NULL, quoted empty fields are empty texts, and everything else is text as it
    stands: quotes are doubled, spaces and backslashes stay, 'NA' is no NULL.  Timestamps read
    ``yyyy-MM-dd HH:mm:ss``, with up to six digits after the second.  ``line_breaks`` allows line
    breaks within quotes; a file is then read by one task, as a gzip file always is, so
    repartition after reading when it feeds heavy work."""
    return (
        spark.read.schema(schema)
        .options(**CSV_FORMAT, multiLine=line_breaks, mode="PERMISSIVE")
        .csv(paths if isinstance(paths, str) else list(paths))
    )


def infer_csv_types(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row (column_name, inferred_type, empty_values) for each column of CSV files with one header.

    The type is the first of int, bigint, double, timestamp and string that every non-empty value
    of every file fits; string for a column without values.  All files, and the folders below a
    path, are read in one pass, in which tasks only keep the widest type that they saw.  A file
    with another header is refused.
    """
    reader = spark.read.options(**CSV_FORMAT, multiLine=True, recursiveFileLookup=True)
    files = paths if isinstance(paths, str) else list(paths)
    names = reader.csv(files).columns
    text = reader.schema(StructType([StructField(n, StringType()) for n in names])).option("enforceSchema", False).csv(files)

    def width(name: str) -> Column:
        value = F.nullif(F.col(f"`{name}`"), F.lit(""))
        whole = value.rlike(r"^[+-]?\d+\z")
        number = value.rlike(r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?Infinity|NaN)\z")
        time = value.rlike(r"^\d{4,6}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z") & value.try_cast("timestamp").isNotNull()
        fits = [whole & value.try_cast("int").isNotNull(), whole & value.try_cast("bigint").isNotNull(), number, time, value.isNotNull()]
        kind = F.lit(None)
        for rank, fit in reversed(list(enumerate(fits))):
            kind = F.when(fit, rank).otherwise(kind)
        return kind

    seen = [F.struct(F.min(width(n)).alias("least"), F.max(width(n)).alias("most"), F.count_if(F.coalesce(F.col(f"`{n}`"), F.lit("")) == "").alias("empty")).alias(str(i)) for i, n in enumerate(names)]
    columns = [F.struct(F.lit(n).alias("column_name"), F.col(str(i)).alias("seen")) for i, n in enumerate(names)]
    types = F.array(*map(F.lit, ("int", "bigint", "double", "timestamp", "string")))
    # a column that holds both times and numbers is text
    most = F.when((F.col("seen.most") == 3) & (F.col("seen.least") < 3), 4).otherwise(F.coalesce("seen.most", F.lit(4)))
    return text.agg(*seen).select(F.inline(F.array(*columns))).select("column_name", F.get(types, most).alias("inferred_type"), F.col("seen.empty").alias("empty_values"))


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str], sampling_ratio: float = 1.0) -> DataFrame:
    """CSV with column types inferred from a sample of the rows."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(paths if isinstance(paths, str) else list(paths))
    )


def read_parquet(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None = None, recursive: bool = False) -> DataFrame:
    """Parquet by file, folder, glob or (with ``recursive``) a whole folder tree; the column
    subset is pruned in the scan."""
    reader = spark.read.option("recursiveFileLookup", recursive)
    df = reader.parquet(*([paths] if isinstance(paths, str) else list(paths)))
    return df.select(*columns) if columns else df


def read_drifting(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Parquet files whose columns differ: columns are matched by name and absent ones are
    NULL.  Files are read in groups of identical schema (one scan per group) and groups are
    unioned by name; a column whose type differs between groups is widened to text."""
    groups: dict[str, list[str]] = {}
    schemas: dict[str, StructType] = {}
    for p in paths:
        schema = spark.read.parquet(p).schema
        groups.setdefault(schema.json(), []).append(p)
        schemas[schema.json()] = schema
    types: dict[str, set[str]] = {}
    for schema in schemas.values():
        for f in schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    frames = []
    for key, files in groups.items():
        df = spark.read.parquet(*files)
        cols = [F.col(c).cast("string").alias(c) if len(types[c]) > 1 else F.col(c) for c in df.columns]
        frames.append(df.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_json(spark: SparkSession, path: str, selector: str) -> DataFrame:
    """Records of the array at ``selector`` (dot path) in multi-line JSON documents."""
    doc = spark.read.option("multiLine", True).json(path)
    return doc.select(F.explode(F.col(selector)).alias("_r")).select("_r.*")


def month_paths(root: str, service: str, months: Sequence[str], ext: str) -> list[str]:
    return [f"{root.rstrip('/')}/{service}_tripdata_{m}.{ext}" for m in months]


def read_months(
    spark: SparkSession,
    root: str,
    services: Sequence[str],
    start: dt.date | None = None,
    end: dt.date | None = None,
    csv_schemas: Mapping[str, StructType] | None = None,
) -> DataFrame:
    """Service x month files between the months of ``start`` and ``end`` (both included;
    default: last month).  Each service-month is taken as Parquet when present, else as
    CSV.gz; missing files are skipped; one scan per service and format; the services are
    merged by name with a ``taxi_type`` tag.  No file at all is an error."""
    from farebox.plans.ingestion import month_names, month_number

    previous = month_number(dt.date.today()) - 1
    months = month_names(*(month_number(day) if day else previous for day in (start, end)))
    frames = []
    for service in services:
        parquet, csv = [], []
        for m, pq, gz in zip(months, month_paths(root, service, months, "parquet"), month_paths(root, service, months, "csv.gz")):
            if path_exists(spark, pq):
                parquet.append(pq)
            elif path_exists(spark, gz):
                csv.append(gz)
        parts = []
        if parquet:
            parts.append(spark.read.parquet(*parquet))
        if csv:
            schema = (csv_schemas or {}).get(service)
            parts.append(read_csv(spark, csv, schema) if schema else read_csv_inferred(spark, csv))
        for p in parts:
            frames.append(p.withColumn("taxi_type", F.lit(service)))
    if not frames:
        raise FileNotFoundError(f"no {list(services)} files for {months} under {root}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def external_table(spark: SparkSession, name: str, location: str, schema: StructType | str, fmt: str = "csv") -> DataFrame:
    """A catalog table over files without copying them.  CSV tables skip the header and
    ignore surplus fields."""
    options = {"header": "true", "mode": "PERMISSIVE", "timestampFormat": TIMESTAMP_FORMAT} if fmt == "csv" else {}
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source=fmt, schema=schema, **options)
    return spark.table(name)


def load_seed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A small lookup shipped as CSV, typed by ``schema``."""
    return read_csv(spark, path, schema, line_breaks=True)


def ensure_table(spark: SparkSession, name: str, schema: StructType | str, location: str) -> DataFrame:
    """Create a typed Parquet table at ``location`` if it does not exist yet."""
    ddl = schema if isinstance(schema, str) else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def truncate_insert(df: DataFrame, name: str) -> None:
    """Empty a table and refill it, keeping its definition."""
    df.select(*df.sparkSession.table(name).columns).write.insertInto(name, overwrite=True)


def append_rows(df: DataFrame, name: str) -> None:
    """Add rows to a table; a re-run adds them again (deduplicate downstream)."""
    df.select(*df.sparkSession.table(name).columns).write.insertInto(name, overwrite=False)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query under a name without storing rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], sql: str, args: Mapping | None = None) -> DataFrame:
    """Name DataFrames as views and query them with (parameterised) SQL."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args) if args else None)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None) -> None:
    """Parquet sink; ``files`` sets the number of output files (a shuffle to raise it, a
    merge of partitions to lower it)."""
    if files:
        current = df.rdd.getNumPartitions()
        df = df.coalesce(files) if files < current else df.repartition(files)
    df.write.mode(mode).parquet(path)


def write_table(df: DataFrame, name: str, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Store a result as a catalog table at ``path``."""
    df.write.format(fmt).mode(mode).option("path", path).saveAsTable(name)


def copy_tables(sources: Mapping[str, DataFrame], schema: str, location: str) -> DataFrame:
    """Copy whole tables into a schema of Spark's catalog, in place of earlier copies.

    The schema is created at ``location`` if it doesn't exist.  Returns one row (table_name,
    row_count, column_count) for each copy, as read back.
    """
    spark = next(iter(sources.values())).sparkSession
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")
    arrived = []
    for name, rows in sources.items():
        rows.write.mode("overwrite").saveAsTable(f"{schema}.{name}")
        copy = spark.table(f"{schema}.{name}")
        arrived.append(copy.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"), F.lit(len(copy.columns)).alias("column_count")))
    return reduce(DataFrame.unionAll, arrived)


def write_dataset(tables: Mapping[str, DataFrame], root: str, schema: str, mode: str = "overwrite") -> dict[str, str]:
    """Write several tables under a ``root/schema/table`` layout; returns their paths."""
    out = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{schema}/{name}"
        df.write.mode(mode).parquet(path)
        out[name] = path
    return out


def add_provenance(df: DataFrame, service: str | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Stamp each row with the file it came from, the service and the load time."""
    out = df.withColumn("source_file", F.col("_metadata.file_name"))
    if service is not None:
        out = out.withColumn("taxi_type", F.lit(service))
    if loaded_at is not None:
        out = out.withColumn("extracted_at", F.lit(loaded_at).cast("timestamp"))
    return out


def file_stats(table_path: str, spark: SparkSession, partition_col: str) -> DataFrame:
    """Per partition of a stored table: rows, files and mean file size in bytes."""
    df = spark.read.parquet(table_path)
    per_file = df.groupBy(partition_col, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).agg(
        F.count("*").alias("rows")
    )
    return (
        per_file.groupBy(partition_col)
        .agg(F.sum("rows").alias("row_count"), F.count("*").alias("files"), F.avg("size").alias("mean_file_bytes"))
        .orderBy(F.desc("row_count"), F.asc(partition_col))
    )


def write_with_audit(df: DataFrame, path: str, audit_path: str, table: str, load_id: str, mode: str = "append") -> int:
    """Write ``df`` and append one audit row (table, rows written, load id, time).  The row
    count is observed during the write itself, not by a second scan."""
    obs = Observation(f"audit_{table}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    rows = obs.get["rows"]
    spark = df.sparkSession
    spark.createDataFrame(
        [(table, int(rows), load_id, dt.datetime.now(dt.timezone.utc))],
        "table_name string, row_count long, load_id string, loaded_at timestamp",
    ).write.mode("append").parquet(audit_path)
    return int(rows)
