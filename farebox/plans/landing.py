"""Files that arrive from outside: trip files with declared types, lookups, and copies of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import quality
from farebox.operators.partitioned import stored
from farebox.session import work_path
from farebox.sources import tables
from farebox.sources.files import copy_tables, ensure_table, load_seed, truncate_insert

RAW_TABLES = (*tables.TRIP_TABLES, *tables.LOOKUP_TABLES, "ride_messages", "book_docs", "product_pages")

HVFHV_SCHEMA = (
    "hvfhs_license_num string, dispatching_base_num string, pickup_datetime timestamp, dropoff_datetime timestamp, "
    "PULocationID int, DOLocationID int, SR_Flag string"
)

#: Column types of the lookups; the first column is the id, the second the name.
LOOKUPS = {
    "taxi_zones": "locationid int, borough string, zone string, service_zone string",
    "payment_types": "payment_type int, description string",
    "payment_names": "payment_type_id int, payment_type_name string",
}
LOOKUP_NAMES = {"taxi_zones": "zone", "payment_types": "description", "payment_names": "payment_type_name"}


def load_trip_files(spark: SparkSession, files_dir: str, schema: str, table_dir: str) -> DataFrame:
    """Store the monthly CSV files below ``files_dir`` as one typed table, in place of an earlier load.

    ``source_file`` names each row's file: the folder ``source_file=...`` that it lies in, or else
    the file itself.
    """
    from farebox.sources.files import read_csv

    rows = read_csv(spark, files_dir, schema, line_breaks=True)
    if "source_file" not in rows.columns:
        rows = rows.withColumn("source_file", F.col("_metadata.file_name"))
    return stored(rows, table_dir)


def load_lookup(spark: SparkSession, file: str, lookup: str, table: str, location: str) -> DataFrame:
    """Refill the catalog table of a lookup from its CSV file; the table is created if absent.

    A file with a missing or repeated id, or a missing name, is refused before any stored row changes.
    """
    schema = LOOKUPS[lookup]
    key = schema.split()[0]
    rows = stored(load_seed(spark, file, schema), work_path(spark, "lookups", lookup))
    quality.enforce(quality.quality_report(spark, rows, [
        quality.not_null(f"{lookup}_id_not_null", key), quality.not_null(f"{lookup}_name_not_null", LOOKUP_NAMES[lookup]), quality.unique(f"{lookup}_id_unique", rows, [key])
    ]))
    ensure_table(spark, table, schema, location)
    truncate_insert(rows, table)
    return spark.table(table)


def lookup_rows(lookups: dict[str, DataFrame]) -> DataFrame:
    """All lookups in one shape: lookup, id, name, borough and service_zone, the last two for zones only."""
    out = None
    for lookup, rows in lookups.items():
        zone = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in ("borough", "service_zone")]
        part = rows.select(F.lit(lookup).alias("lookup"), F.col(rows.columns[0]).alias("id"), F.col(LOOKUP_NAMES[lookup]).alias("name"), *zone)
        out = part if out is None else out.unionByName(part)
    return out


def run_copy_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy every raw source table into the schema ``raw_copy``; one row for each with its rows and columns."""
    return copy_tables({t: tables.load(spark, tables_dir, t) for t in RAW_TABLES}, "raw_copy", work_path(spark, "raw_copy"))


#: DuckDB: rows and columns of every raw table.
COPY_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' table_name, (SELECT count(*) FROM {t}) row_count, (SELECT count(*) FROM (DESCRIBE {t})) column_count" for t in RAW_TABLES
)
