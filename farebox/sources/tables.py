"""Loading the platform's stored input tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.session import configure

TRIP_TABLES = ("yellow_trips", "green_trips", "fhv_trips", "hvfhv_trips")
LOOKUP_TABLES = ("taxi_zones", "payment_types", "payment_names")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table; column pruning and filters push into the scan."""
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "yellow_trips")


def green(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "green_trips")


def fhv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "fhv_trips")


def hvfhv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "hvfhv_trips")


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "taxi_zones")


def payment_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "payment_types")


def payment_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "payment_names")


def messages(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """The broker log; ``topic`` filters are pushed into the Parquet scan."""
    df = load(spark, tables_dir, "ride_messages")
    if topic is not None:
        df = df.filter(df["topic"] == topic)
    return df
