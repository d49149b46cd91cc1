"""Avro-encoded ride messages.

Needs Spark's Avro connector (the ``spark-avro`` package) on the cluster; the functions
fail at run time without it.  Keys and values are encoded with the supplied schemas, so
readers and writers agree on field order and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key and value schemas of the Avro ride messages (all fields required).
RIDE_KEY_SCHEMA = """{"type": "record", "name": "TaxiRideKey", "namespace": "rides",
 "fields": [{"name": "vendor_id", "type": "int"}]}"""
RIDE_VALUE_SCHEMA = """{"type": "record", "name": "TaxiRideValue", "namespace": "rides",
 "fields": [{"name": "vendor_id", "type": "int"}, {"name": "passenger_count", "type": "int"},
            {"name": "trip_distance", "type": "float"}, {"name": "payment_type", "type": "int"},
            {"name": "total_amount", "type": "float"}]}"""


def encode_rides(yellow: DataFrame) -> DataFrame:
    """Yellow trips with every required field present, as Avro key/value messages."""
    from pyspark.sql.avro.functions import to_avro

    rows = yellow.select(
        F.col("VendorID").cast("int").alias("vendor_id"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast("float").alias("trip_distance"),
        F.col("payment_type").cast("int").alias("payment_type"),
        F.col("total_amount").cast("float").alias("total_amount"),
    ).dropna()
    return rows.select(
        to_avro(F.struct("vendor_id"), RIDE_KEY_SCHEMA).alias("key"),
        to_avro(F.struct(*rows.columns), RIDE_VALUE_SCHEMA).alias("value"),
    )


def decode_rides(messages: DataFrame) -> DataFrame:
    from pyspark.sql.avro.functions import from_avro

    return messages.select(from_avro("value", RIDE_VALUE_SCHEMA, {"mode": "PERMISSIVE"}).alias("r")).select("r.*")
