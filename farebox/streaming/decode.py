"""Typed rows from broker messages (``key``/``value`` binary, ``topic``, ``partition``,
``offset``, ``timestamp``).

Every decoder works on a batch DataFrame of the stored log and on a streaming
DataFrame alike: they are pure column expressions plus filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ARRIVAL_ORDER = ("timestamp", "partition", "offset")

RIDE_SCHEMA = StructType(
    [
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("tpep_pickup_datetime", LongType()),
        StructField("tpep_dropoff_datetime", LongType()),
    ]
)

GREEN_RIDE_SCHEMA = StructType(
    [
        StructField("lpep_pickup_datetime", StringType()),
        StructField("lpep_dropoff_datetime", StringType()),
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
    ]
)

PICKUP_SCHEMA = StructType(
    [StructField("PULocationID", LongType()), StructField("tpep_pickup_datetime", StringType())]
)

# Field order of the comma-space ride text, with the type each field must parse as.
DELIMITED_RIDE_FIELDS = (
    ("vendor_id", "int"),
    ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("payment_type", "int"),
    ("total_amount", "double"),
)

TEXT_TIME = "yyyy-MM-dd HH:mm:ss"


def text(c: str = "value") -> Column:
    return F.col(c).cast("string")


def is_json_object(c: Column) -> Column:
    """True only for a complete JSON object (truncated text, arrays and scalars are not)."""
    return F.json_object_keys(c).isNotNull()


def parse_text_time(c: Column) -> Column:
    return F.try_to_timestamp(c, F.lit(TEXT_TIME))


def decode_json(messages: DataFrame, schema: StructType) -> DataFrame:
    """Keep JSON-object messages and expand their payload into typed columns (absent
    fields are NULL; unknown fields are ignored)."""
    v = text()
    return (
        messages.filter(is_json_object(v))
        .withColumn("_payload", F.from_json(v, schema))
        .select("*", *[F.col(f"_payload.{f.name}").alias(f.name) for f in schema.fields])
        .drop("_payload")
    )


def decode_rides(messages: DataFrame) -> DataFrame:
    """'rides' messages with epoch-millisecond times converted to timestamps."""
    out = decode_json(messages, RIDE_SCHEMA)
    return out.withColumn("pickup_datetime", F.timestamp_millis("tpep_pickup_datetime")).withColumn(
        "dropoff_datetime", F.timestamp_millis("tpep_dropoff_datetime")
    )


def decode_green_rides(messages: DataFrame, event_time: str = "pickup_datetime") -> DataFrame:
    """'green-trips' messages with parsed pickup and drop-off times; rows without the
    chosen event time or a pickup zone are dropped."""
    out = decode_json(messages, GREEN_RIDE_SCHEMA)
    out = out.withColumn("pickup_datetime", parse_text_time(F.col("lpep_pickup_datetime"))).withColumn(
        "dropoff_datetime", parse_text_time(F.col("lpep_dropoff_datetime"))
    )
    return out.filter(F.col(event_time).isNotNull() & F.col("PULocationID").isNotNull())


def decode_pickups(messages: DataFrame) -> DataFrame:
    out = decode_json(messages, PICKUP_SCHEMA)
    return out.withColumn("pickup_datetime", parse_text_time(F.col("tpep_pickup_datetime")))


def decode_delimited(messages: DataFrame, sep: str = ", ") -> DataFrame:
    """Comma-space ride text: exactly seven fields, each parsing as its type."""
    parts = F.split(text(), sep, -1)
    fields = []
    ok = F.size(parts) == len(DELIMITED_RIDE_FIELDS)
    for i, (name, kind) in enumerate(DELIMITED_RIDE_FIELDS):
        raw = F.get(parts, i)
        if kind == "timestamp":
            val = parse_text_time(raw)
        else:
            val = F.expr(f"try_cast(_raw_{i} as {kind})")
        fields.append((name, raw, val))
    out = messages
    for i, (_, raw, _) in enumerate(fields):
        out = out.withColumn(f"_raw_{i}", raw)
    for name, _, val in fields:
        out = out.withColumn(name, val)
        ok = ok & F.col(name).isNotNull()
    return out.filter(ok).drop(*[f"_raw_{i}" for i in range(len(fields))])


def encode_delimited(cols: list[Column], sep: str = ", ") -> Column:
    """Delimited text value; every field is rendered (NULL as empty text) so positions
    never shift."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def encode_json(cols: list[Column]) -> Column:
    return F.to_json(F.struct(*cols))
