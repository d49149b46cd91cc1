"""Column contracts: compare a frame's names and types with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


class ContractError(ValueError):
    """The columns of a frame drift from its declared contract."""


DRIFT_SCHEMA = StructType(
    [
        StructField("column_name", StringType()),
        StructField("declared_type", StringType()),
        StructField("actual_type", StringType()),
        StructField("status", StringType()),
    ]
)


def drift_rows(declared: StructType, actual: StructType) -> list[tuple]:
    """Per column (lower-cased names; nullability ignored): 'ok', 'missing', 'extra' or
    'type_mismatch'.  Declared columns come first in their order, then extras."""
    want = {f.name.lower(): f.dataType.simpleString() for f in declared.fields}
    have = {f.name.lower(): f.dataType.simpleString() for f in actual.fields}
    rows = []
    for name, dtype in want.items():
        got = have.get(name)
        status = "missing" if got is None else ("ok" if got == dtype else "type_mismatch")
        rows.append((name, dtype, got, status))
    for name, got in have.items():
        if name not in want:
            rows.append((name, None, got, "extra"))
    return rows


def schema_drift(spark: SparkSession, df: DataFrame, declared: StructType) -> DataFrame:
    """The drift report as a DataFrame (schema metadata only; no data is read)."""
    return spark.createDataFrame(drift_rows(declared, df.schema), DRIFT_SCHEMA)


def enforce_contract(df: DataFrame, declared: StructType) -> DataFrame:
    """Return ``df`` projected to the contract's column order, or raise on any drift."""
    bad = [r for r in drift_rows(declared, df.schema) if r[3] != "ok"]
    if bad:
        detail = "; ".join(f"{n}: {s} ({d} vs {a})" for n, d, a, s in bad)
        raise ContractError(f"refusing write, columns drift from contract: {detail}")
    return df.select(*[f.name for f in declared.fields])
