"""Declared data checks.  Each returns a violation count; ``quality_report`` fuses them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType


class DataCheckError(AssertionError):
    """Raised when a check run in failing mode finds violations."""


@dataclass(frozen=True)
class Check:
    """One named check.  ``row_violation`` checks are counted in a single fused scan;
    ``table_violations`` checks run their own (grouping or join) query."""

    name: str
    row_violation: Column | None = None
    table_violations: DataFrame | None = None


def not_null(name: str, col: str) -> Check:
    return Check(name, row_violation=F.col(col).isNull())


def accepted_values(name: str, col: str, values: Sequence) -> Check:
    return Check(name, row_violation=F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def sign(name: str, col: str, strict: bool) -> Check:
    c = F.col(col)
    return Check(name, row_violation=(c <= 0) if strict else (c < 0))


def unique(name: str, df: DataFrame, cols: Sequence[str]) -> Check:
    """Distinct non-NULL key values present on more than one row."""
    nonnull = df
    for c in cols:
        nonnull = nonnull.filter(F.col(c).isNotNull())
    repeated = nonnull.groupBy(*cols).count().filter("count > 1")
    return Check(name, table_violations=repeated.agg(F.count("*").alias("v")))


def relationship(name: str, child: DataFrame, col: str, parent: DataFrame, key: str) -> Check:
    """Child rows whose non-NULL ``col`` has no ``key`` in the parent."""
    orphans = child.select(col).filter(F.col(col).isNotNull()).join(
        parent.select(F.col(key).alias(col)).distinct(), on=col, how="left_anti"
    )
    return Check(name, table_violations=orphans.agg(F.count("*").alias("v")))


def scalar(name: str, df: DataFrame, expr: Column, expected) -> Check:
    """An aggregate must equal ``expected`` (NULL-safe); one violation otherwise."""
    got = df.agg(expr.alias("got"))
    bad = got.select(F.when(F.col("got").eqNullSafe(F.lit(expected)), 0).otherwise(1).alias("v"))
    return Check(name, table_violations=bad)


REPORT_SCHEMA = StructType(
    [
        StructField("check_name", StringType()),
        StructField("violations", LongType()),
        StructField("passed", BooleanType()),
    ]
)


def quality_report(spark: SparkSession, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per check with its violation count and pass flag.

    Row-level checks on ``df`` share one aggregate scan; key and relationship checks are
    separate aggregates unioned in.  The result is tiny (one row per check).
    """
    parts: list[DataFrame] = []
    row_checks = [c for c in checks if c.row_violation is not None]
    if row_checks:
        counts = df.agg(
            *[F.count_if(c.row_violation).alias(f"c{i}") for i, c in enumerate(row_checks)]
        )
        stacked = ", ".join(f"'{c.name}', c{i}" for i, c in enumerate(row_checks))
        parts.append(counts.selectExpr(f"stack({len(row_checks)}, {stacked}) as (check_name, v)"))
    for c in checks:
        if c.table_violations is not None:
            parts.append(
                c.table_violations.agg(F.sum("v").alias("v")).select(
                    F.lit(c.name).alias("check_name"), F.coalesce(F.col("v"), F.lit(0)).alias("v")
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "check_name",
        F.col("v").cast("long").alias("violations"),
        (F.col("v") == 0).alias("passed"),
    )


def enforce(report: DataFrame) -> DataFrame:
    """Fail when any check in a collected report has violations; return the report."""
    failed = [r["check_name"] for r in report.collect() if r["violations"]]
    if failed:
        raise DataCheckError(f"data checks failed: {', '.join(sorted(failed))}")
    return report
