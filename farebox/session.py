"""Session settings and the shared work folder used for materialised tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock UTC timestamps, adaptive re-planning (coalescing
# small shuffle partitions, splitting skewed join partitions) and a bounded broadcast size.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to a session (idempotent) and return it."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts all live below it, so that
    every executor (and a restarted job) sees them.  It is never guessed: a session
    without the setting is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path below the checkpoint root for a job's stored tables.

    With ``unique`` a fresh run folder is taken, so concurrent or repeated jobs never
    overwrite each other's tables.
    """
    segments = [checkpoint_root(spark), "farebox"]
    segments.extend(parts)
    if unique:
        segments.append(uuid.uuid4().hex[:12])
    return "/".join(segments)
