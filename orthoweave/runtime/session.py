"""Spark session setup and the configuration helpers that jobs use to size their work."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Applied unless already set by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Wide rows are costly to sort, so use a hash join when all build-side partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Joins fan out here, so even a small shuffle partition is worth a task on an idle core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Static settings, which must be set before the session starts.
STARTUP_SETTINGS = {
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A release has more stages than fit in the default codegen cache. Jobs add no JARs, so the
    # generated code does not need to be compiled against a per-session class loader either.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

_BYTE_SIZE_PATTERN = re.compile(r"(-?\d+)\s*([kmgtp]?)b?")
_BYTE_UNITS = ("", "k", "m", "g", "t", "p")
_UNKNOWN_SIZE = 2**63 - 1


def build_session(
    app_name: str = "orthoweave",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in get_unset_defaults(spark, DEFAULT_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not already set in the session."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with no separate executor processes."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Return the total size in bytes of the input tables of ``df``, or None if unknown.

    The estimate comes from the file listing, so it does not trigger a Spark job.
    """
    tables = df._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(
        int(tables.apply(index).stats().sizeInBytes()) for index in range(tables.size())
    )
    return size if size < _UNKNOWN_SIZE else None


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the broadcast join threshold."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = _BYTE_SIZE_PATTERN.fullmatch(threshold.strip().lower()).groups()
    size = estimate_input_bytes(df)
    return size is not None and size <= int(number) * 1024 ** _BYTE_UNITS.index(unit)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
