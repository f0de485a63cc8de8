"""SCD Type 2 history of ortholog calls, for auditing past results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros

from orthoweave.changes.feed import (
    CALL_FIELDS,
    DELETED_COLUMN,
    mark_unchanged,
    to_row_versions,
    read_ortholog_changes,
)
from orthoweave.operators.ordering import with_lead
from orthoweave.sinks.batch_table import VERSION_COLUMN
from orthoweave.sources import Origin, Sources


def ortholog_history(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return every version of each ortholog call with its validity interval.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive. Versions from the initial extract
    have null ``change_id`` and ``valid_from``; current versions have null ``valid_to``. A delete
    closes a version without opening a new one. Zero-duration versions are excluded.
    """
    sources = Sources(spark, origin)
    snapshot = mark_unchanged(sources.plain("ortholog").select("id", *CALL_FIELDS))
    versions = snapshot.unionByName(
        to_row_versions(read_ortholog_changes(sources)).distinct()
    ).select(
        col("id").alias("ortholog_id"),
        col(VERSION_COLUMN)["change_id"].alias("change_id"),
        timestamp_micros(col(VERSION_COLUMN)["changed_at"]).alias("valid_from"),
        *CALL_FIELDS,
        DELETED_COLUMN,
    )
    is_zero_duration = coalesce(col("valid_from") == col("valid_to"), lit(False))
    return (
        with_lead(
            versions, "ortholog_id", ["valid_from", "change_id"], valid_to="valid_from"
        )
        .filter(~col(DELETED_COLUMN) & ~is_zero_duration)
        .select("ortholog_id", "change_id", "valid_from", "valid_to", *CALL_FIELDS)
    )
