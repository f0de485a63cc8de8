"""Resolve late, duplicate and out-of-order change events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, unix_micros

from orthoweave.sinks.batch_table import VERSION_COLUMN, get_latest_per_key
from orthoweave.sources import Sources

CALL_FIELDS = (
    "mouse_gene_id",
    "human_gene_id",
    "category",
    "is_max_human_to_mouse",
    "is_max_mouse_to_human",
    "support",
    "support_count",
)
DELETED_COLUMN = "deleted"

_VERSION_TYPE = "struct<changed_at: bigint, change_id: bigint>"


def read_ortholog_changes(sources: Sources) -> DataFrame:
    """Read the raw ortholog change feed."""
    return sources.plain("ortholog_change")


def to_row_versions(changes: DataFrame) -> DataFrame:
    """Convert upserts and deletes to versioned rows, ignoring other operations.

    Returns ``id``, the call's fields, ``deleted`` and ``version``. Versions sort by timestamp, then
    change id. Deletes become tombstones so a late-arriving older upsert cannot restore the row.
    """
    version = struct(unix_micros("changed_at").alias("changed_at"), "change_id")
    return changes.filter(col("op").isin("upsert", "delete")).select(
        col("ortholog_id").alias("id"),
        *CALL_FIELDS,
        (col("op") == "delete").alias(DELETED_COLUMN),
        version.alias(VERSION_COLUMN),
    )


def get_latest_versions(changes: DataFrame) -> DataFrame:
    """Return the latest version of each ortholog."""
    return get_latest_per_key(to_row_versions(changes), ["id"])


def mark_unchanged(df: DataFrame) -> DataFrame:
    """Mark rows as not deleted, with a null version that sorts before any change."""
    return df.withColumns(
        {DELETED_COLUMN: lit(False), VERSION_COLUMN: lit(None).cast(_VERSION_TYPE)}
    )
