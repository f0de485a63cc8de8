"""Incrementally update the published ortholog mapping from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orthoweave.changes.feed import (
    CALL_FIELDS,
    DELETED_COLUMN,
    mark_unchanged,
    get_latest_versions,
)
from orthoweave.plans.mapping import ortholog_mapping
from orthoweave.runtime.workspace import resolve_output_folder
from orthoweave.sinks.batch_table import VERSION_COLUMN, BatchTable, upsert_by_key
from orthoweave.sources import ExtractFolder, Sources
from orthoweave.sources.registry import prefixed_column
from orthoweave.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_mapping_upsert(
    spark: SparkSession,
    folder: str,
    state_folder: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Publish the mapping, upsert ortholog changes as they arrive, and return the result.

    Each batch maps and writes only the changed ortholog calls. The table stores row versions and
    tombstones for deletes, so a late-arriving change never overwrites a newer one.
    """
    sources = Sources(spark, folder)
    path = resolve_output_folder(spark, state_folder, "mapping-stream")
    table = _open_table(spark, path)
    if not table.exists():
        table.create(mark_unchanged(ortholog_mapping(sources)))

    def map_changes(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        renames = {
            name: prefixed_column("ortholog", name) for name in ("id", *CALL_FIELDS)
        }
        return ortholog_mapping(
            sources, calls=get_latest_versions(batch_df).withColumnsRenamed(renames)
        )

    changes = ExtractFolder(folder).stream(
        spark, "ortholog_change", trigger.files_per_batch
    )
    run_stream(changes, table, map_changes, trigger)
    return current_mapping(spark, path)


def current_mapping(spark: SparkSession, state_folder: str) -> DataFrame:
    """Read the table maintained by :func:`stream_mapping_upsert`, excluding deleted rows."""
    return (
        _open_table(spark, state_folder)
        .read()
        .filter(~col(DELETED_COLUMN))
        .drop(DELETED_COLUMN, VERSION_COLUMN)
    )


def _open_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, None, upsert_by_key("o_id"))
