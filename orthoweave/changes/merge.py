"""Merge the change feed into a persisted table of ortholog calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orthoweave.changes.feed import (
    CALL_FIELDS,
    DELETED_COLUMN,
    mark_unchanged,
    read_ortholog_changes,
    get_latest_versions,
)
from orthoweave.runtime.workspace import child_path, materialize, resolve_output_folder
from orthoweave.sinks.batch_table import (
    VERSION_COLUMN,
    BatchTable,
    upsert_by_key,
    drop_superseded,
)
from orthoweave.sources import Origin, Sources

TABLE_FOLDER = "ortholog_table"


def current_orthologs(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the active calls stored by :func:`ortholog_merge`, with their last change id, if any."""
    last_change_id = col(VERSION_COLUMN)["change_id"].alias("last_change_id")
    orthologs = _open_ortholog_table(spark, output_root).read()
    return orthologs.filter(~col(DELETED_COLUMN)).select(
        "id", *CALL_FIELDS, last_change_id
    )


def ortholog_merge(
    spark: SparkSession, origin: Origin, output_root: str | None = None
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the stored calls and return the table.

    Each row stores its version, so the merge is idempotent and independent of arrival order. An
    interrupted merge can be completed by rerunning it. Changes that were already applied are not
    written again.
    """
    sources = Sources(spark, origin)
    root = resolve_output_folder(spark, output_root, "merge")
    table = _open_ortholog_table(spark, root)
    latest_versions = get_latest_versions(read_ortholog_changes(sources))
    if table.exists():
        new_versions = materialize(
            drop_superseded(latest_versions, table.read(), ["id"], by_ties=True),
            "changes",
        )
        if not new_versions.isEmpty():
            table.add(new_versions)
    else:
        table.create(
            mark_unchanged(sources.plain("ortholog").select("id", *CALL_FIELDS))
        )
        table.add(latest_versions)
    return current_orthologs(spark, root)


def _open_ortholog_table(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, child_path(root, TABLE_FOLDER), None, upsert_by_key("id"))
