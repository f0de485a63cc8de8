"""Write a stream's micro-batches to a table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from orthoweave.runtime.session import session_settings, get_unset_defaults
from orthoweave.runtime.workspace import ScratchTables, child_path
from orthoweave.sinks.batch_table import BatchTable
from orthoweave.sources.extracts import FILES_PER_BATCH

CHECKPOINT_FOLDER = "_progress"

# These jobs accept arbitrarily late data, so state is never evicted and must be stored on disk.
# Settings already configured on the session take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger interval for a streaming query.

    With an ``interval`` such as "1 minute", the job polls until it is stopped. Without one, it
    processes all available data and exits.
    """

    files_per_batch: int = FILES_PER_BATCH
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream: DataFrame,
    table: BatchTable,
    transform: Callable[[DataFrame, int], DataFrame],
    trigger: Pace,
    cache_batches: bool = False,
) -> None:
    """Write ``transform(batch_df, batch_id)`` to the table for each micro-batch of updated rows.

    The checkpoint is stored in the table's folder. Writes are idempotent: an interrupted batch is
    replayed with the same ID and overwrites its earlier output, so no rows are lost or duplicated.
    Set ``cache_batches`` if ``transform`` reads a stateful stream's batch more than once, as a
    skew-safe join may. Scratch tables created by ``transform`` are removed after each batch, so a
    job can run indefinitely.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if cache_batches:
            batch_df.persist()
        try:
            with ScratchTables():
                table.add(transform(batch_df, batch_id), batch_id)
        finally:
            batch_df.unpersist()

    spark = stream.sparkSession
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    with session_settings(spark, get_unset_defaults(spark, STATE_STORE_SETTINGS)):
        query = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", child_path(table.path, CHECKPOINT_FOLDER))
            .foreachBatch(write_batch)
            .trigger(**trigger_options)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. An aggregation combines
    duplicates before the shuffle, and a row is new if and only if all its occurrences have the same
    batch timestamp.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
