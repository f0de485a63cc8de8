"""A merge-on-read Parquet table that is updated in numbered batches.

Rewriting a large table for every small batch is too expensive, so each batch is written to its own
folder. Reads merge the batches into the latest snapshot, and periodic compaction writes the merged
result as the next snapshot::

    snapshot-000000/    table state before batch 0
    batch-000000/
    batch-000001/
    snapshot-000002/    table state before batch 2

Uncommitted folders are ignored and rewriting a batch overwrites it, so a job that fails at any
point is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from orthoweave.runtime.workspace import (
    child_path,
    list_folder,
    is_committed,
    escape_glob_path,
)

VERSION_COLUMN = "version"
BATCHES_PER_SNAPSHOT = 32

# Some clusters disable the _SUCCESS marker, but this table needs it to detect committed folders.
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

MergeFunction = Callable[[DataFrame | None, DataFrame], DataFrame]
"""A function that merges an optional snapshot with the rows of subsequent batches."""


@dataclass(frozen=True)
class BatchTable:
    """A batch-updated table stored at ``path``. Without a ``merge`` function, it is append-only.

    If ``schema`` is None, the table must already exist and the schema is inferred from its files.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None
    merge: MergeFunction | None = None
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT

    def exists(self) -> bool:
        return self._current() != (None, [])

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot."""
        self._write(df, "snapshot", 0)

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch, by default under the next id. ``df`` must have at most one row per key."""
        if batch_id is None:
            snapshot_id, batch_ids = self._current()
            batch_id = batch_ids[-1] + 1 if batch_ids else snapshot_id or 0
        self._write(df, "batch", batch_id)
        if (batch_id + 1) % self.batches_per_snapshot == 0:
            self.compact()

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        snapshot_id, batch_ids = self._current()
        base_df = None if snapshot_id is None else self._read("snapshot", [snapshot_id])
        if not batch_ids:
            return (
                self.spark.createDataFrame([], self.schema)
                if base_df is None
                else base_df
            )
        updates_df = self._read("batch", batch_ids)
        if self.merge and (base_df is not None or len(batch_ids) > 1):
            return self.merge(base_df, updates_df)
        return updates_df if base_df is None else base_df.unionByName(updates_df)

    def compact(self) -> None:
        """Compact the batches into a new snapshot, keeping older folders for in-flight readers."""
        _, batch_ids = self._current()
        if batch_ids:
            self._write(self.read(), "snapshot", batch_ids[-1] + 1)

    def superseded(self) -> list[str]:
        """List the folders superseded by the latest snapshot, for a retention job to delete."""
        snapshot_id, _ = self._current()
        older = [
            (kind, number)
            for kind, number in self._folders()
            if number < (snapshot_id or 0)
        ]
        return [self._folder(kind, number) for kind, number in older]

    def _folders(self) -> list[tuple[str, int]]:
        name_parts = (
            name.partition("-") for name in list_folder(self.spark, self.path)
        )
        return sorted(
            (kind, int(number)) for kind, _, number in name_parts if number.isdigit()
        )

    def _current(self) -> tuple[int | None, list[int]]:
        """Return the ids of the latest committed snapshot and the committed batches after it.

        Older folders are never opened, so the cost does not grow with the table's history.
        """
        snapshot_id, batch_ids = None, []
        for kind, number in sorted(self._folders(), key=lambda folder: -folder[1]):
            if is_committed(self.spark, self._folder(kind, number)):
                if kind == "snapshot":
                    snapshot_id = number
                    break
                batch_ids.append(number)
        return snapshot_id, batch_ids[::-1]

    def _folder(self, kind: str, number: int) -> str:
        return child_path(self.path, f"{kind}-{number:06d}")

    def _read(self, kind: str, numbers: Sequence[int]) -> DataFrame:
        paths = [escape_glob_path(self._folder(kind, number)) for number in numbers]
        return self.spark.read.load(paths, "parquet", self.schema)

    def _write(self, df: DataFrame, kind: str, number: int) -> None:
        writer = df.write.mode("overwrite").option(_SUCCESS_MARKER_SETTING, True)
        writer.parquet(self._folder(kind, number))


def get_latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the highest-``version`` row per key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), VERSION_COLUMN).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*df.columns)


def drop_superseded(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], by_ties: bool
) -> DataFrame:
    """Drop rows whose key has a higher ``version`` in ``other_df``, or equal if ``by_ties``."""
    other_df = other_df.select(
        *(col(name).alias(f"_rival_{name}") for name in (*keys, VERSION_COLUMN))
    )
    version = col(VERSION_COLUMN)
    other_version = col(f"_rival_{VERSION_COLUMN}")
    is_superseded = version.isNull() | (
        other_version >= version if by_ties else other_version > version
    )
    key_conditions = [col(key) == col(f"_rival_{key}") for key in keys]
    return df.join(
        other_df.filter(other_version.isNotNull()),
        [*key_conditions, is_superseded],
        "left_anti",
    )


def upsert_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the highest-``version`` row per non-null key.

    A null version counts as the oldest. The snapshot is only filtered, so it is not shuffled as
    long as the updated keys can be broadcast.
    """

    def merge(snapshot_df: DataFrame | None, updates_df: DataFrame) -> DataFrame:
        latest_df = get_latest_per_key(updates_df, keys)
        if snapshot_df is None:
            return latest_df
        unchanged_df = drop_superseded(snapshot_df, latest_df, keys, by_ties=False)
        return unchanged_df.unionByName(
            drop_superseded(latest_df, snapshot_df, keys, by_ties=True)
        )

    return merge


def sum_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that sums all non-key columns per key, treating batches as deltas."""

    def merge(snapshot_df: DataFrame | None, updates_df: DataFrame) -> DataFrame:
        df = updates_df if snapshot_df is None else snapshot_df.unionByName(updates_df)
        sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*sum_exprs)

    return merge
