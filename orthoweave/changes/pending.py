"""Run any job against the ortholog calls with their pending changes applied."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orthoweave.changes.feed import (
    CALL_FIELDS,
    DELETED_COLUMN,
    read_ortholog_changes,
    get_latest_versions,
)
from orthoweave.plans.release import release_build
from orthoweave.runtime.workspace import materialize
from orthoweave.sources import Origin, Sources, SourceSpec
from orthoweave.sources.reader import open_store
from orthoweave.sources.store import Store


@dataclass(frozen=True)
class ChangeFeedOverlay(Store):
    """A source store that applies the origin's change feed to its ortholog calls on read."""

    origin: Origin

    @property
    def is_database(self) -> bool:
        return open_store(self.origin).is_database

    def read(self, spark: SparkSession, source: SourceSpec) -> DataFrame:
        sources = Sources(spark, self.origin)
        df = sources.plain(source.name)
        if source.name != "ortholog":
            return df
        latest_changes = get_latest_versions(read_ortholog_changes(sources))
        unchanged = df.join(latest_changes, "id", "left_anti").select(
            "id", *CALL_FIELDS
        )
        upserted = latest_changes.filter(~col(DELETED_COLUMN)).select(
            "id", *CALL_FIELDS
        )
        return materialize(unchanged.unionByName(upserted), "orthologs")

    def viability_tests(self, spark: SparkSession) -> DataFrame:
        return open_store(self.origin).viability_tests(spark)

    def shared_column(
        self, spark: SparkSession, sources: Sequence[SourceSpec], column: str
    ) -> DataFrame:
        store = super() if sources[0].name == "ortholog" else open_store(self.origin)
        return store.shared_column(spark, sources, column)

    def __str__(self) -> str:
        return f"{open_store(self.origin)} with its ortholog changes"


def next_release_build(
    spark: SparkSession, origin: Origin, output_root: str | None = None
) -> DataFrame:
    """Publish and summarize a release with the ortholog changes applied, without a new extract.

    Use ``mapping_release_diff`` to generate its release notes.
    """
    return release_build(spark, ChangeFeedOverlay(origin), output_root)
