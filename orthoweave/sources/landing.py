"""Copy the sources to a Parquet landing zone once, so builds do not have to reread the origin."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orthoweave.operators.columns import union_by_name
from orthoweave.runtime.threads import run_concurrently
from orthoweave.runtime.workspace import (
    child_path,
    escape_glob_path,
    resolve_output_folder,
    create_scratch_folder,
)
from orthoweave.sinks.folders import publish
from orthoweave.sources.reader import Origin, Sources
from orthoweave.sources.registry import SOURCES, SourceSpec
from orthoweave.sources.splits import DEFAULT_BOUNDS
from orthoweave.sources.store import Store


@dataclass(frozen=True)
class LandingZone(Store):
    """A folder that stores each source as Parquet in ``<path>/<source>``, with prefixed columns.

    For sources without an entry in ``schemas``, the schema is inferred from the files.
    """

    path: str
    schemas: Mapping[str, StructType] = field(default_factory=dict)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a landed source with its prefixed column names."""
        reader = (
            spark.read.schema(self.schemas[name])
            if name in self.schemas
            else spark.read
        )
        return reader.parquet(escape_glob_path(child_path(self.path, name)))

    def read(self, spark: SparkSession, source: SourceSpec) -> DataFrame:
        df = self.table(spark, source.name)
        return df.toDF(*(name.removeprefix(source.prefix) for name in df.columns))

    def __str__(self) -> str:
        return f"landed sources in {self.path}"


def land_sources(
    sources: Sources, root: str, names: Iterable[str] = SOURCES
) -> LandingZone:
    """Write the named sources under ``root`` concurrently, overwriting existing copies."""

    def land_source(name: str) -> tuple[str, StructType]:
        return name, publish(sources.prefixed(name), child_path(root, name)).schema

    return LandingZone(root, dict(run_concurrently(sources.spark, land_source, names)))


def land_if_database(sources: Sources, names: Iterable[str]) -> Sources:
    """Stage the named database sources in a scratch folder; file sources are read in place.

    The database is read only once, however often a build scans a table, and retried tasks see the
    same rows even if the database has since changed.
    """
    if not sources.store.is_database:
        return sources
    return Sources(
        sources.spark,
        land_sources(sources, create_scratch_folder(sources.spark, "landing"), names),
    )


def source_landing(
    spark: SparkSession, origin: Origin, output_root: str | None = None
) -> DataFrame:
    """Land all sources, register each as a temp view of the same name, and return a summary.

    Returns one row per source: its prefix, row count, min and max split key, and the number of
    rows whose key is null or outside ``DEFAULT_BOUNDS``. A read using those bounds would put all
    such rows in its first and last partitions.
    """
    zone = land_sources(
        Sources(spark, origin), resolve_output_folder(spark, output_root, "landing")
    )
    lower, upper = DEFAULT_BOUNDS
    summary_dfs = []
    for source in SOURCES.values():
        landed_df = zone.table(spark, source.name)
        landed_df.createOrReplaceTempView(source.name)
        key = source.prefix + source.split_key
        summary_dfs.append(
            landed_df.selectExpr(
                f"'{source.prefix}' AS prefix",
                "count(*) AS row_count",
                f"bigint(min({key})) AS min_key",
                f"bigint(max({key})) AS max_key",
                f"count(*) - count_if({key} BETWEEN {lower} AND {upper}) AS outside_rows",
            )
        )
    return union_by_name(summary_dfs)
