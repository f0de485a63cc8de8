"""Batch release job: build the two published datasets and overwrite their output folders."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from orthoweave.operators.columns import union_by_name
from orthoweave.operators.preview import limit_rows
from orthoweave.plans.mapping import (
    MAPPING_KEY_COLUMNS,
    MAPPING_SOURCES,
    ortholog_mapping,
)
from orthoweave.plans.wide import RECORD_KEY_COLUMNS, RECORD_SOURCES, gene_records
from orthoweave.runtime.workspace import (
    child_path,
    escape_glob_path,
    resolve_output_folder,
)
from orthoweave.sinks.folders import publish_all
from orthoweave.sources import Origin, Sources
from orthoweave.sources.landing import land_if_database

GENE_RECORDS = "gene_records"
ORTHOLOG_MAPPING = "ortholog_mapping"
DATASETS = (GENE_RECORDS, ORTHOLOG_MAPPING)

NO_LIMIT = -1
TRIAL_ROW_LIMITS = (NO_LIMIT, 100, 0)

_BUILDERS = {GENE_RECORDS: gene_records, ORTHOLOG_MAPPING: ortholog_mapping}
_DATASET_SOURCES = {GENE_RECORDS: RECORD_SOURCES, ORTHOLOG_MAPPING: MAPPING_SOURCES}
_TRIAL_SCHEMA = pa.schema(
    {
        "row_limit": pa.int32(),
        "dataset": pa.string(),
        "row_count": pa.int64(),
        "column_count": pa.int32(),
    }
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    """A release published under ``root``, usable as input to downstream jobs."""

    root: str

    def dataset(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(escape_glob_path(child_path(self.root, name)))

    def __str__(self) -> str:
        return f"the release in {self.root}"


def load_wide_records(spark: SparkSession, origin: Origin | Release) -> DataFrame:
    """Read the wide records from a release, or build them from an origin's source tables."""
    if isinstance(origin, Release):
        return origin.dataset(spark, GENE_RECORDS)
    return build_datasets(spark, origin, [GENE_RECORDS])[GENE_RECORDS]


def get_key_columns(df: DataFrame) -> Sequence[str]:
    """Return a published dataset's composite unique key. All key columns must be present."""
    for key_cols in (RECORD_KEY_COLUMNS, MAPPING_KEY_COLUMNS):
        if set(key_cols) <= set(df.columns):
            return key_cols
    raise ValueError(
        "The dataset lacks columns that identify a wide record or a row of a mapping"
    )


def build_datasets(
    spark: SparkSession, origin: Origin, names: Sequence[str] = DATASETS
) -> dict[str, DataFrame]:
    """Build the named release datasets without publishing them."""
    sources = Sources(spark, origin)
    log.info("Reading %s", sources.store)
    sources = land_if_database(
        sources, {source for name in names for source in _DATASET_SOURCES[name]}
    )
    return {name: _BUILDERS[name](sources) for name in names}


def publish_datasets(
    spark: SparkSession,
    datasets: Mapping[str, DataFrame],
    root: str,
    row_limit: int = NO_LIMIT,
) -> dict[str, DataFrame]:
    """Overwrite each dataset's folder under ``root`` and return the published data.

    The result is independent of any existing output, so an interrupted run can simply be retried.
    A non-negative ``row_limit`` applies to each final dataset; 0 writes only the schemas.
    """
    for name in datasets:
        log.info("Writing %s to %s", name, child_path(root, name))
    limited = {name: limit_rows(df, row_limit) for name, df in datasets.items()}
    return publish_all(spark, limited, root)


def describe_release(published: Mapping[str, DataFrame]) -> DataFrame:
    """Count each dataset's rows, columns, distinct orthologs and distinct public accessions."""
    return union_by_name(
        df.select(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            count_distinct("o_id").alias("orthologs"),
            count_distinct("mg_mgi_gene_acc_id").alias("mouse_accessions"),
            count_distinct("hg_hgnc_acc_id").alias("human_accessions"),
        )
        for name, df in published.items()
    )


def release_build(
    spark: SparkSession,
    origin: Origin,
    output_root: str | None = None,
    row_limit: int = NO_LIMIT,
) -> DataFrame:
    """Publish a release and return summary counts for its two datasets."""
    root = resolve_output_folder(spark, output_root, "release")
    return describe_release(
        publish_datasets(spark, build_datasets(spark, origin), root, row_limit)
    )


def release_build_limited(
    spark: SparkSession,
    origin: Origin,
    output_root: str | None = None,
    row_limits: Sequence[int] = TRIAL_ROW_LIMITS,
) -> DataFrame:
    """Publish one trial release per row limit to the same root and report each dataset's size.

    This tests that each release fully overwrites the previous one, even when the new one is empty.
    """
    root = resolve_output_folder(spark, output_root, "trial-release")
    datasets = build_datasets(spark, origin)
    # Count eagerly, because the next iteration overwrites the folders.
    sizes = [
        dict(zip(_TRIAL_SCHEMA.names, (limit, name, df.count(), len(df.columns))))
        for limit in row_limits
        for name, df in publish_datasets(spark, datasets, root, limit).items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(sizes, _TRIAL_SCHEMA))


def gene_records_publish(
    spark: SparkSession, origin: Origin, output_root: str | None = None
) -> DataFrame:
    """Publish only the wide cross-species dataset and return the published data."""
    return _publish_single_dataset(spark, origin, GENE_RECORDS, output_root)


def ortholog_mapping_publish(
    spark: SparkSession, origin: Origin, output_root: str | None = None
) -> DataFrame:
    """Publish only the mouse-human accession mapping and return the published data."""
    return _publish_single_dataset(spark, origin, ORTHOLOG_MAPPING, output_root)


def _publish_single_dataset(
    spark: SparkSession, origin: Origin, name: str, output_root: str | None
) -> DataFrame:
    root = resolve_output_folder(spark, output_root, "release")
    return publish_datasets(spark, build_datasets(spark, origin, [name]), root)[name]
