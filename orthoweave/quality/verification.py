"""Reconcile a published release with its sources before exposing it to consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from orthoweave.operators.columns import union_by_name
from orthoweave.plans.release import (
    DATASETS,
    GENE_RECORDS,
    ORTHOLOG_MAPPING,
    Release,
    build_datasets,
    publish_datasets,
)
from orthoweave.quality.calls import record_fanout_forecast
from orthoweave.runtime.workspace import create_scratch_folder
from orthoweave.sources import Origin, Sources
from orthoweave.sources.registry import prefixed_column


class UnsoundRelease(Exception):
    """A release has missing, unexpected or duplicate rows. The message lists all check results."""


def release_build_verified(
    spark: SparkSession, origin: Origin, output_root: str | None = None
) -> DataFrame:
    """Stage a release, verify it, publish it if all checks pass, and return the check results.

    If a check fails, raises :class:`UnsoundRelease` and leaves ``output_root`` unchanged.
    Omitting ``output_root`` performs a dry run.
    """
    staging_folder = create_scratch_folder(spark, "staging")
    staged_datasets = publish_datasets(
        spark, build_datasets(spark, origin), staging_folder
    )
    checks = require_checks_pass(verify_release(spark, origin, staging_folder))
    if output_root is not None:
        publish_datasets(spark, staged_datasets, output_root)
    return checks


def require_checks_pass(checks: DataFrame) -> DataFrame:
    """Collect and return the small set of release check results, raising if any check failed."""
    results = checks.toArrow()
    results_pdf = results.to_pandas()
    if results_pdf[["missing", "unexpected", "miscounted"]].any(axis=None):
        report = results_pdf.to_string(index=False)
        raise UnsoundRelease(f"The release does not match its sources:\n{report}")
    return checks.sparkSession.createDataFrame(results)


def verify_release(spark: SparkSession, origin: Origin, release_root: str) -> DataFrame:
    """Check a release against its sources for missing, unexpected and duplicate rows.

    Returns counts per dataset and source: source ``ids``, ids ``missing`` from the dataset,
    ``unexpected`` ids in the dataset, and orthologs with the wrong row count (``miscounted``).
    The last three are 0 for a valid release. Expected counts are derived from the sources without
    rerunning the build.
    """
    published = {name: Release(release_root).dataset(spark, name) for name in DATASETS}
    sources = Sources(spark, origin)

    def get_expected_ids(source: str, rows_per_id: int | None = None) -> DataFrame:
        return sources.plain(source).select("id", lit(rows_per_id).cast("long"))

    expected_fanout = record_fanout_forecast(spark, origin).select(
        "ortholog_id", "record_rows"
    )
    expectations = [
        (ORTHOLOG_MAPPING, "ortholog", get_expected_ids("ortholog", rows_per_id=1)),
        (GENE_RECORDS, "ortholog", expected_fanout),
        *(
            (GENE_RECORDS, name, get_expected_ids(name))
            for name in ("fusil", "mouse_gene", "human_gene")
        ),
    ]
    return union_by_name(
        _reconcile_ids(
            expected, published[dataset].select(prefixed_column(source, "id"))
        ).select(lit(dataset).alias("dataset"), lit(source).alias("source"), "*")
        for dataset, source, expected in expectations
    )


def _reconcile_ids(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare expected ids and row counts (null for any) with actual ids in one summary row."""
    expected_ids = expected.toDF("id", "rows").withColumn("is_wanted", lit(True))
    actual_ids = actual.toDF("id").dropna().withColumn("is_wanted", lit(False))
    return (
        expected_ids.unionByName(actual_ids, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            bool_or("is_wanted").alias("is_wanted"),
            F.max("rows").alias("rows"),
            count_if(~col("is_wanted")).alias("rows_found"),
        )
        .selectExpr(
            "count_if(is_wanted) AS ids",
            "count_if(rows_found = 0) AS missing",
            "count_if(NOT is_wanted) AS unexpected",
            "count_if(rows_found > 0 AND rows_found <> rows) AS miscounted",
        )
    )
