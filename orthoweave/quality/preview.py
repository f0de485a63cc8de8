"""Preview a few rows of a dataset of any width for manual inspection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orthoweave.operators.preview import preview_cells
from orthoweave.runtime.workspace import child_path

PREVIEW_ROWS = 10


def preview_parquet(
    spark: SparkSession,
    path: str,
    row_count: int = PREVIEW_ROWS,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Preview the first rows of a Parquet dataset cell by cell, inferring its schema."""
    return preview_cells(spark.read.parquet(path), row_count, order_by)


def dataset_preview(
    spark: SparkSession,
    folder: str,
    dataset: str = "mouse_gene.parquet",
    row_count: int = PREVIEW_ROWS,
    order_by: Sequence[str] = ("id",),
) -> DataFrame:
    """Preview a dataset in ``folder``. Defaults to an extract's mouse genes, ordered by id."""
    return preview_parquet(spark, child_path(folder, dataset), row_count, order_by)
