"""Publish datasets as folders of files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from orthoweave.runtime.threads import run_concurrently
from orthoweave.runtime.workspace import child_path, escape_glob_path


def publish(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite ``path``, including any partial output from a failed run, and read it back."""
    df.write.mode("overwrite").format(file_format).save(path)
    return df.sparkSession.read.load(escape_glob_path(path), file_format, df.schema)


def publish_all(
    spark: SparkSession, datasets: Mapping[str, DataFrame], root: str
) -> dict[str, DataFrame]:
    """Publish the datasets concurrently, each to ``<root>/<name>``."""
    published_dfs = run_concurrently(
        spark, lambda name: publish(datasets[name], child_path(root, name)), datasets
    )
    return dict(zip(datasets, published_dfs))
