"""Helpers to rename, validate and select columns and to union DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are not parsed as syntax."""
    return "`" + name.replace("`", "``") + "`"


def prefixed(prefix: str, name: str) -> str:
    """Join ``prefix`` and ``name`` with one underscore, even if the prefix already ends in one."""
    return f"{prefix.rstrip('_')}_{name}"


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column name to avoid collisions when joining tables."""
    return df.toDF(*(prefixed(prefix, name) for name in df.columns))


def require_columns(df: DataFrame, names: Iterable[str], dataset_name: str) -> None:
    """Raise a ValueError naming ``dataset_name`` if any of the columns are missing from ``df``."""
    existing_columns = set(df.columns)
    missing = [name for name in names if name not in existing_columns]
    if missing:
        raise ValueError(f"{dataset_name} has no column {', '.join(missing)}")


def require_unique_column_names(names: Iterable[str]) -> None:
    """Raise a ValueError on duplicate column names. Like Spark, this is case-insensitive."""
    counts = Counter(name.lower() for name in names)
    duplicates = sorted(name for name, count in counts.items() if count > 1)
    if duplicates:
        raise ValueError(f"Column names collide: {', '.join(duplicates)}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in order, validating that they exist and are unique."""
    require_columns(df, names, "The dataset")
    require_unique_column_names(names)
    return df.selectExpr(*map(quoted, names))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
