"""Compute key ranges with similar row counts for the next parallel extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, percentile_approx, sequence

from orthoweave.operators.columns import union_by_name
from orthoweave.sources.reader import Origin, Sources
from orthoweave.sources.registry import HUMAN, MOUSE, get_source_spec
from orthoweave.sources.splits import ExplicitRanges

LARGE_SOURCES = ("combined_adult_viability", "ortholog", MOUSE.links, HUMAN.links)
RANGE_COUNT = 16

# Limits the percentile_approx error of each split point to 1 / _ACCURACY_PER_RANGE of a range.
_ACCURACY_PER_RANGE = 100


def compute_balanced_splits(
    sources: Sources,
    names: Sequence[str] = LARGE_SOURCES,
    range_count: int = RANGE_COUNT,
) -> dict[str, ExplicitRanges]:
    """Compute ranges for ``Database.splits`` from the quantiles of each source's split key.

    Running this on a previous extract avoids key-count queries against the database. Sources with
    no non-null keys are omitted.
    """
    if range_count < 2:
        raise ValueError("A split needs at least two ranges")
    percentiles = expr(
        f"array({', '.join(f'{n / range_count}d' for n in range(1, range_count))})"
    )
    split_points_expr = percentile_approx(
        "key", percentiles, _ACCURACY_PER_RANGE * range_count
    )
    keys_df = union_by_name(
        _read_split_keys(sources, name).withColumn("source", lit(name))
        for name in names
    )
    return {
        name: ExplicitRanges(get_source_spec(name).split_key, split_points)
        for name, split_points in keys_df.groupBy("source")
        .agg(split_points_expr)
        .collect()
    }


def balanced_read_ranges(
    spark: SparkSession,
    origin: Origin,
    names: Sequence[str] = LARGE_SOURCES,
    range_count: int = RANGE_COUNT,
) -> DataFrame:
    """Propose balanced key ranges for the large sources, with the exact row count of each range.

    ``lower_key`` is inclusive and ``upper_key`` is exclusive; null means unbounded.
    A key never spans ranges, so a hot key skews its range and may leave others empty.
    """
    sources = Sources(spark, origin)
    splits = compute_balanced_splits(sources, names, range_count)
    split_points = {name: split.cuts for name, split in splits.items()}
    return union_by_name(
        _count_rows_per_range(
            _read_split_keys(sources, name),
            get_source_spec(name).prefix,
            split_points.get(name, []),
        )
        for name in names
    )


def _read_split_keys(sources: Sources, name: str) -> DataFrame:
    key = col(get_source_spec(name).split_key)
    return (
        sources.plain(name)
        .filter(key.isNotNull())
        .select(key.cast("long").alias("key"))
    )


def _count_rows_per_range(
    keys_df: DataFrame, prefix: str, split_points: Sequence[int]
) -> DataFrame:
    bounds_sql = f"array({', '.join(['bigint(NULL)', *(f'{point}L' for point in split_points), 'NULL'])})"
    return (
        keys_df.groupBy(expr(_range_index_sql(split_points, 0)).alias("range_no"))
        .count()
        .selectExpr(
            "sum(count) AS total_rows",
            "map_from_entries(collect_list(struct(range_no, count))) AS counts",
        )
        .filter("total_rows > 0")
        .withColumn("range_no", explode(sequence(lit(0), lit(len(split_points)))))
        .selectExpr(
            f"'{prefix}' AS prefix",
            "range_no",
            "total_rows",
            f"{bounds_sql}[range_no] AS lower_key",
            f"{bounds_sql}[range_no + 1] AS upper_key",
            "coalesce(try_element_at(counts, range_no), 0) AS row_count",
        )
    )


def _range_index_sql(split_points: Sequence[int], start_index: int) -> str:
    """Build a SQL expression that finds a key's range index by binary search."""
    if not split_points:
        return f"int({start_index})"
    middle = len(split_points) // 2
    left_sql = _range_index_sql(split_points[:middle], start_index)
    right_sql = _range_index_sql(split_points[middle + 1 :], start_index + middle + 1)
    return f"if(key < {split_points[middle]}L, {left_sql}, {right_sql})"
