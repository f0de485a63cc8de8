"""Distributed ranks, running sums, leads, medians and runs for data too large to sort in one task.

A window function would sort each group, or the whole table, in a single task. These operators use
a global sort instead, process each range partition independently, and combine the results using
one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from orthoweave.functions.numbers import coalesce_zero
from orthoweave.operators.joins import many_side, one_side, skew_join
from orthoweave.runtime.workspace import materialize

_SLICE = "_slice"
_PLACE = "_place"
_POSITION = "_position"


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row index, ascending by ``order_by``, or in input order if it is empty."""
    sorted_df = _sort_with_partition_index(df, order_by)
    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        sorted_df.groupBy(_SLICE).agg(F.min(_PLACE), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    rows_before = 0
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = rows_before - min_row_id
        rows_before += row_count
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[col(_SLICE)]
    return sorted_df.select(*df.columns, (col(_PLACE) + offset).alias(output_col))


def with_exclusive_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add a running sum of ``value`` per ``keys`` in ``order_by`` order, excluding the current row.

    Null keys are grouped like any other value. Ties are ordered arbitrarily but land in the same
    partition, so ``order_by`` should distinguish the rows of a large group to avoid skew.
    """
    # A segment is a group's rows within one partition. A struct key makes the join null-safe.
    sorted_df = _sort_with_partition_index(df, [*keys, *order_by]).withColumn(
        "_piece", struct(*keys, _SLICE)
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = preceding.partitionBy(*(col("_piece")[key] for key in keys)).orderBy(
        "_piece"
    )
    offsets = (
        sorted_df.groupBy("_piece")
        .agg(F.sum(value).alias("_total"))
        .select("_piece", F.sum("_total").over(group_window).alias("_offset"))
    )
    segment_sum = F.sum(value).over(preceding.partitionBy("_piece").orderBy(_PLACE))
    total = coalesce_zero("_offset") + coalesce_zero(segment_sum)
    return sorted_df.join(offsets, "_piece").select(
        *df.columns, total.alias(output_col)
    )


def with_rank(df: DataFrame, value_col: str, id_col: str, output_col: str) -> DataFrame:
    """Rank rows ascending by the non-null ``value_col``, with gaps after ties as in SQL RANK."""
    indexed_df = with_row_index(df, [value_col, id_col], _POSITION)
    ranks = indexed_df.groupBy(value_col).agg((F.min(_POSITION) + 1).alias(output_col))
    ranked_df = skew_join(
        many_side(indexed_df, value_col, [id_col]), one_side(ranks, value_col), "inner"
    )
    return ranked_df.select(*df.columns, output_col)


def with_lead(
    df: DataFrame, key: str, order_by: Sequence[str], **lead_cols: str
) -> DataFrame:
    """For each ``name=column``, add the next row's value by ``order_by`` per non-null ``key``."""
    indexed_df = with_row_index(df, [key, *order_by], _POSITION)
    lead_df = indexed_df.select(
        key,
        (col(_POSITION) - 1).alias(_POSITION),
        *(col(column).alias(name) for name, column in lead_cols.items()),
    )
    return indexed_df.join(lead_df, [key, _POSITION], "left").select(
        *df.columns, *lead_cols
    )


def summarize_with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Return the ``size``, ``mean`` and exact ``median`` of a non-null column for each group."""
    indexed_df = with_row_index(df, [*keys, value_col, id_col], _POSITION)
    group_stats = indexed_df.groupBy(*keys).agg(
        count("*").alias("size"),
        avg(value_col).alias("mean"),
        (F.min(_POSITION) + F.max(_POSITION)).alias("_ends"),
    )
    midpoints = group_stats.withColumn(
        _POSITION, expr("explode(array(_ends div 2, (_ends + 1) div 2))")
    )
    return (
        midpoints.join(indexed_df.select(_POSITION, value_col), _POSITION)
        .groupBy(*keys)
        .agg(
            F.max("size").alias("size"),
            F.max("mean").alias("mean"),
            avg(value_col).alias("median"),
        )
    )


def find_consecutive_runs(
    df: DataFrame, key: str, position_col: str, id_col: str, label_col: str
) -> DataFrame:
    """Find maximal runs of consecutive rows with the same label per ``key`` (gaps and islands).

    Rows are ordered by ``position_col``, then ``id_col``. All four columns must be non-null.
    Returns the key, a one-based ``run_no``, the label, the ``first`` and ``last`` position, and the
    run ``size``.
    """
    partition_window = Window.partitionBy(key, _SLICE).orderBy(position_col, id_col)
    is_segment_start = ~col(label_col).eqNullSafe(lag(label_col).over(partition_window))
    sorted_df = _sort_with_partition_index(
        df.select(key, position_col, id_col, label_col), [key, position_col, id_col]
    )
    segments = materialize(
        sorted_df.withColumn("_starts", is_segment_start.cast("long"))
        .withColumn("_piece", F.sum("_starts").over(partition_window))
        .groupBy(key, _SLICE, "_piece", label_col)
        .agg(
            F.min(position_col).alias("first"),
            F.max(position_col).alias("last"),
            count("*").alias("size"),
        ),
        "run-pieces",
    )

    # A run spans partitions when a partition's first label equals the previous one's last label.
    group_window = Window.partitionBy(key).orderBy(_SLICE)
    continues_run = (
        col("_opens").eqNullSafe(lag("_closes").over(group_window)).cast("long")
    )
    offsets = (
        segments.groupBy(key, _SLICE)
        .agg(
            F.max("_piece").alias("_pieces"),
            min_by(label_col, "_piece").alias("_opens"),
            max_by(label_col, "_piece").alias("_closes"),
        )
        .withColumn("_new_runs", col("_pieces") - continues_run)
        .withColumn("_offset", F.sum("_new_runs").over(group_window) - col("_pieces"))
    )
    return (
        segments.join(offsets, [key, _SLICE])
        .groupBy(key, (col("_offset") + col("_piece")).alias("run_no"), label_col)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("size").alias("size"),
        )
    )


def _sort_with_partition_index(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort, then add the partition id and a row id that is consecutive within each partition.

    Both ids depend on the partition boundaries Spark picks, so the result is materialized to keep
    them stable.
    """
    index_cols = {_SLICE: spark_partition_id(), _PLACE: monotonically_increasing_id()}
    return materialize(
        (df.orderBy(*order_by) if order_by else df).withColumns(index_cols), "sorted"
    )
