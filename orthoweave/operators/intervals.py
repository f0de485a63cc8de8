"""Find overlapping intervals with an equi-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    log2,
    sequence,
    xxhash64,
)

from orthoweave.operators.joins import JoinSide, many_side, skew_join

# Cells at each grid level are 2**4 times as wide as those at the previous level.
_BITS_PER_GRID = 4
# Each interval is assigned to the finest grid on which its length is at most this many cells.
_CELLS_PER_INTERVAL = 4
_MAX_CELL_BITS = 60


def find_overlapping_pairs(
    intervals: DataFrame, row_id: str, group_col: str, start: str, stop: str
) -> DataFrame:
    """Return each pair of overlapping closed intervals with the same ``group_col`` value once.

    The four columns of the interval that starts first get the suffix ``_a``, and those of the other
    get ``_b``. Intervals that contain a null or have ``stop`` before ``start`` are excluded.

    Two intervals overlap exactly when the later one starts inside the earlier one. Each interval is
    therefore indexed by the few cells it covers on a grid suited to its length, and each start
    position probes its own cell on every grid in use. This avoids exploding long intervals into
    many cells or comparing short intervals with distant ones.
    """
    columns = [row_id, group_col, start, stop]
    length = col(stop).cast("double") - col(start) + 1
    grid_level = ceil(
        log2(greatest(length / _CELLS_PER_INTERVAL, lit(1.0))) / _BITS_PER_GRID
    )
    valid_intervals = intervals.filter(
        col(group_col).isNotNull() & (col(start) <= col(stop))
    ).select(
        *columns,
        least(grid_level * _BITS_PER_GRID, lit(_MAX_CELL_BITS))
        .cast("int")
        .alias("_bits"),
    )

    def get_cell_index(position_col: str) -> Column:
        return call_function("shiftright", col(position_col).cast("long"), col("_bits"))

    def build_join_side(df: DataFrame, suffix: str) -> JoinSide:
        join_key = xxhash64(group_col, "_bits", "_cell").alias("_slot")
        renamed = [col(name).alias(name + suffix) for name in [*columns, "_bits"]]
        return many_side(df.select(join_key, *renamed), "_slot", [row_id + suffix])

    # At most sixteen grids cover all 64-bit lengths.
    grids = (
        valid_intervals.select("_bits").distinct().agg(collect_list("_bits")).scalar()
    )
    covered_cells = valid_intervals.withColumn(
        "_cell", explode(sequence(get_cell_index(start), get_cell_index(stop)))
    )
    start_cells = valid_intervals.withColumn("_bits", explode(grids)).withColumn(
        "_cell", get_cell_index(start)
    )

    a, b = (
        {name: col(name + suffix) for name in [*columns, "_bits"]}
        for suffix in ("_a", "_b")
    )
    b_starts_later = (a[start] < b[start]) | (
        (a[start] == b[start]) & (a[row_id] < b[row_id])
    )
    same_grid = (a[group_col] == b[group_col]) & (a["_bits"] == b["_bits"])
    # Spark's size estimate ignores the rows added by explode, so prevent a broadcast join.
    return (
        skew_join(
            build_join_side(start_cells, "_b"),
            build_join_side(covered_cells.hint("merge"), "_a"),
            "inner",
        )
        .filter(same_grid & b_starts_later & (b[start] <= a[stop]))
        .select(*(name + suffix for suffix in ("_a", "_b") for name in columns))
    )
