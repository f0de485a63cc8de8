"""Row limits for trial runs, and previews for inspecting wide datasets."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from orthoweave.operators.columns import quoted
from orthoweave.operators.ordering import with_row_index

NULL_TEXT = "<null>"
# DataFrame.limit moves all its rows to a single task, so it is only used up to this size.
ROWS_PER_TASK = 10_000

_CELL_SCHEMA = pa.schema(
    {
        "row_index": pa.int32(),
        "col_index": pa.int32(),
        "column_name": pa.string(),
        "value": pa.string(),
    }
)


def limit_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` arbitrary rows, or all rows if ``limit`` is negative."""
    if limit < 0:
        return df
    if limit <= ROWS_PER_TASK:
        return df.limit(limit)
    return (
        with_row_index(df, (), "_number").filter(col("_number") < limit).drop("_number")
    )


def preview_cells(
    df: DataFrame, row_count: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the first ``row_count`` rows into (row_index, col_index, column_name, value).

    All values, including arrays, are cast to strings without truncation. If ``order_by`` is empty,
    rows are taken in input order.
    """
    if row_count < 0:
        raise ValueError("A preview needs a row count of 0 or more")
    string_cols = [
        coalesce(col(quoted(c)).cast("string"), lit(NULL_TEXT)) for c in df.columns
    ]
    sorted_df = df.orderBy(*map(quoted, order_by)) if order_by else df
    cells = [
        {
            "row_index": row_index,
            "col_index": col_index,
            "column_name": name,
            "value": value,
        }
        for row_index, row in enumerate(sorted_df.select(string_cols).take(row_count))
        for col_index, (name, value) in enumerate(zip(df.columns, row, strict=True))
    ]
    return df.sparkSession.createDataFrame(pa.Table.from_pylist(cells, _CELL_SCHEMA))
