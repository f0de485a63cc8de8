"""Add group-level aggregates to each row, handling skewed groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, xxhash64

from orthoweave.operators.hot_keys import find_hot_keys
from orthoweave.runtime.workspace import materialize_if_large


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregate columns computed over all rows with the same non-null ``keys``.

    Groups estimated to fit in a partition use a window function, which takes one shuffle. Rows of
    hot groups are not shuffled: each task computes partial aggregates, and the combined results are
    joined back with a broadcast join.

    >>> with_group_aggregates(orders, ["customer"], orders=F.count("*"), first=F.min("placed_at"))
    """
    df = materialize_if_large(df, "groups")
    group_hash = xxhash64(*keys)
    hot_groups = list(find_hot_keys(df.select(group_hash.alias("group")), "group"))
    window_columns = {
        name: agg.over(Window.partitionBy(*keys)) for name, agg in aggregates.items()
    }
    if not hot_groups:
        return df.withColumns(window_columns)

    regular_df = df.filter(~group_hash.isin(hot_groups))
    hot_df = df.filter(group_hash.isin(hot_groups))
    # Safe to broadcast: one row per hot group, and at most MAX_HOT_KEYS groups.
    hot_aggregates = hot_df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return regular_df.withColumns(window_columns).unionByName(
        hot_df.join(broadcast(hot_aggregates), [*keys])
    )
