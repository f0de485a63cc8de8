"""Aggregate one-to-many rows into array columns before joining, to avoid join fan-out."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_set, sort_array, struct, when, xxhash64

from orthoweave.functions.lists import collect_sorted_set
from orthoweave.operators.groups import with_group_aggregates
from orthoweave.operators.joins import JoinSide, skew_join


def collect_sets_via_bridge(
    bridge: JoinSide, labels: JoinSide, owner: str, value: str, name: str
) -> DataFrame:
    """Join a many-to-many bridge table to ``labels`` and collect the ``value`` set per ``owner``.

    Owners with no matching label are omitted.
    """
    return (
        skew_join(bridge, labels, "inner")
        .groupBy(owner)
        .agg(collect_sorted_set(value).alias(name))
    )


def deduplicate_with_set(
    df: DataFrame,
    keys: Sequence[str],
    detail_cols: Sequence[str],
    value: str,
    crowded: bool = True,
) -> DataFrame:
    """Deduplicate on ``keys`` and ``detail_cols``, collecting ``value`` into a set per ``keys``.

    The set covers all rows with the same keys, regardless of ``detail_cols``. Null keys never
    match, so their set is empty. ``crowded`` means a key may have many distinct details; set it to
    False to skip hot key detection.
    """
    keys_not_null = reduce(and_, (col(key).isNotNull() for key in keys))
    # Rows with a null key share no set, so they can be salted across partitions.
    group_key = struct(
        *keys, when(~keys_not_null, xxhash64(*detail_cols)).alias("_apart")
    )
    value_set = collect_set(when(keys_not_null, col(value)))
    if crowded:
        df = with_group_aggregates(
            df.withColumn("_group", group_key), ["_group"], _values=value_set
        )
    else:
        df = df.withColumn("_values", value_set.over(Window.partitionBy(*keys)))
    return df.select(*keys, *detail_cols, sort_array("_values").alias(value)).distinct()
