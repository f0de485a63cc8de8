"""Detect hot keys that would cause partition skew, before shuffling on them."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    grouping,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from orthoweave.runtime.session import (
    estimate_input_bytes,
    fits_broadcast_threshold,
    shuffle_partitions,
)
from orthoweave.runtime.workspace import materialize

# A key is hot when it alone would fill this fraction of an average shuffle partition.
HOT_KEY_PARTITION_FRACTION = 0.5
# Keys ranked beyond this limit each hold under 0.01% of the rows and are shuffled without salting.
MAX_HOT_KEYS = 10_000

# A hot key is split into salt buckets that each fill about this fraction of a partition. Use enough
# buckets to distribute evenly across partitions, but not so many that some stay empty.
_BUCKET_PARTITION_FRACTION = 0.125
_BALANCED_BUCKET_COUNT = 64
_MIN_ROWS_PER_BUCKET = 8

_SAMPLE_BYTES_PER_PARTITION = 16 * 1024
_MIN_SAMPLE_BYTES = 1024 * 1024

HotKeys = Mapping[Any, int]
"""Mapping from each hot key value to its number of salt buckets."""


def find_hot_keys(
    rows: DataFrame, key: str, distinct_on: Sequence[str] = ()
) -> HotKeys:
    """Estimate which non-null values of ``key`` would overload a shuffle partition.

    Scans the key column once and counts a sample of it. The result only affects partitioning, never
    which rows a job returns. Tables small enough to broadcast cannot overload a partition and are
    not scanned. With ``distinct_on``, each key's rows are deduplicated on those columns before
    counting.
    """
    if fits_broadcast_threshold(rows):
        return {}
    num_partitions = shuffle_partitions(rows.sparkSession)
    sample = _sampled(rows.select(key, *distinct_on), num_partitions)
    if distinct_on:
        sample = sample.distinct()

    # Take two extra rows: the rollup's grand total, which sorts first, and possibly the null key.
    counts = sample.rollup(key).agg(F.count("*").alias("_rows")).orderBy(desc("_rows"))
    top_counts = counts.take(
        min(MAX_HOT_KEYS, math.ceil(num_partitions / HOT_KEY_PARTITION_FRACTION)) + 2
    )
    bucket_counts = {
        value: _salt_bucket_count(
            count / top_counts[0]["_rows"] * num_partitions, count
        )
        for value, count in top_counts
        if value is not None
    }
    return {
        value: num_buckets
        for value, num_buckets in bucket_counts.items()
        if num_buckets > 1
    }


def find_hot_keys_by_group(
    rows: DataFrame, group_col: str, key: str
) -> dict[Any, HotKeys]:
    """Like :func:`find_hot_keys`, but per value of a low-cardinality ``group_col``, in one scan."""
    if fits_broadcast_threshold(rows):
        return {}
    num_partitions = shuffle_partitions(rows.sparkSession)
    group_window = Window.partitionBy(group_col)
    counts = (
        _sampled(rows.select(group_col, key), num_partitions)
        .groupBy(group_col, key)
        .count()
    )
    fill_ratio = col("count") / F.sum("count").over(group_window) * num_partitions
    threshold = max(HOT_KEY_PARTITION_FRACTION, num_partitions / MAX_HOT_KEYS)
    hot_counts = (
        counts.withColumn("_filled", fill_ratio)
        .filter(col("_filled") >= threshold)
        .dropna()
    )
    hot_keys_by_group = defaultdict(dict)
    for group, value, count, partitions_filled in hot_counts.collect():
        if (num_buckets := _salt_bucket_count(partitions_filled, count)) > 1:
            hot_keys_by_group[group][value] = num_buckets
    return dict(hot_keys_by_group)


def propagate_hot_keys(
    rows: DataFrame, key: str, hot_keys: HotKeys, column: str
) -> HotKeys:
    """Estimate which values of ``column`` become hot when a join fans out on ``hot_keys``.

    Each hot key's buckets are divided among its rows, so only those are counted and no join is run.
    """
    counts = (
        rows.filter(col(key).isin(list(hot_keys)))
        .groupingSets([[key], [key, column]], key, column)
        .agg(grouping(column).alias("_is_total"), F.count("*").alias("_rows"))
        .orderBy(desc("_is_total"), desc("_rows"))
    )
    totals, bucket_counts = {}, defaultdict(float)
    for hot_key, value, is_total, count in counts.take(len(hot_keys) + MAX_HOT_KEYS):
        if is_total:
            totals[hot_key] = count
        else:
            bucket_counts[value] += hot_keys[hot_key] * count / totals[hot_key]
    bucket_counts.pop(None, None)
    return {
        value: 2 ** int(math.log2(num_buckets))
        for value, num_buckets in bucket_counts.items()
        if num_buckets >= 2
    }


def with_duplicate_index(rows: DataFrame, name: str) -> DataFrame:
    """Add a row id for salting heavily duplicated rows, or a constant 0 if there are none.

    The ids are materialized because recomputing them after a failure could give different values.
    """
    if not find_hot_keys(rows.select(xxhash64(*rows.columns).alias(name)), name):
        return rows.withColumn(name, lit(0))
    return materialize(rows.withColumn(name, monotonically_increasing_id()), "copies")


def _sampled(rows: DataFrame, num_partitions: int) -> DataFrame:
    sample_bytes = max(_MIN_SAMPLE_BYTES, num_partitions * _SAMPLE_BYTES_PER_PARTITION)
    fraction = sample_bytes / (estimate_input_bytes(rows) or sample_bytes)
    return rows.sample(fraction, seed=1) if fraction < 1 else rows


def _salt_bucket_count(partitions_filled: float, sampled_rows: int) -> int:
    """Return a power-of-two bucket count, so that hot keys share only a few distinct counts."""
    if partitions_filled < HOT_KEY_PARTITION_FRACTION:
        return 1
    target_buckets = max(
        _BALANCED_BUCKET_COUNT, partitions_filled / _BUCKET_PARTITION_FRACTION
    )
    return 2 ** int(
        math.log2(max(1, min(target_buckets, sampled_rows / _MIN_ROWS_PER_BUCKET)))
    )
