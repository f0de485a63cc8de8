"""Key-range partitioning strategies for parallel database reads."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

# Default partition count and key bounds for reading a table on a cluster.
CLUSTER_RANGE_COUNT = 5000
DEFAULT_BOUNDS = (0, 999_999)

# An oversized bucket is split into this many sub-buckets for each range its rows would fill.
_BUCKETS_PER_RANGE = 4


@dataclass(frozen=True)
class EvenRanges:
    """``count`` equal-width ranges of an integer column.

    Bounds set the partition stride and do not filter rows: out-of-bounds keys go to the first or
    last range, and null keys to the first. Without bounds, the column's min and max are queried.
    """

    column: str
    count: int = CLUSTER_RANGE_COUNT
    bounds: tuple[int, int] | None = None


@dataclass(frozen=True)
class ExplicitRanges:
    """Ranges of an integer column with explicit split points, for skewed key distributions."""

    column: str
    cuts: Sequence[int]

    def predicates(self) -> list[str]:
        """Return one SQL predicate per range. Every row matches exactly one predicate."""
        split_points = sorted({int(point) for point in self.cuts})
        key = self.column
        if not split_points:
            return ["1 = 1"]
        inner = [
            f"{key} >= {lower} AND {key} < {upper}"
            for lower, upper in pairwise(split_points)
        ]
        return [
            f"{key} < {split_points[0]} OR {key} IS NULL",
            *inner,
            f"{key} >= {split_points[-1]}",
        ]


Split = EvenRanges | ExplicitRanges


class KeyBucket(NamedTuple):
    """A histogram bucket: its min and max key (both inclusive) and its row count."""

    lowest: int
    highest: int
    rows: int


def compute_split_points(
    key_stats: KeyBucket,
    rows_per_range: int,
    histogram_fn: Callable[[KeyBucket, int], list[KeyBucket]],
) -> list[int]:
    """Compute split points for ranges of one to two times ``rows_per_range`` rows.

    A key never spans ranges. ``histogram_fn(bucket, width)`` counts a bucket's rows in narrower
    sub-buckets. Only oversized buckets are subdivided, so gaps and outlier keys cost a few extra
    queries instead of producing a skewed range.
    """
    pending, buckets = [key_stats], []
    while pending:
        bucket = pending.pop()
        if bucket.rows <= rows_per_range or bucket.lowest == bucket.highest:
            buckets.append(bucket)
        else:
            bucket_count = _BUCKETS_PER_RANGE * math.ceil(bucket.rows / rows_per_range)
            pending += histogram_fn(
                bucket, max(1, (bucket.highest - bucket.lowest) // bucket_count)
            )

    split_points, rows_in_range = [], 0
    for bucket in sorted(buckets):
        if rows_in_range >= rows_per_range:
            split_points.append(bucket.lowest)
            rows_in_range = 0
        rows_in_range += bucket.rows
    return split_points
