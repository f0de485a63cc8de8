"""Salted joins for skewed data, where a few keys hold a large share of the rows.

Adaptive query execution splits skewed partitions only in the simplest joins. It does not handle
full outer joins, the right side of a left join, or an input that comes directly from an aggregation
or an earlier join on the same key. Wide datasets are built from exactly those joins, so hot keys
are detected up front and salted. Hot keys are only hints and never change the join result.

Salts are deterministic hashes of row values rather than random numbers, so a task retried after an
executor failure sends every row to the same partition as before.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.types import NumericType, StringType

from orthoweave.operators.hot_keys import HotKeys, find_hot_keys
from orthoweave.runtime.session import estimate_input_bytes, fits_broadcast_threshold

# Minimum ratio of right to left input bytes for a left join to be treated as a lookup.
LOOKUP_SIZE_RATIO = 20

_LEFT_SLOT = "_left_slot"
_RIGHT_SLOT = "_right_slot"
_RIGHT_KEY = "_right_key"


@dataclass(frozen=True)
class JoinSide:
    """One join input: its DataFrame, join key and skew metadata.

    ``spread_by`` lists columns that distinguish rows with the same key. They are hashed to salt hot
    keys and null keys. ``same_keys`` is an optional table that has exactly the same non-null keys
    as ``rows`` and is cheaper to read.
    """

    rows: DataFrame
    key: str
    spread_by: tuple[str, ...] = ()
    hot_keys: HotKeys = field(default_factory=dict)
    same_keys: DataFrame | None = None

    @property
    def keys(self) -> DataFrame:
        """The join key column, read from the cheaper ``same_keys`` table if available."""
        return (self.rows if self.same_keys is None else self.same_keys).select(
            self.key
        )


def one_side(df: DataFrame, key: str) -> JoinSide:
    """Create a join side with at most one row, or a small fixed number of rows, per key."""
    return JoinSide(df, key)


def many_side(
    df: DataFrame, key: str, spread_by: Sequence[str], like: DataFrame | None = None
) -> JoinSide:
    """Create a join side with any number of rows per key.

    Hot keys are detected eagerly. If ``df`` is expensive to compute, pass the source table of its
    key column as ``like`` to sample that table instead.
    """
    return JoinSide(
        df, key, tuple(spread_by), find_hot_keys(df if like is None else like, key)
    )


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``df`` so that neither side is broadcast through the driver.

    Spark chooses broadcasts by file size, and ids compress so well that millions appear small.
    """
    return df.hint("merge")


def skew_join(left: JoinSide, right: JoinSide, how: str = "left") -> DataFrame:
    """Equi-join two sides ("inner", "left" or "full"), distributing hot and null keys across tasks.

    Rows with a hot key are split into salt buckets, and the other side's matching rows are
    replicated to every bucket. Without hot keys this is a regular join, so Spark may broadcast a
    small side. If both join keys have the same name, the column appears once in the output.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"Unknown join type {how!r}")
    if left.key == right.key:
        return _join_on_shared_name(left, right, how)

    preserves_left = how != "inner"
    preserves_right = how == "full"
    left_salt = _Salt.of(left, _LEFT_SLOT, confirm=preserves_right)
    right_salt = _Salt.of(right, _RIGHT_SLOT, confirm=preserves_left)
    left_key, left_guard = _build_join_key(left, preserves_left)
    right_key, right_guard = _build_join_key(right, preserves_right)

    left_df, right_df = left.rows, right.rows
    if how == "left" and _is_lookup_join(left, right):
        # A left join cannot broadcast its left side and would shuffle the entire right side for a
        # few rows. Broadcast just the left keys to filter the right side before the shuffle.
        lookup_keys = broadcast(left.keys.toDF("_wanted").distinct())
        right_df = right_df.join(
            lookup_keys, col(right.key) == col("_wanted"), "left_semi"
        )
    conditions = [left_key == right_key, *left_guard, *right_guard]
    if left_salt:
        right_df = left_salt.repeat(right_df, right.key)
        conditions.append(left_salt.same_slot(left))
    if right_salt:
        left_df = right_salt.repeat(left_df, left.key)
        conditions.append(right_salt.same_slot(right))

    joined = left_df.join(right_df, conditions, how)
    if left_salt and preserves_right:
        joined = left_salt.drop_idle_repeats(joined, right.key, left.key)
    if right_salt and preserves_left:
        joined = right_salt.drop_idle_repeats(joined, left.key, right.key)
    return joined.drop(_LEFT_SLOT, _RIGHT_SLOT) if left_salt or right_salt else joined


@dataclass(frozen=True)
class _Salt:
    """Salting for one join side: the bucket count per hot key and the name of the salt column."""

    slots: HotKeys
    column: str

    @classmethod
    def of(cls, side: JoinSide, column: str, confirm: bool) -> _Salt | None:
        """Build the salt for ``side``, if needed. With ``confirm``, only salt keys it contains."""
        bucket_counts = dict(side.hot_keys) if side.spread_by else {}
        if bucket_counts and confirm:
            hot_keys_df = side.keys.filter(col(side.key).isin(list(bucket_counts)))
            present_keys = {value for (value,) in hot_keys_df.distinct().collect()}
            bucket_counts = {
                value: count
                for value, count in bucket_counts.items()
                if value in present_keys
            }
        return cls(bucket_counts, column) if bucket_counts else None

    def repeat(self, df: DataFrame, key: str) -> DataFrame:
        return df.withColumn(
            self.column, explode(sequence(lit(0), self._count(key) - 1))
        )

    def same_slot(self, side: JoinSide) -> Column:
        return pmod(F.hash(*side.spread_by), self._count(side.key)) == col(self.column)

    def drop_idle_repeats(
        self, joined: DataFrame, replicated_key: str, salted_key: str
    ) -> DataFrame:
        """Drop unmatched replicas, since a confirmed hot key always matches in some bucket."""
        is_unmatched_replica = (
            col(replicated_key).isin(list(self.slots)) & col(salted_key).isNull()
        )
        return joined.filter(~coalesce(is_unmatched_replica, lit(False)))

    def _count(self, key: str) -> Column:
        """Return the salt bucket count for each row's key, or 1 if the key is not hot."""
        count_expr = lit(1)
        for num_buckets in sorted(set(self.slots.values())):
            values = [
                value for value, count in self.slots.items() if count == num_buckets
            ]
            count_expr = when(col(key).isin(values), num_buckets).otherwise(count_expr)
        return count_expr


def _is_lookup_join(left: JoinSide, right: JoinSide) -> bool:
    """Check whether the left keys can be broadcast and the right side is much larger."""
    if fits_broadcast_threshold(right.rows) or not fits_broadcast_threshold(left.keys):
        return False
    right_bytes = estimate_input_bytes(right.rows)
    return (
        right_bytes is None
        or right_bytes >= LOOKUP_SIZE_RATIO * estimate_input_bytes(left.keys)
    )


def _join_on_shared_name(left: JoinSide, right: JoinSide, how: str) -> DataFrame:
    def rename_key(df: DataFrame | None) -> DataFrame | None:
        return None if df is None else df.withColumnRenamed(right.key, _RIGHT_KEY)

    spread_by = tuple(name for name in right.spread_by if name != right.key)
    right_df = rename_key(right.rows)
    same_keys = rename_key(right.same_keys)
    joined = skew_join(
        left, JoinSide(right_df, _RIGHT_KEY, spread_by, right.hot_keys, same_keys), how
    )
    if how == "full":
        joined = joined.withColumn(left.key, coalesce(left.key, _RIGHT_KEY))
    return joined.drop(_RIGHT_KEY)


def _build_join_key(
    side: JoinSide, preserves_unmatched: bool
) -> tuple[Column, list[Column]]:
    """Return a side's join key expression and any guard conditions it requires.

    An outer join would send all null keys to one partition. They are replaced with hashed
    placeholders to avoid that skew, and the guard prevents the placeholders from matching.
    """
    key = col(side.key)
    spread_by = [name for name in side.spread_by if name != side.key]
    if not (preserves_unmatched and spread_by):
        return key, []
    key_type = side.rows.schema[side.key].dataType
    if not isinstance(key_type, (NumericType, StringType)):
        return key, []
    return coalesce(key, F.hash(*spread_by).try_cast(key_type)), [key.isNotNull()]
