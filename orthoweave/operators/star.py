"""Skew-aware star joins between a base table and its related tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from orthoweave.operators.hot_keys import HotKeys, find_hot_keys, propagate_hot_keys
from orthoweave.operators.joins import JoinSide, skew_join
from orthoweave.runtime.session import fits_broadcast_threshold


@dataclass(frozen=True)
class StarJoin:
    """A base table and the tables joined to it so far.

    Multiple matches fan out, with no deduplication. Hot keys are cached per base column, so each
    column is profiled once however many tables join on it. Only the base table is profiled, so no
    join runs until the result is evaluated.

    >>> StarJoin.around(orders, "o_id").attach("o_customer_id", one_side(customers, "c_id")).rows
    """

    rows: DataFrame
    _spread_by: tuple[str, ...]
    _hot_keys: dict[str, HotKeys]
    # Cheaper proxies: one with the base table's skew, one with the same base key values as `rows`.
    _same_skew: DataFrame
    _same_keys: DataFrame
    # Base columns, each paired with the values that fanned out on a joined table's hot keys.
    _multiplied: tuple[tuple[str, HotKeys], ...] = ()

    @classmethod
    def around(
        cls, base_df: DataFrame, *key_cols: str, like: DataFrame | None = None
    ) -> StarJoin:
        """Start a star join from a base table that is unique on ``key_cols``.

        ``like`` is a cheaper proxy for hot key detection, as in :func:`joins.many_side`.
        """
        hot_keys = {key_cols[0]: {}} if len(key_cols) == 1 else {}
        return cls(
            base_df, key_cols, hot_keys, base_df if like is None else like, base_df
        )

    def on(self, column: str, known_hot_keys: HotKeys | None = None) -> JoinSide:
        """Return a join side keyed on a base column, optionally using precomputed hot keys."""
        if column not in self._hot_keys:
            base_hot_keys = (
                find_hot_keys(self._same_skew, column)
                if known_hot_keys is None
                else known_hot_keys
            )
            self._hot_keys[column] = base_hot_keys
        hot_keys = dict(self._hot_keys[column])
        for key, fanout_keys in self._multiplied:
            if key != column:
                fanout_keys = propagate_hot_keys(
                    self._same_skew, key, fanout_keys, column
                )
            hot_keys |= {
                value: max(n, hot_keys.get(value, 1))
                for value, n in fanout_keys.items()
            }
        return JoinSide(self.rows, column, self._spread_by, hot_keys, self._same_keys)

    def attach(self, column: str, side: JoinSide, how: str = "left") -> StarJoin:
        """Join ``side`` on a column of the base table.

        A "full" join keeps unmatched rows of ``side`` with null base columns. Those rows cannot
        match in later joins, so the order of full joins matters.
        """
        star = replace(self, rows=skew_join(self.on(column), side, how))
        if side.hot_keys or how == "full":
            star = replace(
                star, _spread_by=(*self._spread_by, side.key, *side.spread_by)
            )
        if side.hot_keys:
            star = replace(
                star, _multiplied=(*self._multiplied, (column, side.hot_keys))
            )
        if how == "inner" or (how == "full" and side.key == column):
            star = replace(star, _same_keys=star.rows)
        return star

    def attach_all(self, column: str, sides: Iterable[JoinSide]) -> StarJoin:
        """Left-join several tables on the same column.

        Tables without hot keys are joined first and share one shuffle of the base table. Skewed
        tables are joined last to delay fan-out.
        """
        star = self
        for side in sorted(sides, key=lambda side: bool(side.hot_keys)):
            star = star.attach(column, side)
        return star

    def spread(self) -> StarJoin:
        """Repartition a small base table across all cores ahead of high fan-out joins.

        It would otherwise be one input split, and broadcast joins would run in a single task.
        """
        if not fits_broadcast_threshold(self.rows):
            return self
        num_partitions = self.rows.sparkSession.sparkContext.defaultParallelism
        return replace(
            self, rows=self.rows.repartition(num_partitions, xxhash64(*self._spread_by))
        )

    def with_column(self, name: str, value: Column) -> StarJoin:
        """Add or replace a column that is not a join key."""
        return replace(self, rows=self.rows.withColumn(name, value))
