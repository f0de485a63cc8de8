"""Read sources by name, regardless of the underlying store."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orthoweave.operators.columns import prefix_columns, prefixed
from orthoweave.operators.hot_keys import (
    HotKeys,
    find_hot_keys_by_group,
    with_duplicate_index,
)
from orthoweave.operators.joins import JoinSide
from orthoweave.operators.star import StarJoin
from orthoweave.runtime.threads import run_concurrently
from orthoweave.sources.database import Database
from orthoweave.sources.extracts import ExtractFolder
from orthoweave.sources.registry import SOURCES, prefixed_column, get_source_spec
from orthoweave.sources.store import Store

Origin = str | os.PathLike | Store
"""A source store, a JDBC connection string, or the path to an extract folder."""


def open_store(origin: Origin) -> Store:
    """Resolve an origin to a source store."""
    if not isinstance(origin, (str, os.PathLike)):
        return origin
    location = os.fspath(origin)
    return (
        Database(location) if location.startswith("jdbc:") else ExtractFolder(location)
    )


class Sources:
    """Reader for the sources of one origin. Each source is opened lazily and then reused."""

    def __init__(self, spark: SparkSession, origin: Origin):
        self.spark = spark
        self.store = open_store(origin)
        self._opened: dict[str, DataFrame] = {}
        self._stars: dict[tuple[str, str], StarJoin] = {}

    def plain(self, name: str) -> DataFrame:
        """Return a source or feed with its unprefixed database column names."""
        if name not in self._opened:
            self._opened[name] = self.store.read(self.spark, get_source_spec(name))
        return self._opened[name]

    def prefixed(self, name: str) -> DataFrame:
        """Return a source with the prefixed column names used in the output datasets."""
        return prefix_columns(self.plain(name), get_source_spec(name).prefix)

    def create_views(
        self, names: Iterable[str] = SOURCES, with_prefixes: bool = True
    ) -> None:
        """Create or replace a temp view for each named source."""
        for name in names:
            df = self.prefixed(name) if with_prefixes else self.plain(name)
            df.createOrReplaceTempView(name)

    def columns(self, *names: str) -> list[str]:
        """Return the prefixed column names of the given sources, in order."""
        return [
            prefixed_column(name, column)
            for name in names
            for column in self.plain(name).columns
        ]

    def star(self, name: str, prefix: str | None = None) -> StarJoin:
        """Start a star join from a source, optionally overriding its column prefix."""
        spec = get_source_spec(name)
        prefix = prefix or spec.prefix
        if (name, prefix) not in self._stars:
            df = prefix_columns(self.plain(name), prefix)
            if spec.has_id:
                star = StarJoin.around(df, prefixed(prefix, "id"))
            else:
                indexed_df = with_duplicate_index(df, "_" + prefixed(prefix, "copy"))
                star = StarJoin.around(indexed_df, *indexed_df.columns)
            self._stars[name, prefix] = star
        return self._stars[name, prefix]

    def keyed(self, name: str, join_key: str = "id") -> JoinSide:
        """Return a prefixed source as a join side keyed on ``join_key``."""
        return self.star(name).on(prefixed_column(name, join_key))

    def all_keyed(self, names: Sequence[str], join_key: str) -> list[JoinSide]:
        """Like :meth:`keyed` for several sources, detecting hot keys once per shared table."""
        specs = [get_source_spec(name) for name in names]

        def find_table_hot_keys(table: str) -> dict[str, HotKeys]:
            table_specs = [spec for spec in specs if spec.extract == table]
            keys_df = self.store.shared_column(self.spark, table_specs, join_key)
            return find_hot_keys_by_group(keys_df, "source", join_key)

        results = run_concurrently(
            self.spark, find_table_hot_keys, {spec.extract for spec in specs}
        )
        hot_keys = {
            name: keys for by_source in results for name, keys in by_source.items()
        }
        return [
            self.star(name).on(prefixed_column(name, join_key), hot_keys.get(name, {}))
            for name in names
        ]
