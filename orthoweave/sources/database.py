"""Read gene database tables over JDBC, optionally partitioned by key range."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from orthoweave.operators.columns import prefix_columns
from orthoweave.sources.registry import SourceSpec, get_source_spec
from orthoweave.sources.splits import (
    CLUSTER_RANGE_COUNT,
    ExplicitRanges,
    KeyBucket,
    Split,
    compute_split_points,
)
from orthoweave.sources.store import Store

# Smaller ranges do not justify the overhead of a separate query and task.
ROWS_PER_RANGE = 100_000

_KEY_STATS_SQL = "MIN(k) AS lowest, MAX(k) AS highest, COUNT(k) AS total"
_HOST_PATTERN = r"(?P<host>[A-Za-z0-9.-]+(?::\d{1,5})?)"
# URL formats whose host can be parsed unambiguously. Other URLs are redacted to their scheme.
_JDBC_URL_PATTERNS = (
    re.compile(
        rf"(?P<scheme>jdbc:\w+://)(?:\w+:[^@/?;=]*@)?{_HOST_PATTERN}(?:[/?;][^@]*)?"
    ),
    re.compile(
        rf"(?P<scheme>jdbc:oracle:thin:)(?:\w+/[^@]*)?@(?://)?{_HOST_PATTERN}(?:[/?:][^@]*)?"
    ),
)
_SCHEME_PATTERN = re.compile(r"(?:jdbc:\w+(?::memory)?(?=:))?")


@dataclass(frozen=True, repr=False)
class Database(Store):
    """A JDBC database with one table per source. Its repr never includes the password.

    Unless overridden in ``splits``, each source is partitioned on its split key into ranges of
    about ``rows_per_range`` rows, or more if needed to stay within ``max_ranges``.
    ``table_names`` maps source names to table names where the two differ.
    """

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    max_ranges: int = CLUSTER_RANGE_COUNT
    rows_per_range: int = ROWS_PER_RANGE
    splits: Mapping[str, Split] = field(default_factory=dict)
    table_names: Mapping[str, str] = field(default_factory=dict)
    fetch_size: int = 10_000
    is_database = True

    def table(
        self, spark: SparkSession, name: str, split: Split | None = None
    ) -> DataFrame:
        """Read a table with its original column names and types, optionally range-partitioned."""
        properties = self.properties()
        if split is None:
            return spark.read.jdbc(self.url, name, properties=properties)
        if isinstance(split, ExplicitRanges):
            predicates = split.predicates()
            return spark.read.jdbc(
                self.url, name, predicates=predicates, properties=properties
            )
        lower, upper, *_ = split.bounds or self._all_keys(spark, name, split.column)
        return spark.read.jdbc(
            self.url,
            name,
            split.column,
            lower,
            upper,
            split.count,
            properties=properties,
        )

    def read(self, spark: SparkSession, source: SourceSpec) -> DataFrame:
        table = self.table_names.get(source.name, source.name)
        split = self.splits.get(source.name)
        if split is None and self.max_ranges > 1:
            split = self.balanced_ranges(spark, table, source.split_key)
        return _lowercase_column_names(self.table(spark, table, split))

    def extract(
        self, spark: SparkSession, source: str, split: Split | None = None
    ) -> DataFrame:
        """Read a source with prefixed columns, optionally partitioned by ``split``."""
        prefix = get_source_spec(source).prefix
        table = self.table_names.get(source, source)
        return prefix_columns(
            _lowercase_column_names(self.table(spark, table, split)), prefix
        )

    def balanced_ranges(
        self, spark: SparkSession, table: str, column: str
    ) -> ExplicitRanges:
        """Split an integer column into ranges with similar row counts, counting in the database."""

        def query_histogram(bucket: KeyBucket, width: int) -> list[KeyBucket]:
            keys_sql = (
                f"SELECT {column} AS k, {column} - MOD({column}, {width}) AS part FROM {table} "
                f"WHERE {column} BETWEEN {bucket.lowest} AND {bucket.highest}"
            )
            return self._key_blocks(spark, f"({keys_sql}) keyed GROUP BY part")

        key_stats = self._all_keys(spark, table, column)
        rows_per_range = max(
            self.rows_per_range, math.ceil(key_stats.rows / self.max_ranges)
        )
        return ExplicitRanges(
            column, compute_split_points(key_stats, rows_per_range, query_histogram)
        )

    def properties(self) -> dict[str, str]:
        """Return the JDBC properties. Without a fetch size, PostgreSQL sends all rows at once."""
        options = {"user": self.user, "password": self.password, "driver": self.driver}
        configured_options = {
            name: value for name, value in options.items() if value is not None
        }
        return {**configured_options, "fetchsize": str(self.fetch_size)}

    def _all_keys(self, spark: SparkSession, table: str, column: str) -> KeyBucket:
        return self._key_blocks(spark, f"(SELECT {column} AS k FROM {table}) keyed")[0]

    def _key_blocks(self, spark: SparkSession, from_clause: str) -> list[KeyBucket]:
        stats_df = self.table(
            spark, f"(SELECT {_KEY_STATS_SQL} FROM {from_clause}) figures"
        )
        return [
            KeyBucket(*(int(value or 0) for value in row)) for row in stats_df.collect()
        ]

    def __repr__(self) -> str:
        return f"database {_redact_url(self.url)}" + (
            f" as {self.user}" if self.user else ""
        )


def _redact_url(url: str) -> str:
    """Keep at most the scheme, host and port, since any other part may contain a password."""
    for pattern in _JDBC_URL_PATTERNS:
        if match := pattern.fullmatch(url):
            return match["scheme"] + match["host"]
    return _SCHEME_PATTERN.match(url)[0]


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names, since some databases uppercase unquoted identifiers."""
    return df.toDF(*(name.lower() for name in df.columns))
