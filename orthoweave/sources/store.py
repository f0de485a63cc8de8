"""Common interface for the storage backends of the source tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orthoweave.operators.columns import union_by_name
from orthoweave.sources.registry import SOURCES, SourceSpec


class Store(ABC):
    """A storage backend for the source tables. Its string representation is safe to log."""

    is_database = False

    @abstractmethod
    def read(self, spark: SparkSession, source: SourceSpec) -> DataFrame:
        """Read the rows and columns that belong to ``source``, with unprefixed column names."""

    def viability_tests(self, spark: SparkSession) -> DataFrame:
        """Return the viability tests for every ``stage`` in the store."""
        return union_by_name(
            self.read(spark, source).withColumn("stage", lit(source.selector[1]))
            for source in SOURCES.values()
            if source.extract == "viability"
        )

    def shared_column(
        self, spark: SparkSession, sources: Sequence[SourceSpec], column: str
    ) -> DataFrame:
        """Union ``column`` across compatible sources in few scans, tagging rows with ``source``."""
        return union_by_name(
            self.read(spark, source).select(lit(source.name).alias("source"), column)
            for source in sources
        )
