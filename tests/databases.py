"""Embedded in-memory Derby databases for the tests, which need no server or port."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from orthoweave.sources import Database, Sources

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"
# Dummy credentials; the embedded database does not authenticate.
USER, PASSWORD = "reader", "made-up-secret"


def create_database(
    spark: SparkSession, folder: str, source_names: Iterable[str]
) -> Database:
    """Create a database and load the named sources into it from a folder of extracts."""
    # Derby would otherwise write its log to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    database = Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", USER, PASSWORD, DERBY
    )
    sources = Sources(spark, folder)
    for name in source_names:
        df = sources.plain(name)
        # Derby converts unquoted identifiers to uppercase.
        uppercase_df = df.toDF(*map(str.upper, df.columns))
        uppercase_df.write.jdbc(database.url, name, properties=database.properties())
    return database
