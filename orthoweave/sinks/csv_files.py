"""Lossless CSV export for spreadsheets and services that ingest file uploads.

Files follow RFC 4180 and include a header. Nulls are written as empty fields and empty strings as
quoted empty fields. Arrays are serialized as JSON, since no delimiter is safe for arbitrary text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import AtomicType, DataType, StringType, StructField, StructType

from orthoweave.runtime.workspace import escape_glob_path

from orthoweave.operators.columns import quoted

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def publish_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as CSV, one file per task, and read it back."""
    serialized_df = df.withColumns(
        {name: to_json(quoted(name)) for name in _get_nested_types(df.schema)}
    )
    serialized_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by :func:`publish_csv`, given their original ``schema``."""
    nested_types = _get_nested_types(schema)
    fields = [
        StructField(f.name, StringType()) if f.name in nested_types else f
        for f in schema
    ]
    # By default, quoted empty strings are also read as null. Use a sentinel that matches no value.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.csv(escape_glob_path(path), StructType(fields)).withColumns(
        {
            name: from_json(quoted(name), data_type)
            for name, data_type in nested_types.items()
        }
    )


def _get_nested_types(schema: StructType) -> dict[str, DataType]:
    return {
        f.name: f.dataType for f in schema if not isinstance(f.dataType, AtomicType)
    }
