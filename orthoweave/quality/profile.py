"""Single-pass column profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_agg, hll_sketch_estimate, lit
from pyspark.sql.types import AtomicType

from orthoweave.functions.numbers import coalesce_zero
from orthoweave.operators.columns import quoted
from orthoweave.plans.release import Release, load_wide_records
from orthoweave.sources import Origin

# HyperLogLog with 2**14 registers: 16 kB per column, with a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per atomic column."""
    columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    hashes = ", ".join(
        f"if({name} IS NULL, NULL, xxhash64({name}))" for name in map(quoted, columns)
    )
    cells = df.selectExpr(
        f"posexplode(array({hashes})) AS (position, hash)", "1 AS weight"
    )
    # Zero-weight placeholders ensure every column gets an output row, even if the input is empty.
    placeholders = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS position", "bigint(NULL) AS hash", "0 AS weight"
    )
    return (
        cells.unionByName(placeholders)
        .groupBy("position")
        .agg(
            F.sum("weight").alias("row_count"),
            count("hash").alias("filled"),
            hll_sketch_agg("hash", _SKETCH_BITS).alias("sketch"),
        )
        .select(
            lit(columns)[col("position")].alias("column_name"),
            "row_count",
            (col("row_count") - col("filled")).alias("null_count"),
            coalesce_zero(hll_sketch_estimate("sketch")).alias("distinct_estimate"),
        )
    )


def record_column_profile(spark: SparkSession, origin: Origin | Release) -> DataFrame:
    """Profile the wide records to help detect all-null columns or drops in cardinality."""
    return profile_columns(load_wide_records(spark, origin))
