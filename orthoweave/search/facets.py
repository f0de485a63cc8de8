"""Facet counts for search filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    col,
    concat,
    count,
    grouping,
    inline,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from orthoweave.functions.lists import coalesce_empty_array
from orthoweave.plans.release import Release, load_wide_records
from orthoweave.sources import Origin

FACETS = (
    "o_category",
    "f_bin_code",
    "mg_type",
    "cav_category",
    "hgnc_locus_group",
    "clin_haploinsufficiency",
    "idg_family",
    "idg_tdl",
)


def count_facets(records: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Count records and distinct genes of each species per ``facet`` and non-null ``value``.

    For array columns, a record is counted once per element. Records are pre-aggregated by value and
    gene so that a skewed value is not processed by a single task.
    """
    value_arrays = [_facet_values(records, facet) for facet in facets]
    index_arrays = [
        array_repeat(lit(index), size(values))
        for index, values in enumerate(value_arrays)
    ]
    entries = arrays_zip(
        concat(*index_arrays).alias("number"), concat(*value_arrays).alias("value")
    )
    by_mouse = ["number", "value", "mg_id"]
    by_human = ["number", "value", "hg_id"]
    return (
        records.select("mg_id", "hg_id", inline(entries))
        .filter(col("value").isNotNull())
        .groupingSets([by_mouse, by_human], "number", "value", "mg_id", "hg_id")
        # Both grouping sets include every record, so count in only one to avoid double counting.
        .agg(when(grouping("hg_id") == 1, count("*")).alias("records"))
        .groupBy(lit(list(facets))[col("number")].alias("facet"), "value")
        .agg(
            F.sum("records").alias("records"),
            count("mg_id").alias("mouse_genes"),
            count("hg_id").alias("human_genes"),
        )
    )


def facet_counts(spark: SparkSession, origin: Origin | Release) -> DataFrame:
    """Count the wide records and their genes for every value of every search facet."""
    return count_facets(load_wide_records(spark, origin))


def _facet_values(records: DataFrame, facet: str) -> Column:
    is_array = isinstance(records.schema[facet].dataType, ArrayType)
    return (coalesce_empty_array(facet) if is_array else array(facet)).cast(
        "array<string>"
    )
