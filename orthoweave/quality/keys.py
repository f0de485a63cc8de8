"""Referential integrity and skew checks for the join keys used by the builds."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from orthoweave.functions.numbers import coalesce_zero
from orthoweave.operators.columns import union_by_name
from orthoweave.sources import HUMAN, MOUSE, SOURCES, SPECIES, Origin, Sources
from orthoweave.sources.registry import HUMAN_EVIDENCE_SOURCES, prefixed_column

HOT_KEY_FRACTION = 0.01


class ForeignKey(NamedTuple):
    """A source column named ``<target>_id`` that references the ids of the ``<target>`` source."""

    source: str
    column: str

    @property
    def name(self) -> str:
        return prefixed_column(self.source, self.column)

    @property
    def target(self) -> str:
        return self.column.removesuffix("_id")


_ADULT_VIABILITY_KEY = ForeignKey("combined_adult_viability", "mouse_gene_id")
_ORTHOLOG_KEYS = [ForeignKey("ortholog", species.gene_key) for species in SPECIES]
_SYNONYM_LINK_KEYS = [
    ForeignKey(species.links, column)
    for species in SPECIES
    for column in (species.gene_key, species.synonym_key)
]

SKEWED_FOREIGN_KEYS = (_ADULT_VIABILITY_KEY, *_ORTHOLOG_KEYS, *_SYNONYM_LINK_KEYS)
FOREIGN_KEYS = (
    *SKEWED_FOREIGN_KEYS,
    ForeignKey("embryo_viability", "mouse_gene_id"),
    ForeignKey("fusil", "mouse_gene_id"),
    ForeignKey("fusil", "ortholog_id"),
    *(ForeignKey(species.filters, species.gene_key) for species in SPECIES),
    *(ForeignKey(source, "human_gene_id") for source in HUMAN_EVIDENCE_SOURCES),
)


def foreign_key_audit(spark: SparkSession, origin: Origin) -> DataFrame:
    """Report nulls, orphans and maximum fan-out for every foreign key, including empty sources.

    Rows are aggregated by key before the join, so hot keys cause no skew. All foreign keys share a
    single join against the referenced ids.
    """
    zero_counts = spark.range(0, len(FOREIGN_KEYS), 1, 1).selectExpr(
        "int(id) AS number", "0L AS rows"
    )
    row_count = col("rows")
    is_null = col("key").isNull()
    is_orphan = col("is_orphan")
    return (
        _count_keys_with_orphan_flag(Sources(spark, origin))
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("number")
        .agg(
            F.sum(row_count).alias("row_count"),
            coalesce_zero(F.sum(when(is_null, row_count))).alias("null_rows"),
            coalesce_zero(F.sum(when(is_orphan, row_count))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
            coalesce_zero(F.max(when(~is_null, row_count))).alias("max_rows_per_key"),
        )
        .select(_foreign_key_name_column(FOREIGN_KEYS), "*")
        .drop("number")
    )


def dangling_keys(spark: SparkSession, origin: Origin) -> DataFrame:
    """List orphaned foreign key values, such as withdrawn gene ids, with their row counts.

    These are the orphans counted by :func:`foreign_key_audit`, for source maintainers to fix.
    """
    orphans = _count_keys_with_orphan_flag(Sources(spark, origin)).filter("is_orphan")
    return orphans.select(
        _foreign_key_name_column(FOREIGN_KEYS),
        col("key").alias("key_value"),
        col("rows").alias("row_count"),
    )


def hot_join_keys(
    spark: SparkSession, origin: Origin, share: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Find gene and synonym ids that make up at least ``share`` of a foreign key's non-null rows.

    Builds one frequent-items sketch per foreign key in a single pass, avoiding a shuffle by key
    value. The sketch error is bounded by ``share / 5``, so no hot key is missed and no key below
    ``share / 2`` is reported.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(20 / share)
    return (
        _union_foreign_key_values(Sources(spark, origin), SKEWED_FOREIGN_KEYS)
        .filter(col("key").isNotNull())
        .groupBy("number")
        .agg(
            count("*").alias("total_rows"),
            expr(f"approx_top_k(key, {top_k}, {max_items_tracked})").alias("commonest"),
        )
        .selectExpr(
            "number", "total_rows", "inline(commonest) AS (key_value, rows_estimate)"
        )
        .filter(col("rows_estimate") >= 0.75 * share * col("total_rows"))
        .select(
            _foreign_key_name_column(SKEWED_FOREIGN_KEYS),
            "key_value",
            "total_rows",
            "rows_estimate",
        )
    )


def join_key_disagreements(spark: SparkSession, origin: Origin) -> DataFrame:
    """Find source rows that the published datasets and the flat reports join to different genes.

    Filter and drug target rows join to a gene on either their gene column or their own id. Bins
    join either on their gene column or through their ortholog.
    """
    sources = Sources(spark, origin)

    def select_join_keys(
        df: DataFrame, source: str, owner_key: str, other_key: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{SOURCES[source].prefix}' AS prefix",
            f"{prefixed_column(source, 'id')} AS row_id",
            f"{prefixed_column(source, owner_key)} AS owner_gene_id",
            f"{other_key} AS other_gene_id",
        )

    id_joined_sources = [(MOUSE.filters, MOUSE), (HUMAN.filters, HUMAN), ("idg", HUMAN)]
    bins = sources.star("fusil").attach("f_ortholog_id", sources.keyed("ortholog")).rows
    return union_by_name(
        [
            *(
                select_join_keys(
                    sources.prefixed(source),
                    source,
                    species.gene_key,
                    prefixed_column(source, "id"),
                )
                for source, species in id_joined_sources
            ),
            select_join_keys(bins, "fusil", "mouse_gene_id", "o_mouse_gene_id"),
        ]
    ).filter("owner_gene_id IS DISTINCT FROM other_gene_id")


def _union_foreign_key_values(
    sources: Sources, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Union all foreign key values as ``key``, with the index of their foreign key as ``number``."""
    return union_by_name(
        sources.plain(key.source).selectExpr(
            f"{index} AS number", f"bigint({key.column}) AS key"
        )
        for index, key in enumerate(foreign_keys)
    )


def _count_keys_with_orphan_flag(sources: Sources) -> DataFrame:
    """Count rows per value of every foreign key and add an ``is_orphan`` flag."""
    targets = sorted({key.target for key in FOREIGN_KEYS})
    target_ids = union_by_name(
        sources.plain(name).selectExpr(
            f"{index} AS target", "bigint(id) AS key", "true AS known"
        )
        for index, name in enumerate(targets)
    )
    target_index = lit([targets.index(key.target) for key in FOREIGN_KEYS])[
        col("number")
    ]
    return (
        _union_foreign_key_values(sources, FOREIGN_KEYS)
        .groupBy("number", "key")
        .agg(count("*").alias("rows"))
        .withColumn("target", target_index)
        .join(target_ids, ["target", "key"], "left")
        .withColumn("is_orphan", col("key").isNotNull() & col("known").isNull())
    )


def _foreign_key_name_column(foreign_keys: Sequence[ForeignKey]) -> Column:
    return lit([key.name for key in foreign_keys])[col("number")].alias("reference")
