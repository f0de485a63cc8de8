"""Fact sheets for each gene and ortholog, organized for display."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode_outer, inline, lit, struct
from pyspark.sql.types import ArrayType, DoubleType

from orthoweave.catalog.model import Catalog, Entity
from orthoweave.operators.columns import select_columns, union_by_name
from orthoweave.plans.release import Release, load_wide_records
from orthoweave.runtime.workspace import materialize
from orthoweave.sources import Origin


def gene_fact_sheets(
    spark: SparkSession, origin: Origin | Release, catalog_path: str | None = None
) -> DataFrame:
    """Return the distinct display values of each gene and ortholog, with their catalog headings.

    The wide records repeat a gene's values for every combination of its other evidence, so values
    are deduplicated. Arrays are exploded and nulls are dropped. Doubles go in ``score`` and all
    other types in ``text_value``. ``column_position`` follows the catalog's column order.
    """
    catalog = Catalog.load(catalog_path)
    id_columns = [entity.id_column for entity in catalog.entities.values()]
    required_columns = list(dict.fromkeys([*id_columns, *catalog.display_columns]))
    records = select_columns(load_wide_records(spark, origin), required_columns)
    if not isinstance(origin, Release):
        # Materialize so the joins run once and each entity reads only its own columns.
        records = materialize(records, "records")
    return union_by_name(
        _extract_facts(records, entity, catalog).select(lit(name).alias("entity"), "*")
        for name, entity in catalog.entities.items()
        if entity.display_columns
    )


def _extract_facts(records: DataFrame, entity: Entity, catalog: Catalog) -> DataFrame:
    def build_fact(heading: str, name: str) -> Column:
        data_type = records.schema[name].dataType
        text_values = col(name) if isinstance(data_type, ArrayType) else array(name)
        text_values, score = (
            (lit(None), col(name))
            if data_type == DoubleType()
            else (text_values, lit(None))
        )
        return struct(
            lit(heading).alias("heading"),
            lit(catalog.display_columns.index(name) + 1).alias("column_position"),
            lit(name).alias("column_name"),
            text_values.cast("array<string>").alias("text_value"),
            score.cast("double").alias("score"),
        )

    facts = [
        build_fact(section.title, name)
        for section in entity.sections
        for name in section.columns
    ]
    return (
        records.dropna(subset=entity.id_column)
        .select(col(entity.id_column).alias("entity_id"), inline(array(*facts)))
        .withColumn("text_value", explode_outer("text_value"))
        .filter("text_value IS NOT NULL OR score IS NOT NULL")
        .distinct()
    )
