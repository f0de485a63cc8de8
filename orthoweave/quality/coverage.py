"""Coverage of human genes by each evidence source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from orthoweave.operators.columns import union_by_name
from orthoweave.sources import HUMAN, Origin, Sources
from orthoweave.sources.genes import gene_ids

COVERAGE_FLAGS = {
    "ortholog": "has_ortholog",
    "gnomad_plof": "has_gnp",
    "achilles_gene_effect": "has_age",
    "clingen": "has_clin",
    "hgnc_gene": "has_hgnc",
    "idg": "has_idg",
    "pharos": "has_pharos",
}


def count_rows_per_human_gene(
    sources: Sources, source_names: Sequence[str]
) -> DataFrame:
    """Count rows per existing ``human_gene_id``, with one column named after each source.

    The gene ids and all sources are unioned and aggregated once to avoid a join per source.
    """
    tables = [gene_ids(sources, HUMAN).rows, *map(sources.plain, source_names)]
    gene_refs = union_by_name(
        df.selectExpr("human_gene_id", f"{source_index} AS source")
        for source_index, df in enumerate(tables)
    )
    count_exprs = [
        count_if(col("source") == source_index).alias(name)
        for source_index, name in enumerate([HUMAN.genes, *source_names])
    ]
    counts_df = gene_refs.groupBy("human_gene_id").agg(*count_exprs)
    return counts_df.filter(col(HUMAN.genes) > 0).drop(HUMAN.genes)


def evidence_coverage(spark: SparkSession, origin: Origin) -> DataFrame:
    """Count human genes by the combination of sources that cover them, to show coverage gaps."""
    sources = Sources(spark, origin)
    total_genes = sources.plain("human_gene").agg(count("*")).scalar()
    return (
        count_rows_per_human_gene(sources, list(COVERAGE_FLAGS))
        .groupBy(
            *((col(source) > 0).alias(flag) for source, flag in COVERAGE_FLAGS.items())
        )
        .agg(count("*").alias("genes"))
        .withColumn("share", col("genes") / total_genes)
    )
