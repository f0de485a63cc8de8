"""Knockout viability reports for mouse genes and their human orthologs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping,
    lit,
    try_divide,
    when,
)

from orthoweave.functions.numbers import finite
from orthoweave.functions.text import fold_name
from orthoweave.operators.joins import many_side, one_side, skew_join
from orthoweave.operators.ordering import with_rank
from orthoweave.sources import HUMAN, Origin, Sources
from orthoweave.sources.genes import (
    gene_ids,
    lethal_mouse_genes,
    tested_mouse_genes,
    viability_tests,
)

VIABILITY_CATEGORIES = ("lethal", "subviable", "viable")


def gene_viability_consensus(spark: SparkSession, origin: Origin) -> DataFrame:
    """Aggregate tests by mouse gene and stage into category counts and a consensus verdict.

    The verdict is the most frequent category, 'tied' if the top count is shared, or 'unknown' if
    no test has a recognized category. Category matching ignores case and surrounding spaces.
    """
    sources = Sources(spark, origin)
    counts = (
        viability_tests(sources)
        .withColumn("category", fold_name("category"))
        .groupBy("mouse_gene_id", "stage")
        .agg(
            *(
                count_if(col("category") == category).alias(category)
                for category in VIABILITY_CATEGORIES
            ),
            count("*").alias("tests"),
            count_distinct("allele_accession_id").alias("alleles"),
        )
    )
    classified_count = sum(map(col, VIABILITY_CATEGORIES))
    verdict = when(classified_count == 0, "unknown")
    for name in VIABILITY_CATEGORIES:
        max_other_count = greatest(
            *(other for other in VIABILITY_CATEGORIES if other != name)
        )
        verdict = verdict.when(col(name) > max_other_count, name)
    symbols = sources.plain("mouse_gene").selectExpr("id AS mouse_gene_id", "symbol")
    return counts.join(symbols, "mouse_gene_id").select(
        "mouse_gene_id",
        "symbol",
        "stage",
        *VIABILITY_CATEGORIES,
        (col("tests") - classified_count).alias("other"),
        "alleles",
        verdict.otherwise("tied").alias("verdict"),
    )


def candidate_gene_ranking(spark: SparkSession, origin: Origin) -> DataFrame:
    """Rank candidate human disease genes, most constrained first.

    A candidate has an ortholog whose knockout was lethal in an adult test, no clinical curation
    yet, and a finite ``oe_lof_upper``. Genes are ranked by their minimum score; ties share a rank.
    """
    sources = Sources(spark, origin)
    lethal_ortholog_counts = (
        _get_ortholog_calls(sources, lethal_mouse_genes(sources))
        .groupBy("human_gene_id")
        .agg(count_distinct("mouse_gene_id").alias("lethal_mouse_genes"))
    )
    constraint_scores = (
        sources.plain("gnomad_plof")
        .filter(finite("oe_lof_upper").isNotNull())
        .groupBy("human_gene_id")
        .agg(F.min("oe_lof_upper").alias("oe_lof_upper"))
    )
    # Aggregate first, since an anti join would shuffle every row of a heavily curated gene.
    curation_counts = sources.plain("clingen").groupBy("human_gene_id").count()
    candidates = (
        sources.plain("human_gene")
        .selectExpr("id AS human_gene_id", "hgnc_acc_id", "symbol")
        .join(constraint_scores, "human_gene_id")
        .join(lethal_ortholog_counts, "human_gene_id")
        .join(curation_counts, "human_gene_id", "left")
        .filter(col("count").isNull())
        .drop("count")
    )
    return with_rank(candidates, "oe_lof_upper", "human_gene_id", "candidate_rank")


def drug_target_lethality_rollup(spark: SparkSession, origin: Origin) -> DataFrame:
    """Count drug targets with a tested mouse knockout and those with a lethal one.

    Results are grouped by protein family and target development level, by each alone, and as a
    grand total. Each gene is counted once per group it belongs to.
    """
    sources = Sources(spark, origin)
    knockouts = (
        _get_ortholog_calls(sources, tested_mouse_genes(sources))
        .groupBy("human_gene_id")
        .agg(bool_or("lethal").alias("lethal"))
    )
    # The lethal column is null for genes with no tested ortholog.
    outcomes = gene_ids(sources, HUMAN).rows.join(knockouts, "human_gene_id", "left")
    targets = many_side(sources.plain("idg"), "human_gene_id", ["id"])
    grouping_labels = lit(["family_tdl", "family", "tdl", "all"])
    grouping_label = grouping_labels[grouping("family") * 2 + grouping("tdl")]
    gene_keys = ["human_gene_id"]
    grouping_sets = [
        [*gene_keys, "family", "tdl"],
        [*gene_keys, "family"],
        [*gene_keys, "tdl"],
        gene_keys,
    ]
    return (
        skew_join(targets, one_side(outcomes, "human_gene_id"), "inner")
        .groupingSets(grouping_sets, *gene_keys, "family", "tdl")
        .agg(grouping_label.alias("grouped_by"), bool_or("lethal").alias("lethal"))
        .groupBy("grouped_by", "family", "tdl")
        .agg(
            count("*").alias("genes"),
            count("lethal").alias("tested_genes"),
            count_if("lethal").alias("lethal_genes"),
        )
        .withColumn("lethal_share", try_divide("lethal_genes", "tested_genes"))
    )


def _get_ortholog_calls(sources: Sources, mouse_genes: DataFrame) -> DataFrame:
    """Inner-join the ortholog calls to the given mouse genes on ``mouse_gene_id``."""
    calls = many_side(sources.plain("ortholog"), "mouse_gene_id", ["id"])
    return skew_join(calls, one_side(mouse_genes, "mouse_gene_id"), "inner")
