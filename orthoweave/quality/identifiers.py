"""Data quality checks for the public identifiers used to match genes, alleles and synonyms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_distinct

from orthoweave.operators.joins import JoinSide, many_side, one_side, skew_join
from orthoweave.sources import Origin, Sources, Species
from orthoweave.sources.genes import (
    union_per_species,
    gene_ids,
    genes,
    synonym_links,
    viability_tests,
)


def duplicate_public_ids(spark: SparkSession, origin: Origin) -> DataFrame:
    """Find accessions shared by multiple genes, which make lookups ambiguous.

    Returns one row per species, column and identifier, with the gene count, the minimum and
    maximum gene id, and the distinct symbol count.
    """
    sources = Sources(spark, origin)

    def unpivot_identifiers(species: Species) -> DataFrame:
        columns = [species.accession, "ensembl_gene_acc_id"]
        genes_df = sources.plain(species.genes)
        return genes_df.unpivot(["id", "symbol"], columns, "column_name", "identifier")

    return (
        union_per_species(sources, unpivot_identifiers)
        .filter(col("identifier").isNotNull())
        .groupBy("species", "column_name", "identifier")
        .agg(
            count("*").alias("genes"),
            F.min("id").alias("first_gene_id"),
            F.max("id").alias("last_gene_id"),
            count_distinct("symbol").alias("symbols"),
        )
        .filter(col("genes") > 1)
    )


def allele_identity_conflicts(spark: SparkSession, origin: Origin) -> DataFrame:
    """Find allele accessions with multiple genes or symbols across viability tests of all stages.

    Multiple symbols duplicate an allele in the wide records, and multiple genes split its results.
    Null genes and symbols are excluded from the distinct counts, but their tests are still counted.
    """
    return (
        viability_tests(Sources(spark, origin))
        .filter(col("allele_accession_id").isNotNull())
        .groupBy("allele_accession_id", "mouse_gene_id", "allele_symbol")
        .count()
        .groupBy("allele_accession_id")
        .agg(
            count_distinct("mouse_gene_id").alias("genes"),
            count_distinct("allele_symbol").alias("symbols"),
            F.min("mouse_gene_id").alias("first_gene_id"),
            F.max("mouse_gene_id").alias("last_gene_id"),
            F.sum("count").alias("tests"),
        )
        .filter("genes > 1 OR symbols > 1")
    )


def synonym_route_differences(spark: SparkSession, origin: Origin) -> DataFrame:
    """Find gene-synonym pairs linked by the relation table or by accession, but not by both.

    ``route`` is the join path that links the pair. The wide records join through the relation
    table and the catalog mapping joins on accession, so the two disagree on these synonyms.
    """
    sources = Sources(spark, origin)

    def find_differences(species: Species) -> DataFrame:
        synonyms = sources.plain(species.synonyms).selectExpr(
            "id AS synonym_id", "synonym", f"{species.accession} AS accession"
        )
        links = synonym_links(sources, species)
        by_relation = links.attach(
            "gene_id", gene_ids(sources, species, "gene_id"), "inner"
        ).rows
        by_accession = skew_join(
            many_side(synonyms, "accession", ["synonym_id"]),
            many_side(genes(sources, species), "accession", ["gene_id"]),
            "inner",
        )
        single_route_pairs = (
            by_relation.selectExpr("gene_id", "synonym_id", "true AS related")
            .unionByName(
                by_accession.selectExpr("gene_id", "synonym_id", "false AS related")
            )
            .groupBy("gene_id", "synonym_id")
            .agg(
                bool_or("related").alias("related"),
                bool_and("related").alias("only_related"),
            )
            .filter("related = only_related")
        )
        pairs_side = JoinSide(
            single_route_pairs,
            "synonym_id",
            ("gene_id",),
            links.on("synonym_id").hot_keys,
        )
        return skew_join(
            pairs_side, one_side(synonyms, "synonym_id"), "inner"
        ).selectExpr(
            "gene_id",
            "synonym_id",
            "if(related, 'relation', 'accession') AS route",
            "synonym",
        )

    return union_per_species(sources, find_differences)
