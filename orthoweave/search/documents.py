"""Nested search documents that store a gene's details in one row, avoiding join fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array, struct

from orthoweave.functions.lists import coalesce_empty_array, collect_sorted_set
from orthoweave.operators.joins import JoinSide, one_side
from orthoweave.plans.wide import ALLELE_COLUMNS, join_gene_synonyms
from orthoweave.runtime.workspace import child_path, resolve_output_folder
from orthoweave.sinks.folders import publish
from orthoweave.sources import MOUSE, Origin, Sources

DOCUMENTS_FOLDER = "mouse_gene_documents"


def mouse_gene_documents(
    spark: SparkSession, origin: Origin, output_root: str | None = None
) -> DataFrame:
    """Write one JSON line per mouse gene with its synonyms, alleles and orthologs.

    Overwrites the ``mouse_gene_documents`` folder and returns the written documents.
    """
    sources = Sources(spark, origin)
    genes = join_gene_synonyms(sources, MOUSE).attach_all(
        "mg_id", [_alleles_per_gene(sources), _orthologs_per_gene(sources)]
    )
    documents = genes.rows.select(
        col("mg_id").alias("mouse_gene_id"),
        col("mg_mgi_gene_acc_id").alias("mgi_gene_acc_id"),
        col("mg_symbol").alias("symbol"),
        col("mgs_synonyms").alias("synonyms"),
        coalesce_empty_array("alleles").alias("alleles"),
        coalesce_empty_array("orthologs").alias("orthologs"),
    )
    root = resolve_output_folder(spark, output_root, "documents")
    return publish(documents, child_path(root, DOCUMENTS_FOLDER), "json")


def _alleles_per_gene(sources: Sources) -> JoinSide:
    gene_key = "cav_mouse_gene_id"
    alleles = (
        sources.prefixed("combined_adult_viability")
        .filter(col("cav_allele_accession_id").isNotNull())
        .select(gene_key, *ALLELE_COLUMNS, "cav_category")
        .distinct()
        # Each gene ends up in one row anyway, so both aggregations can share one shuffle by gene.
        .repartition(gene_key)
        .groupBy(gene_key, col("cav_allele_accession_id").alias("accession"))
        .agg(
            collect_sorted_set("cav_allele_symbol").alias("symbols"),
            collect_sorted_set("cav_category").alias("categories"),
        )
    )
    return _collect_per_gene(
        alleles, gene_key, struct("accession", "symbols", "categories"), "alleles"
    )


def _orthologs_per_gene(sources: Sources) -> JoinSide:
    bins = sources.prefixed("fusil").groupBy("f_ortholog_id")
    orthologs = (
        sources.star("ortholog")
        .attach(
            "o_id",
            one_side(
                bins.agg(collect_sorted_set("f_bin_code").alias("bins")),
                "f_ortholog_id",
            ),
        )
        .attach("o_human_gene_id", sources.keyed("human_gene"))
    )
    ortholog_struct = struct(
        col("o_id").alias("ortholog_id"),
        col("hg_hgnc_acc_id").alias("hgnc_acc_id"),
        col("hg_symbol").alias("symbol"),
        col("o_support_count").alias("support_count"),
        coalesce_empty_array("bins").alias("bin_codes"),
    )
    return _collect_per_gene(
        orthologs.rows, "o_mouse_gene_id", ortholog_struct, "orthologs"
    )


def _collect_per_gene(
    df: DataFrame, gene_key: str, element: Column, alias: str
) -> JoinSide:
    """Collect ``element`` into one array per gene, sorted by the element's first field."""
    return one_side(
        df.groupBy(gene_key).agg(sort_array(collect_list(element)).alias(alias)),
        gene_key,
    )
