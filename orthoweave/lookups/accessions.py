"""Look up lists of public accessions by exact match, keeping unmatched entries in the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orthoweave.catalog.model import Catalog
from orthoweave.lookups.entries import (
    ENTRY_COLUMNS,
    read_list_entries,
    filter_by_species,
    deduplicate_for_join,
)
from orthoweave.operators.columns import select_columns
from orthoweave.operators.joins import one_side, skew_join
from orthoweave.operators.star import StarJoin
from orthoweave.plans.wide import human_star, mouse_star
from orthoweave.sources import HUMAN, MOUSE, Origin, Sources, Species
from orthoweave.sources.genes import union_per_species, genes
from orthoweave.sources.registry import HUMAN_EVIDENCE_SOURCES


def lookup_mouse_accessions(
    spark: SparkSession, origin: Origin, catalog_path: str | None = None
) -> DataFrame:
    """Join mouse entries to their gene's display columns: a row per allele, nulls if unmatched."""
    sources = Sources(spark, origin)
    entity = Catalog.load(catalog_path).entity("mouse_gene")
    joined_df = skew_join(
        deduplicate_for_join(filter_by_species(read_list_entries(sources), MOUSE)),
        mouse_star(sources).on(entity.public_id),
    )
    output_columns = [
        *ENTRY_COLUMNS,
        "mg_id",
        "cav_allele_accession_id",
        *entity.display_columns,
    ]
    return select_columns(joined_df, output_columns)


def lookup_human_accessions(
    spark: SparkSession, origin: Origin, catalog_path: str | None = None
) -> DataFrame:
    """Join human entries to their gene's display columns, with nulls if unmatched.

    A gene appears once per combination of its evidence rows. Sources without display columns are
    not joined, so they do not fan out the result.
    """
    sources = Sources(spark, origin)
    entity = Catalog.load(catalog_path).entity("human_gene")
    display_tables = {section.table for section in entity.sections if section.display}
    evidence_sources = [
        source for source in HUMAN_EVIDENCE_SOURCES if source in display_tables
    ]
    joined_df = skew_join(
        deduplicate_for_join(filter_by_species(read_list_entries(sources), HUMAN)),
        human_star(sources, evidence_sources).on(entity.public_id),
    )
    return select_columns(joined_df, [*ENTRY_COLUMNS, "hg_id", *entity.display_columns])


def list_ortholog_translation(spark: SparkSession, origin: Origin) -> DataFrame:
    """Map mouse and human entries to the other species, with one row per entry and ortholog.

    An entry whose gene is unknown or has no ortholog appears once, with nulls.
    """
    sources = Sources(spark, origin)
    entries_df = read_list_entries(sources)

    def join_orthologs(species: Species) -> DataFrame:
        source_key = species.gene_key
        target_key = species.other.gene_key
        targets_df = genes(sources, species.other).selectExpr(
            f"gene_id AS {target_key}",
            "accession AS target_accession",
            "symbol AS target_symbol",
        )
        orthologs_df = sources.plain("ortholog").select(
            col("id").alias("ortholog_id"),
            source_key,
            target_key,
            "category",
            "support_count",
        )
        translations = StarJoin.around(orthologs_df, "ortholog_id").attach(
            target_key, one_side(targets_df, target_key)
        )
        by_accession = (
            StarJoin.around(
                genes(sources, species).select("gene_id", "accession"), "gene_id"
            )
            .attach("gene_id", translations.on(source_key), "inner")
            .on("accession")
        )
        return skew_join(
            deduplicate_for_join(filter_by_species(entries_df, species)), by_accession
        )

    return union_per_species(sources, join_orthologs).select(
        "entry_id",
        "list_id",
        "species",
        "term",
        "ortholog_id",
        "category",
        "support_count",
        "target_accession",
        "target_symbol",
    )
