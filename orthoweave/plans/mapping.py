"""Mouse-human ortholog mappings joined with gene and mapping filter records."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from orthoweave.operators.columns import select_columns
from orthoweave.operators.star import StarJoin
from orthoweave.sources import HUMAN, MOUSE, SPECIES, Origin, Sources, Species
from orthoweave.sources.registry import prefixed_column

MAPPING_SOURCES = ("ortholog", MOUSE.genes, MOUSE.filters, HUMAN.genes, HUMAN.filters)
# Composite key that uniquely identifies a mapping row, regardless of the filter join key.
MAPPING_KEY_COLUMNS = ("o_id", "mmf_id", "hmf_id")


class FilterJoinKey(Enum):
    """The filter table column that is joined to an ortholog's gene id.

    The published mapping joins on the filter row's own id, which is preserved for its consumers.
    All other datasets join on the id of the owning gene. The two ids often differ.
    """

    ROW_ID = "row_id"
    OWNER = "owner"


def ortholog_mapping(
    sources: Sources,
    filter_key: FilterJoinKey = FilterJoinKey.ROW_ID,
    calls: DataFrame | None = None,
) -> DataFrame:
    """Join ortholog calls to the accession, symbol and filter rows of both genes.

    The four joins are independent, so filter rows still match when the gene is missing. Pass
    ``calls`` to override the ortholog source and map only new or changed calls.
    """
    mapping = (
        sources.star("ortholog") if calls is None else StarJoin.around(calls, "o_id")
    )
    columns = list(mapping.rows.columns)
    for species in SPECIES:
        gene_id_col = prefixed_column("ortholog", species.gene_key)
        filter_join_col = (
            "id" if filter_key is FilterJoinKey.ROW_ID else species.gene_key
        )
        dimensions = [
            sources.keyed(species.genes),
            sources.keyed(species.filters, filter_join_col),
        ]
        mapping = mapping.attach_all(gene_id_col, dimensions)
        columns += [
            prefixed_column(species.genes, name)
            for name in (species.accession, "symbol")
        ]
        columns += sources.columns(species.filters)
    return select_columns(mapping.rows, columns)


def ortholog_mapping_by_owner(spark: SparkSession, origin: Origin) -> DataFrame:
    """Build a mapping with the published schema, joining filter rows on the owning gene's id."""
    return ortholog_mapping(Sources(spark, origin), FilterJoinKey.OWNER)


def mouse_mapping(spark: SparkSession, origin: Origin) -> DataFrame:
    """Left join mouse genes to their filter rows and register the ``mouse_mapping`` temp view."""
    return _build_gene_mapping(Sources(spark, origin), MOUSE)


def human_mapping(spark: SparkSession, origin: Origin) -> DataFrame:
    """Left join human genes to their filter rows and register the ``human_mapping`` temp view."""
    return _build_gene_mapping(Sources(spark, origin), HUMAN)


def ortholog_mouse_mapping(spark: SparkSession, origin: Origin) -> DataFrame:
    """Left join orthologs to their mouse genes and those genes' filter rows."""
    return _join_orthologs_to_genes(Sources(spark, origin), MOUSE)


def ortholog_human_mapping(spark: SparkSession, origin: Origin) -> DataFrame:
    """Left join orthologs to their human genes and those genes' filter rows."""
    return _join_orthologs_to_genes(Sources(spark, origin), HUMAN)


def ortholog_mapping_flat(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return orthologs with all columns of both genes, one row per combination of filter rows."""
    return _join_orthologs_to_genes(Sources(spark, origin), HUMAN, MOUSE)


def _join_gene_filters(sources: Sources, species: Species) -> StarJoin:
    filters = sources.keyed(species.filters, species.gene_key)
    return sources.star(species.genes).attach(
        prefixed_column(species.genes, "id"), filters
    )


def _build_gene_mapping(sources: Sources, species: Species) -> DataFrame:
    mapping_df = _join_gene_filters(sources, species).rows
    mapping_df.createOrReplaceTempView(f"{species.name}_mapping")
    return mapping_df


def _join_orthologs_to_genes(sources: Sources, *species_to_join: Species) -> DataFrame:
    """Join orthologs to genes. Filters join through the gene, so a missing gene has no filters."""
    orthologs = sources.star("ortholog")
    for species in species_to_join:
        genes = _join_gene_filters(sources, species).on(
            prefixed_column(species.genes, "id")
        )
        orthologs = orthologs.attach(
            prefixed_column("ortholog", species.gene_key), genes
        )
    return orthologs.rows
