"""Wide gene records: genes and orthologs joined to their evidence, with synonyms as arrays.

The ``*_star`` functions return a ``StarJoin`` that further tables can be joined to. Functions that
take ``spark`` and ``origin`` are job entry points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orthoweave.functions.lists import coalesce_empty_array
from orthoweave.operators.columns import select_columns
from orthoweave.operators.hot_keys import find_hot_keys
from orthoweave.operators.joins import JoinSide, one_side
from orthoweave.operators.rollups import deduplicate_with_set, collect_sets_via_bridge
from orthoweave.operators.star import StarJoin
from orthoweave.runtime.threads import run_concurrently
from orthoweave.sources import HUMAN, MOUSE, SPECIES, Origin, Sources, Species
from orthoweave.sources.registry import HUMAN_EVIDENCE_SOURCES, prefixed_column

ALLELE_COLUMNS = ("cav_allele_accession_id", "cav_allele_symbol")
# Composite unique key of a wide record.
RECORD_KEY_COLUMNS = (
    "o_id",
    "f_id",
    "mg_id",
    *ALLELE_COLUMNS,
    "hg_id",
    *(prefixed_column(source, "id") for source in HUMAN_EVIDENCE_SOURCES),
)
RECORD_SOURCES = (
    "ortholog",
    "fusil",
    "combined_adult_viability",
    *HUMAN_EVIDENCE_SOURCES,
    *(
        name
        for species in SPECIES
        for name in (species.genes, species.synonyms, species.links)
    ),
)


def collect_synonyms(sources: Sources, species: Species) -> JoinSide:
    """Collect an array of synonyms per gene via the bridge table, omitting genes that have none."""
    gene_col = prefixed_column(species.links, species.gene_key)
    synonyms_df = collect_sets_via_bridge(
        bridge=sources.keyed(species.links, species.synonym_key),
        labels=sources.keyed(species.synonyms),
        owner=gene_col,
        value=prefixed_column(species.synonyms, "synonym"),
        name=prefixed_column(species.synonyms, "synonyms"),
    )
    return one_side(synonyms_df, gene_col)


def aggregate_allele_viability(sources: Sources) -> JoinSide:
    """Aggregate adult viability tests to one row per mouse gene, allele accession and symbol.

    Categories are collected per gene and accession. Aggregation happens before any join, so a gene
    with many tests is only a hot key if it also has many alleles.
    """
    gene_col, (accession_col, symbol_col) = "cav_mouse_gene_id", ALLELE_COLUMNS
    viability_df = sources.prefixed("combined_adult_viability").filter(
        col(gene_col).isNotNull()
    )
    hot_keys = find_hot_keys(viability_df, gene_col, distinct_on=ALLELE_COLUMNS)
    categories_df = viability_df.select(
        gene_col, *ALLELE_COLUMNS, "cav_category"
    ).distinct()
    if not hot_keys:
        # Repartition by gene so the aggregation and the downstream join share one shuffle.
        categories_df = categories_df.repartition(gene_col)
    alleles = deduplicate_with_set(
        categories_df,
        [gene_col, accession_col],
        [symbol_col],
        "cav_category",
        crowded=bool(hot_keys),
    )
    return JoinSide(alleles, gene_col, ALLELE_COLUMNS, hot_keys)


def join_gene_synonyms(sources: Sources, species: Species) -> StarJoin:
    """Left-join each gene of a species to its synonyms, defaulting to an empty array."""
    synonyms_col = prefixed_column(species.synonyms, "synonyms")
    return (
        sources.star(species.genes)
        .attach(
            prefixed_column(species.genes, "id"), collect_synonyms(sources, species)
        )
        .with_column(synonyms_col, coalesce_empty_array(synonyms_col))
    )


def mouse_star(sources: Sources) -> StarJoin:
    """Return all mouse genes with their synonyms, one row per allele."""
    return (
        join_gene_synonyms(sources, MOUSE)
        .attach("mg_id", aggregate_allele_viability(sources))
        .with_column("cav_category", coalesce_empty_array("cav_category"))
    )


def human_star(
    sources: Sources, evidence_sources: Sequence[str] = HUMAN_EVIDENCE_SOURCES
) -> StarJoin:
    """Return all human genes with their synonyms, one row per combination of evidence rows."""
    join_sides = sources.all_keyed(evidence_sources, "human_gene_id")
    return join_gene_synonyms(sources, HUMAN).attach_all("hg_id", join_sides)


def gene_records(sources: Sources) -> DataFrame:
    """Build the cross-species dataset: orthologs with FUSIL bins and both genes' wide records.

    Full outer joins keep bins, mouse genes and human genes that no ortholog references, with nulls
    in the other columns. Bins are never joined on their own mouse gene id.
    """
    mouse, human = run_concurrently(
        sources.spark, lambda build: build(sources), [mouse_star, human_star]
    )
    records = (
        sources.star("ortholog")
        .attach("o_id", sources.keyed("fusil", "ortholog_id"), "full")
        .attach("o_mouse_gene_id", mouse.on("mg_id"), "full")
        .attach("o_human_gene_id", human.on("hg_id"), "full")
    )
    gene_columns = _mouse_columns(sources) + _human_columns(sources)
    return select_columns(
        records.rows, sources.columns("ortholog", "fusil") + gene_columns
    )


def ortholog_calls(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return all ortholog calls with the prefixed column names used in every dataset."""
    return Sources(spark, origin).prefixed("ortholog")


def mouse_gene_wide(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return one row per mouse gene and allele, with synonym and adult viability category arrays.

    An untested gene has one row with null allele columns. Also registers the ``mouse`` temp view.
    """
    sources = Sources(spark, origin)
    genes = select_columns(mouse_star(sources).rows, _mouse_columns(sources))
    genes.createOrReplaceTempView("mouse")
    return genes


def human_gene_wide(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return human genes with synonyms and every combination of rows from the six evidence sources.

    Also registers the ``human`` temp view.
    """
    sources = Sources(spark, origin)
    genes = select_columns(human_star(sources).rows, _human_columns(sources))
    genes.createOrReplaceTempView("human")
    return genes


def ortholog_mouse_wide(spark: SparkSession, origin: Origin) -> DataFrame:
    """Left-join each ortholog to the wide records of its mouse gene."""
    sources = Sources(spark, origin)
    calls = sources.star("ortholog").attach(
        "o_mouse_gene_id", mouse_star(sources).on("mg_id")
    )
    return select_columns(
        calls.rows, sources.columns("ortholog") + _mouse_columns(sources)
    )


def ortholog_human_wide(spark: SparkSession, origin: Origin) -> DataFrame:
    """Left-join each ortholog to the wide records of its human gene."""
    sources = Sources(spark, origin)
    calls = sources.star("ortholog").attach(
        "o_human_gene_id", human_star(sources).on("hg_id")
    )
    return select_columns(
        calls.rows, sources.columns("ortholog") + _human_columns(sources)
    )


def _mouse_columns(sources: Sources) -> list[str]:
    return [
        *sources.columns("mouse_gene"),
        "mgs_synonyms",
        *ALLELE_COLUMNS,
        "cav_category",
    ]


def _human_columns(sources: Sources) -> list[str]:
    return [
        *sources.columns("achilles_gene_effect", "clingen", "gnomad_plof", "hgnc_gene"),
        *sources.columns("human_gene"),
        "hgs_synonyms",
        *sources.columns("idg", "pharos"),
    ]
