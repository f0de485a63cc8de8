"""Flat gene reports: one row per combination of join matches, without aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orthoweave.operators.columns import select_columns
from orthoweave.operators.joins import JoinSide
from orthoweave.sources import HUMAN, MOUSE, Origin, Sources, Species
from orthoweave.sources.registry import prefixed_column


def mouse_gene_flat(spark: SparkSession, origin: Origin) -> DataFrame:
    """Left-join mouse genes to their FUSIL bins, synonyms, and adult and embryo viability tests.

    Bins are joined directly on their mouse gene id here, not through their ortholog.
    """
    sources = Sources(spark, origin)
    adult = "combined_adult_viability"
    embryo = "embryo_viability"
    join_sides = [
        _join_synonym_links(sources, MOUSE),
        *sources.all_keyed(["fusil", embryo, adult], "mouse_gene_id"),
    ]
    report = sources.star("mouse_gene").spread().attach_all("mg_id", join_sides)
    columns = sources.columns("mouse_gene", "fusil", MOUSE.synonyms, adult, embryo)
    return select_columns(report.rows, columns)


def human_gene_flat(spark: SparkSession, origin: Origin) -> DataFrame:
    """Left-join human genes to their scores, annotations and individual synonyms.

    Drug target (IDG) rows are joined on their own id instead of their gene foreign key, which is
    the behaviour this report's consumers receive. ``join_key_disagreements`` lists the rows where
    the two keys differ.
    """
    sources = Sources(spark, origin)
    evidence_sources = ["achilles_gene_effect", "clingen", "gnomad_plof", "hgnc_gene"]
    join_sides = [
        *sources.all_keyed(evidence_sources, "human_gene_id"),
        sources.keyed("idg"),
        _join_synonym_links(sources, HUMAN),
    ]
    report = sources.star("human_gene").attach_all("hg_id", join_sides)
    return select_columns(
        report.rows,
        sources.columns(*evidence_sources, "human_gene", HUMAN.synonyms, "idg"),
    )


def _join_synonym_links(sources: Sources, species: Species) -> JoinSide:
    """Join the bridge table to synonyms, keyed by gene. Duplicate and orphaned links are kept."""
    links = sources.star(species.links).attach(
        prefixed_column(species.links, species.synonym_key),
        sources.keyed(species.synonyms),
    )
    return links.on(prefixed_column(species.links, species.gene_key))
