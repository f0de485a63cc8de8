"""Cluster genes by shared synonyms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from orthoweave.operators.graph import connected_components, with_anchor, with_component
from orthoweave.operators.groups import with_group_aggregates
from orthoweave.sources import Origin, Sources, Species
from orthoweave.sources.genes import (
    normalize_gene_names,
    union_per_species,
    gene_ids,
    gene_synonyms,
)


def synonym_clusters(spark: SparkSession, origin: Origin) -> DataFrame:
    """Cluster the genes of each species that are transitively connected by shared synonyms.

    Matching ignores case and surrounding spaces. Each gene gets its cluster's size and smallest
    gene id. A placeholder shared by thousands of genes connects them all, with one edge per gene.
    """
    sources = Sources(spark, origin)

    def find_components(species: Species) -> DataFrame:
        names = normalize_gene_names(
            gene_synonyms(sources, species), "synonym"
        ).distinct()
        labels = connected_components(
            with_anchor(names, "gene_id", "name"), "gene_id", "anchor"
        )
        return with_component(gene_ids(sources, species, "gene_id"), labels)

    return with_group_aggregates(
        union_per_species(sources, find_components),
        ["species", "component"],
        cluster_id=F.min("gene_id"),
        cluster_genes=count("*"),
    ).drop("component")
