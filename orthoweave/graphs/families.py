"""Mouse and human gene families: the connected components of the ortholog graph.

A call is an edge if both of its genes exist. Gene ids are unique only within a species.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from orthoweave.operators.graph import (
    EDGES_PER_TASK,
    connected_components,
    multi_source_shortest_paths,
    with_anchor,
    with_component,
)
from orthoweave.operators.groups import with_group_aggregates
from orthoweave.operators.joins import many_side, one_side, with_shuffle_hint
from orthoweave.operators.star import StarJoin
from orthoweave.runtime.workspace import materialize
from orthoweave.sources import HUMAN, MOUSE, SPECIES, Origin, Sources
from orthoweave.sources.genes import (
    union_per_species,
    gene_ids,
    ortholog_gene_pairs,
    lethal_mouse_genes,
)


def ortholog_groups(spark: SparkSession, origin: Origin) -> DataFrame:
    """Label each gene with its family's representative and gene count per species.

    The representative is the family's mouse gene with the smallest id. An isolated gene forms a
    singleton family.
    """
    sources = Sources(spark, origin)
    # Mouse genes are connected through the human genes they share, so one-to-one pairs, which are
    # most of the calls, skip the connected components computation.
    edges = with_anchor(_links(sources).rows, "mouse_gene_id", "human_gene_id")
    edges = materialize(edges, "links")
    labels = connected_components(edges, "mouse_gene_id", "anchor")
    mouse_genes = with_component(gene_ids(sources, MOUSE, "gene_id"), labels)
    anchors = edges.filter("mouse_gene_id = anchor").selectExpr(
        "human_gene_id AS gene_id", "anchor"
    )
    human_genes = with_component(
        many_side(anchors, "anchor", ["gene_id"]), labels
    ).drop("anchor")
    members = union_per_species(
        sources, lambda species: mouse_genes if species == MOUSE else human_genes
    )

    is_mouse = col("species") == MOUSE.name
    families = with_group_aggregates(
        members,
        ["component"],
        group_gene_id=F.min(when(is_mouse, col("gene_id"))),
        mouse_genes=count_if(is_mouse),
        human_genes=count_if(~is_mouse),
    ).withColumn("group_species", lit(MOUSE.name))
    isolated = gene_ids(sources, HUMAN, "gene_id").rows.join(
        anchors, "gene_id", "left_anti"
    )
    return isolated.selectExpr(
        "'human' AS species",
        "gene_id",
        "'human' AS group_species",
        "gene_id AS group_gene_id",
        "0L AS mouse_genes",
        "1L AS human_genes",
    ).unionByName(families.drop("component"))


def lethal_evidence_distance(
    spark: SparkSession, origin: Origin, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Find each gene's nearest mouse gene with a lethal adult knockout, and its distance in hops.

    Ties are broken by the smallest gene id. The lethal gene id and distance are both null if no
    such gene is reachable at any depth.
    """
    sources = Sources(spark, origin)
    lethal = materialize(lethal_mouse_genes(sources).toDF("source"), "lethal-genes")
    gene_pairs = (
        _links(sources)
        .attach("mouse_gene_id", one_side(with_shuffle_hint(lethal), "source"))
        .rows
    )
    edges = gene_pairs.selectExpr(
        "mouse_gene_id AS near", "human_gene_id AS far", "source"
    )

    source_nodes = lethal.selectExpr("source AS node", "0 AS distance", "source")
    distances = source_nodes.unionByName(
        multi_source_shortest_paths(edges, task_links)
    ).selectExpr(
        "if(distance % 2 = 0, 'mouse', 'human') AS species",
        "node AS gene_id",
        "distance",
        "source AS lethal_gene_id",
    )
    genes = union_per_species(
        sources, lambda species: gene_ids(sources, species, "gene_id").rows
    )
    return genes.join(with_shuffle_hint(distances), ["species", "gene_id"], "left")


def _links(sources: Sources) -> StarJoin:
    """Return the distinct ortholog pairs where both genes exist."""
    pairs = ortholog_gene_pairs(sources)
    for species in SPECIES:
        existing = with_shuffle_hint(gene_ids(sources, species).rows)
        pairs = pairs.attach(
            species.gene_key, one_side(existing, species.gene_key), "inner"
        )
    return pairs
