"""Determine which filters each vector must be shuffled to, using only ids and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orthoweave.functions.numbers import coalesce_zero
from orthoweave.operators.groups import with_group_aggregates
from orthoweave.operators.joins import many_side, one_side, skew_join
from orthoweave.runtime.workspace import materialize

# Random collisions do not produce filters larger than this, so larger ones skip sketch screening.
_MAX_SCREENING_SIZE = 32
_CLIQUE_RANK = -(2**63)


def find_shared_filters(assignments: DataFrame, max_distance: int) -> DataFrame:
    """Keep the (``node``, ``sketch``, ``filter``) rows where the node has a candidate match.

    Screening drops a node from a filter if no other sketch is within Hamming distance
    ``max_distance``. Adds ``members`` (the filter's remaining size), ``turn`` (a sort key that puts
    larger filters first) and ``first`` (the node's minimum ``turn``).
    """
    is_large = col("members") > _MAX_SCREENING_SIZE
    filter_window = Window.partitionBy("filter", when(is_large, col("node")))
    match_count_sql = (
        f"size(filter(sketches, other -> bit_count(other ^ sketch) <= {max_distance}))"
    )
    shared_filters = (
        with_group_aggregates(assignments, ["filter"], members=count("*"))
        .filter("members > 1")
        .withColumn("sketches", collect_list("sketch").over(filter_window))
        .filter(is_large | (expr(match_count_sql) > 1))
        .withColumn("staying", count("*").over(filter_window))
        .withColumn("members", when(is_large, col("members")).otherwise(col("staying")))
        .withColumn("turn", struct((-col("members")).alias("rank"), "filter"))
        .withColumn("first", F.min("turn").over(Window.partitionBy("node")))
    )
    return materialize(
        shared_filters.drop("sketch", "sketches", "staying"), "shared-filters"
    )


def add_clique_filters(shared_filters: DataFrame, cliques: DataFrame) -> DataFrame:
    """Add a synthetic first filter per clique ``root`` to mark its pairs as already compared."""
    clique_rows = (
        cliques.selectExpr("node", "-1 - root AS filter", "1L AS members")
        .withColumn("turn", struct(lit(_CLIQUE_RANK).alias("rank"), "filter"))
        .withColumn("first", col("turn"))
    )
    updated = shared_filters.join(
        clique_rows.selectExpr("node", "turn AS clique"), "node", "left"
    )
    updated = updated.withColumn("first", coalesce("clique", "first")).drop("clique")
    return materialize(updated.unionByName(clique_rows), "shared-filters")


def plan_filter_visits(shared_filters: DataFrame, tile_vectors: int) -> DataFrame:
    """Return a ``visits`` array per ``node``, with one entry per shared filter, largest first.

    A filter's members are hash-partitioned into blocks. Each visit holds the node's ``block``,
    which forms a tile with each of blocks 0 to ``others - 1``. Members with the same earlier
    ``first`` filter were already compared there. The largest such group is assigned the last blocks
    and compared only with the remaining members, so a cluster is compared in just one of its
    filters, and a clique in none.
    """
    group_sizes = (
        shared_filters.filter("first < turn").groupBy("filter", "first").count()
    )
    top_groups = group_sizes.groupBy("filter").agg(
        F.max(struct("count", "first")).alias("party")
    )

    in_group = col("first") == col("party.first")
    group_size = coalesce_zero("party.count")
    new_blocks = ceil((col("members") - group_size) / tile_vectors)
    group_blocks = ceil(group_size / tile_vectors)
    node_hash = xxhash64("node")
    block = when(in_group, new_blocks + pmod(node_hash, group_blocks))
    num_tiles = new_blocks + when(in_group, 0).otherwise(group_blocks)
    visit = struct(
        "turn",
        block.otherwise(pmod(node_hash, new_blocks)).alias("block"),
        when(col("turn.rank") == _CLIQUE_RANK, 0).otherwise(num_tiles).alias("others"),
    )
    return (
        skew_join(
            many_side(shared_filters, "filter", ["node"]),
            one_side(top_groups, "filter"),
        )
        .groupBy("node")
        .agg(sort_array(collect_list(visit)).alias("visits"))
    )
