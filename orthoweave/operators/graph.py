"""Connected components and multi-source shortest paths for graphs with 64-bit node ids.

Both algorithms are iterative. Each iteration partitions the edges across as many tasks as needed,
solves each partition locally, and produces a smaller graph for the next iteration. Only the final
result is kept in scratch space.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    every,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from orthoweave.operators.graph_tasks import merge_linked_nodes, shorten_distances
from orthoweave.operators.groups import with_group_aggregates
from orthoweave.operators.hot_keys import find_hot_keys
from orthoweave.operators.joins import (
    JoinSide,
    many_side,
    one_side,
    with_shuffle_hint,
    skew_join,
)
from orthoweave.runtime.workspace import (
    ScratchTables,
    materialize,
    materialize_with_count,
)

# Average number of edges per task, which takes about 100 MB of working memory.
EDGES_PER_TASK = 500_000

# Contracting a node of at most this degree adds no more edges than it removes.
_LOW_DEGREE_THRESHOLD = 3
_MIN_RANK = -(2**63)
_LABEL_SCHEMA = "far boolean, node long, distance long, source long"
_NODE_COLUMNS = ["far", "node"]
_NEIGHBOUR_COLUMNS = ["neighbour_far", "neighbour"]


def with_anchor(memberships: DataFrame, member_col: str, group_col: str) -> DataFrame:
    """Add ``anchor``, the minimum ``member_col`` value within each ``group_col`` group.

    An edge from each member to its anchor gives the same connectivity as an edge between every pair
    of members, using only one edge per row.
    """
    return with_group_aggregates(memberships, [group_col], anchor=F.min(member_col))


def connected_components(
    edges: DataFrame, a: str, b: str, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` (a representative node) for each node connected to another.

    Each iteration ranks the nodes by a new hash, partitions the edges by their higher-ranked
    endpoint, and runs union-find within each partition. A node that appears in several partitions
    connects their local roots, and these root edges form the much smaller graph of the next
    iteration. The iteration count is logarithmic in component size, regardless of path length. Hubs
    rank lowest, so their edges are partitioned by the other endpoint and spread across all tasks.
    """
    edges = edges.select(col(a).cast("long").alias("a"), col(b).cast("long").alias("b"))
    with ScratchTables() as scratch:
        edges, edge_count = materialize_with_count(edges.filter("a <> b"), "links")
        roots_by_iteration = []
        for seed in count():
            num_partitions = math.ceil(edge_count / task_links)
            merged = materialize(
                _merge_within_partitions(edges, num_partitions, seed), "components"
            )
            if num_partitions <= 1:
                break
            # Each node has at most one row per partition here, regardless of its degree.
            min_root = F.min("root").over(Window.partitionBy("node"))
            root_edges = merged.select(
                col("root").alias("a"), min_root.alias("b")
            ).filter("a <> b")
            edges, edge_count = materialize_with_count(root_edges.distinct(), "links")
            roots = merged.groupBy("node").agg(F.min("root").alias("root"))
            roots_by_iteration.append(many_side(roots, "root", ["node"], like=merged))

        for roots in reversed(roots_by_iteration):
            labels = with_component(
                roots, merged.withColumnRenamed("root", "component")
            )
            merged = materialize(
                labels.selectExpr("node", "component AS root"), "components"
            )
        scratch.keep(merged)
    return merged.withColumnRenamed("root", "component")


def with_component(nodes: JoinSide, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's key; an unlabelled node is its own component."""
    labelled = skew_join(
        nodes, one_side(labels.withColumnRenamed("node", nodes.key), nodes.key)
    )
    return labelled.withColumn("component", coalesce("component", nodes.key))


def multi_source_shortest_paths(
    edges: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute shortest paths from multiple sources in a bipartite graph.

    ``edges`` contains distinct ``near`` and ``far`` pairs (one node from each side) and ``source``
    (a numeric id if the near node is a source, otherwise null). Returns ``node``, ``distance`` and
    the nearest ``source`` (the smallest on ties) for every reachable non-source node. Far nodes
    have odd distances and near nodes have even distances.

    Each iteration relaxes the edges within each partition until convergence and merges the improved
    labels across partitions. About a third of the low-degree nodes are then contracted into
    shortcut edges, so the iteration count for a chain is logarithmic in its length. Once no label
    improves, the contracted nodes get their distances from their neighbours. All intermediate
    tables grow with the graph, so none of them is broadcast.
    """
    with ScratchTables() as scratch:
        edges, edge_count = materialize_with_count(edges, "search")
        forward_edges = edges.selectExpr("false", "near", "true", "far", "1L")
        directed_edges = _add_reverse_edges(
            forward_edges.toDF(*_NODE_COLUMNS, *_NEIGHBOUR_COLUMNS, "length")
        )
        sources = edges.dropna(subset="source").selectExpr(
            "false", "near", "0L", "source"
        )
        labels = materialize(
            sources.toDF(*_NODE_COLUMNS, "distance", "source").distinct(), "search"
        )
        contraction_stack = []
        for seed in count():
            num_partitions = math.ceil(edge_count / task_links)
            improved_labels = _shorten_within_tasks(
                directed_edges, labels, num_partitions
            )
            improved_labels, improved_count = materialize_with_count(
                improved_labels, "search"
            )
            labels = _keep_nearest_labels(labels, improved_labels)
            if num_partitions <= 1 or not improved_count:
                break
            low_degree_edges = materialize(
                _select_low_degree_edges(directed_edges, seed), "search"
            )
            labels = materialize(labels, "search")
            labels = materialize(
                _keep_nearest_labels(
                    labels, _propagate_labels(low_degree_edges, labels)
                ),
                "search",
            )
            directed_edges, directed_count = materialize_with_count(
                _contract_nodes(directed_edges, low_degree_edges), "search"
            )
            edge_count = directed_count // 2
            contraction_stack.append(low_degree_edges)
            scratch.drop_all_but(directed_edges, labels, *contraction_stack)

        labels = materialize(labels, "search")
        while contraction_stack:
            candidates = _propagate_labels(
                _reverse_edges(contraction_stack.pop()), labels
            )
            labels = materialize(_keep_nearest_labels(labels, candidates), "search")
            scratch.drop_all_but(labels, *contraction_stack)
        scratch.keep(labels)
    return labels.filter("distance > 0").selectExpr(
        "node", "int(distance) AS distance", "source"
    )


def _repartition_edges(edges: DataFrame, num_partitions: int, key: Column) -> DataFrame:
    """Repartition edges by ``key``, or coalesce to avoid a shuffle if one partition is enough."""
    return (
        edges.repartition(num_partitions, key)
        if num_partitions > 1
        else edges.coalesce(1)
    )


def _merge_within_partitions(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    endpoints = edges.select(explode(array("a", "b")).alias("node"))
    hubs = find_hot_keys(endpoints, "node") if num_partitions > 1 else ()
    ranked = edges.withColumns(
        {f"{endpoint}_rank": _rank(col(endpoint), seed, hubs) for endpoint in "ab"}
    )
    if hubs:
        # Hub-to-hub edges have no non-hub endpoint to partition by, so deduplicate them.
        ranked = ranked.distinct()
    partitioned = _repartition_edges(
        ranked, num_partitions, expr("if(a_rank > b_rank, a, b)")
    )
    return partitioned.mapInArrow(merge_linked_nodes, "node long, root long")


def _rank(node: Column, seed: int, hubs: Collection[int]) -> Column:
    return when(node.isin(list(hubs)), _MIN_RANK).otherwise(xxhash64(lit(seed), node))


def _shorten_within_tasks(
    edges: DataFrame, labels: DataFrame, num_partitions: int
) -> DataFrame:
    # Co-locate both directions of each edge while spreading a hub's edges across all partitions.
    edge_hash = xxhash64(least("node", "neighbour"), greatest("node", "neighbour"))
    partitioned = _join_node_labels(edges, labels).repartition(
        max(num_partitions, 1), edge_hash
    )
    return partitioned.mapInArrow(shorten_distances, _LABEL_SCHEMA)


def _join_node_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the distance and source of each edge's start node, or nulls if it is not yet reached.

    Both inputs are materialized, so adaptive query execution can split partitions skewed by a hub.
    """
    return edges.join(with_shuffle_hint(labels), _NODE_COLUMNS, "left")


def _propagate_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return candidate labels for the neighbours of nodes that have been reached."""
    labelled_edges = _join_node_labels(edges, labels).dropna(subset="distance")
    return labelled_edges.selectExpr(
        "neighbour_far AS far",
        "neighbour AS node",
        "distance + length AS distance",
        "source",
    )


def _keep_nearest_labels(labels: DataFrame, candidates: DataFrame) -> DataFrame:
    best = F.min(struct("distance", "source")).alias("best")
    return (
        labels.unionByName(candidates)
        .groupBy(*_NODE_COLUMNS)
        .agg(best)
        .select(*_NODE_COLUMNS, "best.*")
    )


def _select_low_degree_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return out-edges of low-degree nodes that outrank all neighbours (an independent set)."""
    outranks_neighbour = xxhash64(lit(seed), *_NODE_COLUMNS) > xxhash64(
        lit(seed), *_NEIGHBOUR_COLUMNS
    )
    is_contractible = (F.count("*") <= _LOW_DEGREE_THRESHOLD) & every(
        outranks_neighbour
    )
    nodes = edges.groupBy(*_NODE_COLUMNS).agg(is_contractible.alias("thin"))
    return edges.join(
        with_shuffle_hint(materialize(nodes.filter("thin"), "search")),
        _NODE_COLUMNS,
        "left_semi",
    )


def _contract_nodes(edges: DataFrame, low_degree_edges: DataFrame) -> DataFrame:
    """Replace each selected low-degree node's edges with shortcuts between its neighbours."""
    other_edges = low_degree_edges.selectExpr(
        *_NODE_COLUMNS,
        "neighbour_far AS other_far",
        "neighbour AS other",
        "length AS further",
    )
    shortcuts = (
        low_degree_edges.join(with_shuffle_hint(other_edges), _NODE_COLUMNS)
        .filter("neighbour_far <> other_far OR neighbour <> other")
        .selectExpr(
            "other_far AS far",
            "other AS node",
            *_NEIGHBOUR_COLUMNS,
            "length + further AS length",
        )
    )
    remaining_edges = edges.join(
        with_shuffle_hint(_add_reverse_edges(low_degree_edges)),
        [*_NODE_COLUMNS, *_NEIGHBOUR_COLUMNS],
        "left_anti",
    )
    min_length = F.min("length").alias("length")
    return (
        remaining_edges.unionByName(shortcuts)
        .groupBy(*_NODE_COLUMNS, *_NEIGHBOUR_COLUMNS)
        .agg(min_length)
    )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(*_NEIGHBOUR_COLUMNS, *_NODE_COLUMNS, "length").toDF(
        *_NODE_COLUMNS, *_NEIGHBOUR_COLUMNS, "length"
    )


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(_reverse_edges(edges))
