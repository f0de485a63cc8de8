"""Partition-local steps of the graph operators, which run on the executors."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize these functions with the task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge_linked_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node of its connected component within this partition.

    Takes ``a``, ``b``, ``a_rank`` and ``b_rank``; yields ``node`` and ``root``.
    """
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ranks = np.concatenate([edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()])
    nodes, first_indices, node_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices], kind="stable")
    nodes = nodes[rank_order]
    a, b = np.split(np.argsort(rank_order)[node_indices], 2)

    roots = union_find_roots(np.arange(len(nodes)), a, b)
    yield from pa.table({"node": nodes, "root": nodes[roots]}).to_batches(100_000)


def union_find_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges ``a``-``b`` into ``roots``, which maps each node to the smallest in its set."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def shorten_distances(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Relax this partition's edges until convergence and yield the labels that improved.

    Takes both directions of each edge: ``far`` and ``node``, ``neighbour_far`` and ``neighbour``,
    ``length``, and the node's current ``distance`` and ``source``. Yields ``far``, ``node``,
    ``distance`` and ``source``.
    """
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    node_ids, from_nodes = np.unique(edges["node"].to_numpy(), return_inverse=True)
    from_nodes = 2 * from_nodes + edges["far"].to_numpy()
    to_nodes = (
        2 * np.searchsorted(node_ids, edges["neighbour"])
        + edges["neighbour_far"].to_numpy()
    )
    edge_order = np.argsort(from_nodes)
    degree = np.bincount(from_nodes, minlength=2 * len(node_ids))
    edge_offsets = np.cumsum(degree) - degree

    # Encode each label as a single integer that sorts by distance, then by source.
    sources, source_indices = np.unique(
        edges["source"].drop_null().to_numpy(), return_inverse=True
    )
    stride = max(len(sources), 1)
    reached = from_nodes[edges["source"].is_valid().to_numpy()]
    initial_labels = np.full(len(degree), np.iinfo(np.int64).max)
    initial_labels[reached] = (
        edges["distance"].drop_null().to_numpy() * stride + source_indices
    )

    labels = initial_labels.copy()
    costs = edges["length"].to_numpy() * stride
    frontier = np.unique(reached)
    while len(frontier):
        fanout = degree[frontier]
        offset = np.repeat(
            edge_offsets[frontier] - (np.cumsum(fanout) - fanout), fanout
        )
        out_edges = edge_order[offset + np.arange(len(offset))]
        candidates = labels[from_nodes[out_edges]] + costs[out_edges]
        is_better = candidates < labels[to_nodes[out_edges]]
        np.minimum.at(labels, to_nodes[out_edges[is_better]], candidates[is_better])
        frontier = np.unique(to_nodes[out_edges[is_better]])

    improved = np.flatnonzero(labels < initial_labels)
    distance, source_indices = np.divmod(labels[improved], stride)
    columns = [
        improved % 2 == 1,
        node_ids[improved // 2],
        distance,
        sources[source_indices],
    ]
    yield from pa.table(columns, ["far", "node", "distance", "source"]).to_batches(
        100_000
    )
