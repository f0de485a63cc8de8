"""Near-duplicate embedding detection using spherical-cap filters and exact verification.

Vectors are deduplicated, and each distinct vector is list-decoded to the filters it passes. The
join on filters shuffles only ids and short sketches; a full vector is sent only to filters that
contain another vector with a similar sketch. The dense core of an oversized filter is linked as a
clique, and the rest is split into tiles of bounded size. Each pair is assigned to its largest
shared filter, so tasks can count edges and emit a spanning forest without materializing the pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
)

from orthoweave.functions.numbers import coalesce_zero
from orthoweave.llm.batches import find_group_offsets, rebatch_by_group
from orthoweave.llm.duplicates import with_component_id
from orthoweave.llm.filter_visits import (
    plan_filter_visits,
    find_shared_filters,
    add_clique_filters,
)
from orthoweave.llm.product_codes import ProductCode, design_codes
from orthoweave.llm.sign_sketch import SignSketch, design_sketch
from orthoweave.llm.vector_cliques import find_clique_edges
from orthoweave.operators.graph_tasks import union_find_roots
from orthoweave.operators.joins import many_side, one_side, skew_join
from orthoweave.runtime.workspace import materialize

_TILE_KEYS = ["filter", "low", "high"]
_IS_COMPARABLE = """
    forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x <> 0)
"""
_DIGEST_SQL = "concat(hex(xxhash64(vector)), '-', hex(xxhash64(1, vector)))"
_VECTOR_BATCH_SIZE = 4096
# Fraction of the false-negative budget allocated to the sketches; the filters get the rest.
_SKETCH_MISS_SHARE = 0.2


@dataclass(frozen=True)
class SphericalCapSettings:
    """Settings for linking vectors with a cosine similarity of at least ``min_cosine``.

    ``miss_rate`` is the approximate false-negative rate for pairs exactly at the threshold; more
    similar pairs are missed far less often. ``tile_vectors`` is the approximate maximum number of
    vectors on each side of a comparison tile; it never affects the result.
    """

    min_cosine: float = 0.95
    miss_rate: float = 0.001
    tile_vectors: int = 1024
    seed: int = 0


def find_embedding_duplicates(
    embeddings: DataFrame, settings: SphericalCapSettings = SphericalCapSettings()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    ``n_links`` counts the other rows linked directly to the row, ``component_id`` is the minimum id
    in its connected component, and the row with that id is kept. Pairs below the cosine threshold
    are never linked, nor are vectors of different lengths or vectors that are null, empty, zero or
    contain a null or non-finite element. Duplicate rows link to each other and get the same result.
    ``component_id`` is null only if every id in the component is. Empty input gives empty output.
    """
    df = embeddings.select("vec_id", col("embedding").alias("vector"))
    df = df.withColumn("digest", when(expr(_IS_COMPARABLE), expr(_DIGEST_SQL)))
    distinct_vectors = (
        df.dropna(subset="digest")
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    distinct_vectors = materialize(distinct_vectors, "vectors")

    verified = materialize(_find_verified_edges(distinct_vectors, settings), "links")
    degrees = verified.groupBy("node").agg(F.sum("partners").alias("partners"))
    edges = verified.selectExpr("node AS a", "root AS b")
    results = (
        with_component_id(distinct_vectors.drop("vector"), "node", edges)
        .join(degrees, "node", "left")
        .withColumn("n_links", col("copies") - 1 + coalesce_zero("partners"))
    )
    members = materialize(df.drop("vector"), "members")
    component_id = coalesce("component_id", "vec_id")
    return skew_join(
        many_side(members, "digest", ["vec_id"]), one_side(results, "digest")
    ).select(
        "vec_id",
        coalesce_zero("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _find_verified_edges(
    vectors: DataFrame, settings: SphericalCapSettings
) -> DataFrame:
    """Return ``node``-``root`` edges with a partial degree, ``partners``, including duplicates."""
    num_vectors, dimensions = vectors.agg(count("*"), F.max(size("vector"))).first()
    dimensions = max(dimensions or 0, 2)
    min_cosine = settings.min_cosine
    miss_rate = settings.miss_rate
    seed = settings.seed
    sketch = design_sketch(dimensions, min_cosine, miss_rate * _SKETCH_MISS_SHARE, seed)
    codes = design_codes(
        dimensions, num_vectors, min_cosine, miss_rate - sketch.miss_rate, seed
    )
    assignments = vectors.select("node", "vector").mapInArrow(
        partial(_assign_filters, codes=codes, sketch=sketch, dimensions=dimensions),
        "node long, sketch long, filter long",
    )
    shared = find_shared_filters(assignments, sketch.max_distance)
    oversized = shared.filter(f"members > {settings.tile_vectors} AND turn = first")
    if oversized.isEmpty():
        return _compare_in_tiles(vectors, shared, dimensions, settings)
    cliques = find_clique_edges(
        vectors.join(oversized.select("node", "filter"), "node"), min_cosine
    )
    edges = _compare_in_tiles(
        vectors, add_clique_filters(shared, cliques), dimensions, settings
    )
    return edges.unionByName(cliques)


def _compare_in_tiles(
    vectors: DataFrame,
    shared_filters: DataFrame,
    dimensions: int,
    settings: SphericalCapSettings,
) -> DataFrame:
    tiled = (
        vectors.join(plan_filter_visits(shared_filters, settings.tile_vectors), "node")
        .select(
            "node",
            "copies",
            "vector",
            "visits",
            posexplode("visits").alias("nth", "own"),
        )
        .withColumn("block", col("own.block"))
        .filter("own.others > 0")
        .withColumn("other", expr("explode(sequence(0, own.others - 1))"))
        .selectExpr(
            "own.turn.filter",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "slice(visits.turn.filter, 1, nth) AS earlier",
            "block",
            "node",
            "copies",
            "vector",
        )
    )
    verify = partial(
        _verify_tiles, dimensions=dimensions, min_cosine=settings.min_cosine
    )
    return (
        tiled.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "block")
        .mapInArrow(verify, "node long, partners long, root long")
    )


def _to_padded_matrix(
    vectors: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a rescaled, zero-padded float64 matrix, its row norms and the original lengths."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1), lengths


def _assign_filters(
    batches: Iterable[pa.RecordBatch],
    codes: Sequence[ProductCode],
    sketch: SignSketch,
    dimensions: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix, norms, _ = _to_padded_matrix(batch["vector"], dimensions)
        unit_vectors = (matrix / norms[:, None]).astype(np.float32)
        row_indices, filters, _ = zip(*(code.decode(unit_vectors) for code in codes))
        row_indices = np.concatenate(row_indices)
        filters = np.concatenate(
            [ids + i * codes[i].size for i, ids in enumerate(filters)]
        )
        # Keep each vector's rows adjacent so that its repeated id and sketch compress well.
        order = np.argsort(row_indices, kind="stable")
        sketches = pa.record_batch(
            {"node": batch["node"], "sketch": sketch.of(unit_vectors)}
        )
        yield sketches.take(row_indices[order]).append_column(
            "filter", pa.array(filters[order])
        )


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], dimensions: int, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _TILE_KEYS, _VECTOR_BATCH_SIZE):
        matrix, norms, lengths = _to_padded_matrix(
            batch["vector"].combine_chunks(), dimensions
        )
        nodes, copies, block, low, high, earlier_filters = (
            batch[name].to_numpy()
            for name in ("node", "copies", "block", "low", "high", "earlier")
        )
        nodes, node_indices = np.unique(nodes, return_inverse=True)
        degrees = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for start, stop in pairwise(find_group_offsets(batch, _TILE_KEYS).tolist()):
            split = start + np.count_nonzero(block[start:stop] == low[start])
            left = slice(start, split)
            right = slice(split, stop) if low[start] < high[start] else left
            cosines = (
                matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            )
            a, b = np.nonzero(cosines >= min_cosine)
            a, b = a + left.start, b + right.start
            is_match = (a < b) & (lengths[a] == lengths[b])
            if is_match.any():
                already_compared = _have_common_filter(
                    earlier_filters[left], earlier_filters[right]
                )
                is_match &= ~already_compared[a - left.start, b - right.start]
                a, b = a[is_match], b[is_match]
                np.add.at(degrees, node_indices[a], copies[b])
                np.add.at(degrees, node_indices[b], copies[a])
                roots = union_find_roots(roots, node_indices[a], node_indices[b])
        edges = pa.record_batch(
            {"node": nodes, "partners": degrees, "root": nodes[roots]}
        )
        yield edges.filter(degrees > 0)


def _have_common_filter(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a boolean matrix indicating which left and right filter lists intersect."""
    id_lists = [*left, *right]
    filters, columns = np.unique(np.concatenate(id_lists), return_inverse=True)
    membership = np.zeros((len(id_lists), len(filters)), bool)
    membership[
        np.repeat(np.arange(len(id_lists)), [len(ids) for ids in id_lists]), columns
    ] = True
    in_left, in_right = np.split(membership, [len(left)])
    common = in_left.any(axis=0) & in_right.any(axis=0)
    return (
        in_left[:, common].astype(np.float32) @ in_right[:, common].T.astype(np.float32)
        > 0
    )
