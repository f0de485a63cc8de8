import math
from functools import reduce

import numpy as np
import pytest
from pyspark.sql.functions import lit

from orthoweave.llm.embedding_dedup import (
    SphericalCapSettings,
    find_embedding_duplicates,
)
from orthoweave.llm.filter_visits import (
    plan_filter_visits,
    find_shared_filters,
    add_clique_filters,
)
from orthoweave.llm.product_codes import design_codes, generate_random_pairs
from orthoweave.llm.queries import embedding_components
from orthoweave.llm.sign_sketch import design_sketch
from orthoweave.llm.vector_cliques import find_clique_edges
from tests.comparison import assert_same_rows
from tests.llm.corpora import component_min_ids, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def reference_groups(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = component_min_ids(ids, np.argwhere(adjacency).tolist())
    degrees = adjacency.sum(axis=1).tolist()
    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(
            ids, degrees, component_ids, strict=True
        )
    ]


@pytest.mark.parametrize("vectors", [50, 110_000])
def test_list_decoding_matches_exhaustive_filter_search(vectors):
    code = design_codes(24, vectors, cosine=0.95, miss_rate=0.9, seed=0)[0]
    unit_vectors, _ = generate_random_pairs(8, 24, 0.95, np.random.default_rng(1))
    expected = []
    for index, scores in enumerate(code.block_scores(unit_vectors).transpose(1, 0, 2)):
        filter_scores = reduce(np.add.outer, scores).ravel()
        expected += [
            (index, filter_id)
            for filter_id in np.flatnonzero(filter_scores >= code.height)
        ]
    assert expected and sorted(zip(*code.decode(unit_vectors)[:2])) == expected


@pytest.mark.parametrize(("dimensions", "vectors"), [(3, 100), (64, 1000), (64, 10**6)])
def test_pairs_at_threshold_share_filter_at_any_size(dimensions, vectors):
    first, second = generate_random_pairs(
        2000, dimensions, 0.95, np.random.default_rng(7)
    )
    matched_pairs = set()
    for code in design_codes(dimensions, vectors, cosine=0.95, miss_rate=0.001, seed=0):
        shared_filters = set(zip(*code.decode(first)[:2])) & set(
            zip(*code.decode(second)[:2])
        )
        matched_pairs |= {pair for pair, _ in shared_filters}
    assert len(matched_pairs) >= 0.995 * 2000


@pytest.mark.parametrize("tile_vectors", [16, 1024])
def test_chains_dense_clusters_and_borderline_pairs_match_brute_force(
    spark, at_scale, tile_vectors
):
    rng = np.random.default_rng(0)
    angles = np.arange(12) * 0.25
    vectors = np.vstack(
        [
            *generate_random_pairs(40, 32, 0.9501, rng),
            *generate_random_pairs(40, 32, 0.9499, rng),
            np.pad(
                np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 30))
            ),
            rng.normal(size=32) + rng.normal(0, 0.2, (100, 32)),
        ]
    )
    vectors = np.vstack([vectors, np.tile(vectors[-1], (130, 1)), 3 * vectors[:5]])
    ids = rng.permutation(len(vectors)).tolist()
    df = spark.createDataFrame(zip(ids, vectors.tolist(), strict=True), SCHEMA)
    groups = find_embedding_duplicates(
        df, SphericalCapSettings(miss_rate=1e-6, tile_vectors=tile_vectors)
    )
    assert_same_rows(groups, reference_groups(ids, vectors))


def test_cluster_is_compared_internally_in_one_filter_and_with_non_members_in_others(
    spark,
):
    memberships = [
        (node, filter_id)
        for filter_id in (7, 8, 9)
        for node in range(filter_id - 6, 50)
    ]
    memberships_df = spark.createDataFrame(
        [*memberships, (99, 9)], "node long, filter long"
    )
    shared_filters = find_shared_filters(
        memberships_df.withColumn("sketch", lit(0)), max_distance=0
    )
    visits = dict(plan_filter_visits(shared_filters, tile_vectors=10).collect())
    assert [(visit.turn.filter, visit.others) for visit in visits[30]] == [
        (7, 5),
        (8, 0),
        (9, 1),
    ]
    assert [(visit.block, visit.others) for visit in visits[99]] == [(0, 6)]


@pytest.mark.parametrize("dimensions", [3, 64, 256])
def test_sketches_keep_pairs_at_threshold_and_prune_dissimilar_pairs(dimensions):
    sketch = design_sketch(dimensions, 0.95, 0.001, seed=0)
    rng = np.random.default_rng(3)

    def measure_pass_rate(cosine):
        first, second = map(
            sketch.of, generate_random_pairs(5000, dimensions, cosine, rng)
        )
        return np.mean(
            np.bitwise_count((first ^ second).view(np.uint64)) <= sketch.max_distance
        )

    assert (
        sketch.miss_rate <= 0.001
        and measure_pass_rate(0.95) >= 0.998
        and measure_pass_rate(0.3) <= 0.02
    )


def test_node_without_similar_sketch_is_pruned_unless_filter_is_large(spark):
    rows = [(1, 0b0, 7), (2, 0b11, 7), (3, -1, 7), (1, 0b0, 8), (3, -1, 8), (3, -1, 9)]
    rows += [(node, 0, 9) for node in range(100, 150)]
    memberships_df = spark.createDataFrame(rows, "node long, sketch long, filter long")
    shared_filters = find_shared_filters(memberships_df, max_distance=2).select(
        "node", "filter", "members"
    )
    assert_same_rows(
        shared_filters.filter("node < 100"), [(1, 7, 2), (2, 7, 2), (3, 9, 51)]
    )


def test_adjacent_cliques_with_outliers_match_brute_force(spark, at_scale):
    rng = np.random.default_rng(5)
    (centre,), (neighbour,) = generate_random_pairs(1, 32, 0.951, rng)
    vectors = np.vstack(
        [
            centre + rng.normal(size=(150, 32)) * np.linspace(0, 0.06, 150)[:, None],
            neighbour + rng.normal(0, 0.005, (60, 32)),
            rng.normal(size=(100, 32)),
        ]
    )
    vectors = np.vstack([vectors, vectors[::7]])
    ids = rng.permutation(len(vectors)).tolist()
    df = spark.createDataFrame(zip(ids, vectors.tolist(), strict=True), SCHEMA)
    groups = find_embedding_duplicates(
        df, SphericalCapSettings(miss_rate=1e-6, tile_vectors=16)
    )
    assert_same_rows(groups, reference_groups(ids, vectors))


def test_clique_contains_same_dimension_vectors_within_half_angle_of_centroid(spark):
    angles = [-0.17, -0.15, 0, 0.15, 0.17]
    rows = [
        (n, n, [1e200 * math.cos(angle), 1e200 * math.sin(angle)], 7)
        for n, angle in enumerate(angles, 1)
    ]
    rows += [(6, 1, [1.0, 0.0, 0.0], 7)]
    candidates_df = spark.createDataFrame(rows, ["node", "copies", "vector", "filter"])
    assert_same_rows(
        find_clique_edges(candidates_df, 0.95),
        [(2, 7, 2), (3, 6, 2), (4, 5, 2), (6, 0, 6)],
    )


def test_clique_is_compared_only_in_filters_with_non_members(spark):
    rows = [(node, 0, filter_id) for filter_id in (7, 8) for node in range(50)] + [
        (99, 0, 8)
    ]
    shared_filters = find_shared_filters(
        spark.createDataFrame(rows, "node long, sketch long, filter long"), 0
    )
    cliques = spark.range(50).selectExpr("id AS node", "0L AS root")
    visits = dict(
        plan_filter_visits(
            add_clique_filters(shared_filters, cliques), tile_vectors=10
        ).collect()
    )
    assert [(visit.turn.filter, visit.others) for visit in visits[30]] == [
        (-1, 0),
        (8, 1),
        (7, 0),
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[(20, [1e200, 0.0]), (21, [1e-200, 0.0]), (22, [1.0, 0.0, 0.0])],
        *[(30, [0.0, 1.0]), (30, [0.0, 1.0]), (None, [0.01, 1.0]), (None, [-5.0])],
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *[(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)],
        *[
            (30, 2, 30, True),
            (30, 2, 30, True),
            (None, 2, 30, False),
            (None, 0, None, True),
        ],
    ]
    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(find_embedding_duplicates(df), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_embedding_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sample_vectors_match_brute_force(spark, sample_extracts):
    rows = spark.read.parquet(f"{sample_extracts}/embeddings.parquet").collect()
    expected = reference_groups(
        [row.vec_id for row in rows], np.array([row.embedding for row in rows])
    )
    assert_same_rows(embedding_components(spark, sample_extracts), expected)
