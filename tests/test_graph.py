import random
from collections import defaultdict
from itertools import count, pairwise

import pytest
from pyspark.sql import DataFrameWriter

from orthoweave.graphs import sql
from orthoweave.graphs.families import lethal_evidence_distance
from orthoweave.operators import graph
from orthoweave.operators.graph import connected_components, multi_source_shortest_paths
from orthoweave.runtime.session import session_settings
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import records_with_ids, records, write_extracts


def group_nodes_by_component(labels_df):
    members = defaultdict(set)
    for node, component in labels_df.select("node", "component").collect():
        assert node not in members[component]
        members[component].add(node)
    assert all(component in nodes for component, nodes in members.items())
    return sorted(map(sorted, members.values()))


@pytest.mark.parametrize(
    ("adaptive", "task_links"), [("true", 200), ("false", 400), ("true", 9999)]
)
def test_connected_components_of_chain_star_and_pairs(
    spark, at_scale, new_scratch, adaptive, task_links
):
    chain = random.Random(0).sample(range(-(2**62), -1), 1000)
    leaves = range(1, 500)
    pairs = [(900, 901), (901, 900), (950, 950)]
    edges = [*pairwise(chain), *((0, leaf) for leaf in leaves), *pairs]
    with session_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        edges_df = spark.createDataFrame(edges, "x long, y long")
        labels_df = connected_components(edges_df, "x", "y", task_links)
        assert group_nodes_by_component(labels_df) == [
            sorted(chain),
            [0, *leaves],
            [900, 901],
        ]
    assert len(new_scratch()) == 1


def breadth_first_search(edges, sources):
    """Return (node, distance, source) rows from a reference multi-source BFS."""
    arcs = [(("near", left), ("far", right)) for left, right in edges]
    arcs += [(dst, src) for src, dst in arcs]
    frontier = {("near", node): source for node, source in sources.items()}
    seen, rows = set(frontier), []
    for distance in count(1):
        candidates = [
            (dst, frontier[src])
            for src, dst in arcs
            if src in frontier and dst not in seen
        ]
        if not candidates:
            return rows
        frontier = dict(sorted(candidates, reverse=True))
        seen |= set(frontier)
        rows += [(node, distance, source) for (_, node), source in frontier.items()]


@pytest.mark.parametrize("task_links", [1, 6, 1000])
def test_shortest_paths_are_independent_of_task_size(spark, task_links):
    def make_path(start, length):
        return [
            (n + offset, n) for n in range(start, start + length) for offset in (0, 1)
        ]

    # Covers two sources tied at a path's midpoint, a hub with branches, and a path with no source.
    hub = [(100, 100), *((branch, 100) for branch in (200, 300, 400))]
    edges = [
        *make_path(0, 4),
        *hub,
        *make_path(200, 3),
        *make_path(300, 4),
        *make_path(400, 1),
        *make_path(900, 4),
    ]
    sources = {0: 70, 4: 40, 100: 5}
    rows = [(left, right, sources.get(left)) for left, right in edges]
    edges_df = spark.createDataFrame(rows, "near long, far long, source long")
    assert_same_rows(
        multi_source_shortest_paths(edges_df, task_links),
        breadth_first_search(edges, sources),
    )


def test_chain_spanning_many_tasks_converges_in_few_iterations(
    spark, monkeypatch, new_scratch
):
    tasks_per_iteration = []
    original_shorten = graph._shorten_within_tasks

    def spy_shorten(arcs, labels, tasks):
        tasks_per_iteration.append(tasks)
        return original_shorten(arcs, labels, tasks)

    monkeypatch.setattr(graph, "_shorten_within_tasks", spy_shorten)
    ids = random.Random(0).sample(range(-(2**62), 2**62 - 1), 2001)
    rows = [
        (ids[n + offset], ids[n], None if n + offset else 7)
        for n in range(2000)
        for offset in (0, 1)
    ]
    distances_df = multi_source_shortest_paths(
        spark.createDataFrame(rows, "near long, far long, source long"), 500
    )
    expected = [(ids[distance // 2], distance, 7) for distance in range(1, 4001)]
    assert_same_rows(distances_df, expected)
    assert tasks_per_iteration[0] == 8 and len(tasks_per_iteration) <= 8
    assert len(new_scratch()) == 1


def test_lethal_evidence_propagates_along_long_chain(spark, tmp_path):
    genes = [{"id": gene_id} for gene_id in range(150)]
    pairs = [(gene_id + offset, gene_id) for gene_id in range(150) for offset in (0, 1)]
    folder = write_extracts(
        tmp_path,
        mouse_gene=genes,
        human_gene=genes,
        ortholog=records_with_ids("mouse_gene_id human_gene_id", pairs),
        viability=records("id stage mouse_gene_id category", (1, "adult", 0, "lethal")),
    )
    expected = [("mouse", n, 2 * n, 0) for n in range(150)]
    expected += [("human", n, 2 * n + 1, 0) for n in range(150)]
    assert_same_rows(lethal_evidence_distance(spark, folder), expected)


def test_distance_search_never_broadcasts(spark, tmp_path, monkeypatch):
    genes = [{"id": gene_id} for gene_id in range(12)]
    pairs = [(gene_id + offset, gene_id) for gene_id in range(12) for offset in (0, 1)]
    folder = write_extracts(
        tmp_path,
        mouse_gene=genes,
        human_gene=genes,
        ortholog=records_with_ids("mouse_gene_id human_gene_id", pairs),
        viability=records("id stage mouse_gene_id category", (1, "adult", 0, "lethal")),
    )
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    distances_df = lethal_evidence_distance(spark, folder, task_links=20)
    assert_matches_sql(distances_df, folder, sql.LETHAL_EVIDENCE_DISTANCE)
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*written_dfs, distances_df]
    ]
    assert any("LeftAnti" in plan for plan in plans), "no node was bypassed"
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_distances_match_sql_when_component_exceeds_task_size(spark, odd_extracts):
    distances_df = lethal_evidence_distance(spark, odd_extracts, task_links=8)
    assert_matches_sql(distances_df, odd_extracts, sql.LETHAL_EVIDENCE_DISTANCE)
