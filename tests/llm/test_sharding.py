import zlib
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from orthoweave.llm.queries import shard_assignment
from orthoweave.llm.sharding import ShardSettings, assign_shards, write_shards
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS


def collect_shards(assignments_df):
    """Return each shard's rows in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(assignments_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def shard_sizes(shards):
    return [sum(row.size for row in rows) for rows in shards.values()]


def test_grid_is_partitioned_into_square_shards_of_target_size(spark):
    grid_df = spark.range(1600).selectExpr(
        "id AS doc_id",
        "string(id + 1000) AS text",
        "id div 40 AS x",
        "id % 40 * 1e6 AS y",
    )
    settings = ShardSettings(target_bytes=100 * 12, tolerance=0)
    shards = collect_shards(assign_shards(grid_df, ["x", "y"], settings))
    cells_per_shard = [
        {(r.doc.doc_id // 400, r.doc.doc_id % 40 // 10) for r in rows}
        for rows in shards.values()
    ]
    assert shard_sizes(shards) == [1200] * 16 and all(
        len(cells) == 1 for cells in cells_per_shard
    )


def test_oversized_group_is_split_and_small_groups_are_colocated(spark, at_scale):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id",
        "if(id < 2000, 'the same text', concat('text number ', id div 2)) AS text",
        "if(id % 3 = 0, 'hot', string(id % 7)) AS source",
    )
    shards = collect_shards(
        assign_shards(docs, ["source"], ShardSettings(shards=7), ["text"])
    )
    sizes = shard_sizes(shards)
    texts = [{row.doc.text for row in rows} for rows in shards.values()]
    assert list(shards) == list(range(7)) and max(sizes) < 1.03 * min(sizes)
    assert set().union(*(a & b for a, b in combinations(texts, 2))) == {"the same text"}


def test_edge_case_rows_are_assigned_and_written_in_slot_order(odd_docs, tmp_path):
    extreme_values = expr(
        "array(double('nan'), -1.7e308, 1.7e308, double('inf'))[pmod(doc_id, 4)]"
    )
    dimensions = [
        "lang",
        "source",
        "doc_id",
        extreme_values,
        lit(None).cast("int"),
        lit(1),
    ]
    assignments_df = assign_shards(odd_docs, dimensions, ShardSettings(shards=5))
    expected_sizes = [
        (row[0], len((row[1] or "").encode()) + 8) for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(assignments_df.select("doc.doc_id", "size"), expected_sizes)

    write_shards(odd_docs, assignments_df, str(tmp_path / "shards"))
    for shard, rows in collect_shards(assignments_df).items():
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        written_ids = [doc["doc_id"] for doc in pq.read_table(file)["doc"].to_pylist()]
        assert 0 <= shard < 5 and written_ids == [row.doc.doc_id for row in rows]


@pytest.mark.parametrize("settings", [ShardSettings(), ShardSettings(shards=3)])
def test_empty_corpus_returns_no_shards(no_docs, settings):
    assert assign_shards(no_docs, ["lang"], settings).collect() == []


def test_sample_corpus_is_balanced_across_all_shards(
    spark, sample_extracts, sample_docs
):
    assignments_df = shard_assignment(spark, sample_extracts)
    texts = {doc_id: row.text.encode() for doc_id, row in sample_docs.items()}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(assignments_df.drop("shard", "slot"), expected)
    sizes = shard_sizes(collect_shards(assignments_df))
    assert sizes == pytest.approx([sum(sizes) / 24] * 24, rel=0.2)
