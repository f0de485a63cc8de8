import math
from pathlib import Path

import pytest

from orthoweave.changes import sql
from orthoweave.changes.merge import TABLE_FOLDER, ortholog_merge
from orthoweave.sinks.batch_table import BatchTable, sum_by_key, upsert_by_key
from orthoweave.sinks.csv_files import publish_csv
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import EDGE_CASE_TEXTS

VERSIONED_SCHEMA = "key int, value string, version int"
COUNTS_SCHEMA = "key string, total long"


@pytest.mark.parametrize("batches_per_snapshot", [1, 2, 100])
def test_out_of_order_upserts_keep_latest_version(
    spark, tmp_path, batches_per_snapshot
):
    table = BatchTable(
        spark,
        str(tmp_path),
        VERSIONED_SCHEMA,
        upsert_by_key("key"),
        batches_per_snapshot,
    )
    table.create(
        spark.createDataFrame(
            [(1, "first", None), (2, "untouched", None)], VERSIONED_SCHEMA
        )
    )
    for batch in ([(1, "newest", 5), (3, "new", 1)], [(1, "late", 4)], [(3, "new", 1)]):
        table.add(spark.createDataFrame(batch, VERSIONED_SCHEMA))
    assert_same_rows(
        table.read(), [(1, "newest", 5), (2, "untouched", None), (3, "new", 1)]
    )


def test_batch_replay_is_idempotent_across_snapshots(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), COUNTS_SCHEMA, sum_by_key("key"), batches_per_snapshot=2
    )
    for batch_id in (0, 0, 1, 1, 2):
        table.add(
            spark.createDataFrame([("a", 1), (None, 10)], COUNTS_SCHEMA), batch_id
        )
    assert_same_rows(table.read(), [("a", 3), (None, 30)])
    assert [Path(folder).name for folder in table.superseded()] == [
        "batch-000000",
        "batch-000001",
    ]


def test_uncommitted_batch_is_ignored(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA)
    # Simulate an uncommitted write with a dummy corrupt file.
    (tmp_path / "batch-000000").mkdir()
    (tmp_path / "batch-000000" / "part-0.parquet").write_text("half a file")
    assert not table.exists()
    assert table.read().count() == 0
    table.add(spark.createDataFrame([("a", 1)], COUNTS_SCHEMA))
    assert_same_rows(table.read(), [("a", 1)])


def test_append_only_table_is_compacted(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id long")
    for batch_id in range(100):
        table.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert folders == {"snapshot-000096", *(f"batch-0000{n}" for n in range(96, 100))}
    assert_same_rows(table.read(), [(batch_id,) for batch_id in range(100)])


def test_glob_characters_in_root_path_are_treated_literally(
    spark, odd_extracts, tmp_path
):
    merged_df = ortholog_merge(spark, odd_extracts, str(tmp_path / "m[1] {a,b}*"))
    assert_matches_sql(merged_df, odd_extracts, sql.MERGED_ORTHOLOGS)


def test_merge_is_idempotent_after_interruption(spark, odd_extracts, tmp_path):
    ortholog_merge(spark, odd_extracts, str(tmp_path))
    (tmp_path / TABLE_FOLDER / "batch-000000" / "_SUCCESS").unlink()
    for _ in range(2):
        merged_df = ortholog_merge(spark, odd_extracts, str(tmp_path))
        assert_matches_sql(merged_df, odd_extracts, sql.MERGED_ORTHOLOGS)
    assert len(list((tmp_path / TABLE_FOLDER).glob("batch-*"))) == 1


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, None, '"', '""', "\\N", "#note", "\r", "\n", "[1]"]
    numbers = [0.1 + 0.2, -1e-300, math.nan, math.inf, -math.inf, None]
    rows = [(text, numbers[n % 6], [text, ","]) for n, text in enumerate(texts)]
    rows += [("no list", 1.0, None), ("empty list", 1.0, []), (None, None, None)]
    df = spark.createDataFrame(rows, "text string, number double, texts array<string>")
    assert_same_rows(publish_csv(df, str(tmp_path / "csv")), rows)
