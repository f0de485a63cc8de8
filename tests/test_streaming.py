"""Check that streaming output is unaffected by arrival order, batch size, replays and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from orthoweave.sinks.batch_table import BatchTable
from orthoweave.sources.extracts import TABLE_SCHEMAS
from orthoweave.streaming import sql
from orthoweave.streaming.alleles import (
    current_allele_categories,
    stream_allele_categories,
)
from orthoweave.streaming.lookups import (
    stream_accession_lookup,
    stream_daily_lookup_counts,
)
from orthoweave.streaming.mapping_updates import stream_mapping_upsert
from orthoweave.streaming.runner import Pace
from tests.comparison import assert_matches_sql, assert_same_rows, run_query
from tests.tables import START_TIME, append_file, records, write_extracts

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

FEED_AND_SQL = {
    stream_mapping_upsert: ("ortholog_change", sql.CURRENT_MAPPING),
    stream_allele_categories: ("viability", sql.ALLELE_CATEGORIES),
    stream_accession_lookup: ("gene_list_entry", sql.ACCESSION_LOOKUP_RESULTS),
    stream_daily_lookup_counts: ("gene_list_entry", sql.DAILY_LOOKUP_COUNTS),
}


@pytest.mark.parametrize(
    "compacted", [False, True], ids=["after a batch", "after a snapshot"]
)
@pytest.mark.parametrize("job", FEED_AND_SQL, ids=lambda job: job.__name__)
def test_stream_recovers_after_crash(
    spark, odd_extracts, tmp_path, monkeypatch, job, compacted
):
    feed, expected_sql = FEED_AND_SQL[job]
    tables = {
        name: run_query(odd_extracts, f"FROM {name}").to_pylist()
        for name in TABLE_SCHEMAS
    }
    rows = tables[feed]
    random.Random(0).shuffle(rows)
    folder = write_extracts(tmp_path / "extracts", **{**tables, feed: rows[0::3]})
    state_dir = str(tmp_path / "state")
    assert_matches_sql(job(spark, folder, state_dir), folder, expected_sql)

    # Worst case: crash after the sink writes the batch but before the checkpoint commit.
    original_add = BatchTable.add

    def add_and_crash(table, batch_df, batch):
        original_add(table, batch_df, batch)
        if compacted:
            table.compact()
        raise RuntimeError("stopped")

    append_file(folder, feed, rows[1::3])
    append_file(folder, feed, rows[2::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(BatchTable, "add", add_and_crash)
        job(spark, folder, state_dir, ONE_FILE_PER_BATCH)

    assert_matches_sql(
        job(spark, folder, state_dir, ONE_FILE_PER_BATCH), folder, expected_sql
    )


def test_late_upsert_does_not_restore_deleted_mapping(spark, tmp_path):
    columns = "change_id op changed_at ortholog_id"
    deleted_at = START_TIME.replace(day=20)
    folder = write_extracts(
        tmp_path / "extracts",
        ortholog=[{"id": 1}, {"id": 2}],
        ortholog_change=records(
            columns, (1, "delete", deleted_at, 1), (2, "delete", deleted_at, 3)
        ),
    )
    state_dir = str(tmp_path / "state")
    stream_mapping_upsert(spark, folder, state_dir)
    late_upserts = records(
        columns, (3, "upsert", START_TIME, 1), (4, "upsert", START_TIME, 3)
    )
    append_file(folder, "ortholog_change", late_upserts)
    assert_same_rows(
        stream_mapping_upsert(spark, folder, state_dir).select("o_id"), [(2,)]
    )


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    columns = "entry_id list_id term submitted_at"
    on_time = records(columns, (1, 1, "Aa", START_TIME))
    late = records(columns, (2, 1, "AA ", START_TIME))
    folder = write_extracts(tmp_path / "extracts", gene_list_entry=on_time)
    state_dir = str(tmp_path / "state")
    stream_daily_lookup_counts(spark, folder, state_dir)
    os.utime(
        append_file(folder, "gene_list_entry", late),
        (START_TIME.timestamp(), START_TIME.timestamp()),
    )
    counts = stream_daily_lookup_counts(spark, folder, state_dir)
    assert_same_rows(counts, [(START_TIME.date(), None, "aa", 2, 1)])


def test_output_is_readable_while_stream_is_running(spark, tmp_path):
    columns = "id stage mouse_gene_id allele_accession_id category"
    folder = write_extracts(
        tmp_path / "extracts", mouse_gene=[{"id": 1, "symbol": "Aa"}]
    )
    state_dir = str(tmp_path / "state")
    trigger = Pace(interval="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_allele_categories, spark, folder, state_dir, trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for row_number, categories in enumerate(
                (["viable"], ["lethal", "viable"]), start=1
            ):
                viability_row = (row_number, "adult", 1, "AL:1", categories[0])
                append_file(folder, "viability", records(columns, viability_row))
                # The first call may return on a trigger that started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
                result_df = current_allele_categories(spark, state_dir)
                assert_same_rows(result_df, [(1, "AL:1", "Aa", categories, row_number)])
        finally:
            query.stop()


def test_missing_source_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_daily_lookup_counts(spark, str(tmp_path))
