import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orthoweave.llm.direct_codes import DirectCodes, find_optimal_widths, encode
from orthoweave.llm.queries import stored_tokens
from orthoweave.llm.token_store import (
    TokenFile,
    read_token_store,
    look_up_tokens,
    write_token_store,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, ids_of


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 9)), st.data())
def test_encoded_values_round_trip_through_take_and_slice(values, data):
    codes = DirectCodes(encode(np.array(values, np.uint32)))
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    assert codes.slice(start, stop).tolist() == values[start:stop]
    assert codes.take(np.arange(len(codes))[::-1]).tolist() == values[::-1]


@pytest.mark.parametrize("widths", [None, [16], [8, 8], [1] * 16, [3, 5, 7, 1]])
def test_decodes_across_rank_directory_blocks(widths):
    rng = np.random.default_rng(0)
    values = (2 ** rng.uniform(0, 16, 5120) - 1).astype(np.uint16)
    codes = DirectCodes(encode(values, widths))
    positions = rng.permutation(5120)
    assert (codes.take(positions) == values[positions]).all()
    assert (codes.slice(1023, 5120) == values[1023:]).all()


def test_small_values_are_encoded_compactly():
    values = np.array([3] * 9900 + [60_000] * 100, np.uint16)
    assert find_optimal_widths(values) == [2, 14]
    assert len(encode(values)) < values.nbytes / 4


def test_rejects_value_overflow_and_out_of_range_index():
    with pytest.raises(ValueError, match="cannot hold"):
        encode(np.array([256], np.uint16), [4, 4])
    with pytest.raises(IndexError):
        DirectCodes(encode(np.array([1], np.uint16))).take(np.array([1]))


@pytest.fixture(scope="module")
def store(odd_docs, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("stores") / "a store [1]"
    assert write_token_store(odd_docs, str(store_dir), file_tokens=2000).count() > 4
    return store_dir


def test_edge_case_rows_are_stored_contiguously_in_doc_id_order(spark, store):
    documents = sorted(
        read_token_store(spark, str(store)).collect(), key=lambda row: row.start
    )
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in documents
    ]
    assert_same_rows(actual, [(row[0], ids_of(row[1], 2)) for row in EDGE_CASE_ROWS])
    doc_ids = [row.doc_id for row in documents]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    end_offsets = np.cumsum([row.n_tokens for row in documents]).tolist()
    assert [row.start for row in documents] == [0, *end_offsets[:-1]]


def test_supports_random_access_by_corpus_position(spark, store):
    documents = read_token_store(spark, str(store)).sort("start").collect()
    token_ids = np.frombuffer(b"".join(row.ids for row in documents), "<u4").tolist()
    positions_df = spark.range(-97, len(token_ids) + 200, 97).toDF("position")
    assert_same_rows(
        look_up_tokens(positions_df, str(store)), list(enumerate(token_ids))[::97]
    )


def test_reader_ignores_file_from_failed_task_attempt(spark, store):
    # Simulate a partial file left by a task that failed mid-write.
    (store / "tokens" / "000000-0000-lost.dac").write_bytes(b"torn" * 10)
    assert read_token_store(spark, str(store)).count() == len(EDGE_CASE_ROWS)
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile(store.as_uri(), "tokens/000000-0000-lost.dac")


def test_completed_store_is_not_overwritten(odd_docs, store):
    with pytest.raises(FileExistsError):
        write_token_store(odd_docs, str(store))


def test_empty_corpus_writes_empty_store(spark, no_docs, tmp_path):
    assert write_token_store(no_docs, str(tmp_path)).collect() == []
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_sample_corpus_round_trips_through_store(
    spark, at_scale, sample_extracts, sample_docs
):
    expected, start = [], 0
    for doc_id, row in sorted(sample_docs.items()):
        token_ids = np.array(ids_of(row.text, 2), "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_same_rows(stored_tokens(spark, sample_extracts), expected)
