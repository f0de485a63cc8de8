import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orthoweave.llm.pack_plan import Piece, balance_steps, pack_tiers
from orthoweave.llm.packing import PackingSettings, pack_documents, explode_pieces
from orthoweave.llm.queries import packed_pieces
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, ids_of, generate_text


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 64)), st.booleans())
def test_plan_packs_each_token_once_without_overflow(lengths, close_gaps):
    windows = pack_tiers(lengths, (4, 16, 64), close_gaps)
    pieces = [piece for window in windows for piece in window.pieces]
    packed_positions = sorted(
        (item, start + n) for length, item, start in pieces for n in range(length)
    )
    assert packed_positions == [
        (item, n) for item, length in enumerate(lengths) for n in range(length)
    ]
    assert all(0 <= window.gap < window.size for window in windows)
    if close_gaps:
        assert sum(window.gap > 0 for window in windows) <= 1
    else:
        assert len(pieces) == len(lengths)


def test_long_windows_fill_from_shorter_tiers_and_remainder_keeps_its_tier():
    long, short = pack_tiers([11, 3, 4, 2], (4, 16), close_gaps=True)
    assert (long.size, long.pieces) == (
        16,
        [Piece(11, 0, 0), Piece(4, 2, 0), Piece(1, 3, 0)],
    )
    assert (short.size, short.pieces) == (4, [Piece(3, 1, 0), Piece(1, 3, 1)])


def test_ranks_get_equal_token_counts_and_balanced_cost():
    lengths = (
        np.random.default_rng(0)
        .lognormal(5, 1.3, 8000)
        .clip(1, 2048)
        .astype(int)
        .tolist()
    )
    windows = pack_tiers(lengths, (128, 512, 2048), close_gaps=True)
    balance_steps(windows, ranks=4, rank_tokens=2048)
    token_counts, costs = np.zeros((2, windows[-1].step + 1, 4))
    for window in windows:
        token_counts[window.step, window.rank] += window.size
        costs[window.step, window.rank] += window.cost
    assert (token_counts[:-1] == 2048).all()
    assert costs.max(axis=1).sum() < 1.02 * costs.mean(axis=1).sum()


def test_edge_case_rows_round_trip_through_packing(odd_docs):
    sequences = pack_documents(odd_docs, PackingSettings(pool_bytes=100_000))
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + n, token)
        for piece in explode_pieces(sequences).collect()
        for n, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    tokenized_docs = [(row[0], ids_of(row[1], 1)) for row in EDGE_CASE_ROWS]
    assert actual == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in tokenized_docs
        for entry in enumerate(ids)
    )


def test_pads_instead_of_splitting_when_close_gaps_is_disabled(spark):
    docs = make_corpus(spark, [(n, generate_text(n, 5 + 7 * n)) for n in range(30)])
    sequences = pack_documents(
        docs, PackingSettings(close_gaps=False, padding_id=7)
    ).collect()
    assert all(
        piece.length == piece.doc_tokens for row in sequences for piece in row.pieces
    )
    for row in sequences:
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :]
        assert padding.tolist() == [7] * (row.tier - row.n_tokens)


def test_packing_is_independent_of_partitioning(spark):
    docs = make_corpus(spark, [(n, generate_text(n % 9, 99)) for n in range(60)])
    pack_settings = PackingSettings(ranks=2, pool_documents=25)
    assert_same_rows(
        pack_documents(docs, pack_settings),
        pack_documents(docs.repartition(5), pack_settings),
    )


def test_duplicate_rows_do_not_skew_pools(spark):
    docs = make_corpus(spark, [(1, "the same row")] * 900)
    pieces = explode_pieces(
        pack_documents(docs, PackingSettings(pool_documents=100))
    ).collect()
    pool_sizes = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert len(pool_sizes) == 9 and max(pool_sizes.values()) < 200


def test_empty_corpus_returns_no_sequences(no_docs):
    assert pack_documents(no_docs).collect() == []


@pytest.mark.parametrize("tiers", [(), (0, 8), (8, 4), (8, 12)])
def test_rejects_invalid_tiers(tiers):
    with pytest.raises(ValueError, match="Tiers"):
        PackingSettings(tiers)


def test_sample_corpus_is_packed_without_gaps(spark, sample_extracts, sample_docs):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in packed_pieces(spark, sample_extracts).collect():
        ids = ids_of(sample_docs[piece.doc_id].text, 1)
        piece_tokens = np.array(ids[piece.start : piece.start + piece.length], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(piece_tokens),
        )
        by_document[piece.doc_id].append((piece.start, piece.length))
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    def sum_contiguous_spans(spans):
        starts, lengths = zip(*sorted(spans))
        assert starts == (0, *np.cumsum(lengths)[:-1])
        return sum(lengths)

    doc_lengths = {
        doc_id: sum_contiguous_spans(spans) for doc_id, spans in by_document.items()
    }
    assert doc_lengths == {
        doc_id: len(ids_of(row.text, 1)) for doc_id, row in sample_docs.items()
    }
    sequence_lengths = [sum_contiguous_spans(spans) for spans in by_sequence.values()]
    assert (
        max(sequence_lengths) == 2048
        and sum(n not in (128, 512, 2048) for n in sequence_lengths) <= 1
    )
