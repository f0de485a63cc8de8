import os
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orthoweave.llm import batches, tokenizer
from orthoweave.llm.tokenizer import DocumentEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS, ids_of, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x1f\x85\xa0    　﻿",
    *"aZ'sé9.,|<>à日😀́",
    *["'ll", "'re", "  ", "\n\n", "word", "<|endoftext|>"],
]


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, None, end_id=2)


def encode_texts(encoder, texts):
    chunks = encoder.encode(pa.array(texts, pa.string()))
    return [
        tuple(ids[start:stop].tolist())
        for _, ids, offsets in chunks
        for start, stop in pairwise(offsets)
    ]


def test_edge_case_texts_match_reference_tokenizer(encoder):
    assert encode_texts(encoder, EDGE_CASE_TEXTS) == [
        ids_of(text, 2) for text in EDGE_CASE_TEXTS
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_splitting_texts_into_fragments_preserves_token_ids(encoder, texts):
    assert encode_texts(encoder, texts) == [ids_of(text, 2) for text in texts]


def test_small_chunks_and_full_cache_preserve_token_ids(spark, monkeypatch):
    monkeypatch.setattr(batches, "PORTION_BYTES", 500)
    monkeypatch.setattr(tokenizer, "_MEMO_ENTRIES", 20)
    encoder = DocumentEncoder(spark, None, end_id=2)
    texts = [generate_text(seed, 40) for seed in range(20)]
    assert encode_texts(encoder, texts) == [ids_of(text, 2) for text in texts]


def test_other_tokenizer_types_encode_texts_without_splitting(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference_tokenizer = Tokenizer.from_file(path)
    texts = EDGE_CASE_TEXTS[1:11]
    expected = [
        (*reference_tokenizer.encode(text, add_special_tokens=False).ids, 70_000)
        for text in texts
    ]
    assert encode_texts(DocumentEncoder(spark, path, end_id=70_000), texts) == expected
