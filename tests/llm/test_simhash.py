import random
import string
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from orthoweave.llm import hamming_trie
from orthoweave.llm.hamming_trie import find_close_pairs
from orthoweave.llm.queries import simhash_components
from orthoweave.llm.simhash import (
    SimHashSettings,
    deduplicate_by_simhash,
    find_simhash_duplicates,
    find_spanning_edges,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    component_min_ids,
    split_words,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = split_words((text or "").translate(ASCII_LOWER))
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(keys, max_distance):
    indexed_pairs = combinations(enumerate(keys), 2)
    return [
        (i, j)
        for (i, x), (j, y) in indexed_pairs
        if (x ^ y).bit_count() <= max_distance
    ]


def reference_groups(rows):
    ids = [row[0] for row in rows]
    keys = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            keys,
            component_min_ids(ids, brute_force_close_pairs(keys, 3)),
            strict=True,
        )
    )


def generate_clustered_keys(count, flippable_bits=64):
    """Generate keys by random walks of bit flips, giving chains and pairs at every Hamming distance."""
    rng, keys = random.Random(0), [0, 2**64 - 1]
    while len(keys) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(flippable_bits), rng.randint(1, 5))
        )
        keys.append(
            rng.choice(keys) ^ flip_mask if rng.random() < 0.95 else rng.getrandbits(64)
        )
    return sorted(set(keys))


def to_signed_int64(key):
    return key - 2**64 * (key >> 63)


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_search_finds_each_close_pair_once(budget, monkeypatch):
    monkeypatch.setattr(hamming_trie, "_PAIRS_AT_ONCE", 500)
    keys = generate_clustered_keys(500)
    root = np.array([[0], [len(keys)], [0], [len(keys)], [0]])
    pair_batches = find_close_pairs(np.array(keys, np.uint64), root, 0, budget)
    assert sorted(
        pair for batch in pair_batches for pair in zip(*batch)
    ) == brute_force_close_pairs(keys, budget)


@pytest.mark.parametrize(
    ("distance", "task_fingerprints", "flipped_among"),
    [(3, 9999, 64), (4, 9999, 64), (3, 60, 48)],
)
def test_spanning_edges_preserve_connected_components(
    spark, distance, task_fingerprints, flipped_among
):
    keys = generate_clustered_keys(400, flipped_among)
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(key),) for key in keys], "fingerprint long"
    )
    settings = SimHashSettings(
        max_distance=distance, task_fingerprints=task_fingerprints
    )
    index_by_key = {to_signed_int64(key): index for index, key in enumerate(keys)}
    edges = [
        (index_by_key[a], index_by_key[b])
        for a, b in find_spanning_edges(fingerprints_df, settings).collect()
    ]
    expected = component_min_ids(keys, brute_force_close_pairs(keys, distance))
    assert component_min_ids(keys, edges) == expected


def test_edge_case_groups_match_brute_force(odd_docs):
    expected = [
        (doc_id, to_signed_int64(key), group)
        for doc_id, key, group in reference_groups(EDGE_CASE_ROWS)
    ]
    assert_same_rows(find_simhash_duplicates(odd_docs), expected)


def test_deduplication_keeps_one_row_per_group_even_for_identical_rows(odd_docs):
    deduplicated_df = deduplicate_by_simhash(odd_docs)
    dropped_rows = {
        EDGE_CASE_ROWS[1],
        EDGE_CASE_ROWS[2],
        (None,) * 4,
        EDGE_CASE_ROWS[-1],
    }
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        deduplicated_df.select(deduplicated_df.columns[:4]),
        set(EDGE_CASE_ROWS) - dropped_rows,
    )


def test_groups_large_clusters_of_exact_and_near_duplicates(spark, at_scale):
    texts = [generate_text(1, 300)] * 200 + [
        f"{generate_text(2, 300)} {generate_text(n, 2)}" for n in range(200)
    ]
    rows = list(enumerate([*texts, *(generate_text(n, 30) for n in range(200))]))
    expected = [
        (doc_id, to_signed_int64(key), group)
        for doc_id, key, group in reference_groups(rows)
    ]
    assert_same_rows(find_simhash_duplicates(make_corpus(spark, rows)), expected)


def test_empty_corpus_returns_no_groups(no_docs):
    assert find_simhash_duplicates(no_docs).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, sample_extracts, sample_docs):
    groups = reference_groups(sample_docs.values())
    expected = [(doc_id, f"{key:016x}", group) for doc_id, key, group in groups]
    assert_same_rows(simhash_components(spark, sample_extracts), expected)
