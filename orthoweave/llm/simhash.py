"""Detect near-duplicate documents using SimHash fingerprints and a binary trie self-join.

The join traverses pairs of trie nodes, accumulates the Hamming distance between their prefixes, and
prunes a pair once it exceeds ``max_distance``. This alone would prune nothing near the root. But if
the bits are split into ``max_distance + 1`` blocks, two matching fingerprints must agree on a whole
block. So there is one trie per block, which starts with that block and requires it to match exactly.

A node pair is the unit of work. Pairs with too many fingerprints for one task are expanded in
Spark, and the rest are traversed to the leaves within tasks. Fingerprints are deduplicated before
entering the trie, and each task emits only enough edges to connect the matches it found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    least,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from orthoweave.llm.batches import (
    sizes_to_offsets,
    find_group_offsets,
    map_texts,
    rebatch_by_group,
)
from orthoweave.llm.corpus import document_key
from orthoweave.llm.duplicates import with_component_id
from orthoweave.llm.hamming_trie import KEY_BITS, find_close_pairs
from orthoweave.operators.columns import union_by_name
from orthoweave.operators.graph_tasks import union_find_roots
from orthoweave.operators.joins import many_side, one_side, skew_join
from orthoweave.runtime.workspace import materialize, materialize_with_count

# A node pair is keyed by its trie, the XOR of its two prefixes, and the smaller prefix.
_NODE_PAIR_KEYS = ["rotation", "flips", "lesser"]
_DESCENT_BITS = 4
_SHINGLE_BATCH_SIZE = 2**16 - 1


@dataclass(frozen=True)
class SimHashSettings:
    """Options for SimHash near-duplicate detection.

    Fingerprints are built from shingles of ``shingle_words`` words and match at a Hamming distance
    of ``max_distance`` or less. ``task_fingerprints`` limits how many fingerprints a task processes
    at once and does not affect the results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    task_fingerprints: int = 200_000

    def __post_init__(self):
        if not 0 <= self.max_distance < KEY_BITS or self.task_fingerprints < 2:
            raise ValueError(
                "The distance must be 0 to 63 bits, and a task must hold two keys"
            )


def find_simhash_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component. Null, empty and
    blank texts have fingerprint 0, which is matched like any other. Repeated rows are duplicates of
    each other. Rows with a null ``doc_id`` are matched too, but ``component_id`` is null only if
    all ids in the component are null. An empty corpus returns no rows.
    """
    doc_fingerprints, groups = _group_by_fingerprint(docs, settings)
    components = groups.selectExpr(
        "fingerprint", "component_id.key.doc_id AS component_id"
    )
    doc_side = many_side(doc_fingerprints, "fingerprint", ["key"])
    labelled = skew_join(doc_side, one_side(components, "fingerprint"), "inner")
    return labelled.select("key.doc_id", "fingerprint", "component_id")


def deduplicate_by_simhash(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per component: the smallest ``doc_id``, then the smallest text hash."""
    _, groups = _group_by_fingerprint(docs, settings)
    canonical_keys = groups.filter("first_id = component_id").selectExpr(
        "string(first_id.key) AS key"
    )
    # Keep an arbitrary row per (id, text); tasks drop duplicates map-side before the shuffle.
    # Casting the key to string gives both sides the same type, so the join can reuse that shuffle.
    dedup_window = Window.partitionBy("key").orderBy("key")
    return (
        docs.select(
            document_key().cast("string").alias("key"), struct("*").alias("doc")
        )
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
        .join(canonical_keys, "key")
        .select("doc.*")
    )


def fingerprint(
    text: Column | str, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute a text's SimHash fingerprint as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased, and words are split on ASCII whitespace. Repeated shingles count each time, and a
    text with too few words for a full shingle is treated as a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary()).to_pylist()
        bits = np.array([_majority_bits(text, settings) for text in texts])
        return pa.array(np.packbits(bits, bitorder="little").view("<i8"))

    return map_texts(text, compute_fingerprints, "long")


def find_spanning_edges(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return spanning edges (``a``, ``b``) between distinct fingerprints.

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    """
    n_tries = settings.max_distance + 1
    depth = KEY_BITS // n_tries
    rotations = explode(lit([block * depth for block in range(n_tries)])).alias(
        "rotation"
    )
    members = fingerprints.select("fingerprint", rotations).selectExpr(
        "*", "fingerprint << rotation | fingerprint >>> -rotation AS key", "0L AS flips"
    )

    edges = []
    while True:
        prefix = shiftrightunsigned("key", KEY_BITS - depth)
        members = members.withColumn(
            "lesser", least(prefix, prefix.bitwiseXOR(col("flips")))
        )
        pair_sizes = members.groupBy(*_NODE_PAIR_KEYS).count()
        is_oversized = col("count") > settings.task_fingerprints
        oversized, n_oversized = materialize_with_count(
            pair_sizes.filter(is_oversized), "crowded-nodes"
        )
        if not n_oversized:
            return union_by_name(
                [*edges, _traverse_trie_distributed(members, depth, settings)]
            )
        within_limit = members.join(oversized, _NODE_PAIR_KEYS, "left_anti")
        edges.append(_traverse_trie_distributed(within_limit, depth, settings))
        n_bits = min(_DESCENT_BITS, KEY_BITS - depth)
        members = _expand_node_pairs(
            members.join(oversized, _NODE_PAIR_KEYS, "left_semi"), n_bits, settings
        )
        members, depth = materialize(members, "trie-level"), depth + n_bits


def _group_by_fingerprint(
    docs: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's first document and component id."""
    doc_fingerprints = docs.select(document_key(), fingerprint("text", settings)).toDF(
        "key", "fingerprint"
    )
    doc_fingerprints = materialize(doc_fingerprints, "fingerprints")
    first_id = F.min(struct(col("key.doc_id").isNull().alias("unnamed"), "key"))
    groups = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(first_id.alias("first_id")),
        "classes",
    )
    return doc_fingerprints, with_component_id(
        groups, "fingerprint", find_spanning_edges(groups, settings)
    )


def _majority_bits(text: bytes, settings: SimHashSettings) -> np.ndarray:
    words = text.lower().split()
    shingle_size = min(settings.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(settings.seed)), "<u8")
    bit_counts = np.zeros(KEY_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        batch = hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(batch, bitorder="little")
            .reshape(-1, KEY_BITS)
            .sum(0, np.uint16)
        )
    return 2 * bit_counts > len(hashes)


def _expand_node_pairs(
    members: DataFrame, n_bits: int, settings: SimHashSettings
) -> DataFrame:
    """Descend ``n_bits`` levels and pair each key's node with all nodes within ``max_distance``."""
    flip_mask = explode(sequence(lit(0), lit(2**n_bits - 1)))
    return (
        members.withColumn("further", flip_mask)
        .withColumn("flips", shiftleft("flips", n_bits).bitwiseOR(col("further")))
        .filter(bit_count("flips") <= settings.max_distance)
        .drop("further", "lesser")
    )


def _traverse_trie_distributed(
    members: DataFrame, depth: int, settings: SimHashSettings
) -> DataFrame:
    partitioned = members.repartition(*_NODE_PAIR_KEYS).sortWithinPartitions(
        *_NODE_PAIR_KEYS, "key"
    )
    return partitioned.mapInArrow(
        partial(_traverse_trie_partition, depth=depth, settings=settings),
        "a long, b long",
    )


def _traverse_trie_partition(
    batches: Iterable[pa.RecordBatch], depth: int, settings: SimHashSettings
) -> Iterator[pa.RecordBatch]:
    for members in rebatch_by_group(
        batches, _NODE_PAIR_KEYS, settings.task_fingerprints
    ):
        keys, flip_masks, min_prefixes = (
            members[name].to_numpy().view(np.uint64)
            for name in ("key", "flips", "lesser")
        )
        offsets = find_group_offsets(members, _NODE_PAIR_KEYS)
        start, stop = offsets[:-1], offsets[1:]
        split = start + np.diff(
            sizes_to_offsets(keys >> (KEY_BITS - depth) == min_prefixes)[offsets]
        )
        distances = np.bitwise_count(flip_masks[start])
        pairs = np.stack(
            [start, split, np.where(distances, split, start), stop, distances]
        )

        roots = np.arange(len(keys))
        for a, b in find_close_pairs(
            keys, pairs[:, pairs[2] < stop], depth, settings.max_distance
        ):
            roots = union_find_roots(roots, a, b)
        non_roots = np.flatnonzero(roots != np.arange(len(keys)))
        fingerprints = members["fingerprint"].to_numpy()
        yield pa.record_batch(
            {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
        )
