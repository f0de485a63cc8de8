"""Hierarchical multi-length packing of documents into training sequences.

Documents are tokenized map-side and split into chunks of at most the longest context size. A single
shuffle hash-partitions the chunks into bounded pools, which also mixes sources and duplicates.
Within a pool, each chunk is assigned to the shortest context size (tier) that fits it, each tier is
packed by best fit, gaps in long sequences are filled from shorter tiers, and sequences of similar
attention cost are grouped into steps. Based on Yao et al., "Hierarchical Balance Packing" (2025).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, octet_length, pmod
from xxhash import xxh3_64_intdigest

from orthoweave.llm.batches import to_binary_array, sizes_to_offsets, get_string_buffers
from orthoweave.llm.pack_plan import balance_steps, pack_tiers
from orthoweave.llm.tokenizer import DocumentEncoder

_PARTS_SCHEMA = "draw long, doc_id long, start long, doc_tokens long, ids binary"
_SEQUENCES_SCHEMA = """
    sequence_id long, tier int, n_tokens int, step long, rank int, ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>
"""
# Low bits of a sequence or step id reserved for its index within the pool.
_SEQUENCE_NUMBER_BITS = 32


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing configuration.

    ``tiers`` are the context sizes in ascending order, each a multiple of the previous one. In each
    step, each of ``ranks`` devices has a token budget equal to the longest tier. With
    ``close_gaps``, a document is split to fill a sequence's remaining space; otherwise only
    documents exceeding the longest tier are split. Each pool is held in memory by one task and gets
    about ``pool_bytes`` of text and at most about ``pool_documents`` documents.
    """

    tiers: tuple[int, ...] = (128, 512, 2048)
    ranks: int = 8
    close_gaps: bool = True
    end_id: int = 1
    padding_id: int = 0
    pool_bytes: int = 8 * 2**20
    pool_documents: int = 50_000

    def __post_init__(self):
        is_nested = all(a < b and b % a == 0 for a, b in pairwise(self.tiers) if a > 0)
        if not self.tiers or self.tiers[0] < 1 or not is_nested:
            raise ValueError("Tiers must ascend, each a multiple of the one before")


def pack_documents(
    docs: DataFrame,
    settings: PackingSettings = PackingSettings(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Pack documents into one row per training sequence, with each token appearing exactly once.

    ``ids`` holds ``tier`` little-endian uint32 token ids, of which ``n_tokens`` are not padding.
    ``pieces`` records each document span and its offset in the sequence. Sequences with the same
    ``step`` are trained on together, each on device ``rank``. Only a pool's last step can be
    incomplete, and with ``close_gaps`` at most one sequence per pool is padded.

    Null or empty text is packed as just the end token. Every row is packed, even if its ``doc_id``
    is null or duplicated, and an empty corpus returns no sequences. Ties are broken by hash, so the
    same distinct rows produce the same sequences regardless of partitioning.
    """
    encoder = DocumentEncoder(docs.sparkSession, vocabulary, settings.end_id)
    num_rows, num_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    num_pools = math.ceil(
        max(
            1,
            num_rows / settings.pool_documents,
            (num_bytes or 0) / settings.pool_bytes,
        )
    )

    def pack(chunks: pa.Table) -> pa.Table:
        return _pack_pool(chunks, settings, id_dtype)

    id_dtype = encoder.dtype
    return (
        docs.select(col("doc_id").cast("long"), "text")
        .mapInArrow(
            partial(_tokenize_and_split, encoder=encoder, longest=settings.tiers[-1]),
            _PARTS_SCHEMA,
        )
        .withColumn("pool", pmod("draw", lit(num_pools)).cast("int"))
        .repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack, _SEQUENCES_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, slicing ``ids`` to that piece's tokens."""
    pieces = sequences.select("*", inline("pieces")).drop("pieces", "n_tokens")
    return pieces.withColumn("ids", expr("substring(ids, 4 * offset + 1, 4 * length)"))


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, longest: int
) -> Iterator[pa.RecordBatch]:
    # Salt the hash with an occurrence count so duplicate rows get different shuffle keys. A retried
    # task produces the same keys regardless of row order.
    occurrences = Counter()
    for batch in batches:
        for rows, ids, bounds in encoder.encode(batch["text"]):
            doc_ids = batch["doc_id"][rows]
            lengths = np.diff(bounds)
            chunk_counts = -(-lengths // longest)
            doc_idx = np.repeat(np.arange(len(lengths)), chunk_counts)
            start = (
                np.arange(len(doc_idx)) - sizes_to_offsets(chunk_counts)[doc_idx]
            ) * longest

            shuffle_keys = []
            for doc_id, (doc_start, doc_end) in zip(
                doc_ids.to_pylist(), pairwise(bounds.tolist())
            ):
                key = xxh3_64_intdigest(ids[doc_start:doc_end], (doc_id or 0) % 2**64)
                occurrences[key] += 1
                offsets = range(0, doc_end - doc_start, longest)
                shuffle_keys += [
                    xxh3_64_intdigest(b"%d %d" % (occurrences[key], n), key) >> 1
                    for n in offsets
                ]
            yield pa.record_batch(
                {
                    "draw": pa.array(shuffle_keys, pa.int64()),
                    "doc_id": doc_ids.take(doc_idx),
                    "start": start,
                    "doc_tokens": lengths[doc_idx],
                    "ids": to_binary_array(
                        ids, np.append(bounds[doc_idx] + start, len(ids))
                    ),
                }
            )


def _pack_pool(
    chunks: pa.Table, settings: PackingSettings, id_dtype: np.dtype
) -> pa.Table:
    chunks = chunks.take(pc.sort_indices(chunks["draw"]))
    ids, bounds = get_string_buffers(chunks["ids"].combine_chunks())
    ids = ids.view(id_dtype)
    bounds = bounds // id_dtype.itemsize
    sequences = pack_tiers(
        np.diff(bounds).tolist(), settings.tiers, settings.close_gaps
    )
    balance_steps(sequences, settings.ranks, settings.tiers[-1])

    length, item, start = np.array(
        [piece for seq in sequences for piece in seq.pieces]
    ).T
    piece_counts = [len(seq.pieces) for seq in sequences]
    piece_bounds = sizes_to_offsets(piece_counts)
    token_offsets = sizes_to_offsets(length)
    offset = token_offsets[:-1] - np.repeat(
        token_offsets[piece_bounds[:-1]], piece_counts
    )

    sequence_bounds = sizes_to_offsets([seq.size for seq in sequences])
    packed = np.full(sequence_bounds[-1], settings.padding_id, "<u4")
    targets = np.repeat(sequence_bounds[:-1], piece_counts) + offset
    for target, source, size in zip(targets, bounds[item] + start, length, strict=True):
        packed[target : target + size] = ids[source : source + size]

    pieces = pa.record_batch(
        {
            "doc_id": chunks["doc_id"].combine_chunks().take(item),
            "start": chunks["start"].to_numpy()[item] + start,
            "length": length,
            "doc_tokens": chunks["doc_tokens"].to_numpy()[item],
            "offset": offset,
        }
    )
    base_id = chunks["pool"][0].as_py() << _SEQUENCE_NUMBER_BITS
    return pa.table(
        {
            "sequence_id": base_id + np.arange(len(sequences)),
            "tier": pa.array([seq.size for seq in sequences], pa.int32()),
            "n_tokens": pa.array([seq.used for seq in sequences], pa.int32()),
            "step": [base_id + seq.step for seq in sequences],
            "rank": pa.array([seq.rank for seq in sequences], pa.int32()),
            "ids": to_binary_array(packed, sequence_bounds),
            "pieces": pa.ListArray.from_arrays(piece_bounds, pieces.to_struct_array()),
        }
    )
