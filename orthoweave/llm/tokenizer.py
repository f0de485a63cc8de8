"""Tokenize text with a ``tokenizers`` vocabulary, caching the token ids of each distinct word.

Per-word overhead dominates the library's runtime, and words repeat throughout a corpus. A
byte-level vocabulary never merges across certain boundaries, so texts are split there and only
uncached fragments are passed to the library. The result is identical to encoding the whole text.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orthoweave.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    get_string_buffers,
    iter_text_chunks,
)
from orthoweave.llm.characters import mix_bits

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Each worker keeps a 72 MB direct-mapped fragment cache; a collision evicts the existing entry.
# A slot has two fixed-width cells, for the fragment and its ids; a cell's last byte is its length.
_MEMO_ENTRIES = 1_500_000
_CELL_BYTES = 24
_SLOT_DTYPE = np.dtype([("fragment", "u1", _CELL_BYTES), ("ids", "u1", _CELL_BYTES)])
# The library's result objects are large, so use small batches that fit in the CPU cache.
_FRAGMENTS_PER_CALL = 32


def default_vocabulary() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class DocumentEncoder:
    """Encodes whole texts without special tokens and appends ``end_id`` to each.

    The vocabulary file is only needed at construction; the encoder can then be sent to any task.
    """

    def __init__(self, spark: SparkSession, vocabulary_path: str | None, end_id: int):
        tokenizer = Tokenizer.from_file(vocabulary_path or default_vocabulary())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        self.end_id = end_id
        self.dtype = np.dtype(
            "H" if max(tokenizer.get_vocab_size() - 1, end_id) < 2**16 else "I"
        )
        self._separators = _separators(json.loads(definition))
        # Workers reuse a broadcast value across tasks, so the cache is stored inside it.
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, concatenated token ids, per-text offsets) for each chunk of texts."""
        start_row = 0
        for chunk in iter_text_chunks(texts):
            data, text_offsets = get_string_buffers(chunk)
            splits = self._cuts(data, text_offsets)
            fragments = to_binary_array(data, splits).dictionary_encode()
            encoded = self._ids_of(fragments.dictionary)
            ids, fragment_offsets = get_string_buffers(encoded.take(fragments.indices))
            offsets = (
                fragment_offsets[np.searchsorted(splits, text_offsets)]
                // self.dtype.itemsize
            )
            ids = np.insert(ids.view(self.dtype), offsets[1:], self.end_id)
            yield slice(start_row, start_row + len(chunk)), ids, offsets + np.arange(
                len(offsets)
            )
            start_row += len(chunk)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find split offsets: whitespace after non-whitespace, punctuation after ASCII letters."""
        positions = np.flatnonzero(self._separators[data[3:]]) + 3
        prev_byte = data[positions - 1]
        after_letter = ((prev_byte | 0x20) >= ord("a")) & (
            (prev_byte | 0x20) <= ord("z")
        )
        # Non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3.
        maybe_space = (data[positions - 2] == 0xC2) | (
            data[positions - 3] & 0xFC == 0xE0
        )
        ends_word = (data[positions] <= 0x20) & (prev_byte > 0x20) & ~maybe_space
        is_split = np.zeros(len(data) + 1, bool)
        is_split[positions] = after_letter | ends_word
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of distinct fragments, using the worker's cache where possible."""
        shared = self._shared.value
        if "memo" not in shared:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            shared["tokenizer"] = Tokenizer.from_str(shared["definition"])
            shared["memo"] = np.zeros(_MEMO_ENTRIES, _SLOT_DTYPE)
        cache = shared["memo"]
        keys = _to_fixed_width(fragments)
        first, second, third = keys.view(np.uint64).T
        slots = (mix_bits(mix_bits(mix_bits(first) + second) + third) >> 32) % len(
            cache
        )
        cached = cache.take(slots.view(np.int64))
        is_hit = (cached["fragment"].view(np.uint64) == keys.view(np.uint64)).all(
            axis=1
        )

        new_ids = self._encoded(fragments.filter(~is_hit), shared["tokenizer"])
        entries = (
            np.hstack([keys[~is_hit], _to_fixed_width(new_ids)])
            .view(_SLOT_DTYPE)
            .ravel()
        )
        fits_slot = (
            np.maximum(entries["fragment"][:, -1], entries["ids"][:, -1]) < _CELL_BYTES
        )
        cache[slots[~is_hit][fits_slot]] = entries[fits_slot]
        indices = (
            np.where(is_hit, len(new_ids) + np.cumsum(is_hit), np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays(
            [new_ids, _from_fixed_width(cached["ids"][is_hit])]
        ).take(indices)

    def _encoded(self, fragments: pa.Array, tokenizer: Tokenizer) -> pa.Array:
        texts = fragments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoded = []
        for start in range(0, len(texts), _FRAGMENTS_PER_CALL):
            batch = texts[start : start + _FRAGMENTS_PER_CALL]
            results = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            encoded += [
                array(self.dtype.char, result.ids).tobytes() for result in results
            ]
        return pa.array(encoded, pa.binary())


def _to_fixed_width(values: pa.Array) -> np.ndarray:
    """Pack binary values into fixed-width rows. Truncated values store the width as length."""
    data, offsets = get_string_buffers(values)
    lengths = np.minimum(np.diff(offsets), _CELL_BYTES).astype(np.uint8)
    cells = sliding_window_view(np.pad(data, (0, _CELL_BYTES)), _CELL_BYTES)[
        offsets[:-1]
    ]
    cells *= np.arange(_CELL_BYTES, dtype=np.uint8) < lengths[:, None]
    cells[:, -1] = lengths
    return cells


def _from_fixed_width(cells: np.ndarray) -> pa.Array:
    data_mask = np.arange(_CELL_BYTES, dtype=np.uint8) < cells[:, -1:]
    return to_binary_array(cells[data_mask], sizes_to_offsets(cells[:, -1]))


def _separators(definition: dict) -> np.ndarray:
    """Return a mask of byte values a text may be split before; all false if splitting is unsafe."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    splits_at_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
    )
    separators = np.zeros(256, bool)
    separators[list((string.whitespace + string.punctuation).encode())] = (
        splits_at_words
    )
    separators[list("".join(token["content"] for token in added).encode())] = False
    return separators
