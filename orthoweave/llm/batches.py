"""Split a task's rows into bounded-size chunks for vectorized processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Target chunk size. Vectorized code needs many times the size of its input text in working memory.
PORTION_BYTES = 2**21


def split_by_size(sizes: np.ndarray, budget: int) -> list[tuple[int, int]]:
    """Split items into contiguous ranges whose sizes exceed ``budget`` by at most one item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // budget
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return list(pairwise([*starts, len(sizes)]))


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield whole texts in order, in chunks of a few megabytes. Nulls become empty strings."""
    texts = texts.fill_null("")
    for start, stop in split_by_size(pc.binary_length(texts).to_numpy(), PORTION_BYTES):
        yield texts[start:stop]


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of a text column in an Arrow UDF that returns ``return_type``."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    return arrow_udf(apply_in_chunks, return_type)(text)


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap ``data`` as a zero-copy binary array, split at the element offsets in ``bounds``."""
    offsets = (bounds * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_group_offsets(
    rows: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    """Return offsets delimiting runs of rows with equal ``keys``, which must be non-null."""
    key_changed = np.any([np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(rows)]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``keys`` into tables of about ``target_rows``, keeping groups intact."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        last_group_start = int(find_group_offsets(batch, keys)[-2])
        if last_group_start and buffered_rows + last_group_start >= target_rows:
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            batch = batch[last_group_start:]
            buffer = []
            buffered_rows = 0
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.Table.from_batches(buffer)
