"""Store a corpus as token id files that support random access without decoding adjacent tokens.

A store is a directory containing ``tokens/*.dac`` and a Parquet table ``manifest`` that records
each file's offset in the corpus. The file layout is little-endian::

    8 bytes "OWDAC001"; u64 document count; u64 count of leading documents with a null doc_id
    i64 doc_id per document; i64 token offsets (document count + 1 entries)
    token ids, encoded as directly addressable codes

Tasks read and write the files directly, on any file system that PyArrow supports. Each task attempt
uses unique file names, and the manifest, which Spark commits, lists only files from successful
attempts. A lost executor therefore cannot corrupt a store.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, xxhash64

from orthoweave.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    find_group_offsets,
    split_by_size,
)
from orthoweave.llm.direct_codes import DirectCodes, encode
from orthoweave.llm.tokenizer import DocumentEncoder
from orthoweave.operators.ordering import with_exclusive_running_sum
from orthoweave.runtime.workspace import (
    child_path,
    is_committed,
    escape_glob_path,
    materialize,
    qualified_uri,
)

FILE_TOKENS = 2**23

_MAGIC = b"OWDAC001"
_HEADER_FORMAT = "<8sQQ"
_WRITTEN_FILES_SCHEMA = (
    "task int, number int, file string, n_docs long, n_tokens long, n_bytes long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_DECODE_BATCH_SIZE = 2**18
_FILES_PER_TASK = 4


class TokenFile:
    """Reader for one token file. Local files are memory-mapped, so pages are loaded on demand."""

    def __init__(self, folder_uri: str, name: str):
        file_system, folder = _resolve_filesystem(folder_uri)
        with file_system.open_input_file(f"{folder}/{name}") as file:
            content = file.read_buffer()
        magic, num_docs, num_null_ids = struct.unpack_from(_HEADER_FORMAT, content)
        if magic != _MAGIC:
            raise ValueError(f"{name} is not a token file")
        content = content[struct.calcsize(_HEADER_FORMAT) :]
        index = np.frombuffer(content, "<i8", 2 * num_docs + 1)
        self.doc_ids = pa.array(
            index[:num_docs], mask=np.arange(num_docs) < num_null_ids
        )
        self.bounds = index[num_docs:]
        self.ids = DirectCodes(content[index.nbytes :])


def write_token_store(
    docs: DataFrame,
    folder: str,
    end_id: int = 2,
    vocabulary_path: str | None = None,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

    Returns the manifest. Each file holds whole documents, up to roughly ``file_tokens`` tokens. A
    null or empty text is stored as just ``end_id``. Null doc_ids sort first, and ties on ``doc_id``
    are broken by text hash. An empty corpus produces a store with no token files. A committed store
    is never overwritten.
    """
    spark = docs.sparkSession
    manifest_path = child_path(folder, "manifest")
    if is_committed(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds a token store")
    write = partial(
        _write_files,
        encoder=DocumentEncoder(spark, vocabulary_path, end_id),
        folder_uri=qualified_uri(spark, folder),
        file_tokens=file_tokens,
    )
    ordered = docs.select(col("doc_id").cast("long"), "text").sort(
        "doc_id", xxhash64("text")
    )
    files = materialize(ordered.mapInArrow(write, _WRITTEN_FILES_SCHEMA), "token-files")
    manifest = with_exclusive_running_sum(
        files, [], ["task", "number"], col("n_tokens"), "start"
    )
    manifest.drop("task", "number").write.parquet(manifest_path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``n_docs``, ``n_tokens``, ``n_bytes`` and token offset ``start`` for each ``file``."""
    return spark.read.parquet(escape_glob_path(child_path(folder, "manifest")))


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian u32)."""
    manifest = read_manifest(spark, folder).select("file", "start")
    num_files = manifest.count()
    num_tasks = max(
        1,
        num_files // _FILES_PER_TASK,
        min(num_files, spark.sparkContext.defaultParallelism),
    )
    read = partial(_read_files, folder_uri=qualified_uri(spark, folder))
    return manifest.repartition(num_tasks).mapInArrow(read, _DOCUMENTS_SCHEMA)


def look_up_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token`` at each corpus ``position``, dropping out-of-range positions."""
    spark = positions.sparkSession
    # Binned range join: match positions to files on fixed-size cells. Each file spans only a few.
    cells_expr = (
        f"sequence(start div {FILE_TOKENS}, (start + n_tokens - 1) div {FILE_TOKENS})"
    )
    files = read_manifest(spark, folder).withColumn("cell", explode(expr(cells_expr)))
    look_up = partial(_look_up_partition, folder_uri=qualified_uri(spark, folder))
    return (
        positions.selectExpr(
            "bigint(position) AS position", f"position div {FILE_TOKENS} AS cell"
        )
        .join(files, "cell")
        .filter("position >= start AND position < start + n_tokens")
        .select("file", "start", "position")
        .sort("position")
        .mapInArrow(look_up, "position long, token long")
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    file_system, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    if file_system.type_name == "local":
        file_system = fs.LocalFileSystem(use_mmap=True)
    return file_system, path


def _write_files(
    batches: Iterable[pa.RecordBatch],
    encoder: DocumentEncoder,
    folder_uri: str,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    file_system, folder = _resolve_filesystem(folder_uri)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    for file_index, chunks in enumerate(
        _iter_file_contents(batches, encoder, file_tokens)
    ):
        doc_ids, token_ids, lengths = zip(*chunks)
        doc_ids = pa.concat_arrays(doc_ids)
        offsets = sizes_to_offsets(np.concatenate(lengths))
        name = f"tokens/{partition_id:06d}-{file_index:04d}-{attempt_id}.dac"
        file_system.create_dir(f"{folder}/tokens")
        with file_system.open_output_stream(f"{folder}/{name}") as file:
            file.write(
                struct.pack(_HEADER_FORMAT, _MAGIC, len(doc_ids), doc_ids.null_count)
            )
            file.write(np.append(doc_ids.fill_null(0), offsets).astype("<i8"))
            file.write(encode(np.concatenate(token_ids)))
            num_bytes = file.tell()
        yield pa.record_batch(
            {
                "task": pa.array([partition_id], pa.int32()),
                "number": pa.array([file_index], pa.int32()),
                "file": [name],
                "n_docs": [len(doc_ids)],
                "n_tokens": [offsets[-1]],
                "n_bytes": [num_bytes],
            }
        )


def _iter_file_contents(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, file_tokens: int
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Yield a list of (doc_ids, concatenated token ids, document lengths) chunks for each file."""
    buffer, buffered_tokens = [], 0
    for batch in batches:
        for rows, token_ids, offsets in encoder.encode(batch["text"]):
            doc_ids = batch["doc_id"][rows]
            lengths = np.diff(offsets)
            for start, stop in split_by_size(lengths, file_tokens):
                chunk = token_ids[offsets[start] : offsets[stop]]
                if buffer and buffered_tokens + len(chunk) > file_tokens:
                    yield buffer
                    buffer, buffered_tokens = [], 0
                # take() copies the doc_ids; a slice would keep the batch's texts in memory.
                buffer.append(
                    (doc_ids.take(np.arange(start, stop)), chunk, lengths[start:stop])
                )
                buffered_tokens += len(chunk)
    if buffer:
        yield buffer


def _read_files(
    batches: Iterable[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        file = TokenFile(folder_uri, entry["file"])
        for start, stop in split_by_size(np.diff(file.bounds), _DECODE_BATCH_SIZE):
            offsets = file.bounds[start : stop + 1]
            token_ids = file.ids.slice(int(offsets[0]), int(offsets[-1]))
            yield pa.record_batch(
                {
                    "doc_id": file.doc_ids[start:stop],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(token_ids, offsets - offsets[0]),
                }
            )


def _look_up_partition(
    batches: Iterable[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    current_name = file = None
    for batch in batches:
        for first, stop in pairwise(find_group_offsets(batch, ["start"]).tolist()):
            if current_name != (name := batch["file"][first].as_py()):
                current_name = name
                file = TokenFile(folder_uri, name)
            positions = batch["position"][first:stop].to_numpy()
            tokens = file.ids.take(positions - batch["start"][first].as_py())
            yield pa.record_batch(
                {"position": positions, "token": tokens.astype(np.int64)}
            )
