"""Corpus readers and column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    regexp_replace,
    shiftrightunsigned,
    split,
    struct,
    xxhash64,
)

from orthoweave.runtime.session import estimate_input_bytes
from orthoweave.runtime.workspace import child_path, escape_glob_path

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Characters left over from markup, tables and formatting in extracted text.
SYMBOL_PATTERN = r"[#*$%&|<>]"

_SMALL_CORPUS_BYTES = 64 * 2**20
_MIN_TASK_BYTES = 2**19


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(escape_glob_path(child_path(folder, f"{name}.parquet")))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus in ``folder``, repartitioning for parallelism if it is a few small files."""
    docs = read_table(spark, folder, "documents")
    input_bytes = estimate_input_bytes(docs)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, input_bytes // _MIN_TASK_BYTES
    )
    if input_bytes <= _SMALL_CORPUS_BYTES and len(docs.inputFiles()) < num_partitions:
        return docs.repartition(num_partitions, "doc_id")
    return docs


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Return a null-safe join key that distinguishes documents even with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("digest"))


def deterministic_uniform(seed: int | str, *cols: Column | str) -> Column:
    """Hash ``cols`` to a uniform value strictly between 0 and 1 that is stable across retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *cols), 12) + 0.5) / 2**52


def symbol_count(text: Column) -> Column:
    """Count the characters in ``text`` that match ``SYMBOL_PATTERN``."""
    return octet_length(text) - octet_length(
        regexp_replace(text, f"{SYMBOL_PATTERN}+", "")
    )


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant, non-empty long array that is a single literal in the plan at any length."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
