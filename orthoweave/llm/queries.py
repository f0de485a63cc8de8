"""End-to-end queries that run each operator on a folder of tables and return auditable results.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic)
and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, log1p, lower, lpad, octet_length

from orthoweave.llm import pseudo_likelihood, toxicity
from orthoweave.llm.corpus import read_documents, read_table, text_or_empty
from orthoweave.llm.embedding_dedup import find_embedding_duplicates
from orthoweave.llm.host_quality import evaluate_documents
from orthoweave.llm.language_id import fit_language_model
from orthoweave.llm.mixing import plan_mix, assign_cyclic_weights
from orthoweave.llm.packing import pack_documents, explode_pieces
from orthoweave.llm.sharding import ShardSettings, assign_shards
from orthoweave.llm.simhash import find_simhash_duplicates
from orthoweave.llm.token_store import read_token_store, write_token_store
from orthoweave.runtime.workspace import resolve_output_folder

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents and return each piece's position and the checksum of its token ids."""
    return with_piece_checksums(pack_documents(read_documents(spark, folder))).drop(
        "ids"
    )


def with_piece_checksums(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token ids and their checksum."""
    return explode_pieces(sequences).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step",
        "rank",
        "ids",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, excluding the ``held_out`` third from training."""
    docs = read_documents(spark, folder)
    held_out = _in_fold(1, folds=3)
    prediction = fit_language_model(docs.filter(~held_out)).predict("text")
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predicted.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def pseudo_likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a masked model trained on the full corpus."""
    docs = read_documents(spark, folder)
    return pseudo_likelihood.score_documents(
        docs, pseudo_likelihood.fit_masked_model(docs)
    )


def stored_tokens(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, then read it back and summarize each document."""
    store_path = resolve_output_folder(spark, store_path, "token-store")
    write_token_store(read_table(spark, folder, "documents"), store_path)
    stored = read_token_store(spark, store_path)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate component."""
    components = find_simhash_duplicates(read_documents(spark, folder))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count and component."""
    return find_embedding_duplicates(read_table(spark, folder, "embeddings"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and filter decision, using its source as the host."""
    return evaluate_documents(read_documents(spark, folder)).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "shrunk_rate",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document under the default source weights."""
    weights = assign_cyclic_weights(
        read_table(spark, folder, "documents"), SOURCE_WEIGHTS
    )
    plan = plan_mix(read_documents(spark, folder), weights)
    return plan.select("doc.doc_id", "size", "source_size", "target", "taken", "copies")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, excluding the ``held_out`` quarter from training.

    ``predicted`` uses a global threshold, and ``flagged`` uses a per-language threshold.
    """
    held_out = _in_fold(2, folds=4)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    model = toxicity.fit_toxicity_model(read_table(spark, folder, "documents"), labels)
    return toxicity.score_documents(read_documents(spark, folder), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, clustering by language, source and length.

    ``law`` is ``'bytes'`` because shards are balanced by byte size. Adding shards requires a full
    reshard, so ``grown_shard`` is always null.
    """
    log_length = log1p(octet_length(text_or_empty()))
    passthrough_cols = [
        "doc_id",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    ]
    docs = read_table(spark, folder, "documents")
    assignments = assign_shards(
        docs, ["lang", "source", log_length], ShardSettings(SHARDS), passthrough_cols
    )
    return assignments.selectExpr(
        "doc.doc_id",
        "size",
        "doc.text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(null) AS grown_shard",
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
