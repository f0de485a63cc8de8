"""Turn raw documents into packed training sequences: python corpus_pipeline.py TABLES OUTPUT.

Each stage takes the session, the previous stage's output, and the input table directory. Results
are checkpointed to Parquet, so losing an executor only recomputes tasks of the current stage.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse
from hashlib import sha256
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from orthoweave.llm.corpus import read_documents
from orthoweave.llm.host_quality import filter_by_quality
from orthoweave.llm.language_id import fit_language_model, filter_by_language
from orthoweave.llm.mixing import mix_documents, assign_cyclic_weights
from orthoweave.llm.packing import pack_documents
from orthoweave.llm.queries import SOURCE_WEIGHTS, with_piece_checksums
from orthoweave.llm.simhash import deduplicate_by_simhash
from orthoweave.runtime.session import build_session, estimate_input_bytes
from orthoweave.runtime.workspace import (
    ScratchTables,
    child_path,
    list_folder,
    is_committed,
    escape_glob_path,
    make_folder,
    resolve_output_folder,
    qualified_uri,
)

_INPUT_MARKER_PREFIX = "_input-"


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language clearly.

    The model is fitted on rows with a ``lang`` label and applied to all rows, labeled or not.
    """
    return filter_by_language(docs, fit_language_model(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and entire sources that mostly fail these rules."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return deduplicate_by_simhash(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. Upsampled rows are repeated."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the sequence pieces with their ids."""
    return with_piece_checksums(pack_documents(docs))


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to its own subfolder of ``output``, which defaults to a scratch folder.
    Rerunning with the same ``output`` resumes after the last committed stage, or fails if the
    input path or size has changed. A stage's intermediate tables are removed as soon as its output
    is written. An empty corpus returns no rows.
    """
    output = resolve_output_folder(spark, output, "corpus")
    docs = read_documents(spark, sf_dir)
    _mark_output_for_corpus(
        spark, output, f"{qualified_uri(spark, sf_dir)} {estimate_input_bytes(docs)}"
    )
    folders = [_resolve_stage_folder(spark, output, name) for name, _ in STAGES]
    num_completed = max(
        (n for n, folder in enumerate(folders, 1) if is_committed(spark, folder)),
        default=0,
    )
    if num_completed:
        docs = spark.read.parquet(escape_glob_path(folders[num_completed - 1]))
    for (_, stage), folder in zip(
        STAGES[num_completed:], folders[num_completed:], strict=True
    ):
        with ScratchTables():
            stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(escape_glob_path(folder))
    return docs


def _mark_output_for_corpus(spark: SparkSession, output: str, corpus_id: str) -> None:
    """Write an input marker to ``output`` so a different corpus cannot reuse its checkpoints."""
    marker = _INPUT_MARKER_PREFIX + sha256(corpus_id.encode()).hexdigest()[:16]
    if any(
        name.startswith(_INPUT_MARKER_PREFIX) and name != marker
        for name in list_folder(spark, output)
    ):
        raise FileExistsError(f"{output} holds the stages of other documents")
    make_folder(spark, child_path(output, marker))


def _resolve_stage_folder(spark: SparkSession, output: str, stage: str) -> str:
    """Return the stage's committed folder or an unused path, skipping incomplete attempts."""
    existing_names = list_folder(spark, output)
    for attempt in count(1):
        name = stage if attempt == 1 else f"{stage}-{attempt}"
        if name not in existing_names or is_committed(spark, child_path(output, name)):
            return child_path(output, name)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder to write every stage's result to")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
