"""Incrementally maintain viability results per allele."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from orthoweave.functions.lists import collect_sorted_set
from orthoweave.operators.joins import many_side, one_side, skew_join
from orthoweave.runtime.workspace import resolve_output_folder
from orthoweave.sinks.batch_table import VERSION_COLUMN, BatchTable, upsert_by_key
from orthoweave.sources import ExtractFolder
from orthoweave.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_ALLELE_KEY = ("mouse_gene_id", "allele_accession_id")
_SCHEMA = (
    "mouse_gene_id bigint, allele_accession_id string, gene_symbol string, "
    f"categories array<string>, tests bigint, {VERSION_COLUMN} bigint"
)


def stream_allele_categories(
    spark: SparkSession,
    folder: str,
    state_folder: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each allele's set of adult viability categories and its test count as tests arrive.

    Alleles of unknown genes are dropped. Each batch upserts only the alleles it contains tests for.
    """
    extracts = ExtractFolder(folder)
    genes = extracts.table(spark, "mouse_gene").selectExpr(
        "id AS mouse_gene_id", "symbol AS gene_symbol"
    )
    allele_results = (
        extracts.stream(spark, "viability", trigger.files_per_batch)
        .filter(
            "stage = 'adult' AND mouse_gene_id IS NOT NULL AND allele_accession_id IS NOT NULL"
        )
        .groupBy(*_ALLELE_KEY)
        .agg(
            collect_sorted_set("category").alias("categories"),
            count("*").alias("tests"),
        )
    )

    def add_gene_symbols(batch_df: DataFrame, batch_id: int) -> DataFrame:
        alleles = many_side(batch_df, "mouse_gene_id", ["allele_accession_id"])
        joined = skew_join(alleles, one_side(genes, "mouse_gene_id"), "inner")
        return joined.withColumn(VERSION_COLUMN, lit(batch_id).cast("long"))

    path = resolve_output_folder(spark, state_folder, "allele-stream")
    run_stream(
        allele_results,
        _open_table(spark, path),
        add_gene_symbols,
        trigger,
        cache_batches=True,
    )
    return current_allele_categories(spark, path)


def current_allele_categories(spark: SparkSession, state_folder: str) -> DataFrame:
    """Read the table maintained by :func:`stream_allele_categories`."""
    return _open_table(spark, state_folder).read().drop(VERSION_COLUMN)


def _open_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, _SCHEMA, upsert_by_key(*_ALLELE_KEY))
