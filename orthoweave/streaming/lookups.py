"""Resolve and count lookups from a stream of list entries, handling late and duplicate entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from orthoweave.functions.numbers import coalesce_zero, utc_date
from orthoweave.functions.text import fold_name, is_non_blank
from orthoweave.lookups.entries import species_join_key
from orthoweave.operators.joins import many_side, one_side, skew_join
from orthoweave.runtime.workspace import materialize, resolve_output_folder
from orthoweave.sinks.batch_table import BatchTable, sum_by_key
from orthoweave.sources import ExtractFolder, Sources, Species
from orthoweave.sources.genes import union_per_species, ortholog_gene_pairs, genes
from orthoweave.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    run_stream,
)

_LOOKUP_RESULT_SCHEMA = (
    "entry_id bigint, list_id bigint, gene_count bigint, gene_id bigint, symbol string, "
    "partner_genes bigint"
)
_DAILY_KEY = ("lookup_day", "species", "term")
_DAILY_SCHEMA = (
    "lookup_day date, species string, term string, entries bigint, lists bigint"
)


def stream_accession_lookup(
    spark: SparkSession,
    folder: str,
    state_folder: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Look up each entry once by accession, returning the match count and the gene if it is unique.

    ``partner_genes`` counts that gene's orthologs in the other species.
    """
    lookup = one_side(
        materialize(_build_accession_lookup(Sources(spark, folder)), "answers"), "key"
    )
    entries = ExtractFolder(folder).stream(
        spark, "gene_list_entry", trigger.files_per_batch
    )
    keyed_entries = entries.select(
        "entry_id", "list_id", species_join_key("term").alias("key")
    )

    def resolve_accessions(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        joined = skew_join(many_side(batch_df, "key", ["entry_id"]), lookup)
        return joined.withColumn("gene_count", coalesce_zero("gene_count")).drop("key")

    path = resolve_output_folder(spark, state_folder, "answer-stream")
    run_stream(
        deduplicate_stream(keyed_entries),
        _open_results_table(spark, path),
        resolve_accessions,
        trigger,
        cache_batches=True,
    )
    return current_accession_answers(spark, path)


def current_accession_answers(spark: SparkSession, state_folder: str) -> DataFrame:
    """Read the table maintained by :func:`stream_accession_lookup`."""
    return _open_results_table(spark, state_folder).read()


def stream_daily_lookup_counts(
    spark: SparkSession,
    folder: str,
    state_folder: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count the distinct entries and lists that look up each term, by UTC submission date.

    Each entry is unpivoted into two rows, one for its entry ID and one for its list ID, and each
    row is counted on its first occurrence. A late entry still counts toward its submission date.
    """
    entries = ExtractFolder(folder).stream(
        spark, "gene_list_entry", trigger.files_per_batch
    )
    unpivoted = (
        entries.filter(is_non_blank("term"))
        .withColumns(
            {"lookup_day": utc_date("submitted_at"), "term": fold_name("term")}
        )
        .selectExpr(
            *_DAILY_KEY, "stack(2, false, entry_id, true, list_id) AS (is_list, id)"
        )
    )

    def compute_increments(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        return batch_df.groupBy(*_DAILY_KEY).agg(
            count_if(~col("is_list")).alias("entries"),
            count_if("is_list").alias("lists"),
        )

    path = resolve_output_folder(spark, state_folder, "count-stream")
    run_stream(
        deduplicate_stream(unpivoted),
        _open_daily_counts_table(spark, path),
        compute_increments,
        trigger,
    )
    return current_daily_lookup_counts(spark, path)


def current_daily_lookup_counts(spark: SparkSession, state_folder: str) -> DataFrame:
    """Read the table maintained by :func:`stream_daily_lookup_counts`."""
    return _open_daily_counts_table(spark, state_folder).read()


def _open_results_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, _LOOKUP_RESULT_SCHEMA)


def _open_daily_counts_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, _DAILY_SCHEMA, sum_by_key(*_DAILY_KEY))


def _build_accession_lookup(sources: Sources) -> DataFrame:
    pairs = ortholog_gene_pairs(sources).rows

    def join_ortholog_counts(species: Species) -> DataFrame:
        ortholog_counts = pairs.groupBy(col(species.gene_key).alias("gene_id")).count()
        return genes(sources, species).join(ortholog_counts, "gene_id", "left")

    gene_struct = struct(
        "gene_id", "symbol", coalesce_zero("count").alias("partner_genes")
    )
    return (
        union_per_species(sources, join_ortholog_counts)
        .filter(col("accession").isNotNull())
        .groupBy(species_join_key("accession").alias("key"))
        .agg(
            count("*").alias("gene_count"),
            when(count("*") == 1, F.min(gene_struct)).alias("gene"),
        )
        .select("key", "gene_count", "gene.*")
    )
