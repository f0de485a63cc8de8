"""Resolve user-entered terms to genes, ignoring case and leading or trailing spaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from orthoweave.functions.numbers import coalesce_zero
from orthoweave.functions.text import fold_name, is_non_blank
from orthoweave.lookups.entries import (
    read_list_entries,
    filter_by_species,
    deduplicate_for_join,
    species_join_key,
)
from orthoweave.operators.columns import union_by_name
from orthoweave.operators.joins import one_side, skew_join
from orthoweave.operators.near_matches import join_within_one_edit
from orthoweave.runtime.workspace import materialize
from orthoweave.sources import Origin, Sources, Species
from orthoweave.sources.genes import (
    normalize_gene_names,
    union_per_species,
    gene_synonyms,
    genes,
)

# Name types in descending order of match priority.
MATCH_LEVELS = ("accession", "symbol", "synonym")


def resolve_terms(sources: Sources, entries_df: DataFrame) -> DataFrame:
    """Resolve each entry to one gene by accession, falling back to symbol and then synonym.

    ``matched_by`` is the first level that matches, or 'none', and ``gene_count`` is the number of
    genes matched at that level. ``gene_id`` is null unless exactly one gene matches.
    """
    name_index_df = (
        union_per_species(
            sources, lambda species: _get_names_by_level(sources, species)
        )
        .groupBy(species_join_key("name").alias("key"))
        .agg(coalesce(*map(_match_at, MATCH_LEVELS)).alias("match"))
    )
    keyed_df = entries_df.select(
        "entry_id", "list_id", species_join_key(fold_name("term")).alias("key")
    )
    return skew_join(
        deduplicate_for_join(keyed_df, "key"), one_side(name_index_df, "key")
    ).select(
        "entry_id",
        "list_id",
        coalesce("match.matched_by", lit("none")).alias("matched_by"),
        coalesce_zero("match.gene_count").alias("gene_count"),
        "match.gene_id",
    )


def list_term_resolution(spark: SparkSession, origin: Origin) -> DataFrame:
    """Resolve every list entry to one gene, or flag it as ambiguous or unknown."""
    sources = Sources(spark, origin)
    return resolve_terms(sources, read_list_entries(sources))


def list_resolution_summary(spark: SparkSession, origin: Origin) -> DataFrame:
    """Count each list's resolved, ambiguous and unknown entries, as a report for its submitter.

    ``by_synonym`` counts the entries resolved by synonym, the least reliable match level.
    """
    gene_count = col("gene_count")
    return (
        list_term_resolution(spark, origin)
        .groupBy("list_id")
        .agg(
            count("*").alias("lines"),
            count_if(gene_count == 1).alias("resolved"),
            count_if((gene_count == 1) & (col("matched_by") == "synonym")).alias(
                "by_synonym"
            ),
            count_if(gene_count > 1).alias("ambiguous"),
            count_if(gene_count == 0).alias("unknown"),
        )
    )


def list_term_suggestions(spark: SparkSession, origin: Origin) -> DataFrame:
    """Suggest all symbols at edit distance 1 from each term that is not a known symbol.

    ``entries`` counts the entries with the term and ``genes`` the genes with the suggested symbol.
    """
    sources = Sources(spark, origin)
    entries_df = read_list_entries(sources)

    def get_name_occurrences(species: Species) -> DataFrame:
        terms_df = (
            filter_by_species(entries_df, species)
            .filter(is_non_blank("term"))
            .select("entry_id", fold_name("term").alias("name"))
            .distinct()
        )
        symbols_df = normalize_gene_names(genes(sources, species), "symbol")
        return terms_df.selectExpr("name", "1 AS entries", "0 AS genes").unionByName(
            symbols_df.selectExpr("name", "0 AS entries", "1 AS genes")
        )

    vocabulary_df = materialize(
        union_per_species(sources, get_name_occurrences)
        .groupBy("species", "name")
        .agg(F.sum("entries").alias("entries"), F.sum("genes").alias("genes")),
        "vocabulary",
    )
    unmatched_df = vocabulary_df.filter("genes = 0").selectExpr(
        "species", "name AS term", "entries"
    )
    symbols_df = vocabulary_df.filter("genes > 0").selectExpr(
        "species", "name AS suggestion", "genes"
    )
    pairs_df = join_within_one_edit(
        unmatched_df, "term", symbols_df, "suggestion", within=["species"]
    )
    return pairs_df.select("species", "term", "suggestion", "entries", "genes")


def ambiguous_gene_names(spark: SparkSession, origin: Origin) -> DataFrame:
    """Find symbols and synonyms that are ambiguous because several genes of a species share them.

    Each row has the name's gene count, how many use it as their symbol, and the smallest gene ID.
    """
    sources = Sources(spark, origin)

    def get_gene_names(species: Species) -> DataFrame:
        symbols_df = normalize_gene_names(genes(sources, species), "symbol")
        synonyms_df = normalize_gene_names(gene_synonyms(sources, species), "synonym")
        return symbols_df.withColumn("is_symbol", lit(True)).unionByName(
            synonyms_df.withColumn("is_symbol", lit(False))
        )

    return (
        union_per_species(sources, get_gene_names)
        .groupBy("species", "name", "gene_id")
        .agg(bool_or("is_symbol").alias("is_symbol"))
        .groupBy("species", col("name").alias("gene_name"))
        .agg(
            count("*").alias("genes"),
            count_if("is_symbol").alias("symbol_genes"),
            F.min("gene_id").alias("first_gene_id"),
        )
        .filter(col("genes") > 1)
    )


def _get_names_by_level(sources: Sources, species: Species) -> DataFrame:
    """Return the distinct ``gene_id``, normalised ``name`` and ``level`` rows for a species."""
    genes_df = genes(sources, species)
    accessions_differ = ~fold_name("ensembl_gene_acc_id").eqNullSafe(
        fold_name("accession")
    )
    names_by_level = [
        ("accession", normalize_gene_names(genes_df, "accession")),
        (
            "accession",
            normalize_gene_names(
                genes_df.filter(accessions_differ), "ensembl_gene_acc_id"
            ),
        ),
        ("symbol", normalize_gene_names(genes_df, "symbol")),
        (
            "synonym",
            normalize_gene_names(gene_synonyms(sources, species), "synonym").distinct(),
        ),
    ]
    return union_by_name(
        df.withColumn("level", lit(level)) for level, df in names_by_level
    )


def _match_at(level: str) -> Column:
    """Aggregate the genes sharing a name into a match struct for ``level``; null if none match."""
    gene_id = when(col("level") == level, col("gene_id"))
    match = struct(
        lit(level).alias("matched_by"),
        count(gene_id).alias("gene_count"),
        when(count(gene_id) == 1, F.min(gene_id)).alias("gene_id"),
    )
    return when(count(gene_id) > 0, match)
