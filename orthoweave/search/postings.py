"""An inverted index of gene names for full-text search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, count, explode, lower

from orthoweave.functions.lists import names_where
from orthoweave.functions.text import raw_words
from orthoweave.operators.columns import union_by_name
from orthoweave.operators.groups import with_group_aggregates
from orthoweave.sources import Origin, Sources, Species
from orthoweave.sources.genes import union_per_species, gene_synonyms, genes

_FIELD_BITS = {"name": 1, "symbol": 2, "synonym": 4}


def build_gene_postings(sources: Sources) -> DataFrame:
    """Build one posting per ``species``, ``word`` and ``gene_id``, with the matching ``fields``."""

    def union_text_fields(species: Species) -> DataFrame:
        genes_df = genes(sources, species)
        synonyms_df = gene_synonyms(sources, species)
        return union_by_name(
            (synonyms_df if field == "synonym" else genes_df).selectExpr(
                "gene_id", f"{field} AS text", f"{bit} AS field"
            )
            for field, bit in _FIELD_BITS.items()
        )

    field_conditions = {
        field: col("fields").bitwiseAND(bit) > 0 for field, bit in _FIELD_BITS.items()
    }
    return (
        union_per_species(sources, union_text_fields)
        .withColumn("word", explode(raw_words("text")))
        .groupBy("species", lower("word").alias("word"), "gene_id")
        .agg(bit_or("field").alias("fields"))
        .withColumn("fields", names_where(field_conditions))
    )


def gene_name_postings(spark: SparkSession, origin: Origin) -> DataFrame:
    """Build an inverted index of gene symbols, names and synonyms for both species.

    ``word_genes`` is the document frequency: the number of genes in the species with that word.
    Postings stay one row per gene because common words match too many genes to fit in an array.
    """
    postings = build_gene_postings(Sources(spark, origin))
    return with_group_aggregates(postings, ["species", "word"], word_genes=count("*"))
