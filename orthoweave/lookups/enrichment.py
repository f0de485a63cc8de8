"""Test user gene lists for over-representation of essentiality bins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, explode, greatest, lit, when

from orthoweave.functions.numbers import hypergeometric_tail
from orthoweave.lookups.entries import read_list_entries, filter_by_species
from orthoweave.operators.joins import many_side, one_side, skew_join
from orthoweave.runtime.workspace import materialize
from orthoweave.sources import HUMAN, Origin, Sources
from orthoweave.sources.genes import human_gene_bins

MIN_P_VALUE = 1e-100


def list_bin_enrichment(spark: SparkSession, origin: Origin) -> DataFrame:
    """Compute enrichment statistics for each list of human accessions and each bin it overlaps.

    The gene universe is all genes in at least one bin. ``fold`` is the bin's fraction of the list
    divided by its fraction of the universe. ``p_value`` is the one-sided hypergeometric
    probability, without multiple testing correction.
    """
    sources = Sources(spark, origin)
    # A null bin code represents the whole universe, so the same join also yields list sizes.
    exploded_bin_code = explode(array_append("bin_codes", lit(None).cast("string")))
    accession_bins_df = materialize(
        human_gene_bins(sources)
        .select(col("hgnc_acc_id").alias("term"), exploded_bin_code.alias("bin_code"))
        .groupBy("term", "bin_code")
        .agg(count("*").alias("genes")),
        "bin-genes",
    )
    is_universe = col("bin_code").isNull()
    bin_sizes_df = accession_bins_df.groupBy("bin_code").agg(
        F.sum("genes").alias("bin_genes")
    )
    universe_size = accession_bins_df.filter(is_universe).agg(F.sum("genes")).scalar()

    terms_df = filter_by_species(read_list_entries(sources), HUMAN).select(
        "list_id", "term"
    )
    terms_side = many_side(terms_df.distinct(), "term", ["list_id"], like=terms_df)
    list_size = F.max(when(is_universe, col("hits"))).over(
        Window.partitionBy("list_id")
    )
    overlaps_df = (
        skew_join(terms_side, one_side(accession_bins_df, "term"), "inner")
        .groupBy("list_id", "bin_code")
        .agg(F.sum("genes").alias("hits"))
        .withColumn("list_genes", list_size)
    )
    overlaps_side = many_side(
        overlaps_df, "bin_code", ["list_id"], like=sources.plain("fusil")
    )
    count_columns = hits, list_genes, bin_genes, universe_genes = [
        col(name) for name in ("hits", "list_genes", "bin_genes", "universe_genes")
    ]
    return (
        skew_join(overlaps_side, one_side(bin_sizes_df, "bin_code"), "inner")
        .withColumn("universe_genes", universe_size)
        .select(
            "list_id",
            "bin_code",
            *count_columns,
            ((hits / list_genes) / (bin_genes / universe_genes)).alias("fold"),
            greatest(hypergeometric_tail(*count_columns), lit(MIN_P_VALUE)).alias(
                "p_value"
            ),
        )
    )
