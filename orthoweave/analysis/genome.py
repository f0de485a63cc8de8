"""Gene overlap and synteny reports based on mouse genomic coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from orthoweave.operators.intervals import find_overlapping_pairs
from orthoweave.operators.joins import many_side, one_side, skew_join
from orthoweave.operators.ordering import find_consecutive_runs
from orthoweave.sources import Origin, Sources

# Captures the chromosome before the arm (p or q) in a location such as 07q21.3 or Xp11.
_CHROMOSOME_PATTERN = r"^([0-9]+|X|Y)[pq]"


def overlapping_genes(spark: SparkSession, origin: Origin) -> DataFrame:
    """Find pairs of overlapping mouse genes, where knocking out one may also disrupt the other.

    ``nested`` is true when one gene fully contains the other. Genes with missing or invalid
    coordinates are excluded.
    """
    intervals = (
        Sources(spark, origin)
        .plain("mouse_gene")
        .selectExpr("id", "mgi_chromosome", "mgi_start AS start", "mgi_stop AS stop")
    )
    return find_overlapping_pairs(
        intervals, "id", "mgi_chromosome", "start", "stop"
    ).selectExpr(
        "least(id_a, id_b) AS gene_id_a",
        "greatest(id_a, id_b) AS gene_id_b",
        "mgi_chromosome_a AS mgi_chromosome",
        "least(stop_a, stop_b) - start_b + 1 AS overlap_bases",
        "stop_b <= stop_a OR start_a = start_b AS nested",
    )


def synteny_runs(spark: SparkSession, origin: Origin) -> DataFrame:
    """Find runs of consecutive mouse genes whose orthologs are on the same human chromosome.

    Genes that map to zero or multiple human chromosomes are skipped and do not break a run.
    """
    sources = Sources(spark, origin)
    # A group has exactly one distinct chromosome if and only if its min equals its max.
    chromosomes = (
        sources.plain("hgnc_gene")
        .withColumn("name", regexp_extract("location_sortable", _CHROMOSOME_PATTERN, 1))
        .filter(col("name") != "")
        .groupBy("human_gene_id")
        .agg(F.min("name").alias("least"), F.max("name").alias("greatest"))
    )
    calls = many_side(sources.plain("ortholog"), "human_gene_id", ["id"])
    mapped_genes = (
        skew_join(calls, one_side(chromosomes, "human_gene_id"), "inner")
        .groupBy(col("mouse_gene_id").alias("id"))
        .agg(
            F.min("least").alias("human_chromosome"),
            F.max("greatest").alias("greatest"),
        )
        .filter("human_chromosome = greatest")
    )
    positions = (
        sources.plain("mouse_gene").select("id", "mgi_chromosome", "mgi_start").dropna()
    )
    runs = find_consecutive_runs(
        positions.join(mapped_genes, "id"),
        "mgi_chromosome",
        "mgi_start",
        "id",
        "human_chromosome",
    )
    return runs.withColumnsRenamed(
        {"first": "first_start", "last": "last_start", "size": "genes"}
    )
