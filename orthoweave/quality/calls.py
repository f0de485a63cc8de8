"""Data quality checks for ortholog calls."""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, lit, size, when

from orthoweave.functions.lists import names_where
from orthoweave.functions.numbers import at_least_one, coalesce_zero
from orthoweave.functions.text import comma_items
from orthoweave.operators.columns import union_by_name
from orthoweave.operators.groups import with_group_aggregates
from orthoweave.operators.joins import one_side
from orthoweave.operators.star import StarJoin
from orthoweave.quality.coverage import count_rows_per_human_gene
from orthoweave.runtime.threads import run_concurrently
from orthoweave.runtime.workspace import materialize, resolve_output_folder
from orthoweave.sinks.folders import publish_all
from orthoweave.sources import MOUSE, SPECIES, Origin, Sources, Species
from orthoweave.sources.genes import gene_ids
from orthoweave.sources.registry import HUMAN_EVIDENCE_SOURCES

VALID_FOLDER = "ortholog_valid"
QUARANTINE_FOLDER = "ortholog_quarantine"


def validate_ortholog_calls(sources: Sources) -> DataFrame:
    """Return every ortholog row with an added ``problems`` array of failed checks.

    'no_mouse_gene' and 'no_human_gene': the gene id is null or unknown. 'repeated_pair': the gene
    pair duplicates that of a row with a smaller id. 'bad_support_count': the count differs from the
    number of distinct methods in ``support``.
    """
    calls = sources.plain("ortholog")
    keyed_df = calls.withColumn(
        "pair", concat("mouse_gene_id", lit(" "), "human_gene_id")
    )
    duplicate_pairs = (
        keyed_df.groupBy("pair")
        .agg(F.min("id").alias("first_id"), count("*").alias("calls"))
        .filter(col("calls") > 1)
    )
    joined = StarJoin.around(keyed_df, "id").attach(
        "pair", one_side(duplicate_pairs, "pair")
    )
    for species in SPECIES:
        joined = joined.attach(
            species.gene_key, gene_ids(sources, species, species.name)
        )
    problems = names_where(
        {
            "no_mouse_gene": col("mouse").isNull(),
            "no_human_gene": col("human").isNull(),
            "repeated_pair": col("first_id") < col("id"),
            "bad_support_count": ~col("support_count").eqNullSafe(
                size(comma_items("support"))
            ),
        }
    )
    return joined.rows.select(*calls.columns, problems.alias("problems"))


def ortholog_validation(
    spark: SparkSession, origin: Origin, output_root: str | None = None
) -> DataFrame:
    """Split ortholog calls into a valid table and a quarantine table that lists failed checks.

    Overwrites both output folders. Returns each call's validation result from the published tables.
    """
    validated_df = materialize(
        validate_ortholog_calls(Sources(spark, origin)), "checked-calls"
    )
    is_valid = size("problems") == 0
    tables = publish_all(
        spark,
        {
            VALID_FOLDER: validated_df.filter(is_valid).drop("problems"),
            QUARANTINE_FOLDER: validated_df.filter(~is_valid),
        },
        resolve_output_folder(spark, output_root, "validation"),
    )
    valid_df = tables[VALID_FOLDER].withColumn(
        "problems", array().cast("array<string>")
    )
    return valid_df.unionByName(tables[QUARANTINE_FOLDER]).select(
        col("id").alias("ortholog_id"), is_valid.alias("valid"), "problems"
    )


def stale_best_match_flags(spark: SparkSession, origin: Origin) -> DataFrame:
    """Find upstream best-match flags that are inconsistent with the current support counts.

    Each flag is checked across the calls of its source gene. ``problem`` is 'outranked' if the flag
    is 'max' but another call has more support, and 'unflagged' if the call has the most support but
    neither it nor any tied call is flagged 'max'. Calls with a null source gene or support count
    are ignored.
    """
    calls = Sources(spark, origin).plain("ortholog")

    def find_stale_flags(species: Species) -> DataFrame:
        flag_col = f"is_max_{species.name}_to_{species.other.name}"
        species_calls = calls.dropna(subset=[species.gene_key, "support_count"]).select(
            col("id").alias("ortholog_id"),
            col(species.gene_key).alias("gene_id"),
            "support_count",
            col(flag_col).eqNullSafe("max").alias("flagged"),
        )
        support = col("support_count")
        max_support = col("best_support")
        is_flagged = col("flagged")
        problem = when(is_flagged & (support < max_support), "outranked").when(
            (support == max_support) & ~max_support.eqNullSafe(col("best_flagged")),
            "unflagged",
        )
        return with_group_aggregates(
            species_calls,
            ["gene_id"],
            best_support=F.max(support),
            best_flagged=F.max(when(is_flagged, support)),
        ).select(
            "ortholog_id",
            lit(flag_col).alias("flag"),
            problem.alias("problem"),
            "gene_id",
            "support_count",
            "best_support",
        )

    return union_by_name(run_concurrently(spark, find_stale_flags, SPECIES)).filter(
        col("problem").isNotNull()
    )


def record_fanout_forecast(spark: SparkSession, origin: Origin) -> DataFrame:
    """Compute the number of wide records per ortholog and the fan-out from each join.

    Only counts are joined, so this is cheap even when the full build would cause a row explosion.
    """
    sources = Sources(spark, origin)
    bin_counts = (
        sources.plain("fusil").groupBy("ortholog_id").agg(count("*").alias("bin_rows"))
    )
    allele_counts = (
        sources.plain("combined_adult_viability")
        .select("mouse_gene_id", "allele_accession_id", "allele_symbol")
        .distinct()
        .groupBy("mouse_gene_id")
        .count()
    )
    mouse_fanout = (
        gene_ids(sources, MOUSE)
        .rows.join(allele_counts, "mouse_gene_id", "left")
        .select("mouse_gene_id", at_least_one("count").alias("mouse_rows"))
    )
    human_fanout = count_rows_per_human_gene(sources, HUMAN_EVIDENCE_SOURCES).select(
        "human_gene_id",
        reduce(mul, map(at_least_one, HUMAN_EVIDENCE_SOURCES)).alias("human_rows"),
    )
    factors = ("bin_rows", "mouse_rows", "human_rows")
    return (
        sources.star("ortholog")
        .attach("o_id", one_side(bin_counts, "ortholog_id"))
        .attach("o_mouse_gene_id", one_side(mouse_fanout, "mouse_gene_id"))
        .attach("o_human_gene_id", one_side(human_fanout, "human_gene_id"))
        .rows.select(
            col("o_id").alias("ortholog_id"),
            *(coalesce_zero(factor).alias(factor) for factor in factors),
            reduce(mul, map(at_least_one, factors)).alias("record_rows"),
        )
    )
