"""Distributions of constraint and cell-effect scores for human genes.

Null, NaN and infinite values are ignored throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, explode, percentile_approx

from orthoweave.functions.numbers import finite
from orthoweave.operators.ordering import summarize_with_median
from orthoweave.sources import Origin, Sources
from orthoweave.sources.genes import human_gene_bins
from orthoweave.sources.registry import CONSTRAINT_SCORES

CELL_EFFECT_COLUMN = "mean_gene_effect"
BIN_SCORES = ("oe_lof_upper", "pli")

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def average_scores_by_gene(df: DataFrame, score_columns: Sequence[str]) -> DataFrame:
    """Average each score's finite values per ``human_gene_id``, or null if there are none."""
    means = [avg(finite(column)).alias(column) for column in score_columns]
    return df.groupBy("human_gene_id").agg(*means)


def scores_by_bin(spark: SparkSession, origin: Origin) -> DataFrame:
    """Compute the mean and exact median of three scores per essentiality bin.

    Each gene is counted once per bin.
    """
    sources = Sources(spark, origin)
    constraint_scores = average_scores_by_gene(sources.plain("gnomad_plof"), BIN_SCORES)
    effect_scores = average_scores_by_gene(
        sources.plain("achilles_gene_effect"), [CELL_EFFECT_COLUMN]
    )
    binned_scores = (
        human_gene_bins(sources)
        .join(constraint_scores, "human_gene_id", "left")
        .join(effect_scores, "human_gene_id", "left")
        .withColumn("bin_code", explode("bin_codes"))
        .unpivot(
            ["bin_code", "human_gene_id"],
            [*BIN_SCORES, CELL_EFFECT_COLUMN],
            "score",
            "value",
        )
        .filter(col("value").isNotNull())
    )
    summary = summarize_with_median(
        binned_scores, ["bin_code", "score"], "value", "human_gene_id"
    )
    return summary.toDF("bin_code", "score", "genes", "mean_value", "median_value")


def score_quantiles(spark: SparkSession, origin: Origin) -> DataFrame:
    """Estimate the nine deciles of every score in one pass, for setting score filter ranges."""
    sources = Sources(spark, origin)
    constraint_scores = sources.plain("gnomad_plof").unpivot(
        [], list(CONSTRAINT_SCORES), "score", "value"
    )
    effect_scores = sources.plain("achilles_gene_effect").unpivot(
        [], [CELL_EFFECT_COLUMN], "score", "value"
    )
    deciles = percentile_approx("value", [n / 10 for n in range(1, 10)], _RANK_ACCURACY)
    return (
        constraint_scores.unionByName(effect_scores)
        .filter(finite("value").isNotNull())
        .groupBy("score")
        .agg(count("*").alias("value_count"), deciles.alias("deciles"))
        .selectExpr("score", "value_count", "posexplode(deciles) AS (place, estimate)")
        .selectExpr("score", "place + 1 AS decile", "value_count", "estimate")
    )
