"""Build numeric model features from human gene evidence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asinh, avg, col, expr

from orthoweave.functions.numbers import finite
from orthoweave.operators.joins import many_side, one_side, skew_join
from orthoweave.sources import Sources

CONSTRAINT_FEATURES = ("log_oe_lof", "log_oe_lof_upper", "oe_lof", "oe_mis", "pli")
EVIDENCE_FEATURES = (*CONSTRAINT_FEATURES, "curated", "cell_effect")

# Scores above roughly this magnitude are compressed logarithmically, so a single outlier cannot
# dominate a linear model. Distinct scores still map to distinct feature values.
_TYPICAL_MAGNITUDE = 5.0
# The log transform becomes linear below this, so it is also defined for zero and negative ratios.
_SMALL_RATIO = 0.01


def build_human_gene_features(
    sources: Sources, with_cell_effect: bool = True
) -> DataFrame:
    """Average each feature per ``human_gene_id`` with any evidence; missing features are null.

    ``curated`` is 1 for a gene whose dosage sensitivity has been assessed, else 0.
    """
    evidence_df = sources.plain("gnomad_plof").select(
        "human_gene_id",
        _log_scale("oe_lof", _SMALL_RATIO).alias("log_oe_lof"),
        _log_scale("oe_lof_upper", _SMALL_RATIO).alias("log_oe_lof_upper"),
        *(
            _log_scale(name, _TYPICAL_MAGNITUDE).alias(name)
            for name in ("oe_lof", "oe_mis", "pli")
        ),
    )
    annotation_dfs = [
        sources.plain("clingen").selectExpr("human_gene_id", "1d AS curated")
    ]
    if with_cell_effect:
        cell_effect = _log_scale("mean_gene_effect", _TYPICAL_MAGNITUDE).alias(
            "cell_effect"
        )
        annotation_dfs.append(
            sources.plain("achilles_gene_effect").select("human_gene_id", cell_effect)
        )
    for annotation_df in annotation_dfs:
        evidence_df = evidence_df.unionByName(annotation_df, allowMissingColumns=True)
    means = [
        avg(name).alias(name) for name in evidence_df.columns if name != "human_gene_id"
    ]
    return evidence_df.groupBy("human_gene_id").agg(*means).fillna({"curated": 0.0})


def build_ortholog_features(sources: Sources) -> DataFrame:
    """Join every ortholog row to the features of its human gene."""
    orthologs_side = many_side(sources.plain("ortholog"), "human_gene_id", ["id"])
    return skew_join(
        orthologs_side, one_side(build_human_gene_features(sources), "human_gene_id")
    )


def build_feature_array(feature_names: Sequence[str]) -> Column:
    """Build an array of zero-imputed features followed by a missing-value indicator for each.

    The indicators let a linear model learn the effect of a missing value.
    """
    values = [f"coalesce(double({name}), 0d)" for name in feature_names]
    missing_indicators = [f"double({name} IS NULL)" for name in feature_names]
    return expr(f"array({', '.join(values + missing_indicators)})")


def _log_scale(column: str, scale: float) -> Column:
    """Apply an asinh transform: near-identity well below ``scale``, logarithmic well above it.

    Non-finite results become null.
    """
    return finite(asinh(col(column) / scale) * scale)
