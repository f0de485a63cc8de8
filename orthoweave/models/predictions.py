"""Predict knockout outcomes, essentiality bins and cell effects from human gene evidence.

Labelled rows get out-of-fold predictions, so the output itself can be used to estimate how reliable
the predictions for unlabelled rows are.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    max_by,
    nullif,
)

from orthoweave.analysis.scores import CELL_EFFECT_COLUMN, average_scores_by_gene
from orthoweave.analysis.viability import VIABILITY_CATEGORIES
from orthoweave.models.cross_fit import cross_fit
from orthoweave.models.features import (
    CONSTRAINT_FEATURES,
    EVIDENCE_FEATURES,
    build_ortholog_features,
    build_human_gene_features,
)
from orthoweave.sources import HUMAN, MOUSE, Origin, Sources
from orthoweave.sources.genes import gene_ids

# Lethality scores are ranked across folds, so the models should share most of their training data.
RANKING_FOLDS = 5

_logistic = partial(LogisticRegression, regParam=0.005, maxIter=20, tol=1e-3)
_ridge = partial(LinearRegression, regParam=0.001, solver="normal")


def lethality_prediction(spark: SparkSession, origin: Origin) -> DataFrame:
    """Predict the probability that each mouse gene's knockout is lethal, to prioritise tests.

    ``label`` indicates whether most of the gene's classified adult tests were lethal, and is null
    if it has none. The model is a logistic regression on evidence features averaged over the gene's
    human orthologs.
    """
    sources = Sources(spark, origin)
    labels = (
        sources.plain("combined_adult_viability")
        .filter(col("category").isin(*VIABILITY_CATEGORIES))
        .groupBy("mouse_gene_id")
        .agg((count_if(col("category") == "lethal") * 2 > count("*")).alias("label"))
    )
    evidence = (
        build_ortholog_features(sources)
        .groupBy("mouse_gene_id")
        .agg(*(avg(name).alias(name) for name in EVIDENCE_FEATURES))
    )
    genes = (
        gene_ids(sources, MOUSE)
        .rows.join(labels, "mouse_gene_id", "left")
        .join(evidence, "mouse_gene_id", "left")
    )
    scored = cross_fit(
        genes,
        row_id="mouse_gene_id",
        features=EVIDENCE_FEATURES,
        target=col("label"),
        estimator=partial(_logistic, family="binomial"),
        prediction=vector_to_array("probability")[1],
        fallback=lit(0.5),
        folds=RANKING_FOLDS,
    )
    return scored.selectExpr("mouse_gene_id", "label", "predicted AS lethal_score")


def bin_prediction(spark: SparkSession, origin: Origin) -> DataFrame:
    """Predict the most likely essentiality bin for every ortholog, including unlabelled ones.

    ``label`` is the code of the ortholog's latest bin, or null if it has none. The model is a
    multinomial logistic regression on its human gene's evidence, with one class per observed label.
    """
    sources = Sources(spark, origin)
    labels = (
        sources.plain("fusil")
        .filter(col("bin_code").isNotNull())
        .groupBy("ortholog_id")
        .agg(max_by("bin_code", "id").alias("label"))
    )
    evidence = build_ortholog_features(sources).selectExpr(
        "id AS ortholog_id", *EVIDENCE_FEATURES
    )
    ortholog_ids = sources.plain("ortholog").selectExpr("id AS ortholog_id")
    classes = (
        labels.join(ortholog_ids, "ortholog_id").select("label").distinct().collect()
    )
    bin_codes = lit(sorted(row.label for row in classes)).cast("array<string>")
    scored = cross_fit(
        evidence.join(labels, "ortholog_id", "left"),
        row_id="ortholog_id",
        features=EVIDENCE_FEATURES,
        target=nullif(array_position(bin_codes, col("label")), lit(0)) - 1,
        estimator=_logistic,
        prediction=get(bin_codes, col("prediction").cast("int")),
        fallback=lit(None).cast("string"),
    )
    return scored.selectExpr("ortholog_id", "label", "predicted AS predicted_code")


def gene_effect_imputation(spark: SparkSession, origin: Origin) -> DataFrame:
    """Predict the cell-effect score of every human gene, to impute it for unscreened genes.

    ``observed_effect`` is the mean of the gene's finite scores. The model is a ridge regression on
    its constraint scores and on whether it is clinically curated.
    """
    sources = Sources(spark, origin)
    observed = average_scores_by_gene(
        sources.plain("achilles_gene_effect"), [CELL_EFFECT_COLUMN]
    )
    genes = (
        gene_ids(sources, HUMAN)
        .rows.join(observed, "human_gene_id", "left")
        .join(
            build_human_gene_features(sources, with_cell_effect=False),
            "human_gene_id",
            "left",
        )
    )
    scored = cross_fit(
        genes,
        row_id="human_gene_id",
        features=(*CONSTRAINT_FEATURES, "curated"),
        target=col(CELL_EFFECT_COLUMN),
        estimator=_ridge,
        prediction=col("prediction"),
        fallback=lit(0.0),
    )
    return scored.selectExpr(
        "human_gene_id",
        f"{CELL_EFFECT_COLUMN} AS observed_effect",
        "predicted AS predicted_effect",
    )
