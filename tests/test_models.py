"""Evaluate the models on held-out labels."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import col, lit

from orthoweave.models import sql
from orthoweave.models.clusters import PROFILE_FEATURES, constraint_clusters
from orthoweave.models.cross_fit import cross_fit
from orthoweave.models.predictions import (
    bin_prediction,
    gene_effect_imputation,
    lethality_prediction,
)
from tests.comparison import assert_matches_sql, run_query
from tests.tables import records_with_ids, records, write_extracts


def test_lethality_prediction_meets_auc_threshold(spark, sample_extracts):
    genes = lethality_prediction(spark, sample_extracts).dropna().toPandas()
    n_lethal = genes.label.sum()
    n_viable = (~genes.label).sum()
    u_statistic = (
        genes.lethal_score.rank()[genes.label].sum() - n_lethal * (n_lethal + 1) / 2
    )
    assert u_statistic / (n_lethal * n_viable) >= 0.75


def test_bin_prediction_beats_majority_class_baseline(spark, sample_extracts):
    predictions = (
        bin_prediction(spark, sample_extracts).dropna(subset="label").toPandas()
    )
    baseline_accuracy = predictions.label.value_counts(normalize=True).max()
    assert (
        predictions.label == predictions.predicted_code
    ).mean() >= baseline_accuracy + 0.03


def test_effect_imputation_beats_mean_baseline(spark, sample_extracts):
    genes = gene_effect_imputation(spark, sample_extracts).dropna().toPandas()
    rmse = np.sqrt(((genes.observed_effect - genes.predicted_effect) ** 2).mean())
    assert rmse <= 0.9 * genes.observed_effect.std(ddof=0)


def test_bin_prediction_predicts_rarest_of_many_classes(spark, tmp_path):
    codes = [*(f"code {n % 32}" for n in range(32 * 30)), *["rare"] * 29]
    scores = [(n, float(code == "rare")) for n, code in enumerate(codes)]
    folder = write_extracts(
        tmp_path,
        ortholog=records_with_ids("human_gene_id", [(n,) for n in range(len(codes))]),
        fusil=records_with_ids("ortholog_id bin_code", enumerate(codes)),
        gnomad_plof=records_with_ids("human_gene_id pli", scores),
    )
    rare_rows = bin_prediction(spark, folder).where("predicted_code = 'rare'").collect()
    assert [row.label for row in rare_rows] == ["rare"] * 29


def test_effect_imputation_recovers_large_effects_from_large_scores(spark, tmp_path):
    ratios = np.linspace(6, 10, 60).tolist()
    effects = [("achilles_gene_effect", n, -ratio) for n, ratio in enumerate(ratios)]
    folder = write_extracts(
        tmp_path,
        human_gene=[{"id": gene_id} for gene_id in range(60)],
        gnomad_plof=records_with_ids("human_gene_id oe_mis", enumerate(ratios)),
        human_annotation=records_with_ids(
            "provider human_gene_id mean_gene_effect", effects
        ),
    )
    genes = gene_effect_imputation(spark, folder).toPandas()
    assert np.allclose(genes.predicted_effect, genes.observed_effect, atol=0.2)


@pytest.fixture(scope="module")
def one_label_extracts(tmp_path_factory):
    genes = [{"id": gene_id} for gene_id in range(6)]
    return write_extracts(
        tmp_path_factory.mktemp("one-label"),
        mouse_gene=genes,
        human_gene=genes,
        ortholog=genes,
        viability=records("id stage mouse_gene_id category", (1, "adult", 1, "lethal")),
        fusil=records("id ortholog_id bin_code", (1, 1, "CL"), (2, 2, "CL")),
        human_annotation=records(
            "id provider human_gene_id mean_gene_effect",
            (1, "achilles_gene_effect", 1, -1.0),
        ),
    )


@pytest.mark.parametrize(
    "tables", ["odd_extracts", "one_label_extracts", "empty_extracts"]
)
@pytest.mark.parametrize(
    ("job", "labels", "is_sound"),
    [
        (lethality_prediction, sql.LETHALITY_LABELS, "lethal_score BETWEEN 0 AND 1"),
        (
            bin_prediction,
            sql.BIN_LABELS,
            "predicted_code IN ('CL', 'DL', 'VN', 'cl', '')",
        ),
        (gene_effect_imputation, sql.OBSERVED_EFFECTS, "abs(predicted_effect) < 100"),
    ],
    ids=["lethality", "bin", "effect"],
)
def test_every_row_has_label_and_valid_prediction(
    spark, request, tables, job, labels, is_sound
):
    folder = request.getfixturevalue(tables)
    result = job(spark, folder)
    assert_matches_sql(result.select(result.columns[:2]), folder, labels)
    assert result.where(f"({is_sound}) IS NOT TRUE").isEmpty()


def test_cross_fit_prevents_label_leakage(spark):
    # A tree trained on the single outlier would isolate it and predict its label exactly.
    examples = spark.range(24).selectExpr("id", "if(id = 23, 1000d, 0d) AS label")
    make_tree = partial(DecisionTreeRegressor, maxDepth=2)
    label = col("label")
    prediction = col("prediction")
    scored = cross_fit(
        examples, "id", ["id"], label, make_tree, prediction, fallback=lit(-1.0)
    )
    assert scored.where("id = 23").first().predicted == 0
    assert scored.count() == 24


def test_constraint_clusters_have_low_within_cluster_variance(spark, sample_extracts):
    clusters = constraint_clusters(spark, sample_extracts).toPandas()
    scores = run_query(sample_extracts, sql.COMPLETE_PROFILES).to_pandas()
    clusters, scores = (
        df.set_index("gnp_id").sort_index() for df in (clusters, scores)
    )
    assert clusters.index.equals(scores.index)
    points = ((scores - scores.mean()) / scores.std(ddof=0)).to_numpy()
    centroids = np.array([points[clusters.cluster == i].mean(axis=0) for i in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), clusters.cluster]
    assert np.allclose(clusters.distance, assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert (assigned_distances**2).sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize("profiles", [0, 1, 3, 5])
def test_few_distinct_profiles_form_separate_clusters(spark, tmp_path, profiles):
    # Most rows are duplicates of the first profile, and three of the four features are constant.
    values = [*range(profiles), *[0] * (200 if profiles else 0), None, float("nan")]
    rows = [
        {"id": n, **dict.fromkeys(PROFILE_FEATURES, 0.1), "pli": pli}
        for n, pli in enumerate(values)
    ]
    clusters = constraint_clusters(
        spark, write_extracts(tmp_path, gnomad_plof=rows)
    ).collect()
    assert len(clusters) == len(values) - 2
    assert len({row.cluster for row in clusters}) == profiles
    assert all(row.distance < 1e-9 for row in clusters)
