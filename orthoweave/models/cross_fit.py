"""Out-of-fold prediction: score each row with a model that was not trained on its label."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from orthoweave.models.features import build_feature_array
from orthoweave.runtime.threads import run_concurrently
from orthoweave.runtime.workspace import materialize

NUM_FOLDS = 3


def cross_fit(
    examples_df: DataFrame,
    row_id: str,
    features: Sequence[str],
    target: Column,
    estimator: Callable[..., Estimator],
    prediction: Column,
    fallback: Column,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Add out-of-fold predictions to ``examples_df`` as the ``predicted`` column.

    Rows are assigned to ``folds`` by a hash of ``row_id``. Each fold is scored by a model that
    ``estimator`` fits to the rows of the other folds with a non-null ``target``; the models are
    fitted concurrently. ``prediction`` extracts the predicted value from a model's output.
    ``fallback`` is used when there are no other labelled rows to train on.
    """
    feature_vector = array_to_vector(build_feature_array(features))
    input_columns = {"_features": feature_vector, "_target": target.cast("double")}
    prepared_df = materialize(examples_df.withColumns(input_columns), "examples")
    is_labelled = col("_target").isNotNull()
    fold, labelled_folds = _assign_folds(prepared_df.filter(is_labelled), row_id, folds)
    if not labelled_folds:
        return prepared_df.select(*examples_df.columns, fallback.alias("predicted"))
    if len(labelled_folds) == 1:
        # Move unlabelled rows to another fold so only the single labelled row uses the fallback.
        fold = when(is_labelled, fold).otherwise((min(labelled_folds) + 1) % folds)

    def fit_fold(fold_id: int) -> Model:
        fold_estimator = estimator(featuresCol="_features", labelCol="_target")
        return fold_estimator.fit(prepared_df.filter(is_labelled & (fold != fold_id)))

    # All folds are scored in one pass over the rows.
    trainable_folds = [
        fold_id for fold_id in range(folds) if labelled_folds != {fold_id}
    ]
    scored_df = prepared_df.withColumn("predicted", fallback)
    for fold_id, model in zip(
        trainable_folds,
        run_concurrently(examples_df.sparkSession, fit_fold, trainable_folds),
    ):
        predicted = when(fold == fold_id, prediction).otherwise(col("predicted"))
        scored_df = model.transform(scored_df).select(
            *prepared_df.columns, predicted.alias("predicted")
        )
    return scored_df.select(*examples_df.columns, "predicted")


def _assign_folds(
    labelled_df: DataFrame, row_id: str, folds: int
) -> tuple[Column, set[int]]:
    """Return a fold assignment expression and the IDs of the folds with labelled rows.

    Given two or more labelled rows, new seeds are tried until they span at least two folds.
    """
    for seed in count():
        fold = pmod(xxhash64(lit(seed), row_id), lit(folds))
        fold_sizes = dict(labelled_df.groupBy(fold).count().collect())
        if len(fold_sizes) >= min(2, sum(fold_sizes.values())):
            return fold, set(fold_sizes)
