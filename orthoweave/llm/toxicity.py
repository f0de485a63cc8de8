"""Toxicity scores from a convolutional classifier, with a decision threshold per language.

The score depends only on the text. Classifier accuracy varies by language, however, so the
threshold for flagging a document is calibrated per language, using all labelled rows whose text
was held out from training.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, floor, least, lit

from orthoweave.llm.batches import map_texts
from orthoweave.llm.examples import (
    SampleLimits,
    draw_stratified_sample,
    lookup,
    text_digest,
    text_size,
)
from orthoweave.llm.text_cnn import NetworkSettings, TextNetwork, train_network
from orthoweave.runtime.workspace import materialize

DEFAULT_THRESHOLD = 0.3

_SCORE_BINS = 100
# With this many held-out minority-class rows, a threshold is shrunk halfway to the fallback.
_SHRINKAGE_PRIOR_ROWS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier with per-language thresholds and a fallback for other languages."""

    network: TextNetwork
    thresholds: Mapping[str, float]
    common_threshold: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null is scored as empty text."""
        return _score(self.network, text)

    def threshold(self, lang: Column) -> Column:
        """Return the threshold for ``lang``, or the common threshold if it is null or unknown."""
        lang_lookup = [lookup(self.thresholds, lang)] if self.thresholds else []
        return coalesce(*lang_lookup, lit(self.common_threshold))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    sample: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit a model on documents whose ``doc_id`` has a ``toxic`` label (1 or 0) in ``labels``.

    The classifier uses only ``text``; thresholds are calibrated per ``lang``. ``sample`` limits the
    training set, and no other text is shuffled. Null labels and ids are dropped, and training texts
    are deduplicated. Unless both classes are present, every text gets the same score: the smoothed
    fraction of toxic rows, which is 0.1 for empty input.
    """
    label = col("toxic").cast("boolean").cast("int").alias("label")
    digests = docs.select("doc_id", "lang", text_digest(), text_size())
    labelled = digests.join(labels.select("doc_id", label).dropna(), "doc_id")
    labelled = materialize(labelled, "labelled")
    examples = draw_stratified_sample(labelled, docs, sample)
    counts = examples.label_counts
    base_rate = (counts.get(1, 0) + 0.1) / (sum(counts.values()) + 1)
    network = train_network(examples.texts, examples.labels, base_rate, settings)

    train_digests = pa.table({"digest": pa.array(examples.digests, pa.int64())})
    train_digests = broadcast(docs.sparkSession.createDataFrame(train_digests))
    histograms = _compute_score_histograms(
        network, docs, labelled.join(train_digests, "digest", "left_anti")
    )
    overall = sum(histograms.values(), _empty_histogram())
    # Training oversamples the minority class, so reweight held-out rows to the original balance.
    weights = np.array([counts.get(0, 0), counts.get(1, 0)]) / np.maximum(
        overall.sum(axis=1), 1
    )
    fallback = calibrated_threshold(overall, DEFAULT_THRESHOLD, weights)
    histograms.pop(None, None)
    thresholds = {
        lang: calibrated_threshold(hist, fallback, weights)
        for lang, hist in histograms.items()
    }
    return ToxicityModel(network, thresholds, fallback)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, the language's ``threshold`` and ``flagged`` for each row."""
    scored = docs.select(
        "doc_id",
        model.score("text").alias("score"),
        model.threshold(col("lang")).alias("threshold"),
    )
    return scored.withColumn("flagged", col("score") >= col("threshold"))


def calibrated_threshold(
    histogram: np.ndarray,
    fallback: float,
    weights: Sequence[float] | np.ndarray = (1, 1),
) -> float:
    """Return the threshold that maximizes F1, shrunk towards ``fallback`` for small samples.

    ``histogram`` counts the non-toxic and toxic rows per score bin, and ``weights`` gives the two
    class weights used in the F1 score. Ties are broken by choosing the threshold closest to
    ``fallback``.
    """
    false_positives, true_positives = np.cumsum(histogram[:, ::-1], axis=1)[:, ::-1]
    weighted_fp = weights[0] * false_positives
    weighted_tp = weights[1] * true_positives
    f1 = 2 * weighted_tp / np.maximum(weighted_tp + weighted_fp + weighted_tp[0], 1)
    candidates = np.flatnonzero(f1 == f1.max()) / histogram.shape[1]
    best = candidates[np.abs(candidates - fallback).argmin()]
    min_support = min(true_positives[0], false_positives[0])
    return float(
        fallback
        + (best - fallback) * min_support / (min_support + _SHRINKAGE_PRIOR_ROWS)
    )


def _score(network: TextNetwork, text: Column | str) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(texts.to_pylist()))

    return map_texts(text, predict_batch, "double")


def _empty_histogram() -> np.ndarray:
    return np.zeros((2, _SCORE_BINS), np.int64)


def _compute_score_histograms(
    network: TextNetwork, docs: DataFrame, labelled: DataFrame
) -> dict[str | None, np.ndarray]:
    """Count the ``labelled`` rows by label and score bin for each language.

    All documents are scored map-side, because selecting only the labelled ones would shuffle texts.
    """
    score_bin = least(
        floor(_score(network, "text") * _SCORE_BINS), lit(_SCORE_BINS - 1)
    )
    binned = docs.select(text_digest(), score_bin.alias("step")).distinct()
    digest_counts = labelled.groupBy("digest", "lang", "label").count()
    bin_counts = (
        digest_counts.join(binned, "digest")
        .groupBy("lang", "label", "step")
        .sum("count")
    )
    histograms = defaultdict(_empty_histogram)
    for lang, label, score_bin, count in bin_counts.collect():
        histograms[lang][label, score_bin] = count
    return dict(histograms)
