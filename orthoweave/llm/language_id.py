"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is represented as a TF-IDF vector of hashed n-grams, with document frequencies computed
over all labelled texts. Weights are fitted on a bounded sample using follow-the-regularised-leader
(FTRL) with an elastic-net penalty (McMahan et al., 2013), which leaves most of them exactly zero.
Probabilities are then calibrated by temperature scaling on the full holdout split.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orthoweave.llm.batches import map_texts, iter_text_chunks
from orthoweave.llm.characters import LETTER, MARK, classify_code_points, mix_bits
from orthoweave.llm.examples import (
    SampleLimits,
    draw_stratified_sample,
    lookup,
    text_digest,
    text_size,
)

UNDETERMINED = "und"

_CHARACTERS_AT_ONCE = 2**18
_TEMPERATURES = 2.0 ** np.arange(-6, 3.01, 0.125)
# Label smoothing for calibration; without it, clean data would make the model overconfident.
_LABEL_NOISE = 0.002


@dataclass(frozen=True)
class LanguageSettings:
    """Feature extraction and training hyperparameters.

    Features are n-grams of 1 to ``longest_ngram`` characters, hashed to ``hash_bits`` bits.
    ``l1`` and ``l2`` are the elastic-net penalties; ``learning_rate`` and ``damping`` control the
    per-coordinate step size. ``sample`` limits the training sample.
    """

    longest_ngram: int = 3
    hash_bits: int = 18
    l1: float = 0.005
    l2: float = 0.01
    learning_rate: float = 1.0
    damping: float = 0.05
    epochs: int = 2
    sample: SampleLimits = SampleLimits()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``weights`` has one row per hash bucket in ``active``."""

    settings: LanguageSettings
    languages: tuple[str, ...]
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's most likely ``lang`` and its probability, ``score``.

        Returns ``und`` and 0 if the text is null or has no letters, or if the model had no training
        data. Ties are broken by language name in ascending order.
        """
        return map_texts(text, self._predict, "lang string, score double")

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        """Return unscaled logits per text and language, or NaN for texts without letters."""
        bucket_to_row = np.zeros(len(self.idf), np.int32)
        bucket_to_row[self.active] = np.arange(1, len(self.active) + 1)
        weights = np.pad(self.weights, ((1, 0), (0, 0)))
        logits = np.full((len(texts), len(self.languages)), np.nan)
        for index, text in enumerate(texts):
            buckets, values = tf_idf(text, self.idf, self.settings)
            if len(buckets):
                logits[index] = values @ weights.take(
                    bucket_to_row.take(buckets), axis=0
                )
        return logits

    def _predict(self, texts: pa.Array) -> pa.Array:
        best = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            logits = self.logits(texts.to_pylist())
            is_valid = ~np.isnan(logits[:, 0])
            probs = np.exp(_log_softmax(logits[is_valid] / self.temperature))
            best[is_valid], score[is_valid] = probs.argmax(axis=1), probs.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays([labels, score], ["lang", "score"])


def fit_language_model(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a classifier on ``text`` and ``lang``, ignoring rows with a null label or no letters.

    Training texts are deduplicated. If no rows are usable, the model has no languages.
    """
    labelled = labelled.select("text", "lang").dropna(subset="lang")
    digests = labelled.select(text_digest(), text_size(), col("lang").alias("label"))
    examples = draw_stratified_sample(digests, labelled, settings.sample)
    idf = _compute_idf(labelled, settings)
    vectors = [tf_idf(text, idf, settings) for text in examples.texts]
    usable = [
        (*vector, lang)
        for vector, lang in zip(vectors, examples.labels)
        if len(vector[0])
    ]
    languages = tuple(sorted({lang for _, _, lang in usable}))
    active, weights = _fit_ftrl(usable, languages, settings)
    model = LanguageModel(settings, languages, idf, active, weights)
    holdout_df = labelled.filter(
        settings.sample.holds_back(text_digest())
        & col("lang").isin(examples.calibration_labels)
    )
    return replace(model, temperature=_calibrate_temperature(model, holdout_df))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents classified as one of ``languages`` (default: any) with at least ``min_score``.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    prediction = model.predict("text")
    return docs.filter(
        prediction["lang"].isin(sorted(allowed)) & (prediction["score"] >= min_score)
    )


def count_ngrams(
    text: str, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's n-gram hash buckets and counts, or empty arrays if it has no letters.

    The text is lowercased, and each run of characters between words is treated as one space.
    """
    codes, char_classes = classify_code_points(f" {text.lower()} ")
    if char_classes.max() < LETTER:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    in_word = char_classes >= MARK
    codes = (codes * in_word + 1)[in_word | np.append(True, in_word[:-1])]
    if len(codes) <= _CHARACTERS_AT_ONCE:
        return np.unique(_hash_ngrams(codes, 0, settings), return_counts=True)
    counts = sum(
        np.bincount(
            _hash_ngrams(codes, start, settings), minlength=2**settings.hash_bits
        )
        for start in range(0, len(codes), _CHARACTERS_AT_ONCE)
    )
    return np.flatnonzero(counts), counts[counts > 0]


def tf_idf(
    text: str, idf: np.ndarray, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse, L2-normalised TF-IDF vector as (buckets, values), using sublinear TF."""
    buckets, counts = count_ngrams(text, settings)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return buckets, values / (np.sqrt(values @ values) or 1)


def _hash_ngrams(
    codes: np.ndarray, start: int, settings: LanguageSettings
) -> np.ndarray:
    """Return hash buckets for the n-grams that begin in the chunk of ``codes`` at ``start``."""
    mixed = mix_bits(
        codes[start : start + _CHARACTERS_AT_ONCE + settings.longest_ngram - 1]
    )
    char_hashes = (mixed >> np.uint64(32)).astype(np.uint32)
    hashes = [char_hashes]
    for length in range(1, settings.longest_ngram):
        hashes.append(hashes[-1][:-1] * np.uint32(0x9E3779B1) + char_hashes[length:])
    chunk_hashes = np.concatenate([ngrams[:_CHARACTERS_AT_ONCE] for ngrams in hashes])
    return (chunk_hashes >> (32 - settings.hash_bits)).view(np.int32)


def _compute_idf(labelled: DataFrame, settings: LanguageSettings) -> np.ndarray:
    """Compute the smoothed IDF of each bucket from per-partition document frequencies.

    One extra bucket counts all documents that contain letters.
    """
    num_buckets = 2**settings.hash_bits

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(num_buckets + 1, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            for text in chunk.to_pylist():
                buckets, _ = count_ngrams(text, settings)
                doc_freqs[buckets] += 1
                doc_freqs[num_buckets] += len(buckets) > 0
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "bucket long, texts long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(num_buckets + 1)
    doc_freqs[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[num_buckets]) / (1 + doc_freqs[:num_buckets]))
    ).astype(np.float32)


def _fit_ftrl(
    examples: Sequence[tuple[np.ndarray, np.ndarray, str]],
    languages: Sequence[str],
    settings: LanguageSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Run FTRL-Proximal and return the active buckets and their per-language weights.

    Each weight minimises, in closed form, the accumulated linear term (``z``), the elastic-net
    penalty, and a proximal term that penalises distance from its earlier values and grows with its
    accumulated gradient norm.
    """
    z = np.zeros((2**settings.hash_bits, len(languages)), np.float32)
    grad_norm = np.zeros_like(z)

    def solve_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        denominator = (
            settings.damping + grad_norm
        ) / settings.learning_rate + settings.l2
        return (np.clip(z, -settings.l1, settings.l1) - z) / denominator

    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for index in rng.permutation(len(examples)):
            buckets, values, lang = examples[index]
            prev_z = z.take(buckets, axis=0)
            prev_norm = grad_norm.take(buckets, axis=0)
            weights = solve_weights(prev_z, prev_norm)
            error = np.exp(_log_softmax(values @ weights))
            error[languages.index(lang)] -= 1
            gradient = np.outer(values, error)
            grad_norm[buckets] = new_norm = np.sqrt(prev_norm**2 + gradient**2)
            z[buckets] = (
                prev_z
                + gradient
                - (new_norm - prev_norm) / settings.learning_rate * weights
            )

    active = np.flatnonzero((np.abs(z) > settings.l1).any(axis=1))
    return active, solve_weights(z[active], grad_norm[active])


def _calibrate_temperature(model: LanguageModel, holdout_df: DataFrame) -> float:
    """Return the temperature that minimises holdout cross-entropy, or 1 without holdout data."""
    if len(model.languages) < 2:
        return 1.0
    lang_to_index = {lang: index for index, lang in enumerate(model.languages)}
    best = (
        holdout_df.select("text", lookup(lang_to_index, col("lang")).alias("label"))
        .dropna()
        .mapInArrow(
            partial(_compute_losses, model=model), "temperature double, loss double"
        )
        .groupBy("temperature")
        .agg(F.sum("loss").alias("loss"))
        .sort("loss", "temperature")
        .first()
    )
    return best["temperature"] if best else 1.0


def _compute_losses(
    batches: Iterable[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    num_classes = len(model.languages)
    for batch in batches:
        chunks = iter_text_chunks(batch["text"])
        logits = np.concatenate([model.logits(chunk.to_pylist()) for chunk in chunks])
        is_valid = ~np.isnan(logits[:, 0])
        if is_valid.any():
            targets = np.eye(num_classes)[batch["label"].to_numpy()[is_valid]]
            targets = (1 - _LABEL_NOISE) * targets + _LABEL_NOISE / num_classes
            losses = [
                -(targets * _log_softmax(logits[is_valid] / t)).sum()
                for t in _TEMPERATURES
            ]
            yield pa.record_batch({"temperature": _TEMPERATURES, "loss": losses})


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=-1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=-1, keepdims=True))
