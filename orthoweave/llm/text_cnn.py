"""A convolutional neural network over hashed word embeddings for text classification (Kim, 2014).

Each word is represented as the sum of its word-hash and stem-hash embeddings, so unseen word forms
still get a useful vector. Filters of several widths are convolved over the words, followed by
global max pooling and a logistic output layer. Text length is also an input to that layer, because
the maximum over many windows is higher by chance alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from orthoweave.llm.batches import PORTION_BYTES, split_by_size
from orthoweave.llm.characters import split_words
from orthoweave.llm.gradients import Adagrad

_WINDOWS_AT_ONCE = 4096
_TYPICAL_WORD_COUNT = 256
# Label smoothing: targets are offset this far from 0 or 1 to avoid memorizing examples.
_LABEL_NOISE = 0.005
# In a large vocabulary, some words correlate with a label at this z-score by chance alone.
_SIGNIFICANT_Z_SCORE = 3.5


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters: ``filters`` filters per width in ``widths``, embedding size ``dimensions``.

    Words are hashed to ``hash_bits`` bits, and a bucket gets an embedding if it occurs in at least
    ``min_texts`` training texts. Training runs for ``epochs`` epochs, or more if needed to reach
    ``min_steps`` steps.
    """

    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    dimensions: int = 16
    hash_bits: int = 22
    min_texts: int = 3
    epochs: int = 3
    min_steps: int = 3000
    learning_rate: float = 0.05


@dataclass(frozen=True)
class TextNetwork:
    """Model weights. Row 0 of ``embeddings`` is the zero vector for padding and unknown buckets."""

    settings: NetworkSettings
    buckets: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    kernel_biases: np.ndarray
    output: np.ndarray

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        bucket_to_row = _build_embedding_index(self.buckets, self.settings)
        logits = [
            self.pool(_add_padding(bucket_to_row[buckets], self.settings))[0]
            @ self.output
            for buckets in _hash_words(texts, self.settings)
        ]
        return _sigmoid(np.array(logits, np.float64))

    def windows(self, rows: np.ndarray) -> np.ndarray:
        """Return the concatenated embeddings of each sliding window of the maximum filter width."""
        words = self.embeddings.take(rows[0], axis=0) + self.embeddings.take(
            rows[1], axis=0
        )
        num_windows = len(words) - max(self.settings.widths) + 1
        return np.hstack(
            [words[i : i + num_windows] for i in range(max(self.settings.widths))]
        )

    def pool(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Max-pool a text, returning output-layer features and each filter's argmax position."""
        filters = np.arange(len(self.kernels))
        overlap = max(self.settings.widths) - 1
        maxima = np.full(len(filters), -np.inf, np.float32)
        positions = np.zeros_like(filters)
        for start in range(0, rows.shape[1] - overlap, _WINDOWS_AT_ONCE):
            chunk = rows[:, start : start + _WINDOWS_AT_ONCE + overlap]
            responses = self.kernels @ self.windows(chunk).T
            argmax = responses.argmax(axis=1)
            positions = np.where(
                responses[filters, argmax] > maxima, start + argmax, positions
            )
            maxima = np.maximum(maxima, responses[filters, argmax])
        length_and_bias = np.float32(
            [math.log1p(rows.shape[1] / _TYPICAL_WORD_COUNT), 1]
        )
        return (
            np.append(np.maximum(maxima + self.kernel_biases, 0), length_and_bias),
            positions,
        )


def train_network(
    texts: Sequence[str],
    labels: Sequence[int],
    base_rate: float,
    settings: NetworkSettings,
) -> TextNetwork:
    """Fit a network by backpropagation, one text at a time.

    ``base_rate`` is the fraction of label 1 in the source population. Scores are calibrated to
    that rate, even if the minority class was oversampled in ``texts``.
    """
    labels = np.array(labels, int)
    rng = np.random.default_rng(0)
    examples = list(_hash_words(texts, settings))
    network = _init_network(examples, labels, base_rate, settings, rng)
    if len(set(labels)) < 2:
        return network
    bucket_to_row = _build_embedding_index(network.buckets, settings)
    examples = [_add_padding(bucket_to_row[buckets], settings) for buckets in examples]
    logit_offset = _logit(labels.mean()) - _logit(base_rate)

    weights = (
        network.embeddings,
        network.kernels,
        network.kernel_biases,
        network.output,
    )
    embedding_optimizer, kernel_optimizer, bias_optimizer, output_optimizer = (
        Adagrad(values, settings.learning_rate, caution=0.1) for values in weights
    )
    filter_mask = _build_filter_mask(settings)
    offsets = np.arange(max(settings.widths))
    for _ in range(max(settings.epochs, math.ceil(settings.min_steps / len(examples)))):
        for i in rng.permutation(len(examples)):
            rows = examples[i]
            features, positions = network.pool(rows)
            target = abs(labels[i] - _LABEL_NOISE)
            error = np.float32(
                _sigmoid(features @ network.output + logit_offset) - target
            )

            # Max pooling propagates the gradient only through each filter's argmax window.
            filter_grad = (error * network.output * (features > 0))[
                : len(positions), None
            ]
            window_rows = rows[:, positions[:, None] + offsets].reshape(2, -1)
            inputs = (
                network.embeddings[window_rows]
                .sum(axis=0)
                .reshape(network.kernels.shape)
            )
            word_grad = (filter_grad * network.kernels).reshape(-1, settings.dimensions)
            embedding_optimizer.step_rows(
                window_rows.ravel(), np.vstack([word_grad, word_grad])
            )
            network.embeddings[0] = 0
            kernel_optimizer.step(filter_grad * inputs * filter_mask)
            bias_optimizer.step(filter_grad[:, 0])
            output_optimizer.step(error * features)
    return network


def _init_network(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    base_rate: float,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> TextNetwork:
    """Initialize random filters and embeddings whose dimension 0 encodes association with label 1.

    With max pooling, a filter learns from one window per text, so a purely random initialization
    would rarely find the few discriminative words in a long text.
    """
    counts = np.zeros((2, 2**settings.hash_bits), np.int32)
    for buckets, label in zip(examples, labels, strict=True):
        counts[label, buckets.ravel()] += 1
    vocab = np.flatnonzero(counts.sum(axis=0, dtype=np.int32) >= settings.min_texts)

    # Lower bound of the Wilson interval for the positive rate among texts containing each word.
    doc_freq = counts[:, vocab].sum(axis=0)
    z = _SIGNIFICANT_Z_SCORE
    positive_rate = counts[1, vocab] / doc_freq
    margin = z * np.sqrt(
        positive_rate * (1 - positive_rate) / doc_freq + (z / doc_freq / 2) ** 2
    )
    lower_bound = (positive_rate + z**2 / doc_freq / 2 - margin) / (1 + z**2 / doc_freq)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    embeddings = np.zeros((len(vocab) + 1, settings.dimensions), np.float32)
    embeddings[1:] = rng.normal(0, 0.01, (len(vocab), settings.dimensions))
    embeddings[1:, 0] = 4 * np.maximum(lower_bound - prior, 0) / (1 - prior)

    filter_mask = _build_filter_mask(settings)
    kernels = (rng.normal(0, 0.1, filter_mask.shape) * filter_mask).astype(np.float32)
    for i, width in enumerate(np.repeat(settings.widths, settings.filters)):
        kernels[i, i % width * settings.dimensions] = 1 / width
    output = np.append(np.zeros(len(kernels) + 1), _logit(base_rate)).astype(np.float32)
    biases = np.zeros(len(kernels), np.float32)
    return TextNetwork(
        settings, vocab.astype(np.int32), embeddings, kernels, biases, output
    )


def _build_filter_mask(settings: NetworkSettings) -> np.ndarray:
    """Return a mask of the elements of the widest window that each filter covers."""
    widths = np.repeat(settings.widths, settings.filters)[:, None]
    return np.arange(widths.max() * settings.dimensions) < widths * settings.dimensions


def _hash_words(
    texts: Sequence[str], settings: NetworkSettings
) -> Iterator[np.ndarray]:
    """Yield an array of hash buckets per text, with words in row 0 and stems in row 1."""
    for first, last in split_by_size(
        np.array([len(text) for text in texts]), PORTION_BYTES
    ):
        words = split_words(texts[first:last])
        buckets = np.stack([words.hashes, words.stems]) >> np.uint64(
            64 - settings.hash_bits
        )
        buckets = buckets.astype(np.int32)
        yield from (buckets[:, start:stop] for start, stop in pairwise(words.bounds))


def _build_embedding_index(
    buckets: np.ndarray, settings: NetworkSettings
) -> np.ndarray:
    bucket_to_row = np.zeros(2**settings.hash_bits, np.int32)
    bucket_to_row[buckets] = np.arange(1, len(buckets) + 1)
    return bucket_to_row


def _add_padding(rows: np.ndarray, settings: NetworkSettings) -> np.ndarray:
    """Zero-pad so each word appears at every filter position and an empty text has a window."""
    padding = np.zeros((2, max(settings.widths)), rows.dtype)
    return np.concatenate([padding, rows, padding], axis=1)


def _sigmoid(logits):
    return (1 + np.tanh(logits / 2)) / 2


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
