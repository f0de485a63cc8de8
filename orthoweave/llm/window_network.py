"""A neural network that predicts a masked token from its left and right context.

The context embeddings pass through one hidden layer. The output is a hierarchical softmax: a token
ID is predicted digit by digit, each conditioned on the hidden layer and the preceding digits, so
the distribution over the vocabulary is exactly normalised at the cost of three small softmaxes.

An out-of-vocabulary (rare) word is encoded as a negative token ID derived from its hash. As context
it is embedded as the sum of two hash embeddings and the ``RARE_TOKEN_ID`` embedding. As a target it
is predicted as ``RARE_TOKEN_ID``, followed by three more digits for its hash bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from orthoweave.llm.batches import sizes_to_offsets
from orthoweave.llm.gradients import (
    Adagrad,
    SparseGradientIndex,
    SparseAdagrad,
    put_rows,
    sort_within_steps,
)

DIGITS = 3
# The token whose probability mass is split among the hash buckets of all negative token IDs.
RARE_TOKEN_ID = 0

_TOKEN_CHUNK_SIZE = 1024
# Lookup indices do not depend on the weights, so they are precomputed for many batches at once.
_LOOKUP_CHUNK_SIZE = 2**15
# Logits within this bound cannot overflow a single-precision softmax.
_LOGIT_BOUND = 40
_LEAST_ODDS = math.exp(-_LOGIT_BOUND)
_GREATEST_ODDS = math.exp(_LOGIT_BOUND)
# A single-precision sum above this threshold is unaffected by clipping its smallest terms.
_MIN_STABLE_SUM = _LEAST_ODDS * 2**32


@dataclass(frozen=True)
class WindowShape:
    """Network dimensions: ``reach`` context tokens per side and a vocabulary of ``base ** 3``."""

    reach: int = 2
    dimensions: int = 16
    hidden: int = 32
    base: int = 32

    @property
    def vocabulary(self) -> int:
        return self.base**DIGITS

    @property
    def layers(self) -> list[tuple[int, ...]]:
        """Shapes of the embeddings (token, padding, hash) and hidden and output parameters."""
        return [
            (2 * self.vocabulary + 1, self.dimensions),
            (2 * self.reach * self.dimensions, self.hidden),
            (1, self.hidden),
            (2, DIGITS * self.base, self.hidden),
            (2 * sum(self.base**digit for digit in range(DIGITS)), self.base),
        ]

    def classes(self, tokens: np.ndarray) -> np.ndarray:
        """Return each negative token's hash bucket. The bucket count equals the vocabulary size."""
        return _fast_divmod(~tokens, self.vocabulary)[1]


class Optimisers(NamedTuple):
    """Optimisers stepped every ``batch_tokens`` tokens; ``dense`` covers all non-sparse layers."""

    embeddings: SparseAdagrad
    dense: Adagrad
    biases: SparseAdagrad
    batch_tokens: int


class _EmbeddingLookup(NamedTuple):
    """The embedding ``rows`` to gather for a batch, and the positions of its ``rare`` tokens.

    ``rows`` starts with one index per token, which for a rare token is its first hash embedding.
    The second hash embeddings follow, then the ``RARE_TOKEN_ID`` row once per rare token.
    """

    tokens: int
    rows: np.ndarray
    rare: np.ndarray


class _Targets(NamedTuple):
    """Target digits for a sorted batch's tokens, then for the buckets of its first ``rare`` tokens.

    For each digit, ``rows`` holds its bias row and ``right`` the index of its label in the
    flattened logits. All digits in one slice of ``runs`` share a bias row.
    """

    rare: int
    rows: np.ndarray
    right: np.ndarray
    runs: list[slice]


class _Batch(NamedTuple):
    """The precomputed, weight-independent inputs of one training step."""

    context: _EmbeddingLookup
    targets: _Targets
    embeddings: SparseGradientIndex
    biases: SparseGradientIndex


class WindowNetwork:
    """A network whose layers are views of a flat ``weights`` vector, easy to copy and average."""

    def __init__(self, shape: WindowShape, weights: np.ndarray):
        self.shape, self.weights = shape, weights
        parts = np.split(
            weights,
            sizes_to_offsets([math.prod(layer) for layer in shape.layers])[1:-1],
        )
        self._layers = [part.reshape(layer) for part, layer in zip(parts, shape.layers)]
        self._embeddings, self._hidden, self._hidden_bias = self._layers[:3]
        self._outputs, self._biases = self._layers[3:]
        self._offsets = [*range(-shape.reach, 0), *range(1, shape.reach + 1)]
        self._ones = np.ones(shape.base, weights.dtype)

    @classmethod
    def untrained(
        cls, shape: WindowShape, counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialise a network that predicts the smoothed unigram distribution in any context.

        ``counts`` holds the vocabulary counts followed by the hash bucket counts; missing trailing
        counts are treated as zero.
        """
        network = cls(shape, np.zeros(sum(map(math.prod, shape.layers)), np.float32))
        rng = np.random.default_rng(seed)
        token_embeddings = network._embeddings[: shape.vocabulary + 1]
        token_embeddings[:] = rng.normal(0, 0.3, token_embeddings.shape)
        network._hidden[:] = rng.normal(
            0, len(network._hidden) ** -0.5, network._hidden.shape
        )
        counts = (
            np.pad(counts, (0, 2 * shape.vocabulary - len(counts)))
            + 1 / shape.vocabulary
        )
        for biases, head_counts in zip(
            np.split(network._biases, 2), np.split(counts, 2)
        ):
            levels = [
                head_counts.reshape(shape.base**n, shape.base, -1).sum(axis=2)
                for n in range(DIGITS)
            ]
            branch_counts = np.vstack(levels)
            biases[:] = np.log(branch_counts / branch_counts.sum(axis=1, keepdims=True))
        return network

    def with_margins(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad the texts so no window spans two; return the sequence and each token's position."""
        num_texts = len(offsets) - 1
        radius = self.shape.reach
        positions = np.arange(len(tokens)) + radius * np.repeat(
            np.arange(num_texts) + 1, np.diff(offsets)
        )
        sequence = np.full(
            len(tokens) + radius * (num_texts + 1), self.shape.vocabulary, np.int64
        )
        sequence[positions] = tokens
        return sequence, positions

    def log_probabilities(
        self, sequence: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each position's token or bucket when only it is masked."""
        result, radius = [np.zeros(0)], self.shape.reach
        for masked in _iter_chunks(positions, _LOOKUP_CHUNK_SIZE):
            # The windows overlap, so embed each token in the span they cover only once.
            start = masked.min() - radius
            span = sequence[start : masked.max() + radius + 1]
            vectors = self._embed(next(self._lookups(span, len(span))))
            order = _argsort_within_batches(sequence.take(masked), _TOKEN_CHUNK_SIZE)
            masked, scores = masked.take(order), np.empty(len(masked))
            windows = _iter_chunks(self._neighbours(masked - start), _TOKEN_CHUNK_SIZE)
            batches = zip(
                windows, self._targets(sequence.take(masked), _TOKEN_CHUNK_SIZE)
            )
            scores[order] = np.concatenate(
                [
                    self._score(vectors.take(indices, axis=0), targets)
                    for indices, targets in batches
                ]
            )
            result.append(scores)
        return np.concatenate(result)

    def optimisers(
        self, rate: float, batch_tokens: int = _TOKEN_CHUNK_SIZE
    ) -> Optimisers:
        dense = self.weights[self._embeddings.size : -self._biases.size]
        groups = (
            (SparseAdagrad, self._embeddings),
            (Adagrad, dense),
            (SparseAdagrad, self._biases),
        )
        return Optimisers(
            *(
                optimiser_cls(params, rate, caution=10.0)
                for optimiser_cls, params in groups
            ),
            batch_tokens,
        )

    def learn(
        self, sequence: np.ndarray, masked: np.ndarray, optimisers: Optimisers
    ) -> None:
        """Train on the tokens at the ``masked`` positions, with one optimiser step per batch."""
        batch_size = optimisers.batch_tokens
        window_size = len(self._offsets)
        # For short rows, multiplying by a vector of ones is several times faster than ``sum``.
        ones = np.ones(min(batch_size, len(masked)) * window_size, self.weights.dtype)
        for positions in _iter_chunks(
            masked, batch_size * math.ceil(_LOOKUP_CHUNK_SIZE / batch_size)
        ):
            positions = positions.take(
                _argsort_within_batches(sequence.take(positions), batch_size)
            )
            context_tokens = sequence.take(self._neighbours(positions)).ravel()
            contexts = list(self._lookups(context_tokens, batch_size * window_size))
            targets = list(self._targets(sequence.take(positions), batch_size))
            embedding_indices = _group_gradient_indices(
                optimisers.embeddings, map(_embedding_gradient_indices, contexts)
            )
            bias_indices = _group_gradient_indices(
                optimisers.biases, map(_bias_gradient_indices, targets)
            )
            for batch in map(
                _Batch, contexts, targets, embedding_indices, bias_indices
            ):
                self._step(batch, optimisers, ones)

    def _score(self, inputs: np.ndarray, targets: _Targets) -> np.ndarray:
        """Return the log probability of each token in a batch, given its context embeddings."""
        exp_logits, sums = self._predict(
            self._activate(inputs.reshape(len(inputs), -1)), targets
        )
        digit_log_probs = np.log(
            np.maximum(exp_logits.take(targets.right), _LEAST_ODDS) / sums
        )
        log_probs = digit_log_probs.astype(np.float64).reshape(-1, DIGITS) @ np.ones(
            DIGITS
        )
        log_probs[: targets.rare] += log_probs[len(inputs) :]
        return log_probs[: len(inputs)]

    def _step(self, batch: _Batch, optimisers: Optimisers, ones: np.ndarray) -> None:
        """Run one training step. Gradients overwrite activations to stay within the CPU cache."""
        vectors, (num_tokens, _, rare_positions) = (
            self._embed(batch.context),
            batch.context,
        )
        inputs = vectors[:num_tokens].reshape(-1, len(self._hidden))
        hidden = self._activate(inputs)
        hidden_grad, output_grads = self._correct_outputs(
            hidden, batch, optimisers.biases, ones
        )
        hidden_grad *= np.less(np.abs(hidden, out=hidden), 1, out=hidden)

        gradients = [
            inputs.T @ hidden_grad,
            ones[: len(inputs)] @ hidden_grad,
            *output_grads,
        ]
        np.matmul(hidden_grad, self._hidden.T, out=inputs)
        vectors[num_tokens : num_tokens + 1] = ones[
            : len(rare_positions)
        ] @ vectors.take(rare_positions, axis=0)
        optimisers.embeddings.step_grouped(batch.embeddings, vectors)
        optimisers.dense.step(np.concatenate(gradients, axis=None))

    def _correct_outputs(
        self,
        hidden: np.ndarray,
        batch: _Batch,
        bias_optimiser: SparseAdagrad,
        ones: np.ndarray,
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Update the output biases; return the gradients of ``hidden`` and the output weights."""
        targets, batch_size = batch.targets, len(hidden)
        error, sums = self._predict(hidden, targets)
        error *= np.reciprocal(sums)[:, None]
        logit_grad = error.reshape(batch_size + targets.rare, -1)
        np.subtract.at(error.ravel(), targets.right, ones[0])
        token_grad = logit_grad[:batch_size]
        bucket_grad = logit_grad[batch_size:]
        hidden_grad = token_grad @ self._outputs[0]
        hidden_grad[: targets.rare] += bucket_grad @ self._outputs[1]
        output_grads = [
            (hidden.T @ token_grad).T,
            (hidden[: targets.rare].T @ bucket_grad).T,
        ]

        for run in targets.runs:
            run_error = error[run]
            run_error[0] = ones[: len(run_error)] @ run_error
        bias_optimiser.step_grouped(batch.biases, error)
        return hidden_grad, output_grads

    def _neighbours(self, masked: np.ndarray) -> np.ndarray:
        """Return the context positions around each masked position."""
        return np.stack([masked + offset for offset in self._offsets], axis=1)

    def _lookups(
        self, tokens: np.ndarray, batch_size: int
    ) -> Iterator[_EmbeddingLookup]:
        """Yield the embedding lookup for each batch of ``batch_size`` tokens."""
        vocab_size = self.shape.vocabulary
        rare_positions = np.flatnonzero(tokens < 0)
        first_rows = tokens.copy()
        shared_rows = np.full(len(rare_positions), RARE_TOKEN_ID)
        hashes = _fast_divmod(~tokens.take(rare_positions), vocab_size)
        first_rows[rare_positions], second_rows = (
            part + vocab_size + 1 for part in hashes
        )
        for batch_slice, rare_slice, positions in _iter_batch_slices(
            len(tokens), rare_positions, batch_size
        ):
            rows = first_rows[batch_slice]
            yield _EmbeddingLookup(
                len(rows),
                np.concatenate(
                    [rows, second_rows[rare_slice], shared_rows[rare_slice]]
                ),
                positions,
            )

    def _targets(self, tokens: np.ndarray, batch_size: int) -> Iterator[_Targets]:
        """Yield the prediction targets for each batch. Tokens must be sorted within each batch."""
        base, (rows, digits) = self.shape.base, self._paths
        token_ids = np.maximum(tokens, RARE_TOKEN_ID)
        bucket_ids = self.shape.classes(tokens) + self.shape.vocabulary
        logit_offsets = np.arange(2 * min(batch_size, len(tokens)) * DIGITS) * base
        # Tokens below a digit's limit have an all-zero prefix, so they share a bias row.
        limits = np.array([0, *(base ** (DIGITS - digit) for digit in range(DIGITS))])
        for start in range(0, len(tokens), batch_size):
            num_rare, *run_lengths = (
                tokens[start : start + batch_size].searchsorted(limits).tolist()
            )
            target_ids = np.concatenate(
                [
                    token_ids[start : start + batch_size],
                    bucket_ids[start : start + num_rare],
                ]
            )
            runs = [
                slice(digit, DIGITS * n, DIGITS)
                for digit, n in enumerate(run_lengths)
                if n
            ]
            if num_rare:
                runs.append(slice(-DIGITS * num_rare, None, DIGITS))
            label_indices = (
                logit_offsets[: DIGITS * len(target_ids)]
                + digits.take(target_ids, axis=0).ravel()
            )
            yield _Targets(
                num_rare, rows.take(target_ids, axis=0).ravel(), label_indices, runs
            )

    @cached_property
    def _paths(self) -> tuple[np.ndarray, np.ndarray]:
        """The softmax path (bias rows and digits) of every token, then of every hash bucket.

        Each digit position has its own block of bias rows, indexed by the preceding digits.
        """
        base = self.shape.base
        dtype = np.min_scalar_type(len(self._biases))
        prefixes = np.arange(self.shape.vocabulary)
        row_offsets = sizes_to_offsets(base ** np.arange(DIGITS))
        rows, digits = np.empty((2, 2, len(prefixes), DIGITS), dtype)
        for digit in reversed(range(DIGITS)):
            prefixes, digits[..., digit] = _fast_divmod(prefixes, base)
            rows[..., digit] = prefixes + row_offsets[digit]
        rows[1] += len(self._biases) // 2
        return rows.reshape(-1, DIGITS), digits.reshape(-1, DIGITS)

    def _embed(self, lookup: _EmbeddingLookup) -> np.ndarray:
        """Gather the embeddings, summing each rare token's three vectors at its position."""
        num_tokens, rows, rare_positions = lookup
        vectors = self._embeddings.take(rows, axis=0)
        extra_vectors = vectors[num_tokens:]
        rare_vectors = (
            extra_vectors[: len(rare_positions)] + extra_vectors[len(rare_positions) :]
        )
        rare_vectors += vectors.take(rare_positions, axis=0)
        put_rows(vectors, rare_positions, rare_vectors)
        return vectors

    def _activate(self, inputs: np.ndarray) -> np.ndarray:
        """Compute each window's hidden activations from its concatenated context embeddings."""
        hidden = inputs @ self._hidden
        hidden += self._hidden_bias.repeat(len(hidden), axis=0)
        return hidden.clip(-1, 1, out=hidden)

    def _predict(
        self, hidden: np.ndarray, targets: _Targets
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exponentiated logits and softmax denominator for each target digit."""
        batch_size, base = len(hidden), self.shape.base
        logits = np.empty((batch_size + targets.rare, DIGITS * base), hidden.dtype)
        np.matmul(hidden, self._outputs[0].T, out=logits[:batch_size])
        np.matmul(hidden[: targets.rare], self._outputs[1].T, out=logits[batch_size:])
        logits = logits.reshape(-1, base)
        logits += self._biases.take(targets.rows, axis=0)
        with np.errstate(over="ignore", invalid="ignore"):
            exp_logits = np.exp(logits, out=logits)
            sums = exp_logits @ self._ones
        if sums.min() < _MIN_STABLE_SUM or sums.max() > _GREATEST_ODDS:
            sums = (
                exp_logits.clip(_LEAST_ODDS, _GREATEST_ODDS, out=exp_logits)
                @ self._ones
            )
        return exp_logits, sums


def _argsort_within_batches(tokens: np.ndarray, batch_size: int) -> np.ndarray:
    """Return the indices that sort each batch of tokens, treating all negative tokens as equal.

    A step's sum over its batch is order-independent, and sorting makes tokens that share
    parameters contiguous.
    """
    batch_ids, positions = _fast_divmod(np.arange(len(tokens)), batch_size)
    offsets = np.append(np.arange(0, len(tokens), batch_size), len(tokens))
    _, positions = sort_within_steps(np.maximum(tokens, -1) + 1, positions, offsets)
    return batch_ids * batch_size + positions.astype(np.intp)


def _embedding_gradient_indices(
    context: _EmbeddingLookup,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding rows to update and the indices of their gradients.

    The summed gradient for ``RARE_TOKEN_ID`` is stored right after the per-token gradients.
    """
    num_tokens, rows, rare_positions = context
    grad_indices = np.concatenate(
        [np.arange(num_tokens), rare_positions, [num_tokens]]
    )[: len(rows)]
    return rows[: len(grad_indices)], grad_indices


def _bias_gradient_indices(targets: _Targets) -> tuple[np.ndarray, np.ndarray]:
    """Return the bias rows to update and the indices of their gradients.

    The summed gradient for a run is stored at its first digit.
    """
    keep_mask = np.ones(len(targets.rows), bool)
    for run in targets.runs:
        keep_mask[run][1:] = False
    (grad_indices,) = keep_mask.nonzero()
    return targets.rows.take(grad_indices), grad_indices


def _group_gradient_indices(
    optimiser: SparseAdagrad, steps: Iterable[tuple[np.ndarray, np.ndarray]]
) -> list[SparseGradientIndex]:
    rows, grad_indices = zip(*steps)
    return optimiser.group(
        np.concatenate(rows),
        np.concatenate(grad_indices),
        sizes_to_offsets([*map(len, rows)]),
    )


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _iter_batch_slices(
    num_tokens: int, rare_positions: np.ndarray, batch_size: int
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield each batch's token slice, rare-token slice and batch-relative rare positions."""
    starts, (_, positions) = range(0, num_tokens, batch_size), _fast_divmod(
        rare_positions, batch_size
    )
    offsets = [*np.searchsorted(rare_positions, starts).tolist(), len(rare_positions)]
    for start, (rare_start, rare_end) in zip(starts, pairwise(offsets)):
        yield slice(start, start + batch_size), slice(rare_start, rare_end), positions[
            rare_start:rare_end
        ]


def _fast_divmod(numbers: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``divmod`` by floor division, since NumPy's version is not SIMD-vectorised."""
    quotients = numbers // divisor
    return quotients, numbers - quotients * divisor
