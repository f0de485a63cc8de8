"""Adagrad optimizers for small networks trained in NumPy."""

from __future__ import annotations

from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_CACHE_LINE_BYTES = 64


class Adagrad:
    """Updates ``weights`` in place, with step sizes that decay as squared gradients accumulate."""

    def __init__(self, weights: np.ndarray, rate: float, caution: float):
        """``caution`` is the initial accumulator value, which damps the first updates."""
        self._weights, self._rate = weights, rate
        self._squares = aligned_copy(np.full_like(weights, caution))

    def step(self, gradient: np.ndarray) -> None:
        self._squares += gradient**2
        self._weights -= self._rate * gradient / np.sqrt(self._squares)

    def step_rows(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Update only the given rows, summing the gradients of duplicate row indices."""
        order = np.argsort(rows)
        rows = rows[order]
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        rows = rows[starts]
        gradient = np.add.reduceat(gradients.take(order, axis=0), starts)
        self._squares[rows] = accumulator = (
            self._squares.take(rows, axis=0) + gradient**2
        )
        self._weights[rows] -= self._rate * gradient / np.sqrt(accumulator)


class SparseGradientIndex(NamedTuple):
    """Precomputed indices for summing one step's gradients by row.

    ``rows`` holds the distinct rows and ``firsts`` indexes one gradient for each. ``repeats``
    indexes the remaining gradients, and ``cells`` holds their flat scatter-add destinations.
    """

    rows: np.ndarray
    firsts: np.ndarray
    repeats: np.ndarray
    cells: np.ndarray


class SparseAdagrad(Adagrad):
    """Adagrad for sparse updates that touch thousands of table rows per step."""

    def __init__(self, weights: np.ndarray, rate: float, caution: float):
        super().__init__(weights, rate, caution)
        # Add two adjacent gradient values as one complex number to halve the lookups.
        is_even = weights.shape[1] % 2 == 0
        self._cell = np.result_type(weights, np.complex64) if is_even else weights.dtype

    def step_rows(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Update only the given rows. ``gradients`` must have the same dtype as the weights."""
        (index,) = self.group(rows, np.arange(len(rows)), np.array([0, len(rows)]))
        self.step_grouped(index, gradients)

    def group(
        self, rows: np.ndarray, grad_indices: np.ndarray, offsets: np.ndarray
    ) -> list[SparseGradientIndex]:
        """Build an index per step delimited by ``offsets``; ``grad_indices`` locate its gradients.

        This does not depend on weight values, and is much cheaper in bulk than once per step.
        """
        rows, grad_indices = sort_within_steps(rows, grad_indices, offsets)
        is_first = np.empty(len(rows) + 1, bool)
        np.not_equal(rows[1:], rows[:-1], out=is_first[1:-1])
        is_first[offsets] = True
        firsts, repeats = np.flatnonzero(is_first[:-1]), np.flatnonzero(~is_first)
        row_offsets = firsts.searchsorted(offsets)
        repeat_offsets = repeats.searchsorted(offsets)

        # Each duplicate is added to its row's first occurrence, indexed from the start of its step.
        targets = repeats - np.arange(1, len(repeats) + 1)
        targets -= row_offsets[:-1].repeat(np.diff(repeat_offsets))
        width = self._weights.view(self._cell).shape[1]
        cells = (
            np.arange(np.diff(row_offsets).max() * width)
            .reshape(-1, width)
            .take(targets, axis=0)
        )

        rows = rows.take(firsts).astype(np.intp)
        firsts, repeats = (
            grad_indices.take(idx).astype(np.intp) for idx in (firsts, repeats)
        )
        return [
            SparseGradientIndex(
                rows[first], firsts[first], repeats[repeat], cells[repeat].ravel()
            )
            for first, repeat in zip(
                _offsets_to_slices(row_offsets), _offsets_to_slices(repeat_offsets)
            )
        ]

    def step_grouped(self, index: SparseGradientIndex, gradients: np.ndarray) -> None:
        """Apply one update using an index built by ``group``."""
        rows, firsts, repeats, cells = index
        gradient = gradients.take(firsts, axis=0)
        repeat_grads = gradients.take(repeats, axis=0)
        np.add.at(
            gradient.view(self._cell).ravel(),
            cells,
            repeat_grads.view(self._cell).ravel(),
        )
        accumulator = _take_rows(self._squares, rows)
        accumulator += np.square(gradient)
        put_rows(self._squares, rows, accumulator)
        gradient *= self._rate
        gradient /= np.sqrt(accumulator, out=accumulator)
        updated_weights = np.subtract(
            _take_rows(self._weights, rows), gradient, out=gradient
        )
        put_rows(self._weights, rows, updated_weights)


def put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``table[rows] = values``, copying rows as single items for speed. Dtypes must match."""
    row_dtype = _void_dtype(table.shape[1] * table.itemsize)
    table.view(row_dtype).put(rows, values.view(row_dtype))


def aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that row reads touch as few cache lines as possible."""
    buffer = np.empty(values.nbytes + _CACHE_LINE_BYTES, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES
    aligned = (
        buffer[start : start + values.nbytes].view(values.dtype).reshape(values.shape)
    )
    aligned[...] = values
    return aligned


def sort_within_steps(
    rows: np.ndarray, grad_indices: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each step's (row, gradient index) pairs by row, packed into integer keys for speed."""
    bits = int(grad_indices.max(initial=0)).bit_length()
    dtype = np.promote_types(
        np.uint32, np.min_scalar_type(int(rows.max(initial=1)) << bits)
    )
    keys = rows.astype(dtype) << bits | grad_indices.astype(dtype)
    for step in _offsets_to_slices(offsets):
        keys[step].sort()
    return keys >> bits, keys & (2**bits - 1)


def _take_rows(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return ``table[rows]``, optimized for tables larger than the CPU cache."""
    # Prefetch one element of each row so that the cache misses overlap instead of running serially.
    table.take(rows * table.shape[1])
    return table.take(rows, axis=0)


def _offsets_to_slices(offsets: np.ndarray) -> list[slice]:
    return [slice(start, stop) for start, stop in pairwise(offsets.tolist())]


@cache
def _void_dtype(size: int) -> np.dtype:
    return np.dtype((np.void, size))
