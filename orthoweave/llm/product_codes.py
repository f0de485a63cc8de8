"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

Each filter is a direction. A unit vector passes a filter if their dot product exceeds a threshold,
the cap height. A product code splits rotated coordinates into blocks and defines a direction for
every combination of one codeword per block. A few thousand dot products can therefore score
millions of filters, and list decoding finds all matching filters without enumerating the others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from orthoweave.llm.batches import sizes_to_offsets

_MAX_BLOCK_CODEWORDS = 2048
_MIN_BLOCK_CODEWORDS = 32
_MIN_BLOCK_DIMENSIONS = 8
_MAX_CODES = 200
_VECTOR_BATCH_SIZE = 256
_TRIAL_PAIRS = 2000
# Average number of filters a vector passes per code.
_LIST_LENGTH = 4
# Target average number of unrelated vectors per filter, used to size each code.
_RANDOM_COLLISION_LOAD = 0.1


@dataclass(frozen=True)
class ProductCode:
    """A product code that scores filters by summing ``vector @ rotation @ word`` over blocks."""

    rotations: np.ndarray
    words: np.ndarray
    height: float

    @property
    def size(self) -> int:
        num_blocks, _, num_codewords = self.words.shape
        return num_codewords**num_blocks

    def block_scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the partial scores, indexed by block, vector and codeword."""
        return unit_vectors @ self.rotations @ self.words

    def decode(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, filter ids and scores of all matching vector-filter pairs."""
        matches = []
        for start in range(0, len(unit_vectors), _VECTOR_BATCH_SIZE):
            rows, filters, scores = self._decode(
                unit_vectors[start : start + _VECTOR_BATCH_SIZE]
            )
            matches.append((start + rows, filters, scores))
        return tuple(map(np.concatenate, zip(*matches)))

    def _decode(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List-decode block by block, pruning candidates that cannot reach the cap height.

        ``slack`` is a candidate's margin over the height given the best remaining codewords.
        """
        scores = self.block_scores(unit_vectors)
        max_scores = scores.max(axis=2)
        max_slack = max_scores.sum(axis=0) - self.height
        rows = np.arange(len(unit_vectors))
        filters = np.zeros(len(unit_vectors), np.int64)
        slack = max_slack
        for block, block_max in zip(scores, max_scores, strict=True):
            viable = np.flatnonzero(block >= (block_max - max_slack)[:, None])
            viable_rows, codewords = np.divmod(viable, block.shape[1])
            counts = np.bincount(viable_rows, minlength=len(unit_vectors))
            parent_idx = np.repeat(np.arange(len(rows)), counts[rows])
            child_offset = (
                np.arange(len(parent_idx)) - sizes_to_offsets(counts[rows])[parent_idx]
            )
            rows = rows[parent_idx]
            codeword = codewords[sizes_to_offsets(counts)[rows] + child_offset]
            slack = slack[parent_idx] - (block_max[rows] - block[rows, codeword])
            filters = filters[parent_idx] * block.shape[1] + codeword
            rows = rows[slack >= 0]
            filters = filters[slack >= 0]
            slack = slack[slack >= 0]
        return rows, filters, self.height + slack


def design_codes(
    dimensions: int, num_vectors: int, cosine: float, miss_rate: float, seed: int
) -> list[ProductCode]:
    """Build product codes sized for ``num_vectors`` so similar pairs are likely to share a filter.

    Codes are randomly rotated, so a pair's collision probability depends only on its angle. Each
    code is evaluated on random pairs with a similarity of exactly ``cosine``. Independent codes are
    added until the probability that all of them miss such a pair is at most ``miss_rate``.
    """
    rng = np.random.default_rng(seed)
    num_filters = max(num_vectors, 1) * _LIST_LENGTH / _RANDOM_COLLISION_LOAD
    num_blocks = max(2, math.ceil(math.log(num_filters, _MAX_BLOCK_CODEWORDS)))
    num_codewords = max(
        _MIN_BLOCK_CODEWORDS, math.ceil(num_filters ** (1 / num_blocks))
    )
    codes, miss_prob = [], 1.0
    while miss_prob > miss_rate:
        if len(codes) == _MAX_CODES:
            raise ValueError(
                f"A cosine of {cosine} is too low to be found with cap filters"
            )
        left, right = np.float32(
            generate_random_pairs(_TRIAL_PAIRS, dimensions, cosine, rng)
        )
        code = _calibrate_cap_height(
            _generate_random_code(dimensions, num_blocks, num_codewords, rng), left
        )
        matches = [
            set(zip(*code.decode(unit_vectors)[:2])) for unit_vectors in (left, right)
        ]
        num_collisions = len({pair for pair, _ in matches[0] & matches[1]})
        miss_prob *= 1 - num_collisions / (_TRIAL_PAIRS + 1)
        codes.append(code)
    return codes


def generate_random_pairs(
    count: int, dimensions: int, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate random unit vector pairs with similarity ``cosine``; needs ``dimensions >= 2``."""
    planes, _ = np.linalg.qr(rng.normal(size=(count, dimensions, 2)))
    planes *= rng.choice([-1, 1], (count, 1, 2))
    return planes[:, :, 0], planes @ [cosine, math.sqrt(1 - cosine**2)]


def _generate_random_code(
    dimensions: int, num_blocks: int, num_codewords: int, rng: np.random.Generator
) -> ProductCode:
    block_dim = max(_MIN_BLOCK_DIMENSIONS, math.ceil(dimensions / num_blocks))
    rotation, _ = np.linalg.qr(rng.normal(size=(num_blocks * block_dim, dimensions)))
    codewords = rng.normal(size=(num_blocks, block_dim, num_codewords))
    codewords /= np.linalg.norm(codewords, axis=1, keepdims=True) * math.sqrt(
        num_blocks
    )
    rotations = rotation.reshape(num_blocks, block_dim, dimensions).transpose(0, 2, 1)
    return ProductCode(
        np.ascontiguousarray(rotations, np.float32), np.float32(codewords), 1.0
    )


def _calibrate_cap_height(code: ProductCode, samples: np.ndarray) -> ProductCode:
    """Lower the cap height until ``samples`` pass enough filters, then set the exact cutoff."""
    target_matches = _LIST_LENGTH * len(samples)
    height = (
        code.block_scores(samples[:_VECTOR_BATCH_SIZE]).max(axis=2).sum(axis=0).max()
    )
    while (
        len(scores := replace(code, height=height).decode(samples)[2]) < target_matches
    ):
        height -= 0.02
    return replace(code, height=np.sort(scores)[-target_matches])
