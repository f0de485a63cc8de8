"""64-bit random hyperplane sketches for pruning dissimilar vector pairs (Charikar, 2002).

Each bit records which side of a random hyperplane a vector lies on. A hyperplane separates two
vectors with probability angle / pi, so the Hamming distance between their sketches is binomial.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_SKETCH_BITS = 64


@dataclass(frozen=True)
class SignSketch:
    """Random hyperplanes and a Hamming distance threshold for comparing vectors.

    Similar vectors differ in more than ``max_distance`` bits with probability ``miss_rate``.
    """

    normals: np.ndarray
    max_distance: int
    miss_rate: float

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sketch as a signed long."""
        return np.packbits(vectors @ self.normals > 0).view(np.int64)


def design_sketch(
    dimensions: int, min_cosine: float, max_miss_rate: float, seed: int
) -> SignSketch:
    """Build a sketch with the smallest Hamming threshold that satisfies ``max_miss_rate``.

    The miss rate is the false negative rate for pairs with cosine similarity ``min_cosine``.
    """
    flip_prob = math.acos(min_cosine) / math.pi
    pmf = [
        math.comb(_SKETCH_BITS, n)
        * flip_prob**n
        * (1 - flip_prob) ** (_SKETCH_BITS - n)
        for n in range(_SKETCH_BITS + 1)
    ]
    max_distance = next(
        n for n in range(_SKETCH_BITS + 1) if sum(pmf[n + 1 :]) <= max_miss_rate
    )
    normals = np.random.default_rng([seed, _SKETCH_BITS]).standard_normal(
        (dimensions, _SKETCH_BITS), np.float32
    )
    return SignSketch(normals, max_distance, sum(pmf[max_distance + 1 :]))
