"""Split labelled texts into a bounded training sample and a calibration set for a classifier.

Sampling runs on text digests, and only the sampled texts are fetched.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    map_from_arrays,
    octet_length,
    xxhash64,
)

from orthoweave.llm.corpus import text_or_empty, deterministic_uniform

# Labels with fewer rows than this need all of them for training, so none are held out.
_OVERSAMPLE_ROWS = 20
# The byte budget must fit at least this many texts; texts too long for that are not sampled.
_MIN_TEXTS = 4


@dataclass(frozen=True)
class SampleLimits:
    """Limits for single-process training: at most ``rows`` texts and ``text_bytes`` bytes in total.

    A ``calibration_share`` fraction of all labelled rows is held out, regardless of dataset size.
    """

    rows: int = 12_000
    text_bytes: int = 64 * 2**20
    calibration_share: float = 0.1

    def holds_back(self, digest: Column | str) -> Column:
        """Return whether the text with this digest is held out for calibration."""
        return deterministic_uniform("calibration", digest) < self.calibration_share


@dataclass(frozen=True)
class TrainingSample:
    """Untruncated sampled texts, their labels and digests, and label counts before sampling."""

    texts: list[str]
    labels: list[Any]
    digests: list[int]
    label_counts: Mapping[Any, int]

    @property
    def calibration_labels(self) -> list[Any]:
        """The labels whose calibration rows were held out of the sample."""
        return [
            label
            for label, count in self.label_counts.items()
            if count >= _OVERSAMPLE_ROWS
        ]


def text_digest() -> Column:
    """Return a hash of the text as column ``digest``. Null text is treated as empty."""
    return xxhash64(text_or_empty()).alias("digest")


def text_size() -> Column:
    """Return the text length in bytes as column ``size``."""
    return octet_length(text_or_empty()).alias("size")


def draw_stratified_sample(
    labelled: DataFrame, docs: DataFrame, limits: SampleLimits
) -> TrainingSample:
    """Sample distinct texts from ``docs``, balancing labels as far as their row counts allow.

    ``labelled`` has the ``digest``, ``size`` and non-null ``label`` of each labelled text. Sampling
    depends only on these columns, so duplicate texts never leak between the training and
    calibration sets, and the sample is independent of ids and partitioning.
    """
    counts = dict(labelled.groupBy("label").count().collect())
    if not counts:
        return TrainingSample([], [], [], counts)
    label_count = lookup(counts, col("label"))
    # A row's priority is its expected rank within its label.
    priority = deterministic_uniform("sample", "digest", "label") * label_count
    sampled = (
        labelled.filter((label_count < _OVERSAMPLE_ROWS) | ~limits.holds_back("digest"))
        .filter(priority <= _compute_label_quota(list(counts.values()), limits.rows))
        .filter(col("size") <= limits.text_bytes // _MIN_TEXTS)
        .select("digest", "size", "label", priority.alias("priority"))
        .distinct()
        .sort("priority")
        .limit(limits.rows)
        .toArrow()
    )
    sampled = sampled.filter(np.cumsum(sampled["size"].to_numpy()) <= limits.text_bytes)
    if not len(sampled):
        return TrainingSample([], [], [], counts)

    sampled_digests = broadcast(
        docs.sparkSession.createDataFrame(sampled.select(["digest"]))
    )
    texts = docs.select(text_digest(), text_or_empty().alias("text"))
    matched = texts.join(sampled_digests, "digest", "left_semi").distinct().toArrow()
    text_by_digest = dict(
        zip(matched["digest"].to_pylist(), matched["text"].to_pylist(), strict=True)
    )
    digests = sampled["digest"].to_pylist()
    sampled_texts = [text_by_digest[digest] for digest in digests]
    return TrainingSample(sampled_texts, sampled["label"].to_pylist(), digests, counts)


def lookup(mapping: Mapping[Any, Any], key: Column) -> Column:
    """Look up ``key`` in a small, non-empty mapping, returning null if it is missing."""
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]


def _compute_label_quota(counts: list[int], total: int) -> float:
    """Return the per-label cap that yields ``total`` rows, with rare labels included in full."""
    counts = np.sort(counts)
    remaining = total - (np.cumsum(counts) - counts)
    return float((remaining / np.arange(len(counts), 0, -1)).max())
