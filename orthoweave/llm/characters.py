"""Vectorized code point classification, word tokenization and word hashing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import regex

from orthoweave.llm.batches import sizes_to_offsets

SPACE, SYMBOL, DIGIT, MARK, LETTER, IDEOGRAPH = range(6)
STEM_LENGTH = 5

# Later patterns take precedence. Unmatched characters and those past the fourth plane are symbols.
_PATTERNS = {
    SPACE: r"\s+",
    DIGIT: r"\p{N}+",
    MARK: r"\p{M}+",
    LETTER: r"\p{L}+",
    IDEOGRAPH: r"(?V1)[\p{L}&&[\p{Han}\p{Hiragana}\p{Katakana}]]+",
}
_CHAR_TABLE_SIZE = 0x40000
_SEGMENT_LENGTH = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_char_class_table() -> np.ndarray:
    code_points = np.arange(_CHAR_TABLE_SIZE, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.full(len(code_points), SYMBOL, np.uint8)
    for char_class, pattern in _PATTERNS.items():
        for match in regex.finditer(pattern, characters):
            table[match.start() : match.end()] = char_class
    return table


_CHAR_CLASSES = _build_char_class_table()


@dataclass(frozen=True)
class WordBatch:
    """Flattened word hashes for a batch; text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``.

    ``stems`` hashes only the first ``STEM_LENGTH`` characters, so that inflected forms match.
    """

    hashes: np.ndarray
    stems: np.ndarray
    bounds: np.ndarray


def classify_code_points(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the code point and character class of each character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return code_points, _CHAR_CLASSES.take(code_points, mode="clip")


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix uint64 ``values`` so that the high bits of each result depend on every input bit."""
    values = values * _HASH_MULTIPLIER
    return (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER


def split_words(
    texts: Sequence[str], at_symbols: bool = True, stems: bool = True
) -> WordBatch:
    """Lowercase texts, tokenize them into alphanumeric runs and symbol runs, and hash each token.

    If ``at_symbols`` is false, symbols stay attached to the adjacent word. Scripts written without
    spaces produce one word per ideograph. If ``stems`` is false, the result's stems are empty.
    """
    texts = [f" {text.lower()}" for text in texts]
    powers = np.cumprod(np.full(_SEGMENT_LENGTH, _HASH_MULTIPLIER))
    segment_results = []
    for offset, segment in _iter_segments("".join(texts)):
        code_points, classes = classify_code_points(segment)
        run_types = np.minimum(classes, DIGIT if at_symbols else SYMBOL) + (
            classes == IDEOGRAPH
        )
        splits = (
            np.flatnonzero(
                (run_types[1:] != run_types[:-1]) | (classes[1:] == IDEOGRAPH)
            )
            + 1
        )
        starts = np.append(0, splits)
        stops = np.append(splits, len(code_points))
        word_indices = np.flatnonzero(classes.take(starts) != SPACE)
        starts = starts.take(word_indices)
        stops = stops.take(word_indices)

        # The polynomial hash of a range is a difference of prefix sums, scaled to a common power.
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * powers[: len(code_points)], out=prefix_sums[1:])
        base = prefix_sums.take(starts)
        scale = powers.take(_SEGMENT_LENGTH - 1 - starts)
        word_hashes = (prefix_sums.take(stops) - base) * scale
        stem_hashes = word_hashes[:0]
        if stems:
            stem_hashes = (
                prefix_sums.take(np.minimum(stops, starts + STEM_LENGTH)) - base
            ) * scale
        segment_results.append(
            (mix_bits(word_hashes), mix_bits(~stem_hashes), starts + offset)
        )
    *hashes, starts = map(np.concatenate, zip(*segment_results))
    return WordBatch(
        *hashes,
        np.searchsorted(starts, sizes_to_offsets([len(text) for text in texts])),
    )


def _iter_segments(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, segment)``, splitting before a space unless a word exceeds a segment."""
    start = 0
    while start < len(text):
        stop = start + _SEGMENT_LENGTH
        if stop < len(text) and (last_space := text.rfind(" ", start + 1, stop)) > 0:
            stop = last_space
        yield start, text[start:stop]
        start = stop
