"""Text normalization and tokenization expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
    trim,
    when,
)

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def fold_name(text: Column | str) -> Column:
    """Normalize a name for matching: trim, lowercase and convert blanks to null."""
    trimmed = trim(text)
    return when(trimmed != "", lower(trimmed))


def is_non_blank(text: Column | str) -> Column:
    """Check that ``text`` is non-empty after trimming; cheaper than calling :func:`fold_name`."""
    return trim(text) != ""


def raw_words(text: Column | str) -> Column:
    """Tokenize ``text`` into maximal runs of Unicode letters and numbers, preserving case."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def keywords(text: Column | str) -> Column:
    """Lowercase ``text`` and return its distinct words."""
    return array_distinct(raw_words(lower(text)))


def comma_items(text: Column | str) -> Column:
    """Split a comma-separated string into distinct normalized items; null yields an empty array."""
    items = split(lower(coalesce(text, lit(""))), ",")
    return array_remove(array_distinct(transform(items, lambda item: trim(item))), "")
