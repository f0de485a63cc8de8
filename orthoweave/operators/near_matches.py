"""Fuzzy-match strings at edit distance 1 with an equi-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_set,
    concat,
    explode,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)


def join_within_one_edit(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join rows whose strings differ by exactly one inserted, deleted or substituted code point.

    Rows must also have equal, non-null values in the ``within`` columns, and the inputs must share
    no other column names. Each input's strings must be unique per ``within`` group. Both inputs are
    read several times.

    Two such strings become equal after deleting at most one code point from each, so they are
    joined on these deletion variants. Only strings within two edits of each other share a variant,
    so the rows per join key are bounded by string length and alphabet size, regardless of row
    count. Variants and strings are shuffled as hashes, which keeps shuffle size linear in string
    length. Candidate pairs are then verified against the original strings.
    """
    left_df = left.withColumn("_left", xxhash64(*within, left_col))
    right_df = right.withColumn("_right", xxhash64(*within, right_col))
    left_variants = _explode_deletion_hashes(
        _filter_by_length(left_df, left_col, right, right_col), left_col, within
    )
    right_variants = _explode_deletion_hashes(
        _filter_by_length(right_df, right_col, left, left_col), right_col, within
    )
    # Spark's size estimate ignores the rows added by explode, so prevent a broadcast join.
    return (
        left_variants.join(right_variants.hint("merge"), "_form")
        .select("_left", "_right")
        .distinct()
        .join(left_df, "_left")
        .join(right_df, ["_right", *within])
        .filter(levenshtein(left_col, right_col, 1) == 1)
        .drop("_left", "_right")
    )


def _filter_by_length(
    df: DataFrame, text_col: str, other_df: DataFrame, other_col: str
) -> DataFrame:
    """Keep rows whose string length is within 1 of the length of some string in ``other_df``."""
    length = F.length(text_col)
    other_lengths = other_df.agg(collect_set(F.length(other_col))).scalar()
    return df.filter(arrays_overlap(other_lengths, sequence(length - 1, length + 1)))


def _explode_deletion_hashes(
    df: DataFrame, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Explode each row into hashes of its full string and of every single-deletion variant."""
    deletion_index = col("_cut")
    # The last index is past the end of the string, so it yields the original string.
    variant = concat(
        F.left(text_col, deletion_index), substr(text_col, deletion_index + 2)
    )
    exploded = df.withColumn("_cut", explode(sequence(lit(0), F.length(text_col))))
    return exploded.withColumn("_form", xxhash64(*within, variant))
