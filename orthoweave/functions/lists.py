"""Helpers for published array columns: deduplicated, ordered, non-null and without null elements."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collect_set,
    lit,
    sort_array,
    when,
)


def collect_sorted_set(values: Column | str) -> Column:
    """Collect distinct non-null values into a sorted array. Strings sort by code point."""
    return sort_array(collect_set(values))


def coalesce_empty_array(values: Column | str) -> Column:
    """Replace a null array, such as one from an outer join, with an empty array."""
    return coalesce(values, array())


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    names = [when(condition, lit(name)) for name, condition in conditions.items()]
    return array_compact(array(*names))
