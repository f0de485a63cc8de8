"""Numeric and date expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400

# By Hoeffding's bound, outcomes more than _TAIL_CUTOFF * sqrt(draws) from the mode
# have a combined probability below 1e-120.
_TAIL_CUTOFF = 12


def finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = col(number) if isinstance(number, str) else number
    return when(F.abs(number) < math.inf, number)


def coalesce_zero(count: Column | str) -> Column:
    """Replace a null count with 0."""
    return coalesce(count, lit(0))


def at_least_one(count: Column | str) -> Column:
    """Return the outer join row count for ``count`` matches, treating null as no matches."""
    return greatest(count, lit(1))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def hypergeometric_tail(
    hits: Column, draws: Column, successes: Column, population: Column
) -> Column:
    """Return the probability of at least ``hits`` successes in ``draws`` draws without replacement.

    Each outcome is weighted relative to the mode by multiplying the ratios of consecutive
    probabilities. This avoids factorials, so it keeps full precision for populations of any
    size and for probabilities down to 1e-100.
    """
    n = draws.cast("double")
    k = successes.cast("double")
    remainder = population - k - n
    mode = floor((n + 1) * (k + 1) / (population + 2))
    radius = ceil(_TAIL_CUTOFF * sqrt(least(n, k))) + 2
    lower_bound = greatest(mode - radius, draws + successes - population, lit(0))
    upper_bound = least(mode + radius, draws, successes)

    def sum_weights(outcomes: Column, ratio_to_next) -> Column:
        def accumulate(acc: Column, outcome: Column) -> Column:
            weight = acc["weight"]
            return struct(
                (weight * ratio_to_next(outcome)).alias("weight"),
                (acc["tail"] + when(outcome >= hits, weight).otherwise(0.0)).alias(
                    "tail"
                ),
                (acc["total"] + weight).alias("total"),
            )

        initial = expr("named_struct('weight', 1d, 'tail', 0d, 'total', 0d)")
        return aggregate(outcomes, initial, accumulate)

    upper_sums = sum_weights(
        sequence(mode, upper_bound),
        lambda x: (k - x) * (n - x) / ((remainder + x + 1) * (x + 1)),
    )
    lower_sums = sum_weights(
        sequence(mode, lower_bound),
        lambda x: (remainder + x) * x / ((k - x + 1) * (n - x + 1)),
    )

    # Both sums include the mode, so subtract its weight of 1 up front to avoid double counting.
    mode_correction = struct(
        when(mode >= hits, -1.0).otherwise(0.0).alias("tail"), lit(-1.0).alias("total")
    )
    return aggregate(
        array(upper_sums, lower_sums),
        mode_correction,
        lambda acc, x: struct(
            (acc["tail"] + x["tail"]).alias("tail"),
            (acc["total"] + x["total"]).alias("total"),
        ),
        lambda acc: acc["tail"] / acc["total"],
    )
