"""Mix sources to target weights by Efraimidis-Spirakis sampling, with built-in functions only.

Each source is allocated a share of a word budget and repeated for as many full epochs as fit. The
remainder is filled by weighted sampling without replacement: each document gets an exponential
random key divided by its quality score, and documents are selected in key order until their
cumulative size reaches the remainder. The sort and running sum are distributed, even within a
single source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    regexp_count,
    struct,
    try_divide,
    when,
)

from orthoweave.functions.numbers import finite, coalesce_zero
from orthoweave.llm.corpus import (
    WORD_PATTERN,
    symbol_count,
    text_or_empty,
    deterministic_uniform,
)
from orthoweave.operators.hot_keys import HotKeys
from orthoweave.operators.joins import JoinSide, many_side, one_side, skew_join
from orthoweave.operators.ordering import with_row_index, with_exclusive_running_sum
from orthoweave.runtime.workspace import materialize

# Lower, null and non-finite quality scores are set to this floor so every document can be sampled.
MIN_QUALITY = 0.01

_FULL_QUALITY_WORDS = 50


@dataclass(frozen=True)
class MixSettings:
    """Mix limits: ``budget`` is a multiple of corpus words; ``max_epochs`` caps each source."""

    budget: float = 1.5
    max_epochs: float = 2
    seed: int = 0


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    quality: Column | None = None,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``copies`` and, in words, ``size``, ``source_size``, ``target``, ``taken``.

    ``weights`` maps each ``source`` to a ``weight``; sources without one are excluded. Budget that
    a source cannot fill within ``max_epochs`` is redistributed to the others by weight. Each source
    ends within half a document of its target. ``quality`` is the document sampling weight; the
    default downweights short and symbol-heavy texts. The ``carry`` columns are preserved in the
    ``doc`` struct.

    Null is treated as its own source, and null or empty text has size 0. Sampling keys are hashes
    of id and text, so runs are reproducible; rows with the same id and text are selected
    consecutively. An empty corpus returns no rows.
    """
    text = text_or_empty()
    doc_stats = docs.select(
        struct(*carry).alias("doc"),
        _source_key(),
        regexp_count(text, lit(WORD_PATTERN)).cast("long").alias("size"),
        (symbol_count(text) if quality is None else quality.cast("double")).alias(
            "rating"
        ),
        deterministic_uniform(settings.seed, "doc_id", "text").alias("draw"),
        monotonically_increasing_id().alias("row"),
    )
    weight = (
        _heuristic_quality_score(col("size"), col("rating"))
        if quality is None
        else finite("rating")
    )
    key = -log("draw") / greatest(weight, lit(MIN_QUALITY))
    keyed_df = materialize(
        doc_stats.withColumn("key", key).drop("rating", "draw"), "mix-keys"
    )
    docs_side = many_side(keyed_df, "source_key", ["row"])

    targets = _compute_source_targets(keyed_df, weights, settings)
    cutoffs = _find_sample_cutoffs(keyed_df, targets, docs_side.hot_keys)
    source_plans = materialize(targets.join(cutoffs, "source_key", "left"), "mix-plan")
    is_sampled = coalesce_zero((struct("key", "row") <= col("last")).cast("long"))
    return (
        skew_join(docs_side, one_side(source_plans, "source_key"), "inner")
        .withColumn("copies", col("epochs") + is_sampled)
        .selectExpr(
            "doc", "size", "source_size", "target", "copies", "copies * size AS taken"
        )
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    quality: Column | None = None,
) -> DataFrame:
    """Build the mixed corpus by repeating each row ``copies`` times, as set by :func:`plan_mix`."""
    plan = plan_mix(docs, weights, settings, quality, ["*"])
    return plan.select(inline(array_repeat("doc", col("copies").cast("int"))))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights from ``pattern`` round-robin to sources in code point order, nulls last."""
    sources = docs.select(col("source").isNull().alias("unnamed"), "source").distinct()
    indexed_df = with_row_index(sources, ["unnamed", "source"], "place")
    weight_idx = (col("place") % len(pattern)).cast("int")
    return indexed_df.select(
        "source", lit(list(map(float, pattern)))[weight_idx].alias("weight")
    )


def _source_key() -> Column:
    """Encode the source as a null-safe string join key."""
    return expr("coalesce('=' || string(source), '') AS source_key")


def _heuristic_quality_score(words: Column, symbols: Column) -> Column:
    return least(words / _FULL_QUALITY_WORDS, lit(1)) * (1 - try_divide(symbols, words))


def _compute_source_targets(
    keyed_df: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's size and target, split into full ``epochs`` and remainder ``rest``."""
    weights = weights.groupBy(_source_key()).agg(F.sum("weight").alias("weight"))
    sources = (
        keyed_df.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source_key", "left")
        .withColumn("weight", greatest(finite("weight"), lit(0.0)))
    )
    sources = materialize(sources, "mix-sources")
    size = col("source_size")
    weight = col("weight")
    cap = size * float(settings.max_epochs)

    # Water-filling: raise the words per unit of weight until no additional source hits its cap.
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining = F.sum(size) * settings.budget - coalesce_zero(
            F.sum(when(is_capped, cap))
        )
        (new_level,) = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if new_level is None or new_level <= level:
            break
        level = new_level

    target = least(weight * level, cap)
    epochs = coalesce_zero(floor(try_divide(target, size)))
    return sources.withColumns(
        {"target": target, "epochs": epochs, "rest": target - epochs * size}
    )


def _find_sample_cutoffs(
    keyed_df: DataFrame, targets: DataFrame, hot_sources: HotKeys
) -> DataFrame:
    """Find each source's ``last`` document in key order whose midpoint is within the remainder."""
    sizes_df = keyed_df.select("source_key", "key", "row", "size")
    cumulative_df = with_exclusive_running_sum(
        sizes_df, ["source_key"], ["key", "row"], col("size"), "before"
    )
    docs_side = JoinSide(cumulative_df, "source_key", ("row",), hot_sources)
    return (
        skew_join(
            docs_side,
            one_side(targets.select("source_key", "rest"), "source_key"),
            "inner",
        )
        .filter("before + size / 2 < rest")
        .groupBy("source_key")
        .agg(F.max(struct("key", "row")).alias("last"))
    )
