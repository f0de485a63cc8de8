"""Find gene list results that ortholog changes have made stale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    log2,
    max_by,
    to_json,
    unix_micros,
)

from orthoweave.changes.history import ortholog_history
from orthoweave.lookups.entries import read_list_entries, species_join_key
from orthoweave.operators.joins import many_side, one_side, skew_join
from orthoweave.operators.ordering import with_lead, with_exclusive_running_sum
from orthoweave.operators.star import StarJoin
from orthoweave.runtime.workspace import materialize
from orthoweave.sources import SPECIES, Origin, Sources
from orthoweave.sources.genes import genes

# Timestamps are in microseconds. Calls in the extract are valid from this sentinel value.
_MIN_TIMESTAMP = -(2**62)
# Bucket width grows by this many bits from one time grid level to the next.
_GRID_BITS = 4


def outdated_list_answers(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the ortholog accessions each list entry has ``gained`` or ``lost`` since submission.

    Compares an entry's result as of submission, including changes at that timestamp, with its
    result after all changes. An accession pair that was removed and later restored, under any
    ortholog id, is not reported. Accessions are matched exactly.
    """
    sources = Sources(spark, origin)
    entries = read_list_entries(sources).select(
        "entry_id",
        "list_id",
        "species",
        "term",
        unix_micros("submitted_at").alias("sent"),
    )
    (min_sent,) = entries.agg(F.min("sent")).first()
    intervals = _find_outdated_intervals(
        _compute_pair_deltas(sources, ortholog_history(spark, origin))
    )
    intervals = intervals.withColumn("since", greatest("since", lit(min_sent))).filter(
        "since < until"
    )

    # Bucketed range join: each interval uses the finest grid on which it spans at most two buckets.
    # This limits false candidates per entry, however often the gene's calls have changed.
    grid = ceil(log2(col("until") - col("since")) / _GRID_BITS).cast("int") * _GRID_BITS
    directions_expr = "stack(2, 'mouse', mouse, human, 'human', human, mouse) AS (species, term, target)"
    intervals = (
        intervals.select(
            "since", "until", "change_type", expr(directions_expr), grid.alias("grid")
        )
        .withColumn(
            "cell", expr("explode(sequence(since >> grid, (until - 1) >> grid))")
        )
        .select(_grid_join_key(), "since", "until", "target", "change_type", "grid")
    )
    intervals = materialize(intervals, "outdated-spans")
    grids = lit([row.grid for row in intervals.select("grid").distinct().collect()])
    bucketed_entries = (
        entries.withColumn("grid", explode(grids.cast("array<int>")))
        .withColumn("cell", expr("sent >> grid"))
        .select(*entries.columns, _grid_join_key())
    )
    join_sides = many_side(bucketed_entries, "place", ["entry_id"]), many_side(
        intervals, "place", ["target", "since"]
    )
    return (
        skew_join(*join_sides, "inner")
        .filter("since <= sent AND sent < until")
        .selectExpr(*entries.columns[:4], "target AS target_accession", "change_type")
        .distinct()
    )


def _grid_join_key() -> Column:
    return concat("grid", lit(":"), "cell", lit(":"), species_join_key("term")).alias(
        "place"
    )


def _compute_pair_deltas(sources: Sources, versions: DataFrame) -> DataFrame:
    """Compute the net change in active versions per accession pair and timestamp."""
    keys = [species.gene_key for species in SPECIES]
    versions = materialize(
        versions.select("ortholog_id", "valid_from", "valid_to", *keys), "calls"
    )
    joined = StarJoin.around(versions, "ortholog_id", "valid_from")
    for species, key in zip(SPECIES, keys, strict=True):
        accessions = (
            genes(sources, species)
            .select("gene_id", "accession")
            .toDF(key, species.name)
        )
        joined = joined.attach(key, one_side(accessions.dropna(), key), "inner")
    # The first of the three events gives every pair an initial state at the minimum timestamp.
    events_expr = f"""stack(
        3, {_MIN_TIMESTAMP}, 0, coalesce(unix_micros(valid_from), {_MIN_TIMESTAMP}), 1, unix_micros(valid_to), -1
    ) AS (since, step)"""
    events = joined.rows.selectExpr("mouse", "human", events_expr).dropna()
    deltas = events.groupBy("mouse", "human", "since").agg(
        F.sum("step").alias("growth")
    )
    return materialize(
        deltas.withColumn("pair", to_json(array("mouse", "human"))), "events"
    )


def _find_outdated_intervals(deltas: DataFrame) -> DataFrame:
    """Return the ``[since, until)`` intervals where a pair's state differs from its final state."""
    running_totals = with_exclusive_running_sum(
        deltas, ["pair"], ["since"], col("growth"), "before"
    )
    transitions = running_totals.withColumn(
        "paired", expr("before + growth > 0")
    ).filter(f"since = {_MIN_TIMESTAMP} OR paired <> (before > 0)")
    transitions = materialize(transitions, "turns")
    intervals = with_lead(transitions, "pair", ["since"], until="since").dropna(
        subset="until"
    )
    final_states = transitions.groupBy("pair").agg(
        max_by("paired", "since").alias("paired_now")
    )
    return (
        skew_join(
            many_side(intervals, "pair", ["since"], like=transitions),
            one_side(final_states, "pair"),
            "inner",
        )
        .filter("paired <> paired_now")
        .withColumn("change_type", expr("if(paired, 'lost', 'gained')"))
    )
