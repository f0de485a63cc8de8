from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import expr

from orthoweave.llm.mixing import (
    MixSettings,
    mix_documents,
    plan_mix,
    assign_cyclic_weights,
)
from orthoweave.llm.queries import source_mix
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text, split_words


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, budget, targets = (
        dict(zip(sources, cycle([5, 2, 1]))),
        1.5 * sum(sizes.values()),
        {},
    )
    while True:
        shares = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped_sources = [
            source for source in weights if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_matches_targets(planned_docs):
    """Check the plan against the reference targets, given one (text, source, plan row) per document."""
    by_source = defaultdict(list)
    for text, source, row in planned_docs:
        assert row.size == len(split_words(text)) and row.taken == row.copies * row.size
        by_source[source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows, epochs = by_source[source], target // max(sizes[source], 1)
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(epochs <= row.copies <= min(epochs + 1, 2) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def test_plan_meets_targets_for_edge_case_rows(odd_docs):
    plan = plan_mix(
        odd_docs, assign_cyclic_weights(odd_docs, (5, 2, 1)), carry=["text", "source"]
    )
    rows = plan.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_matches_targets((*row.doc, row) for row in rows)


def test_plan_handles_many_duplicates_and_source_without_words(spark, at_scale):
    rows = [(1, "one two", None, "c")] * 500 + [(2, None, None, "d")]
    rows += [(n, generate_text(n, 1 + n % 7), None, "ab"[n % 2]) for n in range(3, 300)]
    docs = make_corpus(spark, rows)
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), carry=["text", "source"]
    )
    assert_matches_targets((*row.doc, row) for row in plan.collect())


def test_small_budget_samples_in_proportion_to_quality(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'a' AS source"
    )
    quality = expr(
        "CASE doc_id % 4 WHEN 0 THEN 1 WHEN 1 THEN 3 WHEN 2 THEN double('nan') END"
    )
    mixed_df = mix_documents(
        docs, make_weights_df(spark, a=1), MixSettings(budget=0.04), quality
    )
    counts = Counter(row.doc_id % 4 for row in mixed_df.collect())
    assert (
        counts.total() == 800
        and 2.3 < counts[1] / counts[0] < 3.5
        and counts[2] + counts[3] < 15
    )


def test_mix_upsamples_whole_rows_and_is_independent_of_partitioning(spark, odd_docs):
    weights = make_weights_df(spark, bb=9, cc=1)
    settings = MixSettings(budget=0.05)
    mixed_df = mix_documents(odd_docs, weights, settings)
    copies = Counter((row.source, row.doc_id) for row in mixed_df.collect())
    assert mixed_df.columns == odd_docs.columns
    assert {(source, count) for (source, _), count in copies.items()} == {
        ("bb", 2),
        ("cc", 1),
    }
    assert_same_rows(
        mixed_df, mix_documents(odd_docs.repartition(7), weights, settings)
    )


def test_empty_corpus_returns_empty_mix(no_docs):
    assert (
        mix_documents(no_docs, assign_cyclic_weights(no_docs, (5, 2, 1))).collect()
        == []
    )


def test_plan_meets_targets_for_sample_corpus(spark, sample_extracts, sample_docs):
    rows_by_id = {
        row.doc_id: row for row in source_mix(spark, sample_extracts).collect()
    }
    assert_matches_targets(
        (doc.text, doc.source, rows_by_id[doc_id])
        for doc_id, doc in sample_docs.items()
    )
