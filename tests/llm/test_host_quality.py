import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from orthoweave.llm.host_quality import (
    beta_prior,
    evaluate_documents,
    filter_by_quality,
)
from orthoweave.llm.queries import quality_verdicts
from orthoweave.llm.sql import QUALITY_VERDICTS
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text, split_words

SIGNALS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def make_host_corpus(spark, hosts):
    """Create a corpus from a mapping of host to (clean, symbol-heavy) document counts."""
    symbol_heavy_text = generate_text(0, 60).replace(" ", "## ")
    texts = [
        (text, host)
        for host, (num_clean, num_bad) in hosts.items()
        for text in [generate_text(1, 60)] * num_clean + [symbol_heavy_text] * num_bad
    ]
    return make_corpus(
        spark, [(doc_id, text, None, host) for doc_id, (text, host) in enumerate(texts)]
    )


def rejected_hosts(docs):
    return {row.host for row in evaluate_documents(docs).filter("NOT kept").collect()}


def test_edge_case_signals_match_reference(odd_docs):
    actual = evaluate_documents(odd_docs).select("doc.doc_id", *SIGNALS)
    assert_same_rows(
        actual, [(row[0], *reference_signals(row[1])) for row in EDGE_CASE_ROWS]
    )


def test_rejects_low_quality_host_unless_sample_is_small(spark, at_scale):
    hosts = {f"good{n}": (18 + n % 3, 2 - n % 3) for n in range(30)}
    hosts |= {"farm": (6, 24), "tiny": (0, 1), "huge": (380, 20), None: (1, 30)}
    assert rejected_hosts(make_host_corpus(spark, hosts)) == {"farm"}


def test_groups_pages_by_domain(spark):
    hosts = {f"https://good{n}.example/page": (10, 0) for n in range(9)}
    hosts |= {
        f"http://{'WWW.' * (n % 2)}Farm.example:80/{n}": (0, 1) for n in range(12)
    }
    assert rejected_hosts(make_host_corpus(spark, hosts)) == {"farm.example"}


@pytest.mark.parametrize(
    "hosts", [{"only": (2, 8)}, {"a": (3, 7), "b": (3, 7), "c": (3, 7)}]
)
def test_no_host_is_rejected_when_failure_rates_are_equal(spark, hosts):
    assert rejected_hosts(make_host_corpus(spark, hosts)) == set()


def test_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 40, 8000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts = spark.createDataFrame(
        zip(doc_counts.tolist(), failure_counts.tolist()), ["documents", "failed"]
    )
    assert beta_prior(hosts) == pytest.approx((0.2, 10), rel=0.15)


def test_beta_prior_is_identical_across_partition_counts(spark):
    count_exprs = ["id % 37 + 7 AS documents", "id % 7 AS failed"]
    partitioned_dfs = [
        spark.range(500, numPartitions=n).selectExpr(*count_exprs) for n in (1, 3, 7)
    ]
    assert len(set(map(beta_prior, partitioned_dfs))) == 1


def test_filter_preserves_columns_and_passing_rows(odd_docs):
    filtered = filter_by_quality(odd_docs)
    expected = [
        row
        for row in EDGE_CASE_ROWS
        if row[3] != "odd" and not reference_signals(row[1])[-1]
    ]
    assert filtered.columns == odd_docs.columns
    assert_same_rows(filtered.select(filtered.columns[:4]), expected)


def test_empty_corpus_returns_no_verdicts(no_docs):
    assert evaluate_documents(no_docs).collect() == []


def test_sample_corpus_drops_only_base_rule_failures(
    spark, sample_extracts, sample_docs
):
    signals_by_id = {
        doc_id: reference_signals(row.text) for doc_id, row in sample_docs.items()
    }
    verdicts = quality_verdicts(spark, sample_extracts).select(
        "doc_id", *SIGNALS, "kept"
    )
    assert_same_rows(
        verdicts,
        [
            (doc_id, *signals, not signals[-1])
            for doc_id, signals in signals_by_id.items()
        ],
    )


def test_verdicts_and_smoothed_rates_match_reference_sql(spark, sample_docs, tmp_path):
    rows = [(row.text, row.source) for row in sample_docs.values()]
    rows += [(text, source) for _, text, _, source in EDGE_CASE_ROWS]
    rows += [
        (generate_text(n, 10 if n % 8 else 60), f"https://www.Farm.example/{n}")
        for n in range(80)
    ]
    docs = make_corpus(
        spark, [(doc_id, text, None, host) for doc_id, (text, host) in enumerate(rows)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    verdicts = quality_verdicts(spark, str(tmp_path))
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        assert_same_rows(verdicts, connection.sql(QUALITY_VERDICTS).to_arrow_table())
    assert (
        verdicts.filter(
            "host = 'farm.example' AND NOT base_failed AND NOT kept"
        ).count()
        == 10
    )
