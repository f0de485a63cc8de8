"""Quality rules on documents, and verdicts on the hosts whose documents fail them too often.

A host that mostly serves junk is not to be trusted with the rest either. But two failures among a
host's two documents prove little, so each host's failure rate is shrunk towards that of hosts in
general, under a beta prior that is fitted to all of them. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from orthoweave.llm.corpus import WORD_PATTERN, symbol_count, text_or_empty
from orthoweave.operators.joins import many_side, one_side, skew_join
from orthoweave.runtime.workspace import materialize

# A document that fails one of these is dropped whatever its host; the others count against hosts.
BASE_RULES = ("short", "repetitive")

_WINDOW_WORDS = 3
# The prior weighs as much as this many documents, at the least and at the most.
_PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Limits for a document, in words or percent, and for the share of a host's that may fail."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Per rule, whether a row with the columns of :func:`text_signals` fails it."""
        words, lines = col("n_words"), col("n_lines")
        return {
            "short": words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeated_percent * words,
            "symbols": 100 * col("n_symbols") > self.max_symbols_per_100_words * words,
            "duplicate_lines": 100 * col("n_dup_lines")
            > self.max_duplicate_line_percent * lines,
        }


def evaluate_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host: str = "source",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Per row: its signals, ``base_failed``, its ``host`` with its ``shrunk_rate``, and ``kept``.

    A document is kept unless it fails a base rule or its host is rejected. The column ``host``
    holds names or URLs. The columns in ``carry`` come along in the struct ``doc``.

    A null or empty text has no words and fails. A row without a host is judged by the base rules
    alone. Repeated rows count each time, a rate that ties with the limit passes, and an empty
    corpus gives no rows.
    """
    measured = docs.select(
        struct(*carry).alias("doc"),
        extract_domain(col(host)).alias("host"),
        monotonically_increasing_id().alias("row"),
        compute_text_signals(text_or_empty()),
    )
    measured = materialize(measured, "signals")
    verdicts = evaluate_hosts(measured, rules).select("host", "shrunk_rate", "rejected")
    base_failed = reduce(or_, (rules.failures()[rule] for rule in BASE_RULES))
    return (
        skew_join(many_side(measured, "host", ["row"]), one_side(verdicts, "host"))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~base_failed & ~col("rejected").eqNullSafe(True))
        .drop("row", "rejected")
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """The rows that :func:`judge_documents` keeps."""
    return evaluate_documents(docs, rules, host, ["*"]).filter("kept").select("doc.*")


def evaluate_hosts(
    measured: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per ``host``: its ``documents``, its failures by rule and in all, and the verdict.

    A host is ``rejected`` if its ``shrunk_rate`` of failing documents exceeds the limit and it
    fails more often than hosts in general do. So the prior alone never condemns a host.
    """
    failures = rules.failures()
    hosts = measured.dropna(subset="host").groupBy("host")
    hosts = hosts.agg(
        F.count("*").alias("documents"),
        *(count_if(failed).alias(rule) for rule, failed in failures.items()),
        count_if(reduce(or_, failures.values())).alias("failed"),
    )
    hosts = materialize(hosts, "hosts")
    mean, strength = beta_prior(hosts)
    failed = col("failed")
    documents = col("documents")
    shrunk = (failed + mean * strength) / (documents + strength)
    rejected = (shrunk > rules.max_host_failure_rate) & (
        F.round(failed / documents - mean, 9) > 0
    )
    return hosts.withColumns({"shrunk_rate": shrunk, "rejected": rejected})


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The mean and the strength (alpha plus beta) of the hosts' true rates, from their moments.

    Observed rates vary because hosts differ and because each has only so many documents. The second
    part is known, and is taken off. Where no difference remains, the prior is as strong as allowed.
    """
    rate = col("failed") / col("documents")
    # Decimals add up to the same sum in any order, so a retry cannot move a verdict.
    terms = (
        term.cast("decimal(19, 18)")
        for term in (rate, rate * rate, 1 / col("documents"))
    )
    count, *sums = hosts.agg(F.count("*"), *map(F.sum, terms)).first()
    mean, mean_square, by_chance = (
        float(total / count) if count else 0.0 for total in sums
    )
    variance = (mean_square - mean**2) * count / (count - 1) if count > 1 else 0.0
    weakest, strongest = _PRIOR_STRENGTHS
    if variance <= 0 or by_chance == 1:
        return mean, strongest
    correlation = (variance / (mean * (1 - mean)) - by_chance) / (1 - by_chance)
    return mean, max(weakest, 1 / max(correlation, 1 / (strongest + 1)) - 1)


def extract_domain(host: Column) -> Column:
    """A URL's host name, in lower case and without ``www.``; any other name stays as it is."""
    name = regexp_extract(host, r"^\w+://(?:[^/?#@]*@)?(?i:www\.)?([^/?#:]+)", 1)
    return when(name != "", lower(name)).otherwise(host.cast("string"))


def compute_text_signals(text: Column) -> Column:
    """The columns that rules look at, all counted over the whole non-null ``text``.

    ``n_words`` and ``word_chars`` count words and their code points, and ``n_symbols`` symbols.
    ``n_lines`` counts lines with a word, and ``n_dup_lines`` those that equal an earlier one.
    ``n_repeat_words`` counts the words in runs of three that occur more than once.
    """

    def signals(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": symbol_count(text),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > _WINDOW_WORDS, _measure_ngram_repetition(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    # As the argument of a lambda, the text is split once however often its parts are used.
    return inline(transform(array(parts), signals))


def _measure_ngram_repetition(words: Column) -> Column:
    """Sort a text's windows by their 64-bit hashes, which puts equal ones side by side."""

    def window(start: Column) -> Column:
        digest = xxhash64(*(words[start + n] for n in range(_WINDOW_WORDS)))
        return struct(digest.alias("digest"), start.alias("start"))

    def covered_words(windows: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before, after = (get(windows, place + step)["digest"] for step in (-1, 1))
            return (window["digest"] == before) | (window["digest"] == after)

        starts = F.filter(windows, has_twin)["start"]
        places = transform(
            starts, lambda start: sequence(start, start + _WINDOW_WORDS - 1)
        )
        return size(array_distinct(flatten(places)))

    windows = transform(sequence(lit(0), size(words) - _WINDOW_WORDS), window)
    return transform(array(sort_array(windows)), covered_words)[0]
