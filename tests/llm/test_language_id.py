from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from orthoweave.llm import language_id
from orthoweave.llm.examples import (
    SampleLimits,
    draw_stratified_sample,
    text_digest,
    text_size,
)
from orthoweave.llm.language_id import (
    LanguageSettings,
    fit_language_model,
    filter_by_language,
    count_ngrams,
)
from orthoweave.llm.queries import predicted_languages
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, make_corpus, generate_text

LABELLED_DOCS = [
    (n, generate_text(n, 30, lang), lang) for n, lang in enumerate([*SYLLABLES] * 60)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_corpus(spark, LABELLED_DOCS))


def has_letter(text):
    return any(character.isalpha() for character in text or "")


def test_ngram_counts_cover_full_text(monkeypatch):
    text = "Abab, 12 ÄB!" * 50
    normalized = " " + "abab äb " * 50
    expected = Counter(
        normalized[n : n + k] for k in (1, 2, 3) for n in range(len(normalized) - k + 1)
    )
    buckets, counts = count_ngrams(text, LanguageSettings())
    assert sorted(counts) == sorted(expected.values())
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 7)
    assert np.array_equal(count_ngrams(text, LanguageSettings()), (buckets, counts))


def test_idf_uses_all_rows_regardless_of_sample_size(spark):
    settings = LanguageSettings(sample=SampleLimits(rows=9))
    doc_freqs = np.zeros(2**settings.hash_bits)
    for _, text, _ in LABELLED_DOCS:
        doc_freqs[count_ngrams(text, settings)[0]] += 1
    idf = fit_language_model(make_corpus(spark, LABELLED_DOCS), settings).idf
    assert np.allclose(idf, 1 + np.log((1 + len(LABELLED_DOCS)) / (1 + doc_freqs)))


def test_stratified_sample_respects_limits_and_includes_rare_labels(spark):
    rows = [(n, generate_text(n, 10), "common") for n in range(2000)] + [
        (-1, "a rare text", "rare")
    ] * 3
    docs = make_corpus(spark, rows)
    limits = SampleLimits(rows=50, text_bytes=1500)
    labelled_df = docs.select(text_digest(), text_size(), col("lang").alias("label"))
    examples = draw_stratified_sample(labelled_df, docs, limits)
    assert sum(map(len, examples.texts)) <= 1500 and examples.labels.count("rare") == 1
    held_out = {
        row.text for row in docs.filter(limits.holds_back(text_digest())).collect()
    }
    assert 150 < len(held_out) < 250 and not held_out & set(examples.texts)


def test_prediction_does_not_truncate_long_text(spark, model):
    docs = make_corpus(
        spark, [(1, f"{generate_text(1, 300, 'aa')} {generate_text(2, 90_000, 'bb')}")]
    )
    assert docs.select(model.predict("text")["lang"]).first()[0] == "bb"


def test_stronger_l1_penalty_gives_sparser_weights(spark, model):
    sparse_model = fit_language_model(
        make_corpus(spark, LABELLED_DOCS), replace(model.settings, l1=0.3)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )
    texts = [generate_text(1000, 30, lang) for lang in sparse_model.languages]
    assert sparse_model.logits(texts).argmax(axis=1).tolist() == [0, 1, 2]


def test_temperature_scaling_calibrates_confidence_on_noisy_labels(spark):
    languages = [*SYLLABLES] * 500
    rows = [
        (n, generate_text(n, 8, lang), languages[n - (n % 4 == 0)])
        for n, lang in enumerate(languages)
    ]
    noisy_model = fit_language_model(
        make_corpus(spark, rows), LanguageSettings(learning_rate=20)
    )
    unseen_df = make_corpus(
        spark,
        [(n, generate_text(-n, 8, lang)) for n, lang in enumerate(languages, 5000)],
    )
    assert noisy_model.temperature > 1
    assert (
        0.6
        < unseen_df.select(avg(noisy_model.predict("text")["score"])).first()[0]
        < 0.85
    )


def test_fit_and_predict_handle_edge_case_rows(odd_docs):
    prediction = fit_language_model(odd_docs).predict("text")
    for text, (lang, score) in odd_docs.select("text", prediction).collect():
        assert (
            (lang in SYLLABLES and 0 < score <= 1)
            if has_letter(text)
            else lang == "und"
        )


def test_filter_preserves_schema_and_row_values(odd_docs, model):
    filtered_df = filter_by_language(odd_docs, model, min_score=0.9, languages=["cc"])
    assert filtered_df.schema == odd_docs.schema
    assert_same_rows(
        filtered_df.select(filtered_df.columns[:4]),
        [row for row in EDGE_CASE_ROWS if row[2] == "cc"],
    )


def test_model_fitted_on_empty_corpus_predicts_undetermined(no_docs, odd_docs):
    empty_model = fit_language_model(no_docs)
    assert_same_rows(
        odd_docs.select(empty_model.predict("text")).distinct(), [(("und", 0.0),)]
    )
    assert filter_by_language(odd_docs, empty_model).count() == sum(
        has_letter(row[1]) for row in EDGE_CASE_ROWS
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_extracts, sample_docs):
    rows = predicted_languages(spark, sample_extracts).collect()
    is_correct = [
        row.lang_pred == sample_docs[row.doc_id].lang for row in rows if row.held_out
    ]
    assert (
        len(rows) == len(sample_docs)
        and len(is_correct) > 250
        and np.mean(is_correct) > 0.97
    )
