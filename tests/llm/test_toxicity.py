import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from orthoweave.llm import text_cnn, toxicity
from orthoweave.llm.examples import SampleLimits
from orthoweave.llm.queries import toxicity_scores
from orthoweave.llm.text_cnn import NetworkSettings, train_network
from orthoweave.llm.toxicity import (
    calibrated_threshold,
    fit_toxicity_model,
    score_documents,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text

# Synthetic insults for two synthetic languages.
INSULTS = {"aa": ["blorp", "snarfle"], "bb": ["grunzel", "quaxig"]}


def generate_text_with_phrase(seed, phrase, lang="aa", words=60):
    tokens = generate_text(seed, words, lang).split()
    tokens.insert(random.Random(seed).randrange(words + 1), phrase)
    return " ".join(tokens)


def make_labelled_example(doc_id):
    lang = ("aa", "bb")[doc_id % 2]
    is_toxic = doc_id % 5 == 0
    insult = INSULTS[lang][doc_id // 10 % 2] if is_toxic else ""
    return doc_id, generate_text_with_phrase(doc_id, insult, lang), lang, int(is_toxic)


@pytest.fixture(scope="module")
def model(spark):
    rows = [make_labelled_example(doc_id) for doc_id in range(600)]
    labelled_df = spark.createDataFrame(rows, "doc_id text lang toxic".split())
    return fit_toxicity_model(labelled_df, labelled_df)


def test_flags_unseen_toxic_documents_in_both_languages(spark, model):
    rows = [make_labelled_example(doc_id) for doc_id in range(1000, 1100)]
    scored_df = score_documents(make_corpus(spark, [row[:3] for row in rows]), model)
    assert_same_rows(
        scored_df.select("doc_id", "flagged"), [(row[0], row[3] == 1) for row in rows]
    )
    assert set(model.thresholds) == {"aa", "bb"}


def test_detects_insults_regardless_of_position_case_and_punctuation(
    model, monkeypatch
):
    clean_text = generate_text(5, 300)
    texts = [clean_text, f"{clean_text} BLORP!", f"blorp, {clean_text}"]
    scores = model.network.probabilities(texts)
    assert scores[0] < 0.3 < min(scores[1:])
    monkeypatch.setattr(text_cnn, "_WINDOWS_AT_ONCE", 7)
    assert model.network.probabilities(texts) == pytest.approx(scores, rel=1e-4)


def test_wide_convolution_filters_capture_word_order():
    phrases = ["zap you", "you zap"] * 300
    texts = [
        generate_text_with_phrase(i, phrase, words=6)
        for i, phrase in enumerate(phrases)
    ]
    labels = np.array([phrase == "zap you" for phrase in phrases])
    settings = NetworkSettings(epochs=12, learning_rate=0.2)
    network = train_network(texts[:500], labels[:500], 0.5, settings)
    assert np.mean((network.probabilities(texts[500:]) > 0.5) == labels[500:]) > 0.95


def test_threshold_converges_to_language_optimum_as_sample_size_grows():
    histogram = np.zeros((2, 100), int)
    assert calibrated_threshold(histogram, 0.3) == 0.3
    histogram[0, 59], histogram[1, 90] = 5, 5
    assert calibrated_threshold(histogram, 0.3) == pytest.approx(0.45)
    assert calibrated_threshold(histogram * 1000, 0.3) == pytest.approx(0.6, abs=0.001)


def test_each_labelled_row_is_used_for_either_training_or_calibration(
    spark, monkeypatch
):
    train_spy = Mock(wraps=train_network)
    calibrate_spy = Mock(wraps=calibrated_threshold)
    monkeypatch.setattr(toxicity, "train_network", train_spy)
    monkeypatch.setattr(toxicity, "calibrated_threshold", calibrate_spy)
    rows = [(doc_id, *make_labelled_example(doc_id % 300)[1:]) for doc_id in range(400)]
    labelled_df = spark.createDataFrame(rows, "doc_id text lang toxic".split())
    fit_toxicity_model(
        labelled_df, labelled_df, NetworkSettings(min_steps=1), SampleLimits(rows=40)
    )

    train_texts = set(train_spy.call_args.args[0])
    holdout_counts = Counter(
        (lang, label) for _, text, lang, label in rows if text not in train_texts
    )
    total_counts, *lang_counts = (
        call.args[0].sum(axis=1) for call in calibrate_spy.call_args_list
    )
    expected = [(holdout_counts[lang, 0], holdout_counts[lang, 1]) for lang in INSULTS]
    assert train_texts and sorted(map(tuple, lang_counts)) == sorted(expected)
    assert total_counts * calibrate_spy.call_args.args[2] == pytest.approx([320, 80])


def test_class_weights_compensate_for_downsampled_label():
    histogram = np.zeros((2, 100), int)
    histogram[0, 50], histogram[1, 40], histogram[1, 90] = 3000, 1000, 1000
    assert calibrated_threshold(histogram, 0.3) > 0.5
    assert calibrated_threshold(histogram, 0.3, weights=(1, 10)) == 0.3


def test_training_and_scoring_handle_edge_case_rows(spark, odd_docs):
    label_rows = [
        (0, 0),
        (1, 1),
        (12, 0),
        (100, 1),
        (101, None),
        (None, 1),
        (202, 1),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id int, toxic int")
    edge_case_model = fit_toxicity_model(
        odd_docs, labels_df, NetworkSettings(min_steps=1)
    )
    scores = score_documents(odd_docs, edge_case_model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )


def test_training_skips_rows_missing_id_or_label_and_counts_duplicates(spark, odd_docs):
    label_rows = [(0, 1), (1, 1), (101, None), (None, 0), (202, 1), (999, 0)]
    all_toxic_model = fit_toxicity_model(
        odd_docs, spark.createDataFrame(label_rows, "doc_id int, toxic int")
    )
    assert all_toxic_model.network.probabilities(["any text"]) == pytest.approx(
        [5.1 / 6]
    )


def test_model_fitted_without_labels_flags_nothing(no_docs, odd_docs):
    empty_model = fit_toxicity_model(no_docs, no_docs.withColumn("toxic", lit(1)))
    assert score_documents(no_docs, empty_model).collect() == []
    scored_df = score_documents(odd_docs, empty_model).select(
        F.round("score", 3), "flagged"
    )
    assert_same_rows(scored_df.distinct(), [(0.1, False)])


def test_classifies_held_out_sample_documents(spark, sample_extracts):
    labels_df = spark.read.parquet(f"{sample_extracts}/labels.parquet")
    scored_df = (
        toxicity_scores(spark, sample_extracts)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    flag_rate_by_label = dict(scored_df.groupBy("toxic").avg("predicted").collect())
    assert flag_rate_by_label[1] > 0.6 and flag_rate_by_label[0] < 0.1
