import cProfile
import math
import pstats
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orthoweave.llm import pseudo_likelihood
from orthoweave.llm.characters import split_words
from orthoweave.llm.gradients import Adagrad, SparseAdagrad
from orthoweave.llm.pseudo_likelihood import (
    TrainingSettings,
    fit_masked_model,
    score_documents,
)
from orthoweave.llm.queries import pseudo_likelihood_scores
from orthoweave.llm.window_network import WindowNetwork, WindowShape
from orthoweave.runtime.workspace import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text

SMALL_WINDOW_SHAPE = WindowShape(reach=2, dimensions=8, hidden=16, base=4)


def generate_sequential_text(seed, num_words=60):
    """Return a cyclic sequence of synthetic words, each predictable from its neighbours."""
    return [f"w{(seed + n) % 20}" for n in range(num_words)]


@pytest.fixture
def network():
    num_weights = len(
        WindowNetwork.untrained(SMALL_WINDOW_SHAPE, np.ones(1), 0).weights
    )
    return WindowNetwork(
        SMALL_WINDOW_SHAPE, np.random.default_rng(0).normal(0, 0.3, num_weights)
    )


def test_word_hashes_are_independent_of_position():
    words = split_words(
        ["Painting, painted", "", f"{generate_text(1, 30_000)} PAINTING", "日本 a1-b"]
    )
    assert np.diff(words.bounds).tolist() == [3, 0, 30_001, 5]
    assert words.hashes[0] == words.hashes[30_003] != words.hashes[2]
    assert words.stems[0] == words.stems[2]
    assert len(set(words.hashes[3:30_003])) == len(
        set(generate_text(1, 30_000).split())
    )


def test_disabling_stems_does_not_change_word_hashes():
    texts = ["Painting, painted", "", generate_text(1, 30_000), "日本 a1-b"]
    with_stems = split_words(texts)
    without_stems = split_words(texts, stems=False)
    assert without_stems.hashes.tolist() == with_stems.hashes.tolist()
    assert without_stems.bounds.tolist() == with_stems.bounds.tolist()
    assert without_stems.stems.size == 0


def test_token_probabilities_at_a_position_sum_to_one(network):
    sequences = [
        np.array([5, 9, token, 2, 63]) for token in range(SMALL_WINDOW_SHAPE.vocabulary)
    ]
    probabilities = [
        math.exp(network.log_probabilities(sequence, np.array([2]))[0])
        for sequence in sequences
    ]
    assert sum(probabilities) == pytest.approx(1)


def test_context_is_bidirectional_and_stops_at_document_boundaries(network):
    def score_middle_token(tokens):
        sequence, positions = network.with_margins(
            np.array(tokens), np.array([0, 3, 4])
        )
        return network.log_probabilities(sequence, positions)[1]

    assert (
        score_middle_token([7, 2, 3, 4])
        != score_middle_token([1, 2, 3, 4])
        != score_middle_token([1, 2, 7, 4])
    )
    assert score_middle_token([1, 2, 3, 7]) == score_middle_token([1, 2, 3, 4])


def test_rare_word_class_and_common_word_probabilities_sum_to_one(network):
    tokens = [
        *range(-SMALL_WINDOW_SHAPE.vocabulary, 0),
        *range(1, SMALL_WINDOW_SHAPE.vocabulary),
    ]
    sequences = [np.array([5, -900, token, 2, 63]) for token in tokens]
    probabilities = [
        math.exp(network.log_probabilities(sequence, np.array([2]))[0])
        for sequence in sequences
    ]
    assert sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize("tokens", [[1, 50, 1, 7, 33], [-1, 50, -700, -700, -4096]])
def test_weight_update_matches_numerical_gradient_of_log_likelihood(network, tokens):
    sequence, positions = network.with_margins(np.array(tokens), np.array([0, 5]))
    initial_weights = network.weights.copy()
    network.learn(sequence, positions, network.optimisers(rate=1))

    def perturbed_log_likelihood(index, delta):
        weights = initial_weights.copy()
        weights[index] += delta
        return (
            WindowNetwork(SMALL_WINDOW_SHAPE, weights)
            .log_probabilities(sequence, positions)
            .sum()
        )

    for index in range(0, len(initial_weights), 7):
        gradient = (
            perturbed_log_likelihood(index, 1e-6)
            - perturbed_log_likelihood(index, -1e-6)
        ) / 2e-6
        update = network.weights[index] - initial_weights[index]
        assert update == pytest.approx(gradient / math.sqrt(10 + gradient**2), abs=1e-5)


@pytest.mark.parametrize("width", [1, 5, 16])
def test_sparse_adagrad_matches_dense_adagrad(width):
    rng = np.random.default_rng(0)
    sparse_weights, dense_weights = np.ones((2, 50, width), np.float32)
    sparse_optimiser = SparseAdagrad(sparse_weights, 0.1, 10)
    dense_optimiser = Adagrad(dense_weights, 0.1, 10)
    for num_lookups in (1, 30, 400, 30):
        rows = rng.integers(0, 40, num_lookups)
        gradients = rng.standard_normal((num_lookups, width), np.float32)
        dense_optimiser.step(np.eye(50, dtype=np.float32)[rows].T @ gradients)
        sparse_optimiser.step_rows(rows, gradients)
    assert sparse_weights == pytest.approx(dense_weights, abs=1e-6)


def test_grouped_sparse_updates_match_separate_dense_steps():
    rng = np.random.default_rng(0)
    sparse_weights, dense_weights = np.ones((2, 9, 4), np.float32)
    sparse_optimiser = SparseAdagrad(sparse_weights, 0.1, 10)
    dense_optimiser = Adagrad(dense_weights, 0.1, 10)
    rows, gradient_indices = np.array([[3, 0, 3, 3, 8, 3, 8], [0, 1, 2, 2, 0, 2, 1]])
    offsets = np.array([0, 3, 3, 6, 7])
    for group, start, stop in zip(
        sparse_optimiser.group(rows, gradient_indices, offsets), offsets, offsets[1:]
    ):
        gradients = rng.standard_normal((3, 4), np.float32)
        dense_optimiser.step(
            np.eye(9)[rows[start:stop]].T @ gradients[gradient_indices[start:stop]]
        )
        sparse_optimiser.step_grouped(group, gradients)
    assert sparse_weights == pytest.approx(dense_weights, abs=1e-6)


def test_function_calls_per_training_step_are_bounded(network, monkeypatch):
    tokens = np.random.default_rng(0).integers(
        -30, SMALL_WINDOW_SHAPE.vocabulary, 64 * 512
    )
    sequence, positions = network.with_margins(tokens, np.array([0, len(tokens)]))
    profiler = cProfile.Profile()
    original_step = network._step
    monkeypatch.setattr(
        network, "_step", lambda *batch: profiler.runcall(original_step, *batch)
    )
    network.learn(sequence, positions, network.optimisers(0.1, batch_tokens=512))
    assert pstats.Stats(profiler).total_calls / 64 < 100


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("own, others, expected", [(-500, 500, -80), (-500, 0, -40)])
def test_extreme_logits_are_clipped(own, others, expected):
    network = WindowNetwork.untrained(SMALL_WINDOW_SHAPE, np.ones(1), 0)
    network._biases[:] = [others, own, others, others]
    sequence, positions = network.with_margins(
        np.array([int("111", SMALL_WINDOW_SHAPE.base)]), np.array([0, 1])
    )
    assert network.log_probabilities(sequence, positions) == pytest.approx(
        3 * (expected - math.log(3))
    )
    network.learn(sequence, positions, network.optimisers(0.1))
    assert np.isfinite(network.weights).all()


def test_multi_batch_training_matches_batch_by_batch_training(network):
    tokens = np.random.default_rng(0).integers(
        -30, SMALL_WINDOW_SHAPE.vocabulary, 40_001
    )
    sequence, positions = network.with_margins(tokens, np.array([0, 7, 7, len(tokens)]))
    reference_network = WindowNetwork(SMALL_WINDOW_SHAPE, network.weights.copy())
    optimisers = reference_network.optimisers(0.1, batch_tokens=100)
    for start in range(0, len(positions), 100):
        reference_network.learn(sequence, positions[start : start + 100], optimisers)
    network.learn(sequence, positions, network.optimisers(0.1, batch_tokens=100))
    assert network.weights == pytest.approx(reference_network.weights)


def test_scoring_looks_up_embeddings_per_token_not_per_window(network):
    lookup_sizes = []

    class LookupCountingArray(np.ndarray):
        def take(self, rows, axis):
            lookup_sizes.append(len(rows))
            return np.asarray(self).take(rows, axis)

    tokens = np.random.default_rng(0).integers(
        -30, SMALL_WINDOW_SHAPE.vocabulary, 40_001
    )
    sequence, positions = network.with_margins(tokens, np.array([0, len(tokens)]))
    expected = [
        network.log_probabilities(sequence, position)[0]
        for position in positions[::500, None]
    ]
    network._embeddings = network._embeddings.view(LookupCountingArray)
    assert network.log_probabilities(sequence, positions)[::500] == pytest.approx(
        expected
    )
    assert sum(lookup_sizes) == pytest.approx(
        len(tokens) + 2 * np.sum(tokens < 0), rel=0.01
    )


def test_replicas_learn_word_order_from_full_corpus(spark):
    docs = make_corpus(
        spark, [(n, " ".join(generate_sequential_text(n))) for n in range(400)]
    )
    model = fit_masked_model(
        docs, TrainingSettings(SMALL_WINDOW_SHAPE, mask_rate=1, batch_tokens=64)
    )
    shuffled = random.Random(0).sample(generate_sequential_text(3), 60)
    texts = [
        " ".join(generate_sequential_text(3)),
        " ".join(shuffled),
        generate_text(0, 60),
    ]
    scores = (
        score_documents(make_corpus(spark, list(enumerate(texts))), model)
        .sort("doc_id")
        .collect()
    )
    ordered_ppl, shuffled_ppl, unseen_ppl = (row.pseudo_perplexity for row in scores)
    assert ordered_ppl < 2 and shuffled_ppl > 20 and unseen_ppl > 20


def test_every_position_is_a_training_target_once(no_docs, monkeypatch):
    settings = TrainingSettings(SMALL_WINDOW_SHAPE, epochs=0)
    targets = []
    predictor = fit_masked_model(no_docs, settings).predictor
    monkeypatch.setattr(
        WindowNetwork, "learn", lambda _, sequence, masked, __: targets.extend(masked)
    )
    batch = pa.record_batch({"text": [generate_text(n, 200) for n in range(10)]})
    list(pseudo_likelihood._train_replica([batch], predictor, settings, stage=0))
    assert len(targets) == len(set(targets)) == 2000


def test_vocabulary_contains_most_frequent_corpus_words(spark):
    texts = [generate_text(n, 200) for n in range(40)]
    docs = make_corpus(spark, list(enumerate(texts)))
    model = fit_masked_model(docs, TrainingSettings(SMALL_WINDOW_SHAPE, epochs=0))
    word_counts = Counter(split_words(texts).hashes.view(np.int64).tolist())
    assert (
        model.words.tolist()
        == sorted(word_counts, key=lambda word: (-word_counts[word], word))[:63]
    )
    assert model.rare_words == len(word_counts) - 63


def test_untrained_model_matches_unigram_distribution(spark, at_scale):
    rows = [(n // 2 or None, generate_text(n, 200 + n)) for n in [*range(40), 7, 7]]
    docs = make_corpus(spark, rows)
    scores = score_documents(
        docs, fit_masked_model(docs, TrainingSettings(SMALL_WINDOW_SHAPE, epochs=0))
    )
    texts = sorted((text.split() for _, text in rows), key=len)
    word_counts = Counter(word for text in texts for word in text)
    # Smoothing adds one pseudocount for the tokens and one for the rare-word classes.
    expected = [
        sum(math.log(word_counts[word] / (word_counts.total() + 2)) for word in text)
        for text in texts
    ]
    actual = [row.log_likelihood for row in scores.sort("n_tokens").collect()]
    assert actual == pytest.approx(expected, abs=0.05)


@pytest.fixture
def joined_words(monkeypatch):
    """Return a function that counts the word occurrences the last scoring run resolved with a join."""
    tables = {}

    def materialize_and_capture(df, label):
        tables[label] = materialize(df, label)
        return tables[label]

    monkeypatch.setattr(pseudo_likelihood, "materialize", materialize_and_capture)
    return lambda: Counter(
        word for row in tables["scores"].collect() for word in row.rare
    )


def test_words_are_not_shuffled_when_counts_fit_in_task_memory(spark, joined_words):
    docs = make_corpus(spark, [(n, generate_text(n, 200)) for n in range(40)])
    model = fit_masked_model(docs, TrainingSettings(SMALL_WINDOW_SHAPE, epochs=0))
    score_documents(docs, model)
    assert model.rare_words > 0
    assert not joined_words()


def test_join_fallback_gives_same_scores_when_counts_exceed_task_limit(
    spark, joined_words
):
    texts = [generate_text(n, 200 + n) for n in range(40)]
    model = fit_masked_model(
        make_corpus(spark, list(enumerate(texts))), TrainingSettings(SMALL_WINDOW_SHAPE)
    )
    word_counts = dict(model.counts.collect())
    # "x0x0x" is a synthetic word that does not occur in the training corpus.
    texts += [f"{texts[0]} {texts[1]} x0x0x", None, ""]
    docs = make_corpus(spark, [(n // 2 or None, text) for n, text in enumerate(texts)])
    expected = Counter(score_documents(docs, model, held_words=0).collect())
    assert len(joined_words()) == model.rare_words + 1
    for limit in (len(word_counts) - 1, len(word_counts)):
        assert Counter(score_documents(docs, model, limit).collect()) == expected
        joined_counts = joined_words()
        in_memory_counts = [
            count for word, count in word_counts.items() if word not in joined_counts
        ]
        assert len(model.words) < len(in_memory_counts) <= limit
        assert min(in_memory_counts) >= max(joined_counts.values())


def test_rare_words_are_learned_as_both_context_and_targets(spark):
    # Synthetic filler words take every vocabulary ID, so all words in the sequential texts are rare.
    fillers = " ".join(f"filler{n}" for n in range(SMALL_WINDOW_SHAPE.vocabulary))
    texts = [" ".join(generate_sequential_text(n)) for n in range(400)] + [
        f"{fillers} " * 4
    ] * 301
    docs = make_corpus(
        spark, list(enumerate(random.Random(0).sample(texts, len(texts))))
    )
    model = fit_masked_model(
        docs, TrainingSettings(SMALL_WINDOW_SHAPE, mask_rate=1, batch_tokens=64)
    )
    assert not np.isin(
        split_words(generate_sequential_text(0)).hashes.view(np.int64), model.words
    ).any()
    shuffled = random.Random(0).sample(generate_sequential_text(3), 60)
    texts = [
        " ".join(generate_sequential_text(3)),
        " ".join(shuffled),
        generate_text(0, 60),
    ]
    scores = (
        score_documents(make_corpus(spark, list(enumerate(texts))), model)
        .sort("doc_id")
        .collect()
    )
    ordered_ppl, shuffled_ppl, unseen_ppl = (row.pseudo_perplexity for row in scores)
    assert ordered_ppl < 3 and 20 < shuffled_ppl < unseen_ppl


def test_edge_case_rows_get_finite_scores(odd_docs):
    scores = score_documents(odd_docs, fit_masked_model(odd_docs)).collect()
    by_id = {row.doc_id: row[1:] for row in scores}
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert by_id[0] == by_id[1] == by_id[2] == (0, 0.0, None)
    assert by_id[12][0] == 60_000
    assert all(-math.inf < row.log_likelihood < 0 for row in scores if row.n_tokens)


def test_empty_corpus_returns_no_scores(no_docs):
    assert score_documents(no_docs, fit_masked_model(no_docs)).collect() == []


def test_symbol_heavy_text_has_higher_perplexity_than_prose(
    spark, sample_extracts, sample_docs
):
    rows = pseudo_likelihood_scores(spark, sample_extracts).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == {
        doc_id: len(doc.text.split()) for doc_id, doc in sample_docs.items()
    }
    perplexity = np.array([row.pseudo_perplexity for row in rows])
    is_junk = np.array(["###" in sample_docs[row.doc_id].text for row in rows])
    assert np.mean(perplexity[is_junk, None] > perplexity[~is_junk]) > 0.85
