"""Score documents by masked pseudo-likelihood under a model trained on the corpus itself.

Each token in a document is masked in turn and predicted from its left and right context, and the
log probabilities are summed (Salazar et al., 2020). Garbled or out-of-distribution text scores low.

The vocabulary is built from the full corpus, and every token is used for training. Training runs in
stages: each task trains a replica of the network on its own partition, and the replicas' weight
deltas are averaged before the next stage.

Every word has its own probability. The network predicts the most frequent words directly. For any
other word it predicts a hashed class, whose probability is scaled by the word's exact relative
frequency in that class (Brown et al., 1992). The word counts grow with the corpus, so they are
stored in a table and joined. Scoring tasks keep a bounded number of the highest counts in memory,
which removes the hot keys from that join.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    rint,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from orthoweave.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    map_texts,
    iter_text_chunks,
)
from orthoweave.llm.characters import WordBatch, split_words
from orthoweave.llm.gradients import aligned_copy
from orthoweave.llm.window_network import RARE_TOKEN_ID, WindowNetwork, WindowShape
from orthoweave.runtime.workspace import materialize

_CHUNKS_PER_COUNT_BATCH = 16
_BLOCK_WEIGHTS = 1024
_WEIGHT_DELTA_SCHEMA = "block long, examples long, change binary"
_PREDICTION_SCHEMA = "n_tokens long, log_likelihood double, held long, rare array<long>"
# Fixed-point unit for log counts. Summing them as integers makes results independent of row order.
_LOG_UNIT = 2.0**-28


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters for the masked model.

    Each epoch masks every token in turn, unless ``mask_rate`` is below 1. An epoch is split into
    ``stages``, and the replicas are averaged after each stage.
    """

    shape: WindowShape = WindowShape()
    epochs: int = 1
    stages: int = 3
    mask_rate: float = 1.0
    batch_tokens: int = 512
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class WordPredictor:
    """Model state sent to each task: network weights, vocabulary hashes and per-class counts."""

    shape: WindowShape
    weights: np.ndarray
    words: np.ndarray
    class_uses: np.ndarray

    def tokens(self, words: WordBatch) -> np.ndarray:
        """Map words to token ids. Out-of-vocabulary words get a negative id from their hash."""
        tokens = pd.Index(self.words).get_indexer(words.hashes.view(np.int64)) + 1
        rare_idx = np.flatnonzero(tokens == RARE_TOKEN_ID)
        tokens[rare_idx] = _hashes_to_tokens(words.hashes[rare_idx], self.shape)
        return tokens

    def predict(self, texts: pa.Array, log_uses: pd.Series) -> pa.Array:
        """Return each text's token count and log likelihood, assuming a count of 1 per rare word.

        ``held`` sums the log counts of the rare words found in ``log_uses``, and ``rare`` lists the
        hashes of the remaining rare words.
        """
        network = WindowNetwork(self.shape, self.weights)
        words = _tokenize(texts)
        tokens = self.tokens(words)
        token_counts = np.diff(words.bounds)
        log_probs = network.log_probabilities(
            *network.with_margins(tokens, words.bounds)
        )
        rare_idx = np.flatnonzero(tokens < 0)
        class_counts = self.class_uses[self.shape.classes(tokens[rare_idx])]
        log_probs[rare_idx] -= np.log(class_counts + self.unseen_uses)
        text_idx = np.repeat(np.arange(len(texts)), token_counts)
        log_likelihoods = np.bincount(text_idx, log_probs, len(texts)).astype(
            np.float64
        )

        lookup_idx = log_uses.index.get_indexer(words.hashes[rare_idx].view(np.int64))
        hits = rare_idx[lookup_idx >= 0]
        misses = rare_idx[lookup_idx < 0]
        prefix_sums = sizes_to_offsets(log_uses.to_numpy()[lookup_idx[lookup_idx >= 0]])
        hit_sums = np.diff(prefix_sums[np.searchsorted(hits, words.bounds)])
        offsets = np.searchsorted(misses, words.bounds).astype(np.int32)
        hashes = pa.ListArray.from_arrays(offsets, words.hashes[misses].view(np.int64))
        names = ["n_tokens", "log_likelihood", "held", "rare"]
        return pa.StructArray.from_arrays(
            [token_counts, log_likelihoods, hit_sums, hashes], names
        )

    @property
    def unseen_uses(self) -> float:
        """Per-class pseudocount for unseen words, which sums to 1 across all classes."""
        return 1 / self.shape.vocabulary


@dataclass(frozen=True)
class MaskedModel:
    """A trained ``predictor`` and a scratch table of counts (``uses``) keyed by ``word`` hash."""

    predictor: WordPredictor
    counts: DataFrame

    @property
    def words(self) -> np.ndarray:
        """Hashes of the directly predicted words, in descending order of frequency."""
        return self.predictor.words

    @property
    def rare_words(self) -> int:
        """Number of distinct words predicted through their hashed class."""
        return self.counts.count() - len(self.words)


def fit_masked_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> MaskedModel:
    """Count words and train a masked model on all documents, including duplicate rows.

    Token ids are assigned by frequency, with ties broken by hash. One replica is trained per
    partition, so partitioning the same rows differently gives a slightly different model.
    """
    counts = docs.select("text").mapInArrow(_count_words, "word long, uses long")
    counts = materialize(
        counts.groupBy("word").agg(F.sum("uses").alias("uses")), "words"
    )
    model = _init_predictor(counts, settings)
    for stage in range(settings.epochs * settings.stages):
        epoch, epoch_stage = divmod(stage, settings.stages)
        in_stage = (
            pmod(xxhash64(lit(epoch), "doc_id"), lit(settings.stages)) == epoch_stage
        )
        train = partial(_train_replica, model=model, settings=settings, stage=stage)
        deltas = (
            docs.where(in_stage).select("text").mapInArrow(train, _WEIGHT_DELTA_SCHEMA)
        )
        # Average each weight block in one task so the driver collects only one copy of the model.
        averaged = (
            deltas.repartition("block")
            .mapInArrow(_average_blocks, _WEIGHT_DELTA_SCHEMA)
            .toArrow()
        )
        if len(averaged):
            delta = b"".join(averaged.sort_by("block")["change"].to_pylist())
            model = replace(
                model, weights=model.weights + np.frombuffer(delta, np.float16)
            )
    return MaskedModel(model, counts)


def score_documents(
    docs: DataFrame, model: MaskedModel, held_words: int = 2**20
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` for each row.

    A text that is null or has no tokens gets 0 tokens, a log likelihood of 0 and a null perplexity.
    Each task keeps at most ``held_words`` word counts in memory, and the rest are joined.
    Raising this limit trades memory for speed and does not affect the scores.
    """
    predict = partial(
        model.predictor.predict, log_uses=_collect_top_log_counts(model, held_words)
    )
    prediction = map_texts("text", predict, _PREDICTION_SCHEMA).alias("prediction")
    predicted = docs.select("doc_id", prediction).select("doc_id", "prediction.*")
    # doc_id may be null or duplicated, so add a surrogate key and materialize it to keep it stable.
    predicted = materialize(
        predicted.withColumn("row", monotonically_increasing_id()), "scores"
    )
    log_count = _fixed_point_log(coalesce("uses", lit(model.predictor.unseen_uses)))
    rare_log_counts = (
        predicted.select("row", explode("rare").alias("word"))
        .join(model.counts, "word", "left")
        .groupBy("row")
        .agg(F.sum(log_count).alias("joined"))
    )
    fixed_point_sum = col("held") + coalesce("joined", lit(0))
    log_likelihood = col("log_likelihood") + fixed_point_sum * _LOG_UNIT
    scored = predicted.join(rare_log_counts, "row", "left").select(
        "doc_id", "n_tokens", log_likelihood.alias("log_likelihood")
    )
    perplexity = exp(try_divide(-col("log_likelihood"), col("n_tokens")))
    return scored.withColumn("pseudo_perplexity", perplexity)


def _fixed_point_log(uses: Column) -> Column:
    return rint(log(uses) / _LOG_UNIT).cast("long")


def _collect_top_log_counts(model: MaskedModel, limit: int) -> pd.Series:
    """Collect log counts by word for up to ``limit`` words, using a power-of-two count cutoff."""
    bucket = floor(log2("uses"))
    histogram = model.counts.groupBy(bucket.alias("level")).count().toArrow()
    histogram = histogram.sort_by([("level", "descending")])
    top_buckets = histogram["level"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    top_words = model.counts.where(bucket.isin(top_buckets.tolist()))
    top_words = top_words.select(
        "word", _fixed_point_log(col("uses")).alias("units")
    ).toArrow()
    return pd.Series(top_words["units"].to_numpy(), top_words["word"].to_numpy())


def _init_predictor(counts: DataFrame, settings: TrainingSettings) -> WordPredictor:
    shape = settings.shape
    top_words = counts.sort(desc("uses"), "word").limit(shape.vocabulary - 1).toArrow()
    words = top_words["word"].to_numpy()
    word_counts = top_words["uses"].to_numpy()

    word_class = (shiftrightunsigned("word", 32) % shape.vocabulary).alias("class")
    classes = counts.groupBy(word_class).agg(F.sum("uses").alias("uses")).toArrow()
    class_counts = np.zeros(shape.vocabulary, np.int64)
    class_counts[classes["class"].to_numpy()] = classes["uses"].to_numpy()
    np.subtract.at(
        class_counts, shape.classes(_hashes_to_tokens(words, shape)), word_counts
    )

    token_counts = np.pad(word_counts, (1, shape.vocabulary - 1 - len(word_counts)))
    token_counts[RARE_TOKEN_ID] = class_counts.sum() + 1
    network = WindowNetwork.untrained(
        shape, np.append(token_counts, class_counts), settings.seed
    )
    return WordPredictor(shape, network.weights, words, class_counts)


def _hashes_to_tokens(hashes: np.ndarray, shape: WindowShape) -> np.ndarray:
    """Derive negative token ids from the upper 32 bits of each hash, which are the best mixed."""
    return ~(
        (hashes.view(np.uint64) >> np.uint64(32)).view(np.int64) % shape.vocabulary**2
    )


def _tokenize(texts: pa.Array) -> WordBatch:
    """Split texts into words without splitting on symbols.

    As separate tokens, symbols would be easy to predict and would inflate the scores of junk text.
    """
    return split_words(texts.to_pylist(), at_symbols=False, stems=False)


def _iter_batch_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (chunk for batch in batches for chunk in iter_text_chunks(batch["text"]))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = (_tokenize(texts).hashes for texts in _iter_batch_text_chunks(batches))
    while hash_chunks := list(islice(hashes, _CHUNKS_PER_COUNT_BATCH)):
        words, counts = np.unique(np.concatenate(hash_chunks), return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "uses": counts})


def _train_replica(
    batches: Iterable[pa.RecordBatch],
    model: WordPredictor,
    settings: TrainingSettings,
    stage: int,
) -> Iterator[pa.RecordBatch]:
    network = WindowNetwork(model.shape, aligned_copy(model.weights))
    n_examples = 0
    learning_rate = settings.learning_rate / math.sqrt(1 + stage)
    optimisers = network.optimisers(learning_rate, settings.batch_tokens)
    rng = np.random.default_rng([settings.seed, stage])
    for words in map(_tokenize, _iter_batch_text_chunks(batches)):
        padded_tokens, positions = network.with_margins(
            model.tokens(words), words.bounds
        )
        masked = rng.permutation(
            positions[rng.random(len(positions)) < settings.mask_rate]
        )
        network.learn(padded_tokens, masked, optimisers)
        n_examples += len(masked)
    if n_examples:
        delta = (network.weights - model.weights).astype(np.float16)
        starts = np.arange(0, len(delta), _BLOCK_WEIGHTS)
        blocks = to_binary_array(delta, np.append(starts, len(delta)))
        yield pa.record_batch(
            {
                "block": starts,
                "examples": np.full(len(starts), n_examples),
                "change": blocks,
            }
        )


def _average_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the deltas of each block in this partition, weighted by replica example count."""
    sums = defaultdict(float)
    example_counts = defaultdict(int)
    for row in (row for batch in batches for row in batch.to_pylist()):
        delta = np.frombuffer(row["change"], np.float16).astype(np.float64)
        sums[row["block"]] += row["examples"] * delta
        example_counts[row["block"]] += row["examples"]
    if sums:
        means = [
            (sums[block] / example_counts[block]).astype(np.float16).tobytes()
            for block in sums
        ]
        yield pa.record_batch(
            {
                "block": list(sums),
                "examples": list(example_counts.values()),
                "change": means,
            }
        )
