"""Score texts for toxicity using logistic regression trained with FTRL-proximal.

Features indicate the presence of unigrams, bigrams and skip-grams, hashed to 32 bits. FTRL uses
per-feature learning rates, and its L1 penalty drives nearly all weights to exactly zero (McMahan et
al., 2013). Tasks train on shards of the examples and Spark averages their weights. The resulting
sparse model is serialized with the scoring tasks, so scoring requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, pmod, xxhash64

from accrue.llm.arrays import (
    GOLDEN_GAMMA,
    splitmix64_mix,
    offsets_to_parent_indices,
    apply_text_kernel,
    run_offsets,
    iter_text_chunks,
    utf8_bytes,
    hash_words,
)
from accrue.llm.scratch import Scratch
from accrue.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

TOXICITY_THRESHOLD = 0.7

_NORMALIZATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"
_BIAS_FEATURE = -1
_FILTER_SIZE = 1 << 20
_CHUNK_BYTES = 1 << 18
# Additive smoothing: a pseudo-count of neutral texts that shrinks each log-count ratio toward zero.
_PRIOR_TEXTS = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for training the classifier.

    ``rate``, ``smoothing``, ``l1`` and ``l2`` are FTRL's alpha, beta, lambda 1 and lambda 2. Each
    epoch drops a ``dropout`` fraction of a text's features, so that each toxic term becomes
    predictive on its own. Skip-grams skip up to ``max_skip`` words, and each shard ignores features
    that occur in fewer than ``min_texts`` of its texts.

    At most ``max_examples`` labels are used, sampled by a hash of their ids, and each task holds
    about ``shard_bytes`` of text. ``max_weights`` caps the model size if the L1 penalty does not.
    """

    rate: float = 1.5
    smoothing: float = 1.0
    l1: float = 2.0
    l2: float = 0.0
    epochs: int = 5
    dropout: float = 0.5
    max_skip: int = 2
    min_texts: int = 2
    max_examples: int = 200_000
    shard_bytes: int = 1 << 24
    max_weights: int = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: sorted feature hashes and their non-zero weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    max_skip: int

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts use only the bias."""
        return apply_text_kernel(self._score, "double", text, _CHUNK_BYTES)

    def _score(self, texts: pa.Array) -> pa.Array:
        text_indices, hashes = hashed_features(texts, self.max_skip)
        candidates = np.flatnonzero(self._filter[hashes & (_FILTER_SIZE - 1)])
        text_indices, hashes = _distinct_text_features(
            text_indices[candidates], hashes[candidates]
        )
        positions = np.searchsorted(self.features, hashes, "right") - 1
        weights = np.where(
            self.features[positions] == hashes, self.weights[positions], 0
        )
        return pa.array(
            _sigmoid(self.bias + np.bincount(text_indices, weights, len(texts)))
        )

    @cached_property
    def _filter(self) -> np.ndarray:
        """A prefilter, indexed by a hash's low bits, marking features that may have a weight."""
        return (
            np.bincount(self.features & (_FILTER_SIZE - 1), minlength=_FILTER_SIZE) > 0
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels``. Training is deterministic.

    Null ids and other label values are skipped, null text is treated as empty, and a document with
    both labels counts as toxic. Rows are deduplicated, and other columns are ignored. With no
    training examples, every text scores 0.5.
    """
    key = col(id_column).alias("id")
    label = col(label_column).cast("int")
    sampled_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(key)
        .agg(F.max(label).alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(config.max_examples)
    )
    texts = docs.select(key, utf8_bytes(text_column).alias("text"))

    def train_shard(shard: pa.Table) -> pa.Table:
        return _train(shard, config)

    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.store(texts.join(broadcast(sampled_labels), "id").distinct())
        total_bytes = examples.agg(F.sum(length("text"))).first()[0] or 0
        n_shards = max(1, math.ceil(total_bytes / config.shard_bytes))
        # Sum as decimals so the result does not depend on aggregation order.
        mean_weight = (F.sum(col("weight").cast("decimal(24,12)")) / n_shards).cast(
            "double"
        )
        weights_df = (
            examples.withColumn("turn", xxhash64("id", "text"))
            .withColumn("shard", pmod("turn", lit(n_shards)).cast("int"))
            .repartitionById(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(train_shard, "feature long, weight double")
            .groupBy("feature")
            .agg(mean_weight.alias("weight"))
            .orderBy(col("feature") != _BIAS_FEATURE, F.abs("weight").desc(), "feature")
            .limit(config.max_weights + 1)
        )
        weights = dict(sorted(weights_df.collect()))
    bias = weights.pop(_BIAS_FEATURE, 0.0)
    features = np.array(list(weights), np.uint32)
    return ToxicityModel(
        features, np.array(list(weights.values())), bias, config.max_skip
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged."""
    return docs.filter(model.score(text_column) < threshold)


def hashed_features(texts: pa.Array, max_skip: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each lowercased unigram, bigram and skip-gram."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    normalized = pc.replace_substring_regex(lowercased, _NON_ASCII_SEPARATORS, " ")
    word_hashes, offsets = hash_words(normalized, _NORMALIZATION_TABLE)
    parent_indices = offsets_to_parent_indices(offsets).astype(np.int32)
    text_indices = [parent_indices]
    hashes = [word_hashes.astype(np.uint32)]
    for distance in range(1, max_skip + 2):
        is_same_text = parent_indices[:-distance] == parent_indices[distance:]
        pair_hashes = splitmix64_mix(
            word_hashes[:-distance] * GOLDEN_GAMMA
            + word_hashes[distance:]
            + np.uint64(distance)
        )
        text_indices.append(parent_indices[distance:][is_same_text])
        hashes.append(pair_hashes.astype(np.uint32)[is_same_text])
    return np.concatenate(text_indices), np.concatenate(hashes)


def fit_ftrl(
    examples: Iterable[tuple[np.ndarray, int]],
    values: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit FTRL-proximal weights. Each example is a label paired with indices into ``values``."""
    z = np.zeros(len(values))
    squared_grads = np.zeros(len(values))

    def compute_weights(active_z: np.ndarray, norms: np.ndarray) -> np.ndarray:
        thresholded = np.clip(active_z, -config.l1, config.l1) - active_z
        return thresholded / ((config.smoothing + norms) / config.rate + config.l2)

    for indices, label in examples:
        active_z, active_squared_grads, active_values = (
            z[indices],
            squared_grads[indices],
            values[indices],
        )
        norms = np.sqrt(active_squared_grads)
        weights = compute_weights(active_z, norms)
        gradient = (_sigmoid(weights @ active_values) - label) * active_values
        squared_grads[indices] = active_squared_grads = (
            active_squared_grads + gradient * gradient
        )
        sigma = (np.sqrt(active_squared_grads) - norms) / config.rate
        z[indices] = active_z + gradient - sigma * weights
    return compute_weights(z, np.sqrt(squared_grads))


def _train(shard: pa.Table, config: TrainingConfig) -> pa.Table:
    features = []
    for texts in shard["text"].chunks:
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
            text_indices, hashes = _distinct_text_features(
                *hashed_features(texts[chunk], config.max_skip)
            )
            features += np.split(
                hashes,
                np.searchsorted(text_indices, range(1, chunk.stop - chunk.start)),
            )
    vocabulary = np.append(
        _BIAS_FEATURE, _frequent_features(np.concatenate(features), config.min_texts)
    )
    for row, row_hashes in enumerate(features):
        positions = np.searchsorted(vocabulary, row_hashes, "right") - 1
        features[row] = positions[vocabulary[positions] == row_hashes].astype(np.int32)

    labels = shard["label"].to_pylist()
    examples = [
        (features[row], labels[row]) for row in np.argsort(shard["turn"].to_numpy())
    ]
    values = _log_count_ratios(examples, len(vocabulary))
    weights = (
        fit_ftrl(_iter_training_examples(examples, config), values, config) * values
    )
    return pa.table({"feature": vocabulary, "weight": weights}).filter(weights != 0)


def _iter_training_examples(
    examples: list[tuple[np.ndarray, int]], config: TrainingConfig
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each example once per epoch, applying feature dropout and adding the bias feature."""
    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for indices, label in examples:
            yield np.append(
                0, indices[rng.random(len(indices)) >= config.dropout]
            ), label


def _log_count_ratios(
    examples: list[tuple[np.ndarray, int]], n_features: int
) -> np.ndarray:
    """Return absolute log-count ratios to use as feature values (Wang and Manning, 2012).

    With uniform values, the thousands of benign features in a long text would outweigh a few toxic
    ones.
    """
    counts = np.zeros((2, n_features))
    for indices, label in examples:
        counts[label, indices] += 1
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    clean, toxic = counts / class_fractions + _PRIOR_TEXTS
    return np.append(1, np.abs(np.log(toxic / clean))[1:])


def _frequent_features(features: np.ndarray, min_count: int) -> np.ndarray:
    features.sort()
    shifted = features[min_count - 1 :]
    frequent = shifted[shifted == features[: len(shifted)]]
    return frequent[run_offsets(frequent)[:-1]]


def _distinct_text_features(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_indices.astype(np.int64) << 32 | hashes)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs.astype(np.uint32)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
