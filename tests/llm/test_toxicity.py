import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from accrue.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_ftrl,
    hashed_features,
    train_classifier,
)
from tests.llm.texts import collect_by_id, documents, prose, words

# Synthetic insults. The last is a skip-gram: toxic only as a phrase, with any word in the middle.
INSULTS = ["grobnak", "Flurg!", "«zibbet»", "you {} dolt"]
TWO_SHARD_TRAINING = TrainingConfig(shard_bytes=200_000)


def comment(n):
    tokens = words(n, 50)
    tokens[5], tokens[40] = ("you", "dolt") if n % 3 else ("we", "all")
    if n % 5 == 0:
        tokens[20] = INSULTS[n // 5 % 4].format(tokens[20])
    return " ".join(tokens)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def scores(spark, model, texts):
    return collect_by_id(
        documents(spark, texts).withColumn("score", model.score("text")), "score"
    )


@pytest.fixture(scope="module")
def examples(spark):
    docs_df = documents(spark, list(map(comment, range(1000))))
    return docs_df, labels(spark, ((n, int(n % 5 == 0)) for n in range(1000)))


@pytest.fixture(scope="module")
def model(examples):
    return train_classifier(*examples, TWO_SHARD_TRAINING)


def test_weights_match_published_ftrl_update_rule():
    rng = random.Random(0)
    config = TrainingConfig(rate=0.3, smoothing=0.7, l1=1.5, l2=0.2)
    feature_sets = [rng.sample(range(30), 4) for _ in range(200)]
    z = [0.0] * 30
    n = [0.0] * 30
    values = [rng.uniform(0.5, 2) for _ in range(30)]

    def compute_weight(i):
        rate = 1 / ((0.7 + math.sqrt(n[i])) / 0.3 + 0.2)
        return 0 if abs(z[i]) <= 1.5 else -rate * (z[i] - math.copysign(1.5, z[i]))

    for features in feature_sets:
        probability = 1 / (
            1 + math.exp(-sum(compute_weight(i) * values[i] for i in features))
        )
        for i in features:
            gradient = (probability - (min(features) < 3)) * values[i]
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.3 * compute_weight(i)
            n[i] += gradient**2
    samples = [(np.array(features), min(features) < 3) for features in feature_sets]
    actual = fit_ftrl(samples, np.array(values), config)
    assert (
        actual == pytest.approx(list(map(compute_weight, range(30))))
        and (actual == 0).any()
    )


def test_features_are_unigrams_bigrams_and_skip_grams_within_each_text():
    text_ids, features = hashed_features(pa.array(["a b c d e", "", "É—b", "é B"]), 2)
    assert np.bincount(text_ids).tolist() == [5 + 4 + 3 + 2, 0, 3, 3]
    assert len(set(features[text_ids == 0])) == 14 and set(
        features[text_ids == 2]
    ) == set(features[text_ids == 3])


def test_sparse_model_classifies_held_out_texts(spark, model):
    held_out_ids = range(1000, 1400)
    probabilities = np.array(scores(spark, model, list(map(comment, held_out_ids))))
    assert np.mean((probabilities >= 0.7) == [n % 5 == 0 for n in held_out_ids]) > 0.99
    assert len(model.weights) < 500


def test_detects_insults_at_end_of_very_long_text(spark, model):
    long_text = prose("long", 100_000, "de")
    docs_df = documents(
        spark, [long_text, f"{long_text} grobnak flurg", None, "", "?!"]
    )
    assert collect_by_id(drop_toxic(docs_df, model), "doc_id") == [0, 2, 3, 4]


def test_training_is_invariant_to_partitioning_duplicates_nulls_and_extra_columns(
    spark, examples, model
):
    docs_df, labels_df = examples
    noisy_docs_df = docs_df.union(docs_df).union(
        documents(spark, [None, "x", "y"], [2000, None, 2001])
    )
    noisy_labels_df = labels_df.union(
        labels(spark, [(0, 0), (None, 1), (2000, None), (2001, 7), (-1, 1)])
    )
    colliding_columns = {name: lit("x") for name in ("id", "label", "shard", "turn")}
    retrained = train_classifier(
        noisy_docs_df.repartition(3).withColumns(colliding_columns | {"toxic": lit(1)}),
        noisy_labels_df.withColumns(colliding_columns | {"text": lit("x")}),
        TWO_SHARD_TRAINING,
    )
    assert (retrained.bias, retrained.weights.tolist()) == (
        model.bias,
        model.weights.tolist(),
    )


def test_handles_empty_training_set_and_blank_texts(spark):
    untrained_model = train_classifier(documents(spark, []), labels(spark, []))
    assert scores(spark, untrained_model, ["grobnak", None]) == [0.5, 0.5]
    assert scores(spark, untrained_model, []) == []
    bias_only_model = train_classifier(
        documents(spark, [None, ""]), labels(spark, [(0, 0), (1, 0)])
    )
    assert scores(spark, bias_only_model, ["grobnak"])[0] < 0.5
