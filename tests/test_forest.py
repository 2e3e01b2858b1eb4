import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import (
    array,
    avg,
    col,
    dayofmonth,
    expr,
    floor,
    lit,
    rand,
    randn,
    when,
)

from accrue.operators import tree_growth
from accrue.operators.alternatives import fit_and_predict
from accrue.operators.encoding import FEATURES
from accrue.operators.evaluation import evaluate
from accrue.operators.forest import PREDICTION_COLUMN, Forest, ForestSettings
from accrue.operators.selection import REVENUE_COLUMN, select_feature_rows
from accrue.operators.training import MAX_BINS, TrainingSet, train_test_split
from accrue.operators.tree_tasks import TreeParams, grow_subtree, sample_in_bag_rows
from accrue.periods import ALL_DAYS, DEFAULT_CALENDAR
from accrue.runtime import Scratch, materialize
from accrue.sources.tables import read_metrics
from accrue.sources.warehouse import Warehouse
from tests.support import assert_same_rows, measure_shuffle_bytes, table

SMALL_FOREST_SETTINGS = ForestSettings(
    num_parallel_tree=6, max_tree_depth=5, l1_reg=0.5, l2_reg=0.1
)
SINGLE_TREE_SETTINGS = ForestSettings(
    num_parallel_tree=1, max_tree_depth=4, subsample=1, feature_share=1
)


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return materialize(select_feature_rows(read_metrics(spark, odd_dir), ALL_DAYS))


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet.of(rows)


@pytest.fixture(scope="module")
def forest(training):
    return Forest.fit(training, SMALL_FOREST_SETTINGS)


def brute_force_tree_predictions(
    inputs, labels, thresholds, settings, depth=0
) -> np.ndarray:
    def leaf_value(node_labels):
        return max(node_labels.sum() - settings.l1_reg, 0) / (
            len(node_labels) + settings.l2_reg
        )

    def loss(node_labels):
        prediction = leaf_value(node_labels)
        penalty = settings.l1_reg * prediction + settings.l2_reg * prediction**2 / 2
        return ((node_labels - prediction) ** 2).sum() / 2 + penalty

    left_masks = [
        column <= cut
        for column, feature_cuts in zip(inputs.T, thresholds)
        for cut in feature_cuts
    ]
    left_masks = [left for left in left_masks if 0 < left.sum() < len(left)]
    gains = [
        loss(labels) - loss(labels[left]) - loss(labels[~left]) for left in left_masks
    ]
    predictions = np.full(len(labels), leaf_value(labels))
    if (
        depth < settings.max_tree_depth
        and max(gains, default=0) > settings.min_split_loss + 1e-7
    ):
        best_mask = left_masks[np.argmax(gains)]
        for mask in (best_mask, ~best_mask):
            predictions[mask] = brute_force_tree_predictions(
                inputs[mask], labels[mask], thresholds, settings, depth + 1
            )
    return predictions


@pytest.mark.parametrize(
    "penalties", [{}, {"l1_reg": 30.0}, {"l2_reg": 0.5}, {"min_split_loss": 2000.0}]
)
def test_tree_splits_maximize_regularized_gain(training, penalties):
    settings = replace(SINGLE_TREE_SETTINGS, **penalties)
    scored_df = Forest.fit(training, settings).predict_from(
        training.rows, col("inputs")
    )
    actual = table(scored_df, "row_key")
    expected = brute_force_tree_predictions(
        np.stack(actual.inputs), actual.label.to_numpy(), training.cuts, settings
    )
    assert len(set(expected)) > 3
    np.testing.assert_allclose(actual[PREDICTION_COLUMN], expected, rtol=1e-9)


@pytest.mark.parametrize("task_rows", [1, 60])
def test_trees_are_independent_of_partitioning_and_task_size(
    rows, forest, like_a_cluster, task_rows
):
    repartitioned = TrainingSet.of(materialize(rows.repartition(5, rand(2))))
    actual = Forest.fit(repartitioned, SMALL_FOREST_SETTINGS, task_rows)
    assert sorted(actual.nodes.collect()) == sorted(forest.nodes.collect())


def test_batched_fit_matches_when_top_levels_exceed_broadcast_limit(
    training, forest, monkeypatch
):
    monkeypatch.setattr("accrue.operators.tree_growth.BROADCAST_NODES", 50)
    batched_forest = Forest.fit(
        training, SMALL_FOREST_SETTINGS, task_rows=training.size * 2 // 3
    )
    assert sorted(batched_forest.nodes.collect()) == sorted(forest.nodes.collect())


def test_fit_avoids_shuffling_rows_when_histograms_are_smaller(spark, monkeypatch):
    rows = spark.range(40_000).selectExpr(
        "id", "id % 200 AS x", "id DIV 200 AS y", "x * y AS area"
    )
    training = TrainingSet.of(materialize(rows), "area", ["x", "y"], ["id"])
    expected = Forest.fit(training, SMALL_FOREST_SETTINGS)
    shuffled_row_counts = []
    original_grow_branches = tree_growth._grow_branches

    def spy_grow_branches(training, top_nodes, params):
        shuffled_row_counts.extend(
            node.rows for node in top_nodes.collect() if node.state == tree_growth._OPEN
        )
        return original_grow_branches(training, top_nodes, params)

    monkeypatch.setattr(tree_growth, "_grow_branches", spy_grow_branches)
    monkeypatch.setattr("accrue.operators.training.BLOCK_ROWS", 15_000, raising=False)
    actual = Forest.fit(training, SMALL_FOREST_SETTINGS, task_rows=20_000)
    assert sorted(actual.nodes.collect()) == sorted(expected.nodes.collect())
    assert sum(shuffled_row_counts) < training.size


def test_batched_fit_saves_same_nodes_and_gives_same_predictions(
    spark, training, forest, monkeypatch
):
    monkeypatch.setattr(tree_growth, "TURN_ROWS", 4 * training.size)
    warehouse = Warehouse(spark)
    inputs = col("inputs")
    Forest.plan(training, SMALL_FOREST_SETTINGS).save(warehouse, "forest")
    assert sorted(warehouse.read("forest").collect()) == sorted(forest.nodes.collect())
    expected = forest.predict_from(training.rows, inputs).select(
        "row_key", PREDICTION_COLUMN
    )
    with Scratch(spark) as scratch:
        scored_df = Forest.fit_and_predict(
            training, SMALL_FOREST_SETTINGS, training.rows, inputs, scratch
        )
        assert_same_rows(scored_df.select(*expected.columns), expected)


def make_sales_training_set(spark, num_rows: int) -> TrainingSet:
    """Build a training set where sales depend mainly on visits, plus unrelated noise features."""
    features = ["visits", "price", "rain", "wind", "heat", "stock"]
    rows = spark.range(0, num_rows, 1, 4).select(
        "id", *[rand(10 * seed).alias(name) for seed, name in enumerate(features)]
    )
    sales_df = rows.withColumn("sales", expr("1000 * visits * (1 + price / 10)"))
    return TrainingSet.of(materialize(sales_df), "sales", features, ["id"])


def test_subtrees_share_shuffled_rows_across_trees(spark, monkeypatch):
    monkeypatch.setattr("accrue.operators.training.BLOCK_ROWS", 25_000)
    monkeypatch.setattr(tree_growth, "BUNDLE_ROWS", 400_000, raising=False)
    training = make_sales_training_set(spark, 60_000)
    settings = ForestSettings(num_parallel_tree=30)
    assert training.blocks.count() == 3
    forests = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: forests.append(Forest.fit(training, settings, 20_000))
    )
    assert sorted(forests[0].nodes.collect()) == sorted(
        Forest.fit(training, settings).nodes.collect()
    )
    assert 0 < shuffle_bytes < 4 * training.size * settings.num_parallel_tree


@pytest.mark.parametrize("task_rows", [5_000, 30_000])
def test_fit_materializes_bins_instead_of_raw_features(
    spark, tmp_path, monkeypatch, task_rows
):
    features = list("abcdef")
    random_cols = [randn(10 * seed).alias(name) for seed, name in enumerate(features)]
    rows = materialize(
        spark.range(0, 30_000, 1, 2)
        .select("id", *random_cols)
        .selectExpr("*", "a - b AS y")
    )
    monkeypatch.setattr("accrue.runtime.shared_folder", lambda _: str(tmp_path))
    forest = Forest.fit(
        TrainingSet.of(rows, "y", features, ["id"]), SINGLE_TREE_SETTINGS, task_rows
    )
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < stored_bytes < 30_000 * 8 * len(features)
    leaf_means = forest.predict(rows).groupBy("predicted_y").agg(avg("y")).collect()
    assert len(leaf_means) == 2**SINGLE_TREE_SETTINGS.max_tree_depth
    np.testing.assert_allclose(*zip(*leaf_means), atol=1e-9)


def test_scratch_space_does_not_grow_across_tree_batches(
    spark, training, tmp_path, monkeypatch
):
    rows, dataset_counts = training.rows, []

    def spy_grow_trees(*args, **kwargs):
        for nodes in tree_growth.grow_trees(*args, **kwargs):
            yield nodes
            dataset_counts.append(len(list(tmp_path.rglob("_SUCCESS"))))

    monkeypatch.setattr("accrue.operators.forest.grow_trees", spy_grow_trees)
    monkeypatch.setattr("accrue.runtime.shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(tree_growth, "TURN_ROWS", 2 * training.size)
    with Scratch(spark) as scratch:
        Forest.fit_and_predict(
            training, SMALL_FOREST_SETTINGS, rows, col("inputs"), scratch
        )
    assert len(dataset_counts) == 3 and 0 < dataset_counts[0] == dataset_counts[-1]


def test_predictions_match_when_forest_exceeds_broadcast_limit(rows, forest):
    chunked_forest = replace(forest, broadcast_nodes=forest.nodes.count() // 2)
    assert_same_rows(chunked_forest.predict(rows), forest.predict(rows))


def test_large_forest_scores_row_blocks_without_collecting_trees(
    rows, forest, like_a_cluster, monkeypatch
):
    should_score = dayofmonth("date") % 3 == 0
    expected = forest.predict(rows, only=should_score)
    monkeypatch.setattr("accrue.operators.tree_scoring.BLOCK_ROWS", rows.count() // 10)
    monkeypatch.delattr("accrue.operators.forest.broadcast_trees")
    chunked_forest = replace(forest, broadcast_nodes=1)
    assert_same_rows(chunked_forest.predict(rows, only=should_score), expected)
    assert chunked_forest.predict(rows.limit(0)).collect() == []


def test_rows_are_not_reshuffled_per_forest_chunk(spark, forest):
    inputs = array(*[rand(seed) * 30_000 for seed in range(len(FEATURES))])
    rows = materialize(spark.range(600_000).select(inputs.alias("inputs")))

    def score():
        scored_df = replace(forest, broadcast_nodes=1).predict_from(rows, col("inputs"))
        assert scored_df.dropna().count() == 600_000

    assert 0 < measure_shuffle_bytes(spark, score) < 3 * 600_000 * 8 * len(FEATURES)


def test_accuracy_is_comparable_to_mllib_random_forest(rows):
    train_df, test_df = train_test_split(rows)
    training = TrainingSet.of(train_df)
    settings = ForestSettings(num_parallel_tree=20, max_tree_depth=7)
    mllib_regressor = RandomForestRegressor(
        numTrees=20,
        maxDepth=7,
        maxBins=64,
        subsamplingRate=0.9,
        featureSubsetStrategy="5",
        seed=1,
    )
    forest_metrics = evaluate(
        Forest.fit(training, settings).predict(test_df), training
    ).first()
    mllib_metrics = evaluate(
        fit_and_predict(mllib_regressor, training, test_df), training
    ).first()
    assert forest_metrics.mean_absolute_error < 1.15 * mllib_metrics.mean_absolute_error


def test_binning_separates_every_date_and_is_robust_to_outliers(rows, training):
    recent_df = rows.filter(DEFAULT_CALENDAR.training.holds())
    outlier_df = recent_df.limit(1).withColumn("total_time_viewed", lit(-(10**18)))
    cuts = dict(
        zip(FEATURES, TrainingSet.of(materialize(recent_df.union(outlier_df))).cuts)
    )
    assert len(cuts["date"]) == recent_df.select("date").distinct().count() - 1
    assert len(cuts["total_time_viewed"]) > 100
    assert all(
        edges == sorted(set(edges)) and len(edges) < MAX_BINS for edges in training.cuts
    )


def test_each_tree_subsamples_rows_independently():
    params = TreeParams(
        1, 5, subsample=0.7, features_per_node=5, l1=0, l2=0, min_gain=0
    )
    first, second = (
        set(sample_in_bag_rows(np.arange(-5000, 5000), tree, params)) for tree in (0, 1)
    )
    assert len(first) == pytest.approx(7000, abs=150)
    assert len(first & second) == pytest.approx(4900, abs=150)


def test_subtree_peak_memory_grows_little_with_depth():
    bins = np.random.default_rng(1).integers(0, 256, (250_000, 7), np.uint8)
    labels = bins.sum(axis=1, dtype=float)

    def measure_peak_memory(depth):
        params = TreeParams(
            1, depth, subsample=1, features_per_node=5, l1=0, l2=0, min_gain=0
        )
        tracemalloc.start()
        try:
            grow_subtree(0, 1, bins, labels, params)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(15) < 1.5 * measure_peak_memory(2)


def test_predict_handles_unseen_publishers_and_null_features(rows, forest):
    null_features = {name: lit(None).cast("double") for name in FEATURES[2:]}
    unseen_df = rows.withColumns({"publisher_name": lit("stranger"), **null_features})
    actual = table(forest.predict(unseen_df), "date")
    assert len(actual) == rows.count()
    assert actual[PREDICTION_COLUMN].between(0, actual[REVENUE_COLUMN].max()).all()


def test_predict_scores_only_rows_matching_condition(rows, forest):
    should_score = col("tvv") > 12
    expected = forest.predict(rows).withColumn(
        PREDICTION_COLUMN, when(should_score, col(PREDICTION_COLUMN))
    )
    assert_same_rows(forest.predict(rows, only=should_score), expected)


def test_saved_forest_overwrites_previous_and_ignores_column_order(spark, rows, forest):
    warehouse = Warehouse(spark)
    Forest.fit(TrainingSet.of(rows, features=["tvv"]), SINGLE_TREE_SETTINGS).save(
        warehouse, "forest"
    )
    forest.save(warehouse, "forest")
    loaded = Forest.load(Warehouse(spark, warehouse.root), "forest")
    reordered_df = loaded.predict(rows.select(*reversed(rows.columns)))
    assert loaded.settings == SMALL_FOREST_SETTINGS
    assert_same_rows(
        reordered_df.select(*rows.columns, PREDICTION_COLUMN), forest.predict(rows)
    )


def test_feature_importance_ranks_predictive_feature_first(rows):
    step_label_df = rows.withColumn(
        REVENUE_COLUMN, floor(col("topsnap_views") / 10_000) + 1.0
    )
    ranked = table(
        Forest.fit(
            TrainingSet.of(step_label_df), SINGLE_TREE_SETTINGS
        ).feature_importance(),
        "position",
    )
    assert set(ranked.feature) == set(FEATURES)
    assert ranked.feature[0] == "topsnap_views" and ranked.gain_share[0] > 0.99


def test_learns_effect_of_high_cardinality_categorical_feature(spark):
    def make_shop_sales(boost_condition):
        rows = spark.range(30_000).selectExpr(
            "id",
            "concat('shop ', id % 3000) AS shop",
            "100 + pmod(hash(id % 3000, 1), 900) + pmod(hash(id), 100) AS visits",
            "1 + pmod(hash(id, 2), 100) / 500 AS luck",
        )
        return materialize(
            rows.selectExpr(
                "*", f"visits * luck * if({boost_condition}, 2, 1) AS sales"
            )
        )

    def compute_error_and_gain(rows):
        train_df, test_df = train_test_split(rows, ["id"])
        training = TrainingSet.of(train_df, "sales", ["shop", "visits"], ["id"])
        forest = Forest.fit(training, replace(SINGLE_TREE_SETTINGS, max_tree_depth=7))
        metrics = evaluate(forest.predict(test_df), training).first()
        shop_importance = forest.feature_importance().filter("feature = 'shop'").first()
        return (
            metrics.mean_absolute_error / metrics.baseline_mae,
            shop_importance.gain_share,
        )

    relative_mae, gain_share = compute_error_and_gain(
        make_shop_sales("pmod(hash(shop), 3) = 0")
    )
    assert relative_mae < 0.15 and gain_share > 0.3
    assert compute_error_and_gain(make_shop_sales("false"))[1] < 0.002


def test_forest_with_empty_training_set_predicts_zero(rows):
    forest = Forest.fit(
        TrainingSet.of(rows.filter(col(REVENUE_COLUMN) < 0)), SMALL_FOREST_SETTINGS
    )
    assert set(table(forest.predict(rows), "date")[PREDICTION_COLUMN]) == {0}


def test_train_test_split_is_deterministic_per_seed(rows):
    def get_train_keys(df, seed):
        training, _ = train_test_split(df, seed=seed)
        return {(row.publisher_name, row.date) for row in training.collect()}

    assert (
        get_train_keys(rows, 1)
        == get_train_keys(rows.repartition(7), 1)
        != get_train_keys(rows, 2)
    )


@pytest.mark.parametrize(
    "fault",
    [
        {"max_tree_depth": 40},
        {"subsample": 0},
        {"l1_reg": -1},
        {"num_parallel_tree": 0},
    ],
)
def test_rejects_invalid_settings(fault):
    with pytest.raises(ValueError):
        ForestSettings(**fault)
