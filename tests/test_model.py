import threading
import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from outreach.functions.trees import Split, iter_splits
from outreach.model import (
    FULL_SIZE,
    ChannelModel,
    ModelSettings,
    TrainingSet,
    boosting,
    training,
)
from outreach.model.boosting import BoostedTrees
from outreach.model.classifier import (
    ModelNotTrainedError,
    read_manifest,
    record_metrics,
)
from outreach.model.importance import feature_importance
from outreach.model.rounds import best_round
from tests.support import index_by_key, create_df

SMALL = ModelSettings(
    "forest",
    n_rounds=2,
    max_leaves=4,
    min_rows_per_leaf=2,
    feature_fraction=1,
    n_folds=2,
)


@pytest.fixture(scope="module")
def planted(spark):
    """Return features and labels where `clue` determines the label.

    The features also include a constant column and a leaked label column.
    """
    features = spark.range(240).selectExpr(
        "string(id) AS customer_id",
        "id % 4 AS clue",
        "1 AS constant",
        "double(id % 4) AS label_score",
        "IF(id % 5 = 0, NULL, 'Other') AS gender",
    )
    label_expr = "CASE clue WHEN 0 THEN 'Email' WHEN 1 THEN 'SMS' ELSE 'Direct' END AS label_channel"
    return features, features.selectExpr(
        "customer_id", label_expr, "false AS low_confidence"
    )


@pytest.fixture(scope="module")
def rows(planted):
    with TrainingSet(*planted, SMALL) as training_set:
        yield training_set


def test_training_set_excludes_ids_constants_label_columns_and_unknown_labels(rows):
    assert rows.encoding.feature_names == ["clue", "gender"]
    assert rows.n_rows == 180


def test_class_weights_are_balanced(planted):
    labelled_df = training.build_training_set(
        planted[0], training.filter_trainable_labels(*planted)
    )
    weights_df = training.with_balanced_weights(labelled_df).select(
        "label_channel", "weight"
    )
    assert dict(weights_df.collect()) == {"Email": 1.5, "Direct": 0.75}


@pytest.mark.parametrize("learner", ["forest", "boosted"])
def test_save_and_load_preserves_predictions(spark, rows, tmp_path, learner):
    model = rows.fit(replace(SMALL, learner=learner))
    model.save(spark, str(tmp_path))
    unseen_df = create_df(
        spark, "customer_id string, gender string, extra double", [("a", "new", 1.0)]
    )
    predictions = index_by_key(model.predict(unseen_df))
    assert predictions["a"].rank_1 == "Email"
    assert (
        index_by_key(ChannelModel.load(spark, str(tmp_path)).predict(unseen_df))
        == predictions
    )
    assert feature_importance(spark, str(tmp_path), n=1).first().feature_name == "clue"


def test_boosted_folds_cover_every_row_once(rows):
    scores = rows.cross_validate(replace(SMALL, learner="boosted"))
    assert sum(score.n_test for score in scores) == rows.n_rows
    assert all(score.accuracy == 1 and 1 <= score.n_rounds <= 2 for score in scores)


def test_folds_run_sequentially_when_too_large_to_run_concurrently(
    spark, rows, monkeypatch
):
    lock = threading.Lock()

    def fake_score_fold(fold_no, **kwargs):
        assert lock.acquire(blocking=False)
        time.sleep(0.2)
        lock.release()
        return fold_no

    assert training.max_concurrent_fits(spark, rows.n_rows) >= 5
    monkeypatch.setattr(rows, "_score_fold", fake_score_fold)
    monkeypatch.setattr(rows, "n_rows", 10**10)
    assert rows.cross_validate() == [1, 2]


def test_grid_search_breaks_ties_by_smallest_model(rows):
    candidates = sorted(rows.search([3, 2], [4]).collect())
    assert [(c.n_rounds, c.accuracy_mean, c.is_best) for c in candidates] == [
        (2, 1, 1),
        (3, 1, 0),
    ]


def test_boosted_grid_search_reuses_rounds_and_matches_separate_fits(
    spark, tmp_path, monkeypatch
):
    features = spark.range(600).selectExpr(
        "string(id) AS customer_id",
        *(f"pmod(hash(id, {n}), 9) AS clue_{n}" for n in range(3)),
    )
    label_expr = (
        "array('Email', 'Direct', 'YouTube')[int((clue_0 + clue_1 + clue_2) DIV 9)]"
    )
    labels = features.selectExpr(
        "customer_id", f"{label_expr} AS label_channel", "false AS low_confidence"
    )
    settings = replace(SMALL, learner="boosted", learning_rate=0.3)
    round_ranges = []
    original_boost = boosting._boost_in_place

    def spy_boost(blocks, prior_trees, losses, end_round, *args):
        round_ranges.append((len(prior_trees), end_round))
        return original_boost(blocks, prior_trees, losses, end_round, *args)

    monkeypatch.setattr(boosting, "_boost_in_place", spy_boost)
    with TrainingSet(features, labels, settings, str(tmp_path)) as training_set:
        candidates = sorted(training_set.search([12, 2], [4]).collect())
        assert sorted(round_ranges) == [(0, 2), (0, 2), (2, 12), (2, 12)]
        for row in candidates:
            fold_scores = training_set.cross_validate(
                replace(settings, n_rounds=row.n_rounds, patience=99)
            )
            assert (
                row.accuracy_mean,
                row.accuracy_std,
            ) == training.accuracy_mean_and_std(fold_scores)
    assert [row.is_best for row in candidates] == [False, True]


def test_best_round_respects_early_stopping_patience():
    assert best_round([3, 2, 2, 2.5, 1], patience=2) == 2
    assert best_round([3, 2, 2, 2.5, 1], patience=3) == 5


def test_load_raises_when_model_is_not_trained(spark, tmp_path):
    with pytest.raises(ModelNotTrainedError, match="train one first"):
        ChannelModel.load(spark, str(tmp_path))


def test_default_settings_are_full_size():
    params = (
        FULL_SIZE.learner,
        FULL_SIZE.n_rounds,
        FULL_SIZE.max_leaves,
        FULL_SIZE.learning_rate,
    )
    assert ModelSettings() == FULL_SIZE and params == ("boosted", 300, 31, 0.05)


def test_grid_search_rejects_equivalent_forest_settings(rows):
    with pytest.raises(ValueError, match="the same"):
        rows.search([2], [33, 63])


def test_interrupted_metrics_write_falls_back_to_previous_manifest(
    spark, rows, tmp_path
):
    rows.fit().save(spark, str(tmp_path))
    record_metrics(spark, str(tmp_path), {"accuracy": 0.5})
    latest_manifest = next(
        f for f in tmp_path.glob("model.*.json") if "accuracy" in f.read_text()
    )
    (tmp_path / f".{latest_manifest.name}.crc").unlink()
    latest_manifest.write_text('{"revision": 2, "cont')
    assert read_manifest(spark, str(tmp_path))["metrics"] == {"n_train": 180}


def test_model_learns_rarest_category_of_high_cardinality_feature(spark, tmp_path):
    features = spark.range(199 * 12 + 10).selectExpr(
        "string(id) AS customer_id", "concat('segment ', id DIV 12) AS customer_segment"
    )
    label_expr = (
        "IF(customer_segment = 'segment 199', 'YouTube', 'Email') AS label_channel"
    )
    labels = features.selectExpr("customer_id", label_expr, "false AS low_confidence")
    with TrainingSet(features, labels, SMALL) as training_set:
        training_set.fit().save(spark, str(tmp_path))
    test_data = [
        ("rare", "segment 199"),
        ("usual", "segment 7"),
        ("new", "segment x"),
        ("null", None),
    ]
    test_data = create_df(
        spark, "customer_id string, customer_segment string", test_data
    )
    predictions = index_by_key(
        ChannelModel.load(spark, str(tmp_path)).predict(test_data)
    )
    assert (predictions["rare"].rank_1, predictions["usual"].rank_1) == (
        "YouTube",
        "Email",
    )
    assert (
        predictions["new"][1:] == predictions["null"][1:]
        and None not in predictions["new"]
    )


@pytest.fixture(scope="module")
def noise(spark):
    """Yield a training set with random labels and a categorical feature unique to each customer."""
    features = spark.range(600).selectExpr(
        "string(id) AS customer_id",
        "string(id) AS city",
        "hash(id, 1) AS x",
        "hash(id, 2) AS y",
    )
    label_expr = (
        "IF(pmod(xxhash64(customer_id), 2) = 0, 'Email', 'Direct') AS label_channel"
    )
    labels = features.selectExpr("customer_id", label_expr, "false AS low_confidence")
    settings = ModelSettings(
        max_leaves=9, min_rows_per_leaf=2, learning_rate=0.5, patience=3, n_folds=3
    )
    with TrainingSet(features, labels, settings) as training_set:
        yield training_set


def test_boosting_stops_early_and_keeps_best_round(noise):
    (booster,) = noise.boost_until_best().stages
    train_losses, validation_losses = zip(*booster.losses)
    assert len(booster.losses) == len(booster.trees) + 3 < 30
    assert validation_losses.index(min(validation_losses)) + 1 == len(booster.trees)
    assert list(train_losses) == sorted(train_losses, reverse=True)
    assert max(len(list(iter_splits(tree))) + 1 for tree in booster.trees) <= 9


def test_categorical_encoding_has_no_target_leakage(noise):
    assert "city" in noise.encoding.feature_names
    assert all(score.accuracy < 0.62 for score in noise.cross_validate(SMALL))


def test_forest_arrow_scoring_matches_mllib_exactly(spark, noise):
    model = noise.fit(replace(SMALL, n_rounds=12, max_leaves=16))
    test_df = spark.range(300, 900).selectExpr(
        "string(id) AS customer_id",
        "string(id) AS city",
        "hash(id, 1) AS x",
        "array(NULL, double('NaN'), 1e300D, hash(id, 2))[int(least(id % 9, 3))] AS y",
    )
    mllib_rows = (
        model.stages[0]
        .transform(model.encoding.vectorize(test_df, ["customer_id"]))
        .collect()
    )
    scored_df = model.chances(test_df, ["customer_id"])
    assert dict(scored_df.collect()) == {
        row.customer_id: list(row.probability) for row in mllib_rows
    }
    assert (
        "ArrowEvalPython" in scored_df._jdf.queryExecution().executedPlan().toString()
    )


def test_full_size_model_scores_match_reference_tree_traversal(spark):
    rng = np.random.default_rng(0)

    def build_tree(depth):
        if depth == 0:
            return rng.normal(0, 0.02, 7).round(9).tolist()
        return Split(
            int(rng.integers(164)),
            rng.random(),
            build_tree(depth - 1),
            build_tree(depth - 1),
        )

    def find_leaf(node, x):
        while isinstance(node, Split):
            node = node.low if x[node.feature] <= node.threshold else node.high
        return node

    trees = [build_tree(5) for _ in range(300)]
    vector_col = array_to_vector(
        F.expr("transform(sequence(0, 163), k -> id * k % 101 / 101D)")
    )
    scored_df = BoostedTrees(trees, []).transform(
        spark.range(4000).select(vector_col.alias("inputs"))
    )
    for x, probability in scored_df.collect()[::500]:
        exp_logits = np.exp(np.sum([find_leaf(tree, x) for tree in trees], axis=0))
        assert list(probability) == pytest.approx(exp_logits / exp_logits.sum())
