"""Test boosting against a reference implementation, across block sizes and checkpoint resumes."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from outreach.functions.trees import Split
from outreach.model import ModelSettings, boosting
from outreach.model.boosting import (
    BLOCK_ROWS_SETTING,
    CheckpointMismatchError,
    fit_boosted,
)
from outreach.model.row_blocks import ROWS, FeatureBins, RowBlock
from outreach.model.scoring import TreeTable
from outreach.plans.workspace import Workspace

SETTINGS = ModelSettings(
    n_rounds=40, max_leaves=7, min_rows_per_leaf=5, learning_rate=0.3
)
RNG = np.random.default_rng(0)
X = RNG.integers(0, 6, (400, 4)) * (RNG.random((400, 4)) < [1, 0.6, 0.3, 1]) / 2
LABELS = (2 * X[:, 0] + (X[:, 1] > 1) * 3 + RNG.integers(0, 2, 400)).astype(int) % 7
WEIGHTS = 0.5 + LABELS / 4


@pytest.fixture(scope="module")
def rows(spark):
    data = zip(map(str, range(400)), X.tolist(), LABELS.tolist(), WEIGHTS.tolist())
    schema = "customer_id string, inputs array<double>, label_index int, weight double"
    df = spark.createDataFrame(list(data), schema).coalesce(2)
    return df.withColumn("inputs", array_to_vector(df.inputs)).cache()


@pytest.fixture(scope="module")
def whole(rows):
    return fit_boosted(rows, SETTINGS)


def leaf(tree, x):
    while isinstance(tree, Split):
        tree = tree.low if x[tree.feature] <= tree.threshold else tree.high
    return tree


def reference_tree_update(node_mask, gradients, hessians, depth, settings):
    """Return one tree's score update for each row, using exact greedy split search."""

    def newton_step(mask):
        return gradients[mask].sum(axis=0) / (hessians[mask].sum(axis=0) + settings.l2)

    def gain(*masks):
        return sum(gradients[mask].sum(axis=0) @ newton_step(mask) for mask in masks)

    splits = [
        (node_mask & (x <= t), node_mask & (x > t)) for x in X.T for t in np.unique(x)
    ]
    splits = [
        split for split in splits if min(map(sum, split)) >= settings.min_rows_per_leaf
    ]
    best_split = max(splits, key=lambda split: gain(*split), default=None)
    if depth == 0 or best_split is None or gain(*best_split) <= gain(node_mask):
        return np.outer(node_mask, settings.learning_rate * newton_step(node_mask))
    return sum(
        reference_tree_update(mask, gradients, hessians, depth - 1, settings)
        for mask in best_split
    )


def test_each_round_fits_residuals_of_previous_rounds(rows):
    settings = replace(
        SETTINGS, n_rounds=6, max_leaves=4, row_fraction=1, feature_fraction=1
    )
    model = fit_boosted(rows, settings)
    scores = np.zeros((400, 7))
    for tree, (loss, _) in zip(model.trees, model.losses, strict=True):
        probs = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
        grad_hess = np.eye(7)[LABELS] - probs, probs * (1 - probs)
        update = reference_tree_update(
            np.ones(400, bool), *(d * WEIGHTS[:, None] for d in grad_hess), 2, settings
        )
        assert np.array([leaf(tree, x) for x in X]) == pytest.approx(update, abs=1e-6)
        scores += update
        log_loss = np.log(np.exp(scores).sum(axis=1)) - scores[range(400), LABELS]
        assert loss == pytest.approx(log_loss.mean(), abs=1e-6)


def test_scores_match_reference_traversal_for_thresholds_nan_and_unbalanced_trees(
    whole,
):
    trees = [*whole.trees, [0.25] * 7]
    inputs = np.vstack([X, X[::-1] + 0.1, [[np.nan, np.inf, -np.inf, -0.0]]])
    expected = [sum(np.array(leaf(tree, x)) for tree in trees) for x in inputs]
    assert np.array_equal(TreeTable(trees).scores(inputs), expected)
    assert np.array_equal(TreeTable(trees).scores(inputs[:1]), expected[:1])
    assert np.array_equal(TreeTable([]).scores(X), np.zeros((400, 7)))
    assert TreeTable(trees).scores(X[:0]).shape == (0, 7)


def test_float_arrays_and_vectors_score_identically(spark, rows, whole):
    arrays_df = spark.createDataFrame(
        list(enumerate(X.tolist())), "id int, inputs array<float>"
    )
    expected = {
        int(row.customer_id): row.probability for row in whole.transform(rows).collect()
    }
    assert {
        row.id: row.probability for row in whole.transform(arrays_df).collect()
    } == expected


def test_probabilities_are_softmax_of_summed_leaf_values(rows, whole):
    for row in whole.transform(rows).collect():
        exp_scores = np.exp(
            np.sum([leaf(tree, row.inputs) for tree in whole.trees], axis=0)
        )
        assert row.probability.toArray() == pytest.approx(
            exp_scores / exp_scores.sum(), abs=1e-12
        )


def test_multi_block_fit_matches_single_block_fit(spark, rows, whole):
    spark.conf.set(BLOCK_ROWS_SETTING, "150")
    try:
        model = fit_boosted(rows.repartition(5), SETTINGS, stop_after=18)
    finally:
        spark.conf.unset(BLOCK_ROWS_SETTING)
    assert (model.trees, model.losses) == (whole.trees[:18], whole.losses[:18])


def test_blocks_use_one_partition_per_core(spark):
    cores = max(spark.sparkContext.defaultParallelism, 2)
    df = spark.range(40 * cores).selectExpr(
        "array(id % 3D)", "0", "1D", "false", "id AS lot"
    )
    spark.conf.set(BLOCK_ROWS_SETTING, "10")
    try:
        blocks = boosting._build_blocks(
            df, 40 * cores, FeatureBins([[0.0, 1.0]]), SETTINGS
        )
    finally:
        spark.conf.unset(BLOCK_ROWS_SETTING)
    ids_by_block = [block.lots for block in blocks.collect()]
    assert blocks.getNumPartitions() == cores and max(map(len, ids_by_block)) == 10
    assert sorted(np.concatenate(ids_by_block)) == list(range(40 * cores))


def test_bundles_correlated_features_and_preserves_per_feature_histograms():
    a, b, labels = np.random.default_rng(1).integers(0, [30, 30, 7], (20_000, 3)).T
    inputs = np.column_stack([a, b, 29 - a, b // 2, 0 * a])
    bins = FeatureBins([list(range(29))] * 5)
    data = ((x, label, 1.0, False, 1) for x, label in zip(inputs, labels))
    block = RowBlock(data, bins, replace(SETTINGS, row_fraction=1))
    assert [list(bundle.bins_of) for bundle in block.bundles] == [[0, 2], [1, 3, 4]]
    _, histograms = block.measure([((0, 9, True),), ((4, 0, False),), ((2, 19, True),)])
    for histogram, mask in zip(histograms, [a <= 9, a < 0, a > 9], strict=True):
        counts = np.zeros((7, 150), int)
        np.add.at(counts, (labels[mask, None], inputs[mask] + bins.first_cell), 1)
        n_rows = counts.sum(axis=0)
        gradients = counts * round(6 / 7 * 2**28) - (n_rows - counts) * round(2**28 / 7)
        assert np.array_equal(histogram[ROWS], n_rows) and np.array_equal(
            histogram[:7], gradients
        )
    small_node = ((0, 0, True),)
    large_node = ((0, 0, False),)
    assert np.array_equal(
        block.measure([small_node])[1][0], block.measure([small_node, large_node])[1][0]
    )


def test_resumes_after_truncated_checkpoint_without_refitting(
    rows, whole, tmp_path, monkeypatch
):
    fit_boosted(rows, SETTINGS, progress_dir=str(tmp_path), stop_after=7)
    fit_boosted(rows, SETTINGS, progress_dir=str(tmp_path), stop_after=30)
    last_checkpoint = max(tmp_path.glob("from_round_*.json"))
    last_checkpoint.write_bytes(last_checkpoint.read_bytes()[:700])
    start_rounds = []
    original_boost = boosting._boost_in_place

    def spy_boost(blocks, previous_rounds, *args):
        start_rounds.append(len(previous_rounds))
        return original_boost(blocks, previous_rounds, *args)

    monkeypatch.setattr(boosting, "_boost_in_place", spy_boost)
    resumed = fit_boosted(rows.repartition(3), SETTINGS, progress_dir=str(tmp_path))
    assert resumed == replace(whole, resumed_after=22) and start_rounds == [22, 37]
    assert fit_boosted(rows, SETTINGS, progress_dir=str(tmp_path)).trees == whole.trees
    assert start_rounds == [22, 37]


def test_rejects_checkpoint_with_different_settings_or_training_data(rows, tmp_path):
    fit_boosted(rows, SETTINGS, progress_dir=str(tmp_path), stop_after=1)
    with pytest.raises(CheckpointMismatchError, match="other settings"):
        fit_boosted(rows, replace(SETTINGS, l2=1.0), progress_dir=str(tmp_path))
    relabelled_df = rows.replace(3, 4, "label_index")
    with pytest.raises(CheckpointMismatchError, match="other training rows"):
        fit_boosted(relabelled_df, SETTINGS, progress_dir=str(tmp_path))
