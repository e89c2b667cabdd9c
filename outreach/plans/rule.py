"""Generate and evaluate rule-based channel recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from outreach.functions.sql import literal
from outreach.operators import evaluation, rule, rule_tuning
from outreach.operators.feature_catalog import MOMENTUM_DAYS
from outreach.operators.features import build_features
from outreach.operators.joins import fill_missing_combinations
from outreach.operators.rule import DEFAULT_WEIGHTS, SIGNAL_FEATURES, RuleWeights
from outreach.periods import (
    HOLDOUT,
    TRAIN,
    DateWindow,
    Split,
    Windows,
    feature_windows,
    label_windows,
    rolling_splits,
)
from outreach.plans.labels import build_labels
from outreach.sources.artifacts import read_artifact
from outreach.sources.csv_files import write_csv
from outreach.sources.storage import materialize, scratch_path
from outreach.sources.tables import RawTables
from outreach.vocabulary import CATEGORICAL_FEATURES

BACKTEST_HISTORY = DateWindow(TRAIN.features.first_day, HOLDOUT.labels.last_day)


def build_signals(
    tables: RawTables,
    windows: Windows,
    keep: Sequence[str] = (),
    momentum_days: int = MOMENTUM_DAYS,
) -> DataFrame:
    """Materialize only the rule's input features and the profile features in `keep`."""
    feature_names = [*SIGNAL_FEATURES, *keep]
    return materialize(
        build_features(tables.read, windows, feature_names, momentum_days), "signals"
    )


def build_recommendations(
    tables: RawTables,
    windows: Windows,
    keep: Sequence[str] = (),
    momentum_days: int = MOMENTUM_DAYS,
) -> DataFrame:
    return rule.recommend(
        build_signals(tables, windows, keep, momentum_days), keep=keep
    )


def write_rule_metrics(
    predictions: DataFrame, labels: DataFrame, out_path: str
) -> DataFrame:
    """Evaluate predictions, write top-1 and top-3 accuracy as CSV, and return the full summary."""
    summary = evaluation.evaluate(predictions, labels)
    write_csv(summary.select("accuracy", "top3_accuracy"), out_path)
    return summary


def rule_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    window: DateWindow = HOLDOUT.features,
    features_path: str | None = None,
    weights: RuleWeights = DEFAULT_WEIGHTS,
    momentum_days: int = MOMENTUM_DAYS,
) -> DataFrame:
    """Rank all channels for every customer by a weighted score, and write the result as CSV.

    Scores the feature table at `features_path` if given; otherwise builds features for `window`.
    """
    if features_path:
        features = read_artifact(spark, features_path)
    else:
        features = build_signals(
            RawTables(spark, data_dir), window, momentum_days=momentum_days
        )
    recommendations = rule.recommend(features, weights)
    return write_csv(
        recommendations, out_path or scratch_path(spark, "rule_predictions")
    )


def rule_score_breakdown(
    spark: SparkSession, data_dir: str, window: DateWindow = HOLDOUT.features
) -> DataFrame:
    """Break down each customer's channel scores into per-signal contributions."""
    return rule.explain_scores(build_signals(RawTables(spark, data_dir), window))


def rule_evaluation(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    split: Split = HOLDOUT,
) -> DataFrame:
    """Evaluate recommendations against the next month's high-confidence labels and write metrics."""
    tables = RawTables(spark, data_dir)
    return write_rule_metrics(
        build_recommendations(tables, split.features),
        build_labels(tables, split.labels),
        out_path or scratch_path(spark, "rule_metrics"),
    )


def rule_confusion_matrix(
    spark: SparkSession, data_dir: str, split: Split = HOLDOUT
) -> DataFrame:
    """Compute the rule's confusion matrix, as counts and normalized by true channel."""
    return evaluation.confusion_matrix(_build_evaluation_rows(spark, data_dir, split))


def rule_classification_report(
    spark: SparkSession, data_dir: str, split: Split = HOLDOUT
) -> DataFrame:
    """Compute the rule's precision, recall and F1 per channel, with macro and weighted averages."""
    return evaluation.classification_report(
        _build_evaluation_rows(spark, data_dir, split)
    )


def rule_topk_accuracy(
    spark: SparkSession, data_dir: str, split: Split = HOLDOUT
) -> DataFrame:
    """Compute the rule's top-k accuracy, including customers with low-confidence labels."""
    return evaluation.topk_accuracy(
        _build_evaluation_rows(spark, data_dir, split, confident_only=False)
    )


def rule_calibration(
    spark: SparkSession, data_dir: str, split: Split = HOLDOUT
) -> DataFrame:
    """Compute the rule's calibration curve: accuracy by confidence decile."""
    return evaluation.calibration_curve(_build_evaluation_rows(spark, data_dir, split))


def rule_accuracy_by_group(
    spark: SparkSession, data_dir: str, split: Split = HOLDOUT
) -> DataFrame:
    """Compute the rule's accuracy by segment, acquisition channel, status and gender."""
    evaluation_rows = _build_evaluation_rows(
        spark, data_dir, split, keep=CATEGORICAL_FEATURES
    )
    return evaluation.accuracy_by_group(evaluation_rows, CATEGORICAL_FEATURES)


def accuracy_bootstrap_interval(
    spark: SparkSession,
    data_dir: str,
    split: Split = HOLDOUT,
    resamples: int = 500,
    seed: int = 42,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the rule's accuracy over the evaluated customers."""
    return evaluation.bootstrap_interval(
        _build_evaluation_rows(spark, data_dir, split), resamples, seed=seed
    )


def rule_rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    history: DateWindow = BACKTEST_HISTORY,
    lookback_months: int = 5,
) -> DataFrame:
    """Backtest the rule on each month using the preceding months, sharing scans across splits."""
    tables = RawTables(spark, data_dir)
    splits = rolling_splits(history, lookback_months)
    recommendations = build_recommendations(tables, feature_windows(*splits))
    evaluation_rows = evaluation.join_predictions_to_labels(
        recommendations, build_labels(tables, label_windows(*splits))
    )
    months = {"split_name": [split.name for split in splits]}
    report = fill_missing_combinations(
        evaluation.accuracy(evaluation_rows, ["split_name"]), months, ["n_evaluated"]
    )
    return report.withColumnRenamed("split_name", "label_month")


def rule_signal_ablation(
    spark: SparkSession, data_dir: str, split: Split = HOLDOUT
) -> DataFrame:
    """Measure each signal's contribution by evaluating the rule without it."""
    tables = RawTables(spark, data_dir)
    signals = build_signals(tables, split.features)
    return rule_tuning.ablate_signals(signals, build_labels(tables, split.labels))


def rule_weight_search(
    spark: SparkSession, data_dir: str, train: Split = TRAIN, holdout: Split = HOLDOUT
) -> DataFrame:
    """Tune the weights iteratively on the training split and track holdout performance."""
    tables = RawTables(spark, data_dir)
    signals = build_signals(tables, feature_windows(train, holdout))
    labels = build_labels(tables, label_windows(train, holdout))
    labelled_signals = rule_tuning.labelled_signals(signals, labels).drop("customer_id")
    materialized_signals = materialize(
        labelled_signals, "labelled_signals", ["split_name"]
    )
    return rule_tuning.search_weights(
        *(
            materialized_signals.filter(f"split_name = {literal(split.name)}")
            for split in (train, holdout)
        )
    )


def _build_evaluation_rows(
    spark: SparkSession,
    data_dir: str,
    split: Split,
    confident_only: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    tables = RawTables(spark, data_dir)
    recommendations = build_recommendations(tables, split.features, keep)
    return evaluation.join_predictions_to_labels(
        recommendations, build_labels(tables, split.labels), confident_only
    )
