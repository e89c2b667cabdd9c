"""Evaluate ranked predictions, rule-based or from a model, against observed labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import takewhile

import numpy as np
from pyspark.sql import DataFrame

from outreach.functions.numeric import safe_divide, round_half_even
from outreach.functions.sql import (
    aggregate,
    array_expr,
    literal,
    explode_structs,
    struct_expr,
)
from outreach.operators.joins import fill_missing_combinations
from outreach.operators.labels import confident
from outreach.operators.quantiles import count_edges_below, quantile_edges
from outreach.operators.rule import RANK_COLUMNS
from outreach.periods import customer_key
from outreach.sources.storage import materialize
from outreach.vocabulary import CHANNELS

ALL_CLASSES = "all"

_N_CHANNELS = len(CHANNELS)
_CLASS_METRICS = ("precision_score", "recall_score", "f1_score")


def join_predictions_to_labels(
    predictions: DataFrame, labels: DataFrame, confident_only: bool = True
) -> DataFrame:
    """Join predictions to labels, producing the `judged` input of this module's metrics.

    `label_place` is the rank at which the label was predicted, or null if it was not ranked.
    """
    join_key = customer_key(predictions)
    ground_truth = confident(labels) if confident_only else labels
    joined = predictions.join(
        ground_truth.select(*join_key, "label_channel", "low_confidence"), join_key
    )
    ranks = enumerate(
        (name for name in RANK_COLUMNS if name in predictions.columns), start=1
    )
    cases = " ".join(f"WHEN {name} THEN {rank}" for rank, name in ranks)
    return joined.selectExpr("*", f"CASE label_channel {cases} END AS label_place")


def accuracy(judged: DataFrame, by: Sequence[str] = (), top_k: int = 3) -> DataFrame:
    """Return the number of customers evaluated, with top-1 and top-k accuracy."""
    return aggregate(judged, by, *_accuracy_expressions(judged, top_k))


def summarize_metrics(
    judged: DataFrame, by: Sequence[str] = (), top_k: int = 3
) -> DataFrame:
    """Return accuracy, lift over the random baseline, and macro and weighted F1."""
    return _aggregate_class_metrics(
        judged, by, *_accuracy_expressions(judged, top_k)
    ).selectExpr(
        *by,
        "n_evaluated",
        "accuracy",
        f"top{top_k}_accuracy",
        f"{literal(1 / _N_CHANNELS)} AS random_baseline",
        f"accuracy * {_N_CHANNELS} AS lift",
        f"{_macro_average('f1_score')} AS macro_f1",
        f"{_weighted_average('f1_score')} AS weighted_f1",
    )


def evaluate(
    predictions: DataFrame,
    labels: DataFrame,
    top_k: int = 3,
    confident_only: bool = True,
) -> DataFrame:
    """Eagerly compute the one-row summary. Raise ValueError if no customers can be evaluated."""
    judged = join_predictions_to_labels(predictions, labels, confident_only)
    return _materialize_non_empty(
        summarize_metrics(judged, top_k=top_k), confident_only
    )


def class_report(
    predictions: DataFrame,
    labels: DataFrame,
    top_k: int = 3,
    confident_only: bool = True,
    channel_order: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Return hit rates, F1 and top-1 prediction counts per true channel and overall.

    The counts follow `channel_order`. Computed eagerly in a single aggregation. Raises ValueError
    if no customers can be evaluated.
    """
    judged = join_predictions_to_labels(predictions, labels, confident_only)

    def hit_rate(in_class: str, k: int) -> str:
        return f"try_divide(count_if({in_class} AND label_place <= {k}), count_if({in_class}))"

    def build_class_struct(name: str) -> str:
        in_class = "true" if name == ALL_CLASSES else f"label_channel = {literal(name)}"
        return struct_expr(
            class_name=literal(name),
            support=f"count_if({in_class})",
            accuracy=hit_rate(in_class, 1),
            top_k_accuracy=hit_rate(in_class, top_k),
            predicted_counts=array_expr(
                f"count_if({in_class} AND rank_1 = {literal(c)})" for c in channel_order
            ),
        )

    class_structs = (
        f"{array_expr(map(build_class_struct, [*CHANNELS, ALL_CLASSES]))} AS covers"
    )
    summary = _aggregate_class_metrics(
        judged, [], class_structs, *_accuracy_expressions(judged, top_k)
    )
    f1_scores = f"array_append(classes.f1_score, {_macro_average('f1_score')})"
    return (
        _materialize_non_empty(summary, confident_only)
        .selectExpr("classes", "posexplode(covers) AS (position, cover)")
        .selectExpr("cover.*", f"{f1_scores}[position] AS f1_score")
        .select(
            "class_name",
            "support",
            "accuracy",
            "top_k_accuracy",
            "f1_score",
            "predicted_counts",
        )
    )


def classification_report(judged: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per channel, plus macro and weighted averages."""
    averages = (
        struct_expr(
            class_name=literal(name),
            **{score: average(score) for score in _CLASS_METRICS},
            support=f"bigint({_sum_over_classes('c.support')})",
        )
        for name, average in (
            ("macro avg", _macro_average),
            ("weighted avg", _weighted_average),
        )
    )
    return _aggregate_class_metrics(judged, []).selectExpr(
        f"inline(concat(classes, {array_expr(averages)}))"
    )


def confusion_matrix(judged: DataFrame) -> DataFrame:
    """Count customers per true and predicted channel, excluding labels not in `CHANNELS`."""
    axes = {"true_channel": CHANNELS, "predicted_channel": CHANNELS}
    pairs = judged.selectExpr(
        "label_channel AS true_channel", "rank_1 AS predicted_channel"
    )
    return (
        fill_missing_combinations(
            aggregate(pairs, list(axes), "count(*) AS n"), axes, ["n"]
        )
        .selectExpr("*", "sum(n) OVER (PARTITION BY true_channel) AS row_total")
        .selectExpr("*", "try_divide(n, row_total) AS row_share")
    )


def topk_accuracy(judged: DataFrame) -> DataFrame:
    """Return top-k accuracy for every k, over all labels and over high-confidence labels."""
    label_sets = {"all": "true", "high_confidence": "NOT low_confidence"}
    hit_structs = array_expr(
        struct_expr(
            label_set=literal(name),
            k=str(k),
            n_evaluated=f"count_if({condition})",
            n_hits=f"count_if({condition} AND label_place <= {k})",
        )
        for name, condition in label_sets.items()
        for k in range(1, _count_rank_columns(judged) + 1)
    )
    return (
        aggregate(judged, [], f"{hit_structs} AS cells")
        .selectExpr("inline(cells)")
        .selectExpr("*", "try_divide(n_hits, n_evaluated) AS accuracy")
        .selectExpr("*", f"accuracy * {_N_CHANNELS} / k AS lift")
    )


def accuracy_by_group(judged: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return accuracy per value of each string column in `attributes`."""
    groups = explode_structs(
        struct_expr(
            attribute_name=literal(name),
            attribute_value=f"coalesce({name}, '(missing)')",
        )
        for name in attributes
    )
    return accuracy(
        judged.selectExpr("*", groups), ["attribute_name", "attribute_value"]
    )


def calibration_curve(judged: DataFrame, bins: int = 10) -> DataFrame:
    """Return mean confidence and observed accuracy per equal-frequency confidence bin."""
    levels = aggregate(
        judged, ["confidence"], "count(*) AS n", "count_if(label_place = 1) AS hits"
    )
    levels = materialize(levels, "confidence_levels")
    edges = quantile_edges(levels, "confidence", bins, weight="n")
    return aggregate(
        levels.selectExpr(
            "*", f"{count_edges_below('confidence', edges[1:])} AS bin_no"
        ),
        ["bin_no"],
        "sum(n) AS n",
        "sum(confidence * n) / sum(n) AS mean_confidence",
        "sum(hits) / sum(n) AS accuracy",
    )


def bootstrap_interval(
    judged: DataFrame, resamples: int = 500, level: float = 0.95, seed: int = 42
) -> DataFrame:
    """Compute percentile-bootstrap confidence intervals for top-1 and top-3 accuracy.

    The metrics depend only on whether each customer is a top-1 hit, a rank 2-3 hit or a miss.
    Resampling customers with replacement is therefore exactly a multinomial draw from those three
    counts, so one pass over the data is enough for any number of resamples.
    """
    counts = aggregate(
        judged,
        [],
        "count(*) AS n_evaluated",
        "count_if(label_place = 1) AS top1",
        "count_if(label_place <= 3) AS top3",
    )
    counts = materialize(counts, "outcomes")
    n, top1, top3 = counts.first()
    if n == 0:
        raise ValueError("No customer has both a prediction and a label")
    probs = np.array([top1, top3 - top1, n - top3]) / n
    rates = (
        np.random.default_rng(seed).multinomial(n, probs, resamples).cumsum(axis=1) / n
    )
    lower, upper = np.quantile(
        rates, [(1 - level) / 2, (1 + level) / 2], axis=0
    ).tolist()
    hit_columns = {"accuracy": "top1", "top3_accuracy": "top3"}
    intervals = (
        struct_expr(
            metric=literal(metric),
            n_evaluated="n_evaluated",
            estimate=f"{hits} / n_evaluated",
            ci_lower=literal(low),
            ci_upper=literal(high),
        )
        for (metric, hits), low, high in zip(hit_columns.items(), lower, upper)
    )
    return counts.selectExpr(explode_structs(intervals))


def summarize_models(
    predictions: Mapping[str, DataFrame], labels: DataFrame
) -> DataFrame:
    """Return one summary row per model, all evaluated against the same high-confidence labels."""
    top_three = {name: df.drop(*RANK_COLUMNS[3:]) for name, df in predictions.items()}
    summaries = (
        summarize_metrics(join_predictions_to_labels(df, labels)).selectExpr(
            f"{literal(name)} AS model_name", "*"
        )
        for name, df in top_three.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def compare_summaries(
    rule: DataFrame, model: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return one row with the rule and model summaries as two struct columns."""
    summaries = summarize_models({"rule": rule, "model": model}, labels)
    pivot_exprs = (
        f"max(struct(*)) FILTER (WHERE model_name = '{s}') AS {s}"
        for s in ("rule", "model")
    )
    return aggregate(summaries, [], *pivot_exprs)


def best_model_per_channel(
    rule_report: DataFrame, model_report: DataFrame, rule_metric: str = "recall_score"
) -> DataFrame:
    """Select 'ML' for channels where the model's F1 exceeds the rule's `rule_metric`, else 'RB'."""
    rule = rule_report.selectExpr(
        "class_name AS channel",
        "recall_score AS rule_recall",
        f"{rule_metric} AS to_beat",
    )
    model = model_report.selectExpr(
        "class_name AS channel",
        "support",
        "precision_score AS model_precision",
        "recall_score AS model_recall",
        f"{round_half_even('f1_score')} AS model_f1",
    )
    return fill_missing_combinations(
        rule.join(model, "channel"), {"channel": CHANNELS}, []
    ).selectExpr(
        "channel",
        "support",
        "rule_recall",
        "model_precision",
        "model_recall",
        "model_f1",
        "IF(model_f1 > to_beat, 'ML', 'RB') AS winner",
    )


def _materialize_non_empty(summary: DataFrame, confident_only: bool) -> DataFrame:
    summary = materialize(summary, "summary")
    if summary.first().n_evaluated == 0:
        label_kind = "confident label" if confident_only else "label"
        raise ValueError(f"No customer has both a prediction and a {label_kind}")
    return summary


def _count_rank_columns(judged: DataFrame) -> int:
    return len(list(takewhile(judged.columns.__contains__, RANK_COLUMNS)))


def _accuracy_expressions(judged: DataFrame, top_k: int) -> list[str]:
    if not 1 <= top_k <= _count_rank_columns(judged):
        raise ValueError(
            f"top_k must be from 1 to the {_count_rank_columns(judged)} ranks present, got {top_k}"
        )
    return [
        "count(*) AS n_evaluated",
        "try_divide(count_if(label_place = 1), count(*)) AS accuracy",
        f"try_divide(count_if(label_place <= {top_k}), count(*)) AS top{top_k}_accuracy",
    ]


def _aggregate_class_metrics(
    judged: DataFrame, by: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return one row per group with `agg_exprs` and `classes`, an array of per-channel metrics."""

    def build_metrics_struct(channel: str) -> str:
        support = f"count_if(label_channel = {literal(channel)})"
        n_predicted = f"count_if(rank_1 = {literal(channel)})"
        true_positives = f"count_if(rank_1 = {literal(channel)} AND label_place = 1)"
        return struct_expr(
            class_name=literal(channel),
            precision_score=safe_divide(true_positives, n_predicted),
            recall_score=safe_divide(true_positives, support),
            f1_score=safe_divide(f"2 * {true_positives}", f"{n_predicted} + {support}"),
            support=support,
        )

    return aggregate(
        judged,
        by,
        f"{array_expr(map(build_metrics_struct, CHANNELS))} AS classes",
        *agg_exprs,
    )


def _sum_over_classes(term: str) -> str:
    return f"aggregate(classes, 0D, (total, c) -> total + {term})"


def _macro_average(score: str) -> str:
    return f"{_sum_over_classes(f'c.{score}')} / {_N_CHANNELS}"


def _weighted_average(score: str) -> str:
    return safe_divide(
        _sum_over_classes(f"c.{score} * c.support"), _sum_over_classes("c.support")
    )
