"""Interpretable rule-based scorer: a weighted sum of six behavioural signals per channel.

Scoring scans the feature table twice: once for each signal's maximum and once, without a shuffle,
for the scores. Pass a materialized table rather than a plan that is expensive to recompute.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from outreach.functions.numeric import SCORE_TOLERANCE, safe_divide, round_half_even
from outreach.functions.sql import (
    aggregate,
    array_expr,
    identifier,
    literal,
    explode_structs,
    struct_expr,
)
from outreach.operators.ranking import rank_columns
from outreach.periods import customer_key, collect_per_split, split_key
from outreach.vocabulary import CHANNELS, column_key


class RuleWeights(NamedTuple):
    """The weight of each signal. Scores are divided by the sum of the weights."""

    tp_count: float = 3.0
    tp_clicks: float = 4.0
    sess_count: float = 3.0
    sess_eng: float = 4.0
    recency_inv: float = 2.5
    momentum: float = 1.5


DEFAULT_WEIGHTS = RuleWeights()

# Maps each signal's score breakdown column to its feature name template, in RuleWeights order.
_SIGNAL_TEMPLATES = {
    "part_tp_count": "tp_{key}_count",
    "part_tp_clicks": "tp_{key}_clicks",
    "part_sess_count": "sess_{key}_count",
    "part_sess_eng": "sess_{key}_weighted_eng",
    "part_recency": "recency_{key}_tp_inv",
    "part_momentum": "trend_{key}_momentum",
}
_FEATURES_BY_CHANNEL = {
    channel: [
        template.format(key=column_key(channel))
        for template in _SIGNAL_TEMPLATES.values()
    ]
    for channel in CHANNELS
}

SIGNAL_FEATURES = [name for names in _FEATURES_BY_CHANNEL.values() for name in names]
SCORE_COLUMNS = {channel: f"score_{column_key(channel)}" for channel in CHANNELS}
RANK_COLUMNS = [f"rank_{rank}" for rank in range(1, len(CHANNELS) + 1)]


def recommend(
    features: DataFrame,
    weights: RuleWeights = DEFAULT_WEIGHTS,
    maxima: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rank all channels for every row of `features`, passing through the columns in `keep`.

    `confidence` is the top score divided by the sum of all scores, and `margin` is the difference
    between the top two scores. Values are rounded only after the channels are ranked.
    """
    ranked = rank_channels(scale_signals(features, maxima), weights_array(weights))
    confidence = safe_divide(
        "best_score", " + ".join(SCORE_COLUMNS.values()), 1 / len(CHANNELS)
    )
    return ranked.selectExpr(
        *customer_key(features),
        *RANK_COLUMNS,
        f"{round_half_even(confidence)} AS confidence",
        f"{round_half_even('best_score - second_score')} AS margin",
        *(f"{round_half_even(score)} AS {score}" for score in SCORE_COLUMNS.values()),
        *keep,
    )


def explain_scores(
    features: DataFrame, weights: RuleWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return each signal's contribution to the unrounded score, per customer and channel."""
    normalized_weights = [
        weight / sum(weights) for weight in _validate_weights(weights)
    ]

    def build_contribution_struct(channel: str) -> str:
        terms = (
            f"{name} * {literal(weight)}"
            for name, weight in zip(_FEATURES_BY_CHANNEL[channel], normalized_weights)
        )
        return struct_expr(
            channel=literal(channel), **dict(zip(_SIGNAL_TEMPLATES, terms))
        )

    explode_expr = explode_structs(map(build_contribution_struct, CHANNELS))
    contributions = scale_signals(features).selectExpr(
        *customer_key(features), explode_expr
    )
    return contributions.selectExpr("*", f"{' + '.join(_SIGNAL_TEMPLATES)} AS score")


def signal_maxima(features: DataFrame) -> DataFrame:
    """Return each signal's maximum, one row per window. Persist it to reuse the same scaling."""
    max_exprs = (
        f"double(max({_signal_or_zero(features, name)})) AS {name}"
        for name in SIGNAL_FEATURES
    )
    return aggregate(features, split_key(features), *max_exprs)


def scale_signals(features: DataFrame, maxima: DataFrame | None = None) -> DataFrame:
    """Divide each signal by its maximum, if positive. Maxima default to those of `features`."""
    maxima = signal_maxima(features) if maxima is None else maxima
    safe_maxima = array_expr(f"IF({name} > 0, {name}, 1)" for name in SIGNAL_FEATURES)
    divisors = collect_per_split(
        maxima.selectExpr(*split_key(maxima), f"{safe_maxima} AS each"), "each"
    )
    passthrough_columns = [
        identifier(name) for name in features.columns if name not in SIGNAL_FEATURES
    ]
    scaled_exprs = (
        f"{_signal_or_zero(features, name)} / divisors[{index}] AS {name}"
        for index, name in enumerate(SIGNAL_FEATURES)
    )
    with_divisors = features.selectExpr(
        "*", f"CAST({divisors} AS array<double>) AS divisors"
    )
    return with_divisors.selectExpr(*passthrough_columns, *scaled_exprs)


def rank_channels(
    scaled_signals: DataFrame, weights: str, places: int = len(CHANNELS)
) -> DataFrame:
    """Add unrounded scores and ranks. `weights` is an array expression, so it may vary by row."""
    # Spark generates far less code for expressions that it knows are non-nullable.
    weight_exprs = [
        f"coalesce({weights}[{index}], 0)" for index in range(len(_SIGNAL_TEMPLATES))
    ]
    # The lambda makes Spark generate code for the scores separately from the ranking. Fused into
    # one method, they are too large for the JVM to compile.
    total_weight = (
        f"aggregate({weights}, 0D, (total, weight) -> total + coalesce(weight, 0))"
    )

    def build_score_expr(channel: str) -> str:
        terms = (
            f"{name} * {weight}"
            for name, weight in zip(_FEATURES_BY_CHANNEL[channel], weight_exprs)
        )
        return f"{safe_divide(' + '.join(terms), total_weight)} AS {SCORE_COLUMNS[channel]}"

    scored = scaled_signals.selectExpr("*", *map(build_score_expr, CHANNELS)).drop(
        *SIGNAL_FEATURES
    )
    return rank_columns(scored, SCORE_COLUMNS, places, SCORE_TOLERANCE)


def weights_array(weights: RuleWeights) -> str:
    return literal(_validate_weights(weights))


def channel_score_expression(channel_column: str) -> str:
    """Build an expression for a recommendation's score on the channel named in `channel_column`."""
    cases = (
        f"WHEN {literal(name)} THEN {score}" for name, score in SCORE_COLUMNS.items()
    )
    return f"CASE {channel_column} {' '.join(cases)} END"


def _signal_or_zero(features: DataFrame, name: str) -> str:
    """A table whose constant columns were dropped may lack a signal; it counts as 0."""
    return f"coalesce({name}, 0)" if name in features.columns else "0"


def _validate_weights(weights: RuleWeights) -> list[float]:
    if min(weights) < 0 or not any(weights):
        raise ValueError(f"Weights must be at least 0 and not all 0, got {weights}")
    return [float(weight) for weight in weights]
