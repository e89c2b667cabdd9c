"""Profile a feature table: sparsity, variance, collinearity, drift and label correlation.

Functions that take `labelled` expect the output of `with_labels`. They compute statistics over the
labelled customers, but exclude features that are constant across all customers. As in the feature
table itself, missing and infinite values count as 0 in all moments.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from outreach.functions.numeric import TOLERANCE
from outreach.functions.sql import (
    aggregate,
    array_expr,
    identifier,
    literal,
    is_in,
    struct_expr,
)
from outreach.operators.feature_checks import numeric_features
from outreach.operators.moments import column_moments, correlations
from outreach.operators.ranking import rank_rows, top_rows
from outreach.vocabulary import CHANNELS

# The feature expected to indicate a preference for each channel.
CHANNEL_INDICATOR_FEATURES = {
    "Email": "email_click_rate",
    "Facebook": "social_Facebook_count",
    "Instagram": "social_Instagram_count",
    "Google Ads": "tp_Google_Ads_click_rate",
    "Organic Search": "tp_Organic_Search_count",
    "Direct": "tp_Direct_count",
    "YouTube": "content_video_watch_seconds",
}
_MIN_BASELINE_MEAN = 0.0001

_PROFILE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}


def with_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join `label_channel` onto the features, regardless of label confidence."""
    return features.join(
        labels.select("customer_id", "label_channel"), "customer_id", "left"
    )


def sparsest_features(labelled: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` features with the most zero values."""
    stats = _candidate_stats(labelled)
    sparsity = stats.selectExpr(
        "feature_name", "n_zero", "100 * n_zero / n AS sparsity_pct"
    )
    return top_rows(sparsity, "n_zero", "feature_name", n)


def highest_variance_features(labelled: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` features with the highest sample variance."""
    stats = _candidate_stats(labelled).filter("sample_variance IS NOT NULL")
    ranked = top_rows(stats, "sample_variance", "feature_name", n)
    return ranked.select("rank_no", "feature_name", "sample_variance")


def correlation_matrix(labelled: DataFrame, n: int = 20) -> DataFrame:
    """Return Pearson correlations among the `n` highest-variance features.

    Materialize `labelled` first, as it is scanned more than once.
    """
    top_features = highest_variance_features(labelled, n).collect()
    constant_cols = [
        row.feature_name for row in top_features if row.sample_variance == 0
    ]
    labelled_only = labelled.filter("label_channel IS NOT NULL")
    return correlations(
        labelled_only, [row.feature_name for row in top_features], constant_cols
    )


def label_correlations(labelled: DataFrame, n: int = 15) -> DataFrame:
    """Return, per channel, the `n` features most correlated with its one-vs-rest label.

    Correlation with a binary target can be derived from the count, mean and variance per label,
    so one aggregation covers all channels.
    """
    label_expr = f"IF({is_in('label_channel', CHANNELS)}, label_channel, '')"
    per_label = _candidate_stats(labelled, label_expr)
    over = "OVER (PARTITION BY feature_name)"
    pooled = per_label.selectExpr(
        "*",
        f"sum(n) {over} AS n_all",
        f"mean - sum(n * mean) {over} / sum(n) {over} AS gap",
        f"min(lowest) {over} < max(highest) {over} AS varies",
    ).selectExpr("*", f"sum(n * (variance + gap * gap)) {over} / n_all AS variance_all")
    abs_correlations = pooled.filter("varies AND label != '' AND n < n_all").selectExpr(
        "label AS channel",
        "feature_name",
        "abs(gap) * sqrt(try_divide(n, (n_all - n) * variance_all)) AS abs_correlation",
    )
    ranked = rank_rows(abs_correlations, "abs_correlation", "feature_name", ["channel"])
    top_n = ranked.filter(f"rank_no <= {int(n)}")
    return top_n.select("channel", "rank_no", "feature_name", "abs_correlation")


def signal_lifts(
    labelled: DataFrame, signals: Mapping[str, str] = CHANNEL_INDICATOR_FEATURES
) -> DataFrame:
    """Return the lift in each channel's mean signal for customers who prefer it versus the rest."""
    means = array_expr(
        struct_expr(
            channel=literal(channel),
            signal_name=literal(signal),
            preferred_mean=f"avg({signal}) FILTER (WHERE label_channel = {literal(channel)})",
            other_mean=f"avg({signal}) FILTER (WHERE label_channel != {literal(channel)})",
        )
        for channel, signal in signals.items()
    )
    floor = literal(_MIN_BASELINE_MEAN)
    return (
        aggregate(labelled, [], f"{means} AS means")
        .selectExpr("inline(means)")
        .selectExpr(
            "*",
            f"preferred_mean / IF(other_mean < {floor}, {floor}, other_mean) AS lift",
        )
    )


def compute_feature_drift(
    features: DataFrame, train: str = "train", holdout: str = "holdout"
) -> DataFrame:
    """Return each feature's mean shift from `train` to `holdout`, in train standard deviations."""
    per_split = column_moments(
        features, numeric_features(features), ["split_name"]
    ).selectExpr("*", "n_zero / n AS zero_share", "sqrt(sample_variance) AS stddev")

    def pivot_expr(split: str, stat: str) -> str:
        return f"max({stat}) FILTER (WHERE split_name = {literal(split)})"

    pivoted = aggregate(
        per_split,
        ["feature_name"],
        f"{pivot_expr(train, 'mean')} AS train_mean",
        f"{pivot_expr(holdout, 'mean')} AS holdout_mean",
        f"{pivot_expr(train, 'zero_share')} AS train_zero_share",
        f"{pivot_expr(holdout, 'zero_share')} AS holdout_zero_share",
        f"{pivot_expr(train, 'stddev')} AS train_stddev",
    )
    shift = "try_divide(holdout_mean - train_mean, train_stddev)"
    return pivoted.selectExpr(
        "*", f"IF(abs({shift}) < {TOLERANCE}, 0, {shift}) AS std_shift"
    )


def approximate_quantiles(features: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return each numeric feature's exact count, min and max, with sketch-based quantiles."""
    probabilities = literal(list(_PROFILE_QUANTILES.values()))

    def build_profile_struct(name: str) -> str:
        value = f"double({identifier(name)})"
        return struct_expr(
            feature_name=literal(name),
            n="count(*)",
            min_value=f"min({value})",
            estimates=f"approx_percentile({value}, {probabilities}, {round(1 / rank_error)})",
            max_value=f"max({value})",
        )

    profiles = aggregate(
        features,
        [],
        f"{array_expr(map(build_profile_struct, numeric_features(features)))} AS p",
    )
    quantile_exprs = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(_PROFILE_QUANTILES)
    )
    per_feature = profiles.selectExpr("inline(p)")
    return per_feature.selectExpr(
        "feature_name", "n", "min_value", *quantile_exprs, "max_value"
    )


def _candidate_stats(labelled: DataFrame, label_expr: str = "true") -> DataFrame:
    """Return moments per feature and `label_expr` value, over labelled customers only.

    Features that are constant across all customers, labelled or not, are excluded.
    """
    df = labelled.selectExpr(
        "*", f"IF(label_channel IS NULL, NULL, {label_expr}) AS label"
    )
    stats = column_moments(df, numeric_features(labelled), ["label"])
    over = "OVER (PARTITION BY feature_name)"
    return (
        stats.selectExpr(
            "*", f"min(lowest) {over} < max(highest) {over} AS is_candidate"
        )
        .filter("is_candidate AND label IS NOT NULL")
        .drop("is_candidate")
    )
