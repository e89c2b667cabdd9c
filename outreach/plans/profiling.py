"""Data profiling jobs for the raw tables and the features built from them."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from outreach.functions.sql import literal
from outreach.operators import feature_profile, log_profile
from outreach.operators.features import build_features
from outreach.operators.histograms import grouped_histogram, histogram
from outreach.periods import HOLDOUT, SPLITS, TRAIN, DateWindow, Split
from outreach.plans.labels import build_labels, read_contacts
from outreach.sources.schemas import CUSTOMERS, SESSIONS, TOUCHPOINTS
from outreach.sources.storage import materialize
from outreach.sources.tables import RawTables


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per CRM segment, with each segment's share and rank."""
    customers = RawTables(spark, data_dir).read(CUSTOMERS)
    return log_profile.value_counts(customers, "customer_segment", "n_customers")


def age_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute a histogram of customer ages."""
    return histogram(RawTables(spark, data_dir).read(CUSTOMERS), "age", bins)


def channel_volume_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate touchpoint volume and attributed revenue per channel."""
    return log_profile.channel_totals(RawTables(spark, data_dir).read(TOUCHPOINTS))


def monthly_channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count touchpoints per month and channel, filling missing combinations with 0."""
    return log_profile.monthly_trend(RawTables(spark, data_dir).read(TOUCHPOINTS))


def engagement_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean session engagement and duration per channel, ranked by engagement."""
    return log_profile.session_quality(RawTables(spark, data_dir).read(SESSIONS))


def approx_channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count for each channel, per month and overall."""
    return log_profile.approximate_reach(read_contacts(RawTables(spark, data_dir)))


def event_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each event log that features silently ignore or double-count."""
    return log_profile.audit_logs(RawTables(spark, data_dir).read)


def temporal_split_audit(
    spark: SparkSession, data_dir: str, splits: Sequence[Split] = SPLITS
) -> DataFrame:
    """Report each event log's row count, customer count and time range per feature and label window.

    `Split` already enforces at construction that its feature window ends before its labels start.
    """
    windows = {}
    for split in splits:
        windows |= {
            f"{split.name}_features": split.features,
            f"{split.name}_labels": split.labels,
        }
    return log_profile.audit_windows(RawTables(spark, data_dir).read, windows)


def feature_sparsity(
    spark: SparkSession, data_dir: str, split: Split = TRAIN, n: int = 20
) -> DataFrame:
    """Return the `n` features with the highest share of zeros among labelled customers."""
    return feature_profile.sparsest_features(
        _build_labelled_features(spark, data_dir, split), n
    )


def top_variance_features(
    spark: SparkSession, data_dir: str, split: Split = TRAIN, n: int = 20
) -> DataFrame:
    """Return the `n` features with the highest variance among labelled customers."""
    return feature_profile.highest_variance_features(
        _build_labelled_features(spark, data_dir, split), n
    )


def feature_correlation_matrix(
    spark: SparkSession, data_dir: str, split: Split = TRAIN, n: int = 20
) -> DataFrame:
    """Compute pairwise correlations of the `n` highest-variance features to find redundant ones."""
    labelled_features = materialize(
        _build_labelled_features(spark, data_dir, split), "labelled_features"
    )
    return feature_profile.correlation_matrix(labelled_features, n)


def feature_label_correlation(
    spark: SparkSession, data_dir: str, split: Split = TRAIN, n: int = 15
) -> DataFrame:
    """Return the `n` features most correlated with each channel's one-vs-rest label."""
    return feature_profile.label_correlations(
        _build_labelled_features(spark, data_dir, split), n
    )


def feature_split_histogram(
    spark: SparkSession,
    data_dir: str,
    split: Split = TRAIN,
    feature: str = "sess_Email_weighted_eng",
    channel: str = "Email",
    bins: int = 30,
) -> DataFrame:
    """Compute histograms of `feature` for customers labelled `channel` and for all other labels."""
    group_filters = {
        channel: f"label_channel = {literal(channel)}",
        "Other": f"label_channel != {literal(channel)}",
    }
    feature_values = _build_labelled_features(spark, data_dir, split, [feature]).select(
        "label_channel", feature
    )
    return grouped_histogram(
        materialize(feature_values, "feature_values"), feature, bins, group_filters
    )


def signal_lift(spark: SparkSession, data_dir: str, split: Split = TRAIN) -> DataFrame:
    """Compute the lift of each channel's indicator feature among customers with that label."""
    feature_names = list(feature_profile.CHANNEL_INDICATOR_FEATURES.values())
    return feature_profile.signal_lifts(
        _build_labelled_features(spark, data_dir, split, feature_names)
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    earlier: DateWindow = TRAIN.features,
    later: DateWindow = HOLDOUT.features,
) -> DataFrame:
    """Measure the drift of each numeric feature between the training and scoring windows."""
    windows = {"train": earlier, "holdout": later}
    return feature_profile.compute_feature_drift(
        build_features(RawTables(spark, data_dir).read, windows)
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, window: DateWindow = TRAIN.features
) -> DataFrame:
    """Compute the min, max and approximate quantiles of every numeric feature in a single pass."""
    features = build_features(RawTables(spark, data_dir).read, window)
    return feature_profile.approximate_quantiles(features)


def _build_labelled_features(
    spark: SparkSession,
    data_dir: str,
    split: Split,
    names: Collection[str] | None = None,
) -> DataFrame:
    tables = RawTables(spark, data_dir)
    features = build_features(tables.read, split.features, names)
    return feature_profile.with_labels(features, build_labels(tables, split.labels))
