"""Build and validate customer features, by feature group or as a full table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from outreach.operators import feature_checks
from outreach.operators.feature_catalog import MOMENTUM_DAYS, feature_names
from outreach.operators.features import build_features
from outreach.operators.monthly_totals import MonthlyTotals
from outreach.periods import (
    HOLDOUT,
    SPLITS,
    TRAIN,
    DateWindow,
    Split,
    Windows,
    feature_windows,
    months_in_windows,
    trailing_windows,
)
from outreach.session import run_in_parallel
from outreach.sources.artifacts import read_artifact
from outreach.sources.csv_files import write_csv
from outreach.sources.releases import new_release
from outreach.sources.schemas import CUSTOMERS
from outreach.sources.storage import materialize, scratch_path, write_table
from outreach.sources.tables import RawTables


def feature_table(
    spark: SparkSession,
    data_dir: str,
    splits: Sequence[Split] = SPLITS,
    momentum_days: int = MOMENTUM_DAYS,
) -> DataFrame:
    """Build all 140 features for every customer, over each split's feature window."""
    read_table = RawTables(spark, data_dir).read
    return build_features(
        read_table, feature_windows(*splits), momentum_days=momentum_days
    )


def incremental_feature_table(
    spark: SparkSession,
    data_dir: str,
    totals_dir: str | None = None,
    splits: Sequence[Split] = SPLITS,
    refresh: DateWindow | None = None,
    momentum_days: int = MOMENTUM_DAYS,
) -> DataFrame:
    """Build the feature table for whole-month windows incrementally from stored monthly totals.

    Events are read only for months missing from `totals_dir`, so advancing a window by a month
    processes only that month. Use `refresh` to recompute months with late-arriving events.
    """
    tables = RawTables(spark, data_dir)
    monthly_totals = MonthlyTotals(
        spark, totals_dir or scratch_path(spark, "totals"), momentum_days
    )
    activity = monthly_totals.complete(
        tables.read, feature_windows(*splits), months_in_windows(refresh or {})
    )
    return activity.features_for(tables.read(CUSTOMERS))


def feature_history(
    spark: SparkSession,
    data_dir: str,
    totals_dir: str | None = None,
    history: DateWindow = DateWindow(TRAIN.features.first_day, HOLDOUT.labels.last_day),
    lookback_months: int = 5,
    momentum_days: int = MOMENTUM_DAYS,
) -> DataFrame:
    """Build month-end snapshots of behavioural features for point-in-time training and audits.

    Each snapshot covers `lookback_months`, or fewer at the start of `history`. The event logs are
    read once for all snapshots, skipping months already in `totals_dir`. Profile features are
    excluded because the CRM stores only current values.
    """
    tables = RawTables(spark, data_dir)
    monthly_totals = MonthlyTotals(
        spark, totals_dir or scratch_path(spark, "totals"), momentum_days
    )
    activity = monthly_totals.complete(
        tables.read, trailing_windows(history, lookback_months)
    )
    snapshots = activity.features_for(tables.read(CUSTOMERS)).drop(
        *feature_names("profile")
    )
    return snapshots.withColumnRenamed("split_name", "as_of_month")


def feature_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: DateWindow = TRAIN.features,
    momentum_days: int = MOMENTUM_DAYS,
) -> DataFrame:
    """Write one window's checked features, less constant columns, and their catalogue as CSV."""
    out_dir = out_dir or scratch_path(spark, "export")
    tables = RawTables(spark, data_dir)
    features = build_features(tables.read, window, momentum_days=momentum_days)
    write_fn = partial(materialize, name="features")
    features, column_stats = feature_checks.write_with_column_stats(features, write_fn)
    n_customers = tables.read(CUSTOMERS).count()
    feature_checks.require_checks_passed(
        feature_checks.check_column_stats(column_stats, n_customers, window)
    )
    metadata = feature_checks.describe_features(features, column_stats)
    constant_features = (
        write_csv(metadata, f"{out_dir}/feature_metadata")
        .filter("NOT is_kept")
        .collect()
    )
    return write_csv(
        features.drop(*(row.feature_name for row in constant_features)),
        f"{out_dir}/features",
    )


def checked_feature_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: DateWindow = HOLDOUT.features,
    features_path: str | None = None,
) -> DataFrame:
    """Publish a window's features as a new release if they pass the quality checks.

    Uses the table at `features_path` if given, and otherwise builds one. Column statistics are
    collected during the write, in a single pass. If a check fails, the job raises with the check's
    name and `read_release` still returns the previous table. Returns the check results.
    """
    tables = RawTables(spark, data_dir)
    if features_path:
        features = read_artifact(spark, features_path)
    else:
        features = build_features(tables.read, window)
    with new_release(spark, out_dir or scratch_path(spark, "features")) as release:
        write_fn = partial(write_table, path=release.path)
        _, column_stats = feature_checks.write_with_column_stats(features, write_fn)
        checks = feature_checks.check_column_stats(
            column_stats, tables.read(CUSTOMERS).count(), window
        )
        feature_checks.require_checks_passed(checks)
        shape = {
            "n_rows": column_stats.first().n_rows,
            "n_columns": len(features.columns),
        }
        release.facts.update(shape, window=str(window))
    return checks


def profile_features(
    spark: SparkSession, data_dir: str, window: DateWindow = TRAIN.features
) -> DataFrame:
    """Return CRM fields, with tenure and purchase recency as of the window's last day."""
    return _build_feature_group(spark, data_dir, window, "profile")


def touchpoint_features(
    spark: SparkSession, data_dir: str, window: DateWindow = TRAIN.features
) -> DataFrame:
    """Compute touchpoint count, clicks, impressions, revenue and click rate per channel."""
    return _build_feature_group(spark, data_dir, window, "touchpoint")


def momentum_features(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = TRAIN.features,
    momentum_days: int = MOMENTUM_DAYS,
) -> DataFrame:
    """Compute the fraction of each channel's touchpoints in the window's last `momentum_days`."""
    read_table = RawTables(spark, data_dir).read
    return build_features(read_table, window, feature_names("momentum"), momentum_days)


def session_features(
    spark: SparkSession, data_dir: str, window: DateWindow = TRAIN.features
) -> DataFrame:
    """Compute web session counts and engagement metrics per channel."""
    return _build_feature_group(spark, data_dir, window, "session")


def email_features(
    spark: SparkSession, data_dir: str, window: DateWindow = TRAIN.features
) -> DataFrame:
    """Compute email open and click rates, and the median time to open (imputed where missing)."""
    return _build_feature_group(spark, data_dir, window, "email")


def social_features(
    spark: SparkSession, data_dir: str, window: DateWindow = TRAIN.features
) -> DataFrame:
    """Compute engagement counts and mean sentiment per social platform."""
    return _build_feature_group(spark, data_dir, window, "social")


def content_features(
    spark: SparkSession, data_dir: str, window: DateWindow = TRAIN.features
) -> DataFrame:
    """Compute video viewing metrics and interaction counts per content type."""
    return _build_feature_group(spark, data_dir, window, "content")


def recency_features(
    spark: SparkSession, data_dir: str, window: DateWindow = TRAIN.features
) -> DataFrame:
    """Compute days since the last touchpoint and session per channel, and `1 / (1 + days)`."""
    return _build_feature_group(spark, data_dir, window, "recency")


def feature_metadata(
    spark: SparkSession, data_dir: str, splits: Sequence[Split] = SPLITS
) -> DataFrame:
    """Return each feature's type and range per split, and whether it varies enough to be kept."""
    return feature_checks.describe_features(feature_table(spark, data_dir, splits))


def feature_quality_checks(
    spark: SparkSession,
    data_dir: str,
    features_path: str | None = None,
    window: DateWindow = TRAIN.features,
    splits: Sequence[Split] = SPLITS,
) -> DataFrame:
    """Check features for missing rows, missing or infinite values and out-of-range recency.

    Uses the table at `features_path` if given, and otherwise builds one. A table with a
    `split_name` column is checked against `splits`, and any other against `window`. Raises with
    the names of any failed checks.
    """
    if features_path:
        features = read_artifact(spark, features_path)
    else:
        features = feature_table(spark, data_dir, splits)
    windows = feature_windows(*splits) if "split_name" in features.columns else window
    return run_checks(RawTables(spark, data_dir), features, windows)


def run_checks(tables: RawTables, features: DataFrame, windows: Windows) -> DataFrame:
    """Run the quality checks eagerly and return their results. Raises if any check fails."""
    n_customers = tables.read(CUSTOMERS).count()
    checks = materialize(
        feature_checks.compute_quality_checks(features, n_customers, windows), "checks"
    )
    feature_checks.require_checks_passed(checks)
    return checks


def _build_feature_group(
    spark: SparkSession, data_dir: str, window: DateWindow, group: str
) -> DataFrame:
    return build_features(RawTables(spark, data_dir).read, window, feature_names(group))
