"""Test features computed from pre-aggregated events over multiple overlapping windows."""

import re
from datetime import datetime, timedelta
from math import inf, nan

import pytest

from outreach import DateWindow, RawTables
from outreach.operators.feature_catalog import FEATURES
from outreach.operators.features import build_features, summarize_activity
from outreach.operators.rule import SIGNAL_FEATURES
from outreach.periods import feature_windows, rolling_splits
from outreach.plans.rule import BACKTEST_HISTORY, rule_rolling_backtest
from outreach.plans.rule_sql import RULE_ROLLING_BACKTEST
from outreach.session import estimate_partitions
from outreach.sources.schemas import (
    CONTENT,
    CUSTOMERS,
    EMAILS,
    SESSIONS,
    SOCIAL,
    TOUCHPOINTS,
)
from tests.support import assert_matches_sql, data_dir, physical_plan, write_raw

ADVISORY_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
ROLLING_WINDOWS = feature_windows(*rolling_splits(BACKTEST_HISTORY, 5))
WINDOWS = {
    "long": DateWindow.parse("2023-06-01..2023-08-31"),
    "uneven": DateWindow.parse("2023-07-10..2023-08-20"),
    "within momentum": DateWindow.parse("2023-08-15..2023-08-25"),
}
SELECTED_FEATURE_NAMES = [
    feature.name
    for feature in FEATURES
    if re.search(
        "_Email_|^social_Twitter|^content_video|^email_(open|click)", feature.name
    )
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    write_raw(
        raw_dir,
        CUSTOMERS,
        "customer_id",
        [("a",), ("b",), ("b",), ("silent",), (None,)],
    )
    midnights = [datetime(2023, 5, 30) + timedelta(day) for day in range(97)]
    timestamps = [
        day - timedelta(seconds=offset)
        for day in midnights
        for offset in (0, 0.5, 1, 1.5)
    ]
    events = [
        *(("a", timestamp) for timestamp in (*timestamps, None)),
        *((customer_id, "2023-08-18") for customer_id in ("b", "b", "stranger", None)),
    ]

    def write_events(table, columns, variants):
        rows = [
            ("copied", *event, *variant) for event in events for variant in variants
        ]
        write_raw(
            raw_dir,
            table,
            f"{table.id_column} customer_id {table.time_column} {columns}",
            rows,
        )

    touchpoints = [
        ("Email", "click", 0.5),
        ("Email", None, nan),
        ("email", "click", inf),
        (None,),
    ]
    write_events(TOUCHPOINTS, "channel touchpoint_type revenue_attributed", touchpoints)
    sessions = [
        ("Email", 60.0, 2**62),
        ("Email", 10.0, None),
        ("Email", nan, 0),
        ("", 5.0, 1),
    ]
    write_events(
        SESSIONS, "channel engagement_score session_duration_seconds", sessions
    )
    write_events(EMAILS, "event_type open_count", [("sent", 2), ("opened", None)])
    write_events(SOCIAL, "platform", [])
    engagements = [("blog", "WATCH", 3), ("blog", "view", 5), ("video", None, None)]
    write_events(
        CONTENT, "content_type engagement_type time_spent_seconds", engagements
    )
    return RawTables(spark, str(raw_dir))


@pytest.fixture
def large_logs(spark):
    """Lower the advisory partition size so that even tiny event logs span many partitions."""
    spark.conf.set(ADVISORY_SIZE_KEY, "1b")
    yield
    spark.conf.unset(ADVISORY_SIZE_KEY)


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=str)


def test_shuffles_only_narrow_rows_before_window_expansion(tables, large_logs):
    plan = physical_plan(build_features(tables.read, ROLLING_WINDOWS, SIGNAL_FEATURES))
    shuffles = re.findall(r"\) Exchange\nInput \[(\d+)\]: (.*)", plan)
    assert all(
        int(width) < 8 and "split_name" not in columns for width, columns in shuffles
    )
    assert len(shuffles) == 5 and plan.count(") Scan parquet") == 3
    assert "GreaterThanOrEqual(touchpoint_timestamp" in plan


def test_small_logs_are_shuffled_once(tables):
    plan = physical_plan(build_features(tables.read, ROLLING_WINDOWS, SIGNAL_FEATURES))
    assert plan.count(") Exchange") == 3


def test_partition_count_scales_with_input_size(spark):
    small_df, large_df = (
        spark.range(megabytes * 2**20 // 8) for megabytes in (64, 128)
    )
    assert (
        estimate_partitions([small_df], copies=6),
        estimate_partitions([small_df, large_df], copies=6),
    ) == (6, 18)


@pytest.mark.parametrize("momentum_days", [1, 30])
def test_multi_window_features_match_single_window_features(
    tables, large_logs, momentum_days
):
    expected = [
        (name, *row)
        for name, window in WINDOWS.items()
        for row in build_features(
            tables.read, window, SELECTED_FEATURE_NAMES, momentum_days
        ).collect()
    ]
    actual = build_features(
        tables.read, WINDOWS, SELECTED_FEATURE_NAMES, momentum_days
    ).collect()
    assert len(actual) == 15 and to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_merged_and_unmerged_aggregates_give_same_customer_features(tables, large_logs):
    activity = summarize_activity(
        tables.read, WINDOWS, ["tp_Email_count", "sess_Email_count"]
    )
    unmerged, merged = (
        to_sorted_tuples(summary.features_for(tables.read(CUSTOMERS)).collect())
        for summary in (activity, activity.merged())
    )
    assert merged == unmerged and ("long", "b", 4, 6) in merged


def test_backtest_on_preaggregated_events_matches_sql(spark, large_logs):
    input_dir = data_dir("sf0.001")
    assert_matches_sql(
        rule_rolling_backtest(spark, input_dir), RULE_ROLLING_BACKTEST, input_dir
    )


def test_backtest_without_events_returns_every_month(spark, large_logs, tmp_path):
    write_raw(tmp_path, CUSTOMERS, "customer_id", [("a",)])
    for table in (TOUCHPOINTS, SESSIONS):
        write_raw(tmp_path, table, "customer_id", [])
    monthly_results = sorted(rule_rolling_backtest(spark, str(tmp_path)).collect())
    assert monthly_results == [
        (f"2023-{month:02d}", 0, None, None) for month in range(7, 13)
    ]
