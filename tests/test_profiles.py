"""Check profiling jobs against hand-computed values for six customers, with nulls and ties."""

from math import nan

import numpy as np
import pytest

from outreach import TRAIN
from outreach.operators.moments import column_moments, correlations
from outreach.plans import features, profiling
from outreach.sources.schemas import (
    CUSTOMERS,
    EXPORTED_TABLES,
    SESSIONS,
    SOCIAL,
    TOUCHPOINTS,
)
from tests.support import index_by_key, create_df, physical_plan, write_raw


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Write the sample dataset and return the Spark session and data directory.

    November labels are Email for a and b, Facebook for c and Direct for d; e and f have no label.
    """
    folder = tmp_path_factory.mktemp("shop")
    for table in EXPORTED_TABLES:
        write_raw(folder, table, table.id_column, [])
    segments = ["New", "New", "At Risk", "At Risk", "new", None]
    customers = zip("abcdef", segments, [20, None, 70, 9, 9, 9])
    write_raw(folder, CUSTOMERS, "customer_id customer_segment age", list(customers))
    touchpoints = [
        ("a", "2023-11-01", "Email", 0.1),
        ("b", "2023-11-30 23:59:59.5", "Email", 0.2),
        ("c", "2023-11-09", "Facebook", 7.0),
        ("d", "2023-11-09", "Direct", 0.3),
        ("d", "2023-09-09", "Direct", nan),
        ("e", None, "YouTube", None),
        ("e", "2023-10-09", None, 99.0),
    ]
    columns = "customer_id touchpoint_timestamp channel revenue_attributed"
    write_raw(folder, TOUCHPOINTS, columns, touchpoints)
    sessions = [
        *[
            ("a", "Email", 10.0, 30),
            ("a", "Email", None, None),
            ("c", "Email", 50.0, 90),
        ],
        *[("e", "Direct", 30.0, 5), ("e", "YouTube", nan, None), ("e", None, 99.0, 1)],
    ]
    columns = "customer_id channel engagement_score session_duration_seconds"
    rows = [(*session, "2023-08-01") for session in sessions]
    write_raw(folder, SESSIONS, f"{columns} session_start_timestamp", rows)
    social_events = [("c", "Facebook", score) for score in (0.25, 0.75, None)]
    social_events += [
        ("a", "Facebook", nan),
        ("c", "facebook", 1.0),
        (None, "Facebook", 1.0),
    ]
    rows = [(*event, "2023-10-31 23:59:59") for event in social_events] + [
        ("c", "Facebook", 1.0, None)
    ]
    write_raw(
        folder,
        SOCIAL,
        "customer_id platform sentiment_score engagement_timestamp",
        rows,
    )
    return spark, str(folder)


def collect_sorted(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()))


def test_segment_distribution_breaks_ties_by_name_and_excludes_nulls(shop):
    assert collect_sorted(profiling.segment_distribution(*shop)) == [
        ("At Risk", 2, 0.4, 1),
        ("New", 2, 0.4, 2),
        ("new", 1, 0.2, 3),
    ]


def test_volume_and_revenue_break_ties_by_name_and_skip_missing_amounts(shop):
    assert collect_sorted(profiling.channel_volume_revenue(*shop)) == [
        ("Direct", 2, 0.3, 1, 2),
        ("Email", 2, pytest.approx(0.3), 2, 3),
        ("Facebook", 1, 7, 3, 1),
        ("YouTube", 1, 0, 4, 4),
    ]


def test_monthly_trend_zero_fills_channels_and_excludes_null_timestamps(shop):
    assert collect_sorted(profiling.monthly_channel_trend(*shop)) == [
        *[
            ("2023-09", "Direct", 1),
            ("2023-09", "Email", 0),
            ("2023-09", "Facebook", 0),
        ],
        *[
            ("2023-11", "Direct", 1),
            ("2023-11", "Email", 2),
            ("2023-11", "Facebook", 1),
        ],
    ]


def test_engagement_means_ignore_nulls_and_null_mean_ranks_last(shop):
    assert collect_sorted(profiling.engagement_by_channel(*shop)) == [
        ("Direct", 1, 30, 5, 1),
        ("Email", 3, 30, 60, 2),
        ("YouTube", 1, None, None, 3),
    ]


def test_social_counts_include_events_with_missing_sentiment(shop):
    columns = "customer_id", "social_Facebook_count", "social_Facebook_avg_sentiment"
    actual = collect_sorted(features.social_features(*shop), *columns)
    assert actual[:3] == [("a", 1, 0), ("b", 0, 0), ("c", 3, 0.5)]


def test_feature_metadata_keeps_non_constant_and_categorical_features(shop):
    metadata = index_by_key(features.feature_metadata(*shop, [TRAIN]), "feature_name")
    assert len(metadata) == 140
    assert metadata["age"][2:] == ("bigint", False, 0, 70, True)
    assert metadata["recency_YouTube_tp_days"][2:] == ("bigint", False, 153, 153, False)
    assert metadata["gender"][2:] == ("string", True, None, None, True)


def test_each_label_group_is_binned_over_its_own_range(shop):
    """Weighted Email engagement is 20 for a and 0 for b, versus 50 for c and 0 for d."""
    assert collect_sorted(profiling.feature_split_histogram(*shop, bins=2)) == [
        *[("Email", 0, 0, 10, 1), ("Email", 1, 10, 20, 1)],
        *[("Other", 0, 0, 25, 1), ("Other", 1, 25, 50, 1)],
    ]


def test_lift_clamps_denominator_and_is_null_for_channel_without_labels(shop):
    lifts = index_by_key(profiling.signal_lift(*shop), "channel")
    assert lifts["Facebook"][2:] == pytest.approx((3, 1 / 3, 9))
    assert lifts["Direct"][2:] == pytest.approx((1, 0, 10_000))
    assert lifts["YouTube"][2:] == (None, 0, None)


def test_column_moments_match_numpy_and_explode_after_aggregation(spark):
    x = np.random.default_rng(0).poisson(0.7, (200, 3)) * [1, -2.5, 1] + [0, 0, 1e9]
    rows = [
        (str(k % 2), *(float(v) or None for v in row), 4.0) for k, row in enumerate(x)
    ]
    df = create_df(
        spark, "half string, a double, b double, c double, d double", rows
    ).repartition(5)
    moments_df = column_moments(df, "abc", ["half"])
    plan = physical_plan(moments_df)
    for row in moments_df.collect():
        values = x[int(row.half) :: 2, "abc".index(row.feature_name)]
        expected = (
            100,
            sum(values == 0),
            values.mean(),
            values.min(),
            values.max(),
            values.var(),
            values.var(ddof=1),
        )
        assert row[2:] == pytest.approx(expected)
    assert plan.count(") Generate") == 1 and plan.index("Generate") < plan.index(
        "Aggregate"
    )

    matrix = [
        row.correlation for row in sorted(correlations(df, "abd", ["d"]).collect())
    ]
    expected_corr = pytest.approx(np.corrcoef(x.T)[0, 1])
    assert matrix == [1, expected_corr, None, expected_corr, 1, None, None, None, None]
    assert (
        column_moments(df, [], ["half"]).count()
        == correlations(df, [], []).count()
        == 0
    )
