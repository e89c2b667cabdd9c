from math import inf, nan

import pytest

from outreach import TRAIN, DateWindow, RawTables, Split
from outreach.operators import feature_checks
from outreach.operators.features import build_features
from outreach.operators.rule import SIGNAL_FEATURES
from outreach.plans.features import feature_export, feature_quality_checks
from outreach.sources.schemas import (
    CONTENT,
    CUSTOMERS,
    EMAILS,
    SESSIONS,
    SOCIAL,
    TOUCHPOINTS,
)
from tests.support import index_by_key, write_raw

DAY = "2023-08-01"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    customers = [
        ("a", "2023-10-01", None, inf),
        ("b", DAY, "2023-12-15", nan),
        ("c",),
        ("d",),
    ]
    columns = "customer_id acquisition_date last_purchase_date avg_order_value"
    write_raw(raw_dir, CUSTOMERS, columns, customers)
    boundary_times = [
        "2023-05-31 23:59:59",
        "2023-06-01",
        "2023-10-31 23:59:59.5",
        "2023-11-01",
        None,
    ]
    recent_times = ["2023-10-02 12:00:00", "2023-10-02 23:59:59", "2023-10-30 23:59:59"]
    touchpoints = [
        *(("a", time, "Direct") for time in boundary_times),
        *(("a", time, "Email") for time in recent_times),
        *[("a", DAY, "email"), ("stranger", DAY, "Email"), (None, DAY, "Email")],
    ]
    write_raw(
        raw_dir, TOUCHPOINTS, "customer_id touchpoint_timestamp channel", touchpoints
    )
    sessions = [("a", DAY, "Google Ads", score) for score in (60.0, 80.0, nan)]
    columns = "customer_id session_start_timestamp channel engagement_score"
    write_raw(raw_dir, SESSIONS, columns, sessions)
    emails = [
        *[("a", DAY, "sent", 0, 10.0), ("a", DAY, "clicked", 2, 20.0)],
        *[("a", DAY, "opened")] * 2,
        *[("b", DAY, "opened", 0, 45.0), ("c", DAY, "sent", 0, nan)],
    ]
    columns = "customer_id event_timestamp event_type click_count time_to_open_minutes"
    write_raw(raw_dir, EMAILS, columns, emails)
    write_raw(raw_dir, SOCIAL, "customer_id", [])
    content = [
        ("a", DAY, "Video", None),
        ("a", DAY, "blog", "WATCH"),
        ("a", DAY, "video ", "view"),
    ]
    columns = "customer_id engagement_timestamp content_type engagement_type"
    write_raw(raw_dir, CONTENT, columns, content)
    return RawTables(spark, str(raw_dir))


@pytest.fixture(scope="module")
def features(tables):
    return index_by_key(build_features(tables.read, TRAIN.features))


def test_every_known_customer_gets_all_features(features):
    assert sorted(features) == ["a", "b", "c", "d"]
    assert len(features["d"]) == 1 + 140


@pytest.mark.parametrize(
    ("customer", "name", "value"),
    [
        ("a", "tp_Direct_count", 2),
        ("a", "trend_Email_momentum", 2 / 3),
        ("a", "recency_Email_tp_days", 1),
        ("a", "recency_YouTube_tp_inv", 1 / 154),
        ("a", "tenure_days", 30),
        ("a", "recency_days", 1029),
        ("b", "recency_days", 0),
        ("a", "avg_order_value", 0),
        ("a", "sess_Google_Ads_weighted_eng", 210),
        ("a", "email_open_rate", 2),
        ("a", "email_click_rate", 2),
        ("b", "email_open_rate", 0),
        ("a", "email_time_to_open_med", 15),
        ("c", "email_time_to_open_inv", 1 / 31),
        ("d", "email_time_to_open_inv", 0),
        ("a", "content_video_count", 2),
        ("a", "content_video_interactions", 0),
    ],
)
def test_feature_matches_hand_computed_value(features, customer, name, value):
    assert features[customer][name] == pytest.approx(value)


def test_signal_features_use_one_filtered_scan_and_one_shuffle_per_table(
    tables, capsys
):
    build_features(tables.read, TRAIN.features, SIGNAL_FEATURES).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(") Exchange") == plan.count(") Scan parquet") == 3
    assert "GreaterThanOrEqual(touchpoint_timestamp" in plan
    assert (
        "device_type" not in plan and "Broadcast" not in plan and "Python" not in plan
    )


def test_export_drops_constant_numeric_columns_and_passes_quality_checks(
    spark, tables, tmp_path
):
    exported_df = feature_export(spark, tables.folder, str(tmp_path))
    assert {"tp_Direct_count", "gender"} <= set(exported_df.columns)
    assert "tp_YouTube_count" not in exported_df.columns
    assert (
        feature_quality_checks(spark, tables.folder, f"{tmp_path}/features").count()
        == 11
    )


def test_error_message_lists_failed_checks(spark, tables, tmp_path):
    path = tmp_path / "features.csv"
    path.write_text("customer_id,age,recency_Email_tp_days\na,inf,156\nb,,0\n")
    error_pattern = "infinite_values.*max_channel_recency.*missing_values.*row_count"
    with pytest.raises(feature_checks.FeatureCheckError, match=error_pattern):
        feature_quality_checks(spark, tables.folder, str(path))


def test_split_rejects_overlapping_feature_and_label_windows():
    with pytest.raises(ValueError, match="leak"):
        Split(
            "bad",
            DateWindow.parse("2023-06-01..2023-11-01"),
            DateWindow.parse("2023-11"),
        )
