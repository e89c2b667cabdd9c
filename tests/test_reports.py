"""Check reports against hand-computed values for four customers.

           October (features)     November (labels)        December (labels)
a          2 Email clicks         Email click              Email click
b          1 Email click          Facebook, Direct click   YouTube click
c          2 Direct sessions      Direct session           Direct and Email click
d          no events
stranger   not in the CRM         Email impression
"""

from datetime import datetime
from math import inf

import pytest

from outreach.operators import evaluation
from outreach.operators.feature_checks import FeatureCheckError
from outreach.operators.histograms import histogram
from outreach.operators.labels import LabelRules
from outreach.plans import (
    features,
    labels,
    profiling,
    revenue,
    rule,
    sensitivity,
    targeting,
)
from outreach.sources.schemas import (
    CAMPAIGNS,
    CUSTOMERS,
    EXPORTED_TABLES,
    SESSIONS,
    TOUCHPOINTS,
)
from tests.support import index_by_key, create_df, write_raw


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shop")
    for table in EXPORTED_TABLES:
        write_raw(folder, table, table.id_column, [])
    customers = [
        ("a", "New", 20),
        ("b", "New", 30),
        ("c", None, 60),
        ("d", "New", None),
    ]
    write_raw(folder, CUSTOMERS, "customer_id customer_segment age", customers)
    touchpoints = [
        ("a", "2023-10-01", "Email", "click", "mail", 10.0),
        ("a", "2023-10-02", "Email", "click", "mail", 5.0),
        ("b", "2023-10-03", "Email", "click", "mail"),
        ("a", "2023-11-05", "Email", "click"),
        ("b", "2023-11-05", "Facebook", "click"),
        ("b", "2023-11-05", "Direct", "click"),
        ("stranger", "2023-11-30 23:59:59.5", "Email", "impression", "mail"),
        ("a", "2023-12-05", "Email", "click"),
        ("b", "2023-12-05", "YouTube", "click"),
        ("c", "2023-12-05", "Direct", "click"),
        ("c", "2023-12-05", "Email", "click"),
        (None, None, "Pigeon", "click"),
    ]
    columns = "customer_id touchpoint_timestamp channel touchpoint_type campaign_id"
    write_raw(folder, TOUCHPOINTS, f"{columns} revenue_attributed", touchpoints)
    sessions = [
        ("c", day, "Direct", 60.0) for day in ("2023-10-30", "2023-10-31", "2023-11-02")
    ]
    write_raw(
        folder,
        SESSIONS,
        "customer_id session_start_timestamp channel engagement_score",
        sessions,
    )
    write_raw(
        folder,
        CAMPAIGNS,
        "campaign_id channel target_audience budget",
        [("mail", "Email", "New Users", 30)],
    )
    return spark, str(folder)


def collect_rounded(df, condition="true"):
    """Return rows matching `condition` as sorted tuples, with floats rounded to four decimals."""
    rows = df.filter(condition).collect()
    return sorted(
        tuple(round(v, 4) if isinstance(v, float) else v for v in row) for row in rows
    )


def test_label_validation(shop):
    report_df = labels.label_validation_report(*shop)
    assert collect_rounded(
        report_df.filter("split_name = 'train'").drop("split_name")
    ) == [
        ("channel", "Direct", 2, 50, 4),
        ("channel", "Email", 2, 50, 2),
        ("confidence", "high", 3, 75, 3),
        ("confidence", "low", 1, 25, 3),
        ("coverage", "excluded", 1, 25, None),
        ("coverage", "labelled", 3, 75, 3.6667),
        ("source", "sess_only", 1, 25, 5),
        ("source", "tp_only", 3, 75, 2.3333),
    ]


def test_label_statistics(shop):
    score_filter = "split_name = 'train' AND measure_name = 'label_score'"
    assert collect_rounded(labels.label_summary_stats(*shop), score_filter)[0][2:] == (
        4,
        3,
        1.633,
        1,
        2.5,
        3,
        3.5,
        5,
    )
    volumes = collect_rounded(
        labels.confidence_vs_volume(*shop), "split_name = 'train'"
    )
    assert volumes == [("train", False, 3, 1, 1), ("train", True, 1, 2, 2)]
    assert collect_rounded(labels.label_transitions(*shop)) == [
        ("Direct", "Direct", 1, 0.5),
        ("Direct", "YouTube", 1, 0.5),
        ("Email", "(none)", 1, 0.5),
        ("Email", "Email", 1, 0.5),
    ]


def test_histograms(shop):
    histogram_df = labels.label_score_histogram(*shop, bins=2)
    assert collect_rounded(histogram_df, "label_group = 'all'") == [
        ("all", 0, 1, 3, 1),
        ("all", 1, 3, 5, 3),
    ]
    assert [
        row[-1] for row in collect_rounded(profiling.age_histogram(*shop, bins=4))
    ] == [1, 1, 0, 1]
    extremes_df = create_df(
        shop[0], "x double", [(-inf,), (0.0,), (4.0,), (inf,), (inf,), (None,)]
    )
    assert collect_rounded(histogram(extremes_df, "x", 2)) == [
        (0, 0, 2, 2),
        (1, 2, 4, 3),
    ]


def test_rule_evaluation_reports(shop):
    """The rule predicts Email for a (correct), Facebook for b (incorrect) and Direct for c.

    The label for c is low-confidence.
    """
    assert collect_rounded(rule.rule_confusion_matrix(*shop), "n > 0") == [
        ("Email", "Email", 1, 1, 1),
        ("YouTube", "Facebook", 1, 1, 1),
    ]
    assert collect_rounded(
        rule.rule_accuracy_by_group(*shop), "attribute_name = 'customer_segment'"
    ) == [("customer_segment", "New", 2, 0.5, 0.5)]
    assert collect_rounded(rule.rule_calibration(*shop).drop("mean_confidence")) == [
        (0, 1, 0),
        (9, 1, 1),
    ]
    backtest_rows = collect_rounded(
        rule.rule_rolling_backtest(*shop), "n_evaluated > 0"
    )
    assert backtest_rows == [
        ("2023-10", 3, 0.6667, 0.6667),
        ("2023-11", 2, 1, 1),
        ("2023-12", 2, 0.5, 0.5),
    ]
    assert collect_rounded(rule.rule_signal_ablation(*shop), "n_changed > 0") == [
        ("recency_inv", 1, 2, 0.5, 0.5)
    ]


def test_targeting(shop):
    """Customer d is ranked on recency only.

    Recency scales to 1 for Instagram, the first channel with no events from any customer.
    """
    assert collect_rounded(targeting.rule_budget_allocation(*shop)) == [
        ("Direct", 1, 25, 25_000, "25.00%", "$25,000.00"),
        ("Email", 1, 25, 25_000, "25.00%", "$25,000.00"),
        ("Facebook", 1, 25, 25_000, "25.00%", "$25,000.00"),
        ("Instagram", 1, 25, 25_000, "25.00%", "$25,000.00"),
    ]
    target_lists_df = targeting.channel_target_lists(*shop).drop("score")
    assert collect_rounded(target_lists_df) == [
        ("Direct", 1, "c"),
        ("Email", 1, "a"),
        ("Facebook", 1, "b"),
        ("Instagram", 1, "d"),
    ]
    fallback_df = targeting.segment_fallback_recommendations(*shop)
    assert collect_rounded(fallback_df, "basis != 'behaviour'") == [
        ("d", "Email", "segment")
    ]
    assert collect_rounded(targeting.campaign_audiences(*shop))[0][:4] == (
        "mail",
        3,
        1,
        2,
    )


def test_audit_campaign_and_channel_transition_reports(shop):
    touchpoints_filter = "table_name = 'marketing_touchpoints'"
    assert collect_rounded(profiling.event_log_audit(*shop), touchpoints_filter)[0][
        1:
    ] == (12, 0, 1, 1, 1, 1, 4)
    (november_row,) = collect_rounded(
        profiling.temporal_split_audit(*shop),
        f"{touchpoints_filter} AND window_name = 'train_labels'",
    )
    assert november_row[2:] == (
        4,
        3,
        datetime(2023, 11, 5),
        datetime(2023, 11, 30, 23, 59, 59, 500_000),
    )
    assert collect_rounded(revenue.campaign_performance(*shop)) == [
        ("mail", 4, 3, 0, 3, 15, 0.75, 0.5)
    ]
    assert collect_rounded(revenue.session_channel_transitions(*shop), "n > 0") == [
        ("Direct", "Direct", 2, 1, 36)
    ]


def test_feature_profiles(shop):
    """Profiles cover the labelled customers a, b and c, who have 2, 1 and 0 Email clicks."""
    clicks_filter = "feature_name = 'tp_Email_clicks'"
    assert collect_rounded(profiling.feature_sparsity(*shop), clicks_filter)[0][2:] == (
        1,
        33.3333,
    )
    assert (
        collect_rounded(profiling.top_variance_features(*shop), clicks_filter)[0][2]
        == 1
    )
    assert (
        collect_rounded(
            profiling.feature_label_correlation(*shop),
            f"channel = 'Email' AND {clicks_filter}",
        )[0][3]
        == 0.866
    )
    pair_filter = "feature_a = 'age' AND feature_b = 'tp_Email_clicks'"
    assert (
        collect_rounded(profiling.feature_correlation_matrix(*shop), pair_filter)[0][2]
        == -0.9608
    )
    assert collect_rounded(profiling.feature_drift(*shop), clicks_filter)[0][1:] == (
        0.75,
        1,
        0.5,
        0.5,
        0.9574,
        0.2611,
    )


def test_settings_propagate_to_labels_and_features(shop):
    lenient = sensitivity.Scenario("lenient", LabelRules(confident_lead=1.0))
    report_df = sensitivity.settings_sensitivity(
        *shop, scenarios=[sensitivity.SCENARIOS[0], lenient]
    )
    assert collect_rounded(report_df) == [
        ("default", 3, 1, 0, 0, 2, 0.5, 0.5),
        ("lenient", 3, 0, 0, 0, 3, 0.6667, 0.6667),
    ]
    reweighted_df = labels.channel_labels(
        *shop, rules=LabelRules({"click": 7}, engagement_divisor=60)
    )
    assert {
        row[3] for row in collect_rounded(reweighted_df, "split_name = 'train'")
    } == {7, 3, 1}
    momentum_rows = [
        index_by_key(features.momentum_features(*shop, momentum_days=days))["a"]
        for days in (30, 31, 32)
    ]
    assert [row.trend_Email_momentum for row in momentum_rows] == [0, 0.5, 1]


@pytest.mark.parametrize(
    ("text", "failure"),
    [
        (
            "split_name,customer_id,age\n" + "train,x,1\n" * 4,
            r"failed: holdout row_count \(observed 0\)$",
        ),
        ("split_name,customer_id,age\n", "holdout row_count.*train row_count"),
        ("customer_id,age\n", "row_count"),
        (
            "customer_id,recency_Email_tp_days\n" + "x,inf\n" * 4,
            r"failed: infinite_values \(observed 4\)$",
        ),
        ("customer_id,age\n" + "x,\n" * 4, "missing_values"),
    ],
)
def test_quality_check_error_lists_failed_checks(shop, tmp_path, text, failure):
    (tmp_path / "features.csv").write_text(text)
    with pytest.raises(FeatureCheckError, match=failure):
        features.feature_quality_checks(*shop, f"{tmp_path}/features.csv")


def test_quality_checks_accept_unknown_columns(shop, tmp_path):
    (tmp_path / "features.csv").write_text(
        "customer_id,city,tp_x\na,Rome,1\nb,,2\nc,Oslo,3\nd,Bern,4\n"
    )
    checks = index_by_key(
        features.feature_quality_checks(*shop, f"{tmp_path}/features.csv"), "check_name"
    )
    assert len(checks) == 11 and checks["columns_tp"].observed == 1


def test_best_model_per_channel_selects_ml_only_when_it_outperforms_rule(spark):
    metric_fields = "precision_score double, recall_score double, f1_score double"
    schema = f"class_name string, {metric_fields}, support bigint"
    rule_metrics = create_df(
        spark, schema, [("Email", 0.9, 0.5, 0.9, 1), ("Direct", 0.1, 0.5, 0.1, 1)]
    )
    model_metrics = create_df(
        spark, schema, [("Email", 0.1, 0.1, 0.6, 1), ("Direct", 0.9, 0.9, 0.5, 1)]
    )
    winners = index_by_key(
        evaluation.best_model_per_channel(rule_metrics, model_metrics), "channel"
    )
    assert (winners["Email"].winner, winners["Direct"].winner) == ("ML", "RB")
