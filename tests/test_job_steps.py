"""Tests for persisted job outputs, rerun behavior and the error bounds of approximate jobs."""

from fractions import Fraction
from math import ceil, floor, sqrt

import numpy as np
import pytest

from outreach.operators.rule import RuleWeights
from outreach.periods import HOLDOUT, TRAIN
from outreach.plans import (
    features,
    ingest,
    labels,
    profiling,
    rule,
    rule_sql,
    sensitivity,
    targeting,
)
from outreach.plans.features_sql import FEATURE_TABLE
from outreach.plans.labels_sql import CHANNEL_LABELS
from tests.support import assert_matches_sql, index_by_key, data_dir, run_sql


@pytest.fixture
def raw(spark):
    return spark, data_dir("sf0.001")


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def test_ingest_quarantines_malformed_lines_and_overwrites_on_rerun(raw, tmp_path):
    first_run = index_by_key(
        ingest.touchpoint_csv_ingest(*raw, str(tmp_path)), "line_id"
    )
    assert (
        index_by_key(ingest.touchpoint_csv_ingest(*raw, str(tmp_path)), "line_id")
        == first_run
    )
    valid, quarantined = (
        index_by_key(raw[0].read.parquet(f"{tmp_path}/{table}"), "line_id")
        for table in ("touchpoints", "quarantine")
    )
    raw_lines = {
        row["line_id"]: row["raw_line"]
        for row in run_sql("FROM touchpoint_csv_lines", raw[1]).to_pylist()
    }
    assert set(valid) == {
        line_id for line_id, row in first_run.items() if row.status == "ok"
    }
    assert quarantined and set(quarantined) == set(first_run) - set(valid)
    assert all(
        (row.raw_line, row.status) == (raw_lines[line_id], first_run[line_id].status)
        for line_id, row in quarantined.items()
    )


def test_recommendation_upsert_is_idempotent(raw, tmp_path):
    first_run = index_by_key(targeting.recommendation_upsert(*raw, str(tmp_path)))
    files = list_parquet_files(tmp_path)
    assert (
        index_by_key(
            targeting.recommendation_upsert(*raw, str(tmp_path), [HOLDOUT.features])
        )
        == first_run
    )
    assert list_parquet_files(tmp_path) == files


def test_late_label_merge_is_idempotent(raw, tmp_path):
    first_run = index_by_key(labels.late_label_merge(*raw, str(tmp_path)))
    assert index_by_key(labels.late_label_merge(*raw, str(tmp_path))) == first_run


def test_backfill_rewrites_only_requested_partition(raw, tmp_path):
    first_run = sorted(labels.monthly_label_backfill(*raw, str(tmp_path)).collect())
    files = list_parquet_files(tmp_path)
    assert (
        sorted(
            labels.monthly_label_backfill(*raw, str(tmp_path), ["2023-08"]).collect()
        )
        == first_run
    )
    assert {file.parent.name for file in files ^ list_parquet_files(tmp_path)} == {
        "label_month=2023-08"
    }


def test_target_lists_overwrite_previous_output(raw, tmp_path):
    initial_count = targeting.channel_target_lists(*raw, str(tmp_path)).count()
    targeting.channel_target_lists(*raw, str(tmp_path), share=Fraction(1, 1000))
    assert raw[0].read.parquet(str(tmp_path)).count() == 7 < initial_count


def test_rule_recommendations_from_exported_features_match_sql(raw, tmp_path):
    features.feature_export(*raw, str(tmp_path), HOLDOUT.features)
    ranked_df = rule.rule_recommendations(
        raw[0], "unused", features_path=f"{tmp_path}/features"
    )
    assert_matches_sql(ranked_df, rule_sql.RULE_RECOMMENDATIONS, raw[1])


def test_each_tuning_round_changes_one_weight_and_increases_hits(raw):
    rounds = sorted(rule.rule_weight_search(*raw).collect())
    assert rounds[0][:7] == (0, 3, 4, 3, 4, 2.5, 1.5) and 1 < len(rounds) <= 11
    for previous, current in zip(rounds, rounds[1:]):
        assert sorted(np.abs(np.subtract(current[1:7], previous[1:7]))) == [
            0,
            0,
            0,
            0,
            0,
            0.5,
        ]
        assert (
            current.train_hits > previous.train_hits
            and current.round_no == previous.round_no + 1
        )
    ground_truth = run_sql(
        f"FROM ({CHANNEL_LABELS}) WHERE NOT low_confidence", raw[1]
    ).to_pylist()
    ground_truth = {
        (row["split_name"], row["customer_id"], row["label_channel"])
        for row in ground_truth
    }
    for split, hits in zip((TRAIN, HOLDOUT), rounds[-1][7:]):
        ranked_df = rule.rule_recommendations(
            *raw, window=split.features, weights=RuleWeights(*rounds[-1][1:7])
        )
        assert hits == sum(
            (split.name, *row[:2]) in ground_truth for row in ranked_df.collect()
        )


def test_bootstrap_intervals_and_default_scenario_match_evaluation(raw):
    (expected,) = run_sql(rule_sql.RULE_EVALUATION, raw[1]).to_pylist()
    intervals = index_by_key(rule.accuracy_bootstrap_interval(*raw), "metric")
    n = expected["n_evaluated"]
    assert set(intervals) == {"accuracy", "top3_accuracy"}
    for metric, row in intervals.items():
        rate = expected[metric]
        std_error = sqrt(rate * (1 - rate) / n)
        assert (row.n_evaluated, row.estimate) == (n, rate)
        assert row[3:] == pytest.approx(
            (rate - 1.96 * std_error, rate + 1.96 * std_error),
            abs=0.6 * std_error + 1 / n,
        )

    scenarios = index_by_key(sensitivity.settings_sensitivity(*raw), "scenario")
    baseline = scenarios["default"]
    assert baseline[3:] == (0, 0, n, expected["accuracy"], expected["top3_accuracy"])
    assert {row.n_labels for row in scenarios.values()} == {baseline.n_labels}
    assert {name for name, row in scenarios.items() if row.n_ranks_changed} == {
        "short_momentum"
    }
    assert {name for name, row in scenarios.items() if row.n_labels_changed} == {
        "equal_weights",
        "half_bonus",
    }
    assert scenarios["strict_threshold"].n_low_confidence > baseline.n_low_confidence


def test_approximate_deciles_are_within_error_bounds(raw):
    rows = index_by_key(targeting.approx_confidence_deciles(*raw)).values()
    tolerance = 0.01 + 2 / len(rows)
    assert len(rows) == 400 and len({row[1:] for row in rows}) == len(
        {row.confidence for row in rows}
    )
    for row in rows:
        fraction_below = sum(other.confidence < row.confidence for other in rows) / len(
            rows
        )
        assert (
            max(floor(10 * (fraction_below - tolerance)), 0)
            <= row.decile
            <= min(floor(10 * (fraction_below + tolerance)), 9)
        )


def test_approximate_quantiles_are_within_error_bounds(raw):
    table = run_sql(f"FROM ({FEATURE_TABLE}) WHERE split_name = 'train'", raw[1])
    profiles = index_by_key(profiling.approx_feature_quantiles(*raw), "feature_name")
    assert len(profiles) == 136
    for name, row in profiles.items():
        values, n = np.sort(table[name]), len(table)
        assert (row.n, row.min_value, row.max_value) == pytest.approx(
            (n, values[0], values[-1])
        )
        for percentile in (25, 50, 75, 90, 99):
            min_rank = floor((percentile - 0.5) * n / 100 - 1)
            max_rank = min(ceil((percentile + 0.5) * n / 100 + 1), n)
            assert (
                values[min_rank - 1] - 1e-9
                <= row[f"p{percentile}"]
                <= values[max_rank - 1] + 1e-9
            )
