"""Tests for event log ablation: rescoring customers as if they had no events in a given log."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from outreach.model import ModelSettings, TrainingSet
from outreach.model.encoding import FeatureEncoding
from outreach.model.reasons import compute_log_contributions
from outreach.periods import HOLDOUT
from outreach.sources.schemas import SESSIONS, TOUCHPOINTS
from outreach.vocabulary import SORTED_CHANNELS

SMALL = ModelSettings(n_rounds=3, max_leaves=8, min_rows_per_leaf=2, n_folds=2)


@pytest.fixture(scope="module")
def planted(spark):
    features = spark.range(0, 240, 1, 2).selectExpr(
        "string(id) AS customer_id",
        "id % 3 AS sess_Email_count",
        "1 / (154 - id % 2 * 150) AS recency_Email_tp_inv",
    )
    index_expr = "int(sess_Email_count + int(recency_Email_tp_inv > 0.1)) % 3"
    label_expr = f"array('Email', 'Direct', 'YouTube')[{index_expr}] AS label_channel"
    labels = features.selectExpr("customer_id", label_expr, "false AS low_confidence")
    with TrainingSet(features, labels, SMALL) as training_set:
        yield features, training_set


@pytest.mark.parametrize("learner", ["forest", "boosted", "neural"])
def test_log_contributions_encode_each_customer_once(
    spark, planted, monkeypatch, learner
):
    features, training_set = planted
    model = training_set.fit(replace(SMALL, learner=learner))

    def predict_probabilities(**overrides):
        modified_df = features.withColumns(
            {name: F.lit(value) for name, value in overrides.items()}
        )
        return dict(model.chances(modified_df, ["customer_id"]).collect())

    baseline = predict_probabilities()
    ablated_by_log = {
        SESSIONS.name: predict_probabilities(sess_Email_count=0),
        TOUCHPOINTS.name: predict_probabilities(recency_Email_tp_inv=1 / 154),
    }
    encoded_row_counts = []
    original_to_arrays = FeatureEncoding.to_arrays

    def spy_to_arrays(encoding, df, keep):
        encoded_row_counts.append(df.count())
        return original_to_arrays(encoding, df, keep)

    def read_empty_log(log):
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in log.columns.items()
        )
        return spark.range(0).selectExpr(*null_exprs)

    monkeypatch.setattr(FeatureEncoding, "to_arrays", spy_to_arrays)
    contributions = compute_log_contributions(
        model, features, read_empty_log, HOLDOUT.features
    ).collect()
    assert encoded_row_counts == [240] and len(contributions) == 5 * 240
    assert {row.table_name for row in contributions if row.effect} == set(
        ablated_by_log
    )
    for row in contributions:
        channel_index = SORTED_CHANNELS.index(row.channel)
        ablated = ablated_by_log.get(row.table_name, baseline)
        assert row.probability == max(baseline[row.customer_id])
        assert row.probability_without == ablated[row.customer_id][channel_index]
