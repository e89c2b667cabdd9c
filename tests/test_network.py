"""Tests for scoring with the neural ranker."""

import pytest

from outreach.model import ChannelModel, ModelSettings, TrainingSet
from outreach.model.learners import apply_stages
from tests.support import physical_plan


def test_neural_network_arrow_scoring_matches_mllib(spark, tmp_path):
    features = spark.range(300).selectExpr(
        "string(id) AS customer_id",
        "id % 3 AS clue",
        "IF(id % 7 = 0, NULL, hash(id)) AS noise",
        "int(id >= 200) AS is_new",
        "string(id % 2) AS gender",
    )
    labels = features.filter("is_new = 0").selectExpr(
        "customer_id",
        "array('Email', 'Direct', 'YouTube')[int(clue)] AS label_channel",
        "false AS low_confidence",
    )
    with TrainingSet(
        features, labels, ModelSettings("neural", n_rounds=4)
    ) as training_set:
        model = training_set.fit()
    key_cols = ["customer_id"]
    mllib_rows = apply_stages(
        model.stages, model.encoding.vectorize(features, key_cols)
    ).collect()
    scored_df = model.chances(features, key_cols)
    probabilities = dict(scored_df.collect())
    assert probabilities == {
        row.customer_id: pytest.approx(row.chances, abs=1e-13) for row in mllib_rows
    }
    assert "ArrowEvalPython" in physical_plan(scored_df)

    model.save(spark, str(tmp_path))
    subset_df = ChannelModel.load(spark, str(tmp_path)).chances(
        features.filter("noise % 31 = 0"), key_cols
    )
    assert {}.items() < dict(subset_df.collect()).items() <= probabilities.items()
