"""Tests for joins that sort by a hash of the ID, since IDs tend to share a common prefix."""

import re

from outreach.operators.evaluation import join_predictions_to_labels
from outreach.operators.features import build_features
from outreach.operators.joins import join_by_id
from outreach.periods import TRAIN
from outreach.plans.labels import build_labels
from outreach.sources.tables import RawTables
from tests.support import data_dir, create_df, physical_plan

LABEL_SCHEMA = "label_channel string, low_confidence boolean"


def test_features_and_labels_are_sorted_by_hash_first(spark):
    tables = RawTables(spark, data_dir("sf0.001"))
    for df in (
        build_features(tables.read, TRAIN.features),
        build_labels(tables, TRAIN.labels),
    ):
        leading_sort_keys = re.findall(r"Arguments: \[(\w+)#\d+ ASC", physical_plan(df))
        assert set(leading_sort_keys) == {"key_hash"} and "key_hash" not in df.columns


def test_join_matches_duplicate_ids_but_not_null_ids(spark):
    ids = ["a", "a", None]
    predictions = create_df(
        spark,
        "rank_1 string, customer_id string",
        [("Email", customer_id) for customer_id in ids],
    )
    labels = create_df(
        spark,
        f"customer_id string, {LABEL_SCHEMA}",
        [(customer_id, "Email", False) for customer_id in ids],
    )
    assert (
        join_predictions_to_labels(predictions, labels).collect()
        == [("a", "Email", "Email", False, 1)] * 4
    )
    joined_df = join_by_id(predictions, labels, ["customer_id"])
    assert joined_df.collect() == [("a", "Email", "Email", False)] * 4


def test_join_matches_equal_ids_of_different_types(spark):
    predictions = create_df(spark, "customer_id bigint, rank_1 string", [(7, "Email")])
    labels = create_df(
        spark, f"customer_id double, {LABEL_SCHEMA}", [(7.0, "Email", False)]
    )
    assert join_predictions_to_labels(predictions, labels).count() == 1
    assert join_by_id(predictions, labels, ["customer_id"]).count() == 1
