"""Test how features are shuffled, partitioned and cached for model training."""

import pytest

from outreach.model import QUICK_FOREST, TrainingSet
from outreach.operators.joins import MAX_LOOKUP_BYTES_SETTING
from outreach.sources.storage import materialize


def get_shuffled_columns(node) -> list[set[str]]:
    column_sets = []
    output = node.output()
    children = node.children()
    if node.nodeName() == "Exchange":
        column_sets.append({output.apply(k).name() for k in range(output.size())})
    return sum(
        (get_shuffled_columns(children.apply(k)) for k in range(children.size())),
        column_sets,
    )


@pytest.fixture
def large_labels(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_features_are_packed_and_shuffled_once_into_deterministic_order(
    spark, large_labels
):
    columns = "string(id) AS customer_id", "id AS clue", "string(id % 3) AS gender"
    features_df = materialize(spark.range(12_000).selectExpr(*columns), "features")
    labels_df = features_df.filter("clue % 10 > 0").selectExpr(
        "customer_id", "'Email' AS label_channel", "false AS low_confidence"
    )
    training_set = TrainingSet(features_df, labels_df, QUICK_FOREST)
    plan = training_set._rows._jdf.queryExecution().executedPlan().executedPlan()
    shuffled_features = [
        names & {"clue", "numbers"} for names in get_shuffled_columns(plan)
    ]
    assert list(filter(None, shuffled_features)) == [{"numbers"}]

    key_and_partition = "customer_id", "spark_partition_id()"
    expected_df = labels_df.repartition(3, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    with training_set:
        actual = training_set._rows.selectExpr(
            *key_and_partition, "numbers[0]"
        ).collect()
    assert (
        actual
        == expected_df.selectExpr(*key_and_partition, "float(customer_id)").collect()
    )


def test_target_encodings_are_not_cached_and_vectors_match_shuffle_join(spark):
    columns = (
        "string(id) AS customer_id",
        "id AS clue",
        "nullif(string(id % 3), '0') AS gender",
    )
    features_df = materialize(spark.range(200).selectExpr(*columns), "features")
    label_expr = "IF(clue % 4 = 0, 'Email', 'Direct') AS label_channel"
    labels_df = features_df.selectExpr(
        "customer_id", label_expr, "false AS low_confidence"
    )
    with TrainingSet(features_df, labels_df, QUICK_FOREST) as broadcast_set:
        assert "shares_0" not in broadcast_set._rows.columns
        vectors = broadcast_set._vectors(2).collect()
    assert (
        len(
            broadcast_set.encoding.look_up(features_df, ["customer_id"])
            .first()
            .shares_0
        )
        == 1
    )

    spark.conf.set(MAX_LOOKUP_BYTES_SETTING, "0")
    try:
        with TrainingSet(features_df, labels_df, QUICK_FOREST) as shuffled_set:
            assert shuffled_set._vectors(2).collect() == vectors
    finally:
        spark.conf.unset(MAX_LOOKUP_BYTES_SETTING)
