"""Feature importance for saved tree models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outreach.functions.sql import aggregate, literal, create_literal_df
from outreach.functions.trees import iter_splits
from outreach.model.boosting import BoostedTrees
from outreach.model.classifier import read_encoding, read_manifest, stage_path
from outreach.model.learners import load_stage
from outreach.operators.joins import fill_missing_combinations
from outreach.operators.ranking import top_rows
from outreach.vocabulary import CHANNELS, column_key

# Feature families by name prefix; every other feature is 'Profile'.
FEATURE_FAMILIES = {
    "sess_": "Session",
    "tp_": "Touchpoint",
    "recency": "Recency",
    "trend": "Trend",
}
NO_CHANNEL = "Profile/Other"

# The required subset of MLlib's saved tree node schema. Leaves have a negative feature index.
_NODE_SCHEMA = (
    "nodeData struct<gain: double, rawCount: bigint, split: struct<featureIndex: int>>"
)


def feature_importance(spark: SparkSession, model_dir: str, n: int = 30) -> DataFrame:
    """Return the top `n` features by total gain across all their splits."""
    learner = read_manifest(spark, model_dir)["settings"]["learner"]
    if learner == "neural":
        raise ValueError("Only tree models have feature importances")
    encoding = read_encoding(spark, model_dir)
    gains_df = (_forest_gains if learner == "forest" else _boosted_gains)(
        spark, stage_path(model_dir, 0)
    )
    named_df = gains_df.selectExpr(
        "*", f"get({literal(encoding.slots)}, slot) AS feature_name"
    )
    totals_df = aggregate(
        named_df, ["feature_name"], "sum(gain) AS gain", "sum(n_splits) AS n_splits"
    )
    importance_df = fill_missing_combinations(
        totals_df, {"feature_name": encoding.feature_names}, ["gain", "n_splits"]
    )
    cases = (
        f"WHEN startswith(feature_name, '{p}') THEN '{name}'"
        for p, name in FEATURE_FAMILIES.items()
    )
    family_expr = f"CASE {' '.join(cases)} ELSE 'Profile' END AS family"
    return top_rows(importance_df, "gain", "feature_name", n).selectExpr(
        "*", family_expr
    )


def gain_by_channel(importance_df: DataFrame) -> DataFrame:
    """Aggregate `feature_importance` rows by the first channel that matches each feature name."""
    cases = (
        f"WHEN contains(feature_name, '{column_key(c)}') THEN '{c}'" for c in CHANNELS
    )
    group_expr = f"CASE {' '.join(cases)} ELSE '{NO_CHANNEL}' END AS channel_group"
    totals_df = aggregate(
        importance_df.selectExpr("*", group_expr),
        ["channel_group"],
        "int(count(*)) AS n_features",
        "sum(gain) AS total_gain",
        "sort_array(collect_list(struct(rank_no, feature_name))).feature_name AS names",
    )
    groups = {"channel_group": [*CHANNELS, NO_CHANNEL]}
    return fill_missing_combinations(
        totals_df, groups, ["n_features", "total_gain"]
    ).selectExpr(
        "channel_group",
        "n_features",
        "total_gain",
        "coalesce(names, array()) AS feature_names",
    )


def _forest_gains(spark: SparkSession, path: str) -> DataFrame:
    """Read gains from saved nodes, as MLlib normalizes them per tree and omits split counts."""
    return (
        spark.read.schema(_NODE_SCHEMA)
        .parquet(f"{path}/data")
        .select("nodeData.*")
        .selectExpr(
            "split.featureIndex AS slot", "gain * rawCount AS gain", "1 AS n_splits"
        )
        .filter("slot >= 0")
    )


def _boosted_gains(spark: SparkSession, path: str) -> DataFrame:
    gains_by_slot: dict[int, list[float]] = {0: []}
    for tree in load_stage(spark, BoostedTrees, path).trees:
        for split in iter_splits(tree):
            gains_by_slot.setdefault(split.feature, []).append(split.gain)
    rows = (
        (slot, float(sum(gains)), len(gains)) for slot, gains in gains_by_slot.items()
    )
    return create_literal_df(spark, ["slot", "gain", "n_splits"], rows)
