"""Publish and query a run's customer data mart for analysts and applications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from outreach.operators.mart import customer_overview
from outreach.plans.workspace import Workspace
from outreach.sources.bucketed_tables import BucketedTables


def customer_mart(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    mart_dir: str | None = None,
    prefix: str = "mart",
) -> DataFrame:
    """Publish holdout features, labels, and rule and model predictions, and join them per customer.

    Overwrites the catalog tables `<prefix>_features`, `_labels`, `_rule_predictions` and
    `_model_predictions`, which are bucketed to join on `customer_id` without a shuffle. Files are
    written to `mart_dir` (default: the workspace's `mart` directory). Publishing is idempotent.
    """
    run = Workspace(spark, data_dir, workspace)
    stages = {
        "features": run.holdout_features,
        "labels": run.holdout_labels,
        "rule_predictions": run.rule_predictions,
        "model_predictions": run.model_predictions,
    }
    mart = BucketedTables(spark, mart_dir or f"{run.folder}/mart", prefix)
    return customer_overview(
        mart.publish(dict(zip(stages, run.gather(*stages.values()))))
    )


def customer_mart_lookup(
    spark: SparkSession,
    mart_dir: str,
    customer_ids: Sequence[str],
    prefix: str = "mart",
) -> DataFrame:
    """Look up `customer_mart` rows by ID, reading only a few data pages of the published tables."""
    return customer_overview(
        BucketedTables(spark, mart_dir, prefix).open(), customer_ids
    )
