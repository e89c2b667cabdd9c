"""Preview model-dependent jobs from the raw tables in seconds, using a lightweight model.

The jobs default to the full-size boosted model, which takes about 1,500 passes over the training
data and is meant to be trained once per workspace. Each function here runs the job of the same name
in a new workspace with `QUICK_FOREST` instead. Usage: `python -m outreach preview JOB DATA`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outreach.model import QUICK_FOREST
from outreach.plans import dashboard, mart, model, promotion
from outreach.plans.workspace import Workspace
from outreach.streaming import jobs as streams


def _create_preview_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace(spark, data_dir, settings=QUICK_FOREST)


def model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.model_training(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.model_cross_validation(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.model_predictions(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.prediction_reasons(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.model_feature_importance(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def importance_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.importance_by_channel(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.model_confusion_matrix(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def model_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.model_classification_report(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.model_calibration(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def challenger_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.challenger_model_comparison(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.end_to_end_run(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def holdout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.holdout_comparison(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.overview_kpis(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def per_channel_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.per_channel_winner(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def customer_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.customer_explorer(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def probability_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.probability_breakdown(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.budget_allocation(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def budget_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.budget_strategies(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def campaign_spend_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.campaign_spend_optimization(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def flat_cost_spend_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.flat_cost_spend_optimization(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def quoted_spend_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.quoted_spend_optimization(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def contact_policy_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.contact_policy_replay(
        spark, data_dir, _create_preview_workspace(spark, data_dir).folder
    )


def customer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.customer_mart(
        spark,
        data_dir,
        _create_preview_workspace(spark, data_dir).folder,
        prefix="preview",
    )


def monthly_model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotion.monthly_model_promotion(spark, data_dir, settings=QUICK_FOREST)


def model_settings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    param_grid = {"n_rounds": (15, 30), "max_leaves": (32, 64)}
    return model.model_settings_search(
        spark, data_dir, settings=QUICK_FOREST, **param_grid
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    model_dir = _create_preview_workspace(spark, data_dir).trained_model()
    return streams.stream_model_scoring(spark, data_dir, model_dir=model_dir)
