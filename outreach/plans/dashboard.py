"""Marketing dashboard reports, built from the predictions stored in a `Workspace`.

Pass the `workspace` directory of a completed run to reuse its outputs without retraining or
rescoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from outreach.functions.sql import (
    array_expr,
    literal,
    is_in,
    explode_structs,
    struct_expr,
)
from outreach.model import ModelSettings
from outreach.operators import evaluation, serving, spend
from outreach.operators.budget import DEFAULT_BUDGET, allocate_budget, validate_budget
from outreach.operators.contact_policy import replay_contacts
from outreach.operators.joins import join_by_id
from outreach.operators.rule import RANK_COLUMNS
from outreach.periods import Split
from outreach.plans.features import run_checks
from outreach.plans.workspace import Workspace
from outreach.sources.bucketed_tables import BucketedTables
from outreach.sources.schemas import CAMPAIGNS, CONTACT_QUOTES, CUSTOMERS, TOUCHPOINTS
from outreach.vocabulary import CHANNELS


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    train: Split | None = None,
    holdout: Split | None = None,
    settings: ModelSettings | None = None,
) -> DataFrame:
    """Run every stage from raw tables to budget shares, and report the size of each artifact.

    Raises if a feature check fails. Rerunning on the same `workspace` skips completed stages and
    recomputes partially written ones.
    """
    run = Workspace(spark, data_dir, workspace, settings, train, holdout)

    def get_validated_features(split: Split) -> DataFrame:
        run_checks(run.tables, run.features(split), split.features)
        return run.features(split)

    input_stages = {
        f"{kind}_{split.name}": partial(stage, split)
        for kind, stage in (
            ("features", get_validated_features),
            ("labels", run.labels),
        )
        for split in (run.train, run.holdout)
    }
    metric_stages = {
        "rule_metrics": run.rule_metrics,
        "model_metrics": run.model_metrics,
    }
    output_stages = {
        "rule_predictions": run.rule_predictions,
        "model_predictions": run.model_predictions,
        "budget_strategies": run.budget_strategies,
    }
    artifact_counts = [
        _count_artifact(name, df)
        for stages in (input_stages, metric_stages, output_stages)
        for name, df in zip(stages, run.gather(*stages.values()))
    ]
    return reduce(DataFrame.union, artifact_counts)


def holdout_comparison(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compare the rule baseline with the model on the holdout month, one row per metric.

    The model's macro F1 comes from its stored metrics, and defaults to 0 if missing.
    """
    run = Workspace(spark, data_dir, workspace)
    summaries, stored_metrics = run.gather(
        partial(_compare_holdout_summaries, run), run.holdout_metrics
    )
    model_exprs = {
        name: f"model.{name}"
        for name in ("n_evaluated", "accuracy", "top3_accuracy", "lift")
    }
    model_exprs["macro_f1"] = literal(float(stored_metrics.get("macro_f1", 0)))
    metrics_expr = explode_structs(
        struct_expr(
            metric=literal(name),
            rule_value=f"double(rule.{name})",
            model_value=f"double({expr})",
        )
        for name, expr in model_exprs.items()
    )
    return summaries.selectExpr(metrics_expr).selectExpr(
        "*", "model_value - rule_value AS difference"
    )


def overview_kpis(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return the top-level KPIs: customer and channel counts, and rule and model holdout accuracy."""
    run = Workspace(spark, data_dir, workspace)
    return _compare_holdout_summaries(run).selectExpr(
        f"{run.tables.read(CUSTOMERS).count()}L AS n_customers",
        f"{len(CHANNELS)} AS n_channels",
        "rule.n_evaluated",
        "rule.accuracy AS rule_accuracy",
        "model.accuracy AS model_accuracy",
        "model.lift AS model_lift",
    )


def per_channel_winner(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return the model's metrics per channel, and whether its F1 exceeds the rule's recall."""
    *predictions, labels = _load_holdout_results(Workspace(spark, data_dir, workspace))
    labeled_predictions = (
        evaluation.join_predictions_to_labels(df.drop(*RANK_COLUMNS[1:]), labels)
        for df in predictions
    )
    return evaluation.best_model_per_channel(
        *map(evaluation.classification_report, labeled_predictions)
    )


def customer_explorer(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    customer_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return each customer's profile and top three channels, optionally filtered by `customer_ids`.

    The first call publishes the bucketed table `explorer_cards`. A lookup reads one page per id.
    """
    run = Workspace(spark, data_dir, workspace)
    explorer_tables = BucketedTables(spark, f"{run.folder}/explorer", "explorer")
    if not explorer_tables.is_published():
        cards = serving.customer_cards(
            run.tables.read(CUSTOMERS), run.model_predictions()
        )
        explorer_tables.publish({"cards": cards})
    cards = explorer_tables.open()["cards"]
    return (
        cards
        if customer_ids is None
        else cards.filter(is_in("customer_id", customer_ids))
    )


def probability_breakdown(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return each customer's ranked channel probabilities as percentages."""
    return serving.explode_probabilities(
        Workspace(spark, data_dir, workspace).model_predictions()
    )


def budget_allocation(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    budget: float = DEFAULT_BUDGET,
) -> DataFrame:
    """Allocate a budget in proportion to each channel's share of customers' top predictions."""
    validate_budget(budget)
    return allocate_budget(
        Workspace(spark, data_dir, workspace).model_predictions(), budget
    )


def budget_strategies(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return equal, rule-based and model-based budget shares, and the model's delta from equal."""
    return Workspace(spark, data_dir, workspace).budget_strategies()


def contact_policy_replay(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Replay the holdout month's contacts with each customer limited to their top k channels.

    Reports the contacts saved and the clicks and revenue retained, for both the rule and the
    model.
    """
    run = Workspace(spark, data_dir, workspace)
    rule_predictions, model_predictions = run.gather(
        run.rule_predictions, run.model_predictions
    )
    model_ranking_expr = f"{serving.channels_by_probability()}.channel"
    policies = {
        "rule": rule_predictions.selectExpr(
            "customer_id", f"{array_expr(RANK_COLUMNS)} AS ranking"
        ),
        "model": model_predictions.selectExpr(
            "customer_id", f"{model_ranking_expr} AS ranking"
        ),
    }
    return replay_contacts(run.tables.read(TOUCHPOINTS), run.holdout.labels, policies)


def campaign_spend_optimization(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Assign customers to campaigns to maximize total expected engagement.

    Each customer is assigned at most one campaign that targets their segment. A campaign's
    capacity is the number of customers its budget covers at its lowest quote. Campaign dates are
    ignored.
    """
    run = Workspace(spark, data_dir, workspace)
    campaigns, quotes = map(run.tables.read, (CAMPAIGNS, CONTACT_QUOTES))
    return spend.plan_contacts(_predictions_with_segments(run), campaigns, quotes)


def flat_cost_spend_optimization(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    cost: float | None = None,
) -> DataFrame:
    """Assign customers to the prediction month's campaigns at a flat cost, without vendor quotes.

    Each customer is assigned at most one campaign that targets their segment. A campaign's
    capacity is the number of customers its budget covers at `cost` each. `cost` defaults to the
    historical cost per customer reached.
    """
    run = Workspace(spark, data_dir, workspace)
    campaigns = run.tables.read(CAMPAIGNS)
    if cost is None:
        cost = spend.cost_per_customer(campaigns, run.tables.read(TOUCHPOINTS))
    if cost is None:
        raise ValueError(
            "No funded campaign has reached a customer yet; pass the cost of one"
        )
    active_campaigns = spend.filter_active_campaigns(campaigns, run.holdout.labels)
    return spend.assign_campaigns(
        _predictions_with_segments(run), active_campaigns, cost
    )


def quoted_spend_optimization(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Assign customers to the prediction month's campaigns at vendor-quoted prices.

    Like `campaign_spend_optimization`, but considers only campaigns active in that month and
    returns only assigned customers.
    """
    run = Workspace(spark, data_dir, workspace)
    active_campaigns = spend.filter_active_campaigns(
        run.tables.read(CAMPAIGNS), run.holdout.labels
    )
    quotes = run.tables.read(CONTACT_QUOTES)
    return spend.assign_at_quoted_prices(
        _predictions_with_segments(run), active_campaigns, quotes
    )


def _predictions_with_segments(run: Workspace) -> DataFrame:
    segments = run.tables.read(CUSTOMERS).select("customer_id", "customer_segment")
    return join_by_id(run.model_predictions(), segments, ["customer_id"])


def _load_holdout_results(run: Workspace) -> list[DataFrame]:
    return run.gather(run.rule_predictions, run.model_predictions, run.holdout_labels)


def _compare_holdout_summaries(run: Workspace) -> DataFrame:
    return evaluation.compare_summaries(*_load_holdout_results(run))


def _count_artifact(name: str, df: DataFrame) -> DataFrame:
    customer_count_expr = (
        "count(DISTINCT customer_id)" if "customer_id" in df.columns else "bigint(NULL)"
    )
    return df.selectExpr(
        f"{literal(name)} AS artifact",
        "count(*) AS n_rows",
        f"{customer_count_expr} AS n_customers",
    )
