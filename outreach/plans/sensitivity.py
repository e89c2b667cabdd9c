"""Sensitivity analysis of the rule's results with respect to label and feature settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from outreach.functions.sql import aggregate, literal
from outreach.operators.feature_catalog import MOMENTUM_DAYS
from outreach.operators.labels import DEFAULT_RULES, LabelRules, label_customers
from outreach.periods import HOLDOUT, Split
from outreach.plans.labels import read_contacts
from outreach.plans.rule import build_recommendations
from outreach.session import run_in_parallel
from outreach.sources.storage import materialize
from outreach.sources.tables import RawTables


@dataclass(frozen=True)
class Scenario:
    name: str
    rules: LabelRules = DEFAULT_RULES
    momentum_days: int = MOMENTUM_DAYS


SCENARIOS = (
    Scenario("default"),
    Scenario("equal_weights", LabelRules(touchpoint_weights={}, session_weight=1.0)),
    Scenario("half_bonus", LabelRules(engagement_divisor=40.0)),
    Scenario("strict_threshold", LabelRules(confident_lead=1.5)),
    Scenario("short_momentum", momentum_days=14),
)


def settings_sensitivity(
    spark: SparkSession,
    data_dir: str,
    split: Split = HOLDOUT,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Evaluate each scenario and count label and rank changes against the first (the baseline)."""
    tables = RawTables(spark, data_dir)

    def materialize_labels() -> list[DataFrame]:
        contacts = read_contacts(tables).filter(split.labels.holds("event_time"))
        contacts = materialize(contacts.drop("event_id", "received_at"), "contacts")
        variants = (
            label_customers(contacts, split.labels, scenario.rules)
            for scenario in scenarios
        )
        return run_in_parallel(
            spark, (partial(materialize, df, "labels") for df in variants)
        )

    def materialize_ranks(days: int) -> DataFrame:
        ranked_df = build_recommendations(tables, split.features, momentum_days=days)
        return materialize(
            ranked_df.select("customer_id", "rank_1", "rank_2", "rank_3"), "ranks"
        )

    lookbacks = list(dict.fromkeys(scenario.momentum_days for scenario in scenarios))
    label_dfs, *rank_dfs = run_in_parallel(
        spark, [materialize_labels, *(partial(materialize_ranks, d) for d in lookbacks)]
    )
    scenario_dfs = [
        labels_df.join(
            rank_dfs[lookbacks.index(scenario.momentum_days)], "customer_id", "full"
        )
        for scenario, labels_df in zip(scenarios, label_dfs)
    ]
    baseline_df = scenario_dfs[0].selectExpr(
        "customer_id", "label_channel AS usual_label", "rank_1 AS usual_rank"
    )
    eval_condition = "NOT low_confidence AND rank_1 IS NOT NULL"

    def hit_rate_expr(rank_columns: str) -> str:
        return f"avg(int(label_channel IN ({rank_columns}))) FILTER (WHERE {eval_condition})"

    reports = (
        aggregate(
            scenario_df.join(baseline_df, "customer_id", "left"),
            [],
            f"{literal(scenario.name)} AS scenario",
            "count(label_channel) AS n_labels",
            "count_if(low_confidence) AS n_low_confidence",
            "count_if(label_channel != usual_label) AS n_labels_changed",
            "count_if(rank_1 != usual_rank) AS n_ranks_changed",
            f"count_if({eval_condition}) AS n_evaluated",
            f"{hit_rate_expr('rank_1')} AS accuracy",
            f"{hit_rate_expr('rank_1, rank_2, rank_3')} AS top3_accuracy",
        )
        for scenario, scenario_df in zip(scenarios, scenario_dfs)
    )
    return reduce(DataFrame.union, reports)
