"""Build target lists, audiences, tiers and budgets from the rule's recommendations."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from outreach.functions.sql import literal
from outreach.operators import campaigns, rule, serving
from outreach.operators.budget import DEFAULT_BUDGET, allocate_budget, validate_budget
from outreach.periods import HOLDOUT, TRAIN, DateWindow
from outreach.plans.rule import build_recommendations, build_signals
from outreach.sources.keyed_table import KeyedTable
from outreach.sources.schemas import CAMPAIGNS, CUSTOMERS
from outreach.sources.storage import scratch_path, write_table
from outreach.sources.tables import RawTables


def rule_budget_allocation(
    spark: SparkSession,
    data_dir: str,
    budget: float = DEFAULT_BUDGET,
    window: DateWindow = HOLDOUT.features,
) -> DataFrame:
    """Allocate a budget to each channel by the share of customers for whom it is ranked first."""
    validate_budget(budget)
    recommendations = build_recommendations(RawTables(spark, data_dir), window)
    return allocate_budget(recommendations, budget).drop("total_customers")


def recommendation_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    windows: Sequence[DateWindow] = (TRAIN.features, HOLDOUT.features),
) -> DataFrame:
    """Upsert each window's recommendations into a table, flagging changes of top channel.

    The initial load excludes customers acquired after its window. Windows that end on or before
    the last merged window's end are skipped, so the job is idempotent. Returns the stored table.
    """
    tables = RawTables(spark, data_dir)
    table = KeyedTable(
        spark, out_dir or scratch_path(spark, "recommendations"), ["customer_id"]
    )
    for window in windows:
        version = int(f"{window.last_day:%Y%m%d}")
        stored_version = table.version()
        if stored_version is not None and version <= stored_version:
            continue
        current_df = build_recommendations(tables, window)
        if stored_version is None:
            future_customers = tables.read(CUSTOMERS).filter(
                f"acquisition_date > {literal(window.end)}"
            )
            current_df = current_df.join(future_customers, "customer_id", "left_anti")
        stored_df = None if stored_version is None else table.read()
        table.upsert(
            serving.track_changes(current_df, stored_df, window.last_day), version
        )
    return table.read()


def segment_fallback_recommendations(
    spark: SparkSession, data_dir: str, window: DateWindow = HOLDOUT.features
) -> DataFrame:
    """Recommend one channel per customer, falling back to the CRM segment for inactive ones."""
    signals = build_signals(RawTables(spark, data_dir), window, ["customer_segment"])
    keep_columns = ["customer_segment", "is_active"]
    return serving.fall_back_to_segment(
        rule.recommend(serving.with_active_flag(signals), keep=keep_columns)
    )


def channel_target_lists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: DateWindow = HOLDOUT.features,
    share: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Write the top `share` of each channel's recommended customers, partitioned by channel."""
    targets_df = serving.target_lists(
        build_recommendations(RawTables(spark, data_dir), window), share
    )
    stored_df = write_table(
        targets_df, out_dir or scratch_path(spark, "target_lists"), ["channel"]
    )
    return stored_df.select(*targets_df.columns)


def approx_confidence_deciles(
    spark: SparkSession, data_dir: str, window: DateWindow = HOLDOUT.features
) -> DataFrame:
    """Bin customers into approximate deciles of the rule's confidence, for tiered campaigns."""
    return serving.confidence_deciles(
        build_recommendations(RawTables(spark, data_dir), window)
    )


def campaign_audiences(
    spark: SparkSession, data_dir: str, window: DateWindow = HOLDOUT.features
) -> DataFrame:
    """Count each campaign's audience and the customers in it for whom its channel ranks highly."""
    tables = RawTables(spark, data_dir)
    recommendations = build_recommendations(tables, window, ["customer_segment"])
    return campaigns.compute_audience_sizes(tables.read(CAMPAIGNS), recommendations)
