"""Reproducible random sampling and assignment for experiments and robustness tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outreach.operators import sampling
from outreach.operators.sampling import DEFAULT_SEED
from outreach.sources.schemas import CAMPAIGNS, CUSTOMERS, SESSIONS, TOUCHPOINTS
from outreach.sources.tables import RawTables
from outreach.vocabulary import CHANNELS


def resample_customers(
    spark: SparkSession,
    data_dir: str,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly `size` customers with replacement; `size` defaults to the customer count."""
    customers = (
        RawTables(spark, data_dir)
        .read(CUSTOMERS)
        .select("customer_id", "customer_segment")
    )
    return sampling.resample(customers, "customer_id", size, seed)


def weighted_channel_assignment(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each customer a random channel, weighted by their acquisition group's channel mix."""
    tables = RawTables(spark, data_dir)
    group_column = "acquisition_channel"
    customers = tables.read(CUSTOMERS).select("customer_id", group_column)
    weights = sampling.channel_mix(customers, tables.read(TOUCHPOINTS), group_column)
    assigned = sampling.assign_weighted(
        customers, "customer_id", weights, group_column, CHANNELS, seed
    )
    return assigned.withColumnRenamed("choice", "assigned_channel")


def random_campaign_match(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Match each touchpoint to a random campaign on its channel, or 'Unknown' if there is none."""
    tables = RawTables(spark, data_dir)
    touchpoints = tables.read(TOUCHPOINTS).select("touchpoint_id", "channel").distinct()
    matched = sampling.match_randomly(
        touchpoints,
        "touchpoint_id",
        tables.read(CAMPAIGNS),
        "campaign_id",
        "channel",
        seed,
    )
    campaign_id_expr = "coalesce(matched, 'Unknown') AS matched_campaign_id"
    return matched.selectExpr(
        "touchpoint_id", "channel", "n_candidates", campaign_id_expr
    )


def mask_engagement_scores(
    spark: SparkSession,
    data_dir: str,
    column: str = "engagement_score",
    rate: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Null out a random fraction of a session column to test how jobs handle missing data."""
    sessions = (
        RawTables(spark, data_dir)
        .read(SESSIONS)
        .select("session_id", column)
        .distinct()
    )
    masked = sampling.mask_values(sessions, "session_id", column, rate, seed)
    return masked.withColumnsRenamed(
        {column: "original_score", "masked": "masked_score"}
    )
