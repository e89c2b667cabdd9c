"""Allocate a budget across channels in proportion to the customers who rank each one first."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame

from outreach.functions.numeric import divide_half_even, safe_divide
from outreach.functions.sql import aggregate, array_expr, literal, struct_expr
from outreach.functions.text import format_money, format_percent
from outreach.vocabulary import CHANNELS

DEFAULT_BUDGET = 100_000.0


def validate_budget(budget: float) -> None:
    if not math.isfinite(budget) or budget < 0:
        raise ValueError(
            f"The budget must be a finite amount of at least 0, got {budget}"
        )


def count_top_channels(predictions: DataFrame) -> DataFrame:
    """Count customers per `rank_1` channel, including empty channels, with the overall total."""
    counts_expr = array_expr(
        struct_expr(
            channel=literal(channel),
            n_customers=f"count_if(rank_1 = {literal(channel)})",
        )
        for channel in CHANNELS
    )
    totals_df = aggregate(
        predictions, [], f"{counts_expr} AS counts", "count(*) AS total_customers"
    )
    return totals_df.selectExpr("inline(counts)", "total_customers")


def allocate_budget(
    predictions: DataFrame, budget: float = DEFAULT_BUDGET
) -> DataFrame:
    """Return the budget share and amount of each channel that at least one customer ranks first.

    The formatted text columns are rounded from the exact fractions.
    """
    validate_budget(budget)

    def prorate(total: Decimal) -> str:
        numerator = f"CAST(n_customers AS DECIMAL(19, 0)) * {literal(total)}"
        return divide_half_even(numerator, "total_customers")

    top_channels_df = count_top_channels(predictions).filter("n_customers > 0")
    return top_channels_df.selectExpr(
        "*",
        "100 * n_customers / total_customers AS share_pct",
        f"{literal(float(budget))} * n_customers / total_customers AS amount",
        f"{format_percent(prorate(Decimal(10_000)))} AS share_text",
        f"{format_money(prorate(Decimal(str(budget)) * 100))} AS amount_text",
    )


def compare_strategies(
    rule_predictions: DataFrame, model_predictions: DataFrame
) -> DataFrame:
    """Compare the equal, rule-based and model-based budget shares of each channel.

    `shift_points` is the model share minus the equal share, in percentage points.
    """
    share = safe_divide("n_customers", "total_customers")
    equal_share = literal(1 / len(CHANNELS))
    rule_shares_df = count_top_channels(rule_predictions).selectExpr(
        "channel", f"{equal_share} AS equal_share", f"{share} AS rule_share"
    )
    model_shares_df = count_top_channels(model_predictions).selectExpr(
        "channel", f"{share} AS model_share"
    )
    return rule_shares_df.join(model_shares_df, "channel").selectExpr(
        "*",
        "100 * (model_share - equal_share) AS shift_points",
        "IF(model_share > equal_share, 'up', 'down') AS direction",
    )
