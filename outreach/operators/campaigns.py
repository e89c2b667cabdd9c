"""Campaign performance metrics and audience sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outreach.functions.numeric import safe_divide
from outreach.functions.sql import aggregate, literal, is_in
from outreach.vocabulary import CHANNELS

# The join key between campaigns and customers is an audience: everyone, or one CRM segment. A
# campaign's target audience is the segment name, except that 'New Users' maps to segment 'New'.
ALL_USERS_AUDIENCE = "everyone"
CUSTOMER_AUDIENCE = "concat('segment ', customer_segment)"
CAMPAIGN_AUDIENCE = f"""CASE target_audience WHEN 'All Users' THEN '{ALL_USERS_AUDIENCE}'
                                             WHEN 'New Users' THEN 'segment New'
                                             ELSE concat('segment ', target_audience) END"""

# Maximum number of campaign IDs to inline in the query plan as a filter.
_MAX_FILTER_IDS = 10_000


def compute_campaign_performance(
    campaigns: DataFrame, touchpoints: DataFrame
) -> DataFrame:
    """Compute each campaign's reach, clicks and revenue-to-budget from deduplicated touchpoints."""
    input_cols = [
        "touchpoint_id",
        "campaign_id",
        "customer_id",
        "touchpoint_type",
        "revenue_attributed",
    ]
    metrics = {
        "n_touchpoints": "count(*)",
        "n_clicks": "count_if(touchpoint_type = 'click')",
        "n_form_submits": "count_if(touchpoint_type = 'form_submit')",
        "n_customers": "count(DISTINCT customer_id)",
        "revenue": "sum(revenue_attributed)",
    }
    totals_df = aggregate(
        _prefilter_known_campaigns(touchpoints, campaigns)
        .select(*input_cols)
        .distinct(),
        ["campaign_id"],
        *(f"{expr} AS {name}" for name, expr in metrics.items()),
    )
    return campaigns.join(totals_df, "campaign_id", "left").selectExpr(
        "campaign_id",
        *(f"coalesce({name}, 0) AS {name}" for name in metrics),
        f"{safe_divide('n_clicks', 'n_touchpoints')} AS click_rate",
        "IF(budget > 0, coalesce(revenue, 0) / budget, NULL) AS revenue_per_budget",
    )


def compute_audience_sizes(
    campaigns: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Count each campaign's audience, and how many of them rank its channel first or in the top 3.

    `recommendations` must include `customer_segment`. Customers are pre-aggregated by audience to
    avoid a many-to-many join with campaigns.
    """
    members_df = recommendations.selectExpr(
        "*", f"explode(array('{ALL_USERS_AUDIENCE}', {CUSTOMER_AUDIENCE})) AS audience"
    )
    channel_entries = ", ".join(
        f"""{channel}, struct(count_if(rank_1 = {channel}) AS n_first_choice,
                           count_if({channel} IN (rank_1, rank_2, rank_3)) AS n_top3,
                           avg(confidence) FILTER (WHERE rank_1 = {channel}) AS mean_confidence)"""
        for channel in map(literal, CHANNELS)
    )
    sizes_df = aggregate(
        members_df, ["audience"], "count(*) AS n", f"map({channel_entries}) AS channels"
    )
    return (
        campaigns.selectExpr(
            "campaign_id", "channel", f"{CAMPAIGN_AUDIENCE} AS audience"
        )
        .join(sizes_df, "audience", "left")
        .selectExpr("campaign_id", "n", "try_element_at(channels, channel) AS own")
        .selectExpr(
            "campaign_id",
            "coalesce(n, 0) AS n_targeted",
            "coalesce(own.n_first_choice, 0) AS n_first_choice",
            "coalesce(own.n_top3, 0) AS n_top3",
            "own.mean_confidence",
        )
    )


def _prefilter_known_campaigns(
    touchpoints: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Filter out touchpoints of unknown campaigns at scan time, if `campaigns` is small enough.

    IDs can be arbitrarily long, so the filter compares hashes. Hash collisions are harmless because
    the remaining rows are still joined by ID.
    """
    hash_expr = "xxhash64(string(campaign_id))"
    id_hashes = [
        row[0] for row in campaigns.selectExpr(hash_expr).take(_MAX_FILTER_IDS + 1)
    ]
    if len(id_hashes) > _MAX_FILTER_IDS:
        return touchpoints
    return touchpoints.filter(is_in(hash_expr, id_hashes))
