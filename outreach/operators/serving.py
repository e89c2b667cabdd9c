"""Format predictions for downstream users and systems."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame

from outreach.functions.numeric import round_half_even
from outreach.functions.sql import aggregate, array_expr, literal, struct_expr
from outreach.operators.joins import join_lookup
from outreach.operators.ordered import add_row_numbers
from outreach.operators.quantiles import count_edges_below
from outreach.operators.rule import channel_score_expression
from outreach.sources.storage import materialize
from outreach.vocabulary import CHANNELS, SORTED_CHANNELS, column_key

PROBABILITY_COLUMNS = {
    channel: f"prob_{column_key(channel)}" for channel in SORTED_CHANNELS
}

_PROFILE_COLUMNS = [
    "age",
    "gender",
    "city",
    "customer_segment",
    "customer_status",
    "lifetime_value",
]


def customer_cards(customers: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join each customer's profile to their top three channels, which are null if unscored."""
    top_channels = predictions.select(
        "customer_id", "rank_1", "rank_2", "rank_3", "confidence"
    )
    return customers.select("customer_id", *_PROFILE_COLUMNS).join(
        top_channels, "customer_id", "left"
    )


def channels_by_probability() -> str:
    """Build an array of (`negated` percentage, `channel`), likeliest first, ties alphabetically."""
    entries = array_expr(
        struct_expr(
            negated=f"-{round_half_even(f'100 * {column}', 2)}",
            channel=literal(channel),
        )
        for channel, column in PROBABILITY_COLUMNS.items()
    )
    return f"sort_array({entries})"


def explode_probabilities(predictions: DataFrame) -> DataFrame:
    """Return the probability in percent per customer and channel, ranked without a shuffle."""
    return predictions.selectExpr(
        "customer_id", f"posexplode({channels_by_probability()}) AS (place, entry)"
    ).selectExpr(
        "customer_id",
        "entry.channel",
        "-entry.negated AS probability_pct",
        "place + 1 AS rank_no",
    )


def with_active_flag(features: DataFrame) -> DataFrame:
    """Add `is_active`: whether the customer had any touchpoint or session on a known channel."""
    count_columns = (
        f"{prefix}_{column_key(channel)}_count"
        for prefix in ("tp", "sess")
        for channel in CHANNELS
    )
    total = " + ".join(
        ["0", *(name for name in count_columns if name in features.columns)]
    )
    return features.selectExpr("*", f"{total} > 0 AS is_active")


def fall_back_to_segment(recommendations: DataFrame) -> DataFrame:
    """Replace the arbitrary `rank_1` of inactive customers with their segment's most frequent one.

    Requires `is_active` and `customer_segment`, and scans its input twice. A segment that is null
    or has no active customers falls back to the most frequent `rank_1` of all active customers.
    """

    def build_mode_expr(counts_expr: str) -> str:
        position = f"int(array_position({counts_expr}, array_max({counts_expr})))"
        return f"element_at({literal(CHANNELS)}, {position})"

    counts = array_expr(
        f"count_if(rank_1 = {literal(channel)})" for channel in CHANNELS
    )
    active_customers = recommendations.filter("is_active")
    segment_counts = materialize(
        aggregate(active_customers, ["customer_segment"], f"{counts} AS n"), "segments"
    )
    totals = array_expr(
        f"coalesce(sum(n[{index}]), 0)" for index in range(len(CHANNELS))
    )
    overall_mode = aggregate(segment_counts, [], build_mode_expr(totals)).first()[0]
    segment_modes = segment_counts.filter("customer_segment IS NOT NULL").selectExpr(
        "customer_segment", f"{build_mode_expr('n')} AS usual"
    )
    return join_lookup(
        recommendations, segment_modes, ["customer_segment"], "customer_id"
    ).selectExpr(
        "customer_id",
        f"IF(is_active, rank_1, coalesce(usual, {literal(overall_mode)})) AS channel",
        "IF(is_active, 'behaviour', IF(usual IS NULL, 'overall', 'segment')) AS basis",
    )


def target_lists(
    recommendations: DataFrame, top_fraction: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return the highest-scoring `top_fraction` of customers per `rank_1` channel, rounded up."""
    top_choices = recommendations.selectExpr(
        "rank_1 AS channel",
        "customer_id",
        f"-{channel_score_expression('rank_1')} AS negated",
    )
    ranked = add_row_numbers(
        materialize(top_choices, "choices"), ["channel"], ["negated", "customer_id"]
    )
    return ranked.filter(
        f"(row_no - 1) * {top_fraction.denominator} < group_size * {top_fraction.numerator}"
    ).selectExpr("channel", "row_no AS list_no", "customer_id", "-negated AS score")


def confidence_deciles(predictions: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Assign confidence deciles 0 to 9, using approximate percentiles to avoid a global sort."""
    quantiles = literal([i / 10 for i in range(1, 10)])
    percentile_expr = (
        f"approx_percentile(confidence, {quantiles}, {round(1 / rank_error)})"
    )
    edges = aggregate(predictions, [], percentile_expr).first()[0] or []
    decile = f"{count_edges_below('confidence', edges)} AS decile"
    return predictions.selectExpr("customer_id", "confidence", decile)


def track_changes(
    current: DataFrame, previous: DataFrame | None, as_of: date
) -> DataFrame:
    """Mark each current recommendation as 'new', 'switched' or 'same' relative to `previous`."""
    if previous is None:
        with_previous = current.selectExpr(
            "*", "string(NULL) AS previous_rank_1", "date(NULL) AS since"
        )
    else:
        previous_columns = [
            "customer_id",
            "rank_1 AS previous_rank_1",
            "channel_since AS since",
        ]
        with_previous = current.join(
            previous.selectExpr(*previous_columns), "customer_id", "left"
        )
    return with_previous.selectExpr(
        "customer_id",
        "rank_1",
        "confidence",
        "previous_rank_1",
        """CASE WHEN previous_rank_1 IS NULL THEN 'new'
                WHEN previous_rank_1 = rank_1 THEN 'same'
                ELSE 'switched' END AS change_kind""",
        f"IF(previous_rank_1 = rank_1, since, {literal(as_of)}) AS channel_since",
    )
