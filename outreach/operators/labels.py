"""Label each customer with their highest-scoring channel, based on touchpoints and sessions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from outreach.functions.numeric import TOLERANCE, nan_to_null
from outreach.functions.sql import aggregate, literal, map_values, struct_expr
from outreach.functions.text import format_month
from outreach.operators.joins import KEY_HASH, with_key_hash
from outreach.operators.ranking import rank_rows
from outreach.periods import Windows, customer_key, assign_to_windows

LABEL_COLUMNS = [
    "label_channel",
    "label_score",
    "label_source",
    "n_interactions",
    "low_confidence",
]

# Weight of each touchpoint type as a signal of channel preference.
TOUCHPOINT_WEIGHTS = {
    "form_submit": 4.0,
    "click": 3.0,
    "email_open": 2.0,
    "impression": 1.0,
    "email_sent": 0.5,
}


@dataclass(frozen=True)
class LabelRules:
    """Evidence weights and the minimum winner-to-runner-up score ratio for a confident label."""

    touchpoint_weights: Mapping[str, float] = field(
        default_factory=TOUCHPOINT_WEIGHTS.copy
    )
    other_touchpoint_weight: float = 1.0
    session_weight: float = 2.0
    engagement_divisor: float = 20.0
    confident_lead: float = 1.3


DEFAULT_RULES = LabelRules()


def union_contacts(touchpoints: DataFrame, sessions: DataFrame) -> DataFrame:
    """Union touchpoints and sessions so that one aggregation covers both without a join."""
    common_cols = ["customer_id", "channel", "received_at"]
    touchpoint_contacts_df = touchpoints.selectExpr(
        *common_cols,
        "touchpoint_id AS event_id",
        "touchpoint_timestamp AS event_time",
        "false AS is_session",
        "touchpoint_type",
    )
    session_contacts_df = sessions.selectExpr(
        *common_cols,
        "session_id AS event_id",
        "session_start_timestamp AS event_time",
        "true AS is_session",
        "engagement_score",
    )
    return touchpoint_contacts_df.unionByName(
        session_contacts_df, allowMissingColumns=True
    )


def aggregate_evidence(
    contacts: DataFrame, windows: Windows, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate weighted evidence per window, customer and channel. Supports streaming input.

    Contacts with a null channel get their own row because they still count as interactions. The
    entire session score is 0 when no session has an engagement score.
    """
    return _weigh(assign_to_windows(contacts, "event_time", windows), rules)


def choose_labels(evidence: DataFrame, rules: LabelRules = DEFAULT_RULES) -> DataFrame:
    """Select the highest-scoring channel per window and customer, breaking ties alphabetically.

    The window functions process one row per channel, regardless of the customer's event count.
    """
    key_cols = customer_key(evidence)
    over_clause = (
        f"OVER (PARTITION BY {KEY_HASH}, {', '.join(key_cols)} ORDER BY score DESC)"
    )
    scored_df = evidence.selectExpr(
        "*", "IF(channel IS NULL, NULL, total_score) AS score"
    )
    ranked_df = with_key_hash(scored_df, key_cols).selectExpr(
        "*",
        f"first(score) {over_clause} AS top_score",
        f"row_number() {over_clause} AS place",
    )
    label_expr = struct_expr(
        label_channel="channel", label_score="score", label_source="evidence_source"
    )
    winners_df = aggregate(
        ranked_df,
        [KEY_HASH, *key_cols],
        f"min({label_expr}) FILTER (WHERE score >= top_score - {TOLERANCE}) AS winner",
        "coalesce(max(score) FILTER (WHERE place = 2), 0) AS runner_up",
        "sum(n_contacts) AS n_interactions",
    )
    confidence_threshold = (
        f"runner_up * {literal(float(rules.confident_lead))} - {TOLERANCE}"
    )
    return winners_df.filter("winner IS NOT NULL").selectExpr(
        *key_cols,
        "winner.*",
        "n_interactions",
        f"winner.label_score < {confidence_threshold} AS low_confidence",
    )


def label_customers(
    contacts: DataFrame, windows: Windows, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Return one label per window and active customer, including customers missing from the CRM."""
    return choose_labels(aggregate_evidence(contacts, windows, rules), rules)


def label_months(contacts: DataFrame, rules: LabelRules = DEFAULT_RULES) -> DataFrame:
    """Return one label per calendar month (`label_month`) and active customer."""
    month_expr = f"{format_month('date(event_time)')} AS split_name"
    monthly_df = contacts.filter("event_time IS NOT NULL").selectExpr("*", month_expr)
    labels = choose_labels(_weigh(monthly_df, rules), rules)
    return labels.withColumnRenamed("split_name", "label_month")


def confident(labels: DataFrame) -> DataFrame:
    """Filter out low-confidence labels, whose top score is too close to the runner-up's."""
    return labels.filter("NOT low_confidence")


def top_channels(evidence: DataFrame, top_n: int = 3) -> DataFrame:
    """Pivot each customer's top channels into `rank_1`, `rank_2`, ... and `score_1`, `score_2`, ..."""
    key_cols = customer_key(evidence)
    ranked_df = rank_rows(
        evidence.filter("channel IS NOT NULL"), "total_score", "channel", key_cols
    )
    pivot_exprs = (
        f"max({source_col}) FILTER (WHERE rank_no = {rank}) AS {prefix}_{rank}"
        for prefix, source_col in (("rank", "channel"), ("score", "total_score"))
        for rank in range(1, top_n + 1)
    )
    return aggregate(ranked_df, key_cols, *pivot_exprs)


def _weigh(contacts: DataFrame, rules: LabelRules) -> DataFrame:
    weights = {
        touchpoint_type: float(weight)
        for touchpoint_type, weight in rules.touchpoint_weights.items()
    }
    weight_expr = map_values(
        "touchpoint_type", weights, float(rules.other_touchpoint_weight)
    )
    session_score_expr = (
        f"count_if(is_session) * {literal(float(rules.session_weight))}"
        f" + avg(engagement_score) / {literal(float(rules.engagement_divisor))}"
    )
    scores_df = aggregate(
        contacts.filter("customer_id IS NOT NULL"),
        [*customer_key(contacts), "channel"],
        "count(*) AS n_contacts",
        f"sum(IF(is_session, 0, {weight_expr})) AS tp_score",
        f"coalesce({nan_to_null(session_score_expr)}, 0) AS sess_score",
    )
    return scores_df.selectExpr(
        "*",
        "tp_score + sess_score AS total_score",
        """CASE WHEN tp_score > 0 AND sess_score > 0 THEN 'combined'
                WHEN tp_score > 0 THEN 'tp_only'
                WHEN sess_score > 0 THEN 'sess_only'
                ELSE 'none' END AS evidence_source""",
    )
