"""Definitions of all customer features.

A feature is a SQL formula over per-customer aggregates, each computed from a single event table.
Templates are expanded once per channel or category: `{name}` is its value and `{key}` the form used
in column names. `outreach.operators.features` computes the aggregates and applies the formulas.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from outreach.functions.text import equals_ignore_case
from outreach.sources.schemas import CONTENT, EMAILS, SESSIONS, SOCIAL, TOUCHPOINTS
from outreach.vocabulary import (
    CATEGORICAL_FEATURES,
    CHANNELS,
    CONTENT_TYPES,
    PLATFORMS,
    column_key,
)

# Days added to tenure to impute purchase recency for customers with no purchases.
NEVER_PURCHASED_DAYS = 999
# Length of the trailing period that momentum features compare with the full window.
MOMENTUM_DAYS = 30
# Fallback email time-to-open, used when no customer has a recorded value.
DEFAULT_MINUTES_TO_OPEN = 720.0


@dataclass(frozen=True)
class Feature:
    """One column of the feature table. Null, NaN and infinite numeric values become 0."""

    group: str
    name: str
    dtype: str
    formula: str


@dataclass(frozen=True)
class AggregateSpec:
    """A count, sum, avg or min of `value` over a customer's events, with an optional filter."""

    function: str
    value: str
    where: str = ""

    def __str__(self) -> str:
        filter_clause = f" FILTER (WHERE {self.where})" if self.where else ""
        return f"{self.function}({self.value}){filter_clause}"


def _count(where: str) -> AggregateSpec:
    return AggregateSpec("count", "*", where)


def _expand_aggregates(
    names: Sequence[str], templates: Mapping[str, AggregateSpec]
) -> dict[str, AggregateSpec]:
    return {
        alias.format(key=column_key(name)): replace(
            spec, where=spec.where.format(name=name)
        )
        for name in names
        for alias, spec in templates.items()
    }


def _features(names: Sequence[str], *templates: Feature) -> list[Feature]:
    return [
        Feature(t.group, t.name.format(key=key), t.dtype, t.formula.format(key=key))
        for key in map(column_key, names)
        for t in templates
    ]


_IS_VIDEO = f"{equals_ignore_case('content_type', 'video')} OR {equals_ignore_case('engagement_type', 'watch')}"

# Besides the event table's columns, aggregates may use `days_ago`, relative to the window's last
# day; `tp_channel` and `sess_channel`, the channel of an event inside the window; and
# `recent_channel`, the channel of a touchpoint in the momentum period.
AGGREGATES: Mapping[str, Mapping[str, AggregateSpec]] = {
    TOUCHPOINTS.name: _expand_aggregates(
        CHANNELS,
        {
            "touchpoints_{key}": _count("tp_channel = '{name}'"),
            "clicks_{key}": _count(
                "tp_channel = '{name}' AND touchpoint_type = 'click'"
            ),
            "impressions_{key}": _count(
                "tp_channel = '{name}' AND touchpoint_type = 'impression'"
            ),
            "revenue_{key}": AggregateSpec(
                "sum", "revenue_attributed", "tp_channel = '{name}'"
            ),
            "recent_{key}": _count("recent_channel = '{name}'"),
            "touchpoint_age_{key}": AggregateSpec(
                "min", "days_ago", "tp_channel = '{name}'"
            ),
        },
    ),
    SESSIONS.name: _expand_aggregates(
        CHANNELS,
        {
            "sessions_{key}": _count("sess_channel = '{name}'"),
            "engagement_{key}": AggregateSpec(
                "avg", "engagement_score", "sess_channel = '{name}'"
            ),
            "seconds_{key}": AggregateSpec(
                "avg", "session_duration_seconds", "sess_channel = '{name}'"
            ),
            "bounce_{key}": AggregateSpec(
                "avg", "bounce_rate", "sess_channel = '{name}'"
            ),
            "session_age_{key}": AggregateSpec(
                "min", "days_ago", "sess_channel = '{name}'"
            ),
        },
    ),
    EMAILS.name: {
        "emails_sent": _count("event_type = 'sent'"),
        "emails_opened": _count("event_type = 'opened'"),
        "email_opens": AggregateSpec("sum", "open_count"),
        "email_clicks": AggregateSpec("sum", "click_count"),
    },
    SOCIAL.name: _expand_aggregates(
        PLATFORMS,
        {
            "reactions_{key}": _count("platform = '{name}'"),
            "sentiment_{key}": AggregateSpec(
                "avg", "sentiment_score", "platform = '{name}'"
            ),
        },
    ),
    CONTENT.name: {
        "video_seconds": AggregateSpec("sum", "time_spent_seconds", _IS_VIDEO),
        "video_completion": AggregateSpec("avg", "completion_percentage", _IS_VIDEO),
        "videos": _count(_IS_VIDEO),
        **_expand_aggregates(
            CONTENT_TYPES, {"uses_{key}": _count("content_type = '{name}'")}
        ),
    },
}

_TENURE = "datediff(last_day, date(acquisition_date))"
_DAYS_SINCE_PURCHASE = "datediff(last_day, date(last_purchase_date))"
_PURCHASE_RECENCY = (
    f"coalesce({_DAYS_SINCE_PURCHASE}, {_TENURE} + {NEVER_PURCHASED_DAYS})"
)
_TOUCHPOINT_AGE = "coalesce(touchpoint_age_{key}, window_days)"
_SESSION_AGE = "coalesce(session_age_{key}, window_days)"
# Impute `usual_minutes` only for customers who have email events but no recorded time-to-open.
_MINUTES_TO_OPEN = (
    "IF(emails_sent IS NULL, NULL, coalesce(median_minutes, usual_minutes))"
)

# Besides aggregates and CRM fields, formulas may use the window's `last_day` and `window_days`; the
# customer's `median_minutes` to open an email; and `usual_minutes`, the median of those medians.
FEATURES: Sequence[Feature] = (
    Feature("profile", "age", "bigint", "age"),
    Feature("profile", "total_revenue", "double", "total_revenue"),
    Feature("profile", "total_orders", "bigint", "total_orders"),
    Feature("profile", "avg_order_value", "double", "avg_order_value"),
    Feature("profile", "lifetime_value", "double", "lifetime_value"),
    Feature("profile", "recency_days", "bigint", f"greatest({_PURCHASE_RECENCY}, 0)"),
    Feature("profile", "tenure_days", "bigint", f"greatest({_TENURE}, 0)"),
    *(Feature("profile", name, "string", name) for name in CATEGORICAL_FEATURES),
    *_features(
        CHANNELS,
        Feature("touchpoint", "tp_{key}_count", "bigint", "touchpoints_{key}"),
        Feature("touchpoint", "tp_{key}_clicks", "bigint", "clicks_{key}"),
        Feature("touchpoint", "tp_{key}_impressions", "bigint", "impressions_{key}"),
        Feature("touchpoint", "tp_{key}_revenue", "double", "revenue_{key}"),
        Feature(
            "touchpoint",
            "tp_{key}_click_rate",
            "double",
            "try_divide(clicks_{key}, touchpoints_{key})",
        ),
        Feature(
            "momentum",
            "trend_{key}_momentum",
            "double",
            "try_divide(recent_{key}, touchpoints_{key})",
        ),
    ),
    *_features(
        CHANNELS,
        Feature("session", "sess_{key}_count", "bigint", "sessions_{key}"),
        Feature("session", "sess_{key}_avg_engagement", "double", "engagement_{key}"),
        Feature("session", "sess_{key}_avg_duration", "double", "seconds_{key}"),
        Feature("session", "sess_{key}_bounce_rate", "double", "bounce_{key}"),
        Feature(
            "session",
            "sess_{key}_weighted_eng",
            "double",
            "sessions_{key} * engagement_{key}",
        ),
    ),
    Feature(
        "email", "email_open_rate", "double", "try_divide(emails_opened, emails_sent)"
    ),
    Feature(
        "email", "email_click_rate", "double", "try_divide(email_clicks, emails_sent)"
    ),
    Feature("email", "email_opens_total", "bigint", "email_opens"),
    Feature("email", "email_clicks_total", "bigint", "email_clicks"),
    Feature("email", "email_time_to_open_med", "double", _MINUTES_TO_OPEN),
    Feature(
        "email",
        "email_time_to_open_inv",
        "double",
        f"try_divide(1, 1 + {_MINUTES_TO_OPEN})",
    ),
    *_features(
        PLATFORMS,
        Feature("social", "social_{key}_count", "bigint", "reactions_{key}"),
        Feature("social", "social_{key}_avg_sentiment", "double", "sentiment_{key}"),
    ),
    Feature("content", "content_video_watch_seconds", "bigint", "video_seconds"),
    Feature("content", "content_video_completion_avg", "double", "video_completion"),
    Feature("content", "content_video_count", "bigint", "videos"),
    *_features(
        CONTENT_TYPES,
        Feature("content", "content_{key}_interactions", "bigint", "uses_{key}"),
    ),
    *_features(
        CHANNELS,
        Feature("recency", "recency_{key}_tp_days", "bigint", _TOUCHPOINT_AGE),
        Feature("recency", "recency_{key}_sess_days", "bigint", _SESSION_AGE),
        Feature(
            "recency", "recency_{key}_tp_inv", "double", f"1 / (1 + {_TOUCHPOINT_AGE})"
        ),
        Feature(
            "recency", "recency_{key}_sess_inv", "double", f"1 / (1 + {_SESSION_AGE})"
        ),
    ),
)


def feature_names(*groups: str) -> list[str]:
    """Return the names of the features in `groups`, in column order."""
    unknown = set(groups) - {feature.group for feature in FEATURES}
    if unknown:
        raise ValueError(f"Unknown feature groups: {sorted(unknown)}")
    return [feature.name for feature in FEATURES if feature.group in groups]
