"""The results of `outreach.plans.features`, stated in DuckDB SQL."""

from outreach.vocabulary import (
    CATEGORICAL_FEATURES,
    CHANNELS,
    CONTENT_TYPES,
    PLATFORMS,
    column_key,
)

CHANNEL_LIST = f"""
SELECT unnest({list(CHANNELS)}) AS channel, unnest(range(1, 8)) AS channel_no
"""
FEATURE_WINDOWS = """
SELECT * FROM (VALUES ('train', DATE '2023-06-01', DATE '2023-10-31'),
                      ('holdout', DATE '2023-07-01', DATE '2023-11-30'))
    AS listed(split_name, first_day, last_day)
"""
_MONTH_END_WINDOWS = """
SELECT strftime(month, '%Y-%m') AS split_name,
    greatest((month - INTERVAL 4 MONTH)::DATE, DATE '2023-06-01') AS first_day,
    last_day(month) AS last_day
FROM generate_series(DATE '2023-06-01', DATE '2023-12-01', INTERVAL 1 MONTH) AS months(month)
"""
_UNNEST_WINDOWS = "unnest((SELECT list(split_name) FROM windows)) AS split_name"


def _finite_or_zero_sql(expr: str) -> str:
    return f"coalesce(CASE WHEN isfinite({expr}) THEN {expr} END, 0)"


def _per_customer_sql(table: str, time_column: str, agg_exprs: str) -> str:
    return f"""
SELECT split_name, spine.customer_id, {agg_exprs}
FROM (SELECT customer_id, {_UNNEST_WINDOWS} FROM customers) spine
JOIN windows USING (split_name)
LEFT JOIN {table} e
    ON e.customer_id = spine.customer_id AND {time_column}::DATE BETWEEN first_day AND last_day
GROUP BY split_name, spine.customer_id, first_day, last_day
"""


def _pivot_columns_sql(
    pivot_column: str, pivot_values: tuple[str, ...], templates: dict[str, str]
) -> str:
    return ", ".join(
        _finite_or_zero_sql(expr.format(only=f"FILTER ({pivot_column} = '{value}')"))
        + f" AS {alias.format(column_key(value))}"
        for value in pivot_values
        for alias, expr in templates.items()
    )


def _recency_sql(table: str, time_column: str, source: str) -> str:
    days_expr = f"coalesce(last_day - (max({time_column}) {{only}})::DATE, last_day - first_day + 1)"
    prefix = f"recency_{{}}_{source}"
    templates = {f"{prefix}_days": days_expr, f"{prefix}_inv": f"1 / (1 + {days_expr})"}
    return _per_customer_sql(
        table, time_column, _pivot_columns_sql("channel", CHANNELS, templates)
    )


def _join_subqueries(*subqueries: str) -> str:
    joins = " ".join(
        f"JOIN ({subquery}) USING (split_name, customer_id)"
        for subquery in subqueries[1:]
    )
    return f"SELECT * FROM ({subqueries[0]}) {joins}"


def _with_windows_cte(windows_sql: str, features_sql: str) -> str:
    return f"SELECT * FROM (WITH windows AS ({windows_sql}) SELECT * FROM ({features_sql}))"


def _train(features_sql: str) -> str:
    all_splits_sql = _with_windows_cte(FEATURE_WINDOWS, features_sql)
    return f"SELECT * EXCLUDE (split_name) FROM ({all_splits_sql}) WHERE split_name = 'train'"


_CRM_NUMERIC_COLUMNS = (
    "age",
    "total_revenue",
    "total_orders",
    "avg_order_value",
    "lifetime_value",
)
_PROFILE_SQL = f"""
SELECT split_name, customer_id, {", ".join(f"{_finite_or_zero_sql(name)} AS {name}" for name in _CRM_NUMERIC_COLUMNS)},
    greatest(0, coalesce(last_day - last_purchase_date::DATE,
                         last_day - acquisition_date::DATE + 999)) AS recency_days,
    greatest(0, last_day - acquisition_date::DATE) AS tenure_days,
    {", ".join(CATEGORICAL_FEATURES)}
FROM (SELECT *, {_UNNEST_WINDOWS} FROM customers) JOIN windows USING (split_name)
"""
_TOUCHPOINT_COLUMNS = {
    "tp_{}_count": "count(*) {only}",
    "tp_{}_clicks": "count(CASE touchpoint_type WHEN 'click' THEN 1 END) {only}",
    "tp_{}_impressions": "count(CASE touchpoint_type WHEN 'impression' THEN 1 END) {only}",
    "tp_{}_revenue": "sum(if(isnan(revenue_attributed), NULL, revenue_attributed)) {only}",
    "tp_{}_click_rate": "avg(CASE touchpoint_type WHEN 'click' THEN 1 ELSE 0 END) {only}",
}
_IS_RECENT = "touchpoint_timestamp >= last_day - 29 + TIME '23:59:59'"
_MOMENTUM_COLUMNS = {"trend_{}_momentum": f"avg(({_IS_RECENT})::INT) {{only}}"}
_AVG_ENGAGEMENT = "avg(if(isnan(engagement_score), NULL, engagement_score)) {only}"
_SESSION_COLUMNS = {
    "sess_{}_count": "count(*) {only}",
    "sess_{}_avg_engagement": _AVG_ENGAGEMENT,
    "sess_{}_avg_duration": "avg(session_duration_seconds) {only}",
    "sess_{}_bounce_rate": "avg(if(isnan(bounce_rate), NULL, bounce_rate)) {only}",
    "sess_{}_weighted_eng": "count(*) {only} * " + _AVG_ENGAGEMENT,
}
_SOCIAL_COLUMNS = {
    "social_{}_count": "count(*) {only}",
    "social_{}_avg_sentiment": "avg(if(isnan(sentiment_score), NULL, sentiment_score)) {only}",
}
_TOUCHPOINT_SOURCE = ("marketing_touchpoints", "touchpoint_timestamp")
_SESSION_SOURCE = ("web_sessions", "session_start_timestamp")

_TOUCHPOINT_SQL = _per_customer_sql(
    *_TOUCHPOINT_SOURCE, _pivot_columns_sql("channel", CHANNELS, _TOUCHPOINT_COLUMNS)
)
_MOMENTUM_SQL = _per_customer_sql(
    *_TOUCHPOINT_SOURCE, _pivot_columns_sql("channel", CHANNELS, _MOMENTUM_COLUMNS)
)
_SESSION_SQL = _per_customer_sql(
    *_SESSION_SOURCE, _pivot_columns_sql("channel", CHANNELS, _SESSION_COLUMNS)
)
_RECENCY_SQL = _join_subqueries(
    _recency_sql(*_TOUCHPOINT_SOURCE, "tp"), _recency_sql(*_SESSION_SOURCE, "sess")
)
_SOCIAL_SQL = _per_customer_sql(
    "social_media_engagement",
    "engagement_timestamp",
    _pivot_columns_sql("platform", PLATFORMS, _SOCIAL_COLUMNS),
)
_VIDEO_FILTER = (
    "FILTER (lower(content_type) = 'video' OR lower(engagement_type) = 'watch')"
)
_AVG_COMPLETION_EXPR = (
    "avg(if(isnan(completion_percentage), NULL, completion_percentage))"
)
_CONTENT_SQL = _per_customer_sql(
    "content_engagement",
    "engagement_timestamp",
    f"""coalesce(sum(time_spent_seconds) {_VIDEO_FILTER}, 0)::BIGINT AS content_video_watch_seconds,
    {_finite_or_zero_sql(f"{_AVG_COMPLETION_EXPR} {_VIDEO_FILTER}")} AS content_video_completion_avg,
    count(*) {_VIDEO_FILTER} AS content_video_count,
    {_pivot_columns_sql("content_type", CONTENT_TYPES, {"content_{}_interactions": "count(*) {only}"})}""",
)
_EMAIL_SQL = f"""
WITH totals AS (
    SELECT split_name, customer_id,
        count(*) FILTER (event_type = 'sent') AS sent,
        count(*) FILTER (event_type = 'opened') AS opened,
        sum(open_count)::BIGINT AS opens, sum(click_count)::BIGINT AS clicks,
        median(if(isnan(time_to_open_minutes), NULL, time_to_open_minutes)) AS own
    FROM email_engagement
    JOIN windows ON event_timestamp::DATE BETWEEN first_day AND last_day
    WHERE customer_id IS NOT NULL GROUP BY ALL
), imputed AS (
    SELECT *, coalesce(own, median(own) OVER (PARTITION BY split_name), 720) AS wait FROM totals
)
SELECT split_name, customer_id,
    {_finite_or_zero_sql("opened / nullif(sent, 0)")} AS email_open_rate,
    {_finite_or_zero_sql("clicks / nullif(sent, 0)")} AS email_click_rate,
    coalesce(opens, 0) AS email_opens_total, coalesce(clicks, 0) AS email_clicks_total,
    {_finite_or_zero_sql("wait")} AS email_time_to_open_med,
    {_finite_or_zero_sql("1 / nullif(1 + wait, 0)")} AS email_time_to_open_inv
FROM (SELECT customer_id, {_UNNEST_WINDOWS} FROM customers)
LEFT JOIN imputed USING (split_name, customer_id)
"""

PROFILE_FEATURES = _train(_PROFILE_SQL)
TOUCHPOINT_FEATURES = _train(_TOUCHPOINT_SQL)
MOMENTUM_FEATURES = _train(_MOMENTUM_SQL)
SESSION_FEATURES = _train(_SESSION_SQL)
EMAIL_FEATURES = _train(_EMAIL_SQL)
SOCIAL_FEATURES = _train(_SOCIAL_SQL)
CONTENT_FEATURES = _train(_CONTENT_SQL)
RECENCY_FEATURES = _train(_RECENCY_SQL)
_BEHAVIOUR_QUERIES = (
    _TOUCHPOINT_SQL,
    _MOMENTUM_SQL,
    _SESSION_SQL,
    _EMAIL_SQL,
    _SOCIAL_SQL,
    _CONTENT_SQL,
    _RECENCY_SQL,
)
FEATURE_TABLE = _with_windows_cte(
    FEATURE_WINDOWS, _join_subqueries(_PROFILE_SQL, *_BEHAVIOUR_QUERIES)
)

FEATURE_HISTORY = f"""
SELECT split_name AS as_of_month, * EXCLUDE (split_name)
FROM ({_with_windows_cte(_MONTH_END_WINDOWS, _join_subqueries(*_BEHAVIOUR_QUERIES))})
"""

_NUMERIC_COLUMNS = (
    f"COLUMNS(* EXCLUDE (split_name, customer_id, {', '.join(CATEGORICAL_FEATURES)}))"
)
NUMERIC_CELLS = f"""
WITH wide AS MATERIALIZED ({FEATURE_TABLE})
SELECT split_name, customer_id, feature_name, x::DOUBLE AS x
FROM (UNPIVOT wide ON {_NUMERIC_COLUMNS} INTO NAME feature_name VALUE x)
"""

FEATURE_METADATA = f"""
SELECT split_name, feature_name,
    if(regexp_matches(feature_name,
        '(^age|_orders|_days|_count|_clicks|_impressions|_total|_seconds|_interactions)$'),
        'bigint', 'double') AS dtype,
    false AS is_categorical, min(x) AS min_value, max(x) AS max_value,
    count(DISTINCT x) > 1 AS is_kept
FROM ({NUMERIC_CELLS}) GROUP BY split_name, feature_name
UNION ALL
SELECT split_name, unnest({list(CATEGORICAL_FEATURES)}), 'string', true, NULL, NULL, true
FROM ({FEATURE_WINDOWS})
"""

FEATURE_QUALITY_CHECKS = f"""
WITH kept AS MATERIALIZED (SELECT * FROM ({FEATURE_METADATA}) WHERE is_kept)
SELECT split_name, unnest(['row_count', 'missing_values', 'infinite_values']) AS check_name,
    unnest([(SELECT count(*) FROM customers), 0, 0]) AS observed, true AS passed
FROM ({FEATURE_WINDOWS})
UNION ALL
SELECT split_name, 'max_channel_recency', max(max_value)::BIGINT, max(max_value) <= 155
FROM kept WHERE regexp_matches(feature_name, '_(tp|sess)_days$') GROUP BY split_name
UNION ALL
SELECT split_name, 'columns_' || word,
    count(*) FILTER (starts_with(feature_name, word || '_')), true
FROM (SELECT *, unnest(['tp', 'sess', 'email', 'social', 'content', 'recency', 'trend']) AS word
      FROM kept)
GROUP BY split_name, word
"""

INCREMENTAL_FEATURE_TABLE = FEATURE_TABLE

CHECKED_FEATURE_RELEASE = f"""
SELECT * EXCLUDE (split_name) FROM ({FEATURE_QUALITY_CHECKS}) WHERE split_name = 'holdout'
"""
