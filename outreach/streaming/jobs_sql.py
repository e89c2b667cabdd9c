"""DuckDB reference queries for `outreach.streaming.jobs` output after all input is processed."""

from outreach.plans import features_sql
from outreach.plans.labels_sql import CHANNEL_LABELS, CONTACTS
from outreach.plans.rule_sql import ranking_sql, scores_sql
from outreach.plans.targeting_sql import ACTIVE_CUSTOMERS
from outreach.vocabulary import CHANNELS

STREAM_FEATURE_TABLE = features_sql.FEATURE_TABLE

STREAM_SESSION_INGEST = """
SELECT DISTINCT * REPLACE (if(isnan(engagement_score), NULL, engagement_score) AS engagement_score,
                           if(isnan(bounce_rate), NULL, bounce_rate) AS bounce_rate),
    session_start_timestamp::DATE AS event_date
FROM web_sessions WHERE customer_id IS NOT NULL AND session_start_timestamp IS NOT NULL
"""

STREAM_DAILY_CHANNEL_ACTIVITY = """
SELECT touchpoint_timestamp::DATE AS event_date, channel, count(*) AS n_touchpoints,
    count(*) FILTER (touchpoint_type = 'click') AS n_clicks,
    coalesce(sum(if(isnan(revenue_attributed), NULL, revenue_attributed)), 0) AS revenue
FROM marketing_touchpoints WHERE touchpoint_timestamp IS NOT NULL AND channel IS NOT NULL
GROUP BY ALL
"""

STREAM_CUSTOMER_SIGNALS = f"""
SELECT customer_id, channel, count(*) FILTER (kind = 'touchpoint') AS tp_count,
    count(*) FILTER (touchpoint_type = 'click') AS tp_clicks,
    count(*) FILTER (kind = 'session') AS sess_count,
    if(isfinite(avg(engagement)), sess_count * avg(engagement), 0) AS sess_weighted_eng,
    max(ts) FILTER (kind = 'touchpoint') AS last_touchpoint,
    max(ts) FILTER (kind = 'session') AS last_session
FROM ({CONTACTS}) WHERE customer_id IS NOT NULL AND ts IS NOT NULL AND channel IN {CHANNELS}
GROUP BY customer_id, channel
"""

STREAM_ROLLING_RECENCY = f"""
WITH used AS (
    SELECT *, max(ts::DATE) OVER () AS as_of FROM ({CONTACTS})
    WHERE customer_id IS NOT NULL AND ts IS NOT NULL AND channel IN {CHANNELS}
)
SELECT customer_id, channel, as_of, count(*) FILTER (kind = 'touchpoint') AS tp_count,
    count(*) FILTER (kind = 'session') AS sess_count,
    coalesce(min(as_of - ts::DATE) FILTER (kind = 'touchpoint'), 153) AS tp_days,
    coalesce(min(as_of - ts::DATE) FILTER (kind = 'session'), 153) AS sess_days,
    count(*) FILTER (kind = 'touchpoint' AND ts >= as_of - 29 + TIME '23:59:59')
        / greatest(tp_count, 1) AS momentum
FROM used WHERE as_of - ts::DATE < 153 GROUP BY customer_id, channel, as_of
"""

STREAM_CHANNEL_LABELS = f"""
SELECT * EXCLUDE (split_name) FROM ({CHANNEL_LABELS}) WHERE split_name = 'holdout'
"""

STREAM_RULE_RECOMMENDATIONS = f"""
SELECT customer_id, rank_1, rank_2, rank_3, greatest(*COLUMNS('^score_')) AS top_score,
    confidence, margin
FROM ({ranking_sql(scores_sql("2023-12", scale_month="2023-11"))})
WHERE customer_id IN ({ACTIVE_CUSTOMERS})
"""
