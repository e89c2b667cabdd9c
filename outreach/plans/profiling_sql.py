"""The results of `outreach.plans.profiling`, stated in DuckDB SQL."""

from outreach.plans.features_sql import NUMERIC_CELLS, SESSION_FEATURES
from outreach.plans.labels_sql import TRAIN_LABELS, histogram_sql
from outreach.sources.schemas import EVENT_LOGS
from outreach.vocabulary import CHANNELS

SEGMENT_DISTRIBUTION = """
SELECT customer_segment, count(*) AS n_customers, count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, customer_segment))::INT AS rank_no
FROM customers WHERE customer_segment IS NOT NULL GROUP BY customer_segment
"""

AGE_HISTOGRAM = f"""
SELECT * EXCLUDE (label_group)
FROM ({histogram_sql("SELECT 'all' AS label_group, age AS x FROM customers", 20)})
"""

CHANNEL_VOLUME_REVENUE = """
SELECT *, (row_number() OVER (ORDER BY n_touchpoints DESC, channel))::INT AS volume_rank,
    (row_number() OVER (ORDER BY round(revenue, 2) DESC, channel))::INT AS revenue_rank
FROM (SELECT channel, count(*) AS n_touchpoints,
          coalesce(sum(if(isnan(revenue_attributed), NULL, revenue_attributed)), 0) AS revenue
      FROM marketing_touchpoints WHERE channel IS NOT NULL GROUP BY channel)
"""

MONTHLY_CHANNEL_TREND = """
WITH dated AS (
    SELECT strftime(touchpoint_timestamp, '%Y-%m') AS event_month, channel, touchpoint_id
    FROM marketing_touchpoints WHERE touchpoint_timestamp IS NOT NULL AND channel IS NOT NULL
)
SELECT event_month, channel, count(touchpoint_id) AS n_touchpoints
FROM (SELECT channel, unnest((SELECT list(DISTINCT event_month) FROM dated)) AS event_month
      FROM (SELECT DISTINCT channel FROM dated))
LEFT JOIN dated USING (event_month, channel) GROUP BY ALL
"""

ENGAGEMENT_BY_CHANNEL = """
SELECT *, (row_number() OVER (ORDER BY round(avg_engagement, 9) DESC NULLS LAST, channel))::INT
    AS rank_no
FROM (SELECT channel, count(*) AS n_sessions,
          avg(if(isnan(engagement_score), NULL, engagement_score)) AS avg_engagement,
          avg(session_duration_seconds) AS avg_duration
      FROM web_sessions WHERE channel IS NOT NULL GROUP BY channel)
"""

EVENT_LOG_AUDIT = " UNION ALL ".join(f"""
SELECT '{log.name}' AS table_name, count(*) AS n_rows,
    count(*) - count(DISTINCT {log.id_column}) AS n_repeats,
    count(*) - count({log.time_column}) AS n_null_time,
    count(*) - count(customer_id) AS n_null_customer,
    count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM customers)) AS n_unknown_customer,
    count(*) - count(*) FILTER ({log.category_column} IN {log.categories}) AS n_off_list,
    coalesce(list_max(map_values(histogram(customer_id))), 0)::BIGINT AS max_customer_rows
FROM {log.name}""" for log in EVENT_LOGS)

TEMPORAL_SPLIT_AUDIT = " UNION ALL ".join(f"""
SELECT '{log.name}' AS table_name, window_name, count({log.time_column}) AS n_rows,
    count(DISTINCT customer_id) AS n_customers,
    min({log.time_column}) AS first_event, max({log.time_column}) AS last_event
FROM (VALUES ('train_features', DATE '2023-06-01', DATE '2023-10-31'),
             ('train_labels', DATE '2023-11-01', DATE '2023-11-30'),
             ('holdout_features', DATE '2023-07-01', DATE '2023-11-30'),
             ('holdout_labels', DATE '2023-12-01', DATE '2023-12-31'))
    AS windows(window_name, first_day, last_day)
LEFT JOIN {log.name} ON {log.time_column}::DATE BETWEEN first_day AND last_day
GROUP BY window_name""" for log in EVENT_LOGS)

_LABELLED_CELLS = f"""
SELECT customer_id, feature_name, x, varies, label_channel
FROM (SELECT *, min(x) OVER same < max(x) OVER same AS varies FROM ({NUMERIC_CELLS})
      WHERE split_name = 'train' WINDOW same AS (PARTITION BY feature_name))
JOIN ({TRAIN_LABELS}) USING (customer_id)
"""

FEATURE_SPARSITY = f"""
SELECT (row_number() OVER (ORDER BY n_zero DESC, feature_name))::INT AS rank_no, *
FROM (SELECT feature_name, count(*) FILTER (x = 0) AS n_zero,
          100 * n_zero / count(*) AS sparsity_pct
      FROM ({_LABELLED_CELLS}) WHERE varies GROUP BY feature_name)
QUALIFY rank_no <= 20
"""

TOP_VARIANCE_FEATURES = f"""
SELECT (row_number() OVER (ORDER BY sample_variance DESC, feature_name))::INT AS rank_no, *
FROM (SELECT feature_name, var_samp(x) AS sample_variance
      FROM ({_LABELLED_CELLS}) WHERE varies GROUP BY feature_name HAVING count(*) > 1)
QUALIFY rank_no <= 20
"""

FEATURE_CORRELATION_MATRIX = f"""
WITH cells AS MATERIALIZED (
    SELECT customer_id, feature_name, x
    FROM (SELECT *, var_samp(x) OVER (PARTITION BY feature_name) AS spread
          FROM ({_LABELLED_CELLS}) WHERE varies)
    QUALIFY dense_rank() OVER (ORDER BY spread DESC, feature_name) <= 20
)
SELECT a.feature_name AS feature_a, b.feature_name AS feature_b,
    if(isnan(corr(a.x, b.x)), NULL, corr(a.x, b.x)) AS correlation
FROM cells a JOIN cells b USING (customer_id) GROUP BY ALL
"""

FEATURE_LABEL_CORRELATION = f"""
SELECT *, (row_number() OVER (
    PARTITION BY channel ORDER BY round(abs_correlation, 10) DESC, feature_name))::INT AS rank_no
FROM (SELECT channel, feature_name, abs(corr(x, (label_channel = channel)::INT)) AS abs_correlation
      FROM (SELECT *, unnest({list(CHANNELS)}) AS channel FROM ({_LABELLED_CELLS}))
      GROUP BY ALL HAVING isfinite(abs_correlation))
QUALIFY rank_no <= 15
"""

FEATURE_SPLIT_HISTOGRAM = histogram_sql(
    f"""SELECT if(label_channel = 'Email', 'Email', 'Other') AS label_group,
        sess_Email_weighted_eng AS x
    FROM ({SESSION_FEATURES}) JOIN ({TRAIN_LABELS}) USING (customer_id)""",
    30,
)

SIGNAL_LIFT = f"""
SELECT channel, signal_name, avg(x) FILTER (label_channel = channel) AS preferred_mean,
    avg(x) FILTER (label_channel != channel) AS other_mean,
    preferred_mean / if(other_mean < 1e-4, 1e-4, other_mean) AS lift
FROM (VALUES ('Email', 'email_click_rate'), ('Facebook', 'social_Facebook_count'),
             ('Instagram', 'social_Instagram_count'), ('Google Ads', 'tp_Google_Ads_click_rate'),
             ('Organic Search', 'tp_Organic_Search_count'), ('Direct', 'tp_Direct_count'),
             ('YouTube', 'content_video_watch_seconds')) AS signals(channel, signal_name)
LEFT JOIN ({_LABELLED_CELLS}) ON feature_name = signal_name
GROUP BY channel, signal_name
"""

FEATURE_DRIFT = f"""
SELECT feature_name, avg(x) FILTER (split_name = 'train') AS train_mean,
    avg(x) FILTER (split_name = 'holdout') AS holdout_mean,
    avg((x = 0)::INT) FILTER (split_name = 'train') AS train_zero_share,
    avg((x = 0)::INT) FILTER (split_name = 'holdout') AS holdout_zero_share,
    stddev_samp(x) FILTER (split_name = 'train') AS train_stddev,
    (holdout_mean - train_mean) / nullif(train_stddev, 0) AS std_shift
FROM ({NUMERIC_CELLS}) GROUP BY feature_name
"""
