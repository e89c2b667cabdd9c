"""The results of `outreach.plans.labels`, stated in DuckDB SQL."""

from outreach.vocabulary import CHANNELS

CONTACTS = """
SELECT touchpoint_id AS id, 'touchpoint' AS kind, customer_id, channel, received_at,
    touchpoint_timestamp AS ts, touchpoint_type, NULL::DOUBLE AS engagement
FROM marketing_touchpoints
UNION ALL
SELECT session_id, 'session', customer_id, channel, received_at,
    session_start_timestamp, NULL, if(isnan(engagement_score), NULL, engagement_score)
FROM web_sessions
"""


def _evidence_sql(received_filter: str = "true") -> str:
    return f"""
SELECT strftime(ts, '%Y-%m') AS label_month, customer_id, channel, count(*) AS n,
    coalesce(sum(CASE touchpoint_type WHEN 'form_submit' THEN 4 WHEN 'click' THEN 3
        WHEN 'email_open' THEN 2 WHEN 'email_sent' THEN 0.5e0 ELSE 1 END)
        FILTER (kind = 'touchpoint'), 0) AS tp_score,
    if(NOT isnan(avg(engagement)), 2 * count(*) FILTER (kind = 'session') + avg(engagement) / 20, 0)
        AS sess_score,
    tp_score + sess_score AS total_score,
    ['none', 'tp_only', 'sess_only', 'combined']
        [1 + (tp_score > 0)::INT + 2 * (sess_score > 0)::INT] AS evidence_source
FROM ({CONTACTS}) WHERE customer_id IS NOT NULL AND ts IS NOT NULL AND {received_filter}
GROUP BY 1, 2, 3
"""


def _labels(received_filter: str = "true") -> str:
    return f"""
SELECT label_month, customer_id, channel AS label_channel, total_score AS label_score,
    evidence_source AS label_source, n_interactions::BIGINT AS n_interactions,
    total_score < 1.3e0 * lead(total_score, 1, 0) OVER best - 1e-9 AS low_confidence
FROM (SELECT *, sum(n) OVER (PARTITION BY label_month, customer_id) AS n_interactions
      FROM ({_evidence_sql(received_filter)}))
WHERE channel IS NOT NULL
WINDOW best AS (PARTITION BY label_month, customer_id ORDER BY round(total_score, 9) DESC, channel)
QUALIFY row_number() OVER best = 1
"""


def histogram_sql(values_query: str, bins: int) -> str:
    """Return SQL for an equal-width histogram of a query's `x` column per `label_group`."""
    return f"""
WITH points AS MATERIALIZED (FROM ({values_query}) WHERE isfinite(x)), ranges AS (
    SELECT label_group, min(x) - if(min(x) = max(x), 0.5e0, 0) AS low,
        max(x) + if(min(x) = max(x), 0.5e0, 0) AS high
    FROM points GROUP BY label_group
), bins AS (
    SELECT label_group, bin_no::INT AS bin_no, low + bin_no * (high - low) / {bins} AS lower_edge,
        low + (bin_no + 1) * (high - low) / {bins} AS upper_edge
    FROM (SELECT *, unnest(range({bins})) AS bin_no FROM ranges)
)
SELECT bins.*,
    count(*) FILTER (x >= lower_edge - 1e-9 AND (x < upper_edge - 1e-9 OR bin_no = {bins - 1})) AS n
FROM bins JOIN points USING (label_group) GROUP BY ALL
"""


MONTHLY_LABEL_BACKFILL = _labels()

CHANNEL_LABELS = f"""
SELECT if(label_month = '2023-11', 'train', 'holdout') AS split_name, * EXCLUDE (label_month)
FROM ({MONTHLY_LABEL_BACKFILL}) WHERE label_month IN ('2023-11', '2023-12')
"""
TRAIN_LABELS = (
    f"SELECT * EXCLUDE (split_name) FROM ({CHANNEL_LABELS}) WHERE split_name = 'train'"
)

CHANNEL_EVIDENCE = f"""
SELECT * EXCLUDE (label_month, n) FROM ({_evidence_sql()})
WHERE label_month = '2023-11' AND channel IS NOT NULL
"""

LABEL_TOP_CHANNELS = f"""
SELECT customer_id, best[1] AS rank_1, best[2] AS rank_2, best[3] AS rank_3,
    scores[1] AS score_1, scores[2] AS score_2, scores[3] AS score_3
FROM (SELECT customer_id, list(channel ORDER BY round(total_score, 9) DESC, channel) AS best,
          list(total_score ORDER BY total_score DESC) AS scores
      FROM ({CHANNEL_EVIDENCE}) GROUP BY customer_id)
"""

LABEL_VALIDATION_REPORT = f"""
WITH chosen AS MATERIALIZED ({CHANNEL_LABELS}), entries AS (
    SELECT split_name, unnest(['channel', 'source', 'confidence']) AS section,
        unnest([label_channel, label_source, if(low_confidence, 'low', 'high')]) AS item,
        label_score, 1 AS one
    FROM chosen
    UNION ALL
    SELECT split_name, 'coverage', if(label_score IS NULL, 'excluded', 'labelled'), label_score, 1
    FROM (SELECT customer_id, unnest(['train', 'holdout']) AS split_name FROM customers)
    LEFT JOIN chosen USING (split_name, customer_id)
    UNION ALL
    SELECT split_name, unnest(['confidence', 'confidence', 'coverage', 'coverage']),
        unnest(['high', 'low', 'labelled', 'excluded']), NULL, NULL
    FROM (SELECT unnest(['train', 'holdout']) AS split_name)
)
SELECT split_name, section, item, count(one) AS n,
    100 * n / nullif(sum(n) OVER (PARTITION BY split_name, section), 0) AS pct,
    avg(label_score) AS mean_label_score
FROM entries GROUP BY split_name, section, item
"""

LABEL_SUMMARY_STATS = f"""
SELECT split_name, measure_name, count(*) AS n, avg(x) AS mean_value,
    stddev_samp(x) AS stddev_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT split_name, unnest(['label_score', 'n_interactions']) AS measure_name,
          unnest([label_score, n_interactions]) AS x
      FROM ({CHANNEL_LABELS}))
GROUP BY ALL
"""

CONFIDENCE_VS_VOLUME = f"""
SELECT split_name, low_confidence, count(*) AS n_labels, avg(n_interactions) AS mean_interactions,
    median(n_interactions) AS median_interactions
FROM ({CHANNEL_LABELS}) GROUP BY ALL
"""

LABEL_SCORE_HISTOGRAM = histogram_sql(
    f"""SELECT unnest(if(label_channel IN {CHANNELS}, ['all', label_channel], ['all']))
        AS label_group, label_score AS x FROM ({TRAIN_LABELS})""",
    30,
)

LABEL_TRANSITIONS = f"""
WITH chosen AS MATERIALIZED ({CHANNEL_LABELS}), pairs AS (
    SELECT coalesce(a.label_channel, '(none)') AS from_channel,
        coalesce(b.label_channel, '(none)') AS to_channel, count(*) AS n_customers
    FROM (FROM chosen WHERE split_name = 'train') a
    FULL JOIN (FROM chosen WHERE split_name = 'holdout') b USING (customer_id)
    GROUP BY ALL
)
SELECT *, n_customers / sum(n_customers) OVER (PARTITION BY from_channel) AS row_share FROM pairs
"""

LATE_LABEL_MERGE = f"""
SELECT merged.*, early.label_channel AS previous_channel,
    CASE WHEN early.label_channel IS NULL THEN 'inserted'
         WHEN merged.n_interactions > early.n_interactions THEN 'updated'
         ELSE 'unchanged' END AS change_kind
FROM ({TRAIN_LABELS}) merged
LEFT JOIN ({_labels("received_at < '2023-12-01'")}) early
    ON early.customer_id = merged.customer_id AND early.label_month = '2023-11'
"""
