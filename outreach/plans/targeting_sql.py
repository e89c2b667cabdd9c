"""The results of `outreach.plans.targeting`, stated in DuckDB SQL."""

from outreach.plans.features_sql import CHANNEL_LIST
from outreach.plans.rule_sql import (
    RULE_RECOMMENDATIONS,
    ranking_sql,
    scores_sql,
    signals_sql,
)

ACTIVE_CUSTOMERS = f"""
SELECT DISTINCT customer_id FROM ({signals_sql("2023-12")}) WHERE tp_count + sess_count > 0
"""

RULE_BUDGET_ALLOCATION = f"""
SELECT channel, n_customers, 100 * n_customers / total AS share_pct,
    100000 * n_customers / total AS amount,
    format('{{:.2f}}%', round_even(10000 * n_customers / total, 0) / 100) AS share_text,
    format('${{:,.2f}}', round_even(10000000 * n_customers / total, 0) / 100) AS amount_text
FROM (SELECT rank_1 AS channel, count(*) AS n_customers, (SELECT count(*) FROM customers) AS total
      FROM ({RULE_RECOMMENDATIONS}) GROUP BY rank_1)
"""

RECOMMENDATION_UPSERT = f"""
SELECT customer_id, rank_1, confidence, previous_rank_1,
    CASE WHEN previous_rank_1 IS NULL THEN 'new' WHEN previous_rank_1 = rank_1 THEN 'same'
         ELSE 'switched' END AS change_kind,
    if(change_kind = 'same', DATE '2023-10-31', DATE '2023-11-30') AS channel_since
FROM ({RULE_RECOMMENDATIONS})
LEFT JOIN (SELECT customer_id, rank_1 AS previous_rank_1
           FROM ({ranking_sql(scores_sql("2023-11"))}) JOIN customers USING (customer_id)
           WHERE acquisition_date IS NULL OR acquisition_date < '2023-11-01') USING (customer_id)
"""

SEGMENT_FALLBACK_RECOMMENDATIONS = f"""
WITH scored AS MATERIALIZED (
    SELECT customer_id, customer_segment, rank_1, channel_no,
        customer_id IN ({ACTIVE_CUSTOMERS}) AS active
    FROM ({RULE_RECOMMENDATIONS}) JOIN customers USING (customer_id)
    JOIN ({CHANNEL_LIST}) ON channel = rank_1
), segments AS (
    SELECT customer_segment, rank_1 AS usual FROM scored WHERE active
    GROUP BY customer_segment, rank_1, channel_no
    QUALIFY row_number() OVER (PARTITION BY customer_segment ORDER BY -count(*), channel_no) = 1
), overall AS (
    SELECT rank_1 FROM scored WHERE active
    GROUP BY rank_1, channel_no ORDER BY count(*) DESC, channel_no LIMIT 1
)
SELECT customer_id, if(active, rank_1, coalesce(usual, (FROM overall), 'Email')) AS channel,
    CASE WHEN active THEN 'behaviour' WHEN usual IS NULL THEN 'overall' ELSE 'segment' END AS basis
FROM scored LEFT JOIN segments USING (customer_segment)
"""

CHANNEL_TARGET_LISTS = f"""
SELECT channel, row_number() OVER (PARTITION BY channel ORDER BY -score, customer_id) AS list_no,
    customer_id, score
FROM (SELECT rank_1 AS channel, customer_id, greatest(*COLUMNS('^score_')) AS score
      FROM ({RULE_RECOMMENDATIONS}))
QUALIFY list_no <= ceil(count(*) OVER (PARTITION BY channel) / 10)
"""

CAMPAIGN_AUDIENCES = f"""
SELECT campaign_id, count(customer_id) AS n_targeted,
    count(*) FILTER (rank_1 = channel) AS n_first_choice,
    count(*) FILTER (channel IN (rank_1, rank_2, rank_3)) AS n_top3,
    avg(confidence) FILTER (rank_1 = channel) AS mean_confidence
FROM campaigns_meta
LEFT JOIN (FROM ({RULE_RECOMMENDATIONS}) JOIN customers USING (customer_id))
    ON target_audience = 'All Users'
    OR customer_segment = if(target_audience = 'New Users', 'New', target_audience)
GROUP BY campaign_id
"""
