"""The results of `outreach.plans.revenue`, stated in DuckDB SQL."""

from outreach.plans.features_sql import CHANNEL_LIST
from outreach.plans.labels_sql import CONTACTS
from outreach.vocabulary import CHANNELS


def _to_micros_sql(amount: str) -> str:
    return f"CASE WHEN isfinite({amount}) THEN round({amount} * 1e6)::BIGINT END"


def _value_fields_sql(totals_query: str) -> str:
    return f"""
SELECT customer_id, coalesce(n, 0) AS total_orders, coalesce(millionths / 1e6, 0) AS total_revenue,
    if(n > 0, coalesce(round_even(millionths / (n * 1e4), 0) / 100, 0), 0) AS avg_order_value,
    if(latest < acquisition_date, acquisition_date + INTERVAL 1 DAY, latest) AS last_purchase_date,
    coalesce(latest < acquisition_date, false) AS date_moved
FROM ({totals_query})
"""


ORDER_LINE_TOTALS = f"""
SELECT order_item_id, order_id,
    (row_number() OVER (PARTITION BY order_id ORDER BY order_item_id))::INT AS item_no,
    customer_id, order_timestamp, product_name, quantity,
    round_even(quantity * {_to_micros_sql("unit_price")} / 1e4, 0) / 100 AS total_price
FROM order_items JOIN customer_orders USING (order_id)
"""

ORDER_RECONCILIATION = f"""
WITH lines AS (
    SELECT order_id, round_even(quantity * {_to_micros_sql("unit_price")} / 1e4, 0)::BIGINT AS cents
    FROM order_items
), totals AS (
    SELECT order_id, count(*) AS n, count(cents) AS n_priced, sum(cents) AS cents
    FROM lines GROUP BY order_id
), compared AS (
    SELECT *, {_to_micros_sql("order_value")} - cents * 10000 AS gap
    FROM (SELECT *, true AS is_booked FROM customer_orders) FULL JOIN totals USING (order_id)
)
SELECT order_id, customer_id, coalesce(n, 0) AS n_lines, coalesce(n - n_priced, 0) AS n_unpriced,
    if(isfinite(order_value), order_value, NULL) AS booked_value, cents / 100 AS lines_total,
    round_even(gap / 1e4, 0) / 100 AS difference,
    CASE WHEN is_booked IS NULL THEN 'no_order'
         WHEN n IS NULL THEN 'no_lines'
         WHEN n_priced < n OR gap IS NULL THEN 'unpriced'
         WHEN abs(gap) <= 5000 THEN 'balanced'
         WHEN abs(gap + {_to_micros_sql("discount_amount")}) <= 5000 THEN 'discounted'
         WHEN gap > 0 THEN 'over' ELSE 'under' END AS status
FROM compared
"""

CUSTOMER_VALUE_AS_OF = _value_fields_sql(f"""
SELECT customer_id, acquisition_date, count(order_id) AS n, max(order_timestamp) AS latest,
    sum({_to_micros_sql("order_value")}) AS millionths
FROM customers
LEFT JOIN (FROM customer_orders WHERE order_timestamp < '2023-11-01') USING (customer_id)
GROUP BY ALL
""")

CUSTOMER_VALUE_FIELDS = _value_fields_sql(f"""
SELECT customer_id, acquisition_date, total_orders AS n, last_purchase_date AS latest,
    {_to_micros_sql("total_revenue")} AS millionths
FROM customers
""")

CAMPAIGN_PERFORMANCE = """
SELECT campaign_id, count(touchpoint_id) AS n_touchpoints,
    count(*) FILTER (touchpoint_type = 'click') AS n_clicks,
    count(*) FILTER (touchpoint_type = 'form_submit') AS n_form_submits,
    count(DISTINCT customer_id) AS n_customers,
    coalesce(sum(if(isnan(revenue_attributed), NULL, revenue_attributed)), 0) AS revenue,
    n_clicks / greatest(n_touchpoints, 1) AS click_rate,
    CASE WHEN budget > 0 THEN revenue / budget END AS revenue_per_budget
FROM campaigns_meta LEFT JOIN (SELECT DISTINCT * FROM marketing_touchpoints) USING (campaign_id)
GROUP BY campaign_id, budget
"""

SESSION_CHANNEL_TRANSITIONS = f"""
WITH steps AS (
    SELECT lag(channel) OVER visits AS from_channel, channel AS to_channel,
        (epoch_us(ts) - epoch_us(lag(ts) OVER visits)) / 3.6e9 AS gap
    FROM (SELECT DISTINCT * FROM ({CONTACTS}) WHERE kind = 'session')
    WHERE customer_id IS NOT NULL AND ts IS NOT NULL AND channel IN {CHANNELS}
    WINDOW visits AS (PARTITION BY customer_id ORDER BY ts, id)
)
SELECT from_channel, to_channel, count(gap) AS n,
    n / nullif(sum(n) OVER (PARTITION BY from_channel), 0) AS row_share, avg(gap) AS mean_gap_hours
FROM (SELECT channel AS from_channel, unnest({list(CHANNELS)}) AS to_channel FROM ({CHANNEL_LIST}))
LEFT JOIN steps USING (from_channel, to_channel)
GROUP BY from_channel, to_channel
"""

MULTI_TOUCH_ATTRIBUTION = f"""
WITH credits AS (
    SELECT coalesce(channel, 'Unattributed') AS channel, order_value,
        row_number() OVER (PARTITION BY order_id ORDER BY ts, channel) = 1 AS is_first,
        row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, channel) = 1 AS is_last,
        count(*) OVER (PARTITION BY order_id) AS n
    FROM customer_orders o
    LEFT JOIN (SELECT DISTINCT * FROM ({CONTACTS}) WHERE channel IN {CHANNELS}) t
        ON t.customer_id = o.customer_id
        AND ts BETWEEN order_timestamp - INTERVAL 720 HOUR AND order_timestamp
    WHERE isfinite(order_value)
)
SELECT channel, coalesce(sum(order_value) FILTER (is_first), 0) AS first_touch_revenue,
    coalesce(sum(order_value) FILTER (is_last), 0) AS last_touch_revenue,
    coalesce(sum(order_value / n), 0) AS linear_revenue
FROM (SELECT unnest({[*CHANNELS, "Unattributed"]}) AS channel)
LEFT JOIN credits USING (channel) GROUP BY channel
"""

CAMPAIGN_CONTACT_COSTS = """
SELECT campaign_id, channel, budget, count(quote_id) OVER (PARTITION BY campaign_id) AS n_quotes,
    cost_cents, quote_id, vendor_name, greatest(budget * 100 // cost_cents, 0) AS n_contacts
FROM campaigns_meta LEFT JOIN (FROM contact_quotes WHERE cost_cents > 0) USING (campaign_id)
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY cost_cents, quote_id) = 1
"""

VENDOR_PRICE_COMPARISON = f"""
SELECT q.vendor_name, count(*) AS n_quotes, count(best.quote_id) AS n_usable,
    count(*) FILTER (q.quote_id = best.quote_id) AS n_won,
    coalesce(sum(n_contacts) FILTER (q.quote_id = best.quote_id), 0)::BIGINT AS n_contacts_won,
    avg(q.cost_cents / best.cost_cents) - 1 AS mean_premium
FROM contact_quotes q
LEFT JOIN ({CAMPAIGN_CONTACT_COSTS}) best ON q.campaign_id = best.campaign_id AND q.cost_cents > 0
GROUP BY q.vendor_name
"""
