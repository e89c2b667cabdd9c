"""The results of `outreach.plans.rule`, stated in DuckDB SQL."""

from outreach.plans.features_sql import CHANNEL_LIST
from outreach.plans.labels_sql import CONTACTS, MONTHLY_LABEL_BACKFILL
from outreach.vocabulary import CATEGORICAL_FEATURES, CHANNELS, column_key

_WEIGHTS = {
    "tp_count": 3,
    "tp_clicks": 4,
    "sess_count": 3,
    "sess_eng": 4,
    "recency": 2.5,
    "momentum": 1.5,
}


def signals_sql(month: str) -> str:
    """Return SQL for the six signals per customer and channel, up to five months before `month`."""
    last_day = f"(DATE '{month}-01' - 1)"
    first_day = (
        f"greatest(DATE '2023-06-01', (DATE '{month}-01' - INTERVAL 5 MONTH)::DATE)"
    )
    touchpoint_filter = "FILTER (kind = 'touchpoint')"
    return f"""
SELECT customer_id, channel, count(*) {touchpoint_filter} AS tp_count,
    count(*) FILTER (touchpoint_type = 'click') AS tp_clicks,
    count(*) FILTER (kind = 'session') AS sess_count,
    if(isfinite(avg(engagement)), sess_count * avg(engagement), 0) AS sess_eng,
    1 / (1 + ({last_day} - coalesce((max(ts) {touchpoint_filter})::DATE, {first_day} - 1))) AS recency,
    coalesce(avg((ts >= {last_day} - 29 + TIME '23:59:59')::INT) {touchpoint_filter}, 0) AS momentum
FROM (SELECT customer_id, unnest({list(CHANNELS)}) AS channel FROM customers)
LEFT JOIN (FROM ({CONTACTS}) WHERE ts::DATE BETWEEN {first_day} AND {last_day})
    USING (customer_id, channel)
GROUP BY customer_id, channel
"""


def scores_sql(month: str, scale_month: str | None = None, dropped: str = "") -> str:
    weights = {
        name: 0 if name == dropped else weight for name, weight in _WEIGHTS.items()
    }
    max_exprs = ", ".join(
        f"if(max({name}) > 0, max({name}), 1) AS top_{name}" for name in weights
    )
    component_exprs = ", ".join(
        f"{name} / top_{name} * {weight}e0 / {sum(weights.values())}e0 AS part_{name}"
        for name, weight in weights.items()
    )
    return f"""
SELECT customer_id, channel, {component_exprs}, {" + ".join(f"part_{name}" for name in weights)} AS score
FROM ({signals_sql(month)})
JOIN (SELECT channel, {max_exprs} FROM ({signals_sql(scale_month or month)}) GROUP BY channel)
    USING (channel)
"""


def _round_sql(expr: str) -> str:
    scaled = f"({expr}) * 1e4"
    midpoint = f"(floor(({expr}) * 1e4) + 0.5e0)"
    return f"round_even(if(abs({scaled} - {midpoint}) <= 1e-8, {midpoint}, {scaled}), 0) / 1e4"


def ranking_sql(scores_query: str) -> str:
    ranked_channels = "list(channel ORDER BY round(score, 13) DESC, channel_no)"
    channel_score_exprs = ", ".join(
        _round_sql(f"max(score) FILTER (channel = '{channel}')")
        + f" AS score_{column_key(channel)}"
        for channel in CHANNELS
    )
    return f"""
SELECT customer_id, {", ".join(f"({ranked_channels})[{rank}] AS rank_{rank}" for rank in range(1, 8))},
    {_round_sql("coalesce(max(score) / nullif(sum(score), 0), 1 / 7)")} AS confidence,
    {_round_sql("max(score) - max(score, 2)[2]")} AS margin, {channel_score_exprs}
FROM ({scores_query}) JOIN ({CHANNEL_LIST}) USING (channel) GROUP BY customer_id
"""


def _predictions_with_labels_sql(month: str = "2023-12", dropped: str = "") -> str:
    return f"""
SELECT *, coalesce(list_position([rank_1, rank_2, rank_3, rank_4, rank_5, rank_6, rank_7],
                                 label_channel), 99) AS place
FROM ({ranking_sql(scores_sql(month, dropped=dropped))})
JOIN (FROM ({MONTHLY_LABEL_BACKFILL}) WHERE label_month = '{month}') USING (customer_id)
"""


_EVALUATED_SQL = (
    f"SELECT * FROM ({_predictions_with_labels_sql()}) WHERE NOT low_confidence"
)
_ACCURACY_AGGREGATES = """count(*) AS n_evaluated, avg((place = 1)::INT) AS accuracy,
    avg((place <= 3)::INT) AS top3_accuracy"""

RULE_SCORE_BREAKDOWN = scores_sql("2023-12")
RULE_RECOMMENDATIONS = ranking_sql(RULE_SCORE_BREAKDOWN)

RULE_CLASSIFICATION_REPORT = f"""
WITH evaluated AS MATERIALIZED ({_EVALUATED_SQL}), classes AS (
    SELECT channel AS class_name, coalesce(p, 0) AS precision_score, coalesce(r, 0) AS recall_score,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1_score, coalesce(n, 0) AS support
    FROM ({CHANNEL_LIST})
    LEFT JOIN (SELECT rank_1 AS channel, avg((place = 1)::INT) AS p FROM evaluated GROUP BY 1)
        USING (channel)
    LEFT JOIN (SELECT label_channel AS channel, avg((place = 1)::INT) AS r, count(*) AS n
               FROM evaluated GROUP BY 1) USING (channel)
)
SELECT * FROM classes
UNION ALL
SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes
UNION ALL
SELECT 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
    weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes
"""

RULE_EVALUATION = f"""
WITH report AS MATERIALIZED ({RULE_CLASSIFICATION_REPORT})
SELECT {_ACCURACY_AGGREGATES}, 1 / 7 AS random_baseline, 7 * accuracy AS lift,
    (SELECT f1_score FROM report WHERE class_name = 'macro avg') AS macro_f1,
    (SELECT f1_score FROM report WHERE class_name = 'weighted avg') AS weighted_f1
FROM ({_EVALUATED_SQL})
"""

RULE_CONFUSION_MATRIX = f"""
SELECT true_channel, predicted_channel, count(customer_id) AS n,
    (sum(n) OVER (PARTITION BY true_channel))::BIGINT AS row_total,
    n / nullif(row_total, 0) AS row_share
FROM (SELECT channel AS true_channel, unnest({list(CHANNELS)}) AS predicted_channel
      FROM ({CHANNEL_LIST}))
LEFT JOIN ({_EVALUATED_SQL}) ON label_channel = true_channel AND rank_1 = predicted_channel
GROUP BY true_channel, predicted_channel
"""

RULE_TOPK_ACCURACY = f"""
SELECT label_set, k::INT AS k, count(*) AS n_evaluated, count(*) FILTER (place <= k) AS n_hits,
    n_hits / n_evaluated AS accuracy, accuracy * 7 / k AS lift
FROM (SELECT *, unnest(range(1, 8)) AS k
      FROM (SELECT place, unnest(if(low_confidence, ['all'], ['all', 'high_confidence']))
                AS label_set
            FROM ({_predictions_with_labels_sql()})))
GROUP BY label_set, k
"""

RULE_CALIBRATION = f"""
WITH evaluated AS MATERIALIZED ({_EVALUATED_SQL}), steps AS (
    SELECT v, unnest(range(11)) * (len(v) - 1) AS tenths
    FROM (SELECT list(round(confidence * 1e4)::BIGINT ORDER BY confidence) AS v FROM evaluated)
), edges AS (
    SELECT DISTINCT v[tenths // 10 + 1] * (10 - tenths % 10)
        + v[(tenths + 9) // 10 + 1] * (tenths % 10) AS edge
    FROM steps
)
SELECT bin_no, count(*) AS n, avg(confidence) AS mean_confidence, avg((place = 1)::INT) AS accuracy
FROM (SELECT *, (SELECT greatest(count(*) - 1, 0)::INT FROM edges
                 WHERE edge < round(confidence * 1e5)) AS bin_no
      FROM evaluated)
GROUP BY bin_no
"""

RULE_ACCURACY_BY_GROUP = f"""
SELECT attribute_name, coalesce(v, '(missing)') AS attribute_value, {_ACCURACY_AGGREGATES}
FROM (SELECT place, unnest({list(CATEGORICAL_FEATURES)}) AS attribute_name,
          unnest([{", ".join(CATEGORICAL_FEATURES)}]) AS v
      FROM ({_EVALUATED_SQL}) JOIN customers USING (customer_id))
GROUP BY 1, 2
"""

RULE_ROLLING_BACKTEST = " UNION ALL ".join(
    f"SELECT '{month}' AS label_month, {_ACCURACY_AGGREGATES} FROM ({_predictions_with_labels_sql(month)}) WHERE NOT low_confidence"
    for month in ("2023-07", "2023-08", "2023-09", "2023-10", "2023-11", "2023-12")
)

RULE_SIGNAL_ABLATION = f"WITH usual AS MATERIALIZED ({RULE_RECOMMENDATIONS})" + " UNION ALL ".join(
    f"""
SELECT '{signal.replace("recency", "recency_inv")}' AS dropped_signal,
    (SELECT count(*) FROM ({ranking_sql(scores_sql("2023-12", dropped=signal))}) other
     JOIN usual USING (customer_id) WHERE other.rank_1 != usual.rank_1) AS n_changed, {_ACCURACY_AGGREGATES}
FROM ({_predictions_with_labels_sql(dropped=signal)}) WHERE NOT low_confidence"""
    for signal in ("none", *_WEIGHTS)
)
