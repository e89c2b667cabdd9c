"""Explain predictions by ablation: rescore each customer with one event log's features reset."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from outreach.functions.sql import aggregate, literal
from outreach.model.classifier import ChannelModel
from outreach.operators.features import default_feature_values
from outreach.periods import DateWindow
from outreach.sources.schemas import EVENT_LOGS, Table
from outreach.vocabulary import SORTED_CHANNELS


def compute_log_contributions(
    model: ChannelModel,
    features_df: DataFrame,
    read_table: Callable[[Table], DataFrame],
    window: DateWindow,
) -> DataFrame:
    """Return each event log's contribution to the top channel's probability, per customer."""
    ablations = [
        default_feature_values(features_df.sparkSession, log, window)
        for log in EVENT_LOGS
    ]
    # The variant with a null table name is the unmodified baseline.
    table_name_expr = f"{literal([None, *(log.name for log in EVENT_LOGS)])}[variant_no] AS table_name"
    key_cols = ["customer_id", "table_name"]
    channels = literal(SORTED_CHANNELS)
    baseline_expr = (
        "max(IF(table_name IS NULL, struct(best, chances[best] AS chance), NULL))"
    )
    effect_expr = "actual.chance - chances[actual.best]"
    rank_window = f"PARTITION BY customer_id ORDER BY {effect_expr} DESC, table_name"
    return (
        model.chances_under(features_df, ["customer_id"], ablations)
        .join(_event_counts(read_table, window), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "events",
            "posexplode_outer(variants) AS (variant_no, chances)",
        )
        .selectExpr(
            "*",
            table_name_expr,
            "int(array_position(chances, array_max(chances)) - 1) AS best",
        )
        .selectExpr("*", "coalesce(try_element_at(events, table_name), 0) AS n_events")
        .selectExpr("*", f"{baseline_expr} OVER (PARTITION BY customer_id) AS actual")
        .filter("table_name IS NOT NULL")
        .selectExpr(
            *key_cols,
            "n_events",
            f"{channels}[actual.best] AS channel",
            "actual.chance AS probability",
            f"{channels}[best] AS channel_without",
            "chances[actual.best] AS probability_without",
            f"{effect_expr} AS effect",
            f"row_number() OVER ({rank_window}) AS reason_no",
        )
    )


def _event_counts(
    read_table: Callable[[Table], DataFrame], window: DateWindow
) -> DataFrame:
    """Return `events` per customer: a map from log name to event count within `window`."""
    log_dfs = (
        read_table(log)
        .filter(window.holds(log.time_column))
        .selectExpr("customer_id", f"{literal(log.name)} AS log")
        for log in EVENT_LOGS
    )
    count_exprs = (
        f"{literal(log.name)}, count_if(log = {literal(log.name)})"
        for log in EVENT_LOGS
    )
    return aggregate(
        reduce(DataFrame.union, log_dfs),
        ["customer_id"],
        f"map({', '.join(count_exprs)}) AS events",
    )
