"""Customer journey analysis: channel transitions and multi-touch attribution.

All metrics use running aggregates over each customer's timeline. Orders are never joined to
touches, and a shared account's timeline is split into slices like any other skewed group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row

from outreach.functions.numeric import is_finite, share_of_total
from outreach.functions.sql import (
    aggregate,
    array_expr,
    literal,
    map_values,
    is_in,
    create_literal_df,
    struct_expr,
)
from outreach.operators.joins import fill_missing_combinations
from outreach.operators.ordered import OrderedGroups, after, before
from outreach.sources.schemas import SESSIONS, TOUCHPOINTS, EventLog
from outreach.sources.storage import materialize
from outreach.vocabulary import CHANNELS, SORTED_CHANNELS

DEFAULT_LOOKBACK_HOURS = 720
CONVERSION_TYPE = "form_submit"

_N_CHANNELS = len(CHANNELS)


def channel_transitions(sessions: DataFrame) -> DataFrame:
    """Count transitions between consecutive sessions for each pair of channels."""
    events_df, timelines = _build_timelines(sessions, SESSIONS)
    lagged_df = timelines.scan(
        events_df, last=before("max", "struct(event_time, event_id, channel)")
    )
    transitions_df = lagged_df.filter("last IS NOT NULL").selectExpr(
        "last.channel AS from_channel",
        "channel AS to_channel",
        f"({_to_micros('event_time')} - {_to_micros('last.event_time')}) / 3.6e9 AS hours",
    )
    dimensions = {"from_channel": CHANNELS, "to_channel": CHANNELS}
    stats_df = aggregate(
        transitions_df,
        list(dimensions),
        "count(*) AS n",
        "avg(hours) AS mean_gap_hours",
    )
    share_expr = f"{share_of_total('n', 'from_channel')} AS row_share"
    return fill_missing_combinations(stats_df, dimensions, ["n"]).selectExpr(
        *dimensions, "n", share_expr, "mean_gap_hours"
    )


def attribute_revenue(
    orders: DataFrame, contacts: DataFrame, lookback_hours: int = DEFAULT_LOOKBACK_HOURS
) -> DataFrame:
    """Attribute order revenue to the channels seen in the lookback window, using three models.

    First-touch and last-touch credit the full value to one channel, breaking timestamp ties
    alphabetically. Linear splits it evenly across all touches. Orders with no touches are
    reported as 'Unattributed'.
    """
    valid_orders_df = orders.filter(is_finite("order_value"))
    is_attributable = "customer_id IS NOT NULL AND order_timestamp IS NOT NULL"
    order_touches_df = _touches_per_order(
        valid_orders_df.filter(is_attributable), contacts, lookback_hours
    )
    unattributable_df = valid_orders_df.filter(f"NOT ({is_attributable})").selectExpr(
        "order_value", "0 AS n_touches"
    )

    def build_credit_expr(channel: str, first: str, last: str, linear: str) -> str:
        shares = {"first_touch": first, "last_touch": last, "linear": linear}
        revenue_exprs = {
            f"{model}_revenue": f"coalesce(sum(order_value * {share}), 0)"
            for model, share in shares.items()
        }
        return struct_expr(channel=literal(channel), **revenue_exprs)

    credit_exprs = [
        build_credit_expr(
            channel,
            first=f"int(n_touches > 0 AND first_channel_no = {index})",
            last=f"int(n_touches > 0 AND last_channel_no = {index})",
            linear=f"try_divide(n_{index}, n_touches)",
        )
        for index, channel in enumerate(SORTED_CHANNELS)
    ]
    credit_exprs.append(build_credit_expr("Unattributed", *["int(n_touches = 0)"] * 3))
    all_orders_df = order_touches_df.unionByName(
        unattributable_df, allowMissingColumns=True
    )
    totals_df = aggregate(all_orders_df, [], f"{array_expr(credit_exprs)} AS credits")
    return totals_df.selectExpr("inline(credits)")


def removal_effects(touchpoints: DataFrame) -> DataFrame:
    """Compute each channel's Markov removal effect: the share of conversions lost without it.

    A journey is a customer's touchpoints up to their first conversion. Spark aggregates all
    journeys into transition counts, and the resulting small chain is solved exactly on the driver.
    """
    conversion_expr = f"touchpoint_type <=> {literal(CONVERSION_TYPE)} AS converts"
    events_df, timelines = _build_timelines(touchpoints, TOUCHPOINTS, conversion_expr)
    lagged_df = timelines.scan(
        events_df,
        last=before("max", "struct(event_time, event_id, channel)"),
        conversions=before("sum", "int(converts)"),
    )
    transition_counts = aggregate(
        lagged_df.filter("conversions = 0").selectExpr(
            "last.channel AS source", "channel", "converts"
        ),
        ["source", "channel"],
        "count(*) AS n",
        "count_if(converts) AS n_converted",
    ).collect()

    base_prob = _conversion_probability(transition_counts)
    removal_probs = [
        _conversion_probability(transition_counts, removed=channel)
        for channel in CHANNELS
    ]
    effects = [1 - prob / base_prob if base_prob else 0.0 for prob in removal_probs]
    shares = [effect / sum(effects) if effect else 0.0 for effect in effects]
    return create_literal_df(
        touchpoints.sparkSession,
        [
            "channel",
            "base_conversion",
            "conversion_without",
            "removal_effect",
            "credit_share",
        ],
        zip(CHANNELS, [base_prob] * _N_CHANNELS, removal_probs, effects, shares),
    )


def _conversion_probability(
    transition_counts: Sequence[Row], removed: str | None = None
) -> float:
    """Return the conversion probability from the start state, treating `removed` as a drop-off."""
    state_index = {name: index for index, name in enumerate([None, *CHANNELS])}
    transitions = np.zeros((len(state_index), len(state_index)))
    visits = np.zeros(len(state_index))
    conversions = np.zeros(len(state_index))
    for source, channel, n, n_converted in transition_counts:
        transitions[state_index[source], state_index[channel]] = (
            0 if channel == removed else n
        )
        visits[state_index[channel]] += n
        visits[state_index[None]] += n if source is None else 0
        conversions[state_index[channel]] += n_converted
    # For each state i, solve visits[i] * p[i] = conversions[i] + sum_j(transitions[i, j] * p[j]).
    return float(
        np.linalg.solve(np.diag(visits.clip(min=1)) - transitions, conversions)[
            state_index[None]
        ]
    )


def _valid_event_filter(time_col: str) -> str:
    return f"customer_id IS NOT NULL AND {time_col} IS NOT NULL AND {is_in('channel', CHANNELS)}"


def _to_micros(time_col: str) -> str:
    """Convert a TIMESTAMP_NTZ to microseconds since 0001-01-01, regardless of session time zone."""
    return f"(({time_col} - TIMESTAMP_NTZ'0001-01-01') DIV INTERVAL 1 MICROSECOND)"


def _build_timelines(
    events: DataFrame, log: EventLog, *extra_exprs: str
) -> tuple[DataFrame, OrderedGroups]:
    """Return a log's valid, deduplicated events and their per-customer ordering."""
    valid_df = events.filter(_valid_event_filter(log.time_column)).selectExpr(
        "customer_id",
        f"{log.time_column} AS event_time",
        f"{log.id_column} AS event_id",
        "channel",
        *extra_exprs,
    )
    deduped_df = materialize(valid_df.distinct(), "timelines")
    return deduped_df, OrderedGroups(
        deduped_df, ["customer_id"], ["event_time", "event_id"]
    )


def _touches_per_order(
    orders: DataFrame, contacts: DataFrame, lookback_hours: int
) -> DataFrame:
    """Return each order's total and per-channel touch counts, and its first and last channel.

    Each order adds two boundary rows to its customer's timeline, at the start and end of its
    lookback window. Its touch counts are the difference between the running counts at those rows.
    """
    channel_indices = range(_N_CHANNELS)
    # On timestamp ties, lookback starts sort before touches (kinds 0 and 1) and ends sort after.
    start_kind, end_kind = -1, 2
    touches_df = contacts.filter(_valid_event_filter("event_time")).selectExpr(
        "customer_id",
        f"{_to_micros('event_time')} AS instant",
        "int(is_session) AS kind",
        "event_id",
        f"{map_values('channel', dict(zip(SORTED_CHANNELS, channel_indices)))} AS channel_no",
    )
    order_micros = _to_micros("order_timestamp")
    boundary_exprs = (
        struct_expr(
            instant=f"{order_micros} - {int(lookback_hours) * 3_600_000_000}L",
            kind=str(start_kind),
        ),
        struct_expr(instant=order_micros, kind=str(end_kind)),
    )
    boundaries_df = orders.selectExpr(
        "customer_id",
        f"inline({array_expr(boundary_exprs)})",
        "order_id AS event_id",
        "order_value",
    )
    timeline_df = touches_df.distinct().unionByName(
        boundaries_df, allowMissingColumns=True
    )
    timeline_df = materialize(timeline_df, "timelines")

    # Encode time and channel in one integer so that `min` and `max` also break ties alphabetically.
    running_df = OrderedGroups(
        timeline_df, ["customer_id"], ["instant", "kind", "event_id"]
    ).scan(
        timeline_df,
        next_touch=after("min", f"instant * {_N_CHANNELS} + channel_no"),
        last_touch=before("max", f"instant * {_N_CHANNELS} - channel_no"),
        **{
            f"seen_{i}": before("sum", f"int(channel_no = {i})")
            for i in channel_indices
        },
    )
    per_order_df = aggregate(
        running_df.filter("channel_no IS NULL"),
        ["event_id"],
        "max(order_value) AS order_value",
        f"max(pmod(next_touch, {_N_CHANNELS})) FILTER (WHERE kind = {start_kind}) AS first_channel_no",
        f"max(pmod(-last_touch, {_N_CHANNELS})) FILTER (WHERE kind = {end_kind}) AS last_channel_no",
        *(
            f"sum(IF(kind = {end_kind}, seen_{i}, -seen_{i})) AS n_{i}"
            for i in channel_indices
        ),
    )
    return per_order_df.selectExpr(
        "*", f"{' + '.join(f'n_{i}' for i in channel_indices)} AS n_touches"
    )
