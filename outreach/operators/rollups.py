"""Pre-aggregation of events by customer, category and period, for reuse by overlapping windows.

Periods never cross a window boundary, so each rollup row is entirely inside or outside a window.
Rollup rows are narrow and never outnumber the events, and even the most active customer has few.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from outreach.functions.sql import aggregate, literal
from outreach.operators.feature_catalog import AggregateSpec
from outreach.sources.schemas import EventLog


def roll_up(
    events: DataFrame,
    log: EventLog,
    specs: Collection[AggregateSpec],
    time_ranges: Collection[tuple[datetime, datetime]],
) -> DataFrame:
    """Pre-aggregate each customer's events to the grain needed for `specs` over `time_ranges`.

    Each range is an inclusive (start, end) pair. Each output row has its latest event timestamp,
    `n_events`, and the partial sums and counts that `rolled_up_total` reads.
    """
    time_col = log.time_column
    starts, ends = (sorted(set(bounds)) for bounds in zip(*time_ranges))
    started_conditions = [f"{time_col} >= {literal(start)}" for start in starts]
    ended_conditions = [f"{time_col} > {literal(end)}" for end in ends]
    period_expr = " + ".join(
        f"int({condition})" for condition in (*started_conditions, *ended_conditions)
    )
    in_range_df = events.filter(
        f"{started_conditions[0]} AND NOT {ended_conditions[-1]}"
    ).selectExpr("*", f"{period_expr} AS period")

    filter_tokens = {
        token for spec in specs for token in re.findall(r"\w+", spec.where)
    }
    category_cols = [
        name
        for name in log.columns
        if name in filter_tokens or name == log.category_column
    ]
    agg_exprs = {time_col: f"max({time_col})", "n_events": "count(*)"}
    for spec in specs:
        if spec.function == "sum":
            agg_exprs[f"{spec.value}_sum"] = f"sum({spec.value})"
        if spec.function == "avg":
            agg_exprs[f"{spec.value}_double_sum"] = f"sum(double({spec.value}))"
            agg_exprs[f"{spec.value}_count"] = f"count({spec.value})"
    aliased_exprs = (f"{expr} AS {name}" for name, expr in agg_exprs.items())
    return aggregate(
        in_range_df, ["customer_id", "period", *category_cols], *aliased_exprs
    )


def rolled_up_total(total: AggregateSpec) -> str:
    """Build the SQL aggregate over rollup rows that is equivalent to `total` over raw events."""

    def build_sum_spec(column: str) -> AggregateSpec:
        return replace(total, function="sum", value=column)

    match total.function, total.value:
        case "count", "*":
            return f"coalesce({build_sum_spec('n_events')}, 0)"
        case "sum", value:
            return str(build_sum_spec(f"{value}_sum"))
        case "avg", value:
            return f"try_divide({build_sum_spec(f'{value}_double_sum')}, {build_sum_spec(f'{value}_count')})"
        case "min", "days_ago":
            return str(total)
    raise ValueError(f"{total} cannot be computed from rolled-up events")
