"""Profiling of the raw tables: volumes, trends, reach and data quality."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from outreach.functions.numeric import TOLERANCE
from outreach.functions.sql import (
    aggregate,
    array_expr,
    identifier,
    literal,
    is_in,
    create_literal_df,
)
from outreach.functions.text import format_month
from outreach.operators.joins import fill_missing_combinations
from outreach.operators.ranking import rank_globally
from outreach.periods import DateWindow, assign_to_windows
from outreach.sources.schemas import CUSTOMERS, EVENT_LOGS, EventLog, Table
from outreach.sources.storage import materialize
from outreach.vocabulary import CHANNELS

# 2^14 HyperLogLog registers give a standard error of 0.8% at 16 kB per sketch.
_SKETCH_BITS = 14


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus total length for strings."""
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        # Adding 0 normalizes -0.0 to 0.0, so both cast to the same string.
        string_array = array_expr(
            f"string({identifier(name)}{' + 0D' if dtype == 'double' else ''})"
            for name, dtype in df.dtypes
        )
        unpivoted_df = df.selectExpr(f"posexplode({string_array}) AS (position, value)")
        unpivoted_dfs.append(
            unpivoted_df.selectExpr(
                f"position + {len(column_metadata)} AS column_id", "value"
            )
        )
        for column_no, (name, dtype) in enumerate(df.dtypes, start=1):
            column_metadata.append(
                (len(column_metadata), table_name, name, column_no, dtype == "string")
            )

    counts_df = aggregate(
        reduce(DataFrame.union, unpivoted_dfs), ["column_id", "value"], "count(*) AS n"
    )
    stats_df = aggregate(
        counts_df,
        ["column_id"],
        "sum(n) AS n_rows",
        "sum(n) FILTER (WHERE value IS NULL) AS n_null",
        "count(value) AS n_distinct",
        "sum(n * length(value)) AS n_chars",
    )
    metadata_cols = ["table_name", "column_name", "column_no"]
    n_chars_expr = "IF(is_text, n_chars, NULL) AS n_chars"
    return (
        create_literal_df(
            counts_df.sparkSession,
            ["column_id", *metadata_cols, "is_text"],
            column_metadata,
        )
        .join(stats_df, "column_id", "left")
        .fillna(0)
        .selectExpr(*metadata_cols, "n_rows", "n_null", "n_distinct", n_chars_expr)
    )


def value_counts(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Return the row count, share and rank of each non-null value of a categorical column."""
    counts_df = aggregate(
        df.filter(f"{column} IS NOT NULL"), [column], f"count(*) AS {count_name}"
    )
    counts_df = materialize(counts_df, "counts")
    total = aggregate(counts_df, [], f"coalesce(sum({count_name}), 1)").first()[0]
    return rank_globally(
        counts_df.selectExpr("*", f"{count_name} / {total} AS share"),
        count_name,
        column,
    )


def channel_totals(touchpoints: DataFrame) -> DataFrame:
    """Return touchpoint count and attributed revenue per channel, with a rank for each metric."""
    totals_df = aggregate(
        touchpoints.filter("channel IS NOT NULL"),
        ["channel"],
        "count(*) AS n_touchpoints",
        "coalesce(sum(revenue_attributed), 0) AS revenue",
    )
    ranked_df = rank_globally(
        materialize(totals_df, "totals"), "n_touchpoints", "channel", "volume_rank"
    )
    return rank_globally(ranked_df, "rint(revenue * 100)", "channel", "revenue_rank")


def daily_activity(touchpoints: DataFrame) -> DataFrame:
    """Aggregate touchpoints, clicks and revenue by day and channel. Supports streaming input."""
    valid_df = touchpoints.filter(
        "touchpoint_timestamp IS NOT NULL AND channel IS NOT NULL"
    )
    return aggregate(
        valid_df.selectExpr("*", "date(touchpoint_timestamp) AS event_date"),
        ["event_date", "channel"],
        "count(*) AS n_touchpoints",
        "count_if(touchpoint_type = 'click') AS n_clicks",
        "coalesce(sum(revenue_attributed), 0) AS revenue",
    )


def monthly_trend(touchpoints: DataFrame) -> DataFrame:
    """Count touchpoints by observed month and channel, filling missing combinations with 0."""
    valid_df = touchpoints.filter(
        "touchpoint_timestamp IS NOT NULL AND channel IS NOT NULL"
    )
    months_df = valid_df.selectExpr(
        "trunc(date(touchpoint_timestamp), 'month') AS month", "channel"
    )
    counts_df = materialize(
        aggregate(months_df, ["month", "channel"], "count(*) AS n"), "counts"
    )
    months_literal = literal(aggregate(counts_df, [], "collect_set(month)").first()[0])
    series_df = aggregate(
        counts_df,
        ["channel"],
        "map_from_entries(collect_list(struct(month, n))) AS counts",
    )
    return series_df.selectExpr(
        "*", f"explode(CAST({months_literal} AS array<date>)) AS month"
    ).selectExpr(
        f"{format_month('month')} AS event_month",
        "channel",
        "coalesce(try_element_at(counts, month), 0) AS n_touchpoints",
    )


def session_quality(sessions: DataFrame) -> DataFrame:
    """Return mean session engagement and duration per channel, ranked by engagement."""
    means_df = aggregate(
        sessions.filter("channel IS NOT NULL"),
        ["channel"],
        "count(*) AS n_sessions",
        "avg(engagement_score) AS avg_engagement",
        "avg(session_duration_seconds) AS avg_duration",
    )
    return rank_globally(
        materialize(means_df, "means"), "avg_engagement", "channel", tolerance=TOLERANCE
    )


def approximate_reach(contacts: DataFrame) -> DataFrame:
    """Count events and approximate distinct customers by month and channel, with 'all' totals.

    Each event is added to one HyperLogLog sketch. Totals merge the sketches to avoid a rescan.
    """
    valid_filter = f"customer_id IS NOT NULL AND event_time IS NOT NULL AND {is_in('channel', CHANNELS)}"
    sketches_df = aggregate(
        contacts.filter(valid_filter).selectExpr(
            "*", "trunc(date(event_time), 'month') AS month"
        ),
        ["month", "channel"],
        "count(*) AS n",
        f"hll_sketch_agg(xxhash64(customer_id), {_SKETCH_BITS}) AS sketch",
    )
    with_totals_df = sketches_df.selectExpr(
        f"explode(array({format_month('month')}, 'all')) AS event_month",
        "channel",
        "n",
        "sketch",
    ).selectExpr(
        "event_month", "explode(array(channel, 'all')) AS channel", "n", "sketch"
    )
    group_cols = ["event_month", "channel"]
    grand_total_df = create_literal_df(
        contacts.sparkSession, [*group_cols, "n"], [("all", "all", 0)]
    )
    return aggregate(
        with_totals_df.unionByName(grand_total_df, allowMissingColumns=True),
        group_cols,
        "sum(n) AS n_events",
        "hll_sketch_estimate(hll_union_agg(sketch, true)) AS approx_customers",
    )


def audit_logs(
    read_table: Callable[[Table], DataFrame], logs: Sequence[EventLog] = EVENT_LOGS
) -> DataFrame:
    """Return data quality metrics for each event log.

    Counts the rows that features ignore or double-count, and the maximum rows per customer.
    """
    events_df = _union_logs(read_table, logs)
    id_counts_df = aggregate(
        events_df, ["table_name"], "count(DISTINCT event_id) AS n_ids"
    )
    per_customer_df = aggregate(
        events_df,
        ["table_name", "customer_id"],
        "count(*) AS n",
        "count_if(event_time IS NULL) AS n_null_time",
        "count_if(is_off_list) AS n_off_list",
    )
    known_customers_df = read_table(CUSTOMERS).selectExpr(
        "customer_id", "true AS is_known"
    )
    metric_exprs = {
        "n_null_time": "sum(n_null_time)",
        "n_null_customer": "sum(n) FILTER (WHERE customer_id IS NULL)",
        "n_unknown_customer": "sum(n) FILTER (WHERE customer_id IS NOT NULL AND is_known IS NULL)",
        "n_off_list": "sum(n_off_list)",
        "max_customer_rows": "max(n) FILTER (WHERE customer_id IS NOT NULL)",
    }
    metrics_df = aggregate(
        per_customer_df.join(known_customers_df, "customer_id", "left"),
        ["table_name"],
        "sum(n) AS n_rows",
        *(f"{expr} AS {name}" for name, expr in metric_exprs.items()),
    )
    report_df = metrics_df.join(id_counts_df, "table_name").selectExpr(
        "table_name", "n_rows", "n_rows - n_ids AS n_repeats", *metric_exprs
    )
    return fill_missing_combinations(
        report_df, {"table_name": [log.name for log in logs]}, report_df.columns[1:]
    )


def audit_windows(
    read_table: Callable[[Table], DataFrame],
    windows: Mapping[str, DateWindow],
    logs: Sequence[EventLog] = EVENT_LOGS,
) -> DataFrame:
    """Return row count, distinct customers, and first and last event time per log and window."""
    events_df = assign_to_windows(_union_logs(read_table, logs), "event_time", windows)
    dimensions = {
        "table_name": [log.name for log in logs],
        "window_name": list(windows),
    }
    metrics_df = aggregate(
        events_df.withColumnRenamed("split_name", "window_name"),
        list(dimensions),
        "count(*) AS n_rows",
        "count(DISTINCT customer_id) AS n_customers",
        "min(event_time) AS first_event",
        "max(event_time) AS last_event",
    )
    return fill_missing_combinations(metrics_df, dimensions, ["n_rows", "n_customers"])


def _union_logs(
    read_table: Callable[[Table], DataFrame], logs: Sequence[EventLog]
) -> DataFrame:
    projected_dfs = (
        read_table(log).selectExpr(
            f"{literal(log.name)} AS table_name",
            f"{log.id_column} AS event_id",
            "customer_id",
            f"{log.time_column} AS event_time",
            f"({is_in(log.category_column, log.categories)}) IS NOT TRUE AS is_off_list",
        )
        for log in logs
    )
    return reduce(DataFrame.union, projected_dfs)
