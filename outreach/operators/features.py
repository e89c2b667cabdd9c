"""Build the feature table: one row per window and customer.

Each event log is filtered at the scan and reduced to one row per customer by a single aggregation.
Map-side combining reduces even the most active account to one row per task before the shuffle, and
the downstream joins reuse that shuffle's partitioning.

When many windows overlap, a scan task would hold one wide row per customer and window. In that
case, large logs are first rolled up into narrow rows, which are replicated per window only after
the last shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, time, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from outreach.functions.numeric import finite_or_zero
from outreach.functions.sql import aggregate, literal, is_in
from outreach.operators.feature_catalog import (
    DEFAULT_MINUTES_TO_OPEN,
    FEATURES,
    MOMENTUM_DAYS,
    AGGREGATES,
    Feature,
    AggregateSpec,
)
from outreach.operators.joins import KEY_HASH, with_key_hash
from outreach.operators.quantiles import MEDIAN, exact_quantiles
from outreach.operators.rollups import roll_up, rolled_up_total
from outreach.periods import (
    DateWindow,
    Windows,
    customer_key,
    explode_windows,
    assign_to_windows,
    map_windows,
    collect_per_split,
    per_window_expression,
    split_key,
)
from outreach.session import estimate_partitions, shuffle_partitions
from outreach.sources.schemas import (
    CUSTOMERS,
    EMAILS,
    EVENT_LOGS,
    SESSIONS,
    TOUCHPOINTS,
    EventLog,
    Table,
)
from outreach.sources.storage import materialize

_SHORTEST_MONTH_DAYS = 28
# A rollup shuffles each event twice, so it only pays off if the event falls in more than two windows.
_ROLL_UP_SHUFFLES = 2


@dataclass(frozen=True)
class ActivityAggregates:
    """Per-customer aggregates of the event logs, ready to join to any customer table."""

    windows: Windows
    names: Collection[str] | None
    # Each has the customer key and one struct column, keeping the joins narrow enough for codegen.
    totals: Sequence[DataFrame]
    usual_minutes: str
    # Partition count, set only if the aggregates are hash-partitioned by customer and not by window.
    partitions: int | None = None

    def features_for(self, customers: DataFrame) -> DataFrame:
        """Return the feature rows for `customers`."""
        if self.partitions:
            customers = _partition_by_customer(customers, self.partitions)
        df = explode_windows(customers, self.windows)
        key_cols = customer_key(df)
        df = with_key_hash(df, key_cols)
        # Each join copies all previously joined columns, so join the widest aggregates last.
        for agg_df in sorted(
            self.totals, key=lambda x: len(_packed_struct_field(x).dataType)
        ):
            # Aggregates grow with the customer base, so force a sort-merge join whatever the size estimate.
            df = df.join(
                with_key_hash(agg_df, key_cols).hint("merge"),
                [KEY_HASH, *key_cols],
                "left",
            )
        flatten_exprs = (
            f"{_packed_struct_field(agg_df).name}.*" for agg_df in self.totals
        )
        df = df.selectExpr(
            "*", *flatten_exprs, f"{self.usual_minutes} AS usual_minutes"
        )
        return apply_formulas(df, self.windows, self.names)

    def merged(self) -> ActivityAggregates:
        """Merge the aggregates into one DataFrame covering every customer found in any log."""
        key_cols = customer_key(self.totals[0])
        struct_cols = [_packed_struct_field(df).name for df in self.totals]
        hashed_dfs = (with_key_hash(df, key_cols) for df in self.totals)
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), hashed_dfs
        )
        merged_df = aggregate_per_customer(
            union_df, *(f"first({col}, true) AS {col}" for col in struct_cols)
        )
        packed_expr = (
            f"struct({', '.join(f'{col}.*' for col in struct_cols)}) AS activity"
        )
        return replace(
            self, totals=[merged_df.selectExpr(*key_cols, packed_expr)], partitions=None
        )


def aggregate_per_customer(df: DataFrame, *expressions: str) -> DataFrame:
    """Aggregate per window and customer, using the partitioning that `ActivityAggregates` joins on."""
    key_cols = customer_key(df)
    agg_df = aggregate(with_key_hash(df, key_cols), [KEY_HASH, *key_cols], *expressions)
    return agg_df.select(*agg_df.columns[1:], KEY_HASH)


def build_features(
    read_table: Callable[[Table], DataFrame],
    windows: Windows,
    feature_names: Collection[str] | None = None,
    momentum_days: int = MOMENTUM_DAYS,
) -> DataFrame:
    """Compute `feature_names` (all features by default) for each known customer and window.

    `read_table` loads the raw tables and is called only for those the features need. CRM fields
    are used as is, so pass a customer snapshot if later purchases must not leak into the features.
    """
    return summarize_activity(
        read_table, windows, feature_names, momentum_days
    ).features_for(read_table(CUSTOMERS))


def summarize_activity(
    read_table: Callable[[Table], DataFrame],
    windows: Windows,
    feature_names: Collection[str] | None = None,
    momentum_days: int = MOMENTUM_DAYS,
) -> ActivityAggregates:
    """Aggregate the event logs: the step of `build_features` that needs no customer table."""
    agg_dfs = []
    fallback_minutes_expr = literal(DEFAULT_MINUTES_TO_OPEN)
    logs = [log for log in EVENT_LOGS if _required_aggregates(log, feature_names)]
    event_dfs = [read_table(log) for log in logs]
    needs_median = "median_minutes" in _formula_inputs(feature_names)
    # A median cannot be computed from pre-aggregated events.
    num_partitions = None if needs_median else _roll_up_partitions(event_dfs, windows)
    use_rollup = num_partitions is not None
    for log, events in zip(logs, event_dfs):
        if use_rollup:
            intervals = _aggregation_intervals(log, windows.values(), momentum_days)
            events = roll_up(
                events,
                log,
                _required_aggregates(log, feature_names).values(),
                intervals,
            )
            events = _partition_by_customer(events, num_partitions)
        events = prepare_window_events(events, log, windows, momentum_days)
        packed_expr = f"struct({', '.join(aggregate_expressions(log, feature_names, use_rollup))}) AS {log.name}"
        agg_dfs.append(aggregate_per_customer(events, packed_expr))
        if log is EMAILS and needs_median:
            medians_df, fallback_minutes_expr = minutes_to_open(events)
            agg_dfs.append(medians_df)
    return ActivityAggregates(
        windows, feature_names, agg_dfs, fallback_minutes_expr, num_partitions
    )


def prepare_window_events(
    events: DataFrame,
    log: EventLog,
    windows: Windows,
    momentum_days: int = MOMENTUM_DAYS,
) -> DataFrame:
    """Assign events to windows and add the helper columns that the aggregates reference."""
    time_col = log.time_column
    last_day = per_window_expression(windows, lambda window: window.last_day)
    helper_exprs = [f"datediff({last_day}, date({time_col})) AS days_ago"]
    if log is SESSIONS:
        helper_exprs.append("channel AS sess_channel")
    if log is TOUCHPOINTS:
        window_start = per_window_expression(windows, lambda window: window.start)
        momentum_start = per_window_expression(
            windows, lambda window: _momentum_start(window, momentum_days)
        )
        helper_exprs.append(
            f"IF({time_col} >= {window_start}, channel, NULL) AS tp_channel"
        )
        helper_exprs.append(
            f"IF({time_col} >= {momentum_start}, channel, NULL) AS recent_channel"
        )
        windows = map_windows(
            windows, lambda window: _extend_for_momentum(window, momentum_days)
        )
    windowed_df = assign_to_windows(
        events.filter("customer_id IS NOT NULL"), time_col, windows
    )
    return windowed_df.selectExpr("*", *helper_exprs)


def prepare_month_events(
    events: DataFrame,
    log: EventLog,
    months: Collection[str] | None = None,
    momentum_days: int = MOMENTUM_DAYS,
) -> DataFrame:
    """Like `prepare_window_events`, for the given `months` (e.g. `2023-11`) or all months by default.

    The month is derived from the event timestamp, so the cost does not grow with the number of
    months. A touchpoint is replicated only for later months whose momentum period includes it.
    """
    _validate_momentum_days(momentum_days)
    time_col = log.time_column
    lookback_days = momentum_days if log is TOUCHPOINTS else 1
    events = events.filter(f"customer_id IS NOT NULL AND {time_col} IS NOT NULL")
    if months:
        first_month = DateWindow.parse(min(months))
        last_month = DateWindow.parse(max(months))
        scan_window = DateWindow(
            _extend_for_momentum(first_month, lookback_days).first_day,
            last_month.last_day,
        )
        events = events.filter(scan_window.holds(time_col))
    is_recent = f"datediff(month_end, date({time_col} + INTERVAL 1 SECOND)) < {lookback_days - 1}"
    helper_exprs = [f"datediff(month_end, date({time_col})) AS days_ago"]
    if log is SESSIONS:
        helper_exprs.append("channel AS sess_channel")
    if log is TOUCHPOINTS:
        helper_exprs.append("IF(months_later = 0, channel, NULL) AS tp_channel")
        helper_exprs.append(f"IF({is_recent}, channel, NULL) AS recent_channel")
    month_offsets = literal(
        list(range((lookback_days - 1) // _SHORTEST_MONTH_DAYS + 1))
    )
    monthly_df = (
        events.selectExpr("*", f"explode({month_offsets}) AS months_later")
        .selectExpr(
            "*", f"last_day(add_months(date({time_col}), months_later)) AS month_end"
        )
        .filter(f"months_later = 0 OR {is_recent}")
        .selectExpr(
            "left(string(month_end), 7) AS split_name", *events.columns, *helper_exprs
        )
    )
    return (
        monthly_df if months is None else monthly_df.filter(is_in("split_name", months))
    )


def aggregate_expressions(
    log: EventLog,
    feature_names: Collection[str] | None = None,
    use_rollup: bool = False,
) -> list[str]:
    """Return the SQL aggregates that `feature_names` need over `prepare_window_events` of `log`."""
    to_sql = rolled_up_total if use_rollup else str
    return [
        f"{to_sql(spec)} AS {name}"
        for name, spec in _required_aggregates(log, feature_names).items()
    ]


def apply_formulas(
    agg_df: DataFrame, windows: Windows, feature_names: Collection[str] | None = None
) -> DataFrame:
    """Compute the features in `feature_names` from per-customer aggregates."""
    inputs_df = agg_df.selectExpr(
        "*",
        f"{per_window_expression(windows, lambda window: window.last_day)} AS last_day",
        f"{per_window_expression(windows, lambda window: window.days)} AS window_days",
    )
    feature_exprs = (
        f"{_feature_expression(feature)} AS {feature.name}"
        for feature in _select_features(feature_names)
    )
    return inputs_df.selectExpr(*customer_key(agg_df), *feature_exprs)


def minutes_to_open(emails: DataFrame, weight_expr: str = "1") -> tuple[DataFrame, str]:
    """Return each customer's median time to open, and a SQL expression for the median of medians."""
    key_cols = customer_key(emails)
    quantiles = {"median_minutes": MEDIAN}
    hashed_df = with_key_hash(emails, key_cols)
    medians_df = exact_quantiles(
        hashed_df, "time_to_open_minutes", quantiles, [KEY_HASH, *key_cols], weight_expr
    )
    medians_df = materialize(medians_df.drop(KEY_HASH), "minutes_to_open")
    fallback_df = exact_quantiles(
        medians_df, "median_minutes", {"minutes": MEDIAN}, split_key(emails)
    )
    packed_df = medians_df.selectExpr(
        *key_cols, "struct(median_minutes) AS minutes_to_open"
    )
    return (
        packed_df,
        f"coalesce({collect_per_split(fallback_df, 'minutes')}, {literal(DEFAULT_MINUTES_TO_OPEN)})",
    )


def default_feature_values(
    spark: SparkSession, log: EventLog, window: DateWindow
) -> dict:
    """Return the values of the features derived from `log` for a customer with no events in it."""
    agg_names = AGGREGATES[log.name].keys()
    feature_names = [
        feature.name
        for feature in FEATURES
        if agg_names & _formula_inputs([feature.name])
    ]
    null_exprs = (
        f"double(NULL) AS {name}"
        for name in (*agg_names, "median_minutes", "usual_minutes")
    )
    placeholder_df = spark.sql(f"SELECT '' AS customer_id, {', '.join(null_exprs)}")
    return (
        apply_formulas(placeholder_df, window, feature_names)
        .drop("customer_id")
        .first()
        .asDict()
    )


def _partition_by_customer(df: DataFrame, num_partitions: int) -> DataFrame:
    """Partition by customer ID hash. Unlike with `repartition`, joins on a longer key can reuse it."""
    return with_key_hash(df, ["customer_id"]).repartitionById(num_partitions, KEY_HASH)


def _roll_up_partitions(event_dfs: Sequence[DataFrame], windows: Windows) -> int | None:
    """Return the partition count for aggregating rolled-up events, or None if a rollup won't help."""
    if not event_dfs or _max_window_overlap(windows) <= _ROLL_UP_SHUFFLES:
        return None
    spark = event_dfs[0].sparkSession
    estimated_partitions = estimate_partitions(event_dfs, copies=len(windows))
    if estimated_partitions <= spark.sparkContext.defaultParallelism:
        # The data per core is small even after replicating the events for every window.
        return None
    return min(estimated_partitions, shuffle_partitions(spark) * len(windows))


def _max_window_overlap(windows: Windows) -> int:
    """Return the maximum number of windows that contain the same day."""
    if isinstance(windows, DateWindow):
        return 1
    all_windows = windows.values()
    overlap_counts = (
        sum(w.first_day <= window.first_day <= w.last_day for w in all_windows)
        for window in all_windows
    )
    return max(overlap_counts, default=0)


def _aggregation_intervals(
    log: EventLog, windows: Collection[DateWindow], momentum_days: int
) -> list[tuple[datetime, datetime]]:
    """Return the inclusive start and end of every interval over which `log` is aggregated."""
    intervals = [(window.start, window.end) for window in windows]
    if log is TOUCHPOINTS:
        intervals += [
            (_momentum_start(window, momentum_days), window.end) for window in windows
        ]
    return intervals


def _required_aggregates(
    log: EventLog, feature_names: Collection[str] | None
) -> dict[str, AggregateSpec]:
    inputs = _formula_inputs(feature_names)
    return {name: spec for name, spec in AGGREGATES[log.name].items() if name in inputs}


def _packed_struct_field(agg_df: DataFrame) -> StructField:
    return agg_df.drop(KEY_HASH).schema[-1]


def _feature_expression(feature: Feature) -> str:
    if feature.dtype == "bigint":
        return f"bigint(coalesce({feature.formula}, 0))"
    return (
        finite_or_zero(feature.formula)
        if feature.dtype == "double"
        else feature.formula
    )


def _select_features(feature_names: Collection[str] | None) -> Sequence[Feature]:
    if feature_names is None:
        return FEATURES
    unknown = set(feature_names) - {feature.name for feature in FEATURES}
    if unknown:
        raise ValueError(f"Unknown features: {sorted(unknown)}")
    return [feature for feature in FEATURES if feature.name in feature_names]


def _formula_inputs(feature_names: Collection[str] | None) -> set[str]:
    return {
        token
        for feature in _select_features(feature_names)
        for token in re.findall(r"\w+", feature.formula)
    }


def _validate_momentum_days(days: int) -> None:
    if days < 1:
        raise ValueError(f"Momentum needs at least one day, got {days}")


def _momentum_start(window: DateWindow, days: int) -> datetime:
    """Return the start of the window's trailing momentum period: 23:59:59 on the period's first day."""
    _validate_momentum_days(days)
    return datetime.combine(window.last_day - timedelta(days - 1), time(23, 59, 59))


def _extend_for_momentum(window: DateWindow, days: int) -> DateWindow:
    """Extend `window` backwards, if needed, to cover the full momentum period."""
    return DateWindow(
        min(window.first_day, _momentum_start(window, days).date()), window.last_day
    )
