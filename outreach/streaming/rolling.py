"""Recency and momentum over a rolling window of days ending on the latest event date.

Streaming state holds counts per customer, channel and day. Map-side aggregation keeps it small
even for a hot key such as a shared account. The watermark delay equals the window length, so a
day's state is evicted, and its late events are dropped, exactly when that day leaves the window.

The output table stores the metrics along with the daily counts (`days`) they are derived from.
While the window end is unchanged, a micro-batch upserts only its own customers. When the window
advances, every row's recency changes, so the table is overwritten without the expired days.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from outreach.functions.numeric import safe_divide
from outreach.functions.sql import aggregate, literal
from outreach.sources.keyed_table import KeyedTable

# Daily counts of touchpoints, touchpoints in the last second of the day, and sessions.
_COUNT_EXPRS = {
    "n_touchpoints": "count_if(NOT is_session)",
    "n_closing": "count_if(NOT is_session AND date(event_time + INTERVAL 1 SECOND) > day)",
    "n_sessions": "count_if(is_session)",
}


@dataclass(frozen=True)
class RollingWindow:
    """Maintains rolling metrics in `table`. The momentum period starts at 23:59:59 on its first day."""

    table: KeyedTable
    window_days: int
    momentum_days: int

    def __post_init__(self) -> None:
        if min(self._lengths) < 1:
            raise ValueError(
                "The window and the momentum period each need at least one day"
            )
        if self.table.facts().get("lengths", self._lengths) != self._lengths:
            raise ValueError(
                f"{self.table.path} was kept over other periods; use a new folder"
            )

    def daily_counts(self, contacts_df: DataFrame) -> DataFrame:
        """Aggregate a stream of contacts into running counts per key and day."""
        # Watermarks need a timestamp after 1970. Counting days from year 1 ensures that in any time zone.
        instant_expr = "timestamp_seconds(86400L * (1 + datediff(day, DATE'0001-01-01'))) AS instant"
        dated_df = contacts_df.selectExpr("*", "date(event_time) AS day").selectExpr(
            "*", instant_expr
        )
        watermarked_df = dated_df.withWatermark(
            "instant", f"{24 * self.window_days} hours"
        )
        count_exprs = (f"{expr} AS {name}" for name, expr in _COUNT_EXPRS.items())
        return aggregate(
            watermarked_df, [*self.table.key, "day", "instant"], *count_exprs
        ).drop("instant")

    def advance(self, updates_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of `daily_counts` into the table, advancing the window if needed."""
        stored_as_of = self.table.facts().get("as_of")
        previous_date = stored_as_of and date.fromisoformat(stored_as_of)
        latest_date = aggregate(updates_df, [], "max(day)").first()[0]
        if previous_date is None or (latest_date and latest_date > previous_date):
            daily_df = (
                _union_with_stored(updates_df, self.table.read())
                if previous_date
                else updates_df
            )
            metadata = {
                "as_of": latest_date and latest_date.isoformat(),
                "lengths": self._lengths,
            }
            self.table.replace(self._figures(daily_df, latest_date), batch_id, metadata)
        elif latest_date:
            daily_df = _union_with_stored(
                updates_df, self.table.read_groups(updates_df)
            )
            self.table.upsert(self._figures(daily_df, previous_date), batch_id)

    @property
    def _lengths(self) -> list[int]:
        return [self.window_days, self.momentum_days]

    def _figures(self, daily_df: DataFrame, as_of: date | None) -> DataFrame:
        key_cols = self.table.key
        as_of_expr = f"date({literal(as_of)})"
        with_age_df = daily_df.selectExpr(
            "*", f"bigint(datediff({as_of_expr}, day)) AS age"
        )
        # Each key has at most two rows per day in the window. Counts only increase, so deduplicating
        # with max keeps the latest values.
        in_window_df = with_age_df.filter(f"age < {self.window_days}").repartition(
            *key_cols
        )
        latest_df = aggregate(
            in_window_df,
            [*key_cols, "day", "age"],
            *(f"max({c}) AS {c}" for c in _COUNT_EXPRS),
        )
        cutoff_age = self.momentum_days - 1
        recent_expr = f"CASE WHEN age < {cutoff_age} THEN n_touchpoints WHEN age = {cutoff_age} THEN n_closing END"

        def build_recency_expr(count_col: str) -> str:
            return (
                f"coalesce(min(age) FILTER (WHERE {count_col} > 0), {self.window_days})"
            )

        return aggregate(
            latest_df,
            key_cols,
            f"{as_of_expr} AS as_of",
            "sum(n_touchpoints) AS tp_count",
            "sum(n_sessions) AS sess_count",
            f"{build_recency_expr('n_touchpoints')} AS tp_days",
            f"{build_recency_expr('n_sessions')} AS sess_days",
            f"{safe_divide(f'sum({recent_expr})', 'sum(n_touchpoints)')} AS momentum",
            f"collect_list(struct(day, {', '.join(_COUNT_EXPRS)})) AS days",
        )


def _union_with_stored(updates_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    return updates_df.unionByName(
        stored_df.selectExpr("*", "inline(days)").select(*updates_df.columns)
    )
