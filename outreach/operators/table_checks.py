"""Table statistics collected on write, and data quality checks for new exports.

A truncated export, or one with an all-null column, is still well formed. These problems can only
be detected by comparing it with the previous export.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from outreach.functions.numeric import TOLERANCE
from outreach.functions.sql import array_expr, identifier
from outreach.sources.schemas import Table
from outreach.sources.storage import write_table


class TableCheckError(ValueError):
    """Raised when tables in an export fail their data quality checks."""


@dataclass(frozen=True)
class TableStats:
    """A table's row count and per-column null counts."""

    n_rows: int
    n_null: Mapping[str, int]

    def null_share(self, column: str) -> float:
        return self.n_null[column] / max(self.n_rows, 1)


@dataclass(frozen=True)
class ShapeLimits:
    """The maximum fraction of rows lost, and the maximum increase in a column's null rate."""

    max_row_loss: float = 0.1
    max_null_rise: float = 0.2

    def __post_init__(self) -> None:
        if not (0 <= self.max_row_loss <= 1 and 0 <= self.max_null_rise <= 1):
            raise ValueError(f"Limits are shares from 0 to 1, got {self}")


def write_with_stats(df: DataFrame, path: str) -> TableStats:
    """Write `df` to `path` and return its stats, observed during the write to avoid a re-read."""
    null_counts = array_expr(
        f"count_if({identifier(name)} IS NULL)" for name in df.columns
    )
    observation = Observation()
    metric_exprs = F.expr("count(*) AS n_rows"), F.expr(f"{null_counts} AS n_null")
    write_table(df.observe(observation, *metric_exprs), path)
    metrics = observation.get
    return TableStats(metrics["n_rows"], dict(zip(df.columns, metrics["n_null"])))


def find_violations(
    table: Table,
    stats: TableStats,
    previous: TableStats | None,
    thresholds: ShapeLimits,
) -> Iterator[str]:
    """Yield a message for each failed check. A change exactly at its threshold passes."""
    if n_null_ids := stats.n_null[table.id_column]:
        yield f"{table.name} has no {table.id_column} in {n_null_ids} of its rows"
    if previous is None or not previous.n_rows:
        return
    if 1 - stats.n_rows / previous.n_rows > thresholds.max_row_loss + TOLERANCE:
        yield f"{table.name} shrank from {previous.n_rows} to {stats.n_rows} rows"
    for column in (name for name in stats.n_null if name in previous.n_null):
        previous_rate = previous.null_share(column)
        current_rate = stats.null_share(column)
        if current_rate - previous_rate > thresholds.max_null_rise + TOLERANCE:
            yield f"{table.name}.{column} went from {previous_rate:.0%} to {current_rate:.0%} null"
