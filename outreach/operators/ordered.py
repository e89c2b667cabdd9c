"""Skew-tolerant running aggregates over ordered groups.

A window function sends an entire group to a single task. This module samples the data to find
oversized groups and range-partitions each into consecutive slices. The window runs per slice, and
each row's result is then merged with the totals of the other slices in its group. Sampling affects
only the partitioning, never the result. Without oversized groups, this is a plain window function.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.sql import aggregate
from outreach.operators.joins import left_join_null_safe
from outreach.session import shuffle_partitions
from outreach.sources.storage import materialize

# Session config key: groups of up to roughly this many rows are never split.
MIN_SLICE_ROWS_SETTING = "spark.outreach.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 25_000

# These limit the size of the sample and of the broadcast boundary and slice-total tables.
_MAX_SLICES = 16_384
_SLICES_PER_PARTITION = 16
_SAMPLES_PER_SLICE = 16
# Branching factor of the boundary search tree that assigns rows to slices.
_FAN_OUT = 16


@dataclass(frozen=True)
class RunningAggregate:
    """The `sum`, `max` or `min` of `value` over a window frame. The sum of an empty frame is 0."""

    function: str
    value: str
    direction: str | None

    def over(self, value: str, group_cols: Sequence[str], order: Sequence[str]) -> str:
        clauses = [f"PARTITION BY {', '.join(group_cols)}"] if group_cols else []
        if self.direction:
            clauses.append(
                "ORDER BY " + ", ".join(f"{key} {self.direction}" for key in order)
            )
            clauses.append("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")
        return f"{self.function}({value}) OVER ({' '.join(clauses)})"

    def merge(self, within_slice: str, across_slices: str) -> str:
        """Combine the within-slice and cross-slice aggregates. Null represents an empty frame."""
        if self.direction is None:
            # The cross-slice aggregate, when present, already includes the row's own slice.
            within_slice = f"coalesce({across_slices}, {within_slice})"
            across_slices = "NULL"
        if self.function == "sum":
            return f"coalesce({within_slice}, 0) + coalesce({across_slices}, 0)"
        return f"{'greatest' if self.function == 'max' else 'least'}({within_slice}, {across_slices})"


def before(function: str, value: str) -> RunningAggregate:
    """Aggregate the preceding rows of the group."""
    return RunningAggregate(function, value, "ASC")


def after(function: str, value: str) -> RunningAggregate:
    """Aggregate the following rows of the group."""
    return RunningAggregate(function, value, "DESC")


def group_aggregate(function: str, value: str) -> RunningAggregate:
    """Aggregate all rows of the group."""
    return RunningAggregate(function, value, None)


class OrderedGroups:
    """Rows grouped by `group_cols` and sorted in ascending order by the `order` columns.

    `reference_df` is counted and sampled eagerly. Its key distribution only needs to approximate
    that of the data scanned later, so pass the cheapest table with the same keys, such as an event
    log before deduplication.
    """

    def __init__(
        self, reference_df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
    ) -> None:
        self.by = list(group_cols)
        self.order = list(order)
        self._group_hash = f"xxhash64({', '.join(['0', *group_cols])})"
        self._sort_key = f"struct({', '.join(order)})"
        keys_df = reference_df.selectExpr(
            f"{self._group_hash} AS group_hash", f"{self._sort_key} AS cut"
        )
        self._cuts, self._most_cuts = _sample_slice_boundaries(keys_df)

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregate columns. `order` must uniquely identify each row in a group."""
        return self.scan_sliced(self.assign(df), df, **aggregates)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `slice_no`, which is non-decreasing in each group's sort order."""
        sliced_df = self._hashed(df).selectExpr("*", "0 AS slice_no")
        strides = (
            _FAN_OUT**level for level in reversed(range(self._most_cuts.bit_length()))
        )
        for stride in (stride for stride in strides if stride <= self._most_cuts):
            node_offset = f"cut_no % {stride * _FAN_OUT}"
            level_df = self._cuts.filter(f"cut_no % {stride} = 0 AND {node_offset} > 0")
            level_df = level_df.selectExpr("*", f"cut_no - {node_offset} AS slice_no")
            node_keys = ["group_hash", "slice_no"]
            nodes_df = aggregate(
                level_df, node_keys, "sort_array(collect_list(cut)) AS borders"
            )
            next_slice_no = F.expr(
                f"slice_no + {stride} * {self._borders_passed(0, _FAN_OUT)}"
            )
            sliced_df = sliced_df.join(F.broadcast(nodes_df), node_keys, "left")
            sliced_df = sliced_df.withColumn("slice_no", next_slice_no).drop("borders")
        return sliced_df.select(*df.columns, "slice_no")

    def spread(self, parent_df: DataFrame) -> DataFrame:
        """Replicate a one-row-per-group table across slices, so it can be joined without skew."""
        if not self._most_cuts:
            return parent_df.selectExpr("*", "0 AS slice_no")
        with_counts_df = self._hashed(parent_df).join(
            self._large_groups(), "group_hash", "left"
        )
        slice_no_expr = "explode(sequence(0, coalesce(n_cuts, 0))) AS slice_no"
        return with_counts_df.selectExpr(*parent_df.columns, slice_no_expr)

    def scan_sliced(
        self, sliced_df: DataFrame, df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Like `scan`, where `sliced_df` is the result of `assign(df)` joined to another table."""
        partition_cols = [*self.by, "slice_no"] if self._most_cuts else self.by
        window_exprs = (
            f"{agg.over(agg.value, partition_cols, self.order)} AS inside_{name}"
            for name, agg in aggregates.items()
        )
        windowed_df = sliced_df.selectExpr("*", *window_exprs)
        if self._most_cuts:
            cross_slice_df = F.broadcast(self._carried(df, aggregates))
            windowed_df = left_join_null_safe(
                windowed_df, cross_slice_df, partition_cols
            )
        merged_exprs = (
            agg.merge(
                f"inside_{name}", f"carried_{name}" if self._most_cuts else "NULL"
            )
            + f" AS {name}"
            for name, agg in aggregates.items()
        )
        return windowed_df.selectExpr(
            *(name for name in sliced_df.columns if name != "slice_no"), *merged_exprs
        )

    def _carried(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per slice of each oversized group, with aggregates over slice totals."""
        large_groups_df = self._hashed(df).join(
            self._large_groups(), "group_hash", "left_semi"
        )
        slice_totals_df = aggregate(
            self.assign(large_groups_df.drop("group_hash")),
            [*self.by, "slice_no"],
            *(
                f"{agg.function}({agg.value}) AS total_{name}"
                for name, agg in aggregates.items()
            ),
        )
        cross_slice_exprs = (
            f"{agg.over(f'total_{name}', self.by, ['slice_no'])} AS carried_{name}"
            for name, agg in aggregates.items()
        )
        return slice_totals_df.selectExpr(*self.by, "slice_no", *cross_slice_exprs)

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{self._group_hash} AS group_hash")

    def _large_groups(self) -> DataFrame:
        return F.broadcast(
            aggregate(self._cuts, ["group_hash"], "max(cut_no) AS n_cuts")
        )

    def _borders_passed(self, low: int, high: int) -> str:
        """Build a SQL binary search that counts the `borders` at or below the row's sort key."""
        if high - low == 1:
            return str(low)
        mid = (low + high) // 2
        upper_half = self._borders_passed(mid, high)
        lower_half = self._borders_passed(low, mid)
        return f"IF(get(borders, {mid - 1}) <= {self._sort_key}, {upper_half}, {lower_half})"


def _sample_slice_boundaries(keys_df: DataFrame) -> tuple[DataFrame | None, int]:
    """Sample boundary keys that split oversized groups into slices of roughly equal size.

    Returns the boundaries and the maximum number of boundaries in any group.
    """
    spark = keys_df.sparkSession
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))
    n_rows = keys_df.count()
    if n_rows <= min_rows:
        return None, 0
    n_slices = min(_MAX_SLICES, shuffle_partitions(spark) * _SLICES_PER_PARTITION)
    rows_per_slice = max(min_rows, n_rows / n_slices)
    stride = min(_SAMPLES_PER_SLICE, int(rows_per_slice))
    boundaries_df = (
        keys_df.sample(fraction=stride / rows_per_slice, seed=0)
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY group_hash ORDER BY cut) - 1 AS place"
        )
        .filter(f"place > 0 AND place % {stride} = 0")
        .selectExpr("group_hash", "cut", f"int(place DIV {stride}) AS cut_no")
    )
    boundaries_df = materialize(boundaries_df, "cuts")
    return (
        boundaries_df,
        aggregate(boundaries_df, [], "coalesce(max(cut_no), 0)").first()[0],
    )


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `row_no`, the 1-based row number within each group, and `group_size`."""
    groups = OrderedGroups(df, group_cols, order)
    counted_df = groups.scan(
        df, earlier=before("sum", "1"), group_size=group_aggregate("sum", "1")
    )
    return counted_df.selectExpr(*df.columns, "earlier + 1 AS row_no", "group_size")
