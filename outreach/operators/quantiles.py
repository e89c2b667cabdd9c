"""Exact quantiles and quantile binning for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from outreach.functions.sql import aggregate, literal
from outreach.operators.joins import left_join_null_safe
from outreach.operators.ordered import OrderedGroups, before, group_aggregate
from outreach.sources.storage import materialize

MEDIAN = Fraction(1, 2)
QUARTILES = {"p25": Fraction(1, 4), "p50": MEDIAN, "p75": Fraction(3, 4)}


def exact_quantiles(
    df: DataFrame,
    value: str,
    quantiles: Mapping[str, Fraction],
    group_cols: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Return one row per group with non-null values, with a column for each of `quantiles`.

    Quantile p lies at position p * (n - 1) of the sorted values and is interpolated linearly.
    `weight` is the number of observations a row represents. Spark's `percentile` gives the same
    results but holds all of a group's distinct values in the memory of one task.
    """
    values_df = df.selectExpr(
        *group_cols, f"double({value}) AS value", f"{weight} AS weight"
    )
    values_df = values_df.filter("value IS NOT NULL")
    counts_df = materialize(
        aggregate(values_df, [*group_cols, "value"], "sum(weight) AS weight"), "values"
    )
    cumulative_df = OrderedGroups(counts_df, group_cols, ["value"]).scan(
        counts_df,
        n_lower=before("sum", "weight"),
        n_values=group_aggregate("sum", "weight"),
    )
    return aggregate(
        cumulative_df,
        group_cols,
        *(f"{_quantile_expression(p)} AS {name}" for name, p in quantiles.items()),
    )


def _quantile_expression(p: Fraction) -> str:
    # Scale positions by the denominator to keep them integers, so exact hits have no rounding error.
    position = f"({p.numerator} * (n_values - 1))"
    denominator = p.denominator
    lower = f"max(value) FILTER (WHERE n_lower * {denominator} <= {position})"
    upper = f"max(value) FILTER (WHERE (n_lower - 1) * {denominator} < {position})"
    fraction = f"(max({position} % {denominator}) / {denominator})"
    return f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"


def describe_column(df: DataFrame, value: str, group_cols: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of `value` per group."""
    moments_df = aggregate(
        df,
        group_cols,
        f"count({value}) AS n",
        f"avg({value}) AS mean_value",
        f"stddev_samp({value}) AS stddev_value",
        f"double(min({value})) AS min_value",
        f"double(max({value})) AS max_value",
    )
    stats_df = left_join_null_safe(
        moments_df, exact_quantiles(df, value, QUARTILES, group_cols), group_cols
    )
    stat_cols = [
        "n",
        "mean_value",
        "stddev_value",
        "min_value",
        *QUARTILES,
        "max_value",
    ]
    return stats_df.select(*group_cols, *stat_cols)


def quantile_edges(
    df: DataFrame, value: str, n_bins: int, weight: str = "1"
) -> list[float]:
    """Return the distinct edges of `n_bins` equal-frequency bins, from minimum to maximum."""
    quantiles = {f"edge_{i}": Fraction(i, n_bins) for i in range(n_bins + 1)}
    edges = exact_quantiles(df, value, quantiles, weight=weight).first()
    return sorted({edge for edge in edges if edge is not None})


def count_edges_below(value: str, edges: Sequence[float]) -> str:
    """Build SQL that counts the `edges` strictly below `value`. Equal values always share a bin."""
    return " + ".join(f"int({value} > {literal(edge)})" for edge in edges) or "0"
