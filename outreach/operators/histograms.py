"""Equal-width histograms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.numeric import TOLERANCE, is_finite
from outreach.functions.sql import aggregate, array_expr, literal


def histogram(df: DataFrame, value_expr: str, num_bins: int) -> DataFrame:
    """Count values in `num_bins` equal-width bins between their minimum and maximum."""
    return grouped_histogram(df, value_expr, num_bins, {"all": "true"}).drop(
        "label_group"
    )


def grouped_histogram(
    df: DataFrame, value_expr: str, num_bins: int, groups: Mapping[str, str]
) -> DataFrame:
    """Compute a histogram for each non-empty group, over that group's range. Scans `df` twice.

    `groups` maps names to SQL predicates, which may overlap. Bins include their lower edge, and
    the last bin also includes its upper edge. A zero-width range is padded by 0.5 on each side.
    Empty bins are included in the output. The range spans the finite values, or is centered on 0
    if there are none; infinite values are counted in the first or last bin.
    """
    if num_bins < 1:
        raise ValueError(f"A histogram needs at least one bin, got {num_bins}")
    memberships = array_expr(
        f"IF({predicate}, {literal(name)}, NULL)" for name, predicate in groups.items()
    )
    values_df = df.selectExpr(
        f"explode({memberships}) AS label_group", f"double({value_expr}) AS value"
    )
    values_df = values_df.filter(
        "label_group IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)"
    )

    min_expr, max_expr = (
        f"coalesce({agg_func}(value) FILTER (WHERE {is_finite('value')}), 0)"
        for agg_func in ("min", "max")
    )
    padding = f"IF({max_expr} - {min_expr} <= {TOLERANCE}, 0.5D, 0D)"
    ranges_df = aggregate(
        values_df,
        ["label_group"],
        f"{min_expr} - {padding} AS low",
        f"{max_expr} + {padding} AS high",
    ).selectExpr("*", f"(high - low) / {num_bins} AS width")

    clamped_expr = "least(greatest(value, low), high)"
    bin_expr = f"int(least(floor(({clamped_expr} - low + {TOLERANCE}) / width), {num_bins - 1}))"
    # Safe to broadcast: `ranges_df` has at most one row per group.
    binned_df = values_df.join(F.broadcast(ranges_df), "label_group").selectExpr(
        "*", f"{bin_expr} AS bin_no"
    )
    counts_df = aggregate(
        aggregate(binned_df, [*ranges_df.columns, "bin_no"], "count(*) AS n"),
        ranges_df.columns,
        "map_from_entries(collect_list(struct(bin_no, n))) AS counts",
    )
    return counts_df.selectExpr(
        "*", f"explode(sequence(0, {num_bins - 1})) AS bin_no"
    ).selectExpr(
        "label_group",
        "bin_no",
        "low + bin_no * width AS lower_edge",
        f"IF(bin_no = {num_bins - 1}, high, low + (bin_no + 1) * width) AS upper_edge",
        "coalesce(try_element_at(counts, bin_no), 0) AS n",
    )
