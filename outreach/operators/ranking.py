"""Deterministic rankings that are robust to floating-point rounding error."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from outreach.functions.numeric import TOLERANCE
from outreach.functions.sql import array_expr, literal
from outreach.operators.ordered import OrderedGroups, before, add_row_numbers
from outreach.sources.storage import materialize


def rank_rows(
    df: DataFrame,
    value: str,
    tiebreaker: str,
    group_cols: Sequence[str] = (),
    name: str = "rank_no",
) -> DataFrame:
    """Rank the rows of each group by descending `value`, starting at 1 and with nulls last.

    Values within `TOLERANCE` are tied and ordered by `tiebreaker`. Each group runs in one task, so
    use this for data already aggregated by channel or feature; see `rank_globally` for larger data.
    """
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    over_clause = (
        f"OVER ({partition_clause} ORDER BY {value} DESC NULLS LAST, {tiebreaker})"
    )
    is_tied = f"higher_value <=> {value} OR higher_value - {value} <= {TOLERANCE}"
    return (
        df.selectExpr("*", f"lag({value}) {over_clause} AS higher_value")
        .selectExpr("*", f"sum(IF({is_tied}, 0, 1)) {over_clause} AS tier")
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_clause} ORDER BY tier, {tiebreaker}) AS {name}",
        )
        .drop("higher_value", "tier")
    )


def rank_globally(
    df: DataFrame,
    value: str,
    tiebreaker: str,
    name: str = "rank_no",
    tolerance: float = 0.0,
) -> DataFrame:
    """Like `rank_rows`, for one group of any size. Materialize `df` first; it is read repeatedly."""
    keyed_df = df.selectExpr(
        "*", f"({value}) IS NULL AS is_missing", f"-({value}) AS negated"
    )
    order = ["is_missing", "negated", tiebreaker]
    if tolerance:
        ordered_groups = OrderedGroups(keyed_df, [], order)
        keyed_df = ordered_groups.scan(keyed_df, higher=before("max", "negated"))
        keyed_df = keyed_df.selectExpr(
            "*", f"IF(negated - higher > {tolerance}, 1, 0) AS step"
        )
        keyed_df = ordered_groups.scan(keyed_df, steps=before("sum", "step"))
        keyed_df = materialize(
            keyed_df.selectExpr("*", "steps + step AS tier"), "tiers"
        )
        order = ["is_missing", "tier", tiebreaker]
    return add_row_numbers(keyed_df, [], order).selectExpr(
        *df.columns, f"int(row_no) AS {name}"
    )


def top_rows(df: DataFrame, value: str, tiebreaker: str, n: int) -> DataFrame:
    """Return the top `n` rows by `value`, with `rank_no` first. Only exactly equal values tie."""
    rank_expr = (
        f"row_number() OVER (ORDER BY {value} DESC NULLS LAST, {tiebreaker}) AS rank_no"
    )
    return df.selectExpr(rank_expr, "*").filter(f"rank_no <= {int(n)}")


def rank_columns(
    df: DataFrame, scores: Mapping[str, str], places: int, tolerance: float = 0.0
) -> DataFrame:
    """Rank the keys of `scores` by their score columns within each row, without a shuffle.

    Adds `rank_1` to `rank_<places>`, `best_score` and `second_score`. Scores within `tolerance`
    are tied and keep their order in `scores`.
    """
    score_cols, n = list(scores.values()), len(scores)

    def build_sort_key(index: int) -> str:
        """Encode the number of higher-ranked columns, with `index` as the last base-n digit."""
        preceding_terms = (
            f"int({other} - {score_cols[index]} >= -{tolerance}D)"
            for other in score_cols[:index]
        )
        following_terms = (
            f"int({other} - {score_cols[index]} > {tolerance}D)"
            for other in score_cols[index + 1 :]
        )
        return f"({' + '.join([*preceding_terms, *following_terms])}) * {n} + {index}"

    with_arrays_df = df.selectExpr(
        "*",
        f"sort_array({array_expr(map(build_sort_key, range(n)))}) AS sort_codes",
        f"sort_array({array_expr(score_cols)}) AS sorted_scores",
    )
    names_literal = literal(list(scores))
    return with_arrays_df.selectExpr(
        "*",
        *(
            f"{names_literal}[sort_codes[{i}] % {n}] AS rank_{i + 1}"
            for i in range(places)
        ),
        f"sorted_scores[{n - 1}] AS best_score",
        f"sorted_scores[{n - 2}] AS second_score",
    ).drop("sort_codes", "sorted_scores")
