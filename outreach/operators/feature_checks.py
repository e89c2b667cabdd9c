"""Describe, prune and validate a feature table with any schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from outreach.functions.numeric import is_finite, nan_to_null
from outreach.functions.sql import (
    aggregate,
    array_expr,
    identifier,
    literal,
    is_in,
    create_literal_df,
    struct_expr,
)
from outreach.functions.text import matches_regex
from outreach.operators.joins import fill_missing_combinations
from outreach.operators.labels import LABEL_COLUMNS
from outreach.periods import Windows, per_window_expression, split_key
from outreach.vocabulary import CATEGORICAL_FEATURES

# IDs and columns known only after the label window. Excluded from model inputs to avoid leakage.
NOT_FEATURES = {
    "split_name",
    "customer_id",
    *LABEL_COLUMNS,
    "runner_up_channel",
    "runner_up_score",
    "margin",
    "label_index",
    "weight",
    "fold_no",
}

# Name prefixes of the feature groups whose columns the checks count.
_PREFIXES = ("tp", "sess", "email", "social", "content", "recency", "trend")
_RECENCY_SLACK_DAYS = 2
_GLANCE_ROWS = 1_000
# Per-column statistics used by the quality checks. NaN is converted to null beforehand.
_FIGURES = {
    "n_rows": "count(*)",
    "n_missing": "count(*) - count({0})",
    "n_infinite": f"count_if(NOT {is_finite('{0}')})",
    "min_value": f"min(IF({is_finite('{0}')}, {{0}}, NULL))",
    "max_value": f"max(IF({is_finite('{0}')}, {{0}}, NULL))",
}


class FeatureCheckError(ValueError):
    """Raised when a feature table fails its quality checks."""


def numeric_features(features: DataFrame) -> list[str]:
    return [
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in NOT_FEATURES
        and field.name not in CATEGORICAL_FEATURES
    ]


def categorical_features(features: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in features.dtypes
        if name in CATEGORICAL_FEATURES
        or (dtype in ("string", "boolean") and name not in NOT_FEATURES)
    ]


def column_stats(
    features: DataFrame, names: Sequence[str], by: Sequence[str], *figures: str
) -> DataFrame:
    """Apply the aggregate expressions `figures`, written over `value`, to each column in `names`.

    Returns one row per group and `feature_name`, using a single scan and one narrow aggregation.
    NaN values and non-numeric columns are treated as null.
    """
    numeric_cols = set(numeric_features(features))
    values_expr = array_expr(
        f"double({identifier(name) if name in numeric_cols else 'NULL'})"
        for name in names
    )
    # With plain `posexplode`, Catalyst infers a filter on the whole array, and the derived
    # constraints double with every column. `posexplode_outer` avoids that filter and gives the same
    # result for a non-empty array.
    melted = (
        features.selectExpr(*by, f"CAST({values_expr} AS array<double>) AS cells")
        .selectExpr(*by, "posexplode_outer(cells) AS (feature_no, cell)")
        .selectExpr(*by, "feature_no", f"{nan_to_null('cell')} AS value")
    )
    stats = aggregate(melted, [*by, "feature_no"], *figures)
    name_expr = f"string(get({literal(list(names))}, feature_no)) AS feature_name"
    return stats.selectExpr(*by, name_expr, *stats.columns[len(by) + 1 :])


def write_with_column_stats(
    features: DataFrame, write: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Write one window's features; return the written table and stats for `check_column_stats`.

    An `Observation` collects the statistics during the write, so the table is not scanned again.
    """

    def build_stats_struct(name: str, value_expr: str) -> str:
        stat_exprs = {
            stat: template.format(value_expr) for stat, template in _FIGURES.items()
        }
        return struct_expr(feature_name=literal(name), **stat_exprs)

    numeric_cols = numeric_features(features)
    observation = Observation()
    stats_expr = array_expr(
        build_stats_struct(
            name,
            nan_to_null(
                f"double({identifier(name) if name in numeric_cols else 'NULL'})"
            ),
        )
        for name in ("customer_id", *numeric_cols)
    )
    written_df = write(
        features.observe(observation, F.expr(f"{stats_expr} AS columns"))
    )
    stats_rows = observation.get["columns"]
    return written_df, create_literal_df(
        features.sparkSession, ["feature_name", *_FIGURES], stats_rows
    )


def describe_features(features: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Return each feature's type, range and `is_kept` flag, which is false for numeric constants.

    Pass the `stats` from `write_with_column_stats` to avoid scanning the table.
    """
    dtypes = {
        name: dtype for name, dtype in features.dtypes if name not in NOT_FEATURES
    }
    split_cols = split_key(features)
    if stats is None:
        range_exprs = "min(value) AS min_value", "max(value) AS max_value"
        ranges = column_stats(features, list(dtypes), split_cols, *range_exprs)
    else:
        ranges = fill_missing_combinations(
            stats, {"feature_name": list(dtypes)}, ["n_rows"]
        )
    is_categorical = is_in("feature_name", CATEGORICAL_FEATURES)
    dtype_map = (
        f"map_from_arrays({literal(list(dtypes))}, {literal(list(dtypes.values()))})"
    )
    return ranges.selectExpr(
        *split_cols,
        "feature_name",
        f"{dtype_map}[feature_name] AS dtype",
        f"{is_categorical} AS is_categorical",
        "min_value",
        "max_value",
        f"{is_categorical} OR coalesce(min_value < max_value, false) AS is_kept",
    )


def varying_features(features: DataFrame) -> list[str]:
    """Return the names of the non-constant numeric features, in column order.

    A small sample is enough to confirm most features. Only the rest need a full scan.
    """

    def find_non_constant(df: DataFrame, names: Sequence[str]) -> set[str]:
        stats = column_stats(df, names, [], "min(value) < max(value) AS varies")
        return {name for name, varies in stats.collect() if varies}

    names = numeric_features(features)
    non_constant = find_non_constant(features.limit(_GLANCE_ROWS), names)
    if remaining := [name for name in names if name not in non_constant]:
        non_constant |= find_non_constant(features, remaining)
    return [name for name in names if name in non_constant]


def drop_constant_columns(features: DataFrame) -> DataFrame:
    """Drop numeric features that are constant across all customers."""
    return features.drop(
        *set(numeric_features(features)) - set(varying_features(features))
    )


def compute_quality_checks(
    features: DataFrame, n_customers: int, windows: Windows
) -> DataFrame:
    """One row per window and check, measured as if constant columns had been dropped.

    A window of which the table has no row at all is listed too, and fails its row count.
    """
    split_cols = split_key(features)
    names = ["customer_id", *numeric_features(features)]
    stat_exprs = (
        f"{template.format('value')} AS {name}" for name, template in _FIGURES.items()
    )
    stats = column_stats(features, names, split_cols, *stat_exprs)
    if split_cols:
        expected_splits = create_literal_df(
            features.sparkSession, split_cols, zip(windows)
        )
        stats = stats.unionByName(expected_splits, allowMissingColumns=True)
    return check_column_stats(stats, n_customers, windows)


def check_column_stats(
    stats: DataFrame, n_customers: int, windows: Windows
) -> DataFrame:
    """Build the `compute_quality_checks` result from stats of the numeric and ID columns."""
    split_cols = split_key(stats)
    is_constant = "n_missing + n_infinite = 0 AND min_value <=> max_value"
    is_retained = f"feature_name != 'customer_id' AND NOT ({is_constant})"

    def observed_expr(agg_expr: str, condition: str = "true") -> str:
        # `ceil` rounds up and saturates at the max bigint, so threshold checks are unaffected.
        return f"coalesce(ceil({agg_expr} FILTER (WHERE {is_retained} AND {condition})), 0)"

    def build_check(name: str, metric: str, comparison: str) -> str:
        return struct_expr(
            check_name=literal(name), observed=metric, passed=f"{metric} {comparison}"
        )

    is_recency = matches_regex("feature_name", "recency_.+_(tp|sess)_days")
    max_recency = per_window_expression(
        windows, lambda window: window.days + _RECENCY_SLACK_DAYS
    )
    checks = [
        build_check("row_count", "coalesce(max(n_rows), 0)", f"= {n_customers}"),
        build_check("missing_values", observed_expr("sum(n_missing)"), "= 0"),
        build_check("infinite_values", observed_expr("sum(n_infinite)"), "= 0"),
        build_check(
            "max_channel_recency",
            observed_expr("max(max_value)", is_recency),
            f"<= {max_recency}",
        ),
        *(
            build_check(
                f"columns_{p}",
                observed_expr("count(*)", f"startswith(feature_name, '{p}_')"),
                ">= 0",
            )
            for p in _PREFIXES
        ),
    ]
    results = aggregate(stats, split_cols, f"{array_expr(checks)} AS checks")
    return results.selectExpr(*split_cols, "inline(checks)")


def require_checks_passed(checks: DataFrame) -> None:
    """Raise `FeatureCheckError` listing any failed checks from `compute_quality_checks`."""
    name_expr = f"concat_ws(' ', {', '.join([*split_key(checks), 'check_name'])})"
    failed = (
        checks.filter("passed IS NOT TRUE").selectExpr(name_expr, "observed").collect()
    )
    if failed:
        details = ", ".join(
            f"{check} (observed {value})" for check, value in sorted(failed)
        )
        raise FeatureCheckError(f"Feature checks failed: {details}")
