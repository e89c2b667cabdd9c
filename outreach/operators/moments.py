"""Moments and correlations of many columns, computed from one feature vector per row.

Each task maintains a running summary or Gramian matrix, so a row costs one update regardless of
its width and only the summaries are shuffled. Missing and infinite values are treated as 0.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from itertools import product

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.functions.numeric import finite_or_zero
from outreach.functions.sql import array_expr, identifier, literal

# Maps column aliases to the Summarizer metrics that return one value per feature.
_METRICS = {
    "mean": "mean",
    "spread": "variance",
    "n_other": "numNonZeros",
    "lowest": "min",
    "highest": "max",
}


def column_moments(
    df: DataFrame, feature_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Return summary statistics with one row per group and `feature_name` in `feature_cols`.

    The statistics are `n`, `n_zero`, `mean`, `lowest`, `highest`, the population `variance`, and
    the `sample_variance`, which is null for single-row groups.
    """
    # Summarizer needs at least one feature. If there are none, use a placeholder and drop it below.
    vector = (
        _assemble_vector(feature_cols)
        if feature_cols
        else array_to_vector(F.array(F.lit(0.0)))
    )
    summary = Summarizer.metrics("count", *_METRICS.values()).summary(F.col("cells"))
    summary_df = (
        df.select(*group_cols, vector.alias("cells"))
        .groupBy(*group_cols)
        .agg(summary.alias("summary"))
    )
    arrays_df = summary_df.select(
        *group_cols,
        F.col("summary.count").alias("n"),
        F.expr(f"CAST({literal(list(feature_cols))} AS array<string>) AS feature_name"),
        *(
            vector_to_array(f"summary.{metric}").alias(name)
            for name, metric in _METRICS.items()
        ),
    )
    zip_expr = f"arrays_zip(feature_name, {', '.join(_METRICS)})"
    exploded_df = arrays_df.selectExpr(*group_cols, "n", f"inline({zip_expr})")
    return exploded_df.filter("feature_name IS NOT NULL").selectExpr(
        *group_cols,
        "feature_name",
        "n",
        "n - bigint(n_other) AS n_zero",
        "mean",
        "lowest",
        "highest",
        "spread * (n - 1) / n AS variance",
        "IF(n > 1, spread, NULL) AS sample_variance",
    )


def correlations(
    df: DataFrame, feature_cols: Sequence[str], constant_cols: Collection[str]
) -> DataFrame:
    """Return the Pearson `correlation` of each feature pair, null if either is in `constant_cols`."""
    varying_cols, corr_by_pair = [
        name for name in feature_cols if name not in constant_cols
    ], {}
    if varying_cols:
        vectors_df = df.select(_assemble_vector(varying_cols).alias("cells"))
        matrix = Correlation.corr(vectors_df, "cells").first()[0].toArray().clip(-1, 1)
        entries = zip(product(varying_cols, varying_cols), matrix.ravel().tolist())
        corr_by_pair = {pair: value for pair, value in entries if not math.isnan(value)}
    rows = [
        (*pair, corr_by_pair.get(pair)) for pair in product(feature_cols, feature_cols)
    ]
    schema = "feature_a string, feature_b string, correlation double"
    return df.sparkSession.createDataFrame(rows, schema)


def _assemble_vector(feature_cols: Sequence[str]) -> Column:
    double_array = array_expr(f"double({identifier(name)})" for name in feature_cols)
    return array_to_vector(
        F.expr(f"transform({double_array}, cell -> {finite_or_zero('cell')})")
    )
