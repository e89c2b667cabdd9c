"""Encode feature rows as model input vectors, consistently across training and inference.

Categorical features are target-encoded: each value is replaced by the class distribution of the
training customers who have it. The vector size is independent of cardinality, and the values stay
in a lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.functions.draws import random_position
from outreach.functions.numeric import finite_or_zero
from outreach.functions.sql import aggregate, array_expr, identifier, literal
from outreach.model.settings import N_CLASSES
from outreach.operators.joins import is_broadcastable, join_lookup

SHARES_SCHEMA = "category_no int, value string, part int, shares array<array<float>>"

# Out-of-fold encoding: each fold of training customers is encoded from the other folds' labels.
_N_ENCODING_FOLDS = 5
_ENCODING_FOLD_EXPR = (
    f"int({random_position('customer_id', 0, str(_N_ENCODING_FOLDS))})"
)
# Per-class pseudocount, which shrinks rare or unseen values toward a uniform distribution.
_SMOOTHING_WEIGHT = 1


def compute_class_shares(
    labelled_df: DataFrame, categorical_cols: Sequence[str], n_folds: int
) -> DataFrame:
    """Compute class `shares` per category value: over all CV folds, then excluding each in turn.

    `part` is the encoding fold: 0 uses all of `labelled_df`, and every other fold excludes its own
    customers. This prevents target leakage from a row's own label or from the CV fold being scored.
    """
    values_expr = f"CAST({array_expr(f'string({identifier(n)})' for n in categorical_cols)} AS array<string>)"
    exploded_df = labelled_df.selectExpr(
        f"posexplode({values_expr}) AS (category_no, value)",
        f"{_ENCODING_FOLD_EXPR} AS own",
        "fold_no",
        "label_index",
    )
    counts_df = aggregate(exploded_df, exploded_df.columns, "count(*) AS n")
    counts_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, {_N_ENCODING_FOLDS})) AS part"
    ).filter("part != own")
    grouped_df = aggregate(
        counts_df,
        ["category_no", "value", "part"],
        "collect_list(struct(fold_no, label_index, n)) AS cells",
    )

    def count_expr(prior: int, condition: str) -> str:
        increment = f"IF(c.fold_no != fold AND {condition}, c.n, 0)"
        return f"aggregate(cells, {prior}L, (n, c) -> n + {increment})"

    share_expr = f"{count_expr(_SMOOTHING_WEIGHT, 'c.label_index = k')} / {count_expr(_SMOOTHING_WEIGHT * N_CLASSES, 'true')}"
    per_class_expr = (
        f"transform(sequence(0, {N_CLASSES - 1}), k -> float(round({share_expr}, 2)))"
    )
    per_fold_expr = (
        f"transform(sequence(0, {n_folds}), fold -> {per_class_expr}) AS shares"
    )
    return grouped_df.selectExpr("category_no", "value", "part", per_fold_expr)


@dataclass(frozen=True)
class FeatureEncoding:
    """A model's numeric and categorical features, with the table from `compute_class_shares`."""

    numeric: Sequence[str]
    categorical: Sequence[str]
    shares: DataFrame

    @property
    def feature_names(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    @property
    def slots(self) -> list[str]:
        """The feature name for each index of the input vector."""
        return [
            *self.numeric,
            *(name for name in self.categorical for _ in range(N_CLASSES)),
        ]

    def align(self, features_df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Select `keep_cols` and the model's features in order.

        Missing numeric columns default to 0 and missing categorical columns to null.
        """
        existing_cols = set(features_df.columns)

        def column_or_default(name: str, default: str) -> str:
            return (
                identifier(name)
                if name in existing_cols
                else f"{default} AS {identifier(name)}"
            )

        return features_df.selectExpr(
            *keep_cols,
            *(column_or_default(name, "0D") for name in self.numeric),
            *(column_or_default(name, "string(NULL)") for name in self.categorical),
        )

    def vectorize(self, features_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols`, which must include `customer_id`, and the `inputs` vector."""
        return self.look_up(features_df, keep_cols).select(*keep_cols, self.vector())

    def to_arrays(self, features_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Like `vectorize`, but with `inputs` as a float array, which is much cheaper to build."""
        return self.look_up(features_df, keep_cols).selectExpr(
            *keep_cols, f"{self._cells()} AS inputs"
        )

    def look_up(
        self, features_df: DataFrame, keep_cols: Sequence[str], training: bool = False
    ) -> DataFrame:
        """Return `keep_cols` and the encoded columns that `vector` assembles."""
        return self.add_shares(self.pack(features_df, keep_cols), keep_cols, training)

    def pack(self, features_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols`, the categorical values and a `numbers` array, halving the row size.

        Casting to single precision also removes the floating-point noise of distributed sums, so
        the same data always produces the same model.
        """
        finite_exprs = (
            finite_or_zero(f"float({identifier(name)})") for name in self.numeric
        )
        numeric_array = array_expr(f"float({value})" for value in finite_exprs)
        return self.align(features_df, keep_cols).selectExpr(
            *keep_cols,
            f"CAST({numeric_array} AS array<float>) AS numbers",
            *(
                f"string({identifier(name)}) AS value_{k}"
                for k, name in enumerate(self.categorical)
            ),
        )

    def add_shares(
        self, packed_df: DataFrame, keep_cols: Sequence[str], training: bool
    ) -> DataFrame:
        """Replace categorical values with their class shares, treating null as its own category."""
        df = packed_df.selectExpr(
            "*", f"{_ENCODING_FOLD_EXPR if training else 0} AS part"
        )
        # The leave-one-fold-out shares are only needed during training.
        shares_expr = "shares" if training else "slice(shares, 1, 1)"
        for k in range(len(self.categorical)):
            lookup_df = self.shares.filter(
                f"category_no = {k} AND (part > 0) = {training}"
            )
            lookup_df = lookup_df.selectExpr(
                f"value AS value_{k}", "part", f"{shares_expr} AS shares_{k}"
            )
            df = join_lookup(
                df, lookup_df, [f"value_{k}", "part"], "customer_id", self.is_broadcast
            )
        return df.select(
            *keep_cols,
            "numbers",
            *(f"shares_{k}" for k in range(len(self.categorical))),
        )

    def vector(self, excluded_fold: int = 0) -> Column:
        inputs_expr = f"CAST({self._cells(excluded_fold)} AS array<double>)"
        return array_to_vector(F.expr(inputs_expr)).alias("inputs")

    def _cells(self, excluded_fold: int = 0) -> str:
        uniform_prior = (
            f"array_repeat(float({literal(round(1 / N_CLASSES, 2))}), {N_CLASSES})"
        )
        share_exprs = (
            f"coalesce(shares_{k}[{excluded_fold}], {uniform_prior})"
            for k in range(len(self.categorical))
        )
        return f"concat({', '.join(['numbers', *share_exprs])})"

    @cached_property
    def is_broadcast(self) -> bool:
        """Whether `add_shares` uses broadcast joins and therefore avoids a shuffle."""
        return is_broadcastable(self.shares)
