"""Vectorized scoring of tree ensembles over Arrow batches.

Hundreds of trees are too many for code generation, so Spark would interpret a traversal written in
SQL. Instead, small chunks of rows traverse all trees at once, one level per step.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from outreach.functions.trees import Tree
from outreach.model.settings import N_CLASSES

# One mapping per variant, from feature index to replacement value.
FeatureOverrides = Sequence[Mapping[int, float]]

# Traversals (rows times trees) per chunk, sized to stay in the CPU cache.
_TRAVERSALS_PER_CHUNK = 1 << 14


class TreeTable:
    """All trees flattened into node arrays. Leaves self-loop, so traversals have a fixed length."""

    def __init__(self, trees: Sequence[Tree]) -> None:
        nodes = []

        def add_subtree(tree: Tree, depth: int) -> int:
            if isinstance(tree, list):
                nodes.append((0, 0.0, (len(nodes), len(nodes)), tree, depth))
            else:
                children = add_subtree(tree.high, depth + 1), add_subtree(
                    tree.low, depth + 1
                )
                nodes.append((tree.feature, tree.threshold, children, 0.0, depth))
            return len(nodes) - 1

        self.roots = np.array([add_subtree(tree, 0) for tree in trees], np.intp)
        table = np.array(nodes, f"i8, f8, (2,)i8, ({N_CLASSES},)f8, i8")
        fields = (np.ascontiguousarray(table[name]) for name in table.dtype.names)
        self.features, self.thresholds, self.children, self.values, depths = fields
        self.depth = depths.max(initial=0)

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        """Return the sum of each row's leaf values, accumulated in tree order."""
        scores = np.empty((len(inputs), N_CLASSES))
        chunk_size = _TRAVERSALS_PER_CHUNK // max(len(self.roots), 1) + 1
        for start in range(0, len(inputs), chunk_size):
            chunk = inputs[start : start + chunk_size]
            row_offsets = np.arange(len(chunk)) * chunk.shape[1]
            nodes = np.repeat(self.roots[:, None], len(chunk), axis=1)
            for _ in range(self.depth):
                feature_values = chunk.take(row_offsets + self.features.take(nodes))
                nodes = self.children.take(
                    2 * nodes + (feature_values <= self.thresholds.take(nodes))
                )
            scores[start : start + chunk_size] = self.values.take(nodes, axis=0).sum(
                axis=0
            )
        return scores


def predict_class_scores(
    trees: Sequence[Tree],
    inputs: Column,
    as_shares: bool = False,
    variants: FeatureOverrides = (),
) -> Column:
    """Return an array column of per-class scores for `inputs`, a column of equal-length arrays.

    `as_shares` normalizes each row's scores to sum to 1. See `score_batches` for `variants`.
    """
    table = TreeTable(trees)

    def score_rows(rows: np.ndarray) -> np.ndarray:
        scores = table.scores(rows)
        return scores / scores.cumsum(axis=1)[:, -1:] if as_shares else scores

    return score_batches(score_rows, inputs, variants)


def score_batches(
    score_fn: Callable[[np.ndarray], np.ndarray],
    inputs: Column,
    variants: FeatureOverrides = (),
) -> Column:
    """Apply `score_fn`, which maps a feature matrix to per-class scores, to each Arrow batch.

    With `variants`, each row gets a nested array: its baseline scores, then those of each variant.
    """

    def score_variants(rows: np.ndarray) -> np.ndarray:
        scores = np.repeat(score_fn(rows)[:, None], 1 + len(variants), axis=1)
        for variant_index, variant in enumerate(variants, start=1):
            feature_indices = list(variant)
            values = np.array(list(variant.values()), rows.dtype)
            is_changed = (rows[:, feature_indices] != values).any(axis=1)
            changed_rows = rows[is_changed]
            changed_rows[:, feature_indices] = values
            scores[is_changed, variant_index] = score_fn(changed_rows)
        return scores

    @F.arrow_udf("array<array<double>>" if variants else "array<double>")
    def score_batch(rows: pa.Array) -> pa.Array:
        flat_values = rows.flatten().to_numpy(zero_copy_only=False)
        scores = (
            score_variants(flat_values.reshape(len(rows), -1))
            if len(rows)
            else np.empty(0)
        )
        class_scores = _to_list_array(pa.array(scores.ravel()), N_CLASSES)
        return (
            _to_list_array(class_scores, 1 + len(variants))
            if variants
            else class_scores
        )

    return score_batch(inputs)


def _to_list_array(values: pa.Array, list_size: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, list_size), values)
