"""Score a fitted MLlib random forest in Arrow batches, avoiding per-row vector conversion."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession

from outreach.functions.trees import Split, Tree
from outreach.model.scoring import FeatureOverrides, predict_class_scores
from outreach.sources.storage import scratch_path, scratch_scope

# The required subset of MLlib's saved tree node schema. Leaves have a negative feature index.
_NODE_SCHEMA = """treeID int, nodeData struct<id: int, impurityStats: array<double>, leftChild: int,
    rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""


@dataclass(frozen=True)
class ForestScorer:
    """Scorer for a random forest on continuous features. Each leaf holds a class distribution."""

    trees: Sequence[Tree]

    @classmethod
    def of(
        cls, spark: SparkSession, forest: RandomForestClassificationModel
    ) -> ForestScorer:
        """Extract the trees from a temporary save, since MLlib only exposes leaf weights there."""
        with scratch_scope(spark):
            path = scratch_path(spark, "forest")
            forest.save(path)
            node_rows = (
                spark.read.schema(_NODE_SCHEMA).parquet(f"{path}/data").collect()
            )
        nodes = {(tree_id, node.id): node for tree_id, node in node_rows}

        def build_tree(tree_id: int, node_id: int) -> Tree:
            _, weights, *children, (feature, thresholds) = nodes[tree_id, node_id]
            if feature < 0:
                return np.divide(weights, np.cumsum(weights)[-1] or 1).tolist()
            return Split(
                feature,
                thresholds[0],
                *(build_tree(tree_id, child) for child in children),
            )

        return cls([build_tree(tree_id, 0) for tree_id in range(forest.getNumTrees)])

    def chances(self, inputs: Column, variants: FeatureOverrides = ()) -> Column:
        """Return probabilities bit-identical to MLlib's, as votes are summed in the same order."""
        return predict_class_scores(
            self.trees, inputs, as_shares=True, variants=variants
        )
