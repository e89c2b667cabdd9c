"""Classifier type and hyperparameters."""

from __future__ import annotations

import math
from dataclasses import dataclass

from outreach.vocabulary import SORTED_CHANNELS

LEARNERS = ("boosted", "forest", "neural")
N_CLASSES = len(SORTED_CHANNELS)
# Declare all classes so that MLlib also outputs a probability for channels with no training rows.
CLASS_METADATA = {"ml_attr": {"type": "nominal", "vals": list(SORTED_CHANNELS)}}


@dataclass(frozen=True)
class ModelSettings:
    """Training hyperparameters. Defaults give the full-size boosted model; override by keyword.

    Boosting takes one pass over the binned rows per level of each tree. A random forest grows all
    its trees in a few passes.
    """

    learner: str = "boosted"
    # Number of boosting rounds, random forest trees, or neural network optimizer iterations.
    n_rounds: int = 300
    max_leaves: int = 31
    min_rows_per_leaf: int = 20
    row_fraction: float = 0.8
    # Fraction of features sampled at each split; None uses the square root of the feature count.
    feature_fraction: float | None = 0.8
    learning_rate: float = 0.05
    l2: float = 0.1
    # Stop early after this many boosting rounds without improvement in validation log loss.
    patience: int = 50
    hidden_units: int = 16
    n_folds: int = 5
    confident_only: bool = True
    seed: int = 42

    def __post_init__(self) -> None:
        if self.learner not in LEARNERS:
            raise ValueError(
                f"The learner must be one of {LEARNERS}, got '{self.learner}'"
            )
        if self.n_rounds < 1 or self.max_leaves < 2 or self.patience < 1:
            raise ValueError(
                "A model needs at least one round, one of patience and two leaves"
            )
        if self.learner == "boosted" and self.seed < 0:
            raise ValueError(
                f"The seed of a boosted model must not be negative, got {self.seed}"
            )
        if not self.learning_rate > 0:
            raise ValueError(
                f"The learning rate must be above 0, got {self.learning_rate}"
            )

    @property
    def max_depth(self) -> int:
        """The tree depth limit. Boosted trees use the smallest depth that can reach `max_leaves`.

        MLlib limits forest trees by depth only, so they use the largest that cannot exceed it.
        """
        if self.learner == "forest":
            return self.max_leaves.bit_length() - 1
        return (self.max_leaves - 1).bit_length()

    @property
    def feature_subset(self) -> str:
        return (
            "sqrt"
            if self.feature_fraction is None
            else str(float(self.feature_fraction))
        )

    def features_per_split(self, n_features: int) -> int:
        if self.feature_fraction is None:
            return math.ceil(math.sqrt(n_features))
        return math.ceil(self.feature_fraction * n_features)


FULL_SIZE = ModelSettings()

# A model that trains in seconds, for exploring new data.
QUICK_FOREST = ModelSettings(
    "forest", n_rounds=40, max_leaves=128, feature_fraction=None
)
