"""Gradient boosting rounds, computed from histograms aggregated over all training rows.

Each round fits one multi-output tree, with a value per class in every leaf. Trees grow level-wise,
choosing the splits that most reduce the second-order approximation of the softmax loss, and leaf
values are Newton steps. Both use the residuals of all previous rounds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from outreach.functions.trees import Split, Tree
from outreach.model.row_blocks import (
    CURVATURES,
    GRADIENTS,
    ROWS,
    FIXED_POINT_UNIT,
    FeatureBins,
    Path,
)
from outreach.model.settings import ModelSettings

# Mean log loss on the training rows and on the validation rows (None if there are none).
Loss = tuple[float, float | None]
# One data pass: `RowBlock.measure` for the given nodes after the given trees, summed over blocks.
HistogramFn = Callable[[Sequence[Tree], Sequence[Path]], tuple[np.ndarray, np.ndarray]]


class _SplitCandidate(NamedTuple):
    gain: float
    feature: int
    threshold: float
    low: np.ndarray
    high: np.ndarray


def run_boosting_rounds(
    histogram_fn: HistogramFn,
    trees: Sequence[Tree],
    losses: Sequence[Loss],
    end_round: int,
    bins: FeatureBins,
    settings: ModelSettings,
) -> tuple[list[Tree], list[Loss]]:
    """Boost until `end_round` or early stopping, and return only the new trees and losses."""
    start_round = len(trees)
    trees = list(trees)
    losses = list(losses)
    _, (root_hist,) = histogram_fn(trees, [()])
    while len(trees) < end_round and not should_stop_early(losses, settings.patience):
        rng = np.random.default_rng([settings.seed, len(trees), 1])
        trees.append(
            _grow_tree(root_hist, partial(histogram_fn, trees), bins, settings, rng)
        )
        loss_sums, (root_hist,) = histogram_fn(trees, [()])
        losses.append(
            tuple(
                FIXED_POINT_UNIT * loss / n if n else None
                for loss, n in loss_sums.tolist()
            )
        )
    return trees[start_round:], losses[start_round:]


def best_round(losses: Sequence[float], patience: int) -> int:
    """Return the 1-based round of lowest loss, stopping after `patience` rounds without gain."""
    best_index = 0
    for index, loss in enumerate(losses):
        if loss < losses[best_index]:
            best_index = index
        elif index - best_index >= patience:
            break
    return best_index + 1


def rounds_to_keep(losses: Sequence[Loss], patience: int) -> int:
    """Return the best round by validation loss, or the last round if there is no validation."""
    validation_losses = [loss for _, loss in losses if loss is not None]
    return best_round(validation_losses, patience) if validation_losses else len(losses)


def should_stop_early(losses: Sequence[Loss], patience: int) -> bool:
    return len(losses) >= rounds_to_keep(losses, patience) + patience


def _grow_tree(
    root_hist: np.ndarray,
    histogram_fn: Callable[[Sequence[Path]], tuple[np.ndarray, np.ndarray]],
    bins: FeatureBins,
    settings: ModelSettings,
    rng: np.random.Generator,
) -> Tree:
    splits: dict[Path, _SplitCandidate] = {}
    level_hists = {(): root_hist}
    for depth in range(1, settings.max_depth + 1):
        candidates = {
            path: _find_best_split(hist, bins, settings, rng)
            for path, hist in level_hists.items()
        }
        ranked_paths = sorted(
            filter(candidates.get, candidates), key=lambda path: -candidates[path].gain
        )
        parents = ranked_paths[: settings.max_leaves - 1 - len(splits)]
        splits |= {path: candidates[path] for path in parents}
        if (
            not parents
            or depth == settings.max_depth
            or len(splits) + 1 == settings.max_leaves
        ):
            break
        # Histogram subtraction: compute only the smaller child and derive its sibling from the parent.
        siblings = [_child_paths_by_size(path, splits[path]) for path in parents]
        _, smaller_hists = histogram_fn([smaller for smaller, _ in siblings])
        parent_hists, level_hists = level_hists, {}
        for (smaller, larger), hist in zip(siblings, smaller_hists):
            level_hists[smaller], level_hists[larger] = (
                hist,
                parent_hists[smaller[:-1]] - hist,
            )

    def build_subtree(path: Path, totals: np.ndarray) -> Tree:
        if path not in splits:
            return (
                (settings.learning_rate * _newton_step(totals, settings))
                .round(9)
                .tolist()
            )
        gain, feature, threshold, low, high = splits[path]
        low, high = (
            build_subtree((*path, (feature, threshold, is_low)), child_totals)
            for is_low, child_totals in ((True, low), (False, high))
        )
        return Split(feature, threshold, low, high, gain)

    return build_subtree((), _node_totals(root_hist, bins))


def _child_paths_by_size(path: Path, split: _SplitCandidate) -> list[Path]:
    low_first = bool(split.low[ROWS] <= split.high[ROWS])
    return [
        (*path, (split.feature, split.threshold, is_low))
        for is_low in (low_first, not low_first)
    ]


def _find_best_split(
    hist: np.ndarray,
    bins: FeatureBins,
    settings: ModelSettings,
    rng: np.random.Generator,
) -> _SplitCandidate | None:
    """Return a node's best split on a random feature subset, or None if no gain is positive."""
    n_features = len(bins.edges)
    totals = _node_totals(hist, bins)
    is_sampled = rng.permutation(n_features) < settings.features_per_split(n_features)
    # Each feature's bins sum to the node totals, so one cumulative sum covers all features.
    cumulative = hist.cumsum(axis=1)
    n_low = cumulative[ROWS] - totals[ROWS] * bins.feature_of
    has_min_rows = np.minimum(n_low, totals[ROWS] - n_low) >= max(
        settings.min_rows_per_leaf, 1
    )
    candidate_bins = np.flatnonzero(
        is_sampled[bins.feature_of] & has_min_rows & (hist[ROWS] > 0)
    )
    low = cumulative.take(candidate_bins, axis=1) - np.outer(
        totals, bins.feature_of[candidate_bins]
    )
    high = totals[:, None] - low
    gains = _gain(low, settings) + _gain(high, settings) - _gain(totals, settings)
    if not gains.max(initial=0) > 0:
        return None
    best = gains.argmax()
    feature = int(bins.feature_of[candidate_bins[best]])
    threshold = bins.edges[feature][candidate_bins[best] - bins.first_cell[feature]]
    return _SplitCandidate(
        float(gains[best]), feature, threshold, low[:, best], high[:, best]
    )


def _node_totals(hist: np.ndarray, bins: FeatureBins) -> np.ndarray:
    return hist[:, bins.feature_of == 0].sum(axis=1)


def _newton_step(totals: np.ndarray, settings: ModelSettings) -> np.ndarray:
    return totals[GRADIENTS] / (
        totals[CURVATURES] + max(settings.l2 / FIXED_POINT_UNIT, 1.0)
    )


def _gain(totals: np.ndarray, settings: ModelSettings) -> np.ndarray:
    return FIXED_POINT_UNIT * (totals[GRADIENTS] * _newton_step(totals, settings)).sum(
        axis=0
    )
