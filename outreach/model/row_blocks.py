"""Per-partition losses and gradient histograms for a boosting step.

All statistics are fixed-point, so their sums are exact in any order. The model therefore does not
depend on partitioning, task retries, or where a fit was stopped and resumed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from functools import cache

import numpy as np

from outreach.functions.trees import Tree
from outreach.model.settings import N_CLASSES, ModelSettings

# A node is identified by its path from the root: one (feature, threshold, is_low) per split.
Path = tuple[tuple[int, float, bool], ...]

FIXED_POINT_UNIT = 2.0**-28
# Layout of the histogram statistics: a gradient and a Hessian per class, then the row count.
GRADIENTS = slice(N_CLASSES)
CURVATURES = slice(N_CLASSES, 2 * N_CLASSES)
ROWS = 2 * N_CLASSES

# Bundle codes must fit in one byte.
_MAX_CODES = 256
# Related features are adjacent, so only the most recent bundles are tried for a new feature.
_MAX_OPEN_BUNDLES = 4
# Rows aggregated per chunk, sized so that their statistics stay in the CPU cache.
_CHUNK_ROWS = 8_192
# Below this row count, the overhead of aggregating by bundle outweighs the savings.
_SMALL_ROW_COUNT = 2_000


class FeatureBins:
    """The bins of all features, mapped to one global index (cell). Upper edges are inclusive."""

    def __init__(self, edges: Sequence[Sequence[float]]) -> None:
        self.edges = edges
        bins_per_feature = [len(feature_edges) + 1 for feature_edges in edges]
        self.first_cell = np.cumsum([0, *bins_per_feature])[:-1]
        self.feature_of = np.repeat(np.arange(len(edges)), bins_per_feature)


class _FeatureBundle:
    """Features with few distinct bin combinations, dictionary-encoded as one code per row.

    Rows are aggregated by code once per bundle; per-feature histograms are derived from the result.
    """

    def __init__(self, n_rows: int) -> None:
        self.codes = bytes(n_rows)
        self.n_codes = 1
        self.usual = 0
        # Code-to-bin lookup table for each feature.
        self.bins_of: dict[int, bytes] = {}

    def admit(self, feature: int, binned: np.ndarray) -> bool:
        """Add a feature to the bundle, or return False if that would exceed `_MAX_CODES`."""
        n_bins = int(binned.max(initial=0)) + 1
        joint_codes = _as_uint8_array(self.codes).astype(np.intp) * n_bins + binned
        counts = np.bincount(joint_codes)
        used_codes = np.flatnonzero(counts)
        if len(used_codes) > _MAX_CODES:
            return False
        old_codes, feature_bins = np.divmod(used_codes, n_bins)
        self.bins_of = {
            f: _as_uint8_array(bins)[old_codes].tobytes()
            for f, bins in self.bins_of.items()
        }
        self.bins_of[feature] = feature_bins.astype(np.uint8).tobytes()
        self.codes = (np.cumsum(counts > 0) - 1).astype(np.uint8)[joint_codes].tobytes()
        self.n_codes, self.usual = len(used_codes), int(counts[used_codes].argmax())
        return True

    def column(self, feature: int) -> np.ndarray:
        return _as_uint8_array(
            self.codes.translate(self.bins_of[feature].ljust(_MAX_CODES))
        )

    def sums(
        self,
        rows: np.ndarray,
        node_ids: np.ndarray,
        grad_hess: np.ndarray,
        totals: np.ndarray,
    ) -> np.ndarray:
        """Aggregate `rows`, which must be sorted by node, into a (code, node, statistic) array."""
        codes = _as_uint8_array(self.codes).take(rows)
        # The data is sparse: most customers have no activity on most channels. Skip rows with the
        # most frequent code and derive its sums by subtracting from the node totals.
        indices = np.flatnonzero(codes != self.usual)
        indices = indices.take(codes.take(indices).argsort(kind="stable"))
        group_ids = codes.take(indices).astype(np.intp) * len(totals) + node_ids.take(
            indices
        )
        sizes = np.bincount(group_ids, minlength=self.n_codes * len(totals))
        sums = _sum_segments(grad_hess.take(indices, axis=0), sizes).reshape(
            self.n_codes, *totals.shape
        )
        sums[self.usual] = totals - sums.sum(axis=0)
        return sums


class RowBlock:
    """A non-empty block of binned rows, with their raw scores after the first `n_trees` trees.

    Each input row is (features, class index, weight, validation flag, random sampling key).
    """

    def __init__(
        self, rows: Iterable[tuple], bins: FeatureBins, settings: ModelSettings
    ) -> None:
        row_dtype = np.dtype(f"({len(bins.edges)},)f8, i1, f8, ?, i8")
        records = np.fromiter(map(tuple, rows), row_dtype)
        inputs, *other_fields = (records[name] for name in row_dtype.names)
        self.labels, self.weights, self.validates, self.lots = map(
            np.copy, other_fields
        )
        self.bins, self.settings = bins, settings
        self.bundles, self._bundle_of = [], []
        for feature, edges in enumerate(bins.edges):
            binned, new_bundle = np.searchsorted(
                edges, inputs[:, feature]
            ), _FeatureBundle(len(records))
            candidates = *self.bundles[-_MAX_OPEN_BUNDLES:][::-1], new_bundle
            self._bundle_of.append(
                next(bundle for bundle in candidates if bundle.admit(feature, binned))
            )
            if new_bundle.bins_of:
                self.bundles.append(new_bundle)
        self.scores = np.zeros((len(records), N_CLASSES))
        self.n_trees = 0

    def catch_up(self, trees: Sequence[Tree], start_index: int = 0) -> RowBlock:
        """Update the scores with any trees not yet applied. `trees` begins at `start_index`."""
        get_column = cache(self._column)
        for tree in trees[self.n_trees - start_index :]:
            self.scores += self._leaves_reached(tree, get_column)
            self.n_trees += 1
        return self

    def measure(self, nodes: Sequence[Path]) -> tuple[np.ndarray, np.ndarray]:
        """Return (loss sum, row count) for training and validation, and each node's histogram.

        Histograms are indexed by (node, statistic, global bin) and cover the next round's row
        sample. Losses only change between trees, so they are 0 unless `nodes` includes the root.
        """
        rows_by_node = self._members(nodes)
        rows = np.concatenate(rows_by_node)
        node_ids = np.repeat(
            np.arange(len(nodes)), [len(node_rows) for node_rows in rows_by_node]
        )
        build_histograms = (
            self._sum_cells if len(rows) < _SMALL_ROW_COUNT else self._sum_bundles
        )
        losses = self._losses() if () in nodes else np.zeros((2, 2), np.int64)
        return losses, build_histograms(rows, node_ids, len(nodes))

    def _sum_cells(
        self, rows: np.ndarray, node_ids: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        binned = np.array(
            [self._column(f).take(rows) for f in range(len(self.bins.edges))]
        )
        n_bins = len(self.bins.feature_of)
        bin_offsets = self.bins.first_cell
        # Skip each feature's lowest bin and derive it by subtracting from the node total.
        features, indices = np.nonzero(binned)
        flat_bins = (
            node_ids[indices] * n_bins
            + bin_offsets[features]
            + binned[features, indices]
        )
        hists = np.empty((n_nodes, ROWS + 1, n_bins), np.int64)
        for stat_index, stat in enumerate(
            [*self._slopes(rows).T.copy(), np.ones(len(rows))]
        ):
            stat_hist = np.bincount(
                flat_bins, stat.take(indices), n_nodes * n_bins
            ).reshape(n_nodes, -1)
            totals = np.bincount(node_ids, stat, n_nodes)[:, None]
            stat_hist[:, bin_offsets] = totals - np.add.reduceat(
                stat_hist, bin_offsets, 1
            )
            hists[:, stat_index] = stat_hist
        return hists

    def _sum_bundles(
        self, rows: np.ndarray, node_ids: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        bundle_hists = [
            np.zeros((bundle.n_codes, n_nodes, ROWS + 1)) for bundle in self.bundles
        ]
        for start in range(0, len(rows), _CHUNK_ROWS):
            chunk, chunk_nodes = (
                values[start : start + _CHUNK_ROWS] for values in (rows, node_ids)
            )
            node_range = slice(chunk_nodes[0], chunk_nodes[-1] + 1)
            chunk_nodes = chunk_nodes - chunk_nodes[0]
            grad_hess = self._slopes(chunk)
            totals = _sum_segments(grad_hess, np.bincount(chunk_nodes))
            for bundle, bundle_hist in zip(self.bundles, bundle_hists):
                bundle_hist[:, node_range] += bundle.sums(
                    chunk, chunk_nodes, grad_hess, totals
                )
        hists = np.zeros((len(self.bins.feature_of), n_nodes * (ROWS + 1)))
        for bundle, bundle_hist in zip(self.bundles, bundle_hists):
            for feature, bins in bundle.bins_of.items():
                offset = self.bins.first_cell[feature]
                n_bins = len(self.bins.edges[feature]) + 1
                one_hot = np.float64(
                    np.arange(n_bins, dtype=np.uint8)[:, None] == _as_uint8_array(bins)
                )
                hists[offset : offset + n_bins] = one_hot @ bundle_hist.reshape(
                    len(bins), -1
                )
        return hists.T.astype(np.int64, order="C").reshape(n_nodes, ROWS + 1, -1)

    def _members(self, nodes: Sequence[Path]) -> list[np.ndarray]:
        # Rehash the sampling keys with a random odd multiplier to draw a new sample each round.
        multiplier = (
            np.random.default_rng([self.settings.seed, self.n_trees]).integers(1 << 63)
            | 1
        )
        in_bag = (self.lots * multiplier).view(
            np.uint64
        ) / 2.0**64 <= self.settings.row_fraction
        rows_by_node, get_column = [], cache(self._column)
        for path in nodes:
            in_node = in_bag & ~self.validates
            for feature, threshold, is_low in path:
                in_node &= (
                    get_column(feature) <= self._bin(feature, threshold)
                ) == is_low
            rows_by_node.append(np.flatnonzero(in_node))
        return rows_by_node

    def _slopes(self, rows: np.ndarray) -> np.ndarray:
        """Return the weighted negative gradients and Hessians of `rows`, in fixed point."""
        exp_scores = np.exp(_subtract_row_max(self.scores.take(rows, axis=0)))
        probs = exp_scores / sum(exp_scores)
        is_label = np.arange(N_CLASSES)[:, None] == self.labels[rows]
        grad_hess = np.vstack([is_label - probs, probs * (1 - probs)])
        grad_hess *= self.weights[rows] / FIXED_POINT_UNIT
        return np.ascontiguousarray(np.rint(grad_hess, out=grad_hess).T)

    def _losses(self) -> np.ndarray:
        scores = _subtract_row_max(self.scores)
        label_scores = scores[self.labels, np.arange(len(self.labels))]
        loss = np.rint(
            (np.log(sum(np.exp(scores))) - label_scores) / FIXED_POINT_UNIT
        ).astype(np.int64)
        masks = ~self.validates, self.validates
        return np.array([(loss[mask].sum(), mask.sum()) for mask in masks])

    def _leaves_reached(
        self, tree: Tree, get_column: Callable[[int], np.ndarray]
    ) -> np.ndarray:
        """Return each row's leaf values. Comparing whole byte columns is faster than splitting rows."""
        leaves: list[list[float]] = []
        leaf_indices = self._leaf_numbers(tree, get_column, leaves)
        return np.array(leaves).take(leaf_indices, axis=0)

    def _leaf_numbers(
        self,
        node: Tree,
        get_column: Callable[[int], np.ndarray],
        leaves: list[list[float]],
    ) -> np.ndarray:
        if isinstance(node, list):
            leaves.append(node)
            return np.min_scalar_type(self.settings.max_leaves).type(len(leaves) - 1)
        low, high = (
            self._leaf_numbers(child, get_column, leaves)
            for child in (node.low, node.high)
        )
        is_high = get_column(node.feature) > self._bin(node.feature, node.threshold)
        return low + (high - low) * is_high.view(np.uint8)

    def _column(self, feature: int) -> np.ndarray:
        return self._bundle_of[feature].column(feature)

    def _bin(self, feature: int, threshold: float) -> int:
        return bisect_left(self.bins.edges[feature], threshold)


def _as_uint8_array(buffer: bytes) -> np.ndarray:
    return np.frombuffer(buffer, np.uint8)


def _subtract_row_max(scores: np.ndarray) -> np.ndarray:
    """Subtract each row's maximum score and return the result indexed by (class, row)."""
    by_class = np.ascontiguousarray(scores.T)
    return by_class - by_class.max(axis=0)


def _sum_segments(grad_hess: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the statistics over consecutive row segments of the given `sizes`."""
    sums = np.zeros((len(sizes), ROWS + 1))
    non_empty = np.flatnonzero(sizes)
    starts = (sizes.cumsum() - sizes)[non_empty]
    # Viewing the floats as complex numbers adds two statistics per operation.
    sums[non_empty, :ROWS] = np.add.reduceat(grad_hess.view(complex), starts).view(
        float
    )
    sums[:, ROWS] = sizes
    return sums
