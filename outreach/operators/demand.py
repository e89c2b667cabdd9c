"""Compute the demand for each capacity pool at given prices, and its sensitivity to those prices.

A soft assignment is a softmax over a customer's net utilities (offer value minus price). When the
best offer leads by many multiples of the temperature, the choice is effectively deterministic.
Such customers are pruned from the active set and kept as fixed counts, so each evaluation scans
only those near a tie. They are restored before prices move far enough to change their assignment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.session import UNCOMPRESSED_CACHE, tree_reduce

# Sentinel pool for unassigned customers. Its price and value are both 0.
NO_POOL = -1

_PACKED_RUNS_SCHEMA = "pools array<bigint>, worths binary"
_BLOCK_ROWS = 10_000
# An offer whose gap / temperature exceeds this has a probability under 1e-12 and is ignored.
_SOFTMAX_CUTOFF = 28
# Customers are pruned at this multiple of the temperature, leaving headroom for price changes.
_PRUNING_MARGIN = 80


class Demand(NamedTuple):
    """Demand per pool under hard (`sharp`) and softmax (`blurred`) assignment.

    `rivals` has a column for each ordered pair of pools that compete for the same customers, and
    `wavering` holds the summed products of their two probabilities. `NO_POOL` has index `n_pools`.
    """

    sharp: np.ndarray
    blurred: np.ndarray
    rivals: np.ndarray
    wavering: np.ndarray

    def own_slopes(self) -> np.ndarray:
        """Return each pool's demand loss when only its own price rises by one temperature unit."""
        return np.bincount(self.rivals[0], self.wavering, len(self.sharp) + 1)[:-1]

    def lost_by(self, price_deltas: np.ndarray) -> np.ndarray:
        """Return each pool's demand loss when prices rise by `price_deltas` temperature units."""
        own_delta, other_delta = np.append(price_deltas, 0)[self.rivals]
        return np.bincount(
            self.rivals[0],
            self.wavering * (own_delta - other_delta),
            len(price_deltas) + 1,
        )[:-1]


class _ActiveSet(NamedTuple):
    """Customers whose best offer led by at most `lead` at `prices`, and pool counts of the rest."""

    undecided: RDD
    takers: np.ndarray
    prices: np.ndarray
    lead: float

    def lead_at(self, prices: np.ndarray) -> float:
        return self.lead - np.ptp(np.append(prices - self.prices, 0))


class Market:
    """Context manager that caches the `offers` of a materialized customer table."""

    def __init__(self, customers: DataFrame, n_pools: int) -> None:
        offers = customers.selectExpr("offers.pool", "offers.worth")
        packed = offers.sortWithinPartitions(F.xxhash64("pool")).mapInArrow(
            _pack_runs, _PACKED_RUNS_SCHEMA
        )
        runs = packed.rdd.mapValues(np.frombuffer)
        all_blocks = runs.mapPartitions(
            lambda partition: _build_blocks(partition, n_pools)
        )
        self._folds = [
            _ActiveSet(all_blocks, np.zeros(n_pools + 1), np.zeros(n_pools), np.inf)
        ]

    def __enter__(self) -> Market:
        self._folds[0].undecided.persist(UNCOMPRESSED_CACHE)
        return self

    def __exit__(self, *exc_info: object) -> None:
        for active_set in self._folds:
            active_set.undecided.unpersist()

    def measure(self, prices: np.ndarray, temperature: float) -> Demand:
        while self._folds[-1].lead_at(prices) < _SOFTMAX_CUTOFF * temperature:
            self._folds.pop().undecided.unpersist()
        # Offer values are probabilities, so a margin of 1 or more would prune no customers.
        if 2 * _PRUNING_MARGIN * temperature < min(self._folds[-1].lead_at(prices), 1):
            self._folds.append(
                _prune_active_set(
                    self._folds[-1], prices, _PRUNING_MARGIN * temperature
                )
            )
        active_set = self._folds[-1]
        partials = active_set.undecided.mapPartitions(
            lambda blocks: [_compute_partition_demand(blocks, prices, temperature)]
        )
        counts, pair_keys, pair_weights = tree_reduce(partials, _merge_demand)
        hard_demand, soft_demand = (counts + active_set.takers)[:, :-1]
        return Demand(
            hard_demand,
            soft_demand,
            np.array(np.divmod(pair_keys, len(prices) + 1)),
            pair_weights,
        )


def _pack_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each run of customers with the same pools into one row, with offer values as bytes."""
    for batch in filter(len, batches):
        pools, values = (column.flatten().to_numpy() for column in batch.columns)
        sizes = batch["pool"].value_lengths().to_numpy()
        offsets = sizes.cumsum() - sizes
        differs_from_prev = pools != pools[np.arange(len(pools)) - sizes.repeat(sizes)]
        is_run_start = np.logical_or.reduceat(differs_from_prev, offsets) | (
            np.diff(sizes, prepend=0) != 0
        )
        run_offsets = offsets[is_run_start]
        run_pools = [
            pools[start : start + size].tolist()
            for start, size in zip(run_offsets, sizes[is_run_start])
        ]
        packed = [run.tobytes() for run in np.split(values, run_offsets[1:])]
        yield pa.record_batch({"pools": run_pools, "worths": packed})


def _build_blocks(
    runs: Iterable[tuple], n_pools: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (pool indices, value matrix) blocks, with a row per customer offered just those pools.

    Each run holds the offer values of one or more customers. An empty block is always yielded
    first, so that empty partitions still produce one.
    """
    yield np.array([n_pools]), np.empty((0, 1))
    for pools, group in groupby(runs, itemgetter(0)):
        pool_indices = np.array(pools) % (n_pools + 1)
        buffer = []
        n_rows = 0
        for _, values in group:
            if n_rows >= _BLOCK_ROWS:
                yield pool_indices, np.concatenate(buffer)
                buffer, n_rows = [], 0
            buffer.append(np.reshape(values, (-1, len(pools))))
            n_rows += len(buffer[-1])
        yield pool_indices, np.concatenate(buffer)


def _gaps_to_best_offer(
    pools: np.ndarray, values: np.ndarray, prices: np.ndarray
) -> tuple:
    """Return each offer's utility gap to the customer's best offer, and that best offer's pool."""
    utilities = values - np.append(prices, 0)[pools]
    best_idx = np.arange(len(utilities)), utilities.argmax(axis=1)
    return utilities[best_idx][:, None] - utilities, pools[best_idx[1]]


def _prune_active_set(
    active_set: _ActiveSet, prices: np.ndarray, margin: float
) -> _ActiveSet:
    def split_block(block: tuple) -> tuple[tuple, np.ndarray]:
        pools, values = block
        gaps, best_pools = _gaps_to_best_offer(pools, values, prices)
        is_near_tie = (gaps <= margin).sum(axis=1) > 1
        pruned_counts = np.bincount(best_pools[~is_near_tie], minlength=len(prices) + 1)
        return (pools, values[is_near_tie]), pruned_counts

    split_rdd = active_set.undecided.map(split_block)
    pruned_counts = active_set.takers + tree_reduce(split_rdd.values(), np.add)
    return _ActiveSet(
        split_rdd.keys().persist(UNCOMPRESSED_CACHE), pruned_counts, prices, margin
    )


def _compute_block_demand(
    pools: np.ndarray, values: np.ndarray, prices: np.ndarray, temperature: float
) -> tuple:
    """Return a block's pools, hard and soft demand, pair keys and summed probability products."""
    gaps, best_pools = _gaps_to_best_offer(pools, values, prices)
    within_cutoff = gaps <= _SOFTMAX_CUTOFF * temperature
    weights = np.exp(np.maximum(gaps / -temperature, -_SOFTMAX_CUTOFF)) * within_cutoff
    probs = weights / weights.sum(axis=1, keepdims=True)
    size = len(prices) + 1
    products = probs.T @ probs
    np.fill_diagonal(products, 0)
    rows, cols = np.nonzero(products)
    hard_demand = np.bincount(best_pools, minlength=size)[pools]
    return (
        pools,
        hard_demand,
        probs.sum(axis=0),
        pools[rows] * size + pools[cols],
        products[rows, cols],
    )


def _compute_partition_demand(
    blocks: Iterable[tuple], prices: np.ndarray, temperature: float
) -> tuple:
    block_results = (
        _compute_block_demand(*block, prices, temperature) for block in blocks
    )
    pools, *demands, pair_keys, pair_weights = map(np.concatenate, zip(*block_results))
    counts = [np.bincount(pools, demand, len(prices) + 1) for demand in demands]
    return np.array(counts), *_sum_by_pair(pair_keys, pair_weights)


def _merge_demand(one: tuple, other: tuple) -> tuple:
    return one[0] + other[0], *_sum_by_pair(
        *map(np.concatenate, zip(one[1:], other[1:]))
    )


def _sum_by_pair(
    pair_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(pair_keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, values, len(unique_keys))
