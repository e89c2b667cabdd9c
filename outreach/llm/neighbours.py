"""Approximate nearest neighbour search by Euclidean distance, using a k-means tree.

The tree is fitted on a bounded sample and every row is assigned to a leaf. A search calibrates how
many leaves each query must probe to reach the target recall, routes each query to the shards that
hold its closest leaves, and merges the results.

Rows with a null id, or a vector that is null, empty, zero or non-finite, are dropped from both the
index and the queries. Rows are deduplicated by id, shorter vectors are zero-padded, and ties are
broken by lowest id. An empty index or query set returns an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from outreach.functions.sql import aggregate, literal
from outreach.llm.corpus import bounded_sample
from outreach.llm.kmeans_tree import KMeansTree
from outreach.llm.vectors import (
    IS_VALID_VECTOR,
    compare_in_tiles,
    iter_row_slices,
    squared_distances,
    squared_norms,
    to_matrix,
    pad_or_truncate,
)
from outreach.sources.storage import materialize

_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf int"
_NEIGHBOUR_DTYPE = np.dtype(
    [("query_id", "i8"), ("vec_id", "i8"), ("score", "f8"), ("leaf", "i4")]
)
_WIDENING_FACTOR = 1.05
# Bound on the rounding error of distances computed via dot products, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a `TreeIndex`.

    The tree is fitted on at most `sample_rows` vectors, targeting about `leaf_rows` rows per leaf.
    Adjacent leaves are grouped into shards of about `shard_rows` rows, each searched by up to
    `tile_queries` queries at a time.
    """

    branching: int = 16
    leaf_rows: int = 128
    sample_rows: int = 50_000
    shard_rows: int = 4096
    tile_queries: int = 2048
    seed: int = 42


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the recall measured at that setting."""

    visits: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree and the materialized table of indexed rows (`id`, `embedding`, `leaf`)."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> TreeIndex:
        points = _prepare_points(vectors)
        sample = bounded_sample(
            points, "id", settings.sample_rows, settings.seed
        ).toArrow()
        samples_per_leaf = max(
            4, settings.leaf_rows * len(sample) / max(points.count(), 1)
        )
        matrix = to_matrix(sample["embedding"])
        tree = KMeansTree.fit(
            matrix, settings.branching, samples_per_leaf, settings.seed
        )

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = tree.leaf_of(to_matrix(batch["embedding"]))
                yield batch.append_column("leaf", pa.array(leaves))

        assigned_df = points.mapInArrow(
            assign_leaves, f"{points.schema.toDDL()}, leaf int"
        )
        index_df = materialize(assigned_df, "index")
        leaf_sizes = np.zeros(tree.leaves, np.int64)
        for leaf, size in index_df.groupBy("leaf").count().collect():
            leaf_sizes[leaf] = size
        return cls(tree, index_df, leaf_sizes, settings)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.95,
        calibration_queries: int = 200,
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each query, excluding its own id.

        Returns `query_id`, `rank`, `vec_id` and the exact distance as `score`, plus `leaf_visits`
        (leaves probed per query) and `calibrated_recall` (recall measured against a brute-force
        search on at most `calibration_queries` of the queries).
        """
        if k < 1 or not 0 <= recall <= 1:
            raise ValueError("Need a positive k and a recall between 0 and 1")
        tree = self.tree
        leaf_sizes = self.leaf_sizes
        settings = self.settings
        queries = _prepare_points(queries)
        sample = bounded_sample(
            queries, "id", calibration_queries, settings.seed
        ).toArrow()
        calibration = self._calibrate(sample, k, recall)

        leaf_to_shard = (np.cumsum(leaf_sizes) - leaf_sizes) // settings.shard_rows
        routed_queries = queries.mapInArrow(
            lambda batches: _route_queries(
                batches, tree, leaf_sizes, leaf_to_shard, calibration.visits, k
            ),
            f"{queries.schema.toDDL()}, cell int, visits array<int>",
        )
        routed_queries = materialize(routed_queries, "routes").selectExpr(
            "*", "false AS is_host", "-1 AS leaf"
        )
        shard_expr = f"{literal(leaf_to_shard.tolist())}[leaf] AS cell"
        index_df = self.rows.selectExpr("*", shard_expr, "true AS is_host")
        candidates = compare_in_tiles(
            index_df.unionByName(routed_queries, allowMissingColumns=True),
            lambda tile: _search_tile(tile, k),
            _NEIGHBOUR_SCHEMA,
            hosts=2 * settings.shard_rows,
            guests=settings.tile_queries,
        )
        return _rank_top_k(candidates, k).selectExpr(
            "query_id",
            "rank",
            "vec_id",
            "score",
            f"{calibration.visits} AS leaf_visits",
            f"{literal(calibration.recall)} AS calibrated_recall",
        )

    def _calibrate(self, sample: pa.Table, k: int, recall: float) -> Calibration:
        """Increase the number of probed leaves until the sample reaches the target `recall`."""
        ids = sample["id"].to_numpy()
        points = to_matrix(sample["embedding"])
        exact = self.rows.mapInArrow(
            lambda batches: _brute_force_search(batches, ids, points, k),
            _NEIGHBOUR_SCHEMA,
        )
        ground_truth = aggregate(
            _rank_top_k(exact, k), ["query_id"], "collect_list(leaf)"
        )
        true_leaves = dict(ground_truth.collect())
        if not true_leaves:
            return Calibration(1, 1.0)
        probe_ranks = np.concatenate(
            [
                np.argsort(list(self.tree.best_bins(point)))[
                    true_leaves.get(query_id, [])
                ]
                for query_id, point in zip(ids.tolist(), points)
            ]
        )
        n_probes = 1
        while (measured_recall := float(np.mean(probe_ranks < n_probes))) < recall:
            n_probes = ceil(n_probes * _WIDENING_FACTOR)
        return Calibration(min(n_probes, self.tree.leaves), measured_recall)


def _prepare_points(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.filter(IS_VALID_VECTOR).selectExpr(
        "bigint(vec_id) AS id", "embedding"
    )
    return materialize(
        aggregate(valid_df, ["id"], "min(embedding) AS embedding"), "points"
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Rank candidates by distance and keep the top `k` for each query.

    Spark pushes the limit down, so each task shuffles at most `k` rows per query for this window.
    """
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    )
    return candidates.selectExpr("*", rank_expr).filter(f"rank <= {k}")


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    leaf_to_shard: np.ndarray,
    n_probes: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and shard, listing the leaves to probe in that shard.

    A query probes more than `n_probes` leaves if needed to cover `k` rows other than itself.
    """
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in iter_row_slices(len(batch), n_probes)
    ):
        rows, shards, leaf_lists = [], [], []
        for row, query in enumerate(to_matrix(chunk["embedding"])):
            leaves, n_candidates = [], 0
            for leaf in tree.best_bins(query):
                leaves.append(leaf)
                n_candidates += leaf_sizes[leaf]
                if len(leaves) >= n_probes and n_candidates > k:
                    break
            for shard, shard_leaves in groupby(sorted(leaves), leaf_to_shard.item):
                rows.append(row)
                shards.append(shard)
                leaf_lists.append(list(shard_leaves))
        routed = chunk.take(rows).append_column("cell", pa.array(shards, pa.int32()))
        yield routed.append_column("visits", pa.array(leaf_lists, pa.list_(pa.int32())))


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest neighbours among the tile's rows in its probed leaves."""
    ids = tile["id"].to_numpy()
    leaves = tile["leaf"].to_numpy()
    points = to_matrix(tile["embedding"])
    probes = tile["visits"].combine_chunks()
    probe_rows = pc.list_parent_indices(probes).to_numpy()
    probed_leaves = probes.flatten().to_numpy()
    candidates = [np.empty(0, _NEIGHBOUR_DTYPE)]
    for leaf in np.intersect1d(probed_leaves, leaves):
        query_rows = probe_rows[probed_leaves == leaf]
        in_leaf = leaves == leaf
        candidates += _find_nearest(
            ids[query_rows],
            points[query_rows],
            ids[in_leaf],
            points[in_leaf],
            leaves[in_leaf],
            k,
        )
    return pa.Table.from_batches(
        [_to_record_batch(_select_top_k(np.concatenate(candidates), k))]
    )


def _brute_force_search(
    batches: Iterator[pa.RecordBatch],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    top_k = np.empty(0, _NEIGHBOUR_DTYPE)
    for batch in batches:
        ids = batch["id"].to_numpy()
        leaves = batch["leaf"].to_numpy()
        points = to_matrix(batch["embedding"])
        dim = max(points.shape[1], queries.shape[1])
        queries = pad_or_truncate(queries, dim)
        points = pad_or_truncate(points, dim)
        candidates = _find_nearest(query_ids, queries, ids, points, leaves, k)
        top_k = _select_top_k(np.concatenate([top_k, *candidates]), k)
    yield _to_record_batch(top_k)


def _find_nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    points: np.ndarray,
    leaves: np.ndarray,
    k: int,
) -> Iterator[np.ndarray]:
    """Yield each query's `k` nearest points, shortlisted via dot products and reranked exactly."""
    for rows in iter_row_slices(len(queries), len(points)):
        query_batch = queries[rows]
        not_self = query_ids[rows, None] != ids
        approx_sq_dists = np.where(
            not_self, squared_distances(query_batch, points), np.inf
        )
        error = _ROUNDING_TOLERANCE * (
            squared_norms(query_batch)[:, None] + squared_norms(points)
        )
        kth = min(k, len(points)) - 1
        pruned = (
            approx_sq_dists - error
            > np.partition(approx_sq_dists + error, kth, axis=1)[:, kth, None]
        )
        query_idx, point_idx = np.nonzero(not_self & ~pruned)
        candidates = np.empty(len(query_idx), _NEIGHBOUR_DTYPE)
        candidates["query_id"], candidates["vec_id"] = (
            query_ids[rows][query_idx],
            ids[point_idx],
        )
        candidates["leaf"] = leaves[point_idx]
        for pairs in iter_row_slices(len(candidates), points.shape[1]):
            diffs = query_batch[query_idx[pairs]] - points[point_idx[pairs]]
            candidates["score"][pairs] = np.sqrt(np.square(diffs).sum(axis=1))
        yield _select_top_k(candidates, k)


def _select_top_k(candidates: np.ndarray, k: int) -> np.ndarray:
    candidates = candidates[
        np.lexsort((candidates["vec_id"], candidates["score"], candidates["query_id"]))
    ]
    return candidates[
        np.arange(len(candidates))
        - np.searchsorted(candidates["query_id"], candidates["query_id"])
        < k
    ]


def _to_record_batch(neighbours: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: np.ascontiguousarray(neighbours[name])
            for name in neighbours.dtype.names
        }
    )
