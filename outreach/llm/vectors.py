"""Shared helpers for embedding operators: validation, matrices, k-means and tiled comparison."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from outreach.functions.sql import aggregate
from outreach.operators.joins import join_lookup
from outreach.sources.storage import materialize

# True for rows with a non-null id and a non-zero vector whose elements are all finite.
IS_VALID_VECTOR = """coalesce(
    vec_id IS NOT NULL
    AND forall(embedding, x -> abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0), false)"""

_MAX_SLICE_CELLS = 1 << 19


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as the rows of a float64 matrix, zero-padding the shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate to `width` columns. Neither increases the distance between rows."""
    return np.pad(matrix[:, :width], ((0, 0), (0, max(0, width - matrix.shape[1]))))


def iter_row_slices(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Split rows into slices that bound the size of a matrix with `num_columns` columns."""
    step = max(1, _MAX_SLICE_CELLS // max(num_columns, 1))
    return (slice(start, start + step) for start in range(0, num_rows, step))


def squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (
        squared_norms(points)[:, None] + squared_norms(others) - 2 * points @ others.T
    )


def find_nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    nearest = np.empty(len(points), np.int64)
    for row_slice in iter_row_slices(len(points), len(centroids)):
        nearest[row_slice] = squared_distances(points[row_slice], centroids).argmin(
            axis=1
        )
    return nearest


def kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator, num_iters: int = 8
) -> np.ndarray:
    """Fit up to `k` centroids to a sample with Lloyd's algorithm, dropping empty clusters."""
    centroids = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(num_iters):
        centroids = update_centroids(points, centroids)
    return centroids


def update_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Assign points to their nearest centroid and return the mean of each non-empty cluster."""
    assignments = find_nearest_centroid(points, centroids)
    order = np.argsort(assignments)
    _, starts, sizes = np.unique(
        assignments[order], return_index=True, return_counts=True
    )
    return np.add.reduceat(points[order], starts) / sizes[:, None]


def compare_in_tiles(
    df: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    hosts: int,
    guests: int,
) -> DataFrame:
    """Compare every host/guest pair within a `cell` exactly once, in tiles of bounded size.

    `df` must have the columns `cell`, `id` and `is_host`, which separates the two sides of the
    comparison: hosts (true) and guests (false). `hosts` and `guests` are the target block sizes for
    each side. Larger cells are hash-partitioned into blocks by id, and `compare` is called once per
    pair of blocks.
    """
    block_counts = aggregate(
        df,
        ["cell"],
        f"ceil(count_if(is_host) / {hosts}) AS host_blocks",
        f"ceil(count_if(NOT is_host) / {guests}) AS guest_blocks",
    )
    return (
        join_lookup(df, materialize(block_counts, "cell_sizes"), ["cell"], "id")
        .filter("host_blocks > 0 AND guest_blocks > 0")
        .selectExpr(
            *df.columns,
            "pmod(xxhash64(id), if(is_host, host_blocks, guest_blocks)) AS own",
            "explode(sequence(0, if(is_host, guest_blocks, host_blocks) - 1)) AS met",
        )
        .selectExpr(
            *df.columns,
            "if(is_host, own, met) AS host_block",
            "if(is_host, met, own) AS guest_block",
        )
        .groupBy("cell", "host_block", "guest_block")
        .applyInArrow(compare, schema)
    )
