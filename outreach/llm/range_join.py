"""Near-duplicate embedding detection using an exact range join with pivot-based partitioning.

For unit vectors, a cosine similarity of at least t is a distance of at most r = sqrt(2 - 2t). Each
vector is assigned to the cell of its nearest pivot, its home cell. If x has a match in the cell of
pivot p, the triangle inequality gives d(x, p) <= d(x, home) + 2r, so x is replicated only to cells
within that bound, and each cell is joined independently.

By the same inequality, all vectors within r / 2 of their pivot (the cell's core) match each other.
These links are counted without pairwise comparison, so a tight cluster of near-duplicates takes
linear time.

The bound prunes well on clustered data. Uniformly distributed high-dimensional vectors lie near
every cell boundary; the join remains exact and tile sizes stay bounded, but the cost is quadratic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outreach.functions.sql import aggregate
from outreach.llm.arrays import lengths_to_offsets
from outreach.llm.corpus import bounded_sample
from outreach.llm.links import LINK_SUMMARY_SCHEMA, LinkAccumulator, assign_components
from outreach.llm.vectors import (
    IS_VALID_VECTOR,
    compare_in_tiles,
    kmeans,
    update_centroids,
    iter_row_slices,
    squared_distances,
    squared_norms,
    to_matrix,
    pad_or_truncate,
)
from outreach.operators.joins import join_lookup
from outreach.sources.storage import materialize, materialize_result

# Widen the bounds by more than any floating-point error, so rounding never drops a matching pair.
_DISTANCE_MARGIN = 1e-3
_DEDUP_KEY_EXPR = (
    "named_struct('high', xxhash64(1, embedding), 'low', xxhash64(2, embedding))"
)


@dataclass(frozen=True)
class RangeSettings:
    """Range join settings. `threshold` is the minimum cosine similarity for a link.

    The other fields affect performance only, never the result. Up to `max_pivots` pivots, one per
    `cell_rows` vectors, are fitted on a sample of `sample_rows` vectors.
    """

    threshold: float = 0.9
    cell_rows: int = 2048
    max_pivots: int = 2048
    sample_rows: int = 32_768
    seed: int = 42

    def __post_init__(self) -> None:
        if not -1 <= self.threshold <= 1:
            raise ValueError("A cosine lies between -1 and 1")

    @property
    def radius(self) -> float:
        """The maximum Euclidean distance between two linked unit vectors."""
        return sqrt(2 - 2 * self.threshold)


def cosine_classes(
    vectors: DataFrame, settings: RangeSettings = RangeSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per vector.

    Cosine similarity is computed in double precision, and the lowest id in each connected component
    is kept. Rows with a null id and null, empty, zero or non-finite vectors have no links. Shorter
    vectors are zero-padded, repeated rows count as duplicates, and empty input gives empty output.
    """
    keyed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        f"if({IS_VALID_VECTOR}, {_DEDUP_KEY_EXPR}, NULL) AS copy_key",
    )

    def build_components() -> DataFrame:
        valid_df = keyed_df.filter("copy_key IS NOT NULL")
        points = aggregate(
            valid_df,
            ["copy_key", "embedding"],
            "min(vec_id) AS id",
            "count(*) AS copies",
        )
        points = materialize(points, "points")
        assigned_df = assign_cells(points.drop("copy_key"), settings)
        tile_links = compare_in_tiles(
            assigned_df,
            lambda tile: _join_tile(tile, settings.threshold),
            LINK_SUMMARY_SCHEMA,
            hosts=2 * settings.cell_rows,
            guests=4 * settings.cell_rows,
        )
        link_summaries = tile_links.unionByName(_count_core_links(assigned_df))
        groups = points.selectExpr("copy_key", "id AS node", "copies", "true AS alike")
        components = assign_components(
            keyed_df.drop("embedding"), groups, link_summaries, "vec_id"
        )
        return components.selectExpr("*", "vec_id <=> component_id AS kept")

    return materialize_result(vectors.sparkSession, "cosine_classes", build_components)


def assign_cells(points: DataFrame, settings: RangeSettings) -> DataFrame:
    """Assign each point to its `home` cell and replicate it to nearby cells.

    The home row is on the build side of the join (`is_host`) and replicas are on the probe side.
    A point outside the core also probes its own home cell.
    """
    pivots = _fit_pivots(points, settings)
    assigned_df = points.mapInArrow(
        lambda batches: _assign_batch_cells(batches, pivots, settings.radius),
        f"{points.schema.toDDL()}, home bigint, in_core boolean, visits array<bigint>",
    )
    return (
        materialize(assigned_df, "placed")
        .selectExpr("*", "posexplode(array_prepend(visits, home)) AS (stop, cell)")
        .selectExpr(*points.columns, "home", "in_core", "cell", "stop = 0 AS is_host")
    )


def _count_core_links(assigned_df: DataFrame) -> DataFrame:
    """Summarise the links within each core using only its size and minimum id."""
    members = assigned_df.filter("is_host AND in_core").select("id", "copies", "home")
    cores = aggregate(members, ["home"], "min(id) AS parent", "sum(copies) AS size")
    joined = join_lookup(members, materialize(cores, "cores"), ["home"], "id")
    return joined.selectExpr("id AS node", "parent", "size - copies AS links").filter(
        "links > 0"
    )


def _fit_pivots(points: DataFrame, settings: RangeSettings) -> np.ndarray:
    sample = bounded_sample(points, "id", settings.sample_rows, settings.seed).toArrow()
    if not len(sample):
        return np.zeros((1, 1))
    n_pivots = min(settings.max_pivots, ceil(points.count() / settings.cell_rows))
    unit_vectors = _l2_normalise(_rescale_rows(sample["embedding"]))
    pivots = kmeans(unit_vectors, n_pivots, np.random.default_rng(settings.seed))
    # Pivots this close would only split one core into cells that must all be compared.
    too_close = squared_distances(pivots, pivots) < (settings.radius / 2) ** 2
    selected_indices = []
    for pivot_index, neighbour_mask in enumerate(too_close):
        if not neighbour_mask[selected_indices].any():
            selected_indices.append(pivot_index)
    return update_centroids(unit_vectors, pivots[selected_indices])


def _rescale_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each row by a power of two, preserving cosines while avoiding overflow and underflow."""
    matrix = to_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(points: np.ndarray) -> np.ndarray:
    return points / np.sqrt(squared_norms(points))[:, None]


def _assign_batch_cells(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, radius: float
) -> Iterator[pa.RecordBatch]:
    cells = np.arange(len(pivots))
    search_radius = radius + _DISTANCE_MARGIN
    pivot_dists = np.sqrt(squared_distances(pivots, pivots).clip(0)) + _DISTANCE_MARGIN
    # Replicate in only one direction per pair of cells; choosing it by parity balances the load.
    replicates_to = (cells[:, None] <= cells) == ((cells[:, None] + cells) % 2 == 0)
    for batch in batches:
        for rows in iter_row_slices(len(batch), len(pivots)):
            chunk = batch[rows]
            points = _l2_normalise(_rescale_rows(chunk["embedding"]))
            n_dims = max(points.shape[1], pivots.shape[1])
            sq_dists = squared_distances(
                pad_or_truncate(points, n_dims), pad_or_truncate(pivots, n_dims)
            )
            dists = np.sqrt(sq_dists.clip(0))
            home = dists.argmin(axis=1)
            home_dist = dists.min(axis=1, keepdims=True)
            probe_mask = replicates_to[home] & (dists <= home_dist + 2 * search_radius)
            # In Euclidean space the hyperplane bisecting the pivots must also be within the radius.
            probe_mask &= (
                dists**2 - home_dist**2 <= 2 * search_radius * pivot_dists[home]
            )
            in_core = home_dist[:, 0] <= radius / 2 - _DISTANCE_MARGIN
            probe_mask[in_core, home[in_core]] = False
            probe_cells = pa.ListArray.from_arrays(
                lengths_to_offsets(probe_mask.sum(axis=1)), np.nonzero(probe_mask)[1]
            )
            chunk = chunk.append_column("home", pa.array(home))
            yield chunk.append_column("in_core", pa.array(in_core)).append_column(
                "visits", probe_cells
            )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Find candidate probe/build pairs in single precision, then verify them in double precision."""
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    is_build = tile["is_host"].to_numpy()
    is_cross_cell = tile["home"].to_numpy() != tile["cell"].to_numpy()
    in_core = tile["in_core"].to_numpy()
    points = _rescale_rows(tile["embedding"])
    sq_norms = squared_norms(points)
    unit_f32 = _l2_normalise(points).astype(np.float32)
    build_rows = np.flatnonzero(is_build)
    probe_rows = np.flatnonzero(~is_build)
    build_f32 = unit_f32[build_rows].T
    accumulator = LinkAccumulator(ids, tile["copies"].to_numpy())
    for rows in iter_row_slices(len(probe_rows), len(build_rows)):
        is_candidate = (
            unit_f32[probe_rows[rows]] @ build_f32 >= threshold - _DISTANCE_MARGIN
        )
        left = probe_rows[rows][is_candidate.any(axis=1)]
        right = build_rows[is_candidate.any(axis=0)]
        cosine = (
            points[left]
            @ points[right].T
            / np.sqrt(sq_norms[left, None] * sq_norms[right])
        )
        is_canonical_pair = (
            is_cross_cell[left, None] | in_core[right] | (ids[left, None] < ids[right])
        )
        left_idx, right_idx = np.nonzero((cosine >= threshold) & is_canonical_pair)
        accumulator.add(left[left_idx], right[right_idx])
    return accumulator.table()
