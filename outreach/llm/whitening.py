"""PCA whitening for embeddings: centre them and scale each principal component to unit variance.

Components are computed by `lanczos`. Each iteration makes one pass over cached row blocks, centres
them and returns a single vector, so neither the rows nor a covariance matrix are collected to the
driver. Blocks are cached in the smallest lossless dtype and upcast to doubles for computation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions.sql import aggregate, let
from outreach.llm.lanczos import truncated_svd
from outreach.llm.vectors import iter_row_slices, to_matrix, pad_or_truncate
from outreach.session import tree_reduce
from outreach.sources.storage import materialize, read_json, scratch_scope, write_json

# Bind the column once, because a filter re-evaluates a derived column for every reference.
_IS_VALID_VECTOR = let(
    "v", "embedding", "size(v) > 0 AND forall(v, x -> abs(x) < double('inf'))"
)
# Target matrix elements per task, so small inputs avoid the overhead of many tasks per pass.
_TASK_CELLS = 1 << 22


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on `n_vectors` distinct vectors, using population variances."""

    n_vectors: int
    # The mean is `origin + sums / n_vectors`. Separate terms avoid precision loss at large offsets.
    origin: np.ndarray
    sums: np.ndarray
    # Unit-norm rows in descending order of variance, each with its largest entry positive.
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    # Maximum absolute difference between the whitened vectors' covariance and the identity matrix.
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly, so new vectors can be projected into the same space."""
        write_json(
            spark,
            path,
            {name: np.array(value).tolist() for name, value in vars(self).items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        if (payload := read_json(spark, path)) is None:
            raise FileNotFoundError(f"No whitening has been saved as {path}")
        arrays = {
            name: np.array(value)
            for name, value in payload.items()
            if isinstance(value, list)
        }
        shape = len(arrays["variances"]), len(arrays["origin"])
        return cls(
            **payload | arrays | {"components": arrays["components"].reshape(shape)}
        )


class _Block(NamedTuple):
    """A block of vectors whose offsets from the origin are `cells - base`."""

    cells: np.ndarray
    base: np.ndarray


def fit_whitening(
    vectors_df: DataFrame, n_components: int = 16, seed: int = 42
) -> Whitening:
    """Fit a whitening model on `embedding`, deduplicated so repeats do not bias the components.

    Vectors that are null, empty or contain a null or non-finite element are excluded; shorter
    vectors are zero-padded. Directions whose variance is zero or within rounding error are dropped,
    so fewer than two distinct vectors yield no components. Components with equal variance form an
    arbitrary orthogonal basis.
    """
    if n_components < 1:
        raise ValueError(
            f"At least one component must be asked for, got {n_components}"
        )
    with scratch_scope(vectors_df.sparkSession):
        distinct_df = materialize(
            vectors_df.select("embedding").filter(_IS_VALID_VECTOR).distinct(),
            "vectors",
        )
        stats_exprs = "count(*)", "max(size(embedding))", "min(embedding)"
        n, n_dims, min_vector = aggregate(distinct_df, [], *stats_exprs).first()
        if not n:
            return Whitening(
                0, np.empty(0), np.empty(0), np.empty((0, 0)), np.empty(0), 0.0, 0.0
            )
        origin = pad_or_truncate(np.array([min_vector], float), n_dims)[0]
        blocks = _build_blocks(
            distinct_df.coalesce(math.ceil(n * n_dims / _TASK_CELLS)), origin
        )
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            shifted = blocks.map(lambda block: block.cells - block.base)
            sums = _sum_over_blocks(shifted, lambda rows: rows.sum(axis=0))
            centred = shifted.map(lambda rows: np.subtract(rows, sums / n, out=rows))
            total_sum_sq = float(
                _sum_over_blocks(centred, lambda rows: np.square(rows).sum())
            )
            callbacks = partial(_compute_products, centred), partial(
                _compute_residual, centred
            )
            eigenvalues, axes = truncated_svd(
                *callbacks, n_dims, total_sum_sq, n_components, seed
            )
            axes *= np.sign(
                np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], 1)
            )
            error = _compute_identity_error(
                centred, axes.T / np.sqrt(eigenvalues / n), n
            )
        finally:
            blocks.unpersist()
    return Whitening(n, origin, sums, axes, eigenvalues / n, total_sum_sq / n, error)


def whiten(vectors_df: DataFrame, model: Whitening) -> DataFrame:
    """Return `vec_id`, `embedding` and `whitened` for every valid vector, including duplicates.

    `whitened` has one value per component. Elements beyond the fitted dimension are ignored.
    """
    projection = model.components.T / np.sqrt(model.variances)
    origin = model.origin
    mean = model.sums / max(model.n_vectors, 1)

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        rows = (
            pad_or_truncate(to_matrix(embeddings), len(origin)) - origin - mean
        ) @ projection
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
        )

    valid_df = vectors_df.select("vec_id", "embedding").filter(_IS_VALID_VECTOR)
    return valid_df.withColumn("whitened", project("embedding"))


def _build_blocks(vectors_df: DataFrame, origin: np.ndarray) -> RDD:
    """Pack the vectors into an RDD of bounded-size blocks."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(len(batch), len(origin)):
                block = pad_or_truncate(
                    to_matrix(batch["embedding"][row_slice]), len(origin)
                )
                yield pa.record_batch({"cells": [block.tobytes()]})

    serialized = vectors_df.mapInArrow(serialize_blocks, "cells binary").rdd
    matrices = serialized.map(
        lambda row: np.frombuffer(row.cells).reshape(-1, len(origin))
    )
    return matrices.map(partial(_downcast_block, origin=origin))


def _downcast_block(rows: np.ndarray, origin: np.ndarray) -> _Block:
    """Downcast losslessly: int8 or int16 for quantised vectors, float32 for single precision."""
    shifted = _Block(rows - origin, np.zeros_like(origin))
    unshifted = _Block(rows, origin)
    for block, dtype in (
        (shifted, np.int8),
        (shifted, np.int16),
        (unshifted, np.float32),
    ):
        with np.errstate(invalid="ignore", over="ignore"):
            downcast = block.cells.astype(dtype)
        if np.array_equal(downcast, block.cells):
            return _Block(downcast, block.base)
    return unshifted


def _sum_over_blocks(
    blocks: RDD, map_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    return tree_reduce(blocks.map(map_fn), np.add)


def _compute_products(centred: RDD, direction: np.ndarray) -> tuple[np.ndarray, float]:
    def compute_block_products(rows: np.ndarray) -> np.ndarray:
        projected = rows @ direction
        return np.append(rows.T @ projected, projected @ projected)

    totals = _sum_over_blocks(centred, compute_block_products)
    return totals[:-1], totals[-1]


def _compute_residual(centred: RDD, axes: np.ndarray) -> float:
    return float(
        _sum_over_blocks(
            centred, lambda rows: np.square(rows - rows @ axes.T @ axes).sum()
        )
    )


def _compute_identity_error(
    centred: RDD, projection: np.ndarray, n_vectors: int
) -> float:
    def compute_scatter_matrix(rows: np.ndarray) -> np.ndarray:
        whitened = rows @ projection
        return whitened.T @ whitened

    covariance = _sum_over_blocks(centred, compute_scatter_matrix) / n_vectors
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
