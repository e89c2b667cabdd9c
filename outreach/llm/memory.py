"""Limit the off-heap memory used by text-processing tasks, which Spark cannot spill to disk."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_BATCH_BYTES = 3 << 19
# Smaller groups can be very numerous and free too little memory to justify a release.
_LARGE_GROUP_BYTES = 1 << 19


def limit_arrow_batch_size(spark: SparkSession) -> bool:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default a batch of texts can reach 64 MB, and each task holds two off-heap copies plus one in
    its Python worker. The limit stays set because Spark only reads it when a DataFrame is computed.
    Returns True if this call set the limit.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is not None:
        return False
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    return True


@contextmanager
def limited_batches(spark: SparkSession) -> Iterator[None]:
    """Apply `limit_arrow_batch_size` only to actions that run inside the `with` block."""
    limit_applied = limit_arrow_batch_size(spark)
    try:
        yield
    finally:
        if limit_applied:
            spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


def release_memory() -> None:
    """Return freed memory to the operating system.

    Python workers are reused across tasks. The Arrow and libc allocators would otherwise each
    retain their peak allocation, and neither can reuse memory held by the other.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def releasing(work: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """Wrap a grouped-map function to release unused memory after it processes a large group."""

    @wraps(work)
    def wrapper(group: pa.Table, *args) -> pa.Table:
        result = work(group, *args)
        if group.get_total_buffer_size() >= _LARGE_GROUP_BYTES:
            release_memory()
        return result

    return wrapper
