"""Spark session defaults and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_PARALLEL_JOBS = 10
# Approximate upper bound on the number of task results one process merges in a tree reduce.
_FAN_IN = 32
# For frequently read blocks. PySpark's built-in storage levels decompress them on every read.
UNCOMPRESSED_CACHE = StorageLevel(
    useDisk=True, useMemory=True, useOffHeap=False, deserialized=True
)

# These settings do not affect results; the jobs run on any session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A run generates more classes than the default cache size of 100 and reuses them across stages.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # HotSpot does not JIT-compile methods over 8,000 bytes, and Spark's default limit is eight
    # times that. Stages with a column per channel and signal would run many times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Use RocksDB because per-customer streaming state would exceed the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit `master` to use the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("outreach")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(dfs: Sequence[DataFrame], copies: int) -> int:
    """Estimate the number of advisory-size partitions needed for `copies` copies of `dfs`.

    Sizes come from plan statistics, so no data is read. An unknown size is treated as very large.
    """
    spark = dfs[0].sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    partition_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    total_bytes = sum(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() for df in dfs
    )
    return math.ceil(total_bytes * copies / partition_bytes)


def run_in_parallel(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_PARALLEL_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(min(max_workers, MAX_PARALLEL_JOBS)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def tree_reduce(rdd: RDD[T], combine: Callable[[T, T], T]) -> T:
    """Reduce bounded-size partial results, scaling the tree depth with the partition count."""
    return rdd.treeReduce(
        combine, max(1, math.ceil(math.log(rdd.getNumPartitions(), _FAN_IN)))
    )
