"""Helpers for running streaming queries and writing micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from outreach.functions.sql import is_in
from outreach.sources.keyed_table import KeyedTable
from outreach.sources.storage import exists


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings. By default, a stream processes all available data and stops."""

    files_per_batch: int | None = None
    # Processing-time trigger interval, e.g. "1 minute". If set, the stream keeps polling for files.
    every: str | None = None


CATCH_UP = Pace()


def run(writer: DataStreamWriter, out_dir: str, pace: Pace) -> None:
    """Run a streaming query from its checkpoint in `out_dir` until it finishes or is stopped."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_upsert_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    out_dir: str,
    pace: Pace,
    transform: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, batch_id: batch_df,
) -> DataFrame:
    """Apply `transform` to each micro-batch's new or updated rows and upsert the result into `table`.

    Returns the table contents, which are empty if no data has arrived yet.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(transform(batch_df, batch_id), batch_id)

    return run_foreach_batch(stream_df, table, out_dir, pace, upsert_batch)


def run_foreach_batch(
    stream_df: DataFrame,
    table: KeyedTable,
    out_dir: str,
    pace: Pace,
    update_table: Callable[[DataFrame, int], None],
) -> DataFrame:
    """Call `update_table` on each micro-batch, then return the contents of `table`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Fully evaluate every batch, even an already written replay, so the state store advances.
        batch_df.persist().count()
        try:
            update_table(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    run(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        out_dir,
        pace,
    )
    if table.version() is None:
        process_batch(create_empty_batch(stream_df), -1)
    return table.read()


def create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the schema of `stream_df`."""
    return stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0)


def append_new_rows(df: DataFrame, path: str, key_col: str, partition_col: str) -> None:
    """Append rows whose `key_col` is not yet in the table, partitioned by `partition_col`.

    Duplicates share a partition, so only the partitions present in the batch are read. Rows are
    deduplicated against the table itself, so keys never expire and a replay completes a partial
    append.
    """
    spark = df.sparkSession
    new_df = df.distinct()
    if exists(spark, path):
        partition_values = [
            value for (value,) in df.select(partition_col).distinct().collect()
        ]
        existing_df = (
            spark.read.schema(df.schema)
            .parquet(path)
            .filter(is_in(partition_col, partition_values))
        )
        new_df = new_df.join(existing_df, key_col, "left_anti")
    # Rebalance to write few files per partition while still splitting skewed partitions.
    new_df.hint("rebalance", partition_col).write.mode("append").partitionBy(
        partition_col
    ).parquet(path)
