"""Hash-bucket a table so that small key lookups avoid a full scan or shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.sql import is_in
from outreach.operators.joins import is_broadcastable

_NUM_BUCKETS = 4096


def sort_by_key_bucket(df: DataFrame, key: str) -> DataFrame:
    """Add `key_bucket` and sort partitions by it, so Parquet statistics enable data skipping."""
    return df.selectExpr("*", _bucket_expr(key)).sortWithinPartitions("key_bucket")


def lookup_by_keys(
    bucketed_df: DataFrame, lookup_df: DataFrame, key: str, only: bool = True
) -> DataFrame:
    """Return the rows of `bucketed_df` whose `key` occurs in `lookup_df`, using a null-safe match.

    `bucketed_df` must have been written with `sort_by_key_bucket`. `lookup_df` is read three
    times, so it should be materialized or cached. Callers that join the result to `lookup_df`
    anyway can pass `only=False`, which keeps unmatched rows if removing them requires a shuffle.
    """
    buckets = sorted(
        bucket
        for (bucket,) in lookup_df.selectExpr(_bucket_expr(key)).distinct().collect()
    )
    pruned_df = (
        bucketed_df.filter(is_in("key_bucket", buckets))
        if len(buckets) < _NUM_BUCKETS
        else bucketed_df
    )
    keys_df = lookup_df.selectExpr(f"{key} AS wanted_key")
    if (can_broadcast := is_broadcastable(keys_df)) or only:
        keys_df = F.broadcast(keys_df) if can_broadcast else keys_df.hint("merge")
        pruned_df = pruned_df.join(
            keys_df, F.expr(f"{key} <=> wanted_key"), "left_semi"
        )
    return pruned_df.drop("key_bucket")


def _bucket_expr(key: str) -> str:
    return f"int(pmod(xxhash64({key}), {_NUM_BUCKETS})) AS key_bucket"
