"""Join helpers for IDs with a common prefix and for skewed, low-cardinality keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.sql import aggregate, create_literal_df
from outreach.session import shuffle_partitions

# Spark config key: lookup tables up to this many bytes are broadcast.
MAX_LOOKUP_BYTES_SETTING = "spark.outreach.maxLookupBytes"
_DEFAULT_MAX_LOOKUP_BYTES = 32 * 1024 * 1024
_N_SALTS = 64

KEY_HASH = "key_hash"


def with_key_hash(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Prepend `KEY_HASH`, if missing, for use as the leading sort key in joins and aggregations.

    Spark's sorter stores an eight-byte prefix of the first sort column and fetches both rows when
    prefixes tie. IDs tend to share a prefix, so without the hash nearly every comparison ties.
    """
    if KEY_HASH in df.columns:
        return df
    hash_args = ", ".join(f"string({col})" for col in key_cols)
    return df.selectExpr(f"hash({hash_args}) AS {KEY_HASH}", "*")


def join_by_id(left: DataFrame, right: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Inner-join two large tables, with `KEY_HASH` as the leading join key if the key types match."""
    if left.select(*key_cols).dtypes != right.select(*key_cols).dtypes:
        return left.join(right, list(key_cols))
    return (
        with_key_hash(left, key_cols)
        .join(with_key_hash(right, key_cols), [KEY_HASH, *key_cols])
        .drop(KEY_HASH)
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the measured size of `df` is within the broadcast threshold."""
    max_bytes = int(
        df.sparkSession.conf.get(
            MAX_LOOKUP_BYTES_SETTING, str(_DEFAULT_MAX_LOOKUP_BYTES)
        )
    )
    size_bytes = aggregate(
        df, [], "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return size_bytes <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the measured size of `df` allows it, otherwise a sort-merge join."""
    return F.broadcast(df) if is_broadcastable(df) else df.hint("merge")


def left_join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join using null-safe equality, so null keys match each other."""
    renames = {key: f"other_{key}" for key in on}
    condition = " AND ".join(f"{key} <=> {renamed}" for key, renamed in renames.items())
    joined_df = left.join(right.withColumnsRenamed(renames), F.expr(condition), "left")
    return joined_df.drop(*renames.values())


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    row_id: str,
    use_broadcast: bool | None = None,
) -> DataFrame:
    """Left-join `lookup_df` on a low-cardinality key, such as a segment, with null-safe equality.

    The lookup is measured first, unless `use_broadcast` supplies a precomputed `is_broadcastable`
    result. A small lookup is broadcast. A large one is replicated per salt, and the rows of `df`
    are distributed across the salts by hashing `row_id`.
    """
    if is_broadcastable(lookup_df) if use_broadcast is None else use_broadcast:
        return left_join_null_safe(df, F.broadcast(lookup_df), on)
    salted_df = df.selectExpr("*", f"int(pmod(xxhash64({row_id}), {_N_SALTS})) AS salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {_N_SALTS - 1})) AS salt"
    )
    return left_join_null_safe(
        salted_df, replicated_df.hint("merge"), [*on, "salt"]
    ).drop("salt")


def join_salted(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    row_id: str,
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join `right`, which can be any size, on a key that may be heavily skewed in `left`.

    Rows of `left` are salted by hashing `row_id`. Each row of `right` is replicated only for the
    salts its key uses, so a rare key costs one copy. `keys` is an optional, cheaper source of the
    join keys and row IDs in `left`.
    """
    salt_expr = f"int(pmod(xxhash64({row_id}), {shuffle_partitions(left.sparkSession)})) AS salt"
    salted_keys_df = (
        (left if keys is None else keys).selectExpr(*on, salt_expr).distinct()
    )
    replicated_df = salted_keys_df.join(right, list(on))
    return (
        left.selectExpr("*", salt_expr)
        .join(replicated_df, [*on, "salt"], how)
        .drop("salt")
    )


def fill_missing_combinations(
    df: DataFrame, dimensions: Mapping[str, Sequence], zero_cols: Sequence[str]
) -> DataFrame:
    """Reindex a report to exactly one row per combination of the values in `dimensions`.

    Missing combinations get 0 in `zero_cols` and null in the other columns.
    """
    grid_df = create_literal_df(
        df.sparkSession, list(dimensions), product(*dimensions.values())
    )
    return grid_df.join(df, list(dimensions), "left").fillna(0, list(zero_cols))
