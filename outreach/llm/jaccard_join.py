"""Exact Jaccard self-join on word shingles, using prefix filtering under several global orderings.

Under any global ordering of the shingles, two sets with a similarity of at least t share one of
their first `n - ceil(t n) + 1` elements. The first ordering is by ascending document frequency and
the others are random. Only pairs that pass every prefix filter are verified (Rong et al., 2013).

1. Documents are hash-partitioned into shards. Each shard pre-aggregates its shingle counts and
   receives the corpus totals, so even the most frequent shingle is shuffled once per shard.
2. A document whose rarest-first prefix occurs nowhere else is pruned. The others drop the shingles
   unique to them. Documents with the same size and remaining shingles have the same matches and are
   collapsed into one row: exact duplicates, and also those that differ in a date or serial number.
3. These sets are grouped into blocks of bounded size. Two blocks that share a prefix shingle form a
   tile, which spreads a large group of near-duplicates over many tasks (see `jaccard_blocks`). Sets
   with only a few candidates must first pass the extra orderings, using their prefixes alone.
4. Each tile applies all filters, verifies the remaining candidates and emits its links.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from outreach.functions.sql import aggregate
from outreach.llm import jaccard_blocks as blocks
from outreach.llm.arrays import lengths_to_offsets, pack, unpack_column
from outreach.llm.corpus import TEXT_EXPR, select_texts
from outreach.llm.jaccard_settings import JaccardSettings
from outreach.llm.links import (
    LINK_SUMMARY_SCHEMA,
    LinkAccumulator,
    assign_components,
    connected_components,
)
from outreach.llm.memory import releasing
from outreach.llm.shingles import mix64, count_intersections, iter_shingle_sets
from outreach.operators.joins import broadcast_if_small
from outreach.session import shuffle_partitions
from outreach.sources.storage import materialize, materialize_result

_COUNTS = "shard int, bucket int, tags binary, counts binary"
_PROFILES = (
    "doc_id bigint, n_shingles bigint, n_shared bigint, copy_key binary, anchor bigint, "
    "prefix array<bigint>, further array<array<int>>, shingles binary"
)
_PROFILE_FIELDS = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "n_shared": pa.int64(),
        "copy_key": pa.binary(),
        "anchor": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "further": pa.list_(pa.list_(pa.int32())),
        "shingles": pa.binary(),
    }
)


def jaccard_classes(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `n_links` and `component_id`.

    `n_links` counts the other rows that meet the similarity threshold, and `component_id` is the
    lowest id in the connected component. Texts without words, null texts and rows with a null id
    have no links. Repeated rows are treated like any other duplicate, and empty input gives an
    empty result. Shingles are compared by 64-bit hash, and long texts are never truncated.
    """
    return _cluster_documents(docs, settings, _find_all_links)


def jaccard_components(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return the same rows as `jaccard_classes`, without `n_links`.

    Documents that are already connected need not be compared, so the cost of a large group of
    near-duplicates is linear in its size rather than quadratic.
    """
    return _cluster_documents(docs, settings, _find_spanning_links).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the document with the lowest id in each component, preserving all columns.

    A document is identified by its id and text. Repeated rows of a document are deduplicated, while
    unrelated texts that share an id are all kept. Rows with a null id are always kept.
    """
    doc_key = F.expr(f"nvl2(doc_id, xxhash64(doc_id, {TEXT_EXPR}), NULL)")
    components = jaccard_components(
        docs.select(doc_key.alias("doc_id"), "text"), settings
    )
    components = components.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id AS doc_key", "component_id"
    )
    keyed = docs.filter("doc_id IS NOT NULL").select("doc_id", doc_key.alias("doc_key"))
    row_counts = aggregate(keyed, keyed.columns, "count(*) AS n")
    members = materialize(row_counts.join(components.distinct(), "doc_key"), "members")
    canonical = aggregate(
        members, ["component_id"], "min(struct(doc_id, doc_key)).doc_key AS doc_key"
    )
    flagged = members.join(
        canonical.selectExpr("doc_key", "true AS stays"), "doc_key", "left"
    )
    duplicates = materialize(flagged.filter("n > 1 OR stays IS NULL"), "duplicates")

    def filter_docs(keys_df: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys_df.select("doc_key"))
        return docs.join(keys, doc_key == keys["doc_key"], how)

    deduplicated = filter_docs(duplicates.filter("stays"), "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        filter_docs(duplicates, "left_anti").unionByName(deduplicated).to(docs.schema)
    )


def _cluster_documents(
    docs: DataFrame,
    settings: JaccardSettings,
    find_links: Callable[[DataFrame, DataFrame, JaccardSettings], DataFrame],
) -> DataFrame:
    def build_components() -> DataFrame:
        profiles = materialize(
            _build_profiles(select_texts(docs), settings), "profiles"
        )
        sets = materialize(
            blocks.assign_blocks(_deduplicate_sets(profiles, settings), settings),
            "sets",
        )
        contents = profiles.filter("prefix IS NOT NULL").selectExpr(
            "copy_key", "doc_id AS node", "prefix", "further", "shingles"
        )
        doc_rows = profiles.select("doc_id", "n_shingles", "copy_key")
        return assign_components(
            doc_rows, sets, find_links(sets, contents, settings), "doc_id"
        )

    return materialize_result(docs.sparkSession, "jaccard_classes", build_components)


def _find_all_links(
    sets: DataFrame, contents: DataFrame, settings: JaccardSettings
) -> DataFrame:
    return _join_tiles(blocks.build_candidate_tiles(sets, contents, settings), settings)


def _find_spanning_links(
    sets: DataFrame, contents: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Connect large groups using a few seed tiles per block, then join the remaining candidates."""
    seed_pairs = materialize(blocks.select_seed_pairs(sets, contents), "scouting")
    if seed_pairs.isEmpty():
        return _find_all_links(sets, contents, settings)
    seed_links = _join_tiles(
        blocks.build_full_tiles(sets, contents, seed_pairs), settings
    )
    seed_links = materialize(seed_links, "scouted")
    roots = connected_components(seed_links.select("node", "parent"))
    sets = materialize(blocks.assign_clusters(sets, roots, settings), "sets")
    return seed_links.unionByName(_find_all_links(sets, contents, settings))


def _build_profiles(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Compute each document's size and, if it may match, its rarest-first prefix and shared set.

    Shingles are counted by the leading bits of their hash: a bucket number and a 32-bit tag. The
    number of buckets scales with the corpus. The few shingles whose tags collide share a count,
    which still gives all documents the same global ordering.
    """
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text) + 8), 0)").first()[
        0
    ]
    n_partitions = shuffle_partitions(texts.sparkSession)
    n_shards = n_partitions * max(
        1, ceil(total_bytes / settings.shard_bytes / n_partitions)
    )
    spare_bits = 32 - n_shards.bit_length()
    shard_expr = (
        f"int(pmod(xxhash64(doc_id, nvl2(doc_id, '', text)), {n_shards})) AS shard"
    )
    sharded = (
        texts.selectExpr("*", shard_expr)
        .repartitionById(n_partitions, "shard")
        .groupBy("shard")
    )
    totals = (
        sharded.applyInArrow(
            lambda shard: _count_shard_shingles(shard, settings, spare_bits), _COUNTS
        )
        .groupBy("bucket")
        .applyInArrow(lambda bucket: _sum_bucket_counts(bucket), _COUNTS)
        .repartitionById(n_partitions, "shard")
    )
    return sharded.cogroup(totals.groupBy("shard")).applyInArrow(
        lambda shard, counts: _profile_shard(shard, counts, settings, spare_bits),
        _PROFILES,
    )


@releasing
def _count_shard_shingles(
    shard: pa.Table, settings: JaccardSettings, spare_bits: int
) -> pa.Table:
    """Count each shingle's document frequency within the shard, packed into one row per bucket."""
    keys = np.concatenate(list(iter_shingle_sets(shard["text"], settings.words)))
    # The hashes take more memory than the source texts, so modify them in place.
    keys >>= spare_bits
    keys.sort()
    keys, counts = _run_length_encode(keys)
    tags = keys.astype(np.uint32)
    keys >>= 32
    buckets, sizes = _run_length_encode(keys)
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(buckets)),
            "bucket": buckets.astype(np.int32),
            "tags": pack(tags, lengths_to_offsets(sizes)),
            "counts": pack(counts, lengths_to_offsets(sizes)),
        }
    )


def _run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts as uint32."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    counts = np.diff(np.flatnonzero(is_boundary).astype(np.uint32))
    return sorted_values[is_boundary[:-1]], counts


@releasing
def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Return, for each shard, the corpus totals of its shingles that occur more than once."""
    tags, offsets = unpack_column(bucket["tags"], np.uint32)
    _, inverse = np.unique(tags, return_inverse=True)
    totals = np.bincount(inverse, unpack_column(bucket["counts"], np.uint32)[0])[
        inverse
    ]
    repeated = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(repeated, offsets)
    columns = {
        "shard": bucket["shard"],
        "bucket": bucket["bucket"],
        "tags": pack(tags[repeated], offsets),
        "counts": pack(totals[repeated].astype(np.float32), offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


@releasing
def _profile_shard(
    shard: pa.Table, totals: pa.Table, settings: JaccardSettings, spare_bits: int
) -> pa.Table:
    shard = shard.sort_by("doc_id")
    totals = totals.sort_by("bucket")
    tags, offsets = unpack_column(totals["tags"], np.uint32)
    keys = (
        np.repeat(totals["bucket"].to_numpy().astype(np.uint64) << 32, np.diff(offsets))
        | tags
    )
    # Append a sentinel key so that searchsorted always returns a valid index.
    keys = np.append(keys, np.uint64(2**64 - 1))
    counts = np.append(unpack_column(totals["counts"], np.float32)[0], 1)

    profiles = []
    seen = set()
    orders = _extra_order_multipliers(settings)
    sets = iter_shingle_sets(shard["text"], settings.words)
    for doc_id, shingles in zip(shard["doc_id"].to_pylist(), sets):
        profile = {"doc_id": doc_id, "n_shingles": len(shingles)}
        profiles.append(profile)
        positions = np.searchsorted(keys, shingles >> spare_bits)
        is_shared = keys[positions] == shingles >> spare_bits
        n_unshared = len(shingles) - np.count_nonzero(is_shared)
        prefix_length = settings.prefix_length(len(shingles))
        if doc_id is None or n_unshared >= min(prefix_length, len(shingles)):
            continue
        ranked = shingles[
            np.argsort(np.where(is_shared, counts[positions], 1), kind="stable")
        ]
        # Near-duplicates differ in their rarest shingles but usually share a MinHash of the next.
        anchor_shingles = ranked[
            prefix_length - 1 : max(prefix_length, len(ranked) // 2)
        ]
        profile["anchor"] = int(mix64(anchor_shingles).min() >> 1)
        profile["n_shared"] = len(shingles) - n_unshared
        profile["copy_key"] = xxhash.xxh3_128_digest(
            shingles[is_shared], seed=len(shingles)
        )
        if profile["copy_key"] not in seen:
            seen.add(profile["copy_key"])
            profile["prefix"] = ranked[n_unshared:prefix_length].astype(np.int64)
            # The low bits suffice to compare prefixes: a collision only adds a candidate pair.
            profile["further"] = [
                _get_prefix(
                    shingles[is_shared], order, prefix_length - n_unshared
                ).astype(np.int32)
                for order in orders
            ]
            profile["shingles"] = shingles[is_shared].tobytes()
    return pa.Table.from_pylist(profiles, _PROFILE_FIELDS)


def _extra_order_multipliers(settings: JaccardSettings) -> np.ndarray:
    """Return odd multipliers, each of which permutes the hashes into another global ordering."""
    return mix64(np.arange(1, settings.orders, dtype=np.uint64)) | 1


def _get_prefix(
    shared_shingles: np.ndarray, order: np.uint64, length: int
) -> np.ndarray:
    """Return the first `length` shared shingles under `order`.

    Unshared shingles come first in every ordering, so `length` is the same for all of them.
    """
    return np.sort(shared_shingles * order)[:length]


def _deduplicate_sets(profiles: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return one row per size and shared set; `alike` flags whether its documents match each other."""
    return aggregate(
        profiles.filter("copy_key IS NOT NULL"),
        ["copy_key", "anchor", "n_shingles", "n_shared"],
        "min(doc_id) AS node",
        "count(*) AS copies",
        f"n_shingles <= {settings.largest_partner('n_shingles', 'n_shared')} AS alike",
        f"{blocks.NO_CLUSTER} AS clan",
    )


def _join_tiles(tiles: GroupedData, settings: JaccardSettings) -> DataFrame:
    return tiles.applyInArrow(
        lambda tile: _join_tile(tile, settings), LINK_SUMMARY_SCHEMA
    )


@releasing
def _join_tile(tile: pa.Table, settings: JaccardSettings) -> pa.Table:
    tile = tile.sort_by("node")
    shingles, offsets = unpack_column(tile["shingles"], np.uint64)
    sets = np.split(shingles, offsets[1:-1])
    n_shared = np.diff(offsets)
    rarest_prefixes = [prefix.values.to_numpy() for prefix in tile["prefix"]]
    sizes = tile["n_shingles"].to_numpy()
    block_ids = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left, right = np.flatnonzero(block_ids == low), np.flatnonzero(block_ids == high)

    def count_overlaps(arrays: list[np.ndarray]) -> np.ndarray:
        return count_intersections(
            [arrays[row] for row in left], [arrays[row] for row in right]
        )

    max_overlap = np.minimum(n_shared[left, None], n_shared[right])
    candidates = settings.reaches(
        max_overlap, sizes[left, None] + sizes[right] - max_overlap
    )
    candidates &= count_overlaps(rarest_prefixes) > 0
    if low == high:
        candidates &= left[:, None] < right
    for order in _extra_order_multipliers(settings):
        if candidates.any():
            prefixes = [
                _get_prefix(shared, order, len(prefix))
                for shared, prefix in zip(sets, rarest_prefixes)
            ]
            candidates &= count_overlaps(prefixes) > 0

    rows = candidates.any(axis=1)
    columns = candidates.any(axis=0)
    left, right, candidates = left[rows], right[columns], candidates[rows][:, columns]
    intersection = count_overlaps(sets)
    union = sizes[left, None] + sizes[right] - intersection
    rows, columns = np.nonzero(candidates & settings.reaches(intersection, union))
    accumulator = LinkAccumulator(tile["node"].to_numpy(), tile["copies"].to_numpy())
    accumulator.add(left[rows], right[columns])
    return accumulator.table()
