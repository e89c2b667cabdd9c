"""Blocking for the Jaccard join: decide which shingle sets are compared in which task.

Sets are grouped into blocks of bounded size, and a pair of blocks is a tile. `sets` has one row per
distinct set, keyed by `copy_key` and `node`; `contents` holds its `prefix`, its extra prefixes
(`further`) and its `shingles`, which are joined last. Sets in the same cluster (the `clan` column)
are already known to be connected and are not compared again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData

from outreach.functions.sql import aggregate
from outreach.llm.jaccard_settings import JaccardSettings
from outreach.operators.joins import join_salted
from outreach.sources.storage import materialize

NO_CLUSTER = "''"

_SET_KEY = ["copy_key", "node"]
_PROBE_COLUMNS = [*_SET_KEY, "copies", "n_shingles", "block", "other"]
# A shingle is hot if more blocks than this have it in a prefix. Each such block selects up to
# _SEED_BLOCKS others for the seed pass.
_HOT_SHINGLE_BLOCKS = 8
_SEED_BLOCKS = 2
_CHAIN_BLOCKS = 100_000
# If at most this many sets in a block have a given prefix shingle, they are paired individually.
_MAX_INLINE_SETS = 4


def assign_blocks(sets: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Assign a `block` per `anchor` and `clan`, splitting oversized groups into several blocks."""
    group_keys = ["anchor", "clan"]
    block_counts = aggregate(
        sets, group_keys, f"{_block_count_expr(settings)} AS parts"
    )
    return join_salted(sets, block_counts, group_keys, "copy_key").selectExpr(
        *sets.columns,
        "xxhash64(anchor, clan, pmod(xxhash64(copy_key), parts)) AS block",
    )


def build_candidate_tiles(
    sets: DataFrame, contents: DataFrame, settings: JaccardSettings
) -> GroupedData:
    """Build tiles that cover every candidate pair exactly once, except pairs within a cluster.

    A set probes only blocks that contain one of its prefix shingles. If that is the first shingle
    two sets share, their overlap is limited to the shingles from that position on, which bounds the
    size of a matching set (positional filter).
    """
    max_size_expr = settings.largest_partner("n_shingles", "n_shared - place")
    postings = (
        sets.join(contents, _SET_KEY)
        .selectExpr(*sets.columns, "posexplode(prefix) AS (place, token)")
        .selectExpr(
            *_PROBE_COLUMNS[:-1], "clan", "token", f"{max_size_expr} AS largest_partner"
        )
    )
    # The number of sets per block is bounded, so collect_list is safe.
    block_index = aggregate(
        postings,
        ["token", "clan", "block"],
        "collect_list(struct(copy_key, node, copies, n_shingles, largest_partner)) AS members",
        "min(n_shingles) AS smallest",
        "max(largest_partner) AS accepts",
    )
    block_index = materialize(block_index, "holders")
    probe_blocks = materialize(_find_probe_blocks(block_index), "meetings")
    probes = (
        probe_blocks.join(
            block_index.select("token", "block", "members"), ["token", "block"]
        )
        .selectExpr(*probe_blocks.columns, "inline(members)")
        .filter("smallest <= largest_partner AND n_shingles <= accepts")
    )
    block_probes = probes.filter("partners IS NULL").select(*_PROBE_COLUMNS)
    pairs = probes.selectExpr(
        *_PROBE_COLUMNS, "explode(partners) AS partner"
    ).distinct()
    filtered_pairs = _apply_extra_prefix_filters(
        pairs, sets.join(contents, _SET_KEY), settings
    )
    return _group_into_tiles(
        block_probes.union(filtered_pairs.select(*_PROBE_COLUMNS)).distinct(), contents
    )


def select_seed_pairs(sets: DataFrame, contents: DataFrame) -> DataFrame:
    """Pair each `block` that has hot shingles with a few `other` blocks, ranked by overlap."""
    postings = sets.join(contents, _SET_KEY).selectExpr(
        "block", "explode(prefix) AS token"
    )
    block_index = materialize(
        aggregate(postings, ["token", "block"], "count(*) AS holding"), "holders"
    )
    hot_tokens = aggregate(block_index, ["token"], "count(*) AS blocks").filter(
        f"blocks > {_HOT_SHINGLE_BLOCKS}"
    )
    # Each token splits a very large group into different chains, so their union still connects it.
    chain_key = f"token, pmod(xxhash64(token, block), ceil(blocks / {_CHAIN_BLOCKS}))"
    next_block_expr = (
        f"lead(block) OVER (PARTITION BY {chain_key} ORDER BY holding, block) AS other"
    )
    chained = join_salted(block_index, hot_tokens, ["token"], "block").selectExpr(
        "*", next_block_expr
    )
    block_pairs = chained.filter("other IS NOT NULL")
    rank_expr = (
        "row_number() OVER (PARTITION BY block ORDER BY shared DESC, other) AS rank"
    )
    ranked = aggregate(
        block_pairs, ["block", "other"], "sum(holding) AS shared"
    ).selectExpr("*", rank_expr)
    symmetric_expr = "stack(2, block, other, other, block) AS (block, other)"
    return (
        ranked.filter(f"rank <= {_SEED_BLOCKS}").selectExpr(symmetric_expr).distinct()
    )


def build_full_tiles(
    sets: DataFrame, contents: DataFrame, block_pairs: DataFrame
) -> GroupedData:
    """Build one tile per block pair, containing all sets of both blocks."""
    return _group_into_tiles(
        sets.join(block_pairs, "block").select(*_PROBE_COLUMNS), contents
    )


def assign_clusters(
    sets: DataFrame, roots: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Mark each component too large for one block as a cluster, then reassign the blocks."""
    with_roots = sets.join(roots, "node", "left").selectExpr(
        "*", "coalesce(parent, node) AS root"
    )
    with_roots = materialize(with_roots.drop("parent", "clan", "block"), "rooted")
    components = aggregate(
        with_roots, ["root"], f"{_block_count_expr(settings)} > 1 AS is_clan"
    )
    clustered = join_salted(
        with_roots, components.filter("is_clan"), ["root"], "copy_key", "left"
    )
    clustered = clustered.selectExpr(
        *with_roots.drop("root", "anchor").columns,
        "if(is_clan, 0, anchor) AS anchor",
        f"if(is_clan, string(root), {NO_CLUSTER}) AS clan",
    )
    return assign_blocks(materialize(clustered, "clans"), settings)


def _block_count_expr(settings: JaccardSettings) -> str:
    fill_ratios = (
        f"count(*) / {settings.block_sets}, sum(n_shared) / {settings.block_shingles}"
    )
    return f"ceil(greatest({fill_ratios}))"


def _find_probe_blocks(block_index: DataFrame) -> DataFrame:
    """Return the `other` blocks to probe for each `token` and `block`, with their size bounds.

    If the token occurs in only a few sets of each block, `partners` lists those of the other block.
    """
    inline_keys_expr = (
        f"IF(size(members.node) <= {_MAX_INLINE_SETS}, members.copy_key, NULL)"
    )
    sources = block_index.selectExpr(
        "token", "clan", "block", f"{inline_keys_expr} IS NOT NULL AS has_few"
    )
    targets = block_index.selectExpr(
        "token",
        "clan AS other_clan",
        "block AS other",
        "size(members.node) AS holding",
        f"{inline_keys_expr} AS partners",
        "smallest",
        "accepts",
    )
    # Join to clusters before their blocks, so that pairs within a cluster are never generated.
    clusters = targets.select("token", "other_clan").distinct()
    cluster_probes = join_salted(sources, clusters, ["token"], "block")
    cluster_probes = materialize(
        cluster_probes.filter(f"clan != other_clan OR clan = {NO_CLUSTER}"), "facing"
    )
    return (
        join_salted(cluster_probes, targets, ["token", "other_clan"], "block")
        .filter("block != other OR holding > 1")
        .selectExpr(
            "token",
            "block",
            "other",
            "smallest",
            "accepts",
            "IF(has_few AND block != other, partners, NULL) AS partners",
        )
    )


def _apply_extra_prefix_filters(
    pairs: DataFrame, sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Keep the (set, `partner`) pairs whose prefixes overlap enough under every extra ordering.

    Up to the end of whichever prefix ends first, the overlap of the sets equals that of the
    prefixes. Beyond that point, it is bounded by the suffix length of that prefix's set.
    """
    suffix_length = "n_shared - size(further[0])" if settings.orders > 1 else "n_shared"
    signatures = sets.selectExpr(
        "copy_key", f"struct(n_shingles, further, {suffix_length} AS rest)"
    )
    max_overlap = "size(a) - size(array_except(a, b)) + greatest(own.rest, theirs.rest)"
    size_filter = f"theirs.n_shingles <= {settings.largest_partner('own.n_shingles', max_overlap)}"
    return (
        pairs.join(signatures.toDF("copy_key", "own"), "copy_key")
        .join(signatures.toDF("partner", "theirs"), "partner")
        .filter(
            f"forall(zip_with(own.further, theirs.further, (a, b) -> {size_filter}), fits -> fits)"
        )
    )


def _group_into_tiles(probes: DataFrame, contents: DataFrame) -> GroupedData:
    tile_key_exprs = "least(block, other) AS low", "greatest(block, other) AS high"
    return (
        probes.join(contents, _SET_KEY)
        .selectExpr("*", *tile_key_exprs)
        .groupBy("low", "high")
    )
