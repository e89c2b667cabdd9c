"""Deterministic sampling: the same rows and seed give the same result on any cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from outreach.functions.draws import random_bits, random_fraction, random_position
from outreach.functions.sql import aggregate, array_expr, literal
from outreach.operators.joins import join_lookup
from outreach.operators.ordered import add_row_numbers
from outreach.sources.storage import materialize
from outreach.vocabulary import CHANNELS

DEFAULT_SEED = 42


def resample(
    df: DataFrame, key: str, size: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `size` rows independently with replacement, by default the input row count.

    `key` must be unique. The first output column is the 1-based `draw_no`.
    """
    n_rows = df.count()
    size = n_rows if size is None else size
    if size < 0 or (size > 0 and n_rows == 0):
        raise ValueError(f"Cannot draw {size} rows from {n_rows}")
    position = random_position("id", seed, str(max(n_rows, 1)))
    draw_ids = df.sparkSession.range(1, size + 1)
    draws = draw_ids.selectExpr("id AS draw_no", f"{position} AS row_no")
    return draws.join(add_row_numbers(df, [], [key]), "row_no").select(
        "draw_no", *df.columns
    )


def stratified_folds(
    df: DataFrame, key: str, stratum: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a 1-based `fold_no`, assigned round-robin in random order within each stratum."""
    if n_folds < 2:
        raise ValueError(f"At least two folds are needed, got {n_folds}")
    with_sort_key = df.selectExpr("*", f"{random_bits(key, seed)} AS lot")
    # Start each stratum at a random fold so that remainder rows do not all land in the first one.
    fold_offset = random_position(stratum, seed, str(n_folds))
    fold_no = f"int((row_no + {fold_offset}) % {n_folds} + 1) AS fold_no"
    return add_row_numbers(with_sort_key, [stratum], ["lot", key]).selectExpr(
        *df.columns, fold_no
    )


def channel_mix(
    customers: DataFrame, touchpoints: DataFrame, group_column: str
) -> DataFrame:
    """Return `weights` per customer group: touchpoint counts by channel, or 1 each if none."""
    indexes = range(len(CHANNELS))
    count_exprs = (
        f"count_if(channel = {literal(CHANNELS[i])}) AS n_{i}" for i in indexes
    )
    customer_counts = aggregate(touchpoints, ["customer_id"], *count_exprs)
    with_counts = customers.join(customer_counts, "customer_id", "left")
    totals = array_expr(f"coalesce(sum(n_{i}), 0)" for i in indexes)
    weights = (
        f"IF(array_max({totals}) > 0, {totals}, array_repeat(1L, {len(CHANNELS)}))"
    )
    return aggregate(with_counts, [group_column], f"{weights} AS weights")


def assign_weighted(
    df: DataFrame,
    key: str,
    weights: DataFrame,
    group_column: str,
    choices: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `choice`, sampled using the `weights` array of the row's group, and its `probability`."""
    indexes = range(len(choices))
    cumulative_weights = array_expr(
        " + ".join(f"weights[{j}]" for j in range(i + 1)) for i in indexes
    )
    bounds = materialize(
        weights.selectExpr(group_column, "weights", f"{cumulative_weights} AS bounds"),
        "weights",
    )
    total_weight = f"bounds[{indexes[-1]}]"
    choice_index = " + ".join(
        ["0", *(f"int(point >= bounds[{i}])" for i in indexes[:-1])]
    )
    return (
        join_lookup(df, bounds, [group_column], key)
        .selectExpr("*", f"{random_fraction(key, seed)} * {total_weight} AS point")
        .selectExpr("*", f"{choice_index} AS drawn")
        .selectExpr(
            *df.columns,
            f"{literal(list(choices))}[drawn] AS choice",
            f"weights[drawn] / {total_weight} AS probability",
        )
    )


def match_randomly(
    df: DataFrame,
    key: str,
    candidates: DataFrame,
    candidate_key: str,
    join_key: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Match each row to a random candidate with the same non-null `join_key`.

    Adds `n_candidates` and `matched`, which is null if there are no candidates. Each row looks up
    a single candidate by row number, which avoids a many-to-many join.
    """
    valid_candidates = candidates.filter(f"{join_key} IS NOT NULL").selectExpr(
        join_key, f"{candidate_key} AS matched"
    )
    numbered = materialize(
        add_row_numbers(valid_candidates, [join_key], ["matched"]), "candidates"
    )
    group_sizes = numbered.filter("row_no = 1").select(join_key, "group_size")
    draws = join_lookup(df, group_sizes, [join_key], key).selectExpr(
        "*", f"{random_position(key, seed, 'group_size')} AS row_no"
    )
    matched = join_lookup(draws, numbered.drop("group_size"), [join_key, "row_no"], key)
    return matched.selectExpr(
        *df.columns, "coalesce(group_size, 0) AS n_candidates", "matched"
    )


def mask_values(
    df: DataFrame, key: str, column: str, rate: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `is_masked`, true with probability `rate`, and `masked`: `column`, or null if masked."""
    if not 0 <= rate <= 1:
        raise ValueError(f"The rate must lie between 0 and 1, got {rate}")
    is_masked = f"{random_fraction(key, seed)} < {literal(float(rate))}"
    flagged = df.selectExpr("*", f"{is_masked} AS is_masked")
    return flagged.selectExpr("*", f"IF(is_masked, NULL, {column}) AS masked")
