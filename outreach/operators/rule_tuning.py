"""Tune the rule-based scorer's weights. Any number of weight sets is scored in one pass."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from outreach.functions.sql import aggregate, array_expr, literal, create_literal_df
from outreach.operators.joins import fill_missing_combinations
from outreach.operators.labels import confident
from outreach.operators.rule import (
    DEFAULT_WEIGHTS,
    SIGNAL_FEATURES,
    RuleWeights,
    rank_channels,
    scale_signals,
    weights_array,
)
from outreach.periods import customer_key


def labelled_signals(
    features: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Scale the signals over all customers, then join them to the confident labels."""
    join_keys = customer_key(features)
    return scale_signals(features).join(
        confident(labels).select(*join_keys, "label_channel"), join_keys, how
    )


def ablate_signals(
    features: DataFrame, labels: DataFrame, weights: RuleWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Drop each signal in turn and report the accuracy and how many top-ranked channels change."""
    variant_names = ["none", *weights._fields]
    variants = [weights, *(weights._replace(**{name: 0.0}) for name in weights._fields)]
    signals_struct = f"struct({', '.join(SIGNAL_FEATURES)}) AS signals"
    signals = labelled_signals(features, labels, "left").selectExpr("*", signals_struct)
    with_baseline = rank_channels(signals, weights_array(weights), places=1).selectExpr(
        "signals.*", "label_channel", "rank_1 AS usual_choice"
    )
    metrics = aggregate(
        _rank_variants(with_baseline, variants, places=3),
        ["variant_no"],
        "count_if(rank_1 != usual_choice) AS n_changed",
        "count(label_channel) AS n_evaluated",
        "avg(double(label_channel = rank_1)) AS accuracy",
        "avg(double(label_channel IN (rank_1, rank_2, rank_3))) AS top3_accuracy",
    )
    named_metrics = metrics.selectExpr(
        f"{literal(variant_names)}[variant_no] AS dropped_signal", "*"
    )
    count_columns = ["n_changed", "n_evaluated"]
    return fill_missing_combinations(
        named_metrics.drop("variant_no"),
        {"dropped_signal": variant_names},
        count_columns,
    )


def search_weights(
    train: DataFrame,
    holdout: DataFrame,
    initial_weights: RuleWeights = DEFAULT_WEIGHTS,
    step_size: float = 0.5,
    max_steps: int = 10,
) -> DataFrame:
    """Run a greedy coordinate search over the weights until top-1 hits on `train` stop improving.

    Both inputs come from `labelled_signals`. `train` is scanned once per step, so materialize it
    first. Returns the initial weights and every accepted step. `holdout` is used only for
    evaluation and never affects the search.
    """
    weight_history = [initial_weights]
    train_hits = _collect_hit_counts(train, [initial_weights])
    for _ in range(max_steps):
        candidates = list(_neighbour_weights(weight_history[-1], step_size))
        hits = _collect_hit_counts(train, candidates)
        if max(hits) <= train_hits[-1]:
            break
        weight_history.append(candidates[hits.index(max(hits))])
        train_hits.append(max(hits))

    columns = [
        "round_no",
        *(f"w_{name}" for name in initial_weights._fields),
        "train_hits",
    ]
    rows = [
        (round_no, *map(float, weights), train_hits[round_no])
        for round_no, weights in enumerate(weight_history)
    ]
    holdout_hits = _count_hits(holdout, weight_history).withColumnRenamed(
        "variant_no", "round_no"
    )
    return (
        create_literal_df(train.sparkSession, columns, rows)
        .join(holdout_hits, "round_no", "left")
        .selectExpr(
            *columns[:-1],
            "bigint(train_hits) AS train_hits",
            "coalesce(hits, 0) AS holdout_hits",
        )
    )


def _neighbour_weights(weights: RuleWeights, step_size: float) -> Iterator[RuleWeights]:
    """Yield candidates in tie-break order: earlier weights first, increase before decrease."""
    for name, weight in weights._asdict().items():
        for new_weight in (weight + step_size, weight - step_size):
            candidate = weights._replace(**{name: new_weight})
            if new_weight >= 0 and any(candidate):
                yield candidate


def _rank_variants(
    signals: DataFrame, variants: Sequence[RuleWeights], places: int
) -> DataFrame:
    explode_expr = f"posexplode({array_expr(map(weights_array, variants))}) AS (variant_no, weights)"
    return rank_channels(signals.selectExpr("*", explode_expr), "weights", places)


def _count_hits(signals: DataFrame, variants: Sequence[RuleWeights]) -> DataFrame:
    ranked = _rank_variants(signals, variants, places=1)
    return aggregate(ranked, ["variant_no"], "count_if(rank_1 = label_channel) AS hits")


def _collect_hit_counts(
    signals: DataFrame, variants: Sequence[RuleWeights]
) -> list[int]:
    hits_by_variant = dict(_count_hits(signals, variants).collect())
    return [hits_by_variant.get(variant_no, 0) for variant_no in range(len(variants))]
