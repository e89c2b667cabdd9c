"""Multiclass gradient boosting with checkpointing and early stopping.

MLlib's gradient boosting is binary only and supports neither resuming nor early-stopping patience.
This implementation bins the features once into cached blocks. Each tree level takes one pass that
sums the per-block histograms with a tree reduction, without shuffling any rows.

The fitted trees are the only training state, since scores can be recomputed from them. They are
checkpointed every few rounds and replayed to recover a lost block or resume an interrupted fit.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cache, partial
from itertools import chain, islice

import numpy as np
from pyspark import RDD
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions.draws import random_bits
from outreach.functions.sql import aggregate
from outreach.functions.trees import Tree, tree_from_json
from outreach.model.rounds import (
    Loss,
    run_boosting_rounds,
    should_stop_early,
    rounds_to_keep,
)
from outreach.model.row_blocks import FeatureBins, Path, RowBlock
from outreach.model.scoring import FeatureOverrides, predict_class_scores
from outreach.model.settings import ModelSettings
from outreach.session import UNCOMPRESSED_CACHE, tree_reduce
from outreach.sources.storage import fingerprint, read_json, write_json

# Spark conf key for the maximum training rows per block. It does not affect the fitted model.
BLOCK_ROWS_SETTING = "spark.outreach.boostingBlockRows"
_BLOCK_ROWS = 50_000
_MAX_BLOCKS_PER_TASK = 16
_ROUNDS_PER_SAVE = 15
_MAX_BINS = 32
# Approximate sample size for computing bin edges. All rows are still binned and used for training.
_EDGE_ROWS = 50_000


class CheckpointMismatchError(ValueError):
    """A folder holds the progress of a fit on other rows or with other settings."""


@dataclass(frozen=True)
class BoostedTrees:
    """A boosted ensemble: the retained trees and the per-round training and validation log loss."""

    trees: Sequence[Tree]
    losses: Sequence[Loss]
    # Number of rounds restored from checkpoints when the fit started.
    resumed_after: int = 0

    @classmethod
    def from_json(cls, payload: Mapping) -> BoostedTrees:
        trees = map(tree_from_json, payload["trees"])
        losses = map(tuple, payload["losses"])
        return cls(list(trees), list(losses), payload.get("resumed_after", 0))

    def to_json(self) -> dict:
        return asdict(self)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `probability` vector column, like an MLlib classifier. `inputs` may be an array."""
        is_vector = dict(df.dtypes)["inputs"] == "vector"
        scores = predict_class_scores(
            self.trees, vector_to_array("inputs") if is_vector else df.inputs
        )
        scored_df = df.withColumn(
            "odds", F.transform(scores, lambda score: F.exp(score))
        )
        probabilities = F.expr(
            "transform(odds, odd -> odd / aggregate(odds, 0D, (a, b) -> a + b))"
        )
        return scored_df.select(
            *df.columns, array_to_vector(probabilities).alias("probability")
        )

    def chances_under(self, inputs: Column, variants: FeatureOverrides) -> Column:
        """Return the probabilities of `transform` for the original row, then for each variant."""

        def softmax(scores: Column) -> Column:
            exp_scores = F.transform(scores, lambda score: F.exp(score))
            return F.aggregate(
                exp_scores,
                F.lit(0.0),
                lambda acc, x: acc + x,
                lambda total: F.transform(exp_scores, lambda x: x / total),
            )

        return F.transform(
            predict_class_scores(self.trees, inputs, variants=variants), softmax
        )


@dataclass(frozen=True)
class _CheckpointStore:
    """A checkpoint directory with one file per batch of rounds, each tagged with `fit` metadata."""

    spark: SparkSession
    folder: str
    fit: Mapping[str, object]

    def read(self) -> Iterator[BoostedTrees]:
        """Yield checkpoints in order, stopping at the first missing or truncated file."""
        n_rounds = 0
        while payload := read_json(self.spark, self._path(n_rounds)):
            if mismatched := [
                name
                for name, value in self.fit.items()
                if payload["fit"][name] != value
            ]:
                mismatched_names = " and ".join(mismatched)
                raise CheckpointMismatchError(
                    f"{self.folder} holds a fit with other {mismatched_names}"
                )
            n_rounds += len(payload["trees"])
            yield BoostedTrees.from_json(payload)

    def write(self, round_offset: int, checkpoint: BoostedTrees) -> None:
        write_json(
            self.spark,
            self._path(round_offset),
            {"fit": self.fit, **checkpoint.to_json()},
        )

    def _path(self, round_offset: int) -> str:
        return f"{self.folder}/from_round_{round_offset + 1:05d}.json"


def fit_boosted(
    df: DataFrame,
    settings: ModelSettings,
    validation_filter: str = "false",
    progress_dir: str | None = None,
    stop_after: int | None = None,
) -> BoostedTrees:
    """Fit boosted trees on `df`, holding out rows that match the SQL predicate `validation_filter`.

    If there are validation rows, training stops once their loss has not improved for
    `settings.patience` rounds, and the trees up to the best round are kept. Rounds are checkpointed
    to `progress_dir`, and those already there are not refitted. `stop_after` caps the total number
    of rounds, including restored ones.
    """
    df = df.withColumn("x", vector_to_array("inputs")).selectExpr(
        "x",
        "label_index",
        "coalesce(weight, 0) AS weight",
        f"{validation_filter} AS validates",
        f"{random_bits('customer_id', settings.seed + 2)} AS lot",
    )
    n_rows, digest = fingerprint(df)
    fit_metadata = {"training rows": [n_rows, digest], "settings": asdict(settings)}
    store = progress_dir and _CheckpointStore(
        df.sparkSession, progress_dir, fit_metadata
    )
    checkpoints = list(store.read()) if store else []
    trees = [tree for checkpoint in checkpoints for tree in checkpoint.trees]
    losses = [loss for checkpoint in checkpoints for loss in checkpoint.losses]
    resumed_after = len(trees)
    max_rounds = (
        settings.n_rounds if stop_after is None else min(stop_after, settings.n_rounds)
    )

    def should_continue() -> bool:
        return len(trees) < max_rounds and not should_stop_early(
            losses, settings.patience
        )

    if should_continue():
        bins = _fit_bins(df.filter(f"pmod(lot, {math.ceil(n_rows / _EDGE_ROWS)}) = 0"))
        with _persist_temporarily(_build_blocks(df, n_rows, bins, settings)) as blocks:
            boost_fn = (
                _boost_in_place
                if blocks.getNumPartitions() == 1
                else _boost_distributed
            )
            while should_continue():
                end_round = min(max_rounds, len(trees) + _ROUNDS_PER_SAVE)
                checkpoint = boost_fn(
                    blocks, tuple(trees), losses, end_round, bins, settings
                )
                if store:
                    store.write(len(trees), checkpoint)
                trees, losses = [*trees, *checkpoint.trees], [
                    *losses,
                    *checkpoint.losses,
                ]
    n_retained = rounds_to_keep(losses[:max_rounds], settings.patience)
    return BoostedTrees(trees[:n_retained], losses[:max_rounds], resumed_after)


def _fit_bins(df: DataFrame) -> FeatureBins:
    """Compute weighted quantile bins for each feature.

    Each value is weighted by the square root of its row count, so a frequent value, such as zero
    activity, gets its own bin without using up the others.
    """
    exploded_df = df.selectExpr("posexplode_outer(x) AS (feature, value)").filter(
        "feature IS NOT NULL"
    )
    weights_df = aggregate(
        exploded_df, exploded_df.columns, "ceil(sqrt(count(*))) AS mass"
    )
    cumulative_weight = (
        "sum(mass) OVER (PARTITION BY feature ORDER BY value) - mass / 2"
    )
    bin_expr = f"int({_MAX_BINS} * ({cumulative_weight}) / sum(mass) OVER (PARTITION BY feature)) AS bin_no"
    edges_df = aggregate(
        weights_df.selectExpr("*", bin_expr),
        ["feature", "bin_no"],
        "max(value) AS edge",
    )
    feature_edges = aggregate(
        edges_df, ["feature"], "sort_array(collect_list(edge))"
    ).collect()
    return FeatureBins([edges[:-1] for _, edges in sorted(feature_edges)])


def _build_blocks(
    df: DataFrame, n_rows: int, bins: FeatureBins, settings: ModelSettings
) -> RDD:
    """Build binned row blocks, several per partition to limit task waves and partial histograms."""
    rows_per_block = int(df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(_BLOCK_ROWS)))
    n_blocks = math.ceil(n_rows / rows_per_block)
    n_cores = max(df.sparkSession.sparkContext.defaultParallelism, 2)
    n_tasks = min(
        n_blocks, n_cores * math.ceil(n_blocks / (n_cores * _MAX_BLOCKS_PER_TASK))
    )

    def split_into_blocks(partition: Iterator[tuple]) -> Iterator[RowBlock]:
        for first_row in partition:
            yield RowBlock(
                chain([first_row], islice(partition, rows_per_block - 1)),
                bins,
                settings,
            )

    return df.repartition(n_tasks, "lot").rdd.mapPartitions(split_into_blocks)


def _boost_distributed(blocks: RDD, earlier: Sequence[Tree], *plan) -> BoostedTrees:
    """Fit a batch of rounds with one job per pass. `plan` is forwarded to `run_boosting_rounds`."""
    round_offset = len(earlier)
    with _persist_temporarily(
        blocks.map(lambda block: block.catch_up(earlier))
    ) as scored_blocks:

        def compute_stats(trees: Sequence[Tree], nodes: Sequence[Path]) -> tuple:
            block_stats = scored_blocks.map(
                partial(_measure_block, trees[round_offset:], round_offset, nodes)
            )
            return tree_reduce(
                block_stats, lambda left, right: tuple(map(np.add, left, right))
            )

        return BoostedTrees(*run_boosting_rounds(compute_stats, earlier, *plan))


def _measure_block(
    recent: Sequence[Tree], first: int, nodes: Sequence[Path], block: RowBlock
) -> tuple:
    _freeze_loaded_modules()
    return block.catch_up(recent, first).measure(nodes)


@cache
def _freeze_loaded_modules() -> None:
    """Exclude loaded modules from the worker's per-task GC; scanning them is slower than a pass."""
    gc.collect()
    gc.freeze()


def _boost_in_place(blocks: RDD, earlier: Sequence[Tree], *plan) -> BoostedTrees:
    """Fit a batch of rounds on a single block. With nothing to reduce, all passes share one job."""

    def boost_block(block: RowBlock) -> dict:
        def compute_stats(trees: Sequence[Tree], nodes: Sequence[Path]) -> tuple:
            return block.catch_up(trees).measure(nodes)

        trees, losses = run_boosting_rounds(compute_stats, earlier, *plan)
        return {
            "trees": [t if isinstance(t, list) else asdict(t) for t in trees],
            "losses": losses,
        }

    return BoostedTrees.from_json(*blocks.map(boost_block).collect())


@contextmanager
def _persist_temporarily(blocks: RDD) -> Iterator[RDD]:
    try:
        yield blocks.persist(UNCOMPRESSED_CACHE)
    finally:
        blocks.unpersist()
