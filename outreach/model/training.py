"""Training set preparation, model fitting and cross-validation."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import product
from statistics import fmean, pstdev
from typing import NamedTuple

from pyspark.sql import DataFrame

from outreach.functions.sql import aggregate, map_values, is_in, create_literal_df
from outreach.model.boosting import fit_boosted
from outreach.model.classifier import ChannelModel
from outreach.model.encoding import FeatureEncoding, compute_class_shares
from outreach.model.learners import apply_stages, fit_stages
from outreach.model.settings import FULL_SIZE, ModelSettings
from outreach.operators.feature_checks import (
    NOT_FEATURES,
    categorical_features,
    varying_features,
)
from outreach.operators.labels import confident
from outreach.operators.sampling import stratified_folds
from outreach.session import run_in_parallel
from outreach.sources.storage import materialize
from outreach.vocabulary import SORTED_CHANNELS

_CLASS_INDEX_BY_CHANNEL = {
    channel: index for index, channel in enumerate(SORTED_CHANNELS)
}
_PASSTHROUGH_COLUMNS = ["customer_id", "fold_no", "label_index"]

# Spark config key: the maximum number of rows per core that concurrent fits may hold in total.
FIT_ROWS_SETTING = "spark.outreach.fitRowsPerCore"
_DEFAULT_FIT_ROWS_PER_CORE = 400_000


class FoldScore(NamedTuple):
    fold_no: int
    n_test: int
    n_rounds: int
    accuracy: float


def filter_trainable_labels(
    customers: DataFrame, labels: DataFrame, confident_only: bool = True
) -> DataFrame:
    """Return the labels that belong to one of `customers` and name a known channel."""
    eligible_df = confident(labels) if confident_only else labels
    valid_df = eligible_df.filter(is_in("label_channel", SORTED_CHANNELS))
    return valid_df.join(customers, "customer_id", "left_semi").select(
        "customer_id", "label_channel"
    )


def build_training_set(features: DataFrame, targets: DataFrame) -> DataFrame:
    """Join `targets` to their features on `customer_id` and add the `label_index` column."""
    inputs_df = features.drop(*NOT_FEATURES - {"customer_id"})
    indexed_df = targets.selectExpr(
        "*", f"{map_values('label_channel', _CLASS_INDEX_BY_CHANNEL)} AS label_index"
    )
    return indexed_df.join(inputs_df, "customer_id")


def with_balanced_weights(
    df: DataFrame, class_counts: Mapping[int, int] | None = None
) -> DataFrame:
    """Add a `weight` column with mean 1 that gives every class present the same total weight."""
    if class_counts is None:
        class_counts = dict(aggregate(df, ["label_index"], "count(*)").collect())
    weights = {
        index: sum(class_counts.values()) / (len(class_counts) * n)
        for index, n in class_counts.items()
    }
    return df.selectExpr("*", f"double({map_values('label_index', weights)}) AS weight")


def accuracy_mean_and_std(scores: Sequence[FoldScore]) -> tuple[float, float]:
    """Return the mean and population standard deviation of the fold accuracies."""
    accuracies = [score.accuracy for score in scores]
    return fmean(accuracies), pstdev(accuracies)


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return how many fits on `n_rows` rows may run at once, as each caches its own copy."""
    rows_per_core = int(
        spark.conf.get(FIT_ROWS_SETTING, str(_DEFAULT_FIT_ROWS_PER_CORE))
    )
    return max(
        1, rows_per_core * spark.sparkContext.defaultParallelism // max(n_rows, 1)
    )


class TrainingSet:
    """Packed training rows with fold assignments, cached for the duration of a `with` block.

    Pass materialized tables: cached partitions are recomputed from them if an executor is lost.
    Rows are partitioned and sorted by customer, with a partition count that depends only on the row
    count, so a seed gives the same model on any cluster. Boosted fits checkpoint their rounds under
    `progress_dir` and resume from there when rerun.
    """

    def __init__(
        self,
        features: DataFrame,
        labels: DataFrame,
        settings: ModelSettings = FULL_SIZE,
        progress_dir: str | None = None,
    ) -> None:
        self.spark = features.sparkSession
        self.settings = settings
        self.progress_dir = progress_dir

        categorical_cols = categorical_features(features)

        def prepare_labels() -> tuple[DataFrame, list, DataFrame]:
            targets = filter_trainable_labels(features, labels, settings.confident_only)
            targets = materialize(targets, "targets")
            folds_df = stratified_folds(
                targets, "customer_id", "label_channel", settings.n_folds, settings.seed
            )
            folds_df = materialize(folds_df, "folds")
            collect_counts = aggregate(
                folds_df, ["fold_no", "label_channel"], "count(*)"
            ).collect
            shares_df = compute_class_shares(
                build_training_set(features, folds_df),
                categorical_cols,
                settings.n_folds,
            )
            return folds_df, *run_in_parallel(
                self.spark, [collect_counts, partial(materialize, shares_df, "shares")]
            )

        tasks = [partial(varying_features, features), prepare_labels]
        numeric_cols, (folds_df, self._cell_sizes, shares_df) = run_in_parallel(
            self.spark, tasks
        )
        self.encoding = FeatureEncoding(numeric_cols, categorical_cols, shares_df)
        self.n_rows = sum(self.class_sizes().values())
        if self.n_rows == 0:
            raise ValueError("No customer has both features and a label to train on")
        # Join with the final partitioning so that the features are shuffled only once.
        partitioning = _num_partitions(self.n_rows), "customer_id"
        packed_df = self.encoding.pack(features, ["customer_id"])
        labelled_df = build_training_set(packed_df, folds_df.repartition(*partitioning))
        # The class shares of all folds take more space than a row's numeric features, so cache
        # them only when that avoids a shuffle.
        if not self.encoding.is_broadcast:
            labelled_df = self.encoding.add_shares(
                labelled_df, _PASSTHROUGH_COLUMNS, training=True
            )
        self._rows = labelled_df.repartition(*partitioning).sortWithinPartitions(
            "customer_id"
        )

    def __enter__(self) -> TrainingSet:
        self._rows.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._rows.unpersist()

    def fit(
        self, settings: ModelSettings | None = None, stop_after: int | None = None
    ) -> ChannelModel:
        """Fit on all rows without early stopping. `stop_after` caps the boosting rounds."""
        settings = settings or self.settings
        progress_dir = self.progress_dir and f"{self.progress_dir}/all_rows"
        stages = fit_stages(self._vectors(), settings, False, progress_dir, stop_after)
        return ChannelModel(stages, self.encoding, settings, {"n_train": self.n_rows})

    def boost_until_best(self, fold_no: int = 1) -> ChannelModel:
        """Boost on the other folds with early stopping on `fold_no`, keeping the best round."""
        settings = replace(self.settings, learner="boosted")
        progress_dir = self._trial_dir(f"until_best_on_{fold_no}", settings)
        stage = fit_boosted(
            self._vectors(fold_no), settings, f"fold_no = {fold_no}", progress_dir
        )
        n_train = self.class_sizes(fold_no).total()
        return ChannelModel([stage], self.encoding, settings, {"n_train": n_train})

    def cross_validate(
        self, settings: ModelSettings | None = None, stop_after: int | None = None
    ) -> list[FoldScore]:
        """Score each fold with a model that used it for neither training nor early stopping."""
        folds = sorted({fold_no for fold_no, _, _ in self._cell_sizes})
        if len(folds) < self.settings.n_folds:
            raise ValueError(
                f"{self.n_rows} rows are too few for {self.settings.n_folds} folds"
            )
        score_fold = partial(
            self._score_fold, settings=settings or self.settings, stop_after=stop_after
        )
        parallelism = max_concurrent_fits(self.spark, self.n_rows)
        return run_in_parallel(
            self.spark, (partial(score_fold, fold_no) for fold_no in folds), parallelism
        )

    def fold_report(self) -> DataFrame:
        """Return `cross_validate` as a DataFrame, with the accuracy mean and std on every row."""
        scores = self.cross_validate()
        columns = [*FoldScore._fields, "accuracy_mean", "accuracy_std"]
        rows = [(*score, *accuracy_mean_and_std(scores)) for score in scores]
        return create_literal_df(self.spark, columns, rows).selectExpr(
            "fold_no",
            f"{self.n_rows}L AS n_total",
            "bigint(n_test) AS n_test",
            *columns[2:],
        )

    def search(self, n_rounds: Sequence[int], max_leaves: Sequence[int]) -> DataFrame:
        """Run a cross-validated grid search on the same folds. Ties go to the smallest model.

        A boosted model is a prefix of any with more rounds, so each fold and tree size needs only
        one fit, which is stopped and scored at each of `n_rounds` and resumed from its checkpoint.
        """
        grid = list(product(sorted(n_rounds), sorted(max_leaves)))
        candidates = [
            replace(self.settings, n_rounds=n, max_leaves=leaves) for n, leaves in grid
        ]
        depths = {candidate.max_depth for candidate in candidates}
        if self.settings.learner == "forest" and len(depths) < len(max_leaves):
            raise ValueError(
                f"A forest's trees are the same for some of {max_leaves} leaves"
            )

        def evaluate_candidate(candidate: ModelSettings) -> list[FoldScore]:
            if candidate.learner != "boosted":
                return self.cross_validate(candidate)
            max_rounds_settings = replace(candidate, n_rounds=max(n_rounds))
            return self.cross_validate(
                max_rounds_settings, stop_after=candidate.n_rounds
            )

        accuracy_stats = [
            accuracy_mean_and_std(evaluate_candidate(candidate))
            for candidate in candidates
        ]
        best_index = max(range(len(grid)), key=lambda index: accuracy_stats[index][0])
        rows = [
            (i + 1, *grid[i], *accuracy_stats[i], i == best_index)
            for i in range(len(grid))
        ]
        param_cols = ["candidate_no", "n_rounds", "max_leaves"]
        metric_cols = ["accuracy_mean", "accuracy_std", "is_best"]
        report_df = create_literal_df(self.spark, [*param_cols, *metric_cols], rows)
        return report_df.selectExpr(
            *param_cols, f"{self.n_rows}L AS n_train", *metric_cols
        )

    def class_sizes(self, holdout_fold: int = 0) -> Counter[int]:
        """Count the training rows per class index, excluding `holdout_fold`."""
        class_counts: Counter[int] = Counter()
        for fold_no, channel, count in sorted(self._cell_sizes):
            if fold_no != holdout_fold:
                class_counts[_CLASS_INDEX_BY_CHANNEL[channel]] += count
        return class_counts

    def _vectors(self, holdout_fold: int = 0) -> DataFrame:
        """Return all rows, encoded and weighted using only the labels outside `holdout_fold`."""
        df = self._rows
        if self.encoding.is_broadcast:
            df = self.encoding.add_shares(df, _PASSTHROUGH_COLUMNS, training=True)
        vectors_df = df.select(
            *_PASSTHROUGH_COLUMNS, self.encoding.vector(holdout_fold)
        )
        return with_balanced_weights(vectors_df, self.class_sizes(holdout_fold))

    def _trial_dir(self, name: str, settings: ModelSettings) -> str | None:
        """Return a checkpoint directory keyed by `settings`, so that trials do not collide."""
        settings_hash = zlib.crc32(repr(settings).encode())
        return self.progress_dir and f"{self.progress_dir}/{name}_{settings_hash:08x}"

    def _score_fold(
        self, fold_no: int, settings: ModelSettings, stop_after: int | None
    ) -> FoldScore:
        vectors_df = self._vectors(fold_no)
        progress_dir = self._trial_dir(f"without_{fold_no}", settings)
        train_df = vectors_df.filter(f"fold_no != {fold_no}")
        stages = fit_stages(train_df, settings, True, progress_dir, stop_after)
        scored_df = apply_stages(stages, vectors_df.filter(f"fold_no = {fold_no}"))
        is_correct = "array_position(chances, array_max(chances)) - 1 = label_index"
        n_test, n_correct = aggregate(
            scored_df, [], "count(*)", f"count_if({is_correct})"
        ).first()
        n_rounds = (
            len(stages[0].trees) if settings.learner == "boosted" else settings.n_rounds
        )
        return FoldScore(fold_no, n_test, n_rounds, n_correct / n_test)


def _num_partitions(n_rows: int) -> int:
    """Use one partition per 5,000 rows, up to eight, or one per 100,000 rows if that is more."""
    return max(min(8, math.ceil(n_rows / 5_000)), math.ceil(n_rows / 100_000))
