"""Persisted pipeline stages, from raw tables to budget allocation."""

from __future__ import annotations

import logging
import threading
from collections import defaultdict
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from outreach.functions.sql import create_literal_df
from outreach.model import FULL_SIZE, ChannelModel, ModelSettings, TrainingSet
from outreach.model.classifier import (
    ModelNotTrainedError,
    read_manifest,
    record_metrics,
)
from outreach.model.training import accuracy_mean_and_std
from outreach.operators import evaluation, rule
from outreach.operators.budget import compare_strategies
from outreach.operators.features import build_features
from outreach.periods import HOLDOUT, TRAIN, Split
from outreach.plans.labels import write_labels
from outreach.plans.rule import write_rule_metrics
from outreach.session import run_in_parallel
from outreach.sources.artifacts import read_artifact
from outreach.sources.csv_files import write_csv
from outreach.sources.storage import (
    claim_folder,
    is_write_complete,
    read_json,
    scratch_path,
    write_json,
    write_table,
)
from outreach.sources.tables import RawTables

log = logging.getLogger(__name__)

# Maps each holdout metric to the number of decimal places it is stored with.
HOLDOUT_FIGURES = {
    "n_evaluated": 0,
    "accuracy": 4,
    "top3_accuracy": 4,
    "lift": 2,
    "macro_f1": 4,
    "weighted_f1": 4,
}


class Workspace:
    """A directory of pipeline stages, each built lazily from persisted upstream outputs.

    Completed stages are reused and partially written ones are rebuilt, so an interrupted run can
    resume and multiple reports can share one trained model. A directory is tied to one input, one
    pair of splits and one model configuration; use a new directory when the raw tables change. If
    `folder` is omitted, all stages are built from scratch in a temporary directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str | None = None,
        settings: ModelSettings | None = None,
        train: Split | None = None,
        holdout: Split | None = None,
    ) -> None:
        """Omitted options fall back to the run metadata in `folder`, then to the defaults."""
        self.spark = spark
        self.tables = RawTables(spark, data_dir)
        self.folder = folder or scratch_path(spark, "workspace")
        self._locks: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)
        self._stored: dict[str, DataFrame] = {}

        saved_metadata = read_json(spark, f"{self.folder}/run.json")
        defaults = saved_metadata or _build_run_metadata(
            data_dir, TRAIN, HOLDOUT, FULL_SIZE
        )
        self.settings = settings or ModelSettings(**defaults["settings"])
        self.train = train or Split.parse(defaults["train"])
        self.holdout = holdout or Split.parse(defaults["holdout"])
        if self.train.name == self.holdout.name:
            raise ValueError(f"Both splits are named '{self.train.name}'")
        run_metadata = _build_run_metadata(
            data_dir, self.train, self.holdout, self.settings
        )
        claim_folder(spark, self.folder, run_metadata)

    @property
    def model_dir(self) -> str:
        return f"{self.folder}/model"

    def features(self, split: Split) -> DataFrame:
        def build(path: str) -> DataFrame:
            return write_table(build_features(self.tables.read, split.features), path)

        return self._stage(f"features_{split.name}", build)

    def labels(self, split: Split) -> DataFrame:
        build = partial(write_labels, self.spark, self.tables.folder, split.labels)
        return self._stage(f"labels_{split.name}", build)

    def holdout_features(self) -> DataFrame:
        return self.features(self.holdout)

    def holdout_labels(self) -> DataFrame:
        return self.labels(self.holdout)

    def rule_predictions(self) -> DataFrame:
        def build(path: str) -> DataFrame:
            return write_csv(rule.recommend(self.holdout_features()), path)

        return self._stage("rule_predictions", build)

    def rule_metrics(self) -> DataFrame:
        def build(path: str) -> DataFrame:
            write_rule_metrics(
                *self.gather(self.rule_predictions, self.holdout_labels), path
            )
            return read_artifact(self.spark, path)

        return self._stage("rule_metrics", build)

    def training_inputs(self) -> list[DataFrame]:
        """Return the features and labels of the training split."""
        return self.gather(
            partial(self.features, self.train), partial(self.labels, self.train)
        )

    def training_set(self, settings: ModelSettings | None = None) -> TrainingSet:
        progress_dir = f"{self.folder}/fit_progress"
        return TrainingSet(
            *self.training_inputs(), settings or self.settings, progress_dir
        )

    def trained_model(self, cross_validated: bool = False) -> str:
        """Train and save the model if it does not exist yet, and return its directory."""
        with self._locks["model"]:
            try:
                metrics = read_manifest(self.spark, self.model_dir)["metrics"]
            except ModelNotTrainedError:
                metrics = None
            needs_cv = cross_validated and "cv_accuracy_mean" not in (metrics or {})
            if metrics is None or needs_cv:
                self._train(needs_cv, fit=metrics is None)
        return self.model_dir

    def model_and_holdout(self, cross_validated: bool = False) -> list:
        """Return the trained model's directory and the holdout features to score."""
        return self.gather(
            partial(self.trained_model, cross_validated), self.holdout_features
        )

    def model_predictions(self) -> DataFrame:
        def build(path: str) -> DataFrame:
            model_dir, features = self.model_and_holdout()
            return write_csv(
                ChannelModel.load(self.spark, model_dir).predict(features), path
            )

        return self._stage("model_predictions", build)

    def holdout_metrics(self) -> dict:
        """Return the model's holdout metrics, cached in `model_metrics.json`."""
        path = f"{self.folder}/model_metrics.json"
        with self._locks["holdout_metrics"]:
            if read_json(self.spark, path) is None:
                inputs = self.gather(self.model_predictions, self.holdout_labels)
                summary = evaluation.evaluate(*inputs).first()
                metrics = {
                    name: round(summary[name], n) for name, n in HOLDOUT_FIGURES.items()
                }
                write_json(self.spark, path, metrics)
        return read_json(self.spark, path)

    def model_metrics(self) -> DataFrame:
        """Record cross-validation and holdout metrics in the model manifest and write a summary."""

        def build(path: str) -> DataFrame:
            self.gather(
                partial(self.model_and_holdout, cross_validated=True),
                self.holdout_labels,
            )
            record_metrics(self.spark, self.model_dir, self.holdout_metrics())
            metrics = read_manifest(self.spark, self.model_dir)["metrics"]
            metric_names = ["accuracy", "top3_accuracy", "macro_f1"]
            row = [metrics[name] for name in (*metric_names, "cv_accuracy_mean")]
            return write_csv(
                create_literal_df(self.spark, [*metric_names, "cv_accuracy"], [row]),
                path,
            )

        return self._stage("model_metrics", build)

    def budget_strategies(self) -> DataFrame:
        def build(path: str) -> DataFrame:
            predictions = self.gather(self.rule_predictions, self.model_predictions)
            return write_csv(compare_strategies(*predictions), path)

        return self._stage("budget_strategies", build)

    def gather(self, *stages: Callable[[], object]) -> list:
        """Run stages concurrently and return their results. Shared dependencies are built once."""
        return run_in_parallel(self.spark, stages)

    def _stage(self, name: str, build: Callable[[str], DataFrame]) -> DataFrame:
        path = f"{self.folder}/{name}"
        with self._locks[name]:
            if name not in self._stored:
                is_complete = is_write_complete(self.spark, path)
                log.info("%s %s", "Reusing" if is_complete else "Building", path)
                self._stored[name] = (
                    read_artifact(self.spark, path) if is_complete else build(path)
                )
            return self._stored[name]

    def _train(self, cross_validate: bool, fit: bool) -> None:
        with self.training_set() as training:
            cv_stats = (
                accuracy_mean_and_std(training.cross_validate())
                if cross_validate
                else ()
            )
            if fit:
                training.fit().save(self.spark, self.model_dir)
        if cross_validate:
            cv_metrics = dict(zip(("cv_accuracy_mean", "cv_accuracy_std"), cv_stats))
            record_metrics(self.spark, self.model_dir, cv_metrics)


def _build_run_metadata(
    data_dir: str, train: Split, holdout: Split, settings: ModelSettings
) -> dict:
    return {
        "data_dir": data_dir.rstrip("/"),
        "train": str(train),
        "holdout": str(holdout),
        "settings": asdict(settings),
    }
