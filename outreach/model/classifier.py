"""Prediction and persistence for a fitted channel classifier."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from outreach.functions.numeric import round_half_even
from outreach.model.encoding import SHARES_SCHEMA, FeatureEncoding
from outreach.model.forest import ForestScorer
from outreach.model.learners import (
    STAGE_TYPES,
    Stage,
    apply_stages,
    load_stage,
    save_stage,
)
from outreach.model.network import predict_network_probabilities
from outreach.model.settings import ModelSettings
from outreach.operators.ranking import rank_columns
from outreach.operators.serving import PROBABILITY_COLUMNS
from outreach.periods import customer_key
from outreach.session import run_in_parallel
from outreach.sources.storage import (
    read_versioned_json,
    write_versioned_json,
    write_table,
)
from outreach.vocabulary import SORTED_CHANNELS


class ModelNotTrainedError(RuntimeError):
    """Raised when a directory does not contain a fully saved model."""


@dataclass(frozen=True)
class ChannelModel:
    """Fitted stages with their feature encoding and settings. Created by `TrainingSet.fit`."""

    stages: Sequence[Stage]
    encoding: FeatureEncoding
    settings: ModelSettings
    metrics: Mapping[str, object] = field(default_factory=dict)

    def chances(self, features_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` and `chances`, the probabilities in alphabetical channel order."""
        learner = self.settings.learner
        encoded_df = self.encoding.to_arrays(features_df, keep_cols)
        if learner == "neural":
            return encoded_df.select(
                *keep_cols,
                predict_network_probabilities(*self.stages, encoded_df.inputs).alias(
                    "chances"
                ),
            )
        if learner == "forest":
            return encoded_df.select(
                *keep_cols, self._votes.chances(encoded_df.inputs).alias("chances")
            )
        return apply_stages(self.stages, encoded_df).select(*keep_cols, "chances")

    def chances_under(
        self,
        features_df: DataFrame,
        keep_cols: Sequence[str],
        overrides: Sequence[Mapping[str, float]],
    ) -> DataFrame:
        """Return `keep_cols` and `variants`: baseline probabilities, then those for each override.

        An override sets numeric features to finite values. Each row is encoded only once.
        """
        if not overrides:
            raise ValueError("At least one change is needed")
        slots = {name: slot for slot, name in enumerate(self.encoding.numeric)}
        variants = [
            {slots[n]: value for n, value in override.items() if n in slots}
            for override in overrides
        ]
        encoded_df = self.encoding.to_arrays(features_df, keep_cols)
        if self.settings.learner == "neural":
            probabilities = predict_network_probabilities(
                *self.stages, encoded_df.inputs, variants
            )
        elif self.settings.learner == "forest":
            probabilities = self._votes.chances(encoded_df.inputs, variants)
        else:
            probabilities = self.stages[0].chances_under(encoded_df.inputs, variants)
        return encoded_df.select(*keep_cols, probabilities.alias("variants"))

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Return the top three channels and all class probabilities for each row.

        `confidence` is the highest probability and `margin` is its lead over the second highest.
        Channels are ranked before rounding, with ties broken alphabetically.
        """
        key_cols = customer_key(features_df)
        probability_cols = PROBABILITY_COLUMNS.values()
        return add_ranked_predictions(self.chances(features_df, key_cols)).selectExpr(
            *key_cols,
            "rank_1",
            "rank_2",
            "rank_3",
            f"{round_half_even('best_score')} AS confidence",
            f"{round_half_even('best_score - second_score')} AS margin",
            *(f"{round_half_even(name)} AS {name}" for name in probability_cols),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Overwrite the model in `model_dir`. The final manifest write commits the save."""
        write_versioned_json(spark, _manifest_path(model_dir), {})
        write_tasks = [
            partial(save_stage, spark, stage, stage_path(model_dir, stage_index))
            for stage_index, stage in enumerate(self.stages)
        ]
        run_in_parallel(
            spark,
            [
                *write_tasks,
                partial(
                    write_table, self.encoding.shares, _class_shares_path(model_dir)
                ),
            ],
        )
        manifest = {
            "classes": SORTED_CHANNELS,
            "feature_names": self.encoding.feature_names,
            "numeric": self.encoding.numeric,
            "categorical": self.encoding.categorical,
            "settings": asdict(self.settings),
            "metrics": self.metrics,
        }
        write_versioned_json(spark, _manifest_path(model_dir), manifest)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ChannelModel:
        manifest = read_manifest(spark, model_dir)
        settings = ModelSettings(**manifest["settings"])
        load_tasks = (
            partial(load_stage, spark, stage_type, stage_path(model_dir, stage_index))
            for stage_index, stage_type in enumerate(STAGE_TYPES[settings.learner])
        )
        stages = run_in_parallel(spark, load_tasks)
        return cls(
            stages, read_encoding(spark, model_dir), settings, manifest["metrics"]
        )

    @cached_property
    def _votes(self) -> ForestScorer:
        return ForestScorer.of(self.encoding.shares.sparkSession, *self.stages)


def add_ranked_predictions(df: DataFrame) -> DataFrame:
    """Expand the `chances` array into probability columns and rank the top three channels."""
    # Non-nullable columns avoid null checks, keeping the generated ranking code small enough for
    # the JVM to compile.
    probability_cols = PROBABILITY_COLUMNS.values()
    exprs = (
        f"coalesce(chances[{k}], 0) AS {name}"
        for k, name in enumerate(probability_cols)
    )
    return rank_columns(df.selectExpr("*", *exprs), PROBABILITY_COLUMNS, places=3)


def read_manifest(spark: SparkSession, model_dir: str) -> dict:
    """Read and validate a saved model's manifest of classes, features, settings and metrics."""
    manifest = read_versioned_json(spark, _manifest_path(model_dir))
    if not manifest:
        raise ModelNotTrainedError(
            f"There is no trained model in {model_dir}; train one first"
        )
    if tuple(manifest["classes"]) != SORTED_CHANNELS:
        raise ValueError(
            f"The model in {model_dir} predicts other channels: {manifest['classes']}"
        )
    return manifest


def read_encoding(spark: SparkSession, model_dir: str) -> FeatureEncoding:
    manifest = read_manifest(spark, model_dir)
    shares_df = spark.read.schema(SHARES_SCHEMA).parquet(_class_shares_path(model_dir))
    return FeatureEncoding(manifest["numeric"], manifest["categorical"], shares_df)


def record_metrics(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, object]
) -> None:
    """Merge metrics into a saved model's manifest. An interrupted write leaves it unchanged."""
    manifest = read_manifest(spark, model_dir)
    manifest["metrics"].update(metrics)
    write_versioned_json(spark, _manifest_path(model_dir), manifest)


def stage_path(model_dir: str, stage_index: int) -> str:
    return f"{model_dir}/stage_{stage_index}"


def _manifest_path(model_dir: str) -> str:
    return f"{model_dir}/model"


def _class_shares_path(model_dir: str) -> str:
    return f"{model_dir}/categories"
