"""Fit, apply and persist the three classifier types, each represented as a list of stages.

Training data must have `customer_id`, the `inputs` vector, `label_index` and `weight`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from outreach.functions.draws import random_fraction
from outreach.model.boosting import BoostedTrees, fit_boosted
from outreach.model.settings import CLASS_METADATA, N_CLASSES, ModelSettings
from outreach.sources.storage import read_json, write_json

Stage = Model | BoostedTrees

# Fitted stage types for each learner, in pipeline order.
STAGE_TYPES = {
    "boosted": [BoostedTrees],
    "forest": [RandomForestClassificationModel],
    "neural": [StandardScalerModel, MultilayerPerceptronClassificationModel],
}

_STOPPING_SHARE = 0.1


def fit_stages(
    train_df: DataFrame,
    settings: ModelSettings,
    early_stopping: bool = False,
    progress_dir: str | None = None,
    stop_after: int | None = None,
) -> list[Stage]:
    """Fit the learner specified in `settings`.

    The remaining options only apply to boosting. With `early_stopping`, 10% of the rows are held
    out to monitor validation loss.
    """
    if settings.learner == "forest":
        return [_fit_forest(train_df, settings)]
    if settings.learner == "neural":
        return _fit_network(train_df, settings)
    holdout_filter = (
        f"{random_fraction('customer_id', settings.seed + 1)} < {_STOPPING_SHARE}"
    )
    validation_filter = holdout_filter if early_stopping else "false"
    return [
        fit_boosted(train_df, settings, validation_filter, progress_dir, stop_after)
    ]


def apply_stages(stages: Sequence[Stage], df: DataFrame) -> DataFrame:
    """Apply the stages and add `chances`, an array of class probabilities that sum to 1."""
    for stage in stages:
        df = stage.transform(df)
    return df.withColumn("chances", vector_to_array("probability"))


def save_stage(spark: SparkSession, stage: Stage, path: str) -> None:
    if isinstance(stage, BoostedTrees):
        write_json(spark, f"{path}.json", stage.to_json())
    else:
        stage.write().overwrite().save(path)


def load_stage(spark: SparkSession, stage_type: type[Stage], path: str) -> Stage:
    if stage_type is BoostedTrees:
        return BoostedTrees.from_json(read_json(spark, f"{path}.json"))
    return stage_type.load(path)


def _fit_forest(train_df: DataFrame, settings: ModelSettings) -> Model:
    forest = RandomForestClassifier(
        featuresCol="inputs",
        labelCol="label_index",
        weightCol="weight",
        predictionCol="",
        rawPredictionCol="",
        numTrees=settings.n_rounds,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_rows_per_leaf,
        subsamplingRate=settings.row_fraction,
        featureSubsetStrategy=settings.feature_subset,
        cacheNodeIds=True,
        seed=settings.seed,
    )
    return forest.fit(train_df.withMetadata("label_index", CLASS_METADATA))


def _fit_network(train_df: DataFrame, settings: ModelSettings) -> list[Model]:
    """Fit a one-hidden-layer MLP on standardized inputs. MLlib's MLP takes no sample weights."""
    scaler = StandardScaler(inputCol="inputs", outputCol="scaled", withMean=True).fit(
        train_df
    )
    network = MultilayerPerceptronClassifier(
        featuresCol="scaled",
        labelCol="label_index",
        predictionCol="",
        layers=[len(scaler.mean), settings.hidden_units, N_CLASSES],
        maxIter=settings.n_rounds,
        seed=settings.seed,
    )
    return [scaler, network.fit(scaler.transform(train_df))]
