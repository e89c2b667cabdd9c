"""Tests for random forest training."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector

from outreach.model import ModelSettings, learners


def test_node_id_caching_is_enabled_and_does_not_change_trees(spark, monkeypatch):
    train_df = spark.range(0, 500, 1, 2).selectExpr(
        "transform(sequence(1, 6), k -> double(hash(id, k))) AS inputs",
        "pmod(hash(id), 7) AS label_index",
        "1D AS weight",
    )
    train_df = train_df.withColumn("inputs", array_to_vector("inputs"))
    settings = ModelSettings("forest", n_rounds=4, max_leaves=16, min_rows_per_leaf=2)

    def make_uncached_classifier(**options):
        return RandomForestClassifier(**{**options, "cacheNodeIds": False})

    (cached_model,) = learners.fit_stages(train_df, settings)
    monkeypatch.setattr(learners, "RandomForestClassifier", make_uncached_classifier)
    (uncached_model,) = learners.fit_stages(train_df, settings)
    assert cached_model.getCacheNodeIds() and not uncached_model.getCacheNodeIds()
    assert (
        cached_model.toDebugString.splitlines()[1:]
        == uncached_model.toDebugString.splitlines()[1:]
    )
