"""Document quality classification with a byte-level convolutional network.

Training keeps the labelled texts on the executors and uses parameter averaging: in each pass, every
shard runs Adam steps from the shared weights, and the results are averaged. Scoring is a single
scan with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions.sql import aggregate
from outreach.llm.arrays import iter_text_batches
from outreach.llm.byte_network import ByteNetwork, probability
from outreach.llm.corpus import TEXT_EXPR, bounded_sample, select_texts
from outreach.sources.storage import materialize, read_json, scratch_scope, write_json

# Approximate number of minority-class examples each shard needs for training.
_SHARD_EXAMPLES = 50
_MOMENTUM, _SQUARES_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class QualityTrainingSettings:
    """Sampling limits and hyperparameters for training a quality model.

    Distinct labelled texts are sampled, without truncation and regardless of length, until either
    `sample_docs` or `sample_bytes` is reached. Each class gets half of both limits.
    """

    network: ByteNetwork = ByteNetwork()
    sample_docs: int = 8_000
    sample_bytes: int = 1 << 28
    max_shards: int = 6
    n_passes: int = 6
    steps_per_pass: int = 100
    batch_docs: int = 8
    learning_rate: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """Network weights trained on balanced classes, plus the prior log-odds of a good text."""

    network: ByteNetwork
    weights: np.ndarray
    prior_log_odds: float

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self) | {"weights": self.weights.tolist()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        if (payload := read_json(spark, path)) is None:
            raise FileNotFoundError(f"No quality model has been saved as {path}")
        weights = np.array(payload["weights"], np.float32)
        return cls(
            ByteNetwork(**payload["network"]), weights, payload["prior_log_odds"]
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    training: QualityTrainingSettings = QualityTrainingSettings(),
) -> QualityModel:
    """Train on the full text of the `docs` that have a row in `labels` (`doc_id`, `quality`).

    Null labels are ignored, and a document with multiple labels is good only if all are positive.
    Duplicate texts count once in both the sample and the prior, and are good if a strict majority
    of the duplicates are. If either class is missing, training is skipped and every text scores
    the smoothed fraction of good labels (0.5 when there are no labels at all).
    """
    weights = training.network.random_weights(np.random.default_rng(training.seed))
    with scratch_scope(docs.sparkSession):
        labelled_df = materialize(_get_labelled_texts(docs, labels), "labels")
        n_good, n_bad = _count_labels(labelled_df)
        if n_good and n_bad:
            weights = _fit(_examples(docs, labelled_df, training), weights, training)
        else:
            weights = np.zeros_like(weights)
    return QualityModel(training.network, weights, math.log((n_good + 1) / (n_bad + 1)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for every input row, including duplicates.

    Texts are never truncated, and identical texts get the same score. A null text is treated as
    empty, and an empty text is scored as one chunk of padding.
    """
    return select_texts(docs).select("doc_id", _score(model).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows that score `threshold` or more."""
    return docs.filter(_score(model) >= threshold)


def _score(model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            logits = (
                model.network.log_odds(model.weights, texts)
                for texts in iter_text_batches(batch)
            )
            log_odds = np.concatenate([[], *logits]) + model.prior_log_odds
            # Round because a matrix product's low-order bits depend on the other texts in the batch.
            yield pa.array(probability(log_odds.round(6)))

    return score_texts(F.expr(TEXT_EXPR))


def _count_labels(df: DataFrame) -> tuple[int, int]:
    return aggregate(df, [], "count_if(is_good)", "count_if(NOT is_good)").first()


def _get_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the hash, byte size, label and a representative `doc_id` of each distinct text."""
    doc_labels = labels.filter("quality IS NOT NULL")
    doc_labels = aggregate(doc_labels, ["doc_id"], "min(int(quality)) > 0 AS is_good")
    text_keys = select_texts(docs).selectExpr(
        "doc_id", "xxhash64(text) AS text_key", "octet_length(text) AS n_bytes"
    )
    return aggregate(
        text_keys.join(doc_labels, "doc_id"),
        ["text_key", "n_bytes"],
        "min(doc_id) AS doc_id",
        "2 * count_if(is_good) > count(*) AS is_good",
    )


def _examples(
    docs: DataFrame, labelled_df: DataFrame, training: QualityTrainingSettings
) -> DataFrame:
    good_df, bad_df = (
        bounded_sample(
            labelled_df.filter(condition),
            "text_key",
            -(-training.sample_docs // 2),
            training.seed,
        )
        for condition in ("is_good", "NOT is_good")
    )
    preceding_bytes = "sum(n_bytes) OVER (PARTITION BY is_good ORDER BY text_key) - n_bytes AS earlier"
    within_budget = f"2 * earlier <= {training.sample_bytes}"
    sample_df = (
        good_df.union(bad_df).selectExpr("*", preceding_bytes).filter(within_budget)
    )
    texts_df = (
        select_texts(docs)
        .join(F.broadcast(sample_df), "doc_id")
        .filter("xxhash64(text) = text_key")
    )
    return materialize(texts_df.select("text", "is_good").distinct(), "examples")


def _fit(
    examples: DataFrame, weights: np.ndarray, training: QualityTrainingSettings
) -> np.ndarray:
    """Fit the weights, sharding by text hash so input partitioning does not affect the model."""
    minority_count = min(_count_labels(examples))
    n_shards = max(1, min(training.max_shards, minority_count // _SHARD_EXAMPLES))
    assigned_df = examples.selectExpr(
        "*", f"int(pmod(xxhash64(text), {n_shards})) AS shard"
    )
    shards = assigned_df.repartitionById(n_shards, "shard").persist()
    state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
    try:
        for pass_index in range(training.n_passes):
            state = _run_training_pass(shards, state, pass_index, training)
    finally:
        shards.unpersist()
    return state[0]


def _run_training_pass(
    shards: DataFrame,
    state: np.ndarray,
    pass_index: int,
    training: QualityTrainingSettings,
) -> np.ndarray:
    def train_shard(examples: pa.Table) -> pa.Table:
        shard = examples["shard"][:1]
        rng = np.random.default_rng([training.seed, pass_index, shard[0].as_py()])
        sorted_examples = examples.sort_by(
            [("text", "ascending"), ("is_good", "ascending")]
        )
        updated_state = _run_adam_steps(
            sorted_examples, state, pass_index, training, rng
        )
        return pa.table({"shard": shard, "state": [updated_state.tobytes()]})

    results = (
        shards.groupBy("shard")
        .applyInArrow(train_shard, "shard int, state binary")
        .collect()
    )
    states = [
        np.frombuffer(row.state, state.dtype).reshape(state.shape)
        for row in sorted(results)
    ]
    return np.mean(states, axis=0)


def _run_adam_steps(
    examples: pa.Table,
    state: np.ndarray,
    pass_index: int,
    training: QualityTrainingSettings,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run Adam with linear learning rate decay. `state` stacks the weights and both moments."""
    texts = examples["text"].combine_chunks()
    labels = examples["is_good"].to_numpy().astype(int)
    sample_weights = 1 / np.bincount(labels)[labels]
    shape = training.steps_per_pass, training.batch_docs
    batches = rng.choice(len(labels), shape, p=sample_weights / sample_weights.sum())
    weights, first_moment, second_moment = state = state.copy()
    for step, batch in enumerate(batches, start=pass_index * training.steps_per_pass):
        gradient = training.network.gradient(weights, texts.take(batch), labels[batch])
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SQUARES_DECAY) * (gradient**2 - second_moment)
        lr = training.learning_rate * (
            1 - step / (training.n_passes * training.steps_per_pass)
        )
        lr *= math.sqrt(1 - _SQUARES_DECAY ** (step + 1)) / (
            1 - _MOMENTUM ** (step + 1)
        )
        weights -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return state
