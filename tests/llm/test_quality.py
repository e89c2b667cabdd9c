import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from outreach.llm import jobs, quality
from outreach.llm.byte_network import ByteNetwork
from outreach.llm.quality import (
    QualityModel,
    QualityTrainingSettings,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, read_table_rows, table
from tests.support import data_dir

TINY_NETWORK = ByteNetwork(
    12, 4, embedding_size=3, filter_bytes=3, n_filters=5, n_traits=4
)
FAST_TRAINING = QualityTrainingSettings(n_passes=2, steps_per_pass=80)


def labels(spark, rows):
    return table(spark, {"doc_id": pa.int64(), "quality": pa.int32()}, rows)


def make_corrupted_text(seed, n_words):
    """Return synthetic low-quality text with junk symbols between words."""
    return prose(seed, n_words).replace(" ", "#$% ")


def reference_log_odds(network, weights, text):
    layers = network.layers(weights)
    size = network.chunk_bytes
    data = list((text or "").encode())
    starts = [
        *range(0, len(data) - size, size - network.overlap),
        max(len(data) - size, 0),
    ]
    activations = []
    for start in starts:
        chunk = (data[start : start + size] + [256] * size)[:size]
        windows = [chunk[i : i + network.filter_bytes] for i in range(size)]
        windows = [
            layers.embedding[w] for w in windows if len(w) == network.filter_bytes
        ]
        max_pooled = [
            max((window * kernel).sum() for window in windows)
            for kernel in layers.filters
        ]
        features = np.maximum(max_pooled + layers.filter_bias, 0)
        activations.append(np.maximum(features @ layers.dense + layers.dense_bias, 0))
    pooled = (
        np.max(activations, axis=0) @ layers.output[0]
        + np.mean(activations, axis=0) @ layers.output[1]
    )
    return pooled + layers.output_bias[0]


@pytest.fixture(scope="module")
def tiny_weights():
    rng = np.random.default_rng(1)
    return rng.normal(0, 0.5, len(TINY_NETWORK.random_weights(rng)))


@pytest.fixture(scope="module")
def examples(spark):
    """Return documents and labels; a third of the texts contain one short corrupted span."""
    texts = [
        prose(n, n % 70)
        + (make_corrupted_text(n, 25) if n % 3 == 0 else "")
        + prose(-n, 10 + n % 50)
        for n in range(360)
    ]
    label_rows = [(n, int(n % 3 > 0)) for n in range(360)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    return documents(spark, [*enumerate(texts), (1, texts[1])]), labels(
        spark, label_rows
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples, FAST_TRAINING)


@pytest.fixture
def sample(monkeypatch):
    """Stub out model fitting and capture the texts and labels sampled for training."""
    sampled_rows = []

    def fake_fit(examples, weights, training):
        sampled_rows.extend(examples.collect())
        return weights

    monkeypatch.setattr(quality, "_fit", fake_fit)
    return sampled_rows


def test_network_matches_reference_convolution(tiny_weights):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(1, 20)[:length] for length in (11, 12, 13, 20, 21, 60)),
    ]
    expected = [reference_log_odds(TINY_NETWORK, tiny_weights, text) for text in texts]
    assert TINY_NETWORK.log_odds(tiny_weights, pa.array(texts)) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences(tiny_weights):
    texts = pa.array(["", "ab" * 30, prose(2, 9), "é!"])
    targets = np.array([0, 0, 1, 1])

    def loss(weights):
        return np.logaddexp(
            0, (1 - 2 * targets) * TINY_NETWORK.log_odds(weights, texts)
        ).mean()

    steps = 1e-6 * np.eye(len(tiny_weights))
    expected = [
        (loss(tiny_weights + step) - loss(tiny_weights - step)) / 2e-6 for step in steps
    ]
    assert TINY_NETWORK.gradient(tiny_weights, texts, targets) == pytest.approx(
        expected, abs=1e-6
    )


def test_detects_corruption_anywhere_in_long_text(spark, model):
    clean = prose(5000, 60_000)
    corrupted = make_corrupted_text(5001, 25)
    texts = [
        clean + clean,
        corrupted + clean + clean,
        clean + corrupted + clean,
        clean + clean + corrupted,
    ]
    filtered_docs = filter_by_quality(documents(spark, enumerate(texts)), model)
    assert [row.doc_id for row in filtered_docs.collect()] == [0]
    assert filtered_docs.columns == documents(spark, []).columns


def test_edge_case_and_duplicate_rows_are_scored_consistently(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, "x")]
    scored = score_quality(documents(spark, rows), model).collect()
    scores = dict(scored)
    assert len(scored) == len(rows) and len(set(scored)) == len(scores)
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1] and scores[None] == scores[4]
    assert score_quality(documents(spark, []), model).collect() == []


def test_model_is_independent_of_partitioning(examples, model):
    retrained = train_quality_model(
        *(df.repartition(7) for df in examples), FAST_TRAINING
    )
    assert np.array_equal(retrained.weights, model.weights)
    assert model.prior_log_odds == math.log(241 / 121)


def test_duplicates_do_not_skew_sample_or_prior(spark, sample):
    rows = [(n, prose(n, 5), n % 2) for n in range(60)]
    rows += [(n, make_corrupted_text(0, 5), int(n % 10 == 0)) for n in range(60, 3000)]
    docs = documents(spark, [row[:2] for row in rows])
    labels_df = labels(spark, [row[::2] for row in rows])
    fitted = train_quality_model(
        docs, labels_df, replace(FAST_TRAINING, sample_docs=40)
    )
    assert sorted(is_good for _, is_good in sample) == [False] * 20 + [True] * 20
    assert fitted.prior_log_odds == math.log(31 / 32)


def test_sample_is_bounded_in_bytes_without_truncating_texts(spark, sample):
    texts = [f"{n:04d}" * 250 for n in range(100)]
    labels_df = labels(spark, [(n, n % 2) for n in range(100)])
    settings = replace(FAST_TRAINING, sample_bytes=9_000)
    train_quality_model(documents(spark, enumerate(texts)), labels_df, settings)
    assert sorted(is_good for _, is_good in sample) == [False] * 5 + [True] * 5
    assert {text for text, _ in sample} <= set(texts)


def test_save_and_load_preserve_scores(spark, examples, model, tmp_path):
    path, (docs, _) = str(tmp_path / "quality.json"), examples
    with pytest.raises(FileNotFoundError, match="quality.json"):
        QualityModel.load(spark, path)
    model.save(spark, path)
    scores = score_quality(docs, QualityModel.load(spark, path))
    assert sorted(scores.collect()) == sorted(score_quality(docs, model).collect())


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, marks, score):
    docs = documents(spark, [(1, "a"), (2, None)])
    prior_model = train_quality_model(docs, labels(spark, marks))
    scores = [row.score for row in score_quality(docs, prior_model).collect()]
    assert scores == pytest.approx([score] * 2)
    assert filter_by_quality(docs, prior_model, threshold=scores[0]).count() == 2


def test_job_is_accurate_on_held_out_labels(spark):
    true_labels = {row["doc_id"]: row["quality"] for row in read_table_rows("labels")}
    rows = jobs.document_quality(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(read_table_rows("documents"))
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        class_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= min_recall
