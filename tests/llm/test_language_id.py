import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from outreach.llm import jobs, language_id
from outreach.llm.language_id import (
    LanguageSettings,
    identify_language,
    filter_by_language,
    train_language_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, read_table_rows
from tests.support import data_dir

# Three synthetic languages. The first two share most of their letters.
ALPHABETS = {"aa": "abcdefgh", "bb": "cdefghij", "ru": "абвгдежз"}


def corpus(seeds, n_words):
    return [
        (n, prose(n, n_words, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    noise = [(None, text, lang) for text in EDGE_CASE_TEXTS for lang in ("aa", None)]
    return train_language_model(documents(spark, corpus(range(150), 15) + noise))


def test_job_is_accurate_on_held_out_documents(spark):
    true_langs = {row["doc_id"]: row["lang"] for row in read_table_rows("documents")}
    rows = jobs.document_languages(spark, data_dir("sf0.01")).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(true_langs) and 0.28 < len(held_out) / len(rows) < 0.38
    assert np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out]) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = documents(spark, corpus(range(30), 10))
    relabelled_docs = docs.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 3 = 1, 'xx', lang) AS lang"
    )
    relabelled_docs.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = jobs.document_languages(spark, str(tmp_path)).collect()
    assert {row.lang_pred for row in predictions} == set(ALPHABETS)


def test_scores_are_calibrated_on_single_words(spark, model):
    rows = [
        (n, text, lang)
        for n, (_, text, lang) in enumerate(corpus(range(1000, 1400), 1))
    ]
    predictions = identify_language(documents(spark, rows), model).collect()
    accuracy = np.mean([pred.lang_pred == rows[pred.doc_id][2] for pred in predictions])
    assert 0.8 < accuracy < 1 and model.temperature != 1
    assert np.mean([pred.score for pred in predictions]) == pytest.approx(
        accuracy, abs=0.06
    )


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 3000, ALPHABETS["aa"]) + " " + prose(1, 90_000, ALPHABETS["ru"]),
    ]
    rows = sorted(
        identify_language(documents(spark, [*enumerate(texts)] * 2), model).collect()
    )
    assert rows[::2] == rows[1::2] and rows[-1].lang_pred == "ru"
    for row, text in zip(rows[::2], texts):
        has_letter = any(map(str.isalpha, text or ""))
        assert row.lang_pred in (ALPHABETS if has_letter else ["und"])
        assert (1 / 3 <= row.score <= 1) if has_letter else row.score == 0


def test_filter_keeps_requested_languages_and_all_columns(spark, model):
    docs = documents(spark, [*corpus([7], 30), (8, None, "aa"), (9, "123", "aa")])
    assert filter_by_language(docs, model).columns == docs.columns
    assert Counter(row.doc_id for row in filter_by_language(docs, model).collect()) == {
        7: 3
    }
    assert [
        row.lang for row in filter_by_language(docs, model, languages=("ru",)).collect()
    ] == ["ru"]


def test_idf_uses_all_documents_and_l1_penalty_zeroes_weights(spark):
    docs = documents(
        spark, [(1, "A", "x"), (2, "a a", "x"), (3, "a", "y"), (4, "b", "y")]
    )
    fitted = train_language_model(docs, LanguageSettings(sample_docs=2, l1=100.0))
    # Each word yields four n-grams: the word alone, with either word boundary, and with both.
    expected = [1 + math.log(5 / 4)] * 4 + [1 + math.log(5 / 2)] * 4
    assert sorted(fitted.idf[fitted.idf > 0]) == pytest.approx(expected)
    assert not fitted.weights.any()


def test_weights_and_temperature_match_reference_ftrl(spark):
    settings = LanguageSettings(hash_bits=10, shards=1, passes=2, l1=0.15)
    docs = documents(spark, corpus(range(15), 4))
    model = train_language_model(docs, settings)
    sample = language_id._examples(
        docs.select("text", "lang"), dict.fromkeys(ALPHABETS, 15), settings
    )
    examples = sorted(sample.collect(), key=lambda row: (row.rank, row.label, row.text))
    z, n = np.zeros((2, 1 << 10, 3))

    def vectorize(text):
        ((_, features, values),) = language_id._compute_tfidf(
            pa.array([text]), model.idf, settings
        )
        return np.bincount(features, values, 1 << 10)

    def compute_weights():
        thresholded = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
        return -thresholded / (
            (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
        )

    def predict_proba(row, temperature=1.0):
        exp_logits = np.exp(vectorize(row.text) @ compute_weights() / temperature)
        return exp_logits / exp_logits.sum()

    for row in [row for row in examples if not row.set_aside] * settings.passes:
        gradient = np.outer(
            vectorize(row.text), predict_proba(row) - np.eye(3)[row.label]
        )
        z += (
            gradient
            - (np.sqrt(n + gradient**2) - np.sqrt(n))
            / settings.alpha
            * compute_weights()
        )
        n += gradient**2
    assert list(model.features) == list(np.flatnonzero(compute_weights().any(axis=1)))
    assert len(model.features) < np.count_nonzero(z.any(axis=1)) / 2
    assert model.weights == pytest.approx(compute_weights()[model.features], abs=1e-4)

    calibration_rows = [row for row in examples if row.set_aside]
    targets = (np.eye(3) * (len(calibration_rows) + 1) + 1 / 3) / (
        len(calibration_rows) + 2
    )
    losses = [
        -sum(
            targets[row.label] @ np.log(predict_proba(row, temperature))
            for row in calibration_rows
        )
        for temperature in model.temperature * np.array([0.9, 1, 1.1])
    ]
    assert np.argmin(losses) == 1


def test_model_size_limit_is_enforced_and_ties_go_to_first_language(spark):
    docs = documents(spark, [(1, "a", "y"), (2, "b", "x")])
    with pytest.raises(ValueError, match="2 languages and 9 features"):
        train_language_model(docs, LanguageSettings(max_weights=17))
    uniform_model = train_language_model(docs, LanguageSettings(l1=100.0))
    assert {row[1:] for row in identify_language(docs, uniform_model).collect()} == {
        ("x", 0.5)
    }
    assert filter_by_language(docs, uniform_model).count() == 2


def test_duplicates_do_not_shrink_per_language_sample(spark, monkeypatch):
    original_examples = language_id._examples
    label_counts = Counter()

    def spy_examples(*args):
        examples = original_examples(*args)
        label_counts.update(
            row.label for row in examples.select("label", "rank").distinct().collect()
        )
        return examples

    monkeypatch.setattr(language_id, "_examples", spy_examples)
    rows = corpus(range(100), 5)
    docs = documents(spark, rows + rows[:1] * 3000)
    train_language_model(docs, LanguageSettings(sample_docs=150))
    assert label_counts == {0: 50, 1: 50, 2: 50}


def test_empty_model_predicts_und_and_only_drops_texts_without_letters(spark, model):
    empty_model = train_language_model(documents(spark, []))
    docs = documents(spark, [(1, "words"), (2, "...")])
    assert {
        (row.lang_pred, row.score)
        for row in identify_language(docs, empty_model).collect()
    } == {("und", 0)}
    assert [row.doc_id for row in filter_by_language(docs, empty_model).collect()] == [
        1
    ]
    assert identify_language(documents(spark, []), model).collect() == []
