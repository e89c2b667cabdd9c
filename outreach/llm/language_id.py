"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams within words, weighted by TF-IDF, with document frequencies from all
labelled documents. The weights are fitted on a bounded sample by FTRL-Proximal with an elastic-net
penalty (McMahan et al., 2013): shards are trained in parallel and averaged after each pass. Part
of the sample is held out to calibrate the predicted probabilities by temperature scaling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions.draws import random_fraction, random_position
from outreach.functions.sql import aggregate, map_values
from outreach.llm.arrays import iter_text_batches
from outreach.llm.corpus import TEXT_EXPR

UNDETERMINED = "und"

# Feature 0 is the intercept, which is present in every text.
_INTERCEPT = 0
_CALIBRATION_EVERY = 5


@dataclass(frozen=True)
class LanguageSettings:
    """Hyperparameters for training the language identification model.

    `sample_docs` caps the size of the training sample, which is split evenly across languages.
    N-grams are hashed to `2 ** hash_bits` features. Training allocates one weight per language for
    each feature in the sample, and raises if that exceeds `max_weights`. `alpha` and `beta` control
    the FTRL learning rates, and `l1` and `l2` the regularisation strength.
    """

    longest_ngram: int = 3
    hash_bits: int = 18
    sample_docs: int = 12_000
    shards: int = 6
    passes: int = 2
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    seed: int = 42
    max_weights: int = 1 << 25

    def __post_init__(self) -> None:
        if not 8 <= self.hash_bits <= 24:
            raise ValueError("hash_bits must be from 8 to 24")


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    `features` lists, in sorted order, the features with a non-zero weight after regularisation.
    `weights` has one row for each of them.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float
    settings: LanguageSettings


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a language classifier on the `text` and `lang` columns.

    Unlabelled rows are ignored and the training sample is deduplicated. If there are no labelled
    rows, the returned model has no languages.
    """
    labelled = docs.filter("lang IS NOT NULL").selectExpr(
        f"{TEXT_EXPR} AS text", "string(lang) AS lang"
    )
    counts = aggregate(
        labelled,
        ["lang"],
        "count(*) AS docs",
        "count(DISTINCT xxhash64(text)) AS texts",
    ).collect()
    # Duplicates are sampled together, so each language's sampling rate uses its distinct count.
    sizes = {row.lang: row.texts for row in sorted(counts)}
    idf = _compute_idf(labelled, sum(row.docs for row in counts), settings)
    if not sizes:
        return LanguageModel(
            (), idf, np.empty(0, int), np.empty((0, 0), np.float32), 1.0, settings
        )
    examples = _examples(labelled, sizes, settings).persist()
    try:
        train_df = examples.filter("NOT set_aside")
        features = np.sort(_compute_document_frequencies(train_df, settings)[0])
        if len(features) * len(sizes) > settings.max_weights:
            raise ValueError(
                f"{len(sizes)} languages and {len(features)} features need more than max_weights"
            )
        state = np.zeros((2, len(features), len(sizes)), np.float32)
        for _ in range(settings.passes):
            state = _run_training_pass(train_df, idf, features, state, settings)
        weights = _ftrl_weights(*state, settings)
        nonzero = weights.any(axis=1)
        model = LanguageModel(
            tuple(sizes), idf, features[nonzero], weights[nonzero], 1.0, settings
        )
        return replace(
            model, temperature=_fit_temperature(examples.filter("set_aside"), model)
        )
    finally:
        examples.unpersist()


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the most likely language `lang_pred` and its `score` for each input row.

    Texts are not truncated. The prediction is `und` with score 0 if the text is null or has no
    letters, or if the model has no languages. Ties are broken alphabetically by language, and
    empty input returns no rows.
    """
    prediction = _prediction_column(docs.sparkSession, model)
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. If the model has none, only texts without
    letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.expr(TEXT_EXPR).rlike(r"\p{L}"))
    prediction = _prediction_column(docs.sparkSession, model)
    is_target_language = prediction["lang_pred"].isin(*(languages or model.languages))
    return docs.filter(is_target_language & (prediction["score"] >= min_score))


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    labels = pa.array([*model.languages, UNDETERMINED])
    scorer = _build_scorer(spark, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if len(labels) > 1 and has_letters.any():
            probs = _softmax(scorer(texts)[has_letters])
            label_ids[has_letters], scores[has_letters] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), scores], ["lang_pred", "score"]
        )

    return predict(F.expr(TEXT_EXPR))


def _count_ngrams(
    texts: pa.Array, settings: LanguageSettings
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield hashed n-gram counts per batch of texts, as CSR (offsets, features, counts)."""
    bits = settings.hash_bits
    for batch in iter_text_batches(texts, 1 << 17, max_rows=1 << (32 - bits)):
        padded = [f" {text} " for text in pc.utf8_lower(batch).to_pylist()]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        in_word = (codes - ord("a") < 26) | (codes >= 0xC0)
        codes = (codes * in_word) + 1
        row_keys = np.arange(len(padded), dtype=np.uint32) << bits
        char_row_keys = np.repeat(row_keys, [len(text) for text in padded])
        keys = [row_keys | _INTERCEPT]
        hashes = np.zeros(len(codes) + 1, np.uint32)
        valid = in_word
        for shift in range(min(settings.longest_ngram, len(codes))):
            hashes = ((hashes[:-1] >> 7) ^ hashes[:-1] ^ codes[shift:]) * 0x9E3779B1
            # An n-gram may start or end at a word boundary, but must not cross one.
            if shift == 1:
                valid = in_word[:-1] | in_word[1:]
            elif shift:
                valid = valid[:-1] & in_word[shift - 1 : -1]
            keys.append((char_row_keys[: len(hashes)] | hashes >> (32 - bits))[valid])
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        yield np.append(
            np.searchsorted(unique_keys, row_keys), len(unique_keys)
        ), unique_keys & (1 << bits) - 1, counts


def _compute_tfidf(
    texts: pa.Array, idf: np.ndarray, settings: LanguageSettings
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield L2-normalised sublinear TF-IDF vectors in CSR form, plus an intercept of 1 per row."""
    for offsets, features, counts in _count_ngrams(texts, settings):
        values = (1 + np.log(counts.astype(np.float32))) * idf[features]
        norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
        values /= np.repeat(norms.clip(1e-9), np.diff(offsets))
        values[offsets[:-1]] = 1
        yield offsets, features, values


def _build_scorer(
    spark: SparkSession, model: LanguageModel
) -> Callable[[pa.Array], np.ndarray]:
    """Broadcast the model once and return a function mapping texts to temperature-scaled logits."""
    settings = model.settings
    temperature = model.temperature
    # Features without weights all map to a trailing row of zeros.
    weights = np.pad(model.weights, ((0, 1), (0, 0)))
    broadcast = spark.sparkContext.broadcast(
        (model.idf, _build_feature_index(model.features, settings), weights)
    )

    def compute_logits(texts: pa.Array) -> np.ndarray:
        idf, feature_index, weight_matrix = broadcast.value
        batch_logits = [
            np.add.reduceat(
                weight_matrix.take(feature_index.take(features), axis=0)
                * values[:, None],
                offsets[:-1],
            )
            for offsets, features, values in _compute_tfidf(texts, idf, settings)
        ]
        return np.concatenate(batch_logits, dtype=np.float64) / temperature

    return compute_logits


def _build_feature_index(
    features: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    """Map each feature hash to its position in `features`, or to `len(features)` if absent."""
    feature_index = np.full(1 << settings.hash_bits, len(features), np.int32)
    feature_index[features] = np.arange(len(features))
    return feature_index


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _compute_idf(
    docs: DataFrame, n_docs: int, settings: LanguageSettings
) -> np.ndarray:
    """Compute the smoothed IDF of each feature over all of `docs`. Unseen features get 0."""
    features, counts = _compute_document_frequencies(docs, settings)
    idf = np.zeros(1 << settings.hash_bits, np.float32)
    idf[features] = 1 + np.log((1 + n_docs) / (1 + counts))
    idf[_INTERCEPT] = 0
    return idf


def _compute_document_frequencies(
    docs: DataFrame, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that occur in `docs` and their document frequencies."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(1 << settings.hash_bits, np.int64)
        for batch in batches:
            for _, features, _ in _count_ngrams(batch["text"], settings):
                np.add.at(doc_freqs, features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "docs": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "feature bigint, docs bigint"
    )
    counts = aggregate(partial_counts, ["feature"], "sum(docs) AS docs").toArrow()
    return counts["feature"].to_numpy(), counts["docs"].to_numpy()


def _examples(
    labelled: DataFrame, sizes: dict[str, int], settings: LanguageSettings
) -> DataFrame:
    """Sample training and calibration examples, stratified by language.

    Each text is included both in full and as a short excerpt, so the model also learns to classify
    short texts.
    """
    quota = max(1, settings.sample_docs // len(sizes))
    fractions = {lang: (1.2 * quota + 20) / size for lang, size in sizes.items()}
    label_ids = {lang: label_id for label_id, lang in enumerate(sizes)}
    excerpt_length = "shiftleft(8, rank % 4)"
    excerpt_start = random_position(
        "text", settings.seed + 1, f"greatest(length(text) - {excerpt_length}, 1)"
    )
    return (
        labelled.selectExpr("*", f"{random_fraction('text', settings.seed)} AS draw")
        .filter(f"draw < {map_values('lang', fractions)}")
        .distinct()
        .selectExpr("*", "row_number() OVER (PARTITION BY lang ORDER BY draw) AS rank")
        .filter(f"rank <= {quota}")
        .selectExpr(
            f"{map_values('lang', label_ids)} AS label",
            "rank",
            f"rank % {_CALIBRATION_EVERY} = 0 AS set_aside",
            f"rank DIV {_CALIBRATION_EVERY} % {settings.shards} AS shard",
            f"explode(array(text, substring(text, {excerpt_start}, {excerpt_length}))) AS text",
        )
    )


def _ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    """Compute the closed-form FTRL weights, which are exactly zero while `abs(z) <= l1`."""
    denominator = (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    return (z.clip(-settings.l1, settings.l1) - z) / denominator


def _run_training_pass(
    examples: DataFrame,
    idf: np.ndarray,
    sampled_features: np.ndarray,
    state: np.ndarray,
    settings: LanguageSettings,
) -> np.ndarray:
    """Run one FTRL pass on each shard from the same initial state and average the results.

    `state` stacks the FTRL accumulators z and n for `sampled_features`.
    """
    broadcast = examples.sparkSession.sparkContext.broadcast(
        (idf, _build_feature_index(sampled_features, settings), state)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("rank", "label", "text")]
        )
        idf_values, feature_index, (z, n) = broadcast.value
        labels = iter(shard["label"].to_pylist())
        local_z = z.copy()
        local_n = n.copy()
        for offsets, features, values in _compute_tfidf(
            shard["text"], idf_values, settings
        ):
            for start, end in pairwise(offsets):
                indices = feature_index[features[start:end]]
                x = values[start:end]
                old_z = local_z.take(indices, axis=0)
                old_n = local_n.take(indices, axis=0)
                weights = _ftrl_weights(old_z, old_n, settings)
                error = _softmax(x @ weights)
                error[next(labels)] -= 1
                gradient = np.outer(x, error)
                local_n[indices] = new_n = old_n + gradient**2
                sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / settings.alpha
                local_z[indices] = old_z + gradient - sigma * weights
        changed = np.flatnonzero(local_z != z)
        return pa.table(
            {
                "cell": changed,
                "z": (local_z - z).take(changed),
                "n": (local_n - n).take(changed),
            }
        )

    deltas = examples.groupBy("shard").applyInArrow(
        train_shard, "cell bigint, z float, n float"
    )
    delta_sums = aggregate(deltas, ["cell"], "sum(z) AS z", "sum(n) AS n").toArrow()
    n_shards = examples.select("shard").distinct().count()
    broadcast.unpersist()
    averaged_state = state.copy()
    for name, accumulator in zip("zn", averaged_state):
        accumulator.reshape(-1)[delta_sums["cell"].to_numpy()] += (
            delta_sums[name].to_numpy() / n_shards
        )
    return averaged_state


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Grid-search for the temperature that minimises log loss on held-out examples.

    Labels are smoothed as in Platt scaling, so a perfectly classified sample cannot drive the
    temperature to zero.
    """
    temperatures = np.geomspace(0.05, 20, 121)
    smoothing = 1 / (examples.count() + 2)
    scorer = _build_scorer(examples.sparkSession, model)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = scorer(batch["text"])
            targets = np.full(logits.shape, smoothing / logits.shape[1])
            targets[np.arange(len(logits)), batch["label"].to_numpy()] += 1 - smoothing
            losses = [
                -np.sum(targets * np.log(_softmax(logits / t).clip(1e-300)))
                for t in temperatures
            ]
            yield pa.record_batch({"temperature": temperatures, "loss": losses})

    partial_losses = examples.mapInArrow(
        compute_losses, "temperature double, loss double"
    )
    total_losses = aggregate(partial_losses, ["temperature"], "sum(loss) AS loss")
    best = total_losses.orderBy("loss", "temperature").first()
    return best["temperature"] if best else 1.0
