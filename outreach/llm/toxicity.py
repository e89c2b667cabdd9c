"""Document toxicity scoring based on the clauses matched by a weighted finite-state grammar.

Training on labelled documents learns a corpus-specific insult lexicon and a calibration that maps
a document's summed clause weights to a probability. Without labels, the built-in lexicon and
calibration are used.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.functions.sql import aggregate, literal, is_in
from outreach.llm.arrays import iter_text_batches
from outreach.llm.corpus import TEXT_EXPR, bounded_sample, select_texts
from outreach.llm.toxicity_grammar import (
    GRAMMAR_WORDS,
    INSULTS,
    LETTERS,
    GrammarWeights,
    build_clause_matcher,
)
from outreach.operators.joins import join_salted
from outreach.sources.storage import materialize, scratch_scope

# Prior for built-in insults: as if seen in this many toxic documents and no clean ones.
_BUILT_IN_PSEUDOCOUNT = 4
_MIN_PRECISION = 0.6
# A word's credit must be at least this value times the square root of its toxic document count.
_MIN_CREDIT = 0.3
_PRIOR_PRECISION = 0.05
_CLAUSES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "weight": pa.float64(),
        }
    )
)


def _get_built_in_insults() -> dict[str, float]:
    return dict.fromkeys(INSULTS, _BUILT_IN_PSEUDOCOUNT / (_BUILT_IN_PSEUDOCOUNT + 1))


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted insult lexicon, grammar weights and logistic calibration coefficients.

    `scale` holds the intercept and the coefficients for total clause weight and its density.
    """

    insults: Mapping[str, float] = field(default_factory=_get_built_in_insults)
    grammar: GrammarWeights = GrammarWeights()
    scale: tuple[float, float, float] = (-3.0, 3.0, 6.0)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    grammar: GrammarWeights = GrammarWeights(),
    sample_docs: int = 50_000,
    seed: int = 42,
) -> ToxicityModel:
    """Train on at most `sample_docs` of the `docs` that appear in `labels` (`doc_id`, `toxic`).

    Null labels are ignored, and a document with several labels is toxic if any of them is true.
    Duplicate rows each contribute to word counts but are deduplicated for calibration. Returns the
    built-in model if no document is labelled.
    """
    doc_labels = aggregate(
        labels.filter("toxic IS NOT NULL"), ["doc_id"], "max(int(toxic)) > 0 AS toxic"
    )
    with scratch_scope(docs.sparkSession):
        doc_labels = materialize(
            doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
        )
        sample = F.broadcast(bounded_sample(doc_labels, "doc_id", sample_docs, seed))
        examples = materialize(select_texts(docs).join(sample, "doc_id"), "examples")
        model = ToxicityModel(
            _get_built_in_insults() | _learn_insults(examples, grammar), grammar
        )
        return replace(model, scale=_fit_calibration(examples, model))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and the matched `clauses` for each input row.

    Texts are not truncated, and a clause is listed once per insult or threat it contains. Null or
    empty texts get no clauses and the minimum score, identical texts get identical scores, and an
    empty input returns no rows.
    """
    matched = select_texts(docs).withColumn("clauses", _clauses_column(model))
    return matched.select(
        "doc_id", _score(F.col("clauses"), model).alias("score"), "clauses"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score strictly below `threshold`."""
    return docs.filter(_score(_clauses_column(model), model) < threshold)


def _clauses_column(model: ToxicityModel) -> Column:
    @F.arrow_udf("array<struct<start: int, end: int, kind: string, weight: double>>")
    def match_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = build_clause_matcher(model.insults, model.grammar)
        for batch in batches:
            texts = (
                text for chunk in iter_text_batches(batch) for text in chunk.to_pylist()
            )
            yield pa.array(list(map(matcher, texts)), _CLAUSES_TYPE)

    return match_clauses(F.expr(TEXT_EXPR))


def _feature_columns(clauses: Column) -> list[Column]:
    """Return a bias term, log1p of total clause weight, and log1p of weight per ~100 words."""
    total_weight = F.aggregate(
        clauses["weight"], F.lit(0.0), lambda acc, weight: acc + weight
    )
    return [
        F.lit(1.0),
        F.log1p(total_weight),
        F.log1p(total_weight / (1 + F.length(F.expr(TEXT_EXPR)) / 600)),
    ]


def _score(clauses: Column, model: ToxicityModel) -> Column:
    log_odds = sum(
        feature * coef for feature, coef in zip(_feature_columns(clauses), model.scale)
    )
    return 1 / (1 + F.exp(-log_odds))


def _learn_insults(examples: DataFrame, grammar: GrammarWeights) -> dict[str, float]:
    """Return the words that explain the toxic labels, each with its smoothed precision.

    Many harmless words occur only in toxic documents, by chance or because of duplicate documents.
    To filter them out, each toxic document distributes one unit of credit among its candidate words
    in proportion to their current scores, and only words with enough credit are kept. This also
    bounds the lexicon size by the number of examples. Grammar words and toxic documents containing
    a threat are excluded, since the grammar already explains them.
    """
    has_threat = F.array_contains(
        _clauses_column(ToxicityModel({}, grammar))["kind"], "threat"
    )
    unexplained = materialize(
        examples.filter("toxic").filter(~has_threat), "unexplained"
    )
    words_expr = f"array_distinct(split(lower(text), {literal(f'[^{LETTERS}]+')}))"
    doc_words = (
        unexplained.union(examples.filter("NOT toxic"))
        .selectExpr("doc_id", "toxic", f"explode({words_expr}) AS word")
        .filter(f"NOT {is_in('word', ['', *GRAMMAR_WORDS])}")
    )
    counts = aggregate(
        doc_words, ["word"], "count_if(toxic) AS hits", "count(*) AS docs"
    )
    is_built_in = is_in("word", INSULTS)
    prior = f"if({is_built_in}, {_BUILT_IN_PSEUDOCOUNT}, 0)"
    candidates = counts.selectExpr(
        "word", "hits", f"(hits + {prior}) / (docs + {prior} + 1) AS strength"
    )
    candidates = candidates.filter(
        f"{is_built_in} OR hits > 1 AND strength >= {_MIN_PRECISION}"
    )
    candidates = materialize(candidates, "suspects")

    toxic_doc_words = materialize(doc_words.filter("toxic").drop("toxic"), "voters")
    doc_candidates = materialize(
        join_salted(toxic_doc_words, candidates, ["word"], "doc_id"), "ballots"
    )
    credit = _votes(doc_candidates.withColumnRenamed("hits", "credit"))
    credit = _votes(join_salted(doc_candidates, credit, ["word"], "doc_id"))
    selected = candidates.join(credit, "word", "left")
    selected = selected.filter(f"{is_built_in} OR credit >= {_MIN_CREDIT} * sqrt(hits)")
    return dict(selected.select("word", "strength").collect())


def _votes(doc_words: DataFrame) -> DataFrame:
    shares = doc_words.selectExpr(
        "word", "credit / sum(credit) OVER (PARTITION BY doc_id) AS share"
    )
    return aggregate(shares, ["word"], "sum(share) AS credit")


def _fit_calibration(examples: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit a logistic regression to the labels, L2-regularized towards the built-in coefficients."""
    features = F.array(*_feature_columns(_clauses_column(model))).alias("signals")
    table = (
        examples.select("doc_id", "toxic", features)
        .dropDuplicates(["doc_id"])
        .toArrow()
    )
    x = np.reshape(table["signals"].to_pylist(), (-1, 3))
    y = table["toxic"].to_numpy()
    prior = coefs = np.array(model.scale)

    def loss(candidate: np.ndarray) -> float:
        log_loss = np.logaddexp(0, np.where(y, -1, 1) * (x @ candidate)).sum()
        return log_loss + _PRIOR_PRECISION * np.square(candidate - prior).sum() / 2

    for _ in range(20):
        probs = (1 + np.tanh(x @ coefs / 2)) / 2
        gradient = x.T @ (probs - y) + _PRIOR_PRECISION * (coefs - prior)
        hessian = (x.T * probs * (1 - probs)) @ x + _PRIOR_PRECISION * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        # Newton's method with a line search to avoid overshooting. Slopes are clipped at zero so
        # that more abuse never lowers a score.
        candidates = (
            np.maximum(coefs - alpha * step, [-np.inf, 0, 0])
            for alpha in (1, 0.3, 0.1, 0)
        )
        coefs = min(candidates, key=loss)
    return tuple(coefs.tolist())
