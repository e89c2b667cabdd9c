"""Detect and redact credentials, using a random forest to filter out false positives.

Broad regexes extract candidates. A forest trained on labelled findings scores each one on its
length, character transitions, dictionary coverage, path and surrounding words. The trained forest
is evaluated as a SQL expression, so a scan is a single projection with no shuffle or Python UDFs.

Rows are scanned independently and without truncation, so null or duplicate ids and empty input are
supported. A null text has no findings, and a null or missing path contributes no signal.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.sql import identifier, let, literal, struct_expr
from outreach.functions.trees import Tree, sum_leaf_values, parse_trees
from outreach.llm.corpus import TEXT_EXPR
from outreach.llm.secret_features import DICTIONARY, candidates, features
from outreach.llm.spans import replace_spans
from outreach.sources.storage import materialize, scratch_scope


@dataclass(frozen=True)
class SecretModel:
    trees: Sequence[Tree]
    dictionary: Sequence[str]

    def score(self, finding: str, path: str) -> str:
        """Return SQL for the fraction of trees that classify a finding as a real secret."""
        votes = f"{sum_leaf_values(self.trees, 'x', 'array(0D)')}[0]"
        return let(
            "x",
            features(finding, path, self.dictionary),
            f"{votes} / {len(self.trees)}",
        )


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = tuple(DICTIONARY),
    n_trees: int = 25,
    max_depth: int = 10,
    seed: int = 42,
) -> SecretModel:
    """Fit the forest on all `findings`: `value`, `before`, `after`, `path` and `is_secret`.

    Use `extract_candidate_findings` to get rows for labelling, or `generate_synthetic_findings` for
    synthetic ones. Rows with a null value or label are dropped, and both classes must be present.
    """
    training_df = (
        findings.filter("value IS NOT NULL AND is_secret IS NOT NULL")
        .selectExpr("struct(value, before, after) AS finding", "path", "is_secret")
        .selectExpr(
            f"{features('finding', 'path', dictionary)} AS x",
            "double(is_secret) AS label",
        )
    )
    with scratch_scope(findings.sparkSession):
        training_df = materialize(training_df, "findings")
        if training_df.select("label").distinct().count() < 2:
            raise ValueError("Training needs both real secrets and false positives")
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=seed
        )
        forest = classifier.fit(
            training_df.select(array_to_vector(F.col("x")).alias("features"), "label")
        )
    return SecretModel(parse_trees(forest.toDebugString), dictionary)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    path_column: str = "source",
) -> DataFrame:
    """Return `doc_id`, the redacted `text` and all `findings` for each input row.

    Each finding has `start` and `end` offsets into the original text, the forest's `score`, and
    `is_secret`, which is true when the score is at least `threshold`. Findings may be nested.
    """
    findings = _findings_expr(docs, model, threshold, path_column)
    scanned_df = docs.selectExpr("doc_id", "text", f"{findings} AS findings")
    return scanned_df.selectExpr(
        "doc_id", f"{_redacted_text_expr('findings')} AS text", "findings"
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    path_column: str = "source",
) -> DataFrame:
    """Replace each secret in `text` with `[SECRET]`, preserving all rows and other columns."""
    findings = _findings_expr(docs, model, threshold, path_column)
    return docs.withColumn("text", F.expr(_redacted_text_expr(findings)))


def extract_candidate_findings(
    docs: DataFrame, path_column: str = "source"
) -> DataFrame:
    """Return one row per candidate, to label with `is_secret` and pass to `train_secret_model`."""
    path = f"{_path(docs, path_column)} AS path"
    return docs.selectExpr("doc_id", path, f"inline({candidates(TEXT_EXPR)})")


def _path(docs: DataFrame, column: str) -> str:
    return f"string({identifier(column) if column in docs.columns else 'NULL'})"


def _findings_expr(
    docs: DataFrame, model: SecretModel, threshold: float, path_column: str
) -> str:
    score = model.score("candidate", "place")
    finding = struct_expr(
        start="candidate.start",
        end="candidate.end",
        score="score",
        is_secret=f"score >= {literal(float(threshold))}",
    )
    scored_findings = f"transform({candidates(TEXT_EXPR)}, candidate -> {let('score', score, finding)})"
    return let("place", _path(docs, path_column), scored_findings)


def _redacted_text_expr(findings: str) -> str:
    secrets = f"filter({findings}, finding -> finding.is_secret)"
    return let(
        "secrets",
        secrets,
        replace_spans("make_valid_utf8(text)", "secrets", "'[SECRET]'"),
    )
