"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of input tables, and
processes the full output of the previous stage. All stages but the last preserve their input
columns, including any extra ones. Every stage handles texts of any length without truncation, and
returns no rows for an empty input.

Stages that pass texts to Python limit the session's Arrow batch size. `run` restores the original
setting when it finishes; calling a stage directly leaves the limit in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.llm.corpus import read_table, get_tokenizer_path
from outreach.llm.jaccard_join import drop_near_duplicates
from outreach.llm.jobs import PACKING_VOCABULARY
from outreach.llm.language_id import filter_by_language, train_language_model
from outreach.llm.memory import limit_arrow_batch_size, limited_batches
from outreach.llm.packing import pack_documents
from outreach.llm.secret_examples import generate_synthetic_findings
from outreach.llm.secret_scan import redact_secrets, train_secret_model
from outreach.llm.toxicity import drop_toxic, train_toxicity_model
from outreach.sources.storage import (
    claim_folder,
    fingerprint,
    is_write_complete,
    scratch_path,
    scratch_scope,
    write_table,
)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not identified as one of the corpus's languages.

    Null texts, empty texts and texts without letters are dropped. Duplicate rows are kept or
    dropped together. A text is kept if its language probability is at least 0.5.
    """
    limit_arrow_batch_size(spark)
    return filter_by_language(docs, train_language_model(docs))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the corpus's `labels` table.

    Null and empty texts get the lowest score. Duplicate rows are kept or dropped together. A
    probability of exactly 0.5 counts as toxic.
    """
    limit_arrow_batch_size(spark)
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle Jaccard similarity >= 0.8).

    The document with the lowest id is kept, as a single row even if that row is duplicated. Texts
    without words and rows with a null id are not clustered.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from the texts and recompute `n_chars`.

    All rows are kept, including duplicates, and null texts stay null. A tied classifier vote counts
    as a secret.
    """
    redacted_df = redact_secrets(
        docs, train_secret_model(generate_synthetic_findings(spark))
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, with one row per segment and its token ids.

    A null or empty text yields only the end token. Duplicate rows are each packed separately.
    """
    limit_arrow_batch_size(spark)
    return pack_documents(docs, get_tokenizer_path(PACKING_VOCABULARY))


STAGES = [
    ("language_id", filter_language),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("secret_scan", scrub_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output as Parquet for the next.

    Given the same `out_dir`, an interrupted run resumes after its last completed stage. An output
    directory that was created from different inputs is rejected.
    """
    output_dir = out_dir or scratch_path(spark, "corpus")
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    if out_dir:
        inputs = {
            "documents": list(fingerprint(docs)),
            "labels": list(fingerprint(labels)),
        }
        claim_folder(
            spark, output_dir, {**inputs, "stages": [name for name, _ in STAGES]}
        )
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if not is_write_complete(spark, path):
            with scratch_scope(spark), limited_batches(spark):
                write_table(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs
