"""Helpers for reading corpus tables and sampling training rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions.draws import random_fraction

# Normalized text used by the operators: nulls become empty strings and invalid UTF-8 is replaced.
TEXT_EXPR = "coalesce(make_valid_utf8(string(text)), '')"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def bounded_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample up to `size` rows by hashing `key`, returning all rows if there are `size` or fewer.

    Rows are prefiltered during the scan, so the final sort handles about 2 * `size` rows regardless
    of the input size.
    """
    random_expr = random_fraction(key, seed)
    fraction = (2 * size + 20) / max(df.count(), 1)
    return (
        df.filter(F.expr(random_expr) < fraction)
        .orderBy(F.expr(random_expr))
        .limit(size)
    )
