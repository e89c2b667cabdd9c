"""Test corpus builders and brute-force reference implementations."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_dir

# Column and variable names that the operators use internally.
CONFLICTING_COLUMNS = """
    anchor block candidate cell clauses copies copy_key findings guess hits id ids label leaf pages
    part payload rank record_id salt score shard spans start term text_key toxic
""".split()

# Synthetic texts covering null, empty, whitespace and Unicode edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "x",
    "12345 !!!",
    "a\x00b",
    "İstanbul ΟΔΟΣ straße ǅ",
    "日本語のテキスト。😀😀 𝔘𝔫𝔦",
    "no\xa0break em \x85next line  \n\n  end  ",
    "Привет,  мир! It's 'quoted' isn't it?\r\nYes.",
]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def table(
    spark: SparkSession, fields: dict[str, pa.DataType], rows: Iterable[tuple]
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with internal names."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    return add_conflicting_columns(spark.createDataFrame(arrow_table).repartition(3))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, lang)` tuples."""
    return table(
        spark, {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}, rows
    )


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(
        spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}, rows
    )


def read_table_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def query_duckdb(sql: str, **tables: pa.Table) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        return sorted(connection.sql(sql).fetchall())


def prose(seed: int, num_words: int, alphabet: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def classes(
    ids: Sequence[int], is_linked: Callable[[int, int], bool]
) -> dict[int, tuple[int, int]]:
    """Map each ID to its degree and the lowest ID in its connected component, checking all pairs."""
    degrees = dict.fromkeys(ids, 0)
    components = {node: {node} for node in ids}
    for left, right in combinations(ids, 2):
        if is_linked(left, right):
            degrees[left] += 1
            degrees[right] += 1
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return {node: (degrees[node], min(components[node])) for node in ids}
