"""Test that numeric columns in wide tables are written without Parquet dictionary encoding."""

import pyarrow.parquet as pq
import pytest

from outreach.sources.bucketed_tables import BucketedTables
from outreach.sources.storage import write_table

NUMERIC_COLUMN_EXPRS = [
    f"{('bigint', 'double')[n % 2]}(id % 3) AS x_{n}" for n in range(60)
]


def get_dictionary_encoded_columns(directory) -> set[str]:
    column_chunks = (
        chunk
        for path in directory.rglob("*.parquet")
        for row_group in pq.read_metadata(path).to_dict()["row_groups"]
        for chunk in row_group["columns"]
    )
    return {
        chunk["path_in_schema"]
        for chunk in column_chunks
        if chunk["has_dictionary_page"]
    }


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        (NUMERIC_COLUMN_EXPRS, {"segment"}),
        ([f"struct({', '.join(NUMERIC_COLUMN_EXPRS)}) AS totals"], {"segment"}),
        (NUMERIC_COLUMN_EXPRS[:2], {"segment", "x_0", "x_1"}),
    ],
    ids=["wide", "nested", "narrow"],
)
def test_only_narrow_tables_dictionary_encode_numeric_columns(
    spark, tmp_path, numbers, expected
):
    df = spark.range(0, 300, 1, 1).selectExpr("string(id % 2) AS segment", *numbers)
    assert write_table(df, str(tmp_path / "table")).collect() == df.collect()
    assert get_dictionary_encoded_columns(tmp_path) == expected


def test_published_wide_tables_do_not_dictionary_encode_numeric_columns(
    spark, tmp_path
):
    df = spark.range(900).selectExpr(
        "string(id) AS customer_id", "'New' AS segment", *NUMERIC_COLUMN_EXPRS
    )
    published = BucketedTables(spark, str(tmp_path), "wide").publish({"features": df})
    assert sorted(published["features"].collect()) == sorted(df.collect())
    assert get_dictionary_encoded_columns(tmp_path) == {"segment"}
