"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from outreach.sources.schemas import (
    CONTACT_QUOTES,
    EXPORTED_TABLES,
    TOUCHPOINT_LINES,
    Table,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def arrow_table(columns: dict[str, str], rows: list[dict]) -> pa.Table:
    """Build an Arrow table. Missing columns are null, and timestamps may be ISO strings."""

    def coerce_value(value: object, dtype: str) -> object:
        is_timestamp_string = dtype == "timestamp_ntz" and isinstance(value, str)
        return datetime.fromisoformat(value) if is_timestamp_string else value

    return pa.table(
        {
            name: pa.array(
                [coerce_value(row.get(name), dtype) for row in rows],
                _ARROW_TYPES[dtype],
            )
            for name, dtype in columns.items()
        }
    )


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    columns = dict(column.split() for column in schema.split(","))
    table = arrow_table(columns, [dict(zip(columns, row)) for row in rows])
    return spark.createDataFrame(table, schema)


def write_raw(directory: Path, table: Table, columns: str, rows: list[tuple]) -> None:
    """Write a raw Parquet table populating only `columns`. IDs are sequential unless provided."""
    records = [
        {table.id_column: f"id_{index:04d}", **dict(zip(columns.split(), row))}
        for index, row in enumerate(rows)
    ]
    pq.write_table(
        arrow_table(dict(table.columns), records), directory / f"{table.name}.parquet"
    )


def index_by_key(rows: DataFrame, key: str = "customer_id") -> dict:
    collected = rows.collect()
    rows_by_key = {row[key]: row for row in collected}
    assert len(rows_by_key) == len(collected), f"{key} is repeated"
    return rows_by_key


def physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def run_sql(sql: str, directory: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in (*EXPORTED_TABLES, TOUCHPOINT_LINES, CONTACT_QUOTES):
            path = Path(directory, f"{table.name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(table.name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, directory: str) -> None:
    """Assert `df` has the query's schema and rows, in any order, with 1e-9 tolerance on doubles."""
    actual = df.toArrow()
    expected = run_sql(sql, directory)
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    sort_columns = [field.name for field in actual.schema if field.type != pa.float64()]

    def to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
        pdf = table.select(actual.column_names).to_pandas()
        return pdf.sort_values(sort_columns, ignore_index=True)

    pd.testing.assert_frame_equal(
        to_sorted_pandas(actual), to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )
    for name in actual.column_names:
        assert actual[name].null_count == expected[name].null_count, name


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of rows output by its file scans."""
    df.collect()

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())
