"""Batch and streaming readers for the raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from outreach.functions.numeric import nan_to_null
from outreach.sources.csv_files import read_csv_by_name
from outreach.sources.csv_parts import read_csv_in_parts
from outreach.sources.releases import get_release_path
from outreach.sources.schemas import CSV_COLUMN_NAMES, CSV_FILE_NAMES, Table
from outreach.sources.storage import exists, is_folder

# Only feeds record an arrival timestamp, so this column may be missing from exports.
_OPTIONAL_COLUMNS = {"received_at"}


@dataclass(frozen=True)
class RawTables:
    """Reader for a folder of `<table>.parquet` or `<table>.csv` tables, each a file or a folder.

    Tables are read with their declared schemas. NaN is converted to null on read, so downstream
    aggregations skip both. Set `single_line_csv` if no CSV field contains a newline, which lets
    Spark split large files across tasks. For multiline CSV, set `csv_part_bytes` to read a file in
    parallel splits of that size.
    """

    spark: SparkSession
    folder: str
    single_line_csv: bool = False
    csv_part_bytes: int | None = None

    @classmethod
    def of_release(cls, spark: SparkSession, folder: str) -> RawTables:
        """Return a reader pinned to the current release in `folder`, unaffected by later ones."""
        return cls(spark, get_release_path(spark, folder))

    def read(self, table: Table) -> DataFrame:
        """Read a table from Parquet if available, falling back to CSV."""
        path = self.parquet_path(table)
        if exists(self.spark, path):
            return _replace_nan_with_null(
                self.spark.read.schema(table.ddl).parquet(path), table
            )
        if not exists(self.spark, self.csv_path(table)):
            raise FileNotFoundError(f"Found neither {path} nor {self.csv_path(table)}")
        return self.read_export(table)

    def read_export(self, table: Table) -> DataFrame:
        """Read a table's CSV export, matching columns by header name. Empty strings become null."""
        path = self.csv_path(table)
        if self.csv_part_bytes and not is_folder(self.spark, path):
            df = read_csv_in_parts(
                self.spark, path, get_export_types(table), self.csv_part_bytes
            )
        else:
            df = read_csv_by_name(
                self.spark, path, get_export_types(table), self.single_line_csv
            )
        return conform_to_schema(df, table, path)

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table as a streaming file source."""
        path = self.parquet_path(table)
        if not exists(self.spark, path):
            raise FileNotFoundError(f"No such table: {path}")
        if not is_folder(self.spark, path):
            # The file source accepts a directory or a glob pattern, but not a single file path.
            path = f"{self.folder}/{{{table.name}}}.parquet"
        reader = self.spark.readStream.schema(table.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return _replace_nan_with_null(reader.parquet(path), table)

    def parquet_path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def csv_path(self, table: Table) -> str:
        path = f"{self.folder}/{table.name}.csv"
        alias_path = f"{self.folder}/{CSV_FILE_NAMES.get(table.name, table.name)}.csv"
        return (
            alias_path
            if exists(self.spark, alias_path) and not exists(self.spark, path)
            else path
        )


def get_export_types(table: Table) -> dict[str, str]:
    """Map each column name, including its CSV export aliases, to its data type."""
    return {
        **table.columns,
        **{old: table.columns[new] for old, new in _get_column_renames(table).items()},
    }


def conform_to_schema(
    df: DataFrame, table: Table, path: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Conform `df`, read from the export at `path`, to the table schema, `extra_columns` first."""
    df = df.withColumnsRenamed(_get_column_renames(table))
    missing_columns = set(table.columns) - set(df.columns)
    if missing_columns - _OPTIONAL_COLUMNS:
        raise ValueError(
            f"{path} lacks the columns {sorted(missing_columns - _OPTIONAL_COLUMNS)}"
        )

    def column_expr(name: str, dtype: str) -> str:
        if name in missing_columns:
            return f"CAST(NULL AS {dtype})"
        return f"nullif({name}, '')" if dtype == "string" else name

    select_exprs = [
        f"{column_expr(name, dtype)} AS {name}" for name, dtype in table.columns.items()
    ]
    return _replace_nan_with_null(
        df.selectExpr(*extra_columns, *select_exprs), table, extra_columns
    )


def _get_column_renames(table: Table) -> dict[str, str]:
    return {old: new for old, new in CSV_COLUMN_NAMES.items() if new in table.columns}


def _replace_nan_with_null(
    df: DataFrame, table: Table, extra_columns: Sequence[str] = ()
) -> DataFrame:
    select_exprs = [
        f"{nan_to_null(name)} AS {name}" if dtype == "double" else name
        for name, dtype in table.columns.items()
    ]
    return df.selectExpr(*extra_columns, *select_exprs)
