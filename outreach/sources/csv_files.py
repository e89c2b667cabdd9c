"""Read and write CSV files with a header, using a dialect that round-trips losslessly."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from outreach.functions.sql import identifier
from outreach.sources.storage import SUCCESS_MARKER_OPTIONS, exists

# Session config: set to "true" to declare, for all jobs, that no CSV field contains a line break.
SINGLE_LINE_SETTING = "spark.outreach.singleLineCsv"

# Quotes are escaped by doubling, as in RFC 4180, and whitespace is preserved.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    **SUCCESS_MARKER_OPTIONS,
    "partitionOverwriteMode": "static",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_READ_OPTIONS = {
    **_DIALECT,
    "mode": "FAILFAST",
    "positiveInf": "inf",
    "negativeInf": "-inf",
    # Unquoted empty fields are always null. A noncharacter sentinel keeps `""` as an empty string.
    "nullValue": "\uffff",
}


def _require_path(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"No such CSV file or folder: {path}")


def _create_reader(
    spark: SparkSession, path: str, single_line: bool
) -> DataFrameReader:
    _require_path(spark, path)
    return spark.read.options(**_READ_OPTIONS, multiLine=not single_line)


def _is_single_line_enabled(spark: SparkSession) -> bool:
    return spark.conf.get(SINGLE_LINE_SETTING, "false").lower() == "true"


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, single_line: bool = False
) -> DataFrame:
    """Read a CSV file or directory whose columns match `schema` by position.

    Quoted fields may contain line breaks, so files are not splittable (one task per file) unless
    `single_line` or the equivalent session config is set.
    """
    return _create_reader(
        spark, path, single_line or _is_single_line_enabled(spark)
    ).csv(path, schema)


def infer_types(spark: SparkSession, path: str) -> dict[str, str]:
    """Infer the narrowest data type for each column. Requires a full scan."""
    return dict(
        _create_reader(spark, path, _is_single_line_enabled(spark))
        .csv(path, inferSchema=True)
        .dtypes
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header row."""
    _require_path(spark, path)
    header_row = spark.read.text(path).first()
    if header_row is None:
        raise ValueError(f"The CSV at {path} has no header")
    return next(csv.reader([header_row.value.removeprefix("\ufeff")]))


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    single_line: bool = False,
) -> DataFrame:
    """Read a CSV using its header and `column_types` as the schema, defaulting to string."""
    header = read_header(spark, path)
    schema = ", ".join(
        f"{identifier(name)} {column_types.get(name, 'string')}" for name in header
    )
    return read_csv(spark, path, schema, single_line)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the directory `path` with one CSV file per task, and read the result back."""
    writer = df.write.mode("overwrite").options(**_WRITE_OPTIONS)
    (writer.partitionBy(*partition_by) if partition_by else writer).csv(path)
    return read_csv(df.sparkSession, path, df.schema)
