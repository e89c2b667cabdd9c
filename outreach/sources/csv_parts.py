"""Read a large CSV file in parallel splits, even when quoted fields contain newlines.

A line feed ends a record if and only if an even number of quotes precedes it in the file. A split
cannot determine that locally, so it counts records for both cases: starting outside quotes and
starting inside them. A prefix sum over the splits' quote parities then resolves the case and gives
each split's line and record offsets. Only the lines of multiline records are shuffled.

The dialect is RFC 4180: a field containing a quote is quoted, and its inner quotes are doubled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from outreach.functions.sql import aggregate, identifier, literal
from outreach.operators.joins import broadcast_if_small
from outreach.sources.storage import (
    exists,
    is_folder,
    materialize,
    materialize_result,
    scratch_path,
    write_table,
)

# The record number (1-based, excluding the header) and the line number where the record starts.
POSITION_COLUMNS = ("record_no", "line_no")

# Matches a field and its trailing comma. Each match is anchored to the end of the previous one.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
# Far above any real record size. Without a limit, two stray quotes could shuffle most of a file
# to a single task.
_MAX_RECORD_BYTES = 64 << 20
# Running counts per split: lines, lines with an odd number of quotes, and records assuming the
# split starts outside or inside quotes.
_COUNT_COLUMNS = ("n_lines", "n_flips", "n_if_outside", "n_if_inside")
_CR, _LF = literal("\r"), literal("\n")


class MalformedCsvError(ValueError):
    """Raised when a file is not valid CSV or a value cannot be cast to its declared type."""


def read_csv_in_parts(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    part_bytes: int | None = None,
) -> DataFrame:
    """Read a CSV file, returning `POSITION_COLUMNS` and the columns named in its header.

    Columns are cast to `column_types`, defaulting to string. Splits are at most `part_bytes`, which
    defaults to the session's `spark.sql.files.maxPartitionBytes`. Empty fields become null, blank
    lines between records are skipped, and CRLF line endings are accepted. Malformed input raises
    `MalformedCsvError` with the line number of the first bad record.
    """
    if not exists(spark, path) or is_folder(spark, path):
        raise FileNotFoundError(f"No such CSV file: {path}")

    def parse() -> DataFrame:
        records = _assemble_records(_read_numbered_lines(spark, path, part_bytes), path)
        return _cast_records(_split_fields(records), column_types, path)

    parsed_df = materialize_result(spark, "records", parse)
    malformed_df = parsed_df.filter("damage IS NOT NULL")
    if first_error := aggregate(
        malformed_df, [], "min(struct(line_no, damage))"
    ).first()[0]:
        raise MalformedCsvError(
            f"The record on line {first_error.line_no} of {path} has {first_error.damage}"
        )
    return parsed_df.drop("damage")


def _read_numbered_lines(
    spark: SparkSession, path: str, part_bytes: int | None
) -> DataFrame:
    """Scan the file once and materialize its lines with running counts per split (`part`)."""
    # Split size is a session-level config, so override it in an isolated session.
    read_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        if read_session.conf.isModifiable(name) or not name.startswith("spark."):
            read_session.conf.set(name, value)
    if part_bytes:
        read_session.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    lines = read_session.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_block_start AS part",
        "binary(value) AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2L AS flips""",
        f"value IN ('', {_CR}) AS is_blank",
    )
    schema = ", ".join(
        [
            lines.schema.toNullable().toDDL(),
            *(f"{name} long" for name in _COUNT_COLUMNS),
        ]
    )
    lines_path = scratch_path(spark, "lines")
    write_table(lines.mapInArrow(_add_running_counts, schema), lines_path)
    return spark.read.schema(schema).parquet(lines_path)


def _add_running_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append `_COUNT_COLUMNS` as inclusive running counts within each split.

    Relies on a task receiving each split's lines in order.
    """
    current_part = totals = None
    for batch in batches:
        part_ids = batch["part"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(part_ids, prepend=-1)), len(part_ids)]
        ):
            if part_ids[start] != current_part:
                current_part = part_ids[start]
                totals = np.zeros(len(_COUNT_COLUMNS), np.int64)
            lines = batch[start:end]
            flips = lines["flips"].to_numpy()
            is_nonblank = ~lines["is_blank"].to_numpy(False)
            odd_parity = (totals[1] + flips.cumsum() - flips) % 2 == 1
            increments = (
                np.ones_like(flips),
                flips,
                is_nonblank & ~odd_parity,
                is_nonblank & odd_parity,
            )
            counts = totals[:, None] + np.cumsum(increments, axis=1)
            totals = counts[:, -1]
            yield pa.record_batch(
                [*lines.columns, *counts], [*lines.schema.names, *_COUNT_COLUMNS]
            )


def _compute_part_offsets(lines: DataFrame) -> DataFrame:
    """Compute the number of quote parity flips, lines and records preceding each split."""
    part_totals = aggregate(
        lines, ["part"], *(f"max({name}) AS {name}" for name in _COUNT_COLUMNS)
    )

    def exclusive_prefix_sum(count_expr: str) -> str:
        return f"sum({count_expr}) OVER (ORDER BY part) - {count_expr}"

    with_parity = part_totals.selectExpr(
        "*", f"{exclusive_prefix_sum('n_flips')} AS flips_before"
    )
    n_records = "IF(flips_before % 2 = 0, n_if_outside, n_if_inside)"
    return with_parity.selectExpr(
        "part",
        "flips_before",
        f"{exclusive_prefix_sum('n_lines')} AS lines_before",
        f"{exclusive_prefix_sum(n_records)} AS records_before",
    )


def _assemble_records(lines: DataFrame, path: str) -> DataFrame:
    """Assemble lines into complete records with `POSITION_COLUMNS`. The header is record 0."""
    offsets = broadcast_if_small(materialize(_compute_part_offsets(lines), "parts"))
    numbered = lines.join(offsets, "part").selectExpr(
        "records_before + IF(flips_before % 2 = 0, n_if_outside, n_if_inside) - 1 AS record_no",
        "lines_before + n_lines AS line_no",
        "string(line) AS record",
        "flips = 0 AND (flips_before + n_flips) % 2 = 0 AS is_whole",
        "is_blank",
    )
    fragments = numbered.filter("NOT is_whole")
    record_sizes = aggregate(
        fragments,
        ["record_no"],
        "min(line_no) AS line_no",
        "sum(octet_length(record) + 1) AS size",
    )
    oversized = record_sizes.filter(f"size > {_MAX_RECORD_BYTES}")
    if line_no := aggregate(oversized, [], "min(line_no)").first()[0]:
        raise MalformedCsvError(
            f"The record on line {line_no} of {path} has an unclosed quote"
        )
    sorted_lines = "sort_array(collect_list(struct(line_no, record))).record"
    multiline = aggregate(
        fragments, ["record_no"], "min(line_no)", f"array_join({sorted_lines}, {_LF})"
    )
    return (
        numbered.filter("is_whole AND NOT is_blank")
        .select(*POSITION_COLUMNS, "record")
        .union(multiline)
    )


def _split_fields(records: DataFrame) -> DataFrame:
    """Split each record into `fields`, setting `is_parsed` if they cover the entire record."""
    strip_cr = f"IF(endswith(record, {_CR}), left(record, length(record) - 1), record)"
    terminated = records.selectExpr(
        *POSITION_COLUMNS, f"concat({strip_cr}, ',') AS record"
    )
    tokenized = terminated.selectExpr(
        "*", f"regexp_extract_all(record, {literal(_FIELD_PATTERN)}, 1) AS fields"
    )
    return tokenized.selectExpr(
        *POSITION_COLUMNS,
        "fields",
        "concat(array_join(fields, ','), ',') = record AS is_parsed",
    )


def _field_expr(index: int | str) -> str:
    raw = f"get(fields, {index})"
    unquoted = f"""replace(substring({raw}, 2, length({raw}) - 2), '""', '"')"""
    return f"""nullif(IF(startswith({raw}, '"'), {unquoted}, {raw}), '')"""


def _cast_records(
    records: DataFrame, column_types: Mapping[str, str], path: str
) -> DataFrame:
    """Cast the data records to typed columns, reporting any parse or cast error in `damage`."""
    header_expr = f"transform(fields, (_, k) -> {_field_expr('k')})"
    header = (
        records.filter("record_no = 0 AND is_parsed").selectExpr(header_expr).collect()
    )
    if not header or None in (names := header[0][0]):
        raise MalformedCsvError(f"{path} has no header that names all columns")
    untyped_df = records.filter("record_no > 0").selectExpr(
        *POSITION_COLUMNS,
        "is_parsed",
        "size(fields) AS n_fields",
        *(f"{_field_expr(i)} AS field_{i}" for i in range(len(names))),
    )
    casts = [
        f"try_cast(field_{i} AS {column_types.get(name, 'string')})"
        for i, name in enumerate(names)
    ]
    cast_error_cases = (
        f"WHEN field_{i} IS NOT NULL AND {casts[i]} IS NULL THEN {literal(f'a bad {name}')}"
        for i, name in enumerate(names)
    )
    return untyped_df.selectExpr(
        *POSITION_COLUMNS,
        *(f"{expr} AS {identifier(name)}" for expr, name in zip(casts, names)),
        f"""CASE WHEN NOT is_parsed THEN 'a stray or unclosed quote'
                 WHEN n_fields != {len(names)} THEN concat(n_fields, ' fields, not {len(names)}')
                 {" ".join(cast_error_cases)} END AS damage""",
    )
