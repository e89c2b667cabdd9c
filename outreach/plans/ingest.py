"""Ingest CSV exports into typed tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from outreach.functions.sql import create_literal_df
from outreach.operators import table_checks
from outreach.operators.log_profile import profile_columns
from outreach.operators.table_checks import TableStats, ShapeLimits, TableCheckError
from outreach.session import run_in_parallel
from outreach.sources.csv_parts import POSITION_COLUMNS, read_csv_in_parts
from outreach.sources.releases import get_current_release, new_release
from outreach.sources.schemas import CUSTOMERS, EXPORTED_TABLES, TOUCHPOINT_LINES, Table
from outreach.sources.storage import scratch_path, scratch_scope, write_table
from outreach.sources.tables import RawTables, conform_to_schema, get_export_types
from outreach.sources.touchpoint_lines import FIELDS, parse_lines

log = logging.getLogger(__name__)


def raw_csv_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[Table] = EXPORTED_TABLES,
    single_line: bool = False,
    part_bytes: int | None = None,
) -> DataFrame:
    """Load a directory of CSV exports into Parquet tables, and return a profile of their columns.

    Existing tables in `out_dir` are overwritten, but only after every export has been found. Set
    `single_line` if no field contains a newline, so large files can be split across tasks. For
    multiline files, set `part_bytes` to read them in parts of that size.
    """
    source = RawTables(spark, data_dir, single_line, part_bytes)
    target = RawTables(spark, out_dir or scratch_path(spark, "tables"))
    source_dfs = run_in_parallel(
        spark, (partial(source.read_export, table) for table in tables)
    )
    write_tasks = (
        partial(write_table, df, target.parquet_path(t))
        for t, df in zip(tables, source_dfs)
    )
    return profile_columns(
        {t.name: df for t, df in zip(tables, run_in_parallel(spark, write_tasks))}
    )


def checked_table_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[Table] = EXPORTED_TABLES,
    limits: ShapeLimits = ShapeLimits(),
    part_bytes: int | None = None,
) -> DataFrame:
    """Publish an export's tables as a single release if they all pass the data quality checks.

    Each CSV or Parquet export is typed, written and profiled in one pass; with `part_bytes`, large
    CSV files are first read in parts. Raises if a row has no id or if, compared with the previous
    release, a table is missing, has lost too many rows or has gained too many nulls. In that case
    `RawTables.of_release` still returns the previous tables.

    Returns row and null counts per column, alongside those of the previous release, if any.
    """
    out_dir = out_dir or scratch_path(spark, "tables")
    source = RawTables(spark, data_dir, csv_part_bytes=part_bytes)
    previous_release = get_current_release(spark, out_dir)
    previous_stats = (
        {
            name: TableStats(**fields)
            for name, fields in previous_release.facts["shapes"].items()
        }
        if previous_release
        else {}
    )
    if missing_tables := sorted(
        previous_stats.keys() - {table.name for table in tables}
    ):
        raise TableCheckError(
            f"{', '.join(missing_tables)} would no longer be in the release"
        )

    with new_release(spark, out_dir) as release:
        target = RawTables(spark, release.path)

        def load_table(table: Table) -> tuple[str, TableStats]:
            df = source.read(table)
            return table.name, table_checks.write_with_stats(
                df, target.parquet_path(table)
            )

        with scratch_scope(spark):
            current_stats = dict(
                run_in_parallel(spark, (partial(load_table, table) for table in tables))
            )
        violations = [
            violation
            for t in tables
            for violation in table_checks.find_violations(
                t, current_stats[t.name], previous_stats.get(t.name), limits
            )
        ]
        if violations:
            raise TableCheckError("; ".join(violations))
        release.facts["shapes"] = {
            name: asdict(stats) for name, stats in current_stats.items()
        }
    log.info("Released the tables in %s", release.path)

    def get_counts(stats: TableStats | None, column: str) -> tuple:
        return (stats.n_rows, stats.n_null.get(column)) if stats else (None, None)

    rows = (
        (
            name,
            column,
            *get_counts(stats, column),
            *get_counts(previous_stats.get(name), column),
        )
        for name, stats in current_stats.items()
        for column in stats.n_null
    )
    key_columns = ["table_name", "column_name"]
    count_columns = ["n_rows", "n_null", "n_rows_before", "n_null_before"]
    report = create_literal_df(spark, [*key_columns, *count_columns], rows)
    return report.selectExpr(
        *key_columns, *(f"bigint({column}) AS {column}" for column in count_columns)
    )


def customer_csv_ingest(
    spark: SparkSession,
    path: str,
    out_dir: str | None = None,
    part_bytes: int | None = None,
) -> DataFrame:
    """Load a large multiline customer CSV file by reading it in parallel parts.

    Overwrites `customers.parquet` in `out_dir` with the typed records, each with its `record_no`
    and starting `line_no`. A malformed file fails the job before anything is overwritten.
    """
    target_path = RawTables(
        spark, out_dir or scratch_path(spark, "tables")
    ).parquet_path(CUSTOMERS)
    with scratch_scope(spark):
        records = read_csv_in_parts(
            spark, path, get_export_types(CUSTOMERS), part_bytes
        )
        return write_table(
            conform_to_schema(records, CUSTOMERS, path, POSITION_COLUMNS), target_path
        )


def touchpoint_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse an agency's export lines into `touchpoints`, writing malformed lines to `quarantine`.

    Returns each line's status and fields, as written. Rerunning overwrites both tables.
    """
    out_dir = out_dir or scratch_path(spark, "agency_export")
    parsed = parse_lines(RawTables(spark, data_dir).read(TOUCHPOINT_LINES)).persist()
    try:
        valid_lines = parsed.filter("status = 'ok'").select("line_id", *FIELDS)
        malformed_lines = parsed.filter("status != 'ok'").select(
            *TOUCHPOINT_LINES.columns, "status"
        )
        touchpoints = write_table(valid_lines, f"{out_dir}/touchpoints")
        quarantine = write_table(malformed_lines, f"{out_dir}/quarantine")
    finally:
        parsed.unpersist()
    return touchpoints.selectExpr("line_id", "'ok' AS status", *FIELDS).unionByName(
        quarantine.select("line_id", "status"), allowMissingColumns=True
    )
