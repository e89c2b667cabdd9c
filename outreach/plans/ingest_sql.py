"""The results of `outreach.plans.ingest`, stated in DuckDB SQL."""

from outreach.sources.schemas import EXPORTED_TABLES

_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 7)
_FIELD_EXPRS = ", ".join(
    f"""nullif(replace(regexp_replace(regexp_extract(raw_line, '^{_LINE_PATTERN}$', {field_no}),
        '(?s)^"(.*)"$', '\\1'), '""', '"'), '') AS f{field_no}"""
    for field_no in range(1, 8)
)

TOUCHPOINT_CSV_INGEST = f"""
WITH checked AS (
    SELECT *, CASE
        WHEN NOT regexp_full_match(raw_line, '{_LINE_PATTERN}') THEN 'bad_shape'
        WHEN strftime(try_cast(f3 AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f3
            THEN 'bad_timestamp'
        WHEN NOT regexp_full_match(f7, '-?[0-9]+([.][0-9]+)?') THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM (SELECT *, {_FIELD_EXPRS} FROM touchpoint_csv_lines WHERE line_no != 1 AND raw_line != '')
)
SELECT line_id, status, f1 AS touchpoint_id, f2 AS customer_id,
    try_cast(f3 AS TIMESTAMP) AS touchpoint_timestamp, f4 AS channel, f5 AS touchpoint_type,
    f6 AS campaign_id, try_cast(f7 AS DOUBLE) AS revenue_attributed
FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM checked WHERE status != 'ok'
"""

CHECKED_TABLE_RELEASE = "\nUNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
    count(*) FILTER ({column} IS NULL{f" OR isnan({column})" * (dtype == "double")}) AS n_null,
    NULL::BIGINT AS n_rows_before, NULL::BIGINT AS n_null_before FROM {table.name}"""
    for table in EXPORTED_TABLES
    for column, dtype in table.columns.items()
)
