"""Parse the lines of an agency's touchpoint export and classify the malformed ones by error type.

Spark's CSV reader silently repairs stray quotes and parses timestamps and numbers leniently, so the
format is validated with regexes instead. Possessive quantifiers prevent backtracking on long lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from outreach.functions.sql import literal
from outreach.functions.text import matches_regex
from outreach.sources.schemas import TOUCHPOINTS

FIELDS = {
    name: dtype for name, dtype in TOUCHPOINTS.columns.items() if name != "received_at"
}

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = ",".join([_FIELD_PATTERN] * len(FIELDS))
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_AMOUNT_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `status` and the typed fields to each line, dropping header and empty lines.

    `status` is 'bad_shape', 'bad_timestamp', 'bad_number' or 'ok'; fields are null unless 'ok'.
    """
    split_expr = f"regexp_extract_all(concat(raw_line, ','), {literal(f'({_FIELD_PATTERN}),')}, 1)"
    field_exprs = (
        f"{_unquote_expr(f'fields[{index}]')} AS {name}"
        for index, name in enumerate(FIELDS)
    )
    untyped_df = (
        lines.filter("line_no != 1 AND raw_line != ''")
        .selectExpr(
            "*",
            f"IF({matches_regex('raw_line', _LINE_PATTERN)}, {split_expr}, NULL) AS fields",
        )
        .selectExpr("*", *field_exprs)
    )
    is_valid_timestamp = (
        f"{matches_regex('touchpoint_timestamp', _TIMESTAMP_PATTERN)}"
        " AND try_cast(touchpoint_timestamp AS timestamp_ntz) IS NOT NULL"
    )
    status_expr = f"""CASE WHEN fields IS NULL THEN 'bad_shape'
                      WHEN touchpoint_timestamp IS NOT NULL AND NOT ({is_valid_timestamp}) THEN 'bad_timestamp'
                      WHEN NOT {matches_regex("revenue_attributed", _AMOUNT_PATTERN)} THEN 'bad_number'
                      ELSE 'ok' END"""
    casts = (
        f"CAST(IF(status = 'ok', {name}, NULL) AS {dtype}) AS {name}"
        for name, dtype in FIELDS.items()
    )
    return untyped_df.selectExpr("*", f"{status_expr} AS status").selectExpr(
        *lines.columns, "status", *casts
    )


def _unquote_expr(field: str) -> str:
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(IF(startswith({field}, '"'), {unquoted}, {field}), '')"""
