"""SQL expressions for string matching and display formatting."""

from __future__ import annotations

from outreach.functions.sql import literal


def matches_regex(text: str, pattern: str) -> str:
    """Check whether `text` fully matches the Java regular expression `pattern`."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {literal(anchored_pattern)}"


def equals_ignore_case(text: str, word: str) -> str:
    """Check whether `text` equals the ASCII string `word`, ignoring case.

    Avoids `lower()`, whose first call spends seconds loading Unicode tables on every executor.
    """
    return (
        f"(octet_length({text}) = {len(word)} AND {matches_regex(text, f'(?i){word}')})"
    )


def _format_hundredths(hundredths: str) -> str:
    return f"format_number(CAST({hundredths} AS DECIMAL(20, 0)) / 100, 2)"


def format_percent(basis_points: str) -> str:
    """Format basis points as a percentage, e.g. 1234 as `12.34%`."""
    return f"concat({_format_hundredths(basis_points)}, '%')"


def format_money(cents: str) -> str:
    """Format cents as dollars, e.g. 1234560 as `$12,345.60`."""
    return f"concat('$', {_format_hundredths(cents)})"


def format_month(date_expr: str) -> str:
    """Format a date as its year and month, e.g. `2023-11`."""
    return f"date_format({date_expr}, 'yyyy-MM')"
