"""Arithmetic that is defined for every input, whether or not the session is in ANSI mode."""

from __future__ import annotations

from outreach.functions.sql import literal

# Floating-point sums depend on summation order, so values within these tolerances count as equal.
TOLERANCE = 1e-9
SCORE_TOLERANCE = 1e-12


def is_finite(value: str) -> str:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return f"abs({value}) < double('Infinity')"


def finite_or_zero(value: str) -> str:
    return f"IF({is_finite(value)}, {value}, 0)"


def nan_to_null(value: str) -> str:
    return f"nanvl({value}, NULL)"


def safe_divide(numerator: str, denominator: str, default: float = 0.0) -> str:
    """Return the quotient, or `default` if an operand is null or the denominator is zero."""
    return f"coalesce(try_divide({numerator}, {denominator}), {literal(default)})"


def share_of_total(amount: str, *partition_cols: str) -> str:
    """Return each row's fraction of the window total. Intended for small, aggregated DataFrames."""
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    return f"try_divide({amount}, sum({amount}) OVER ({partition_clause}))"


def round_half_even(value: str, places: int = 4) -> str:
    """Round a double half to even, treating values within `SCORE_TOLERANCE` of a midpoint as ties.

    The value is first quantized to a fine grid that contains every midpoint, so floating-point
    error cannot affect the rounding direction.
    """
    scale = round(0.5 / SCORE_TOLERANCE)
    return f"rint(rint(({value}) * {scale}D) / {scale // 10**places}D) / {10**places}D"


def divide_half_even(numerator: str, denominator: str) -> str:
    """Divide an exact decimal by a positive count and round half to even to an integer.

    Uses the remainder, because decimal division followed by `bround` would round twice.
    """
    quotient = f"(({numerator}) DIV ({denominator}))"
    twice_remainder = f"2 * abs(({numerator}) % ({denominator}))"
    rounds_away = f"{twice_remainder} > {denominator} OR ({twice_remainder} = {denominator} AND {quotient} % 2 != 0)"
    return f"({quotient} + IF({rounds_away}, IF(({numerator}) < 0, -1, 1), 0))"
