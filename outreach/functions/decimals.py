"""Exact arbitrary-precision decimal arithmetic as SQL expressions.

Spark decimals hold 38 digits at a fixed scale, while doubles span about 630 orders of magnitude. A
*big decimal* is a struct of `sign`, `digits` and `exponent` that represents
sign * digits * 10 ** exponent. Addition and division operate on nine-digit limbs with carries and
remainders, so small and large values use the same code path. All functions propagate nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from outreach.functions.numeric import is_finite
from outreach.functions.sql import aggregate, array_expr, let, struct_expr

_LIMB_DIGITS = 9
_BASE = 10**_LIMB_DIGITS
# Before carry propagation a limb can fill a wide decimal, overflowing into `_CARRY_LIMBS` more.
_WIDE_DECIMAL_TYPE = "DECIMAL(38, 0)"
_CARRY_LIMBS = 4
# Terms are summed in chunks of this many limbs, so a wide decimal has headroom for 1e20 chunks.
_LIMBS_PER_CHUNK = 2


def from_double(value: str) -> str:
    """Convert a double to the shortest big decimal that round-trips, or null if not finite."""
    # Java's default formatting can emit unnecessary digits, but only when it emits more than 15.
    sci_15, sci_16, sci_17 = (
        f"format_string('%.{n}E', magnitude)" for n in (14, 15, 16)
    )
    shortest_repr = f"""CASE WHEN length(string(magnitude)) <= 16 THEN string(magnitude)
                        WHEN double({sci_15}) = magnitude THEN {sci_15}
                        WHEN double({sci_16}) = magnitude THEN {sci_16} ELSE {sci_17} END"""
    mantissa = "substring_index(spelt, 'E', 1)"
    exponent = "IF(contains(spelt, 'E'), int(substring_index(spelt, 'E', -1)), 0)"
    number = struct_expr(
        sign=f"int(signum({value}))",
        digits=f"replace({mantissa}, '.')",
        exponent=f"{exponent} - length({mantissa}) + instr(spelt, '.')",
    )
    formatted = let("magnitude", f"abs(double({value}))", shortest_repr)
    return f"IF({is_finite(value)}, {let('spelt', formatted, number)}, NULL)"


def to_double(number: str) -> str:
    """Convert a big decimal to the nearest double, normalizing negative zero to zero."""
    return let(
        "num", number, "num.sign * double(concat(num.digits, 'E', num.exponent)) + 0D"
    )


def multiply_exact(value: str, count: str) -> str:
    """Multiply a double by a bigint. Their 17 and 19 digits always fit in one wide decimal."""
    product = (
        f"CAST(num.digits AS DECIMAL(18, 0)) * abs(CAST({count} AS DECIMAL(19, 0)))"
    )
    scaled = struct_expr(
        sign=f"num.sign * int(signum({count}))",
        digits=f"string({product})",
        exponent="num.exponent",
    )
    return let("num", from_double(value), scaled)


def negated(number: str) -> str:
    negation = struct_expr(
        sign="-num.sign", digits="num.digits", exponent="num.exponent"
    )
    return let("num", number, f"IF(num IS NULL, NULL, {negation})")


def plus(*numbers: str) -> str:
    """Return the row-wise sum of the given big decimals."""
    zero = f"CAST(0 AS {_WIDE_DECIMAL_TYPE})"
    limb = f"aggregate(pieces, {zero}, (added, one) -> added + IF(one.place = own, one.limb, 0))"
    entries = f"transform(array_distinct(pieces.place), own -> struct(own, {limb}))"
    limbs = let("pieces", "flatten(terms)", f"map_from_entries({entries})")
    terms = f"transform({array_expr(numbers)}, term -> {_pieces('term')})"
    return let("limbs", let("terms", terms, limbs), _carried("limbs"))


def round_decimal(number: str, places: int) -> str:
    """Round a big decimal to at most `places` decimal places, using half-even rounding."""
    # To add one, increment the last digit that is not a nine and zero out the trailing nines.
    bumped = "concat(left(stem, length(stem) - 1), int(right(stem, 1)) + 1)"
    bumped = let(
        "stem", "trim(TRAILING '9' FROM kept)", f"rpad({bumped}, length(kept), '0')"
    )
    dropped = (
        "trim(TRAILING '0' FROM right(concat(repeat('0', excess), num.digits), excess))"
    )
    rounds_up = let(
        "rest", dropped, "rest > '5' OR rest = '5' AND int(right(kept, 1)) % 2 = 1"
    )
    truncated = "concat('0', left(num.digits, length(num.digits) - excess))"
    rounded = struct_expr(
        sign="num.sign",
        digits=let("kept", truncated, f"IF({rounds_up}, {bumped}, kept)"),
        exponent="num.exponent + excess",
    )
    result = let(
        "excess", f"-num.exponent - {places}", f"IF(excess > 0, {rounded}, num)"
    )
    return let("num", number, result)


def divide_rounded(number: str, divisor: str, places: int) -> str:
    """Divide a big decimal by a positive bigint and round to `places` with `round_decimal`.

    Long division produces one guard digit, plus a sticky digit that marks a nonzero remainder.
    This avoids double rounding, so the result matches rounding the exact quotient.
    """
    dividend = f"step.remainder * {_BASE} + int(limb)"
    quotient = f"""aggregate(
        regexp_extract_all(concat(repeat('0', pmod(-length(shifted), {_LIMB_DIGITS})), shifted),
                           '.{{{_LIMB_DIGITS}}}', 0),
        {struct_expr(digits="''", remainder="CAST(0 AS DECIMAL(19, 0))")},
        (step, limb) -> named_struct(
            'digits', concat(step.digits, {_format_limb(f"({dividend}) DIV ({divisor})")}),
            'remainder', CAST(({dividend}) % ({divisor}) AS DECIMAL(19, 0))),
        step -> concat(step.digits, int(step.remainder > 0)))"""
    unrounded = struct_expr(
        sign="num.sign",
        digits=let("shifted", "concat(num.digits, repeat('0', zeros))", quotient),
        exponent="num.exponent - zeros - 1",
    )
    num_zeros = f"greatest(num.exponent + {places + 1}, 0)"
    return round_decimal(let("num", number, let("zeros", num_zeros, unrounded)), places)


def sum_exact_by_group(
    df: DataFrame, by: Sequence[str], amount_col: str, **extra_aggs: str
) -> DataFrame:
    """Sum the non-null big decimals in `amount_col` per group, returning null if there are none.

    `extra_aggs` maps additional columns to aggregate functions that are safe to apply in two
    stages: sum, min or max. Amounts are first summed per limb with map-side combining, so a group
    of any size is reduced to at most about 70 rows before carry propagation. Amounts of typical
    magnitude all share one limb.
    """
    chunks = f"posexplode_outer({_pieces(amount_col)}) AS (piece_no, piece)"
    first_chunk_cols = (
        f"IF(piece_no > 0, NULL, {name}) AS {name}" for name in extra_aggs
    )
    terms_df = df.selectExpr(*by, *extra_aggs, chunks).selectExpr(
        *by, *first_chunk_cols, "piece.*"
    )
    agg_exprs = [
        f"{function}({name}) AS {name}" for name, function in extra_aggs.items()
    ]
    limbs_df = aggregate(terms_df, [*by, "place"], "sum(limb) AS limb", *agg_exprs)
    limb_map = "map_from_entries(collect_list(struct(place, limb)) FILTER (WHERE place IS NOT NULL))"
    totals_df = aggregate(limbs_df, by, f"{limb_map} AS limbs", *agg_exprs)
    return totals_df.selectExpr(
        *by, *extra_aggs, f"{_carried('limbs')} AS {amount_col}"
    )


def _pieces(number: str) -> str:
    """Split a big decimal into an array of signed wide limbs and their positions."""
    width = _LIMBS_PER_CHUNK * _LIMB_DIGITS
    digits = f"right(left(shifted, length(shifted) - {width} * nth), {width})"
    chunk = struct_expr(
        place=f"int(floor(num.exponent / {_LIMB_DIGITS})) + {_LIMBS_PER_CHUNK} * nth",
        limb=f"CAST(num.sign * bigint({digits}) AS {_WIDE_DECIMAL_TYPE})",
    )
    chunks = f"transform(sequence(0, int((length(shifted) - 1) DIV {width})), nth -> {chunk})"
    shifted = f"concat(num.digits, repeat('0', pmod(num.exponent, {_LIMB_DIGITS})))"
    return let("num", number, let("shifted", shifted, chunks))


def _carried(limbs: str) -> str:
    """Convert a map of positions to signed wide limbs into a big decimal by propagating carries."""
    min_position, max_position = (
        f"array_{bound}(map_keys({limbs}))" for bound in ("min", "max")
    )

    def propagate_carries(sign: str) -> str:
        total = f"step.carry {sign} coalesce(try_element_at({limbs}, place), 0)"
        next_state = struct_expr(
            digits=f"concat({_format_limb(f'pmod(total, {_BASE})')}, step.digits)",
            carry=f"CAST((total - pmod(total, {_BASE})) / {_BASE} AS {_WIDE_DECIMAL_TYPE})",
        )
        initial_state = struct_expr(
            digits="''", carry=f"CAST(0 AS {_WIDE_DECIMAL_TYPE})"
        )
        positions = f"sequence({min_position}, {max_position} + {_CARRY_LIMBS})"
        # Past the highest limb, a carry of 0 or -1 never changes, so skip the remaining steps.
        is_done = f"place > {max_position} AND step.carry IN (0, -1)"
        next_step = f"IF({is_done}, step, {let('total', total, next_state)})"
        return f"aggregate({positions}, {initial_state}, (step, place) -> {next_step})"

    # A final borrow means the sum is negative, so recompute the digits from the negated limbs.
    number = struct_expr(
        sign="IF(plus.carry < 0, -1, 1)",
        digits=f"IF(plus.carry < 0, {propagate_carries('-')}.digits, plus.digits)",
        exponent=f"{min_position} * {_LIMB_DIGITS}",
    )
    return f"IF(size({limbs}) > 0, {let('plus', propagate_carries('+'), number)}, NULL)"


def _format_limb(limb: str) -> str:
    return f"lpad(string({limb}), {_LIMB_DIGITS}, '0')"
