"""Helpers for building literals, identifiers and collections as Spark SQL strings."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PLAIN_TEXT = re.compile(r"[\w /().:-]*", re.ASCII)


def literal(value: object) -> str:
    """Format a Python value as a typed SQL literal. Lists and tuples become arrays."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"double('{value}')"
        case Decimal():
            return f"{value:f}BD"
        case str() if _PLAIN_TEXT.fullmatch(value):
            return f"'{value}'"
        case str():
            # Hex literals need no escaping, which prevents SQL injection from data values.
            return f"string(X'{value.encode().hex()}')"
        case datetime():
            return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
        case date():
            return f"DATE'{value.isoformat()}'"
        case list() | tuple():
            return array_expr(map(literal, value))
    raise TypeError(f"No SQL literal for {value!r}")


def identifier(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def array_expr(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def struct_expr(**fields: str) -> str:
    pairs = (f"{literal(name)}, {expression}" for name, expression in fields.items())
    return f"named_struct({', '.join(pairs)})"


def explode_structs(structs: Iterable[str]) -> str:
    """Build a generator expression that explodes each input row into one row per struct."""
    return f"inline({array_expr(structs)})"


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` within `body`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def is_in(expression: str, values: Iterable[object]) -> str:
    """Check whether `expression` is in `values`. Null gives null, unless `values` is empty."""
    value_list = ", ".join(map(literal, values))
    return f"{expression} IN ({value_list})" if value_list else "false"


def map_values(
    expression: str, mapping: Mapping[object, object], default: object = None
) -> str:
    """Build a CASE expression that looks up `expression` in a small mapping of constants."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return (
        f"CASE {expression} {cases} ELSE {literal(default)} END"
        if cases
        else literal(default)
    )


def aggregate(df: DataFrame, by: Sequence[str], *expressions: str) -> DataFrame:
    """Run `groupBy(...).agg(...)` with SQL expression strings, analogous to `selectExpr`."""
    return df.groupBy(*by).agg(*map(F.expr, expressions))


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame of constants, such as the channel list, inlined in the query plan."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS constants({', '.join(columns)})"
    )
