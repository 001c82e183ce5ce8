"""Helpers for building Spark SQL expressions safely."""

import math
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Scalar = str | int | float | date | None

# The dollar sign is escaped because Spark substitutes ${variables} before parsing.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.translate(_STRING_ESCAPES) + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def is_in(value: str, candidates: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``candidates`` is empty."""
    in_list = ", ".join(map(literal, candidates))
    return f"{value} IN ({in_list})" if in_list else "false"


def evaluate_once(value: str) -> str:
    """Evaluate an expensive expression only once per row.

    Catalyst pushes a filter through a projection by inlining the projected expression, which would
    parse the same text twice. Wrapping the expression in a generator blocks that pushdown.
    """
    return f"explode(array({value}))"


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` or ``agg`` from ``name="expression"`` arguments."""
    return [F.expr(f"{expr} AS {quote(name)}") for name, expr in expressions.items()]


def assign(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns from ``name="expression"`` arguments."""
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})
