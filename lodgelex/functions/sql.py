"""Helpers for building SQL expressions from Python values and column names."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | bool | int | float | None

# Also escape dollar signs to prevent Spark's ``${name}`` variable substitution.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: Scalar) -> str:
    """Format a value as a SQL literal. Integers become ``bigint`` and floats become ``double``."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return f"'{value.translate(_ESCAPES)}'"


def literals(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {expr}' for name, expr in fields.items())})"


def unpivot_records(
    records: Iterable[Mapping[str, str]], schema: str | None = None
) -> str:
    """Build a generator expression that unpivots a wide row into one row per record.

    Pass ``schema`` (column names and types) if ``records`` may be empty, since the schema cannot be
    inferred in that case.
    """
    array = array_of(map(struct_of, records))
    return (
        f"inline(CAST({array} AS array<struct<{schema}>>))"
        if schema
        else f"inline({array})"
    )


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert named expressions to aliased SQL strings for ``selectExpr``."""
    return [f"{expr} AS {quoted(name)}" for name, expr in expressions.items()]


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert named expressions to aliased columns for ``agg`` and ``observe``."""
    return [F.expr(expr) for expr in to_select_exprs(expressions)]


def percentage(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is 0."""
    return f"coalesce(try_divide(100D * {part}, {total}), 0D)"
