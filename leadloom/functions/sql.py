"""Builders for SQL literals, lists and aliased expressions."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dollar sign is escaped because Spark substitutes ${variables} even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: str | float | date | None) -> str:
    """Render a Python value as a SQL literal. A datetime becomes a ``TIMESTAMP_NTZ`` (wall-clock time)."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    return repr(value)


def is_in(expression: str, values: Iterable) -> str:
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def all_not_null(*columns: str) -> str:
    """Check that none of the columns is null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def struct(*columns: str) -> str:
    """Combine the columns into a struct, which sorts field by field with nulls first."""
    return f"struct({', '.join(columns)})"


def literal_rows(rows: Iterable[dict]) -> str:
    """Build an array of literal structs, for cross joining with a few constant rows via ``inline``."""
    structs = (
        struct(*(f"{literal(value)} AS {name}" for name, value in row.items()))
        for row in rows
    )
    return f"array({', '.join(structs)})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``agg`` or ``select`` from ``alias=sql_expression`` pairs."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
