"""Safe rendering of Python values in SQL expression strings."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | int | float | date


def literal(value: Scalar) -> str:
    """Render ``value`` as a SQL literal. Floats become doubles, and datetimes become ``TIMESTAMP_NTZ``."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(int(value))


def array_literal(values: Iterable[Scalar]) -> str:
    """Render ``values`` as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate for ``value``, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def to_select_exprs(formulas: Mapping[str, str]) -> list[str]:
    """Build ``formula AS name`` expressions for ``selectExpr``."""
    return [f"{formula} AS `{name}`" for name, formula in formulas.items()]


def to_named_columns(**formulas: str) -> list[Column]:
    """Build aliased columns for methods that do not accept expression strings, such as ``agg``."""
    return [F.expr(select_expr) for select_expr in to_select_exprs(formulas)]


def table_fingerprint(*values: str) -> str:
    """Build an aggregate checksum of ``values`` for comparing table contents regardless of row order."""
    return f"count(*) || ':' || coalesce(sum(CAST(xxhash64({', '.join(values)}) AS DECIMAL(28))), 0)"
