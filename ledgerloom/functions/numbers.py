"""Numeric parsing, safe division and rounding. Results are the same with ANSI mode on or off."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_select_exprs, literal

# Absolute tolerance within which two amounts or prices are considered equal.
HALF_CENT_LITERAL = "0.005D"

_DECIMAL_PATTERN = literal(
    r"^[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?\z"
)
_INTEGER_PATTERN = literal(r"^[0-9]{1,9}\z")


def parse_double(text: str) -> str:
    """Parse ``text`` as a double, or null if invalid. A plain cast would also accept 'NaN' or ' 1d'."""
    return (
        f"CASE WHEN {text} RLIKE {_DECIMAL_PATTERN} THEN try_cast({text} AS DOUBLE) END"
    )


def parse_int(text: str) -> str:
    """Parse ``text`` as an unsigned integer of one to nine digits, or null if invalid."""
    return f"CASE WHEN {text} RLIKE {_INTEGER_PATTERN} THEN try_cast({text} AS INT) END"


def finite_or_null(value: str) -> str:
    """Return ``value``, or null if it is NaN or infinite."""
    return f"CASE WHEN abs({value}) < double('inf') THEN {value} END"


def nullify_non_finite(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Replace NaN and infinite values with null in ``columns``, or in all double columns by default.

    Using a separate projection avoids duplicating the expressions that computed the columns.
    """
    target_columns = (
        [name for name, dtype in df.dtypes if dtype == "double"]
        if columns is None
        else columns
    )
    return df.selectExpr(
        *to_select_exprs(
            {
                name: finite_or_null(name) if name in target_columns else name
                for name in df.columns
            }
        )
    )


def ratio(numerator: str, denominator: str) -> str:
    """Return the quotient, or null if the denominator is zero. Negative denominators divide normally."""
    return f"try_divide({numerator}, {denominator})"


def if_positive(value: str, *guards: str) -> str:
    """Return ``value`` if every guard is positive, otherwise null."""
    return f"CASE WHEN {' AND '.join(f'({guard}) > 0' for guard in guards)} THEN {value} END"


def positive_ratio(numerator: str, denominator: str, *guards: str) -> str:
    """Return the quotient if the denominator and every guard are positive, otherwise null."""
    return if_positive(ratio(numerator, denominator), denominator, *guards)


def clamp(value: str, low: float, high: float) -> str:
    """Clamp ``value`` to a range, preserving nulls, which ``least`` and ``greatest`` alone would skip."""
    return f"CASE WHEN ({value}) IS NOT NULL THEN least(greatest({value}, {literal(low)}), {literal(high)}) END"


def round_half_even(value: str, places: int) -> str:
    """Round ``value`` half to even in double arithmetic. Adding zero normalises negative zero."""
    return f"(rint(({value}) * 1E{places}D) / 1E{places}D + 0D)"


def percentage(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total`` to one decimal place, or 0 if ``total`` is 0."""
    return f"coalesce({round_half_even(ratio(f'100D * {part}', total), 1)}, 0D)"
