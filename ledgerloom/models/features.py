"""Feature and target helpers over a company's yearly history. Features never look ahead; targets lead by one year."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.trends import HISTORY_WINDOW


def next_year(expr: str) -> str:
    """Return SQL for ``expr`` in the next calendar year, or null if that year was not filed."""
    return f"IF(lead(year) OVER ({HISTORY_WINDOW}) = year + 1, lead({expr}) OVER ({HISTORY_WINDOW}), NULL)"


def trailing_mean(expr: str, years: int) -> str:
    """Return SQL for the rolling mean of ``expr`` over the last ``years`` filed years, including the current one."""
    return f"avg({expr}) OVER ({HISTORY_WINDOW} ROWS {years - 1} PRECEDING)"


def with_features(df: DataFrame, formulas: Iterable[str]) -> DataFrame:
    """Add the ``features`` vector column. Nulls are filled with 0 so that every row can be scored."""
    feature_exprs = ", ".join(
        f"coalesce(double({formula}), 0D)" for formula in formulas
    )
    return df.withColumn("features", array_to_vector(F.expr(f"array({feature_exprs})")))
