"""Estimate each ticker's yearly fair price-to-book ratio from its profitability, size and category."""

import numpy as np
from pyspark.sql import DataFrame, Row

from ledgerloom.functions.sql import to_select_exprs, array_literal, to_named_columns
from ledgerloom.rules import BANK, INSURER
from ledgerloom.session import materialise

_FEATURES = {
    "roe": "roe",
    "size": "ln(total_assets)",
    "bank": f"double(category = '{BANK}')",
    "insurer": f"double(category = '{INSURER}')",
}
# Eigenvalues below this threshold are rounding noise from constant or collinear features.
_TOLERANCE = 1e-12


def estimate_fair_price_to_book(
    valuations: DataFrame, max_abs_roe: float = 5.0
) -> DataFrame:
    """Compare each ticker's ``pb`` with ``fair_pb``, estimated by a per-year least-squares fit of ln(pb).

    A single aggregation computes the means and covariances for all years. Only these statistics
    are collected to the driver, where each year is solved as a 4x4 linear system.
    """
    valid_rows = valuations.filter(
        f"pb > 0 AND total_assets > 0 AND abs(roe) <= {max_abs_roe}"
    )
    examples = materialise(
        valid_rows.selectExpr(
            "ticker", "year", "pb", "ln(pb) AS target", *to_select_exprs(_FEATURES)
        )
    )
    columns = [*_FEATURES, "target"]
    moments = to_named_columns(
        means=f"array({', '.join(f'avg({name})' for name in columns)})",
        covariances=f"array({', '.join(f'covar_pop({a}, {b})' for a in _FEATURES for b in columns)})",
    )
    when_clauses = [
        f"WHEN {row.year} THEN {array_literal(_solve_least_squares(row))}"
        for row in examples.groupBy("year").agg(*moments).collect()
    ]
    weights_expr = (
        f"CASE year {' '.join(when_clauses)} END"
        if when_clauses
        else "CAST(NULL AS ARRAY<DOUBLE>)"
    )
    fitted_log_pb = " + ".join(
        f"weights[{index}] * {name}" for index, name in enumerate(["1", *_FEATURES])
    )
    estimates = examples.selectExpr("*", f"{weights_expr} AS weights").selectExpr(
        "ticker", "year", "pb", f"exp({fitted_log_pb}) AS fair_pb"
    )
    return estimates.selectExpr("*", "pb / fair_pb AS relative_price")


def _solve_least_squares(moments: Row) -> list[float]:
    """Return the intercept and coefficients. With collinear features, any solution gives the same fitted values."""
    means = np.array(moments.means)
    covariances = np.reshape(moments.covariances, (len(_FEATURES), -1))
    eigenvalues, eigenvectors = np.linalg.eigh(covariances[:, :-1])
    basis = eigenvectors[:, eigenvalues > _TOLERANCE]
    coefficients = basis @ (
        basis.T @ covariances[:, -1] / eigenvalues[eigenvalues > _TOLERANCE]
    )
    return [means[-1] - means[:-1] @ coefficients, *coefficients]
