"""Build the fundamentals panel: one row of rounded accounts and indicators per ticker and year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.functions.numbers import nullify_non_finite, round_half_even
from ledgerloom.functions.sql import to_select_exprs
from ledgerloom.operators.indicators import get_formulas
from ledgerloom.operators.trends import LOOKBACK_INDICATORS
from ledgerloom.rules import Rules

PANEL_KEY = ("ticker", "year")
PANEL_IDENTITY = (*PANEL_KEY, "category", "sector", "company_name", "company_id")

# The published figures, in column order.
PANEL_FIGURES = tuple("""
    shares common_shares preferred_shares revenue gross_profit ebit ebitda dep_amort net_income cfo cfi cff capex
    free_cash_flow dividends payout total_assets current_assets current_liabilities equity cash gross_debt net_debt
    net_debt_to_ebitda debt_to_equity receivables noncurrent_assets ppe opex roe roa roic gross_profitability
    gross_margin ebit_margin ebitda_margin net_margin current_ratio accruals accrual_ratio eps bvps asset_turnover
    altman_z f_score beneish_m revenue_yoy income_yoy revenue_cagr_3y revenue_cagr_5y income_cagr_3y income_cagr_5y
    cash_conversion earnings_stability earnings_volatility delta_roe delta_margin cfo_margin fcf_margin cash_roa
    receivable_days working_capital roce nopat reinvestment_rate sustainable_growth cash_ratio
    """.split())

# Columns published unrounded or with two decimal places. All others are rounded to four.
_UNROUNDED_COLUMNS = frozenset("""
    shares common_shares preferred_shares ebit cfi cff dividends total_assets current_assets current_liabilities
    equity cash receivables noncurrent_assets ppe opex accruals asset_turnover f_score
    """.split())
_TWO_DECIMAL_COLUMNS = frozenset("""
    revenue gross_profit ebitda dep_amort net_income cfo capex free_cash_flow gross_debt net_debt
    receivable_days working_capital nopat
    """.split())


def company_figures(
    accounts: DataFrame,
    rules: Rules,
    figures: Sequence[str] = PANEL_FIGURES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each company-year's published figures and the ``keep`` columns. Lags and scores use unrounded values."""
    formulas = get_formulas(figures, rules)
    # Compute lookback indicators first, so the window sorts only the account columns and not the full panel.
    lookback_formulas = {
        name: formula
        for name, formula in formulas.items()
        if name in LOOKBACK_INDICATORS
    }
    output_exprs = {
        name: _round_for_output(name, name if name in lookback_formulas else formula)
        for name, formula in formulas.items()
    }
    with_lookbacks = accounts.selectExpr("*", *to_select_exprs(lookback_formulas))
    return nullify_non_finite(
        with_lookbacks.selectExpr(
            "company_id",
            "year",
            "category",
            "sector",
            *to_select_exprs(output_exprs),
            *keep
        )
    )


def get_panel_columns(companies: DataFrame) -> list[str]:
    """Return the ordered panel column names for the given ``company_figures`` output."""
    return [
        *PANEL_IDENTITY,
        *(name for name in companies.columns if name not in PANEL_IDENTITY),
    ]


def expand_to_tickers(companies: DataFrame, tickers: DataFrame) -> DataFrame:
    """Join ``company_figures`` output to each of the company's tickers, dropping unlisted companies."""
    return skew_join(tickers, companies, ["company_id"]).selectExpr(
        *get_panel_columns(companies)
    )


def fundamentals_panel(
    accounts: DataFrame,
    tickers: DataFrame,
    rules: Rules,
    figures: Sequence[str] = PANEL_FIGURES,
) -> DataFrame:
    """Return one row per listed ticker and filed year, computing the figures once per company."""
    return expand_to_tickers(company_figures(accounts, rules, figures), tickers)


def _round_for_output(name: str, formula: str) -> str:
    return (
        formula
        if name in _UNROUNDED_COLUMNS
        else round_half_even(formula, 2 if name in _TWO_DECIMAL_COLUMNS else 4)
    )
