"""SQL formulas for the financial indicators.

Each formula references only account columns, so any subset can be computed with one projection
and at most one window.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.categories import by_category, only_for_categories
from ledgerloom.functions.numbers import (
    nullify_non_finite,
    clamp,
    positive_ratio,
    ratio,
)
from ledgerloom.functions.sql import to_select_exprs, literal
from ledgerloom.operators import trends
from ledgerloom.operators.shares import SHARE_COUNTS
from ledgerloom.rules import BANK, INDUSTRIAL, INSURER, Rules

_EBITDA = "(ebit + abs(dep_amort))"
_NET_DEBT = f"({trends.GROSS_DEBT} - cash)"
_WORKING_CAPITAL = "(current_assets - current_liabilities)"
_PAYOUT = ratio("abs(dividends_raw)", "net_income")
# Banks buy few fixed assets, so total investing cash flow is used as a proxy for capital expenditure.
_FREE_CASH_FLOW = f"(cfo + {by_category({BANK: 'cfi'}, 'capex_raw')})"

# Altman's (2005) emerging-market score without the constant, using equity as a proxy for retained earnings.
_ALTMAN_TERMS = (
    (6.56, ratio(_WORKING_CAPITAL, "total_assets")),
    (3.26, ratio("equity", "total_assets")),
    (6.72, ratio("ebit", "total_assets")),
    (1.05, ratio("equity", "total_assets - equity")),
)

SHARE_DEPENDENT_INDICATORS = frozenset(
    {*SHARE_COUNTS, "eps", "bvps", *trends.PIOTROSKI}
)

# Debt and liquidity metrics, and the scores derived from them, apply only to industrial companies.
_INDUSTRIAL_ONLY = frozenset("""
    gross_margin gross_profitability accrual_ratio gross_debt net_debt debt_to_equity net_debt_to_ebitda
    current_ratio roic altman_z
    """.split()).union(trends.PIOTROSKI, trends.BENEISH)

# Financing is a bank's core business, so operating profit, cash flow and working capital metrics do not apply.
_NON_BANK_ONLY = frozenset("""
    current_assets noncurrent_assets receivables dep_amort capex ebitda ebit_margin ebitda_margin cash_conversion
    cfo_margin fcf_margin cash_roa receivable_days working_capital roce nopat reinvestment_rate cash_ratio
    """.split())


def get_formulas_by_family(rules: Rules) -> dict[str, dict[str, str]]:
    """Return all indicator formulas grouped by family, without category restrictions."""
    nopat = f"(ebit * {literal(1.0 - rules.tax_rate)})"
    return {
        "profitability": {
            "roe": trends.ROE,
            "roa": trends.ROA,
            "eps": ratio("net_income", "shares"),
            "bvps": ratio("equity", "shares"),
            "asset_turnover": trends.ASSET_TURNOVER,
            "net_margin": trends.NET_MARGIN,
            "ebit_margin": ratio("ebit", "revenue"),
            "gross_margin": trends.GROSS_MARGIN,
            "gross_profitability": ratio("gross_profit", "total_assets"),
        },
        "cash_flow": {
            "capex": "capex_raw",
            "dividends": "abs(dividends_raw)",
            "free_cash_flow": _FREE_CASH_FLOW,
            "payout": _PAYOUT,
            "ebitda": _EBITDA,
            "ebitda_margin": ratio(_EBITDA, "revenue"),
            "accruals": "net_income - cfo",
            "accrual_ratio": trends.ACCRUAL_RATIO,
            "cash_conversion": positive_ratio("cfo", "net_income"),
        },
        "debt": {
            "gross_debt": trends.GROSS_DEBT,
            "net_debt": _NET_DEBT,
            "debt_to_equity": ratio(trends.GROSS_DEBT, "equity"),
            "net_debt_to_ebitda": ratio(_NET_DEBT, _EBITDA),
            "current_ratio": trends.CURRENT_RATIO,
            "roic": ratio(nopat, f"equity + {trends.GROSS_DEBT}"),
        },
        "efficiency": {
            "cfo_margin": positive_ratio("cfo", "revenue"),
            "fcf_margin": positive_ratio(_FREE_CASH_FLOW, "revenue"),
            "cash_roa": positive_ratio("cfo", "total_assets"),
            "receivable_days": f"{positive_ratio('receivables', 'revenue')} * 365",
            "working_capital": _WORKING_CAPITAL,
            "roce": positive_ratio("ebit", "total_assets - current_liabilities"),
            "nopat": nopat,
            "reinvestment_rate": ratio("abs(capex_raw)", "abs(dep_amort)"),
            "sustainable_growth": f"{trends.ROE} * (1 - {clamp(_PAYOUT, 0.0, 1.0)})",
            "cash_ratio": positive_ratio("cash", "current_liabilities"),
        },
        "altman": {
            "altman_z": " + ".join(
                f"{literal(weight)} * {term}" for weight, term in _ALTMAN_TERMS
            )
        },
        "piotroski": trends.PIOTROSKI,
        "beneish": trends.BENEISH,
        "growth": trends.GROWTH,
        "earnings": trends.EARNINGS_FACTORS,
        "other": {"lt_leverage": trends.LT_LEVERAGE},
    }


def get_formulas(names: Iterable[str], rules: Rules) -> dict[str, str]:
    """Return the formula for each indicator or plain column, evaluating to null for inapplicable categories."""
    all_formulas = {
        name: formula
        for family in get_formulas_by_family(rules).values()
        for name, formula in family.items()
    }
    return {
        name: _restrict_to_categories(name, all_formulas.get(name, name))
        for name in names
    }


def _restrict_to_categories(name: str, formula: str) -> str:
    if name in _INDUSTRIAL_ONLY:
        return only_for_categories([INDUSTRIAL], formula)
    return (
        only_for_categories([INDUSTRIAL, INSURER], formula)
        if name in _NON_BANK_ONLY
        else formula
    )


def select_indicators(
    accounts: DataFrame, names: Sequence[str], rules: Rules
) -> DataFrame:
    """Select ``company_id``, ``year``, ``category`` and the named indicators or columns, unrounded and finite or null."""
    return nullify_non_finite(
        accounts.selectExpr(
            "company_id",
            "year",
            "category",
            *to_select_exprs(get_formulas(names, rules)),
        )
    )
