"""Tests that compare financial indicators with hand-calculated values."""

import math

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ledgerloom import Rules
from ledgerloom.operators.indicators import get_formulas_by_family, select_indicators
from ledgerloom.rules import ACCOUNTS
from tests.helpers import make_df

BASE = {
    "net_income": 60,
    "equity": 400,
    "total_assets": 1200,
    "shares": 20,
    "revenue": 600,
    "lt_debt": 250,
    "st_debt": 150,
    "cfo": 90,
    "cfi": -70,
    "gross_profit": 240,
    "ebit": 120,
    "capex_raw": -45,
    "dep_amort": -30,
    "dividends_raw": -15,
    "current_assets": 480,
    "current_liabilities": 240,
    "cash": 100,
    "receivables": 120,
    "ppe": 270,
    "opex": -90,
}
IMPROVED_AMOUNTS = {
    "net_income": 80,
    "lt_debt": 200,
    "current_assets": 600,
    "revenue": 750,
    "gross_profit": 375,
}
WORSENED_AMOUNTS = {
    "net_income": -10,
    "cfo": -20,
    "lt_debt": 300,
    "current_assets": 300,
    "shares": 25,
    "revenue": 500,
}

HISTORIES = {
    "INDUSTRIAL": [{}],
    "BANK": [{}, IMPROVED_AMOUNTS],
    "INSURER": [{}],
    "empty": [dict.fromkeys(BASE, 0)],
    "better": [{}, IMPROVED_AMOUNTS],
    "worse": [{}, WORSENED_AMOUNTS | {"gross_profit": 100}],
    "unchanged": [{}, {}],
    "debt-free before": [{"st_debt": 0, "lt_debt": 0}, {}],
    "overpays": [{"dividends_raw": -90}],
    "doubles": [
        {"revenue": 100 * 2**n, "net_income": income}
        for n, income in enumerate((-5, 10, 20, 30, 40, 50))
    ],
    "hole in frame": [{}, {}, {"equity": 0}, {}, {}],
}


@pytest.fixture(scope="module")
def last_year(spark):
    """Return each company's indicators for its latest year. Years are two apart because lags are row-based."""
    columns = [*ACCOUNTS, "net_income", "shares"]
    rows = [
        (
            name,
            2010 + 2 * n,
            name if name.isupper() else "INDUSTRIAL",
            *((BASE | overrides).get(c, 0) for c in columns),
        )
        for name, history in HISTORIES.items()
        for n, overrides in enumerate(history)
    ]
    schema = f"company_id string, year int, category string, {', '.join(f'{c} double' for c in columns)}"
    indicator_names = [
        name for family in get_formulas_by_family(Rules()).values() for name in family
    ]
    indicators_df = select_indicators(
        make_df(spark, schema, rows[::-1]), indicator_names, Rules()
    )
    return {
        row.company_id: row
        for row in sorted(indicators_df.collect(), key=lambda row: row.year)
    }


@pytest.mark.parametrize(
    ("company", "expected"),
    [
        (
            "INDUSTRIAL",
            {
                "roe": 0.15,
                "roa": 0.05,
                "eps": 3,
                "bvps": 20,
                "gross_margin": 0.4,
                "ebit_margin": 0.2,
            },
        ),
        (
            "INDUSTRIAL",
            {
                "free_cash_flow": 45,
                "payout": 0.25,
                "ebitda": 150,
                "accruals": -30,
                "cash_conversion": 1.5,
            },
        ),
        (
            "INDUSTRIAL",
            {
                "net_debt": 300,
                "net_debt_to_ebitda": 2,
                "current_ratio": 2,
                "roic": 0.099,
            },
        ),
        (
            "INDUSTRIAL",
            {
                "receivable_days": 73,
                "roce": 0.125,
                "reinvestment_rate": 1.5,
                "sustainable_growth": 0.1125,
            },
        ),
        (
            "INDUSTRIAL",
            {
                "altman_z": 1.312 + 3.26 / 3 + 0.672 + 0.525,
                "f_score": None,
                "revenue_yoy": None,
            },
        ),
        (
            "BANK",
            {
                "free_cash_flow": 20,
                "capex": None,
                "ebitda": None,
                "roic": None,
                "nopat": None,
                "f_score": None,
            },
        ),
        (
            "BANK",
            {
                "roe": 0.2,
                "revenue_yoy": 0.25,
                "delta_roe": 0.05,
                "sustainable_growth": 0.1625,
            },
        ),
        (
            "INSURER",
            {
                "ebitda": 150,
                "gross_debt": None,
                "gross_margin": None,
                "altman_z": None,
                "nopat": 79.2,
            },
        ),
        (
            "empty",
            {
                "roe": None,
                "payout": None,
                "sustainable_growth": None,
                "altman_z": None,
                "ebitda": 0,
            },
        ),
        (
            "better",
            {
                "f_score": 9,
                "f_score_tests": "111111111",
                "dsri": 0.8,
                "gmi": 0.8,
                "sgi": 1.25,
                "lvgi": 0.875,
            },
        ),
        (
            "worse",
            {
                "f_score": 0,
                "payout": -1.5,
                "sustainable_growth": -0.025,
                "cash_conversion": None,
            },
        ),
        (
            "unchanged",
            {"f_score_tests": "110100100", "beneish_m": -2.48 - 4.679 * 0.025},
        ),
        ("debt-free before", {"lvgi": None, "beneish_m": None}),
        ("overpays", {"sustainable_growth": 0}),
        (
            "doubles",
            {"revenue_cagr_3y": 1, "revenue_cagr_5y": 1, "income_cagr_5y": None},
        ),
        (
            "doubles",
            {
                "earnings_stability": 250**0.5 / 400,
                "earnings_volatility": 250**0.5 / 30,
            },
        ),
        ("hole in frame", {"earnings_stability": None, "earnings_volatility": 0}),
    ],
)
def test_indicators_match_hand_calculated_values(last_year, company, expected):
    assert {name: last_year[company][name] for name in expected} == pytest.approx(
        expected
    )


AMOUNTS = st.fixed_dictionaries(
    dict.fromkeys(BASE, st.floats(allow_nan=False, allow_infinity=False))
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(AMOUNTS, min_size=12, max_size=24))
@example(
    [dict.fromkeys(BASE, 1e200) | {name: 1e-200} for name in BASE]
    + [dict.fromkeys(BASE, 1.7e308)]
)
def test_finite_amounts_never_produce_infinite_or_nan_indicators(spark, years):
    columns = [*ACCOUNTS, "net_income", "shares"]
    rows = [
        ("A", year, "INDUSTRIAL", *(amounts.get(c, 0.0) for c in columns))
        for year, amounts in enumerate(years)
    ]
    schema = f"company_id string, year int, category string, {', '.join(f'{c} double' for c in columns)}"
    indicator_names = [
        name for family in get_formulas_by_family(Rules()).values() for name in family
    ]
    result_rows = select_indicators(
        make_df(spark, schema, rows), indicator_names, Rules()
    ).collect()
    assert all(
        math.isfinite(value)
        for row in result_rows
        for value in row
        if isinstance(value, float)
    )
