"""Window formulas over a company's history: growth, stability, Piotroski F-score and Beneish M-score.

Lags count filing years rather than calendar years, so missing years are skipped. A company has at most
one row per year, which bounds the size of every window partition.
"""

from ledgerloom.functions.numbers import if_positive, positive_ratio, ratio
from ledgerloom.functions.sql import literal

HISTORY_WINDOW = "PARTITION BY company_id ORDER BY year"

ROE = ratio("net_income", "equity")
ROA = ratio("net_income", "total_assets")
NET_MARGIN = ratio("net_income", "revenue")
GROSS_MARGIN = ratio("gross_profit", "revenue")
ASSET_TURNOVER = ratio("revenue", "total_assets")
CURRENT_RATIO = ratio("current_assets", "current_liabilities")
ACCRUAL_RATIO = ratio("net_income - cfo", "total_assets")
LT_LEVERAGE = ratio("lt_debt", "total_assets")
GROSS_DEBT = "(st_debt + lt_debt)"


def earlier(formula: str, offset: int = 1) -> str:
    """Build an expression that lags ``formula`` by ``offset`` filing years."""
    return f"lag({formula}, {offset}) OVER ({HISTORY_WINDOW})"


def _yearly_growth(account: str) -> str:
    return f"{positive_ratio(account, earlier(account))} - 1"


def _compound_growth(account: str, years: int) -> str:
    base = earlier(account, years)
    return if_positive(f"pow({ratio(account, base)}, 1D / {years}) - 1", account, base)


def _rolling_five_year_stat(statistic: str, formula: str) -> str:
    window = f"OVER ({HISTORY_WINDOW} ROWS 4 PRECEDING)"
    return f"IF(count({formula}) {window} = 5, {statistic}({formula}) {window}, NULL)"


GROWTH = {
    "revenue_yoy": _yearly_growth("revenue"),
    "income_yoy": _yearly_growth("net_income"),
    "revenue_cagr_3y": _compound_growth("revenue", 3),
    "revenue_cagr_5y": _compound_growth("revenue", 5),
    "income_cagr_3y": _compound_growth("net_income", 3),
    "income_cagr_5y": _compound_growth("net_income", 5),
}

EARNINGS_FACTORS = {
    "earnings_stability": _rolling_five_year_stat("stddev_samp", ROE),
    "earnings_volatility": positive_ratio(
        _rolling_five_year_stat("stddev_samp", "net_income"),
        f"avg(net_income) OVER ({HISTORY_WINDOW} ROWS 4 PRECEDING)",
    ),
    "delta_roe": f"{ROE} - {earlier(ROE)}",
    "delta_margin": f"{NET_MARGIN} - {earlier(NET_MARGIN)}",
}


def _compare_to_prior_year(formula: str, comparison: str) -> str:
    return f"{formula} {comparison} {earlier(formula)}"


# The nine Piotroski (2000) tests. A test that evaluates to null scores zero.
_PIOTROSKI_TESTS = (
    f"{ROA} > 0",
    "cfo > 0",
    _compare_to_prior_year(ROA, ">"),
    "cfo > net_income",
    _compare_to_prior_year(LT_LEVERAGE, "<"),
    _compare_to_prior_year(CURRENT_RATIO, ">"),
    _compare_to_prior_year("shares", "<="),
    _compare_to_prior_year(GROSS_MARGIN, ">"),
    _compare_to_prior_year(ASSET_TURNOVER, ">"),
)
_PIOTROSKI_POINTS = [f"IF({test}, 1, 0)" for test in _PIOTROSKI_TESTS]

PIOTROSKI = {
    "f_score": f"IF({earlier(ROA)} IS NULL, NULL, {' + '.join(_PIOTROSKI_POINTS)})",
    "f_score_tests": f"IF({earlier(ROA)} IS NULL, NULL, concat({', '.join(f'string({x})' for x in _PIOTROSKI_POINTS)}))",
}


def _current_to_prior_ratio(formula: str) -> str:
    return ratio(formula, earlier(formula))


def _prior_to_current_ratio(formula: str) -> str:
    return ratio(earlier(formula), formula)


# The Beneish (1999) model: the intercept, and a (weight, formula) pair for each index.
_BENEISH_CONSTANT = -4.84
_BENEISH_INDICES = {
    "dsri": (0.920, _current_to_prior_ratio(ratio("receivables", "revenue"))),
    "gmi": (0.528, _prior_to_current_ratio(GROSS_MARGIN)),
    "aqi": (
        0.404,
        _current_to_prior_ratio(f"1 - {ratio('current_assets + ppe', 'total_assets')}"),
    ),
    "sgi": (0.892, _current_to_prior_ratio("revenue")),
    "depi": (
        0.115,
        _prior_to_current_ratio(ratio("abs(dep_amort)", "abs(dep_amort) + ppe")),
    ),
    "sgai": (-0.172, _current_to_prior_ratio(ratio("abs(opex)", "revenue"))),
    "tata": (4.679, ACCRUAL_RATIO),
    "lvgi": (-0.327, _current_to_prior_ratio(ratio(GROSS_DEBT, "total_assets"))),
}
_BENEISH_WEIGHTED_TERMS = [
    f"{literal(weight)} * {index}" for weight, index in _BENEISH_INDICES.values()
]

BENEISH = {name: index for name, (_, index) in _BENEISH_INDICES.items()} | {
    "beneish_m": " + ".join([literal(_BENEISH_CONSTANT), *_BENEISH_WEIGHTED_TERMS])
}

LOOKBACK_INDICATORS = frozenset({*GROWTH, *EARNINGS_FACTORS, *PIOTROSKI, *BENEISH})
