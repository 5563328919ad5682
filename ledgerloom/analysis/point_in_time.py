"""Daily point-in-time valuation multiples, using only data available at the start of each day.

Accounts are not recomputed per day. Each line gets a validity interval during which it was the
highest-precedence version known. The intervals are reduced to a short timeline of changes per
company, which is as-of joined to the quotes with a union and a forward fill. This avoids a range
join, and every window partition is bounded by the number of calendar days.
"""

from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.algorithms.winners import build_validity_intervals
from ledgerloom.functions.numbers import positive_ratio
from ledgerloom.functions.sql import to_select_exprs, literal, to_named_columns
from ledgerloom.operators.accounts import (
    COMPANY_YEAR,
    INCOME_ACCOUNTS,
    NET_INCOME,
    preaggregate_lines,
    label_aggregated_lines,
)
from ledgerloom.operators.filings import (
    LINE_KEY,
    LINE_PRECEDENCE,
    select_candidate_lines,
)
from ledgerloom.operators.shares import FORM_RANK_COLUMNS, select_candidate_forms
from ledgerloom.rules import Rules, require
from ledgerloom.settings import Settings

_KNOWN_ON_EXPR = "date_add(date(received_at), 1)"
_REQUIRED_ACCOUNTS = ("equity", *INCOME_ACCOUNTS)


def point_in_time_multiples(
    lines: DataFrame,
    forms: DataFrame,
    sectors: DataFrame,
    tickers: DataFrame,
    quotes: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute P/E and P/B for each quote of a listed ticker, from raw lines and forms received before the trade date."""
    candidates = select_candidate_lines(
        lines, settings, keep=["received_at"]
    ).selectExpr("*", f"{_KNOWN_ON_EXPR} AS known_on")
    intervals = build_validity_intervals(candidates, LINE_KEY, LINE_PRECEDENCE)
    fundamentals = _build_latest_year_timeline(
        _build_yearly_timelines(intervals, sectors, settings.rules), settings.years
    )
    known_forms = select_candidate_forms(
        forms, settings, keep=["received_at"]
    ).selectExpr("*", f"{_KNOWN_ON_EXPR} AS day")
    share_counts = known_forms.groupBy("company_id", "day").agg(
        *to_named_columns(form=f"max(struct(year, {', '.join(FORM_RANK_COLUMNS)}))")
    )
    changes = skew_join(
        tickers,
        fundamentals.unionByName(share_counts, allowMissingColumns=True),
        ["company_id"],
    )
    close_prices = quotes.selectExpr("ticker", "trade_date AS day", "close_price")
    running_window = "OVER (PARTITION BY ticker ORDER BY day, close_price NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    forward_filled = changes.unionByName(
        close_prices, allowMissingColumns=True
    ).selectExpr(
        "ticker",
        "day",
        "close_price",
        f"last(known, true) {running_window} AS known",
        f"max(form) {running_window} AS form",
    )
    enriched_quotes = forward_filled.filter(
        "close_price IS NOT NULL AND known.latest IS NOT NULL"
    ).selectExpr(
        "ticker",
        "day AS trade_date",
        "known.latest.year AS fiscal_year",
        "close_price",
        "known.latest.net_income",
        "known.latest.equity",
        "form.shares",
    )
    return enriched_quotes.selectExpr(
        "*",
        f"{positive_ratio('close_price * shares', 'net_income', 'close_price', 'shares')} AS pe",
        f"{positive_ratio('close_price * shares', 'equity', 'close_price', 'shares')} AS pb",
    )


def _build_yearly_timelines(
    intervals: DataFrame, sectors: DataFrame, rules: Rules
) -> DataFrame:
    """Return each company-year's ``state`` on every day it changed.

    Amounts are forward-filled per account code rather than accumulated as deltas, because the net
    income rule needs an exact zero where a line was withdrawn.
    """
    require(
        not any(rule.account in _REQUIRED_ACCOUNTS for rule in rules.text_rules),
        "point-in-time figures need equity and income to come from the chart, not from text rules",
    )
    boundaries = intervals.selectExpr(
        "*", "stack(2, known_on, 1, replaced_on, -1) AS (day, change)"
    ).filter("day IS NOT NULL")
    events = label_aggregated_lines(
        preaggregate_lines(boundaries, rules, within=["day", "change"]), sectors, rules
    )
    pivot_exprs = {
        f"code_{index}": f"max(IF(account_code = {literal(code)}, struct(change, account, amount), NULL))"
        for index, code in enumerate(sorted(rules.codes(_REQUIRED_ACCOUNTS)))
    }
    by_day = events.filter("account IS NOT NULL").groupBy(*COMPANY_YEAR, "day")
    running_window = (
        "OVER (PARTITION BY company_id, year ORDER BY day ROWS UNBOUNDED PRECEDING)"
    )
    forward_filled = by_day.agg(
        *to_named_columns(change="sum(change * lines)", **pivot_exprs)
    ).selectExpr(
        *COMPANY_YEAR,
        "day",
        f"sum(change) {running_window} AS named_lines",
        *(
            f"last({code_col}, true) {running_window} AS {code_col}"
            for code_col in pivot_exprs
        ),
    )
    sum_exprs = {
        account: " + ".join(
            [
                "0D",
                *(_account_amount_expr(code_col, account) for code_col in pivot_exprs),
            ]
        )
        for account in _REQUIRED_ACCOUNTS
    }
    return forward_filled.selectExpr("*", *to_select_exprs(sum_exprs)).selectExpr(
        "company_id",
        "day",
        f"struct(year, named_lines, {NET_INCOME} AS net_income, equity) AS state",
    )


def _account_amount_expr(code_col: str, account: str) -> str:
    return f"coalesce(IF({code_col}.change > 0 AND {code_col}.account = '{account}', {code_col}.amount, NULL), 0D)"


def _build_latest_year_timeline(timelines: DataFrame, years: range) -> DataFrame:
    """For each change date, return the state of the company's latest year with a mapped line, or null if there is none."""
    running_window = "OVER (PARTITION BY company_id ORDER BY day)"
    state_exprs = {
        f"year_{year}": f"last(IF(state.year = {year}, state, NULL), true) {running_window}"
        for year in reversed(years)
    }
    latest_expr = f"coalesce({', '.join(f'IF({state_col}.named_lines > 0, {state_col}, NULL)' for state_col in state_exprs)})"
    forward_filled = timelines.selectExpr(
        "company_id", "day", *to_select_exprs(state_exprs)
    )
    return forward_filled.selectExpr(
        "company_id", "day", f"struct({latest_expr} AS latest) AS known"
    )
