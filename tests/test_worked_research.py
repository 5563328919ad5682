"""Test screens, peer comparisons and backtests against hand-calculated values, covering ties, gaps and even counts."""

import math
from datetime import date

import pytest

from ledgerloom.analysis import backtests, screens
from ledgerloom.functions.sql import to_select_exprs
from ledgerloom.operators.quotes import clean_quotes
from ledgerloom.operators.readings import CLASSIFICATION_INPUTS, CLASSIFICATIONS
from ledgerloom.plans.indicators.queries import indicator_readings
from ledgerloom.plans.research import queries
from tests.builders import bar, form, line, listing, table
from tests.helpers import collect_by_key, make_df

ACCOUNT_CODES = {
    "assets": "1",
    "equity": "2.03",
    "revenue": "3.01",
    "gross": "3.03",
    "income": "3.11",
    "cfo": "6.01",
}


def make_filing_lines(company="A", year=2020, **amounts):
    return [
        line(ACCOUNT_CODES[name], amount, company, year)
        for name, amount in amounts.items()
    ]


def make_prices_with_return(ticker, forward_return):
    """Build second-quarter quotes that yield the given forward return for fiscal 2020."""
    return [
        bar("2021-04-01", 8.0, f"{ticker}.SA"),
        bar("2022-06-30", 8.0 * (1 + forward_return), f"{ticker}.SA"),
    ]


def test_screen_ranks_by_tests_passed_then_pe_then_ticker(spark):
    scores = {
        "on limits": (8, 2.6, -2.22),
        "all": (9, 2.61, -3),
        "just short": (7, 1.1, -2.21),
        "unknown": [None] * 3,
    }
    snapshot_rows = [
        ("B3", "on limits", 5),
        ("A3", "on limits", 5),
        ("C3", "on limits", 4),
        ("D3", "all", 50),
    ]
    snapshot_rows += [
        ("E3", "just short", 2),
        ("F3", "unknown", 1),
        ("CUT3", "unknown", 3),
        ("LOSS3", "all", None),
    ]
    snapshot_rows += [("BANK3", "all", 1), ("HIGH3", "all", 1)]
    snapshot_df = make_df(
        spark, "ticker string, company_id string, pe double", snapshot_rows
    ).selectExpr(
        "*",
        "2020 AS fiscal_year",
        "IF(ticker = 'BANK3', 'BANK', 'INDUSTRIAL') AS category",
    )
    quality_df = snapshot_df.selectExpr(
        "ticker", "IF(ticker = 'HIGH3', 'HIGH', 'MEDIUM') AS severity"
    )
    schema = (
        "company_id string, year int, f_score int, altman_z double, beneish_m double"
    )
    scores_df = make_df(
        spark, schema, [(name, 2020, *values) for name, values in scores.items()]
    )
    result_df = screens.value_quality_screen(snapshot_df, quality_df, scores_df, top=6)
    assert collect_by_key(result_df, "position", "ticker", "tests_passed", "zone") == {
        1: ("D3", 3, "SAFE"),
        2: ("C3", 2, "GREY"),
        3: ("A3", 2, "GREY"),
        4: ("B3", 2, "GREY"),
        5: ("F3", 0, None),
        6: ("E3", 0, "DISTRESS"),
    }


def test_tied_peers_share_percentile_and_even_count_median_is_interpolated(run):
    incomes = {"a": 1, "b": 1, "c": 2, "d": 8, "alone": 3}
    result_df = run(
        queries.sector_peer_ranks,
        filing_lines=[
            row
            for name, income in incomes.items()
            for row in make_filing_lines(name, income=income, equity=4)
        ],
        company_registry=[{"company_id": "alone", "sector": "Seguros"}],
    )
    filtered_df = result_df.filter("metric = 'roe' OR sector = 'SEGUROS'")
    assert collect_by_key(
        filtered_df, "company_id", "peers", "percentile", "peer_median"
    ) == {
        "a": (4, 0, 0.375),
        "b": (4, 0, 0.375),
        "c": (4, 2 / 3, 0.375),
        "d": (4, 1, 0.375),
        "alone": (1, None, 0.75),
    }


def test_benchmarks_count_each_listed_company_once_per_rollup_level(run):
    financials = {
        "A": (10, 1, 4),
        "B": (20, 2, -4),
        "insurer": (5, 6, 8),
        "unlisted": (99, 99, 99),
    }
    result_df = run(
        queries.sector_benchmarks,
        filing_lines=[
            row
            for name, (revenue, income, equity) in financials.items()
            for row in make_filing_lines(
                name, revenue=revenue, income=income, equity=equity
            )
        ],
        company_registry=[{"company_id": "insurer", "sector": "Seguros"}],
        listings=[
            listing("A3"),
            listing("A4"),
            listing("B3", "B"),
            listing("K3", "insurer"),
        ],
        share_forms=[form(10)],
        daily_quotes=[bar(close=2.0, symbol="A3.SA"), bar(close=3.0, symbol="A4.SA")],
    )
    assert sorted(result_df.drop("year").collect()) == [
        ("CATEGORY", "INDUSTRIAL", "*", 2, 30, 3, 0, 30, None, -0.125),
        ("CATEGORY", "INSURER", "*", 1, 5, 6, 8, None, 0.75, 0.75),
        ("MARKET", "*", "*", 3, 35, 9, 8, 30, 1.125, 0.25),
        ("SECTOR", "INDUSTRIAL", "NAO INFORMADO", 2, 30, 3, 0, 30, None, -0.125),
        ("SECTOR", "INSURER", "SEGUROS", 1, 5, 6, 8, None, 0.75, 0.75),
    ]


def test_growth_equal_to_median_is_not_classified_as_high(run):
    past_revenues = {
        "both": (1, 1),
        "recent": (8, 2),
        "early": (2, 8),
        "median": (4, 4),
        "none": (16, 16),
    }
    lines = [
        row
        for name, (revenue_5y_ago, revenue_3y_ago) in past_revenues.items()
        for year, revenue in enumerate(
            (revenue_5y_ago, 1, revenue_3y_ago, 1, 1, 16), 2015
        )
        for row in make_filing_lines(name, year, revenue=revenue)
    ]
    assert collect_by_key(
        run(queries.growth_diagnosis, filing_lines=lines), "company_id", "diagnosis"
    ) == {
        "both": "CONSISTENT",
        "recent": "TURNAROUND",
        "early": "DECELERATION",
        "median": "STAGNATION",
        "none": "STAGNATION",
    }


def test_zone_transitions_require_consecutive_years(run):
    equity_history = {
        "falls": {2024: 90, 2025: 1},
        "falls too": {2024: 90, 2025: 1},
        "unscored": {2024: 90, 2025: 100},
    }
    equity_history |= {"stays": {2024: 90, 2025: 90}, "gap": {2023: 30, 2025: 30}}
    lines = [
        row
        for name, equity_by_year in equity_history.items()
        for year, equity in equity_by_year.items()
        for row in make_filing_lines(name, year, assets=100, equity=equity)
    ]
    assert sorted(
        run(queries.altman_zone_transitions, filing_lines=lines).collect()
    ) == [
        (2023, "GREY", "ABSENT", 1, 1),
        (2024, "SAFE", "DISTRESS", 2, 0.5),
        (2024, "SAFE", "SAFE", 1, 0.25),
        (2024, "SAFE", "UNSCORED", 1, 0.25),
    ]


def test_unpaid_or_missing_year_ends_dividend_streak(run):
    dividend_history = {
        "steady": {2010: 1, 2011: 1, 2012: 1, 2013: 0, 2014: 1, 2016: 1, 2017: 2},
        "stopped": {2010: 3, 2011: 0},
    }
    lines = [
        row
        for name, dividends_by_year in dividend_history.items()
        for year, amount in dividends_by_year.items()
        for row in (
            line("6.03.1", -amount, name, year, account_desc="Dividendos"),
            *make_filing_lines(name, year, income=4),
        )
    ]
    result_df = run(
        queries.dividend_record,
        filing_lines=[*lines, *make_filing_lines("stopped", 2012, income=-8)],
    )
    assert sorted(result_df.collect()) == [
        ("steady", 7, 6, 3, 2, 7, 0.25),
        ("stopped", 3, 1, 1, 0, 3, None),
    ]


def test_backtest_buckets_scores_and_uses_second_quarter_prices(spark):
    scores_and_returns = {
        "A": (8, 0),
        "B": (9, 0.25),
        "C": (8, 0.75),
        "D": (9, 3),
        "E": (2, -0.5),
        "F": (3, 1),
        "G": (7, 2),
    }
    scores_and_returns["UNSCORED"] = (None, 9)
    bars = [
        row
        for ticker, (_, forward_return) in scores_and_returns.items()
        for row in make_prices_with_return(ticker, forward_return)
    ]
    bars += [
        bar(day, 99.0, "A.SA")
        for day in ("2021-03-31", "2021-07-01", "2022-06-29", "2022-07-01")
    ]
    bars += [
        bar("2021-06-30", 0.0, "A.SA"),
        bar("2023-05-01", 4.0, "A.SA"),
        bar("2024-05-01", 4.0, "B.SA"),
    ]
    scores = [
        (ticker, 2020, score) for ticker, (score, _) in scores_and_returns.items()
    ] + [("A", 2021, 9), ("B", 2021, 0)]
    returns_df = backtests.compute_forward_returns(
        clean_quotes(table(spark, "daily_quotes", bars))
    )
    result_df = backtests.f_score_backtest(
        make_df(spark, "ticker string, year int, f_score int", scores), returns_df
    )
    assert sorted(result_df.collect()) == [
        (2020, "HIGH", 4, 1, 0.5, 1.5),
        (2020, "LOW", 1, -0.5, -0.5, 1.5),
        (2020, "MIDDLE", 2, 1.5, 1.5, 1.5),
        (2021, "HIGH", 1, -0.5, -0.5, None),
    ]


def test_rank_correlation_averages_tied_ranks_and_requires_three_samples_with_variance(
    run,
):
    gross_and_return = {"A": (1, 0), "B": (2, 1), "C": (2, 9), "D": (50, 2)}
    lines = [
        row
        for name, (gross, _) in gross_and_return.items()
        for row in make_filing_lines(name, assets=100, gross=gross)
    ]
    result_df = run(
        queries.factor_rank_correlation,
        filing_lines=[
            *lines,
            *make_filing_lines("A", income=1, cfo=1),
            *make_filing_lines("B", income=2, cfo=2),
        ],
        listings=[listing(name, name) for name in gross_and_return],
        daily_quotes=[
            row
            for name, (_, forward_return) in gross_and_return.items()
            for row in make_prices_with_return(name, forward_return)
        ],
    )
    assert collect_by_key(result_df, "factor", "tickers", "correlation") == {
        "gross_profitability": (4, pytest.approx(3 / math.sqrt(4.5 * 5))),
        "accrual_ratio": (4, None),
        "cash_conversion": (2, None),
    }


def test_classifications_change_just_past_thresholds(spark):
    rows = [
        (2.6, 7, -2.22, 0.15, 30, 1, 0.5),
        (2.61, 8, -2.21, 0.16, 29, 1.1, 0.51),
        (1.11, 3, -3, 0, 90, 1, 0.2),
    ]
    rows += [(1.1, 2, 0, -1, 91, 0.9, 0.19), (None,) * 7]
    indicators_df = make_df(
        spark, ", ".join(f"{name} double" for name in CLASSIFICATION_INPUTS), rows
    )
    assert indicators_df.selectExpr(*to_select_exprs(CLASSIFICATIONS)).collect() == [
        ("GREY", "MIDDLE", False, "ORDINARY", "ORDINARY", "STEADY", "ORDINARY"),
        ("SAFE", "HIGH", True, "STRONG", "FAST", "EXPANDING", "COMFORTABLE"),
        ("GREY", "MIDDLE", False, "ORDINARY", "ORDINARY", "STEADY", "ORDINARY"),
        ("DISTRESS", "LOW", True, "ORDINARY", "SLOW", "SHRINKING", "TIGHT"),
        (None,) * 7,
    ]


def test_first_year_classifies_only_available_indicators(run):
    result_df = run(
        indicator_readings,
        filing_lines=make_filing_lines(assets=100, equity=90, revenue=100, cfo=16),
    )
    assert result_df.collect() == [
        ("A", 2020, "INDUSTRIAL", "SAFE", None, None, "STRONG", "FAST", None, None)
    ]


def test_split_notices_override_inferred_splits_across_gaps_and_after_last_filing(run):
    share_counts = {
        2015: 1_000,
        2016: 1_100,
        2017: 2_222,
        2018: None,
        2019: 8_888,
        2020: 9_999,
        2021: 1_000,
    }
    announced_splits = [
        ("2018-05-01", 3, 1),
        ("2018-05-01", 6, 2),
        ("2026-06-30", 2, 1),
        ("2026-07-01", 5, 1),
    ]
    notices = [
        {
            "company_id": "A",
            "effective_on": date.fromisoformat(day),
            "new_shares": new_shares,
            "old_shares": old_shares,
        }
        for day, new_shares, old_shares in announced_splits
    ]
    history_df = run(
        queries.split_adjusted_history,
        filing_lines=[
            row
            for year in share_counts
            for row in make_filing_lines(year=year, assets=10, income=1)
        ],
        share_forms=[
            form(count, year=year) for year, count in share_counts.items() if count
        ],
        listings=[listing()],
        split_notices=notices,
    )
    assert collect_by_key(
        history_df, "year", "split_ratio", "dilution", "factor", "adj_f_score"
    ) == {
        2015: pytest.approx((None, None, 1.32, None)),
        2016: pytest.approx((1.1, 1, 1.2, 2)),
        2017: pytest.approx((2, 1.01, 0.6, 1)),
        2018: pytest.approx((None, None, 0.2, 1)),
        2019: pytest.approx((3, 4 / 3, 0.2, 1)),
        2020: pytest.approx((1, 1.125, 0.2, 1)),
        2021: pytest.approx((0.1, 10_000 / 9_999, 2, 1)),
    }
