"""Market capitalisation and price multiples, at year end for the panel and at the latest close for the snapshot."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.algorithms.winners import best_per_key
from ledgerloom.functions.categories import only_for_categories
from ledgerloom.functions.numbers import (
    nullify_non_finite,
    if_positive,
    positive_ratio,
    ratio,
    round_half_even,
)
from ledgerloom.functions.sql import to_select_exprs, literal, to_named_columns
from ledgerloom.operators.panel import get_panel_columns
from ledgerloom.operators.quotes import YEARLY_PRICES
from ledgerloom.rules import INDUSTRIAL

CLASS_PRICES = {"on_price": "ON", "pn_price": "PN", "unit_price": "UNIT"}
VALUATION_COLUMNS = (
    "market_cap",
    "pe",
    "earnings_yield",
    "pb",
    "price_to_sales",
    "ev_to_ebitda",
    "ev_to_sales",
)

# Panel columns required for valuation, followed by those included in the snapshot.
VALUATION_INPUTS = tuple(
    "shares common_shares preferred_shares net_income equity revenue ebitda net_debt".split()
)
_SNAPSHOT_FIGURES = "eps bvps roe roa roic net_margin ebitda_margin net_debt equity revenue net_income ebitda".split()
SNAPSHOT_INPUTS = tuple(dict.fromkeys([*VALUATION_INPUTS, *_SNAPSHOT_FIGURES]))
SNAPSHOT_COLUMNS = (
    *"ticker company_id company_name category fiscal_year quote_date price".split(),
    *"market_cap pe pb price_to_sales earnings_yield ev_to_ebitda ev_to_sales".split(),
    *_SNAPSHOT_FIGURES,
)


def simple_market_cap(price_column: str) -> str:
    """Build an expression for total shares times a single ticker's price, or null unless both are positive."""
    return if_positive(f"shares * {price_column}", "shares", price_column)


def _max_price_by_class(price_column: str) -> list[Column]:
    return to_named_columns(
        **{
            column: f"max(IF(share_class = '{share_class}', {price_column}, NULL))"
            for column, share_class in CLASS_PRICES.items()
        }
    )


def class_prices(
    prices: DataFrame,
    tickers: DataFrame,
    price_column: str,
    period_columns: Sequence[str],
) -> DataFrame:
    """Return the maximum price of each share class per company and period."""
    return (
        prices.join(tickers, "ticker")
        .groupBy("company_id", *period_columns)
        .agg(*_max_price_by_class(price_column))
    )


def with_market_cap(
    df: DataFrame,
    tickers: DataFrame,
    prices: DataFrame,
    price_column: str,
    period_columns: Sequence[str],
) -> DataFrame:
    """Join ticker rows to their prices and add the share class prices and an unrounded ``market_cap``.

    Common and preferred shares are each valued at their class price; units are excluded because they
    only bundle those shares. If the result is not positive, or ``df`` has no per-class share counts,
    fall back to valuing all shares at the ticker's price. Class prices use an aggregation rather than
    a window to avoid sending all rows of a company with many tickers to a single task.
    """
    with_ticker_price = df.join(prices, ["ticker", *period_columns], "left")
    with_class_prices = skew_join(
        with_ticker_price,
        class_prices(prices, tickers, price_column, period_columns),
        ["company_id", *period_columns],
        "left",
    )
    return _estimate_market_cap(with_class_prices, price_column)


def _estimate_market_cap(df: DataFrame, price_column: str) -> DataFrame:
    if not {"common_shares", "preferred_shares"} <= set(df.columns):
        return df.selectExpr("*", f"{simple_market_cap(price_column)} AS market_cap")
    cap_by_class = "coalesce(common_shares * on_price, 0D) + coalesce(preferred_shares * pn_price, 0D)"
    estimates = ", ".join(
        if_positive(cap, cap) for cap in (cap_by_class, f"shares * {price_column}")
    )
    return df.selectExpr("*", f"coalesce({estimates}) AS market_cap")


def _valuation_formulas(price_column: str) -> dict[str, str]:
    """Build rounded expressions for ``VALUATION_COLUMNS``. Multiples based on a loss or negative equity are null."""
    eps = ratio("net_income", "shares")
    bvps = ratio("equity", "shares")
    # Enterprise value is not meaningful for banks and insurers, whose debt is part of their operations.
    enterprise_value = only_for_categories(
        [INDUSTRIAL], "market_cap + coalesce(net_debt, 0D)"
    )
    return {
        "market_cap": round_half_even("market_cap", 0),
        "pe": round_half_even(
            positive_ratio(price_column, eps, price_column, "shares"), 2
        ),
        "earnings_yield": round_half_even(
            positive_ratio(eps, price_column, eps, "shares"), 4
        ),
        "pb": round_half_even(
            positive_ratio(price_column, bvps, price_column, "shares"), 2
        ),
        "price_to_sales": round_half_even(positive_ratio("market_cap", "revenue"), 2),
        "ev_to_ebitda": round_half_even(positive_ratio(enterprise_value, "ebitda"), 2),
        "ev_to_sales": round_half_even(positive_ratio(enterprise_value, "revenue"), 2),
    }


def with_year_end_market_cap(
    panel: DataFrame, tickers: DataFrame, yearly_prices: DataFrame
) -> DataFrame:
    """Apply ``with_market_cap`` to each panel year, using that year's last close."""
    prices = yearly_prices.select("ticker", "year", *YEARLY_PRICES)
    return with_market_cap(panel, tickers, prices, "year_end_price", ["year"])


def valued_panel(
    companies: DataFrame, tickers: DataFrame, yearly_prices: DataFrame
) -> DataFrame:
    """Build the panel from ``company_figures``, adding yearly prices and multiples. Years without quotes are kept.

    Ticker prices and company share class prices are each aggregated into one narrow row holding a map
    keyed by year (at most one entry per calendar year). The wide rows are therefore shuffled only once,
    for the join with their tickers.
    """
    ticker_price_maps = yearly_prices.groupBy("ticker").agg(
        *to_named_columns(own_prices=_collect_map_by_year(YEARLY_PRICES))
    )
    priced_tickers = tickers.join(ticker_price_maps, "ticker", "left")
    ticker_years = priced_tickers.selectExpr(
        "company_id", "share_class", "explode(own_prices) AS (year, own)"
    )
    company_years = ticker_years.groupBy("company_id", "year").agg(
        *_max_price_by_class("own.year_end_price")
    )
    class_price_maps = company_years.groupBy("company_id").agg(
        *to_named_columns(class_prices=_collect_map_by_year(CLASS_PRICES))
    )
    joined = skew_join(
        priced_tickers,
        companies.join(class_price_maps, "company_id", "left"),
        ["company_id"],
    )
    price_exprs = {
        name: f"try_element_at(own_prices, year).{name}" for name in YEARLY_PRICES
    }
    price_exprs |= {
        name: f"try_element_at(class_prices, year).{name}" for name in CLASS_PRICES
    }
    valued = _estimate_market_cap(
        joined.selectExpr("*", *to_select_exprs(price_exprs)), "year_end_price"
    )
    with_multiples = valued.selectExpr(
        *get_panel_columns(companies),
        *YEARLY_PRICES,
        *to_select_exprs(_valuation_formulas("year_end_price")),
    )
    return nullify_non_finite(with_multiples, VALUATION_COLUMNS)


def _collect_map_by_year(columns: Iterable[str]) -> str:
    return f"map_from_entries(collect_list(struct(year, struct({', '.join(columns)}))))"


def get_latest_fiscal_years(
    df: DataFrame, keys: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Return the row with the latest year for each key (ticker by default)."""
    return best_per_key(df, keys, "year DESC")


def value_at_latest_close(
    latest_figures: DataFrame,
    tickers: DataFrame,
    closes: DataFrame,
    as_of_expr: str,
    period_columns: Sequence[str] = (),
) -> DataFrame:
    """Build snapshot rows by valuing one panel row per ticker and period at its latest close.

    For tickers without a quote, ``quote_date`` falls back to the SQL expression ``as_of_expr``.
    """
    return _select_snapshot_columns(
        with_market_cap(latest_figures, tickers, closes, "price", period_columns),
        as_of_expr,
        period_columns,
    )


def _select_snapshot_columns(
    valued: DataFrame, as_of_expr: str, period_columns: Sequence[str] = ()
) -> DataFrame:
    output_exprs = {
        column: column for column in SNAPSHOT_COLUMNS
    } | _valuation_formulas("price")
    output_exprs |= {
        "fiscal_year": "year",
        "quote_date": f"coalesce(quote_date, {as_of_expr})",
        "price": round_half_even("price", 2),
    }
    return nullify_non_finite(
        valued.selectExpr(*period_columns, *to_select_exprs(output_exprs)),
        VALUATION_COLUMNS,
    )


def current_snapshot(
    companies: DataFrame, tickers: DataFrame, closes: DataFrame, as_of: date
) -> DataFrame:
    """Value each company's latest year of ``company_figures`` at each ticker's latest close, even if it is stale."""
    priced_tickers = tickers.join(closes, "ticker", "left")
    prices_by_class = priced_tickers.groupBy("company_id").agg(
        *_max_price_by_class("price")
    )
    latest_figures = get_latest_fiscal_years(companies, ["company_id"]).join(
        prices_by_class, "company_id"
    )
    return _select_snapshot_columns(
        _estimate_market_cap(
            skew_join(priced_tickers, latest_figures, ["company_id"]), "price"
        ),
        literal(as_of),
    )


def build_year_end_snapshot(
    valued: DataFrame, tickers: DataFrame, as_of: date
) -> DataFrame:
    """Build a snapshot without daily quotes, using each ticker's latest valued panel row and its year-end price."""
    latest_figures = get_latest_fiscal_years(valued.drop(*VALUATION_COLUMNS))
    closes = latest_figures.selectExpr(
        "ticker", "date(NULL) AS quote_date", "year_end_price AS price"
    )
    return value_at_latest_close(latest_figures, tickers, closes, literal(as_of))
