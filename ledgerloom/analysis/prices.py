"""Analyses of cleaned quotes. Each ticker has one row per day, so window partitions are bounded by the number of days."""

from pyspark.sql import DataFrame

from ledgerloom.functions.numbers import HALF_CENT_LITERAL
from ledgerloom.functions.sql import literal, to_named_columns
from ledgerloom.operators.valuation import class_prices


def find_quote_anomalies(quotes: DataFrame, spike_factor: float = 10.0) -> DataFrame:
    """Return closes that are non-positive, outside the day's range, or spike above or below both adjacent closes."""
    window = "OVER (PARTITION BY ticker ORDER BY trade_date)"
    factor = literal(spike_factor)
    with_adjacent = quotes.selectExpr(
        "*",
        f"lag(close_price) {window} AS before",
        f"lead(close_price) {window} AS after",
    )
    flagged = with_adjacent.selectExpr(
        "ticker",
        "trade_date",
        "close_price",
        "close_price <= 0 AS nonpositive",
        f"(close_price - high_price > {HALF_CENT_LITERAL} OR low_price - close_price > {HALF_CENT_LITERAL}) IS TRUE AS out_of_range",
        f"""(before > 0 AND after > 0 AND close_price > 0 AND (
                close_price > {factor} * greatest(before, after) OR least(before, after) > {factor} * close_price
            )) IS TRUE AS spike""",
    )
    return flagged.filter("nonpositive OR out_of_range OR spike")


def price_risk_by_year(quotes: DataFrame) -> DataFrame:
    """Compute log-return volatility and maximum drawdown per ticker and calendar year."""
    window = "PARTITION BY ticker, year ORDER BY trade_date"
    with_year = quotes.filter("adj_close > 0").selectExpr(
        "*", "year(trade_date) AS year"
    )
    daily_returns = with_year.selectExpr(
        "ticker",
        "year",
        f"ln(adj_close / lag(adj_close) OVER ({window})) AS log_return",
        f"1 - adj_close / max(adj_close) OVER ({window} ROWS UNBOUNDED PRECEDING) AS drawdown",
    )
    return daily_returns.groupBy("ticker", "year").agg(
        *to_named_columns(
            sessions="count(*)",
            volatility="stddev_samp(log_return)",
            max_drawdown="max(drawdown)",
        )
    )


def share_class_spread(quotes: DataFrame, tickers: DataFrame) -> DataFrame:
    """Summarise the common-to-preferred price ratio per company and year, over days when both classes traded."""
    daily_prices = class_prices(
        quotes.filter("close_price > 0"), tickers, "close_price", ["trade_date"]
    )
    ratios = daily_prices.selectExpr(
        "*", "year(trade_date) AS year", "on_price / pn_price AS ratio"
    ).filter("ratio IS NOT NULL")
    return ratios.groupBy("company_id", "year").agg(
        *to_named_columns(
            sessions="count(*)",
            mean_ratio="avg(ratio)",
            min_ratio="min(ratio)",
            max_ratio="max(ratio)",
            last_ratio="max_by(ratio, trade_date)",
        )
    )
