"""Queries for quotes, quote coverage, price anomalies and market capitalisation."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analysis import fetching, prices
from ledgerloom.operators import quotes, valuation
from ledgerloom.operators.shares import SHARE_COUNTS
from ledgerloom.plans.dataset import Dataset
from ledgerloom.settings import DEFAULTS, Settings


def clean_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean and deduplicate raw and refetched bars into one valid quote per ticker and day."""
    return Dataset(spark, data_dir, settings).quotes


def yearly_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the last close, mean close and mean volume per ticker and calendar year."""
    return Dataset(spark, data_dir, settings).quote_years.select(
        "ticker", "year", *quotes.YEARLY_PRICES
    )


def quote_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which listed tickers have no quotes, which quoted tickers are unlisted, and each ticker's last close."""
    data = Dataset(spark, data_dir, settings)
    return quotes.compute_quote_coverage(data.tickers, data.quotes)


def quote_fetch_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan download batches and start dates for listed tickers with missing or stale quotes."""
    data = Dataset(spark, data_dir, settings)
    return fetching.build_fetch_plan(data.tickers, data.bars, settings)


def quote_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find anomalous closing prices that would distort year-end prices and multiples."""
    return prices.find_quote_anomalies(Dataset(spark, data_dir, settings).quotes)


def price_risk_by_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute volatility and maximum drawdown per ticker and calendar year."""
    return prices.price_risk_by_year(Dataset(spark, data_dir, settings).quotes)


def share_class_spread(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare common and preferred share prices per year for companies with both classes."""
    data = Dataset(spark, data_dir, settings)
    return prices.share_class_spread(data.quotes, data.tickers)


def consolidated_market_cap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each company's year-end market cap, valuing each share class at its own price."""
    data = Dataset(spark, data_dir, settings)
    market_caps = valuation.with_year_end_market_cap(
        data.panel(SHARE_COUNTS), data.tickers, data.quote_years
    )
    return market_caps.select(
        "ticker", "year", "company_id", *valuation.CLASS_PRICES, "market_cap"
    )


def simple_market_cap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Value all shares at each ticker's year-end price, with the relative error against the consolidated market cap."""
    data = Dataset(spark, data_dir, settings)
    market_caps = valuation.with_year_end_market_cap(
        data.panel(SHARE_COUNTS), data.tickers, data.quote_years
    )
    expr = valuation.simple_market_cap("year_end_price")
    return market_caps.selectExpr(
        "ticker",
        "year",
        f"{expr} AS simple_cap",
        f"{expr} / market_cap - 1 AS misstatement",
    )
