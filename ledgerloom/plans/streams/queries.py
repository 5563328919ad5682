"""Streaming queries that process all available input and return the stored result.

When rerun with the same ``output_dir``, each query reads only the files added since its previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.trends import ROE
from ledgerloom.operators.valuation import SNAPSHOT_INPUTS
from ledgerloom.plans.dataset import Dataset
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.streaming import filings, quotes


def stream_company_accounts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each company-year's main accounts from a stream of new and refiled lines."""
    data = Dataset(spark, data_dir, settings)
    lines = data.stream("filing_lines")
    warehouse = data.warehouse(output_dir)
    accounts = filings.live_accounts(
        lines, data.sectors, warehouse, data.charted_settings
    ).catch_up()
    account_columns = (
        "total_assets",
        "equity",
        "revenue",
        "net_income",
        "cfo",
        "dep_amort",
    )
    return accounts.selectExpr(
        "company_id", "year", "category", *account_columns, f"{ROE} AS roe"
    )


def stream_filing_arrivals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Track the filing feed's daily volume, refilings and malformed lines."""
    data = Dataset(spark, data_dir, settings)
    return filings.live_arrivals(
        data.stream("filing_lines"), data.warehouse(output_dir)
    ).catch_up()


def stream_company_year_readiness(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Report each company-year's missing panel inputs, or the date on which it became complete."""
    data = Dataset(spark, data_dir, settings)
    lines = data.stream("filing_lines")
    forms = data.stream("share_forms")
    return filings.live_readiness(
        lines, forms, data.warehouse(output_dir), settings
    ).catch_up()


def stream_yearly_prices(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update year-end and mean prices from a stream of quotes and corrections."""
    data = Dataset(spark, data_dir, settings)
    return quotes.live_yearly_prices(
        data.stream("daily_quotes"), data.warehouse(output_dir)
    ).catch_up()


def stream_current_multiples(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Recompute the snapshot's valuation multiples as new closing prices arrive."""
    data = Dataset(spark, data_dir, settings)
    bars = data.stream("daily_quotes")
    panel = data.panel(SNAPSHOT_INPUTS)
    warehouse = data.warehouse(output_dir)
    snapshot = quotes.live_snapshot(
        bars, panel, data.tickers, warehouse, settings.as_of
    ).catch_up()
    return snapshot.select(
        "ticker",
        "fiscal_year",
        "quote_date",
        "price",
        "market_cap",
        "pe",
        "pb",
        "ev_to_ebitda",
    )


def stream_trading_spells(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Track each ticker's continuous trading periods, whose end dates reveal trading halts and stale feeds."""
    data = Dataset(spark, data_dir, settings)
    return quotes.live_trading_periods(
        data.stream("daily_quotes"), data.warehouse(output_dir)
    ).catch_up()
