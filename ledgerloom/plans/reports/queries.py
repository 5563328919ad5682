"""Queries for the panel, snapshot and quality reports.

Any output is written to ``output_dir``, which defaults to a new work directory.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.algorithms.joins import union_by_name
from ledgerloom.functions.sql import literal
from ledgerloom.jobs import backfill, ingest, retention, runs
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.operators import quality
from ledgerloom.operators.panel import PANEL_FIGURES
from ledgerloom.plans.dataset import Dataset
from ledgerloom.session import (
    materialise,
    empty_dataframe,
    short_lived_results,
    run_concurrently,
)
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources.reports import YEAR_COLUMNS

log = logging.getLogger(__name__)

DELIVERY_CUTOFF = datetime(2026, 4, 1)
MID_YEAR_DATES = tuple(date(year, 6, 30) for year in range(2011, 2027))

_REFRESH_SCHEMA = """
    ticker string, year int, company_id string, category string, shares double, revenue double, net_income double,
    total_assets double, equity double, roe double, f_score int, revenue_cagr_3y double, market_cap double, pe double,
    price double, severity string, flags string, old_revenue double, old_net_income double"""
_BACKFILL_COLUMNS = """
    run_date ticker company_id fiscal_year quote_date price market_cap pe pb ev_to_ebitda roe revenue net_income
    severity flags raised cleared""".split()

# The column of each report whose formatted CSV value is returned by export_csv_reports.
_EXPORT_CHECK_COLUMNS = {
    "panel": "revenue",
    "snapshot": "market_cap",
    "quality": "severity",
}


def fundamentals_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the 73-column panel of accounts, ratios, scores and growth per ticker and year. Quotes are not required."""
    return Dataset(spark, data_dir, settings).panel()


def valued_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the fundamentals panel with yearly prices, market cap and multiples (83 columns)."""
    return Dataset(spark, data_dir, settings).valued_panel(PANEL_FIGURES)


def current_snapshot(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each ticker's latest fiscal year valued at its latest close, and write the result as CSV if non-empty."""
    data = Dataset(spark, data_dir, settings)
    snapshot = materialise(data.snapshot())
    if not snapshot.isEmpty():
        data.warehouse(output_dir).reports.publish(
            {"snapshot": snapshot}, settings.csv_decimals, keep_others=True
        )
    return snapshot


def ticker_history_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each ticker's range of filing years, years with prices and missing years."""
    return (
        Dataset(spark, data_dir, settings)
        .history_stats()
        .drop("category", "company_name", "has_current_price")
    )


def quality_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each ticker's data quality issues as of ``settings.as_of``, and write them as CSV, most severe first."""
    data = Dataset(spark, data_dir, settings)
    report = materialise(data.quality_report())
    data.warehouse(output_dir).reports.publish({"quality": report}, keep_others=True)
    return report


def quality_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the quality report's tickers by severity and flag, and list the first ten to investigate."""
    return quality.quality_summary(
        materialise(Dataset(spark, data_dir, settings).quality_report())
    )


def panel_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a one-row summary of the panel's year gaps, extreme ROE values and missing revenue."""
    return quality.panel_audit(
        Dataset(spark, data_dir, settings).panel(["roe", "revenue"]), settings.quality
    )


def full_run_from_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the standard pipeline: publish the three reports from the extracted tables and return one row of counts."""
    data = Dataset(spark, data_dir, settings)
    return _run_from_tables(data, data.warehouse(output_dir)).metrics


def export_csv_reports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the three reports, then read the CSV files back and list each row's position and one formatted value."""
    data = Dataset(spark, data_dir, settings)
    warehouse = data.warehouse(output_dir)
    _run_from_tables(data, warehouse)
    published_paths = warehouse.reports.paths()
    report_dfs = [
        warehouse.reports.read(name).selectExpr(
            *(f"'{name}' AS report", "position", "ticker"),
            *(
                f"int({YEAR_COLUMNS[name]}) AS year",
                f"coalesce({column}, '') AS printed",
            ),
        )
        for name, column in _EXPORT_CHECK_COLUMNS.items()
        if name in published_paths
    ]
    return union_by_name(*report_dfs)


def full_run_from_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Run the initial load: ingest the landed files, publish the reports and return the snapshot with quality flags.

    If ``settings.market`` is disabled, no snapshot is built and the panel is returned instead.
    """
    data = Dataset(spark, data_dir, settings)
    responses = data.table("quote_responses") if settings.market else None
    files = data.table("landed_files")
    warehouse = data.warehouse(output_dir)
    run = runs.run_from_files(files, responses, warehouse, data.charted_settings, force)
    if run.snapshot is None:
        return run.panel
    return run.snapshot.join(
        run.quality.select("ticker", "severity", "flags"), "ticker"
    )


def scheduled_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Refresh stale data, publish the reports from each file's latest valid copy and return the run metrics."""
    data = Dataset(spark, data_dir, settings)
    return _run_scheduled_refresh(
        data, data.table("landed_files"), data.warehouse(output_dir), force
    ).metrics


def refresh_and_publish(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    force: bool = False,
    cutoff: datetime = DELIVERY_CUTOFF,
) -> DataFrame:
    """Run the scheduled refresh twice and return the new panel rows with the first run's revenue and net income.

    The first run uses files landed before ``cutoff`` and the second uses all files.
    A run without a usable ticker map publishes nothing and contributes nothing to the result.
    """
    data = Dataset(spark, data_dir, settings)
    files = data.table("landed_files")
    warehouse = data.warehouse(output_dir)
    empty_df = empty_dataframe(spark, StructType.fromDDL(_REFRESH_SCHEMA))

    def run_refresh(input_files: DataFrame) -> DataFrame:
        try:
            run = _run_scheduled_refresh(data, input_files, warehouse, force)
        except ingest.MissingTickerMapError as error:
            log.error("nothing was published: %s", error)
            return empty_df
        if run.snapshot is None:
            return union_by_name(empty_df, run.panel)
        quality_flags = run.quality.select("ticker", "severity", "flags")
        prices_with_flags = run.snapshot.select("ticker", "price").join(
            quality_flags, "ticker"
        )
        return run.panel.join(prices_with_flags, "ticker")

    old_panel = run_refresh(files.filter(f"landed_at < {literal(cutoff)}"))
    old_values = old_panel.selectExpr(
        "ticker", "year", "revenue AS old_revenue", "net_income AS old_net_income"
    )
    new_panel = run_refresh(files).drop("old_revenue", "old_net_income")
    return new_panel.join(old_values, ["ticker", "year"], "left").select(
        *empty_df.columns
    )


def rerun_with_retention(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    cutoff: datetime = DELIVERY_CUTOFF,
) -> DataFrame:
    """Run the scheduled refresh three times with retention, and return on-disk row counts per output and year.

    The first run uses files landed before ``cutoff`` and the others use all files. One publication is retained
    unless ``settings.keep_publications`` is higher. Because the runs share a process, each may delete files
    written by the earlier ones.
    """
    data = Dataset(
        spark,
        data_dir,
        replace(settings, keep_publications=settings.keep_publications or 1),
    )
    files = data.table("landed_files")
    warehouse = data.warehouse(output_dir)
    for input_files in (files.filter(f"landed_at < {literal(cutoff)}"), files, files):
        try:
            with short_lived_results():
                _run_scheduled_refresh(data, input_files, warehouse, force=False)
        except ingest.MissingTickerMapError as error:
            log.error("nothing was published: %s", error)
    return retention.summarise_storage(warehouse, settings)


def backfill_dated_runs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    run_dates: Sequence[date] = MID_YEAR_DATES,
) -> DataFrame:
    """Backfill point-in-time snapshots and quality reports for ``run_dates``, and return them with flag changes."""
    data = Dataset(spark, data_dir, settings)
    raw_tables = map(data.table, ("filing_lines", "share_forms", "daily_quotes"))
    inputs = backfill.BackfillInputs(*raw_tables, data.sectors, data.tickers)
    history = backfill.backfill(
        inputs, data.warehouse(output_dir), run_dates, data.charted_settings
    )
    return history.select(*_BACKFILL_COLUMNS)


def _run_scheduled_refresh(
    data: Dataset, files: DataFrame, warehouse: Warehouse, force: bool
) -> runs.RunResult:
    responses = data.table("quote_responses") if data.settings.market else None
    return runs.refresh_and_publish(
        files, responses, warehouse, data.settings.as_of, data.charted_settings, force
    )


def _run_from_tables(data: Dataset, warehouse: Warehouse) -> runs.RunResult:
    settings = data.charted_settings
    quotes = data.quotes if data.settings.market else None
    runs.validate_run(settings, quotes)
    registry = data.table("company_registry")
    listings = data.table("listings")
    inputs = runs.RunInputs(
        data.listed_filings, data.shares, registry, listings, quotes
    )
    tasks = [lambda: runs.run_from_tables(inputs, warehouse, settings)]
    if not settings.cleaned_dir:
        tasks.append(
            lambda: ingest.quarantine_rejected_forms(
                data.table("share_forms"), warehouse, settings
            )
        )
    return run_concurrently(data.spark, *tasks)[0]
