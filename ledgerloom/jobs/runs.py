"""End-to-end pipeline runs, from extracted tables or delivered files to the published reports."""

import logging
from dataclasses import dataclass, replace
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import union_by_name
from ledgerloom.functions.numbers import percentage
from ledgerloom.functions.sql import to_select_exprs, to_named_columns
from ledgerloom.jobs import ingest, merges, refresh, retention
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.operators.accounts import company_accounts
from ledgerloom.operators.companies import company_sectors, listed_tickers
from ledgerloom.operators.panel import expand_to_tickers, company_figures
from ledgerloom.operators.quality import (
    SEVERITIES,
    history_stats,
    panel_audit,
    quality_report,
)
from ledgerloom.operators.quotes import (
    get_latest_closes,
    quote_years,
    unpivot_responses,
)
from ledgerloom.operators.valuation import current_snapshot, valued_panel
from ledgerloom.rules import require
from ledgerloom.session import materialise, short_lived_results, run_concurrently
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources.landed import REGISTRY, TICKERS, ticker_map_to_listings

log = logging.getLogger(__name__)

# Aggregate expressions for the run metrics, keyed by table name.
_METRIC_EXPRS = {
    "panel": {"panel_rows": "count(*)", "panel_tickers": "count(DISTINCT ticker)"},
    "valued": {
        "priced_rows": "count(year_end_price)",
        "capped_rows": "count(market_cap)",
    },
    "snapshot": {"snapshot_tickers": "count(*)", "snapshot_priced": "count(price)"},
    "quoted": {
        "quote_rows": "sum(sessions)",
        "quote_tickers": "count(DISTINCT ticker)",
    },
    "quality": {
        f"{level.lower()}_tickers": f"count_if(severity = '{level}')"
        for level in SEVERITIES
    },
}


@dataclass(frozen=True)
class RunResult:
    """The materialised results of a run. Without market data, ``snapshot`` and ``quality`` are ``None``."""

    panel: DataFrame
    snapshot: DataFrame | None
    quality: DataFrame | None
    audit: DataFrame
    metrics: DataFrame


@dataclass(frozen=True)
class RunInputs:
    """The input tables for the reports. Filings, shares and quotes are cleaned; registry and listings are raw."""

    filings: DataFrame
    shares: DataFrame
    registry: DataFrame
    listings: DataFrame
    quotes: DataFrame | None = None


def run_from_tables(
    inputs: RunInputs, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> RunResult:
    """Build, write and audit the reports.

    The two large inputs are each read once and aggregated to yearly rows. All reports and metrics are
    derived from those two tables. The audit and the metrics are published with the reports.
    """
    validate_run(settings, inputs.quotes)
    if settings.market:
        tables = _build_market_tables(inputs, settings)
        extra_reports = () if tables["snapshot"].isEmpty() else ("snapshot", "quality")
    else:
        tables = {
            "panel": materialise(
                expand_to_tickers(
                    _companies(inputs, settings), listed_tickers(inputs.listings)
                )
            )
        }
        extra_reports = ()

    def summarise() -> dict:
        audit = panel_audit(tables["panel"], settings.quality)
        audit_row, counts_row = run_concurrently(
            warehouse.spark, audit.first, _compute_run_metrics(tables).first
        )
        return {"panel audit": audit_row.asDict(), "row counts": counts_row.asDict()}

    reports = {name: tables[name] for name in ("panel", *extra_reports)}
    warehouse.reports.publish(reports, settings.csv_decimals, summarise=summarise)
    summary = warehouse.reports.summary()
    log.info(
        "published %s with %d panel columns: %s",
        warehouse.reports.paths(),
        len(tables["panel"].columns),
        summary,
    )
    audit, metrics = (
        warehouse.spark.createDataFrame(pa.Table.from_pylist([row]))
        for row in summary.values()
    )
    return RunResult(
        tables["panel"], tables.get("snapshot"), tables.get("quality"), audit, metrics
    )


def run_from_files(
    files: DataFrame,
    responses: DataFrame | None,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    force: bool = False,
) -> RunResult:
    """Run the pipeline on the latest copy of each landed file, whether or not that copy is valid.

    Years already stored from the same copies are reused unless ``force`` is set. Without a readable
    ticker map, the run fails before writing anything, so the previous reports are preserved.
    """
    validate_run(settings, responses)
    ticker_maps = ingest.open_ticker_maps(files)
    if not ticker_maps.any_readable():
        raise ingest.MissingTickerMapError("is readable in its latest copy")
    listings = ticker_map_to_listings(ticker_maps.lines())
    steps = [
        lambda: refresh.ListedCompanies(listings),
        lambda: ingest.quarantine_feed_errors(ticker_maps, warehouse),
        lambda: ingest.ingest_statements(files, warehouse, settings, force),
        lambda: ingest.ingest_shares(files, warehouse, settings, force),
        lambda: ingest.ingest_registry(files, warehouse),
    ]
    if settings.market:
        steps.append(lambda: ingest.ingest_quotes(responses, warehouse))
    listed_companies, *_ = run_concurrently(warehouse.spark, *steps)
    inputs = RunInputs(
        filings=listed_companies.read(warehouse.filings, settings.years),
        shares=listed_companies.read(warehouse.shares, settings.years),
        registry=warehouse.registry.read(),
        listings=listings,
        quotes=warehouse.quotes.read() if settings.market else None,
    )
    return _publish_and_clean_up(inputs, warehouse, settings)


def refresh_and_publish(
    files: DataFrame,
    responses: DataFrame | None,
    warehouse: Warehouse,
    as_of: date,
    settings: Settings = DEFAULTS,
    force: bool = False,
) -> RunResult:
    """Run the scheduled job: load new data incrementally, and publish from each file's last valid copy.

    A failed download therefore loses no data; it is listed in ``rejects/failed_copies`` with its
    fallback copy. If no ticker map has any lines, the run fails before writing anything. Stored
    archives are not reprocessed when the statement types change, unless ``force`` is set. Only the listed
    companies' rows are read, and a run that changes nothing writes nothing.
    """
    settings = replace(settings, as_of=as_of)
    validate_run(settings, responses)
    _refresh_stores(files, responses, warehouse, settings, force)
    listings = refresh.stored_lines(warehouse, TICKERS)
    listed_companies = refresh.ListedCompanies(listings)
    inputs = RunInputs(
        filings=refresh.read_stored_filings(
            warehouse, settings.years, listed_companies
        ),
        shares=refresh.read_stored_share_counts(
            warehouse, settings.years, listed_companies
        ),
        registry=refresh.stored_lines(warehouse, REGISTRY),
        listings=listings,
        quotes=warehouse.quotes.read() if settings.market else None,
    )
    return _publish_and_clean_up(inputs, warehouse, settings)


def validate_run(settings: Settings, quotes: DataFrame | None) -> None:
    """Raise an error if the run could not produce complete reports. Call this before anything is written."""
    settings.rules.require_complete_chart()
    require(
        quotes is not None or not settings.market,
        "the market switch is on, but there are no quotes to read",
    )


@short_lived_results()
def _refresh_stores(
    files: DataFrame,
    responses: DataFrame | None,
    warehouse: Warehouse,
    settings: Settings,
    force: bool,
) -> None:
    ticker_refresh = refresh.FeedRefresh(files, warehouse, TICKERS, settings, force)
    if not ticker_refresh.leaves_rows():
        raise ingest.MissingTickerMapError("has any lines")
    steps = [
        ticker_refresh.apply,
        lambda: refresh.FeedRefresh(
            files, warehouse, REGISTRY, settings, force
        ).apply(),
        lambda: refresh.refresh_archives(files, warehouse, settings, force),
    ]
    if settings.market:
        steps.append(
            lambda: merges.upsert_quotes(warehouse.quotes, unpivot_responses(responses))
        )
    run_concurrently(warehouse.spark, *steps)
    refresh.quarantine_failed_copies(warehouse)


def _publish_and_clean_up(
    inputs: RunInputs, warehouse: Warehouse, settings: Settings
) -> RunResult:
    result = run_from_tables(inputs, warehouse, settings)
    if settings.keep_publications:
        retention.retire(warehouse, settings.keep_publications)
    return result


def _companies(inputs: RunInputs, settings: Settings) -> DataFrame:
    rules = settings.rules
    accounts = company_accounts(
        inputs.filings, company_sectors(inputs.registry, rules), rules, inputs.shares
    )
    return company_figures(accounts, rules)


def _build_market_tables(inputs: RunInputs, settings: Settings) -> dict[str, DataFrame]:
    spark = inputs.filings.sparkSession

    def load_market_data() -> tuple[DataFrame, DataFrame]:
        tickers = materialise(listed_tickers(inputs.listings))
        return tickers, materialise(
            quote_years(inputs.quotes).join(tickers.select("ticker"), "ticker")
        )

    companies, (tickers, yearly_quotes) = run_concurrently(
        spark, lambda: materialise(_companies(inputs, settings)), load_market_data
    )
    filed_years = expand_to_tickers(
        companies.select("company_id", "year", "category", "sector"), tickers
    )
    valued, snapshot, quality = run_concurrently(
        spark,
        lambda: materialise(valued_panel(companies, tickers, yearly_quotes)),
        lambda: materialise(
            current_snapshot(
                companies, tickers, get_latest_closes(yearly_quotes), settings.as_of
            )
        ),
        lambda: materialise(
            quality_report(history_stats(filed_years, yearly_quotes), settings)
        ),
    )
    return {
        "panel": valued,
        "quoted": yearly_quotes,
        "valued": valued,
        "snapshot": snapshot,
        "quality": quality,
    }


def _compute_run_metrics(tables: dict[str, DataFrame]) -> DataFrame:
    """Return a single row of counts and coverage metrics. Counts are 0 for tables that the run did not build."""
    metric_names = [name for exprs in _METRIC_EXPRS.values() for name in exprs]
    table_metrics = [
        df.agg(
            *to_named_columns(
                **dict.fromkeys(metric_names, "0L") | _METRIC_EXPRS[table_name]
            )
        )
        for table_name, df in tables.items()
    ]
    totals = union_by_name(*table_metrics).agg(
        *to_named_columns(
            **{name: f"coalesce(sum({name}), 0)" for name in metric_names}
        )
    )
    coverage_exprs = {
        "priced_pct": percentage("priced_rows", "panel_rows"),
        "market_cap_pct": percentage("capped_rows", "panel_rows"),
    }
    return totals.selectExpr(
        *_METRIC_EXPRS["panel"],
        "priced_rows",
        *to_select_exprs(coverage_exprs),
        *_METRIC_EXPRS["snapshot"],
        f"{percentage('snapshot_priced', 'snapshot_tickers')} AS snapshot_priced_pct",
        *_METRIC_EXPRS["quoted"],
        "IF(quote_tickers = 0, 0L, quote_rows DIV quote_tickers) AS sessions_per_ticker",
        *_METRIC_EXPRS["quality"],
    )
