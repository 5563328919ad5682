"""Ingestion of landed files, quote responses and extracted tables into cleaned warehouse tables."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_named_columns, is_in
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.operators.filings import select_candidate_lines, winning_lines
from ledgerloom.operators.quotes import unpivot_responses, clean_bars, deduplicate_bars
from ledgerloom.operators.shares import select_rejected_forms, share_counts
from ledgerloom.session import short_lived_results, run_concurrently
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources import landed
from ledgerloom.sources.landed import (
    ARCHIVE_YEAR_EXPR,
    REGISTRY,
    SHARES,
    STATEMENTS,
    TICKERS,
    Feed,
    Unpacked,
)
from ledgerloom.sources.store import VersionedTable

log = logging.getLogger(__name__)

_YEAR_EXPR = f"coalesce({ARCHIVE_YEAR_EXPR}, 0)"


class MissingTickerMapError(FileNotFoundError):
    """Raised when the ticker map, which every report requires, is unavailable."""

    def __init__(self, problem: str) -> None:
        super().__init__(
            f"no ticker map {problem}; expected a CSV file with {';'.join(TICKERS.columns)}"
        )


def quarantine_feed_errors(
    unpacked: Unpacked,
    warehouse: Warehouse,
    fingerprints: Mapping[str, str] | None = None,
) -> None:
    """Quarantine a feed's unreadable files, rejected archive members and malformed lines, identified by name."""
    findings = unpacked.findings().selectExpr("*", f"{_YEAR_EXPR} AS year")
    warehouse.set_aside(
        unpacked.feed.dataset,
        findings,
        "trim(file_path || ' ' || member)",
        fingerprints,
    )


def quarantine_rejected_forms(
    forms: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    fingerprints: Mapping[str, str] | None = None,
) -> None:
    """Quarantine share forms with an invalid version or total."""
    warehouse.set_aside(
        "share_forms",
        select_rejected_forms(forms, settings),
        "source_file || ' ' || company_id",
        fingerprints,
    )


@short_lived_results()
def ingest_statements(
    files: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    force: bool = False,
) -> list[int]:
    """Store the deduplicated lines from the latest statement archives, and return the years that were rebuilt."""
    stores = warehouse.filings, warehouse.rejects(STATEMENTS.dataset)
    stale_years = _find_stale_years(
        files,
        STATEMENTS,
        stores,
        settings.years,
        ",".join(sorted(settings.doc_types)),
        force,
    )
    if stale_years or not all(store.exists() for store in stores):
        feed = landed.build_statements_feed(settings.doc_types)
        unpacked = landed.read_latest(
            files.filter(is_in(_YEAR_EXPR, map(int, stale_years))), feed
        )
        deduplicated_lines = winning_lines(
            select_candidate_lines(unpacked.lines(), settings)
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.filings.replace_years(
                deduplicated_lines, map(int, stale_years), stale_years
            ),
            lambda: quarantine_feed_errors(unpacked, warehouse, stale_years),
        )
    return _log_rebuilt_years(STATEMENTS, stale_years, settings.years)


@short_lived_results()
def ingest_shares(
    files: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    force: bool = False,
) -> list[int]:
    """Store the share counts from the latest share-form archives, and return the years that were rebuilt."""
    stores = (
        warehouse.shares,
        warehouse.rejects(SHARES.dataset),
        warehouse.rejects("share_forms"),
    )
    stale_years = _find_stale_years(files, SHARES, stores, settings.years, "", force)
    if stale_years or not all(store.exists() for store in stores):
        unpacked = landed.read_latest(
            files.filter(is_in(_YEAR_EXPR, map(int, stale_years))), SHARES
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.shares.replace_years(
                share_counts(unpacked.lines(), settings),
                map(int, stale_years),
                stale_years,
            ),
            lambda: quarantine_feed_errors(unpacked, warehouse, stale_years),
            lambda: quarantine_rejected_forms(
                unpacked.lines(), warehouse, settings, stale_years
            ),
        )
    return _log_rebuilt_years(SHARES, stale_years, settings.years)


def _find_stale_years(
    files: DataFrame,
    feed: Feed,
    stores: Sequence[VersionedTable],
    years: range,
    config_signature: str,
    force: bool,
) -> dict[str, str]:
    """Return the new fingerprint of each year whose latest files or ``config_signature`` differ from any store's.

    Fingerprints are committed together with the rows, so a resumed run never treats an incomplete year as
    up to date. Archives without a year in their name are assigned year 0 so that they are still reported.
    """
    deliveries = landed.get_latest_deliveries(files, feed).selectExpr(
        "*", f"{_YEAR_EXPR} AS year"
    )
    fingerprint_expr = (
        "count(*) || ':' || bit_xor(xxhash64(file_id, file_path, landed_at))"
    )
    checksums_by_year = (
        deliveries.filter(is_in("year", [0, *years]))
        .groupBy("year")
        .agg(*to_named_columns(copies=fingerprint_expr))
    )
    expected_fingerprints = {
        str(year): f"{checksum}:{config_signature}"
        for year, checksum in checksums_by_year.collect()
    }
    stored_fingerprints = [{} if force else store.notes() for store in stores]
    return {
        year: fingerprint
        for year, fingerprint in expected_fingerprints.items()
        if any(stored.get(year) != fingerprint for stored in stored_fingerprints)
    }


def _log_rebuilt_years(
    feed: Feed, fingerprints: Mapping[str, str], years: range
) -> list[int]:
    rebuilt_years = [year for year in years if str(year) in fingerprints]
    log.info("%s: rebuilt years %s", feed.dataset, rebuilt_years)
    return rebuilt_years


@short_lived_results()
def ingest_registry(files: DataFrame, warehouse: Warehouse) -> None:
    """Store the distinct company and sector pairs from the latest registry files. Invalid files are skipped."""
    unpacked = landed.read_latest(files, REGISTRY)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.registry.replace(
            landed.get_company_sector_pairs(unpacked.lines())
        ),
        lambda: quarantine_feed_errors(unpacked, warehouse),
    )


def open_ticker_maps(files: DataFrame) -> Unpacked:
    """Return the latest ticker maps, including unreadable ones. Raise ``MissingTickerMapError`` if none has landed."""
    if landed.get_feed_copies(files, TICKERS).isEmpty():
        raise MissingTickerMapError("has landed")
    return landed.read_latest(files, TICKERS)


def ingest_quotes(responses: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the stored quotes with those in ``responses``, unless there are no valid quotes."""
    warehouse.quotes.replace(
        deduplicate_bars(clean_bars(unpivot_responses(responses))), unless_empty=True
    )


def ingest_tables(
    lines: DataFrame,
    forms: DataFrame,
    bars: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
) -> None:
    """Clean and store the three large extracted tables once, for reuse by downstream jobs and merges."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.filings.replace(
            winning_lines(select_candidate_lines(lines, settings), source=lines)
        ),
        lambda: warehouse.shares.replace(share_counts(forms, settings, is_scan=True)),
        lambda: warehouse.quotes.replace(deduplicate_bars(clean_bars(bars))),
        lambda: quarantine_rejected_forms(forms, warehouse, settings),
    )
