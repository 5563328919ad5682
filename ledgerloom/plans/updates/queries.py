"""Incremental loads.

Each query loads the data that arrived before ``cutoff``, then merges the remaining data and reports the changes.
Output is written to ``output_dir``, which defaults to a new work directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.functions.sql import literal
from ledgerloom.jobs import compaction, merges
from ledgerloom.jobs.panel_updates import StoredPanel
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.operators.filings import (
    LINE_KEY,
    LINE_PRECEDENCE,
    select_candidate_lines,
)
from ledgerloom.operators.quotes import BAR_PRECEDENCE, QUOTE_KEY, clean_bars
from ledgerloom.plans.dataset import Dataset
from ledgerloom.session import run_concurrently
from ledgerloom.settings import DEFAULTS, Settings

FILING_CUTOFF = datetime(2024, 4, 1)
QUOTE_CUTOFF = datetime(2025, 7, 1)

_UPDATE_METRICS = (
    "revenue",
    "net_income",
    "roe",
    "f_score",
    "beneish_m",
    "revenue_cagr_5y",
    "earnings_stability",
)


def merge_restated_filings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    cutoff: datetime = FILING_CUTOFF,
) -> DataFrame:
    """Upsert new and refiled lines into the stored filings, one batch per arrival year, and return the changes."""
    data = Dataset(spark, data_dir, settings)
    warehouse = data.warehouse(output_dir)
    before, after = _load_filings(data, warehouse, cutoff)
    return merges.diff_filings(
        *warehouse.filings.written_between(before, after, LINE_KEY)
    )


def merge_daily_quotes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    cutoff: datetime = QUOTE_CUTOFF,
) -> DataFrame:
    """Upsert new and corrected quotes into the stored history, and count each ticker's new and changed days."""
    data = Dataset(spark, data_dir, settings)
    return merges.summarise_quote_changes(
        *_load_quotes(data, data.warehouse(output_dir), cutoff)
    )


def compact_stores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert filings and quotes, compact both stores to remove superseded data, and summarise each by year."""
    data = Dataset(spark, data_dir, settings)
    warehouse = data.warehouse(output_dir)
    run_concurrently(
        spark,
        lambda: _load_filings(data, warehouse, FILING_CUTOFF),
        lambda: _load_quotes(data, warehouse, QUOTE_CUTOFF),
    )
    return compaction.compact_and_summarise(warehouse)


def incremental_panel_update(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    cutoff: datetime = FILING_CUTOFF,
) -> DataFrame:
    """Update the stored panel after refilings and return the recomputed rows."""
    data = Dataset(spark, data_dir, settings)
    lines = data.table("filing_lines")
    warehouse = data.warehouse(output_dir)
    panel = StoredPanel(
        warehouse, data.shares, data.sectors, data.tickers, data.charted_settings
    )
    panel.build(lines.filter(f"received_at < {literal(cutoff)}"))
    affected_companies = panel.update(
        lines, lines.filter(f"received_at >= {literal(cutoff)}")
    )
    recomputed = skew_join(
        warehouse.panel.read(), affected_companies, ["company_id"]
    ).filter("year >= from_year")
    return recomputed.select(
        "ticker", "year", "company_id", "from_year", *_UPDATE_METRICS
    )


def _load_filings(
    data: Dataset, warehouse: Warehouse, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    lines = select_candidate_lines(
        data.table("filing_lines"), data.settings, keep=["received_at"]
    )
    incoming_lines = lines.withColumnRenamed("received_at", "arrival")
    return merges.load_in_batches(
        warehouse.filings, incoming_lines, LINE_KEY, LINE_PRECEDENCE, cutoff
    )


def _load_quotes(
    data: Dataset, warehouse: Warehouse, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    incoming_bars = clean_bars(data.table("daily_quotes")).selectExpr(
        "*", "fetched_at AS arrival"
    )
    return merges.load_in_batches(
        warehouse.quotes, incoming_bars, QUOTE_KEY, BAR_PRECEDENCE, cutoff
    )
