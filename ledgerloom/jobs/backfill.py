"""Point-in-time backfill of snapshots and quality reports for past run dates.

To avoid rereading the inputs for each date, every row gets a validity interval, from the first run in which
it was available to the first in which it was superseded. Only pre-aggregated rows are then exploded by run date.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.algorithms.winners import build_validity_intervals
from ledgerloom.functions.sql import array_literal, literal, to_named_columns, is_in
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.operators.accounts import (
    COMPANY_YEAR,
    preaggregate_lines,
    filter_mappable_aggregates,
    pivot_accounts,
    prune_lines_for_rules,
)
from ledgerloom.operators.filings import (
    LINE_KEY,
    LINE_PRECEDENCE,
    select_candidate_lines,
)
from ledgerloom.operators.panel import expand_to_tickers, company_figures
from ledgerloom.operators.quality import history_stats, quality_report
from ledgerloom.operators.quotes import (
    LATEST_BAR,
    get_latest_closes_from_bars,
    clean_bars,
)
from ledgerloom.operators.shares import (
    FORM_PRECEDENCE,
    SHARE_COUNTS,
    select_candidate_forms,
)
from ledgerloom.operators.valuation import (
    SNAPSHOT_INPUTS,
    get_latest_fiscal_years,
    value_at_latest_close,
)
from ledgerloom.rules import Rules, require
from ledgerloom.session import materialise, get_shuffle_partitions, run_concurrently
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources.store import VersionedTable

REPORT_KEY = ("run_date", "ticker")

_RUN_KEY = ["run_date"]
_VALIDITY_COLUMNS = ["known_on", "replaced_on"]


@dataclass(frozen=True)
class BackfillInputs:
    """Raw lines, forms and bars with arrival timestamps, plus sectors and tickers, which are not filtered by date."""

    lines: DataFrame
    forms: DataFrame
    bars: DataFrame
    sectors: DataFrame
    tickers: DataFrame


def get_dated_report_store(warehouse: Warehouse, name: str) -> VersionedTable:
    """Return the history table of the ``snapshot`` or ``quality`` report, in which each row has a ``run_date``."""
    return warehouse.table(f"history/{name}", "run_date", year="year(run_date)")


def backfill(
    inputs: BackfillInputs,
    warehouse: Warehouse,
    run_dates: Iterable[date],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert both reports for each run date, using the data received by the end of that day. Other dates are unchanged.

    Returns the snapshot rows for these dates with ``severity``, ``flags``, and the flags ``raised`` and ``cleared``
    since the previous run date. Rerun an interrupted backfill to resume it.
    """
    dates = sorted(set(run_dates))
    require(
        dates and all(type(day) is date for day in dates),
        "a backfill needs at least one run date",
    )
    settings.rules.require_complete_chart()
    companies, yearly_quotes, tickers = run_concurrently(
        warehouse.spark,
        lambda: materialise(_compute_company_figures(inputs, dates, settings)),
        lambda: materialise(_aggregate_yearly_quotes(inputs.bars, dates)),
        lambda: materialise(inputs.tickers),
    )
    latest_figures = expand_to_tickers(
        get_latest_fiscal_years(companies, ["company_id", *_RUN_KEY]), tickers
    )
    snapshot = value_at_latest_close(
        latest_figures,
        tickers,
        get_latest_closes_from_bars(yearly_quotes, _RUN_KEY),
        "run_date",
        _RUN_KEY,
    )
    quality = quality_report(
        history_stats(expand_to_tickers(companies, tickers), yearly_quotes, _RUN_KEY),
        settings,
        "run_date",
    )
    run_dates_df = warehouse.spark.sql(
        f"SELECT explode({array_literal(dates)}) AS run_date"
    )
    snapshot_store = get_dated_report_store(warehouse, "snapshot")
    quality_store = get_dated_report_store(warehouse, "quality")
    run_concurrently(
        warehouse.spark,
        lambda: snapshot_store.upsert(snapshot, REPORT_KEY, replacing=run_dates_df),
        lambda: quality_store.upsert(quality, REPORT_KEY, replacing=run_dates_df),
    )
    flag_changes = _diff_quality_flags(quality_store.read_matching(run_dates_df), dates)
    return snapshot_store.read_matching(run_dates_df).join(
        flag_changes, list(REPORT_KEY)
    )


def _with_known_on(df: DataFrame, arrival_column: str, dates: list[date]) -> DataFrame:
    """Keep rows that arrived by the last run date, and add ``known_on``, the index of the first run to include each."""
    branches = " ".join(
        f"WHEN date({arrival_column}) <= {literal(day)} THEN {run_index}"
        for run_index, day in enumerate(dates)
    )
    available_df = df.filter(f"date({arrival_column}) <= {literal(dates[-1])}")
    return available_df.selectExpr("*", f"CASE {branches} END AS known_on")


def _explode_run_dates(
    intervals: DataFrame, dates: list[date], until: str = "replaced_on"
) -> DataFrame:
    valid_dates_expr = f"slice({array_literal(dates)}, known_on + 1, coalesce({until}, {len(dates)}) - known_on)"
    return intervals.selectExpr("*", f"explode({valid_dates_expr}) AS run_date").drop(
        *_VALIDITY_COLUMNS
    )


def _condense_line_intervals(
    lines: DataFrame, sectors: DataFrame, rules: Rules
) -> DataFrame:
    """Build validity intervals for the lines that can map to an account, and pre-aggregate them.

    A company-year's lines with codes in the chart of accounts are co-located, since the chart bounds their number.
    The remaining lines are salted by account code so that large account trees do not cause skew.
    """
    salt_expr = f"IF({is_in('account_code', sorted(rules.codes()))}, 0, hash(account_code)) AS spread"
    salted_lines = prune_lines_for_rules(lines, sectors, rules).selectExpr(
        "*", salt_expr
    )
    intervals = build_validity_intervals(
        salted_lines, LINE_KEY, LINE_PRECEDENCE, bundle=[*COMPANY_YEAR, "spread"]
    )
    return filter_mappable_aggregates(
        preaggregate_lines(intervals, rules, within=_VALIDITY_COLUMNS), rules
    )


def _compute_company_figures(
    inputs: BackfillInputs, dates: list[date], settings: Settings
) -> DataFrame:
    rules = settings.rules
    lines = _with_known_on(
        select_candidate_lines(inputs.lines, settings, keep=["received_at"]),
        "received_at",
        dates,
    )
    forms = _with_known_on(
        select_candidate_forms(inputs.forms, settings, keep=["received_at"]),
        "received_at",
        dates,
    )
    aggregated_lines = _condense_line_intervals(lines, inputs.sectors, rules)
    share_counts = build_validity_intervals(
        forms, COMPANY_YEAR, FORM_PRECEDENCE
    ).select(*COMPANY_YEAR, *SHARE_COUNTS, *_VALIDITY_COLUMNS)
    accounts = pivot_accounts(
        aggregated_lines,
        inputs.sectors,
        rules,
        share_counts,
        _RUN_KEY,
        lambda df: _explode_run_dates(df, dates),
    )
    return company_figures(accounts, rules, SNAPSHOT_INPUTS, keep=_RUN_KEY)


def _aggregate_yearly_quotes(bars: DataFrame, dates: list[date]) -> DataFrame:
    """Select the latest bar per ticker, year and ``known_on`` run, and repeat it for that run and all later runs."""
    available_bars = _with_known_on(clean_bars(bars), "fetched_at", dates)
    latest_bars = available_bars.groupBy(
        "ticker", *to_named_columns(year="year(trade_date)"), "known_on"
    ).agg(*to_named_columns(bar=LATEST_BAR))
    # Partition by ticker so the reports' partial aggregations combine the exploded rows before shuffling them.
    partitioned_bars = latest_bars.repartition(
        get_shuffle_partitions(bars.sparkSession), "ticker"
    )
    return _explode_run_dates(
        partitioned_bars.select("ticker", "year", "known_on", "bar.*"),
        dates,
        until="NULL",
    )


def _diff_quality_flags(quality: DataFrame, dates: list[date]) -> DataFrame:
    ticker_window = "OVER (PARTITION BY ticker ORDER BY run_date)"
    flags_df = quality.selectExpr(
        "*",
        "array_remove(split(flags, ','), '') AS now",
        f"array_position({array_literal(dates)}, run_date) AS run",
    )
    with_previous_df = flags_df.selectExpr(
        "*",
        f"IF(lag(run) {ticker_window} = run - 1, lag(now) {ticker_window}, array()) AS before",
    )
    return with_previous_df.selectExpr(
        *REPORT_KEY,
        "severity",
        "flags",
        "array_except(now, before) AS raised",
        "array_except(before, now) AS cleared",
    )
