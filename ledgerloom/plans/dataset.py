"""Access to the input tables in a data directory and the DataFrames commonly derived from them."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.algorithms.joins import estimate_size_bytes, prefilter_by_keys
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.operators import (
    accounts,
    companies,
    filings,
    indicators,
    panel,
    quality,
    quotes,
    shares,
    valuation,
)
from ledgerloom.rules import Chart, Rules
from ledgerloom.session import (
    materialise,
    run_concurrently,
    tune_task_sizes,
    apply_performance_defaults,
    new_work_dir,
)
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources.tables import has_table, load_chart, read_table, stream_table


class Dataset:
    """Lazy DataFrames over a data directory. Each table is opened only when a requested result needs it."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = apply_performance_defaults(spark)
        self.data_dir = data_dir
        self.settings = settings
        self._is_reduced = False

    def table(self, name: str) -> DataFrame:
        """Read a raw input table and tune the session's task sizes to its estimated size."""
        df = read_table(self.spark, self.data_dir, name)
        tune_task_sizes(self.spark, estimate_size_bytes(df))
        return df

    def optional_table(self, name: str) -> DataFrame | None:
        """Read a raw input table, or return ``None`` if it does not exist."""
        return self.table(name) if has_table(self.spark, self.data_dir, name) else None

    def stream(self, name: str) -> DataFrame:
        """Read a raw input table as a stream."""
        return stream_table(self.spark, self.data_dir, name)

    def warehouse(self, output_dir: str | None) -> Warehouse:
        """Return the warehouse in ``output_dir``, defaulting to a new one in the session's shared directory."""
        return Warehouse(
            self.spark,
            output_dir or new_work_dir(self.spark, "warehouse"),
            self.settings.store_buckets,
        )

    @cached_property
    def _cleaned(self) -> Warehouse | None:
        return (
            Warehouse(self.spark, self.settings.cleaned_dir)
            if self.settings.cleaned_dir
            else None
        )

    @cached_property
    def chart(self) -> Chart:
        """The chart of accounts from the data directory."""
        return load_chart(self.table("account_chart"))

    def charted(self, rules: Rules) -> Rules:
        """Return ``rules`` with the dataset's chart of accounts, unless they already define one."""
        return replace(rules, chart=self.chart) if rules.chart is None else rules

    @property
    def rules(self) -> Rules:
        """The configured rules with the chart of accounts resolved."""
        return self.charted(self.settings.rules)

    @property
    def charted_settings(self) -> Settings:
        """The settings with the resolved ``rules``."""
        return replace(self.settings, rules=self.rules)

    @cached_property
    def candidates(self) -> DataFrame:
        """The parsed statement lines before deduplication."""
        return filings.select_candidate_lines(self.table("filing_lines"), self.settings)

    @cached_property
    def filings(self) -> DataFrame:
        """The deduplicated filing lines, one per company, year and account code."""
        if self._cleaned:
            return self._cleaned.filings.read(self.settings.years).select(
                *filings.FILING_COLUMNS
            )
        return filings.clean_filings(self.table("filing_lines"), self.settings)

    @cached_property
    def account_filings(self) -> DataFrame:
        """A superset of the filing lines that map to an account, prefiltered before deduplication when cheap."""
        if self._cleaned:
            return self.filings
        return filings.clean_filings(
            self.table("filing_lines"), self.settings, self._nameable
        )

    @cached_property
    def listed_filings(self) -> DataFrame:
        """The ``account_filings`` of at least the listed companies. Others may be dropped before deduplication."""
        if self._cleaned:
            return self.filings
        listed_candidates = prefilter_by_keys(
            self.candidates, self.table("listings").select("company_id")
        )
        return filings.winning_lines(
            self._nameable(listed_candidates), source=self.table("filing_lines")
        )

    def _nameable(self, candidates: DataFrame) -> DataFrame:
        return accounts.filter_mappable_lines(candidates, self.sectors, self.rules)

    @cached_property
    def shares(self) -> DataFrame:
        """The share counts per company and year."""
        if self._cleaned:
            return self._cleaned.shares.read(self.settings.years)
        return shares.share_counts(
            self.table("share_forms"), self.settings, is_scan=True
        )

    @cached_property
    def sectors(self) -> DataFrame:
        """The sector and category per registered company."""
        return companies.company_sectors(
            self.table("company_registry"), self.settings.rules
        )

    @cached_property
    def tickers(self) -> DataFrame:
        """The ticker universe."""
        return companies.listed_tickers(self.table("listings"))

    @cached_property
    def bars(self) -> DataFrame:
        """The valid bars before refetches are deduplicated, which is sufficient for checking quote coverage."""
        return (
            self._cleaned.quotes.read()
            if self._cleaned
            else quotes.clean_bars(self.table("daily_quotes"))
        )

    @cached_property
    def quotes(self) -> DataFrame:
        """The deduplicated quotes, one per ticker and trade date."""
        if self._cleaned:
            return self.bars.select(*quotes.QUOTE_COLUMNS)
        return quotes.clean_quotes(self.table("daily_quotes"))

    @cached_property
    def quote_years(self) -> DataFrame:
        """The aggregated prices per ticker and year."""
        return quotes.quote_years(self.quotes)

    @cached_property
    def quoted_years(self) -> DataFrame:
        """The years in which each ticker has a quote."""
        return self.bars.selectExpr("ticker", "year(trade_date) AS year").distinct()

    @cached_property
    def closes(self) -> DataFrame:
        """Each ticker's latest close."""
        return quotes.get_latest_closes_from_bars(self.bars)

    @cached_property
    def labelled(self) -> DataFrame:
        """The filing lines labelled with their mapped accounts."""
        return accounts.label_lines(self.filings, self.sectors, self.rules)

    @cached_property
    def accounts(self) -> DataFrame:
        """The wide-format accounts per company and year, for queries that do not need share counts."""
        return accounts.company_accounts(self.account_filings, self.sectors, self.rules)

    @cached_property
    def accounts_with_shares(self) -> DataFrame:
        """The wide-format accounts with their share counts."""
        return accounts.company_accounts(
            self.account_filings, self.sectors, self.rules, self.shares
        )

    def reduce_once(self) -> None:
        """Materialise the yearly aggregates of filings and quotes to avoid scanning the inputs repeatedly."""
        company_years, ticker_years = run_concurrently(
            self.spark,
            lambda: materialise(self.accounts_with_shares),
            lambda: materialise(self.quote_years),
        )
        self.accounts = self.accounts_with_shares = company_years
        self.quoted_years = self.quote_years = ticker_years
        self.closes = quotes.get_latest_closes(ticker_years)
        self._is_reduced = True

    def indicators(self, *names: str) -> DataFrame:
        """Compute the named indicators per company and year, without rounding."""
        accounts_df = (
            self.accounts
            if indicators.SHARE_DEPENDENT_INDICATORS.isdisjoint(names)
            else self.accounts_with_shares
        )
        return indicators.select_indicators(accounts_df, names, self.rules)

    def family(self, name: str) -> DataFrame:
        """Compute all indicators in the named family."""
        return self.indicators(*indicators.get_formulas_by_family(self.rules)[name])

    def company_figures(self, figures: Sequence[str]) -> DataFrame:
        """Compute the published figures per company and year, for at least the listed companies."""
        if self._is_reduced:
            return panel.company_figures(self.accounts_with_shares, self.rules, figures)
        share_counts = (
            None
            if indicators.SHARE_DEPENDENT_INDICATORS.isdisjoint(figures)
            else self.shares
        )
        accounts_df = accounts.company_accounts(
            self.listed_filings, self.sectors, self.rules, share_counts
        )
        return panel.company_figures(accounts_df, self.rules, figures)

    def panel(self, figures: Sequence[str] = panel.PANEL_FIGURES) -> DataFrame:
        """Build the fundamentals panel, optionally restricted to a subset of its figures."""
        return panel.expand_to_tickers(self.company_figures(figures), self.tickers)

    def valued_panel(self, figures: Sequence[str]) -> DataFrame:
        """Build the panel with prices and valuation multiples, including at least the given figures."""
        required_figures = list(dict.fromkeys([*figures, *valuation.VALUATION_INPUTS]))
        return valuation.valued_panel(
            self.company_figures(required_figures), self.tickers, self.quote_years
        )

    def snapshot(self) -> DataFrame:
        """Build the current valuation snapshot."""
        figures = self.company_figures(valuation.SNAPSHOT_INPUTS)
        return valuation.current_snapshot(
            figures, self.tickers, self.closes, self.settings.as_of
        )

    def history_stats(self) -> DataFrame:
        """Compute each ticker's filing and quote history statistics."""
        return quality.history_stats(self.panel([]), self.quoted_years)

    def quality_report(self) -> DataFrame:
        """Build the per-ticker data quality report."""
        return quality.quality_report(self.history_stats(), self.settings)
