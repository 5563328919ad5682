"""Incremental updates of the stored panel when statements are refiled.

The unrounded accounts are stored alongside the panel. An update reconciles only the company-years that
received new lines, and reads the prior years needed for lagged values from those stored accounts.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import matching
from ledgerloom.functions.sql import array_literal, to_named_columns
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.operators.accounts import (
    COMPANY_YEAR,
    company_accounts,
    filter_mappable_lines,
)
from ledgerloom.operators.filings import select_candidate_lines, winning_lines
from ledgerloom.operators.panel import (
    expand_to_tickers,
    company_figures,
    fundamentals_panel,
)
from ledgerloom.session import materialise, run_concurrently
from ledgerloom.settings import Settings


@dataclass(frozen=True)
class StoredPanel:
    """Builds and updates a warehouse's panel, assuming that share counts, sectors and tickers do not change."""

    warehouse: Warehouse
    shares: DataFrame
    sectors: DataFrame
    tickers: DataFrame
    settings: Settings

    def build(self, lines: DataFrame) -> None:
        """Rebuild the stored panel in full from the raw ``lines``."""
        accounts = self._accounts(select_candidate_lines(lines, self.settings), lines)
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.panel.replace(
                fundamentals_panel(accounts, self.tickers, self.settings.rules)
            ),
            lambda: self.warehouse.accounts.replace(accounts),
        )

    def update(self, lines: DataFrame, late_lines: DataFrame) -> DataFrame:
        """Incrementally update the panel from all raw ``lines``, of which ``late_lines`` are the new ones.

        Returns each affected company with ``from_year``, the first year whose row was recomputed.
        """
        key = list(COMPANY_YEAR)
        changed_keys = materialise(
            select_candidate_lines(late_lines, self.settings).select(*key).distinct()
        )
        companies = changed_keys.groupBy("company_id").agg(
            *to_named_columns(from_year="min(year)")
        )
        min_year, max_year = changed_keys.selectExpr("min(year)", "max(year)").first()
        if min_year is None:
            return companies
        # Narrow the year range so that the scan can prune the files of all other years.
        candidates = select_candidate_lines(
            lines, replace(self.settings, start_year=min_year, end_year=max_year + 1)
        )
        recomputed = self._accounts(matching(candidates, changed_keys, key))
        company_years = companies.selectExpr(
            "*", f"explode({array_literal(self.settings.years)}) AS year"
        )
        affected_keys = company_years.filter("year >= from_year").select(*key)
        unchanged = self.warehouse.accounts.read_matching(
            company_years.select(*key)
        ).join(changed_keys, key, "anti")
        # Filter to the affected years at company grain, before fanning out to one row per ticker.
        figures = company_figures(
            unchanged.unionByName(recomputed), self.settings.rules
        ).join(affected_keys, key, "semi")
        panel_rows = expand_to_tickers(figures, self.tickers)
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.panel.upsert(
                panel_rows, [*key, "ticker"], replacing=affected_keys
            ),
            lambda: self.warehouse.accounts.upsert(
                recomputed, key, replacing=changed_keys
            ),
        )
        return companies

    def _accounts(
        self, candidates: DataFrame, source: DataFrame | None = None
    ) -> DataFrame:
        filings = winning_lines(
            filter_mappable_lines(candidates, self.sectors, self.settings.rules),
            source=source,
        )
        return materialise(
            company_accounts(filings, self.sectors, self.settings.rules, self.shares)
        )
