"""The storage layout of the tables that the jobs read and write."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import to_named_columns
from ledgerloom.sources.commits import CommitLog
from ledgerloom.sources.reports import ReportFolder
from ledgerloom.sources.store import VersionedTable

log = logging.getLogger(__name__)


class Warehouse:
    """The stored tables, rejected rows and reports under one root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 1) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._buckets = buckets
        self._made: set[str] = set()

    def table(self, name: str, owner: str, year: str | None = "year") -> VersionedTable:
        """Return the versioned table with the given name."""
        return VersionedTable(
            self.spark, f"{self.root}/{name}", owner, self._buckets, year, self._made
        )

    def stored_tables(self) -> dict[str, VersionedTable]:
        """Return all existing tables by name, for reading and compacting in their stored layout."""
        commit_log = CommitLog(self.spark, self.root)
        commit_dirs = [
            *commit_log.folders("*/_commits"),
            *commit_log.folders("*/*/_commits"),
        ]
        names = [path.removesuffix("/_commits") for path in commit_dirs]
        tables = {
            name: self.table(name, owner="") for name in names if name != "reports"
        }
        return {name: table for name, table in tables.items() if table.exists()}

    @property
    def filings(self) -> VersionedTable:
        """The deduplicated statement lines, with the precedence columns needed for later upserts."""
        return self.table("filings", "company_id")

    @property
    def shares(self) -> VersionedTable:
        """The share counts."""
        return self.table("shares", "company_id")

    @property
    def registry(self) -> VersionedTable:
        """The company-to-sector mapping."""
        return self.table("registry", "company_id", year=None)

    @property
    def quotes(self) -> VersionedTable:
        """The deduplicated price bars, with the precedence columns needed for later upserts."""
        return self.table("quotes", "ticker", year="year(trade_date)")

    @property
    def accounts(self) -> VersionedTable:
        """The accounts in wide format, with one row per company and year."""
        return self.table("accounts", "company_id")

    @property
    def panel(self) -> VersionedTable:
        """The fundamentals panel."""
        return self.table("panel", "company_id")

    @property
    def reports(self) -> ReportFolder:
        """The published CSV reports."""
        return ReportFolder(self.spark, f"{self.root}/reports", self._made)

    def rejects(self, name: str) -> VersionedTable:
        """Return a step's quarantine table, partitioned by source file ``year``. Files without a year use year 0."""
        return self.table(f"rejects/{name}", "reason")

    def set_aside(
        self,
        name: str,
        rows: DataFrame,
        origin_column: str,
        year_fingerprints: Mapping[str, str] | None = None,
    ) -> None:
        """Quarantine rejected rows, and log the count and the smallest ``origin_column`` value for each ``reason``.

        Overwrites all earlier rejects. If ``year_fingerprints`` is given, overwrites only those years and
        records their fingerprints.
        """
        store = self.rejects(name)
        years = None if year_fingerprints is None else list(map(int, year_fingerprints))
        if year_fingerprints is None:
            store.replace(rows)
        else:
            store.replace_years(rows, years, year_fingerprints)
        reason_counts = (
            store.read(years)
            .groupBy("reason")
            .agg(*to_named_columns(cases="count(*)", example=f"min({origin_column})"))
        )
        for reason, count, example in sorted(reason_counts.collect()):
            log.warning(
                "%s: %d x %s, such as %s; all are in %s/rejects",
                name,
                count,
                reason,
                example,
                self.root,
            )

    def scores(self, model: str) -> VersionedTable:
        """Return the table of a model's evaluation scores on held-out data from its latest run."""
        return self.table(f"scores/{model}", "model", year=None)
