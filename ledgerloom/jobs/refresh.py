"""Incremental refresh of each delivered file's cleaned rows as new copies of the file land.

A ledger holds one row per processed copy. Rows are committed before the ledger, so an
interrupted refresh can simply be rerun.

However many copies of a path have landed since the last run, they are pruned in three steps: the file listing
determines which to open, a shuffle-free scan finds which of those are valid, and only the retained copy is cleaned.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.algorithms.joins import (
    key_size_bytes,
    matching,
    sieved,
    skew_join,
    union_by_name,
)
from ledgerloom.algorithms.winners import best_per_key
from ledgerloom.functions.sql import literal, to_named_columns, is_in
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.operators.accounts import COMPANY_YEAR
from ledgerloom.operators.filings import (
    FILING_COLUMNS,
    LINE_KEY,
    select_candidate_lines,
    winning_lines,
)
from ledgerloom.operators.shares import (
    SHARE_COUNTS,
    select_candidate_forms,
    deduplicate_forms,
)
from ledgerloom.session import materialise, short_lived_results, run_concurrently
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources import landed
from ledgerloom.sources.deliveries import select_copies
from ledgerloom.sources.landed import (
    ARCHIVE_YEAR_EXPR,
    SHARES,
    STATEMENTS,
    Feed,
    Unpacked,
)
from ledgerloom.sources.store import VersionedTable

OUTCOMES = ("loaded", "skipped", "failed")


def get_archive_row_store(warehouse: Warehouse, feed: Feed) -> VersionedTable:
    """Return the table of deduplicated rows per ``file_path``, with the columns needed to rank them across paths."""
    return warehouse.table(f"archives/{feed.dataset}", "file_path")


def get_archive_ledger(warehouse: Warehouse, feed: Feed) -> VersionedTable:
    """Return the ledger of processed copies, with their timestamps, ``outcome`` and, if stored, ``cleaned_rows``."""
    return warehouse.table(f"archives/{feed.dataset}_ledger", "file_path", year=None)


class FeedRefresh:
    """Pending changes from one feed's new copies. They are read eagerly, but nothing is stored until ``apply``.

    A copy of an archive is due for loading if nothing is stored for its path, or if its source was modified after
    the stored copy landed. A copy of the registry or ticker map is always due. A due copy without usable rows leaves
    the stored rows in place; for a valid copy, only changed rows are written. With ``force``, every copy is
    reread and treated as due.
    """

    def __init__(
        self,
        files: DataFrame,
        warehouse: Warehouse,
        feed: Feed,
        settings: Settings,
        force: bool,
    ) -> None:
        self._rows = get_archive_row_store(warehouse, feed)
        self._ledger = get_archive_ledger(warehouse, feed)
        self._outcomes: DataFrame | None = None
        copies = _select_feed_copies(files, feed, settings)
        new = copies.select(
            "dataset", "file_path", "year", "file_id", "modified_at", "landed_at"
        )
        if self._ledger.exists() and not force:
            processed = self._ledger.read()
            stored = _current(processed).selectExpr(
                "file_path", "landed_at AS stored_at"
            )
            new = materialise(
                skew_join(
                    new.join(processed, "file_id", "anti"),
                    stored,
                    ["file_path"],
                    "left",
                )
            )
            if new.isEmpty():
                return
        else:
            new = new.selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS stored_at")
        candidates, outcomes = _read_due_copies(
            new, partial(_read_candidate_rows, copies, feed, settings), force
        )
        cleaned, self._key = _cleaned(
            select_copies(candidates, _current(outcomes)), feed
        )
        self._cleaned = materialise(cleaned)
        row_counts = self._cleaned.groupBy("file_id").agg(
            *to_named_columns(cleaned_rows="count(*)")
        )
        self._outcomes = materialise(
            outcomes.join(row_counts, "file_id", "left").drop("stored_at", "sound")
        )

    def leaves_rows(self) -> bool:
        """Return whether any path will have rows once the refresh is applied."""
        ledgers = [
            self._outcomes,
            self._ledger.read() if self._ledger.exists() else None,
        ]
        return any(
            ledger is not None and not ledger.filter("outcome = 'loaded'").isEmpty()
            for ledger in ledgers
        )

    def apply(self) -> DataFrame:
        """Upsert the rows of each path's newly loaded copy, then record the outcomes. Returns the full ledger."""
        if self._outcomes is not None:
            current = _current(self._outcomes)
            rows = skew_join(
                self._cleaned, current.select("file_id", "file_path"), ["file_id"]
            ).drop("file_id")
            self._rows.upsert(
                rows,
                ["file_path", *self._key],
                replacing=current.select("file_path", "year"),
            )
            self._ledger.upsert(self._outcomes, ["file_path", "file_id"])
        return self._ledger.read()


@short_lived_results()
def refresh_archives(
    files: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    force: bool = False,
) -> DataFrame:
    """Refresh the statement and share archives, and return the load status of every path."""
    ledgers = run_concurrently(
        warehouse.spark,
        lambda: FeedRefresh(files, warehouse, STATEMENTS, settings, force).apply(),
        lambda: FeedRefresh(files, warehouse, SHARES, settings, force).apply(),
    )
    latest_loaded_expr = (
        "max(IF(outcome = 'loaded', struct(landed_at, file_id, cleaned_rows), NULL))"
    )
    by_path = union_by_name(*ledgers).groupBy("dataset", "file_path", "year")
    return by_path.agg(
        *to_named_columns(
            stored_file_id=f"{latest_loaded_expr}.file_id",
            stored_rows=f"coalesce({latest_loaded_expr}.cleaned_rows, 0)",
            **{outcome: f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES},
        )
    )


class ListedCompanies:
    """The companies in a ticker map. The key size is measured once, so that a small set can be broadcast."""

    def __init__(self, listings: DataFrame) -> None:
        self._companies = listings.select("company_id")
        (self._size,) = self._companies.select(key_size_bytes(["company_id"])).first()

    def read(self, store: VersionedTable, years: Iterable[int]) -> DataFrame:
        """Read the listed companies' rows for ``years``, each once. Other companies are filtered out at the scan."""
        return matching(store.read(years), self._companies, ["company_id"], self._size)


def read_stored_filings(
    warehouse: Warehouse, years: Iterable[int], listed_companies: ListedCompanies
) -> DataFrame:
    """Read the listed companies' cleaned filings, deduplicated across all stored copies.

    Each path was deduplicated when it was stored, so only company-years that appear in several paths are
    re-ranked, along with the filter's few false positives. All other lines pass through without a sort or a shuffle.
    """
    lines = listed_companies.read(get_archive_row_store(warehouse, STATEMENTS), years)
    key_hash = f"xxhash64({', '.join(COMPANY_YEAR)})"
    path_counts = (
        lines.select(*COMPANY_YEAR, "file_path")
        .distinct()
        .groupBy(*COMPANY_YEAR)
        .count()
    )
    overlapping_keys = materialise(path_counts.filter("count > 1"))
    unique_lines = sieved(lines, overlapping_keys, key_hash, how="anti")
    return union_by_name(
        unique_lines, winning_lines(sieved(lines, overlapping_keys, key_hash))
    ).select(*FILING_COLUMNS)


def read_stored_share_counts(
    warehouse: Warehouse, years: Iterable[int], listed_companies: ListedCompanies
) -> DataFrame:
    """Read the listed companies' share counts, deduplicated across all stored copies."""
    return deduplicate_forms(
        listed_companies.read(get_archive_row_store(warehouse, SHARES), years)
    ).select(*COMPANY_YEAR, *SHARE_COUNTS)


def stored_lines(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read the raw lines of all stored copies of the registry or the ticker map."""
    return get_archive_row_store(warehouse, feed).read().select("line.*")


def quarantine_failed_copies(warehouse: Warehouse) -> None:
    """Quarantine every copy that has ever failed, noting its fallback copy. Call this after all feeds are refreshed."""
    copies = union_by_name(
        *(get_archive_ledger(warehouse, feed).read() for feed in landed.FEEDS)
    )
    current = _current(copies).selectExpr(
        "dataset", "file_path", "file_id AS kept_file_id", "landed_at AS kept_landed_at"
    )
    failed = skew_join(
        copies.filter("outcome = 'failed'"), current, ["dataset", "file_path"], "left"
    )
    reason_expr = "IF(kept_file_id IS NULL, 'FAILED_WITHOUT_FALLBACK', 'FAILED_OTHER_COPY_KEPT') AS reason"
    rejects = failed.selectExpr(
        *current.columns, "file_id", "landed_at", "year", reason_expr
    )
    warehouse.set_aside("failed_copies", rejects, "file_path")


def _select_feed_copies(files: DataFrame, feed: Feed, settings: Settings) -> DataFrame:
    """Select a feed's copies and add their ``year``. A plain CSV file gets year 0 and always counts as modified."""
    timestamp_columns = {
        name: F.col(name).cast("timestamp_ntz") for name in ("modified_at", "landed_at")
    }
    copies = landed.get_feed_copies(files, feed).withColumns(timestamp_columns)
    if feed.packaging.archive is None:
        return copies.selectExpr(
            "* EXCEPT (modified_at)",
            f"{literal(datetime.max)} AS modified_at",
            "0 AS year",
        )
    return copies.selectExpr("*", f"{ARCHIVE_YEAR_EXPR} AS year").filter(
        is_in("year", settings.years)
    )


def _read_due_copies(
    new: DataFrame, read_rows: Callable[[DataFrame], DataFrame], force: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the usable rows of the copies that had to be opened, and every new copy with its ``outcome``.

    Whether a copy is due depends on whether the earlier ones are valid, so the first pass reads those that are due
    assuming all are valid. Only if one of them fails does a second pass read the later copies that may replace it.
    """
    planned = materialise(
        _with_outcomes(new.selectExpr("*", "true AS sound"), force)
    ).drop("sound")
    candidates = read_rows(planned.filter("outcome = 'loaded'"))
    validated = materialise(
        planned.join(_flag_valid_copies(candidates), "file_id", "left")
    )
    failed = validated.filter("outcome = 'loaded' AND sound IS NULL")
    if failed.isEmpty():
        return candidates, validated
    fallback_copies = _find_fallback_copies(
        validated.filter("outcome = 'skipped'"), failed
    )
    if not fallback_copies.isEmpty():
        fallback_rows = read_rows(fallback_copies)
        valid_copies = union_by_name(
            validated.filter("sound").select("file_id", "sound"),
            _flag_valid_copies(fallback_rows),
        )
        candidates = union_by_name(candidates, fallback_rows)
        validated = planned.join(valid_copies, "file_id", "left")
    return candidates, materialise(_with_outcomes(validated.drop("outcome"), force))


def _flag_valid_copies(candidates: DataFrame) -> DataFrame:
    return (
        candidates.select("file_id").distinct().selectExpr("file_id", "true AS sound")
    )


def _find_fallback_copies(skipped: DataFrame, failed: DataFrame) -> DataFrame:
    """Return the skipped copies that follow a path's first failure and are due relative to the copy stored before it."""
    first_failures = failed.groupBy("file_path").agg(
        *to_named_columns(failure="min(struct(landed_at, file_id, stored_at))")
    )
    later_copies = skew_join(skipped, first_failures, ["file_path"]).filter(
        "struct(landed_at, file_id, stored_at) > failure"
    )
    return later_copies.filter(
        "failure.stored_at IS NULL OR modified_at > failure.stored_at"
    )


def _read_candidate_rows(
    copies: DataFrame, feed: Feed, settings: Settings, chosen: DataFrame
) -> DataFrame:
    """Read the usable rows of the ``chosen`` copies, each with its ``file_id``. A copy is valid if it has any."""
    effective_feed = (
        landed.build_statements_feed(settings.doc_types) if feed is STATEMENTS else feed
    )
    lines = Unpacked(copies, effective_feed, chosen).lines()
    copy_key = ["file_id"]
    if feed is STATEMENTS:
        return select_candidate_lines(lines, settings, keep=copy_key)
    if feed is SHARES:
        return select_candidate_forms(lines, settings, keep=copy_key)
    return lines.selectExpr(
        *copy_key, f"struct({', '.join(feed.columns.values())}) AS line", "0 AS year"
    )


def _cleaned(candidates: DataFrame, feed: Feed) -> tuple[DataFrame, Sequence[str]]:
    """Deduplicate each copy independently, and return the rows and their unique key within a copy."""
    if feed is STATEMENTS:
        return winning_lines(candidates, ["file_id"]), LINE_KEY
    if feed is SHARES:
        return deduplicate_forms(candidates, ["file_id"]), COMPANY_YEAR
    return candidates.distinct(), ["line"]


def _current(ledger: DataFrame) -> DataFrame:
    return best_per_key(
        ledger.filter("outcome = 'loaded'"),
        ["dataset", "file_path"],
        "landed_at DESC, file_id DESC",
    )


def _with_outcomes(copies: DataFrame, force: bool) -> DataFrame:
    """Add each copy's ``outcome``, and set its ``stored_at`` to the landing time of the previously loaded copy.

    Both depend on which earlier copy was loaded, which a window function cannot express. The sorted listing
    is therefore streamed through Python with a single timestamp as state.
    """

    def is_due(copy: dict, stored_at: datetime | None) -> bool:
        if force or stored_at is None:
            return True
        return (
            copy["modified_at"] is not None
            and copy["modified_at"] > stored_at
            and copy["landed_at"] >= stored_at
        )

    def assign_outcomes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = stored_at = None
        for batch in batches:
            outcomes, stored_at_values = [], []
            for copy in batch.to_pylist():
                if copy["file_path"] != path:
                    path = copy["file_path"]
                    stored_at = copy["stored_at"]
                stored_at_values.append(stored_at)
                if not is_due(copy, stored_at):
                    outcomes.append("skipped")
                elif copy["sound"]:
                    outcomes.append("loaded")
                    stored_at = copy["landed_at"]
                else:
                    outcomes.append("failed")
            field_index = batch.schema.get_field_index("stored_at")
            timestamps = pa.array(stored_at_values, batch["stored_at"].type)
            yield batch.set_column(field_index, "stored_at", timestamps).append_column(
                "outcome", pa.array(outcomes, pa.string())
            )

    sorted_copies = copies.repartition("file_path").sortWithinPartitions(
        "file_path", "landed_at", "file_id"
    )
    return sorted_copies.mapInArrow(
        assign_outcomes, f"{copies.schema.toDDL()}, outcome string"
    )
