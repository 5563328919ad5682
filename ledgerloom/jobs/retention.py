"""Data retention, which stops a warehouse from growing with every run.

Runs do not rewrite unchanged year partitions or reports, so only real changes leave stale files behind.
Retention expires those files. It deletes only what this process wrote through its ``Warehouse``;
folders written by other processes are reported, with their sizes, for the owner's clean-up job.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerloom.algorithms.joins import union_by_name
from ledgerloom.functions.sql import to_named_columns
from ledgerloom.jobs import refresh
from ledgerloom.jobs.compaction import compact_warehouse
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.session import resolve_hadoop_path, empty_dataframe
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources.landed import SHARES, STATEMENTS, TICKERS
from ledgerloom.sources.reports import YEAR_COLUMNS

log = logging.getLogger(__name__)

_STORAGE_SUMMARY_SCHEMA = (
    "output string, year int, held_rows bigint, loaded_rows bigint"
)


class OrphanedFolder(NamedTuple):
    """A folder written by another process that no table or retained publication references, and its size in bytes."""

    folder: str
    size: int


def retire(warehouse: Warehouse, keep_publications: int) -> list[OrphanedFolder]:
    """Expire superseded rows and all but the latest publications, and return the folders left for the owner to delete.

    Only data replaced by a completed commit is expired, so an interruption loses nothing and the next call resumes.
    """
    folders = [
        *warehouse.reports.retire(keep_publications),
        *compact_warehouse(warehouse),
    ]
    hadoop_paths = (resolve_hadoop_path(warehouse.spark, folder) for folder in folders)
    orphans = list(
        map(
            OrphanedFolder,
            folders,
            (fs.getContentSummary(path).getLength() for fs, path in hadoop_paths),
        )
    )
    log.info(
        "%d bytes in %d retired folders await removal",
        sum(orphan.size for orphan in orphans),
        len(orphans),
    )
    return orphans


def summarise_storage(warehouse: Warehouse, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the rows stored by scheduled runs, for each ``output`` and ``year`` that has current rows.

    ``held_rows`` counts the rows in all remaining data files, so after a clean-up it equals the number of
    current rows. For statements and shares, ``loaded_rows`` counts the current rows that a publication reads.
    """
    if not refresh.get_archive_row_store(warehouse, TICKERS).exists():
        return empty_dataframe(
            warehouse.spark, StructType.fromDDL(_STORAGE_SUMMARY_SCHEMA)
        )
    tagged_dfs = []

    def add_output(output: str, year_expr: str, **dfs_by_role: DataFrame) -> None:
        for role, df in dfs_by_role.items():
            tagged_dfs.append(
                df.selectExpr(
                    f"'{output}' AS output",
                    f"int({year_expr}) AS year",
                    f"'{role}' AS role",
                )
            )

    listed_companies = refresh.ListedCompanies(refresh.stored_lines(warehouse, TICKERS))
    for feed in (STATEMENTS, SHARES):
        store = refresh.get_archive_row_store(warehouse, feed)
        loaded_rows = listed_companies.read(store, settings.years)
        add_output(
            feed.dataset,
            "year",
            current=store.read(),
            held=store.held_rows(),
            loaded=loaded_rows,
        )
    if warehouse.quotes.exists():
        add_output(
            "quotes",
            "year(trade_date)",
            current=warehouse.quotes.read(),
            held=warehouse.quotes.held_rows(),
        )
    reports = warehouse.reports
    for name in reports.paths():
        add_output(
            name,
            YEAR_COLUMNS[name],
            current=reports.current_rows(name),
            held=reports.held_rows(name),
        )
    count_columns = to_named_columns(
        **{
            f"{role}_rows": f"count_if(role = '{role}')"
            for role in ("current", "held", "loaded")
        }
    )
    row_counts = (
        union_by_name(*tagged_dfs)
        .groupBy("output", "year")
        .agg(*count_columns)
        .filter("current_rows > 0")
    )
    loaded_expr = f"IF(output IN ('{STATEMENTS.dataset}', '{SHARES.dataset}'), loaded_rows, NULL) AS loaded_rows"
    return row_counts.selectExpr("output", "year", "held_rows", loaded_expr)
