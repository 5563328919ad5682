"""Table compaction, which removes rows superseded by merges and streaming writes."""

import logging

from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import union_by_name
from ledgerloom.functions.sql import to_named_columns
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.session import materialise

log = logging.getLogger(__name__)

# Projections that map the two large tables to a common schema for the summary.
_SUMMARY_EXPRS = {
    "filings": ("year", "company_id AS entity", "amount AS size"),
    "quotes": ("year(trade_date) AS year", "ticker AS entity", "close_price AS size"),
}


def compact_warehouse(warehouse: Warehouse) -> list[str]:
    """Compact every stored table. Tables without pending changes are not rewritten.

    Superseded folders written through this ``warehouse`` instance are deleted. Those from other runs
    may still be in use by other readers, so they are returned for the owner's retention job.
    """
    tables = warehouse.stored_tables().values()
    for table in tables:
        table.compact()
    superseded_folders = [
        folder for table in tables for folder in table.superseded_folders()
    ]
    if superseded_folders:
        log.warning(
            "%d superseded folders of earlier runs can be removed, such as %s",
            len(superseded_folders),
            superseded_folders[0],
        )
    return superseded_folders


def compact_and_summarise(warehouse: Warehouse) -> DataFrame:
    """Run ``compact_warehouse`` and summarise the retained and removed rows per year for filings and quotes."""
    tables = {
        name: table
        for name, table in warehouse.stored_tables().items()
        if name in _SUMMARY_EXPRS
    }
    if not tables:
        raise FileNotFoundError(
            f"neither filings nor quotes are stored under {warehouse.root}"
        )

    def aggregate_by_year(
        dfs_by_store: dict[str, DataFrame], **agg_exprs: str
    ) -> DataFrame:
        projected_dfs = (
            df.selectExpr(f"'{name}' AS store", *_SUMMARY_EXPRS[name])
            for name, df in dfs_by_store.items()
        )
        return (
            union_by_name(*projected_dfs)
            .groupBy("store", "year")
            .agg(*to_named_columns(**agg_exprs))
        )

    def read_uncompacted_years() -> dict[str, DataFrame]:
        return {
            name: table.held_rows(table.uncompacted_years())
            for name, table in tables.items()
        }

    counts_before = materialise(
        aggregate_by_year(read_uncompacted_years(), held_before="count(*)")
    )
    compact_warehouse(warehouse)
    counts_after = aggregate_by_year(read_uncompacted_years(), held_after="count(*)")
    current_stats = aggregate_by_year(
        {name: table.read() for name, table in tables.items()},
        current_rows="count(*)",
        entities="count(DISTINCT entity)",
        total_size="coalesce(sum(abs(size)), 0D)",
    )
    joined_df = current_stats.join(counts_after, ["store", "year"], "left").join(
        counts_before, ["store", "year"], "left"
    )
    # A compacted year contains only current rows, so it needs no separate physical row count.
    summary_df = joined_df.filter("year IS NOT NULL").selectExpr(
        "*", "coalesce(held_after, current_rows) AS held_rows"
    )
    removed_rows_expr = (
        "greatest(coalesce(held_before, held_rows) - held_rows, 0L) AS removed_rows"
    )
    return summary_df.selectExpr(
        "store", "year", "held_rows", "entities", "total_size", removed_rows_expr
    )
