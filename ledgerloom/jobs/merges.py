"""Upserts of late-arriving data into stored tables. Merges are idempotent and safe to interrupt."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from ledgerloom.algorithms.winners import best_per_key, sample_unless
from ledgerloom.functions.sql import literal, to_named_columns
from ledgerloom.operators.filings import (
    LINE_KEY,
    LINE_PRECEDENCE,
    select_candidate_lines,
)
from ledgerloom.operators.quotes import (
    BAR_PRECEDENCE,
    QUOTE_KEY,
    QUOTE_NUMERIC_COLUMNS,
    clean_bars,
)
from ledgerloom.session import materialise, run_concurrently, written
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources.store import VersionedTable


def upsert_best_records(
    store: VersionedTable, candidates: DataFrame, key: Sequence[str], order_by: str
) -> DataFrame:
    """Upsert the top-ranked record per key into the store, and return the deduplicated batch.

    Only keys that are in both the batch and the store are re-ranked, and only changed records are written.
    """
    incoming = materialise(best_per_key(candidates, key, order_by))
    store.keep_best(incoming, key, order_by)
    return incoming


def upsert_filings(
    store: VersionedTable, lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert raw statement lines. A later line with lower precedence does not overwrite the stored one."""
    return upsert_best_records(
        store, select_candidate_lines(lines, settings), LINE_KEY, LINE_PRECEDENCE
    )


def upsert_quotes(store: VersionedTable, bars: DataFrame) -> DataFrame:
    """Upsert raw price bars. A refetched bar without a close price does not overwrite the stored one."""
    return upsert_best_records(store, clean_bars(bars), QUOTE_KEY, BAR_PRECEDENCE)


def load_in_batches(
    store: VersionedTable,
    candidates: DataFrame,
    key: Sequence[str],
    order_by: str,
    cutoff: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Initialise a store with the candidates whose ``arrival`` is before ``cutoff``, then upsert the rest by year.

    Returns the initial and the final table. Late rows are staged once, so that no batch rescans
    the full input. The same scan samples the early rows to size the tasks of the initial load.
    """
    early_rows = candidates.filter(f"arrival < {literal(cutoff)}").drop("arrival")
    is_late = f"arrival >= {literal(cutoff)}"
    batched = sample_unless(candidates, is_late).selectExpr(
        "*", f"IF({is_late}, year(arrival), NULL) AS _batch"
    )
    staged = written(batched.drop("arrival"), "late")
    _, years = run_concurrently(
        store.spark,
        lambda: store.replace_with_best(
            early_rows, key, order_by, sample=staged.filter("_batch IS NULL")
        ),
        lambda: staged.select("_batch")
        .filter("_batch IS NOT NULL")
        .distinct()
        .collect(),
    )
    before = store.read()
    for (year,) in sorted(years):
        upsert_best_records(
            store, staged.filter(f"_batch = {year}").drop("_batch"), key, order_by
        )
    return before, store.read()


def diff_filings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the lines that are new in ``after``, or whose amount, version or scope changed."""
    # Force a sort-merge join: stored lines compress so well that Spark would try to broadcast millions of them.
    old = before.selectExpr(*LINE_KEY, "struct(amount, version, scope) AS old").hint(
        "merge"
    )
    changed = after.join(old, list(LINE_KEY), "left").filter(
        "NOT old <=> struct(amount, version, scope)"
    )
    return changed.selectExpr(
        *LINE_KEY,
        "IF(old IS NULL, 'INSERT', 'UPDATE') AS change_type",
        "old.amount AS old_amount",
        "amount",
        "version",
        "scope",
    )


def summarise_quote_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the inserted, updated and unchanged day counts and the latest quote for each ticker in ``after``."""
    values_expr = f"struct({', '.join(QUOTE_NUMERIC_COLUMNS)})"
    joined = after.join(
        before.selectExpr(*QUOTE_KEY, f"{values_expr} AS old"), list(QUOTE_KEY), "left"
    )
    return joined.groupBy("ticker").agg(
        *to_named_columns(
            inserted="count_if(old IS NULL)",
            updated=f"count_if(old != {values_expr})",
            unchanged=f"count_if(old = {values_expr})",
            last_date="max(trade_date)",
            last_close="max_by(close_price, trade_date)",
        )
    )
