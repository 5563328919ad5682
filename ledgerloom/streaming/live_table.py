"""A streaming query paired with the result table that it maintains."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerloom.jobs.merges import upsert_best_records
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.rules import require
from ledgerloom.session import materialise, empty_dataframe, short_lived_results
from ledgerloom.sources.store import VersionedTable


@dataclass(frozen=True)
class LiveTable:
    """Applies each micro-batch of ``updates`` to ``result``.

    Spark checkpoints its progress in the warehouse and may replay the last batch on restart. Every
    ``apply`` handler is idempotent, so no row is lost or duplicated.

    Attributes:
        state: Additional state tables that ``apply`` writes.
        compact_every: Number of batches between compactions, which keep reads from slowing down as changes
            accumulate. Superseded files are removed at the next compaction, giving active readers that many
            batches to finish.
    """

    warehouse: Warehouse
    name: str
    updates: DataFrame
    apply: Callable[[DataFrame], None]
    result: VersionedTable
    state: Sequence[VersionedTable] = ()
    compact_every: int = 100

    def __post_init__(self) -> None:
        require(self.compact_every > 0, "compact_every must be positive")

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the current result."""
        query = self._writer().trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.result.exists():
            # A source with no files triggers no batch, so initialise the result with an empty one.
            self.apply(empty_dataframe(self.warehouse.spark, self.updates.schema))
        return self.result.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a background query that polls for new input at the given trigger interval."""
        return self._writer().trigger(processingTime=interval).start()

    def _writer(self) -> DataStreamWriter:
        return (
            self.updates.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.warehouse.root}/progress/{self.name}")
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Adaptive query execution is disabled in a stateful stream's session. The union moves the batch
        # to the caller's session, so that joins and writes still adapt to data size and skew.
        with short_lived_results():
            self.apply(
                empty_dataframe(self.warehouse.spark, batch_df.schema).union(batch_df)
            )
        if (batch_id + 1) % self.compact_every == 0:
            for table in (*self.state, self.result):
                table.remove_superseded()
                table.fold_changes()


def make_upsert_handler(
    result: VersionedTable, key: Sequence[str]
) -> Callable[[DataFrame], None]:
    """Build an ``apply`` handler that upserts a streaming aggregate's updated row for each changed key."""
    return lambda batch_df: result.upsert(materialise(batch_df), key)


def make_recompute_handler(
    winners: VersionedTable,
    key: Sequence[str],
    precedence: str,
    result: VersionedTable,
    group: Sequence[str],
    summarise: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame], None]:
    """Build an ``apply`` handler that aggregates rows deduplicated on ``key`` by ``precedence``.

    A streaming aggregate cannot retract a superseded row, so each batch is merged into the
    ``winners`` table and the affected groups are recomputed from it.
    """

    def process_batch(batch_df: DataFrame) -> None:
        has_history = winners.exists()
        records = upsert_best_records(winners, batch_df, key, precedence)
        affected_groups = records.select(*group).distinct()
        if has_history:
            records = winners.read_matching(affected_groups)
        result.upsert(summarise(records), group, replacing=affected_groups)

    return process_batch
