"""Helpers for running NumPy code in Spark tasks on size-bounded batch slices."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.arrays import sizes_to_offsets, iter_bounded_slices
from ledgerloom.session import (
    get_checkpoint_dir,
    resolve_hadoop_path,
    materialise,
    new_work_dir,
)

Batches = Iterator[pa.RecordBatch]

TASK_BYTES = 128 << 20
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 128

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = f"{_PACKAGE.name}-tasks.zip"
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors through the shared directory, once per application."""
    loaded_from_archive = not _PACKAGE.is_dir()
    with _SHIP_LOCK:
        if not loaded_from_archive and not any(
            name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            spark.sparkContext.addPyFile(_write_archive(spark))


def _write_archive(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
            )
    archive_uri = f"{new_work_dir(spark, 'code')}/{_ARCHIVE}"
    filesystem, path = resolve_hadoop_path(spark, archive_uri)
    stream = filesystem.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    return archive_uri


def materialize_and_coalesce(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and coalesce partitions that were sized for its source texts, without a shuffle.

    Targets one partition per ``TASK_BYTES`` of output, and at least one per core.
    """
    materialized = materialise(df)
    filesystem, path = resolve_hadoop_path(
        df.sparkSession, get_checkpoint_dir(materialized)
    )
    partitions_by_size = -(
        -filesystem.getContentSummary(path).getLength() // TASK_BYTES
    )
    return materialized.coalesce(
        max(partitions_by_size, df.sparkSession.sparkContext.defaultParallelism)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which the user is expected to tune for the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_batches(
    df: DataFrame, partition_fn: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with this package available on the executors, releasing memory after each task."""
    ship_package(df.sparkSession)

    def run_with_cleanup(batches: Batches) -> Batches:
        yield from partition_fn(batches)
        release_memory()

    return df.mapInArrow(run_with_cleanup, schema)


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to each slice of ``df`` produced by ``iter_text_slices``."""
    return map_batches(
        df,
        lambda batches: (
            batch_fn(chunk) for chunk in iter_text_slices(batches, max_bytes)
        ),
        schema,
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Batches:
    """Yield row slices with at most ``max_bytes`` in the non-null ``column``. An oversized row gets its own slice."""
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + ROW_BYTES
        )
        yield from (
            batch[row_slice] for row_slice in iter_bounded_slices(offsets, max_bytes)
        )
