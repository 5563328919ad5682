"""Spark session defaults, the shared work directory, and checkpointing to tolerate executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.rules import require

# These settings affect performance only, never results.
PERFORMANCE_DEFAULTS = {
    # Filing lines compress to about five bytes each, so the default minimum partition sizes would
    # assign a million rows to one core while the others sit idle.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM does not JIT-compile methods above this size, which an eighty-column projection exceeds.
    # With this limit, Spark falls back to generating smaller methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Most jobs share their first stages. Omitting the stage ID lets them reuse the compiled classes.
    "spark.sql.codegen.useIdInClassName": "false",
}

# A row that takes five bytes in Parquet takes fifty in a shuffle and two hundred in a sort, so with the
# default 128 MB input partitions a task would sort gigabytes.
TASK_BYTES = 16 << 20
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Approximate ratio of shuffle size to input table size.
_SHUFFLE_BYTES_PER_INPUT_BYTE = 4

# Static options that must be set before the session starts.
_STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    # Clean up checkpoints that no DataFrame references any more. Long-running streams need this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full run generates several hundred classes, so the default of 100 causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scoped_checkpoints: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "short_lived"
)
_task_sizing_lock = threading.Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. If ``master`` is omitted, use the one from spark-submit."""
    builder = SparkSession.builder.appName("ledgerloom").config(
        map=_STARTUP_OPTIONS | dict(options or {})
    )
    return apply_performance_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_performance_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``PERFORMANCE_DEFAULTS`` without overriding options already set on the session."""
    for key, value in PERFORMANCE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tune_task_sizes(spark: SparkSession, table_bytes: int) -> None:
    """Tune partitioning so that larger tables produce more tasks instead of larger ones. No-op for small tables.

    Explicitly configured partition sizes are preserved. The initial shuffle partition count is only ever
    increased, because adaptive execution coalesces small partitions but would not split the large ones.
    """
    if table_bytes <= TASK_BYTES:
        return
    num_partitions = table_bytes * _SHUFFLE_BYTES_PER_INPUT_BYTE // TASK_BYTES
    for key in _PARTITION_SIZE_KEYS:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, TASK_BYTES)
    with _task_sizing_lock:
        if num_partitions > int(
            spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
            or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            spark.conf.set(_INITIAL_PARTITIONS_KEY, num_partitions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, which ``tune_task_sizes`` increases as tables grow."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder, removed at exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        require(
            sc.master.startswith("local"),
            "set spark.checkpoint.dir to a folder that all executors share",
        )
        shared_dir = tempfile.mkdtemp(prefix="ledgerloom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for jobs without an explicit output directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a reliable checkpoint in the shared directory."""
    get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (checkpoints := _scoped_checkpoints.get(None)) is not None:
        checkpoints.append((rows.sparkSession, get_checkpoint_dir(checkpointed_df)))
    return checkpointed_df


def get_checkpoint_dir(checkpointed_df: DataFrame) -> str:
    """Return the checkpoint directory of a DataFrame returned by ``materialise``."""
    return (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )


@contextmanager
def short_lived_results() -> Iterator[None]:
    """On exit, delete the directories that ``materialise`` and ``written`` created within the block."""
    checkpoints: list[tuple[SparkSession, str]] = []
    token = _scoped_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for spark, checkpoint_dir in checkpoints:
            fs, path = resolve_hadoop_path(spark, checkpoint_dir)
            fs.delete(path, True)


def resolve_hadoop_path(spark: SparkSession, address: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location in any storage that Spark can access."""
    path = spark._jvm.org.apache.hadoop.fs.Path(address)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_uri(spark: SparkSession, address: str) -> str:
    """Return the fully qualified URI (scheme, host and absolute path) that Spark resolves ``address`` to."""
    fs, path = resolve_hadoop_path(spark, address)
    return fs.makeQualified(path).toString()


def written(
    rows: DataFrame, purpose: str, options: Mapping[str, Any] | None = None
) -> DataFrame:
    """Materialise ``rows`` as Parquet in the shared directory, which enables column pruning and size statistics."""
    work_dir = new_work_dir(rows.sparkSession, purpose)
    _scoped_checkpoints.get([]).append((rows.sparkSession, work_dir))
    rows.write.options(**options or {}).parquet(work_dir, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(work_dir)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as an empty relation."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
