"""Top-N selection and deduplication by key."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.algorithms.joins import estimate_size_bytes
from ledgerloom.functions.sql import to_named_columns
from ledgerloom.session import TASK_BYTES, materialise, get_shuffle_partitions

# Target number of rows for one task to rank at a time.
CELL_ROWS = 400_000

# Maximum raw input rows per task for the ranking sort: slightly more than ``TASK_BYTES`` of statement lines.
SCAN_ROWS = 4_000_000

# Spark streams a task's shuffle output for up to this many partitions. Above that, it buffers the rows first.
_STREAMED_PARTITIONS = 200

# Sampling fraction for size estimates. The estimates affect only partitioning, never which rows are selected.
_SAMPLED = 0.001


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: str, count: int
) -> DataFrame:
    """Return the first ``count`` rows per key under an ORDER BY clause, with the row number in ``position``.

    Spark applies a limit below 1,000 on both sides of the shuffle, so each input task sends at
    most ``count`` rows per key, regardless of how many candidates or duplicates that key has.
    """
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order}) AS position",
    )
    return ranked.filter(f"position <= {count}")


def best_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Keep the top-ranked row per key. For deterministic results, ``order`` must break all ties between distinct rows."""
    return top_n_per_key(df, key, order, 1).drop("position")


def repartition_for_ranking(
    df: DataFrame, key: Sequence[str], source: DataFrame | None
) -> DataFrame:
    """Repartition ``df`` if any task reads more than ``SCAN_ROWS`` rows of its ``source`` table.

    Ranking starts by sorting each task's entire input. ``tune_task_sizes`` cannot always bound that input: a Parquet
    row group is never split, and the session may be configured with large splits. This shuffle replaces the ranking's
    own, unless a sample reveals a hot key. In that case the key's rows are spread over partitions to be reduced first.
    """
    if source is None or estimate_size_bytes(source) <= TASK_BYTES:
        return df
    # Counting the rows of a scan does not decode any columns.
    max_partition_rows, total_rows = (
        source.groupBy(F.spark_partition_id())
        .count()
        .selectExpr("max(count)", "sum(count)")
        .first()
    )
    if not total_rows or max_partition_rows <= SCAN_ROWS:
        return df
    shuffle_key = (
        [*df.columns, F.spark_partition_id()]
        if _has_hot_key(_sample_rows(df, key), key)
        else key
    )
    return df.repartition(
        max(_STREAMED_PARTITIONS, ceil(total_rows / SCAN_ROWS)), *shuffle_key
    )


def best_per_key_clustered(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    partition_cols: Sequence[str],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Apply ``best_per_key`` with a shuffle that also clusters rows by ``partition_cols``, e.g. for a partitioned write.

    These columns must have low cardinality and be determined by the key. Each partition is split into buckets
    of about ``CELL_ROWS`` rows. Pass a ``sample`` drawn as in ``sample_unless`` to avoid reading ``df`` twice.
    """
    columns = list(dict.fromkeys([*key, *partition_cols]))
    sample = materialise(
        _sample_rows(df, columns) if sample is None else sample.select(*columns)
    )
    if _has_hot_key(sample, key):
        df = best_per_key(df, key, order)
    bucket_counts = sample.groupBy(*partition_cols).agg(
        *to_named_columns(_cells=f"ceil(count(*) / {CELL_ROWS * _SAMPLED}D)")
    )
    bucket_expr = f"pmod(xxhash64({', '.join(key)}), coalesce(_cells, 1)) AS _cell"
    bucketed = df.join(
        F.broadcast(bucket_counts), list(partition_cols), "left"
    ).selectExpr("* EXCEPT (_cells)", bucket_expr)
    return best_per_key(
        bucketed.repartition(*partition_cols, "_cell"), [*columns, "_cell"], order
    ).drop("_cell")


def build_validity_intervals(
    df: DataFrame, key: Sequence[str], order: str, bundle: Sequence[str] = ()
) -> DataFrame:
    """Return each row that was ever top-ranked for its key, valid from its ``known_on`` until a better row's.

    The end date is added as ``replaced_on`` and is null for current rows. This takes one shuffle, unless a
    sample reveals a hot key. In that case rows are first deduplicated to one per key and day.

    Keys with the same ``bundle`` column values are co-partitioned so that their shared values compress well.
    The bundle must be determined by the key, and each bundle should contain few keys.
    """
    shuffle_key = bundle or key
    versions = (
        best_per_key(df, [*key, "known_on"], order)
        if _has_hot_key(_sample_rows(df, shuffle_key), shuffle_key)
        else df
    )
    if bundle:
        # AQE does not coalesce an explicit partition count, so better compression does not increase rows per task.
        versions = versions.repartition(
            get_shuffle_partitions(df.sparkSession), *bundle
        )
        key = list(dict.fromkeys([*key, *bundle]))
    higher_ranked_window = f"""PARTITION BY {", ".join(key)} ORDER BY {order}, known_on
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    intervals = versions.selectExpr(
        "*", f"min(known_on) OVER ({higher_ranked_window}) AS replaced_on"
    )
    return intervals.filter("replaced_on IS NULL OR known_on < replaced_on")


def sample_unless(df: DataFrame, condition: str) -> DataFrame:
    """Return all rows that satisfy ``condition`` plus a sample of the rest for size estimation, in a single scan."""
    return _sample_rows(df, df.columns, condition)


def _sample_rows(
    df: DataFrame, columns: Sequence[str], keep_condition: str | None = None
) -> DataFrame:
    if keep_condition:
        return df.filter(f"({keep_condition}) OR rand(0) < {_SAMPLED}D").select(
            *columns
        )
    return df.select(*columns).sample(_SAMPLED, seed=0)


def _has_hot_key(sample: DataFrame, key: Sequence[str]) -> bool:
    """Return whether any key is estimated to exceed a quarter of ``CELL_ROWS``, and so needs map-side reduction."""
    return (
        not sample.groupBy(*key)
        .count()
        .filter(F.col("count") > CELL_ROWS * _SAMPLED / 4)
        .isEmpty()
    )
