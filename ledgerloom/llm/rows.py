"""DataFrame helpers shared by the operators: text sanitization, join keys and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tasks import get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def row_key(*columns: str) -> Column:
    """Build a ``key`` for joining results back to their rows: the id and a hash of the columns they depend on.

    The key distinguishes different rows with the same id, and is null-safe in joins.
    """
    return F.struct(
        doc_id(), F.xxhash64(*map(F.xxhash64, columns)).alias("content")
    ).alias("key")


def deterministic_uniform(*columns: str, seed: int) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1] that is stable across runs and task retries."""
    return F.abs(F.xxhash64(F.lit(seed), *columns) / 2.0**63)


def wrap_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each row in a ``row`` struct alongside ``columns``, avoiding name collisions with temporary columns."""
    return df.select(F.struct("*").alias("row"), *columns)


def unwrap_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing any column with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )


def with_hash_bucket(df: DataFrame) -> DataFrame:
    """Add a ``slice`` bucket column from the leading bits of the 64-bit hash ``lot``, with a few buckets per task."""
    bucket_bits = (4 * get_shuffle_partitions(df.sparkSession) - 1).bit_length()
    return df.withColumn("slice", F.shiftright("lot", 64 - bucket_bits))


def with_running_total(
    df: DataFrame, group_col: str, value: Column, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the exclusive running total of ``value`` per group, ordered by the 64-bit hash ``lot``.

    The hash's leading bits split each group into ordered buckets, and only the bucket totals are combined, so a
    group of any size is distributed across all tasks. The result does not depend on the number of buckets.
    ``df`` is scanned twice, and ``group_col`` must not contain nulls.
    """
    bucketed = with_hash_bucket(df)
    totals = bucketed.groupBy(group_col, "slice").agg(F.sum(value).alias("total"))
    preceding_total = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("slice")
    ) - F.col("total")
    offsets = totals.select(group_col, "slice", preceding_total.alias("before"))
    window = (
        Window.partitionBy(group_col, "slice")
        .orderBy("lot", *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = bucketed.join(offsets, [group_col, "slice"])
    return joined.withColumn(
        "before", F.col("before") + F.sum(value).over(window) - value
    ).drop("slice")
