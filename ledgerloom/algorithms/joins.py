"""Skew-tolerant joins, join prefilters and union helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import to_named_columns

BLOOM_FILTER_WORDS = 1 << 20

# Approximate ratio of in-memory size to compressed Parquet size.
_SIZE_INFLATION_FACTOR = 16

# Bit offsets into a key's hash: four select the Bloom filter bits to set, and the last selects the word.
_BIT_PLACES, _WORD_PLACE = (0, 6, 12, 18), 24


def skew_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys in ``rows``.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffles
    and no downstream operator relies on their partitioning. It therefore silently skips the split when
    ``other`` is aggregated on the same key, or when such an aggregation follows. A redundant second join key
    gives the join a partitioning that no other operator shares. A side that Spark measures as small is still broadcast.
    """
    hash_inputs = key
    if [rows.schema[name].dataType for name in key] != [
        other.schema[name].dataType for name in key
    ]:
        # Equal values of different types hash differently, so cast both sides to their common type first.
        common_dtypes = rows.select(*key).union(other.select(*key)).dtypes
        hash_inputs = [f"CAST({name} AS {dtype})" for name, dtype in common_dtypes]
    hash_expr = f"hash({', '.join(hash_inputs)}) AS _route"
    return (
        rows.selectExpr("*", hash_expr)
        .join(other.selectExpr("*", hash_expr), [*key, "_route"], how)
        .drop("_route")
    )


def prefilter_by_keys(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop rows that a later join on the columns of ``wanted`` would discard, if this needs no shuffle.

    The semi join is applied only if the estimated size of ``wanted`` is within the broadcast threshold.
    Otherwise ``rows`` is returned unchanged.
    """
    return (
        rows.join(wanted, wanted.columns, "semi")
        if estimate_size_bytes(wanted) <= _get_broadcast_threshold(rows)
        else rows
    )


def prefilter_by_keys_unless(
    rows: DataFrame, wanted: DataFrame, condition: str
) -> DataFrame:
    """Filter like ``prefilter_by_keys``, but also keep the rows that satisfy ``condition``."""
    distinct_keys = wanted.distinct()
    if estimate_size_bytes(distinct_keys) > _get_broadcast_threshold(rows):
        return rows
    flagged = rows.join(
        F.broadcast(distinct_keys.selectExpr("*", "true AS _wanted")),
        wanted.columns,
        "left",
    )
    return flagged.filter(f"_wanted OR ({condition})").select(*rows.columns)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a plain scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def key_size_bytes(key: Sequence[str]) -> Column:
    """Return an aggregate expression that estimates the in-memory size of the key columns."""
    return F.expr(
        f"coalesce(sum(octet_length(string(struct({', '.join(key)}))) + {16 * len(key)}), 0)"
    )


def matching(
    rows: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    batch_bytes: int | None = None,
) -> DataFrame:
    """Return the rows whose key occurs in ``batch``. If omitted, ``batch_bytes`` is measured with ``key_size_bytes``.

    Spark cannot tell that a computed batch is small until it has already started shuffling ``rows``.
    Measuring first allows the keys to be broadcast when they are within the session's broadcast threshold.
    """
    keys = batch.select(*key)
    size_bytes = (
        keys.select(key_size_bytes(key)).first()[0]
        if batch_bytes is None
        else batch_bytes
    )
    matched = skew_join(
        rows,
        F.broadcast(keys) if size_bytes <= _get_broadcast_threshold(rows) else keys,
        key,
        "semi",
    )
    return matched.select(*rows.columns)


def possibly_matching(
    rows: DataFrame, batch: DataFrame, key: Sequence[str], batch_bytes: int
) -> DataFrame:
    """Return the ``matching`` rows, allowing false positives if that avoids shuffling ``rows`` for a large batch."""
    if (
        batch_bytes <= _get_broadcast_threshold(rows)
        or rows.select(*key).dtypes != batch.select(*key).dtypes
    ):
        return matching(rows, batch, key, batch_bytes)
    return sieved(rows, batch, f"xxhash64({', '.join(key)})")


def anti_join_stored(
    rows: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not occur in ``stored``, which must be a Parquet scan with the same key types.

    A small key set is broadcast. For a large one, only rows that pass a Bloom filter are shuffled for the exact join.
    """
    keys = stored.select(*key)
    hash_expr = f"xxhash64({', '.join(key)})"
    if estimate_size_bytes(stored) * _SIZE_INFLATION_FACTOR <= _get_broadcast_threshold(
        rows
    ):
        return rows.join(keys, list(key), "anti").select(*rows.columns)
    false_positives = sieved(rows, keys, hash_expr).join(
        keys.hint("merge"), list(key), "anti"
    )
    return sieved(rows, keys, hash_expr, how="anti").unionByName(false_positives)


def sieved(
    rows: DataFrame,
    wanted: DataFrame,
    key: str,
    words: int = BLOOM_FILTER_WORDS,
    how: str = "semi",
) -> DataFrame:
    """Return all rows whose integer ``key`` occurs in ``wanted``, plus some false positives, without shuffling ``rows``.

    The keys are added to a blocked Bloom filter of at most ``words`` 64-bit words, which bounds the broadcast size
    regardless of the key count. The false positive rate is about 1 in 200 at four keys per word, and 1 in 15 at ten.
    With ``how="anti"``, return the rows that the filter rejects instead.
    """
    hash_expr = f"xxhash64(bigint({key}))"
    word_index = f"shiftrightunsigned({hash_expr}, {_WORD_PLACE}) % {words}"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
        for offset in _BIT_PLACES
    )
    bloom_filter = wanted.groupBy(*to_named_columns(_word=word_index)).agg(
        *to_named_columns(_bits=f"bit_or({bit_mask})")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND (({bit_mask}) & ~_bits) = 0"),
        how,
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
