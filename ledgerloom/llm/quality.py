"""Quality filtering with adaptive thresholds, derived from quantile sketches per language and source.

A document is rejected if a signal is an outlier relative to the median of its own language and source.
Distance is measured in units of the narrower half of the interquartile range, which low-quality documents
cannot inflate while they are a minority. No fixed percentage is dropped, so a clean source keeps all its rows.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.llm.arrays import (
    to_code_points,
    flatten_bytes,
    in_category,
    offsets_to_parent_indices,
    split_words,
    segment_sums,
    iter_text_chunks,
)
from ledgerloom.llm.rows import row_key, unwrap_rows, sanitized_text, wrap_rows
from ledgerloom.llm.tasks import SLICE_BYTES, materialize_and_coalesce, map_texts
from ledgerloom.session import materialise

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)

_QUARTILES = (0.25, 0.5, 0.75)
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LINE = re.compile(rb"[^\n]+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PASSTHROUGH_SCHEMA = (
    "key struct<doc_id bigint, content bigint>, lang string, source string"
)


@dataclass(frozen=True)
class Signal:
    """A quality signal: the ratio of two ``COUNT_COLUMNS``, and which tails count as outliers.

    ``least_spread`` is a lower bound on the measured spread, needed when, for example, most values are 0.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    low_is_bad: bool = False
    high_is_bad: bool = True

    def value(self) -> Column:
        """Return the ratio, or null if the denominator is 0."""
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.2, low_is_bad=True),
    Signal("symbols", "n_symbols", "n_words", 0.02),
    Signal(
        "letters", "n_letters", "word_chars", 0.025, low_is_bad=True, high_is_bad=False
    ),
    Signal("capitals", "n_capitals", "word_chars", 0.035),
    Signal("repeated_lines", "n_dup_lines", "n_lines", 0.06),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.06),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the two global base rules and the adaptive limits.

    Attributes:
        min_words: Documents with fewer words fail the base rules.
        max_repeat_percent: Documents with a higher percentage of words in repeated trigrams fail the base rules.
        spreads: Maximum distance from the median, in spreads. 7 corresponds to Tukey's outer fence.
        prior_documents: Weight of the prior, in documents, when shrinking a group's quartiles toward its
            language's, and the language's toward the corpus's. This stops a few low-quality documents
            from setting their own limits, while barely affecting large groups.
        accuracy: Inverse of the quantile sketches' rank error.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: Sequence[Signal] = SIGNALS
    spreads: float = 7.0
    prior_documents: int = 100
    accuracy: int = 2_000


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each row's full ``text`` against the rows with the same ``lang`` and ``source``.

    Returns ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``outliers`` (the signals outside
    their limits). Limits are inclusive. Null or blank text has counts of 0 and fails the base rules.
    A null language or source forms its own group. Duplicate rows are each counted and returned, and ids
    may be null. Other columns are ignored, regardless of name. Empty input returns no rows. Texts larger
    than one megabyte are processed in chunks and compared by 64-bit hashes, using about 40 bytes of
    memory per word.
    """
    return _verdicts(docs, rules).select(
        "key.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged."""
    rejected_keys = _verdicts(docs, rules).filter("NOT kept").select("key").distinct()
    return unwrap_rows(
        skew_join(wrap_rows(docs, _key()), rejected_keys, ["key"], "anti")
    )


def compute_text_stats(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` and ``base_failed`` per row, with language and source in the ``peers`` struct."""
    texts = docs.select(
        _key(),
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        sanitized_text(),
    )
    counts = map_texts(
        texts,
        _compute_batch_counts,
        ", ".join([_PASSTHROUGH_SCHEMA, *(f"{name} bigint" for name in COUNT_COLUMNS)]),
    )
    failed_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return counts.selectExpr(
        "key",
        "struct(lang, source) AS peers",
        *COUNT_COLUMNS,
        f"{failed_expr} AS base_failed",
    )


def compute_adaptive_limits(
    stats: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute a ``low``/``high`` struct per signal and ``peers`` group, from the rows that pass the base rules.

    Each task sketches its own partition and only the sketches are merged, so groups can be of any size.
    """
    valid = stats.filter("NOT base_failed").selectExpr(
        "*", "struct(peers.lang) AS language"
    )

    def agg_quartiles(level: str, *group_cols: str) -> DataFrame:
        quartiles = [
            F.percentile_approx(s.value(), _QUARTILES, rules.accuracy).alias(s.name)
            for s in rules.signals
        ]
        return valid.groupBy(*group_cols).agg(
            F.struct(F.count("*").alias("documents"), *quartiles).alias(level)
        )

    lang_stats = agg_quartiles("in_language", "language").withColumn(
        "in_corpus", agg_quartiles("in_corpus").scalar()
    )
    group_stats = skew_join(
        agg_quartiles("in_group", "language", "peers"), lang_stats, ["language"]
    )
    return group_stats.select(
        "peers",
        *(_signal_limits(signal, rules).alias(signal.name) for signal in rules.signals),
    )


def _key() -> Column:
    return row_key("text", "lang", "source")


def _signal_limits(signal: Signal, rules: QualityRules) -> Column:
    def smooth_quartile(quartile: int) -> Column:
        value = F.col("in_corpus")[signal.name][quartile]
        for level in map(F.col, ("in_language", "in_group")):
            weight = level["documents"] / (level["documents"] + rules.prior_documents)
            value = weight * level[signal.name][quartile] + (1 - weight) * value
        return value

    q1, median, q3 = map(smooth_quartile, range(3))
    margin = rules.spreads * F.greatest(
        F.least(median - q1, q3 - median), F.lit(signal.least_spread)
    )
    low = F.when(F.lit(signal.low_is_bad), median - margin)
    high = F.when(F.lit(signal.high_is_bad), median + margin)
    return F.struct(low.alias("low"), high.alias("high"))


def _verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    stats = materialize_and_coalesce(compute_text_stats(docs, rules))
    # Sketches depend slightly on merge order, so materialize the limits to keep them stable across task retries.
    limits = materialise(compute_adaptive_limits(stats, rules))
    outliers = [
        F.when(~s.value().between(F.col(s.name)["low"], F.col(s.name)["high"]), s.name)
        for s in rules.signals
    ]
    flagged = skew_join(stats, limits, ["peers"], "left").withColumn(
        "outliers", F.concat_ws(",", *outliers)
    )
    return flagged.withColumn("kept", F.expr("NOT base_failed AND outliers = ''"))


def _compute_batch_counts(docs: pa.RecordBatch) -> pa.RecordBatch:
    content, _ = flatten_bytes(docs["text"])
    counts = (
        _compute_long_text_counts(content.data)
        if len(content) > SLICE_BYTES
        else _compute_text_counts(docs["text"])
    )
    return pa.record_batch(
        {name: docs[name] for name in ("key", "lang", "source")}
        | {n: counts[n] for n in COUNT_COLUMNS}
    )


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, word_offsets = split_words(texts)
    n_lines, n_distinct_lines = _line_counts(texts)
    return _additive_counts(texts, words, word_offsets) | {
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(
            _repeated_trigram_mask(words, word_offsets), word_offsets
        ),
        "n_lines": n_lines,
    }


def _additive_counts(
    texts: pa.Array, words: pa.Array, word_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    content, byte_offsets = flatten_bytes(texts)
    code_points, char_offsets = to_code_points(texts.to_pylist())
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": segment_sums(pc.utf8_length(words).to_numpy(), word_offsets),
        "n_symbols": segment_sums(_IS_SYMBOL[content], byte_offsets),
        "n_letters": segment_sums(
            in_category("L", "M").take(code_points), char_offsets
        ),
        "n_capitals": segment_sums(in_category("Lu").take(code_points), char_offsets),
    }


def _compute_long_text_counts(
    text: memoryview, chunk_bytes: int = SLICE_BYTES
) -> dict[str, np.ndarray]:
    """Compute the counts for one large text, holding only one chunk and a hash per word and line in memory."""
    partials, word_hashes = [], []
    for chunk in iter_text_chunks(text, chunk_bytes):
        texts = pa.array([chunk], pa.string())
        partials.append(_additive_counts(texts, *split_words(texts)))
        word_hashes.append(_hash_items(chunk.split()))
    word_hashes = np.concatenate(word_hashes)
    trigrams = (
        word_hashes[:-2] * _HASH_MULTIPLIER + word_hashes[1:-1]
    ) * _HASH_MULTIPLIER + word_hashes[2:]
    order = np.argsort(trigrams)
    mask = np.zeros(len(word_hashes), bool)
    trigrams.sort()
    is_duplicate = trigrams[1:] == trigrams[:-1]
    for starts in (order[1:], order[:-1]):
        for offset in range(3):
            mask[offset:][starts[is_duplicate]] = True
    lines = _hash_items(
        line[0] for line in _LINE.finditer(text) if not line[0].isspace()
    )
    totals = {
        "n_dup_lines": len(lines) - len(np.unique(lines)),
        "n_repeat_words": mask.sum(),
        "n_lines": len(lines),
    }
    return {name: sum(p[name] for p in partials) for name in partials[0]} | {
        n: np.array([totals[n]]) for n in totals
    }


def _hash_items(items: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64)


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as integer codes below ``len(values)``, giving equal values the same code."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct number of non-blank lines in each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_idx = offsets_to_parent_indices(line_lists.offsets.to_numpy())[has_word]
    distinct_text_idx = np.unique(
        text_idx * len(lines) + _factorize(lines)[has_word]
    ) // len(lines)
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        distinct_text_idx, minlength=len(texts)
    )


def _repeated_trigram_mask(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    text_idx = offsets_to_parent_indices(offsets)
    n_words = len(words)
    # Word codes are scoped to each text, so a trigram that crosses a text boundary never matches another.
    codes = _factorize(text_idx * n_words + _factorize(words))
    trigrams = _factorize(
        _factorize(codes[:-2] * n_words + codes[1:-1]) * n_words + codes[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    mask = np.zeros(n_words, bool)
    mask[repeat_starts[:, None] + np.arange(3)] = True
    return mask
