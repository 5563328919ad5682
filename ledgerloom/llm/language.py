"""Language identification using multinomial naive Bayes over hashed character n-grams.

Texts are lowercased and each run of characters other than letters and combining marks is collapsed to
one space, so digits, markup characters and capitalisation do not affect the prediction.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    to_code_points,
    sizes_to_offsets,
    in_category,
    lower_case,
    find_run_offsets,
    segment_sums,
)
from ledgerloom.llm.rows import doc_id, sanitized_text
from ledgerloom.llm.tasks import (
    ROW_BYTES,
    Batches,
    map_batches,
    map_texts,
    iter_text_slices,
)
from ledgerloom.rules import require
from ledgerloom.session import written

UNDETERMINED = "und"

# Maximum matrix cells (languages times buckets) held by a task, or collected and broadcast at once.
MAX_SHARD_CELLS = 1 << 24

# A text's index within its slice and the bucket are packed into one 32-bit sort key.
_MAX_BUCKET_BITS = 21
_SLICE_BYTES = ROW_BYTES << (32 - _MAX_BUCKET_BITS)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bucket_bits`` buckets."""

    longest: int = 4
    bucket_bits: int = 17

    def __post_init__(self) -> None:
        require(self.longest > 0, "n-grams have at least one character")
        require(
            0 < self.bucket_bits <= _MAX_BUCKET_BITS,
            f"bucket_bits must be from 1 to {_MAX_BUCKET_BITS}",
        )

    def count(
        self, texts: Sequence[str], window: int = _SLICE_BYTES
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the count matrix for one slice of texts in CSR form: buckets, counts and per-text offsets."""
        if len(texts) == 1 and len(texts[0]) > window:
            counts = self._count_long(texts[0], window)
            return (
                np.flatnonzero(counts),
                counts[counts > 0],
                sizes_to_offsets([np.count_nonzero(counts)]),
            )
        letters, offsets = _normalise_letters(texts)
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << self.bucket_bits, np.diff(offsets)
        )
        keys = [
            (text_ids[lag:] | buckets)[text_ids[: len(buckets)] == text_ids[lag:]]
            for lag, buckets in self._buckets(letters)
        ]
        sorted_keys = np.sort(np.concatenate(keys))
        run_offsets = find_run_offsets(sorted_keys)
        cells = sorted_keys[run_offsets[:-1]]
        text_offsets = np.searchsorted(
            cells >> self.bucket_bits, np.arange(len(texts) + 1, dtype=np.uint32)
        )
        return (
            (cells & ((1 << self.bucket_bits) - 1)).astype(np.intp),
            np.diff(run_offsets),
            text_offsets,
        )

    def _buckets(self, letters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each n-gram length n, yield the offset of the last letter (n - 1) and the bucket of every n-gram."""
        hashes = np.ones(len(letters) + 1, np.uint32)
        for lag in range(self.longest):
            hashes = (hashes[:-1] ^ letters[lag:]) * _HASH_MULTIPLIER
            yield lag, hashes >> (32 - self.bucket_bits)

    def _count_long(self, text: str, window: int) -> np.ndarray:
        """Count n-grams per bucket, one window at a time. Each n-gram is counted in the window where it ends."""
        counts = np.zeros(1 << self.bucket_bits, np.int64)
        letters = np.empty(0, np.uint32)
        prev_is_letter = True
        for chunk in chain(
            " ",
            (text[start : start + window] for start in range(0, len(text), window)),
            " ",
        ):
            code_points = to_code_points([chunk])[0][1:-1]
            overlap = letters[-self.longest :]
            is_letter = in_category("L", "M").take(code_points)
            keep_mask = is_letter | np.append(prev_is_letter, is_letter[:-1])
            prev_is_letter = is_letter[-1]
            letters = np.append(
                overlap,
                np.where(is_letter, lower_case().take(code_points), ord(" "))[
                    keep_mask
                ],
            )
            for lag, buckets in self._buckets(letters):
                np.add.at(counts, buckets[max(len(overlap) - lag, 0) :], 1)
        return counts


@dataclass(frozen=True)
class ModelShard:
    """A subset of a model's languages, with their log priors and one row of log probabilities per language."""

    ngrams: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return unnormalised log posteriors for one slice of texts: one row per language, one column per text."""
        buckets, counts, offsets = self.ngrams.count(texts)
        log_likelihoods = np.array(
            [
                segment_sums(row[buckets] * counts, offsets, np.float64)
                for row in self.log_probabilities
            ]
        )
        # Every n-gram length covers the same characters, so average over lengths to avoid overcounting evidence.
        return self.log_priors[:, None] + log_likelihoods / self.ngrams.longest


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: sorted languages, log priors, and a stored table of the count ``n`` per non-zero ``cell``."""

    ngrams: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    counts: DataFrame
    smoothing: float

    def bands(self, max_cells: int) -> Iterator[ModelShard]:
        """Yield one or more model shards, each with at most ``max_cells`` cells or else a single language."""
        bits = self.ngrams.bucket_bits
        shard_size = max(max_cells >> bits, 1)
        for start in range(0, len(self.languages) or 1, shard_size):
            rows = slice(start, start + shard_size)
            shard_counts = self.counts.filter(
                f"cell >= {rows.start << bits} AND cell < {rows.stop << bits}"
            ).toArrow()
            matrix = np.full(
                (len(self.languages[rows]), 1 << bits), float(self.smoothing)
            )
            matrix.ravel()[
                shard_counts["cell"].to_numpy() - (start << bits)
            ] += shard_counts["n"].to_numpy()
            matrix /= matrix.sum(axis=1, keepdims=True)
            yield ModelShard(
                self.ngrams,
                self.languages[rows],
                self.log_priors[rows],
                np.log(matrix, dtype=np.float32),
            )


def fit_language_model(
    docs: DataFrame, ngrams: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``. Texts without letters are skipped.

    Duplicate rows each count, and any number of languages is supported. Tasks shuffle partial sums, not n-grams.
    """
    texts = docs.select(sanitized_text(), F.col("lang").cast("string"))
    labelled = texts.filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
    doc_counts = dict(sorted(labelled.groupBy("lang").count().collect()))
    languages = tuple(doc_counts)
    partial_sums = map_batches(
        labelled,
        partial(_count_ngrams, ngrams=ngrams, languages=languages),
        "cell long, n long",
    )
    counts = written(partial_sums.groupBy("cell").agg(F.sum("n").alias("n")), "ngrams")
    priors = np.array(list(doc_counts.values()), np.float64)
    return LanguageModel(
        ngrams, languages, np.log(priors / priors.sum()), counts, smoothing
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, max_shard_cells: int = MAX_SHARD_CELLS
) -> DataFrame:
    """Return each row's ``doc_id``, the most likely language of its full ``text`` as ``lang_pred``, and a ``score``.

    The score is that language's probability; ties resolve to the first language in code point order. A
    null text or one without letters gets ``und`` with score 0, as does every text if the model has no
    languages. Long texts are processed in full, one window at a time. Ids are passed through, so null ids and
    duplicate rows are allowed. Other columns are ignored, regardless of their names. Empty input returns no rows.

    No shuffle is needed. A model larger than ``max_shard_cells`` (128 languages by default) takes one pass per shard.
    """
    initial_columns = (
        F.lit(UNDETERMINED).alias("lang_pred"),
        F.lit(-np.inf).alias("best"),
        F.lit(0.0).alias("total"),
    )
    df = docs.select(doc_id(), *initial_columns, sanitized_text())
    for shard in model.bands(max_shard_cells):
        is_last = shard.languages[-1:] == model.languages[-1:]
        predict_batch = partial(
            _predict,
            shared=docs.sparkSession.sparkContext.broadcast(shard),
            keep_text=not is_last,
        )
        df = map_texts(
            df,
            predict_batch,
            (df.drop("text") if is_last else df).schema.toDDL(),
            _SLICE_BYTES,
        )
        df = df if is_last else written(df, "languages")
    return df.selectExpr(
        "doc_id", "lang_pred", "coalesce(try_divide(1, total), 0D) AS score"
    )


def _normalise_letters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters of each text, with a single space around each word, and per-text offsets."""
    code_points, offsets = to_code_points(texts)
    is_letter = in_category("L", "M").take(code_points)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    return np.where(is_letter, lower_case().take(code_points), ord(" "))[
        keep_mask
    ], sizes_to_offsets(segment_sums(keep_mask, offsets))


def _count_ngrams(
    batches: Batches, ngrams: NgramHasher, languages: tuple[str, ...]
) -> Batches:
    """Sum counts per language and bucket, flushing the oldest language once the buffer reaches ``MAX_SHARD_CELLS``."""
    language_ids = {language: index for index, language in enumerate(languages)}
    sums = {}

    def flush(language: str) -> pa.RecordBatch:
        row = sums.pop(language)
        first_cell = language_ids[language] << ngrams.bucket_bits
        return pa.record_batch(
            {"cell": first_cell + np.flatnonzero(row), "n": row[row > 0]}
        )

    for batch in iter_text_slices(batches, _SLICE_BYTES):
        buckets, counts, offsets = ngrams.count(batch["text"].to_pylist())
        for language, start, end in zip(
            batch["lang"].to_pylist(), offsets, offsets[1:]
        ):
            if language not in sums:
                if len(sums) << ngrams.bucket_bits >= MAX_SHARD_CELLS:
                    yield flush(next(iter(sums)))
                sums[language] = np.zeros(1 << ngrams.bucket_bits, np.int64)
            sums[language][buckets[start:end]] += counts[start:end]
    yield from map(flush, list(sums))


def _predict(
    docs: pa.RecordBatch, shared: Broadcast, keep_text: bool
) -> pa.RecordBatch:
    """Score texts with one shard, updating each prediction, its ``best`` score and the online softmax ``total``."""
    shard: ModelShard = shared.value
    predictions, best, total = (
        np.array(docs[name]) for name in ("lang_pred", "best", "total")
    )
    valid_rows = np.flatnonzero(pc.match_substring_regex(docs["text"], r"\pL"))
    if shard.languages and len(valid_rows):
        scores = shard.scores(docs["text"].take(valid_rows).to_pylist())
        prev_best = best[valid_rows]
        improved = scores.max(axis=0) > prev_best
        new_best = np.maximum(scores.max(axis=0), prev_best)
        predictions[valid_rows[improved]] = np.array(shard.languages, object)[
            scores.argmax(axis=0)[improved]
        ]
        total[valid_rows] = total[valid_rows] * np.exp(prev_best - new_best) + np.exp(
            scores - new_best
        ).sum(axis=0)
        best[valid_rows] = new_best
    columns = {
        "doc_id": docs["doc_id"],
        "lang_pred": pa.array(predictions, pa.string()),
        "best": best,
        "total": total,
    }
    return pa.record_batch(columns | ({"text": docs["text"]} if keep_text else {}))
