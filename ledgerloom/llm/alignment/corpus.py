"""Align tokens across a corpus, count linked token ID pairs, and score each document against those counts.

Texts are encoded once, in the tasks that read them. Only per-pair aggregates are shuffled, never the alignments.
"""

from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.functions.sql import to_named_columns
from ledgerloom.llm.alignment.encoding import task_aligner
from ledgerloom.llm.alignment.links import (
    LINKS_PER_CHUNK,
    GroupWriter,
    iter_link_chunks,
)
from ledgerloom.llm.arrays import offsets_to_parent_indices, segment_sums
from ledgerloom.llm.rows import doc_id, sanitized_text
from ledgerloom.llm.tasks import Batches, map_batches, map_texts, iter_text_slices
from ledgerloom.llm.tokens import ENCODING_SLICE_BYTES
from ledgerloom.session import written

SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
SCORE_COLUMNS = ("n_best", "count_sum")

# At 17 bytes per pair, this is about 70 MB per Python worker.
MAX_BROADCAST_PAIRS = 4_000_000

_PAIR_KEY_EXPR = "shiftleft(id_a, 32) | id_b AS pair"
_COUNT_BITS_EXPR = "length(bin(count))"


def align_tokens(docs: DataFrame, vocabulary_file: str, model_file: str) -> DataFrame:
    """Encode each ``text`` with a byte-level vocabulary (A) and a SentencePiece model (B), and align the tokens.

    A space is prepended before encoding. A group ends at each token boundary shared by A and B, and a link is any
    pair of overlapping tokens. Each row of the materialized result has ``doc_id``, a unique ``row`` ID, the
    ``SIZE_COLUMNS``, ``ids_a`` and ``ids_b`` as little-endian 32-bit integers, and ``links`` with one byte per link:
    1 if its A token ends there, 2 if its B token does, 3 if both do.

    Special token strings are treated as plain text. A text has no tokens if it is null or empty, or if its bytes
    do not round-trip through both tokenizers. Long texts are aligned window by window without truncation; the
    output is about four times the size of the text. Every row is treated as a document, including duplicates and
    rows with a null ID. Other columns are ignored regardless of their names. Empty input returns no rows.
    """
    file_contents = (
        Path(vocabulary_file).read_text(encoding="utf-8"),
        Path(model_file).read_bytes(),
    )
    align_fn = partial(
        _align_batch, tokenizers=docs.sparkSession.sparkContext.broadcast(file_contents)
    )
    prefixed_df = docs.select(doc_id(), sanitized_text()).selectExpr(
        "doc_id", "IF(text = '', '', ' ' || text) AS text"
    )
    aligned_df = map_texts(
        prefixed_df,
        align_fn,
        "doc_id bigint, ids_a binary, ids_b binary, links binary",
        ENCODING_SLICE_BYTES,
    )
    size_columns = to_named_columns(
        n_a="length(ids_a) DIV 4",
        n_b="length(ids_b) DIV 4",
        n_links="bigint(length(links))",
    )
    with_sizes_df = aligned_df.select("*", *size_columns).selectExpr(
        "*", "n_a + n_b - n_links AS n_groups"
    )
    return written(
        with_sizes_df.selectExpr("monotonically_increasing_id() AS row", "*"), "aligned"
    )


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Return a materialized table of linked (``id_a``, ``id_b``) pairs with their corpus-wide link ``count``.

    ``is_best`` flags the most frequent pair for each B ID, including ties, so the flagged rows map B to A.
    """
    partial_counts_df = map_batches(
        aligned_df.select("ids_a", "ids_b", "links"),
        _count_pairs,
        "pair bigint, count bigint",
    )
    id_columns = to_named_columns(
        id_a="shiftright(pair, 32)", id_b=f"pair & {2**32 - 1}"
    )
    counts_df = (
        partial_counts_df.groupBy("pair")
        .agg(*to_named_columns(count="sum(count)"))
        .select(*id_columns, "count")
    )
    # Each window partition has at most one row per A ID.
    return written(
        counts_df.selectExpr(
            "*", "count = max(count) OVER (PARTITION BY id_b) AS is_best"
        ),
        "pairs",
    )


def describe_alignment(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    groups_as: str = "groups",
) -> DataFrame:
    """Return ``doc_id``, the ``SIZE_COLUMNS``, the ``SCORE_COLUMNS`` and a ``groups`` string for each aligned row.

    ``n_best`` is the number of links whose pair is flagged ``is_best`` in ``counts_df``, and ``count_sum`` sums the
    pair counts over all of the row's links. The counts may come from another corpus; missing pairs count as 0.
    ``groups`` is formatted as ``a1,a2|b1;a3|b2,b3`` and is empty for rows with no tokens.

    Args:
        max_broadcast_pairs: Maximum number of the most frequent pairs to broadcast. These cover nearly all links,
            and only the remaining links go through a shuffle join. Does not affect the result.
        groups_as: SQL expression to return instead of ``groups``, such as its hash. Evaluated before any shuffle.
    """
    counts_df = counts_df.selectExpr(_PAIR_KEY_EXPR, "count", "is_best")
    rare_bits = _find_rare_count_bits(counts_df, max_broadcast_pairs)
    common_df, rare_df = (
        counts_df.filter(f"{_COUNT_BITS_EXPR} {op} {rare_bits}") for op in (">", "<=")
    )
    lookup_arrays = [
        column.to_numpy() for column in common_df.toArrow().sort_by("pair").columns
    ]
    table = aligned_df.sparkSession.sparkContext.broadcast(lookup_arrays)
    schema = ", ".join(
        f"{name} bigint" for name in ("row", "doc_id", *SIZE_COLUMNS, *SCORE_COLUMNS)
    )
    summary_df = map_batches(
        aligned_df,
        partial(_summarise_alignments, table=table),
        f"{schema}, groups string",
    )
    summary_df = summary_df.selectExpr("* EXCEPT (groups)", groups_as)
    if rare_bits:
        total_scores = {
            name: F.expr(f"{name} + coalesce(rest.{name}, 0)") for name in SCORE_COLUMNS
        }
        summary_df = summary_df.join(
            _score_rare_pairs(aligned_df, rare_df, table), "row", "left"
        ).withColumns(total_scores)
    return summary_df.drop("row", "rest")


def _find_rare_count_bits(counts_df: DataFrame, max_pairs: int) -> int:
    """Return the smallest bit length exceeded by at most ``max_pairs`` pair counts.

    The histogram collected to the driver has at most 64 rows.
    """
    histogram = sorted(
        counts_df.groupBy(F.expr(_COUNT_BITS_EXPR)).count().collect(), reverse=True
    )
    cumulative_pairs = accumulate(n_pairs for _, n_pairs in histogram)
    return next(
        (
            bits
            for (bits, _), n_pairs in zip(histogram, cumulative_pairs)
            if n_pairs > max_pairs
        ),
        0,
    )


def _score_rare_pairs(
    aligned_df: DataFrame, rare_df: DataFrame, table: Broadcast
) -> DataFrame:
    """Compute the ``SCORE_COLUMNS`` per ``row`` for pairs missing from the broadcast table, as the struct ``rest``."""
    links_df = aligned_df.select("row", "ids_a", "ids_b", "links")
    occurrences_df = map_batches(
        links_df,
        partial(_count_rare_pairs, table=table),
        "row bigint, pair bigint, uses bigint",
    )
    scores_expr = (
        "struct(sum(IF(is_best, uses, 0)) AS n_best, sum(uses * count) AS count_sum)"
    )
    return (
        skew_join(occurrences_df, rare_df, ["pair"])
        .groupBy("row")
        .agg(*to_named_columns(rest=scores_expr))
    )


def _align_batch(docs: pa.RecordBatch, tokenizers: Broadcast) -> pa.RecordBatch:
    columns = task_aligner(*tokenizers.value).align_texts(docs["text"])
    return pa.record_batch(
        [docs["doc_id"], *columns], ["doc_id", "ids_a", "ids_b", "links"]
    )


def _count_pairs(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_link_chunks(batch):
            yield pa.record_batch(
                pc.value_counts(chunk.pairs()).flatten(), ["pair", "count"]
            )


def _count_rare_pairs(batches: Batches, table: Broadcast) -> Batches:
    for batch in batches:
        for chunk in iter_link_chunks(batch):
            pairs = chunk.pairs()
            _, broadcast_counts = _look_up_pairs(pairs, *table.value)
            rare_links = pa.table(
                {
                    "row": batch["row"].take(offsets_to_parent_indices(chunk.edges)),
                    "pair": pairs,
                }
            ).filter(broadcast_counts == 0)
            occurrences = rare_links.group_by(
                ["row", "pair"], use_threads=False
            ).aggregate([([], "count_all")])
            yield from occurrences.rename_columns({"count_all": "uses"}).to_batches()


def _summarise_alignments(batches: Batches, table: Broadcast) -> Batches:
    for batch in iter_text_slices(batches, LINKS_PER_CHUNK, "links"):
        writer = GroupWriter(batch)
        scores = np.zeros((len(SCORE_COLUMNS), batch.num_rows), np.int64)
        for chunk in iter_link_chunks(batch):
            writer.write(chunk)
            scores += [
                segment_sums(values, chunk.edges)
                for values in _look_up_pairs(chunk.pairs(), *table.value)
            ]
        passthrough_columns = {
            name: batch[name] for name in ("row", "doc_id", *SIZE_COLUMNS)
        }
        yield pa.record_batch(
            passthrough_columns
            | dict(zip(SCORE_COLUMNS, scores))
            | {"groups": writer.texts()}
        )


def _look_up_pairs(
    links: np.ndarray, pairs: np.ndarray, counts: np.ndarray, is_best: np.ndarray
) -> list[np.ndarray]:
    """Return each link's ``is_best`` flag and pair count, or 0 if not found. ``pairs`` must be sorted ascending."""
    if not len(pairs):
        return [np.zeros_like(links)] * len(SCORE_COLUMNS)
    encoded = pa.array(links).dictionary_encode()
    distinct_pairs = encoded.dictionary.to_numpy()
    inverse_indices = encoded.indices.to_numpy()
    positions = np.searchsorted(pairs, distinct_pairs).clip(max=len(pairs) - 1)
    return [
        (values[positions] * (pairs[positions] == distinct_pairs)).take(inverse_indices)
        for values in (is_best, counts)
    ]
