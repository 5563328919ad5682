"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is built from the histogram of piece lengths, so its size depends only on the
sequence length. It lists packing patterns and how often each is used. The n-th piece of a given
length is then assigned to the n-th slot that the patterns reserve for that length.
"""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from ledgerloom.llm.rows import (
    doc_id,
    unwrap_rows,
    sanitized_text,
    with_hash_bucket,
    wrap_rows,
)
from ledgerloom.llm.tasks import map_texts
from ledgerloom.llm.tokens import (
    ENCODING_SLICE_BYTES,
    broadcast_vocabulary,
    task_encoder,
)
from ledgerloom.rules import require
from ledgerloom.session import written


class Pattern(NamedTuple):
    """A packing layout shared by ``sequences`` sequences, each with ``used`` tokens in runs of (length, repeats)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def plus(self, length: int, num_sequences: int) -> "Pattern":
        """Return the pattern for ``num_sequences`` sequences with one more piece, no longer than the last one."""
        *previous_runs, (last_length, repeats) = self.runs
        runs = (
            (*previous_runs, (last_length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.used + length, runs, num_sequences)


def tokenize_and_split(
    docs: DataFrame, vocabulary_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``start`` (offset in the document), ``length``, ``ids``
    (little-endian 32-bit integers) and ``doc_tokens``. A null or empty text yields only ``end_id``. Every row is
    treated as a document, including duplicates and rows with a null id, and long documents are never truncated.
    Other columns are ignored regardless of name. Empty input produces no pieces.
    """
    require(capacity > 0, "a sequence must hold at least one id")
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_file)
    split_batch = partial(
        _tokenize_and_split_batch,
        vocabulary=vocabulary,
        end_id=end_id,
        capacity=capacity,
    )
    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
    return map_texts(
        docs.select(doc_id(), sanitized_text()),
        split_batch,
        schema,
        ENCODING_SLICE_BYTES,
    )


def pack_pieces(pieces: DataFrame, capacity: int, epochs: int = 1) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, which must be 1 to ``capacity``.

    Sequences are numbered from 0 in shuffled order and filled contiguously from offset 0. Rows of equal length
    are assigned slots in hash order, so the result is deterministic, and each duplicate row gets its own slot.
    Other columns are preserved unless they collide with an output column. Empty input produces no sequences.

    Args:
        epochs: Number of epochs, each packed separately. Duplicate rows are assigned to epochs round-robin,
            so up to this many copies never share a sequence.
    """
    require(epochs > 0, "there must be at least one epoch")
    hashed_df = written(
        wrap_rows(pieces, "length").withColumn("lot", F.xxhash64("row")), "pieces"
    )
    epoch_expr = f"(row_number() OVER (PARTITION BY length, slice, lot ORDER BY lot) - 1) % {epochs} AS epoch"
    bucketed_df = (
        with_hash_bucket(hashed_df)
        .repartition("length", "slice")
        .selectExpr("*", epoch_expr)
    )
    counts_df = written(
        bucketed_df.groupBy("length", "slice", "epoch").count(), "lengths"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histograms = defaultdict(dict)
    for epoch, length, count in (
        counts_df.groupBy("epoch", valid_length).sum("count").collect()
    ):
        require(
            length is not None, f"every piece must have a length from 1 to {capacity}"
        )
        histograms[epoch][length] = count
    plans = [
        shortest_pack_first(histograms[epoch], capacity)
        for epoch in range(len(histograms))
    ]

    # Only per-bucket counts go through the per-length window, so even a skewed length is spread over all tasks.
    cumulative_df = counts_df.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY epoch, length ORDER BY slice) - count AS first",
    )
    starts_df = cumulative_df.groupBy("length", "slice").agg(
        F.expr("map_from_entries(collect_list((epoch, first))) AS starts")
    )
    rank_expr = "starts[epoch] + row_number() OVER (PARTITION BY length, slice, epoch ORDER BY lot) - 1 AS rank"
    rank_ranges_df = F.broadcast(
        pieces.sparkSession.createDataFrame(_build_rank_ranges(plans))
    )
    ranked_df = (
        bucketed_df.join(starts_df, ["length", "slice"])
        .selectExpr("*", rank_expr)
        .join(rank_ranges_df, ["epoch", "length"])
    )
    num_sequences = sum(pattern.sequences for plan in plans for pattern in plan)
    return unwrap_rows(
        ranked_df.filter("rank >= first_rank AND rank < end_rank"),
        sequence_id=F.expr(
            _permute_index_expr(
                "first_sequence + (rank - first_rank) DIV repeats", num_sequences
            )
        ),
        offset=F.expr("first_offset + (rank - first_rank) % repeats * length"),
    )


def assemble_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
    )
    sequences_df = (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumn("ids", padded_ids)
    )
    return sequences_df.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.length AS lengths"
    )


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack pieces, longest first, into the least-filled sequences, opening new sequences when none has room.

    Each length adds at most two patterns, so the result has at most ``2 * capacity`` patterns.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            assigned = min(remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.plus(length, assigned))
            if assigned < shortest.sequences:
                heapq.heappush(
                    patterns, shortest._replace(sequences=shortest.sequences - assigned)
                )
            remaining -= assigned
        # A new sequence is the only one with room, so fill it with pieces of this length before opening another.
        max_repeats = capacity // length
        for repeats, num_sequences in (
            (max_repeats, remaining // max_repeats),
            (remaining % max_repeats, 1),
        ):
            if repeats and num_sequences:
                heapq.heappush(
                    patterns,
                    Pattern(length * repeats, ((length, repeats),), num_sequences),
                )
    return sorted(patterns, reverse=True)


def _build_rank_ranges(plans: list[list[Pattern]]) -> pa.Table:
    """Build each run's rank range. A pattern's runs differ in length, so it has fewer than sqrt(2 * capacity) runs."""
    column_names = (
        "epoch",
        "length",
        "first_rank",
        "end_rank",
        "repeats",
        "first_sequence",
        "first_offset",
    )
    rows, next_rank, first_sequence = [], Counter(), 0
    for epoch, pattern in (
        (epoch, pattern) for epoch, plan in enumerate(plans) for pattern in plan
    ):
        offset = 0
        for length, repeats in pattern.runs:
            rank_range = (
                next_rank[epoch, length],
                next_rank[epoch, length] + repeats * pattern.sequences,
            )
            rows.append(
                dict(
                    zip(
                        column_names,
                        (epoch, length, *rank_range, repeats, first_sequence, offset),
                    )
                )
            )
            next_rank[epoch, length] = rank_range[1]
            offset += length * repeats
        first_sequence += pattern.sequences
    return pa.Table.from_pylist(
        rows, pa.schema([(name, pa.int64()) for name in column_names])
    )


def _permute_index_expr(index_expr: str, count: int) -> str:
    """Return SQL that permutes [0, ``count``) with a golden-ratio stride, so any output range is evenly mixed."""
    stride = round(count * (math.sqrt(5) - 1) / 2)
    while math.gcd(stride, count) != 1:
        stride += 1
    return f"bigint(CAST({index_expr} AS DECIMAL(19)) * {pow(stride, -1, count or 1)}BD % {count or 1})"


def _tokenize_and_split_batch(
    docs: pa.RecordBatch, vocabulary: Broadcast, end_id: int, capacity: int
) -> pa.RecordBatch:
    ids, doc_offsets = task_encoder(vocabulary.value).encode(docs["text"], end_id)
    doc_tokens = np.diff(doc_offsets)
    piece_offsets = sizes_to_offsets(-(-doc_tokens // capacity))
    doc_indices = offsets_to_parent_indices(piece_offsets)
    starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": to_binary_array(ids, sizes_to_offsets(lengths)),
            "doc_tokens": doc_tokens[doc_indices],
        }
    )
