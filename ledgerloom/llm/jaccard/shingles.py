"""Build each document's shingle set, ordered by ascending document frequency across the corpus.

Documents are hash-partitioned into chunks, which obtain corpus-wide counts through a ``Network``. Counts are returned
only for shingles that occur in multiple documents. All other shingles sort first and cannot match, so they are counted
but never stored. Each chunk is shingled again for ordering, since its shingles would take twice the space of its text.

Shingles are compared by 56 bits of their hash, and counted by their bucket plus 32 bits. A counter
collision only inflates a frequency, equally for all documents, so it cannot cause a missed match.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ledgerloom.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    split_words,
    segment_sums,
)
from ledgerloom.llm.jaccard.counting import MAX_COUNT, Network
from ledgerloom.llm.jaccard.filters import Similarity
from ledgerloom.llm.rows import row_key, sanitized_text
from ledgerloom.llm.tasks import (
    ROW_BYTES,
    ship_package,
    get_shuffle_partitions,
    iter_text_slices,
)

CHUNK_BYTES = 8 << 20

_MIN_TASK_BYTES = 256 << 10
_SETS_SCHEMA = (
    "doc_id bigint, content bigint, size bigint, fingerprint binary, shared binary"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LEVELS_PER_DOUBLING = 4


def build_ordered_sets(
    docs: DataFrame, similarity: Similarity, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return each row's ``key`` and the ``size`` of its shingle set.

    Rows with enough shared shingles to possibly match also get a ``fingerprint`` of the full set, and
    the ``shared`` shingles as sorted 64-bit integers whose top byte increases with their frequency.
    """
    spark = docs.sparkSession
    ship_package(spark)
    total_bytes = (
        docs.select(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)
        ).first()[0]
        or 0
    )
    n_tasks = min(get_shuffle_partitions(spark), 1 + total_bytes // _MIN_TASK_BYTES)
    network = Network.of_at_least(
        n_tasks * max(1, -(-total_bytes // (chunk_bytes * n_tasks))), n_tasks
    )
    texts = docs.select(row_key("text"), sanitized_text())
    chunked_texts = texts.selectExpr(
        "key.*", "text", f"int(pmod(xxhash64(key), {network.nodes})) AS chunk"
    )
    chunks = network.grouped(chunked_texts, "chunk")
    global_counts = network.exchange(
        chunks, lambda chunk: _count_chunk_shingles(chunk, similarity, network)
    )
    sets = chunks.cogroup(global_counts).applyInArrow(
        lambda chunk, counts: _order_chunk_shingles(chunk, counts, similarity, network),
        _SETS_SCHEMA,
    )
    return sets.selectExpr(
        "struct(doc_id, content) AS key", "size", "fingerprint", "shared"
    )


def frequency_level(doc_frequencies: np.ndarray) -> np.ndarray:
    """Quantise document frequencies to a shingle's top byte. The level is 0 for one row and is non-decreasing."""
    return (
        _LEVELS_PER_DOUBLING * np.log2(np.minimum(doc_frequencies, MAX_COUNT))
    ).astype(np.uint8)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text with fewer than ``width`` words yields one shingle."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    # Zero-pad each text so that a short text still fills one window.
    starts = offsets + width * np.arange(len(offsets))
    padded = np.zeros(starts[-1] + width, np.uint64)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded[np.arange(len(words)) + width * offsets_to_parent_indices(offsets)] = (
        word_hashes[encoded.indices.to_numpy()]
    )
    hashes = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        hashes = (hashes ^ padded[position : position + len(hashes)]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    lengths = np.diff(offsets)
    n_windows = np.maximum(lengths - width + 1, lengths > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(starts.tolist(), n_windows.tolist())
    )
    return [values[find_run_offsets(values)[:-1]] for values in sorted_hashes]


def _shingle_chunk(
    chunk: pa.Table, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    sets = [
        hashes
        for batch in iter_text_slices(chunk.to_batches())
        for hashes in compute_shingle_sets(batch["text"], similarity.words)
    ]
    return np.concatenate(sets), sizes_to_offsets([len(hashes) for hashes in sets])


def _count_chunk_shingles(
    chunk: pa.Table, similarity: Similarity, network: Network
) -> pa.Table:
    sorted_keys = np.sort(network.counters(_shingle_chunk(chunk, similarity)[0]))
    run_offsets = find_run_offsets(sorted_keys)
    return network.messages(
        0,
        chunk["chunk"][0].as_py(),
        sorted_keys[run_offsets[:-1]],
        np.diff(run_offsets),
    )


def _order_chunk_shingles(
    chunk: pa.Table, global_counts: pa.Table, similarity: Similarity, network: Network
) -> pa.Table:
    shingles, offsets = _shingle_chunk(chunk, similarity)
    counter_keys, totals, _ = network.unpacked(0, global_counts)
    indices = (
        pc.index_in(network.counters(shingles), pa.array(counter_keys))
        .fill_null(-1)
        .to_numpy()
    )
    levels = frequency_level(np.append(totals, 1))[indices]
    sizes = np.diff(offsets)
    n_shared = segment_sums(levels > 0, offsets)
    fingerprints = [None] * len(sizes)
    shared = [None] * len(sizes)
    for row in np.flatnonzero(
        (sizes > 0) & (n_shared >= similarity.least_shared(sizes))
    ):
        row_slice = slice(offsets[row], offsets[row + 1])
        ranked = np.sort(
            levels[row_slice].astype("<u8") << 56 | shingles[row_slice] >> 8
        )
        fingerprints[row], shared[row] = (
            xxh3_128_digest(shingles[row_slice]),
            ranked[-n_shared[row] :].tobytes(),
        )
    binary_columns = {
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "shared": pa.array(shared, pa.binary()),
    }
    return pa.table(
        {"doc_id": chunk["doc_id"], "content": chunk["content"], "size": sizes}
        | binary_columns
    )
