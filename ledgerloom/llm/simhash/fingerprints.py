"""SimHash (Charikar, 2002): each bit of a fingerprint is the majority vote of the shingles' hashes."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from ledgerloom.llm.arrays import flatten_bytes, iter_text_chunks
from ledgerloom.llm.rows import doc_id, sanitized_text
from ledgerloom.llm.tasks import map_texts
from ledgerloom.rules import require

FINGERPRINT_BITS = 64

_WINDOW_BYTES = 1 << 18


def fingerprint_texts(docs: DataFrame, words: int = 4, seed: int = 42) -> DataFrame:
    """Return each row's ``doc_id`` and the 64-bit SimHash ``fingerprint`` of its ``text`` as a bigint.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``words`` words is hashed with
    XXH64 and weighted by its frequency, and tied bits resolve to 0. A text with fewer words forms a single
    shingle; null, empty or blank text has fingerprint 0. Long texts are processed in chunks, never truncated.
    """
    require(words > 0, "a shingle needs at least one word")
    batch_fn = partial(_compute_fingerprints, words=words, seed=seed)
    return map_texts(
        docs.select(doc_id(), sanitized_text()),
        batch_fn,
        "doc_id bigint, fingerprint bigint",
    )


def fingerprint(
    text: bytes | memoryview, words: int, seed: int, window_bytes: int = _WINDOW_BYTES
) -> int:
    """Compute the SimHash fingerprint of UTF-8 text as a signed integer."""
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, words, window_bytes):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _iter_shingles(
    text: bytes | memoryview, shingle_size: int, window_bytes: int
) -> Iterator[Iterable[bytes]]:
    """Yield the shingles ending in each chunk. Chunks end on word boundaries, and trailing words carry over."""
    words: list[bytes] = []
    for chunk in iter_text_chunks(text, window_bytes):
        if new_words := chunk.lower().split():
            words = words[max(len(words) - shingle_size + 1, 0) :] + new_words
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
            )
    if 0 < len(words) < shingle_size:
        yield [b" ".join(words)]


def _compute_fingerprints(
    docs: pa.RecordBatch, words: int, seed: int
) -> pa.RecordBatch:
    content, offsets = flatten_bytes(docs["text"])
    fingerprints = [
        fingerprint(content.data[start:end], words, seed)
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.record_batch(
        {"doc_id": docs["doc_id"], "fingerprint": pa.array(fingerprints, pa.int64())}
    )
