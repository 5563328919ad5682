"""Helpers for texts or lists stored as a flat array plus ``offsets``: item i is ``offsets[i]:offsets[i + 1]``."""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode has no letters or digits at or above this code point.
ALPHABET_SIZE = 0x34000

_WHITESPACE_PATTERN = re.compile(rb"\s")


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive items with the given sizes."""
    return np.cumulative_sum(np.asarray(sizes, np.int64), include_initial=True)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each flat element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges ``[starts, ends)`` into parallel arrays of range indices and values."""
    offsets = sizes_to_offsets(ends - starts)
    parent_indices = offsets_to_parent_indices(offsets)
    return (
        parent_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[parent_indices],
    )


def find_equal_ranges(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end index of each value's occurrences in a sorted array."""
    return np.searchsorted(sorted_values, values), np.searchsorted(
        sorted_values, values, "right"
    )


def iter_bounded_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of whole items totaling at most ``max_elements`` elements. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each item's values, or 0 for an empty item."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def flatten_bytes(items: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of non-null string or binary values, without copying the bytes."""
    large_items = items.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_items.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_items) + 1, 8 * large_items.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per item, holding the raw bytes of its elements."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts on ASCII whitespace only, and return the words and each text's offset into them."""
    lists = pc.ascii_split_whitespace(texts)
    parts = lists.flatten()
    is_word = pc.binary_length(parts).to_numpy() > 0
    offsets = sizes_to_offsets(segment_sums(is_word, lists.offsets.to_numpy()))
    return parts if is_word.all() else parts.filter(is_word), offsets


def iter_text_chunks(text: bytes | memoryview, chunk_size: int) -> Iterator[bytes]:
    """Yield chunks of a UTF-8 text, each ending at the first ASCII whitespace after ``chunk_size`` bytes."""
    start = 0
    while start < len(text):
        match = _WHITESPACE_PATTERN.search(text, start + chunk_size)
        end = match.end() if match else len(text)
        yield bytes(text[start:end])
        start = end


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in line feeds and return the code points, clipped to below ``ALPHABET_SIZE``, and offsets."""
    joined = "".join(f"\n{text}\n" for text in texts)
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return np.minimum(code_points, ALPHABET_SIZE - 1), sizes_to_offsets(
        [len(text) + 2 for text in texts]
    )


@cache
def in_category(*prefixes: str) -> np.ndarray:
    """Return a mask of the code points whose Unicode category starts with one of the prefixes, such as L or Lu."""
    return np.array(
        [
            unicodedata.category(chr(code_point)).startswith(prefixes)
            for code_point in range(ALPHABET_SIZE)
        ]
    )


@cache
def lower_case() -> np.ndarray:
    """Return a lookup table from each code point to its lowercase code point."""
    return np.array(
        [ord(chr(code_point).lower()[0]) for code_point in range(ALPHABET_SIZE)],
        np.uint32,
    )
