"""Read stored alignments as token id pairs, and serialize their groups to text."""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerloom.llm.alignment.diagonals import A_ENDS, B_ENDS, BOTH_END
from ledgerloom.llm.arrays import to_binary_array, sizes_to_offsets, flatten_bytes

LINKS_PER_CHUNK = 1 << 18

# The separator after an id: within a side, at the end of a group's A side, of a group, and of a document.
_SEPARATORS = (",", "|", ";", "")


class LinkChunk(NamedTuple):
    """A slice of an alignment batch that contains only complete groups.

    Attributes:
        at_a: The index of each link's A token, followed by the token count. ``at_b`` is the same for B.
        edges: The offsets of every document in the batch into this chunk's links.
    """

    ids_a: np.ndarray
    ids_b: np.ndarray
    codes: np.ndarray
    at_a: np.ndarray
    at_b: np.ndarray
    edges: np.ndarray

    def pairs(self) -> np.ndarray:
        """Pack each link's two token ids into one int64, with the A id in the upper 32 bits."""
        return self.ids_a.take(self.at_a[:-1]).astype(np.int64) << 32 | self.ids_b.take(
            self.at_b[:-1]
        )


def iter_link_chunks(
    batch: pa.RecordBatch, chunk_size: int = LINKS_PER_CHUNK
) -> Iterator[LinkChunk]:
    """Yield a batch's links in chunks of about ``chunk_size``, regardless of document length."""
    ids_a, ids_b = (
        flatten_bytes(batch[column])[0].view("<u4") for column in ("ids_a", "ids_b")
    )
    all_codes, offsets = flatten_bytes(batch["links"])
    is_group_end, start = all_codes == BOTH_END, 0
    while start < len(all_codes):
        last = min(start + chunk_size, len(all_codes)) - 1
        end = last + int(is_group_end[last:].argmax()) + 1
        codes = all_codes[start:end]
        index_a = sizes_to_offsets(codes != B_ENDS)
        index_b = sizes_to_offsets(codes != A_ENDS)
        yield LinkChunk(
            ids_a[: index_a[-1]],
            ids_b[: index_b[-1]],
            codes,
            index_a,
            index_b,
            offsets.clip(start, end) - start,
        )
        ids_a = ids_a[index_a[-1] :]
        ids_b = ids_b[index_b[-1] :]
        start = end


class GroupWriter:
    """Serializes a batch's groups to one string per document: ``a1,a2|b1;a3|b2,b3``. Chunks must be written in order."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self._links_left = batch["n_links"].to_numpy().copy()
        self._sizes = np.zeros(batch.num_rows, np.int64)
        self._content = bytearray()

    def write(self, chunk: LinkChunk) -> None:
        """Append the next chunk."""
        group_offsets = np.append(0, np.flatnonzero(chunk.codes == BOTH_END) + 1)
        offsets_a = chunk.at_a[group_offsets]
        offsets_b = chunk.at_b[group_offsets]
        entries = np.empty(offsets_a[-1] + offsets_b[-1], np.uint32)
        entries[
            np.arange(offsets_a[-1]) + np.repeat(offsets_b[:-1], np.diff(offsets_a))
        ] = chunk.ids_a
        entries[
            np.arange(offsets_b[-1]) + np.repeat(offsets_a[1:], np.diff(offsets_b))
        ] = chunk.ids_b
        entries *= len(_SEPARATORS)
        entries[offsets_a[1:] + offsets_b[:-1] - 1] += _SEPARATORS.index("|")
        entries[offsets_a[1:] + offsets_b[1:] - 1] += _SEPARATORS.index(";")
        doc_offsets = chunk.at_a[chunk.edges] + chunk.at_b[chunk.edges]
        link_counts = np.diff(chunk.edges)
        self._links_left -= link_counts
        entries[
            doc_offsets[1:][(link_counts > 0) & (self._links_left == 0)] - 1
        ] += _SEPARATORS.index("") - _SEPARATORS.index(";")
        data, byte_offsets = flatten_bytes(
            _build_id_strings(int(entries.max()).bit_length()).take(entries)
        )
        self._content += data.data
        self._sizes += np.diff(byte_offsets[doc_offsets])

    def texts(self) -> pa.Array:
        """Return the output written so far, one string per document."""
        return to_binary_array(
            np.frombuffer(self._content, np.uint8), sizes_to_offsets(self._sizes)
        ).view(pa.string())


@lru_cache
def _build_id_strings(bits: int) -> pa.Array:
    """Build a lookup table of every decimal id with every separator, covering all entries that fit in ``bits`` bits."""
    return pa.array(
        [
            f"{token_id}{sep}"
            for token_id in range(2**bits // len(_SEPARATORS) + 1)
            for sep in _SEPARATORS
        ]
    )
