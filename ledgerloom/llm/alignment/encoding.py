"""Encode texts with a byte-level vocabulary (A) and a SentencePiece model (B), and align the two tokenizations."""

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerloom.llm.alignment.diagonals import align
from ledgerloom.llm.arrays import to_binary_array, sizes_to_offsets, flatten_bytes
from ledgerloom.llm.tokens import (
    ENCODING_SLICE_BYTES,
    WordCache,
    keeps_tokens_within_words,
    load_tokenizer,
    find_word_boundaries,
    encode_words,
)

# Appending this protobuf field to a serialized model stops its normalizer from adding or dropping spaces.
_KEEP_SPACES_PROTO = b"\x1a\x04\x18\x00\x20\x00"
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class Aligner:
    """Aligns two tokenizers' output. Texts are split at boundaries no token can span; only uncached words are encoded."""

    def __init__(
        self, vocabulary: str, model: bytes, window_bytes: int = ENCODING_SLICE_BYTES
    ) -> None:
        self._a = load_tokenizer(vocabulary)
        self._b = SentencePieceProcessor(model_proto=model + _KEEP_SPACES_PROTO)
        self._a.encode_special_tokens = True
        self._by_word = keeps_tokens_within_words(json.loads(vocabulary))
        self._window_bytes = window_bytes
        pieces = _decode_sentencepiece_vocab(self._b)
        self._spellings = pa.array(
            _decode_byte_level_vocab(self._a), pa.binary()
        ), pa.array(pieces, pa.binary())
        self._sizes = [
            pc.binary_length(token_bytes).to_numpy() for token_bytes in self._spellings
        ]
        self._within_piece = np.zeros((256, 256), bool)
        for byte_pair in {
            byte_pair for piece in pieces for byte_pair in pairwise(piece)
        }:
            self._within_piece[byte_pair] = True
        self._memory = WordCache(self._encode_words)

    def align_texts(self, texts: pa.Array) -> list[pa.Array]:
        """Return the A ids, B ids and link codes of non-null texts, each as one binary value per text.

        All three are empty for a text that does not round-trip exactly through both tokenizers.
        """
        data, text_offsets = flatten_bytes(texts)
        chunks, counts = [], 0
        for boundaries in self._windows(data, text_offsets):
            word_offsets = np.searchsorted(
                boundaries, text_offsets.clip(boundaries[0], boundaries[-1])
            )
            values, offsets = self._align_words(
                to_binary_array(data, boundaries), word_offsets
            )
            chunks.append(values)
            counts += np.diff(offsets)
        *sizes, decoded_sizes = counts
        columns = (
            to_binary_array(np.concatenate(values), sizes_to_offsets(size))
            for values, size in zip(zip(*chunks), sizes)
        )
        is_lossless = decoded_sizes == np.diff(text_offsets)
        return [
            column if is_lossless.all() else pc.if_else(is_lossless, column, b"")
            for column in columns
        ]

    def _windows(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the word boundaries of each window, at least once. A window grows only to fit an oversized word."""
        start, window_size = 0, self._window_bytes
        while True:
            end = min(start + window_size, len(data))
            boundaries = start + self._cuts(
                data[start:end], text_offsets.clip(start, end) - start
            )
            if end == len(data):
                yield boundaries
                return
            yield boundaries[:-1]
            start = int(boundaries[-2])
            window_size = self._window_bytes if len(boundaries) > 2 else 2 * window_size

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        if not self._by_word:
            return np.unique(text_offsets)
        boundaries = find_word_boundaries(data, text_offsets)
        is_safe = np.ones(len(boundaries), bool)
        is_safe[1:-1] = ~self._within_piece[
            data[boundaries[1:-1] - 1], data[boundaries[1:-1]]
        ]
        is_safe[np.searchsorted(boundaries, text_offsets)] = True
        return boundaries[is_safe]

    def _align_words(
        self, words: pa.Array, word_offsets: np.ndarray
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return the A ids, B ids and link codes, plus per-text offsets into each of them and into the decoded bytes."""
        encodings = self._memory.recall(words).flatten()
        ids = [
            encoding.flatten().to_numpy().astype("<u4", copy=False)
            for encoding in encodings
        ]
        token_offsets_a, token_offsets_b = (
            encoding.offsets.to_numpy()[word_offsets] for encoding in encodings
        )
        byte_offsets_a, byte_offsets_b = (
            sizes_to_offsets(sizes.take(token_ids))
            for sizes, token_ids in zip(self._sizes, ids)
        )
        codes, link_offsets = align(byte_offsets_a[1:], byte_offsets_b[1:])
        return [*ids, codes], [
            token_offsets_a,
            token_offsets_b,
            link_offsets[token_offsets_a],
            byte_offsets_a[token_offsets_a],
        ]

    def _encode_words(self, words: pa.Array) -> pa.StructArray:
        """Encode words with both tokenizers. A word that fails either round trip gets no ids, so its text decodes short."""
        piece_ids = self._b.encode(words.cast(pa.string()).to_pylist(), num_threads=1)
        encodings = encode_words(self._a, words), pa.array(
            piece_ids, pa.list_(pa.uint32())
        )
        decoded_a, decoded_b = (
            pc.binary_join(
                pa.ListArray.from_arrays(
                    encoding.offsets, token_bytes.take(encoding.flatten())
                ),
                b"",
            )
            for encoding, token_bytes in zip(encodings, self._spellings)
        )
        is_lossless = pc.and_(pc.equal(decoded_a, words), pc.equal(decoded_b, words))
        valid_encodings = [
            pc.if_else(is_lossless, encoding, pa.scalar([], encoding.type))
            for encoding in encodings
        ]
        return pa.StructArray.from_arrays(valid_encodings, ["a", "b"])


@lru_cache(maxsize=1)
def task_aligner(vocabulary: str, model: bytes) -> Aligner:
    """Return the worker's cached aligner, which is reused across tasks."""
    return Aligner(vocabulary, model)


def _decode_byte_level_vocab(tokenizer: Tokenizer) -> list[bytes]:
    """Return each token's bytes. The vocabulary stores printable bytes as is and the rest as code points from 256 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    code_point_to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [
        token.translate(code_point_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def _decode_sentencepiece_vocab(model: SentencePieceProcessor) -> list[bytes]:
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for piece_id, piece in enumerate(
            model.id_to_piece(list(range(model.vocab_size())))
        )
    ]
