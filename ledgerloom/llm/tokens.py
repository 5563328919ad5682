"""Tokenize text with a ``tokenizers`` vocabulary file, caching the ids of each distinct word per worker."""

import json
import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerloom.llm.arrays import to_binary_array, flatten_bytes

# Larger than other text slices because each slice requires a full scan of the word cache.
ENCODING_SLICE_BYTES = 4 << 20

_WORD_CACHE_BYTES = 40 << 20
_WORDS_PER_CALL = 4096

# Tokenizer steps that never produce a token spanning a boundary from ``find_word_boundaries``.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SUPPORTED_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)

# Lead bytes of UTF-8 characters that may be whitespace.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file to the executors. Its size is independent of the data volume."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class WordCache:
    """Caches the per-word results of a vectorized function, up to ``max_bytes``."""

    def __init__(
        self,
        compute_fn: Callable[[pa.Array], pa.Array],
        max_bytes: int = _WORD_CACHE_BYTES,
    ) -> None:
        self._work_out = compute_fn
        self._limit = max_bytes
        self._words = pa.array([], pa.binary())
        self._results = compute_fn(self._words)

    def recall(self, words: pa.Array) -> pa.Array:
        """Return each word's result. A full cache evicts its newer half, since words first seen later are rarer."""
        while (
            len(self._words) and self._words.nbytes + self._results.nbytes > self._limit
        ):
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        requested = words.dictionary_encode()
        dictionary_indices = (
            pc.index_in(self._words, requested.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dictionary_indices >= 0)
        slots = np.full(len(requested.dictionary), -1)
        slots[dictionary_indices[hits]] = hits
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        self._learn(requested.dictionary.take(misses))
        return self._results.take(slots).take(requested.indices)

    def _learn(self, words: pa.Array) -> None:
        results = [
            self._work_out(words.slice(i, _WORDS_PER_CALL))
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        self._words, self._results = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._results, *results])


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer config guarantees that tokens never span word boundaries, texts are split into words
    and only uncached words are tokenized. Otherwise, whole texts are passed to the tokenizer.
    """

    def __init__(
        self, vocabulary: str, remembered_bytes: int = _WORD_CACHE_BYTES
    ) -> None:
        tokenizer = load_tokenizer(vocabulary)
        self.by_word = keeps_tokens_within_words(json.loads(vocabulary))
        # A special token terminates the preceding text, so the whitespace before it must not be split.
        self._special_starts = [
            token.content.encode()[0]
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._memory = WordCache(
            lambda words: encode_words(tokenizer, words), remembered_bytes
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each. Return the flattened ids and per-text offsets."""
        content, text_offsets = flatten_bytes(texts)
        boundaries = (
            find_word_boundaries(content, text_offsets, self._special_starts)
            if self.by_word
            else np.unique(text_offsets)
        )
        encoded = self._memory.recall(to_binary_array(content, boundaries))
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ]
        ids = np.insert(encoded.flatten().to_numpy(), token_offsets[1:], end_id)
        return ids.astype("<u4", copy=False), token_offsets + np.arange(
            len(token_offsets)
        )


@lru_cache(maxsize=1)
def task_encoder(vocabulary: str) -> Encoder:
    """Return the worker's cached encoder, which is reused across tasks."""
    return Encoder(vocabulary)


def load_tokenizer(vocabulary: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded by default to match the task's one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return the token ids of each UTF-8 encoded word."""
    encodings = tokenizer.encode_batch_fast(
        words.cast(pa.string()).to_pylist(), add_special_tokens=False
    )
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


def find_word_boundaries(
    content: np.ndarray,
    text_offsets: np.ndarray,
    special_lead_bytes: Sequence[int] = (),
) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Texts are split before a space that precedes a word, on both sides of a newline that precedes a word,
    and before a period or comma that follows an ASCII letter.
    """
    is_boundary = np.zeros(len(content) + 1, bool)
    current_bytes = content[:-1]
    next_bytes = content[1:]
    precedes_word = np.isin(
        np.arange(256), [*_WHITESPACE_LEAD_BYTES, *special_lead_bytes], invert=True
    )[next_bytes]
    is_newline = (current_bytes == ord("\n")) & precedes_word
    is_letter = (current_bytes | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[:-2] = is_newline | (current_bytes == ord(" ")) & precedes_word
    is_boundary[1:-1] |= is_newline | is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    # The byte after the end of a text belongs to the next text and must not create a boundary.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def keeps_tokens_within_words(config: dict) -> bool:
    """Check that no token can span a boundary from ``find_word_boundaries`` under this tokenizer config."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            config[stage].get(sequence_key, [config[stage]])
            if config.get(stage)
            else []
        )

    def matches_any(step: dict, *specs: dict) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    byte_level_spec, split_spec = _SUPPORTED_PRE_TOKENIZERS
    first_step, *other_steps = [
        *(get_steps("pre_tokenizer", "pretokenizers") or [{}]),
        *get_steps("normalizer", "normalizers"),
    ]
    added_tokens_safe = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n.,")
        for token in config.get("added_tokens", [])
    )
    if matches_any(first_step, byte_level_spec):
        return added_tokens_safe and not other_steps
    return (
        added_tokens_safe
        and matches_any(first_step, split_spec)
        and all(matches_any(step, *_WORD_LOCAL_NORMALIZERS) for step in other_steps)
    )
