"""Tokenization, skip-edge construction and feature extraction for the PII tagger."""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import (
    to_code_points,
    sizes_to_offsets,
    in_category,
    lower_case,
    find_run_offsets,
    segment_sums,
)

# Bit flags for a token's character classes. Joiners count only between letters or digits.
_LOWER, _UPPER, _DIGIT = 1, 2, 4
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT
_JOINER_FLAGS = {".": 8, "-_/+": 16, "@": 32}
_CAPITALISED = 64
_NUM_SHAPES = 128

# Bit flags for the separators between two tokens. Other symbols are ignored.
_STOP, _LINE_FEED = 1, 2
_GAP_FLAGS = {
    ".!?": _STOP,
    "\n": _LINE_FEED,
    ",;": 4,
    ":=": 8,
    "\"'“”‘’«»": 16,
    "()": 32,
    "+": 64,
}
_NUM_GAP_TYPES = 128

_MAX_TOKEN_LENGTH = 24
_PHRASE_TOKENS = 4
_POSITION_WEIGHTS = (
    np.random.default_rng(0).integers(1 << 63, size=64, dtype=np.uint64) * 2 + 1
)


class TokenFeatures(NamedTuple):
    """The tagger's input features for a batch of tokens.

    Attributes:
        columns: One (per-token values, cardinality) pair for each categorical feature.
        telling: Indices of mentions with context, meaning a nearby cue or word-list entry.
        echoes: Mask of repeat mentions: those without context, except the first mention of a form that never has
            context. Their features would double-count the form's shape, so they are labelled via skip edges only.
    """

    columns: list[tuple[np.ndarray, int]]
    telling: np.ndarray
    echoes: np.ndarray


class Tokens:
    """The tokens of a batch of texts, as flat arrays. A token is letters and digits with single joiners such as dots.

    Attributes:
        owners, starts, ends: Each token's text index, and its offsets within that text in code points.
        forms: Hash of each token's letters and digits, so mentions match regardless of case and joiners.
        opens_line: Whether the token is the first on its line. Chain edges do not cross lines.
        earlier, later: Skip edge endpoints. Each capitalised or numeric token links only to the next mention
            of its form in the same text, so the edge count stays linear however often a form repeats.
        first_mentions, last_mentions: The first and last mention of each form, even if it has no skip edges.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        code_points, text_offsets = to_code_points(texts)
        char_classes = _build_char_class_table().take(code_points)
        is_alnum = char_classes & _ALPHANUMERIC > 0
        in_token = is_alnum | (char_classes > 0) & np.roll(is_alnum, 1) & np.roll(
            is_alnum, -1
        )
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        self.owners = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
        )
        text_starts = text_offsets[self.owners] + 1
        self.starts = starts - text_starts
        self.ends = ends - text_starts

        is_capitalised = char_classes[starts] == _UPPER
        self._shapes = np.bitwise_or.reduceat(
            char_classes * in_token, starts
        ) | is_capitalised * np.uint8(_CAPITALISED)
        self._gaps = np.bitwise_or.reduceat(
            _build_gap_flag_table().take(code_points) * ~in_token, np.append(0, ends)
        )
        self._sizes = np.add.reduceat(is_alnum, starts, dtype=np.int32)
        self.opens_line = self._gaps[:-1] & _LINE_FEED > 0
        self.forms = _hash_tokens(lower_case().take(code_points[is_alnum]), self._sizes)

        mentions = np.flatnonzero(
            is_capitalised | (self._shapes & _DIGIT > 0) & (self._sizes > 3)
        )
        mentions = mentions[np.argsort(self.forms[mentions], kind="stable")]
        entity_keys = self.forms[mentions] + self.owners[mentions].astype(np.uint64)
        same_as_next = entity_keys[:-1] == entity_keys[1:]
        entity_offsets = find_run_offsets(entity_keys)
        self._mentions = mentions
        self._entity_edges = entity_offsets
        self.earlier = mentions[:-1][same_as_next]
        self.later = mentions[1:][same_as_next]
        self.first_mentions = mentions[entity_offsets[:-1]]
        self.last_mentions = mentions[entity_offsets[1:] - 1]

    def __len__(self) -> int:
        return len(self.starts)

    def features(
        self, cues: np.ndarray, word_lists: Sequence[np.ndarray] = ()
    ) -> TokenFeatures:
        """Extract features. ``cues`` are the sorted forms of words that signal PII in the entire following phrase.

        Each phrase also gets ``word_lists`` membership features for its first word, its last word and the next word.
        """
        shapes = self._shapes
        gap_before = self._gaps[:-1]
        gap_after = self._gaps[1:]
        n_cues = len(cues) + 1
        cue_positions = np.searchsorted(cues, self.forms)
        cue_ids = np.where(
            np.append(cues, np.uint64(0))[cue_positions] == self.forms,
            cue_positions + 1,
            0,
        )
        class_length_ids = (shapes & _ALPHANUMERIC).astype(np.intp) * (
            _MAX_TOKEN_LENGTH + 1
        ) + np.minimum(self._sizes, _MAX_TOKEN_LENGTH)
        n_class_lengths = (_ALPHANUMERIC + 1) * (_MAX_TOKEN_LENGTH + 1)
        after_stop = gap_before & _STOP > 0
        previous_cue_ids = self._previous(cue_ids)
        is_candidate = (shapes & (_CAPITALISED | _DIGIT) > 0) & (cue_ids == 0)
        heads, tails = self._phrases(is_candidate)
        near_cue = np.where(previous_cue_ids > 0, 2 * previous_cue_ids + after_stop, 0)[
            heads
        ]
        far_cue = (self._previous(previous_cue_ids) * ~after_stop)[heads]
        list_ids = np.zeros(len(self), np.intp)
        n_lists = len(word_lists) + 1
        lookup_indices = np.flatnonzero(is_candidate | self._previous(is_candidate))
        for list_id, forms in enumerate(word_lists, 1):
            list_ids[lookup_indices[np.isin(self.forms[lookup_indices], forms)]] = (
                list_id
            )
        first_word_feature = (
            list_ids[heads] * (tails > heads) * (shapes[tails] & _DIGIT == 0)
        )
        last_word_feature = (
            (2 * list_ids[tails] + (shapes[heads] == _DIGIT))
            * (tails > heads)
            * (list_ids[tails] > 0)
        )
        next_word_feature = (
            np.roll(list_ids * (gap_before == 0), -1)[tails] * is_candidate
        )
        context_features = [
            (near_cue, 2 * n_cues),
            (far_cue, n_cues),
            (first_word_feature, n_lists),
            (last_word_feature, 2 * n_lists),
        ]
        context_features.append((next_word_feature, n_lists))
        has_context = sum(values[self._mentions] for values, _ in context_features) > 0
        is_repeat = np.zeros(len(self), bool)
        is_repeat[self._mentions] = ~has_context
        is_repeat[
            self.first_mentions[segment_sums(has_context, self._entity_edges) == 0]
        ] = False
        lexical_features = [
            (shapes, _NUM_SHAPES),
            (class_length_ids, n_class_lengths),
            (cue_ids, n_cues),
            (list_ids * is_candidate, n_lists),
        ]
        gap_features = [(gap_before, _NUM_GAP_TYPES), (gap_after, _NUM_GAP_TYPES)]
        neighbour_features = [
            (self._previous(shapes), _NUM_SHAPES),
            (np.roll(shapes * ~self.opens_line, -1), _NUM_SHAPES),
        ]
        return TokenFeatures(
            [*lexical_features, *gap_features, *neighbour_features, *context_features],
            self._mentions[has_context],
            is_repeat,
        )

    def _previous(self, values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * ~self.opens_line

    def _phrases(self, is_candidate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index of each token's phrase: a short run of candidates, such as a full name."""
        continues_phrase = (
            is_candidate & self._previous(is_candidate) & (self._gaps[:-1] == 0)
        )
        positions = np.arange(len(self))
        offsets = np.append(np.flatnonzero(~continues_phrase), len(self))
        heads = np.repeat(offsets[:-1], np.diff(offsets))
        tails = np.repeat(offsets[1:] - 1, np.diff(offsets))
        return np.maximum(heads, positions - _PHRASE_TOKENS + 1), np.minimum(
            tails, positions + _PHRASE_TOKENS - 1
        )


def _hash_tokens(code_points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    starts = sizes_to_offsets(sizes)[:-1]
    positions = np.arange(len(code_points)) - np.repeat(starts, sizes)
    return np.add.reduceat(
        _POSITION_WEIGHTS.take(positions & (len(_POSITION_WEIGHTS) - 1)) * code_points,
        starts,
    )


@cache
def _build_char_class_table() -> np.ndarray:
    category_masks = [in_category("Lu"), in_category("L", "M"), in_category("Nd")]
    return _set_char_flags(
        np.select(category_masks, [_UPPER, _LOWER, _DIGIT]).astype(np.uint8),
        _JOINER_FLAGS,
    )


@cache
def _build_gap_flag_table() -> np.ndarray:
    return _set_char_flags(np.zeros_like(_build_char_class_table()), _GAP_FLAGS)


def _set_char_flags(table: np.ndarray, flags: dict[str, int]) -> np.ndarray:
    for characters, flag in flags.items():
        table[list(map(ord, characters))] = flag
    return table
