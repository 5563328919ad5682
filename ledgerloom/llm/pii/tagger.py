"""A skip-chain conditional random field (Sutton and McCallum, 2004) that labels tokens as PII.

In addition to chain edges between adjacent tokens, skip edges link mentions of the same name or number in a text.
For example, "Dr. Okafor" in the first line also causes a standalone "Okafor" to be tagged pages later.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.arrays import find_run_offsets
from ledgerloom.llm.pii.features import TokenFeatures, Tokens
from ledgerloom.llm.pii.inference import BeliefPropagation, chain_edge_mask
from ledgerloom.llm.pii.patterns import Span

Example = tuple[str, Sequence[Span]]

# A word is a cue if a span starts within the next two tokens at least this often, and in at least half its occurrences.
# Occurrences before a non-PII word-list entry are excluded, since the word-list features disambiguate those.
_MIN_CUE_OCCURRENCES = 3
# These limits keep message products within float32 range.
_CHAIN_WEIGHT_LIMIT = 4.0
_SKIP_WEIGHT_LIMIT = 10.0
_MIN_SCORE = -30.0
_LEARNING_RATE = 0.3
_MOMENTUM = 0.5
_SQUARE_MOMENTUM = 0.7
_WEIGHT_DECAY = 0.1
# Bias of a context-free repeat mention towards non-PII. It takes hundreds of them to outweigh a cued mention.
_ECHO_SCORE = 0.01

WINDOW_CHARACTERS = 1 << 17
_WHITESPACE = re.compile(r"\s")


@dataclass
class Tagger:
    """A trained CRF model. Label 0 is non-PII, and label i is ``kinds[i - 1]``."""

    kinds: tuple[str, ...]
    cues: np.ndarray
    word_lists: list[np.ndarray]
    feature_weights: list[np.ndarray]
    chain_weights: np.ndarray
    skip_weights: np.ndarray
    sweeps: int = 4

    def beliefs(
        self,
        tokens: Tokens,
        features: TokenFeatures,
        *external_messages: tuple[np.ndarray, np.ndarray],
    ) -> BeliefPropagation:
        """Run belief propagation. ``external_messages`` are (token indices, messages) pairs from other windows."""
        scores = np.zeros((len(self.kinds) + 1, len(tokens)), np.float32)
        for weights, (values, _) in zip(self.feature_weights, features.columns):
            scores += weights.take(values, axis=1)
        scores[0, features.echoes], scores[1:, features.echoes] = _ECHO_SCORE, 0
        for receivers, messages in external_messages:
            scores[:, receivers] += np.log(messages)
        unary = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_SCORE))
        edge_potentials = np.exp(self.chain_weights), np.exp(self.skip_weights)
        return BeliefPropagation(
            tokens, unary, *edge_potentials, self.sweeps, features.echoes
        )

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the marginal label probabilities for each token."""
        return self.beliefs(
            tokens, tokens.features(self.cues, self.word_lists)
        ).marginals()

    def tag(
        self, texts: Sequence[str], window: int = WINDOW_CHARACTERS
    ) -> list[list[Span]]:
        """Return each text's PII spans: runs of tokens on one line that share the same most likely kind."""
        if len(texts) == 1 and len(texts[0]) > window:
            return [
                sorted(self._tag_long(texts[0], window), key=lambda span: span.start)
            ]
        tokens = Tokens(texts)
        return self._spans(tokens, self.marginals(tokens), len(texts))

    def _tag_long(self, text: str, window: int) -> Iterator[Span]:
        """Tag a long text in a forward and a backward pass, carrying each form's skip messages between windows."""
        skip = np.exp(self.skip_weights)
        uniform_message = np.ones(len(self.kinds) + 1, np.float32)
        window_states = []

        def featurize(window_slice: slice) -> tuple[Tokens, TokenFeatures]:
            tokens = Tokens([text[window_slice]])
            return tokens, tokens.features(self.cues, self.word_lists)

        def get_incoming_messages(tokens: Tokens, messages_by_form: dict) -> np.ndarray:
            forms = tokens.forms[tokens.first_mentions].tolist()
            return (
                np.array(
                    [messages_by_form.get(form, uniform_message) for form in forms]
                )
                .reshape(-1, len(uniform_message))
                .T
            )

        def compute_outgoing_messages(
            tokens: Tokens, beliefs: np.ndarray
        ) -> Iterator[tuple[int, np.ndarray]]:
            return zip(
                tokens.forms[tokens.first_mentions].tolist(),
                (skip @ beliefs / beliefs.sum(axis=0)).T,
            )

        window_slices = list(_windows(text, window))
        forward_messages = {}
        backward_messages = {}
        forms_with_context = {
            form
            for tokens, features in map(featurize, window_slices)
            for form in tokens.forms[features.telling].tolist()
        }
        for window_slice in window_slices:
            tokens, features = featurize(window_slice)
            without_context = np.setdiff1d(tokens.first_mentions, features.telling)
            repeat_mentions = without_context[
                [
                    form in forms_with_context or form in forward_messages
                    for form in tokens.forms[without_context].tolist()
                ]
            ]
            features.echoes[repeat_mentions] = True
            window_states.append(
                (
                    window_slice,
                    repeat_mentions,
                    from_earlier := get_incoming_messages(tokens, forward_messages),
                )
            )
            marginals = self.beliefs(
                tokens, features, (tokens.first_mentions, from_earlier)
            ).marginals()
            forward_messages.update(
                compute_outgoing_messages(tokens, marginals[:, tokens.last_mentions])
            )
        for window_slice, repeat_mentions, from_earlier in reversed(window_states):
            tokens, features = featurize(window_slice)
            features.echoes[repeat_mentions] = True
            external_messages = (tokens.first_mentions, from_earlier), (
                tokens.last_mentions,
                get_incoming_messages(tokens, backward_messages),
            )
            marginals = self.beliefs(tokens, features, *external_messages).marginals()
            backward_messages.update(
                compute_outgoing_messages(
                    tokens, marginals[:, tokens.first_mentions] / from_earlier
                )
            )
            for kind, start, end in self._spans(tokens, marginals, 1)[0]:
                yield Span(kind, window_slice.start + start, window_slice.start + end)

    def _spans(
        self, tokens: Tokens, marginals: np.ndarray, n_texts: int
    ) -> list[list[Span]]:
        labels = marginals.argmax(axis=0)
        run_offsets = find_run_offsets(
            labels + (len(self.kinds) + 1) * np.cumsum(tokens.opens_line)
        )
        is_pii = labels[run_offsets[:-1]] > 0
        spans: list[list[Span]] = [[] for _ in range(n_texts)]
        for start, end in zip(run_offsets[:-1][is_pii], run_offsets[1:][is_pii]):
            span = Span(
                self.kinds[labels[start] - 1],
                int(tokens.starts[start]),
                int(tokens.ends[end - 1]),
            )
            spans[tokens.owners[start]].append(span)
        return spans


def train(
    examples: Sequence[Example],
    word_lists: Sequence[Sequence[str]] = (),
    steps: int = 90,
) -> Tagger:
    """Train a tagger by maximizing label likelihood with Adam, using expected counts from belief propagation."""
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    tokens = Tokens([text for text, _ in examples] or [""])
    n_labels = len(kinds) + 1
    labels = _build_token_labels(tokens, examples, kinds)
    word_list_forms = [Tokens([" ".join(words)]).forms for words in word_lists]
    cues = _find_cue_words(
        tokens, labels, np.concatenate([tokens.forms[:0], *word_list_forms])
    )
    columns, context_mentions, is_repeat = tokens.features(cues, word_list_forms)
    features = [
        (values.astype(np.intp), cardinality) for values, cardinality in columns
    ]
    weights = [
        np.zeros((n_labels, cardinality), np.float32)
        for cardinality in (
            n_labels,
            n_labels,
            *(cardinality for _, cardinality in features),
        )
    ]
    chain, skip, *feature_weights = weights
    # Initialize skip weights to favour agreement, since repeat mentions have no other evidence.
    skip -= _SKIP_WEIGHT_LIMIT * (1 - np.eye(n_labels))
    tagger = Tagger(kinds, cues, word_list_forms, feature_weights, chain, skip)

    one_hot_labels = np.eye(n_labels)[:, labels]
    chained_indices = np.flatnonzero(chain_edge_mask(tokens, is_repeat))
    chain_counts = (
        one_hot_labels[:, chained_indices - 1] @ one_hot_labels[:, chained_indices].T
    )
    skip_counts = one_hot_labels[:, tokens.earlier] @ one_hot_labels[:, tokens.later].T
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    for step in range(steps):
        beliefs = tagger.beliefs(
            tokens, TokenFeatures(features, context_mentions, is_repeat)
        )
        errors, skip_errors = (
            one_hot_labels - beliefs.marginals()
        ) * ~is_repeat, skip_counts - beliefs.skip_counts()
        gradients = [
            chain_counts - beliefs.chain_counts(),
            np.full_like(skip, -skip_errors.trace()),
        ]
        gradients += [
            np.array([np.bincount(values, row, cardinality) for row in errors])
            for values, cardinality in features
        ]
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            regularized_gradient = gradient - _WEIGHT_DECAY * weight
            first_moment += (1 - _MOMENTUM) * (regularized_gradient - first_moment)
            second_moment += (1 - _SQUARE_MOMENTUM) * (
                regularized_gradient**2 - second_moment
            )
            weight += (
                _LEARNING_RATE
                * (1 - step / steps)
                * first_moment
                / (np.sqrt(second_moment) + _WEIGHT_DECAY)
            )
        np.clip(chain, -_CHAIN_WEIGHT_LIMIT, _CHAIN_WEIGHT_LIMIT, out=chain)
        # Skip edges only penalize disagreement, equally for all label pairs. Otherwise repetition alone could imply PII.
        np.clip(skip, -_SKIP_WEIGHT_LIMIT, 0, out=skip)
        np.fill_diagonal(skip, 0)
    return tagger


def _windows(text: str, size: int) -> Iterator[slice]:
    """Yield windows that end at line breaks, as chain edges do. Longer lines are split at whitespace if possible."""
    start = 0
    while len(text) - start > size:
        whitespace_match = _WHITESPACE.search(text, start + size // 2, start + size)
        end = text.rfind("\n", start, start + size) + 1 or (
            whitespace_match.end() if whitespace_match else start + size
        )
        yield slice(start, end)
        start = end
    yield slice(start, len(text))


def _build_token_labels(
    tokens: Tokens, examples: Sequence[Example], kinds: tuple[str, ...]
) -> np.ndarray:
    labels = np.zeros(len(tokens), np.intp)
    offsets = np.searchsorted(tokens.owners, np.arange(len(examples) + 1))
    for (_, spans), start, end in zip(examples, offsets, offsets[1:]):
        token_slice = slice(start, end)
        for span in spans:
            labels[token_slice][
                (tokens.starts[token_slice] < span.end)
                & (tokens.ends[token_slice] > span.start)
            ] = (kinds.index(span.kind) + 1)
    return labels


def _find_cue_words(
    tokens: Tokens, labels: np.ndarray, word_list_forms: np.ndarray
) -> np.ndarray:
    next_is_pii = np.roll((labels > 0) & ~tokens.opens_line, -1)
    precedes_span = (next_is_pii | np.roll(next_is_pii & ~tokens.opens_line, -1)) & (
        labels == 0
    )
    forms, form_indices = np.unique(tokens.forms, return_inverse=True)
    occurrences = np.bincount(
        form_indices[
            precedes_span | ~np.isin(np.roll(tokens.forms, -1), word_list_forms)
        ],
        minlength=len(forms),
    )
    cue_counts = np.bincount(form_indices[precedes_span], minlength=len(forms))
    return forms[(cue_counts >= _MIN_CUE_OCCURRENCES) & (2 * cue_counts >= occurrences)]
