"""Test PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import itertools
import re
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.pii import bootstrap_tagger, find_personal_data, fit_tagger
from ledgerloom.llm.pii.examples import generate_synthetic_examples
from ledgerloom.llm.pii.features import Tokens
from ledgerloom.llm.pii.inference import BeliefPropagation
from ledgerloom.llm.pii.patterns import find_pattern_spans
from tests.helpers import data_dir, make_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, sample

FRAGMENTS = [
    *"a@.-+ (_é😀0",
    "1.",
    "255.",
    "256",
    "0007",
    "b.c",
    "@d.e",
    "4111",
    "1111 ",
    "4111111111111111",
    "+49 30",
]

# Brackets mark the spans a human annotator would redact.
HAND_WRITTEN = """\
Dear Customer, your order has left our warehouse. Every Customer gets a receipt.
Contact Support or Contact Sales for a quote.
[Maria Gonzalez] lives at [12 Elm Street] with two cats.
The report was signed by [Henrik Dahl] on Monday, and [Dahl] sent it to Oslo.
Please ask Mrs. [Whitfield] to call [555-0142] before noon.
Yesterday [Thomas Brandt] opened the new bridge over the River Main.
The package went to [4410 Harbor Road] by mistake.
Hello, my name is [Yuki Tanaka] and I write about trains.
Our neighbour [Olumide] lives above the bakery.
The password is [k7Rt92xQw4] until Friday.
Wire the rent to account [4532015112830366] by March 3.
Frau [Lehmann] wohnt seit 1998 in Bonn.
Madame [Rousseau] arrive de Lyon demain.
[Priya Natarajan] won the prize for her study of bees.
According to [Kowalski], the results were wrong.
You can reach me on [020 7946 0958] after six.
The United Nations met in New York in September 2019.
Version 3.14.2 fixes 120 bugs in the Linux Kernel.
Mount Everest is 8,849 metres high.
Dear Sir or Madam, we regret the delay.
The Golden Gate Bridge opened in 1937.
Order 66120 ships from Rotterdam on 2024-05-17.
Prof. [Adeyemi] teaches Ancient History at the Open University.
Shares on Wall Street fell by 2.5 percent.""".splitlines()


def reference_spans(text):
    """Find PII spans using the same rules as `find_pattern_spans`, implemented with naive regexes."""

    def passes_luhn_check(digits):
        return (
            sum(
                int(d)
                for n, digit in enumerate(digits[::-1])
                for d in str(int(digit) * (1 + n % 2))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 16 <= len(digits) <= 19 and passes_luhn_check(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(queries.read_corpus_table(spark, data_dir("sf0.001")))


def tagged(tagger, text):
    return [(span.kind, text[span.start : span.end]) for span in tagger.tag([text])[0]]


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=25).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_patterns_handle_very_long_character_runs():
    text = f"{'a' * 10**6} {'1' * 10**5} {'9' * 5000}.1.1.1 {'@a' * 10**5} x@y.zz"
    assert find_pattern_spans(text) == [("email", len(text) - 6, len(text))]


@pytest.mark.parametrize(
    ("text", "tolerance"), [("Aa b c\nd AA e\nAa", 1e-9), ("Aa b Cc d Aa Cc", 0.02)]
)
def test_belief_propagation_is_exact_on_trees_and_approximate_on_loopy_graphs(
    text, tolerance
):
    tokens = Tokens([text])
    rng = np.random.default_rng(1)
    unary = rng.random((2, len(tokens)))
    chain = 1 + 2 * rng.random((2, 2))
    skip = np.array([[1, 0.1], [0.1, 1]])
    chain_targets = np.flatnonzero(~tokens.opens_line)
    exact = np.zeros_like(unary)
    for labels in map(np.array, itertools.product((0, 1), repeat=len(tokens))):
        edge_potentials = (
            *chain[labels[chain_targets - 1], labels[chain_targets]],
            *skip[labels[tokens.earlier], labels[tokens.later]],
        )
        exact[labels, range(len(tokens))] += unary[
            labels, range(len(tokens))
        ].prod() * np.prod(edge_potentials)
    assert len(tokens.earlier) == 2
    marginals = BeliefPropagation(tokens, unary, chain, skip, sweeps=12).marginals()
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_name_label_propagates_to_distant_mentions_only_within_document(tagger):
    text_without_title = f"and Okafor left Lagos. {prose(1, 2000)} Then OKAFOR came back to Lagos in 2019."
    predicted = tagged(tagger, f"{text_without_title} We thank Dr. Okafor for it.")
    assert predicted == [("name", "Okafor"), ("name", "OKAFOR"), ("name", "Okafor")]
    assert [
        len(spans)
        for spans in tagger.tag(["we thank Dr. Okafor for it", text_without_title])
    ] == [1, 0]


def test_skip_edges_reduce_difference_between_mention_marginals(tagger):
    tokens = Tokens(["so Mr. Vantongeren said\nthat Vantongeren was"])
    no_skip_tagger = replace(tagger, skip_weights=np.zeros_like(tagger.skip_weights))
    linked, unlinked = (model.marginals(tokens) for model in (tagger, no_skip_tagger))
    assert (
        abs(linked[:, 2] - linked[:, 5]).sum()
        < abs(unlinked[:, 2] - unlinked[:, 5]).sum() / 2
    )


def test_propagation_to_fifty_mentions_requires_skip_edges_and_crosses_windows(tagger):
    text = "".join(f"{prose(n, 20)} and Okafor saw Lagos\n" for n in range(25))
    text = f"{text}we thank Dr. Okafor for it\n{text}"
    assert tagged(tagger, text) == [("name", "Okafor")] * 51
    assert (
        len(
            tagged(
                replace(tagger, skip_weights=np.zeros_like(tagger.skip_weights)), text
            )
        )
        == 1
    )
    assert tagger.tag([text], window=300) == tagger.tag([text])


def test_precision_and_recall_on_hand_written_text(tagger):
    predicted = {
        line: {text for _, text in tagged(tagger, re.sub(r"[][]", "", line))}
        for line in HAND_WRITTEN
    }
    expected = {line: set(re.findall(r"\[(.*?)]", line)) for line in HAND_WRITTEN}
    true_positives = sum(len(predicted[line] & expected[line]) for line in HAND_WRITTEN)
    assert true_positives >= 0.85 * sum(
        map(len, predicted.values())
    ) and true_positives >= 0.6 * sum(map(len, expected.values()))
    assert [predicted[line] for line in HAND_WRITTEN[:3]] == [
        expected[line] for line in HAND_WRITTEN[:3]
    ]


def test_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_synthetic_examples(
        [prose(n, 40) for n in range(300)], 300, seed=99
    )
    expected = {
        (n, span.kind, span.end)
        for n, (_, spans) in enumerate(examples)
        for span in spans
    }
    predicted = {
        (n, s.kind, s.end)
        for n, spans in enumerate(tagger.tag([text for text, _ in examples]))
        for s in spans
    }
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_finds_no_pii_in_edge_case_rows_and_redacts_end_of_long_text(spark, tagger):
    prefix = f"😀 {prose(3, 50_000)} "
    pii_text = (
        prefix
        + 'write to ana@mail.example.org or call 555-0199 with token = "0f3a9c1e5b7d2f4a6c8e0b1d3f5a7c9e" ok'
    )
    *edge_case_results, pii_result = find_personal_data(
        documents(spark, [*EDGE_CASE_ROWS, (9, pii_text, None, None)]),
        tagger,
        redact=True,
    ).collect()
    assert list(map(tuple, edge_case_results)) == [
        (doc_id, [], [], text or "") for doc_id, text, _, _ in EDGE_CASE_ROWS
    ]
    assert pii_result.matched == [("email", len(prefix) + 9, len(prefix) + 29)]
    assert (
        pii_result.redacted.removeprefix(prefix)
        == 'write to [EMAIL] or call [TELEPHONE] with token = "[SECRET]" ok'
    )


def test_learns_new_entity_type_from_labelled_rows(spark):
    span = {"kind": "badge", "start": 11, "end": 15}
    rows = [
        (f"with badge {1000 + 7 * n} in room {2000 + n}", [span]) for n in range(60)
    ] + [(None, []), ("x", None)]
    labelled = make_df(
        spark, "text string, spans array<struct<kind string, start int, end int>>", rows
    )
    assert tagged(
        fit_tagger(labelled, max_examples=50), "in room 4242 with badge 9876 in"
    ) == [("badge", "9876")]
    assert tagged(fit_tagger(labelled.limit(0)), "with badge 9876") == []


def test_empty_input_returns_no_rows(spark):
    empty = documents(spark, [])
    assert find_personal_data(empty, bootstrap_tagger(empty, examples=20)).count() == 0


def test_finds_pattern_spans_and_secrets_in_sample_without_tagging_clean_text(spark):
    rows = {
        row.doc_id: row
        for row in queries.personal_data(spark, data_dir("sf0.01")).collect()
    }
    for doc in sample():
        row, spans = rows.pop(doc["doc_id"]), reference_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert row.spans.count("secret") == doc["text"].lower().count('token = "')
        assert re.search("[0-9@]", doc["text"]) or not row.spans
    assert not rows
