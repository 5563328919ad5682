"""Test the conversation trie against a reference implementation. All chat turns are synthetic."""

import random
from collections import Counter

import pytest

from ledgerloom.llm.conversations import NODE_STAT_COLUMNS, build_prefix_trie
from tests.helpers import make_df
from tests.llm.corpus import with_conflicting_columns
from tests.llm.plain_trie import build_reference_trie


def make_turns_df(spark, rows):
    turns = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    extra_columns = (
        f"0 AS {name}"
        for name in "node parent digest bytes depth stretch weight high low page".split()
    )
    return with_conflicting_columns(turns.selectExpr("*", *extra_columns))


def flatten_conversations(conversations):
    return [
        (conv_id, 3 * i - 4, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def summary(trie):
    return Counter(
        map(
            tuple,
            trie.with_end_digests().select(*NODE_STAT_COLUMNS, "ends_sha256").collect(),
        )
    )


def test_small_trie_has_expected_nodes_texts_and_end_lists(spark):
    hi = ("user", "hi")
    yes = ("assistant", "yés")
    no = ("assistant", "no")
    turns = make_turns_df(
        spark,
        flatten_conversations(
            {10: [hi, yes], 9: [hi, yes], 3: [hi], 7: [hi, no], 5: [no]}
        ),
    )
    trie = build_prefix_trie(turns)
    assert set(
        map(
            tuple,
            trie.with_texts(turns).select("role", "text", *NODE_STAT_COLUMNS).collect(),
        )
    ) == {
        (None, None, 3, 0, None, 5, 2, 3, 10),
        (*hi, 3, 1, 3, 4, 2, 2, 10),
        (*yes, 9, 2, 3, 2, 0, 1, 4),
        (*no, 7, 2, 3, 1, 0, 1, 0),
        (*no, 5, 1, 3, 1, 0, 1, 0),
    }
    assert sorted(row.conv_ids for row in trie.ends.collect()) == [
        [3],
        [5],
        [7],
        [9, 10],
    ]


@pytest.mark.parametrize("span_bits", [2, 12])
def test_wide_trie_with_skew_and_long_conversation_matches_reference(
    spark, configure, span_bits
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(1)
    choices = [("user", "a"), ("assistant", "a"), ("user", "bé"), ("", "")]
    conversations = {
        conv_id: rng.choices(choices, k=rng.randrange(7))
        for conv_id in range(-150, 250)
    }
    conversations |= {conv_id: choices[:3] for conv_id in range(-99, 900, 3)} | {
        2**62: choices[:1] * 300
    }
    all_conv_ids = make_df(
        spark, "conv_id bigint", [(conv_id,) for conv_id in [*conversations, None, 0]]
    )
    trie = build_prefix_trie(
        make_turns_df(spark, flatten_conversations(conversations)).repartition(5),
        all_conv_ids,
        span_bits,
    )
    assert summary(trie) == Counter(build_reference_trie(conversations).values())
    assert trie.ends.selectExpr("max(size(conv_ids))").first()[0] <= 2**span_bits


def test_edge_case_rows_match_reference(spark):
    long_text = "ü" * 2_000_000
    rows = [
        *[
            (1, 0, "user", long_text),
            (1, None, None, None),
            (2, -(2**63), "user", long_text),
            (2, None, "", ""),
        ],
        *[(3, 0, "user", "again"), (3, 0, "user", "again"), (None, 0, "user", "lost")],
        *[(4, 0, "ab", "c"), (5, 0, "a", "bc")],
        *[(6, 0, "u", "x"), (6, 1, "u", "y"), (7, 0, "u", "y"), (7, 1, "u", "x")],
    ]
    expected = dict.fromkeys((1, 2), [("", ""), ("user", long_text)]) | {
        3: [("user", "again")] * 2
    }
    expected |= {
        4: [("ab", "c")],
        5: [("a", "bc")],
        6: [("u", "x"), ("u", "y")],
        7: [("u", "y"), ("u", "x")],
    }
    trie = build_prefix_trie(make_turns_df(spark, rows))
    assert summary(trie) == Counter(build_reference_trie(expected).values())
    assert trie.with_texts(make_turns_df(spark, rows)).count() == len(
        build_reference_trie(expected)
    )


def test_turn_tie_breaking_is_independent_of_row_order(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 5, "user", "y"),
        (2, 5, "user", "x"),
    ]
    nodes = build_prefix_trie(make_turns_df(spark, rows)).nodes
    assert sorted(nodes.select("depth", "n_convs").collect()) == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]


def test_leaf_turns_drops_only_duplicate_and_prefix_conversations(spark):
    rng = random.Random(2)
    choices = [("user", "a"), ("assistant", "b"), (None, None)]
    conversations = {
        conv_id: rng.choices(choices, k=rng.randrange(1, 5)) for conv_id in range(120)
    }

    def is_duplicate_or_prefix(conv_id, conv):
        return any(
            other[: len(conv)] == conv and (other != conv or other_id < conv_id)
            for other_id, other in conversations.items()
        )

    turns = make_turns_df(
        spark, [*flatten_conversations(conversations), (None, 0, "user", "lost")]
    )
    expected_ids = {
        conv_id
        for conv_id, conv in conversations.items()
        if not is_duplicate_or_prefix(conv_id, conv)
    }
    actual = build_prefix_trie(turns).leaf_turns(turns)
    assert actual.columns == turns.columns and 10 < len(expected_ids) < 100
    assert Counter(actual.collect()) == Counter(
        row for row in turns.collect() if row.conv_id in expected_ids
    )


def test_empty_input_returns_no_nodes(spark):
    trie = build_prefix_trie(make_turns_df(spark, []))
    assert not summary(trie) and trie.leaf_turns(make_turns_df(spark, [])).isEmpty()
