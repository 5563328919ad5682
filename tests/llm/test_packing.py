import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom import SettingsError
from ledgerloom.llm import queries
from ledgerloom.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    shortest_pack_first,
)
from tests.helpers import data_dir, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sample,
    reference_token_ids,
    get_tokenizer_path,
    with_conflicting_columns,
)

WORD_TOKENIZER = "word_bpe_49k.json"


def fills(pieces, capacity):
    """Return each sequence's token count, asserting that sequence IDs and offsets are contiguous and capacity is respected."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= capacity
    )
    return list(token_counts.values())


def expected_pieces(doc_ids, texts, capacity):
    return Counter(
        (
            doc_id,
            start,
            np.array(ids[start : start + capacity], "<u4").tobytes(),
            len(ids),
        )
        for doc_id, ids in zip(doc_ids, reference_token_ids(WORD_TOKENIZER, texts, 1))
        for start in range(0, len(ids), capacity)
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_sequential_greedy_packing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 24:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    patterns = shortest_pack_first(histogram, 24)
    planned = [
        [n for n, repeats in p.runs for _ in range(repeats)]
        for p in patterns
        for _ in range(p.sequences)
    ]
    assert sorted(map(sum, planned)) == sorted(pack_lengths)
    assert Counter(length for pack in planned for length in pack) == histogram
    assert len(patterns) <= 2 * len(histogram)


def test_plan_size_is_bounded_for_large_piece_counts():
    patterns = shortest_pack_first(
        {length: 10**9 + length % 7 for length in range(1, 2049)}, 2048
    )
    assert len(patterns) <= 4096


def test_packs_each_token_of_edge_case_documents_exactly_once(spark):
    packed = pack_pieces(
        tokenize_and_split(
            documents(spark, EDGE_CASE_ROWS), get_tokenizer_path(WORD_TOKENIZER), 1, 100
        ),
        100,
    )
    pieces = packed.collect()
    doc_ids, texts, *_ = zip(*EDGE_CASE_ROWS)
    assert Counter(
        (p.doc_id, p.start, p.ids, p.doc_tokens) for p in pieces
    ) == expected_pieces(doc_ids, texts, 100)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 100, 9).collect()
    }
    assert len(sequences) == len(fills(pieces, 100))
    assert all(
        sequences[p.sequence_id].ids[4 * p.offset :].startswith(p.ids) for p in pieces
    )
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[sum(row.lengths) :].tolist() == [9] * (
            100 - sum(row.lengths)
        )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, configure):
    rows = [(n, 3 if n % 2 else 1 + n % 16) for n in range(600)]
    pieces = with_conflicting_columns(make_df(spark, "piece int, length int", rows))
    baseline = pack_pieces(pieces, 16).collect()
    configure({"spark.sql.shuffle.partitions": "3"})
    assert sorted(pack_pieces(pieces.repartition(5), 16).collect()) == sorted(baseline)
    assert sum(fills(baseline, 16)) == sum(length for _, length in rows)
    assert {piece.before for piece in baseline} == {"extra"}


def test_packs_duplicates_separately_and_distributes_full_length_pieces_evenly(spark):
    rows = [(n, 16 if n % 3 == 0 else 1 + n % 7) for n in range(1_500)]
    packed = pack_pieces(
        make_df(spark, "piece int, length int", rows + rows[::2]), 16, epochs=2
    ).collect()
    assert (
        len({(piece.piece, piece.sequence_id) for piece in packed})
        == len(packed)
        == 2_250
    )
    n_sequences = len(fills(packed, 16))
    full_pieces_by_decile = np.bincount(
        [
            10 * piece.sequence_id // n_sequences
            for piece in packed
            if piece.length == 16
        ]
    )
    assert (
        len(full_pieces_by_decile) == 10
        and full_pieces_by_decile.max() - full_pieces_by_decile.min() < 10
    )


@pytest.mark.parametrize("length", [None, 17])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(SettingsError, match="1 to 16"):
        pack_pieces(make_df(spark, "length int", [(3,), (length,)]), 16)


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                documents(spark, []), get_tokenizer_path(WORD_TOKENIZER), 1, 8
            ),
            8,
        ).count()
        == 0
    )


def test_packs_entire_sample_with_under_one_percent_padding(spark):
    docs = sample()
    pieces = queries.packed_sequences(spark, data_dir("sf0.01")).collect()
    expected = expected_pieces(
        [doc["doc_id"] for doc in docs], [doc["text"] for doc in docs], 2048
    )
    assert sorted(
        (p.doc_id, p.start, p.ids_crc32, p.doc_tokens) for p in pieces
    ) == sorted(
        (doc_id, start, zlib.crc32(ids), doc_tokens)
        for doc_id, start, ids, doc_tokens in expected
    )
    assert np.mean(fills(pieces, 2048)) > 0.99 * 2048
