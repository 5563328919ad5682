"""Test token alignment against a reference that tokenizes whole texts and intersects end offsets. All texts are synthetic."""

import hashlib
import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerloom.llm import queries
from ledgerloom.llm.alignment import (
    align_tokens,
    corpus,
    count_pairs,
    describe_alignment,
)
from ledgerloom.llm.alignment.diagonals import align, skip_aligned_runs
from ledgerloom.llm.alignment.encoding import Aligner
from ledgerloom.llm.alignment.links import GroupWriter, iter_link_chunks
from tests.helpers import data_dir, make_df, get_shuffled_columns
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    sample,
    documents_from_texts,
    get_tokenizer_path,
)

TOKENIZER_FILES = [get_tokenizer_path(name) for name in queries.ALIGNED_TOKENIZERS]
FRAGMENTS = [
    *"  \n\n\t\r.,;'1aeZé語😀\xa0 \x00ﬁ",
    "the",
    "'s",
    "    ",
    "<|endoftext|>",
    "<s>",
    "<unk>",
    "<0x41>",
]


@cache
def tokenizers():
    tokenizer_a = Tokenizer.from_file(TOKENIZER_FILES[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=TOKENIZER_FILES[1])


def plain_alignment(text):
    """Return the reference alignment: each tokenizer's IDs, the linked ID pairs and the serialized groups."""
    tokenizer_a, tokenizer_b = tokenizers()
    encoding_a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    ids_b = tokenizer_b.encode(text or "")
    pieces = [
        (
            bytes([int(piece[1:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(tokenizer_b.id_to_piece, ids_b)
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [], [], [], []
    ids_a = encoding_a.ids
    ends_a = list(accumulate(map(len, encoding_a.tokens)))
    ends_b = list(accumulate(map(len, pieces)))
    links = [
        (id_a, id_b)
        for id_a, (start, end) in zip(ids_a, pairwise([0, *ends_a]))
        for id_b in ids_b[bisect_right(ends_b, start) : bisect_left(ends_b, end) + 1]
    ]
    groups = [
        "|".join(
            ",".join(map(str, ids[bisect_right(ends, start) : bisect_right(ends, end)]))
            for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))
        )
        for start, end in pairwise([0, *sorted(set(ends_a) & set(ends_b))])
    ]
    return ids_a, ids_b, links, groups


def reference_report(rows):
    aligned = [(row[0], *plain_alignment(row[1])) for row in rows]
    counts = Counter(link for *_, links, _ in aligned for link in links)
    max_counts = Counter()
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    return [
        (
            doc_id,
            *map(len, (ids_a, ids_b, groups, links)),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            ";".join(groups),
        )
        for doc_id, ids_a, ids_b, links, groups in aligned
    ]


def generate_edge_case_texts(count):
    rng = random.Random(count)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(count)
    ] + ["a ▁ b", "▁", "x" * 99]


def test_sample_alignment_matches_reference(spark):
    expected = reference_report(
        [(doc["doc_id"], doc["text"]) for doc in sample(scale="sf0.001")]
    )
    digests = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in expected
    ]
    assert sorted(
        queries.token_alignment(spark, data_dir("sf0.001")).collect()
    ) == sorted(digests)


def test_broadcast_and_shuffle_joins_match_reference_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + i, text, None, None)
            for i, text in enumerate(generate_edge_case_texts(300))
        ),
    ]
    aligned = align_tokens(documents(spark, rows).repartition(3), *TOKENIZER_FILES)
    expected = Counter(reference_report(rows))
    counts = count_pairs(aligned)
    assert (
        Counter(map(tuple, describe_alignment(aligned, counts).collect())) == expected
    )
    for max_pairs in (0, counts.count() // 2):
        assert (
            Counter(
                map(
                    tuple,
                    describe_alignment(
                        aligned, counts, max_broadcast_pairs=max_pairs
                    ).collect(),
                )
            )
            == expected
        )
    assert (
        counts.filter("is_best").groupBy("id_b").count().filter("count > 1").count() > 0
    )


def test_shuffles_only_rare_links_above_broadcast_limit(
    spark, cluster_plans, monkeypatch
):
    texts = [f"{'the cat sat on the mat ' * 30}{prose(seed, 5)}" for seed in range(60)]
    aligned = align_tokens(documents_from_texts(spark, texts), *TOKENIZER_FILES)
    join_inputs = []
    original_join = corpus.skew_join
    monkeypatch.setattr(
        corpus,
        "skew_join",
        lambda df, *args: join_inputs.append(df) or original_join(df, *args),
    )
    report = describe_alignment(
        aligned, count_pairs(aligned), max_broadcast_pairs=8, groups_as="length(groups)"
    )
    expected = [
        (*row[:-1], len(row[-1])) for row in reference_report(list(enumerate(texts)))
    ]
    assert sorted(report.collect()) == expected
    (n_shuffled_links,) = join_inputs[0].selectExpr("sum(uses)").first()
    assert 0 < n_shuffled_links < sum(row[4] for row in expected) / 10
    shuffled_columns = get_shuffled_columns(report)
    assert "uses" in shuffled_columns and not shuffled_columns & {
        "groups",
        "ids_a",
        "ids_b",
        "links",
    }


@pytest.mark.parametrize(("room", "bits"), [(0, 63), (1, 3), (3, 1), (5, 1), (6, 0)])
def test_rare_count_threshold_keeps_frequent_pairs_within_broadcast_limit(
    spark, room, bits
):
    counts = make_df(spark, "count bigint", [(1,), (1,), (1,), (4,), (7,), (2**62,)])
    assert corpus._find_rare_count_bits(counts, room) == bits


def test_texts_without_tokens_have_zero_counts_and_empty_digest(spark, tmp_path):
    documents_from_texts(spark, [None, "", "a▁b"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(queries.token_alignment(spark, str(tmp_path)).collect()) == [
        (n, *[0] * 6, "") for n in range(3)
    ]


def test_handles_empty_input_and_pair_counts_from_another_corpus(spark):
    empty, other_aligned, aligned = (
        align_tokens(documents_from_texts(spark, texts), *TOKENIZER_FILES)
        for texts in ([], ["the the"], ["the cat"])
    )
    assert describe_alignment(empty, count_pairs(empty)).collect() == []
    assert describe_alignment(aligned, count_pairs(empty)).select(
        "n_best", "count_sum"
    ).collect() == [(0, 0)]
    assert describe_alignment(aligned, count_pairs(other_aligned)).select(
        "n_links", "n_best", "count_sum"
    ).collect() == [(2, 1, 2)]


@pytest.mark.parametrize(
    ("window_bytes", "limit"), [(9, 1), (200, 50), (1 << 20, 1 << 20)]
)
def test_alignment_is_independent_of_window_and_chunk_size(window_bytes, limit):
    texts = [*generate_edge_case_texts(min(10 * window_bytes, 5_000)), prose(1, 300)]
    aligner = Aligner(
        Path(TOKENIZER_FILES[0]).read_text(),
        Path(TOKENIZER_FILES[1]).read_bytes(),
        window_bytes,
    )
    ids_a, ids_b, links = aligner.align_texts(
        pa.array([text and f" {text}" for text in texts])
    )
    link_counts = [len(codes) for codes in links.to_pylist()]
    batch = pa.record_batch(
        {"ids_a": ids_a, "ids_b": ids_b, "links": links, "n_links": link_counts}
    )
    writer, pairs = GroupWriter(batch), []
    for chunk in iter_link_chunks(batch, limit):
        writer.write(chunk)
        pairs += [divmod(pair, 2**32) for pair in chunk.pairs().tolist()]
    expected = list(map(plain_alignment, texts))
    assert writer.texts().to_pylist() == [";".join(groups) for *_, groups in expected]
    assert pairs == [
        link for *_, expected_links, _ in expected for link in expected_links
    ]


@given(
    st.lists(st.sampled_from([1, 2, 3, 3, 3]), max_size=200),
    st.sampled_from([1, 3, 1_000]),
)
def test_align_recovers_link_codes_for_any_two_tokenizations(codes, tokens_per_cursor):
    codes = np.array([*codes, 3])
    ends_a = np.flatnonzero(codes & 1) + 1
    ends_b = np.flatnonzero(codes & 2) + 1
    actual_codes, offsets = align(ends_a, ends_b, tokens_per_cursor)
    assert actual_codes.tolist() == codes.tolist() and offsets.tolist() == [0, *ends_a]


def test_skips_long_aligned_run_with_exponential_search():
    probe_sizes = []

    class SpyArray(np.ndarray):
        def take(self, indices, **kwargs):
            probe_sizes.append(len(indices))
            return np.asarray(self).take(indices, **kwargs)

    ends_a = 2 * np.arange(1, 100_001)
    ends_b = np.concatenate([[1], ends_a[:70_000], ends_a[70_000:] - 1])
    run_ends = skip_aligned_runs(
        ends_a.view(SpyArray), ends_b, np.array([1]), np.array([1]), np.array([100_000])
    )
    assert run_ends.tolist() == [70_000] and probe_sizes == [
        2**power for power in range(17)
    ]
