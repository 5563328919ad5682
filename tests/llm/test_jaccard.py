import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import queries, sql
from ledgerloom.llm.components import components
from ledgerloom.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    join,
    near_duplicate_groups,
    similar_pairs,
)
from ledgerloom.llm.jaccard.counting import Network
from ledgerloom.llm.jaccard.filters import sufficient_overlap, intersection_upper_bound
from ledgerloom.llm.jaccard.shingles import build_ordered_sets
from tests.helpers import collect_by_key, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_sample_matches_sql,
    documents,
    prose,
    documents_from_texts,
    words,
)


def brute_force_groups(rows, similarity=Similarity()):
    def extract_shingles(text):
        tokens = words((text or "").encode().lower().decode())
        starts = range(max(len(tokens) - similarity.words + 1, bool(tokens)))
        return {tuple(tokens[start : start + similarity.words]) for start in starts}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text, *_ in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(
        [pair for pair in shingle_sets if pair[0] is not None and pair[1]], 2
    ):
        if b not in groups[a] and 100 * len(set_a & set_b) >= similarity.percent * len(
            set_a | set_b
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return Counter(
        (doc_id, len(shingles), min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    )


def edited(text, rng, n_edits):
    tokens = words(text)
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(*[st.sets(st.integers(0, 90), min_size=1)] * 2, st.integers(1, 60))
def test_suffix_filter_has_no_false_negatives(set_a, set_b, overlap):
    arrays = np.array(sorted(set_a), np.uint64), np.array(sorted(set_b), np.uint64)
    assert intersection_upper_bound(*arrays) >= len(set_a & set_b)
    for min_overlap in (overlap, len(set_a & set_b) or 1, len(set_a & set_b) + 1):
        assert sufficient_overlap(*arrays, min_overlap) == (
            len(set_a & set_b) if len(set_a & set_b) >= min_overlap else 0
        )


def test_suffix_filter_prunes_nearly_disjoint_sets():
    assert (
        intersection_upper_bound(np.arange(640), np.append(0, np.arange(600, 1239)))
        < 100
    )


def test_groups_match_brute_force_for_edge_cases_threshold_pairs_and_chains(spark):
    tokens = [f"w{n}" for n in range(400)]
    texts = [
        "a b c d e f g",
        "A B\tc d e f g  h",
        "a b c d e f g h i j",
        "one two",
        "One\ntwo",
        "two one",
        "É",
        "é",
    ]
    texts += [
        "la " * 5,
        "la " * 500,
        edited(EDGE_CASE_ROWS[4][1], random.Random(1), 500),
    ]
    texts += [
        " ".join(tokens[start : start + 74]) for start in (*range(100, -1, -10), 111)
    ]
    rows = EDGE_CASE_ROWS + [
        (100 + n, text, None, None) for n, text in enumerate(texts)
    ]
    rows += [
        (200, prose(6) + " more", None, None),
        (200, prose(1) + " more", None, None),
        (201, prose(9), None, None),
    ]
    groups = Counter(
        map(
            tuple,
            near_duplicate_groups(documents(spark, rows), chunk_bytes=50_000).collect(),
        )
    )
    assert groups == brute_force_groups(rows)
    assert {
        (101, 4, 100),
        (102, 6, 102),
        (121, 70, 111),
        (122, 70, 122),
        (6, 76, 1),
    } <= set(groups)


def test_three_level_counting_orders_sets_like_single_level(spark, monkeypatch):
    docs = documents_from_texts(
        spark,
        [None, *(edited(prose(n % 40), random.Random(n), n % 3) for n in range(150))],
    )
    single_level = build_ordered_sets(docs, Similarity(), chunk_bytes=5_000).collect()
    monkeypatch.setattr("ledgerloom.llm.jaccard.counting.MAX_FAN_OUT", 3)
    assert sorted(
        build_ordered_sets(docs, Similarity(), chunk_bytes=5_000).collect()
    ) == sorted(single_level)
    assert (
        Network.of_at_least(23, 1).levels == 3
        and sum(row.shared is not None for row in single_level) > 100
    )


@pytest.mark.parametrize("chunks", [1, 1_024, 1_025, 15_300, 20_000_000])
def test_counting_network_scales_linearly_with_chunk_count(chunks):
    network = Network.of_at_least(chunks, 1)
    assert (
        chunks <= network.nodes <= 1.1 * chunks
        and network.levels * network.fan_out <= 3 * 1_024
    )


def test_groups_match_brute_force_near_custom_similarity_threshold(spark):
    rng = random.Random(2)
    similarity = Similarity(words=1, percent=62)
    texts = [
        " ".join(map(str, rng.sample(range(26), rng.randint(4, 12))))
        for _ in range(500)
    ]
    groups = Counter(
        map(
            tuple,
            near_duplicate_groups(
                documents_from_texts(spark, texts), similarity
            ).collect(),
        )
    )
    assert groups == brute_force_groups(enumerate(texts), similarity)
    assert 30 < sum(doc_id != component for doc_id, _, component in groups) < 400


def test_similar_pairs_finds_all_near_and_exact_duplicates(spark):
    rng = random.Random(5)
    sets = [frozenset(rng.sample(range(16), rng.randint(2, 12))) for _ in range(400)]
    edges, duplicates = similar_pairs(
        documents_from_texts(spark, [" ".join(map(str, tokens)) for tokens in sets]),
        Similarity(words=1),
    )
    distinct_sets = [
        (n, tokens) for n, tokens in enumerate(sets) if sets.index(tokens) == n
    ]
    scored_pairs = (
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(distinct_sets, 2)
    )
    assert (
        sorted(edges.collect())
        == [pair for pair in scored_pairs if pair[2] >= 0.75]
        != []
    )
    assert (
        sorted(duplicates.collect())
        == [
            (n, sets.index(tokens))
            for n, tokens in enumerate(sets)
            if sets.index(tokens) < n
        ]
        != []
    )


@pytest.fixture
def compared_pairs(monkeypatch):
    """Return a function that lists the candidate pairs compared by the test's similarity join."""
    verifiers, verifier_cls = [], join._Verifier
    monkeypatch.setattr(
        join,
        "_Verifier",
        lambda *args: verifiers.append(verifier_cls(*args)) or verifiers[-1],
    )
    return lambda: [
        frozenset((row.a, row.b)) for row in verifiers[0]._verdicts.collect()
    ]


def test_large_near_duplicate_group_and_shared_passage_need_few_comparisons(
    spark, compared_pairs
):
    rng, original = random.Random(3), prose(3, 200)
    texts = [edited(original, rng, 2) for _ in range(1_000)] + [original] * 500
    texts += [f"{prose(n, 60)} {original[:300]}" for n in range(10, 1_010)]
    groups = collect_by_key(
        near_duplicate_groups(documents_from_texts(spark, texts)),
        "doc_id",
        "component_id",
    )
    assert groups == {n: 0 if n < 1_500 else n for n in range(2_500)}
    assert len(compared_pairs()) < 5_000


def test_sparse_group_is_exact_without_exhaustive_or_repeated_comparisons(
    spark, compared_pairs
):
    # About 5% of pairs meet the similarity threshold, but nearly all pass the candidate filters.
    rng = random.Random(6)
    similarity = Similarity(words=1, percent=78)
    texts = [" ".join(map(str, rng.sample(range(100), 85))) for _ in range(1_000)]
    groups = Counter(
        map(
            tuple,
            near_duplicate_groups(
                documents_from_texts(spark, texts), similarity
            ).collect(),
        )
    )
    assert groups == brute_force_groups(enumerate(texts), similarity)
    pairs = compared_pairs()
    assert len(set(pairs)) == len(pairs) < 1_000 * 999 / 2 / 3


@pytest.mark.parametrize(
    ("rows", "gone"),
    [(EDGE_CASE_ROWS, [EDGE_CASE_ROWS[7]]), ([], [])],
    ids=["odd", "empty"],
)
def test_deduplication_keeps_one_document_per_group_with_all_columns(spark, rows, gone):
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter((*row[:4], row.component) for row in deduplicated.collect()) == {
        (*row, "extra"): 1 for row in rows if row not in gone
    }


def test_chain_split_across_tasks_forms_one_connected_component(spark):
    chain = random.Random(4).sample(range(60), 60)
    edges = make_df(
        spark, "a bigint, b bigint", [*zip(chain, chain[1:]), (100, 101), (7, 7)]
    )
    component_by_id = collect_by_key(
        components(edges, links_per_task=25), "id", "component"
    )
    assert component_by_id == dict.fromkeys(range(1, 60), 0) | {101: 100}


def test_sample_matches_brute_force_sql(spark):
    assert_sample_matches_sql(
        spark, queries.duplicate_groups, "documents", sql.DUPLICATE_GROUPS
    )
