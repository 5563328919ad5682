import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import queries, sql
from ledgerloom.llm.search import BlockIndex, SearchIndex, build_index, quantise, top_k
from tests.helpers import make_df
from tests.llm.corpus import assert_sample_matches_sql, with_conflicting_columns


def embeddings(spark, rows):
    return quantise(
        with_conflicting_columns(
            make_df(spark, "vec_id bigint, embedding array<double>", rows)
        )
    )


def brute_force_top_k(query_rows, candidates, k):
    def score(left, right):
        return sum(
            math.floor(256 * x) * math.floor(256 * y) for x, y in zip(left, right)
        )

    return sorted(
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in dict(query_rows).items()
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-score(query, vector), vec_id)
                for vec_id, vector in candidates
                if vec_id != query_id
            )[:k],
            1,
        )
    )


@pytest.mark.parametrize(("block_size", "task_rows"), [(1, 1_000), (7, 20)])
def test_top_k_is_exact_with_ties_duplicates_and_edge_case_vectors(
    spark, block_size, task_rows
):
    grid_vectors = np.random.default_rng(1).integers(-2, 3, (150, 3)) / 4
    valid_rows = [
        *enumerate(grid_vectors.tolist()),
        *((n, [0.5, 0.5, 0.5]) for n in range(150, 230)),
    ]
    valid_rows += [
        (-3, []),
        (300, [0.7]),
        (303, [-0.001, 0.0, 0.0, 9.0]),
        (306, [0.0] * 3),
        valid_rows[3],
        valid_rows[151],
    ]
    invalid_rows = [
        (900, None),
        (903, [None, 9.0]),
        (906, [math.nan]),
        (909, [math.inf]),
        (None, [9.0]),
    ]
    vectors = embeddings(spark, valid_rows + invalid_rows)
    result_df = top_k(
        vectors.filter("vec_id % 3 = 0"), vectors, 4, block_size, task_rows
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        [row for row in valid_rows if row[0] % 3 == 0], valid_rows, 4
    )


def test_handles_fewer_than_k_candidates_and_scores_beyond_double_precision(spark):
    rows = [(n, [1e6 + 1 / 256, n / 256]) for n in (1, 2, 3)]
    vectors = embeddings(spark, rows)
    assert sorted(top_k(vectors, vectors, 5).collect()) == brute_force_top_k(
        rows, rows, 5
    )


def test_large_norm_vectors_raise_only_when_a_returned_score_overflows(spark):
    rows = [(n, [n / 9, -1.0, 1.0]) for n in range(12)] + [
        (50, [2_000_000.0, 0.5, 1.0])
    ]
    rows += [(51, [30.0, -1e30, -1e30]), (52, [0.0, 0.0, -1e300])]
    index = build_index(embeddings(spark, rows), block_size=2, task_rows=5)
    query_rows = [row for row in rows if row[0] in (0, 7, 50)]
    actual = sorted(index.search(embeddings(spark, query_rows), 3).collect())
    assert actual == brute_force_top_k(query_rows, rows, 3) and {50, 51} <= {
        row.vec_id for row in actual
    }
    with pytest.raises(Exception, match="query 52 exceeds 64 bits"):
        index.search(embeddings(spark, rows[-1:]), 1).collect()


def test_clustered_queries_are_routed_to_few_shards(spark, monkeypatch):
    rng = np.random.default_rng(4)
    original_routes = SearchIndex.routes
    captured_routes = []
    vectors = rng.choice(rng.normal(0, 1, (30, 32)), 3_000) + rng.normal(
        0, 0.02, (3_000, 32)
    )
    rows = list(enumerate(vectors.tolist()))

    def spy_routes(*args, **kwargs):
        captured_routes.append(original_routes(*args, **kwargs))
        return captured_routes[-1]

    monkeypatch.setattr(SearchIndex, "routes", spy_routes)
    index = build_index(embeddings(spark, rows), task_rows=100)
    assert sorted(
        index.search(embeddings(spark, rows[::150]), 5).collect()
    ) == brute_force_top_k(rows[::150], rows, 5)
    assert captured_routes[-1].count() < 0.2 * 20 * index.shards.count()


def test_empty_queries_or_candidates_return_no_rows(spark):
    single_df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    assert (
        top_k(single_df, empty_df, 5).count()
        == top_k(empty_df, single_df, 5).count()
        == top_k(single_df, single_df, 5).count()
        == 0
    )


def test_prunes_most_blocks_when_adjacent_ids_have_similar_vectors():
    rng = np.random.default_rng(2)
    ids = np.arange(6_400)
    vectors = np.rint(
        np.repeat(rng.normal(0, 100, (100, 16)), 64, axis=0)
        + rng.normal(0, 5, (6_400, 16))
    )
    result = BlockIndex(ids, vectors, 32).search(ids[::100] - 10_000, vectors[::100], 5)
    assert np.array_equal(result.scores, -np.sort(-vectors[::100] @ vectors.T)[:, :5])
    assert result.blocks_scored < 0.05 * 64 * 200


def test_prunes_most_blocks_when_clusters_are_scattered_across_ids():
    rng = np.random.default_rng(3)
    ids = np.arange(6_400)
    vectors = np.rint(
        rng.choice(rng.normal(0, 100, (50, 64)), 6_400) + rng.normal(0, 5, (6_400, 64))
    )
    result = BlockIndex(ids, vectors, 32).search(ids[::100] - 10_000, vectors[::100], 5)
    assert np.array_equal(result.scores, -np.sort(-vectors[::100] @ vectors.T)[:, :5])
    assert result.blocks_scored < 0.15 * 64 * 200


def test_scores_only_one_block_when_all_vectors_are_identical():
    ids = np.arange(6_400)
    vectors = np.full((6_400, 4), 3.0)
    result = BlockIndex(ids, vectors, 32).search(ids[2:3], vectors[:1], 5)
    assert result.rows.tolist() == [[0, 1, 3, 4, 5]] and result.blocks_scored == 1


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(*[st.integers(-2, 2)] * 3), min_size=1, max_size=60),
    st.integers(1, 9),
    st.integers(1, 6),
)
def test_block_search_matches_full_sort_for_any_block_size(rows, block_size, k):
    ids = np.arange(len(rows))
    vectors = np.array(rows)
    result = BlockIndex(ids, vectors, block_size).search(ids, vectors, k)
    for query_id, (actual, ranking) in enumerate(
        zip(result.rows, np.argsort(-vectors @ vectors.T, kind="stable"))
    ):
        assert actual[actual >= 0].tolist() == ranking[ranking != query_id][:k].tolist()


def test_sample_matches_brute_force_sql(spark):
    assert_sample_matches_sql(
        spark, queries.nearest_embeddings, "embeddings", sql.NEAREST_EMBEDDINGS
    )
