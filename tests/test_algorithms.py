"""Test the distributed algorithms against brute-force references on skewed and edge-case inputs."""

import math
import random
import statistics
from functools import cache

import numpy as np
import pytest

from ledgerloom.algorithms.components import find_component_roots
from ledgerloom.algorithms.joins import skew_join
from ledgerloom.algorithms.kmeans import kmeans, refine_centroids
from ledgerloom.algorithms.near_matches import (
    generate_candidate_pairs,
    find_fuzzy_matches,
)
from ledgerloom.algorithms.neighbours import find_nearest_neighbours
from ledgerloom.algorithms.ranking import compute_medians, with_ranks
from tests.helpers import (
    assert_good_clustering,
    assert_same_rows,
    collect_by_key,
    make_df,
)


@pytest.mark.parametrize("kind", ["bigint", "double", "decimal(9, 2)", "string"])
def test_skew_join_coerces_key_types_like_a_regular_join(spark, kind):
    left = make_df(
        spark, "name string, year int", [("a", 2020), ("b", 2021), ("c", None)]
    )
    right = left.selectExpr("name", f"CAST(year AS {kind}) AS year", "1 AS found")
    assert collect_by_key(
        skew_join(left, right, ["name", "year"], "left"), "name", "found"
    ) == {"a": 1, "b": 1, "c": None}


def test_ranks_and_medians_are_exact_across_range_buckets(spark, cluster_plans):
    rng = random.Random(1)
    groups = {
        "hot value": [0.0] * 300 + [-0.0] * 10 + [rng.gauss(0, 1) for _ in range(600)],
        "ties": [float(rng.randint(-5, 5)) for _ in range(201)],
        "narrow": [1 + n * 1e-12 for n in range(100)],
        "wide": [
            sign * 10.0**power for sign in (-1, 1) for power in range(-300, 300, 25)
        ],
        "alone": [3.0],
    }
    values = [(name, value) for name, members in groups.items() for value in members]
    df = make_df(
        spark,
        "name string, value double",
        [*values, ("alone", None), ("only nulls", None)],
    )
    assert collect_by_key(compute_medians(df, ["name"], "value"), "name", "median") == {
        name: statistics.median(members) for name, members in groups.items()
    }
    assert_same_rows(
        with_ranks(df, ["name"], "value")
        .select("name", "value", "ties", "below", "peers")
        .collect(),
        [
            (
                n,
                v,
                groups[n].count(v),
                sum(other < v for other in groups[n]),
                len(groups[n]),
            )
            for n, v in values
        ],
    )


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 900)),
        (1001, 1002),
        (1002, 1000),
        (1000, 1001),
    ]
    expected = (
        dict.fromkeys(range(1, 300), 0)
        | dict.fromkeys([*range(501, 900), 999], 500)
        | {1001: 1000, 1002: 1000}
    )
    assert (
        collect_by_key(
            find_component_roots(
                make_df(spark, "a int, b int", [*edges, (7000, 7000)])
            ),
            "node",
            "root",
        )
        == expected
    )


@cache
def edits(a, b):
    if not a or not b:
        return len(a) + len(b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize(
    ("pair_budget", "tile_side"), [(0.0, 5), (0.2, 128), (1000.0, 3)]
)
def test_fuzzy_matching_finds_all_pairs_for_any_strategy_and_tile_size(
    spark, pair_budget, tile_side
):
    rng = random.Random(3)

    def generate_texts():
        alphabet = "ABÇ\N{GRINNING FACE}"
        return {
            (rng.choice("xy"), "".join(rng.choices(alphabet, k=rng.randint(1, 8))))
            for _ in range(250)
        }

    left, right = generate_texts(), generate_texts()
    expected = [
        (g, a, b, edits(a, b))
        for g, a in left
        for h, b in right
        if g == h and edits(a, b) in (1, 2)
    ]
    input_dfs = (
        make_df(spark, "part_of string, text string", list(side))
        for side in (left, right)
    )
    assert_same_rows(
        find_fuzzy_matches(*input_dfs, "part_of", pair_budget, tile_side).collect(),
        expected,
    )


def test_candidate_pairs_with_shared_prefix_are_balanced_across_partitions(spark):
    rng, prefix = random.Random(5), "A" * 34

    def make_texts_df():
        rows = [
            (1, prefix + "".join(rng.choices("BCDEFGHIJK", k=66))) for _ in range(2_000)
        ]
        return make_df(spark, "section int, text string", rows)

    pairs = generate_candidate_pairs(
        make_texts_df(), make_texts_df(), "section", pair_budget=1.0, tile_side=64
    )
    counts_df = pairs.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    partition_sizes = [count for _, count in counts_df.collect()]
    assert sum(partition_sizes) == 2_000 * 2_000
    assert len(partition_sizes) > 50 and max(partition_sizes) < 150_000


def test_fuzzy_matching_compares_long_texts_without_truncation(spark):
    prefix = "AB" * 1500
    left = make_df(
        spark,
        "section int, text string",
        [(1, prefix + "XYZ"), (1, prefix[1:] + "CDF")],
    )
    right = make_df(spark, "section int, text string", [(1, prefix + "CDE")])
    assert collect_by_key(
        find_fuzzy_matches(left, right, "section"), "left_text", "distance"
    ) == {prefix[1:] + "CDF": 2}


@pytest.mark.parametrize("cell_size", [16, 1024])
def test_nearest_neighbours_are_exact_for_any_cell_size(spark, cell_size):
    rng = random.Random(4)
    groups = {
        "even": [(rng.random(), rng.random(), rng.random()) for _ in range(300)],
        "copies": [(0.5, 0.5, 0.5)] * 100
        + [(rng.random(), 0.5, 0.5) for _ in range(60)],
        "outlier": [(9.0, 9.0, 9.0)] + [(n / 100, n / 100, 0.0) for n in range(40)],
        "pair": [(0.0, 0.0, 0.0), (1.0, 0.0, 0.0)],
        "alone": [(0.0, 0.0, 0.0)],
    }
    points = {
        (name, str(n)): point
        for name, members in groups.items()
        for n, point in enumerate(members)
    }
    df = make_df(
        spark,
        "name string, id string, x double, y double, z double",
        [(*k, *v) for k, v in points.items()],
    )
    actual = find_nearest_neighbours(
        df, ["name"], ["x", "y", "z"], 5, cell_size
    ).collect()
    expected = [
        (name, point_id, position, distance)
        for (name, point_id), point in points.items()
        for position, distance in enumerate(
            sorted(math.dist(point, other) for other in groups[name])[1:6], 1
        )
    ]
    assert_same_rows(
        [(row.name, row.id, row.position, row.distance) for row in actual], expected
    )
    assert len({row[:3] for row in actual if row.id != row.neighbour_id}) == len(actual)
    for row in actual:
        assert row.distance == pytest.approx(
            math.dist(points[row.name, row.id], points[row.name, row.neighbour_id])
        )


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(5).random((5000, 4)) ** 2,
        np.vstack(
            [np.random.default_rng(6).random((30, 4)) / 1000, np.full((500, 4), 0.002)]
        ),
        np.repeat(
            [[0.0, 0.0, 0.0, 0.0], [0.0, 0.0, 0.0, 0.01], [0.9, 0.9, 0.9, 0.9]],
            20,
            axis=0,
        ),
    ],
    ids=["spread", "huddled", "three spots"],
)
def test_kmeans_converges_close_to_best_of_multiple_restarts(spark, points):
    df = make_df(spark, "a double, b double, c double, d double", points.tolist())
    actual = np.array(
        kmeans(df, df.columns, 6).select(*df.columns, "cluster", "distance").collect()
    )
    assert len(actual) == len(points)
    assert_good_clustering(actual[:, :4], actual[:, 4].astype(int), actual[:, 5])


def test_empty_cluster_centroid_moves_to_farthest_point(spark):
    df = make_df(spark, "a double", [(0.0,), (0.2,), (0.9,)])
    _, centroids = refine_centroids(df, ["a"], np.array([[0.1], [50.0]]))
    assert centroids.ravel() == pytest.approx([0.1, 0.9])
