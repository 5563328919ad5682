"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the path length. High-degree nodes are handled with an
aggregation and a join, so a node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.functions.sql import to_named_columns
from ledgerloom.session import materialise


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to the smallest node in its component (``root``).

    Root nodes themselves are omitted from the result.
    """
    edges = materialise(_orient_edges(input_edges))
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*to_named_columns(lowest="min(root)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum neighbour, if the target has a smaller one."""
    min_neighbours = _lowest(edges).withColumnRenamed("node", "root")
    return skew_join(edges, min_neighbours, ["root"], "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its targets to the smallest of those targets."""
    with_min_neighbour = skew_join(edges, _lowest(edges), ["node"])
    return _orient_edges(
        with_min_neighbour.selectExpr(
            "IF(root = lowest, node, root) AS a", "lowest AS b"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one outgoing edge, and that edge points to a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (vertex, outgoing)")
    degrees = endpoints.groupBy("vertex").agg(
        *to_named_columns(outgoing="sum(outgoing)", degree="count(*)")
    )
    return degrees.filter("outgoing > 0 AND degree > 1").isEmpty()
