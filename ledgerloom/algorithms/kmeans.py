"""K-means for points in the unit cube, using only a few passes over the data.

Finding a good optimum takes many restarts, and restarts over the full data take hundreds of
passes. The restarts therefore run on a fixed-size grid histogram, and only the best result is refined
on the full data.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import literal, to_named_columns

_INITIAL_GRID_RESOLUTION = 8
_TARGET_CELL_COUNT = 256
_NUM_RESTARTS = 24
_CONVERGENCE_THRESHOLD = 0.01


def kmeans(
    points: DataFrame, feature_cols: Sequence[str], num_clusters: int, seed: int = 0
) -> DataFrame:
    """Add each row's ``cluster`` and its ``distance`` to the mean of that cluster.

    No cluster is empty, and at most 1% of rows are closer to another cluster's mean. If there are too few
    distinct points, each becomes its own cluster. ``points`` is read repeatedly, so materialise it first.
    """
    cells, weights = _build_grid_histogram(points, feature_cols)
    if not len(cells):
        return points.selectExpr("*", "0 AS cluster", "0D AS distance")
    rng = np.random.default_rng(seed)
    trials = [
        _fit_histogram(cells, weights, min(num_clusters, len(cells)), rng)
        for _ in range(_NUM_RESTARTS)
    ]
    centroids, means = refine_centroids(
        points, feature_cols, min(trials, key=lambda trial: trial[0])[1]
    )
    assigned = points.selectExpr(
        "*", f"{_nearest_centroid_expr(feature_cols, centroids)} AS cluster"
    )
    return assigned.selectExpr(
        "*",
        f"sqrt({_squared_distances_expr(feature_cols, means)}[cluster]) AS distance",
    )


def _build_grid_histogram(
    points: DataFrame, feature_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and row count of each non-empty grid cell (at most 4,096 cells in four dimensions).

    The resolution is doubled only while there are few cells and some of them contain multiple distinct points.
    """
    aggregations = to_named_columns(
        mean=_centroid_expr(feature_cols),
        size="count(*)",
        mixed=" OR ".join(f"min({col}) < max({col})" for col in feature_cols),
    )
    resolution = _INITIAL_GRID_RESOLUTION
    while True:
        bin_exprs = {
            f"step_{col}": f"floor({col} * {resolution})" for col in feature_cols
        }
        cells = sorted(
            points.groupBy(*to_named_columns(**bin_exprs)).agg(*aggregations).collect()
        )
        if len(cells) >= _TARGET_CELL_COUNT or not any(cell.mixed for cell in cells):
            return np.array([cell.mean for cell in cells]), np.array(
                [float(cell.size) for cell in cells]
            )
        resolution *= 2


def _fit_histogram(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once and return the cost and centroids."""
    centroids = np.empty((0, cells.shape[1]))
    sampling_weights = weights
    for _ in range(num_clusters):
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * ((cells[:, None] - centroids) ** 2).sum(
            axis=2
        ).min(axis=1)
    labels = None
    for _ in range(100):
        prev_labels = labels
        labels = ((centroids**2).sum(axis=1) - 2 * cells @ centroids.T).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
        member_weights = (labels == np.arange(num_clusters)[:, None]) * weights
        non_empty = member_weights.any(axis=1)
        centroids[non_empty] = (member_weights @ cells)[non_empty] / member_weights.sum(
            axis=1, keepdims=True
        )[non_empty]
    return float(weights @ ((cells - centroids[labels]) ** 2).sum(axis=1)), centroids


def refine_centroids(
    points: DataFrame, feature_cols: Sequence[str], centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd iterations, one aggregation each. Return the converged centroids and the means of their assigned rows."""
    prev_centroids = None
    while True:
        is_reassigned = (
            "true"
            if prev_centroids is None
            else f"cluster != {_nearest_centroid_expr(feature_cols, prev_centroids)}"
        )
        by_cluster = points.selectExpr(
            *feature_cols,
            f"{_nearest_centroid_expr(feature_cols, centroids)} AS cluster",
        ).groupBy("cluster")
        stats = sorted(
            by_cluster.agg(
                *to_named_columns(
                    mean=_centroid_expr(feature_cols),
                    size="count(*)",
                    moved=f"count_if({is_reassigned})",
                )
            ).collect()
        )
        if sum(row.moved for row in stats) <= _CONVERGENCE_THRESHOLD * sum(
            row.size for row in stats
        ):
            return prev_centroids, centroids
        if len(stats) == len(centroids):
            prev_centroids = centroids
            centroids = np.array([row.mean for row in stats])
        else:
            empty_cluster = min(
                set(range(len(centroids))) - {row.cluster for row in stats}
            )
            prev_centroids, centroids[empty_cluster] = None, _find_farthest_point(
                points, feature_cols, centroids
            )


def _find_farthest_point(
    points: DataFrame, feature_cols: Sequence[str], centroids: np.ndarray
) -> list[float]:
    """Return the point farthest from its nearest centroid, used to reinitialise an empty cluster."""
    min_squared_distance = (
        f"array_min({_squared_distances_expr(feature_cols, centroids)})"
    )
    return points.selectExpr(
        f"max(struct({min_squared_distance} AS gap, array({', '.join(feature_cols)}) AS point)).point"
    ).first()[0]


def _centroid_expr(feature_cols: Sequence[str]) -> str:
    return f"array({', '.join(f'avg({col})' for col in feature_cols)})"


def _squared_distances_expr(feature_cols: Sequence[str], centroids: np.ndarray) -> str:
    sums = (
        " + ".join(
            f"pow({col} - {literal(x)}, 2)" for col, x in zip(feature_cols, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(sums)})"


def _nearest_centroid_expr(feature_cols: Sequence[str], centroids: np.ndarray) -> str:
    distances = _squared_distances_expr(feature_cols, centroids)
    return f"int(array_position({distances}, array_min({distances}))) - 1"
