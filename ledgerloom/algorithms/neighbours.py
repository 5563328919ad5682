"""Exact k-nearest-neighbour search in low dimensions, with bounded work per task.

Each group's space is recursively bisected along all axes until no cell holds more than ``cell_size`` points.
Searching a point's own cell gives a radius that must contain its true neighbours. The search then
extends only to the other cells whose bounding boxes intersect that radius.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import skew_join, union_by_name
from ledgerloom.algorithms.winners import top_n_per_key
from ledgerloom.functions.sql import to_select_exprs, to_named_columns
from ledgerloom.session import materialise

CELL_SIZE = 1024


def find_nearest_neighbours(
    points: DataFrame,
    group_cols: Sequence[str],
    coordinates: Sequence[str],
    k: int,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find the ``k`` nearest other rows in each row's group by Euclidean distance. Rows need a string ``id``.

    Returns the group columns, ``id``, ``neighbour_id``, ``position`` and ``distance``. ``points`` is read
    twice, so materialise it first.
    """
    k_with_self = k + 1
    if cell_size < k_with_self:
        raise ValueError("a cell must have room for a point and its neighbours")
    axes = [f"x{index}" for index in range(len(coordinates))]
    root_expr = f"to_json(struct({', '.join(group_cols)})) AS root"
    keyed_points = points.selectExpr(
        *group_cols, "id", root_expr, *to_select_exprs(dict(zip(axes, coordinates)))
    )
    # Rows with identical coordinates are interchangeable as neighbours, so keep only k + 1 representatives.
    representatives = top_n_per_key(
        keyed_points, ["root", *axes], "id", k_with_self
    ).selectExpr(
        "root",
        "root AS parent",
        "root AS cell",
        "id",
        *axes,
        "position = 1 AS asks",
        "true AS answers",
    )
    leaves, levels = _split_into_cells(materialise(representatives), axes, cell_size)
    candidates = _search_cells(leaves, axes, k_with_self)
    if levels:
        candidates = materialise(candidates)
        queries = _find_candidate_cells(
            candidates, levels, axes, k_with_self, cell_size
        )
        references = leaves.selectExpr(
            "root", "cell", "id", *axes, "false AS asks", "answers"
        )
        candidates = candidates.unionByName(
            _search_cells(
                references.unionByName(queries, allowMissingColumns=True),
                axes,
                k_with_self,
            )
        )
    nearest = top_n_per_key(
        candidates, ["root", *axes], "distance, neighbour_id", k_with_self
    )
    neighbour_lists = nearest.groupBy("root", *axes).agg(
        *to_named_columns(
            near="sort_array(collect_list(struct(distance, neighbour_id)))"
        )
    )
    neighbours_expr = f"slice(filter(near, other -> other.neighbour_id != id), 1, {k})"
    exploded = skew_join(keyed_points, neighbour_lists, ["root", *axes]).selectExpr(
        "*", f"posexplode({neighbours_expr}) AS (index, other)"
    )
    return exploded.selectExpr(
        *group_cols,
        "id",
        "other.neighbour_id",
        "index + 1 AS position",
        "other.distance",
    )


def _split_into_cells(
    points: DataFrame, axes: Sequence[str], cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points assigned to leaf cells, and the bounding boxes of each tree level below the roots."""
    bounds = {
        f"{bound}_{axis}": f"{bound}({axis})"
        for axis in axes
        for bound in ("min", "max")
    }
    child_suffix = " || ".join(
        f"IF({axis} - min_{axis} > max_{axis} - {axis}, '1', '0')" for axis in axes
    )
    diagonal = _euclidean_norm_expr([f"max_{axis} - min_{axis}" for axis in axes])
    # ``reach`` is a fallback radius guaranteed to contain enough neighbours when a cell has too few points.
    points = points.selectExpr("*", "0D AS reach")
    leaves, levels = [], []
    while True:
        boxes = materialise(
            points.groupBy("parent", "cell").agg(
                *to_named_columns(size="count(*)", **bounds)
            )
        )
        levels.append(boxes)
        oversized_cells = boxes.filter(f"size > {cell_size}").drop("parent")
        if oversized_cells.isEmpty():
            return union_by_name(*leaves, points), levels[1:]
        leaves.append(points.join(oversized_cells, "cell", "anti"))
        child_exprs = (
            "cell AS parent",
            f"cell || {child_suffix} AS cell",
            f"{diagonal} AS reach",
        )
        points = materialise(
            points.join(oversized_cells, "cell").selectExpr(
                "root", "id", *axes, "asks", "answers", *child_exprs
            )
        )


def _find_candidate_cells(
    candidates: DataFrame,
    levels: Sequence[DataFrame],
    axes: Sequence[str],
    k: int,
    cell_size: int,
) -> DataFrame:
    """Traverse the tree for each query point to find the other leaf cells that could contain a closer neighbour."""
    queries = candidates.groupBy("root", *axes).agg(
        *to_named_columns(
            home="max(cell)", radius=f"IF(count(*) = {k}, max(distance), max(reach))"
        )
    )
    box_distance = _euclidean_norm_expr(
        [f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)" for axis in axes]
    )
    frontier = queries.selectExpr("*", "root AS parent")
    leaf_matches = []
    for boxes in levels:
        in_range = frontier.join(boxes, "parent").filter(
            f"cell != home AND {box_distance} <= radius"
        )
        in_range = materialise(in_range.select(*queries.columns, "cell", "size"))
        leaf_matches.append(in_range.filter(f"size <= {cell_size}"))
        frontier = in_range.filter(f"size > {cell_size}").selectExpr(
            *queries.columns, "cell AS parent"
        )
    candidate_cells = union_by_name(*leaf_matches)
    return candidate_cells.selectExpr(
        "root", "cell", *axes, "true AS asks", "false AS answers", "radius AS reach"
    )


def _search_cells(df: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """For each query row (``asks``), find the ``k`` nearest reference rows (``answers``) in the same cell."""
    passthrough_cols = ["root", "cell", "reach", *axes]

    def search_cell(cell: pa.Table) -> pa.Table:
        queries = cell.filter(cell["asks"])
        references = cell.filter(cell["answers"]).sort_by("id")
        num_neighbours = min(k, references.num_rows)
        results = []
        for start in range(0, max(queries.num_rows, 1), 256):
            batch = queries.slice(start, 256)
            squared_distances = sum(
                (batch[axis].to_numpy()[:, None] - references[axis].to_numpy()) ** 2
                for axis in axes
            )
            nearest_indices = np.argpartition(
                squared_distances, num_neighbours - 1, axis=1
            )[:, :num_neighbours]
            distances = np.sqrt(
                np.take_along_axis(squared_distances, nearest_indices, axis=1)
            )
            results.append(
                batch.select(passthrough_cols)
                .take(np.repeat(np.arange(batch.num_rows), num_neighbours))
                .append_column(
                    "neighbour_id", references["id"].take(nearest_indices.ravel())
                )
                .append_column("distance", pa.array(distances.ravel()))
            )
        return pa.concat_tables(results)

    numeric_fields = ", ".join(f"{name} double" for name in ("reach", *axes))
    schema = f"root string, cell string, {numeric_fields}, neighbour_id string, distance double"
    return (
        df.select(*passthrough_cols, "id", "asks", "answers")
        .groupBy("cell")
        .applyInArrow(search_cell, schema)
    )


def _euclidean_norm_expr(components: Sequence[str]) -> str:
    return f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
