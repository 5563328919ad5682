"""Exact ranks and medians within groups too large for one task.

A window or ``median`` over a year or a sector moves the whole group into one task. To avoid this, equal
values are aggregated first, so a frequent value becomes a single row. The distinct values are then
range-partitioned, and only the per-partition counts of a group are combined in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.functions.sql import to_named_columns
from ledgerloom.session import materialise


def compute_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return rank counts for each group and distinct non-null value. The group columns must not be null.

    ``ties`` is the number of rows in the group with that value, ``below`` the number with a lower value, and
    ``peers`` the total number with a non-null value.
    """
    partition_by = ", ".join(group_cols)
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(*to_named_columns(ties="count(*)"))
    )
    # Range boundaries are sampled, so materialise to ensure both consumers see the same partitioning.
    partitioned = materialise(
        value_counts.repartitionByRange(*group_cols, value_col).selectExpr(
            "*", "spark_partition_id() AS slice"
        )
    )
    partition_sizes = partitioned.groupBy(*group_cols, "slice").agg(
        *to_named_columns(size="sum(ties)")
    )
    offsets = partition_sizes.selectExpr(
        *group_cols,
        "slice",
        f"sum(size) OVER (PARTITION BY {partition_by} ORDER BY slice) - size AS start",
        f"sum(size) OVER (PARTITION BY {partition_by}) AS peers",
    )
    local_rank = f"sum(ties) OVER (PARTITION BY {partition_by}, slice ORDER BY {value_col} ROWS UNBOUNDED PRECEDING) - ties"
    with_offsets = partitioned.join(offsets, [*group_cols, "slice"])
    return with_offsets.selectExpr(
        *group_cols, value_col, "ties", f"start + {local_rank} AS below", "peers"
    )


def with_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Join rows with a non-null value to their ``compute_value_ranks``. ``df`` is read twice, so materialise it."""
    return skew_join(
        df, compute_value_ranks(df, group_cols, value_col), [*group_cols, value_col]
    )


def compute_medians_from_ranks(
    ranks: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``median`` from ``compute_value_ranks``, averaging the two middle values for even counts."""
    middle_values = ranks.filter(
        "below <= peers DIV 2 AND below + ties > (peers - 1) DIV 2"
    )
    return middle_values.groupBy(*group_cols).agg(
        *to_named_columns(median=f"(min({value_col}) + max({value_col})) / 2")
    )


def compute_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` of each group that has a non-null value."""
    return compute_medians_from_ranks(
        compute_value_ranks(df, group_cols, value_col), group_cols, value_col
    )
