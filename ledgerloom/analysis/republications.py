"""Detect changes in republished archives using only their directory metadata."""

from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import skew_join, union_by_name
from ledgerloom.functions.sql import to_named_columns


def diff_archive_members(archive_versions: DataFrame, members: DataFrame) -> DataFrame:
    """Diff each archive version against the previous one at the same path, returning every member of either.

    ``change`` is ADDED, REMOVED, CHANGED or UNCHANGED, based on size and checksum, so repacking identical content
    is not a change. Versions with an unreadable directory are skipped. ``members`` is the stored member inventory.
    """
    unreadable = members.filter("problem = 'UNREADABLE'").select("file_id")
    readable = archive_versions.select(
        "dataset", "file_path", "file_id", "landed_at"
    ).join(unreadable, "file_id", "anti")
    previous_id_expr = "lag(file_id) OVER (PARTITION BY dataset, file_path ORDER BY landed_at, file_id) AS previous_file_id"
    version_pairs = readable.selectExpr(
        "dataset", "file_path", "file_id", previous_id_expr
    ).filter("previous_file_id IS NOT NULL")
    pair_files = union_by_name(
        *(
            version_pairs.selectExpr("*", f"{id_col} AS holder")
            for id_col in ("file_id", "previous_file_id")
        )
    )
    entries = members.filter("size IS NOT NULL").selectExpr(
        "file_id AS holder", "member", "struct(size, crc) AS state"
    )
    state_cols = to_named_columns(
        old="max(IF(holder != file_id, state, NULL))",
        new="max(IF(holder = file_id, state, NULL))",
    )
    change_expr = """CASE WHEN old IS NULL THEN 'ADDED' WHEN new IS NULL THEN 'REMOVED'
                     WHEN old = new THEN 'UNCHANGED' ELSE 'CHANGED' END AS change"""
    compared = (
        skew_join(entries, pair_files, ["holder"])
        .groupBy(*version_pairs.columns, "member")
        .agg(*state_cols)
    )
    return compared.selectExpr(
        *version_pairs.columns,
        "member",
        change_expr,
        "old.size AS previous_size",
        "new.size AS size",
    )
