"""List delivered file copies and select which ones to process, before reading any file content.

A copy is a row of the ``landed_files`` table. Its content is stored inline in ``file_bytes`` or referenced by
``file_uri``, which is preferable for large files and required for those over 2 GB.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.algorithms.joins import sieved, skew_join
from ledgerloom.algorithms.winners import best_per_key
from ledgerloom.session import qualify_uri, written
from ledgerloom.sources.byte_ranges import is_supported_uri

MAX_BROADCAST_IDS = 1_000_000

_PATH_KEY = ["dataset", "file_path"]
_MAX_PUSHDOWN_RANGES = 32


def read_landing_folder(
    spark: SparkSession, root: str, by_range: bool | None = None
) -> DataFrame:
    """Read the files at ``<root>/<dataset>/<folder>/<name>`` into the ``landed_files`` schema.

    The modification time is used for both ``modified_at`` and ``landed_at``, so a replaced file becomes a new copy.

    Args:
        by_range: Whether tasks fetch byte ranges through Arrow, which supports files of any size.
            Otherwise Spark reads each file in full. Enabled by default if Arrow supports the URI scheme of ``root``.
    """
    if by_range is None:
        by_range = is_supported_uri(qualify_uri(spark, root))
    files_df = spark.read.format("binaryFile").load(f"{root}/*/*/*")
    return files_df.selectExpr(
        "*", "substring_index(path, '/', -3) AS file_path"
    ).selectExpr(
        "xxhash64(file_path, modificationTime, length) AS file_id",
        "substring_index(file_path, '/', 1) AS dataset",
        "file_path",
        "convert_timezone('UTC', modificationTime) AS modified_at",
        "convert_timezone('UTC', modificationTime) AS landed_at",
        f"{'binary(NULL)' if by_range else 'content'} AS file_bytes",
        f"{'path' if by_range else 'string(NULL)'} AS file_uri",
    )


def get_latest_copies(copies: DataFrame) -> DataFrame:
    """Return ``dataset``, ``file_path``, ``file_id`` and ``landed_at`` for the latest copy of each path."""
    return best_per_key(
        copies.select(*_PATH_KEY, "file_id", "landed_at"),
        _PATH_KEY,
        "landed_at DESC, file_id DESC",
    )


def get_superseded_copies(copies: DataFrame) -> DataFrame:
    """Return each superseded copy with its inline content size (``held_bytes``), joined to its path's latest copy."""
    latest_df = get_latest_copies(copies).selectExpr(
        *_PATH_KEY, "file_id AS latest_file_id", "landed_at AS latest_landed_at"
    )
    sizes_df = copies.selectExpr(
        *_PATH_KEY,
        "file_id",
        "landed_at",
        "bigint(coalesce(length(file_bytes), 0)) AS held_bytes",
    )
    return skew_join(sizes_df, latest_df, _PATH_KEY).filter("file_id != latest_file_id")


def select_copies(
    copies: DataFrame, selected_df: DataFrame, max_listed: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Filter ``copies`` to the ``file_id`` values in ``selected_df``, avoiding a shuffle where possible.

    Up to ``max_listed`` IDs are broadcast, and range predicates are pushed down so that the scan skips row groups
    in the widest gaps between them. Larger ID sets are broadcast as a probabilistic filter of bounded size, along
    with its false positives. The prefiltered rows are shuffled only if the false positives also exceed ``max_listed``.
    """
    ids = selected_df.select("file_id").limit(max_listed + 1).toArrow()
    if ids.num_rows > max_listed:
        return _filter_by_file_ids(
            copies, written(selected_df.select("file_id"), "chosen"), max_listed
        )
    if not ids.num_rows:
        return copies.limit(0)
    predicates = (
        f"file_id >= {low}L AND file_id <= {high}L"
        for low, high in compute_covering_ranges(ids["file_id"].to_numpy())
    )
    broadcast_ids_df = F.broadcast(copies.sparkSession.createDataFrame(ids))
    return copies.filter(" OR ".join(predicates)).join(
        broadcast_ids_df, "file_id", "semi"
    )


def _filter_by_file_ids(
    copies: DataFrame, selected_df: DataFrame, max_listed: int
) -> DataFrame:
    candidates_df = sieved(copies, selected_df, "file_id")
    false_positives_df = written(
        candidates_df.select("file_id").distinct().join(selected_df, "file_id", "anti"),
        "strays",
    )
    return skew_join(
        candidates_df,
        (
            F.broadcast(false_positives_df)
            if false_positives_df.count() <= max_listed
            else false_positives_df
        ),
        ["file_id"],
        "anti",
    )


def compute_covering_ranges(
    ids: np.ndarray, count: int = _MAX_PUSHDOWN_RANGES
) -> list[tuple[int, int]]:
    """Return at most ``count`` inclusive ranges that cover all ``ids`` and as few other values as possible."""
    sorted_ids = np.unique(ids).astype(np.int64)
    # Differences that overflow int64 are still correct when viewed as unsigned.
    gaps = np.diff(sorted_ids).view(np.uint64)
    widest_gap_indices = np.argsort(gaps)[::-1][: count - 1]
    split_indices = np.sort(widest_gap_indices[gaps[widest_gap_indices] > 1])
    return list(
        zip(
            sorted_ids[np.append(0, split_indices + 1)].tolist(),
            sorted_ids[np.append(split_indices, -1)].tolist(),
        )
    )
