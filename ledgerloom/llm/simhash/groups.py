"""Exact clustering of SimHash fingerprints by Hamming distance.

Fingerprints are deduplicated first, so only distinct values are shuffled to their anchors. The number of cells
grows with the number of fingerprints, and cells skewed by near-duplicates are split into tiles of bounded size.
Each tile emits at most one edge per fingerprint, with the same connectivity as all of its matching pairs.

Fingerprints are range-partitioned and sorted by band value. Each task therefore targets few cells regardless of
the total, so fingerprints are shuffled in binary packets, at eight bytes per fingerprint, instead of as rows.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.functions.sql import to_named_columns
from ledgerloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    find_equal_ranges,
    flatten_bytes,
    iter_bounded_slices,
    find_run_offsets,
    spread,
)
from ledgerloom.llm.components import components, merge_components
from ledgerloom.llm.rows import doc_id, unwrap_rows, wrap_rows
from ledgerloom.llm.simhash.covering import bands_for
from ledgerloom.llm.simhash.fingerprints import fingerprint_texts
from ledgerloom.llm.tasks import Batches, map_batches, get_shuffle_partitions
from ledgerloom.rules import require
from ledgerloom.session import written

_MAX_THRESHOLD = 15
# A cell without skew receives up to 156 probes per indexed fingerprint.
_PROBES_PER_INDEXED_POINT = 128
_SENT_PER_TASK, _SENT_AT_ONCE = 200_000, 4_096
_PACKETS_PER_TILE = 8
_PACKET_SCHEMA = "band int, cell bigint, at_home boolean, size bigint, packet binary"
_COMPARISON_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class Nearness:
    """Matching threshold and partitioning settings for the near-duplicate search.

    Attributes:
        threshold: Maximum Hamming distance between matching fingerprints.
        tile_residents: Approximate maximum number of indexed fingerprints per tile. Does not affect results.
    """

    threshold: int = 4
    tile_residents: int = 4_096

    def __post_init__(self) -> None:
        require(
            0 <= self.threshold <= _MAX_THRESHOLD,
            f"threshold must be from 0 to {_MAX_THRESHOLD}",
        )
        require(self.tile_residents > 0, "tile_residents must be positive")


def simhash_groups(
    docs: DataFrame, config: Nearness = Nearness(), words: int = 4, seed: int = 42
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) by applying ``fingerprint_texts`` and then ``group_fingerprints``.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Texts are never
    truncated. Other columns are ignored regardless of their names. Empty input returns no rows.
    """
    return group_fingerprints(
        written(fingerprint_texts(docs, words, seed), "fingerprints"), config
    )


def keep_originals(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Remove the near-duplicates identified by ``groups`` from ``docs``, leaving other rows and all columns intact.

    All rows of an id are dropped only if each of them has a smaller id in its group. Every group therefore keeps
    a row, and null ids and ids missing from ``groups`` are retained. Only the duplicate ids are joined to the
    texts, and they are materialized so Spark can broadcast them when small. Empty input returns no rows.
    """
    duplicate_flags = groups.groupBy("doc_id").agg(
        *to_named_columns(is_copy="every(doc_id > component_id)")
    )
    duplicate_ids = written(
        duplicate_flags.filter("is_copy").select("doc_id"), "copies"
    )
    return unwrap_rows(
        skew_join(wrap_rows(docs, doc_id()), duplicate_ids, ["doc_id"], "anti")
    )


def group_fingerprints(
    fingerprints: DataFrame, config: Nearness = Nearness()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint`` with its connected component of matching fingerprints.

    ``component_id`` is the component's smallest id, so filtering on ``doc_id = component_id`` removes
    near-duplicates. ``component_size`` is its row count. Duplicate rows are all returned and counted. Ids are only
    labels: they may repeat or be null, and a component with only null ids has a null ``component_id``. A row with
    a null fingerprint is a singleton. ``fingerprints`` is scanned twice, so pass a materialized table.
    """
    grouped = fingerprints.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    points = written(
        grouped.agg(*to_named_columns(first_id="min(doc_id)", copies="count(*)")),
        "points",
    )
    roots = components(
        written(find_spanning_edges(points, config), "links")
    ).withColumnRenamed("id", "fingerprint")
    labeled = points.join(roots, "fingerprint", "left").selectExpr(
        "*", "coalesce(component, fingerprint) AS root"
    )
    totals = labeled.groupBy("root").agg(
        *to_named_columns(component_id="min(first_id)", component_size="sum(copies)")
    )
    non_singletons = skew_join(
        labeled.select("fingerprint", "root"),
        totals.filter("component_size > 1"),
        ["root"],
    )
    return skew_join(
        fingerprints.select("doc_id", "fingerprint"),
        non_singletons,
        ["fingerprint"],
        "left",
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(component_size, 1) AS component_size",
    )


def find_spanning_edges(points: DataFrame, config: Nearness) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all pairs of fingerprints within the threshold.

    ``points`` must be materialized and contain distinct fingerprints.
    """
    num_points = points.count()
    band_params = {
        "threshold": config.threshold,
        "cell_bits": (2 * num_points // config.tile_residents).bit_length(),
    }
    band_exprs = [band.value_of("fingerprint") for band in bands_for(**band_params)]
    banded = points.selectExpr(
        "fingerprint", f"posexplode(array({', '.join(band_exprs)})) AS (band, value)"
    )
    # Fingerprint rows are tiny but fan out heavily, so set the partition count by row count rather than byte size.
    num_partitions = max(
        get_shuffle_partitions(points.sparkSession),
        len(band_exprs) * num_points // _SENT_PER_TASK,
    )
    ordered = banded.repartitionByRange(
        num_partitions, "value", "fingerprint"
    ).sortWithinPartitions("band", "value")
    emit_fn = partial(
        _emit_packets,
        packet_size=max(config.tile_residents // _PACKETS_PER_TILE, 1),
        **band_params,
    )
    # Tiles are assigned by packet hash, so materialize the packets: a task retry must not change their boundaries.
    packets = written(
        map_batches(ordered.drop("value"), emit_fn, _PACKET_SCHEMA), "packets"
    )
    tiles = _split_skewed_cells(packets, config.tile_residents).groupBy(
        "band", "cell", "tile"
    )
    return tiles.applyInArrow(
        lambda tile: _compare_tile(tile, **band_params), "a bigint, b bigint"
    )


def _split_skewed_cells(packets: DataFrame, max_indexed_per_tile: int) -> DataFrame:
    """Salt the indexed and probe packets of skewed cells, assigning one ``tile`` to each pair of salt values."""
    split_counts = to_named_columns(
        resident_parts=f"ceil(sum(IF(at_home, size, 0)) / {max_indexed_per_tile})",
        visitor_parts=f"ceil(sum(IF(at_home, 0, size)) / {max_indexed_per_tile * _PROBES_PER_INDEXED_POINT})",
    )
    skewed_cells = (
        packets.groupBy("band", "cell")
        .agg(*split_counts)
        .filter("resident_parts > 1 OR visitor_parts > 1")
    )
    tiles_expr = """CASE WHEN resident_parts IS NULL THEN array(0L)
        WHEN at_home THEN sequence(pmod(lot, resident_parts), resident_parts * visitor_parts - 1, resident_parts)
        WHEN resident_parts > 0 THEN sequence(
            pmod(lot, visitor_parts) * resident_parts, (pmod(lot, visitor_parts) + 1) * resident_parts - 1) END"""
    joined = skew_join(
        packets, written(skewed_cells, "crowded"), ["band", "cell"], "left"
    )
    salted = joined.selectExpr("*", "xxhash64(packet) AS lot")
    return salted.selectExpr(*packets.columns, f"explode({tiles_expr}) AS tile")


def _emit_packets(
    batches: Batches, packet_size: int, threshold: int, cell_bits: int
) -> Batches:
    def build_packets(
        band_id: int, cells: np.ndarray, values: np.ndarray, is_indexed: bool
    ) -> pa.RecordBatch:
        order = np.argsort(cells, kind="stable")
        offsets = np.union1d(
            find_run_offsets(cells[order]), np.arange(0, len(cells), packet_size)
        )
        band_col = np.full(len(offsets) - 1, band_id, np.int32)
        indexed_col = np.full(len(offsets) - 1, is_indexed)
        keys = {
            "band": band_col,
            "cell": cells[order[offsets[:-1]]],
            "at_home": indexed_col,
        }
        return pa.record_batch(
            keys
            | {
                "size": np.diff(offsets),
                "packet": to_binary_array(values[order], offsets),
            }
        )

    for chunk in (
        batch.slice(i, _SENT_AT_ONCE)
        for batch in batches
        for i in range(0, len(batch), _SENT_AT_ONCE)
    ):
        band_ids = chunk["band"].to_numpy()
        for band_id in np.unique(band_ids):
            band = bands_for(threshold, cell_bits)[band_id]
            fingerprints = chunk["fingerprint"].to_numpy()[band_ids == band_id]
            probe_indices, cells = band.visited_cells(fingerprints)
            yield build_packets(
                band_id, band.home_cells(fingerprints), fingerprints, True
            )
            yield build_packets(band_id, cells, fingerprints[probe_indices], False)


def _compare_tile(tile: pa.Table, threshold: int, cell_bits: int) -> pa.Table:
    """Compare a tile's probes with the indexed fingerprints at each anchor and return spanning edges."""
    band = bands_for(threshold, cell_bits)[tile["band"][0].as_py()]
    content, _ = flatten_bytes(tile["packet"].combine_chunks())
    fingerprints, node_ids = np.unique(content.view(np.int64), return_inverse=True)
    is_indexed = np.repeat(tile["at_home"].to_numpy(), tile["size"].to_numpy())
    indexed_ids = node_ids[is_indexed]
    probe_ids = node_ids[~is_indexed]
    indexed_ids = indexed_ids[np.argsort(band.homes(fingerprints[indexed_ids]))]
    probe_indices, anchors = band.visited_anchors(
        fingerprints[probe_ids], tile["cell"][0].as_py()
    )
    starts, ends = find_equal_ranges(band.homes(fingerprints[indexed_ids]), anchors)
    roots = np.arange(len(fingerprints))
    for chunk in iter_bounded_slices(
        sizes_to_offsets(ends - starts), _COMPARISON_BATCH_SIZE
    ):
        range_indices, positions = spread(starts[chunk], ends[chunk])
        pairs = np.stack(
            [probe_ids[probe_indices[chunk]][range_indices], indexed_ids[positions]]
        )
        distances = np.bitwise_count(
            (fingerprints[pairs[0]] ^ fingerprints[pairs[1]]).view(np.uint64)
        )
        roots = merge_components(roots, pairs[:, distances <= threshold])
    is_non_root = roots != np.arange(len(fingerprints))
    return pa.table(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
    )
