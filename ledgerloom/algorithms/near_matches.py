"""Exact similarity join for texts at edit distance 1 or 2, without an all-pairs comparison.

Two edits leave at least one of a text's three segments intact, so texts are blocked by length and
segment (Li et al., "Pass-Join", 2011). Templated text can produce oversized blocks. These are joined
instead on deletion variants (up to two characters deleted), at a cost linear in the block size.
The remaining comparisons are split into tiles of bounded size, and the task count scales with the pair count.
"""

from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.functions.sql import to_named_columns
from ledgerloom.session import materialise

_MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = _MAX_EDIT_DISTANCE + 1
_TILES_PER_TASK = 16


def find_fuzzy_matches(
    left: DataFrame,
    right: DataFrame,
    group_col: str,
    pair_budget: float = 1.0,
    tile_side: int = 128,
) -> DataFrame:
    """Find pairs of ``text`` values within the same group at Levenshtein distance 1 or 2.

    Returns the group column, ``left_text``, ``right_text`` and ``distance``. See ``generate_candidate_pairs``
    for the arguments. The result does not depend on ``pair_budget`` or ``tile_side``.
    """
    candidates = generate_candidate_pairs(
        left, right, group_col, pair_budget, tile_side
    )
    with_distance = candidates.selectExpr(
        "*", f"levenshtein(left_text, right_text, {_MAX_EDIT_DISTANCE}) AS distance"
    )
    return with_distance.filter("distance > 0").distinct()


def generate_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    group_col: str,
    pair_budget: float,
    tile_side: int,
) -> DataFrame:
    """Return the pairs that share a blocking key. The inputs are read several times, so materialise them first.

    Args:
        pair_budget: Maximum number of pairs per deletion variant for a block to be compared directly.
        tile_side: Approximate number of texts from each side per join key.
    """
    probes = _build_probe_blocks(left, group_col).selectExpr("*", "true AS is_probe")
    segment_blocks = probes.unionByName(
        _build_index_blocks(right, group_col).selectExpr("*", "false AS is_probe")
    )
    oversized_blocks = materialise(
        _sizes(segment_blocks)
        .filter(f"probes * entries > variants * {pair_budget}")
        .select("block")
    )
    deletion_blocks = _build_deletion_blocks(
        skew_join(segment_blocks, oversized_blocks, ["block"], "semi"), group_col
    )
    block_members = skew_join(
        segment_blocks, oversized_blocks, ["block"], "anti"
    ).unionByName(deletion_blocks)

    block_sizes = materialise(
        _sizes(block_members).filter("probes * entries > 0").drop("variants")
    )
    (num_pairs,) = block_sizes.selectExpr("coalesce(sum(probes * entries), 0D)").first()
    num_partitions = max(
        left.sparkSession.sparkContext.defaultParallelism,
        int(num_pairs) // (_TILES_PER_TASK * tile_side**2),
    )
    with_sizes = skew_join(block_members, block_sizes, ["block"])
    join_key = [group_col, "block", "probes", "entries"]

    def assign_tiles(
        df: DataFrame, text_alias: str, own_size_col: str, other_size_col: str
    ) -> DataFrame:
        """Hash each text into one bucket on its own side and replicate it across all buckets of the other side."""
        own_bucket = f"pmod(xxhash64(text), ceil({own_size_col} / {tile_side})) AS {own_size_col}"
        other_buckets = f"explode(sequence(0L, ceil({other_size_col} / {tile_side}) - 1)) AS {other_size_col}"
        return df.selectExpr(
            group_col, "block", f"text AS {text_alias}", own_bucket, other_buckets
        ).repartition(num_partitions, *join_key)

    left_tiles = assign_tiles(
        with_sizes.filter("is_probe"), "left_text", "probes", "entries"
    )
    right_tiles = assign_tiles(
        with_sizes.filter("NOT is_probe"), "right_text", "entries", "probes"
    )
    return left_tiles.join(right_tiles.hint("merge"), join_key).select(
        group_col, "left_text", "right_text"
    )


def _sizes(block_members: DataFrame) -> DataFrame:
    counts = to_named_columns(
        probes="double(count_if(is_probe))", entries="double(count_if(NOT is_probe))"
    )
    return block_members.groupBy("block").agg(
        *counts, *to_named_columns(variants="sum(pow(length(text), 2) / 2)")
    )


def _blocking_key_expr(group_col: str, length: str, shift: str) -> str:
    """Build the blocking key for one segment of a text of ``length`` characters, offset by ``shift`` positions."""
    start = f"part * {length} DIV {_NUM_SEGMENTS}"
    end = f"(part + 1) * {length} DIV {_NUM_SEGMENTS}"
    return f"xxhash64({group_col}, {length}, part, substring(text, int(1 + {start} + {shift}), int({end} - {start})))"


def _build_index_blocks(texts: DataFrame, group_col: str) -> DataFrame:
    segments = texts.selectExpr(
        group_col, "text", f"explode(sequence(0, {_MAX_EDIT_DISTANCE})) AS part"
    )
    return segments.selectExpr(
        group_col,
        "text",
        f"{_blocking_key_expr(group_col, 'length(text)', '0')} AS block",
    )


def _build_probe_blocks(texts: DataFrame, group_col: str) -> DataFrame:
    """Generate the blocks that may hold a match: segment ``i`` has at most ``i`` edits before it and the rest after it."""
    offsets = range(-_MAX_EDIT_DISTANCE, _MAX_EDIT_DISTANCE + 1)
    alignments = ", ".join(
        f"struct({length_diff} AS longer, {segment} AS part, {shift} AS shift)"
        for length_diff in offsets
        for segment in range(_NUM_SEGMENTS)
        for shift in offsets
        if abs(shift) <= segment
        and abs(length_diff - shift) <= _MAX_EDIT_DISTANCE - segment
    )
    exploded = texts.selectExpr(group_col, "text", "length(text) AS size").selectExpr(
        "*", f"inline(array({alignments}))"
    )
    return exploded.selectExpr(
        group_col,
        "text",
        f"{_blocking_key_expr(group_col, '(size - longer)', 'shift')} AS block",
    )


def _build_deletion_blocks(block_members: DataFrame, group_col: str) -> DataFrame:
    """Generate a blocking key for each distinct variant of a text with up to two characters deleted."""
    # Each text explodes into hundreds of rows, so use more partitions than the input size suggests.
    num_partitions = block_members.sparkSession.sparkContext.defaultParallelism
    texts = (
        block_members.select(group_col, "text", "is_probe")
        .repartition(num_partitions, "text")
        .distinct()
    )
    variant_hash = f"xxhash64({group_col}, {_delete_char_expr('once', 'second')})"
    variant_hashes = f"""flatten(transform(
        transform(sequence(0, length(text)), first -> {_delete_char_expr("text", "first")}),
        (once, first) -> transform(sequence(0, greatest(first - 1, 0)), second -> {variant_hash})))"""
    return texts.selectExpr(
        group_col,
        "text",
        "is_probe",
        f"explode(array_distinct({variant_hashes})) AS block",
    )


def _delete_char_expr(text: str, position: str) -> str:
    """Build SQL that deletes the character at the 1-based ``position`` of ``text``. Position 0 deletes nothing."""
    return f"left({text}, {position} - 1) || substring({text}, {position} + 1)"
