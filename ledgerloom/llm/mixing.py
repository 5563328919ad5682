"""Mix sources according to target weights into shuffled shards.

Each source's documents are put in a seeded random order, which is repeated until the source's
target word count is reached and then split into equal-sized blocks. A ``SplittingTree`` allocates these
block quotas to shards, and each shard is shuffled independently. Documents are never split: each belongs to
the block in which it starts.

Any number of sources is supported. Their targets stay in Spark, and with more than ``MixConfig.strata`` sources,
adjacent ones pool their quotas in the tree. Each source still receives its exact quota.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.algorithms.ranking import compute_value_ranks
from ledgerloom.functions.sql import array_literal, literal
from ledgerloom.llm.rows import (
    WORD_PATTERN,
    row_key,
    unwrap_rows,
    sanitized_text,
    with_running_total,
    wrap_rows,
)
from ledgerloom.llm.splitting_tree import SplittingTree
from ledgerloom.llm.tasks import Batches, map_batches, get_shuffle_partitions
from ledgerloom.rules import require
from ledgerloom.session import materialise, written

Source = str | None

_BLOCKS_PER_BATCH = 65_536


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    Attributes:
        weights: Either a mapping from source to weight, where missing sources default to 0, or a sequence
            of weights that is cycled over the sources in code point order, nulls last.
        volume: Word count of the mix, as a multiple of the total word count of the input.
        max_epochs: Maximum number of times a document is sampled. A source's shortfall is redistributed by weight.
        block_words: Number of words per block.
        shard_blocks: Number of blocks per shard.
        strata: Maximum number of separate quotas in the tree, which bounds per-task memory.
    """

    weights: Mapping[Source, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 8_192
    shard_blocks: int = 256
    strata: int = 4_096
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        require(
            len(weights) > 0 and min(weights) >= 0,
            "a mix needs weights, and none may be negative",
        )
        sizes = (
            self.volume,
            self.max_epochs,
            self.block_words,
            self.shard_blocks,
            self.strata,
        )
        require(
            min(sizes) > 0,
            "volume, max_epochs, block_words, shard_blocks and strata must be positive",
        )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix, without the document texts.

    Attributes:
        documents: One record per distinct input row: ``key``, ``source``, ``size`` in words, the number of
            identical ``rows``, ``source_size`` and ``target``.
        draws: One record per draw: ``key``, ``epoch``, ``shard``, and ``position``, a sort key within the shard.
    """

    documents: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's number of words ``taken``, including repeats, and the ``shards`` it appears in."""
        shards_by_key = self.draws.groupBy("key").agg(
            F.array_sort(F.collect_list("shard")).alias("shards")
        )
        return self.documents.join(shards_by_key, "key", "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "size * rows * coalesce(array_size(shards), 0) AS taken",
            "source",
            "coalesce(shards, array()) AS shards",
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan how often each document is sampled and into which shards, using ``doc_id``, ``text`` and ``source``.

    Documents of any length are sampled whole, so a source misses its target by at most half a document. A null
    source is treated as a regular source, and a null or blank text has size 0. Duplicate rows all count and are
    sampled together; ids may be null or duplicated. Ties are broken by the seeded order, so the plan is independent
    of partitioning. Other columns are ignored, regardless of their names. Empty input returns an empty mix.
    """
    spark = docs.sparkSession
    word_count = (
        F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    row_sizes = docs.select(
        row_key("text", "source"),
        F.expr("struct(string(source) AS source) AS origin"),
        word_count,
    )
    doc_sizes = materialise(
        row_sizes.groupBy("key", "origin", "size").agg(F.count("*").alias("rows"))
    )
    source_totals = doc_sizes.groupBy("origin.source").agg(
        F.expr("sum(size * rows) AS source_size")
    )
    quotas = written(
        _with_quotas(compute_source_targets(source_totals, config), config), "quotas"
    )
    shuffled = skew_join(doc_sizes, quotas, ["origin"]).withColumn(
        "lot", F.xxhash64(F.lit(config.seed), "key")
    )
    documents = materialise(
        with_running_total(shuffled, "source_number", F.expr("size * rows"), ["key"])
    )
    samples = (
        _with_repeat_counts(documents)
        .filter("times > 0")
        .withColumn("epoch", F.expr("explode(sequence(1, times))"))
    )
    block_expr = f"first_block + least(((epoch - 1) * source_size + before) DIV {config.block_words}, quota - 1) AS block"

    stratum_quotas = sorted(quotas.groupBy("stratum").sum("quota").collect())
    tree = SplittingTree(
        [quota for _, quota in stratum_quotas], config.shard_blocks, config.seed
    )
    schema = "shard bigint, stratum bigint, block bigint"
    assignments = map_batches(
        spark.range(tree.shards), partial(_assign_blocks_to_shards, tree=tree), schema
    )
    # Force a sort-merge join: Spark would estimate the assignments' size from the shard range and broadcast them.
    draws = samples.selectExpr("*", block_expr).join(
        assignments.hint("merge"), ["stratum", "block"]
    )
    return MixPlan(
        documents.select("key", "source", "size", "rows", "source_size", "target"),
        draws.select(
            "key", "epoch", "shard", F.xxhash64("lot", "epoch").alias("position")
        ),
    )


def mix_sources(docs: DataFrame, config: MixConfig, in_order: bool = True) -> DataFrame:
    """Return the rows of ``docs`` as sampled by ``plan_mix``, grouped by shard and shuffled within each shard.

    Adds ``shard`` and a 1-based ``epoch``, replacing any existing columns with those names. With ``in_order=False``
    the same rows are returned unordered, which avoids shuffling the texts when the next step reorders them anyway.
    """
    sampled = skew_join(
        wrap_rows(docs, row_key("text", "source")),
        plan_mix(docs, config).draws,
        ["key"],
    )
    if in_order:
        # Hash partitioning so few shards would cause heavy skew across tasks.
        n_partitions = get_shuffle_partitions(docs.sparkSession)
        sampled = sampled.repartitionById(
            n_partitions, F.expr(f"int(shard % {n_partitions})")
        ).sortWithinPartitions("shard", "position")
    return unwrap_rows(sampled, shard=F.col("shard"), epoch=F.col("epoch"))


def compute_source_targets(source_totals: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``source_number``, the total number of ``sources`` and ``target`` to each ``source`` and ``source_size``."""
    sort_keys = source_totals.selectExpr(
        "struct(source IS NULL AS is_last, source, source_size) AS place", "0 AS corpus"
    )
    ranked = compute_value_ranks(sort_keys, ["corpus"], "place")
    numbered = ranked.selectExpr(
        "place.source",
        "place.source_size",
        "below AS source_number",
        "peers AS sources",
    )
    if isinstance(config.weights, Mapping):
        weight_arrays = [
            pa.array(config.weights.keys(), pa.string()),
            pa.array(map(float, config.weights.values())),
        ]
        weights = source_totals.sparkSession.createDataFrame(
            pa.table(weight_arrays, ["name", "weight"])
        )
        weighted = numbered.join(weights, F.expr("source <=> name"), "left").fillna(
            {"weight": 0.0}
        )
    else:
        weight_expr = f"{array_literal(map(float, config.weights))}[source_number % {len(config.weights)}]"
        weighted = numbered.selectExpr("*", f"{weight_expr} AS weight")
    sources = written(
        weighted.selectExpr("*", f"{config.max_epochs} * source_size AS most"),
        "sources",
    )
    target_expr = f"least(double(most), {literal(_solve_words_per_weight(sources, config.volume))} * weight) AS target"
    return sources.selectExpr(*numbered.columns, target_expr)


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Redistribute the shortfall of exhausted sources until no more run out (water-filling), one aggregate per pass."""
    level = 0.0
    while True:
        is_exhausted = f"most < {literal(level)} * weight"
        remaining_words = f"{literal(float(volume))} * sum(source_size) - sum(IF({is_exhausted}, most, 0))"
        (next_level,) = sources.selectExpr(
            f"try_divide({remaining_words}, sum(IF({is_exhausted}, 0D, weight)))"
        ).first()
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _with_quotas(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Express each target as full epochs plus a remainder in words, and as a block quota within its stratum."""
    return targets.selectExpr(
        "* EXCEPT (sources)",
        "struct(source) AS origin",
        "bigint(rint(target)) DIV greatest(source_size, 1) AS epochs",
        "bigint(rint(target)) % greatest(source_size, 1) AS remainder",
        f"ceil(rint(target) / {config.block_words}) AS quota",
        f"source_number * least(sources, {config.strata}) DIV sources AS stratum",
    ).selectExpr(
        "*",
        "sum(quota) OVER (PARTITION BY stratum ORDER BY source_number) - quota AS first_block",
    )


def _with_repeat_counts(documents: DataFrame) -> DataFrame:
    """Add ``times``. The partial epoch samples the documents that fit the remainder, plus the best fit for the gap."""
    flagged = documents.selectExpr(
        "*", "before < remainder AND before + size * rows <= remainder AS fits"
    )
    overflow = flagged.filter("NOT fits")
    # Storing gaps and fillers lets Spark broadcast them when there are few sources, so the documents are not shuffled.
    gaps = written(
        overflow.selectExpr("source_number", "remainder - before AS gap").filter(
            "gap > 0"
        ),
        "gaps",
    )
    candidates = skew_join(overflow, gaps, ["source_number"]).selectExpr(
        "*", "abs(size * rows - gap) AS miss"
    )
    best_fit = F.expr("min(struct(miss, lot, key)).key AS filler")
    fillers = candidates.filter("miss < gap").groupBy("source_number").agg(best_fit)
    repeat_count = "epochs + int(fits OR key <=> filler) AS times"
    return skew_join(
        flagged, written(fillers, "fillers"), ["source_number"], "left"
    ).selectExpr("*", repeat_count)


def _assign_blocks_to_shards(batches: Batches, tree: SplittingTree) -> Batches:
    for batch in batches:
        shard_ids = batch["id"].to_numpy()
        for assignments in batched(
            tree.blocks(range(shard_ids[0], shard_ids[-1] + 1)), _BLOCKS_PER_BATCH
        ):
            yield pa.record_batch(
                list(np.array(assignments, np.int64).T.copy()),
                ["shard", "stratum", "block"],
            )
