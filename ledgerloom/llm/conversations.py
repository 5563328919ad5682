"""Build a prefix trie of conversations to find shared prefixes and the storage saved by deduplicating them.

Identical conversations are deduplicated into one weighted sequence with a list of their ids. Sequences that are
not a proper prefix of another are the leaves, and node statistics are sums over the sequences' weighted prefixes.

Texts are hashed map-side and never shuffled. A prefix is keyed by the 128-bit XOR of its turns' hashes, each
salted with its depth, so total work is linear in the number of turns regardless of the trie's depth or width.
"""

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.algorithms.joins import skew_join, union_by_name
from ledgerloom.functions.sql import to_select_exprs, to_named_columns
from ledgerloom.llm.rows import unwrap_rows, sanitized_text, wrap_rows
from ledgerloom.llm.tasks import Batches, map_batches
from ledgerloom.rules import require
from ledgerloom.session import written

NODE_STAT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)

_DIGESTS_PER_BATCH = 8_192


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct conversation prefix. A node's members are the conversations with that prefix.

    Attributes:
        nodes: One row per node: its key ``node``, its ``parent`` key, the ``digest`` and UTF-8 length (``bytes``) of
            its last turn, its smallest member ``conv_id``, ``depth``, ``parent_conv_id``, and the member and child
            counts ``n_convs`` and ``n_children``. Over the subtree rooted at the node, ``n_leaves`` counts the
            leaves, and ``saved_tokens`` sums ``bytes * (n_convs - 1)``.
        ends: The conversations that end at each node: ``node``, ``page`` and sorted ``conv_ids``. Concatenate a
            node's pages in order to get its full list.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Join each node to the ``role`` and ``text`` of its last turn, given the turns the trie was built from."""
        join_keys = ["conv_id", "digest"]
        node_turns = skew_join(
            _with_turn_digests(turns), self.nodes.select(*join_keys), join_keys, "semi"
        )
        return skew_join(
            self.nodes,
            node_turns.select(*join_keys, "role", "text").distinct(),
            join_keys,
            "left",
        )

    def leaf_turns(self, turns: DataFrame) -> DataFrame:
        """Return the rows of each leaf's smallest member, with all columns unchanged regardless of their names.

        This drops every conversation that is a duplicate or a prefix of another, while still covering every node.
        """
        leaves = self.nodes.filter("n_children = 0").select("conv_id")
        keyed = wrap_rows(turns, *to_named_columns(conv_id="bigint(conv_id)"))
        return unwrap_rows(skew_join(keyed, leaves, ["conv_id"], "semi"))

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the SHA-256 of the comma-separated decimal ids that end at each.

        SHA-256 digests cannot be merged, so each node's pages are streamed through the hash one at a time.
        """
        pages = self.ends.selectExpr(
            "node.*",
            "page",
            "array_join(CAST(conv_ids AS ARRAY<STRING>), ',') AS listed",
        )
        sorted_pages = pages.repartition("high", "low").sortWithinPartitions(
            "high", "low", "page"
        )
        digests = map_batches(
            sorted_pages.drop("page"),
            _hash_lists,
            "high bigint, low bigint, ends_sha256 string",
        )
        joined = self.nodes.join(
            digests.selectExpr("struct(high, low) AS node", "ends_sha256"),
            "node",
            "left",
        )
        return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, span_bits: int = 12
) -> PrefixTrie:
    """Build the prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by turn number, nulls first, with ties broken by a hash of role and text. A duplicate row
    counts as another turn. A null role or text is treated as empty, texts are never truncated, and rows with a
    null ``conv_id`` are dropped. Other columns are ignored regardless of their names. If there are no
    conversations, the trie has no nodes, not even a root.

    Args:
        conversations: Additional ``conv_id`` values. Those without turns are members of the root only.
        span_bits: Conversations are processed in buckets of ``2 ** span_bits`` turn numbers, and the id lists in
            ``ends`` are paginated by id ranges of the same size. Does not affect the resulting nodes.
    """
    require(0 < span_bits < 32, "span_bits must be from 1 to 31")
    prefixes = written(_build_prefixes(turns, conversations, span_bits), "prefixes")
    ends = written(_collect_terminal_conv_ids(prefixes, span_bits), "ends")
    sequences = ends.groupBy("node", "size").agg(
        *to_named_columns(conv_id="min(conv_ids[0])", weight="sum(size(conv_ids))")
    )

    weighted_prefixes = skew_join(
        prefixes, sequences.select("conv_id", "weight"), ["conv_id"]
    )
    member_aggs = to_named_columns(conv_id="min(conv_id)", n_convs="sum(weight)")
    nodes = written(
        weighted_prefixes.groupBy("node", "parent", "digest", "bytes", "depth").agg(
            *member_aggs
        ),
        "nodes",
    )
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        *to_named_columns(n_children="count(*)")
    )
    leaves = sequences.join(child_counts, "node", "anti")

    node_stats = nodes.join(
        _aggregate_subtrees(prefixes, sequences, leaves, nodes), "node"
    ).join(child_counts, "node", "left")
    # A single-member parent has the same conv_id as its child, so only shared parents need a lookup.
    shared_parents = nodes.filter("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    enriched = skew_join(
        node_stats.fillna({"n_children": 0}), shared_parents, ["parent"], "left"
    ).withColumn(
        "parent_conv_id",
        F.expr("IF(depth > 0, coalesce(parent_conv_id, conv_id), NULL)"),
    )
    return PrefixTrie(
        enriched.select("node", "parent", "digest", "bytes", *NODE_STAT_COLUMNS),
        ends.drop("size"),
    )


def _with_turn_digests(turns: DataFrame) -> DataFrame:
    typed_cols = to_named_columns(
        conv_id="bigint(conv_id)",
        turn="bigint(turn)",
        role="coalesce(string(role), '')",
    )
    typed_turns = turns.select(*typed_cols, sanitized_text()).filter(
        "conv_id IS NOT NULL"
    )
    digest_expr = "unhex(left(sha2(octet_length(role) || ':' || role || text, 256), 32)) AS digest"
    return typed_turns.selectExpr(
        "*", digest_expr, "bigint(octet_length(text)) AS bytes"
    )


def _build_prefixes(
    turns: DataFrame, conversations: DataFrame | None, span_bits: int
) -> DataFrame:
    """Return every prefix of every conversation, including the empty prefix, with its ``size`` in bytes."""
    bucket_expr = f"coalesce(shiftright(turn, {span_bits}), {-(2**63)}) AS stretch"
    bucketed = written(
        _with_turn_digests(turns).selectExpr(
            "conv_id", bucket_expr, "turn", "digest", "bytes"
        ),
        "turns",
    )
    numbered = _with_running_aggregates(
        bucketed, "turn, digest", "sum", "+", depth="1", size="bytes"
    )
    hashed = numbered.selectExpr(
        "*",
        "xxhash64(1, depth, digest) AS own_high",
        "xxhash64(2, depth, digest) AS own_low",
    )
    prefixes = _with_running_aggregates(
        hashed, "depth", "bit_xor", "^", high="own_high", low="own_low"
    ).selectExpr(
        "conv_id",
        "struct(high, low) AS node",
        "struct(high ^ own_high AS high, low ^ own_low AS low) AS parent",
        *("digest", "bytes", "depth", "size"),
    )
    conv_ids = bucketed.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.selectExpr("bigint(conv_id)")).dropna()
    root_exprs = {
        "node": "struct(0L AS high, 0L AS low)",
        "bytes": "0L",
        "depth": "0L",
        "size": "0L",
    }
    return union_by_name(
        prefixes,
        conv_ids.distinct().selectExpr("conv_id", *to_select_exprs(root_exprs)),
    )


def _with_running_aggregates(
    turns: DataFrame, order_by: str, agg_func: str, operator: str, **exprs: str
) -> DataFrame:
    """Add running aggregates per conversation. Only bucket totals share a window partition, so any length is safe."""
    bucket_keys = ["conv_id", "stretch"]
    prior_window = "OVER (PARTITION BY conv_id ORDER BY stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    running_window = f"OVER (PARTITION BY conv_id, stretch ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    totals = turns.groupBy(*bucket_keys).agg(
        *to_named_columns(
            **{name: f"{agg_func}({expr})" for name, expr in exprs.items()}
        )
    )
    prior_totals = totals.selectExpr(
        *bucket_keys,
        *to_select_exprs(
            {name: f"{agg_func}({name}) {prior_window}" for name in exprs}
        ),
    ).dropna()
    running_exprs = {
        name: f"coalesce({name}, 0) {operator} {agg_func}({expr}) {running_window}"
        for name, expr in exprs.items()
    }
    return turns.join(prior_totals, bucket_keys, "left").selectExpr(
        *turns.columns, *to_select_exprs(running_exprs)
    )


def _collect_terminal_conv_ids(prefixes: DataFrame, span_bits: int) -> DataFrame:
    terminal_aggs = to_named_columns(
        high="max_by(node.high, depth)", low="max_by(node.low, depth)", size="max(size)"
    )
    page_keys = to_named_columns(
        node="struct(high, low)", size="size", page=f"shiftright(conv_id, {span_bits})"
    )
    terminal_nodes = prefixes.groupBy("conv_id").agg(*terminal_aggs)
    return terminal_nodes.groupBy(*page_keys).agg(
        *to_named_columns(conv_ids="sort_array(collect_list(conv_id))")
    )


def _aggregate_subtrees(
    prefixes: DataFrame, sequences: DataFrame, leaves: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Compute subtree statistics by summing over each node's sequences rather than its descendants.

    A subtree's savings are its members' total bytes from that node onward, minus the bytes it stores. Each node's
    storage is attributed to its smallest member, and the nodes attributed to a sequence always form a suffix of it.
    """
    stored_bytes = nodes.groupBy("conv_id").agg(*to_named_columns(stored="sum(bytes)"))
    sequence_stats = sequences.selectExpr("conv_id", "weight", "size AS whole").join(
        stored_bytes, "conv_id", "left"
    )
    sequence_stats = sequence_stats.join(
        leaves.selectExpr("conv_id", "true AS is_leaf"), "conv_id", "left"
    )
    suffix_sizes = skew_join(prefixes, sequence_stats, ["conv_id"]).selectExpr(
        "*", "whole - size + bytes AS rest"
    )
    savings_expr = "sum(weight * rest - least(rest, coalesce(stored, 0)))"
    return suffix_sizes.groupBy("node").agg(
        *to_named_columns(n_leaves="count(is_leaf)", saved_tokens=savings_expr)
    )


def _hash_lists(batches: Batches) -> Batches:
    def hash_pages(node: tuple[int, int], pages: Iterable[tuple]) -> dict:
        hasher = hashlib.sha256()
        for page_index, (_, _, ids_csv) in enumerate(pages):
            hasher.update(f"{',' if page_index else ''}{ids_csv}".encode())
        return {"high": node[0], "low": node[1], "ends_sha256": hasher.hexdigest()}

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        hash_pages(node, pages) for node, pages in groupby(rows, itemgetter(0, 1))
    )
    return (
        pa.RecordBatch.from_pylist(list(chunk))
        for chunk in batched(digests, _DIGESTS_PER_BATCH)
    )
