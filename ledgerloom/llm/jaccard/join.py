"""Prefix-filtered Jaccard similarity join that avoids comparing all pairs in a large group of near duplicates.

Identical sets are deduplicated first. Two sets can match only if their prefixes share a shingle. A pair that
is already transitively connected cannot change any group, so the join runs in stages:

1. For each prefix shingle, pair its sets with only the most central one. Verified links form connected components.
2. Drop shingles whose sets now all belong to one component. Sample some sets at random, verify their remaining
   cross-component pairs, and exclude those sets from later iterations.
3. Repeat step 2 with an increasing sample fraction until it covers all remaining sets.

Every pair goes through the length, positional and suffix filters first, and none is verified twice. The
resulting groups are identical to those of the full join.
"""

from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.algorithms.joins import matching, skew_join, union_by_name
from ledgerloom.algorithms.winners import best_per_key
from ledgerloom.functions.sql import literal, to_named_columns
from ledgerloom.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    offsets_to_parent_indices,
)
from ledgerloom.llm.components import components
from ledgerloom.llm.jaccard.filters import Similarity, sufficient_overlap
from ledgerloom.llm.jaccard.shingles import (
    CHUNK_BYTES,
    frequency_level,
    build_ordered_sets,
)
from ledgerloom.llm.rows import row_key, deterministic_uniform, unwrap_rows, wrap_rows
from ledgerloom.llm.tasks import Batches, materialize_and_coalesce, map_batches
from ledgerloom.session import materialise, written

# Candidate pair budget per posting in the first sampling iteration, and its growth factor per iteration.
_PAIRS_PER_POSTING, _GROWTH = 16, 4
# Approximate number of postings per tile when joining a shingle's posting list.
_POSTINGS_PER_TILE = 512


class JaccardJoinResult(NamedTuple):
    """The result of the full similarity join.

    Attributes:
        links: Matching pairs of set representatives: ``doc_id``, the larger ``other_id`` and their ``jaccard``.
        copies: Each duplicate ``doc_id`` of a set, with the set's smallest id as ``representative_id``.
    """

    links: DataFrame
    copies: DataFrame


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    The full ``text`` is used, with A to Z lowercased and words split on ASCII whitespace. A text with fewer
    words than the shingle width yields one shingle. A null or blank text yields none and matches nothing. The
    similarity threshold is inclusive. Rows with the same id are treated as one document with the links of all
    its texts; a row with a null id has no links and a null component. Other columns are ignored, regardless of
    their names. Empty input returns no rows.

    Args:
        chunk_bytes: Approximate bytes of text a task holds in memory at once, unless a single text is larger.
    """
    groups = _find_duplicate_groups(docs, similarity, chunk_bytes)
    return groups.selectExpr(
        "key.doc_id", "size AS n_shingles", "component AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_groups``, with all its columns.

    Rows with a null id are kept. Rows with the same id and text are deduplicated to one.
    """
    duplicate_keys = (
        _find_duplicate_groups(docs, similarity, chunk_bytes)
        .filter("component != key.doc_id")
        .select("key")
    )
    # A near duplicate's key acts as a tombstone that outranks its rows, so one shuffle also drops exact duplicates.
    candidates = union_by_name(wrap_rows(docs, row_key("text")), duplicate_keys)
    return unwrap_rows(
        best_per_key(
            candidates, ["key"], "row IS NOT NULL, xxhash64(string(row))"
        ).filter("row IS NOT NULL")
    )


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_bytes: int = CHUNK_BYTES,
) -> JaccardJoinResult:
    """Run the full join, returning all links between distinct sets and the documents with identical sets.

    Input is handled as in ``near_duplicate_groups``. Prefer that function for deduplication, since a group of n
    distinct near duplicates has up to n * (n - 1) / 2 links.
    """
    _, sets, duplicate_links = _deduplicate_sets(docs, similarity, chunk_bytes)
    verifier = _Verifier(sets, similarity)
    postings = materialise(
        _filter_unresolved_postings(_build_postings(sets, similarity))
    )
    verifier.verify(_generate_candidate_pairs(postings, postings))
    pairs = verifier.links().selectExpr(
        "least(a, b) AS doc_id", "greatest(a, b) AS other_id", "jaccard"
    )
    return JaccardJoinResult(
        pairs,
        duplicate_links.selectExpr("a AS doc_id", "b AS representative_id").distinct(),
    )


def _find_duplicate_groups(
    docs: DataFrame, similarity: Similarity, chunk_bytes: int
) -> DataFrame:
    rows, sets, duplicate_links = _deduplicate_sets(docs, similarity, chunk_bytes)
    links = duplicate_links.union(
        _find_connecting_links(sets, similarity).select("a", "b")
    )
    return _with_components(rows, materialize_and_coalesce(links))


def _deduplicate_sets(
    docs: DataFrame, similarity: Similarity, chunk_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's set size, the distinct candidate sets, and links from duplicates to their representative."""
    rows = written(
        build_ordered_sets(docs, similarity, chunk_bytes), "shingles"
    ).withColumn("id", F.col("key.doc_id"))
    candidates = rows.filter("fingerprint IS NOT NULL AND id IS NOT NULL")
    aggregates = to_named_columns(
        id="min(id)", copies="count(*)", size="first(size)", shared="first(shared)"
    )
    sets = written(
        candidates.groupBy("fingerprint").agg(*aggregates), "distinct-shingles"
    )
    representatives = sets.selectExpr("fingerprint", "id AS b")
    links = skew_join(
        candidates.selectExpr("fingerprint", "id AS a"),
        representatives,
        ["fingerprint"],
    ).filter("a != b")
    # Different texts can share an id, so the variant column distinguishes their sets.
    return (
        rows.select("key", "id", "size"),
        sets.withColumn("variant", F.hash("fingerprint")),
        links.select("a", "b"),
    )


def _build_postings(sets: DataFrame, similarity: Similarity) -> DataFrame:
    schema = "shingle bigint, id bigint, variant int, size bigint, reach bigint"
    return map_batches(
        sets, partial(_emit_prefix_postings, similarity=similarity), schema
    ).withColumn("component", F.col("id"))


def _find_connecting_links(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return verified links between ids ``a`` and ``b`` of distinct sets that yield the full join's components."""
    verifier = _Verifier(sets, similarity)
    postings = materialize_and_coalesce(_with_centre(_build_postings(sets, similarity)))
    verifier.verify(
        postings.select(F.col("centre").alias("one"), _posting_struct("other"))
    )
    for iteration in count():
        relabelled = _with_components(postings.drop("component"), verifier.links())
        postings = materialize_and_coalesce(_filter_unresolved_postings(relabelled))
        n_postings, n_unresolved_pairs = postings.select(
            F.count("*"), F.expr("sum(IF(in_largest, 0D, members))")
        ).first()
        if not n_unresolved_pairs:
            return verifier.links()
        if iteration == 0:
            verifier.narrow_to(postings.select("id").distinct())
        fraction = (
            _PAIRS_PER_POSTING * _GROWTH**iteration * n_postings / n_unresolved_pairs
        )
        if fraction >= 1:
            verifier.verify(_generate_candidate_pairs(postings, postings))
            return verifier.links()
        is_sampled = deterministic_uniform("id", seed=iteration) < fraction
        sampled, postings, all_postings = (
            postings.filter(is_sampled),
            postings.filter(~is_sampled),
            postings,
        )
        verifier.verify(
            _generate_candidate_pairs(sampled, all_postings).union(
                _generate_candidate_pairs(postings, sampled, fraction)
            )
        )


class _Verifier:
    """Verifies candidate pairs by comparing their sets, and stores the results so no pair is verified twice."""

    def __init__(self, sets: DataFrame, similarity: Similarity) -> None:
        self._sets = sets
        self._similarity = similarity
        self._verdicts: DataFrame | None = None

    def narrow_to(self, ids: DataFrame) -> None:
        """Keep only the sets with the given ids, so later iterations do not shuffle the resolved sets again."""
        self._sets = written(matching(self._sets, ids, ["id"]), "open-shingles")

    def verify(self, candidates: DataFrame) -> None:
        """Verify candidate pairs of postings ``one`` and ``other``, where ``one`` is the side with high fan-out."""
        left, right = F.col("one"), F.col("other")
        filtered = candidates.filter(
            (left["component"] != right["component"])
            & self._similarity.may_link(left, right)
        )
        endpoints = filtered.selectExpr(
            "struct(one.id, one.variant) AS a", "struct(other.id, other.variant) AS b"
        )
        pair_key = F.expr("struct(least(a, b) AS low, greatest(a, b) AS high) AS pair")
        pairs = endpoints.groupBy(pair_key).agg(F.min("a").alias("a"))
        if self._verdicts is not None:
            pairs = pairs.join(self._verdicts.select(pair_key), "pair", "anti")
        pairs = pairs.selectExpr("a", "IF(a = pair.low, pair.high, pair.low) AS b")
        for side in ("a", "b"):
            side_sets = self._sets.selectExpr(
                f"struct(id, variant) AS {side}",
                f"size AS {side}_size",
                f"shared AS {side}_set",
            )
            pairs = skew_join(pairs, side_sets, [side])
        schema = "a struct<id bigint, variant int>, b struct<id bigint, variant int>, jaccard double"
        results = materialize_and_coalesce(
            map_batches(
                pairs, partial(_verify_pairs, similarity=self._similarity), schema
            )
        )
        self._verdicts = (
            results if self._verdicts is None else self._verdicts.union(results)
        )

    def links(self) -> DataFrame:
        """Return the ids and ``jaccard`` of the pairs that have matched so far."""
        return self._verdicts.filter("jaccard > 0").selectExpr(
            "a.id AS a", "b.id AS b", "jaccard"
        )


def _posting_struct(name: str = "posting") -> Column:
    return F.struct("id", "variant", "size", "reach", "component").alias(name)


def _with_centre(postings: DataFrame) -> DataFrame:
    """Move each shingle's most central posting (fewest rarer shingles) into a ``centre`` column on the others."""
    most_central = F.min(
        F.struct(-F.col("reach") / F.col("size"), _posting_struct())
    ).posting.alias("centre")
    centres = postings.groupBy("shingle").agg(most_central)
    return skew_join(postings, centres, ["shingle"]).filter(
        _posting_struct() != F.col("centre")
    )


def _with_components(df: DataFrame, links: DataFrame) -> DataFrame:
    return skew_join(df, components(links), ["id"], "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def _filter_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings that could still link two components.

    Adds ``members``, the shingle's posting count, and ``in_largest``, whether the posting is in its largest component.
    """
    bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    component_stats = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("members"), *bounds
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.expr("count(*) AS components"),
        F.expr("sum(members) AS members"),
        F.expr("max(struct(members, component)).component AS largest"),
        F.expr("min(size) AS least_size"),
        F.expr("max(reach) AS most_reach"),
    )
    unresolved = skew_join(
        postings.select("shingle", _posting_struct()),
        shingle_stats.filter("components > 1"),
        ["shingle"],
    )
    candidates = unresolved.filter(
        "posting.reach >= least_size AND posting.size <= most_reach"
    )
    return candidates.selectExpr(
        "shingle", "posting.*", "members", "posting.component = largest AS in_largest"
    )


def _generate_candidate_pairs(
    probes: DataFrame, others: DataFrame, others_fraction: float = 1.0
) -> DataFrame:
    """Join ``probes`` outside their shingle's largest component to ``others`` by tile, omitting mirrored pairs."""
    n_tiles = f"ceil(members * {literal(others_fraction)} / {_POSTINGS_PER_TILE})"
    all_tiles = F.expr(f"explode(sequence(0L, {n_tiles} - 1)) AS tile")
    hashed_tile = F.expr(f"pmod(xxhash64(id), {n_tiles}) AS tile")
    replicated = probes.filter("NOT in_largest").select(
        "shingle", all_tiles, _posting_struct("one")
    )
    tiled = others.select(
        "shingle", hashed_tile, _posting_struct("other"), "in_largest"
    )
    return skew_join(replicated, tiled, ["shingle", "tile"]).filter(
        "in_largest OR one.component < other.component"
    )


def _emit_prefix_postings(batches: Batches, similarity: Similarity) -> Batches:
    """Emit one posting per prefix shingle that occurs in more rows than just the set's own duplicates.

    A posting's ``reach`` is the maximum size of a matching set for which this can be the first shared shingle.
    """
    for batch in batches:
        buffer, byte_offsets = flatten_bytes(batch["shared"])
        offsets = byte_offsets // 8
        sizes = batch["size"].to_numpy()
        n_shared = np.diff(offsets)
        prefix_offsets = sizes_to_offsets(n_shared - similarity.least_shared(sizes) + 1)
        set_indices = offsets_to_parent_indices(prefix_offsets)
        positions = np.arange(len(set_indices)) - prefix_offsets[set_indices]
        shingles = buffer.view("<i8")[offsets[set_indices] + positions]
        reach = similarity.largest_partner(
            sizes[set_indices], n_shared[set_indices] - positions
        )
        set_columns = {
            name: batch[name].take(set_indices) for name in ("id", "variant", "size")
        }
        in_other_sets = (
            shingles >> 56
            >= frequency_level(batch["copies"].to_numpy() + 1)[set_indices]
        )
        yield pa.record_batch(
            {"shingle": shingles} | set_columns | {"reach": reach}
        ).filter(in_other_sets)


def _verify_pairs(batches: Batches, similarity: Similarity) -> Batches:
    """Compute each pair's Jaccard similarity, or 0 if it is below the threshold."""
    for pairs in batches:
        sizes = pairs["a_size"].to_numpy(), pairs["b_size"].to_numpy()
        a_sets, b_sets = (
            (np.frombuffer(row.as_buffer(), "<u8") for row in pairs[column])
            for column in ("a_set", "b_set")
        )
        min_overlaps = similarity.least_overlap(*sizes).tolist()
        overlaps = np.fromiter(
            map(sufficient_overlap, a_sets, b_sets, min_overlaps),
            np.int64,
            pairs.num_rows,
        )
        yield pa.record_batch(
            {
                "a": pairs["a"],
                "b": pairs["b"],
                "jaccard": overlaps / (sum(sizes) - overlaps),
            }
        )
