"""A persisted, sharded search index that routes each query only to the shards that can affect its result.

Candidates are ordered once: across tasks by nearest sampled landmark, and within each shard by recursive bisection.
Like blocks, shards store each component's minimum and maximum. A query first searches its most promising shard,
then only the shards whose upper bound reaches the k-th score found there. Neither side is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.algorithms.winners import best_per_key, top_n_per_key
from ledgerloom.llm.rows import deterministic_uniform
from ledgerloom.llm.search.blocks import (
    MAX_BLOCK_SIZE,
    BlockIndex,
    score_upper_bounds,
    cast_to_exact_dtype,
    order_by_similarity,
    tamed,
)
from ledgerloom.llm.tasks import Batches, map_batches
from ledgerloom.rules import require
from ledgerloom.session import written

_QUERY_BATCH_SIZE = 512
# Approximate tile dimensions for the cross join of queries with shard summaries.
_TILE_QUERIES, _TILE_SHARDS = 2_048, 2_048
_LANDMARKS_PER_SHARD, _MAX_LANDMARKS = 16, 4_096

_ROUTES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "shard": pa.int64(), "promise": pa.float64()}
)
# A score that overflows 64 bits is stored as null, with its sign in ``beyond``.
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(("query_id", "vec_id", "score", "beyond"), pa.int64())
)
_HIT_ORDER = "beyond DESC, score DESC, vec_id"


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantized to a ``vector`` of floor(scale * x), stored as doubles.

    Rows are dropped only if they have a null id, a null vector, or a component that is null or non-finite
    after scaling. Other columns are ignored, regardless of name.
    """
    scaled = embeddings.selectExpr(
        "bigint(vec_id)", f"transform(embedding, x -> {scale} * double(x)) AS terms"
    )
    valid = scaled.filter(
        "vec_id IS NOT NULL AND forall(terms, x -> abs(x) < double('inf'))"
    )
    return valid.selectExpr(
        "vec_id",
        f"transform(terms, x -> IF(abs(x) < {2**52}D, double(floor(x)), x)) AS vector",
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_size: int = 32,
    task_rows: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantise``. Ties go to the smaller id, and a query never matches a candidate
    with its own id. Shorter or empty vectors are zero-padded. Duplicate candidates can occupy several ranks;
    queries are deduplicated by id, keeping the smallest vector. If either input is empty, the result is empty.
    Vectors of any magnitude are compared exactly; an error is raised only if a returned score would overflow
    64 bits. See ``build_index`` for ``block_size`` and ``task_rows``.
    """
    return build_index(candidates, block_size, task_rows).search(queries, k)


@dataclass(frozen=True)
class SearchIndex:
    """A persisted index of candidates that can be reused across searches.

    Attributes:
        vectors: Each candidate with its ``shard`` and its position (``place``) in the shard's similarity order.
        shards: Each ``shard`` with its ``first_id`` and per-component ``highest``, ``lowest`` and ``mean`` values.
    """

    vectors: DataFrame
    shards: DataFrame
    block_size: int
    task_rows: int

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the ``k`` best candidates for each query. See ``top_k`` for details."""
        require(k > 0, "k must be positive")
        deduped = queries.groupBy(F.col("vec_id").alias("query_id")).agg(
            F.min("vector").alias("query")
        )
        initial = written(
            deduped.selectExpr("*", "bigint(NULL) AS floor", "bigint(NULL) AS kth_id"),
            "queries",
        )
        first_routes = written(
            best_per_key(
                self.routes(initial, best_only=True),
                ["query_id"],
                "promise DESC, shard",
            ),
            "homes",
        )
        first_hits = written(self._hits(initial, first_routes, k), "hits")
        kth_hits = top_n_per_key(first_hits, ["query_id"], _HIT_ORDER, k).filter(
            f"position = {k}"
        )
        min_scores = kth_hits.selectExpr(
            "query_id", "score AS floor", "vec_id AS kth_id"
        )
        bounded = written(
            initial.select("query_id", "query").join(min_scores, "query_id", "left"),
            "queries",
        )
        other_routes = written(
            self.routes(bounded).join(first_routes, ["query_id", "shard"], "anti"),
            "routes",
        )
        top_hits = top_n_per_key(
            first_hits.union(self._hits(bounded, other_routes, k)),
            ["query_id"],
            _HIT_ORDER,
            k,
        )
        score = "IF(beyond = 0, score, raise_error('a score of query ' || query_id || ' exceeds 64 bits')) AS score"
        return top_hits.selectExpr("query_id", "position AS rank", "vec_id", score)

    def routes(self, asked: DataFrame, best_only: bool = False) -> DataFrame:
        """Pair each ``query_id`` with every ``shard`` that could hold a hit outranking its ``floor`` and ``kth_id``."""
        query_buckets = 1 + asked.count() // _TILE_QUERIES
        shard_buckets = 1 + self.shards.count() // _TILE_SHARDS
        left = asked.selectExpr(
            "*",
            f"{_hash_bucket_expr('query_id', query_buckets)} AS lane",
            f"{_explode_buckets_expr(shard_buckets)} AS page",
        )
        right = self.shards.selectExpr(
            "*",
            f"{_explode_buckets_expr(query_buckets)} AS lane",
            f"{_hash_bucket_expr('shard', shard_buckets)} AS page",
        )
        return (
            left.groupBy("lane", "page")
            .cogroup(right.groupBy("lane", "page"))
            .applyInArrow(
                lambda queries, shards: _route(queries, shards, best_only),
                "query_id bigint, shard bigint, promise double",
            )
        )

    def _hits(self, asked: DataFrame, routes: DataFrame, k: int) -> DataFrame:
        """Search the routed shards. Hot shards are salted, with one replica (``lane``) per ``task_rows`` queries."""
        replicas = written(
            routes.groupBy("shard").agg(
                F.expr(f"ceil(count(*) / {self.task_rows}) AS lanes")
            ),
            "lanes",
        )
        routed = skew_join(routes, replicas, ["shard"]).join(asked, "query_id")
        left = routed.selectExpr(
            "shard",
            f"{_hash_bucket_expr('query_id', 'lanes')} AS lane",
            "query_id",
            "query",
            "floor",
        )
        candidates = self.vectors.join(replicas, "shard")
        right = candidates.selectExpr(
            "shard",
            f"{_explode_buckets_expr('lanes')} AS lane",
            "vec_id",
            "vector",
            "place",
        )
        search = partial(_search_shard, k=k, block_size=self.block_size)
        return (
            left.groupBy("shard", "lane")
            .cogroup(right.groupBy("shard", "lane"))
            .applyInArrow(
                lambda queries, shard: search(queries, shard),
                ", ".join(f"{name} bigint" for name in _HITS_SCHEMA.names),
            )
        )


def build_index(
    candidates: DataFrame, block_size: int = 32, task_rows: int = 16_384
) -> SearchIndex:
    """Index all candidates. Up to 4,096 sampled landmarks guide their order, which does not affect results.

    Args:
        block_size: Candidates per block. Smaller blocks have tighter bounds but cost more to order.
        task_rows: Maximum candidates per shard, and the approximate maximum queries per shard in one task.
    """
    require(task_rows > 0, "task_rows must be positive")
    require(
        0 < block_size <= MAX_BLOCK_SIZE,
        f"block_size must be from 1 to {MAX_BLOCK_SIZE}",
    )
    stored = written(candidates.select("vec_id", "vector"), "candidates")
    n_rows = stored.count()
    rand = deterministic_uniform("vec_id", seed=0)
    n_partitions = 1 + n_rows // task_rows
    n_landmarks = min(_LANDMARKS_PER_SHARD * n_partitions, _MAX_LANDMARKS)
    landmarks = (
        stored.filter(rand * n_rows <= 2 * n_landmarks)
        .orderBy(rand)
        .limit(n_landmarks)
        .toArrow()["vector"]
    )
    sorted_landmarks = landmarks.take(
        order_by_similarity(*_to_matrices(landmarks), leaf_size=1)
    )
    schema = "vec_id bigint, vector array<double>"
    assigned = map_batches(
        stored,
        partial(_find_nearest_landmarks, landmarks=sorted_landmarks),
        f"{schema}, landmark bigint",
    )
    ordered = assigned.repartitionByRange(
        n_partitions, "landmark", "vec_id"
    ).sortWithinPartitions("landmark", "vec_id")
    summary = "summary struct<first_id bigint, highest array<double>, lowest array<double>, mean array<double>>"
    build_shards = partial(_build_shards, block_size=block_size, shard_rows=task_rows)
    sharded = map_batches(
        ordered.drop("landmark"),
        build_shards,
        f"{schema}, shard bigint, place bigint, {summary}",
    )
    vectors = written(sharded, "index")
    shards = vectors.filter("place = 0").select("shard", "summary.*")
    return SearchIndex(vectors.drop("summary"), shards, block_size, task_rows)


def _hash_bucket_expr(key: str, n_buckets: int | str) -> str:
    return f"pmod(xxhash64({key}), {n_buckets})"


def _explode_buckets_expr(n_buckets: int | str) -> str:
    return f"explode(sequence(0L, {n_buckets} - 1))"


def _to_matrices(*arrays: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert Arrow list arrays to matrices, zero-padded to a common width."""
    lengths = [pc.list_value_length(array).to_numpy() for array in arrays]
    width = max(int(row_lengths.max(initial=1)) for row_lengths in lengths)
    matrices = [np.zeros((len(array), width)) for array in arrays]
    for matrix, row_lengths, array in zip(matrices, lengths, arrays):
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            array
        ).to_numpy()
    return matrices


def _find_nearest_landmarks(batches: Batches, landmarks: pa.ChunkedArray) -> Batches:
    for batch in batches:
        for chunk in (
            batch.slice(start, _QUERY_BATCH_SIZE)
            for start in range(0, batch.num_rows, _QUERY_BATCH_SIZE)
        ):
            vectors, centers = map(tamed, _to_matrices(chunk["vector"], landmarks))
            scores = np.append(
                vectors @ centers.T - (centers**2).sum(axis=1) / 2,
                [[-np.inf]] * len(vectors),
                axis=1,
            )
            yield chunk.append_column("landmark", pa.array(scores.argmax(axis=1)))


def _rebatch_to_tables(batches: Batches, max_rows: int) -> Iterator[pa.Table]:
    buffer = None
    for table in map(pa.table, batches):
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows > max_rows:
            yield buffer[:max_rows]
            buffer = buffer[max_rows:]
    if buffer:
        yield buffer


def _build_shards(batches: Batches, block_size: int, shard_rows: int) -> Batches:
    """Yield each shard's rows in similarity order, with the shard summary on its first row."""
    for shard_id, shard in enumerate(
        _rebatch_to_tables(batches, shard_rows), TaskContext.get().partitionId() << 32
    ):
        (vectors,) = _to_matrices(shard["vector"])
        stats = {
            "highest": vectors.max(axis=0),
            "lowest": vectors.min(axis=0),
            "mean": tamed(vectors).mean(axis=0),
        }
        summaries = [
            {"first_id": pc.min(shard["vec_id"]).as_py()} | stats,
            *[None] * (len(vectors) - 1),
        ]
        ordered = shard.take(order_by_similarity(vectors, block_size))
        columns = [
            *ordered.columns,
            np.full(len(vectors), shard_id),
            np.arange(len(vectors)),
            pa.array(summaries),
        ]
        yield from pa.table(
            columns, [*ordered.column_names, "shard", "place", "summary"]
        ).to_batches()


def _route(asked: pa.Table, shards: pa.Table, best_only: bool) -> pa.Table:
    if not asked.num_rows or not shards.num_rows:
        return _ROUTES_SCHEMA.empty_table()
    queries, *extrema, means = _to_matrices(
        asked["query"], shards["highest"], shards["lowest"], shards["mean"]
    )
    mean_scores = tamed(queries) @ means.T
    if best_only:
        query_idx = np.arange(len(queries))
        shard_idx = mean_scores.argmax(axis=1)
    else:
        bounds = score_upper_bounds(*cast_to_exact_dtype(queries, *extrema))
        min_scores, kth_ids = (
            asked[name].fill_null(0).to_numpy()[:, None] for name in ("floor", "kth_id")
        )
        can_improve = (bounds > min_scores) | (bounds == min_scores) & (
            shards["first_id"].to_numpy() < kth_ids
        )
        query_idx, shard_idx = np.nonzero(
            can_improve | asked["floor"].is_null().to_numpy()[:, None]
        )
    columns = (
        asked["query_id"].take(query_idx),
        shards["shard"].take(shard_idx),
        mean_scores[query_idx, shard_idx],
    )
    return pa.table(list(columns), schema=_ROUTES_SCHEMA)


def _search_shard(
    asked: pa.Table, shard: pa.Table, k: int, block_size: int
) -> pa.Table:
    if not asked.num_rows:
        return _HITS_SCHEMA.empty_table()
    shard, hits = shard.sort_by("vec_id"), []
    queries, vectors = _to_matrices(asked["query"], shard["vector"])
    index = BlockIndex(
        shard["vec_id"].to_numpy(),
        vectors,
        block_size,
        np.argsort(shard["place"].to_numpy()),
    )
    query_ids = asked["query_id"].to_numpy()
    min_scores = asked["floor"].to_pylist()
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        top = index.search(query_ids[batch], queries[batch], k, min_scores[batch])
        hit_idx = np.nonzero(top.rows >= 0)
        scores = top.scores[hit_idx]
        overflow_sign = (scores >= 2**63).astype(np.int64) - (scores < -(2**63))
        int64_scores = pa.array(
            np.where(overflow_sign, 0, scores).astype(np.int64), mask=overflow_sign != 0
        )
        columns = (
            query_ids[batch][hit_idx[0]],
            index.ids[top.rows[hit_idx]],
            int64_scores,
            overflow_sign,
        )
        hits.append(pa.record_batch(list(columns), schema=_HITS_SCHEMA))
    return pa.Table.from_batches(hits)
