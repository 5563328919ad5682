"""Connected components of an edge list, with each partition contracted locally first."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.algorithms.components import find_component_roots
from ledgerloom.llm.tasks import Batches, map_batches

LINKS_PER_TASK = 250_000


def components(edges: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Given edges (``a``, ``b``), label each ``id`` with its ``component``'s smallest id. That root gets no row.

    Paths within a partition are contracted to stars locally, which saves most distributed contraction rounds.
    """
    num_partitions = max(1, -(-edges.count() // links_per_task))
    star_edges = map_batches(
        edges.select("a", "b").repartition(num_partitions),
        _contract_edges,
        "a bigint, b bigint",
    )
    return find_component_roots(star_edges).selectExpr(
        "node AS id", "root AS component"
    )


def merge_components(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Merge the edges (``endpoints[0]``, ``endpoints[1]``) into ``roots``; return each node's smallest connected node."""
    roots, endpoints = roots.copy(), roots[endpoints]
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def _contract_edges(batches: Batches) -> Batches:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    yield pa.record_batch(
        {"a": nodes, "b": nodes[merge_components(np.arange(len(nodes)), endpoints)]}
    )
