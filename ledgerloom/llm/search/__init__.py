"""Exact top-k search by inner product, with block-max pruning."""

from ledgerloom.llm.search.blocks import BlockIndex
from ledgerloom.llm.search.shards import SearchIndex, build_index, quantise, top_k

__all__ = ["BlockIndex", "SearchIndex", "build_index", "quantise", "top_k"]
