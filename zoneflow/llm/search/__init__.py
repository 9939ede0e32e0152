"""Exact top-k inner product search using M-trees."""

from zoneflow.llm.search.top_k import build_index, quantise, top_k

__all__ = ["build_index", "quantise", "top_k"]
