"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering."""

from zoneflow.llm.jaccard.join import (
    drop_near_duplicates,
    duplicate_classes,
    similarity_links,
)
from zoneflow.llm.jaccard.shingles import Similarity

__all__ = [
    "Similarity",
    "drop_near_duplicates",
    "duplicate_classes",
    "similarity_links",
]
