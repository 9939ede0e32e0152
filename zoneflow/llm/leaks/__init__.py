"""Detect documents that contain benchmark items, even when the text is reordered."""

from zoneflow.llm.leaks.decontamination import (
    LeakRule,
    decontaminate,
    find_leaks,
    with_contamination,
)

__all__ = ["LeakRule", "decontaminate", "find_leaks", "with_contamination"]
