"""Extract language-independent block features for the conditional random field."""

from bisect import bisect
from collections import Counter
from typing import NamedTuple

from zoneflow.llm.extraction.blocks import ARTICLE, MAIN_CUES, Ancestry, Block

# Boundary types between adjacent blocks: same parent element, same ancestor cues, or neither.
SIBLING, SAME_PART, OTHER_PART = JOINTS = range(3)

_CHAR_BIN_EDGES = (16, 40, 100, 250)
_LINK_BIN_EDGES = (0.01, 0.35, 0.8)
_PROSE_BIN_EDGES = (0.1, 0.4, 1)
_SENTENCE_ENDS = tuple('.!?…。！？"”»')


class FeatureChain(NamedTuple):
    """Each block's feature names and the type of its boundary with the previous block."""

    features: list[list[str]]
    joints: list[int]


def is_boilerplate(ancestry: Ancestry) -> bool:
    """Return whether any enclosing element has a non-content cue."""
    return not ancestry.cues <= MAIN_CUES


def build_feature_chain(blocks: list[Block]) -> FeatureChain:
    """Build features from each block's ancestors, text and relative amount of sibling prose."""
    prose_by_parent, page_cues = Counter(), set()
    for text, element, link_density in blocks:
        if not is_boilerplate(element.ancestry):
            prose_by_parent[element.parent] += len(text) * max(1 - link_density, 0)
            page_cues |= element.ancestry.cues
    max_prose = max(prose_by_parent.values(), default=0) or 1

    feature_cache: dict[Ancestry, list[str]] = {}
    chain, previous = FeatureChain([], []), None
    for text, element, link_density in blocks:
        if element.ancestry not in feature_cache:
            feature_cache[element.ancestry] = _ancestor_features(
                element.ancestry, page_cues
            )
        chain.features.append(
            [
                *feature_cache[element.ancestry],
                f"tag:{element.tag}",
                f"chars:{bisect(_CHAR_BIN_EDGES, len(text))}",
                f"links:{bisect(_LINK_BIN_EDGES, link_density)}",
                f"sentence:{text.endswith(_SENTENCE_ENDS)}",
                f"copyright:{'©' in text}",
                f"prose_of_siblings:{bisect(_PROSE_BIN_EDGES, prose_by_parent[element.parent] / max_prose)}",
            ]
        )
        if previous is None or previous.ancestry.cues != element.ancestry.cues:
            chain.joints.append(OTHER_PART)
        else:
            chain.joints.append(
                SIBLING if previous.parent == element.parent else SAME_PART
            )
        previous = element
    return chain


def _ancestor_features(ancestry: Ancestry, page_cues: set[str]) -> list[str]:
    return [
        *(f"under:{tag}" for tag in sorted(ancestry.tags)),
        *(f"cue:{cue}" for cue in sorted(ancestry.cues)),
        *(f"nearest_cue:{cue}" for cue in sorted(ancestry.nearest_cues)),
        *(f"outside:{cue}" for cue in sorted(page_cues - ancestry.cues)),
        f"article:{ARTICLE in ancestry.cues},furniture:{is_boilerplate(ancestry)}",
        f"content:{bool(ancestry.cues & MAIN_CUES)},furniture:{is_boilerplate(ancestry)}",
    ]
