"""Adjacency constraints between the pieces of a BPE vocabulary.

Byte-pair encoding repeatedly merges the highest-scoring adjacent pair, leftmost first, until no
merge applies. A sequence of pieces is a valid encoding if and only if every adjacent pair, encoded
on its own, yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). A pairwise check can therefore replace the merge loop, allowing a single pass over the text.
"""

import math
from bisect import bisect_right
from collections import defaultdict

import numpy as np

# Sentinel piece id for the start of a text or an out-of-vocabulary character.
NO_PIECE = -1


class MergeTable:
    """Indexes the final merge of every piece for fast lookup of valid successors.

    A pair is invalid if a suffix of the left piece merges with a prefix of the right piece before
    either is extended within its own piece. Pieces are indexed in preorder over a tree in which
    each piece's parent is its left part, visiting lower-scoring merges first. The pieces excluded
    by any one merge then form a contiguous index range.
    """

    def __init__(self, ids: dict[str, int], scores: list[float]):
        self._scores = scores
        self._right_part: dict[int, int] = {}
        self._growths: dict[int, list[tuple[float, int]]] = defaultdict(list)
        for piece, id_ in ids.items():
            if parts := _find_last_merge(piece, ids, scores):
                left, self._right_part[id_] = parts
                self._growths[left].append((scores[id_], id_))

        # Pieces unreachable by merging keep index 0, which is never a valid successor.
        self._numbers = [0] * len(scores)
        self._subtree_ends = [0] * len(scores)
        next_index = 1
        for piece, id_ in ids.items():
            if len(piece) == 1:
                next_index = self._number_subtree(id_, next_index)
        self._barred: dict[int, list[int]] = {}

    def may_follow(self, previous: int, piece: int) -> bool:
        """Return whether ``piece`` can directly follow ``previous`` in a valid encoding."""
        boundaries = self._barred.get(previous) or self._find_barred(previous)
        return not bisect_right(boundaries, self._numbers[piece]) & 1

    def numbers_of(self, pieces: list[int]) -> np.ndarray:
        """Return each piece's index into the mask returned by :meth:`followers`."""
        return np.array(self._numbers)[pieces]

    def followers(self, previous: int) -> np.ndarray:
        """Return :meth:`may_follow` for all pieces as a boolean mask."""
        boundaries = self._barred.get(previous) or self._find_barred(previous)
        run_lengths = np.diff([0, *boundaries, len(self._numbers) + 1])
        return np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)

    def _number_subtree(self, piece: int, next_index: int) -> int:
        self._numbers[piece] = next_index
        next_index += 1
        if piece in self._growths:
            self._growths[piece].sort()
            for _, child in self._growths[piece]:
                next_index = self._number_subtree(child, next_index)
        self._subtree_ends[piece] = next_index
        return next_index

    def _find_barred(self, previous: int) -> list[int]:
        """Return alternating starts and ends of the index ranges that cannot follow a piece."""
        ranges = [(0, 1)]
        suffix, extension_score = previous, -math.inf
        while suffix != NO_PIECE:
            for score, merged in self._growths.get(suffix, ()):
                if score > extension_score:
                    ranges.append(self._ungrown_at(self._right_part[merged], score))
            suffix, extension_score = (
                self._right_part.get(suffix, NO_PIECE),
                self._scores[suffix],
            )
        boundaries: list[int] = []
        for start, end in sorted(ranges):
            if boundaries and start <= boundaries[-1]:
                boundaries[-1] = max(boundaries[-1], end)
            else:
                boundaries += (start, end)
        self._barred[previous] = boundaries
        return boundaries

    def _ungrown_at(self, prefix: int, score: float) -> tuple[int, int]:
        """Return the index range of pieces whose ``prefix`` no merge above ``score`` extends."""
        children = self._growths.get(prefix, ())
        cutoff = bisect_right(children, (score, math.inf))
        if cutoff == len(children):
            return self._numbers[prefix], self._subtree_ends[prefix]
        return self._numbers[prefix], self._numbers[children[cutoff][1]]


def _find_last_merge(
    piece: str, ids: dict[str, int], scores: list[float]
) -> tuple[int, int] | None:
    """Return the ids of the pair that merges into ``piece``, or None if no merge produces it."""
    if not all(character in ids for character in piece):
        raise ValueError(
            f"the piece {piece!r} has a character that is not a piece itself"
        )
    parts, min_score = list(piece), math.inf
    while len(parts) > 2:
        pairs = enumerate(map(str.__add__, parts, parts[1:]))
        candidates = [(-scores[ids[pair]], pos) for pos, pair in pairs if pair in ids]
        if not candidates:
            return None
        cost, pos = min(candidates)
        min_score = min(min_score, -cost)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    if min_score < scores[ids[piece]]:
        raise ValueError(f"the piece {piece!r} scores above one of its own parts")
    return (ids[parts[0]], ids[parts[1]]) if len(parts) == 2 else None
