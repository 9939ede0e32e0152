"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_INITIAL_SEARCH_LENGTH = 32
_HASH_MODULUS = (1 << 61) - 1
_HASH_BASE = 1_000_003


class Tile(NamedTuple):
    """A run of matching tokens, with zero-based start positions in the item and the text."""

    item_start: int
    text_start: int
    length: int


def find_greedy_tiles(
    item: Sequence[int], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to ``min_length``.

    Tiles never overlap, but their order may differ between the item and the text. Ties are broken
    by earliest position in the item, then in the text. None never matches.
    """
    item, text, tiles = list(item), list(text), []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_length)
    while True:
        queue = [
            (-tile.length, tile)
            for tile in _find_maximal_matches(item, text, search_length)
        ]
        heapq.heapify(queue)
        while queue:
            _, tile = heapq.heappop(queue)
            fragments = list(_unmarked_parts(item, text, tile))
            if fragments == [tile]:
                tiles.append(tile)
                item[tile.item_start : tile.item_start + tile.length] = [
                    None
                ] * tile.length
                text[tile.text_start : tile.text_start + tile.length] = [
                    None
                ] * tile.length
                continue
            for fragment in fragments:
                if fragment.length >= search_length:
                    heapq.heappush(queue, (-fragment.length, fragment))
        if search_length == min_length:
            return sorted(tiles)
        search_length = max(search_length // 2, min_length)


def _rolling_hashes(tokens: list[int | None], length: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and rolling hash of every window of unmarked tokens."""
    outgoing_weight = pow(_HASH_BASE, length, _HASH_MODULUS)
    window_hash = run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing = tokens[position - length] if run_length > length else 0
        window_hash = (
            window_hash * _HASH_BASE + token - outgoing * outgoing_weight
        ) % _HASH_MODULUS
        if run_length >= length:
            yield position - length + 1, window_hash


def _find_maximal_matches(item: list, text: list, min_length: int) -> Iterator[Tile]:
    """Yield unmarked matches of at least ``min_length`` that cannot be extended either way."""
    starts_by_hash = defaultdict(list)
    for start, window_hash in _rolling_hashes(item, min_length):
        starts_by_hash[window_hash].append(start)

    def tokens_match(item_pos: int, text_pos: int) -> bool:
        in_bounds = 0 <= item_pos < len(item) and 0 <= text_pos < len(text)
        return (
            in_bounds
            and item[item_pos] is not None
            and item[item_pos] == text[text_pos]
        )

    for text_start, window_hash in (
        _rolling_hashes(text, min_length) if starts_by_hash else ()
    ):
        for item_start in starts_by_hash.get(window_hash, ()):
            if tokens_match(item_start - 1, text_start - 1):
                continue
            match_length = 0
            while tokens_match(item_start + match_length, text_start + match_length):
                match_length += 1
            if match_length >= min_length:
                yield Tile(item_start, text_start, match_length)


def _unmarked_parts(item: list, text: list, match: Tile) -> Iterator[Tile]:
    def is_unmarked(offset: int) -> bool:
        return None not in (
            item[match.item_start + offset],
            text[match.text_start + offset],
        )

    for unmarked, offsets in groupby(range(match.length), is_unmarked):
        if unmarked:
            first, *rest = offsets
            yield Tile(
                match.item_start + first, match.text_start + first, len(rest) + 1
            )
