"""A memoisation table for integer functions, with vectorised lookups."""

from collections.abc import Callable

import numpy as np

_SECOND_BITS = 24
_SLOTS_PER_KEY = 4
_MULTIPLIER = 0x2545F4914F6CDD1D
_EMPTY_SLOT = -1


class MemoTable:
    """Applies ``function(first, second)`` element-wise, caching the result for each distinct pair.

    Arguments and results must be non-negative, and ``second`` must be below 2^24. The hash table
    uses open addressing and is cleared when it would exceed ``max_size`` entries.
    """

    def __init__(self, function: Callable[[int, int], int], max_size: int = 1_000_000):
        self._function = function
        self._most_results = max_size
        self._empty(bits=4)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first << _SECOND_BITS | second
        results = self._results.take(self._find(keys))
        misses = np.flatnonzero(results == _EMPTY_SLOT)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            firsts, seconds = np.divmod(new_keys, 1 << _SECOND_BITS)
            computed = np.fromiter(
                map(self._function, firsts.tolist(), seconds.tolist()), np.int64
            )
            self._put(new_keys, computed)
            results[misses] = computed[inverse]
        return results

    def _put(self, keys: np.ndarray, results: np.ndarray) -> None:
        if self.size + len(keys) > self._most_results:
            self._empty(self._bits)
        required_slots = (self.size + len(keys)) * _SLOTS_PER_KEY
        if required_slots > len(self._keys):
            is_occupied = self._keys != _EMPTY_SLOT
            keys = np.append(self._keys[is_occupied], keys)
            results = np.append(self._results[is_occupied], results)
            self._empty(required_slots.bit_length())
        self.size += len(keys)
        while len(keys):
            slots = self._find(keys)
            self._keys[slots] = keys
            is_inserted = self._keys[slots] == keys
            self._results[slots[is_inserted]] = results[is_inserted]
            keys = keys[~is_inserted]
            results = results[~is_inserted]

    def _empty(self, bits: int) -> None:
        self.size, self._bits = 0, bits
        self._keys, self._results = np.full((2, 1 << bits), _EMPTY_SLOT, np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot by linear probing, or the first empty slot if it is absent."""
        slot_mask = len(self._keys) - 1
        slots = keys * _MULTIPLIER >> (64 - self._bits) & slot_mask
        unresolved = np.flatnonzero(self._keys.take(slots) != keys)
        while len(unresolved):
            slot_keys = self._keys[slots[unresolved]]
            unresolved = unresolved[
                (slot_keys != _EMPTY_SLOT) & (slot_keys != keys[unresolved])
            ]
            slots[unresolved] = (slots[unresolved] + 1) & slot_mask
        return slots
