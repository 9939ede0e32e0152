"""Compile a BPE vocabulary into a deterministic transducer that emits token counts.

A nondeterministic automaton would branch at each possible token boundary. Each *hypothesis* (stored
in ``_guesses``) is the token prefix read so far, plus the set of pieces that can complete it and
validly follow the previous token. Weighted subset construction (Mohri, 1997) determinises this: a
state is the set of active hypotheses, each with a residual count of tokens not yet emitted, and a
transition emits the minimum residual.

A large vocabulary has far more states than any corpus visits, so transitions are compiled lazily
and cached. After its first use, a transition costs a single table lookup.
"""

from bisect import bisect_left

import numpy as np

from zoneflow.llm.tokenizer.memo import MemoTable
from zoneflow.llm.tokenizer.merges import NO_PIECE
from zoneflow.llm.tokenizer.model import PieceModel

START = 0

# Symbols are code points. This end-of-text sentinel flushes the residual count and resets to START.
END = 0x110000

_SYMBOL_BITS = 21
_COUNT_BITS = 16
_LAST_CHARACTER = chr(END - 1)

_State = tuple[tuple[int, int], ...]

# The state after an out-of-vocabulary character. Consecutive ones share a single unknown token.
_UNKNOWN_STATE: _State = ()


class Transducer:
    """Counts tokens in normalised text, advancing many chunks by one character per step."""

    def __init__(self, model: PieceModel):
        ids = model.text_pieces()
        self._merges = model.merges
        self._byte_fallback = bool(model.byte_ids)
        self._pieces = sorted(ids)
        self._ids = [ids[piece] for piece in self._pieces]
        self._numbers = self._merges.numbers_of(self._ids)

        # A hypothesis is (prefix, first matching piece index, allowed-piece bitmask from there).
        self._guesses = _IdMapper()
        self._guesses_after: dict[int, int] = {}
        self._moves: dict[int, list[tuple[int, int]]] = {}
        self._states = _IdMapper()
        self._states.number(((self._guess_after(NO_PIECE), 0),))
        self._table = MemoTable(self._compile)

    def __len__(self) -> int:
        """Return the number of transitions compiled so far."""
        return self._table.size

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one symbol per state and return the next states and emitted token counts."""
        transitions = self._table(states, symbols)
        return transitions >> _COUNT_BITS, transitions & (1 << _COUNT_BITS) - 1

    def _compile(self, state: int, symbol: int) -> int:
        target, emitted = self._follow(self._states.values[state], symbol)
        return self._states.number(target) << _COUNT_BITS | emitted

    def _follow(self, state: _State, symbol: int) -> tuple[_State, int]:
        start_state = self._states.values[START]
        active = state or start_state
        successors = [
            (target, residual + ends_token)
            for hyp, residual in (active if symbol != END else ())
            for target, ends_token in self._moves_of(hyp, symbol)
        ]
        if successors:
            emitted = min([residual for _, residual in successors])
            return (
                tuple([(hyp, residual - emitted) for hyp, residual in successors]),
                emitted,
            )

        # No token can be extended, so accept the one hypothesis that is at a token boundary.
        (residual,) = (
            residual for hyp, residual in active if not self._guesses.values[hyp][0]
        )
        if symbol == END:
            return start_state, residual
        if self._byte_fallback:
            return start_state, residual + len(chr(symbol).encode())
        return _UNKNOWN_STATE, residual + (state != _UNKNOWN_STATE)

    def _moves_of(self, hypothesis: int, symbol: int) -> list[tuple[int, int]]:
        """Return the successor hypotheses for a symbol, each flagged if it completes a token."""
        key = hypothesis << _SYMBOL_BITS | symbol
        if key in self._moves:
            return self._moves[key]
        prefix, first_index, allowed_mask = self._guesses.values[hypothesis]
        prefix += chr(symbol)
        low = bisect_left(self._pieces, prefix, first_index)
        high = bisect_left(self._pieces, prefix + _LAST_CHARACTER, low)
        allowed_mask = allowed_mask >> (low - first_index) & (1 << (high - low)) - 1
        transitions = self._moves[key] = []
        ends_token = allowed_mask & 1 and self._pieces[low] == prefix
        if allowed_mask ^ ends_token:
            transitions.append(
                (self._guesses.number((prefix, low, allowed_mask ^ ends_token)), 0)
            )
        if ends_token:
            transitions.append((self._guess_after(self._ids[low]), 1))
        return transitions

    def _guess_after(self, piece: int) -> int:
        if piece not in self._guesses_after:
            bits = np.packbits(
                self._merges.followers(piece)[self._numbers], bitorder="little"
            )
            allowed_mask = int.from_bytes(bits.tobytes(), "little")
            self._guesses_after[piece] = self._guesses.number(("", 0, allowed_mask))
        return self._guesses_after[piece]


class _IdMapper:
    """Assigns sequential ids, starting at 0, to distinct values in first-seen order."""

    def __init__(self) -> None:
        self.values: list = []
        self._numbers: dict = {}

    def number(self, value: tuple) -> int:
        id_ = self._numbers.setdefault(value, len(self.values))
        if id_ == len(self.values):
            self.values.append(value)
        return id_
