"""Single-pass text segmentation using an Aho-Corasick automaton and Viterbi search.

At each position, the automaton's output links list the pieces that end there, longest first. Each
match relaxes the best score at its end position using the best score at its start position.

A path's score is the sum of its piece scores, which is sufficient for a unigram model. BPE scores
are merge ranks, so maximising their sum does not give the BPE encoding. For BPE, a transition is
allowed only if the piece may follow the previous one, leaving exactly the path that merging gives.
"""

import math

import numpy as np

from zoneflow.llm.arrays import lengths_to_offsets, concat_ranges
from zoneflow.llm.tokenizer.memo import MemoTable
from zoneflow.llm.tokenizer.merges import NO_PIECE
from zoneflow.llm.tokenizer.model import PieceModel

# A unigram model scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

# Maximum text length for the vectorised search. Longer texts are too rare to benefit from batching.
_VECTORISED_CHARS = 64

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)

_ROOT = 0


class AhoCorasickAutomaton:
    """A trie of the pieces, stored as lists indexed by node.

    ``failure`` links to the longest proper suffix of a node's text that is in the trie, and
    ``output`` to the longest one that is a complete piece. ``match`` is the node itself if it is a
    piece, and otherwise its output link. All link chains end at the root.
    """

    def __init__(self, ids: dict[str, int]):
        prefixes = {piece[:end] for piece in ids for end in range(1, len(piece) + 1)}
        texts = ["", *sorted(sorted(prefixes), key=len)]
        node_by_text = {text: node for node, text in enumerate(texts)}
        self.depth = [len(text) for text in texts]
        self.piece = [ids.get(text, NO_PIECE) for text in texts]
        self.failure, self.output, self.match = ([_ROOT] * len(texts) for _ in range(3))
        self._edges: dict[tuple[int, int], int] = {}
        for node, text in enumerate(texts[1:], 1):
            parent = node_by_text[text[:-1]]
            code_point = ord(text[-1])
            self._edges[parent, code_point] = node
            if parent != _ROOT:
                self.failure[node] = self.step(self.failure[parent], code_point)
                self.output[node] = self.match[self.failure[node]]
            self.match[node] = node if text in ids else self.output[node]

    def step(self, node: int, code_point: int) -> int:
        while node != _ROOT and (node, code_point) not in self._edges:
            node = self.failure[node]
        return self._edges.get((node, code_point), _ROOT)


class Segmenter:
    """Encodes normalised texts as token ids, breaking ties in favour of the longer last piece."""

    def __init__(self, model: PieceModel):
        ids = model.text_pieces()
        self._model = model
        self._automaton = automaton = AhoCorasickAutomaton(ids)
        self._by_node = np.array([automaton.match, automaton.output, automaton.piece])
        self._scores = np.array(model.scores)
        # The last entry is the length of NO_PIECE, an unknown character.
        self._lengths = np.array([*map(len, model.pieces), 1])
        self._characters = np.array(
            [ord(piece) for piece in ids if len(piece) == 1], np.int32
        )
        self._unknown_score = (
            self._scores[list(ids.values())].min(initial=0) - _UNKNOWN_PENALTY
        )
        self._steps = MemoTable(automaton.step)
        self._may_follow = MemoTable(
            lambda prev, piece: model.merges.may_follow(prev - 1, piece)
        )

    def segment(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        # Prefix each text with a sentinel position, where its paths start.
        code_points = np.frombuffer(
            "\0".join(["", *texts]).encode("utf-32-le"), np.int32
        )
        text_lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = lengths_to_offsets(text_lengths + 1)
        is_known = np.isin(code_points, self._characters)
        last_pieces = np.full(len(code_points), NO_PIECE)
        is_token_end = np.zeros(len(code_points), bool)

        is_short = text_lengths <= _VECTORISED_CHARS
        short_spans = starts[:-1][is_short], (starts[1:] - 1)[is_short]
        self._search_side_by_side(code_points, is_known, *short_spans, last_pieces)
        self._trace_side_by_side(last_pieces, *short_spans, is_token_end)
        for text_idx in np.flatnonzero(~is_short):
            span = slice(starts[text_idx] + 1, starts[text_idx + 1])
            last_pieces[span], ends = self._search_alone(
                code_points[span], is_known[span]
            )
            is_token_end[starts[text_idx] + ends] = True

        ends = np.flatnonzero(is_token_end)
        ids, offsets = self._spell_out(last_pieces[ends], code_points[ends], ends)
        return ids, offsets[np.searchsorted(ends, starts)]

    def _search_side_by_side(
        self,
        code_points: np.ndarray,
        is_known: np.ndarray,
        positions: np.ndarray,
        stops: np.ndarray,
        last_pieces: np.ndarray,
    ) -> None:
        """Run the vectorised forward pass, storing the best path's last piece at each position."""
        first_match, output, piece_by_node = self._by_node
        best = np.full(len(code_points), -np.inf)
        best[positions] = 0
        nodes = np.full(len(positions), _ROOT)
        while (is_active := positions < stops).any():
            positions = positions[is_active] + 1
            stops = stops[is_active]
            nodes = self._steps(nodes[is_active], code_points[positions])
            ends, matches = positions, first_match[nodes]
            while len(match_idx := np.flatnonzero(matches)):
                ends = ends[match_idx]
                matches = matches[match_idx]
                pieces = piece_by_node[matches]
                starts = ends - self._lengths[pieces]
                scores = best[starts] + self._scores[pieces]
                improved = np.flatnonzero(scores > best[ends])
                if self._model.merges:
                    improved = improved[
                        self._may_follow(
                            last_pieces[starts[improved]] + 1, pieces[improved]
                        )
                        > 0
                    ]
                    matches[improved] = _ROOT
                best[ends[improved]], last_pieces[ends[improved]] = (
                    scores[improved],
                    pieces[improved],
                )
                matches = output[matches]
            ends = positions[~is_known[positions]]
            ends = ends[best[ends - 1] + self._unknown_score > best[ends]]
            best[ends], last_pieces[ends] = (
                best[ends - 1] + self._unknown_score,
                NO_PIECE,
            )

    def _trace_side_by_side(
        self,
        last_pieces: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        is_token_end: np.ndarray,
    ) -> None:
        while (is_active := ends > starts).any():
            starts, ends = starts[is_active], ends[is_active]
            is_token_end[ends] = True
            ends = ends - self._lengths[last_pieces[ends]]

    def _search_alone(
        self, code_points: np.ndarray, is_known: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Run a scalar search on one long text; return its last pieces and token end positions."""
        automaton = self._automaton
        scores = self._model.scores
        merges = self._model.merges
        best_scores = [0.0]
        last_pieces = [NO_PIECE]
        node = _ROOT
        for code_point, known in zip(code_points.tolist(), is_known.tolist()):
            node = automaton.step(node, code_point)
            best_score = -math.inf
            best_piece = NO_PIECE
            match = automaton.match[node]
            while match != _ROOT:
                piece = automaton.piece[match]
                start = -automaton.depth[match]
                score = best_scores[start] + scores[piece]
                if score > best_score and (
                    not merges or merges.may_follow(last_pieces[start], piece)
                ):
                    best_score, best_piece = score, piece
                match = automaton.output[match]
            if not known and best_scores[-1] + self._unknown_score > best_score:
                best_score = best_scores[-1] + self._unknown_score
                best_piece = NO_PIECE
            best_scores.append(best_score)
            last_pieces.append(best_piece)
        lengths = self._lengths[last_pieces].tolist()
        ends = [len(code_points)]
        while ends[-1]:
            ends.append(ends[-1] - lengths[ends[-1]])
        return last_pieces[1:], np.array(ends[:-1])

    def _spell_out(
        self, pieces: np.ndarray, code_points: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode unknown characters by byte fallback, or as one unknown id per consecutive run."""
        unknown = np.flatnonzero(pieces == NO_PIECE)
        id_counts = np.ones(len(pieces), np.int64)
        if self._model.byte_ids:
            id_counts[unknown] += np.searchsorted(
                _UTF8_LENGTH_THRESHOLDS, code_points[unknown], "right"
            )
            utf8_bytes = code_points[unknown].tobytes().decode("utf-32-le").encode()
            fallback_ids = [self._model.byte_ids[byte] for byte in utf8_bytes]
        else:
            id_counts[unknown[1:][np.diff(ends[unknown]) == 1]] = 0
            fallback_ids = self._model.unknown_id
        ids = np.repeat(pieces.astype(np.int32), id_counts)
        offsets = lengths_to_offsets(id_counts)
        ids[concat_ranges(offsets[unknown], id_counts[unknown])] = fallback_ids
        return ids, offsets
