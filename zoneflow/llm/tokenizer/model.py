"""Parse the pieces, scores and normalisation settings from a SentencePiece ``.model`` file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import sentencepiece

from zoneflow.llm.tokenizer.merges import MergeTable

# The marker that SentencePiece uses to represent a space within a piece.
SPACE_MARK = "▁"

# Enum values for piece types and model types in the protobuf schema.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
_UNIGRAM, _BPE = 1, 2

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, in order.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, indexed by token id, with space markers replaced by spaces.

    ``merges`` is None for a unigram model, and ``byte_ids`` is empty without byte fallback.
    ``normaliser`` holds the serialised model if it remaps characters or collapses whitespace.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    merges: MergeTable | None
    byte_ids: dict[int, int]
    unknown_surface: str
    dummy_prefix: bool
    squeezes_spaces: bool
    normaliser: bytes | None

    @classmethod
    def parse(cls, serialised: bytes) -> "PieceModel":
        """Parse a model, raising ``ValueError`` if its token ids cannot be reproduced exactly."""
        entries = []
        specs = {_TRAINER: {}, _NORMALISER: {}}
        for field_number, payload in _fields(serialised):
            if field_number == _PIECES:
                entries.append(dict(_fields(payload)))
            elif field_number in specs:
                specs[field_number].update(_fields(payload))
        trainer = specs[_TRAINER]
        normaliser = specs[_NORMALISER]
        pieces = [entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries]
        scores = [
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ]
        kinds = [entry.get(_KIND, NORMAL) for entry in entries]

        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or {USER_DEFINED, UNUSED} & set(kinds):
            raise ValueError(
                "only unigram and BPE models without user-defined pieces are read"
            )
        if trainer.get(_SPACE_AS_SUFFIX) or not normaliser.get(_ESCAPE_SPACES, True):
            raise ValueError("only models that mark the space before a word are read")

        collapses_spaces = bool(normaliser.get(_SQUEEZE_SPACES, True))
        return cls(
            pieces,
            scores,
            kinds,
            merges=(
                MergeTable(_ids(pieces, kinds, NORMAL), scores)
                if model_type == _BPE
                else None
            ),
            byte_ids={
                int(name[1:-1], 16): id_
                for name, id_ in _ids(pieces, kinds, BYTE).items()
            },
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
            squeezes_spaces=collapses_spaces,
            normaliser=(
                serialised
                if collapses_spaces or normaliser.get(_CHARACTER_MAP)
                else None
            ),
        )

    @property
    def unknown_id(self) -> int:
        return self.kinds.index(UNKNOWN)

    def text_pieces(self) -> dict[str, int]:
        """Return a piece-to-id mapping of the pieces that can match input text."""
        return _ids(self.pieces, self.kinds, NORMAL)

    def normalise(self, texts: list[str]) -> list[str]:
        """Normalise texts for segmentation, delegating compiled character maps to SentencePiece."""
        if self.normaliser:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.normaliser
            )
            texts = processor.normalize(texts)
        elif self.dummy_prefix:
            texts = [text and f" {text}" for text in texts]
        return [text.replace(SPACE_MARK, " ") for text in texts]


def load_model(name: str, folder: str | None = None) -> PieceModel:
    """Load a model file, resolving a relative name against ``folder`` (default: TOKENIZER_DIR)."""
    return _parse_model(
        Path(folder or os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()
    )


@lru_cache(maxsize=2)
def _parse_model(serialised: bytes) -> PieceModel:
    return PieceModel.parse(serialised)


def _ids(pieces: list[str], kinds: list[int], kind: int) -> dict[str, int]:
    return {piece: id_ for id_, piece in enumerate(pieces) if kinds[id_] == kind}


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size = {1: 8, 5: 4}.get(wire_type)
            if size is None:
                size, position = _read_varint(message, position)
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        shift, position = shift + 7, position + 1
    return value | message[position] << shift, position + 1
