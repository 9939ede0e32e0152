"""Column functions that convert between text and SentencePiece token ids without a shuffle."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from zoneflow.llm.arrays import (
    binary_array,
    bytes_of,
    get_lengths,
    list_array,
    lengths_to_offsets,
    struct_array,
)
from zoneflow.llm.kernels import apply_kernel, to_valid_utf8, with_struct_fields
from zoneflow.llm.tokenizer.model import CONTROL, NORMAL, PieceModel
from zoneflow.llm.tokenizer.viterbi import Segmenter

_SPACE = ord(" ")
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(text_column: str, model: PieceModel) -> Column:
    """Encode text as token ids, without BOS or EOS. Null or empty text yields an empty array.

    Control token strings are treated as ordinary text. Out-of-vocabulary characters are encoded as
    bytes if the model has byte fallback. Otherwise each run of them becomes a single unknown id.
    """
    return apply_kernel(
        _Encoder(model).encode, to_valid_utf8(text_column), "array<int>"
    )


def decode(ids_column: str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array yields an empty string.

    Control tokens are skipped, null and out-of-range ids decode as the unknown token, and each
    byte token that is not part of a valid UTF-8 sequence becomes U+FFFD.
    """
    return apply_kernel(_Decoder(model).decode, col(ids_column), "string")


def with_token_ids(
    docs: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the input).

    The round trip fails if normalisation changes the text, the model cannot represent a character,
    or the text contains the SentencePiece space marker.
    """
    encoder = _Encoder(model)
    decoder = _Decoder(model)

    # Use a single kernel so each task needs one Python worker and ids are serialised only once.
    def encode_and_check(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        round_trip = pc.equal(decoder.decode(ids), texts)
        return struct_array(
            token_ids=ids, n_tokens=get_lengths(ids), round_trip=round_trip
        )

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_struct_fields(
        docs, apply_kernel(encode_and_check, to_valid_utf8(text_column), schema)
    )


class _Encoder:
    """Splits text at boundaries no piece can cross and segments each distinct span only once."""

    def __init__(self, model: PieceModel):
        pieces = model.text_pieces()
        self._model = model
        self._segmenter = Segmenter(model)
        self._cuts_at_spaces = " " in pieces and all(
            " " not in p.lstrip(" ") for p in pieces
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        normalised = pa.array(
            self._model.normalise(texts.to_pylist()), pa.large_string()
        )
        data, offsets = bytes_of(normalised)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_at_spaces:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        spans = binary_array(data, boundaries).view(pa.string()).dictionary_encode()

        distinct_spans = spans.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_offsets = self._segmenter.segment(distinct_spans)
        ids_by_span = list_array(ids, np.diff(id_offsets)).take(spans.indices)
        text_offsets = ids_by_span.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(text_offsets, ids_by_span.values)


class _Decoder:
    def __init__(self, model: PieceModel):
        surfaces = [
            piece.encode() if kind == NORMAL else b""
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        surfaces[model.unknown_id] = model.unknown_surface.encode()
        for byte, id_ in model.byte_ids.items():
            surfaces[id_] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._kinds = model.kinds
        self._unknown_id = model.unknown_id
        self._dummy_prefix = model.dummy_prefix
        self._squeezes_spaces = model.squeezes_spaces

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, byte_offsets = bytes_of(self._surfaces.take(ids))
        offsets = lengths_to_offsets(get_lengths(id_lists)).tolist()
        texts = []
        for start, stop in zip(offsets, offsets[1:]):
            first_byte = byte_offsets[start] + self._added_spaces(ids[start:stop])
            texts.append(_decode_utf8(data[first_byte : byte_offsets[stop]].tobytes()))
        return pa.array(texts, pa.string())

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that come from the encoding rather than the original text."""
        num_spaces = 0
        if self._dummy_prefix or self._squeezes_spaces:
            for id_ in (id_ for id_ in ids if self._kinds[id_] != CONTROL):
                surface = (
                    self._surfaces[id_].as_py() if self._kinds[id_] == NORMAL else b""
                )
                num_spaces += surface.startswith(b" ")
                if surface != b" " or not self._squeezes_spaces:
                    break
        return num_spaces


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))
