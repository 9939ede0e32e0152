"""Encoding, decoding and token counting with a SentencePiece vocabulary."""

from zoneflow.llm.tokenizer.codec import decode, encode, with_token_ids
from zoneflow.llm.tokenizer.counting import token_count, with_token_counts
from zoneflow.llm.tokenizer.model import PieceModel, load_model

__all__ = [
    "PieceModel",
    "decode",
    "encode",
    "load_model",
    "token_count",
    "with_token_counts",
    "with_token_ids",
]
