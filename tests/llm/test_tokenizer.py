"""Test encoding, decoding and token counting against the SentencePiece library."""

import random
import struct
from itertools import product

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.conftest import read_model_bytes
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, make_docs_df_from_rows
from zoneflow.llm.queries import TOKENIZER
from zoneflow.llm.tokenizer import (
    PieceModel,
    decode,
    encode,
    load_model,
    token_count,
    with_token_counts,
    with_token_ids,
)
from zoneflow.llm.tokenizer.model import CONTROL, NORMAL, UNKNOWN, USER_DEFINED
from zoneflow.llm.tokenizer.viterbi import Segmenter
from zoneflow.scratch import create_local_dataframe

UNIGRAM, BPE = 1, 2


@pytest.fixture(scope="module")
def model():
    return load_model(TOKENIZER)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=read_model_bytes())


@pytest.fixture(scope="module")
def texts(model):
    rng = random.Random(1)
    pieces = list(model.text_pieces())
    random_texts = [
        "".join(rng.choices(pieces[:n], k=30))
        for n in (20, 500, 31_000)
        for _ in range(100)
    ]
    repetitive_texts = [
        pattern * count
        for pattern in (" ", "a", "ab", "-", "😀")
        for count in (15, 16, 17, 2_001)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *repetitive_texts,
        "a very long text " * 150_000,
    ]


def make_model_bytes(model_type, piece_scores, piece_type=NORMAL, squeeze=False):
    """Serialise a SentencePiece model with the given pieces and no byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, type_id):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, type_id),
        )

    special_pieces = (
        encode_piece("<unk>", 0, UNKNOWN)
        + encode_piece("<s>", 0, CONTROL)
        + encode_piece("</s>", 0, CONTROL)
    )
    pieces = b"".join(
        encode_piece(*entry, piece_type) for entry in piece_scores.items()
    )
    return (
        special_pieces
        + pieces
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, bytes([0x20, squeeze]))
    )


def make_small_vocabulary(rng, model_type):
    """Generate short pieces with many tied scores. BPE scores never increase with piece length."""
    multi_char_pieces = [
        "".join(p)
        for n in (2, 3, 4)
        for p in product("ab▁", repeat=n)
        if rng.random() < 0.4
    ]
    spread = 2 if model_type == BPE else 24
    return {
        p: -len(p) - rng.randrange(spread + 1) / 2
        for p in ["a", "b", "▁", *multi_char_pieces]
    }


def test_token_ids_and_round_trips_match_sentencepiece(spark, model, library, texts):
    encoded_df = with_token_ids(make_docs_df(spark, texts), model)
    expected = [library.encode(text or "") for text in texts]
    assert collect_sorted_rows(
        encoded_df, "doc_id", "token_ids", "n_tokens", "round_trip"
    ) == [
        (doc_id, ids, len(ids), "▁" not in (texts[doc_id] or ""))
        for doc_id, ids in enumerate(expected)
    ]


@pytest.mark.parametrize("chunk_chars", [3, 128])
def test_token_counts_match_sentencepiece_for_any_chunk_size(
    spark, model, library, texts, chunk_chars
):
    counts = collect_sorted_rows(
        make_docs_df(spark, texts), "doc_id", token_count("text", model, chunk_chars)
    )
    assert counts == [
        (n, len(library.encode(text or ""))) for n, text in enumerate(texts)
    ]


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, model, library):
    rng = random.Random(2)
    id_lists = [
        rng.choices([0, *range(3, 400), 28705], k=rng.randrange(9)) for _ in range(300)
    ]
    id_lists += [[1, *ids, 2] for ids in id_lists[:30]]
    invalid_id_lists = [None, [None, -1, 32_000]]
    ids_df = create_local_dataframe(
        spark, enumerate(id_lists + invalid_id_lists), "number int, ids array<int>"
    )
    texts = [
        text for _, text in collect_sorted_rows(ids_df, "number", decode("ids", model))
    ]
    assert texts == [*map(library.decode, id_lists), "", " ⁇ " * 3]


@given(st.randoms(), st.sampled_from([UNIGRAM, BPE]))
@settings(deadline=None, max_examples=60)
def test_segmentation_matches_sentencepiece_for_small_vocabularies(
    seed_rng, model_type
):
    rng = random.Random(seed_rng.random())
    model_bytes = make_model_bytes(model_type, make_small_vocabulary(rng, model_type))
    model = PieceModel.parse(model_bytes)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    texts = ["".join(rng.choices("aaabbb  ?", k=rng.randrange(120))) for _ in range(30)]
    ids, offsets = Segmenter(model).segment(model.normalise(texts))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == processor.encode(texts)


def test_supports_model_with_whitespace_collapsing_and_no_byte_fallback(spark):
    rng = random.Random(3)
    model_bytes = make_model_bytes(BPE, make_small_vocabulary(rng, BPE), squeeze=True)
    model = PieceModel.parse(model_bytes)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    texts = ["".join(rng.choices("aabb  ?é", k=rng.randrange(40))) for _ in range(100)]
    encoded_df = make_docs_df(spark, texts).withColumn("ids", encode("text", model))
    rows = collect_sorted_rows(
        encoded_df, "doc_id", "ids", token_count("text", model, 5), decode("ids", model)
    )
    expected = enumerate(processor.encode(texts))
    assert rows == [
        (doc_id, ids, len(ids), processor.decode(ids)) for doc_id, ids in expected
    ]


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(make_model_bytes(BPE, {"a": 0}, USER_DEFINED))
    with pytest.raises(ValueError, match="scores above"):
        PieceModel.parse(make_model_bytes(BPE, {"a": 0, "aa": -2, "aaa": -1}))
    with pytest.raises(ValueError, match="unigram"):
        token_count("text", PieceModel.parse(make_model_bytes(UNIGRAM, {"a": 0})))


def test_preserves_duplicate_rows_and_overwrites_conflicting_columns(spark, model):
    docs_df = make_docs_df_from_rows(
        spark, [(None, "é b"), (None, "é b"), (1, "a")]
    ).selectExpr("*", "'x' AS N_TOKENS", "'x' AS token_ids", "'kept' AS `_re.sult`")
    columns = ["n_bytes", "n_tokens", "over_limit", "round_trip", "`_re.sult`"]
    assert collect_sorted_rows(
        with_token_counts(with_token_ids(docs_df, model), model, limit=1), *columns
    ) == [
        (1, 1, False, True, "kept"),
        *[(4, 2, True, True, "kept")] * 2,
    ]


def test_invalid_utf8_counts_as_replacement_characters(spark, model, library):
    docs_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    expected = len(library.encode("a\ufffdb"))
    assert collect_sorted_rows(
        with_token_counts(docs_df, model), "n_bytes", "n_tokens"
    ) == [(3, expected)]
