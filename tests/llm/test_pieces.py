"""Test unigram encoding, decoding and token counting against SentencePiece running the same model."""

import random
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import EDGE_CASE_ROWS
from yieldloom.llm import queries
from yieldloom.llm.double_array import DoubleArray
from yieldloom.llm.pieces import with_decoded_text, with_pieces
from yieldloom.llm.token_counts import with_token_count
from yieldloom.llm.unigram import DEFAULT_MODEL, UnigramModel, tokenizer_file

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def serialize_unigram_model(
    scores: dict[str, float], byte_fallback: bool = True
) -> bytes:
    """Serialize the given pieces and scores in the SentencePiece protobuf model format."""
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(piece, score, NORMAL) for piece, score in scores.items()]
    piece_fields = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, piece.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )
        for piece, score, piece_type in pieces
    )
    model_type_field = b"\x18\x01"
    byte_fallback_field = b"\x98\x02" + bytes([byte_fallback])
    keep_whitespace_field = b"\x20\x00"
    return (
        b"".join(piece_fields)
        + encode_protobuf_field(2, model_type_field + byte_fallback_field)
        + encode_protobuf_field(
            3, encode_protobuf_field(1, b"identity") + keep_whitespace_field
        )
    )


@pytest.fixture(scope="module")
def library(unigram_model):
    scores = {
        piece: unigram_model.scores[piece_id]
        for piece, piece_id in unigram_model.pieces.items()
    }
    return SentencePieceProcessor(model_proto=serialize_unigram_model(scores))


def assert_matches_sentencepiece(docs, model, processor):
    rows = with_decoded_text(
        with_token_count(with_pieces(docs, model), model), model, "decoded"
    ).collect()
    for row in rows:
        expected = processor.encode(row.text or "")
        assert row.piece_ids == expected and row.n_pieces == row.n_tokens == len(
            expected
        )
        assert row.round_trip and row.decoded == (row.text or "")
    return rows


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.text("abé\x01\x7f", min_size=1, max_size=4), max_size=40),
    st.text("abé\x01\x7fz", max_size=30),
)
def test_trie_finds_every_key(keys, text):
    entries = {key.encode(): key_id for key_id, key in enumerate(keys)}
    data = text.encode()
    matches = DoubleArray.of(entries).matches(
        np.frombuffer(data + b"\0", np.uint8), np.arange(len(data))
    )
    spans = (
        (start, end, entries.get(data[start:end]))
        for end in range(len(data) + 1)
        for start in range(end)
    )
    assert sorted(zip(*matches)) == sorted(span for span in spans if None not in span)


def test_sample_corpus_encoding_matches_sentencepiece(
    spark, corpus_dir, corpus_texts, library
):
    expected = {doc_id: library.encode(text) for doc_id, text in corpus_texts.items()}
    encoded = queries.sentence_pieces(spark, corpus_dir).collect()
    assert {row.doc_id: row.piece_ids for row in encoded} == expected and all(
        row.round_trip for row in encoded
    )
    assert dict(queries.token_counts(spark, corpus_dir).collect()) == {
        doc_id: len(ids) for doc_id, ids in expected.items()
    }
    original_processor = SentencePieceProcessor(
        model_file=tokenizer_file(DEFAULT_MODEL)
    )
    assert all(
        original_processor.decode(row.piece_ids) == corpus_texts[row.doc_id]
        for row in encoded
    )


def test_tie_breaking_and_unknown_characters_match_sentencepiece(make_docs, tmp_path):
    scores = {"▁": -1.5, "a": -1.5, "b": -1.5, "aa": -3, "ab": -3, "ba": -3}
    scores |= {"aab": -4.5, "▁ab": -4.5, "b▁a": -4.5, "cb": -2.5}
    Path(tmp_path, "ties.model").write_bytes(serialize_unigram_model(scores))
    rng = random.Random(3)
    docs = make_docs(
        ["".join(rng.choices("aaabb cé", k=rng.randint(0, 14))) for _ in range(500)]
    )
    model = UnigramModel.load(str(tmp_path / "ties.model"))
    assert_matches_sentencepiece(
        docs, model, SentencePieceProcessor(model_proto=serialize_unigram_model(scores))
    )


def test_rejects_model_without_byte_fallback(tmp_path):
    Path(tmp_path, "plain.model").write_bytes(
        serialize_unigram_model({"a": -0.5}, byte_fallback=False)
    )
    with pytest.raises(ValueError, match="byte fallback"):
        UnigramModel.load(str(tmp_path / "plain.model"))


def test_handles_edge_case_rows_and_empty_input(
    odd_docs, no_docs, unigram_model, library
):
    rows = assert_matches_sentencepiece(odd_docs, unigram_model, library)
    assert Counter(row[:3] for row in rows) == Counter(EDGE_CASE_ROWS) and all(
        row.ids == "mine" for row in rows
    )
    assert assert_matches_sentencepiece(no_docs, unigram_model, library) == []


def test_literal_space_marker_is_flagged_as_round_trip_failure(
    make_docs, unigram_model
):
    assert not with_pieces(make_docs(["a▁b"]), unigram_model).first().round_trip


def test_decodes_special_invalid_and_null_ids(spark, unigram_model, library):
    the_id = unigram_model.pieces["▁the"]
    partial_utf8_ids = unigram_model.byte_ids[[0xE2, 0x96]].tolist()
    id_lists = [
        [],
        [1, the_id, the_id, 2],
        [the_id, *partial_utf8_ids, the_id],
        [0, the_id],
        [1, 2],
        None,
        [the_id, None, -4, 99_999],
    ]
    decoded = with_decoded_text(
        spark.createDataFrame(zip(id_lists), "piece_ids array<int>").coalesce(1),
        unigram_model,
    )
    assert [row.text for row in decoded.collect()] == [
        *map(library.decode, id_lists[:5]),
        "",
        "the" + " ⁇ " * 3,
    ]
