"""Test the rebuilt tokenizer for parity with SentencePiece, using the provided model and variants of it."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from wardbook.llm.piece_model import BPE, PieceModel, UnsupportedModelError
from wardbook.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from wardbook.llm.queries import PIECE_MODEL, sentence_pieces
from wardbook.llm.tokenizing import get_vocabulary_path
from wardbook.operators.columns import create_local_df


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(number: int, value: int | float | bytes) -> bytes:
    """Encode a protobuf field. Appending it to a serialized model overrides the existing value."""
    if isinstance(value, bytes):
        return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value
    return (
        encode_varint(number << 3) + encode_varint(value)
        if isinstance(value, int)
        else encode_varint(number << 3 | 5) + struct.pack("<f", value)
    )


def given_model() -> bytes:
    return Path(get_vocabulary_path(PIECE_MODEL)).read_bytes()


def unigram_model() -> bytes:
    """Build a unigram model from the provided model's pieces, with random scores to avoid segmentation ties."""
    rng = random.Random(0)
    pieces = [
        piece
        for piece in PieceModel.parse(given_model()).pieces
        if len(set(piece.text)) == len(piece.text) or piece.kind > 1
    ]
    serialized_pieces = [
        field(
            1,
            field(1, piece.text.encode())
            + field(2, -rng.uniform(5, 9))
            + field(3, piece.kind),
        )
        for piece in pieces
    ]
    return (
        b"".join(serialized_pieces)
        + field(2, field(3, 1) + field(35, 1))
        + field(3, field(4, 0))
    )


def normalising_model() -> bytes:
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    return given_model() + field(3, normalizer.serialized_normalizer_spec())


MODEL_VARIANTS = {
    "as given": given_model,
    "unigram": unigram_model,
    "normalising": normalising_model,
    "squeezing spaces": lambda: given_model() + field(3, field(4, 1)),
    "no dummy prefix": lambda: given_model() + field(3, field(3, 0)),
    "squeezing, no dummy prefix": lambda: given_model()
    + field(3, field(3, 0) + field(4, 1)),
}


@pytest.mark.parametrize("variant", MODEL_VARIANTS)
def test_encode_and_decode_match_sentencepiece(variant):
    rng = random.Random(0)
    model = MODEL_VARIANTS[variant]()
    fragments = [
        *"   ab.\n\t1é▁ﬁ語\U0001f3e5\U000e0101",
        " " * 19,
        "the",
        "tion",
        "<s>",
        "<unk>",
        "<0x41>",
    ]
    texts = [
        *[text or "" for text in EDGE_CASE_TEXTS],
        *["".join(rng.choices(fragments, k=n % 14)) for n in range(3000)],
    ]
    codec = PieceCodec(model)
    reference = SentencePieceProcessor(model_proto=model)
    ids, parity = codec.encode(pa.array(texts))
    assert dict(zip(texts, [row.tolist() for row in ids.rows()], strict=True)) == {
        text: reference.encode(text) for text in texts
    }
    assert parity.all() and codec.decode(ids).to_pylist() == [
        reference.decode(row.tolist()) for row in ids.rows()
    ]


def test_parity_check_detects_tokenizer_mismatch(monkeypatch):
    mismatched_tokenizer = PieceModel.parse(
        given_model() + field(2, field(35, 0))
    ).tokenizer()
    monkeypatch.setattr(PieceModel, "tokenizer", lambda model: mismatched_tokenizer)
    ids, parity = PieceCodec(given_model()).encode(
        pa.array(["plain words", "needs \n bytes", ""])
    )
    assert parity.tolist() == [True, False, True] and ids.values.min() >= 0


def test_parses_valid_model_and_rejects_malformed_or_unsupported_models():
    model = PieceModel.parse(given_model())
    reference = SentencePieceProcessor(model_proto=given_model())
    assert (model.algorithm, model.byte_fallback, model.keeps_words_apart) == (
        BPE,
        True,
        True,
    )
    assert [piece[:2] for piece in model.pieces] == [
        (reference.id_to_piece(n), reference.get_score(n)) for n in range(32_000)
    ]
    for invalid_model in (
        b"",
        b"{}",
        given_model()[:-3],
        given_model() + field(2, field(3, 4)),
    ):
        with pytest.raises(UnsupportedModelError):
            PieceModel.parse(invalid_model)


def test_edge_case_rows_round_trip(spark):
    docs = documents(spark, [*make_edge_case_rows(), (1000, "a▁b")])
    model_file = get_vocabulary_path(PIECE_MODEL)
    encoded_df = encode_pieces(with_clashing_columns(docs), model_file)
    mismatched_df = encoded_df.where(
        "NOT (parity AND round_trip AND n_tokens = size(ids))"
    )
    assert collect_sorted_rows(mismatched_df, "doc_id", "parity") == [(1000, True)]
    assert collect_sorted_rows(
        decode_pieces(encoded_df, model_file)
    ) == collect_sorted_rows(docs.fillna("").replace("a▁b", "a b"))
    assert encode_pieces(documents(spark, []), model_file).collect() == []


def test_decode_skips_null_control_and_out_of_range_ids(spark):
    [word_id] = SentencePieceProcessor(model_proto=given_model()).encode("word")
    token_ids_df = create_local_df(
        spark,
        enumerate([None, [], [1, word_id, None, -5, 99_999, word_id, 2], [0]]),
        "doc_id long, ids array<long>",
    )
    assert collect_sorted_rows(
        decode_pieces(token_ids_df, get_vocabulary_path(PIECE_MODEL))
    ) == list(enumerate(["", "", "word word", " ⁇ "]))


def test_sample_corpus_token_ids_match_sentencepiece(spark, data_dir):
    reference = SentencePieceProcessor(model_proto=given_model())
    rows = collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [(doc_id, reference.encode(text), True, True) for doc_id, text in rows]
    assert (
        collect_sorted_rows(sentence_pieces(spark, data_dir).drop("n_tokens"))
        == expected
    )
