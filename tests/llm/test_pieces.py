"""Test the rebuilt tokenizer against SentencePiece, using a public model and small hand-written models."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from ordermill.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from ordermill.llm.pieces import PieceCodec, decode_documents, encode_documents
from ordermill.llm.queries import PIECE_MODEL, encode_pieces, resolve_tokenizer_path
from tests.compare import assert_rows_equal, collect_records
from tests.llm.corpora import (
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    " " * 15,
    "a",
    "b",
    "ab",
    "the",
    "▁",
    "\n",
    "<s>",
    "é",
    "ā",
    "🙂",
    "==",
    "<0x41>",
    "\0",
    "[x]",
]
rng = random.Random(0)
TEXTS = ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)]


def field(field_number, value):
    """Encode a single protobuf field."""

    def encode_varint(n):
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    if isinstance(value, bytes):
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
    return (
        encode_varint(8 * field_number + 5) + struct.pack("<f", value)
        if isinstance(value, float)
        else encode_varint(8 * field_number) + encode_varint(value)
    )


def build_serialized_model(
    algorithm,
    byte_fallback,
    add_dummy_prefix,
    remove_extra_whitespaces,
    add_cross_word_piece,
):
    vocab = [
        "▁",
        "a",
        "b",
        "t",
        "h",
        "e",
        "ab",
        "▁a",
        "th",
        "the",
        "▁the",
        "▁ab",
        "ba",
        *["b▁a"] * add_cross_word_piece,
    ]
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("</s>", 0.0, CONTROL),
        ("[x]", 0.0, USER_DEFINED),
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(piece, -1 - rank**0.5, NORMAL) for rank, piece in enumerate(vocab)]
    serialized_pieces = b"".join(
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    )
    trainer_spec = field(3, algorithm) + field(35, byte_fallback)
    normalizer_spec = field(3, add_dummy_prefix) + field(4, remove_extra_whitespaces)
    return serialized_pieces + field(2, trainer_spec) + field(3, normalizer_spec)


def assert_same_as_sentencepiece(serialized_model):
    codec = PieceCodec(serialized_model)
    reference = SentencePieceProcessor(model_proto=serialized_model)
    for texts in (TEXTS[:2000], TEXTS[1000:], [""]):
        ids, parity = codec.encode(pa.array(texts))
        assert ids.to_pylist() == reference.encode(texts) and parity.all()
        assert codec.decode(ids).to_pylist() == [
            reference.decode(token_ids) for token_ids in ids.to_pylist()
        ]


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(PIECE_MODEL)


def test_public_model_matches_sentencepiece(model_path):
    assert_same_as_sentencepiece(Path(model_path).read_bytes())


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    "settings", [(1, 1, 0, 0), (0, 1, 1, 0), (1, 0, 0, 0), (1, 0, 1, 1), (0, 1, 0, 1)]
)
def test_matches_sentencepiece_across_model_settings(algorithm, settings):
    assert_same_as_sentencepiece(build_serialized_model(algorithm, *settings))


def test_parity_check_flags_only_mistokenized_texts(monkeypatch):
    faulty_tokenizer = PieceModel.parse(
        build_serialized_model(BPE, 1, 1, 0, 0).replace(b"\x02ba", b"\x02bb")
    ).tokenizer()
    monkeypatch.setattr(PieceModel, "tokenizer", lambda _: faulty_tokenizer)
    _, parity = PieceCodec(build_serialized_model(BPE, 1, 1, 0, 0)).encode(
        pa.array(["a the", "a ba the", ""])
    )
    assert parity.tolist() == [True, False, True]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"not a model",
        build_serialized_model(BPE, 1, 1, 0, 0)[:-1],
        build_serialized_model(3, 1, 1, 0, 0),
    ],
    ids=range(4),
)
def test_rejects_invalid_or_unsupported_model_files(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)


def test_edge_case_rows_round_trip(spark, model_path):
    encoded_df = encode_documents(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS)),
        model_path,
    )
    decoded_df = decode_documents(encoded_df, model_path).select(
        "doc_id", "text", "parity", "round_trip"
    )
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_DOCUMENTS]
    assert_rows_equal(
        decoded_df,
        [
            (doc_id, text.replace("▁", " "), True, "▁" not in text)
            for doc_id, text in texts
        ],
    )
    assert_rows_equal(
        decode_documents(
            encode_documents(create_documents_df(spark, []), model_path), model_path
        ),
        [],
    )


def test_decode_handles_null_empty_and_invalid_token_ids(spark, model_path):
    first_byte_id = 3
    id_lists = [
        None,
        [],
        [1, first_byte_id + 0x41, 2],
        [first_byte_id + 0xC3],
        [None],
        [-1],
        [2**40],
    ]
    decoded_df = decode_documents(
        spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<long>"),
        model_path,
    )
    assert [row["text"] for row in collect_records(decoded_df)] == [
        None,
        "",
        "A",
        "\ufffd",
        None,
        None,
        None,
    ]


def test_sample_token_ids_match_sentencepiece(spark, sample, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    expected_ids = {
        doc_id: reference.encode(text)
        for doc_id, text, *_ in read_sample_rows(sample, DOCUMENTS)
    }
    assert_rows_equal(
        encode_pieces(spark, sample),
        [
            (doc_id, token_ids, len(token_ids), True, True)
            for doc_id, token_ids in expected_ids.items()
        ],
    )
