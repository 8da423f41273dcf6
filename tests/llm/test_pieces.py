"""Test token ids, offsets and decoding against the SentencePiece library."""

import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tillhouse.session import create_local_dataframe

FUZZ_FRAGMENTS = [
    *" " * 4,
    *"ae\n\t\u0301\u0323\u00a0\u3000ﬁＡｶﾞ㍿½漢𐍈▁",
    "\u1100\u1161",
    "the",
    "ＡＢ",
]


def field(field_number: int, payload: bytes) -> bytes:
    length_varint = [len(payload) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)]
    return bytes([field_number << 3 | 2, *length_varint, 0]) + payload


def build_model_variant(name: str) -> bytes:
    """Return the serialized sample model, optionally with an NFKC normalizer, a user-defined piece or no byte fallback."""
    model_proto = Path(
        queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)
    ).read_bytes()
    if name == "identity":
        return model_proto
    whitespace_options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": name != "spacious",
    }
    normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc", **whitespace_options)
    model_proto += field(3, normalizer.serialized_normalizer_spec())
    if name == "protecting":
        model_proto += field(1, field(1, "ＡＢ".encode()) + b"\x18\x04")
    if name == "unknowing":
        model_proto = model_proto.replace(
            b">\x15\0\0\0\0\x18\x06", b">\x15\0\0\0\0\x18\x03"
        ) + field(2, b"\x98\x02\x00")
    return model_proto


@pytest.mark.parametrize(
    "name", ["identity", "squeezing", "spacious", "protecting", "unknowing"]
)
def test_ids_offsets_and_decoded_text_match_sentencepiece(spark, tmp_path, name):
    (tmp_path / "pieces.model").write_bytes(build_model_variant(name))
    model = PieceModel.load(tmp_path / "pieces.model")
    reference = SentencePieceProcessor(model_proto=build_model_variant(name))
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(
            "".join(rng.choices(FUZZ_FRAGMENTS, k=rng.randrange(14)))
            for _ in range(1500)
        ),
    ]
    rows = sorted(encode_pieces(documents(spark, texts), model, decode=True).collect())
    for row, text in zip(rows, texts, strict=True):
        expected = reference.encode_as_offset_mapping((text or "").encode())
        assert (row.ids, list(zip(row.starts, row.ends))) == (
            expected["ids"],
            expected["offsets"],
        ), text
        assert row.decoded == (reference.decode(row.ids) or "")


def test_piece_encoding_query_matches_sentencepiece(spark, data_root, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            row.text
            for row in queries.table(
                spark, data_root / "sf0.001", "documents"
            ).collect()
        ),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    reference = SentencePieceProcessor(model_proto=build_model_variant("identity"))
    for row, text in zip(
        sorted(queries.piece_encoding(spark, str(tmp_path)).collect()),
        texts,
        strict=True,
    ):
        ids = reference.encode(text or "")
        checksum_inputs = ",".join(map(str, ids)), reference.decode(ids) or ""
        digests = [
            hashlib.sha256(value.encode()).hexdigest() for value in checksum_inputs
        ]
        assert row[1:] == (len(ids), *digests, len((text or "").encode()))


def test_round_trip_handles_edge_case_rows(spark):
    model = PieceModel.load(queries.get_tokenizer_path(queries.PIECE_MODEL_FILE))
    docs = with_conflicting_columns(
        documents(spark, [(None, " a  𐍈\n"), (1, None), (1, None)])
    )
    rows = encode_pieces(docs.withColumn("ids", lit(1)), model).withColumn(
        "back", decode_pieces(col("ids"), model)
    )
    assert_conflicting_columns_preserved(rows := rows.collect())
    assert sorted(row.back for row in rows) == ["", "", " a  𐍈\n"]
    null_ids_df = create_local_dataframe(spark, [[None], [[None]]], "ids array<int>")
    assert null_ids_df.select(decode_pieces(col("ids"), model)).collect() == [
        ("",),
        ("",),
    ]
    assert encode_pieces(documents(spark, []), model).isEmpty()
