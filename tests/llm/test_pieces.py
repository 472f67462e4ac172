"""Tests for token IDs, spans and decoding against the sentencepiece library."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from logspike.llm import queries
from logspike.llm.piece_model import PieceModel
from logspike.llm.pieces import decode_pieces, encode_pieces
from tests.builders import make_df
from tests.llm import corpus
from tests.llm.corpus import documents, make_edge_case_documents, records

# Whitespace, control characters, ligatures, combining sequences and other input that normalisers rewrite.
CHARACTERS = " \t\n\x00\x01\u00a0\u200b\u3000▁ﬁ①Ａ㍿¨\ufdfa😀é"
FRAGMENTS = [*CHARACTERS, "  ", "e\u0301", "ｶﾞ", "각", "The", "ß"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


def field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field. Appending it to a model overrides the existing value."""
    length_varint = [len(payload) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)]
    return bytes([field_number << 3 | 2, *length_varint, len(payload) >> 21]) + payload


@cache
def variant(name: str) -> bytes:
    """Return the installed model's bytes with the named variant's overrides, such as another normaliser."""

    def encode_normalizer_spec(rule_name: str, flags_hex: str) -> bytes:
        spec = SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
        return field(3, spec + bytes.fromhex(flags_hex))

    user_defined_piece = field(1, "①Ａ".encode()) + bytes.fromhex("1804")
    overrides = {
        "installed": b"",
        "trimmed": encode_normalizer_spec("nmt_nfkc", "1801 2001 2801"),
        "folded": encode_normalizer_spec("nfkc_cf", "1800 2000 2801"),
        "suffixed": encode_normalizer_spec("nmt_nfkc", "1801 2001 2801")
        + field(2, bytes.fromhex("c00101")),
        "own piece": encode_normalizer_spec("nfkc", "1801 2001 2801")
        + field(1, user_defined_piece),
    }
    return (
        queries.get_tokenizer_path(queries.PIECE_MODEL).read_bytes() + overrides[name]
    )


@cache
def models(name: str) -> tuple[PieceModel, SentencePieceProcessor]:
    return PieceModel(variant(name)), SentencePieceProcessor(model_proto=variant(name))


@pytest.mark.parametrize(
    "kind", ["installed", "trimmed", "folded", "suffixed", "own piece"]
)
@settings(deadline=None, max_examples=300)
@given(text=TEXTS | st.just("a①Ａ①b"))
def test_ids_and_spans_match_sentencepiece(kind, text):
    model, processor = models(kind)
    ids, offsets = model.encode(text.encode())
    pieces = processor.encode_as_proto(text).pieces
    assert list(zip(ids, offsets, offsets[1:])) == [
        (p.id, p.begin, p.end) for p in pieces
    ]


def test_spans_index_original_text_before_normalisation(spark, tmp_path):
    path = tmp_path / "nfkc.model"
    text = "  Ｔhe   ﬁrst "
    path.write_bytes(variant("trimmed"))
    [row] = records(encode_pieces(documents(spark, [text]), path, add_start=True))
    assert models("trimmed")[1].id_to_piece(row["ids"]) == [
        "<s>",
        "▁The",
        "▁first",
        "</s>",
    ]
    span_texts = [
        text.encode()[start:end].decode()
        for start, end in zip(row["starts"], row["ends"])
    ]
    assert span_texts == ["", "Ｔhe", "   ﬁrst", ""]


def test_edge_case_rows_round_trip_without_truncation(spark):
    path, (_, processor) = queries.get_tokenizer_path(queries.PIECE_MODEL), models(
        "installed"
    )
    docs = make_edge_case_documents(spark, "IDS", "decoded", "_source")
    docs_over_1mb = docs.union(docs).union(docs).union(docs).coalesce(1)
    rows = records(encode_pieces(docs_over_1mb, path, round_trip=True))
    assert len(rows) == 4 * len(corpus.EDGE_CASE_ROWS)
    for row in rows:
        text = row["text"] or ""
        assert row["ids"] == processor.encode(text, add_eos=True)
        assert row["decoded"] == processor.decode(row["ids"]) == text.replace("▁", " ")
        assert [0, *row["ends"]] == [*row["starts"], len(text.encode())]
        assert row["_source"] == row["dotted.name"] == "mine"
    assert encode_pieces(docs.limit(0), path).isEmpty()


def test_invalid_ids_decode_to_null(spark):
    valid_ids = models("installed")[1].encode("Grüße 😀", add_eos=True)
    ids_df = make_df(
        spark, zip([valid_ids, [], None, [5, None], [-1], [32_000]]), "ids array<int>"
    )
    decoded = records(
        decode_pieces(ids_df, queries.get_tokenizer_path(queries.PIECE_MODEL))
    )
    assert [row["decoded"] for row in decoded] == [
        "Grüße 😀",
        "",
        None,
        None,
        None,
        None,
    ]
