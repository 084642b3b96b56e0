import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from annals.llm import jobs
from annals.llm.chunks import read_tokenizer
from annals.llm.piece_model import SPACE_MARK, PieceType, parse_model
from annals.llm.piece_transducer import Transducer, decode_pieces, encode_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    collect_sorted,
    random_sentence,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [*"aeinrstAT1.;- \r\n\t", "   ", "ing", "====", SPACE_MARK, "é"]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), min_size=1
).map("".join)


@pytest.fixture(scope="module")
def model():
    return read_tokenizer(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def machine(model):
    return Transducer(parse_model(model))


def field(field_number: int, payload: bytes) -> bytes:
    length_varint = bytes(
        len(payload) >> shift & 0x7F | 0x80 * (shift < 21) for shift in (0, 7, 14, 21)
    )
    return bytes([field_number << 3 | 2]) + length_varint + payload


def build_model_proto(
    scores, algorithm, byte_fallback=True, normaliser=field(3, b"\x18\x00\x20\x00")
):
    """Build a serialized SentencePiece model protobuf with a synthetic vocabulary."""
    pieces = [("<unk>", 0, PieceType.UNKNOWN)]
    pieces += [
        (f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256) if byte_fallback
    ]
    pieces += [(piece, score, PieceType.NORMAL) for piece, score in scores.items()]
    serialized_pieces = b"".join(
        field(
            1,
            field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in pieces
    )
    return (
        serialized_pieces
        + field(2, bytes([0x18, algorithm, 0x98, 0x02, byte_fallback]))
        + normaliser
    )


@settings(database=None, deadline=None, max_examples=400)
@given(TEXTS)
def test_shortest_path_encoding_matches_sentencepiece(machine, library, text):
    # Cover both code paths: a single input is processed arc by arc, and a large batch is vectorized.
    for copies in (1, 100):
        assert (
            machine.encode([" " + text] * copies)[0].tolist()
            == library.encode(text) * copies
        )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.integers(3, 400) | st.sampled_from([0, 28705]), max_size=8),
    st.booleans(),
)
def test_decoding_matches_sentencepiece(machine, library, ids, add_bos_eos):
    ids = [1, *ids, 2] if add_bos_eos else ids
    assert machine.decode(np.array(ids, int), np.array([0, len(ids)])) == [
        library.decode(ids)
    ]


@pytest.mark.parametrize("algorithm", [1, 2], ids=["unigram", "byte pair"])
@settings(database=None, deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(-9, -1), min_size=5
    ),
    st.lists(st.text("abcz", min_size=1, max_size=25), min_size=10, max_size=10),
    st.sampled_from([1, 15, 100]),
)
def test_encoding_matches_sentencepiece_for_small_models(
    algorithm, scores, texts, copies
):
    model_proto = build_model_proto(scores, algorithm)
    texts = texts * copies
    ids, offsets = Transducer(parse_model(model_proto)).encode(texts)
    expected = SentencePieceProcessor(model_proto=model_proto).encode(
        texts, num_threads=1
    )
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_edge_case_rows_round_trip(spark, model, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_sentence(1, 50_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = add_conflicting_columns(make_df(spark, rows), "ids", "decoded")
    result = decode_pieces(encode_pieces(docs, model), model).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace(SPACE_MARK, " ")
    assert (
        decode_pieces(encode_pieces(make_df(spark, []), model), model).collect() == []
    )


def test_decodes_edge_case_token_ids(spark, model):
    rows = [(1, None), (2, []), (3, [None]), (4, [-1, 32000]), (5, [1, 2])]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "n int, ids array<long>"), model
    )
    unk_text = " ⁇ "
    assert [row[2] for row in collect_sorted(decoded)] == [
        "",
        "",
        unk_text,
        unk_text * 2,
        "",
    ]


@pytest.mark.parametrize("squeeze", [True, False])
def test_normalizing_model_without_byte_fallback_matches_sentencepiece(spark, squeeze):
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=squeeze,
    )
    scores = dict.fromkeys(
        [*f"{SPACE_MARK}abcdefinorstwé한", f"{SPACE_MARK}t", "fi", "aa"], -2
    )
    model_proto = build_model_proto(
        scores, 1, byte_fallback=False, normaliser=normalizer.serialized_model_proto()
    )
    processor = SentencePieceProcessor(model_proto=model_proto)
    docs = make_df(spark, enumerate([*EDGE_CASE_TEXTS, "\x01", "??", "?", "㍿ ｶﾞ ¨x"]))
    for row in decode_pieces(encode_pieces(docs, model_proto), model_proto).collect():
        assert row.ids == processor.encode(row.text or "")
        assert row.decoded == processor.decode(row.ids)


def test_rejects_model_with_pieces_spanning_words():
    with pytest.raises(ValueError, match="across words"):
        parse_model(build_model_proto({f"a{SPACE_MARK}b": -1}, algorithm=1))


def test_job_matches_sentencepiece(spark, sample_dir, library):
    texts = dict(jobs.read_texts(spark, sample_dir).collect())
    result = jobs.piece_round_trip(spark, sample_dir).collect()
    assert {row.doc_id: row.ids for row in result} == {
        doc_id: library.encode(texts[doc_id]) for doc_id in texts
    }
    assert all(row.round_trip for row in result)
