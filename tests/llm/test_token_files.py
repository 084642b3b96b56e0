import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from annals.llm import jobs
from annals.llm.chunks import read_tokenizer, split_chunks
from annals.llm.token_files import (
    MANIFEST,
    PUNCTUATION,
    TokenFile,
    decode_file,
    decode_stream_vbyte,
    encode_file,
    encode_stream_vbyte,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    SMALL_BLOCKS_CONF,
    EDGE_CASE_TEXTS,
    RELAY_CONF,
    make_df,
    sort_in_corpus_order,
    collect_sorted,
    random_sentence,
    add_conflicting_columns,
)
from tests.support import configured


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(tokenizer):
    reference_tokenizer = Tokenizer.from_buffer(tokenizer)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def expected_token_layout(rows, encode):
    start = 0
    for doc_id, text in sort_in_corpus_order(rows):
        ids = np.array([*encode(text), 2], "<u4")
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


def test_stream_vbyte_separates_control_and_data_bytes():
    control, data = encode_stream_vbyte(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 0], np.uint32)
    )
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [*range(1, 11), 0]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trip(values):
    encoded = encode_stream_vbyte(np.array(values, np.uint32))
    assert decode_stream_vbyte(*encoded, len(values)).tolist() == values


def test_frequent_ids_use_one_byte_and_corruption_is_detected():
    ids = np.array([70_000] * 10_000 + list(range(300)))
    content = encode_file(TokenFile(pa.array([7]), ids, np.array([0, len(ids)])))
    assert len(content) < 1.25 * len(ids) + 1400
    assert decode_file(content).ids.tolist() == ids.tolist()
    # Deliberately truncated or corrupted copies.
    for corrupted in content[:-1], content[:10], content[:-1] + b"\xff":
        with pytest.raises(ValueError, match="damaged"):
            decode_file(corrupted)


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.text("as'1. \n\t\x1c\u0085\u00a0é\u1680\u2003\u2028\u205f\u3000", max_size=20)
)
def test_chunked_encoding_matches_full_text_encoding(encode, text):
    chunks, _ = split_chunks(pa.array([text]), PUNCTUATION)
    assert [
        token_id for chunk in chunks.to_pylist() for token_id in encode(chunk.decode())
    ] == encode(text)


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, tokenizer, encode
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_sentence(seed, 900) for seed in range(60)),
        random_sentence(99, 30_000),
    ]
    rows = [(i * 37 % 101 - 50, text) for i, text in enumerate(texts)]
    rows += [(None, "no id"), (77, "twice"), (77, "twice"), (77, "other")]
    path = tmp_path / "token files"
    with configured(spark, SMALL_BLOCKS_CONF):
        write_token_files(
            add_conflicting_columns(make_df(spark, rows), "ids", "part"),
            str(path),
            tokenizer,
            2,
        )
    assert len(list(path.glob("*.bin"))) > 10
    result = read_token_files(spark, str(path)).orderBy("start").collect()
    assert list(map(tuple, result)) == list(expected_token_layout(rows, encode))
    with pytest.raises(FileExistsError):
        write_token_files(make_df(spark, rows), str(path), tokenizer, 2)


def test_null_id_rows_are_distributed_over_bounded_partitions(
    spark, tmp_path, tokenizer, encode
):
    rows = [(None, random_sentence(seed, 100)) for seed in range(300)]
    path = tmp_path / "tokens"
    with configured(spark, RELAY_CONF):
        write_token_files(make_df(spark, rows), str(path), tokenizer, 2)
        result = read_token_files(spark, str(path))
        assert result.rdd.getNumPartitions() == 4
    assert (
        spark.read.parquet(str(path / MANIFEST)).select("part").distinct().count() == 4
    )
    assert list(map(tuple, result.orderBy("start").collect())) == list(
        expected_token_layout(rows, encode)
    )


def test_empty_input_writes_no_documents(spark, tmp_path, tokenizer):
    write_token_files(make_df(spark, []), str(tmp_path / "none"), tokenizer, 2)
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_job_matches_reference_tokenizer(spark, sample_dir, encode):
    expected = expected_token_layout(
        jobs.read_texts(spark, sample_dir).collect(), encode
    )
    expected_checksums = [(*row[:3], zlib.crc32(row[3])) for row in expected]
    assert collect_sorted(jobs.token_id_files(spark, sample_dir)) == expected_checksums
