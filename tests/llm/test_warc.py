"""WARC read and write tests. All pages and records are synthetic, and some are deliberately corrupted."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from annals.llm import jobs, jobs_sql
from annals.llm.warc import (
    extract_pages,
    read_archives,
    resolve_revisits,
    write_archives,
)
from annals.llm.warc_records import (
    DICTIONARY_FRAME_MAGIC,
    FrameReader,
    WarcError,
    build_record,
    parse_record,
)
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    run_sql,
    make_df,
    collect_sorted,
    random_sentence,
    table,
    add_conflicting_columns,
    write_tables,
)
from tests.support import configured

PAGE_COLUMNS = ("page_id", "url", "html")
HEADER_FIELDS = {
    "WARC-Type": "metadata",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2025-01-06",
}
RECORD = build_record(HEADER_FIELDS, b"hello")


def pages():
    bodies = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["x" * 99, "x" * 100, "é" * 50] * 2,
        *[f"<p>{random_sentence(1, 40)}</p>"] * 30,
        *(
            f"<html><body>{random_sentence(seed, 200)}</body></html>"
            for seed in range(90)
        ),
        "\r\n\r\n" + RECORD.decode() * 2,
        random_sentence(99, 200_000),
    ]
    urls = ["https://example.com/ä", None, "", "http://example.com/a b\r\nWARC-Type: x"]
    return [(500 - i, urls[i % 4], html) for i, html in enumerate(bodies)]


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"])
def test_job_matches_sql(spark, tmp_path, conf):
    data_dir = write_tables(tmp_path, pages=table(pages(), PAGE_COLUMNS))
    with configured(spark, conf):
        result = collect_sorted(jobs.warc_round_trip(spark, data_dir))
    assert result == run_sql(jobs_sql.ARCHIVED_PAGES, data_dir)


def test_payloads_round_trip_and_records_support_random_access(spark, tmp_path):
    path = tmp_path / "two words"
    write_archives(
        add_conflicting_columns(
            make_df(spark, pages(), PAGE_COLUMNS), "digest", "text"
        ),
        str(path),
    )
    records = read_archives(spark, str(path))
    pages_by_id = {page.page_id: page for page in extract_pages(records).collect()}
    for page_id, _, html in pages():
        assert pages_by_id[pages_by_id[page_id].refers_to or page_id].html == (
            html or ""
        )
    assert [pages_by_id[500 - i].url for i in range(4)] == [
        "https://example.com/ä",
        "about:blank",
        "about:blank",
        "http://example.com/a%20b%0D%0AWARC-Type:%20x",
    ]

    last_record = records.orderBy("offset").tail(1)[0]
    content = (path / last_record.file.rpartition("/")[2]).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    assert magic == DICTIONARY_FRAME_MAGIC
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    record_bytes = zstandard.ZstdDecompressor(dictionary).decompress(
        content[last_record.offset :]
    )
    assert parse_record(record_bytes).payload == last_record.payload


def test_resolve_revisits_restores_html_when_response_is_present(spark, tmp_path):
    write_archives(make_df(spark, pages(), PAGE_COLUMNS), str(tmp_path / "all"))
    pages_df = extract_pages(read_archives(spark, str(tmp_path / "all")))
    with configured(spark, NO_BROADCAST_CONF | {"spark.annals.hotKeyRows": "8"}):
        restored = collect_sorted(resolve_revisits(pages_df).select("page_id", "html"))
    assert restored == sorted((page_id, html or "") for page_id, _, html in pages())
    unmatched_revisits = resolve_revisits(
        pages_df.where("record_type = 'revisit'")
    ).collect()
    assert {page.html for page in unmatched_revisits} == {None}


def test_handles_edge_case_page_ids_and_empty_input(spark, tmp_path):
    rows = [(page_id, None, "x" * 100) for page_id in (None, -1, -1, 2, 2)]
    write_archives(make_df(spark, rows, PAGE_COLUMNS), str(tmp_path / "odd"))
    pages_df = extract_pages(read_archives(spark, str(tmp_path / "odd")))
    expected = [(-1, None), (-1, None), (2, -1), (2, -1), (None, -1)]
    assert collect_sorted(pages_df.select("page_id", "refers_to")) == expected
    write_archives(make_df(spark, [], PAGE_COLUMNS), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


def test_reads_uncompressed_dictionary_and_ignores_other_skippable_frames():
    dictionary = RECORD * 3
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    dictionary_frame = (
        struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(dictionary)) + dictionary
    )
    padding = struct.pack("<II", 0x184D2A50, 3) + b"pad"
    archive = (
        dictionary_frame
        + compressor.compress(RECORD)
        + padding
        + compressor.compress(RECORD)
    )
    assert list(FrameReader(io.BytesIO(archive))) == [RECORD, RECORD]
    for corrupted in (
        archive[len(dictionary_frame) :],
        archive[:-2],
        archive[:20],
        archive + b"junk",
    ):
        with pytest.raises(WarcError):
            list(FrameReader(io.BytesIO(corrupted)))


def test_size_limit_applies_to_dictionary_but_not_padding():
    filler = bytes(20_000_000)
    record = zstandard.compress(RECORD)
    padding = struct.pack("<II", 0x184D2A50, len(filler)) + filler
    assert list(FrameReader(io.BytesIO(padding + record))) == [RECORD]
    for content in filler, zstandard.compress(filler):
        dictionary_frame = (
            struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(content)) + content
        )
        with pytest.raises(WarcError, match="dictionary is too long"):
            list(FrameReader(io.BytesIO(dictionary_frame + record)))


def test_parses_folded_headers_and_base32_digests():
    digest = base64.b32encode(hashlib.sha1(b"hi").digest())
    header = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID:<urn:x:2>\r\nNote: a\r\n\t b\r\n"
    header += b"WARC-Date: 2025-01-06T08:00:00Z\r\nContent-Length: 2\r\nWARC-Block-Digest: sha1:"
    record = parse_record(header + digest + b"\r\n\r\nhi\r\n\r\n")
    assert (record.fields["note"], record.payload) == ("a b", b"hi")


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.1", b"HTTP/1.1", "starts with"),
        (b"Length: 5", b"Length: 4", "block has 5 bytes"),
        (b"Length: 5", b"Length: 99", "block has 5 bytes"),
        (b"Length: 5", b"Length: -5", "no number"),
        (b"Length: 5", b"Length: 5\r\nContent-Length: 5", "twice"),
        (b"WARC-Date: ", b"Date: ", "lacks warc-date"),
        (b"WARC-Date: ", b"WARC-Date ", "no header field"),
        (b"2025-01-06", b"yesterday", "no date"),
        (b"metadata", b"revisit", "lacks warc-target-uri, warc-profile"),
        (b"hello", b"jello", "digest"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "block has"),
    ],
)
def test_rejects_malformed_record(old, new, complaint):
    with pytest.raises(WarcError, match=complaint):
        parse_record(RECORD.replace(old, new))


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    frames = map(zstandard.compress, [RECORD, RECORD[:-1], RECORD, RECORD])
    (tmp_path / "damaged.warc.zst").write_bytes(b"".join(frames)[:-5])
    errors = [
        row.error for row in read_archives(spark, str(tmp_path), strict=False).collect()
    ]
    assert [error is None for error in errors] == [True, False, True, False]
    with pytest.raises(Exception, match="damaged.warc.zst, at byte"):
        read_archives(spark, str(tmp_path)).collect()
