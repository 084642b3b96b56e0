"""Stream web pages to and from Zstandard-compressed WARC archives, one archive per task."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    substring_index,
    try_element_at,
    when,
)

from annals.llm.storage import creating, create_output_dir, opened
from annals.llm.tasks import Columns, map_batches, rebatch_by_size, sanitize_text
from annals.llm.warc_records import (
    BLANK_LINE,
    FrameReader,
    WarcError,
    build_record,
    build_dictionary_frame,
    parse_record,
)
from annals.operators.lookup import Lookup
from annals.settings import MIB
from annals.sources.files import Folder
from annals.sources.scratch import materialize

SUFFIX = ".warc.zst"
# Standard WARC profile for a revisit whose payload is identical to another record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Size of each archive's compression dictionary, trained on its first megabyte.
DICTIONARY_BYTES = 32 * 1024

_RECORDS_SCHEMA = """file string, offset long, fields map<string, string>, http_head string,
    payload binary, error string"""
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7F]")


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``page_id``, ``url`` and ``html`` row to archives in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a response, and the others become revisits that reference it and omit the payload. Rows tied for
    the lowest id are all responses, and null ids sort last. A null ``html`` becomes an empty
    payload, a missing ``url`` becomes ``about:blank``, and spaces and control characters in URLs
    are percent-encoded. ``captured_at`` sets the date of every record and defaults to now.

    Each page is one record, regardless of length. Empty input produces no archives. Other columns
    are ignored.
    """
    spark = pages.sparkSession
    html = sanitize_text("html")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        sanitize_text("url"),
        html.alias("text"),
        sha2(html, 256).alias("digest"),
    )
    digest_groups = hashed_pages.where(
        octet_length("text") >= min_revisit_bytes
    ).groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    )
    originals = Lookup(digest_groups.where("copies > 1").drop("copies"), ["digest"])

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archive, create_output_dir(spark, path), date)
    map_batches(
        originals.join_to(hashed_pages, "left"), write_partition, "name string"
    ).count()
    Folder(spark, path).create_text("_SUCCESS", "")


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Recursively read the records of all ``*.warc.zst`` files under ``path``.

    Returns each record's ``file`` and ``offset``, its header ``fields`` keyed by lowercase name,
    and its block split into ``http_head`` and ``payload``. An invalid header, length or digest
    raises an error if ``strict``, and otherwise yields a row with ``error`` set. A frame that fails
    to decompress is handled the same way, and the rest of its archive is skipped.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    files = reader.load(path).select(col("_metadata.file_path").alias("uri"))
    return map_batches(files, partial(_read_archives, strict), _RECORDS_SCHEMA)


def extract_pages(records: DataFrame) -> DataFrame:
    """Extract pages from records written by ``write_archives``. Revisits have a null ``html``."""

    def get_field(name: str) -> Column:
        return try_element_at("fields", lit(name))

    def parse_page_id(name: str) -> Column:
        return regexp_extract(get_field(name), r"^<urn:page:(-?\d+):", 1).try_cast(
            "long"
        )

    is_response = get_field("warc-type") == "response"
    content_length = regexp_extract(
        "http_head", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("long")
    return records.where(get_field("warc-type").isin("response", "revisit")).select(
        parse_page_id("warc-record-id").alias("page_id"),
        when(is_response, octet_length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        substring_index(get_field("warc-payload-digest"), ":", -1).alias(
            "payload_digest"
        ),
        get_field("warc-type").alias("record_type"),
        parse_page_id("warc-refers-to").alias("refers_to"),
        get_field("warc-target-uri").alias("url"),
        when(is_response, col("payload").cast("string")).alias("html"),
    )


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Fill in each revisit's ``html`` from a response with the same payload digest.

    ``pages`` is the output of ``extract_pages``. ``html`` stays null if no response matches.
    A payload may have any number of revisits.
    """
    join_key = ["payload_digest"]
    record_type = col("record_type")
    responses = pages.where(record_type == "response")
    revisits = pages.where(record_type == "revisit")
    revisits = materialize(revisits.drop("html"), "revisits").rows
    matched_responses = Lookup(revisits.select(*join_key).distinct(), join_key).join_to(
        responses, "semi"
    )
    payloads = Lookup(
        matched_responses.select(*join_key, "html").dropDuplicates(join_key), join_key
    )
    return responses.unionByName(payloads.join_to(revisits, "left"))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}:{digest[:16]}>"


def _build_page_record(date: str, page: dict) -> bytes:
    payload = page["text"].encode()
    digest = page["digest"]
    is_revisit = page["original"] not in (None, page["page_id"])
    url = _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), page["url"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["original"], digest)
    http_head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return build_record(
        fields, http_head % len(payload) + BLANK_LINE + (b"" if is_revisit else payload)
    )


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None if there are too few records."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    record_groups = (
        [_build_page_record(date, page) for page in rows.to_pylist()]
        for rows in rebatch_by_size(batches, MIB)
    )
    if not (first_group := next(record_groups, None)):
        return
    dictionary = _train_dictionary(first_group)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    filename = f"pages-{TaskContext.get().partitionId():07d}{SUFFIX}"
    with creating(f"{folder}/{filename}") as stream:
        if dictionary:
            stream.write(build_dictionary_frame(dictionary))
        for records in chain([first_group], record_groups):
            stream.write(b"".join(map(compressor.compress, records)))
    yield [[filename]]


def _iter_records(uri: str, strict: bool) -> Iterator[tuple]:
    def handle_error(error: WarcError) -> tuple:
        if strict:
            raise WarcError(f"{uri}, at byte {reader.offset}: {error}") from None
        return uri, reader.offset, None, None, None, str(error)

    with opened(uri) as stream:
        frame_iter = iter(reader := FrameReader(stream))
        while True:
            try:
                record = parse_record(next(frame_iter))
            except StopIteration:
                return
            except WarcError as error:
                yield handle_error(error)
            else:
                http_head = record.http_head.decode("latin-1")
                yield uri, reader.offset, list(
                    record.fields.items()
                ), http_head, record.payload, None


def _read_archives(
    strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
        for row in _iter_records(uri, strict):
            rows.append(row)
            buffered_bytes += 1024 + len(row[4] or b"")
            if buffered_bytes >= 4 * MIB:
                yield list(map(list, zip(*rows)))
                rows, buffered_bytes = [], 0
    if rows:
        yield list(map(list, zip(*rows)))
