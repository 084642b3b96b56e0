"""Build and parse WARC records (ISO 28500) and their Zstandard frames.

An archive starts with an optional skippable frame containing a raw or compressed dictionary.
Each record is then one frame compressed with that dictionary, so it can be read independently.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# Magic numbers for dictionary, skippable and compressed frames.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
COMPRESSED_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"

SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
# Header fields required for all records, and additional ones required by record type.
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
REQUIRED_FIELDS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}

BLANK_LINE = b"\r\n\r\n"

_FRAME_HEADER = struct.Struct("<II")
_MAX_DICTIONARY_BYTES = 1 << 24
_READ_BYTES = 1 << 14
_FIELD_PATTERN = re.compile(r"([!#-'*+\-.0-9A-Z^-z|~]+):([^\r\n]*)")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?")


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A parsed record with lowercase field names. ``http_head`` is empty for non-HTTP blocks."""

    fields: dict[str, str]
    http_head: bytes
    payload: bytes


def build_record(fields: Mapping[str, str], block: bytes) -> bytes:
    integrity_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        SUPPORTED_VERSIONS[-1],
        *(f"{name}: {value}" for name, value in {**fields, **integrity_fields}.items()),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def parse_record(frame: bytes) -> Record:
    """Parse the single record in a frame, validating its header, length and block digest."""
    header, _, rest = frame.partition(BLANK_LINE)
    fields = _parse_header(header.decode(errors="replace"))
    length = int(fields["content-length"])
    if rest[length:] != BLANK_LINE:
        raise WarcError(
            f"Content-Length is {length}, but the block has {len(rest) - 4} bytes"
        )
    block = rest[:length]
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise WarcError("the block does not have its digest")
    if not fields.get("content-type", "").startswith("application/http"):
        return Record(fields, b"", block)
    http_head, _, payload = block.partition(BLANK_LINE)
    return Record(fields, http_head, payload)


def _parse_header(header: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    if version not in SUPPORTED_VERSIONS:
        raise WarcError(f"the record starts with {version[:20]!r}")
    fields = {}
    for line in lines:
        if not (match := _FIELD_PATTERN.fullmatch(line)):
            raise WarcError(f"{line[:60]!r} is no header field")
        name, value = match[1].lower(), match[2].strip(" \t")
        if name in fields and name in REQUIRED_FIELDS:
            raise WarcError(f"{name} is given twice")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    required = [
        *REQUIRED_FIELDS,
        *REQUIRED_FIELDS_BY_TYPE.get(fields.get("warc-type"), ()),
    ]
    if missing := [name for name in required if not fields.get(name)]:
        raise WarcError(f"the header lacks {', '.join(missing)}")
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise WarcError("Content-Length is no number")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise WarcError("WARC-Date is no date")
    return fields


def _digest_matches(expected_digest: str, content: bytes) -> bool:
    """Verify a hex or Base32 digest. Digests with an unknown algorithm pass unverified."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == _base32(digest)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    content = zstandard.compress(dictionary.as_bytes())
    return _FRAME_HEADER.pack(DICTIONARY_FRAME_MAGIC, len(content)) + content


class FrameReader:
    """Stream an archive one frame at a time. ``offset`` is the current frame's byte offset."""

    def __init__(self, stream: BinaryIO):
        self.offset = 0
        self._stream = stream
        self._ahead = b""
        self._fetched = 0

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        while self._fetch(_FRAME_HEADER.size):
            self.offset = self._fetched - len(self._ahead)
            magic, size = _FRAME_HEADER.unpack_from(
                self._ahead.ljust(_FRAME_HEADER.size)
            )
            try:
                if magic not in SKIPPABLE_FRAME_MAGICS:
                    yield self._decompress(decompressor)
                elif magic == DICTIONARY_FRAME_MAGIC and self.offset == 0:
                    decompressor = zstandard.ZstdDecompressor(self._dictionary(size))
                else:
                    self._skip(_FRAME_HEADER.size + size)
            except zstandard.ZstdError as error:
                raise WarcError(f"the frame cannot be decompressed: {error}") from None

    def _fetch(self, size: int) -> int:
        """Buffer at least ``size`` bytes, stopping early at EOF, and return the buffer length."""
        while len(self._ahead) < size and (
            chunk := self._stream.read(max(size, _READ_BYTES))
        ):
            self._ahead += chunk
            self._fetched += len(chunk)
        return len(self._ahead)

    def _take(self, size: int) -> bytes:
        if self._fetch(size) < size:
            raise WarcError("a skippable frame is cut off")
        content, self._ahead = self._ahead[:size], self._ahead[size:]
        return content

    def _skip(self, size: int) -> None:
        while size:
            size -= len(self._take(min(size, _READ_BYTES)))

    def _dictionary(self, size: int) -> zstandard.ZstdCompressionDict:
        if size > _MAX_DICTIONARY_BYTES:
            raise WarcError("the dictionary is too long")
        content = self._take(_FRAME_HEADER.size + size)[_FRAME_HEADER.size :]
        if content.startswith(COMPRESSED_FRAME_MAGIC):
            # max_output_size only applies to frames that do not declare their content size.
            if zstandard.frame_content_size(content) > _MAX_DICTIONARY_BYTES:
                raise WarcError("the dictionary is too long")
            content = zstandard.decompress(
                content, max_output_size=_MAX_DICTIONARY_BYTES
            )
        return zstandard.ZstdCompressionDict(content)

    def _decompress(self, decompressor: zstandard.ZstdDecompressor) -> bytes:
        decoder, chunks = decompressor.decompressobj(), []
        while not decoder.eof:
            if not self._fetch(1):
                raise WarcError("the last frame is cut off")
            chunks.append(decoder.decompress(self._ahead))
            self._ahead = decoder.unused_data
        return b"".join(chunks)
