"""Serialisation and streaming parsing of WARC records (ISO 28500), one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14


@dataclass
class Record:
    """A WARC record at a byte ``offset`` in its file, with lowercase header names.

    ``problem`` describes the validation error, or is None if the framing and digests are valid.
    """

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    problem: str | None = None


def header_block(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialise a header block terminated by a blank line, omitting headers that are None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def labelled_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Build a record with length and digest headers and compress it as a single gzip member."""
    framing_headers = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    record = (
        header_block("WARC/1.1", {**headers, **framing_headers}) + block + _BLANK_LINE
    )
    return zlib.compress(record, wbits=_GZIP)


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Decompress gzip members sequentially, keeping one record in memory at a time.

    A corrupt member yields a record with ``problem`` set, and reading resumes at the next member.
    """
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        start, content, size = offset, bytearray(), 0
        decompressor = zlib.decompressobj(_GZIP)
        try:
            while not decompressor.eof:
                if not (pending := pending or stream.read(_READ_BYTES)):
                    raise zlib.error("the file ends inside it")
                decompressed = decompressor.decompress(pending)
                if (size := size + len(decompressed)) <= max_record_bytes:
                    content += decompressed
                offset += len(pending) - len(decompressor.unused_data)
                pending = decompressor.unused_data
        except zlib.error as error:
            yield Record(start, problem=f"broken gzip member: {error}")
            offset, pending = _seek_member(stream, start + 1), b""
        else:
            within_limit = size <= max_record_bytes
            yield (
                _parse_record(start, bytes(content))
                if within_limit
                else Record(start, problem="too large")
            )


def _seek_member(stream: BinaryIO, offset: int) -> int:
    """Seek to the next candidate gzip header, or to EOF, and return that offset."""
    while True:
        stream.seek(offset)
        chunk = stream.read(_READ_BYTES)
        magic_index = chunk.find(_GZIP_MAGIC)
        if magic_index >= 0 or len(chunk) < _READ_BYTES:
            offset += magic_index if magic_index >= 0 else len(chunk)
            stream.seek(offset)
            return offset
        offset += len(chunk) - len(_GZIP_MAGIC)


def _parse_record(offset: int, content: bytes) -> Record:
    header_bytes, separator, body = content.partition(_BLANK_LINE)
    if not header_bytes.startswith(b"WARC/") or not separator:
        return Record(offset, problem="not a WARC record")
    record = Record(offset, _parse_headers(header_bytes))
    length_header = record.headers.get("content-length", "")
    length = (
        int(length_header)
        if length_header.isdecimal() and len(length_header) < 20
        else len(body)
    )
    block = record.payload = body[:length]
    if record.headers.get("content-type", "").startswith("application/http"):
        http_header_bytes, _, record.payload = block.partition(_BLANK_LINE)
        record.http_headers = _parse_headers(http_header_bytes)

    is_revisit = record.headers.get("warc-type") == "revisit"
    if body[length:] != _BLANK_LINE:
        record.problem = "wrong content length"
    elif not _digest_matches(record.headers.get("warc-block-digest"), block):
        record.problem = "wrong block digest"
    elif not is_revisit and not _digest_matches(
        record.headers.get("warc-payload-digest"), record.payload
    ):
        record.problem = "wrong payload digest"
    return record


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _digest_matches(digest_header: str | None, content: bytes) -> bool:
    """Verify a hex or Base32 digest. A missing digest is treated as valid."""
    if digest_header is None:
        return True
    algorithm, _, expected = digest_header.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return expected.rstrip("=") in (digest.hex(), base32_digest)
