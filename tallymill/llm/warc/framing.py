"""Serialize and parse WARC records and the HTTP responses they contain."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from functools import partial
from typing import BinaryIO

RESPONSE = "response"
REVISIT = "revisit"
CONTINUATION = "continuation"
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
# Responses with these status codes have no body, regardless of the Transfer-Encoding header.
_NO_BODY_STATUS = re.compile(rb"HTTP/\S+ (?:204|304)\b")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_READ_BYTES = 16 << 20
# Long enough for any version line. The read is capped because a non-WARC file may contain no newline.
_VERSION_BYTES = 64


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize header fields and a content block as a WARC record. Fields set to None are omitted."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (names lowercased) and content block. Raise `ValueError` on corrupt input."""
    for version in filter(
        bytes.strip, iter(partial(stream.readline, _VERSION_BYTES), b"")
    ):
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with a WARC version")
        fields: dict[str, str] = {}
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and fields:
                line = ":".join(fields.popitem()) + line
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip(" \t")
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no length")
        yield fields, b"".join(_read_exactly(stream, int(fields["content-length"])))


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Wrap a payload in an HTTP response with chunked transfer encoding."""
    return HTTP_HEADERS + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in [*cut(payload, chunk_bytes), b""]
    )


def http_body(message: bytes) -> bytes:
    """Return the raw body of an HTTP message, with any transfer encoding intact."""
    return message[_find_header_end(message).end() :]


def http_payload(message: bytes) -> bytes:
    """Return the HTTP body with any chunked transfer encoding decoded. Raise `ValueError` on malformed input."""
    header_end = _find_header_end(message)
    if _NO_BODY_STATUS.match(message) or not _CHUNKED.search(
        message, 0, header_end.start()
    ):
        return message[header_end.end() :]
    chunks, offset = [], header_end.end()
    while size_line := _CHUNK_SIZE.match(message, offset):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if message[end : end + 2] != b"\r\n":
            break
        chunks.append(message[size_line.end() : end])
        offset = end + 2
    raise ValueError("the chunked framing is broken")


def labelled_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in WARC header format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def cut(data: bytes, size: int) -> list[bytes]:
    """Split data into chunks of `size` bytes. The last chunk may be shorter."""
    return [data[offset : offset + size] for offset in range(0, len(data), size)]


def _find_header_end(message: bytes) -> re.Match:
    if not (blank_line := _HEADER_END.search(message)):
        raise ValueError("the HTTP head does not end")
    return blank_line


def _read_exactly(stream: BinaryIO, size: int) -> Iterator[bytes]:
    """Read `size` bytes in bounded chunks, so a corrupt length cannot trigger an oversized allocation."""
    while size:
        chunk = stream.read(min(size, _READ_BYTES))
        if not chunk:
            raise ValueError("a record is cut off")
        size -= len(chunk)
        yield chunk
