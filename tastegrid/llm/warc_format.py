"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses inside them."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
CHUNKED_ENCODING_PATTERN = re.compile(
    rb"\r\ntransfer-encoding:[^\r\n]*chunked", re.IGNORECASE
)
RESPONSE_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)


def frame_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + 2 * CRLF


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (lower-case keys) and block. Raise ``ValueError`` if malformed."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        header = b"".join(iter(lambda: stream.readline() or CRLF, CRLF)).decode(
            errors="replace"
        )
        unfolded = header.replace("\r\n ", " ").replace("\r\n\t", " ")
        lines = [line.partition(":") for line in unfolded.split("\r\n")[:-1]]
        fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
        block = stream.read(int(fields.get("content-length", "")))
        if stream.read(4) != 2 * CRLF:
            raise ValueError(
                f"Record {fields.get('warc-record-id')} does not end where it should"
            )
        yield fields, block


def split_bytes(data: bytes, size: int) -> list[bytes]:
    """Split data into consecutive chunks of ``size`` bytes; the last may be shorter."""
    return [data[offset : offset + size] for offset in range(0, len(data), size)]


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for the payload using chunked transfer encoding."""
    chunks = (*split_bytes(payload, chunk_bytes), b"")
    encoded_chunks = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"".join((RESPONSE_HEAD, *encoded_chunks))


def parse_http_payload(response: bytes) -> bytes | None:
    """Return the response body with any chunked encoding removed, or None if malformed."""
    header, separator, body = response.partition(2 * CRLF)
    if not CHUNKED_ENCODING_PATTERN.search(header):
        return body if separator else None
    chunks, offset = [], 0
    while chunk_header := CHUNK_HEADER_PATTERN.match(body, offset):
        start = chunk_header.end()
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        if body[start + size : start + size + 2] != CRLF:
            break
        chunks.append(body[start : start + size])
        offset = start + size + 2
    return None
