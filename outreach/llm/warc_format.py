"""Serialize and parse individual WARC/1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote

# Maps record fields to WARC headers. Page-ID is an extension, which the standard allows.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_CHARS_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"


def format_record(record: Mapping) -> bytes:
    """Serialize a response or revisit record, recomputing its length and block digest."""
    block = (record["http_headers"] or b"") + (record["payload"] or b"")
    headers = {
        header: _UNSAFE_CHARS_PATTERN.sub(
            lambda match: quote(match[0]), str(record[field])
        )
        for field, header in _HEADERS.items()
        if record[field] is not None
    }
    if record["record_type"] == "revisit":
        headers["WARC-Profile"] = _REVISIT_PROFILE
    if record["payload_digest"]:
        headers["WARC-Payload-Digest"] = _format_digest(
            bytes.fromhex(record["payload_digest"])
        )
    headers["WARC-Block-Digest"] = _format_digest(hashlib.sha1(block).digest())
    if record["http_headers"]:
        headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = len(block)
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_records(archive: bytes | Iterable[bytes]) -> Iterator[dict]:
    """Yield the response and revisit records of a plain or gzipped archive.

    Accepts bytes or an iterable of byte chunks. Raises ValueError for malformed records.
    """
    stream = io.BufferedReader(
        _ChunkedReader([archive] if isinstance(archive, bytes) else archive)
    )
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        headers = _read_headers(stream)
        length = int(headers.get("content-length", -1))
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("A WARC record is cut short")
        if headers.get("warc-type") in ("response", "revisit"):
            yield _build_record(headers, block)


class _ChunkedReader(io.RawIOBase):
    """A file-like reader over byte chunks that holds only the current chunk in memory."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        remaining = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _read_headers(stream) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            headers[name] = f"{headers.get(name, '')} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers


def _build_record(headers: Mapping[str, str], block: bytes) -> dict:
    record = {field: headers.get(header.lower()) for field, header in _HEADERS.items()}
    record["page_id"] = int(record["page_id"]) if record["page_id"] else None
    body_offset = 0
    if block.startswith(b"HTTP/"):
        separator = _END_OF_HEADERS.search(block)
        body_offset = separator.end() if separator else len(block)
    record["http_headers"] = block[:body_offset]
    if record["record_type"] == "response":
        record["payload"] = block[body_offset:]
        record["payload_digest"] = hashlib.sha1(record["payload"]).hexdigest()
    else:
        record["payload_digest"] = _parse_digest(headers.get("warc-payload-digest", ""))
    return record


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _parse_digest(header_value: str) -> str | None:
    """Convert a base32 or hex SHA-1 digest to lowercase hex. Return None for other algorithms."""
    algorithm, _, value = header_value.lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()
