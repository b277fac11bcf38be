"""Serialize and parse WARC 1.1 records (ISO 28500). All headers are derived deterministically from the content."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote, unquote

VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The standard requires a target URI on every capture, even when the row has no URL.
NO_TARGET = "about:blank"

# Extension fields, which the standard allows and other readers ignore.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
EXACT_URL = "Exact-URL"

# A gzip header with no timestamp, filename or operating system.
_GZIP_HEADER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff"
_BLANK_LINE = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def build_warcinfo_record(date: str, file_id: str) -> bytes:
    """Build the ``warcinfo`` record that starts a file. ``file_id`` makes its record id unique across files."""
    block = b"software: claimsift\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        "warcinfo",
        _record_id("info", file_id),
        date,
        {"Content-Type": "application/warc-fields"},
        block,
    )


def build_page_record(page: Mapping, occurrence: int) -> bytes:
    """Build a ``response`` with the payload, or a ``revisit`` with only HTTP headers if the page has an ``original``.

    ``occurrence`` is the number of identical preceding rows, which gives duplicate rows distinct record ids.
    """
    payload = page["payload"]
    original = page["original"]
    digest = _sha1_digest(payload)
    target_uri = _encode_target_uri(page["url"])
    fields = {
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
        PAGE_ID: page["page_id"],
        EXACT_URL: (
            quote(page["url"])
            if page["url"] is not None and _parse_target_uri(target_uri) != page["url"]
            else None
        ),
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    record_id = _capture_id(page, digest, occurrence)
    if original is None:
        return _serialize_record(
            "response", record_id, page["date"], fields, http_headers + payload
        )
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _capture_id(original, digest, 0),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
        REFERS_TO_PAGE_ID: original["page_id"],
    }
    return _serialize_record("revisit", record_id, page["date"], fields, http_headers)


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record as an independent gzip member, so readers can seek to any record."""
    return _GZIP_HEADER + zlib.compress(record, level, wbits=31)[len(_GZIP_HEADER) :]


def read_captures(stream: BinaryIO) -> Iterator[dict[str, object]]:
    """Yield the ``response`` and ``revisit`` records from an uncompressed stream. Raises on a corrupt record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot begin with {line[:40]!r}")
        header_lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        fields = {
            name: value.strip(" ")
            for name, _, value in (
                header.decode().partition(":") for header in header_lines
            )
        }
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or fields[
            "WARC-Block-Digest"
        ] != _sha1_digest(block):
            raise ValueError(f"the record {fields['WARC-Record-ID']} is damaged")
        if fields["WARC-Type"] in ("response", "revisit"):
            yield _parse_capture(fields, block)


def _parse_capture(fields: Mapping[str, str], block: bytes) -> dict[str, object]:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = fields["WARC-Type"] == "response"
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in (PAGE_ID, REFERS_TO_PAGE_ID)
    )
    return {
        "page_id": page_id,
        "url": (
            unquote(fields[EXACT_URL])
            if EXACT_URL in fields
            else _parse_target_uri(fields["WARC-Target-URI"])
        ),
        "date": fields["WARC-Date"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to": refers_to,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_bytes": (
            len(payload)
            if is_response
            else int(re.search(rb"Content-Length: (\d+)", http_headers)[1])
        ),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }


def _serialize_record(
    record_type: str,
    record_id: str,
    date: str,
    fields: Mapping[str, object],
    block: bytes,
) -> bytes:
    header = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
    }
    header |= {"WARC-Block-Digest": _sha1_digest(block), "Content-Length": len(block)}
    header_lines = "".join(
        [f"\r\n{name}: {value}" for name, value in header.items() if value is not None]
    )
    return b"".join([VERSION, header_lines.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _sha1_digest(block: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"


def _capture_id(page: Mapping, digest: str, occurrence: int) -> str:
    return _record_id(page["page_id"], page["url"], page["date"], digest, occurrence)


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in the URL to prevent header injection."""
    return (
        _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url) if url else NO_TARGET
    )


def _parse_target_uri(target_uri: str) -> str | None:
    return None if target_uri == NO_TARGET else target_uri
