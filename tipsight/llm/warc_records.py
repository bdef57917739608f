"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO, NamedTuple
from urllib.parse import quote

from tipsight.errors import InputError

_VERSION = b"WARC/1.1"
_HEADER_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_TARGET_URI = "about:blank"


class Page(NamedTuple):
    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The target URI, percent-encoded to prevent header injection."""
        return quote(self.url or _DEFAULT_TARGET_URI, safe=string.punctuation)


def build_info_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, b"software: tipsight\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Page, payload: bytes, date: str, occurrence: int, original: Page | None
) -> bytes:
    """Build a response record, or a revisit record if `original` is given.

    `occurrence` is the number of identical rows already written, which keeps record IDs unique.
    """
    digest = sha1_base32(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(*page, digest, date, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page.page_id,
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers(b"HTTP/1.1 200 OK", http_headers)
    if not original:
        return _build_record(headers, block + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(*original, digest, date, 0),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _build_record(headers | revisit_headers, block)


def read_pages(archive: BinaryIO) -> Iterator[dict[str, Any]]:
    """Stream response and revisit records from a compressed archive, verifying their digests."""
    for headers, block in _iter_records(gzip.GzipFile(fileobj=archive, mode="rb")):
        record_type = headers["warc-type"]
        if record_type not in ("response", "revisit"):
            continue
        http_headers, _, payload = block.partition(_HEADER_TERMINATOR)
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        if record_type == "response" and sha1_base32(payload) != digest:
            raise InputError(f"The payload of {headers['warc-record-id']} is damaged")
        page_id = headers.get("page-id")
        refers_to = headers.get("refers-to-page-id")
        yield {
            "page_id": page_id and int(page_id),
            "url": headers["warc-target-uri"],
            "record_id": headers["warc-record-id"],
            "record_type": record_type,
            "payload_bytes": int(
                _fields(http_headers.split(b"\r\n")[1:])["content-length"]
            ),
            "payload_digest": digest,
            "refers_to": refers_to and int(refers_to),
            "refers_to_record": headers.get("warc-refers-to"),
            "payload": payload if record_type == "response" else None,
        }


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _make_record_id(*key_parts: Any) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _format_headers(start_line: bytes, fields: Mapping[str, Any]) -> bytes:
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    return b"\r\n".join([start_line, *lines]) + _HEADER_TERMINATOR


def _build_record(headers: dict[str, Any], block: bytes) -> bytes:
    block_headers = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    record = (
        _format_headers(_VERSION, headers | block_headers) + block + _HEADER_TERMINATOR
    )
    return gzip.compress(record, compresslevel=6, mtime=0)


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise InputError(f"A record starts with {version[:40]!r}")
        headers = _fields(list(iter(lambda: stream.readline().rstrip(b"\r\n"), b"")))
        block = stream.read(int(headers["content-length"]))
        digest_matches = headers["warc-block-digest"] == f"sha1:{sha1_base32(block)}"
        if (
            not digest_matches
            or stream.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR
        ):
            raise InputError(f"The record {headers['warc-record-id']} is damaged")
        yield headers, block
