"""Encode and decode WARC 1.1 records (ISO 28500). Each is a separate gzip member, allowing random access by offset."""

import base64
import gzip
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3


class Capture(NamedTuple):
    """The identifier of a page in an archive."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A decoded record. Size and digest describe the full payload, even for revisit records, which omit it."""

    page_id: int | None
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None
    payload: bytes | None


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def encode_record(
    page: Capture, payload: bytes, digest: str, date: str, original: Capture | None
) -> bytes:
    """Encode a response record, or a revisit record if the payload is stored with `original`."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _encode_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def decode_record(gzip_member: bytes) -> Record:
    """Decode one record. Raises if the data is corrupt or a response's payload doesn't match its declared digest."""
    warc_headers, body = _parse_headers(gzip.decompress(gzip_member))
    http_headers, payload = _parse_headers(body[: int(warc_headers["content-length"])])
    digest = warc_headers["warc-payload-digest"].removeprefix("sha1:")
    page_id, refers_to = (
        int(warc_headers[name]) if name in warc_headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    if warc_headers["warc-type"] == "revisit":
        return Record(
            page_id,
            int(http_headers["content-length"]),
            digest,
            "revisit",
            refers_to,
            None,
        )
    if sha1_base32(payload) != digest:
        raise ValueError(
            f"The payload of {warc_headers['warc-record-id']} doesn't match its digest"
        )
    return Record(page_id, len(payload), digest, "response", None, payload)


def _encode_headers(first_line: str, headers: dict[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(content: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = content.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in header_bytes.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _encode_target_uri(page: Capture) -> str:
    """Percent-encode the URL so that it is safe to use as a header value."""
    return quote(page.url or "about:blank", safe=string.punctuation)


def _record_id(page: Capture, digest: str, date: str) -> str:
    """Build a deterministic record ID, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_encode_target_uri(page)} {page.page_id} {digest} {date}').urn}>"
