"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import gzip
import hashlib
import uuid
import zlib

_BLANK_LINE = b"\r\n\r\n"
_GZIP_SIGNATURE = b"\x1f\x8b"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_FIELDS = (
    "record_id string, record_type string, page_id bigint, url string, captured_at string,"
    " refers_to_record string, http_headers string, payload binary"
)


def compute_payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in the Base32 format used by WARC headers and indexes."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page: dict, digest: str, captured_at: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if it has an ``original``."""
    payload = page["payload"]
    original = page["original"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n%s"
        % (len(payload), b"" if original else payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, captured_at),
        "WARC-Date": captured_at,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, captured_at),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": captured_at,
        }
    lines = (
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join(
        (b"WARC/1.1", "".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE)
    )


def parse_record(data: bytes) -> dict:
    """Parse a plain or gzipped record into ``RECORD_FIELDS``. Raise ValueError if it is corrupt.

    The payload is the HTTP body as stored, or the entire content block for a non-HTTP record.
    It is None for revisit records.
    """
    try:
        record = gzip.decompress(data) if data.startswith(_GZIP_SIGNATURE) else data
    except (OSError, EOFError, zlib.error) as error:
        raise ValueError(f"The record cannot be unpacked: {error}") from error
    raw_headers, _, body = record.partition(_BLANK_LINE)
    version, *lines = raw_headers.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = _parse_id(headers.get("content-length"))
    if (
        not version.startswith("WARC/")
        or length is None
        or not 0 <= length <= len(body)
    ):
        raise ValueError("The bytes are not a whole WARC record.")

    http_headers, payload = None, body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = payload.partition(_BLANK_LINE)
        http_headers = raw_http_headers.decode("latin-1")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": _parse_id(headers.get("warc-page-id")),
        "url": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "refers_to_record": headers.get("warc-refers-to"),
        "http_headers": http_headers,
        "payload": None if headers.get("warc-type") == "revisit" else payload,
    }


def _record_id(page: dict, digest: str, captured_at: str) -> str:
    """Derive a deterministic ID so that a revisit can reference a record in another archive."""
    name = f"{page['url']} {page['page_id']} {captured_at} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _parse_id(text: str | None) -> int | None:
    is_number = (
        text is not None and len(text) <= 20 and text.removeprefix("-").isdecimal()
    )
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None
