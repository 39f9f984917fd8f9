"""Serialize and parse individual WARC 1.1 web page records, and format their CDXJ index lines."""

import base64
import gzip
import json
import re
import string
import uuid
from datetime import datetime
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_LEVEL = 3
BLANK_LINE = b"\r\n\r\n"

RECORD_SCHEMA = """
    record_type string, url string, page_id long, refers_to long, payload_digest string,
    payload_bytes long, headers map<string, string>, http_headers map<string, string>,
    payload binary"""


def encode_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so a URL is safe in a header."""
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def format_record(page: dict, captured_at: datetime) -> bytes:
    """Serialize a page as one gzip member: a response, or a revisit if `refers_to` is set."""
    digest = page["payload_digest"]
    original_id = page["refers_to"]
    http = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_header("HTTP/1.1 200 OK", http) + (page["payload"] or b"")
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_id, digest)
        fields["WARC-Refers-To-Page-ID"] = original_id
    return gzip.compress(
        _format_header("WARC/1.1", fields) + block + BLANK_LINE, GZIP_LEVEL, mtime=0
    )


def format_cdxj_line(
    page: dict, captured_at: datetime, filename: str, offset: int, length: int
) -> str:
    """Format a CDXJ line: SURT key (URL with reversed host), timestamp and record location."""
    url = encode_target_uri(page["url"])
    host, path = re.fullmatch(
        r"(?:\w+://)?(?:www\.)?([^/?#]*)/?([^#]*).*", url.lower()
    ).groups()
    fields = {
        "url": url,
        "mime": "text/html" if page["refers_to"] is None else "warc/revisit",
        "status": "200",
        "digest": f"sha1:{page['payload_digest']}",
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    surt_key = f"{','.join(reversed(host.split('.')))})/{path}"
    return f"{surt_key} {captured_at:%Y%m%d%H%M%S} {json.dumps(fields)}\n"


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields (with lowercase names) and the body, skipping the start line."""
    header, _, body = data.partition(BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


def _parse_integer(text: str | None) -> int | None:
    is_int64 = (
        text and re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None


def _hex_digest(labelled_digest: str | None) -> str | None:
    algorithm, _, value = (labelled_digest or "").lower().rpartition(":")
    is_base32 = algorithm == "sha1" and re.fullmatch("[a-z2-7]{32}", value)
    return base64.b32decode(value, casefold=True).hex() if is_base32 else value or None


def parse_record(raw_record: bytes) -> tuple:
    """Parse one WARC record, optionally gzipped, into a tuple matching `RECORD_SCHEMA`."""
    data = (
        gzip.decompress(raw_record) if raw_record.startswith(GZIP_MAGIC) else raw_record
    )
    fields, body = _split_header(data)
    length = _parse_integer(fields.get("content-length"))
    if not data.startswith(b"WARC/") or length is None or not 0 <= length <= len(body):
        raise ValueError("The index does not point to a complete WARC record")
    is_http = fields.get("content-type", "").startswith("application/http")
    http, payload = _split_header(body[:length]) if is_http else ({}, body[:length])
    is_revisit = fields.get("warc-type") == "revisit"
    return (
        fields.get("warc-type"),
        fields.get("warc-target-uri"),
        _parse_integer(fields.get("warc-page-id")),
        _parse_integer(fields.get("warc-refers-to-page-id")),
        _hex_digest(fields.get("warc-payload-digest")),
        _parse_integer(http.get("content-length")) if is_revisit else len(payload),
        fields,
        http,
        None if is_revisit else payload,
    )
