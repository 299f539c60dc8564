"""Serialize web pages as WARC 1.1 records and parse them back.

A record's block is an HTTP response. A revisit record contains only the headers and refers to
the response record with the same payload. Two extension fields store the page ids.
"""

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)

# The standard WARC profile for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Punctuation that is valid in a URI and is not percent-encoded.
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_NO_URL = "urn:x-page:no-url"
_BLANK_LINE = b"\r\n\r\n"


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    response_id: int | None,
    date: str,
) -> tuple[str, bytes]:
    """Return a page's record id and bytes, as a revisit if ``response_id`` is another page's id."""
    digest = payload_digest(payload)
    is_revisit = response_id is not None and response_id != page_id
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_PUNCTUATION) if url else _NO_URL,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(response_id, digest)
        fields["Refers-To-Page-ID"] = response_id
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return (
        fields["WARC-Record-ID"],
        _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE,
    )


def parse_records(data: bytes, offset: int = 0) -> Iterator[dict]:
    """Yield ``RECORD_SCHEMA`` rows from ``offset`` on. Raise ValueError on a corrupt record."""
    while offset < len(data):
        if not data.startswith(b"WARC/", offset):
            raise ValueError(f"no WARC record starts at offset {offset}")
        fields, block_start = _parse_header(data, offset)
        http_headers, body_start = _parse_header(data, block_start)
        end = block_start + int(fields["Content-Length"])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = data[body_start:end] if fields["WARC-Type"] == "response" else None
        is_payload_valid = payload is None or payload_digest(payload) == digest
        if not is_payload_valid or not data.startswith(_BLANK_LINE, end):
            raise ValueError(f"the WARC record {fields['WARC-Record-ID']} is damaged")
        url = fields["WARC-Target-URI"]
        page_id = fields.get("Page-ID")
        refers_to = fields.get("Refers-To-Page-ID")
        yield {
            "record_id": fields["WARC-Record-ID"],
            "record_type": fields["WARC-Type"],
            "page_id": page_id and int(page_id),
            "url": None if url == _NO_URL else url,
            "captured_at": fields["WARC-Date"],
            "payload_bytes": int(http_headers["Content-Length"]),
            "payload_digest": digest,
            "refers_to_record": fields.get("WARC-Refers-To"),
            "refers_to": refers_to and int(refers_to),
            "payload": payload,
        }
        offset = end + len(_BLANK_LINE)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'urn:x-page:{page_id}:{digest}').urn}>"


def _serialize_header(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes, offset: int) -> tuple[dict[str, str], int]:
    end = data.index(_BLANK_LINE, offset)
    lines = data[offset:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)
