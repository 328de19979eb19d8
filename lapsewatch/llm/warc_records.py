"""Encode and decode WARC 1.1 response and revisit records, one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
from dataclasses import dataclass
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters allowed unescaped in a URI, in addition to letters and digits.
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A page's WARC record. Revisit records omit the payload but keep its size and digest."""

    page_id: int
    url: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None

    @property
    def record_type(self) -> str:
        """'response', or 'revisit' if another page's record holds the payload."""
        return "response" if self.refers_to is None else "revisit"


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the format used by web archives."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def _format_record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _parse_page_id(record_id: str) -> int:
    return int(record_id.removeprefix("<urn:page:").removesuffix(">"))


def _encode_header(first_line: str, fields: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def encode_record(record: Record, date: str) -> bytes:
    """Serialize a record as a gzip member that can be appended to a ``.warc.gz`` file."""
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _encode_header("HTTP/1.1 200 OK", http_fields) + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _format_record_id(record.page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(record.url, safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
    }
    if record.refers_to is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(record.refers_to),
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _encode_header("WARC/1.1", fields) + block + _BLANK_LINE,
        compresslevel=4,
        mtime=0,
    )


def decode_record(member: bytes) -> Record:
    """Parse the output of ``encode_record``. Raises ``ValueError`` on a size or digest mismatch."""
    fields, body = _split_header(gzip.decompress(member))
    http_fields, payload = _split_header(body[: int(fields["Content-Length"])])
    size = int(http_fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page_metadata = (
        _parse_page_id(fields["WARC-Record-ID"]),
        fields["WARC-Target-URI"],
        size,
        digest,
    )
    if fields["WARC-Type"] == "revisit":
        return Record(*page_metadata, _parse_page_id(fields["WARC-Refers-To"]), None)
    if (len(payload), sha1_base32(payload)) != (size, digest):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return Record(*page_metadata, None, payload)
