"""Encode and decode WARC 1.1 (ISO 28500) records, each stored as an independently readable gzip member."""

import base64
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """The fields that identify a record: page id, URL and hex SHA-1 digest of the payload."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def record_id(self) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.digest} {self.url}').urn}>"

    @property
    def target(self) -> str:
        """The URL as a header value: never empty, with line breaks and other unsafe characters percent-encoded."""
        return quote(self.url or "about:blank", safe=string.punctuation)


class Record(NamedTuple):
    """A parsed record. A revisit has an empty payload and references the record that stores it."""

    record_type: str
    record_id: str
    refers_to_record: str | None
    payload: bytes


def encode_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None, level: int
) -> bytes:
    """Encode a response record with the payload or, if ``original`` is given, a revisit record that references it."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(capture.digest)).decode()}",
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
        }
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_section = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return zlib.compress(
        b"".join([header_section.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        level,
        _GZIP_WBITS,
    )


def decode_record(member: bytes | memoryview) -> Record:
    """Parse one gzip member; raise ``ValueError`` if it is corrupt or is not a complete WARC record."""
    try:
        header_section, _, body = zlib.decompress(member, _GZIP_WBITS).partition(
            _BLANK_LINE
        )
    except zlib.error as error:
        raise ValueError(f"damaged gzip member: {error}") from error
    version, *lines = header_section.decode().split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or length < 0 or body[length:] != _BLANK_LINE:
        raise ValueError("not a whole WARC record")
    payload = body[:length].partition(_BLANK_LINE)[2]
    return Record(
        headers["warc-type"],
        headers["warc-record-id"],
        headers.get("warc-refers-to"),
        payload,
    )
