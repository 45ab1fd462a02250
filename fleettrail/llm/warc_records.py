"""Build and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member, allowing random access."""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Mapping

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URI = "about:invalid"

_END_OF_HEADER = b"\r\n\r\n"
_GZIP_LEVEL = 3


def record_id(archive_path: str, record_key: object) -> str:
    """Derive a deterministic ID from the archive path and record key, so any task can compute it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive_path}#{record_key}').urn}>"


def build_warcinfo_record(identifier: str, date: str, file_name: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": identifier,
        "WARC-Date": date,
        "WARC-Filename": file_name,
    }
    block = b"software: fleettrail\r\nformat: WARC File Format 1.1\r\n"
    return _record(fields | {"Content-Type": "application/warc-fields"}, block)


def build_capture_record(
    fields: Mapping[str, object], payload_bytes: int, sha1: str, payload: bytes | None
) -> bytes:
    """Build a response record, or a revisit if ``payload`` is None. Fields set to None are omitted."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}"
    type_fields = {"WARC-Type": "response"}
    if payload is None:
        type_fields = {"WARC-Type": "revisit", "WARC-Profile": IDENTICAL_PAYLOAD}
    content_fields = {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    return _record(
        {**type_fields, **fields, **content_fields},
        http_header.encode() + _END_OF_HEADER + (payload or b""),
    )


def parse_capture(gzip_member: bytes) -> tuple[dict[str, str], int, str, bytes | None]:
    """Parse a record into the arguments of :func:`build_capture_record`.

    Response payloads are validated against their length and digest.
    """
    header, _, body = gzip.decompress(gzip_member).partition(_END_OF_HEADER)
    fields = _fields(header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _END_OF_HEADER
    )
    payload_bytes = int(_fields(http_header)["Content-Length"])
    sha1 = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "revisit":
        return fields, payload_bytes, sha1, None
    if (len(payload), hashlib.sha1(payload).hexdigest()) != (payload_bytes, sha1):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return fields, payload_bytes, sha1, payload


def _record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return gzip.compress(
        header.encode() + _END_OF_HEADER + block + _END_OF_HEADER, _GZIP_LEVEL, mtime=0
    )


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
