"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MISSING_URI = "about:invalid"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_GZIP_WINDOW = 31


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the gzipped warcinfo record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: touchline\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Mapping, original: Mapping | None, duplicate_index: int, date: str
) -> bytes:
    """Build a gzipped response record for `page`, or a revisit record if `original` is given.

    Both mappings need `key`, `page_id` and `url`, and `page` also needs `payload`.
    `duplicate_index` is the number of preceding pages with the same key.
    """
    payload = page["payload"]
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, f"{page['key']}/{duplicate_index}"),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": _digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _build_gzip_member(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD,
        "WARC-Refers-To": _record_id(date, f"{original['key']}/0"),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _build_gzip_member(headers | revisit_headers, http_headers)


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed stream, verifying their digests."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(headers["content-length"]))
        _verify_digest(headers, "warc-block-digest", block)
        if headers["warc-type"] in ("response", "revisit"):
            yield _page(headers, block)


def _page(headers: Mapping[str, str], block: bytes) -> dict:
    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    http_headers, _, payload = block.partition(b"\r\n\r\n")
    size = len(payload)
    if headers["warc-type"] == "response":
        _verify_digest(headers, "warc-payload-digest", payload)
    else:
        payload = None
        size = int(_fields(http_headers.split(b"\r\n")[1:])["content-length"])
    return {
        "page_id": get_int_header("page-id"),
        "url": (
            None
            if headers["warc-target-uri"] == _MISSING_URI
            else headers["warc-target-uri"]
        ),
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": get_int_header("refers-to-page-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": base64.b32decode(
            headers["warc-payload-digest"].split(":")[1]
        ).hex(),
        "payload": payload,
    }


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _verify_digest(headers: Mapping[str, str], field: str, content: bytes) -> None:
    if headers[field] != _digest(content):
        raise ValueError(
            f"record {headers['warc-record-id']} does not match its {field}"
        )


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])
    return zlib.compress(record, wbits=_GZIP_WINDOW)


def _digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _record_id(date: str, name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{name}').urn}>"


def _encode_target_uri(url: bytes | None) -> str:
    """Percent-encode bytes outside visible ASCII, which also keeps line breaks out of headers."""
    return _MISSING_URI if url is None else quote(url, safe=_VISIBLE_ASCII)
