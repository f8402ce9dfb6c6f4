"""Serialise and parse WARC 1.1 records and files in the IIPC Zstandard format.

A file may begin with a skippable frame containing a compression dictionary. Each record is compressed into its own
frame with that dictionary, which allows random access by offset while still exploiting redundancy across pages.
"""

import base64
import hashlib
import string
import struct
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote

import zstandard

# Defined by the specifications: the dictionary frame's magic number and the identical-payload revisit profile.
DICTIONARY_MAGIC = 0x184D2A5D
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FRAME_HEADER = struct.Struct("<II")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14


class Page(NamedTuple):
    """A page to archive. If ``original_id`` is set, it duplicates that page's payload and is written as a revisit."""

    page_id: int
    url: str | None
    payload: bytes
    original_id: int | None = None
    original_url: str | None = None


class Capture(NamedTuple):
    """A parsed response or revisit record. Revisits omit ``payload`` but include its size and SHA-1 hex digest."""

    page_id: int
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def page_record(page: Page, date: str) -> bytes:
    """Build the response or revisit record for a page."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(page.payload).digest()).decode()
    is_revisit = page.original_id is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page.page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page.page_id, page.url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page.page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": _record_id(page.original_id, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(
                page.original_id, page.original_url
            ),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page.original_id,
        }
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(page.payload),
        },
    )
    return _build_record(
        fields,
        "application/http; msgtype=response",
        http_header if is_revisit else http_header + page.payload,
    )


def info_record(file_name: str, date: str) -> bytes:
    """Build the leading ``warcinfo`` record that describes a file."""
    fields = {
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
    }
    block = b"software: propstar\r\nformat: WARC File Format 1.1\r\n"
    return _build_record(
        {"WARC-Type": "warcinfo"} | fields, "application/warc-fields", block
    )


def parse_capture(record: bytes) -> Capture | None:
    """Parse a response or revisit record, or return None for other types. Raise ValueError on a digest mismatch."""
    fields, body = _parse_message(record)
    if fields["WARC-Type"] not in ("response", "revisit"):
        return None
    http_fields, payload = _parse_message(body[: int(fields["Content-Length"])])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} doesn't match its digest."
        )
    return Capture(
        int(fields["Page-ID"]),
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        None if is_response else int(fields["Refers-To-Page-ID"]),
        int(http_fields["Content-Length"]),
        digest.hex(),
        payload if is_response else None,
    )


def train_dictionary(records: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a dictionary capped at ``max_bytes`` and 10% of the input size. Return empty bytes for too few records."""
    try:
        return zstandard.train_dictionary(
            min(max_bytes, sum(map(len, records)) // 10), list(records), k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def make_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, checksum and dictionary id, as the format requires."""
    return zstandard.ZstdCompressor(
        level, _load_dictionary(dictionary), write_checksum=True
    )


def dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable dictionary frame that starts a file, or return empty bytes if there is no dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        _FRAME_HEADER.pack(DICTIONARY_MAGIC, len(compressed)) + compressed
        if dictionary
        else b""
    )


def read_records(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed bytes of each record in a file. Raise ValueError on a truncated record."""
    offset = 0
    dictionary = b""
    view = memoryview(content)
    magic, size = _FRAME_HEADER.unpack_from(content)
    if magic == DICTIONARY_MAGIC:
        offset = _FRAME_HEADER.size + size
        dictionary = content[_FRAME_HEADER.size : offset]
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = zstandard.decompress(dictionary)

    decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
    while offset < len(content):
        frame = decompressor.decompressobj()
        parts = []
        end = offset
        while not frame.eof:
            if not (chunk := view[end : end + _READ_BYTES]):
                raise ValueError(f"The record at byte {offset} is cut off.")
            parts.append(frame.decompress(chunk))
            end += len(chunk)
        yield offset, b"".join(parts)
        offset = end - len(frame.unused_data)


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(page_id: int, url: str | None) -> str:
    """Percent-encode all but printable ASCII so the URL is safe in a header. Fall back to a URN if it is missing."""
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _build_record(fields: dict[str, object], content_type: str, block: bytes) -> bytes:
    header = _format_header(
        "WARC/1.1",
        fields | {"Content-Type": content_type, "Content-Length": len(block)},
    )
    return header + block + _BLANK_LINE
