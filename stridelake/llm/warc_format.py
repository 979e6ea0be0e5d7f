"""Serialize and parse WARC 1.1 records and the frames of a ``.warc.zst`` file.

A file starts with a skippable frame containing a Zstandard dictionary. Each record is then stored in its own frame
to allow random access by offset. The dictionary recovers the compression ratio lost by compressing records separately.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import zstandard

# The first magic number in the skippable frame range, and the one used for the dictionary frame.
_SKIPPABLE_FRAME = 0x184D2A50
_DICTIONARY_FRAME = 0x184D2A5D
_SKIPPABLE_HEADER_BYTES = 8
_REPEATED_BYTE_BLOCK = 1
# Header for an extension frame with one byte of content. Readers skip these frames.
PADDING_FRAME_HEADER = struct.pack("<II", _SKIPPABLE_FRAME, 1)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed record: the byte range of its frames, header fields keyed by lowercase name, and its content block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def payload_digest(fields: dict[str, str], payload: bytes) -> str:
    """Return the payload's Base32 SHA-1. Revisits have no payload, so their header digest is returned unverified."""
    if fields.get("warc-type") == "revisit":
        return fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_info_record(first_page_id: int, date: str) -> bytes:
    id_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id("archive", first_page_id, date),
    }
    fields = id_fields | {"WARC-Date": date, "Content-Type": "application/warc-fields"}
    return _build_record(
        fields, b"software: stridelake\r\nformat: WARC File Format 1.1\r\n"
    )


def build_response_record(
    page_id: int, url: bytes | None, date: str, payload: bytes
) -> bytes:
    fields = _capture_fields(
        "response", page_id, url, date, hashlib.sha1(payload).digest()
    )
    return _build_record(fields, _HTTP_HEADER_TEMPLATE % len(payload), payload)


def build_revisit_record(
    page_id: int,
    url: bytes | None,
    date: str,
    sha1: bytes,
    size: int,
    original_id: int,
    original_url: bytes | None,
) -> bytes:
    """Build a revisit record for a payload of the given digest and size that is stored only in the original."""
    reference = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(sha1.hex(), original_id, date),
        "WARC-Refers-To-Target-URI": _target_uri(original_url),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return _build_record(
        _capture_fields("revisit", page_id, url, date, sha1) | reference,
        _HTTP_HEADER_TEMPLATE % size,
    )


def _capture_fields(
    record_type: str, page_id: int, url: bytes | None, date: str, sha1: bytes
) -> dict[str, str]:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(sha1.hex(), page_id, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Page-ID": str(page_id),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }


def _record_id(content_key: str, page_id: int, date: str) -> str:
    """Return a deterministic id that is stable across task retries and that revisits can derive without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{content_key} {page_id} {date}').urn}>"


def _target_uri(url: bytes | None) -> str:
    # Percent-encode the URL to prevent header injection.
    return quote(url, safe=punctuation) if url else "about:blank"


def _build_record(fields: dict[str, str], *block_parts: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{lines}Content-Length: {sum(map(len, block_parts))}"
    return b"".join([header.encode(), _BLANK_LINE, *block_parts, _BLANK_LINE])


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack("<II", _DICTIONARY_FRAME, len(compressed)) + compressed


def read_records(archive: memoryview) -> Iterator[Record]:
    """Yield the records in an archive. The dictionary is optional, and a record may span multiple frames."""
    decompressor = zstandard.ZstdDecompressor()
    buffer = b""
    start = 0
    for offset, magic, frame in _iter_frames(archive):
        if magic == _DICTIONARY_FRAME:
            dictionary = bytes(frame[_SKIPPABLE_HEADER_BYTES:])
            if dictionary.startswith(zstandard.FRAME_HEADER):
                dictionary = (
                    zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
                )
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
        elif magic == zstandard.MAGIC_NUMBER:
            start = start if buffer else offset
            buffer += decompressor.decompressobj().decompress(frame)
            if parsed := _parse_record(buffer):
                yield Record(start, offset + len(frame) - start, *parsed)
                buffer = b""
    if buffer:
        raise ValueError(f"The record at byte {start} is cut short.")


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes] | None:
    """Return the header fields and content block, or None if the record is incomplete."""
    if (header_size := record.find(_BLANK_LINE)) < 0:
        return None
    version, *lines = record[:header_size].decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or "content-length" not in fields:
        raise ValueError("A frame holds no WARC record.")
    start = header_size + len(_BLANK_LINE)
    end = start + int(fields["content-length"])
    if len(record) < end + len(_BLANK_LINE):
        return None
    if record[end:] != _BLANK_LINE:
        raise ValueError("A record does not end with its frame.")
    return fields, record[start:end]


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, int, memoryview]]:
    """Yield the offset, magic number and bytes of each frame, using only headers to find frame boundaries."""
    start = 0
    while start < len(archive):
        magic = int.from_bytes(archive[start : start + 4], "little")
        if magic >> 4 == _SKIPPABLE_FRAME >> 4:
            end = (
                start
                + _SKIPPABLE_HEADER_BYTES
                + int.from_bytes(archive[start + 4 : start + 8], "little")
            )
        else:
            end = start + _frame_size(archive[start:])
        if end > len(archive):
            raise ValueError(f"The frame at byte {start} is cut short.")
        yield start, magic, archive[start:end]
        start = end


def _frame_size(data: memoryview) -> int:
    checksum_size = 4 * zstandard.get_frame_parameters(data).has_checksum
    size = zstandard.frame_header_size(data)
    is_last = False
    while not is_last and size <= len(data):
        header = int.from_bytes(data[size : size + 3], "little")
        is_last = header & 1
        block_type = header >> 1 & 3
        block_size = header >> 3
        size += 3 + (1 if block_type == _REPEATED_BYTE_BLOCK else block_size)
    return size + checksum_size
