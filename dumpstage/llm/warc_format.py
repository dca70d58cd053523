"""WARC record serialization (ISO 28500), and a scanner that recovers from corrupt data.

A file is a sequence of gzip members or uncompressed records. When one fails validation, the scanner
resynchronizes at the next gzip signature or version line that starts a valid record, and reports
the skipped bytes as a gap. Only one record is held in memory at a time.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START = re.compile(b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES))))
_HEADER_FIELD = re.compile(r"([!-9;-~]+):[ \t]*(.*?)[ \t]*\r\n")
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_PARTIAL_RECORD_HEADERS = {"warc-truncated", "warc-segment-number"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 14
_MAX_READ_BYTES = 1 << 20


class Record(NamedTuple):
    """A parsed record with lowercase header names and its byte range in the file."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A skipped byte range and the reason for the first validation failure in it."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message is the gap reason."""


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest to the given headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join((_VERSION_LINES[-1], lines.encode(), b"\r\n", block, _BLANK_LINE))


def extract_payload(record: Record) -> bytes:
    """Return the HTTP body if the record's block is an HTTP message, otherwise the whole block."""
    return _split_http_message(record.headers, record.block)[1]


def _split_http_message(
    headers: Mapping[str, str], block: bytes
) -> tuple[bytes, bytes]:
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
        return http_headers, payload
    return b"", block


def _digest_differs(digest_header: str, data: bytes) -> bool:
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, data).digest()
    actual_base32 = base64.b32encode(actual).decode().lower().rstrip("=")
    return expected.rstrip("=") not in (actual_base32, actual.hex())


def _fails_digest(headers: Mapping[str, str], block: bytes) -> bool:
    """Check for a block digest mismatch, falling back to the payload digest for complete payloads."""
    if "warc-block-digest" in headers:
        return _digest_differs(headers["warc-block-digest"], block)
    if (
        headers["warc-type"] not in ("response", "resource")
        or _PARTIAL_RECORD_HEADERS & headers.keys()
    ):
        return False
    http_headers, payload = _split_http_message(headers, block)
    # Crawlers disagree on whether the digest covers the framing of a chunked body.
    has_transfer_encoding = b"\r\ntransfer-encoding:" in http_headers.lower()
    return not has_transfer_encoding and _digest_differs(
        headers.get("warc-payload-digest", ""), payload
    )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise _CorruptRecordError("no_version_line")
    headers, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if match := _HEADER_FIELD.fullmatch(line):
            name = match[1].lower()
            # A record truncated within its headers runs into the next record's headers.
            if name in headers and name in _REQUIRED_HEADERS:
                raise _CorruptRecordError("bad_header")
            headers[name] = match[2]
        elif name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip()
        else:
            raise _CorruptRecordError(
                "bad_header" if line.endswith("\n") else "truncated"
            )
    if _REQUIRED_HEADERS - headers.keys() or not re.fullmatch(
        "[0-9]{1,18}", headers["content-length"]
    ):
        raise _CorruptRecordError("bad_header")
    return headers


def _read_record_terminator(stream: BinaryIO) -> None:
    if (terminator := stream.read(len(_BLANK_LINE))) != _BLANK_LINE:
        raise _CorruptRecordError(
            "bad_length" if len(terminator) == len(_BLANK_LINE) else "truncated"
        )


def _read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    headers = _read_headers(stream)
    chunks = []
    remaining = int(headers["content-length"])
    # A corrupt Content-Length can be huge. A gzip member bounds the read, but in an uncompressed
    # file it would consume all later records, so check for the terminator first.
    if remaining > _MAX_READ_BYTES and stream.seekable():
        block_start = stream.tell()
        stream.seek(min(block_start + remaining, stream.seek(0, io.SEEK_END)))
        _read_record_terminator(stream)
        stream.seek(block_start)
    while remaining and (chunk := stream.read(min(remaining, _MAX_READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    _read_record_terminator(stream)
    block = b"".join(chunks)
    if _fails_digest(headers, block):
        raise _CorruptRecordError("bad_digest")
    return headers, block


class _GzipMemberReader(io.RawIOBase):
    """Decompress the gzip member at the current file offset. Reading to the end verifies its CRC."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_CHUNK_BYTES)
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error:
                raise _CorruptRecordError("bad_gzip") from None
            if not compressed and not data:
                raise _CorruptRecordError("truncated")
        buffer[: len(data)] = data
        return len(data)

    def consumed(self) -> int:
        """Return the file offset up to which input has been decompressed."""
        unread = self._inflater.unused_data or self._inflater.unconsumed_tail
        return self._file.tell() - len(unread)


def _read_records_at(file: BinaryIO, start: int) -> Iterator[Record]:
    """Yield the uncompressed record at ``start``, or all records of the gzip member there."""
    file.seek(start)
    is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(start)
    if not is_gzip:
        parts = _read_record(file)
        yield Record(start, file.tell(), *parts)
        return
    member = _GzipMemberReader(file)
    stream = io.BufferedReader(member, _CHUNK_BYTES)
    has_more = True
    while has_more:
        parts = _read_record(stream)
        # Peeking triggers the CRC check, so a member's last record is only yielded if it passes.
        has_more = bool(stream.peek(1))
        yield Record(start, member.consumed(), *parts)


def _find_next_start(file: BinaryIO, start: int, stop: int) -> int:
    for offset in range(start, stop, _CHUNK_BYTES):
        file.seek(offset)
        match = _RECORD_START.search(file.read(_CHUNK_BYTES + len(_VERSION_LINES[0])))
        if match and match.start() < _CHUNK_BYTES:
            return offset + match.start()
    return stop


def scan_records(
    file: BinaryIO, start: int = 0, stop: int | None = None
) -> Iterator[Record | Gap]:
    """Yield every valid record in a seekable file, and a gap for each invalid byte range.

    The scan runs from ``start`` up to the first valid record that starts at or after ``stop``.
    """
    size = file.seek(0, io.SEEK_END)
    offset = start
    last_valid_end = start
    reason = None
    while offset < size:
        try:
            for record in _read_records_at(file, offset):
                if reason:
                    yield Gap(min(last_valid_end, offset), offset, reason)
                if stop is not None and offset >= stop:
                    return
                yield record
                last_valid_end, reason = record.end, None
            offset = last_valid_end
        except _CorruptRecordError as error:
            reason = reason or str(error)
            offset = _find_next_start(file, offset + 1, size)
    if reason:
        yield Gap(last_valid_end, size, reason)


def first_record(file: BinaryIO, start: int, stop: int) -> int | None:
    """Return the offset of the first valid record in a range, if any. It may be embedded in another."""
    stop = min(stop, file.seek(0, io.SEEK_END))
    while (start := _find_next_start(file, start, stop)) < stop:
        try:
            return next(_read_records_at(file, start)).start
        except _CorruptRecordError:
            start += 1
    return None


def end_of_salvage(file: BinaryIO, start: int, stop: int) -> int:
    """Scan a split and return the offset at which the next split must start."""
    end = start
    for entry in scan_records(file, start, stop):
        end = entry.end
    return end
