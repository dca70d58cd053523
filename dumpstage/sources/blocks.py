"""Split a data file into blocks of records that Spark can parse independently.

Record boundaries are found in the raw bytes, so a lane (one input split of the file) does not have
to decode the data before its own range.
"""

from __future__ import annotations

import codecs
import io
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain
from typing import BinaryIO, NamedTuple

import numpy as np

from dumpstage.errors import RecordTooLong
from dumpstage.settings import DumpFormat

# CR and CRLF are normalized to LF, which frees up CR for use as the record separator.
RECORD_END = b"\r"

# Spark and Arrow use 32-bit offsets, which limits the size of a single value.
MAX_VALUE_BYTES = (1 << 31) - (1 << 24)

# Size of each lane relative to the previous one. Later lanes are shorter to offset the cost of
# skipping further into the stream.
_LANE_RATIO = 0.93

# Encodings in which a byte below 128 always represents its ASCII character.
_ASCII_COMPATIBLE_ENCODINGS = ("ascii", "utf-8", "iso8859-", "cp125")

# Opens a new stream over the data file. The stream must support ``peek``.
Opener = Callable[[], BinaryIO]


class Block(NamedTuple):
    """Complete records separated by ``RECORD_END``, with their position in the file.

    A record with an unclosed quote is instead emitted on its own, in fragments numbered from 1 by
    ``piece_no``.
    """

    text: bytes
    records_before: int
    records_after: int
    piece_no: int | None = None


def cut_into_blocks(opener: Opener, fmt: DumpFormat) -> Iterator[Block]:
    """Yield the data after the header line as blocks. Decode them with ``transcode_to_utf8``."""

    @cache
    def find_unclosed_record() -> int | None:
        """Return the zero-based index of the record with an unclosed quote, or None."""
        n_complete, in_quotes = 0, False
        for _, n_ended, in_quotes in _mark_record_ends(opener, fmt):
            n_complete += n_ended
        return n_complete if in_quotes else None

    buffer, n_records, piece_no, in_quotes = bytearray(), 0, 0, False
    for chunk, n_ended, in_quotes in _mark_record_ends(opener, fmt):
        if n_ended:
            end = chunk.rindex(RECORD_END)
            text = b"".join((buffer, memoryview(chunk)[:end]))
            yield Block(text, n_records, n_records + n_ended)
            buffer = chunk[end + 1 :]
            n_records = n_records + n_ended
        else:
            buffer += chunk
        if len(buffer) > fmt.look_ahead_bytes and find_unclosed_record() == n_records:
            piece_no += 1
            yield Block(bytes(buffer), n_records, n_records, piece_no)
            buffer.clear()
        elif len(buffer) > MAX_VALUE_BYTES:
            raise RecordTooLong(
                f"record {n_records + 1} exceeds the 2 GB that Spark can hold"
            )
    if in_quotes:
        yield Block(bytes(buffer), n_records, n_records + 1, piece_no + 1)
    elif buffer:
        yield Block(bytes(buffer), n_records, n_records + 1)


def transcode_to_utf8(block: Block, fmt: DumpFormat) -> Block:
    """Return the block as UTF-8. Raises ``ValueError`` if it is invalid in the source encoding."""
    if block.text.isascii() or not _is_ascii_compatible(fmt.encoding):
        return block
    return block._replace(text=block.text.decode(fmt.encoding).encode())


def iter_lane_blocks(
    blocks: Iterable[Block], size: int, lane: int, n_lanes: int
) -> Iterator[Block]:
    """Yield the blocks in one of ``n_lanes`` contiguous splits. Each block is in exactly one."""
    scale = size / (1 - _LANE_RATIO**n_lanes)
    start, stop = (scale * (1 - _LANE_RATIO**n) for n in (lane, lane + 1))
    offset = 0
    for block in blocks:
        if offset >= stop and lane < n_lanes - 1:
            return
        if offset >= start:
            yield block
        offset += len(block.text)


def _is_ascii_compatible(encoding: str) -> bool:
    return codecs.lookup(encoding).name.startswith(
        _ASCII_COMPATIBLE_ENCODINGS
    ) and not "".encode(encoding)


def _iter_normalized_chunks(stream: BinaryIO, fmt: DumpFormat) -> Iterator[bytes]:
    """Yield chunks of whole characters in an ASCII-compatible encoding, with LF line endings."""
    if not _is_ascii_compatible(fmt.encoding):
        reader = io.TextIOWrapper(stream, fmt.encoding)
        while text := reader.read(fmt.block_chars):
            yield text.encode()
        return
    is_utf8 = codecs.lookup(fmt.encoding).name == "utf-8"
    while chunk := stream.read(fmt.block_chars):
        for _ in range(3 * is_utf8):
            if b"\x80" <= stream.peek(1)[:1] < b"\xc0":
                chunk += stream.read(1)
        if b"\r" in chunk:
            if chunk.endswith(b"\r") and stream.peek(1).startswith(b"\n"):
                chunk += stream.read(1)
            chunk = chunk.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
        yield chunk


def _mark_record_ends(
    opener: Opener, fmt: DumpFormat
) -> Iterator[tuple[bytearray, int, bool]]:
    """Yield ``(chunk, records ended in it, ends inside quotes)`` for the data after the header.

    A newline preceded by an even number of quotes ends a record and is replaced by ``RECORD_END``.
    """
    quotes_before = 0
    with opener() as stream:
        chunks = _iter_normalized_chunks(stream, fmt)
        after_header = next(
            (chunk.partition(b"\n")[2] for chunk in chunks if b"\n" in chunk), b""
        )
        for chunk in map(bytearray, chain([after_header], chunks)):
            byte_values = np.frombuffer(chunk, np.uint8)
            (quote_offsets,) = (byte_values == ord(fmt.quote)).nonzero()
            (newline_offsets,) = (byte_values == ord("\n")).nonzero()
            record_ends = newline_offsets[
                (quotes_before + quote_offsets.searchsorted(newline_offsets)) % 2 == 0
            ]
            byte_values[record_ends] = ord(RECORD_END)
            quotes_before += len(quote_offsets)
            yield chunk, len(record_ends), quotes_before % 2 == 1
