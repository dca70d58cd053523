"""Test that splitting streams into blocks and lanes never drops, duplicates or corrupts a record."""

import io
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dumpstage import DumpFormat
from dumpstage.errors import RecordTooLong
from dumpstage.sources import blocks as blocks_module
from dumpstage.sources.blocks import (
    RECORD_END,
    cut_into_blocks,
    transcode_to_utf8,
    iter_lane_blocks,
)

BODY_STRATEGY = st.text("ab|`\n\ré", max_size=60)
ENCODING_STRATEGY = st.sampled_from(["latin-1", "utf-8", "utf-8-sig", "utf-16"])


def read_utf8_blocks(body, **options):
    fmt = DumpFormat(**options)
    data = f"a `header\r\n{body}".encode(fmt.encoding)
    blocks = cut_into_blocks(lambda: io.BufferedReader(io.BytesIO(data)), fmt)
    return [transcode_to_utf8(block, fmt) for block in blocks]


def split_records(body):
    records, current = [], ""
    for character in re.sub("\r\n?", "\n", body):
        if character == "\n" and current.count("`") % 2 == 0:
            records.append(current)
            current = ""
        else:
            current += character
    return [record.encode() for record in records + [current] * bool(current)]


@settings(max_examples=1000, deadline=None, database=None)
@given(BODY_STRATEGY, st.integers(1, 20), st.integers(1, 40), ENCODING_STRATEGY)
def test_blocks_preserve_records_and_record_numbers(
    body, block_chars, look_ahead_bytes, encoding
):
    records, pieces_by_record = {}, {}
    blocks = read_utf8_blocks(
        body,
        block_chars=block_chars,
        look_ahead_bytes=look_ahead_bytes,
        encoding=encoding,
    )
    for block in blocks:
        for record_no, text in enumerate(
            block.text.split(RECORD_END), block.records_before + 1
        ):
            records[record_no] = records.get(record_no, b"") + text
            if block.piece_no:
                pieces_by_record.setdefault(record_no, []).append(block.piece_no)
    assert records == dict(enumerate(split_records(body), 1))
    assert not blocks or blocks[-1].records_after == len(records)
    for record_no, text in records.items():
        assert (record_no in pieces_by_record) == bool(text.count(b"`") % 2)
    assert all(
        pieces == list(range(1, len(pieces) + 1))
        for pieces in pieces_by_record.values()
    )


@settings(deadline=None, database=None)
@given(BODY_STRATEGY, st.integers(1, 9), st.integers(0, 120))
def test_lanes_partition_all_blocks_for_any_declared_size(body, n_lanes, declared_size):
    blocks = read_utf8_blocks(body, block_chars=3)
    lanes = [
        iter_lane_blocks(blocks, declared_size, lane, n_lanes)
        for lane in range(n_lanes)
    ]
    assert [block for lane in lanes for block in lane] == blocks


def test_block_size_stays_bounded_with_unterminated_quote():
    blocks = read_utf8_blocks(
        "1|`" + "x\n" * 5_000, block_chars=100, look_ahead_bytes=200
    )
    assert max(len(block.text) for block in blocks) <= 300
    assert blocks[-1].records_after == 1


def test_record_exceeding_spark_size_limit_raises(monkeypatch):
    monkeypatch.setattr(blocks_module, "MAX_VALUE_BYTES", 1_000)
    with pytest.raises(RecordTooLong, match="record 2"):
        read_utf8_blocks(
            "1\n`" + "x\n" * 5_000 + "`", block_chars=100, look_ahead_bytes=200
        )
