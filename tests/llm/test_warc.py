"""Test WARC round trips and record recovery from deliberately corrupted archives."""

import base64
import gzip
import hashlib
import io
import re
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from dumpstage.llm import jobs, warc
from dumpstage.llm.warc import quarantined_gaps, read_warc, write_warc
from dumpstage.llm.warc_format import (
    Gap,
    Record,
    serialize_record,
    scan_records,
    format_sha1_digest,
)
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_sorted_rows

# Synthetic pages, including one with embedded WARC record markers and one whose URL attempts header injection.
PAGES = [
    (5, "http://a.example/", "<p>same</p>"),
    (3, "http://b.example/é", "<p>same</p>"),
    (3, "http://b.example/é", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (7, "", None),
    (8, "http://c.example/\r\nWARC-Type: revisit", ""),
    (9, "http://d.example/" + "x" * 100_000, "日本\r\n\r\nWARC/1.1\r\n" * 150_000),
    (None, "http://e.example/", "alone"),
]


def record(number):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:{number}>",
        "WARC-Date": "2020",
    }
    return serialize_record(headers, random_text(40, number).encode())


def scan_warc(data):
    entries = list(scan_records(io.BytesIO(data)))
    record_ids = [
        int(r.headers["warc-record-id"][5:-1]) for r in entries if isinstance(r, Record)
    ]
    return record_ids, [gap for gap in entries if isinstance(gap, Gap)]


def expected_records(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        yield page_id, len(payload), sha1, *type_and_ref


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"stray \x1f\x8b\x08 bytes WARC/1.1\r\n" * 2_000, "no_version_line"),
        (
            record(1).replace(b"Content-Length: ", b"Content-Length: 9999999999"),
            "truncated",
        ),
        (record(1).replace(b"Content-Length: 1", b"Content-Length: "), "bad_length"),
        (record(1).replace(b"WARC-Date", b"Date"), "bad_header"),
        (record(1)[:70], "bad_header"),
        (record(1)[:-10] + b"?" + record(1)[-9:], "bad_digest"),
        (gzip.compress(record(1))[:-8] + bytes(8), "bad_gzip"),
        (gzip.compress(b"not a record at all"), "no_version_line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_validation_failure_skips_only_corrupt_bytes(damaged, reason, pack):
    prefix = pack(record(0))
    result = scan_warc(prefix + damaged + pack(record(2)) + pack(record(3)))
    assert result == ([0, 2, 3], [Gap(len(prefix), len(prefix) + len(damaged), reason)])


def make_response_record(body, http_header=b"Server: x", more_headers=None):
    """Build a response record with no block digest and a payload digest computed from b"sound"."""
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:1>",
        "WARC-Date": "2020",
        "WARC-Payload-Digest": format_sha1_digest(b"sound"),
        "Content-Type": "application/http; msgtype=response",
    }
    block = b"HTTP/1.1 200 OK\r\n%b\r\n\r\n%b" % (http_header, body)
    serialized = serialize_record(headers | (more_headers or {}), block)
    return re.sub(rb"WARC-Block-Digest: .*\n", b"", serialized)


def test_validates_payload_digest_when_block_digest_is_missing():
    assert scan_warc(make_response_record(b"sound") + record(2)) == ([1, 2], [])
    damaged = make_response_record(b"sou?d")
    assert scan_warc(damaged + record(2)) == ([2], [Gap(0, len(damaged), "bad_digest")])


def test_ignores_payload_digest_mismatch_for_chunked_truncated_and_revisit_records():
    chunked = make_response_record(
        b"5\r\nsound\r\n0\r\n\r\n", b"Transfer-Encoding: chunked"
    )
    truncated = make_response_record(b"sou", more_headers={"WARC-Truncated": "length"})
    revisit = make_response_record(b"", more_headers={"WARC-Type": "revisit"})
    assert scan_warc(chunked + truncated + revisit) == ([1, 1, 1], [])


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 1500), st.integers(0, 300), st.binary(max_size=20))
def test_recovers_intact_gzip_members_from_corrupt_file(start, n_deleted, inserted):
    members = [gzip.compress(record(number), mtime=0) for number in range(6)]
    data = b"".join(members)
    data = data[:start] + inserted + data[start + n_deleted :]
    assert {n for n, member in enumerate(members) if member in data} <= set(
        scan_warc(data)[0]
    )
    entries = list(scan_records(io.BytesIO(data)))
    assert [0, *(entry.end for entry in entries)] == [
        *(entry.start for entry in entries),
        len(data),
    ]


def test_single_member_gzip_yields_records_up_to_truncation():
    data = gzip.compress(b"".join(map(record, range(2_000))))
    assert scan_warc(data) == (list(range(2_000)), [])
    record_ids, (gap,) = scan_warc(data[: len(data) // 2])
    assert (
        record_ids == list(range(len(record_ids)))
        and len(record_ids) > 900
        and gap.reason == "truncated"
    )


def test_bad_content_length_does_not_buffer_rest_of_uncompressed_file():
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:1>",
        "WARC-Date": "2020",
    }
    damaged = record(0).replace(b"Content-Length: ", b"Content-Length: 30000")
    file = io.BytesIO(damaged + serialize_record(headers, bytes(1_100_000)) * 30)
    tracemalloc.start()
    entry_types = [type(entry) for entry in scan_records(file)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert entry_types == [Gap, *[Record] * 30] and peak_bytes < 10_000_000


def test_split_reads_match_whole_file_reads(spark, tmp_path):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:99>",
        "WARC-Date": "2020",
    }
    nested_warc = serialize_record(headers, b"".join(map(record, range(50, 58))))
    parts = [
        record(0),
        nested_warc,
        record(1),
        record(2)[:90],
        record(3),
        b"junk" * 600,
        record(4),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join([b"junk" * 400, *parts, b"junk"]))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, parts))[:-9])
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(map(record, range(30))))
    )
    (tmp_path / "small.warc").write_bytes(record(5))
    split_df = read_warc(spark, tmp_path, split_bytes=1_200)
    assert split_df.rdd.getNumPartitions() > 10
    assert_rows_equal(split_df, collect_sorted_rows(read_warc(spark, tmp_path)))


def test_payloads_round_trip_and_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = make_documents_df(
        spark, PAGES, "page_id bigint, url string, html string"
    )
    files = write_warc(
        pages_df, tmp_path / "a [b]", min_revisit_bytes=12, file_bytes=1
    ).collect()
    assert sorted(p.name for p in (tmp_path / "a [b]").iterdir()) == sorted(
        f.name for f in files
    )
    records_df = read_warc(spark, tmp_path / "a [b]")
    assert records_df.select("record_id").distinct().count() == len(files) == len(PAGES)
    expected = [(page_id, "response", html or "") for page_id, _, html in PAGES]
    assert_rows_equal(
        records_df.selectExpr("page_id", "record_type", "string(payload)"), expected
    )


def test_write_task_retry_does_not_duplicate_records(spark, tmp_path, monkeypatch):
    original_write_files = warc._write_files

    def fail_on_first_attempt(batches, **options):
        yield from original_write_files(batches, **options)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(warc, "_write_files", fail_on_first_attempt)
    pages_df = spark.range(50).selectExpr(
        "id AS page_id", "'' AS url", "string(id % 20) AS html"
    )
    write_warc(pages_df, tmp_path)
    assert_rows_equal(read_warc(spark, tmp_path).select("page_id"), zip(range(50)))


def test_read_quarantines_gaps_and_continues(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record(0))[:50])
    (tmp_path / "dirty.warc").write_bytes(b"junk" + record(1))
    (tmp_path / "empty.warc").write_bytes(b"")
    scanned_df = read_warc(spark, tmp_path)
    assert_rows_equal(scanned_df.select("record_id").dropna(), [("<urn:1>",)])
    gaps_df = quarantined_gaps(scanned_df).drop("path")
    assert_rows_equal(gaps_df, [(0, 50, "truncated"), (0, 4, "no_version_line")])


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_deduplicates_payloads(spark, tmp_path, without_broadcasts, pages):
    records_df = jobs.warc_round_trip(spark, write_corpus(tmp_path, pages=pages))
    assert_rows_equal(records_df, expected_records(pages))


def test_warc_round_trip_job_matches_reference(spark, data_dir):
    pages = read_stored_rows(data_dir, "pages", "page_id", "url", "html")
    assert_rows_equal(jobs.warc_round_trip(spark, data_dir), expected_records(pages))
