"""Write pages to WARC archives, and read archives that may be corrupt.

Tasks stream the files directly through ``pyarrow.fs``, one record at a time. Payloads are
deduplicated: each is stored once, and other pages with the same payload become revisit records.
"""

from __future__ import annotations

import base64
import io
import json
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dumpstage.frames import aliased_columns, union_all
from dumpstage.llm.arrays import Batches
from dumpstage.llm.warc_format import (
    Gap,
    Record,
    end_of_salvage,
    first_record,
    extract_payload,
    serialize_record,
    scan_records,
    format_sha1_digest,
)
from dumpstage.llm.workspace import Workspace, digest
from dumpstage.operators.skew import balanced_join
from dumpstage.storage.paths import Location, locate, qualify_path, verbatim

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_LEVEL = 3
_BATCH_BYTES = 8 << 20
_SPLIT_COLUMNS = ("path", "start", "stop")

_SCAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "gap_reason": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(key_parts, default=bytes.hex)).urn}>"


def _target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if it refers to an original."""
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            date, page["content"], page["page_id"], page["row_no"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(page["sha1"]).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(
            date, page["content"], original["page_id"], None
        )
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
    return serialize_record(
        headers, _HTTP_HEADER_TEMPLATE % page["size"] + (page["payload"] or b"")
    )


def _write_files(batches: Batches, folder: str, date: str, file_bytes: int) -> Batches:
    """Write records to hidden staging files whose names are unique to this task attempt."""
    file_system, path = locate(folder)
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    for first_page in pages:
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        with file_system.open_output_stream(
            f"{path}/_{name}", None, _BATCH_BYTES
        ) as file:
            for n_records, page in enumerate(chain([first_page], pages), 1):
                file.write(
                    zlib.compress(_build_page_record(page, date), _GZIP_LEVEL, wbits=31)
                )
                if (n_bytes := file.tell()) >= file_bytes:
                    break
        yield pa.record_batch(
            {"name": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _commit_files(batches: Batches, folder: str) -> Batches:
    file_system, path = locate(folder)
    for batch in batches:
        for name in batch["name"].to_pylist():
            if (
                file_system.get_file_info(f"{path}/{name}").type
                == arrow_fs.FileType.NotFound
            ):
                file_system.move(f"{path}/_{name}", f"{path}/{name}")
        yield batch


def write_warc(
    pages: DataFrame,
    folder: Location,
    *,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Append one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes
    the response and the rest become revisits. Smaller payloads are always responses. Files roll over
    at ``file_bytes``. They are committed only after all are written, and only from successful task
    attempts. Returns each file's ``name``, ``n_records`` and ``n_bytes``.

    Null ``html`` is treated as empty, and a null or empty ``url`` becomes about:blank. Null IDs sort
    last. Among duplicate rows, one becomes the response. Other columns are ignored, and empty input
    creates the directory but writes no files.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    file_system, path = locate(folder)
    file_system.create_dir(path)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%S.%fZ}"
    pages = pages.selectExpr("page_id", "url", "binary(coalesce(html, '')) AS payload")
    pages = pages.selectExpr(
        "*", "unhex(sha1(payload)) AS sha1", "length(payload) AS size"
    )
    pages = pages.withColumn("content", digest("payload"))
    numbered = pages.withColumn("row_no", F.monotonically_increasing_id())
    should_deduplicate = F.col("size") >= min_revisit_bytes
    sort_key = "page_id IS NULL AS no_id, page_id, url"
    with Workspace(spark) as workspace:
        page_metadata = workspace.keep(
            numbered.where(should_deduplicate).drop("payload"), "pages"
        )
        originals = page_metadata.groupBy("content").agg(
            *aliased_columns(
                original=f"min(struct({sort_key}, row_no))", copies="count(1)"
            )
        )
        originals = workspace.keep(originals.where("copies > 1"), "repeated payloads")
        revisits = balanced_join(
            page_metadata,
            originals,
            ["content"],
            "inner",
            counted_in=originals,
            weight="copies",
        ).where("row_no <> original.row_no")
        records = (
            pages.where(should_deduplicate)
            .groupBy("content", "sha1", "size")
            .agg(*aliased_columns(first=f"min(struct({sort_key}, payload))"))
            .select(
                "content", "sha1", "size", "first.page_id", "first.url", "first.payload"
            )
            .unionByName(revisits.drop("copies"), allowMissingColumns=True)
        )
        if min_revisit_bytes > 0:
            records = records.unionByName(
                numbered.where(~should_deduplicate), allowMissingColumns=True
            )
        write = partial(_write_files, folder=folder, date=date, file_bytes=file_bytes)
        files = records.mapInArrow(
            write, "name string, n_records bigint, n_bytes bigint"
        )
        files, commit = workspace.keep(files, "files"), partial(
            _commit_files, folder=folder
        )
        return workspace.hand_over(files.mapInArrow(commit, files.schema), "archives")


def _to_row(entry: Record | Gap) -> dict:
    byte_range = {"start": entry.start, "end": entry.end}
    if isinstance(entry, Gap):
        return byte_range | {"gap_reason": entry.reason}
    get_header = entry.headers.get
    payload = extract_payload(entry)
    is_revisit = get_header("warc-type") == "revisit"
    return byte_range | {
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to": get_header("warc-refers-to"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "page_id": get_header("page-id"),
        "payload_digest": (
            get_header("warc-payload-digest")
            if is_revisit
            else format_sha1_digest(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def _open_file(uri: str) -> BinaryIO:
    file_system, path = locate(uri)
    return io.BufferedReader(file_system.open_input_file(path), 1 << 20)


def _find_offset_in_split(
    search_fn: Callable[[BinaryIO, int, int], int | None],
) -> Column:
    def find_offset(uri: str, start: int, stop: int) -> int | None:
        with _open_file(uri) as file:
            return search_fn(file, start, stop)

    def find_offsets(paths: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        offsets = map(
            find_offset, paths.to_pylist(), starts.to_pylist(), stops.to_pylist()
        )
        return pa.array(offsets, pa.int64())

    return F.arrow_udf(find_offsets, "bigint")(*_SPLIT_COLUMNS)


def _plan_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    """Plan input splits, one per task, that together yield the same rows as whole-file scans.

    Each split is first assumed to start at its first valid record. That record may be embedded in a
    larger one, so any split that does not start where the previous split ends is rescanned.
    """
    with Workspace(files.sparkSession) as workspace:
        splits = files.selectExpr(
            "path", f"explode(sequence(0, length - 1, {split_bytes})) AS start"
        )
        splits = splits.withColumn("stop", F.col("start") + split_bytes)
        splits, metrics = workspace.measure(splits, "cuts", n="count(1)")
        n_tasks = metrics["n"]
        candidate_start = F.when(
            F.col("start") > 0, _find_offset_in_split(first_record)
        ).otherwise(0)
        pending = workspace.keep(
            splits.repartition(n_tasks).withColumn("start", candidate_start), "starts"
        ).dropna()
        aligned, prev_end = [], F.lag("end", 1, 0).over(
            Window.partitionBy("path").orderBy("stop")
        )
        while metrics["n"]:
            scanned = pending.repartition(metrics["n"])
            scanned = scanned.withColumn("end", _find_offset_in_split(end_of_salvage))
            scanned = union_all([scanned, *aligned]).withColumn("entry", prev_end)
            scanned, metrics = workspace.measure(
                scanned, "walks", n="count(if(entry <> start, 1, NULL))"
            )
            aligned = [scanned.where("entry = start").drop("entry")]
            pending = scanned.where("entry <> start").selectExpr(
                "path", "entry AS start", "stop"
            )
        return workspace.hand_over(
            scanned.select(*_SPLIT_COLUMNS), "stretches"
        ).repartition(n_tasks)


def _scan_split(uri: str, start: int, stop: int) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with _open_file(uri) as file:
        for entry in scan_records(file, start, stop):
            rows.append({"path": uri} | _to_row(entry))
            buffered_bytes += len(rows[-1].get("payload") or b"") + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def read_warc(
    spark: SparkSession, folder: Location, split_bytes: int = 2 << 30
) -> DataFrame:
    """Read the records and quarantined gaps of all ``.warc`` and ``.warc.gz`` files in ``folder``.

    Every row has a ``path`` and a byte range from ``start`` to ``end``. A gap adds only a
    ``gap_reason``: bad_gzip, no_version_line, bad_header, bad_length, bad_digest or
    truncated. A record has ``record_type``, ``record_id``, ``refers_to``, ``url``, ``date``,
    ``page_id``, ``payload_digest`` and, unless it is a revisit, its ``payload``. Corrupt data never
    fails the read, and empty files and directories produce no rows.

    Files larger than ``split_bytes`` are split across tasks. This yields the same rows, but needs
    an extra pass, run eagerly in this call, to verify each split's start offset.
    """

    def scan_splits(batches: Batches) -> Batches:
        for batch in batches:
            for split in batch.to_pylist():
                yield from _scan_split(*split.values())

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{warc,warc.gz}")
    files = files.load(verbatim(qualify_path(spark, folder))).select("path", "length")
    is_large = F.col("length") > split_bytes
    splits = files.where(~is_large).selectExpr("path", "0L AS start", "length AS stop")
    if not files.where(is_large).isEmpty():
        splits = splits.unionByName(_plan_splits(files.where(is_large), split_bytes))
    scanned = splits.mapInArrow(scan_splits, from_arrow_schema(_SCAN_SCHEMA))
    return scanned.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def quarantined_gaps(scanned: DataFrame) -> DataFrame:
    """Return the ranges that ``read_warc`` skipped: ``path``, ``start``, ``end`` and ``gap_reason``."""
    return scanned.where("gap_reason IS NOT NULL").select(
        "path", "start", "end", "gap_reason"
    )
