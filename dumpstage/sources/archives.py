"""Read ZIP archives, for which Spark has no codec.

Tasks open archives in place and never extract them to disk. They only list members, decompress
bytes and split text at record boundaries. Spark expressions interpret the text.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import posixpath
import struct
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import partial
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from dumpstage.errors import StorageError
from dumpstage.settings import DumpFormat
from dumpstage.sources.blocks import (
    Block,
    cut_into_blocks,
    transcode_to_utf8,
    iter_lane_blocks,
)
from dumpstage.sources.screening import parse_plain, build_parsed_row_type, suspects
from dumpstage.sources.seekable import RandomAccessFile
from dumpstage.storage.paths import locate

# Takes a possibly encrypted input file and returns the plaintext ZIP file.
Decryptor = Callable[[BinaryIO], BinaryIO]

_READ_BYTES = 1 << 20
_BATCH_BYTES = 1 << 21

# Exceptions that zipfile, its codecs and text decoding raise on corrupt input.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_MEMBER_TYPE = pa.struct(
    {
        "name": pa.string(),
        "size_bytes": pa.int64(),
        "packed_bytes": pa.int64(),
        "crc": pa.int64(),
        "text": pa.string(),
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "header_line": pa.string(),
        "records_before": pa.int64(),
        "text": pa.string(),
        "piece_no": pa.int32(),
        "damaged": pa.bool_(),
    }
)


def unlocked(file: BinaryIO) -> BinaryIO:
    """Return the file unchanged. This is the no-op ``Decryptor`` for unencrypted archives."""
    return file


def with_members(
    archives_df: DataFrame,
    fmt: DumpFormat,
    tables: Collection[str] = (),
    unlock: Decryptor = unlocked,
) -> DataFrame:
    """Add ``members`` to a listing: each archive's ZIP directory, or null if it is unreadable.

    For members of the given ``tables``, ``text`` holds the full manifest or the data file's header
    line, or null if the member is corrupt. No other members are decompressed.
    """
    tables = frozenset(tables)

    def list_members(source: BinaryIO, _row: dict) -> Iterator[dict]:
        try:
            archive = zipfile.ZipFile(source)
        except _CORRUPTION_ERRORS:
            archive = None
        if archive is None or any(map(_has_implausible_size, archive.infolist())):
            yield {}
            return
        last_by_name = {info.filename: info for info in archive.infolist()}
        members = [
            {
                "name": name,
                "size_bytes": info.file_size,
                "packed_bytes": info.compress_size,
                "crc": info.CRC,
                "text": _read_schema_text(archive, name, fmt, tables),
            }
            for name, info in last_by_name.items()
        ]
        yield {"members": members}

    return _flat_map_archives(
        archives_df,
        (),
        list_members,
        pa.schema({"members": pa.list_(_MEMBER_TYPE)}),
        unlock,
    )


def with_blocks(
    files_df: DataFrame,
    fmt: DumpFormat,
    unlock: Decryptor = unlocked,
    fields: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Explode each row into the blocks of one split (``lane`` of ``n_lanes``) of its ``data_file``.

    Each block has ``records_before``, ``text`` and ``piece_no``. A trailer row without text
    follows, with the record count so far and the ``damaged`` flag, since corruption may only be
    detected at the end of the file. Files without ``field_types`` also get their ``header_line``.

    The ``wanted`` column selects the records to return: ``all``, ``none``, or the ``suspect`` ones
    that may not match ``field_types``. In ``parsed`` mode, the remaining records are also returned
    in a ``parsed`` array, as structs of ``fields``, given as (header name, type) pairs.
    """
    row_type = build_parsed_row_type([dtype for _, dtype in fields], fmt)
    name_by_field = dict(zip(fields, row_type.names))

    def select_records(block: Block, file: dict) -> list[dict]:
        if file["wanted"] == "suspect":
            return [
                suspect._asdict()
                for suspect in suspects(block, file["field_types"], fmt)
            ]
        if file["wanted"] == "parsed":
            source_fields = enumerate(zip(file["header"], file["field_types"]))
            column_names = [
                name_by_field.get(field, f"unused_{i}") for i, field in source_fields
            ]
            rows, text = parse_plain(
                block, file["field_types"], column_names, row_type, fmt
            )
            return [block._asdict() | {"text": text, "parsed": rows}]
        return [block._asdict()] if file["wanted"] == "all" else []

    def read_blocks(source: BinaryIO, file: dict) -> Iterator[dict]:
        archive, member = _reopen(source, file)
        blocks = cut_into_blocks(partial(archive.open, member), fmt)
        metadata, n_records, is_corrupt = {}, 0, False
        try:
            if file["field_types"] is None:
                metadata["header_line"] = _read_header_line(
                    archive, file["data_file"], fmt
                )
            for block in iter_lane_blocks(
                blocks, member.file_size, file["lane"], file["n_lanes"]
            ):
                n_records = block.records_after
                yield from (
                    metadata | part
                    for part in select_records(transcode_to_utf8(block, fmt), file)
                )
        except _CORRUPTION_ERRORS:
            is_corrupt = True
        yield metadata | {"records_before": n_records, "damaged": is_corrupt}

    input_columns = (
        "data_file",
        "data_crc",
        "lane",
        "n_lanes",
        "wanted",
        "field_types",
    )
    if not fields:
        return _flat_map_archives(
            files_df, input_columns, read_blocks, _BLOCK_SCHEMA, unlock
        )
    result_schema = _BLOCK_SCHEMA.append(pa.field("parsed", pa.list_(row_type)))
    return _flat_map_archives(
        files_df, (*input_columns, "header"), read_blocks, result_schema, unlock
    )


def with_digest(files_df: DataFrame) -> DataFrame:
    """Add ``digest``, the SHA-256 of each row's decompressed ``data_file``, which must be intact."""

    def compute_digest(source: BinaryIO, file: dict) -> Iterator[dict]:
        archive, member = _reopen(source, file)
        with archive.open(member) as stream:
            yield {"digest": hashlib.file_digest(stream, "sha256").hexdigest()}

    return _flat_map_archives(
        files_df,
        ("data_file", "data_crc"),
        compute_digest,
        pa.schema({"digest": pa.string()}),
    )


def _to_arrow_column(results: Sequence[dict], field: pa.Field) -> pa.Array:
    """Collect one field of the results. Parsed rows are already Arrow arrays and are concatenated."""
    if field.name != "parsed":
        return pa.array([result.get(field.name) for result in results], field.type)
    empty = pa.array([], field.type.value_type)
    arrays = [result.get(field.name, empty) for result in results]
    offsets = list(accumulate(map(len, arrays), initial=0))
    return pa.ListArray.from_arrays(offsets, pa.concat_arrays(arrays))


def _flat_map_archives(
    rows: DataFrame,
    input_columns: tuple[str, ...],
    read_fn: Callable[[BinaryIO, dict], Iterable[dict]],
    result_schema: pa.Schema,
    unlock: Decryptor = unlocked,
) -> DataFrame:
    """Call ``read_fn`` on each row's archive and ``input_columns``, emitting one row per result."""
    passthrough_fields = [field for field in rows.schema if field.name != "content"]
    passthrough_names = [field.name for field in passthrough_fields]

    def build_output_batch(
        batch: pa.RecordBatch, pending: list[tuple[int, dict]]
    ) -> pa.RecordBatch:
        positions, results = zip(*pending)
        left = batch.select(passthrough_names).take(list(positions))
        right = [_to_arrow_column(results, field) for field in result_schema]
        return pa.RecordBatch.from_arrays(
            left.columns + right, passthrough_names + result_schema.names
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending, n_bytes = [], 0
            for position, row in enumerate(
                batch.select(["path", *input_columns]).to_pylist()
            ):
                with _open_archive(batch, position) as source:
                    for result in read_fn(unlock(source), row):
                        pending.append((position, result))
                        n_bytes += len(result.get("text") or "") + 4096
                        n_bytes += (
                            result["parsed"].nbytes if result.get("parsed") else 0
                        )
                        if n_bytes >= _BATCH_BYTES:
                            yield build_output_batch(batch, pending)
                            pending, n_bytes = [], 0
            if pending:
                yield build_output_batch(batch, pending)

    result_fields = from_arrow_schema(result_schema, prefer_timestamp_ntz=True).fields
    return rows.mapInArrow(
        process_partition, StructType(passthrough_fields + result_fields)
    )


@contextmanager
def _open_archive(batch: pa.RecordBatch, position: int) -> Iterator[BinaryIO]:
    if "content" in batch.schema.names:
        yield io.BytesIO(batch["content"][position].as_py() or b"")
        return
    file_system, path = locate(batch["uri"][position].as_py())
    with file_system.open_input_file(path) as file:
        if file.size() <= _READ_BYTES:
            yield io.BytesIO(file.read())
        else:
            raw_file = RandomAccessFile(file.size(), partial(_read_from_storage, file))
            yield io.BufferedReader(raw_file, _READ_BYTES)


def _read_from_storage(file: pa.NativeFile, position: int, n_bytes: int) -> bytes:
    """Read a byte range. Storage errors must fail the task, not be mistaken for file corruption."""
    try:
        return file.read_at(n_bytes, position)
    except OSError as error:
        raise StorageError(str(error)) from error


def _reopen(source: BinaryIO, file: dict) -> tuple[zipfile.ZipFile, zipfile.ZipInfo]:
    """Return the archive and its data file entry, whose CRC must still match the catalogued one."""
    with suppress(KeyError, *_CORRUPTION_ERRORS):
        archive = zipfile.ZipFile(source)
        member = archive.getinfo(file["data_file"])
        if member.CRC == file["data_crc"]:
            return archive, member
    raise StorageError(f"{file['path']!r} was replaced while it was being loaded")


def _has_implausible_size(member: zipfile.ZipInfo) -> bool:
    """Return whether a directory entry reports a petabyte or more, which indicates corruption."""
    return max(member.file_size, member.compress_size) >= 1 << 50


def _read_schema_text(
    archive: zipfile.ZipFile, member: str, fmt: DumpFormat, tables: frozenset[str]
) -> str | None:
    stem, _, extension = posixpath.basename(member).rpartition(".")
    is_manifest = member.split(".")[1:2] == [fmt.manifest_extension]
    if stem.lower() not in tables or not (
        is_manifest or extension == fmt.data_extension
    ):
        return None
    try:
        return (
            archive.read(member).decode()
            if is_manifest
            else _read_header_line(archive, member, fmt)
        )
    except _CORRUPTION_ERRORS:
        return None


def _read_header_line(archive: zipfile.ZipFile, member: str, fmt: DumpFormat) -> str:
    with io.TextIOWrapper(archive.open(member), fmt.encoding) as reader:
        return reader.readline().removesuffix("\n")
