"""Export rows as ZIP dumps readable by the loader or any ZIP tool.

Records are serialized and concatenated into chunks of encoded text in parallel. A ZIP file is a
single stream, so one task per archive compresses its chunks as they arrive.
"""

from __future__ import annotations

import itertools
import json
import posixpath
import uuid
import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpstage.frames import collect_metadata, aliased_columns, ensure_min_partitions
from dumpstage.functions.fields import encode_cell
from dumpstage.functions.names import normalize_version
from dumpstage.functions.sql import identifier, literal
from dumpstage.functions.types import to_warehouse_type, format_as_text
from dumpstage.session import WIDE_TABLE_CONF, session_defaults
from dumpstage.settings import Columns, DumpFormat
from dumpstage.sources.files import make_folder
from dumpstage.storage.paths import Location, locate, list_folder, qualify_path


def export_dumps(
    rows: DataFrame,
    folder: Location,
    table: str,
    version_column: str,
    *,
    app: str = "export",
    fmt: DumpFormat = DumpFormat(),
    archives_per_version: int = 1,
) -> None:
    """Write rows to a new or empty folder, as one ``<app>_<version>.zip`` per version.

    Characters that cannot be encoded are replaced with ``?``. If ``archives_per_version`` is greater
    than 1, each version is sharded into numbered archives that are written in parallel.
    """
    folder = qualify_path(rows.sparkSession, folder)
    if list_folder(folder):
        raise FileExistsError(f"{folder} is not empty")
    if not app or set(app) & set("._/") or "".encode(fmt.encoding):
        raise ValueError(
            "the app needs a name without . _ / and the encoding no byte order mark"
        )
    columns = {
        f.name: to_warehouse_type(f.dataType)
        for f in rows.schema
        if f.name != version_column
    }
    rows = rows.select(*map(identifier, [version_column, *columns]))
    labels_df = rows.select(identifier(version_column)).toDF("label").distinct()
    version_rows = collect_metadata(
        labels_df.selectExpr(normalize_version("label")), "versions"
    )
    versions = sorted({version for (version,) in version_rows})
    suffixes = (
        [""]
        if archives_per_version == 1
        else [f"_{n}" for n in range(archives_per_version)]
    )
    archive_names = [
        f"{app}_{version}{suffix}.zip" for version in versions for suffix in suffixes
    ]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_rows = (
            row for batch in batches for row in zip(batch[0].to_pylist(), batch[1])
        )
        for archive_no, group in itertools.groupby(chunk_rows, lambda row: row[0]):
            chunks = (chunk.as_py() for _, chunk in group)
            _write_archive(
                f"{folder}/{archive_names[archive_no]}", table, columns, chunks, fmt
            )
            yield pa.RecordBatch.from_pydict({"name": [archive_names[archive_no]]})

    make_folder(folder)
    if not archive_names:
        return
    lines_df = _serialize_rows(
        ensure_min_partitions(rows), columns, versions, archives_per_version, fmt
    )
    chunks_df = lines_df.mapInArrow(
        lambda batches: _join_lines(batches, fmt.encoding),
        "archive_no bigint, chunk binary",
    )
    partitioned_df = chunks_df.repartitionById(
        len(archive_names), F.expr("int(archive_no)")
    )
    with session_defaults(rows.sparkSession, WIDE_TABLE_CONF):
        partitioned_df.mapInArrow(write_partition, "name string").write.format(
            "noop"
        ).mode("append").save()


def _serialize_rows(
    rows: DataFrame,
    columns: Columns,
    versions: list[str],
    n_shards: int,
    fmt: DumpFormat,
) -> DataFrame:
    """Serialize rows (version label, then ``columns``) to delimited lines with an ``archive_no``."""
    types = {f"value_{i}": dtype for i, dtype in enumerate(columns.values())}
    version_pos = f"array_position(array({', '.join(map(literal, versions))}), {normalize_version('label')})"
    shard = f"pmod(xxhash64({', '.join(types)}), {n_shards})" if n_shards > 1 else "0"
    formatted_df = rows.toDF("label", *types).select(
        *aliased_columns(archive_no=f"({version_pos} - 1) * {n_shards} + {shard}"),
        *aliased_columns(
            **{column: format_as_text(column, dtype) for column, dtype in types.items()}
        ),
    )
    cells = ", ".join(encode_cell(column, fmt) for column in types)
    return formatted_df.selectExpr(
        "archive_no", f"concat_ws({literal(fmt.delimiter)}, {cells}) AS line"
    )


def _join_lines(
    batches: Iterator[pa.RecordBatch], encoding: str
) -> Iterator[pa.RecordBatch]:
    """Concatenate the lines of each batch into one encoded chunk per archive."""
    for batch in batches:
        grouped = pa.Table.from_batches([batch]).group_by(
            "archive_no", use_threads=False
        )
        aggregated = grouped.aggregate([("line", "list")])
        texts = pc.binary_join(aggregated["line_list"], "\n").to_pylist()
        chunks = pa.array(
            [f"{text}\n".encode(encoding, "replace") for text in texts], pa.binary()
        )
        yield pa.record_batch(
            {"archive_no": aggregated["archive_no"].combine_chunks(), "chunk": chunks}
        )


def _write_archive(
    uri: str, table: str, columns: Columns, chunks: Iterable[bytes], fmt: DumpFormat
) -> None:
    """Write an archive to a hidden temporary file and rename it once complete."""
    header = fmt.delimiter.join(
        (
            name
            if name.isidentifier()
            else name.replace(fmt.quote, fmt.quote * 2).join(fmt.quote * 2)
        )
        for name in columns
    )
    # SQL Server's "timestamp" is a binary type, whereas "datetime" means the same in every dialect.
    manifest = [
        {
            fmt.name_key: name,
            fmt.type_key: "datetime" if dtype == "timestamp" else dtype,
        }
        for name, dtype in columns.items()
    ]
    file_system, path = locate(uri)
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    with (
        file_system.open_output_stream(temp_path) as stream,
        zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive,
    ):
        archive.writestr(f"{table}.{fmt.manifest_extension}", json.dumps(manifest))
        with archive.open(
            f"{table}.{fmt.data_extension}", "w", force_zip64=True
        ) as data_file:
            data_file.write(f"{header}\n".encode(fmt.encoding, "replace"))
            data_file.writelines(chunks)
    file_system.move(temp_path, path)
