"""Represent input files as a DataFrame.

A *listing* has one row per file: ``path`` (folder and file name, as shown in reports),
``modified_at``, ``size_bytes``, and either the file's ``uri`` or its ``content``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from dumpstage.functions.names import file_name, folder_name
from dumpstage.functions.sql import literal
from dumpstage.storage.paths import Location, locate, qualify_path, verbatim


def list_folder(
    spark: SparkSession, folder: Location, pattern: str = "*.zip"
) -> DataFrame:
    """List the non-hidden, non-empty files directly in a folder, without opening them."""
    listing_df = _load_listing(spark.read, qualify_path(spark, folder), pattern)
    coalesced_df = listing_df.coalesce(spark.sparkContext.defaultParallelism)
    # The scan creates a partition for every few dozen files. Catalyst would push a semi or anti join
    # below the coalesce, where a task repeats the join setup for each of those partitions. It cannot
    # push down a join on a generator's output, so inline a single-element array as a barrier.
    return coalesced_df.selectExpr("inline(array(struct(*)))")


def watch_folder(
    spark: SparkSession, folder: Location, pattern: str = "*.zip"
) -> DataFrame:
    """Return a streaming listing of a folder. Files must be complete once they have their final name."""
    # With the default maxFileAge, the stream ignores files more than a week older than the newest.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return _load_listing(reader, qualify_path(spark, folder), pattern)


def _load_listing(
    reader: DataFrameReader | DataStreamReader, folder: str, pattern: str
) -> DataFrame:
    # recursiveFileLookup disables partition discovery, under which a key=value subfolder would hide
    # the top-level files.
    files_df = (
        reader.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(verbatim(folder))
    )
    epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return files_df.filter(f"{folder_name('path')} = {literal(folder)}").selectExpr(
        f"concat({literal(posixpath.basename(folder))}, '/', {file_name('path')}) AS path",
        f"timestampadd(MICROSECOND, unix_micros(modificationTime), {epoch}) AS modified_at",
        "length AS size_bytes",
        "path AS uri",
    )


def make_folder(uri: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = locate(uri)
    file_system.create_dir(path)


def land(files_df: DataFrame, root: str) -> None:
    """Write the ``content`` of each row in a listing to its ``path`` under ``root``."""
    write_files_lazily(files_df, root).write.format("noop").mode("append").save()


def write_files_lazily(files_df: DataFrame, root: str) -> DataFrame:
    """Return a listing of the files under ``root``, writing each when its row is first evaluated."""
    root = qualify_path(files_df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if {"", ".", ".."} & set(path.split("/")):
                    raise ValueError(f"not a plain relative path: {path!r}")
                file_system, target = locate(f"{root}/{path}")
                # A task retry must not truncate a file that other tasks may already be reading.
                if file_system.get_file_info(target).size == content.as_buffer().size:
                    continue
                file_system.create_dir(posixpath.dirname(target))
                with file_system.open_output_stream(target, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield batch.drop_columns("content")

    written_df = files_df.mapInArrow(write_partition, files_df.drop("content").schema)
    return written_df.selectExpr("*", f"concat({literal(root)}, '/', path) AS uri")


def with_current_file_size(files_df: DataFrame) -> DataFrame:
    """Add ``size_bytes``, the current size of the file at each row's ``uri``, or null if missing."""

    def add_file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = map(locate, batch["uri"].to_pylist())
            sizes = [
                file_system.get_file_info(path).size for file_system, path in locations
            ]
            yield batch.append_column("size_bytes", pa.array(sizes, pa.int64()))

    return files_df.mapInArrow(
        add_file_sizes, files_df.selectExpr("*", "bigint(NULL) AS size_bytes").schema
    )
