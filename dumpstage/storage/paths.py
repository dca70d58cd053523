"""Path and URI helpers that resolve locations consistently in Spark and in Python tasks."""

from __future__ import annotations

import os
import re

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# A path or URI in any form that Spark accepts.
Location = str | os.PathLike[str]

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.S
)

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_filesystem_cache: dict[str, tuple[arrow_fs.FileSystem, str]] = {}


def qualify_path(spark: SparkSession, path: Location) -> str:
    """Return ``path`` as an absolute URI, using Spark's default file system if it has no scheme."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toString()


def verbatim(uri: str) -> str:
    """Escape glob characters in ``uri`` so that Spark's readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)


def locate(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified URI to an Arrow file system and a path within it."""
    parts = _URI_PATTERN.fullmatch(uri)
    if parts is None:
        raise ValueError(f"not a qualified URI: {uri!r}")
    scheme = _ARROW_SCHEMES.get(parts["scheme"], parts["scheme"])
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), parts["path"]
    root_uri = f"{scheme}://{parts['authority'] or ''}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = arrow_fs.FileSystem.from_uri(root_uri)
    file_system, base_path = _filesystem_cache[root_uri]
    return file_system, base_path.rstrip("/") + parts["path"]


def list_folder(uri: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, path = locate(uri)
    entries = file_system.get_file_info(
        arrow_fs.FileSelector(path, allow_not_found=True)
    )
    return sorted(entry.base_name for entry in entries)
