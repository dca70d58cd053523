"""SQL expressions for extracting metadata from archive and archive member names."""

from __future__ import annotations

from dumpstage.functions.sql import literal, regex_full_match
from dumpstage.settings import DumpFormat

_LAST_EXTENSION = literal(r"\.[^./]*\z")
_LAST_PATH_SEGMENT = literal(r"/?[^/]*\z")


def file_name(path: str) -> str:
    """Return the part of a path after its last slash."""
    return f"substring_index({path}, '/', -1)"


def folder_name(path: str) -> str:
    """Return the part of a path before its last slash."""
    return f"regexp_replace({path}, {_LAST_PATH_SEGMENT}, '')"


def is_archive_name(name: str) -> str:
    """Check that a file name ends in ``.zip`` and is not hidden by a leading dot or underscore."""
    return regex_full_match(name, r"(?s)[^._].*\.zip")


def extract_app(archive_name: str) -> str:
    """Extract the source database name, e.g. ``shop`` from ``shop_V2.1.zip``."""
    return f"substring_index(substring_index({archive_name}, '.', 1), '_', 1)"


def extract_version(archive_name: str, fmt: DumpFormat) -> str:
    """Extract the application version, e.g. ``v2`` from ``shop_V2.1.zip``, or null if absent."""
    return f"nullif(lower(regexp_extract({archive_name}, {literal(fmt.version_pattern)}, 1)), '')"


def normalize_version(label: str) -> str:
    """Normalize free text to a version string that is valid in an archive name."""
    return (
        f"coalesce(nullif(regexp_replace(lower({label}), '[^a-z0-9]', ''), ''), 'none')"
    )


def infer_dialect(name: str, fmt: DumpFormat) -> str:
    """Return the configured dialect, else SQL Server if the name contains ``lms``, else MySQL."""
    if fmt.dialect is not None:
        return literal(fmt.dialect)
    return f"if(contains({name}, 'lms'), 'mssql', 'mysql')"


def is_manifest(member: str, fmt: DumpFormat) -> str:
    """Check whether the second dot-separated token of a member name is the manifest extension."""
    return f"(split_part({member}, '.', 2) = {literal(fmt.manifest_extension)})"


def extract_table_name(member: str) -> str:
    """Extract the table name from a member name, e.g. ``users`` from ``export/Users.json``."""
    return f"lower(regexp_replace({file_name(member)}, {_LAST_EXTENSION}, ''))"


def data_file_for_manifest(manifest_path: str, fmt: DumpFormat) -> str:
    """Return a manifest's data file path, e.g. ``export/Users.dat`` for ``export/Users.json``."""
    stem = f"regexp_replace({manifest_path}, {_LAST_EXTENSION}, '')"
    return f"concat({stem}, {literal('.' + fmt.data_extension)})"
