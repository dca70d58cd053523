"""Intermediate table storage and join keys for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpstage.session import session_defaults
from dumpstage.storage.folders import ScratchSpace

STEP_SETTINGS = {
    # A step's shuffle files are never read once its table is written, so delete them to free disk.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Rows can be megabytes each, and by default Parquet buffers 100 before checking the page size.
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Workspace(ScratchSpace):
    """Scratch tables in the shared checkpoint directory, written to minimize disk usage."""

    def write(self, rows: DataFrame, label: str, **metrics: str) -> tuple[str, dict]:
        with session_defaults(self.spark, STEP_SETTINGS):
            return super().write(rows, label, **metrics)

    def hand_over(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize a result so that it survives this workspace's cleanup."""
        return Workspace(self.spark).keep(rows, label)


def digest(value: Column | str) -> Column:
    """Return the first 128 bits of a value's SHA-256, for use as a compact shuffle key."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def document_key() -> Column:
    """Return a surrogate key that handles duplicate and null IDs. Only duplicate rows share a key."""
    return digest(F.concat_ws(":", F.to_json(F.struct("doc_id")), "text"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
