"""Exceptions raised during a load."""

from __future__ import annotations

from pyspark.sql import DataFrame


class LoadRefused(Exception):
    """The entire load was rejected. No table was modified."""


class UnitsFailed(Exception):
    """The load finished, but some units failed and added no rows. See ``report`` for details."""

    def __init__(self, n_failed: int, report: DataFrame):
        super().__init__(
            f"{n_failed} unit(s) could not be loaded; all others are stored"
        )
        self.report = report


class StorageError(Exception):
    """A read from storage failed. Unlike file corruption, this error is retryable."""


class RecordTooLong(Exception):
    """A well-formed record exceeds Spark's maximum value size. No table was modified."""


class ConcurrentModificationError(Exception):
    """Another writer modified the table first. The conflicting change was not committed."""
