"""Spark session configuration tuned for loads. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # One load generates about as many classes as the default codegen cache holds, so every later
    # load in the session would have to recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark generates one method for all of a table's casts. Beyond a dozen columns it is too large to
# JIT-compile and runs at a third of the speed, unless Spark is configured to split it.
WIDE_TABLE_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def session_builder() -> SparkSession.Builder:
    """Return a session builder configured with ``DEFAULT_SPARK_CONF``."""
    return SparkSession.builder.appName("dumpstage").config(map=DEFAULT_SPARK_CONF)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
