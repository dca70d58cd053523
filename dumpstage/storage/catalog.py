"""Publish parent tables as Spark catalog views that SQL clients can query without this library.

Each view selects from an external table over the parent's data directories. A commit creates a new
external table and repoints the view to it, so readers see the change atomically and no session is
left with a stale file listing. No data is copied.
"""

from __future__ import annotations

import hashlib
import json
import re

from pyspark.sql import SparkSession

from dumpstage.errors import LoadRefused
from dumpstage.functions.sql import identifier
from dumpstage.functions.types import to_spark_schema
from dumpstage.storage.paths import verbatim
from dumpstage.storage.registry import Registry


def validate_metastore_names(registry: Registry) -> None:
    """Raise ``LoadRefused`` if a published schema or parent name is not valid in a metastore."""
    if registry.catalog_schema is not None:
        for name in (registry.catalog_schema, *registry.parents):
            if not re.fullmatch(r"\w+", name, re.ASCII):
                raise LoadRefused(
                    f"{name!r} cannot be published: use letters, digits and _"
                )


def publish(spark: SparkSession, root: str, registry: Registry) -> None:
    """Sync the catalog views with the current parent tables of the warehouse at ``root``."""
    schema = identifier(registry.catalog_schema)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    existing_tables = {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {schema}").collect()
        if row[0]
    }
    prefix = f"_files_{_fingerprint(root)}_"
    # Find external tables from earlier commits by prefix, including any orphaned by a crash.
    stale_tables = {
        name: name.split("_", 4)[4]
        for name in existing_tables
        if name.startswith(prefix)
    }
    for name, parent in registry.parents.items():
        segments = [
            folder for table in registry.children(name) for folder in table.segments
        ]
        external_table = f"{prefix}{_fingerprint(segments, parent.columns)}_{name}"
        if not stale_tables.pop(external_table, None):
            # The table location must exist, even if the table is empty.
            location = f"data/{{{','.join(segments)}}}" if segments else "registry"
            spark.catalog.createTable(
                f"{schema}.{identifier(external_table)}",
                f"{verbatim(root)}/{location}",
                "parquet",
                to_spark_schema(parent.columns),
                recursiveFileLookup="true",
                pathGlobFilter="*.parquet",
            )
        spark.sql(
            f"""{"ALTER" if name in existing_tables else "CREATE"} VIEW {schema}.{identifier(name)}
            AS SELECT * FROM {schema}.{identifier(external_table)}"""
        )
    for external_table, name in stale_tables.items():
        if name not in registry.parents:
            spark.sql(f"DROP VIEW IF EXISTS {schema}.{identifier(name)}")
        spark.sql(f"DROP TABLE {schema}.{identifier(external_table)}")


def _fingerprint(*values: object) -> str:
    return hashlib.sha256(json.dumps(values).encode()).hexdigest()[:12]
