"""Typed Parquet tables per application version, each also queryable through its parent table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpstage.frames import create_metadata_df, union_all
from dumpstage.functions.sql import identifier, literal
from dumpstage.functions.types import to_spark_schema
from dumpstage.settings import Columns
from dumpstage.storage import catalog
from dumpstage.storage.folders import FolderAllocator
from dumpstage.storage.journal import Journal
from dumpstage.storage.paths import Location, list_folder, qualify_path
from dumpstage.storage.registry import Registry, VersionTable

ACTIONS = ("create", "recreate", "purge")

# Link each stored row to its load unit's ledger entry. Version and parent tables hide these columns.
LINEAGE_COLUMNS = {"_load_no": "integer", "_unit_no": "bigint"}
VERSION_COLUMN = "_version"
RESERVED_NAMES = (*LINEAGE_COLUMNS, VERSION_COLUMN, "_note", "_part")

REPORT_SCHEMA = """path string, manifest string, modified_at timestamp_ntz, app string,
    version string, table_name string, version_table string, status string, n_records bigint,
    n_malformed bigint, rows_loaded bigint, load_no int, unit_no bigint"""
REJECT_SCHEMA = """path string, manifest string, record_no bigint, piece_no int, record string,
    reason string"""


class Warehouse:
    """A directory of parent and version tables that any later session can reopen by path."""

    def __init__(self, spark: SparkSession, root: Location):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.folders = FolderAllocator(spark, f"{self.root}/data")
        self._journal = Journal(f"{self.root}/registry")

    def registry(self) -> Registry:
        """Return a copy of the current warehouse metadata."""
        return Registry.from_json(self._journal.latest()[1])

    @contextmanager
    def change(self) -> Iterator[Registry]:
        """Edit the registry in a transaction that commits on exit and rolls back on failure.

        Data left unreferenced by the commit is deleted if this run wrote it; see ``leftovers``.
        """
        registry = self.registry()
        previous_folders = registry.data_folders()
        registry.number += 1
        with self.folders.undone_on_failure():
            yield registry
            catalog.validate_metastore_names(registry)
        self._journal.commit(registry.number - 1, asdict(registry))
        if registry.catalog_schema is not None:
            catalog.publish(self.spark, self.root, registry)
        self.folders.discard(*previous_folders - registry.data_folders())

    def apply(self, action: str, parents: Mapping[str, Columns]) -> list[str]:
        """Apply ``create``, ``recreate`` or ``purge`` to parent tables and their version tables.

        Returns the purged tables' directories that remain on disk because earlier runs wrote them.
        """
        if action not in ACTIONS:
            raise ValueError(f"action must be one of {ACTIONS}, not {action!r}")
        with self.change() as registry:
            previous_folders = registry.data_folders()
            getattr(registry, action)(parents)
        orphaned_folders = (previous_folders - registry.data_folders()).intersection(
            list_folder(self.folders.root)
        )
        return [self.folders.uri(name) for name in sorted(orphaned_folders)]

    def publish_in(self, schema: str) -> None:
        """Publish every parent table as a view in the given schema of the Spark catalog.

        Every later commit, from any session, refreshes the views. They are permanent with a
        metastore, and otherwise last for the lifetime of the Spark application.
        """
        with self.change() as registry:
            if registry.catalog_schema not in (None, schema):
                raise ValueError(
                    f"the parents are published in {registry.catalog_schema!r} already"
                )
            registry.catalog_schema = schema

    def leftovers(self) -> list[str]:
        """Return the URIs of orphaned directories, which can be deleted while no load is running.

        A run only deletes what it wrote itself, so any data it replaces from earlier runs is
        orphaned. This also preserves the files read by queries that started before the commit.
        """
        registry = self.registry()
        in_use = registry.data_folders() | set(registry.reports)
        return [
            self.folders.uri(name)
            for name in list_folder(self.folders.root)
            if name not in in_use
        ]

    def read(self, table: VersionTable, columns: Columns) -> DataFrame:
        """Read the given columns of a version table, which may include ``LINEAGE_COLUMNS``."""
        return self.folders.read(to_spark_schema(columns), *table.segments)

    def table(self, name: str) -> DataFrame:
        """Read a version table or parent table by name."""
        registry = self.registry()
        if name in registry.parents:
            return self.parent(name).drop(VERSION_COLUMN)
        return self.read(registry.tables[name], registry.tables[name].columns)

    def parent(self, name: str) -> DataFrame:
        """Union all versions of a table, selecting the parent's columns plus ``_version``.

        Filtering on ``_version`` prunes the other versions' scans from the query plan.
        """
        registry = self.registry()
        columns = registry.parents[name].columns
        return union_all(
            self.read(table, columns).selectExpr(
                "*", f"{literal(table.version)} AS {VERSION_COLUMN}"
            )
            for table in registry.children(name) or [VersionTable(name, "", columns)]
        )

    def create_views(self, prefix: str = "") -> list[str]:
        """Register the current snapshot of each parent and version table as a temporary view."""
        registry = self.registry()
        table_names = [*registry.parents, *registry.tables]
        for name in table_names:
            self.table(name).createOrReplaceTempView(identifier(prefix + name))
        return [prefix + name for name in table_names]

    def describe(self) -> DataFrame:
        """Return one row of schema metadata per column of each version table."""
        registry = self.registry()
        rows = [
            (
                table.name,
                name,
                position,
                data_type,
                name in registry.parents[table.parent].columns,
            )
            for table in registry.tables.values()
            for position, (name, data_type) in enumerate(table.columns.items(), 1)
        ]
        schema = """version_table string, column_name string, column_no int, column_type string,
            is_inherited boolean"""
        return create_metadata_df(self.spark, rows, schema)

    def row_counts(self) -> DataFrame:
        """Return ``n_rows`` per ``table_name`` and ``version_table``, counted from the data files."""
        tables = self.registry().tables.values()
        zero_counts_df = create_metadata_df(
            self.spark,
            [(table.parent, table.name, 0) for table in tables],
            "table_name string, version_table string, weight int",
        )
        row_weight_dfs = [
            self.read(table, LINEAGE_COLUMNS).selectExpr(
                f"{literal(table.parent)} AS table_name",
                f"{literal(table.name)} AS version_table",
                "1 AS weight",
            )
            for table in tables
            if table.segments
        ]
        grouped = union_all([zero_counts_df, *row_weight_dfs]).groupBy(
            "table_name", "version_table"
        )
        return grouped.agg(F.sum("weight").alias("n_rows"))

    def unit_counts(self) -> DataFrame:
        """Return ``n_rows`` for each load unit with stored rows, counted from the data files."""
        segments = [
            name for table in self.registry().tables.values() for name in table.segments
        ]
        lineage_df = self.folders.read(
            to_spark_schema(LINEAGE_COLUMNS), *segments
        ).toDF("load_no", "unit_no")
        counts_df = lineage_df.groupBy(*lineage_df.columns).agg(
            F.count("*").alias("n_rows")
        )
        joined_df = counts_df.join(self.ledger(), lineage_df.columns, "left")
        return joined_df.select("path", "manifest", "n_rows")

    def ledger(self) -> DataFrame:
        """Return the load status of every unit submitted since its parent table was created.

        Skipped archives are included as well.
        """
        registry = self.registry()
        parent_filters = [
            f"table_name = {literal(name)} AND load_no >= {parent.since}"
            for name, parent in registry.parents.items()
        ]
        reports_df = self.folders.read(REPORT_SCHEMA, *registry.reports)
        return reports_df.filter(" OR ".join(["table_name IS NULL", *parent_filters]))

    def quarantine(self) -> DataFrame:
        """Return the quarantined records. Very long records are split into numbered chunks."""
        tables = self.registry().tables.values()
        return self.folders.read(
            REJECT_SCHEMA, *(name for t in tables for name in t.rejects)
        )
