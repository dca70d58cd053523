"""Warehouse metadata: parent tables, their version tables and their data directories."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from dumpstage.functions.types import to_spark_schema
from dumpstage.settings import Columns


@dataclass
class ParentTable:
    """The schema shared by all versions of a table. ``since`` is the commit that created it."""

    columns: dict[str, str]
    since: int


@dataclass
class VersionTable:
    """Metadata for the table of one application version.

    ``segments`` lists its data directories and ``rejects`` its rejected-record directories.
    ``sources`` maps each renamed column to its source header field.
    """

    parent: str
    version: str
    columns: dict[str, str]
    sources: dict[str, str] = field(default_factory=dict)
    segments: list[str] = field(default_factory=list)
    rejects: list[str] = field(default_factory=list)

    @property
    def name(self) -> str:
        """The version-prefixed table name, such as ``v2_users``."""
        return f"{self.version}_{self.parent}"

    @property
    def fields(self) -> dict[str, str]:
        """The column types, keyed by source header field name."""
        return {
            self.sources.get(name, name): data_type
            for name, data_type in self.columns.items()
        }


@dataclass
class Registry:
    """A snapshot of the warehouse metadata as of commit ``number``.

    ``marks`` holds the progress markers of restartable jobs. ``replayable`` is the subset of
    ``reports`` whose loads kept a quarantine. If ``catalog_schema`` is set, the parent tables are
    published under that schema in the Spark catalog.
    """

    number: int = 0
    parents: dict[str, ParentTable] = field(default_factory=dict)
    tables: dict[str, VersionTable] = field(default_factory=dict)
    reports: list[str] = field(default_factory=list)
    replayable: list[str] = field(default_factory=list)
    marks: dict[str, str | int] = field(default_factory=dict)
    catalog_schema: str | None = None

    @classmethod
    def from_json(cls, state: dict) -> Registry:
        """Deserialize a registry from the output of ``dataclasses.asdict``."""
        registry = cls(**state)
        registry.parents = {
            name: ParentTable(**attrs) for name, attrs in registry.parents.items()
        }
        registry.tables = {
            name: VersionTable(**attrs) for name, attrs in registry.tables.items()
        }
        return registry

    def children(self, parent: str) -> list[VersionTable]:
        """Return the version tables of a parent table."""
        return [table for table in self.tables.values() if table.parent == parent]

    def data_folders(self) -> set[str]:
        """Return the names of all directories that hold table data or rejected records."""
        return {
            name
            for table in self.tables.values()
            for name in table.segments + table.rejects
        }

    def create(self, parents: Mapping[str, Columns]) -> None:
        """Create the parent tables that do not exist yet, without any version tables."""
        for name, columns in parents.items():
            if not to_spark_schema(columns).names:
                raise ValueError(f"parent {name!r} needs a column, if only a dummy")
            if any(identifier != identifier.lower() for identifier in (name, *columns)):
                raise ValueError(
                    f"parent {name!r} and its columns need lower-case names"
                )
            self.parents.setdefault(name, ParentTable(dict(columns), self.number))

    def purge(self, parents: Iterable[str]) -> None:
        """Drop the given parent tables if they exist, along with their version tables."""
        for name in parents:
            self.parents.pop(name, None)
        self.tables = {
            n: table for n, table in self.tables.items() if table.parent in self.parents
        }
        if not self.parents:
            self.reports.clear()
            self.replayable.clear()
            self.marks.clear()

    def recreate(self, parents: Mapping[str, Columns]) -> None:
        """Drop and recreate the given parent tables."""
        self.purge(parents)
        self.create(parents)
