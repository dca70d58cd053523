"""Derive version table schemas from a delivery and merge them with the existing schemas."""

from __future__ import annotations

from collections.abc import Iterable
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpstage.errors import LoadRefused
from dumpstage.frames import collect_metadata
from dumpstage.operators.catalogue import IS_DECLARED
from dumpstage.storage.registry import Registry, VersionTable
from dumpstage.storage.warehouse import RESERVED_NAMES

# The columns a unit declares in addition to its parent table's. Binary columns are not stored.
VERSION_ONLY_COLUMNS_EXPR = (
    "filter(columns, c -> NOT c.is_inherited AND c.target_type <> 'binary')"
)


class Evolution(Enum):
    """Schema evolution mode: how a load may alter an existing version table."""

    NONE = "leave its columns as they are"
    WIDEN = "add new columns"
    SIDE_BY_SIDE = (
        "add new columns, and store a second type of a column beside the first"
    )


def get_declared_columns(catalogue: DataFrame) -> DataFrame:
    """Return one row per declared unit and version-only column, or a row with nulls if it has none."""
    return catalogue.filter(IS_DECLARED).selectExpr(
        "*", f"inline_outer({VERSION_ONLY_COLUMNS_EXPR})"
    )


def define_tables(
    registry: Registry, catalogue: DataFrame, evolution: Evolution
) -> None:
    """Add the version tables and columns required by the declared units to a draft registry.

    Column declarations are deduplicated in Spark before they are collected. Columns are ordered by
    first appearance, so the result does not depend on the order in which files are listed.
    """
    distinct_columns = (
        get_declared_columns(catalogue)
        .groupBy("table_name", "version", "column_name", "target_type")
        .agg(
            F.expr(
                "min(struct(path, manifest, coalesce(entry_no, 0) AS entry_no)) AS first"
            )
        )
    )
    columns_by_table: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for row in sorted(
        collect_metadata(distinct_columns, "version table columns"),
        key=lambda r: r.first,
    ):
        columns = columns_by_table.setdefault((row.table_name, row.version), [])
        if row.column_name is not None:
            columns.append((row.column_name, row.target_type))
    for (parent, version), columns in sorted(columns_by_table.items()):
        define_table(registry, parent, version, columns, evolution)


def define_table(
    registry: Registry,
    parent: str,
    version: str,
    version_columns: Iterable[tuple[str, str]],
    evolution: Evolution,
) -> VersionTable:
    """Create a version table if missing, and add the (name, type) columns ``evolution`` allows.

    A column whose name is reserved, or already has another type, is stored as ``<name> as <type>``.
    """
    new_table = VersionTable(parent, version, dict(registry.parents[parent].columns))
    table = registry.tables.setdefault(new_table.name, new_table)
    if table.parent != parent or table.name in registry.parents:
        raise LoadRefused(f"the name {table.name!r} would stand for two tables")
    # Check for type conflicts even among declared columns that will not be added to the table.
    declared_types = dict(table.columns)
    for name, dtype in version_columns:
        existing_type = declared_types.setdefault(name, dtype)
        if existing_type != dtype and evolution is not Evolution.SIDE_BY_SIDE:
            raise LoadRefused(
                f"column {name!r} of {table.name!r} is both {existing_type} and {dtype}"
            )
        if table is not new_table and evolution is Evolution.NONE:
            continue
        if existing_type == dtype and name not in RESERVED_NAMES:
            table.columns[name] = dtype
        else:
            table.columns[f"{name} as {dtype}"] = dtype
            table.sources[f"{name} as {dtype}"] = name
    return table
