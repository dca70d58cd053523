"""Maintenance of existing tables: deletes, compaction and column promotion."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from dumpstage.frames import run_in_parallel, collect_metadata
from dumpstage.functions.types import to_spark_schema, to_spark_type
from dumpstage.operators.skew import balanced_join
from dumpstage.storage.folders import ScratchSpace
from dumpstage.storage.registry import VersionTable
from dumpstage.storage.warehouse import LINEAGE_COLUMNS, Warehouse


def delete_from_parent(warehouse: Warehouse, parent: str, keys: DataFrame) -> None:
    """Atomically delete, from every version table, the rows that match ``keys`` on its columns."""
    with warehouse.change() as draft:
        parent_types = {
            name: to_spark_type(type_name)
            for name, type_name in draft.parents[parent].columns.items()
        }
        if any(parent_types.get(field.name) != field.dataType for field in keys.schema):
            raise ValueError(
                f"{keys.schema.simpleString()} is no part of parent {parent!r}"
            )
        delete_matching_rows(warehouse, draft.children(parent), keys)


def delete_matching_rows(
    warehouse: Warehouse, tables: Iterable[VersionTable], keys: DataFrame
) -> None:
    """Delete the rows that match ``keys`` from the given tables of a draft registry.

    A single scan of the key columns finds the affected segments, and only those are rewritten.
    """
    tables = [table for table in tables if table.segments]
    if not tables:
        return
    with ScratchSpace(warehouse.spark) as scratch:
        keys = scratch.keep(keys.distinct(), "keys")
        stored_keys = warehouse.folders.read(
            keys.schema, *(s for t in tables for s in t.segments)
        )
        segment_expr = (
            "split_part(replace(_metadata.file_path, '/_part=rows'), '/', -2)"
        )
        stored_keys = stored_keys.selectExpr("*", f"{segment_expr} AS _segment")
        matches = (
            stored_keys.distinct()
            .join(keys, keys.columns, "left_semi")
            .select("_segment")
        )
        matched_segments = {
            name for (name,) in collect_metadata(matches.distinct(), "segments")
        }

        def rewrite_segments(table: VersionTable) -> None:
            affected_segments = [
                segment for segment in table.segments if segment in matched_segments
            ]
            if affected_segments:
                rows = _read_segments(warehouse, table, affected_segments)
                remaining_rows = balanced_join(rows, keys, keys.columns, "left_anti")
                _replace(warehouse, table, affected_segments, remaining_rows)

        run_in_parallel(warehouse.spark, rewrite_segments, tables)


def compact(warehouse: Warehouse, max_segments: int = 1) -> None:
    """Compact the tables that appends have fragmented into more than ``max_segments`` segments.

    Adaptive query execution sizes the output files. Rows and their lineage are unchanged.
    """

    def compact_table(table: VersionTable) -> None:
        rows = _read_segments(warehouse, table, table.segments).hint("rebalance")
        _replace(warehouse, table, table.segments, rows)

    with warehouse.change() as draft:
        fragmented_tables = [
            t for t in draft.tables.values() if len(t.segments) > max_segments
        ]
        run_in_parallel(warehouse.spark, compact_table, fragmented_tables)


def promote_column(warehouse: Warehouse, parent: str, column: str) -> None:
    """Promote a version-specific column to the parent schema. This is a metadata-only change.

    The column is null in versions that lack it. Rules for later appends must list it in the parent.
    """
    with warehouse.change() as draft:
        parent_columns = draft.parents[parent].columns
        tables = draft.children(parent)
        types = {table.columns[column] for table in tables if column in table.columns}
        if len(types) != 1:
            raise ValueError(
                f"{column!r} needs one type in all versions, not {sorted(types)}"
            )
        parent_columns[column] = types.pop()
        for table in tables:
            table.columns = {**parent_columns, **table.columns}


def _read_segments(
    warehouse: Warehouse, table: VersionTable, segments: list[str]
) -> DataFrame:
    return warehouse.folders.read(
        to_spark_schema({**LINEAGE_COLUMNS, **table.columns}), *segments
    )


def _replace(
    warehouse: Warehouse, table: VersionTable, old_segments: list[str], rows: DataFrame
) -> None:
    new_segment, _ = warehouse.folders.write(rows, table.name)
    table.segments = [name for name in table.segments if name not in old_segments] + [
        new_segment
    ]
