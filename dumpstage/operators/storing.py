"""Steps shared by all load modes: defining tables, and writing rows and the load report."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dumpstage.errors import LoadRefused, StorageError, UnitsFailed
from dumpstage.frames import run_in_parallel, collect_metadata, aliased_columns
from dumpstage.functions.sql import literal
from dumpstage.functions.types import to_spark_schema
from dumpstage.operators.catalogue import IS_READABLE
from dumpstage.operators.delivery import Delivery, with_validation_results
from dumpstage.operators.lanes import VOLUME_AGGS, DataVolume
from dumpstage.operators.records import (
    VALIDATION_STATS_TYPE,
    aggregate_validation_stats,
    rows_and_notes,
    parse_typed_rows,
)
from dumpstage.operators.schemas import Evolution, define_tables
from dumpstage.session import WIDE_TABLE_CONF, session_defaults
from dumpstage.storage.folders import FolderAllocator
from dumpstage.storage.registry import Registry, VersionTable
from dumpstage.storage.warehouse import LINEAGE_COLUMNS, REPORT_SCHEMA, Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# Let each task write rows and validation stats to two open files at once. Spark would otherwise
# sort them by the partition column first.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

HAS_FAILED = "status NOT IN ('loaded', 'superseded', 'no_units')"
LINEAGE_EXPRS = ("load_no AS _load_no", "unit_no AS _unit_no")

# Aggregations over a load report that produce the totals in ``LoadResult``.
LOAD_TOTAL_AGGS = {
    "n_rows": "coalesce(sum(rows_loaded), 0)",
    "n_failed": f"count(if({HAS_FAILED}, 1, NULL))",
}


@dataclass(frozen=True)
class LoadResult:
    """Summary of a load. ``report`` has one row per unit, and one per archive without units."""

    report: DataFrame
    n_rows: int
    n_failed: int
    seconds: float

    @classmethod
    def of(
        cls, delivery: Delivery, report: DataFrame, totals: Mapping[str, int]
    ) -> LoadResult:
        """Log and return the result of a delivery whose rows have just been written."""
        result = cls(report, **totals, seconds=time.monotonic() - delivery.opened_at)
        log_args = result.n_rows, result.seconds, result.n_failed
        log.info("loaded %d rows in %.1f s; %d unit(s) failed", *log_args)
        return result

    def raise_for_failures(self) -> LoadResult:
        """Raise ``UnitsFailed`` if any unit failed to load."""
        if self.n_failed:
            raise UnitsFailed(self.n_failed, self.report)
        return self


def prepare_tables(
    draft: Registry, delivery: Delivery, evolution: Evolution = Evolution.NONE
) -> None:
    """Define a delivery's parent and version tables in a draft registry, or raise ``LoadRefused``."""
    if evolution is not Evolution.SIDE_BY_SIDE and delivery.unversioned is not None:
        raise LoadRefused(f"the name of {delivery.unversioned!r} holds no version")
    draft.create(delivery.rules.parents)
    for name, columns in delivery.rules.parents.items():
        if draft.parents[name].columns != columns:
            raise LoadRefused(
                f"parent {name!r} is stored with other columns; recreate it first"
            )
    define_tables(draft, delivery.catalogue, evolution)


def with_outcome(units: DataFrame, success_status: str = "'loaded'") -> DataFrame:
    """Add ``status`` and ``rows_loaded`` to validated units that are loaded all-or-nothing."""
    return units.selectExpr(
        "*", f"coalesce(defect, {success_status}) AS status"
    ).selectExpr("*", "if(status = 'loaded', n_records, 0) AS rows_loaded")


def run_per_version_table(
    units: DataFrame, job: Callable[[str, DataFrame, DataVolume], Result]
) -> list[Result]:
    """Run ``job(name, table_units, volume)`` in parallel per version table of materialized units."""

    def run_job(table_stats: Row) -> Result:
        name, *sizes = table_stats
        return job(
            name, units.filter(f"version_table = {literal(name)}"), DataVolume(*sizes)
        )

    tables = collect_metadata(
        units.groupBy("version_table").agg(*aliased_columns(**VOLUME_AGGS)), "tables"
    )
    tables.sort(key=lambda table: -table.n_bytes)
    with session_defaults(
        units.sparkSession, WIDE_TABLE_CONF | _CONCURRENT_WRITER_CONF
    ):
        return run_in_parallel(units.sparkSession, run_job, tables)


def check_written_row_count(n_written: int, n_expected: int) -> None:
    """Fail before the commit if the written row count differs from the readers' count."""
    if n_written != n_expected:
        raise StorageError(
            f"{n_written} rows were written, but {n_expected} were to be loaded"
        )


def store_units(
    warehouse: Warehouse,
    draft: Registry,
    delivery: Delivery,
    outcomes: DataFrame,
    *,
    skip_faulty: bool = False,
) -> LoadResult:
    """Add the validated units' report to a draft, and the rows of those with ``rows_loaded > 0``."""
    outcomes = outcomes.withColumn("load_no", F.lit(draft.number))
    report_folder, totals = warehouse.folders.write(
        outcomes.hint("rebalance"), "report", **LOAD_TOTAL_AGGS
    )
    draft.reports.append(report_folder)

    def write_table(name: str, units: DataFrame, volume: DataVolume) -> int:
        table = draft.tables[name]
        rows = parse_typed_rows(
            delivery.blocks(units, ["defect", "load_no", "unit_no"], volume),
            delivery.rules.format,
            table.columns,
            LINEAGE_EXPRS,
            sources=table.sources,
            skip_faulty=skip_faulty,
        )
        segment, metrics = warehouse.folders.write(rows, name, n_rows="count(1)")
        table.segments.append(segment)
        return metrics["n_rows"]

    units_to_load = warehouse.folders.read(outcomes.schema, report_folder).filter(
        "rows_loaded > 0"
    )
    check_written_row_count(
        sum(run_per_version_table(units_to_load, write_table)), totals["n_rows"]
    )
    return LoadResult.of(
        delivery, warehouse.folders.read(REPORT_SCHEMA, report_folder), totals
    )


def validate_and_store(
    warehouse: Warehouse,
    draft: Registry,
    delivery: Delivery,
    success_status: str = "'loaded'",
) -> LoadResult:
    """Add a delivery's valid units and its report to a draft, reading each data file only once.

    Each block of records is validated, and written if it has no errors. Validation stats go to a
    separate partition of the same write. If a unit fails in a later block, the rows it has already
    written are rolled back by rewriting the affected files before the commit.
    """
    folders, segments = warehouse.folders, {}
    units = delivery.catalogue.withColumn("load_no", F.lit(draft.number))

    def stage_table(name: str, table_units: DataFrame, volume: DataVolume) -> None:
        table = draft.tables[name]
        read_mode_expr = "if(defect IS NULL, 'parsed', 'none')"
        fields = [
            (table.sources.get(column, column), dtype)
            for column, dtype in table.columns.items()
        ]
        blocks = delivery.blocks(
            table_units, ["load_no", "unit_no"], volume, read_mode_expr, fields
        )
        rows = rows_and_notes(
            blocks, delivery.rules.format, table.columns, LINEAGE_EXPRS, table.sources
        ).selectExpr("*", "if(_note IS NULL, 'rows', 'notes') AS _part")
        segment, metrics = folders.write(
            rows, name, partition_by="_part", n_rows="count(1) - count(_note)"
        )
        segments[segment] = _StagedSegment(table, metrics["n_rows"])

    run_per_version_table(units.filter(IS_READABLE), stage_table)
    block_stats = folders.read(
        f"_unit_no bigint, _note {VALIDATION_STATS_TYPE}",
        *(f"{name}/_part=notes" for name in segments),
    )
    unit_stats = aggregate_validation_stats(
        block_stats.withColumnRenamed("_unit_no", "unit_no"), "unit_no"
    )
    outcomes = with_outcome(
        with_validation_results(units, unit_stats, ["unit_no"]), success_status
    )
    report, totals = folders.write(
        outcomes.hint("rebalance"), "report", **LOAD_TOTAL_AGGS
    )
    draft.reports.append(report)
    report = folders.read(REPORT_SCHEMA, report)
    for name in segments:
        folders.discard_within(name, "_part=notes")
    if sum(segment.n_rows for segment in segments.values()) > totals["n_rows"]:
        _roll_back_failed_units(folders, segments, report.filter("status <> 'loaded'"))
    check_written_row_count(
        sum(segment.n_rows for segment in segments.values()), totals["n_rows"]
    )
    for name, segment in segments.items():
        if segment.n_rows:
            segment.table.segments.append(name)
        else:
            folders.discard(name)
    return LoadResult.of(delivery, report, totals)


@dataclass
class _StagedSegment:
    """A folder of rows that has been written but not yet added to its table."""

    table: VersionTable
    n_rows: int


def _roll_back_failed_units(
    folders: FolderAllocator,
    segments: dict[str, _StagedSegment],
    failed_units: DataFrame,
) -> None:
    """Delete files containing rows of failed units, rewriting their other rows to new segments."""
    affected_files = (
        folders.read("_unit_no bigint", *segments)
        .groupBy(
            "_unit_no",
            *aliased_columns(file="substring_index(_metadata.file_path, '/', -3)"),
        )
        .count()
        .join(failed_units.selectExpr("unit_no AS _unit_no"), "_unit_no")
    )
    files_by_segment: dict[str, list[Row]] = {}
    for row in collect_metadata(affected_files, "files with rows of failed units"):
        files_by_segment.setdefault(row.file.partition("/")[0], []).append(row)

    def rewrite_segment(name: str) -> None:
        table, (failed_unit_nos, files, failed_counts) = segments[name].table, zip(
            *files_by_segment[name]
        )
        rows = folders.read(
            to_spark_schema({**LINEAGE_COLUMNS, **table.columns}), *set(files)
        )
        valid_rows = rows.filter(
            f"_unit_no NOT IN ({', '.join(map(str, set(failed_unit_nos)))})"
        )
        new_segment, metrics = folders.write(valid_rows, table.name, n_rows="count(1)")
        folders.discard_within(name, *{file.partition("/")[2] for file in files})
        segments[new_segment] = _StagedSegment(table, metrics["n_rows"])
        segments[name].n_rows -= metrics["n_rows"] + sum(failed_counts)

    run_in_parallel(folders.spark, rewrite_segment, files_by_segment)
