"""Reprocess quarantined records after the load rules have been corrected.

A load with quarantine saves each unit's column declarations and header in its report, so units can
be revalidated without their archives. Quarantined records are then parsed with the same expressions
as data file blocks. Only units that could not be scanned before are read again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpstage.errors import LoadRefused
from dumpstage.frames import run_in_parallel, aliased_columns, union_all
from dumpstage.functions.sql import identifier, literal
from dumpstage.functions.types import is_lossless_widening, to_spark_type
from dumpstage.operators import storing
from dumpstage.operators.catalogue import UNIT_KEY, validate_unit_schemas
from dumpstage.operators.delivery import Delivery
from dumpstage.operators.lanes import VOLUME_AGGS, DataVolume
from dumpstage.operators.records import get_rejected_records, parse_typed_rows
from dumpstage.operators.schemas import Evolution, define_tables
from dumpstage.operators.skew import balanced_join
from dumpstage.settings import LoadRules
from dumpstage.sources.archives import unlocked
from dumpstage.storage.folders import ScratchSpace
from dumpstage.storage.paths import verbatim
from dumpstage.storage.registry import Registry, VersionTable
from dumpstage.storage.warehouse import (
    LINEAGE_COLUMNS,
    REJECT_SCHEMA,
    REPORT_SCHEMA,
    Warehouse,
)

_DERIVED_COLUMNS = (
    "columns",
    "parent_types",
    "field_types",
    "defect",
    "status",
    "n_rejected",
)
_UNIT_COLUMNS = ("header", "field_types", "defect", "load_no", "unit_no")


def replay_quarantine(warehouse: Warehouse, rules: LoadRules) -> storing.LoadResult:
    """Replay all loads that kept a quarantine, as if they had run with ``rules``.

    Records that are now valid move from the quarantine to their tables; the rest stay with an
    updated reason. Units that can now be scanned are read from their original archive locations.
    Existing rows are preserved, so the new rules may only add columns and widen types; any other
    schema change is rejected. Everything is committed in one transaction. The result reports on all
    units, but counts only the newly added rows.
    """
    start_time = time.monotonic()
    folders = warehouse.folders
    with ScratchSpace(warehouse.spark) as scratch, warehouse.change() as draft:
        if not draft.replayable:
            raise LoadRefused("no load has kept a quarantine")
        previous_reports = warehouse.spark.read.parquet(
            *map(verbatim, map(folders.uri, draft.replayable))
        )
        is_current = " OR ".join(
            f"table_name <=> {literal(name)} AND load_no >= {draft.parents[name].since}"
            for name in rules.parents.keys() & draft.parents.keys()
        )
        units = _revalidate_units(
            previous_reports.filter(is_current or "false"), rules, scratch
        )
        _migrate_schemas(warehouse, draft, units, rules)

        needs_scan = "n_records IS NULL AND NOT was_damaged"
        units_to_scan = units.filter(needs_scan).drop("n_records", "n_malformed")
        units_to_scan, volume = scratch.measure(
            units_to_scan, "catalogue", **VOLUME_AGGS
        )
        delivery = Delivery(
            rules,
            units_to_scan,
            DataVolume(**volume),
            None,
            scratch,
            unlocked,
            start_time,
        )
        units = scratch.keep(
            units.filter(f"NOT ({needs_scan})").unionByName(delivery.validate()),
            "units",
        )
        added_counts = storing.run_per_version_table(
            units.filter("n_records > rows_loaded"),
            lambda name, pending, size: _reprocess_rejects(
                warehouse, delivery, draft.tables[name], pending, size
            ),
        )

        reject_folders = [
            folder for table in draft.tables.values() for folder in table.rejects
        ]
        outcomes = _compute_replay_outcomes(
            units, folders.read(REJECT_SCHEMA, *reject_folders)
        )
        skipped_units = previous_reports.filter(f"NOT ({is_current or 'false'})").drop(
            "rows_added"
        )
        report_folder, totals = folders.write(
            outcomes.unionByName(skipped_units, allowMissingColumns=True).hint(
                "rebalance"
            ),
            "report",
            n_rows="coalesce(sum(rows_added), 0)",
            n_failed=f"count(if({storing.HAS_FAILED}, rows_added, NULL))",
        )
        storing.check_written_row_count(sum(added_counts), totals["n_rows"])
        draft.reports = [
            name for name in draft.reports if name not in draft.replayable
        ] + [report_folder]
        draft.replayable = [report_folder]
        report_df = folders.read(f"{REPORT_SCHEMA}, rows_added bigint", report_folder)
        return storing.LoadResult.of(
            delivery, report_df.filter("rows_added IS NOT NULL"), totals
        )


def _revalidate_units(
    previous_reports: DataFrame, rules: LoadRules, scratch: ScratchSpace
) -> DataFrame:
    declared_units = previous_reports.selectExpr(
        "*",
        "columns AS entries",
        "true AS is_readable",
        "status = 'damaged' AS was_damaged",
    )
    units = validate_unit_schemas(
        declared_units.drop(*_DERIVED_COLUMNS, "rows_added"), rules
    )
    still_damaged = "was_damaged AND coalesce(defect, 'bad_header') = 'bad_header'"
    units, metrics = scratch.measure(
        units.withColumn("defect", F.expr(f"if({still_damaged}, 'damaged', defect)")),
        "units",
        lost="min(if(n_records IS NOT NULL AND defect IS NOT NULL, path, NULL))",
    )
    if metrics["lost"] is not None:
        raise LoadRefused(
            f"{metrics['lost']!r} is loaded, and could not be under the new rules"
        )
    return units.withColumn("was_scanned", F.col("n_records").isNotNull())


def _migrate_schemas(
    warehouse: Warehouse, draft: Registry, units: DataFrame, rules: LoadRules
) -> None:
    """Apply the corrected parent and version table schemas, rewriting tables whose types change."""
    new_registry = Registry()
    new_registry.create(
        {n: columns for n, columns in rules.parents.items() if n in draft.parents}
    )
    define_tables(new_registry, units, Evolution.WIDEN)
    for name, parent in new_registry.parents.items():
        if (
            dropped_columns := draft.parents[name].columns.keys()
            - parent.columns.keys()
        ):
            raise LoadRefused(
                f"parent {name!r} would lose its column {min(dropped_columns)!r}"
            )
        draft.parents[name].columns = parent.columns
    draft.tables = new_registry.tables | draft.tables

    def migrate_table(table: VersionTable) -> None:
        parent_columns = new_registry.parents[table.parent].columns
        old_columns = table.columns
        table.columns = (
            parent_columns
            | old_columns
            | new_registry.tables.get(table.name, table).columns
            | parent_columns
        )
        for name, old_type in old_columns.items():
            if not is_lossless_widening(table.columns[name], old_type):
                raise LoadRefused(
                    f"{name!r} of {table.name!r} cannot become {table.columns[name]}"
                )
        casts = {
            name: F.col(identifier(name)).cast(to_spark_type(table.columns[name]))
            for name, old_type in old_columns.items()
            if to_spark_type(old_type) != to_spark_type(table.columns[name])
        }
        if casts and table.segments:
            rows = warehouse.read(
                table, {**LINEAGE_COLUMNS, **old_columns}
            ).withColumns(casts)
            table.segments = [warehouse.folders.write(rows, table.name)[0]]

    tables = [
        table for table in draft.tables.values() if table.parent in new_registry.parents
    ]
    run_in_parallel(warehouse.spark, migrate_table, tables)


def _reprocess_rejects(
    warehouse: Warehouse,
    delivery: Delivery,
    table: VersionTable,
    units: DataFrame,
    volume: DataVolume,
) -> int:
    """Append the now-valid records to a table, quarantine the rest, and return the count added."""
    folders = warehouse.folders
    fmt = delivery.rules.format
    quarantined = folders.read(REJECT_SCHEMA, *table.rejects)
    # Rules never affect how a record is split into fields, so malformed records are not retried.
    bad_values, malformed = (
        quarantined.filter(f"reason {op} 'bad_value'") for op in ("=", "<>")
    )
    unit_metadata = units.withColumn("defect", F.lit("bad_value")).select(
        *UNIT_KEY, *_UNIT_COLUMNS
    )
    blocks = balanced_join(bad_values, unit_metadata, UNIT_KEY, "inner").selectExpr(
        *UNIT_KEY, *_UNIT_COLUMNS, "record AS text", "record_no - 1 AS records_before"
    )
    new_blocks = delivery.blocks(units.filter("NOT was_scanned"), _UNIT_COLUMNS, volume)
    blocks = blocks.unionByName(new_blocks, allowMissingColumns=True)
    rows = parse_typed_rows(
        blocks,
        fmt,
        table.columns,
        storing.LINEAGE_EXPRS,
        sources=table.sources,
        skip_faulty=True,
    )
    segment, metrics = folders.write(rows, table.name, n_rows="count(1)")
    if metrics["n_rows"]:
        table.segments.append(segment)
    else:
        folders.discard(segment)
    rejects = union_all([malformed, get_rejected_records(blocks, fmt)])
    table.rejects = [folders.write(rejects, "rejects")[0]]
    return metrics["n_rows"]


def _compute_replay_outcomes(units: DataFrame, quarantined: DataFrame) -> DataFrame:
    reject_counts = quarantined.groupBy(*UNIT_KEY).agg(
        *aliased_columns(n_rejected="count_if(piece_no = 1)")
    )
    status_expr = """coalesce(defect, CASE WHEN n_malformed > 0 THEN 'bad_record'
        WHEN n_rejected > 0 THEN 'bad_value' ELSE 'loaded' END)"""
    rows_loaded_expr = "coalesce(n_records, 0) - coalesce(n_rejected, 0)"
    return units.join(reject_counts, list(UNIT_KEY), "left").selectExpr(
        "* EXCEPT (rows_loaded, was_damaged, was_scanned)",
        f"{status_expr} AS status",
        f"{rows_loaded_expr} - rows_loaded AS rows_added",
        f"{rows_loaded_expr} AS rows_loaded",
    )
