"""Audit jobs: preflight checks, profiling, duplicate detection, reconciliation and freshness."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpstage.errors import StorageError
from dumpstage.frames import aliased_columns
from dumpstage.functions.fields import get_field_by_name
from dumpstage.functions.names import folder_name
from dumpstage.functions.sql import literal
from dumpstage.operators.catalogue import IS_DECLARED, IS_UNIT, RECENCY_ORDER, UNIT_KEY
from dumpstage.operators.delivery import Delivery, open_delivery
from dumpstage.operators.loads import refresh
from dumpstage.operators.records import split_fields, split_records
from dumpstage.operators.schemas import VERSION_ONLY_COLUMNS_EXPR
from dumpstage.operators.skew import balanced_join
from dumpstage.operators.views import parent_counts
from dumpstage.plans.inputs import (
    MAIN_FOLDER,
    read_delivery,
    materialize_folder,
    open_warehouse,
)
from dumpstage.sources.archives import with_digest
from dumpstage.sources.files import list_folder
from dumpstage.sources.tables import read_rules, read_table
from dumpstage.storage.folders import ScratchSpace
from dumpstage.storage.warehouse import Warehouse

_FOLDER_EXPR = f"{folder_name('path')} AS folder"


def _find_rejection_reasons(catalogue: DataFrame) -> DataFrame:
    """Return ``path`` and ``refusal`` for each archive that would get its folder rejected."""
    declared_columns = catalogue.filter(IS_DECLARED).selectExpr(
        "path", _FOLDER_EXPR, "version_table", f"inline({VERSION_ONLY_COLUMNS_EXPR})"
    )
    column_key = ["folder", "version_table", "column_name"]
    type_conflicts = (
        declared_columns.groupBy(*column_key)
        .agg(F.expr("min(target_type) <> max(target_type) AS has_clash"))
        .filter("has_clash")
    )
    return (
        balanced_join(declared_columns, type_conflicts, column_key, "left_semi")
        .selectExpr("path", "'type_clash' AS refusal")
        .unionByName(
            catalogue.filter("version IS NULL").selectExpr("path", "defect AS refusal")
        )
        .distinct()
    )


def ingest_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run every folder, reporting which dumps would load and which folders would be rejected."""
    with read_delivery(spark, data_dir) as delivery:
        return delivery.result(_build_preflight_report(delivery))


def _build_preflight_report(delivery: Delivery) -> DataFrame:
    rejection_reasons = _find_rejection_reasons(delivery.catalogue)
    rejected_folders = rejection_reasons.selectExpr(
        _FOLDER_EXPR, "true AS is_refused"
    ).distinct()
    archives = (
        delivery.validate()
        .groupBy("path")
        .agg(
            *aliased_columns(
                n_units=f"count_if({IS_UNIT})",
                n_sound="count_if(defect IS NULL)",
                is_unreadable="bool_or(defect = 'unreadable')",
            )
        )
        .join(rejection_reasons, "path", "left")
        .selectExpr("*", _FOLDER_EXPR)
    )
    verdict_expr = """CASE WHEN refusal IS NOT NULL THEN refusal WHEN is_unreadable THEN 'unreadable'
        WHEN n_units = 0 THEN 'no_units' WHEN n_sound < n_units THEN 'faulty_units' ELSE 'ok' END"""
    return balanced_join(archives, rejected_folders, ["folder"]).selectExpr(
        "path",
        "folder",
        "n_units",
        "n_sound",
        f"{verdict_expr} AS verdict",
        "is_refused IS NOT NULL AS folder_refused",
    )


def dump_column_profile(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """Profile nulls, empty strings, distinct values and lengths per raw column and version table."""
    with read_delivery(spark, data_dir, folder) as delivery:
        return delivery.result(_profile_columns(delivery))


def _profile_columns(delivery: Delivery) -> DataFrame:
    blocks = delivery.blocks(delivery.scannable(), ["version_table"])
    return (
        split_fields(blocks, delivery.rules.format, ["version_table"])
        .groupBy("version_table", "column_name", "field_value")
        .count()
        .groupBy("version_table", "column_name")
        .agg(
            *aliased_columns(
                n_fields="sum(count)",
                n_null="sum(if(field_value IS NULL, count, 0))",
                n_empty="sum(if(field_value = '', count, 0))",
                n_multiline=r"sum(if(contains(field_value, '\n'), count, 0))",
                n_distinct="count(field_value)",
                max_length="max(length(field_value))",
            )
        )
    )


def duplicate_deliveries(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """Find byte-identical data files that an app has resent, with their duplicate row counts.

    Only files whose size and checksum match another file's are decompressed for comparison.
    """
    with read_delivery(spark, data_dir, folder) as delivery:
        return delivery.result(_find_duplicate_files(delivery))


def _find_duplicate_files(delivery: Delivery) -> DataFrame:
    checksum_key = ["app", "table_name", "data_bytes", "data_crc"]
    digest_key = ["app", "table_name", "digest"]
    units = delivery.catalogue.filter("defect IS NULL")
    duplicate_checksums = units.groupBy(*checksum_key).count().filter("count > 1")
    candidates = delivery.narrowed(
        units.join(duplicate_checksums, checksum_key, "left_semi")
    ).sound()
    files = candidates.select(
        *checksum_key, *UNIT_KEY, "uri", "data_file", "modified_at", "n_records"
    )
    digests = with_digest(
        files.repartition(files.sparkSession.sparkContext.defaultParallelism)
    )
    digests = delivery.scratch.keep(digests, "digests")
    originals = digests.groupBy(*digest_key).agg(
        F.expr(f"min({RECENCY_ORDER}) AS original")
    )
    return (
        balanced_join(digests, originals, digest_key)
        .filter(f"{RECENCY_ORDER} > original")
        .selectExpr(
            *UNIT_KEY,
            "table_name",
            "original.path AS original_path",
            "original.manifest AS original_manifest",
            "n_records",
        )
    )


def reconcile(validated_units: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compare row counts of validated units and warehouse files, raising on a mismatch."""
    source_counts = (
        validated_units.filter(IS_UNIT)
        .groupBy("table_name", "version_table")
        .agg(
            *aliased_columns(
                n_units="count(1)",
                n_failed_units="count(defect)",
                n_file_records="sum(n_records)",
                n_lost_records="sum(if(defect IS NULL, 0, n_records))",
            )
        )
    )
    stored_counts = warehouse.row_counts().withColumnRenamed("n_rows", "n_stored_rows")
    parent_row_counts = parent_counts(warehouse).withColumnRenamed(
        "n_rows", "n_parent_rows"
    )
    counts_match = """n_stored_rows = n_file_records - n_lost_records
        AND n_parent_rows = sum(n_stored_rows) OVER (PARTITION BY table_name)"""
    counts = (
        source_counts.join(stored_counts, ["table_name", "version_table"], "full")
        .join(parent_row_counts, "table_name", "left")
        .fillna(0)
        .selectExpr("* EXCEPT (table_name)", f"{counts_match} AS agrees")
    )
    counts, metrics = ScratchSpace(warehouse.spark).measure(
        counts, "reconciliation", wrong="min(if(agrees, NULL, version_table))"
    )
    if metrics["wrong"] is not None:
        raise StorageError(f"{metrics['wrong']!r} does not hold the rows of its dumps")
    return counts.drop("agrees")


def load_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = MAIN_FOLDER,
    target: str | None = None,
) -> DataFrame:
    """Load a delivery, then recount its dumps and tables to verify that no valid row is missing."""
    rules = read_rules(spark, data_dir)
    warehouse = open_warehouse(spark, target)
    with ScratchSpace(spark) as scratch:
        listing = list_folder(spark, materialize_folder(scratch, data_dir, folder))
        refresh(listing, warehouse, rules)
        with open_delivery(listing, rules) as delivery:
            return reconcile(delivery.validate(), warehouse)


def dump_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = MAIN_FOLDER,
    today: date = date(2024, 10, 1),
) -> DataFrame:
    """Report the age and version of the latest valid dump per active instance and parent table.

    Each row also includes the version that the instance should be running as of ``today``.
    """
    with read_delivery(spark, data_dir, folder) as delivery:
        return delivery.result(_build_freshness_report(delivery, data_dir, today))


def _build_freshness_report(
    delivery: Delivery, data_dir: str, today: date
) -> DataFrame:
    spark = delivery.scratch.spark
    fmt = delivery.rules.format
    today_expr = f"DATE '{today}'"
    unit_columns = (*UNIT_KEY, "app", "table_name", "modified_at", "version")
    latest_dumps = (
        split_records(delivery.blocks(delivery.sound(), unit_columns), fmt)
        .selectExpr(
            *unit_columns,
            f"{get_field_by_name(literal('instancecode'), fmt)} AS instancecode",
        )
        .distinct()
        .groupBy("instancecode", "table_name")
        .agg(
            *aliased_columns(
                n_apps="count(DISTINCT app)",
                newest_at="max(modified_at)",
                dumped_version=f"max_by(version, {RECENCY_ORDER})",
            )
        )
    )
    deployed_versions = (
        read_table(spark, data_dir, "rollouts")
        .filter(f"CAST(deployed_at AS date) < {today_expr}")
        .groupBy("instancecode")
        .agg(
            F.expr(
                "max(struct(deployed_at, app_version)).app_version AS deployed_version"
            )
        )
    )
    parent_literals = ", ".join(map(literal, delivery.rules.parents))
    return (
        read_table(spark, data_dir, "instances")
        .filter("retired_at IS NULL")
        .selectExpr("instancecode", f"explode(array({parent_literals})) AS table_name")
        .join(latest_dumps, ["instancecode", "table_name"], "left")
        .join(deployed_versions, "instancecode", "left")
        .selectExpr(
            "instancecode",
            "table_name",
            "coalesce(n_apps, 0) AS n_apps",
            "newest_at",
            "dumped_version",
            f"datediff({today_expr}, CAST(newest_at AS date)) AS age_days",
            "deployed_version",
        )
    )
