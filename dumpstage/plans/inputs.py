"""Input readers and setup helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dumpstage.frames import ensure_min_partitions
from dumpstage.operators.catalogue import build_catalogue, find_archives
from dumpstage.operators.delivery import Delivery, open_delivery
from dumpstage.operators.feeds import (
    ASSIGNMENT_KEY,
    COURSE_KEY,
    USER_KEY,
    get_latest_rows,
)
from dumpstage.operators.loads import refresh
from dumpstage.operators.skew import balanced_join
from dumpstage.settings import DumpFormat, LoadRules
from dumpstage.sources.archives import with_members
from dumpstage.sources.files import land, make_folder
from dumpstage.sources.tables import (
    DEFAULT_DUMP_FORMAT,
    read_files,
    read_rules,
    read_table,
)
from dumpstage.storage.folders import ScratchSpace, new_scratch_folder
from dumpstage.storage.warehouse import Warehouse

# Folder names of the main delivery and the subsequent, late delivery.
MAIN_FOLDER = "drop"
LATE_FOLDER = "late"


def resolve_target_folder(spark: SparkSession, target: str | None, label: str) -> str:
    """Return ``target``, defaulting to a new folder under the shared checkpoint folder."""
    return target or new_scratch_folder(spark, label)


def open_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    """Open the warehouse at ``target``, or a new one if no target is given."""
    return Warehouse(spark, resolve_target_folder(spark, target, "warehouse"))


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    target: str | None,
    rules: LoadRules,
) -> Warehouse:
    """Open a warehouse and refresh it from one folder of ``dump_files``."""
    warehouse = open_warehouse(spark, target)
    refresh(read_files(spark, data_dir, folder), warehouse, rules)
    return warehouse


def materialize_folder(
    scratch: ScratchSpace, data_dir: str, folder: str, table: str = "dump_files"
) -> str:
    """Write one folder of a file table to scratch space as files and return the folder's URI."""
    root = scratch.uri(scratch.new("deliveries"))
    make_folder(f"{root}/{folder}")
    land(read_files(scratch.spark, data_dir, folder, table=table), root)
    return f"{root}/{folder}"


def read_archives(
    spark: SparkSession,
    data_dir: str,
    rules: LoadRules,
    *folders: str,
    schemas: bool = True,
) -> DataFrame:
    """Read the folders' archives and their members, plus manifests and headers if ``schemas``."""
    archives = ensure_min_partitions(
        find_archives(read_files(spark, data_dir, *folders), rules.format)
    )
    return with_members(archives, rules.format, rules.parents if schemas else ())


def read_catalogue(spark: SparkSession, data_dir: str, *folders: str) -> DataFrame:
    """Build the catalogue of the given folders, for jobs that need only metadata."""
    rules = read_rules(spark, data_dir)
    return build_catalogue(read_archives(spark, data_dir, rules, *folders), rules)


def read_delivery(
    spark: SparkSession,
    data_dir: str,
    *folders: str,
    table: str | None = None,
    fmt: DumpFormat = DEFAULT_DUMP_FORMAT,
) -> Delivery:
    """Open the folders as one delivery for reading records, optionally for one parent table."""
    rules = read_rules(spark, data_dir, fmt)
    listing = read_files(spark, data_dir, *folders)
    return open_delivery(listing, rules.only(table) if table else rules)


def read_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each user."""
    return get_latest_rows(read_table(spark, data_dir, "source_users"), USER_KEY)


def read_current_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each course."""
    return get_latest_rows(read_table(spark, data_dir, "source_courses"), COURSE_KEY)


def read_current_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each assignment."""
    return get_latest_rows(
        read_table(spark, data_dir, "source_assignments"), ASSIGNMENT_KEY
    )


def read_assignment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current assignments as user events with a ``moment`` timestamp and additive counts."""
    return read_current_assignments(spark, data_dir).selectExpr(
        *USER_KEY,
        "assigned_date AS moment",
        "1 AS n_assignments",
        "int(completed_date IS NOT NULL) AS n_completed",
    )


def join_dimension(
    assignments: DataFrame,
    data_dir: str,
    dimension: DataFrame,
    join_keys: Sequence[str],
) -> DataFrame:
    """Join assignments to the user or course dimension, handling skewed join keys."""
    change_feed = read_table(assignments.sparkSession, data_dir, "source_assignments")
    return balanced_join(assignments, dimension, join_keys, counted_in=change_feed)


def with_region(df: DataFrame, data_dir: str) -> DataFrame:
    """Add the ``region`` of each row's instance, or ``unknown`` if it is null or not found."""
    instances = read_table(df.sparkSession, data_dir, "instances")
    regions = instances.select("instancecode", "region_name")
    return balanced_join(df, regions, ["instancecode"]).selectExpr(
        "* EXCEPT (region_name)", "coalesce(region_name, 'unknown') AS region"
    )
