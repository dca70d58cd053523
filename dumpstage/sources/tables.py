"""Input tables for the built-in jobs, each stored as ``<name>.parquet`` in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dumpstage.frames import run_in_parallel, collect_metadata
from dumpstage.functions.names import folder_name
from dumpstage.functions.sql import literal
from dumpstage.settings import Columns, DumpFormat, LoadRules

_FEED_BASE_SCHEMA = "change_id bigint, app_version string, changed_at timestamp_ntz, extracted_at timestamp_ntz"
_FILES_SCHEMA = "path string, modified_at timestamp_ntz, content binary"

# The producers of these dumps have agreed to use plain notation, so it is enforced.
DEFAULT_DUMP_FORMAT = DumpFormat(plain_notation=True)

SCHEMAS = {
    "dump_files": _FILES_SCHEMA,
    "site_dumps": _FILES_SCHEMA,
    "parent_columns": "table_name string, column_no int, column_name string, column_type string",
    "type_maps": "dialect string, source_type string, target_type string",
    "catalog_tables": """relation_id bigint, schema_name string, table_name string, kind string,
        partition_bound string""",
    "catalog_inherits": "child_id bigint, parent_id bigint",
    "instances": """instancecode string, region_name string, instance_name string,
        retired_at timestamp_ntz""",
    "rollouts": "instancecode string, app_version string, deployed_at timestamp_ntz",
    "source_users": f"""{_FEED_BASE_SCHEMA}, instancecode string, user_id string, email string,
        full_name string, department string, manager_id string, is_active boolean,
        created_at timestamp_ntz""",
    "source_courses": f"""{_FEED_BASE_SCHEMA}, instancecode string, course_id string, course_name string,
        course_category string, duration_min int, prerequisite_id string, description string""",
    "source_assignments": f"""{_FEED_BASE_SCHEMA}, instancecode string, user_id string, course_id string,
        assigned_date timestamp_ntz, completed_date timestamp_ntz, due_date date, status string,
        score double""",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_parents(spark: SparkSession, data_dir: str) -> dict[str, Columns]:
    """Read the parent table schemas defined in ``parent_columns``."""
    rows = collect_metadata(
        read_table(spark, data_dir, "parent_columns"), "parent columns"
    )
    parents: dict[str, dict[str, str]] = {}
    for row in sorted(rows):
        parents.setdefault(row.table_name, {})[row.column_name] = row.column_type
    return parents


def read_type_maps(spark: SparkSession, data_dir: str) -> dict[str, dict[str, str]]:
    """Read the source-to-target type mapping of each dialect in ``type_maps``."""
    rows = collect_metadata(
        read_table(spark, data_dir, "type_maps"), "type map entries"
    )
    type_maps: dict[str, dict[str, str]] = {}
    for row in sorted(rows):
        type_maps.setdefault(row.dialect, {})[row.source_type] = row.target_type
    return type_maps


def read_rules(
    spark: SparkSession, data_dir: str, dump_format: DumpFormat = DEFAULT_DUMP_FORMAT
) -> LoadRules:
    """Build load rules from the parent schemas, the type mappings and the given dump format."""
    readers = (read_parents, read_type_maps)
    return LoadRules(
        *run_in_parallel(spark, lambda reader: reader(spark, data_dir), readers),
        dump_format,
    )


def filter_by_folders(files_df: DataFrame, *folders: str) -> DataFrame:
    """Return a listing of the files directly under ``folders``, or all files if none are given."""
    # The prefix filter is pushed down to the Parquet scan, which can skip other folders' row groups.
    folder_filter = " OR ".join(
        f"startswith(path, {literal(folder + '/')}) AND {folder_name('path')} = {literal(folder)}"
        for folder in folders
    )
    return files_df.filter(folder_filter or "true").selectExpr(
        "path", "modified_at", "bigint(length(content)) AS size_bytes", "content"
    )


def read_files(
    spark: SparkSession, data_dir: str, *folders: str, table: str = "dump_files"
) -> DataFrame:
    """Read the listing of files delivered to ``folders``, including their content."""
    return filter_by_folders(read_table(spark, data_dir, table), *folders)
