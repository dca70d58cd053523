"""Reports on schema differences between versions and gaps in the load configuration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpstage.frames import with_columns_evaluated_once, aliased_columns
from dumpstage.functions import names
from dumpstage.functions.fields import parse_header, decode_cell
from dumpstage.functions.sql import literal, regex_full_match
from dumpstage.functions.types import conforms_to_type
from dumpstage.operators.catalogue import IS_DECLARED, find_archives, list_members
from dumpstage.operators.delivery import materialize_archives
from dumpstage.operators.lanes import VOLUME_AGGS, DataVolume, partition_into_lanes
from dumpstage.operators.records import split_records
from dumpstage.operators.schemas import VERSION_ONLY_COLUMNS_EXPR, get_declared_columns
from dumpstage.plans.inputs import (
    MAIN_FOLDER,
    LATE_FOLDER,
    read_catalogue,
    read_archives,
)
from dumpstage.settings import DumpFormat, LoadRules
from dumpstage.sources.archives import with_blocks, with_members
from dumpstage.sources.tables import DEFAULT_DUMP_FORMAT, read_files, read_parents
from dumpstage.storage.folders import ScratchSpace

# Candidate types for schema inference when a data file has no manifest, in order of precedence.
INFERRED_TYPES = ("bigint", "double precision", "boolean", "date", "timestamp")


def version_only_columns(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """List the columns each version adds to its parent table and whether all its units declare them."""
    units = read_catalogue(spark, data_dir, folder).filter(IS_DECLARED)
    counts = (
        units.selectExpr(
            "*", f"posexplode_outer({VERSION_ONLY_COLUMNS_EXPR}) AS (place, added)"
        )
        .groupBy("version", "table_name", "added.column_name", "added.target_type")
        .agg(
            *aliased_columns(
                n_units="count(1)", n_first="count_if(coalesce(place, 0) = 0)"
            )
        )
    )
    n_table_units = F.sum("n_first").over(Window.partitionBy("version", "table_name"))
    return (
        counts.withColumn("n_table_units", n_table_units)
        .filter("column_name IS NOT NULL")
        .selectExpr("* EXCEPT (n_first)", "n_units = n_table_units AS is_everywhere")
    )


def parent_column_candidates(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """List version-only columns, flagging as promotable those with the same type in all versions."""
    declared_columns = get_declared_columns(read_catalogue(spark, data_dir, folder))
    distinct_columns = declared_columns.select(
        "table_name", "version", "column_name", "target_type"
    ).distinct()
    table_window = Window.partitionBy("table_name")
    return (
        distinct_columns.withColumn(
            "version_no", F.dense_rank().over(table_window.orderBy("version"))
        )
        .withColumn("n_all", F.max("version_no").over(table_window))
        .filter("column_name IS NOT NULL")
        .groupBy("table_name", "column_name")
        .agg(
            *aliased_columns(
                n_versions="count(DISTINCT version)",
                n_all_versions="bigint(max(n_all))",
                types="sort_array(collect_set(target_type))",
            )
        )
        .selectExpr(
            "* EXCEPT (types)",
            "array_join(types, '|') AS target_types",
            "n_versions = n_all_versions AND size(types) = 1 AS can_promote",
        )
    )


def schema_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    folders: Sequence[str] = (MAIN_FOLDER, LATE_FOLDER),
) -> DataFrame:
    """Report the columns added, removed or retyped between consecutive numbered versions."""
    is_numbered = regex_full_match("version", "v[0-9]+")
    units = read_catalogue(spark, data_dir, *folders).filter(
        f"{IS_DECLARED} AND {is_numbered}"
    )
    schema_expr = "map_from_entries(collect_list(nvl2(column_name, struct(column_name, kind), NULL)))"
    schemas = (
        units.selectExpr("*", "inline_outer(filter(columns, c -> NOT c.is_inherited))")
        .groupBy("table_name", "version", "column_name")
        .agg(F.min("target_type").alias("kind"))
        .groupBy("table_name", "version")
        .agg(*aliased_columns(new=schema_expr))
    )
    # Sort by digit count, then lexicographically, to order version numbers of any length.
    version_number = F.expr("trim(LEADING 'v0' FROM version)")
    version_window = Window.partitionBy("table_name").orderBy(
        F.length(version_number), version_number, "version"
    )
    version_pairs = schemas.withColumns(
        {
            "old_version": F.lag("version").over(version_window),
            "old": F.lag("new").over(version_window),
        }
    )
    change_type = """CASE WHEN old[column_name] IS NULL THEN 'added'
        WHEN new[column_name] IS NULL THEN 'removed' ELSE 'retyped' END"""
    return (
        version_pairs.selectExpr(
            "*", "explode(array_union(map_keys(old), map_keys(new))) AS column_name"
        )
        .filter("old[column_name] IS DISTINCT FROM new[column_name]")
        .selectExpr(
            "table_name",
            "old_version",
            "version AS new_version",
            "column_name",
            f"{change_type} AS change_type",
            "old[column_name] AS old_type",
            "new[column_name] AS new_type",
        )
    )


def type_map_coverage(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """Report how each source type in use is mapped and how many units each unmapped type blocks."""
    blocking_columns = (
        "filter(columns, c -> c.rule_name = 'unknown' AND NOT c.is_inherited)"
    )
    units = read_catalogue(spark, data_dir, folder).selectExpr(
        "*", f"{blocking_columns} AS blocking"
    )
    is_first_blocker = (
        "entry_no = get(filter(blocking, c -> c.source_type = source_type), 0).entry_no"
    )
    return (
        units.selectExpr("dialect", "blocking", "inline(columns)")
        .groupBy("dialect", "source_type", "target_type", "rule_name")
        .agg(
            *aliased_columns(
                n_columns="count(1)", n_blocked_units=f"count_if({is_first_blocker})"
            )
        )
    )


def unregistered_tables(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """List the dump tables skipped for having no registered parent table, with their data size."""
    rules = LoadRules(read_parents(spark, data_dir))
    archives = read_archives(spark, data_dir, rules, folder, schemas=False)
    members = list_members(archives.filter("version IS NOT NULL"), rules)
    is_unregistered = "member_role = 'unregistered'"
    # Group by data file name to pair each manifest with its data file without a second scan.
    data_file = f"if({is_unregistered}, {names.data_file_for_manifest('member', rules.format)}, member)"
    return (
        members.selectExpr("*", f"{data_file} AS data_file")
        .groupBy("path", "app", "version", "data_file")
        .agg(
            *aliased_columns(
                n=f"count_if({is_unregistered})",
                size="max(if(member = data_file, size_bytes, 0))",
            )
        )
        .filter("n > 0")
        .groupBy(
            *aliased_columns(table_name=names.extract_table_name("data_file")),
            "version",
        )
        .agg(
            *aliased_columns(
                n_manifests="sum(n)",
                n_archives="count(DISTINCT path)",
                n_apps="count(DISTINCT app)",
                data_bytes="sum(n * size)",
            )
        )
    )


def _read_blocks_without_manifest(
    listing: DataFrame, fmt: DumpFormat, scratch: ScratchSpace
) -> DataFrame:
    """Read the blocks of data files that have no manifest, adding the parsed ``header``."""
    archives = with_members(
        materialize_archives(find_archives(listing, fmt), scratch), fmt
    )
    manifests = f"filter(members.name, m -> {names.is_manifest('m', fmt)})"
    expected_files = (
        f"transform({manifests}, m -> {names.data_file_for_manifest('m', fmt)})"
    )
    orphan_files = (
        with_columns_evaluated_once(archives, described=expected_files)
        .selectExpr("path", "uri", "described", "inline(members)")
        .filter(
            f"endswith(name, {literal('.' + fmt.data_extension)}) AND size_bytes > 0"
        )
        .filter("NOT array_contains(described, name)")
        .select("path", "uri", "name", "size_bytes", "crc")
        .toDF("path", "uri", "data_file", "data_bytes", "data_crc")
    )
    orphan_files, volume_stats = scratch.measure(orphan_files, "orphans", **VOLUME_AGGS)
    files = orphan_files.selectExpr(
        "*", "CAST(NULL AS array<string>) AS field_types", "'all' AS wanted"
    )
    blocks = with_blocks(
        partition_into_lanes(
            files, DataVolume(**volume_stats), DataVolume(**volume_stats)
        ),
        fmt,
    )
    return blocks.selectExpr("*", f"{parse_header('header_line', fmt)} AS header")


def infer_missing_manifests(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = MAIN_FOLDER,
    fmt: DumpFormat = DEFAULT_DUMP_FORMAT,
) -> DataFrame:
    """Infer column types for data files that have no manifest, scanning all of their values."""
    with ScratchSpace(spark) as scratch:
        blocks = _read_blocks_without_manifest(
            read_files(spark, data_dir, folder), fmt, scratch
        )
        return ScratchSpace(spark).keep(
            _infer_column_types(blocks, fmt), "inferred types"
        )


def _infer_column_types(blocks: DataFrame, fmt: DumpFormat) -> DataFrame:
    # Keep the end-of-file row: it supplies the column names of an empty file and flags corruption.
    fields = (
        split_records(blocks, fmt)
        .filter("well_formed IS NOT FALSE")
        .selectExpr("*", "posexplode(header) AS (slot, column_name)")
        .selectExpr("*", f"{decode_cell('cells[slot]', fmt)} AS value")
    )
    when_clauses = " ".join(
        f"WHEN every(value IS NULL OR {conforms_to_type('value', data_type, fmt)}) THEN '{data_type}'"
        for data_type in INFERRED_TYPES
    )
    return (
        fields.groupBy(
            "path",
            *aliased_columns(member="data_file", field_no="slot + 1"),
            "column_name",
        )
        .agg(
            *aliased_columns(
                n_filled="count(value)",
                inferred_type=f"CASE WHEN count(value) = 0 THEN 'text' {when_clauses} ELSE 'text' END",
                damaged="bool_or(damaged)",
            )
        )
        .filter("NOT damaged")
        .drop("damaged")
    )
