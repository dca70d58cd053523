"""Jobs that run a single load step to inspect its output. None of them persists a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dumpstage.functions.manifests import deduplicate_entries
from dumpstage.functions.names import extract_table_name
from dumpstage.operators import catalogue
from dumpstage.operators.catalogue import IS_UNIT, UNIT_KEY
from dumpstage.operators.records import misfits, split_fields
from dumpstage.plans.inputs import (
    MAIN_FOLDER,
    read_catalogue,
    read_delivery,
    materialize_folder,
    read_archives,
)
from dumpstage.settings import DumpFormat, LoadRules
from dumpstage.sources.files import list_folder
from dumpstage.sources.tables import DEFAULT_DUMP_FORMAT, read_parents, read_rules
from dumpstage.storage.folders import ScratchSpace


def archive_discover(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """List a folder's dump archives with metadata parsed from their names, without opening them."""
    listing = list_folder(
        spark, materialize_folder(ScratchSpace(spark), data_dir, folder)
    )
    return catalogue.find_archives(listing, DumpFormat()).select(
        "path", "size_bytes", "app", "version", "dialect"
    )


def archive_members(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """List the members of each readable archive with their sizes and their role in a load."""
    rules = LoadRules(read_parents(spark, data_dir))
    archives = read_archives(spark, data_dir, rules, folder, schemas=False)
    return catalogue.list_members(archives, rules).select(
        "path", "member", "size_bytes", "packed_bytes", "member_role"
    )


def manifest_filter(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """List the archive members that are manifests, with the table that each describes."""
    members = archive_members(spark, data_dir, folder=folder)
    return members.filter("member_role IN ('unit', 'unregistered')").selectExpr(
        "path",
        "member AS manifest",
        f"{extract_table_name('member')} AS table_name",
        "member_role = 'unit' AS is_unit",
    )


def registered_only(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """List the manifests that a load processes: those with a registered parent table."""
    return (
        manifest_filter(spark, data_dir, folder=folder)
        .filter("is_unit")
        .drop("is_unit")
    )


def load_catalogue(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """List every unit to be loaded, with its version table and data file."""
    rules = LoadRules(read_parents(spark, data_dir))
    archives = read_archives(spark, data_dir, rules, folder, schemas=False)
    units = catalogue.find_units(archives, rules).filter(IS_UNIT)
    return units.selectExpr(
        *UNIT_KEY,
        "version",
        "table_name",
        "version_table",
        "data_file",
        "data_bytes IS NOT NULL AS has_data_file",
    )


def _read_manifest_entries(
    spark: SparkSession, data_dir: str, folder: str, rules: LoadRules
) -> DataFrame:
    units = catalogue.find_units(read_archives(spark, data_dir, rules, folder), rules)
    return catalogue.with_entries(units, rules.format)


def manifest_scan(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """Return the entries of every valid manifest exactly as declared."""
    units = _read_manifest_entries(spark, data_dir, folder, read_rules(spark, data_dir))
    return units.selectExpr(
        *UNIT_KEY, "posexplode(entries) AS (place, entry)"
    ).selectExpr(*UNIT_KEY, "place + 1 AS entry_no", "entry.*")


def manifest_last_wins(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """Deduplicate each manifest's columns by name, keeping the first position and the last type."""
    units = _read_manifest_entries(spark, data_dir, folder, read_rules(spark, data_dir))
    return units.selectExpr(*UNIT_KEY, f"inline({deduplicate_entries('entries')})")


def translate_types(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """Map each manifest's columns to warehouse types using the dialect's type map."""
    rules = read_rules(spark, data_dir)
    units = catalogue.with_declared_columns(
        _read_manifest_entries(spark, data_dir, folder, rules), rules
    )
    return units.selectExpr(*UNIT_KEY, "dialect", "inline(columns)").selectExpr(
        *UNIT_KEY,
        "column_name",
        "entry_no",
        "dialect",
        "source_type",
        "target_type",
        "target_type = 'binary' AS is_dropped",
    )


def drop_binary_columns(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """Return the schema of each dump table, excluding binary columns."""
    columns = translate_types(spark, data_dir, folder=folder).filter("NOT is_dropped")
    return columns.select(*UNIT_KEY, "entry_no", "column_name", "target_type")


def header_scan(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """List each data file's header columns with their positions, reading only the first line."""
    units = read_catalogue(spark, data_dir, folder)
    header_columns = units.selectExpr(
        *UNIT_KEY, "posexplode(header) AS (place, column_name)"
    )
    return header_columns.selectExpr(*UNIT_KEY, "place + 1 AS field_no", "column_name")


def align_by_header(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """Map the header fields of each uncorrupted data file to the columns of its table."""
    with read_delivery(spark, data_dir, folder) as delivery:
        intact_units = delivery.intact(delivery.catalogue.filter(catalogue.IS_READABLE))
        return delivery.result(catalogue.get_header_bindings(intact_units))


def dump_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = MAIN_FOLDER,
    fmt: DumpFormat = DEFAULT_DUMP_FORMAT,
) -> DataFrame:
    """Read the fields of every well-formed record as text, directly from the archives."""
    with read_delivery(spark, data_dir, folder, fmt=fmt) as delivery:
        blocks = delivery.blocks(delivery.scannable())
        return delivery.result(split_fields(blocks, fmt, (*UNIT_KEY, "record_no")))


def strict_cast(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = MAIN_FOLDER,
    table: str = "user_assigned_courses",
) -> DataFrame:
    """Return typed rows with lineage from one parent table's valid units, without a warehouse."""
    with read_delivery(spark, data_dir, folder, table=table) as delivery:
        return delivery.result(
            delivery.rows(delivery.sound(), delivery.rules.parents[table], UNIT_KEY)
        )


def strict_cast_errors(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """Report values that cannot be cast to their column's type, so the sender can fix them."""
    with read_delivery(spark, data_dir, folder) as delivery:
        # Corruption is only detected at end of file, so materialize the few suspect records first.
        blocks = delivery.blocks(
            delivery.catalogue.filter("defect IS NULL"), wanted="'suspect'"
        )
        blocks = delivery.scratch.keep(blocks, "suspects")
        intact_blocks = blocks.join(
            blocks.filter("damaged").select(*UNIT_KEY), list(UNIT_KEY), "left_anti"
        )
        return delivery.result(misfits(intact_blocks, delivery.rules.format))
