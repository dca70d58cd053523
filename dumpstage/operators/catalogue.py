"""Build the catalogue of units to load from a file listing.

A *unit* is one table in one archive: a manifest whose table has a parent table, plus its data file.
A unit's metadata depends only on its own archive and the load rules. Each step therefore just
adds columns to the unit's row, and building the catalogue requires no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dumpstage.frames import with_columns_evaluated_once, aliased_columns
from dumpstage.functions import names
from dumpstage.functions.fields import parse_header
from dumpstage.functions.manifests import (
    extract_entries,
    deduplicate_entries,
    parse_manifest,
)
from dumpstage.functions.sql import is_one_of, lookup_map
from dumpstage.functions.types import is_known_type, map_source_type
from dumpstage.settings import DumpFormat, LoadRules

UNIT_KEY = ("path", "manifest")

# Sort key for units: a greater value means a newer unit.
RECENCY_ORDER = "struct(modified_at, path, manifest)"

# Predicates on catalogue rows. An archive without units has one row, with an empty manifest.
IS_UNIT = "(manifest <> '')"
IS_DECLARED = f"({IS_UNIT} AND (defect IS NULL OR defect NOT IN ('bad_manifest', 'unknown_type')))"
# A file with a bad header is still checked for corruption, which is the more severe defect.
IS_READABLE = "(defect IS NULL OR defect = 'bad_header')"


def find_archives(listing: DataFrame, fmt: DumpFormat) -> DataFrame:
    """Filter a listing to archives and derive ``app``, ``version`` and ``dialect`` from their names."""
    file_name = names.file_name("path")
    return listing.filter(
        f"{names.is_archive_name(file_name)} AND size_bytes > 0"
    ).selectExpr(
        "*",
        f"{names.extract_app(file_name)} AS app",
        f"{names.extract_version(file_name, fmt)} AS version",
        f"{names.infer_dialect(file_name, fmt)} AS dialect",
    )


def _is_unit_expr(member: str, rules: LoadRules) -> str:
    is_registered = is_one_of(names.extract_table_name(member), rules.parents)
    return f"(version IS NOT NULL AND {names.is_manifest(member, rules.format)} AND {is_registered})"


def list_members(archives: DataFrame, rules: LoadRules) -> DataFrame:
    """Return one row per member of the opened archives, with its ``member_role`` in the load."""
    manifests = f"filter(members.name, m -> {_is_unit_expr('m', rules)})"
    data_files = f"transform({manifests}, m -> {names.data_file_for_manifest('m', rules.format)})"
    members = with_columns_evaluated_once(archives, data_files=data_files).selectExpr(
        "path", "app", "version", "data_files", "inline(members)"
    )
    role_expr = f"""CASE
        WHEN {_is_unit_expr("name", rules)} THEN 'unit'
        WHEN {names.is_manifest("name", rules.format)} THEN 'unregistered'
        WHEN array_contains(data_files, name) THEN 'data'
        ELSE 'other' END"""
    metadata_cols = ("path", "app", "version", "size_bytes", "packed_bytes")
    return members.select(
        *metadata_cols, *aliased_columns(member="name", member_role=role_expr)
    )


def find_units(archives: DataFrame, rules: LoadRules) -> DataFrame:
    """Return one row per unit in the opened archives, plus one per archive without units."""
    archive_cols = [
        name for name in archives.columns if name not in ("members", "size_bytes")
    ]
    manifests = archives.selectExpr(
        "*",
        f"explode_outer(filter(members, m -> {_is_unit_expr('m.name', rules)})) AS found",
    )
    manifests = with_columns_evaluated_once(
        manifests,
        table_name=names.extract_table_name("found.name"),
        data_file=names.data_file_for_manifest("found.name", rules.format),
    )
    manifests_with_data = manifests.selectExpr(
        "*", "explode_outer(filter(members, m -> m.name = data_file)) AS data"
    )
    return manifests_with_data.selectExpr(
        *archive_cols,
        "members IS NOT NULL AS is_readable",
        "coalesce(found.name, '') AS manifest",
        "table_name",
        "concat(version, '_', table_name) AS version_table",
        "data_file",
        "data.size_bytes AS data_bytes",
        "data.crc AS data_crc",
        "found.text AS manifest_text",
        "data.text AS header_line",
    )


def with_entries(units: DataFrame, fmt: DumpFormat) -> DataFrame:
    """Add the ``entries`` parsed from each unit's manifest, or null if it is not a valid entry list."""
    documents = with_columns_evaluated_once(
        units, document=parse_manifest("manifest_text", fmt)
    )
    return with_columns_evaluated_once(
        documents, entries=extract_entries("document")
    ).drop("document")


def with_declared_columns(units: DataFrame, rules: LoadRules) -> DataFrame:
    """Add the ``columns`` declared by the manifest entries, typed using the dialect's type map."""
    units = with_columns_evaluated_once(
        units,
        declarations=deduplicate_entries("entries"),
        parent_types=lookup_map("table_name", rules.parents),
        type_map=lookup_map("dialect", rules.type_maps),
    )
    columns_expr = f"""zip_with(
        declarations,
        transform(declarations.source_type, declared -> {map_source_type("declared", "type_map")}),
        (declaration, outcome) -> named_struct(
            'column_name', declaration.column_name,
            'entry_no', declaration.entry_no,
            'source_type', declaration.source_type,
            'rule_name', outcome.rule_name,
            'target_type', outcome.target_type,
            'is_inherited', parent_types[declaration.column_name] IS NOT NULL))"""
    return with_columns_evaluated_once(units, columns=columns_expr).drop(
        "declarations", "type_map"
    )


def with_header(units: DataFrame, fmt: DumpFormat) -> DataFrame:
    """Add ``header``, the column names parsed from each data file's header line."""
    header_expr = f"if(data_bytes = 0 AND header_line = '', array(), {parse_header('header_line', fmt)})"
    return with_columns_evaluated_once(units, header=header_expr)


def build_catalogue(archives: DataFrame, rules: LoadRules) -> DataFrame:
    """Return the units of the opened archives, with the first ``defect`` found before reading records."""
    units = with_header(
        with_entries(find_units(archives, rules), rules.format), rules.format
    )
    return validate_unit_schemas(units.drop("manifest_text", "header_line"), rules)


def validate_unit_schemas(units: DataFrame, rules: LoadRules) -> DataFrame:
    """Add ``columns``, ``field_types`` and ``defect`` to units that have ``entries`` and ``header``.

    The parent table's type takes precedence over the manifest's. A column in neither has a null type.
    """
    declared_type = (
        "get(columns.target_type, int(array_position(columns.column_name, name)) - 1)"
    )
    units = with_columns_evaluated_once(
        with_declared_columns(units, rules),
        field_types=f"transform(header, name -> coalesce(parent_types[name], {declared_type}))",
    )
    defect_expr = f"""CASE
        WHEN version IS NULL THEN 'no_version'
        WHEN NOT is_readable THEN 'unreadable'
        WHEN NOT {IS_UNIT} THEN 'no_units'
        WHEN columns IS NULL THEN 'bad_manifest'
        WHEN exists(columns, c -> NOT c.is_inherited AND NOT {is_known_type("c.target_type")})
            THEN 'unknown_type'
        WHEN data_bytes IS NULL THEN 'no_data_file'
        WHEN header IS NULL THEN 'damaged'
        WHEN size(header) = 0
            OR size(array_distinct(header)) < size(header)
            OR exists(field_types, t -> t IS NULL) THEN 'bad_header'
        END"""
    return with_columns_evaluated_once(units, defect=defect_expr).drop(
        "is_readable", "entries"
    )


def get_header_bindings(catalogue: DataFrame) -> DataFrame:
    """Return the binding status of each column in each unit's header, manifest or parent table."""
    all_names = (
        "array_distinct(concat(header, columns.column_name, map_keys(parent_types)))"
    )
    fields = catalogue.selectExpr(
        "*", f"explode({all_names}) AS column_name"
    ).selectExpr("*", "nullif(int(array_position(header, column_name)), 0) AS field_no")
    binding_expr = """CASE
        WHEN field_no IS NULL THEN 'absent'
        WHEN size(array_remove(header, column_name)) < size(header) - 1 THEN 'repeated'
        WHEN field_types[field_no - 1] IS NULL THEN 'unknown'
        WHEN field_types[field_no - 1] = 'binary' AND parent_types[column_name] IS NULL
            THEN 'discarded'
        ELSE 'bound' END"""
    return fields.selectExpr(
        *UNIT_KEY, "column_name", "field_no", f"{binding_expr} AS binding"
    )
