"""Test the load steps and schema reports against the brute-force reference implementation."""

import re
from collections import Counter
from itertools import pairwise

from dumpstage.plans import inspection, schema_reports
from tests.brute_force import is_castable, group_by, read_data_file
from tests.support import assert_rows_equal, collect_sorted_rows


def test_archive_discover(spark, dumps):
    expected = [(a.path, a.size, a.app, a.version, a.dialect) for a in dumps.archives()]
    assert_rows_equal(inspection.archive_discover(spark, dumps.data_dir), expected)


def test_archive_members(spark, dumps):
    expected = []
    for archive in dumps.archives():
        roles = {unit.data_file: "data" for unit in archive.units}
        roles |= {name: "unregistered" for name, _, _ in archive.manifests()}
        roles |= {unit.manifest: "unit" for unit in archive.units}
        expected += [
            (
                archive.path,
                name,
                info.file_size,
                info.compress_size,
                roles.get(name, "other"),
            )
            for name, info in archive.members.items()
        ]
    assert_rows_equal(inspection.archive_members(spark, dumps.data_dir), expected)


def test_manifests_are_discovered_and_filtered_by_parent(spark, dumps):
    discovered = [
        (archive.path, name, table, table in dumps.parents)
        for archive in dumps.archives()
        for name, table, _ in archive.manifests()
    ]
    assert_rows_equal(inspection.manifest_filter(spark, dumps.data_dir), discovered)
    registered = [(*unit.key, unit.table) for unit in dumps.units()]
    assert_rows_equal(inspection.registered_only(spark, dumps.data_dir), registered)


def test_load_catalogue(spark, dumps):
    expected = [
        (*u.key, u.archive.version, u.table, u.version_table, u.data_file)
        + (u.data_file in u.archive.members,)
        for u in dumps.units()
    ]
    assert_rows_equal(inspection.load_catalogue(spark, dumps.data_dir), expected)


def test_manifest_scan(spark, dumps):
    expected = [
        (*unit.key, entry_no, *entry)
        for unit in dumps.units()
        for entry_no, entry in enumerate(unit.entries or [], 1)
    ]
    assert_rows_equal(inspection.manifest_scan(spark, dumps.data_dir), expected)


def test_column_deduplication_type_mapping_and_binary_filtering(spark, dumps):
    columns = [
        (u, name, *column) for u in dumps.units() for name, column in u.columns.items()
    ]
    assert_rows_equal(
        inspection.manifest_last_wins(spark, dumps.data_dir),
        [
            (*unit.key, name, position, source)
            for unit, name, position, source, _, _ in columns
        ],
    )
    assert_rows_equal(
        inspection.translate_types(spark, dumps.data_dir),
        [
            (
                *unit.key,
                name,
                position,
                unit.archive.dialect,
                source,
                target,
                target == "binary",
            )
            for unit, name, position, source, _, target in columns
        ],
    )
    assert_rows_equal(
        inspection.drop_binary_columns(spark, dumps.data_dir),
        [
            (*u.key, position, name, target)
            for u, name, position, _, _, target in columns
            if target != "binary"
        ],
    )


def test_header_scan(spark, dumps):
    expected = {unit.key: unit.header for unit in dumps.units() if unit.header}
    actual = group_by(
        collect_sorted_rows(inspection.header_scan(spark, dumps.data_dir)),
        lambda row: row[:2],
    )
    assert {
        key: [row[3] for row in sorted(actual[key])] for key in expected
    } == expected


def test_align_by_header(spark, dumps):
    def get_binding_status(unit, name):
        if unit.header.count(name) != 1:
            return "repeated" if name in unit.header else "absent"
        if name not in unit.types:
            return "unknown"
        return "discarded" if unit.added.get(name) == "binary" else "bound"

    expected = [
        (
            *u.key,
            name,
            u.header.index(name) + 1 if name in u.header else None,
            get_binding_status(u, name),
        )
        for u in dumps.units()
        if u.header is not None
        for name in {*u.header, *u.types}
    ]
    assert_rows_equal(inspection.align_by_header(spark, dumps.data_dir), expected)


def test_dump_scan(spark, dumps):
    expected = [
        (*unit.key, record_no, name, value)
        for unit in dumps.scannable()
        for record_no, record in unit.fields.items()
        for name, value in record.items()
    ]
    assert_rows_equal(inspection.dump_scan(spark, dumps.data_dir), expected)


def test_strict_cast(spark, dumps):
    expected = [
        (*unit.key, record_no, *(row[name] for name in unit.parent))
        for unit in dumps.sound(table="user_assigned_courses")
        for record_no, row in enumerate(unit.rows, 1)
    ]
    assert_rows_equal(inspection.strict_cast(spark, dumps.data_dir), expected)


def test_strict_cast_errors(spark, dumps):
    expected = [
        (*unit.key, *cast_error)
        for unit in dumps.scannable()
        for cast_error in unit.misfits
    ]
    assert expected
    assert_rows_equal(inspection.strict_cast_errors(spark, dumps.data_dir), expected)


def test_version_only_columns(spark, dumps):
    units_by_table = group_by(
        dumps.declared(), lambda unit: (unit.archive.version, unit.table)
    )
    expected = [
        (*table_key, *column, count, len(units), count == len(units))
        for table_key, units in units_by_table.items()
        for column, count in Counter(
            c for u in units for c in u.version_only.items()
        ).items()
    ]
    assert_rows_equal(
        schema_reports.version_only_columns(spark, dumps.data_dir), expected
    )


def test_parent_column_candidates(spark, dumps):
    expected = []
    for table, units in group_by(dumps.declared(), lambda unit: unit.table).items():
        n_total_versions = len({unit.archive.version for unit in units})
        for name in {name for unit in units for name in unit.version_only}:
            units_with_column = [unit for unit in units if name in unit.version_only]
            n_versions = len({unit.archive.version for unit in units_with_column})
            types = sorted({unit.version_only[name] for unit in units_with_column})
            can_promote = n_versions == n_total_versions and len(types) == 1
            expected.append(
                (
                    table,
                    name,
                    n_versions,
                    n_total_versions,
                    "|".join(types),
                    can_promote,
                )
            )
    assert_rows_equal(
        schema_reports.parent_column_candidates(spark, dumps.data_dir), expected
    )


def test_schema_drift(spark, dumps):
    schemas = {}
    for unit in dumps.declared("drop", "late"):
        if re.fullmatch(r"v\d+", unit.archive.version):
            schema = schemas.setdefault(unit.table, {}).setdefault(
                unit.archive.version, {}
            )
            schema |= {
                name: min(dtype, schema.get(name, dtype))
                for name, dtype in unit.added.items()
            }
    expected = []
    for table, versions in schemas.items():
        for old, new in pairwise(
            sorted(versions, key=lambda version: (int(version[1:]), version))
        ):
            for name in versions[old] | versions[new]:
                old_type = versions[old].get(name)
                new_type = versions[new].get(name)
                change = (
                    "retyped"
                    if old_type and new_type
                    else "added" if new_type else "removed"
                )
                expected += [(table, old, new, name, change, old_type, new_type)] * (
                    old_type != new_type
                )
    assert_rows_equal(schema_reports.schema_drift(spark, dumps.data_dir), expected)


def test_type_map_coverage(spark, dumps):
    usages = [
        ((unit.archive.dialect, source, target, rule), unit.key, name in unit.added)
        for unit in dumps.units()
        for name, (_, source, rule, target) in unit.columns.items()
    ]
    expected = [
        (
            *mapping,
            len(group),
            len(
                {
                    key
                    for _, key, is_added in group
                    if is_added and mapping[3] == "unknown"
                }
            ),
        )
        for mapping, group in group_by(usages, lambda usage: usage[0]).items()
    ]
    assert_rows_equal(schema_reports.type_map_coverage(spark, dumps.data_dir), expected)


def test_unregistered_tables(spark, dumps):
    skipped = [
        (
            table,
            a.version,
            a.path,
            a.app,
            a.members[data_file].file_size if data_file in a.members else 0,
        )
        for a in dumps.archives()
        for _, table, data_file in a.manifests()
        if table not in dumps.parents
    ]
    expected = []
    for key, group in group_by(skipped, lambda row: row[:2]).items():
        _, _, paths, apps, sizes = zip(*group)
        expected.append((*key, len(group), len(set(paths)), len(set(apps)), sum(sizes)))
    assert_rows_equal(
        schema_reports.unregistered_tables(spark, dumps.data_dir), expected
    )


def test_infer_missing_manifests(spark, dumps):
    expected = []
    for archive in dumps.archives():
        files_with_manifest = {data_file for _, _, data_file in archive.manifests()}
        for member in archive.members.keys() - files_with_manifest:
            if member.endswith(".dat") and archive.unpack(member):
                header, records = read_data_file(archive.unpack(member), archive.fmt)
                records = [
                    record
                    for record in records
                    if record and len(record) == len(header)
                ]
                for index, name in enumerate(header):
                    values = [
                        record[index] for record in records if record[index] is not None
                    ]
                    candidate_types = [
                        "bigint",
                        "double precision",
                        "boolean",
                        "date",
                        "timestamp",
                    ]
                    candidate_types = [
                        t
                        for t in candidate_types
                        if values and all(is_castable(v, t) for v in values)
                    ]
                    inferred_type = candidate_types[0] if candidate_types else "text"
                    expected.append(
                        (
                            archive.path,
                            member,
                            index + 1,
                            name,
                            len(values),
                            inferred_type,
                        )
                    )
    assert expected
    assert_rows_equal(
        schema_reports.infer_missing_manifests(spark, dumps.data_dir), expected
    )
