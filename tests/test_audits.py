"""Test the audit and snapshot comparison jobs against the brute-force reference implementation."""

from collections import Counter
from datetime import datetime
from itertools import pairwise, product

import pytest

from dumpstage.errors import StorageError
from dumpstage.operators.maintenance import delete_from_parent
from dumpstage.plans import audits, snapshots
from dumpstage.plans.inputs import read_delivery, build_warehouse
from tests.brute_force import group_by, select_columns
from tests.support import assert_rows_equal


def test_ingest_preflight(spark, dumps):
    expected = []
    for folder, archives in group_by(
        dumps.all_archives, lambda archive: archive.folder
    ).items():
        declared = dumps.declared(folder)
        types = {
            (u.version_table, *column)
            for u in declared
            for column in u.version_only.items()
        }
        n_types = Counter(column[:2] for column in types)
        conflicting_units = [
            u
            for u in declared
            for n in u.version_only
            if n_types[u.version_table, n] > 1
        ]
        rows = []
        for archive in archives:
            n_valid = sum(not unit.defect for unit in archive.units)
            status_conditions = {
                "no_version": not archive.version,
                "unreadable": not archive.zip,
                "type_clash": any(
                    unit.archive is archive for unit in conflicting_units
                ),
                "no_units": not archive.units,
                "faulty_units": n_valid < len(archive.units),
                "ok": True,
            }
            status = next(
                name for name, applies in status_conditions.items() if applies
            )
            rows.append((archive.path, folder, len(archive.units), n_valid, status))
        is_rejected = any(row[-1] in ("no_version", "type_clash") for row in rows)
        expected += [(*row, is_rejected) for row in rows]
    assert_rows_equal(audits.ingest_preflight(spark, dumps.data_dir), expected)


def test_dump_column_profile(spark, dumps):
    values_by_column, expected = {}, []
    for unit in dumps.scannable():
        for record in unit.fields.values():
            for name, value in record.items():
                values_by_column.setdefault((unit.version_table, name), []).append(
                    value
                )
    for key, values in values_by_column.items():
        non_null = [value for value in values if value is not None]
        counts = (
            len(values),
            values.count(None),
            values.count(""),
            sum("\n" in v for v in non_null),
        )
        expected.append(
            (*key, *counts, len(set(non_null)), max(map(len, non_null), default=None))
        )
    assert_rows_equal(audits.dump_column_profile(spark, dumps.data_dir), expected)


def test_duplicate_deliveries(spark, dumps):
    units_by_content = group_by(
        dumps.sound(), lambda unit: (unit.archive.app, unit.table, unit.data)
    )
    expected = [
        (*duplicate.key, duplicate.table, *original.key, len(duplicate.records))
        for original, *duplicates in units_by_content.values()
        for duplicate in duplicates
    ]
    assert_rows_equal(audits.duplicate_deliveries(spark, dumps.data_dir), expected)


def test_load_reconciliation(spark, dumps):
    expected = []
    for name, units in group_by(dumps.units(), lambda unit: unit.version_table).items():
        n_source = sum(len(unit.records) for unit in units if unit.is_scannable)
        n_stored = sum(len(u.rows) for u in units)
        n_failed = sum(bool(u.defect) for u in units)
        n_dropped = n_source - n_stored
        n_parent_rows = len(dumps.rows(table=units[0].table))
        expected.append(
            (name, len(units), n_failed, n_source, n_dropped, n_stored, n_parent_rows)
        )
    assert_rows_equal(audits.load_reconciliation(spark, dumps.data_dir), expected)


def test_reconciliation_fails_when_stored_rows_are_missing(spark, odd_dir):
    delivery = read_delivery(spark, odd_dir, "drop", table="users")
    warehouse = build_warehouse(spark, odd_dir, "drop", None, delivery.rules)
    delete_from_parent(warehouse, "users", spark.sql("SELECT '02' AS user_id"))
    with pytest.raises(StorageError, match="v1_users"):
        audits.reconcile(delivery.validate(), warehouse)


def test_dump_freshness(spark, dumps):
    today, expected = datetime(2024, 10, 1), []
    rollouts = select_columns(
        dumps.table("rollouts"), "deployed_at app_version instancecode"
    )
    unit_codes = [
        (unit, {row["instancecode"] for row in unit.rows}) for unit in dumps.sound()
    ]
    active_codes = [
        row["instancecode"] for row in dumps.table("instances") if not row["retired_at"]
    ]
    for code, table in product(active_codes, dumps.parents):
        archives = [
            unit.archive
            for unit, codes in unit_codes
            if unit.table == table and code in codes
        ]
        latest_dump = (None, None, None)
        if archives:
            age = today.date() - archives[-1].modified_at.date()
            latest_dump = (archives[-1].modified_at, archives[-1].version, age.days)
        latest_rollout = max(
            (r for r in rollouts if r[2] == code and r[0] < today), default=(None, None)
        )
        expected.append(
            (
                code,
                table,
                len({a.app for a in archives}),
                *latest_dump,
                latest_rollout[1],
            )
        )
    assert_rows_equal(audits.dump_freshness(spark, dumps.data_dir), expected)


def test_upsert_users_from_dumps(spark, dumps):
    users = {}
    for unit in dumps.sound("drop", "late", table="users"):
        seen_at = unit.archive.modified_at
        for *key, email, version in select_columns(
            unit.rows, "instancecode user_id email version"
        ):
            if None not in key:
                first_seen = users[*key][2] if tuple(key) in users else seen_at
                users[*key] = (email, version, first_seen, seen_at)
    folders_with_replay = ("drop", "late", "drop")
    result = snapshots.upsert_users_from_dumps(
        spark, dumps.data_dir, folders=folders_with_replay
    )
    assert_rows_equal(result, [(*key, *user) for key, user in users.items()])


def iter_consecutive_units(units):
    for app_units in group_by(units, lambda unit: unit.archive.app).values():
        yield from pairwise(app_units)


def test_dump_change_capture(spark, dumps):
    def build_snapshot(unit):
        rows = select_columns(
            unit.rows, "user_id course_id assigned_date completed_date"
        )
        return {row[:3]: row[3] for row in rows if None not in row[:3]}

    expected = []
    for older, newer in iter_consecutive_units(
        dumps.sound("drop", "late", table="user_assigned_courses")
    ):
        old = build_snapshot(older)
        new = build_snapshot(newer)
        for key in old | new:
            change = (
                "insert" if key not in old else "delete" if key not in new else "update"
            )
            if change != "update" or old[key] != new[key]:
                expected.append((*newer.key, *key, change, old.get(key), new.get(key)))
    assert_rows_equal(snapshots.dump_change_capture(spark, dumps.data_dir), expected)


def test_suggest_column_renames(spark, dumps):
    comparisons = {}
    for older, newer in iter_consecutive_units(dumps.sound(table="users")):
        versions = older.archive.version, newer.archive.version
        old, new = (
            {r.get("user_id"): r for r in unit.fields.values()}
            for unit in (older, newer)
        )
        removed = {*older.header} - {*newer.header}
        added = {*newer.header} - {*older.header}
        for user_id, old_column, new_column in product(
            old.keys() & new.keys() - {None}, removed, added
        ):
            values = old[user_id][old_column], new[user_id][new_column]
            if versions[0] != versions[1] and None not in values:
                comparisons.setdefault((*versions, old_column, new_column), []).append(
                    values[0] == values[1]
                )
    expected = [
        (*key, len(matches), sum(matches), sum(matches) > len(matches) / 2)
        for key, matches in comparisons.items()
    ]
    assert_rows_equal(snapshots.suggest_column_renames(spark, dumps.data_dir), expected)
