"""Test the ingestion jobs against the brute-force reference implementation."""

from dumpstage.streaming import dumps as live_dumps
from tests.brute_force import group_by
from tests.support import assert_rows_equal


def get_latest_units(dumps):
    latest = {
        (unit.archive.app, unit.table): unit for unit in dumps.sound("drop", "late")
    }
    return [
        (*key, *unit.key, unit.archive.version, len(unit.rows))
        for key, unit in latest.items()
    ]


def test_stream_ingest_archives_loads_each_dump_once(spark, dumps, tmp_path):
    expected = [
        (name, sum(not u.defect for u in units), sum(bool(u.defect) for u in units))
        + (sum(len(u.rows) for u in units),)
        for name, units in group_by(
            dumps.units("drop", "late"), lambda u: u.version_table
        ).items()
    ]
    for _ in range(2):
        result = live_dumps.stream_ingest_archives(
            spark, dumps.data_dir, target=str(tmp_path)
        )
        assert_rows_equal(result, expected)


def test_stream_schema_watch(spark, dumps):
    occurrences = [
        ((unit.version_table, *column), unit.archive.modified_at, unit.archive.path)
        for unit in dumps.units("drop", "late")
        for column in unit.added.items()
    ]
    expected = [
        (*column, len(group), min(group)[1], max(group)[1], min(group)[2])
        for column, group in group_by(
            occurrences, lambda occurrence: occurrence[0]
        ).items()
    ]
    assert_rows_equal(live_dumps.stream_schema_watch(spark, dumps.data_dir), expected)
