"""Check that streaming jobs process data exactly once across failures and restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from dumpstage import LoadRules
from dumpstage.sources.files import watch_folder
from dumpstage.storage.journal import Journal
from dumpstage.streaming import dumps, feeds
from tests.brute_force import Dumps
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_job_sql,
    write_files,
)


@pytest.fixture
def stop_after_second_commit(monkeypatch):
    """Fail once, after a micro-batch is committed but before Spark checkpoints it."""
    original_commit = Journal.commit

    def commit_then_fail(journal, after, state):
        original_commit(journal, after, state)
        if after == 1:
            raise InterruptedError

    monkeypatch.setattr(Journal, "commit", commit_then_fail)


@pytest.mark.parametrize(
    "job", [feeds.stream_daily_completions, feeds.stream_feed_lateness]
)
def test_streaming_counts_are_correct_after_restart(
    spark, odd_dir, tmp_path, stop_after_second_commit, job
):
    with pytest.raises(StreamingQueryException):
        job(spark, odd_dir, target=str(tmp_path))
    assert_matches_sql(
        job(spark, odd_dir, target=str(tmp_path)), read_job_sql(job), odd_dir
    )


def test_ingest_resumes_after_restart_and_tolerates_bad_dumps(
    spark, odd_dir, warehouse, stop_after_second_commit
):
    folders = ("drop", "held", "clash")
    with pytest.raises(StreamingQueryException):
        dumps.stream_ingest_archives(
            spark, odd_dir, folders=folders, target=warehouse.root
        )
    dumps.stream_ingest_archives(spark, odd_dir, folders=folders, target=warehouse.root)
    expected_counts = [
        (*unit.key, len(unit.rows))
        for unit in Dumps(odd_dir).units(*folders)
        if unit.rows
    ]
    assert_rows_equal(warehouse.unit_counts(), expected_counts)
    assert_rows_equal(
        warehouse.ledger()
        .filter("NOT startswith(path, 'drop')")
        .select("app", "status"),
        [("shop", "no_version"), ("a", "loaded"), ("b", "loaded"), ("c", "loaded")],
    )


def test_watched_folder_loads_each_file_once_regardless_of_age(
    spark, warehouse, tmp_path
):
    rules = LoadRules({"t": {"code": "text"}})
    for code, modified_at in (("new", 1_700_000_000), ("old", 1_000_000_000)):
        files = {f"{code}_v1.zip": {"t.json": "[]", "t.dat": f"code\n{code}"}}
        folder = write_files(tmp_path / "in", files)
        os.utime(folder / f"{code}_v1.zip", (modified_at, modified_at))
        dumps.start_ingest(
            watch_folder(spark, folder), warehouse, rules
        ).awaitTermination()
    assert_rows_equal(warehouse.table("t"), [("new",), ("old",)])
