"""Test table storage, including visibility across sessions and file cleanup."""

import os
from pathlib import Path

import pytest

from dumpstage import LoadRefused, LoadRules, Warehouse, append, refresh
from dumpstage.errors import ConcurrentModificationError
from dumpstage.frames import collect_metadata
from dumpstage.operators.feeds import merge_in_batches
from dumpstage.operators.maintenance import delete_from_parent, promote_column
from dumpstage.sources.files import land
from dumpstage.storage import journal as journal_module
from dumpstage.storage.folders import FolderAllocator, ScratchSpace
from dumpstage.storage.journal import MAX_RETAINED_STATES, Journal
from dumpstage.storage.keyed import KeyedTable
from dumpstage.storage.paths import locate
from dumpstage.storage.published import PublishedTable
from tests.support import assert_rows_equal, manifest, get_executed_plan, write_files

RULES = LoadRules({"t": {"code": "text"}, "u": {"code": "text"}})
DUMP_FILES = {
    "a_v1.zip": {
        "t.json": "[]",
        "t.dat": "code\nA\nB\nNULL",
        "u.json": "[]",
        "u.dat": "code\nA",
    },
    "a_v2.zip": {"t.json": manifest(n="int"), "t.dat": "code|n\nA|1\nC|2"},
}


def test_new_session_can_query_parent_tables_by_name(spark, warehouse, deliver):
    refresh(deliver(DUMP_FILES), warehouse, RULES)
    new_session = spark.newSession()
    Warehouse(new_session, warehouse.root).create_views()
    assert_rows_equal(
        new_session.sql("SELECT count(*), (SELECT sum(n) FROM v2_t) FROM t"), [(5, 3)]
    )


def test_version_filter_prunes_files_of_other_versions(warehouse, deliver):
    refresh(deliver(DUMP_FILES), warehouse, RULES)
    files = warehouse.parent("t").filter("_version = 'v2'").inputFiles()
    assert files and set(files) == set(warehouse.table("v2_t").inputFiles())


def test_published_parent_tables_reflect_every_change(spark, deliver, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "a {b} %41")
    client = spark.newSession()
    warehouse.publish_in("published")
    warehouse.apply("create", RULES.parents)
    assert_rows_equal(client.sql("SELECT * FROM published.t"), [])
    refresh(deliver(DUMP_FILES), warehouse, RULES)
    assert client.sql("SELECT * FROM published.t").count() == 5
    new_files_df = deliver({"b_v3.zip": {"t.json": "[]", "t.dat": "code\nD"}})
    append(new_files_df, Warehouse(spark, warehouse.root), RULES)
    promote_column(warehouse, "t", "n")
    assert_rows_equal(
        client.sql("SELECT * FROM published.t WHERE code > 'B'"),
        [("C", 2), ("D", None)],
    )
    with pytest.raises(LoadRefused, match="cannot be published"):
        warehouse.apply("create", {"odd name": {"code": "text"}})
    warehouse.apply("purge", RULES.only("t").parents)
    assert not client.catalog.tableExists("published.t")
    assert_rows_equal(client.sql("SELECT * FROM published.u"), [("A",)])
    assert len(client.catalog.listTables("published")) == 2


def test_delete_rewrites_only_affected_folders(spark, warehouse, deliver):
    refresh(deliver(DUMP_FILES), warehouse, RULES)
    append(
        deliver({"b_v2.zip": {"t.json": "[]", "t.dat": "code\nD"}}), warehouse, RULES
    )
    appended_segment = warehouse.registry().tables["v2_t"].segments[1]
    keys_df = spark.sql("SELECT explode(array('A', 'A', NULL)) AS code")
    delete_from_parent(warehouse, "t", keys_df)
    folders_after_delete = warehouse.registry().data_folders()
    assert appended_segment in folders_after_delete
    assert_rows_equal(warehouse.table("v1_t"), [("B",), (None,)])
    assert_rows_equal(warehouse.table("v2_t"), [("C", 2), ("D", None)])
    assert_rows_equal(warehouse.table("u"), [("A",)])
    delete_from_parent(warehouse, "t", keys_df)
    assert warehouse.registry().data_folders() == folders_after_delete


def test_promote_column_updates_parent_schema_without_rewriting_data(
    warehouse, deliver
):
    refresh(deliver(DUMP_FILES), warehouse, RULES)
    folders = warehouse.registry().data_folders()
    promote_column(warehouse, "t", "n")
    assert_rows_equal(
        warehouse.table("t").filter("code = 'A'"), [("A", None), ("A", 1)]
    )
    assert warehouse.registry().data_folders() == folders
    with pytest.raises(ValueError):
        promote_column(warehouse, "u", "n")


def test_journal_prunes_only_its_own_old_states(tmp_path):
    Journal(f"file:{tmp_path}").commit(0, {})
    journal = Journal(f"file:{tmp_path}")
    for version in range(1, 50):
        journal.commit(version, {"after": version})
    assert journal.latest() == (50, {"after": 49})
    assert len(os.listdir(tmp_path)) == MAX_RETAINED_STATES + 1
    assert (tmp_path / "000000000001.json").exists()


@pytest.mark.parametrize("through_hadoop", [False, True])
def test_concurrent_commit_after_version_check_is_not_overwritten(
    spark, tmp_path, monkeypatch, through_hadoop
):
    monkeypatch.setattr(
        journal_module, "_LOCAL", "other:" if through_hadoop else "file:"
    )
    slow_writer = Journal(f"file:{tmp_path}")

    def simulate_concurrent_commit():
        Journal(f"file:{tmp_path}").commit(0, {"by": "fast"})
        return 0

    monkeypatch.setattr(slow_writer, "_latest_number", simulate_concurrent_commit)
    with pytest.raises(ConcurrentModificationError):
        slow_writer.commit(0, {"by": "slow"})
    assert Journal(f"file:{tmp_path}").latest() == (1, {"by": "fast"})


def test_stale_writer_raises_concurrent_modification_error(spark, warehouse):
    with pytest.raises(ConcurrentModificationError), warehouse.change() as draft:
        draft.create(RULES.only("t").parents)
        Warehouse(spark, warehouse.root).apply("create", RULES.only("u").parents)
    assert list(warehouse.registry().parents) == ["u"]


def test_allocator_deletes_only_folders_it_created(spark, tmp_path):
    write_files(tmp_path, {"foreign/file": b"x"})
    allocator = FolderAllocator(spark, tmp_path)
    created_folder, _ = allocator.write(spark.range(1), "own")
    allocator.discard("foreign", "..", created_folder)
    assert os.listdir(tmp_path) == ["foreign"]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        file = Path(locate(scratch.keep(spark.range(1), "rows").inputFiles()[0])[1])
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_land_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a plain relative path"):
        land(
            spark.sql("SELECT '../escaped' AS path, X'00' AS content"),
            tmp_path / "root",
        )
    assert not (tmp_path / "escaped").exists()


def test_oversized_metadata_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError):
        collect_metadata(spark.range(11), "rows", bound=10)


def test_published_table_is_unchanged_after_failed_replace(spark, tmp_path):
    table = PublishedTable(spark, tmp_path)
    table.replace(spark.range(4).selectExpr("id", "int(id DIV 2) AS half"), ["half"])
    with pytest.raises(Exception, match="broken"):
        table.replace(spark.range(1).selectExpr("bigint(raise_error('broken')) AS id"))
    partition_df = PublishedTable(spark, tmp_path).read().filter("half = 1")
    assert_rows_equal(partition_df, [(2, 1), (3, 1)])
    assert "PartitionFilters: [isnotnull(half" in get_executed_plan(partition_df)


def test_keyed_table_compacts_small_layers_without_rewriting_large_layer(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["id"], {"n": "sum(n)"})
    table.merge(spark.range(100).selectExpr("id", "1L AS n"))
    (large_layer,) = tmp_path.glob("layer-*")
    for _ in range(8):
        table.merge(spark.range(99, 101).selectExpr("id", "1L AS n"))
    assert large_layer.exists() and len(list(tmp_path.glob("layer-*"))) <= 3
    assert_rows_equal(table.read(), [(n, 1) for n in range(99)] + [(99, 9), (100, 8)])


def test_batch_merge_resumes_from_first_uncommitted_batch(spark, tmp_path, monkeypatch):
    changes_df = spark.range(9).selectExpr(
        "id % 2 AS key", "id", "string(id DIV 3) AS batch"
    )
    table = KeyedTable(spark, tmp_path, ["key"], {"id": "max(id)"})
    original_merge = table.merge
    attempted_batches = []

    def flaky_merge(batch, marks):
        attempted_batches.extend(marks)
        if len(attempted_batches) == 2:
            raise InterruptedError
        original_merge(batch, marks)

    monkeypatch.setattr(table, "merge", flaky_merge)
    with pytest.raises(InterruptedError):
        merge_in_batches(changes_df, table)
    merge_in_batches(changes_df, table)
    assert attempted_batches == ["0", "1", "1", "2"]
    assert_rows_equal(table.read(), [(0, 8), (1, 7)])
