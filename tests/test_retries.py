"""Check that retrying a task after a partial failure neither loses nor duplicates rows."""

from pyspark import TaskContext

from dumpstage import DumpFormat, LoadRules, list_folder, refresh
from dumpstage.errors import StorageError
from dumpstage.sinks import dumps
from dumpstage.sources import archives
from tests.support import assert_rows_equal

RULES = LoadRules({"t": {"id": "bigint"}}, format=DumpFormat(block_chars=100))


def test_load_recovers_from_transient_read_failure(warehouse, deliver, monkeypatch):
    original_cut_into_blocks = archives.cut_into_blocks

    def flaky_cut_into_blocks(*args):
        for block in original_cut_into_blocks(*args):
            if block.records_before > 500 and TaskContext.get().attemptNumber() == 0:
                raise StorageError("connection lost")
            yield block

    monkeypatch.setattr(archives, "cut_into_blocks", flaky_cut_into_blocks)
    monkeypatch.setattr(archives, "_BATCH_BYTES", 1)
    data = "\n".join(["id", *map(str, range(1_000))])
    result = refresh(
        deliver({"a_v1.zip": {"t.json": "[]", "t.dat": data}}), warehouse, RULES
    )
    assert (result.n_rows, result.n_failed) == (1_000, 0)
    assert_rows_equal(warehouse.table("t"), [(n,) for n in range(1_000)])


def test_export_recovers_from_transient_write_failure(
    spark, warehouse, tmp_path, monkeypatch
):
    original_write_archive = dumps._write_archive

    def fail_on_first_attempt(chunks):
        yield next(chunks)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("connection lost")
        yield from chunks

    def flaky_write_archive(uri, table, columns, chunks, fmt):
        original_write_archive(uri, table, columns, fail_on_first_attempt(chunks), fmt)

    monkeypatch.setattr(dumps, "_write_archive", flaky_write_archive)
    df = spark.range(1_000).selectExpr("id", "'v1' AS version")
    dumps.export_dumps(df, tmp_path / "out", "t", "version")
    assert refresh(list_folder(spark, tmp_path / "out"), warehouse, RULES).n_failed == 0
    assert_rows_equal(warehouse.table("t"), [(n,) for n in range(1_000)])
