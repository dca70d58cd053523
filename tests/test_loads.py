"""Test load behavior on edge cases. All dumps, including the corrupt ones, are synthetic."""

import random
import zipfile
from datetime import date, datetime
from decimal import Decimal

import pytest

from dumpstage import (
    DumpFormat,
    LoadRefused,
    LoadRules,
    UnitsFailed,
    Warehouse,
    append,
    ingest,
    list_folder,
    refresh,
)
from dumpstage.errors import StorageError
from dumpstage.operators import lanes, loads, storing
from dumpstage.operators.delivery import open_delivery
from dumpstage.operators.records import split_fields
from dumpstage.operators.schemas import Evolution
from dumpstage.sources import archives
from tests.support import (
    assert_rows_equal,
    manifest,
    get_executed_plan,
    collect_sorted_rows,
    write_files,
    build_zip,
)

RULES = LoadRules({"t": {"id": "integer", "v": "text"}})


def make_dump(data, **columns):
    return {"t.json": manifest(**columns), "t.dat": data}


def test_parses_quoted_null_and_special_character_fields(warehouse, deliver):
    raw_to_parsed = {
        "NULL": None,
        "`NULL`": "NULL",
        "null": "null",
        "": "",
        "``": "",
        "````": "`",
        "`a|b`": "a|b",
        "`a``b`": "a`b",
        "`x\ny`": "x\ny",
        "`x\r\ny\rz`": "x\ny\nz",
        "a`b|c`d": "ab|cd",
        "café\x85\x00\x0c": "café\x85\x00\x0c",
        " x ": " x ",
        "a\\": "a\\",
        '"$1"': '"$1"',
        "`" + "a``|\n" * 600_000 + "`": "a`|\n" * 600_000,
    }
    body = "".join(f"{field}|{i}\r\n" for i, field in enumerate(raw_to_parsed))
    refresh(deliver({"a_v1.zip": make_dump("V|Id\r\n" + body)}), warehouse, RULES)
    assert_rows_equal(warehouse.table("t"), enumerate(raw_to_parsed.values()))


def test_failures_are_isolated_per_unit(spark, tmp_path):
    def build_corrupt_zip(members, text):
        return build_zip(members, zipfile.ZIP_STORED).replace(text, text.upper())

    long_body = "\n1" * 20_000 + "\ntail"
    files = {
        "loaded_v1.zip": make_dump("id\n1\n1"),
        "unreadable_v1.zip": b"not a ZIP file",
        "bad-manifest_v1.zip": {"t.json": b"\xff[]", "t.dat": "id\n2"},
        "bad-manifest_v2.zip": build_corrupt_zip(
            make_dump("id\n2", n="int"), b"column_name"
        ),
        "unknown-type_v3.zip": make_dump("id\n2", n="geometry"),
        "no-data-file_v4.zip": {"t.json": "[]", "T.dat": "id\n2"},
        "damaged_v1.zip": build_corrupt_zip(make_dump("id" + long_body), b"tail"),
        "damaged_v4.zip": build_corrupt_zip(make_dump("unknown" + long_body), b"tail"),
        "bad-header_v1.zip": make_dump("id|ID\n2|2"),
        "bad-header_v4.zip": make_dump(""),
        "bad-record_v1.zip": make_dump("id|v\n2|x\nx|x\n3"),
        "bad-record_v4.zip": make_dump("id|v\n2|`x\n3|y\n"),
        "bad-value_v1.zip": make_dump("id" + long_body),
    }
    with pytest.raises(UnitsFailed) as exc_info:
        ingest(
            spark, write_files(tmp_path / "in", files), tmp_path / "out", RULES.parents
        )
    expected = [
        (f"in/{name}", name.partition("_")[0].replace("-", "_")) for name in files
    ]
    assert_rows_equal(exc_info.value.report.select("path", "status"), expected)
    counts = Warehouse(spark, tmp_path / "out").row_counts()
    assert_rows_equal(counts, [("t", "v1_t", 2), ("t", "v4_t", 0)])


def test_random_corruption_does_not_abort_load_or_alter_rows(warehouse, deliver):
    rng, files = random.Random(3), {}
    methods = [
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ]
    originals = [
        build_zip(make_dump("id|v\n1|one\n2|two\n", n="int"), method)
        for method in methods
    ]
    for i in range(1_500):
        corrupted = bytearray(rng.choice(originals))
        start = rng.randrange(len(corrupted))
        corrupted[start : start + rng.choice([1, 1, 1, 9])] = rng.randbytes(1)
        files[f"a{i}_v1.zip"] = bytes(corrupted)
    report = refresh(deliver(files), warehouse, RULES).report
    n_loaded = report.filter("status = 'loaded'").count()
    assert report.count() == len(files) and 0 < n_loaded < len(files)
    assert_rows_equal(warehouse.table("t"), [(1, "one"), (2, "two")] * n_loaded)


def test_columns_bind_by_name_and_parent_type_takes_precedence(warehouse, deliver):
    files = {
        "lms_v1.zip": make_dump(
            "stamp|v|n\n0xFF|007|1.5", v="int", stamp="timestamp", n="money"
        ),
        "web_v1.zip": make_dump("day|id\n2024-01-02|5", day="date", unused="int"),
        "web_v2.zip": make_dump("n\nmany", n="varchar(10)"),
    }
    refresh(deliver(files), warehouse, RULES)
    assert warehouse.table("v1_t").columns == ["id", "v", "n", "day", "unused"]
    assert_rows_equal(
        warehouse.table("v1_t"),
        [
            (None, "007", Decimal("1.5000"), None, None),
            (5, None, None, date(2024, 1, 2), None),
        ],
    )
    assert_rows_equal(
        warehouse.parent("t"),
        [(None, "007", "v1"), (5, None, "v1"), (None, None, "v2")],
    )


def test_parameterized_types_and_custom_time_patterns(warehouse, deliver):
    fmt = DumpFormat(
        time_patterns=["MMM d yyyy[ HH:mm]", "yyyy-MM-dd HH:mm:ss.SSSSSSS"]
    )
    columns = {"n": "numeric(3,1)", "day": "date", "at": "datetime"}
    valid_data = "n|day|at\n1.25|Jan 2 2020|Mar 12 2023 02:30\n0|2020-01-03|2020-01-03 04:05:06.1234560"
    files = {
        "a_v1.zip": make_dump(valid_data, **columns),
        "b_v1.zip": make_dump("day\nFeb 30 2020", **columns),
    }
    files["c_v1.zip"] = make_dump("at\nJan 2 2020 or so", **columns)
    assert (
        refresh(
            deliver(files), warehouse, LoadRules(RULES.parents, format=fmt)
        ).n_failed
        == 2
    )
    assert_rows_equal(
        warehouse.table("v1_t").select(*columns),
        [
            (Decimal("1.3"), date(2020, 1, 2), datetime(2023, 3, 12, 2, 30)),
            (Decimal("0.0"), date(2020, 1, 3), datetime(2020, 1, 3, 4, 5, 6, 123456)),
        ],
    )


def test_loads_column_with_reserved_name(warehouse, deliver):
    listing = deliver({"a_v1.zip": make_dump("_version\n7", _version="int")})
    assert append(listing, warehouse, RULES).n_rows == 1
    assert_rows_equal(warehouse.table("v1_t").select("_version as integer"), [(7,)])


def test_uses_last_zip_member_when_names_are_duplicated(spark, warehouse, tmp_path):
    folder = write_files(tmp_path / "in", {"a_v1.zip": make_dump("id\n1")})
    with zipfile.ZipFile(folder / "a_v1.zip", "a") as archive, pytest.warns(
        UserWarning
    ):
        archive.writestr("t.dat", "id\n2", zipfile.ZIP_BZIP2)
    refresh(list_folder(spark, folder), warehouse, RULES)
    assert_rows_equal(warehouse.table("t"), [(2, None)])


def test_unsafe_names_and_paths_are_treated_literally(spark, tmp_path):
    names = [
        "a.b",
        "x'); drop table t; --",
        "${spark.app.name}",
        "path",
        "text",
        "record_no",
    ]
    members = make_dump(
        "|".join(names) + "\n1|2|3|4|5|6", **dict.fromkeys(names, "int")
    )
    folder = write_files(tmp_path / "in [a] %41", {"a b%20_v'*{1}#.zip": members})
    ingest(spark, folder, tmp_path / "out {x}", RULES.parents)
    table = Warehouse(spark, tmp_path / "out {x}").table("v'*{1}#_t")
    assert table.columns == ["id", "v", *names]
    assert_rows_equal(table, [(None, None, 1, 2, 3, 4, 5, 6)])


@pytest.mark.parametrize(
    "delimiter, quote", [("\t", "'"), ("^", "\\"), ("§", '"'), ("]", "$")]
)
def test_custom_delimiter_and_quote(warehouse, deliver, delimiter, quote):
    fmt = DumpFormat(delimiter=delimiter, quote=quote, null_token="", encoding="utf-16")
    text = "id|v\n1|`я|``😀`\n2|\n3|``".replace("|", delimiter).replace("`", quote)
    listing = deliver({"a_v1.zip": make_dump(text.encode("utf-16"))})
    refresh(listing, warehouse, LoadRules(RULES.parents, format=fmt))
    assert_rows_equal(
        warehouse.table("t"), [(1, f"я{delimiter}{quote}😀"), (2, None), (3, "")]
    )


@pytest.mark.parametrize(
    "files",
    [
        {"a_v2.zip": make_dump("id\n2"), "nameless.zip": b"x"},
        {
            "a_v2.zip": make_dump("id\n2", n="int"),
            "b_v2.zip": make_dump("broken", n="text"),
        },
    ],
)
def test_rejected_load_leaves_warehouse_unchanged(warehouse, deliver, files):
    refresh(deliver({"a_v1.zip": make_dump("id\n1")}), warehouse, RULES)
    registry_before = warehouse.registry()
    with pytest.raises(LoadRefused):
        refresh(deliver(files), warehouse, RULES)
    assert warehouse.registry() == registry_before
    assert_rows_equal(warehouse.table("t"), [(1, None)])


def test_write_failure_leaves_warehouse_unchanged(warehouse, deliver, monkeypatch):
    refresh(deliver({"a_v1.zip": make_dump("id\n1")}), warehouse, RULES)
    original_write = warehouse.folders.write

    def write_or_fail(rows, label, **metrics):
        if label == "v3_t":
            raise OSError("disk full")
        return original_write(rows, label, **metrics)

    monkeypatch.setattr(warehouse.folders, "write", write_or_fail)
    with pytest.raises(OSError):
        refresh(
            deliver({"a_v2.zip": make_dump("id\n2"), "a_v3.zip": make_dump("id\n3")}),
            warehouse,
            RULES,
        )
    assert_rows_equal(warehouse.parent("t"), [(1, None, "v1")])
    assert warehouse.leftovers() == []


def test_fails_when_archive_is_replaced_during_run(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"a_v1.zip": make_dump("id\n1")})
    delivery = open_delivery(list_folder(spark, folder), RULES)
    write_files(folder, {"a_v1.zip": make_dump("id\n2")})
    with pytest.raises(Exception, match="was replaced"):
        delivery.validate().collect()


def test_fails_when_archive_is_corrupted_after_validation(spark, tmp_path):
    valid_zip = build_zip(make_dump("v\nintact"), zipfile.ZIP_STORED)
    folder = write_files(tmp_path / "in", {"a_v1.zip": valid_zip})
    delivery = open_delivery(list_folder(spark, folder), RULES)
    valid_units = delivery.sound()
    write_files(folder, {"a_v1.zip": valid_zip.replace(b"intact", b"broken")})
    with pytest.raises(Exception, match="no longer intact"):
        delivery.rows(valid_units, RULES.parents["t"]).collect()


def test_type_conflict_is_rejected_or_stored_side_by_side(warehouse, deliver):
    refresh(deliver({"a_v1.zip": make_dump("n\n1", n="int")}), warehouse, RULES)
    conflicting_listing = deliver({"b_v1.zip": make_dump("n\nmany", n="text")})
    for evolution in (Evolution.NONE, Evolution.WIDEN):
        with pytest.raises(LoadRefused):
            append(conflicting_listing, warehouse, RULES, evolution=evolution)
    append(conflicting_listing, warehouse, RULES, evolution=Evolution.SIDE_BY_SIDE)
    assert_rows_equal(
        warehouse.table("v1_t").select("n", "n as text"), [(1, None), (None, "many")]
    )


def test_append_rejects_type_conflict_in_columns_it_would_not_add(warehouse, deliver):
    refresh(deliver({"a_v1.zip": make_dump("id\n1")}), warehouse, RULES)
    registry_before = warehouse.registry()
    files = {
        "b_v1.zip": make_dump("id\n2", n="int"),
        "c_v1.zip": make_dump("id\n3", n="date"),
    }
    with pytest.raises(LoadRefused, match="both integer and date"):
        append(deliver(files), warehouse, RULES)
    assert warehouse.registry() == registry_before


def test_long_records_manifests_and_headers_are_not_truncated(warehouse, deliver):
    rules = LoadRules(RULES.parents, format=DumpFormat(look_ahead_bytes=1 << 20))
    long_value = "line\n" * 630_000
    padding = " " * (17 << 20)
    files = {
        "record_v1.zip": make_dump(f"id|v\n1|a\n2|`{long_value}`\n3|c"),
        "manifest_v1.zip": {"t.json": f"[{padding}]", "t.dat": "id\n4"},
        "header_v1.zip": make_dump(f"id{padding}|v\n5|e"),
    }
    assert refresh(deliver(files), warehouse, rules).n_failed == 0
    assert_rows_equal(
        warehouse.table("t"), [(1, "a"), (2, long_value), (3, "c"), (4, None), (5, "e")]
    )
    with open_delivery(
        deliver({"a_v1.zip": files["record_v1.zip"]}), rules
    ) as delivery:
        fields_df = split_fields(
            delivery.blocks(delivery.scannable()), rules.format, ["record_no"]
        )
        assert (2, "v", long_value) in collect_sorted_rows(fields_df)


def test_realistic_dump_of_each_dialect_loads_with_default_settings(spark, tmp_path):
    tiny_decimal = "0.0000000000000000000004"
    files = {
        "lms_v1.zip": make_dump(
            "id|at|paid|fee\n1|2024-01-02 03:04:05.1234567|2024-01-02 03:04:05.0000000 +01:00|1.5",
            at="datetime2(7)",
            paid="datetimeoffset(7)",
            fee="smallmoney",
        ),
        "shop_v2.zip": {
            "t.json": "[{column_name: n, column_type: int(10) unsigned}]",
            "t.dat": "id|n\n2|3000000000",
        },
        "shop_v3.zip": make_dump(f"id|n\n3|{tiny_decimal}", n="decimal(65,30)"),
    }
    folder = write_files(tmp_path / "in", files)
    report = ingest(
        spark, folder, tmp_path / "out", RULES.parents, report_only=True
    ).report
    statuses = [("v1", "loaded"), ("v2", "loaded"), ("v3", "unknown_type")]
    assert_rows_equal(report.select("version", "status"), statuses)
    warehouse = Warehouse(spark, tmp_path / "out")
    timestamps = datetime(2024, 1, 2, 3, 4, 5, 123_457), datetime(2024, 1, 2, 2, 4, 5)
    assert_rows_equal(warehouse.table("v1_t"), [(1, None, *timestamps, Decimal("1.5"))])
    assert_rows_equal(warehouse.table("v2_t"), [(2, None, 3_000_000_000)])


def test_single_pass_load_rolls_back_units_that_fail_late(
    spark, warehouse, deliver, monkeypatch
):
    scan_count = spark.sparkContext.accumulator(0)
    cut_into_blocks = archives.cut_into_blocks

    def cut_into_blocks_spy(*args):
        scan_count.add(1)
        return cut_into_blocks(*args)

    monkeypatch.setattr(archives, "cut_into_blocks", cut_into_blocks_spy)
    data = "\n".join(["id", *map(str, range(30_000))])
    files = {
        f"{app}_v1.zip": make_dump(data + suffix)
        for app, suffix in zip("abc", ["\nx", "", "\n1|2"])
    }
    rules = LoadRules(RULES.parents, format=DumpFormat(block_chars=40_000))
    report = refresh(deliver(files), warehouse, rules).report
    assert_rows_equal(
        report.select("status"), zip(["bad_value", "loaded", "bad_record"])
    )
    assert_rows_equal(warehouse.table("t").select("id"), zip(range(30_000)))
    assert scan_count.value == len(files) and warehouse.leftovers() == []


def test_loads_standard_and_nonstandard_records_in_same_block(warehouse, deliver):
    standard_records = "x|`1`|2024-01-02 03:04:05.1234567|`a``|\n`|2.5|On\n" * 2_000
    nonstandard_record = "x| +2 |2024-01-02|NULL|1e-1|n\n"
    columns = {
        "raw": "blob",
        "at": "datetime",
        "n": "decimal(3,1)",
        "on": "bool",
        "absent": "int",
    }
    data = (
        "raw|id|at|v|n|on\n" + standard_records + nonstandard_record + standard_records
    )
    blank_dump = make_dump("v\n" + "\n" * 40_000)
    refresh(
        deliver({"a_v1.zip": make_dump(data, **columns), "a_v2.zip": blank_dump}),
        warehouse,
        RULES,
    )
    standard_row = (
        1,
        "a`|\n",
        datetime(2024, 1, 2, 3, 4, 5, 123_457),
        Decimal("2.5"),
        True,
        None,
    )
    nonstandard_row = (2, None, datetime(2024, 1, 2), Decimal("0.1"), False, None)
    assert_rows_equal(
        warehouse.table("v1_t"), [standard_row] * 4_000 + [nonstandard_row]
    )
    assert_rows_equal(warehouse.table("v2_t"), [(None, "")] * 40_000)


def test_load_rolls_back_on_row_count_mismatch(warehouse, deliver, monkeypatch):
    rows_and_notes = storing.rows_and_notes
    monkeypatch.setattr(
        storing,
        "rows_and_notes",
        lambda *args: rows_and_notes(*args).filter("NOT id <=> 2"),
    )
    with pytest.raises(StorageError, match="1 rows were written"):
        refresh(deliver({"a_v1.zip": make_dump("id\n1\n2")}), warehouse, RULES)
    assert warehouse.registry().number == 0 and warehouse.leftovers() == []


def test_large_file_is_read_in_multiple_partitions(
    spark, warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(lanes, "MIN_TASK_BYTES", 1_000)
    monkeypatch.setattr(lanes, "MAX_TASK_BYTES", 1_000)
    rules = LoadRules(
        RULES.parents, format=DumpFormat(block_chars=200, look_ahead_bytes=500)
    )
    valid_records = [f"{i}|`line\n{i}`" for i in range(1, 1_001)]
    unterminated_record = "1003|`" + "never closed\n" * 100
    listing = deliver(
        {
            "a_v1.zip": make_dump(
                "\n".join(["id|v", *valid_records, "x|y", "1002", unterminated_record])
            )
        }
    )
    delivery = open_delivery(listing, rules)
    assert (
        len(
            set(
                collect_sorted_rows(
                    delivery.blocks(delivery.catalogue), "spark_partition_id()"
                )
            )
        )
        > 1
    )
    assert loads.refresh_with_quarantine(listing, warehouse, rules).n_rows == 1_000
    assert_rows_equal(
        warehouse.table("t"), [(n, f"line\n{n}") for n in range(1, 1_001)]
    )
    rejected = sorted(
        collect_sorted_rows(
            warehouse.quarantine(), "record_no", "piece_no", "reason", "record"
        )
    )
    assert rejected[:2] == [
        (1_001, 1, "bad_value", "x|y"),
        (1_002, 1, "bad_record", "1002"),
    ]
    assert (
        len(rejected) > 3
        and "".join(row[3] for row in rejected[2:]) == unterminated_record
    )


def test_records_are_never_shuffled(deliver):
    delivery = open_delivery(deliver({"a_v1.zip": make_dump("id\n1")}), RULES)
    rows_df = delivery.rows(delivery.catalogue, RULES.parents["t"])
    plan = get_executed_plan(rows_df)
    downstream_plan = plan[: plan.index("MapInArrow")]
    assert "Exchange" not in downstream_plan and "Join" not in downstream_plan


def test_restart_loads_only_missing_or_repaired_archives(spark, tmp_path):
    files = {f"a{i}_v1.zip": make_dump(f"id\n{i}") for i in range(8)}
    folder = write_files(tmp_path / "in", files | {"b_v2.zip": make_dump("id\nwrong")})

    def run_load(run_id, **limits):
        listing = list_folder(spark, folder)
        warehouse = Warehouse(spark, tmp_path / "out")
        done = loads.refresh_in_waves(listing, warehouse, RULES, run_id, **limits)
        return (
            done,
            sorted(row.id for row in warehouse.table("t").collect()),
            warehouse.registry(),
        )

    done, ids, partial_registry = run_load("monday", min_waves=3, stop_after=1)
    assert not done and 0 < len(ids) < 8
    done, ids, final_registry = run_load("monday")
    assert (
        done
        and ids == list(range(8))
        and partial_registry.data_folders() < final_registry.data_folders()
    )
    assert run_load("monday")[2].reports == final_registry.reports
    write_files(folder, {"b_v2.zip": make_dump("id\n8")})
    assert run_load("monday")[1] == run_load("tuesday")[1] == list(range(9))


def test_empty_delivery_creates_empty_parent_tables(warehouse, deliver):
    result = refresh(deliver({}), warehouse, RULES)
    assert (result.n_rows, result.n_failed, result.report.count()) == (0, 0, 0)
    assert (
        warehouse.table("t").columns == ["id", "v"]
        and warehouse.table("t").count() == 0
    )


@pytest.mark.parametrize(
    "setting, value",
    [
        ("delimiter", "||"),
        ("delimiter", "\n"),
        ("quote", "|"),
        ("quote", "»"),
        ("null_token", "|"),
    ],
)
def test_invalid_format_options_are_rejected(setting, value):
    with pytest.raises(ValueError):
        DumpFormat(**{setting: value})
