"""Test type validation and casting of raw strings. The malformed values are synthetic."""

import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dumpstage import DEFAULT_TYPE_MAPS, DumpFormat
from dumpstage.frames import create_metadata_df
from dumpstage.functions import types
from dumpstage.functions.manifests import extract_entries, parse_manifest
from dumpstage.functions.names import extract_app, infer_dialect, extract_version
from dumpstage.functions.sql import literal
from dumpstage.sources.blocks import Block
from dumpstage.sources.screening import (
    MIN_SCREENED_BYTES,
    parse_plain,
    build_parsed_row_type,
    suspects,
)
from dumpstage.sources.tables import DEFAULT_DUMP_FORMAT
from tests import brute_force
from tests.support import assert_rows_equal

RAW_VALUES = [
    *[
        "",
        " ",
        "NULL",
        "abc",
        "é😀é",
        "four",
        "1 2",
        "\t1",
        "1\n",
        "١",
        "0x1F",
        "1d",
        "1f",
        "1_0",
    ],
    *[
        "0",
        "-0",
        "+7",
        " 007 ",
        "1.",
        ".5",
        ".",
        "1.5",
        "-1.005",
        "1,5",
        "1e2",
        "1E-2",
        "1e",
        "e1",
    ],
    *["32767", "32768", "-32768", "-32769", "2147483647", "2147483648", "-2147483648"],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "0" * 50 + "1",
    ],
    *[
        "999.99",
        "999.994999999999999999",
        "999.995",
        "-999.995",
        "1000",
        "9.9999e2",
        "0.99999e3",
    ],
    *["950", "0.94", "0.949", "0.95", "00.05", "0e99", "1e-99", "1e308", "1e309"],
    *[
        "NaN",
        "Infinity",
        "9" * 38,
        "9" * 38 + ".4",
        "9" * 38 + ".5",
        "9" * 39,
        "0." + "3" * 60,
    ],
    *["t", "TRUE", " Yes ", "oN", "off", "N", "2", "tru", "maybe"],
    *[
        "2024-02-29",
        "2023-02-29",
        "2100-02-29",
        "2024-04-31",
        "2024-13-01",
        "0000-00-00",
    ],
    *[
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2024",
        "2024-1-2",
        " 2024-01-02 ",
    ],
    *[
        "2023-03-12 02:30:00",
        "2024-01-02T03:04:05.123456",
        "2024-01-02 03:04:05.1234567",
    ],
    *[
        "2024-01-02 24:00:00",
        "2024-01-02 03:04",
        "2024-01-02 03:04:60",
        "2024-01-02 03:04:05Z",
    ],
]
COLUMN_TYPES = [
    *[
        "text",
        "varchar(3)",
        "smallint",
        "integer",
        "bigint",
        "double precision",
        "boolean",
    ],
    *["decimal(5,2)", "decimal(1,1)", "decimal(38,0)", "date", "timestamp"],
]


@pytest.mark.parametrize("kind", COLUMN_TYPES)
def test_validation_and_casting_match_brute_force(spark, kind):
    raw_df = create_metadata_df(
        spark, [(text, kind) for text in RAW_VALUES], "text string, kind string"
    )
    raw_df = raw_df.repartition(2).selectExpr(
        "text", f"{types.parse_type('kind')} AS parts"
    )
    valid_df = raw_df.filter(
        types.conforms_to_row_type("text", "parts", DEFAULT_DUMP_FORMAT)
    )
    expected = [
        (t, brute_force.convert(t, kind))
        for t in RAW_VALUES
        if brute_force.is_castable(t, kind)
    ]
    assert_rows_equal(
        valid_df.selectExpr(
            "text", types.cast_to_type("text", kind, DEFAULT_DUMP_FORMAT)
        ),
        expected,
    )


def test_source_timestamps_are_rounded_and_converted_to_utc(spark):
    expected = {
        "2023-12-31 23:59:59.9999999": datetime(2024, 1, 1),
        "2023-03-12 02:30:00.1234564": datetime(2023, 3, 12, 2, 30, 0, 123_456),
        "2023-12-30 09:30:00.1234567 -03:30": datetime(2023, 12, 30, 13, 0, 0, 123_457),
        " 2023-12-30 09:30:00 +14:00 ": datetime(2023, 12, 29, 19, 30),
        "2023-12-30T09:30:00-00:45": datetime(2023, 12, 30, 10, 15),
        "2023-12-30T09:30:00.5Z": datetime(2023, 12, 30, 9, 30, 0, 500_000),
        "  2023-12-30 09:30:00": datetime(2023, 12, 30, 9, 30),
        "2023-12-30": datetime(2023, 12, 30),
    }
    invalid_values = [
        "0000-00-00 00:00:00",
        "2023-12-30 +01:00",
        "2023-12-30 09:30:00 +15:00",
    ]
    raw_df = create_metadata_df(
        spark, zip([*expected, *invalid_values]), "text string"
    ).repartition(2)
    valid_df = raw_df.filter(types.conforms_to_type("text", "timestamp", DumpFormat()))
    cast_df = valid_df.selectExpr(
        "text", types.cast_to_type("text", "timestamp", DumpFormat())
    )
    assert_rows_equal(cast_df, expected.items())


def test_default_type_maps_preserve_unsigned_ranges_and_decimal_precision(spark):
    expected = {
        "tinyint(1)": "boolean",
        "tinyint(1) unsigned": "smallint",
        "int(11)": "integer",
        "int unsigned": "bigint",
        "int(10) unsigned zerofill": "bigint",
        "bigint(20) unsigned": "decimal(20,0)",
        "decimal(38,30) unsigned": "decimal(38,30)",
        "numeric(30)": "decimal(30,0)",
        "enum('a)','b')": "text",
        **{
            wide_type: wide_type
            for wide_type in (
                "decimal(65,30)",
                "numeric(39,0)",
                "decimal(40,2) unsigned",
            )
        },
    }
    rows = [(name, DEFAULT_TYPE_MAPS["mysql"]) for name in expected]
    source_types_df = create_metadata_df(
        spark, rows, "name string, type_map map<string, string>"
    )
    mapped_df = source_types_df.selectExpr(
        "name", f"{types.map_source_type('name', 'type_map')}.target_type"
    )
    assert_rows_equal(mapped_df, expected.items())


def test_known_types_match_supported_spark_types(spark):
    unknown_types = [
        "int",
        "varchar",
        "varchar(max)",
        "decimal(39,2)",
        "decimal(2,3)",
        "decimal(0,0)",
    ]
    unknown_types += ["decimal(5)", "text ", "date\n"]
    names_df = create_metadata_df(
        spark, [(name,) for name in COLUMN_TYPES + unknown_types], "name string"
    )
    assert_rows_equal(
        names_df.filter(types.is_known_type("name")), [(name,) for name in COLUMN_TYPES]
    )
    for name in unknown_types:
        with pytest.raises(ValueError):
            types.to_spark_type(name)


def find_suspect_records(records, column_types, fmt=DEFAULT_DUMP_FORMAT):
    """Return (record number, text) for each record that screening flags as suspect.

    A long padding record is prepended so the block is large enough to be screened.
    """
    padding = fmt.delimiter.join(
        ["x" * MIN_SCREENED_BYTES, *["NULL"] * (len(column_types) - 1)]
    )
    block = Block("\r".join([padding, *records]).encode(), 0, len(records) + 1)
    return [
        (suspect.records_before, suspect.text.decode())
        for suspect in suspects(block, column_types, fmt)
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.sampled_from(COLUMN_TYPES),
    st.sampled_from(RAW_VALUES)
    | st.from_regex(r"-?[0-9]{1,21}(\.[0-9]{0,3})?", fullmatch=True)
    | st.from_regex(
        r"[0-2][019][0-9]{2}-[01][0-9]-[0-3][0-9]( 2[34]:59:[56]9)?", fullmatch=True
    ),
)
def test_screening_never_accepts_invalid_values(column_type, text):
    if not find_suspect_records([f"`a|b`|{text}"], ["text", column_type]):
        assert brute_force.is_castable(None if text == "NULL" else text, column_type)


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.sampled_from(COLUMN_TYPES),
    st.sampled_from(
        [*RAW_VALUES, "\ufeffx", "a\0b", "a\\", "-0.0", "12.", "-.5", "nUll", "N/A"]
    )
    | st.from_regex(
        r"-?[0-9]{1,21}(\.[0-9]{0,25})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
    ),
    st.sampled_from(["{}", "`{}`"]),
)
def test_parse_plain_matches_brute_force_conversion(column_type, text, quote_template):
    field = "`1\n`" if text == "1\n" else quote_template.format(text)
    block = Block(f"{field}|x\rNULL|{'x' * MIN_SCREENED_BYTES}".encode(), 0, 2)
    row_type = build_parsed_row_type([column_type, "date"], DEFAULT_DUMP_FORMAT)
    rows, unparsed = parse_plain(
        block, [column_type, "text"], ["value_0", "x"], row_type, DEFAULT_DUMP_FORMAT
    )
    expected = (
        []
        if unparsed
        else [brute_force.convert(None if field == "NULL" else text, column_type)]
    )
    assert rows.to_pylist() == [
        {"value_0": value, "value_1": None} for value in [*expected, None]
    ]
    assert unparsed in (None, f"{field}|x".encode())


def test_screening_flags_records_that_need_full_validation():
    column_types = ["text", "integer", "date"]
    records = [
        "`x\n``y`|1|1996-02-29",
        "x|2",
        "|NULL|NULL",
        "x|y|3|2024-01-01",
        "x| 4|2024-01-01",
    ]
    assert find_suspect_records(records, column_types) == [
        (n, records[n - 1]) for n in (2, 4, 5)
    ]
    assert find_suspect_records(
        ["x-1-2024-01-01"], column_types, DumpFormat(delimiter="-")
    )


def test_manifest_parsing_allows_lenient_json_but_requires_complete_array(spark):
    entry = '{"column_name": "A", "column_type": "INT"}'
    expected = {
        f"[{entry}]": [("a", "int")],
        f"\ufeff[\r\n\t{entry},\r\n]": [("a", "int")],
        '[{Column_Name: "a,]", column_type: "x", more: {"b": [1,]},}]': [("a,]", "x")],
        "[]": [],
        "[{column_name: a:b , column_type: int(10) unsigned}]": [
            ("a:b", "int(10) unsigned")
        ],
        "[{'column_name': 'x: y', column_type: enum('a'), n: 1,}]": [
            ("x: y", "enum('a')")
        ],
        f'[{entry}], "x": 1': None,
        f'[{entry}], "entries": []': None,
        f'[{entry}],"closed":true}}': None,
        f"[{entry}], [{entry}]": None,
        '[{"column_name": {"a": 1}, "column_type": "int"}]': None,
        '[{"column_name": "a", "column_type": ["int"]}]': None,
        entry: None,
        "": None,
        "null": None,
        f"[{entry}": None,
        f"[{entry}] and more": None,
        f"[{entry}]}}": None,
        f"[{entry}, 5]": None,
        f"[{entry}, null]": None,
        f'[{entry}, {{"column_name": "b"}}]': None,
        '[{"column_name": null, "column_type": "int"}]': None,
    }
    raw_df = create_metadata_df(spark, [(text,) for text in expected], "text string")
    parsed_df = raw_df.selectExpr(
        "text", f"{parse_manifest('text', DumpFormat())} AS document"
    )
    assert (
        dict(parsed_df.selectExpr("text", extract_entries("document")).collect())
        == expected
    )


@pytest.mark.parametrize(
    "name, fmt, expected",
    [
        ("shop_V1.2.zip", DumpFormat(), ("shop", "v1", "mysql")),
        ("my_app_v1.zip", DumpFormat(), ("my", "app", "mysql")),
        ("films_v1.zip", DumpFormat(), ("films", "v1", "mssql")),
        ("LMS__v1.zip", DumpFormat(), ("LMS", None, "mysql")),
        ("a.b_v1.zip", DumpFormat(), ("a", None, "mysql")),
        (
            "lms-r7.zip",
            DumpFormat(dialect="x", version_pattern=r"-(r\d+)"),
            ("lms-r7", "r7", "x"),
        ),
    ],
)
def test_extracts_app_version_and_dialect_from_file_name(spark, name, fmt, expected):
    name = literal(name)
    parsed_df = spark.range(1).selectExpr(
        extract_app(name), extract_version(name, fmt), infer_dialect(name, fmt)
    )
    assert tuple(parsed_df.first()) == expected


def test_sql_literal_round_trips_special_characters(spark):
    text = "'; -- \\ \\u0041 ${spark.app.name} \n\0 😀 `\""
    assert not re.search(r"[$\n]", literal(text))
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
