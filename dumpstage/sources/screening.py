"""A regex fast path that lets most records skip per-field validation.

Nearly all exported values are *plain*: written in the simplest format for their type, which a
single regex pass can verify. Screening never rejects a record. Anything that does not match falls
back to Spark, whose validation is authoritative. Plain values mean the same to every parser, so a
load also converts them with Arrow's CSV parser, which is ten times as fast as Spark's.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Sequence
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql.pandas.types import to_arrow_type

from dumpstage.functions.types import FALSE_LITERALS, TRUE_LITERALS, to_spark_type
from dumpstage.settings import DumpFormat
from dumpstage.sources.blocks import RECORD_END, Block

# A whole block falls back to Spark if it is too small to amortize compiling the regex, or if it has
# so many suspect records that emitting a row for each would cost more.
MIN_SCREENED_BYTES = 1 << 13
MAX_FALLBACK_RECORDS = 200

# Valid calendar dates in the years 1000 to 9999.
_DATE_PATTERN = (
    r"(?:[1-9]\d{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31)|[1-9]\d(?:0[48]|[2468][048]|[13579][26])-02-29)"
)
_TIME_PATTERN = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_SERVER_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + rf"(?:{_TIME_PATTERN}(?:\.\d+)?(?: ?[+-](?:0\d|1[0-4]):[0-5]\d)?)?"
)

# Warehouse type -> regex that matches only valid values of that type.
_PLAIN_VALUE_PATTERNS = {
    "smallint": r"-?\d{1,4}",
    "integer": r"-?1?\d{1,9}",
    "bigint": r"-?[1-8]?\d{1,18}",
    "double precision": r"-?\d{1,20}(?:\.\d+)?(?:[eE][+-]?\d\d?)?",
    "boolean": r"(?i:[01tfyn]|true|false|yes|no|on|off)",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + rf"(?:{_TIME_PATTERN}(?:\.\d{{1,6}})?)?",
}


def suspects(block: Block, field_types: Sequence[str], fmt: DumpFormat) -> list[Block]:
    """Return blocks with all malformed or type-mismatched records, and possibly some valid ones."""
    if (screened := _screen_records(block, field_types, fmt)) is None:
        return [block]
    records, is_plain = screened
    offset = block.records_before
    indices = pc.indices_nonzero(pc.invert(is_plain)).to_pylist()
    return [Block(records[i].as_py(), offset + i, offset + i + 1) for i in indices]


def needs_spark_cast(dtype: str, fmt: DumpFormat) -> bool:
    """Return whether even plain values of a type need a Spark cast, to round or convert to UTC."""
    return dtype == "timestamp" and not fmt.plain_notation


def build_parsed_row_type(dtypes: Sequence[str], fmt: DumpFormat) -> pa.StructType:
    """Build the row type for ``parse_plain``, with fields ``value_0``, ``value_1`` and so on."""
    spark_types = (
        to_spark_type("text" if needs_spark_cast(dtype, fmt) else dtype)
        for dtype in dtypes
    )
    return pa.struct(
        {f"value_{i}": to_arrow_type(dtype) for i, dtype in enumerate(spark_types)}
    )


def parse_plain(
    block: Block,
    field_types: Sequence[str],
    column_names: Sequence[str],
    row_type: pa.StructType,
    fmt: DumpFormat,
) -> tuple[pa.StructArray, bytes | None]:
    """Return a block's plain records as parsed rows, and the text of the remaining ones, if any.

    ``column_names`` names each field of a record. Fields not named in ``row_type`` are dropped.
    """
    fallback = pa.array([], row_type), block.text
    if (screened := _screen_records(block, field_types, fmt)) is None:
        return fallback
    (records, is_plain), plain_text, suspect_text = screened, block.text, None
    if is_plain.false_count:
        groups = (
            records.filter(mask).to_numpy(False)
            for mask in (is_plain, pc.invert(is_plain))
        )
        plain_text, suspect_text = map(RECORD_END.join, groups)
    # The CSV reader skips one leading BOM. Prepend one so it cannot strip it from the first field.
    data = b"".join((codecs.BOM_UTF8, plain_text, RECORD_END))
    try:
        table = csv.read_csv(
            pa.py_buffer(data),
            csv.ReadOptions(
                use_threads=False, block_size=len(data), column_names=column_names
            ),
            csv.ParseOptions(
                delimiter=fmt.delimiter,
                quote_char=fmt.quote,
                newlines_in_values=True,
                ignore_empty_lines=False,
            ),
            csv.ConvertOptions(
                column_types=pa.schema(row_type),
                include_columns=row_type.names,
                include_missing_columns=True,
                null_values=[fmt.null_token],
                strings_can_be_null=True,
                quoted_strings_can_be_null=False,
                true_values=_expand_case_variants(TRUE_LITERALS),
                false_values=_expand_case_variants(FALSE_LITERALS),
            ),
        )
    except pa.ArrowInvalid:
        return fallback
    if len(table) != is_plain.true_count:
        return fallback
    return table.to_struct_array().combine_chunks(), suspect_text


def _expand_case_variants(words: Sequence[str]) -> list[str]:
    return [
        "".join(variant)
        for word in words
        for variant in product(*zip(word, word.upper()))
    ]


def _screen_records(
    block: Block, field_types: Sequence[str], fmt: DumpFormat
) -> tuple[pa.Array, pa.BooleanArray] | None:
    """Return a block's records and a mask of the plain ones, or None to send it all to Spark."""
    if block.piece_no or len(block.text) < MIN_SCREENED_BYTES or not _can_screen(fmt):
        return None
    records = pc.split_pattern(pa.scalar(block.text), RECORD_END).values
    try:
        is_plain = pc.match_substring_regex(
            records, _build_plain_record_pattern(field_types, fmt)
        )
    except pa.ArrowInvalid:
        # The pattern for a very wide table can exceed the regex engine's memory limit.
        return None
    return (records, is_plain) if is_plain.false_count <= MAX_FALLBACK_RECORDS else None


def _can_screen(fmt: DumpFormat) -> bool:
    """Check for an ASCII null token and an ASCII delimiter and quote that no plain value contains."""
    special_chars = fmt.delimiter + fmt.quote
    return (special_chars + fmt.null_token).isascii() and not re.search(
        r"[\w .:+-]", special_chars
    )


def _build_plain_record_pattern(field_types: Sequence[str], fmt: DumpFormat) -> str:
    delimiter, quote, null_token = (
        "".join(rf"\x{ord(char):02x}" for char in token)
        for token in (fmt.delimiter, fmt.quote, fmt.null_token)
    )
    unquoted_char = f"[^{delimiter}{quote}]"

    def build_value_pattern(dtype: str) -> str:
        if dtype == "timestamp" and not fmt.plain_notation:
            return _SERVER_TIMESTAMP_PATTERN
        if dtype in _PLAIN_VALUE_PATTERNS:
            return _PLAIN_VALUE_PATTERNS[dtype]
        size, *scale = (int(arg) for arg in re.findall(r"\d+", dtype))
        if not scale:
            return f"{unquoted_char}{{0,{min(size, 255)}}}"
        integer_part = rf"\d{{1,{size - scale[0]}}}" if size > scale[0] else "0"
        return rf"-?{integer_part}(?:\.\d{{0,{scale[0]}}})?"

    def build_field_pattern(dtype: str) -> str:
        if dtype in ("text", "binary"):
            return f"{unquoted_char}*|(?:{quote}[^{quote}]*{quote})+"
        return f"{null_token}|{build_value_pattern(dtype)}|{quote}{build_value_pattern(dtype)}{quote}"

    return (
        r"\A"
        + delimiter.join(f"(?:{build_field_pattern(dtype)})" for dtype in field_types)
        + r"\z"
    )
