"""SQL expressions for parsing and encoding delimited records and their fields.

A *cell* is a raw field as it appears in the file, including quotes. Spark's CSV functions cannot
be used here: they parse a quoted null token and an empty field as null, but both must stay strings.
"""

from __future__ import annotations

from dumpstage.functions.sql import literal, regex_escape_char
from dumpstage.settings import DumpFormat


def split_record(record: str, fmt: DumpFormat) -> str:
    """Split a record into cells at every delimiter outside quotes."""
    delimiter = regex_escape_char(fmt.delimiter)
    quote = regex_escape_char(fmt.quote)
    # Possessive quantifiers prevent regex recursion, regardless of field length.
    cell_pattern = (
        f"((?:[^{delimiter}{quote}]++|{quote}[^{quote}]*+{quote}|{quote})*+){delimiter}"
    )
    return f"""if(
        contains({record}, {literal(fmt.quote)}),
        regexp_extract_all(concat({record}, {literal(fmt.delimiter)}), {literal(cell_pattern)}, 1),
        split({record}, {literal(delimiter)}))"""


def _unquote(cell: str, fmt: DumpFormat) -> str:
    quote = regex_escape_char(fmt.quote)
    quoted_pattern = literal(f"{quote}((?:[^{quote}]++|{quote}{quote})*+){quote}")
    unquoted = f"regexp_replace({cell}, {quoted_pattern}, '$1')"
    return f"replace({unquoted}, {literal(fmt.quote * 2)}, {literal(fmt.quote)})"


def decode_cell(cell: str, fmt: DumpFormat) -> str:
    """Decode a cell to its string value. Only the unquoted null token decodes to null."""
    return f"""CASE
        WHEN {cell} = {literal(fmt.null_token)} THEN NULL
        WHEN contains({cell}, {literal(fmt.quote)}) THEN {_unquote(cell, fmt)}
        ELSE {cell} END"""


def get_field_by_name(name: str, fmt: DumpFormat) -> str:
    """Look up and decode a field by header name. Requires ``cells`` and ``header`` columns."""
    return decode_cell(f"get(cells, int(array_position(header, {name})) - 1)", fmt)


def parse_header(line: str, fmt: DumpFormat) -> str:
    """Parse a header line into column names: remove tabs, trim, unquote and lowercase."""
    column_name = _unquote(r"trim(replace(cell, '\t'))", fmt)
    return f"transform({split_record(line, fmt)}, cell -> lower({column_name}))"


def encode_cell(text: str, fmt: DumpFormat) -> str:
    """Encode ``text`` as a cell that decodes to the same value, quoting only when necessary."""
    quote = literal(fmt.quote)
    null_token = literal(fmt.null_token)
    special_chars = (fmt.delimiter, fmt.quote, "\n", "\r")
    has_special_char = " OR ".join(
        f"contains({text}, {literal(char)})" for char in special_chars
    )
    quoted = (
        f"concat({quote}, replace({text}, {quote}, {literal(fmt.quote * 2)}), {quote})"
    )
    return f"coalesce(if({text} = {null_token} OR {has_special_char}, {quoted}, {text}), {null_token})"
