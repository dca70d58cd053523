"""SQL expressions for parsing a manifest into entries and column definitions."""

from __future__ import annotations

from dumpstage.functions.sql import identifier, literal
from dumpstage.settings import DumpFormat

# A byte order mark, line breaks and tabs.
_IGNORED_CHARS = literal(r"\A\x{FEFF}|[\r\n\t]")
_QUOTED_STRING = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""
_STRING_OR_TRAILING_COMMA = literal(rf"({_QUOTED_STRING})|, *+(?=[\]}}])")
# An unquoted value is trimmed and ends at the next comma or closing brace.
_UNQUOTED_VALUE = r"""(?!null *+[,}])[^"'\[{,} ](?: *+[^,} ]++)*+"""
_UP_TO_UNQUOTED_VALUE = literal(
    rf"""\G((?:{_QUOTED_STRING}|[^"':]++|:(?! *+{_UNQUOTED_VALUE}))*+: *+)({_UNQUOTED_VALUE})"""
)


def _parse_json(json: str, schema: str) -> str:
    """Parse JSON into a struct's ``entries``. ``closed`` is true unless parsing stopped early."""
    return f"""from_json(
        concat('{{"entries":', {json}, ',"closed":true}}'),
        {literal(f"entries {schema}, closed boolean, unparsed string")},
        map('allowUnquotedFieldNames', 'true', 'columnNameOfCorruptRecord', 'unparsed'))"""


def parse_manifest(text: str, fmt: DumpFormat) -> str:
    """Parse a manifest as lowercased JSON, allowing unquoted keys and trailing commas.

    On its own, ``from_json`` would accept a single entry as an array, ignore trailing content, and
    coerce objects to strings. The manifest is therefore parsed twice: as an object value, with
    names and types as strings (``texts``), and as an array element, with them as variants
    (``shapes``). Only a single JSON value is valid in both positions.
    """
    cleaned = f"regexp_replace(lower({text}), {_IGNORED_CHARS}, '')"
    if not fmt.plain_notation:
        cleaned = f"""regexp_replace({cleaned}, {_UP_TO_UNQUOTED_VALUE}, '$1"$2"')"""
    cleaned = f"regexp_replace({cleaned}, {_STRING_OR_TRAILING_COMMA}, '$1')"

    def entries_schema(field_type: str) -> str:
        fields = (
            f"{identifier(key.lower())}: {field_type}"
            for key in (fmt.name_key, fmt.type_key)
        )
        return f"array<struct<{', '.join(fields)}>>"

    parsed_variants = _parse_json(
        f"concat('[', {cleaned}, ']')", f"array<{entries_schema('variant')}>"
    )
    return f"named_struct('texts', {_parse_json(cleaned, entries_schema('string'))}, 'shapes', {parsed_variants})"


def extract_entries(parsed_manifest: str) -> str:
    """Extract the (``column_name``, ``source_type``) entries, or null if any is incomplete."""
    parsed_strings = f"{parsed_manifest}.texts"
    parsed_variants = f"{parsed_manifest}.shapes"
    entries = f"CAST({parsed_strings}.entries AS array<struct<column_name: string, source_type: string>>)"
    variant_entries = f"CAST(flatten({parsed_variants}.entries) AS array<struct<name: variant, kind: variant>>)"
    conditions = [
        *(
            f"{parsed}.closed AND {parsed}.unparsed IS NULL"
            for parsed in (parsed_strings, parsed_variants)
        ),
        f"forall({entries}, e -> e.column_name <> '' AND e.source_type <> '')",
        f"""NOT exists({variant_entries},
            e -> schema_of_variant(e.name) || schema_of_variant(e.kind) RLIKE 'OBJECT|ARRAY')""",
    ]
    return f"if({' AND '.join(conditions)}, {entries}, NULL)"


def deduplicate_entries(entries: str) -> str:
    """Deduplicate entries by column name, keeping the first position and the last source type."""
    return f"""transform(array_distinct({entries}.column_name), name -> named_struct(
        'column_name', name,
        'entry_no', int(array_position({entries}.column_name, name)),
        'source_type', element_at(filter({entries}, e -> e.column_name = name), -1).source_type))"""
