"""Helpers for safely embedding settings and names from archives in SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

# "$" is escaped because Spark substitutes ${...} variables before parsing SQL.
_NEEDS_ESCAPE = re.compile(r"[\x00-\x1f'\\$]")


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def identifier(name: str) -> str:
    """Quote ``name`` as an identifier, so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def is_one_of(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate for ``value``, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def regex_full_match(value: str, pattern: str) -> str:
    """Check whether ``value`` fully matches a Java regular expression."""
    return f"({value} RLIKE " + literal(rf"\A(?:{pattern})\z") + ")"


def regex_escape_char(char: str) -> str:
    """Escape a character for use in a regular expression, inside or outside a character class."""
    return "\\" + char if char.isascii() and not char.isalnum() else char


def lookup_map(key: str, maps: Mapping[str, Mapping[str, str]]) -> str:
    """The ``map<string,string>`` that ``maps`` holds under ``key``, or null."""
    entries = ", ".join(
        f"{literal(name)}, map({', '.join(literal(text) for pair in inner_map.items() for text in pair)})"
        for name, inner_map in maps.items()
    )
    return f"CAST(map({entries}) AS map<string, map<string, string>>)[{key}]"
