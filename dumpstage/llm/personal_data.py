"""PII detection and masking based on anchor matching.

A single Aho-Corasick pass over the text finds the anchors: at-signs, URI schemes, digit pairs and
keywords. From each anchor, a parser for that PII kind scans outwards to find the boundaries of the
candidate and validates it. Parsers never rescan an earlier match of the same kind, so the runtime
is linear in the text length. No shuffle is required.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_DIGITS = frozenset(string.digits)
_DOMAIN_LABEL_CHARS = frozenset(string.ascii_letters + string.digits + "-")
_LOCAL_PART_CHARS = _DOMAIN_LABEL_CHARS | set("._%+")
_PHONE_CHARS = _DIGITS | set(" ().-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")

_URL_USERINFO = re.compile(r"[^\s/?#@]++(?=@[\w\[])")
_KEYWORD_SUFFIX = r"(?:[ .:#=]|(?i:number|no|nr)\b){0,8}"
_IBAN = re.compile(
    _KEYWORD_SUFFIX + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
)
_ACCOUNT = re.compile(_KEYWORD_SUFFIX + r"([0-9](?:[ -]?[0-9]){5,19}+)(?![ -]?[0-9])")
_SSN = re.compile(
    _KEYWORD_SUFFIX
    + r"((?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\2(?!0000)[0-9]{4})\b"
)
_TEL = re.compile(_KEYWORD_SUFFIX + r"(\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}+)(?![0-9])")
_STREET_ADDRESS = re.compile(
    r"\b[0-9]{1,5}[a-z]?(?: [A-Z][a-z]{1,19}){1,3} [A-Z][a-z]+$"
)
_MAX_STREET_LENGTH = 80
# Card numbers in 4-4-4-4 or 4-6-5 format, and the issuer prefixes of the major card networks.
_FORMATTED_CARD = re.compile(
    r"\b[0-9]{4}([ -]?)(?:(?:[0-9]{4}\1){2}[0-9]{4}|[0-9]{6}\1[0-9]{5})\b"
)
_CARD_ISSUER_PREFIXES = [
    *range(22, 28),
    34,
    35,
    37,
    *range(40, 50),
    *range(51, 56),
    60,
    62,
    64,
    65,
]
_ADJACENT_DIGIT_GROUP = re.compile(r"(?<=\b[0-9]{4})[ -][0-9]{4}\b")
_PHONE_DIGIT_COUNTS = range(9, 16)

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_FINDINGS_TYPE = pa.struct([("spans", pa.list_(_SPAN_TYPE)), ("masked", pa.string())])


class _Match(NamedTuple):
    """The span consumed by a parser. An invalid match is dropped, but still consumes its text."""

    start: int
    end: int
    valid: bool = True


# Parser arguments: the text, the anchor's start (`at`) and end (`after`), and the end of the
# previous match of the same kind (`floor`).
_Parser = Callable[[str, int, int, int], _Match | None]


def _scan_left(text: str, at: int, floor: int, allowed_chars: frozenset[str]) -> int:
    while at > floor and text[at - 1] in allowed_chars:
        at -= 1
    return at


def _scan_right(text: str, at: int, allowed_chars: frozenset[str]) -> int:
    while at < len(text) and text[at] in allowed_chars:
        at += 1
    return at


def _scan_delimited_parts(
    text: str,
    at: int,
    allowed_chars: frozenset[str],
    separators: tuple[str, ...],
    most: int | None = None,
) -> tuple[list[str], int]:
    """Return the runs of allowed characters delimited by single separators, and the end offset."""
    parts, end = [], at
    while (
        len(parts) != most and (part_end := _scan_right(text, at, allowed_chars)) > at
    ):
        parts.append(text[at:part_end])
        end, at = part_end, part_end + 1
        if not text.startswith(separators, part_end):
            break
    return parts, end


def _parse_email(text: str, at: int, after: int, floor: int) -> _Match | None:
    start = _scan_left(text, at, floor, _LOCAL_PART_CHARS)
    labels, end = _scan_delimited_parts(text, after, _DOMAIN_LABEL_CHARS, (".",))
    return _Match(start, end) if start < at and len(labels) > 1 else None


def _parse_ipv4(text: str, at: int, _after: int, floor: int) -> _Match | None:
    start = _scan_left(text, at, floor, _DIGITS)
    parts, end = _scan_delimited_parts(text, start, _DIGITS, (".",), most=4)
    octets = (part.lstrip("0").zfill(3) for part in parts)
    valid = all(len(octet) == 3 and octet <= "255" for octet in octets)
    return _Match(start, end, valid) if len(parts) == 4 else None


def _passes_luhn(number: str) -> bool:
    digits = filter(str.isdigit, reversed(number))
    weighted = (int(digit) << position % 2 for position, digit in enumerate(digits))
    return sum(n // 10 + n % 10 for n in weighted) % 10 == 0


def _parse_card(text: str, at: int, _after: int, _floor: int) -> _Match:
    parts, end = _scan_delimited_parts(text, at, _DIGITS, (" ", "-"))
    digits = "".join(parts)
    return _Match(at, end, 12 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_card_among_digits(
    text: str, at: int, _after: int, _floor: int
) -> _Match | None:
    """Parse a card number next to other digits, such as its expiry date.

    Candidates with another four-digit group on both sides are rejected.
    """
    match = _FORMATTED_CARD.match(text, at)
    if not match or not _passes_luhn(match[0]):
        return None
    is_between_groups = all(
        _ADJACENT_DIGIT_GROUP.match(text, offset) for offset in (at - 1, match.end())
    )
    return None if is_between_groups else _Match(*match.span())


def _parse_phone(text: str, at: int, after: int, _floor: int) -> _Match:
    number = text[at : _scan_right(text, after, _PHONE_CHARS)].rstrip(" ().-")
    return _Match(
        at, at + len(number), sum(map(str.isdigit, number)) in _PHONE_DIGIT_COUNTS
    )


def _parse_phone_before_digits(
    text: str, at: int, after: int, floor: int
) -> _Match | None:
    """Parse a phone number followed by other digits.

    The match ends at the last space before a card number starts or the digit limit is exceeded.
    """
    end, n_digits = at, 0
    for group in text[at : _scan_right(text, after, _PHONE_CHARS)].split(" "):
        next_n_digits = n_digits + sum(map(str.isdigit, group))
        if next_n_digits >= _PHONE_DIGIT_COUNTS.stop or _parse_card_among_digits(
            text, end, end, floor
        ):
            break
        end = end + len(group) + 1
        n_digits = next_n_digits
    if n_digits not in _PHONE_DIGIT_COUNTS:
        return None
    return _Match(at, at + len(text[at : end - 1].rstrip(" ().-")))


def _parse_ipv6(text: str, at: int, after: int, floor: int) -> _Match:
    start = _scan_left(text, at, floor, _IPV6_CHARS)
    end = _scan_right(text, after, _IPV6_CHARS)
    try:
        address = ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return _Match(start, end, False)
    in_word = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    return _Match(
        start, end, not (in_word or address.is_reserved or address.is_multicast)
    )


def _parse_login(text: str, _at: int, after: int, _floor: int) -> _Match | None:
    match = _URL_USERINFO.match(text, after)
    return match and _Match(*match.span())


def _parse_street(text: str, _at: int, after: int, floor: int) -> _Match | None:
    match = _STREET_ADDRESS.search(text, max(floor, after - _MAX_STREET_LENGTH), after)
    return match and _Match(*match.span(), not text[after : after + 1].isalnum())


def _passes_mod_97(iban: str) -> bool:
    iban = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _make_keyword_parser(
    value_pattern: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> _Parser:
    """Build a parser for a value that follows a keyword."""

    def parse(text: str, at: int, after: int, _floor: int) -> _Match | None:
        match = (
            None if text[at - 1 : at].isalpha() else value_pattern.match(text, after)
        )
        return match and _Match(*match.span(1), is_valid(match[1]))

    return parse


def _digit_separator_anchors(*separators: str) -> list[str]:
    return [
        "".join(anchor) for anchor in product(string.digits, separators, string.digits)
    ]


# Parser and lowercase anchors for each PII kind. Spans with the same start are sorted in this order.
_PII_DETECTORS: dict[str, tuple[_Parser, list[str]]] = {
    "email": (_parse_email, ["@"]),
    "ip": (_parse_ipv4, _digit_separator_anchors(".")),
    "card": (_parse_card, _digit_separator_anchors("", " ", "-")),
    "phone": (_parse_phone, [f"+{digit}" for digit in string.digits]),
    "mailbox": (_parse_email, ["[at]", "(at)", " [at] ", " (at) "]),
    "login": (_parse_login, ["://"]),
    "ipv6": (_parse_ipv6, ["::", *(f":{digit}" for digit in string.digits)]),
    "street": (
        _parse_street,
        [" street", " avenue", " road", " lane", " boulevard", " drive"],
    ),
    "iban": (_make_keyword_parser(_IBAN, _passes_mod_97), ["iban", "account"]),
    "account": (
        _make_keyword_parser(_ACCOUNT),
        ["account", "acct", "konto", "compte", "cuenta"],
    ),
    "ssn": (_make_keyword_parser(_SSN), ["ssn", "social security"]),
    "tel": (_make_keyword_parser(_TEL), ["tel", "phone", "telephone", "mobile", "fax"]),
    "bankcard": (_parse_card_among_digits, [*map(str, _CARD_ISSUER_PREFIXES)]),
    "telephone": (_parse_phone_before_digits, [f"+{digit}" for digit in string.digits]),
}
PII_KINDS = tuple(_PII_DETECTORS)
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind_idx, (parser, anchors) in enumerate(_PII_DETECTORS.values()):
        for anchor in anchors:
            automaton.add_word(
                anchor, [*automaton.get(anchor, []), (kind_idx, parser, len(anchor))]
            )
    automaton.make_automaton()
    return automaton


def _find_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    last_match_ends = [0] * len(PII_KINDS)
    matches = []
    # Lowercasing bytes only affects A-Z, so character offsets are preserved.
    for last_char_idx, detectors in automaton.iter(text.encode().lower().decode()):
        for kind_idx, parser, anchor_length in detectors:
            at = last_char_idx + 1 - anchor_length
            floor = last_match_ends[kind_idx]
            if at >= floor and (match := parser(text, at, last_char_idx + 1, floor)):
                last_match_ends[kind_idx] = match.end
                if match.valid:
                    matches.append((match.start, kind_idx, match.end))
    spans, max_end = [], 0
    for start, kind_idx, end in sorted(matches):
        if end > max_end or PII_KINDS[kind_idx] in BASE_PII_KINDS:
            spans.append((PII_KINDS[kind_idx], start, end))
            max_end = max(max_end, end)
    return spans


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _detect_pii_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    automaton = _build_anchor_automaton()

    def detect_and_mask(text: str | None) -> tuple[list, str | None]:
        spans = _find_spans(text or "", automaton)
        return spans, _mask_spans(text, spans) if spans else None

    for texts in batches:
        yield pa.array(
            [detect_and_mask(text.as_py()) for text in texts], _FINDINGS_TYPE
        )


def _findings_column() -> Column:
    detect_pii_udf = F.arrow_udf(_detect_pii_batches, from_arrow_type(_FINDINGS_TYPE))
    return detect_pii_udf(F.make_valid_utf8("text"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (``kind``, ``start``, ``end``) in each full ``text``.

    Offsets are zero-based code points, end-exclusive. Spans are sorted by start, then in
    ``PII_KINDS`` order. Spans of different kinds may overlap, but only those in ``BASE_PII_KINDS``
    may be contained in an earlier span. Null or empty text has no spans. Rows are processed
    independently, so duplicate rows and null IDs are preserved. Other columns are ignored.
    """
    return docs.select("doc_id", _findings_column()["spans"].alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``.

    All rows and columns are preserved. Overlapping spans share the placeholder of the first span.
    Null text and text without PII are unchanged.
    """
    return docs.withColumn("text", F.coalesce(_findings_column()["masked"], "text"))
