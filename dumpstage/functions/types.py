"""Warehouse types: type mapping, string validation, and casting to Spark values.

Spark's casts are too lenient for validation. They accept ``2024`` as a date and ``1d`` as a
number, so every value is matched against its type's format before it is cast.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from dumpstage.functions.sql import is_one_of, literal, regex_full_match
from dumpstage.settings import Columns, DumpFormat

# Non-parameterized warehouse types. A parent table's binary columns store the raw text unchanged.
_SPARK_TYPES = {
    "text": StringType(),
    "binary": StringType(),
    "smallint": ShortType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "double precision": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
}

# Spark type name -> corresponding warehouse type.
_WAREHOUSE_TYPES = {
    "string": "text",
    "char": "text",
    "varchar": "text",
    "binary": "binary",
    "byte": "smallint",
    "short": "smallint",
    "integer": "integer",
    "long": "bigint",
    "float": "double precision",
    "double": "double precision",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp",
    "timestamp_ntz": "timestamp",
}

# Number of digits in the maximum value of each integer type.
_INTEGER_DIGITS = {"smallint": 5, "integer": 10, "bigint": 19}

# Accepted boolean literals (case-insensitive).
TRUE_LITERALS = ("1", "t", "true", "y", "yes", "on")
FALSE_LITERALS = ("0", "f", "false", "n", "no", "off")

# Regex patterns for numbers, dates and times.
_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UTC_OFFSET = r"[+-](?:0[0-9]|1[0-4]):[0-5][0-9]"
_PLAIN_TIME = _TIME_OF_DAY + r"(?:\.[0-9]{1,6})?"
_SERVER_TIME = _TIME_OF_DAY + rf"(?:\.[0-9]++)?(?:Z| ?{_UTC_OFFSET})?"


def to_spark_type(warehouse_type: str) -> DataType:
    """Return the Spark type used to store a warehouse type."""
    if warehouse_type in _SPARK_TYPES:
        return _SPARK_TYPES[warehouse_type]
    base_type, _, rest = warehouse_type.partition("(")
    arguments = rest.removesuffix(")").split(",")
    if rest.endswith(")") and all(
        argument.strip().isdecimal() for argument in arguments
    ):
        sizes = [int(argument) for argument in arguments]
        if base_type == "varchar" and len(sizes) == 1:
            return StringType()
        if (
            base_type == "decimal"
            and len(sizes) == 2
            and max(sizes[1], 1) <= sizes[0] <= 38
        ):
            return DecimalType(*sizes)
    raise ValueError(f"unknown warehouse type {warehouse_type!r}")


def to_spark_schema(columns: Columns) -> StructType:
    """Build a Spark schema from column definitions, with all fields nullable."""
    return StructType(
        [
            StructField(name, to_spark_type(type_name))
            for name, type_name in columns.items()
        ]
    )


def to_warehouse_type(data_type: DataType) -> str:
    """Return the warehouse type that corresponds to a Spark type."""
    if isinstance(data_type, DecimalType):
        return data_type.simpleString()
    if data_type.typeName() not in _WAREHOUSE_TYPES:
        raise ValueError(f"no warehouse type holds {data_type.simpleString()}")
    return _WAREHOUSE_TYPES[data_type.typeName()]


def is_lossless_widening(new_type: str, old_type: str) -> bool:
    """Check that any string valid for ``old_type`` parses to the same value as ``new_type``."""
    if old_type in _INTEGER_DIGITS:
        old_digits = _INTEGER_DIGITS[old_type]
        new_spark_type = to_spark_type(new_type)
        integer_digits = (
            new_spark_type.precision - new_spark_type.scale
            if isinstance(new_spark_type, DecimalType)
            else 0
        )
        return _INTEGER_DIGITS.get(new_type, integer_digits) >= old_digits
    if new_type in ("text", "binary"):
        return to_spark_type(old_type) == StringType()
    (new_base, *new_sizes), (old_base, *old_sizes) = (
        re.findall(r"\w+", t) for t in (new_type, old_type)
    )
    if new_base == old_base and new_base in ("varchar", "decimal"):
        return int(new_sizes[0]) >= int(old_sizes[0]) and new_sizes[1:] == old_sizes[1:]
    return new_type == old_type or (new_type, old_type) == ("timestamp", "date")


def _extract_type_argument(type_name: str, prefix_char: str) -> str:
    return f"int(nullif(regexp_extract({type_name}, '[{prefix_char}] ?([0-9]{{1,9}})', 1), ''))"


def is_known_type(type_name: str) -> str:
    """Check whether a string is a valid warehouse type. Decimals have Spark's 38-digit limit."""
    is_varchar = regex_full_match(type_name, r"varchar\([0-9]{1,9}\)")
    is_decimal = regex_full_match(type_name, r"decimal\([0-9]{1,2}, ?[0-9]{1,2}\)")
    precision = _extract_type_argument(type_name, "(")
    scale = _extract_type_argument(type_name, ",")
    return f"""({is_one_of(type_name, _SPARK_TYPES)} OR {is_varchar}
        OR {is_decimal} AND {precision} <= 38 AND {precision} >= greatest({scale}, 1))"""


def map_source_type(source_type: str, type_map: str) -> str:
    """Map a source type to a struct of its ``target_type`` and the ``rule_name`` that matched."""
    exact_match = f"{type_map}[{source_type}]"
    base_type = f"substring_index({source_type}, '(', 1)"
    wildcard_key = f"regexp_replace({source_type}, '[(].*[)]', '(*)')"
    arguments = f"regexp_extract({source_type}, '[(].*[)]', 0)"
    # A precision without a scale implies a scale of 0.
    wildcard_match = f"""regexp_replace(
        replace({type_map}[{wildcard_key}], '(*)', {arguments}), '^(decimal[(][0-9]+)[)]$', '$1,0)')"""
    base_type_match = f"{type_map}[{base_type}]"

    def build_result(rule_name: str, target_type: str) -> str:
        return f"named_struct('rule_name', '{rule_name}', 'target_type', {target_type})"

    return f"""CASE
        WHEN {exact_match} IS NOT NULL THEN {build_result("mapped", exact_match)}
        WHEN {is_known_type(source_type)} THEN {build_result("kept", source_type)}
        WHEN {is_known_type(wildcard_match)} THEN {build_result("mapped", wildcard_match)}
        WHEN {base_type_match} IS NOT NULL AND {type_map}[{base_type} || '(*)'] IS NULL
            THEN {build_result("stripped", base_type_match)}
        ELSE {build_result("unknown", source_type)} END"""


def parse_type(type_name: str) -> str:
    """Parse a type into the (``kind``, ``size``, ``scale``) struct for ``conforms_to_row_type``."""
    return f"""named_struct(
        'kind', substring_index({type_name}, '(', 1),
        'size', {_extract_type_argument(type_name, "(")},
        'scale', {_extract_type_argument(type_name, ",")})"""


def _matches_notation(value: str, pattern: str) -> str:
    return regex_full_match(value, f" *+{pattern} *+")


def _parse_with_patterns(value: str, type_name: str, fmt: DumpFormat) -> str:
    """Parse a ``timestamp_ntz`` with the first matching time pattern, or null if none matches."""
    patterns = fmt.time_patterns
    if type_name == "date":
        date_patterns = (re.sub(r"\[.*[HhKk].*", "", pattern) for pattern in patterns)
        patterns = dict.fromkeys(
            pattern for pattern in date_patterns if not re.search("[HhKk]", pattern)
        )
    parse_attempts = (
        f"""if(year(try_to_timestamp(trim({value}), {pattern})) > 0,
            to_timestamp_ntz(trim({value}), {pattern}), NULL)"""
        for pattern in map(literal, patterns)
    )
    return f"coalesce({', '.join([*parse_attempts, 'CAST(NULL AS timestamp_ntz)'])})"


def _is_iso_format(value: str, type_name: str, fmt: DumpFormat) -> str:
    time_pattern = _PLAIN_TIME if fmt.plain_notation else _SERVER_TIME
    pattern = _DATE if type_name == "date" else f"{_DATE}(?:[ T]{time_pattern})?"
    return f"({_matches_notation(value, pattern)} AND try_cast({value} AS date) IS NOT NULL)"


def _parse_server_timestamp(value: str) -> str:
    """Parse an ISO timestamp, rounding to microseconds and converting to UTC if it has an offset.

    A plain cast would truncate the extra fractional digits and ignore the offset.
    """
    rounds_up = f"{value} RLIKE '[.][0-9]{{6}}[5-9]'"
    offset = f"nullif(regexp_extract({value}, '({_UTC_OFFSET}) *$'), '')"
    return f"""CASE WHEN octet_length({value}) <= 19 OR octet_length({value}) <= 26
            AND right(rtrim({value}), 3) NOT LIKE ':%' THEN CAST({value} AS timestamp_ntz)
        ELSE timestampadd(MICROSECOND, int({rounds_up}), CAST({value} AS timestamp_ntz))
            - CAST(coalesce({offset}, '0:00') AS INTERVAL HOUR TO MINUTE) END"""


def conforms_to_type(value: str, type_name: str, fmt: DumpFormat) -> str:
    """Check whether a non-null string is valid for a non-parameterized warehouse type."""
    if type_name in ("smallint", "integer", "bigint"):
        in_range = f"try_cast({value} AS {type_name}) IS NOT NULL"
        return f"({_matches_notation(value, _INTEGER)} AND {in_range})"
    if type_name == "double precision":
        in_range = f"abs(try_cast({value} AS double)) < double('inf')"
        return f"({_matches_notation(value, _NUMBER)} AND {in_range})"
    if type_name == "boolean":
        return _matches_notation(
            value, f"(?i:{'|'.join(TRUE_LITERALS + FALSE_LITERALS)})"
        )
    if type_name in ("date", "timestamp"):
        parsed_custom = _parse_with_patterns(value, type_name, fmt)
        return (
            f"({_is_iso_format(value, type_name, fmt)} OR {parsed_custom} IS NOT NULL)"
        )
    return "true"


def _conforms_to_decimal(value: str, precision: str, scale: str) -> str:
    # Check the magnitude as a double. Near the limit a double is too imprecise, so compare the
    # digits instead: values from 99...95 upward would round up and overflow the precision.
    ratio_to_limit = (
        f"abs(try_cast({value} AS double)) / pow(10, {precision} - {scale})"
    )
    digits = f"regexp_replace({value}, '^[ +-]*[0.]*|[. ]|[eE].*', '')"
    return f"""({_matches_notation(value, _NUMBER)} AND ({ratio_to_limit} < 0.94
        OR {ratio_to_limit} < 1.01
            AND {digits} >= '9' AND {digits} < concat(repeat('9', {precision}), '5')))"""


def conforms_to_row_type(value: str, parsed_type: str, fmt: DumpFormat) -> str:
    """Check whether a non-null string is valid for a per-row type, as given by ``parse_type``."""
    simple_type_cases = " ".join(
        f"WHEN '{type_name}' THEN {conforms_to_type(value, type_name, fmt)}"
        for type_name, spark_type in _SPARK_TYPES.items()
        if spark_type != StringType()
    )
    return f"""CASE {parsed_type}.kind {simple_type_cases}
        WHEN 'decimal' THEN {_conforms_to_decimal(value, f"{parsed_type}.size", f"{parsed_type}.scale")}
        WHEN 'varchar' THEN length({value}) <= {parsed_type}.size
        ELSE true END"""


def cast_to_type(value: str, type_name: str, fmt: DumpFormat) -> str:
    """Cast an already validated string to a warehouse type."""
    spark_type = to_spark_type(type_name)
    if isinstance(spark_type, BooleanType):
        return _matches_notation(value, f"(?i:{'|'.join(TRUE_LITERALS)})")
    if isinstance(spark_type, DecimalType):
        # The cast rejects 0e99 and is very slow on 1e-999999999, although both should yield zero.
        has_exponent = f"(contains({value}, 'e') OR contains({value}, 'E'))"
        value = f"if({has_exponent} AND abs(try_cast({value} AS double)) < 1e-40, '0', {value})"
    elif type_name in ("date", "timestamp"):
        use_plain_cast = fmt.plain_notation or type_name == "date"
        parsed_iso = (
            f"CAST({value} AS {spark_type.simpleString()})"
            if use_plain_cast
            else _parse_server_timestamp(value)
        )
        if not fmt.time_patterns:
            return parsed_iso
        parsed_custom = _parse_with_patterns(value, type_name, fmt)
        value = f"if({_is_iso_format(value, type_name, fmt)}, {parsed_iso}, {parsed_custom})"
    return f"CAST({value} AS {spark_type.simpleString()})"


def format_as_text(value: str, type_name: str) -> str:
    """Format a value as a string that is valid for its warehouse type.

    Values that the type's format cannot represent become null: NaN, infinities, and dates outside
    the years 1 to 9999.
    """
    text = f"CAST({value} AS string)"
    if type_name == "double precision":
        return f"if(abs({value}) < double('inf'), {text}, NULL)"
    if type_name in ("date", "timestamp"):
        return f"if(year({value}) >= 1 AND year({value}) <= 9999, {text}, NULL)"
    return f"hex({value})" if type_name == "binary" else text
