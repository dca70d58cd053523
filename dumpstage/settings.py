"""Load configuration: parent table schemas, type mappings and the dump file format."""

from __future__ import annotations

import codecs
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

# Column name -> warehouse type, in column order.
Columns = Mapping[str, str]

# Source type -> warehouse type, for types that mean the same in SQL Server and MySQL.
# "(*)" matches any type arguments, which the warehouse type may inherit. A decimal that exceeds
# Spark's maximum precision is therefore treated as an unknown type and is never rounded.
_COMMON_TYPES = {
    "char": "text",
    "varchar": "text",
    "nchar": "text",
    "nvarchar": "text",
    "json": "text",
    "uuid": "text",
    "time": "text",
    "tinyint": "smallint",
    "smallint": "smallint",
    "int": "integer",
    "bigint": "bigint",
    "bit": "boolean",
    "real": "double precision",
    "float": "double precision",
    "decimal": "decimal(38,18)",
    "numeric": "decimal(38,18)",
    "decimal(*)": "decimal(*)",
    "numeric(*)": "decimal(*)",
    "datetime": "timestamp",
    "binary": "binary",
    "varbinary": "binary",
}

# MySQL unsigned type -> warehouse type wide enough for its full range.
_UNSIGNED_TYPES = {
    "tinyint": "smallint",
    "smallint": "integer",
    "mediumint": "integer",
    "int": "bigint",
    "integer": "bigint",
    "bigint": "decimal(20,0)",
    "float": "double precision",
    "double": "double precision",
    "decimal": "decimal(38,18)",
    "numeric": "decimal(38,18)",
}
_UNSIGNED_TYPE_ALIASES = {
    f"{name}{type_args} {modifier}": (
        _COMMON_TYPES.get(f"{name}(*)", dtype) if type_args else dtype
    )
    for name, dtype in _UNSIGNED_TYPES.items()
    for type_args in ("", "(*)")
    for modifier in ("unsigned", "unsigned zerofill", "zerofill")
}

# Dialect -> source type -> warehouse type.
DEFAULT_TYPE_MAPS = {
    "mssql": {
        **_COMMON_TYPES,
        "ntext": "text",
        "uniqueidentifier": "text",
        "xml": "text",
        "datetimeoffset": "timestamp",
        "money": "decimal(19,4)",
        "smallmoney": "decimal(10,4)",
        "datetime2": "timestamp",
        "smalldatetime": "timestamp",
        "image": "binary",
        "rowversion": "binary",
        "timestamp": "binary",
    },
    "mysql": {
        **_COMMON_TYPES,
        **_UNSIGNED_TYPE_ALIASES,
        "integer": "integer",
        "tinytext": "text",
        "mediumtext": "text",
        "longtext": "text",
        "enum": "text",
        "set": "text",
        "mediumint": "integer",
        "year": "smallint",
        "bool": "boolean",
        "tinyint(1)": "boolean",
        "double": "double precision",
        "timestamp": "timestamp",
        "tinyblob": "binary",
        "blob": "binary",
        "mediumblob": "binary",
        "longblob": "binary",
    },
}

# Warehouse type aliases accepted in a rules file, mostly from PostgreSQL.
_TYPE_ALIASES = {
    **_COMMON_TYPES,
    "character varying": "text",
    "int2": "smallint",
    "int4": "integer",
    "int8": "bigint",
    "float8": "double precision",
    "bool": "boolean",
    "timestamp without time zone": "timestamp",
}


def _normalize_types(types: Mapping[str, str]) -> dict[str, str]:
    """Lowercase the names and resolve type aliases to their canonical warehouse types."""
    lowered = {name.lower(): dtype.lower() for name, dtype in types.items()}
    return {
        n: _TYPE_ALIASES.get(t, t).replace("numeric(", "decimal(")
        for n, t in lowered.items()
    }


@dataclass(frozen=True)
class DumpFormat:
    """Archive naming convention and format options for manifests and data files.

    ``dialect`` selects the type map for all archives; if None, it is inferred from each archive's
    name. The first capture group of ``version_pattern`` extracts the version from that name.
    ``time_patterns`` are Spark datetime patterns, such as ``MMM d yyyy``, accepted for dates and
    timestamps in addition to ISO format. Dates use only the part before the optional time of day.

    Timestamps may have any number of fractional digits, which are rounded to microseconds, and an
    offset, in which case they are converted to UTC. Manifest values may be unquoted.
    ``plain_notation`` disables all of this: at most six fractional digits, no offset, and only
    quoted values.

    Data files are read in chunks of ``block_chars``. Before buffering more than
    ``look_ahead_bytes`` of one record, the reader checks that the record terminates, so an unclosed
    quote cannot exhaust memory. Neither setting affects the results.
    """

    manifest_extension: str = "json"
    data_extension: str = "dat"
    name_key: str = "column_name"
    type_key: str = "column_type"
    delimiter: str = "|"
    quote: str = "`"
    null_token: str = "NULL"
    encoding: str = "latin-1"
    dialect: str | None = None
    version_pattern: str = r"^[^._]*_([^._]*)"
    time_patterns: Sequence[str] = ()
    plain_notation: bool = False
    block_chars: int = 1 << 20
    look_ahead_bytes: int = 1 << 25

    def __post_init__(self) -> None:
        codecs.lookup(self.encoding)
        special_chars = (self.delimiter, self.quote)
        if (
            any(len(char) != 1 or char in "\r\n" for char in special_chars)
            or len(set(special_chars)) != 2
        ):
            raise ValueError(
                "delimiter and quote must be two different characters, no line breaks"
            )
        if not self.quote.isascii():
            raise ValueError("the quote must be an ASCII character")
        if any(char in self.null_token for char in (*special_chars, "\r", "\n")):
            raise ValueError(
                "the null token cannot hold the delimiter, the quote or a line break"
            )
        if self.manifest_extension == self.data_extension:
            raise ValueError("manifests and data files need different extensions")


@dataclass(frozen=True)
class LoadRules:
    """Configuration for a load.

    ``parents`` maps each table to load to the columns shared by all of its versions.
    Tables in a dump that have no parent are skipped.
    """

    parents: Mapping[str, Columns]
    type_maps: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: DEFAULT_TYPE_MAPS
    )
    format: DumpFormat = DumpFormat()

    @classmethod
    def from_toml(cls, text: str) -> LoadRules:
        """Parse rules from the ``parents``, ``format`` and ``type_maps`` tables of a TOML document.

        The document's type maps are merged over the defaults.
        """
        config = tomllib.loads(text)
        if unknown_keys := config.keys() - {"parents", "format", "type_maps"}:
            raise ValueError(f"unknown settings: {sorted(unknown_keys)}")
        type_maps = dict(DEFAULT_TYPE_MAPS)
        for dialect, overrides in config.get("type_maps", {}).items():
            type_maps[dialect] = {
                **type_maps.get(dialect, {}),
                **_normalize_types(overrides),
            }
        raw_parents = config.get("parents", {})
        parents = {
            name.lower(): _normalize_types(columns)
            for name, columns in raw_parents.items()
        }
        return cls(parents, type_maps, DumpFormat(**config.get("format", {})))

    def only(self, *names: str) -> LoadRules:
        """Return a copy of the rules restricted to the given parent tables."""
        return replace(
            self, parents={n: self.parents[n] for n in names if n in self.parents}
        )
