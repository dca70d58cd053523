"""Plain Python reference implementation of the load rules, used to verify the Spark jobs."""

import io
import json
import math
import re
import zipfile
import zlib
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

import pyarrow.parquet as pq

from dumpstage import DumpFormat

KNOWN_TYPE_PATTERN = re.compile(
    r"text|binary|smallint|integer|bigint|double precision|boolean|date|timestamp"
    r"|varchar\(\d+\)|decimal\(\d+,\d+\)"
)
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
BOOLEANS = dict.fromkeys("1 t true y yes on".split(), True) | dict.fromkeys(
    "0 f false n no off".split(), False
)


def convert(text, data_type):
    """Cast a raw field to ``data_type``. Raise ValueError if it is invalid for that type."""

    def require(condition):
        if not condition:
            raise ValueError(f"{text!r} is no {data_type}")

    type_params = [int(number) for number in re.findall(r"\d+", data_type)]
    if text is None or data_type in ("text", "binary"):
        return text
    if data_type.startswith("varchar"):
        require(len(text) <= type_params[0])
        return text
    text = text.strip(" ")
    if data_type == "boolean":
        require(text.isascii() and text.lower() in BOOLEANS)
        return BOOLEANS[text.lower()]
    if data_type == "date":
        require(re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII))
        return date.fromisoformat(text)
    if data_type == "timestamp":
        time_pattern = r"([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
        require(
            re.fullmatch(rf"\d{{4}}-\d\d-\d\d([ T]{time_pattern})?", text, re.ASCII)
        )
        return datetime.fromisoformat(text)
    require(re.fullmatch(NUMBER_PATTERN, text, re.ASCII))
    if data_type == "double precision":
        require(math.isfinite(float(text)))
        return float(text)
    if data_type.startswith("decimal"):
        try:
            quantum = Decimal(1).scaleb(-type_params[1])
            value = Decimal(text).quantize(
                quantum, ROUND_HALF_UP, Context(prec=type_params[0])
            )
        except InvalidOperation:
            require(False)
        return value if value else value.copy_abs()
    limit = 2 ** {"smallint": 15, "integer": 31, "bigint": 63}[data_type]
    require(-limit <= int(text) < limit)
    return int(text)


def is_castable(text, data_type):
    try:
        convert(text, data_type)
    except ValueError:
        return False
    return True


def read_records(body, fmt):
    """Parse delimited text into lists of fields. A record with an unterminated quote is None."""
    records, fields, field_chars = [], [], []
    is_quoted = in_quotes = False
    prev_char = ""
    for char in body if body.endswith("\n") or not body else body + "\n":
        if char == fmt.quote:
            if not in_quotes and prev_char == fmt.quote:
                field_chars.append(char)
            is_quoted, in_quotes = True, not in_quotes
        elif in_quotes or char not in (fmt.delimiter, "\n"):
            field_chars.append(char)
        else:
            text = "".join(field_chars)
            fields.append(None if text == fmt.null_token and not is_quoted else text)
            field_chars, is_quoted = [], False
            if char == "\n":
                records.append(fields)
                fields = []
        prev_char = char
    return records + [None] * in_quotes


def read_data_file(data, fmt):
    """Parse a data file into its header column names and its records."""
    header_line, _, body = re.sub("\r\n?", "\n", data.decode(fmt.encoding)).partition(
        "\n"
    )
    raw_names = header_line.replace("\t", "").split(fmt.delimiter) if data else []
    return [
        name.strip(" ").strip(fmt.quote).lower() for name in raw_names
    ], read_records(body, fmt)


def read_manifest(data, fmt):
    """Parse a manifest into (name, type) entries, or return None if it is invalid."""
    try:
        text = re.sub("[\r\n\t]", "", data.decode("utf-8-sig").lower())
        text = re.sub(r"([{,] *)(\w+):", r'\1"\2":', re.sub(r", *([\]}])", r"\1", text))
        document = json.loads(text)
        entries = [(entry[fmt.name_key], entry[fmt.type_key]) for entry in document]
    except (AttributeError, ValueError, KeyError, TypeError):
        return None
    return entries if isinstance(document, list) and all(map(all, entries)) else None


def translate(source_type, type_map):
    """Map a source type, returning the rule that applied and the target type."""
    if source_type in type_map:
        return "mapped", type_map[source_type]
    if KNOWN_TYPE_PATTERN.fullmatch(source_type):
        return "kept", source_type
    if source_type.split("(")[0] in type_map:
        return "stripped", type_map[source_type.split("(")[0]]
    return "unknown", source_type


class Archive:
    def __init__(self, path, modified_at, content, fmt):
        self.path = path
        self.modified_at = modified_at
        self.size = len(content)
        self.fmt = fmt
        self.folder, _, name = path.rpartition("/")
        self.app, version, *_ = [*name.split(".")[0].split("_"), ""]
        self.version = version.lower() or None
        self.dialect = fmt.dialect or ("mssql" if "lms" in name else "mysql")
        self.units = []
        try:
            self.zip = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            self.zip = None
        self.members = (
            {info.filename: info for info in self.zip.infolist()} if self.zip else {}
        )

    def manifests(self):
        """Yield (manifest name, table name, data file name) for each manifest."""
        for name in self.members:
            if name.split(".")[1:2] == [self.fmt.manifest_extension]:
                stem = name.rpartition(".")[0]
                yield name, stem.rpartition("/")[
                    2
                ].lower(), f"{stem}.{self.fmt.data_extension}"

    def unpack(self, name):
        try:
            return self.zip.read(name)
        except (zipfile.BadZipFile, zlib.error):
            return None


@dataclass
class Unit:
    archive: Archive
    manifest: str
    table: str
    data_file: str
    parent: dict
    defect: str | None = None
    entries: list | None = None
    columns: dict = field(default_factory=dict)
    data: bytes | None = None
    header: list | None = None
    records: list = field(default_factory=list)

    def examine(self, type_map):
        """Parse and validate the unit, returning its first defect or None if it is valid."""
        self.entries = read_manifest(
            self.archive.unpack(self.manifest), self.archive.fmt
        )
        if self.entries is None:
            return "bad_manifest"
        names = [name for name, _ in self.entries]
        for name, source_type in dict(self.entries).items():
            self.columns[name] = (
                names.index(name) + 1,
                source_type,
                *translate(source_type, type_map),
            )
        if not all(map(KNOWN_TYPE_PATTERN.fullmatch, self.added.values())):
            return "unknown_type"
        if self.data_file not in self.archive.members:
            return "no_data_file"
        self.data = self.archive.unpack(self.data_file)
        if self.data is None:
            return "damaged"
        self.header, self.records = read_data_file(self.data, self.archive.fmt)
        if not self.header or len(self.types.keys() & self.header) < len(self.header):
            return "bad_header"
        if len(self.fields) < len(self.records):
            return "bad_record"
        return "bad_value" if self.misfits else None

    @property
    def key(self):
        return self.archive.path, self.manifest

    @property
    def recency(self):
        return self.archive.modified_at, *self.key

    @property
    def version_table(self):
        return f"{self.archive.version}_{self.table}"

    @property
    def added(self):
        """Target types of the columns that are not in the parent table."""
        return {
            name: column[-1]
            for name, column in self.columns.items()
            if name not in self.parent
        }

    @property
    def version_only(self):
        return {
            name: data_type
            for name, data_type in self.added.items()
            if data_type != "binary"
        }

    @property
    def types(self):
        return self.parent | self.added

    @property
    def is_declared(self):
        return self.defect not in ("bad_manifest", "unknown_type")

    @property
    def is_scannable(self):
        return self.defect in (None, "bad_record", "bad_value")

    @property
    def fields(self):
        """Raw values of the well-formed records, keyed by record number and column name."""
        return {
            record_no: dict(zip(self.header, record))
            for record_no, record in enumerate(self.records, 1)
            if record is not None and len(record) == len(self.header)
        }

    @property
    def misfits(self):
        types = self.types
        return [
            (record_no, name, types[name], text)
            for record_no, record in self.fields.items()
            for name, text in record.items()
            if not is_castable(text, types[name])
        ]

    @property
    def rows(self):
        """Rows loaded from this unit, as dicts that include its ``version``."""
        schema = self.parent | self.version_only
        return [
            {"version": self.archive.version}
            | {
                name: convert(record.get(name), data_type)
                for name, data_type in schema.items()
            }
            for record in ([] if self.defect else self.fields.values())
        ]


class Dumps:
    """All archives of a ``dump_files`` table."""

    def __init__(self, data_dir, fmt=DumpFormat(), parents=None):
        self.data_dir = data_dir
        self.parents = {}
        type_maps = {}
        for row in sorted(
            self.table("parent_columns"), key=lambda row: row["column_no"]
        ):
            self.parents.setdefault(row["table_name"], {})[row["column_name"]] = row[
                "column_type"
            ]
        for row in self.table("type_maps"):
            type_maps.setdefault(row["dialect"], {})[row["source_type"]] = row[
                "target_type"
            ]
        self.parents, self.files = parents or self.parents, self.table("dump_files")
        self.all_archives = [
            Archive(**file, fmt=fmt)
            for file in self.files
            if file["content"]
            and re.fullmatch(r"[^._].*\.zip", file["path"].rpartition("/")[2])
        ]
        for archive in self.all_archives:
            for name, table, data_file in archive.manifests():
                if archive.version and table in self.parents:
                    unit = Unit(archive, name, table, data_file, self.parents[table])
                    unit.defect = unit.examine(type_maps.get(archive.dialect, {}))
                    archive.units.append(unit)

    def table(self, name):
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    def archives(self, *folders):
        return [a for a in self.all_archives if a.folder in (folders or ("drop",))]

    def units(self, *folders, table=None):
        matching_units = [
            u
            for a in self.archives(*folders)
            for u in a.units
            if table in (None, u.table)
        ]
        return sorted(matching_units, key=lambda unit: unit.key)

    def sound(self, *folders, table=None):
        valid_units = [
            unit for unit in self.units(*folders, table=table) if not unit.defect
        ]
        return sorted(valid_units, key=lambda unit: unit.recency)

    def declared(self, *folders):
        return [unit for unit in self.units(*folders) if unit.is_declared]

    def scannable(self):
        return [unit for unit in self.units() if unit.is_scannable]

    def rows(self, *folders, table=None):
        return [row for unit in self.units(*folders, table=table) for row in unit.rows]

    def schemas(self, *folders):
        """Return the expected schema of each version table."""
        tables = {}
        for unit in self.declared(*folders):
            tables.setdefault(unit.version_table, dict(unit.parent)).update(
                unit.version_only
            )
        return tables

    def stored(self, *folders):
        """Return the expected rows of each version table."""
        tables = {name: [] for name in self.schemas(*folders)}
        for unit in self.sound(*folders):
            tables[unit.version_table] += unit.rows
        return tables


def group_by(items, key):
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def select_columns(rows, columns):
    return [tuple(row.get(name) for name in columns.split()) for row in rows]
