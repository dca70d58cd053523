"""Parse and validate text blocks into records, fields and typed rows using only Spark expressions.

Every block includes its unit's ``header`` and ``field_types``. A single query plan therefore handles
any mix of column orders and types, without joining records to their units.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from dumpstage.frames import with_columns_evaluated_once, aliased_columns
from dumpstage.functions.fields import split_record, decode_cell
from dumpstage.functions.sql import literal
from dumpstage.functions.types import conforms_to_row_type, parse_type, cast_to_type
from dumpstage.operators.catalogue import UNIT_KEY
from dumpstage.settings import Columns, DumpFormat
from dumpstage.sources.screening import needs_spark_cast

# Index and type of each field that needs a type check. Text and binary fields accept any value.
_FIELD_CHECKS_EXPR = f"""array_compact(transform(nvl2(text, field_types, NULL), (name, slot) -> if(
    name IN ('text', 'binary'), NULL, named_struct('slot', slot, 'type', {parse_type("name")}))))"""

VALIDATION_STATS_TYPE = "struct<damaged: boolean, n_records: bigint, n_malformed: bigint, n_misfits: bigint>"


def split_records(blocks: DataFrame, fmt: DumpFormat) -> DataFrame:
    """Return one row per record, with ``record_no``, ``record``, ``cells`` and ``well_formed``.

    Each file's end-of-file row is preserved, with nulls in these columns.
    """
    records = blocks.selectExpr(
        "*", r"posexplode_outer(split(text, '\r')) AS (place, record)"
    )
    cells_expr = f"if(piece_no IS NULL, {split_record('record', fmt)}, array())"
    return with_columns_evaluated_once(records, cells=cells_expr).selectExpr(
        "* EXCEPT (text, place)",
        "records_before + place + 1 AS record_no",
        "array_size(cells) = array_size(header) AS well_formed",
    )


def split_fields(blocks: DataFrame, fmt: DumpFormat, keep: Sequence[str]) -> DataFrame:
    """Explode well-formed records into one row per field, with ``column_name`` and ``field_value``."""
    records = split_records(blocks, fmt).filter("well_formed")
    return records.selectExpr("*", "posexplode(cells) AS (slot, cell)").selectExpr(
        *keep,
        "header[slot] AS column_name",
        f"{decode_cell('cell', fmt)} AS field_value",
    )


def _is_type_mismatch_expr(value_expr: str, fmt: DumpFormat) -> str:
    """Build a SQL predicate that is true when a non-null value does not match ``field.type``."""
    return f"({value_expr} IS NOT NULL AND ({conforms_to_row_type(value_expr, 'field.type', fmt)}) IS NOT TRUE)"


def _find_validation_issues(blocks: DataFrame, fmt: DumpFormat) -> DataFrame:
    """Return end-of-file rows, malformed records and type mismatches (which have a ``field``)."""
    records = split_records(
        blocks.selectExpr("*", f"{_FIELD_CHECKS_EXPR} AS checks"), fmt
    )
    fields = records.selectExpr(
        "*", "explode_outer(if(well_formed, checks, NULL)) AS field"
    )
    value_expr = decode_cell("cells[field.slot]", fmt)
    return with_columns_evaluated_once(fields, field_value=value_expr).filter(
        f"well_formed IS NOT TRUE OR {_is_type_mismatch_expr('field_value', fmt)}"
    )


def misfits(blocks: DataFrame, fmt: DumpFormat) -> DataFrame:
    """Return one row per value in a well-formed record that does not match its column's type."""
    return (
        _find_validation_issues(blocks, fmt)
        .filter("field_value IS NOT NULL")
        .selectExpr(
            *UNIT_KEY,
            "record_no",
            "header[field.slot] AS column_name",
            "field_types[field.slot] AS column_type",
            "field_value",
        )
    )


def validate_records(blocks: DataFrame, fmt: DumpFormat) -> DataFrame:
    """Return per-unit validation stats: ``damaged``, ``n_records``, ``n_malformed``, ``n_misfits``."""
    return (
        _find_validation_issues(blocks, fmt)
        .groupBy(*UNIT_KEY)
        .agg(
            *aliased_columns(
                damaged="bool_or(damaged)",
                n_records="max(records_before)",
                n_malformed="count_if(NOT well_formed AND coalesce(piece_no, 1) = 1)",
                n_misfits="count(field_value)",
            )
        )
    )


def _reject_reason_expr(fmt: DumpFormat, well_formed_expr: str = "well_formed") -> str:
    """Build SQL for a record's reject reason (null if valid) from its ``cells`` and ``checks``."""
    value_expr = decode_cell("cells[field.slot]", fmt)
    has_type_mismatch = f"exists(checks, field -> exists(array({value_expr}), it -> {_is_type_mismatch_expr('it', fmt)}))"
    return f"CASE WHEN NOT ({well_formed_expr}) THEN 'bad_record' WHEN {has_type_mismatch} THEN 'bad_value' END"


def get_rejected_records(blocks: DataFrame, fmt: DumpFormat) -> DataFrame:
    """Return the records that fail validation, with their raw text and reject ``reason``."""
    records = split_records(
        blocks.selectExpr("*", f"{_FIELD_CHECKS_EXPR} AS checks"), fmt
    )
    rejected = records.selectExpr("*", f"{_reject_reason_expr(fmt)} AS reason").filter(
        "reason IS NOT NULL"
    )
    return rejected.selectExpr(
        *UNIT_KEY, "record_no", "coalesce(piece_no, 1) AS piece_no", "record", "reason"
    )


def parse_typed_rows(
    blocks: DataFrame,
    fmt: DumpFormat,
    columns: Columns,
    keep: Sequence[str] = (),
    *,
    sources: Mapping[str, str] | None = None,
    skip_faulty: bool = False,
) -> DataFrame:
    """Parse records into typed rows of the ``keep`` expressions followed by ``columns``.

    Each column is read from the field with the same type and name, or the name that ``sources``
    maps it to. It is null if the file has no such field, and unmapped fields are dropped. All units
    must be valid, unless ``skip_faulty`` is set and the blocks have a ``defect`` column.
    """
    has_records = (
        "if(damaged, raise_error(path || ' is no longer intact'), text IS NOT NULL)"
    )
    blocks = _with_field_indexes(blocks.filter(has_records), columns, sources or {})
    if skip_faulty:
        records = split_records(
            blocks.selectExpr("*", f"{_FIELD_CHECKS_EXPR} AS checks"), fmt
        )
        records = records.filter(
            f"defect IS NULL OR {_reject_reason_expr(fmt)} IS NULL"
        )
    else:
        records = split_records(blocks, fmt)
    text_exprs = (
        decode_cell(f"get(cells, slots[{i}])", fmt) for i in range(len(columns))
    )
    value_exprs = (
        cast_to_type(expr, type_name, fmt)
        for expr, type_name in zip(text_exprs, columns.values())
    )
    return _project_columns(records, keep, columns, value_exprs)


def rows_and_notes(
    blocks: DataFrame,
    fmt: DumpFormat,
    columns: Columns,
    keep: Sequence[str],
    sources: Mapping[str, str],
) -> DataFrame:
    """Validate pre-parsed blocks and produce typed rows, as ``parse_typed_rows`` does, in one pass.

    The units need not be valid. A valid block yields its rows. Each invalid block and each
    end-of-file row instead yields a single row with validation stats in ``_note``, which
    ``aggregate_validation_stats`` aggregates.
    """
    value_types = {
        f"value_{i}": type_name for i, type_name in enumerate(columns.values())
    }
    text_exprs = (
        decode_cell(f"get(cells, slots[{i}])", fmt) for i in range(len(value_types))
    )
    struct_fields = ", ".join(
        f"'{name}', {expr if needs_spark_cast(type_name, fmt) else cast_to_type(expr, type_name, fmt)}"
        for (name, type_name), expr in zip(value_types.items(), text_exprs)
    )
    reason_expr = _reject_reason_expr(
        fmt, "piece_no IS NULL AND size(cells) = size(header)"
    )
    count_exprs = (
        f"size(filter(faults, f -> f = '{reason}'))"
        for reason in ("bad_record", "bad_value")
    )
    stats_expr = f"CAST(struct(damaged, records_before, {', '.join(count_exprs)}) AS {VALIDATION_STATS_TYPE})"
    # Append the suspect records to the parsed array before exploding it, so each row is emitted once.
    rows_expr = f"""CASE WHEN _note IS NOT NULL THEN NULL WHEN suspects IS NULL THEN parsed
        ELSE concat(parsed, transform(suspects, cells -> named_struct({struct_fields}))) END"""
    suspects_expr = (
        rf"transform(split(text, '\r'), record -> {split_record('record', fmt)})"
    )
    blocks = with_columns_evaluated_once(
        _with_field_indexes(blocks, columns, sources),
        checks=_FIELD_CHECKS_EXPR,
        suspects=suspects_expr,
    )
    blocks = with_columns_evaluated_once(
        blocks, faults=f"array_compact(transform(suspects, cells -> {reason_expr}))"
    )
    is_valid_block = "damaged IS NULL AND get(faults, 0) IS NULL"
    blocks = with_columns_evaluated_once(
        blocks, _note=f"if({is_valid_block}, NULL, {stats_expr})"
    )
    records = blocks.selectExpr("*", f"inline_outer({rows_expr})")
    value_exprs = (
        cast_to_type(name, type_name, fmt) if needs_spark_cast(type_name, fmt) else name
        for name, type_name in value_types.items()
    )
    return _project_columns(records, [*keep, "_note"], columns, value_exprs)


def aggregate_validation_stats(block_stats: DataFrame, key: str) -> DataFrame:
    """Aggregate the ``_note`` rows of ``rows_and_notes`` into the stats of ``validate_records``."""
    return block_stats.groupBy(key).agg(
        *aliased_columns(
            damaged="bool_or(_note.damaged)",
            n_records="max(_note.n_records)",
            n_malformed="sum(greatest(_note.n_malformed, 0))",
            n_misfits="sum(greatest(_note.n_misfits, 0))",
        )
    )


def _with_field_indexes(
    blocks: DataFrame, columns: Columns, sources: Mapping[str, str]
) -> DataFrame:
    """Add ``slots``, the index of each column's field in the block's records, or -1 if missing."""
    target_fields = (
        f"{type_name}:{sources.get(name, name)}" for name, type_name in columns.items()
    )
    indexes_expr = f"""transform(
        CAST(array({", ".join(map(literal, target_fields))}) AS array<string>),
        name -> int(array_position(offered, name)) - 1)"""
    source_fields_expr = (
        "zip_with(field_types, header, (kind, name) -> concat(kind, ':', name))"
    )
    return with_columns_evaluated_once(blocks, offered=source_fields_expr).selectExpr(
        "*", f"{indexes_expr} AS slots"
    )


def _project_columns(
    records: DataFrame,
    keep: Sequence[str],
    column_names: Iterable[str],
    value_exprs: Iterable[str],
) -> DataFrame:
    rows = records.selectExpr(
        *keep, *(f"{expr} AS column_{i}" for i, expr in enumerate(value_exprs))
    )
    return rows.toDF(*rows.columns[: len(keep)], *column_names)
