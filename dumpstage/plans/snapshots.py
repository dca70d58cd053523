"""Jobs that upsert and diff successive full snapshots of a database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpstage.frames import all_not_null, aliased_columns
from dumpstage.functions.fields import get_field_by_name
from dumpstage.functions.sql import literal
from dumpstage.operators.catalogue import UNIT_KEY
from dumpstage.operators.delivery import Delivery
from dumpstage.operators.feeds import USER_KEY
from dumpstage.operators.records import split_records
from dumpstage.plans.inputs import (
    MAIN_FOLDER,
    LATE_FOLDER,
    read_delivery,
    resolve_target_folder,
)
from dumpstage.storage.keyed import KeyedTable

_SNAPSHOT_WINDOW = (
    "OVER (PARTITION BY app, table_name ORDER BY modified_at, path, manifest)"
)


def upsert_users_from_dumps(
    spark: SparkSession,
    data_dir: str,
    *,
    folders: Sequence[str] = (MAIN_FOLDER, LATE_FOLDER),
    target: str | None = None,
) -> DataFrame:
    """Upsert each delivery in turn into a table that holds the latest record for each user."""
    merge_exprs = {"newest": "max(newest)", "first_seen": "min(first_seen)"}
    users = KeyedTable(
        spark, resolve_target_folder(spark, target, "users"), USER_KEY, merge_exprs
    )
    for folder in folders:
        with read_delivery(spark, data_dir, folder, table="users") as delivery:
            lineage_columns = ("modified_at", *UNIT_KEY, "version")
            rows = delivery.rows(
                delivery.sound(), delivery.rules.parents["users"], lineage_columns
            )
            users.merge(
                rows.filter(all_not_null(USER_KEY)).selectExpr(
                    *USER_KEY,
                    "struct(modified_at, path, manifest, record_no, version, email) AS newest",
                    "modified_at AS first_seen",
                )
            )
    return users.read().selectExpr(
        *USER_KEY,
        "newest.email",
        "newest.version",
        "first_seen",
        "newest.modified_at AS last_seen",
    )


def _with_comparison_sides(units: DataFrame) -> DataFrame:
    """Add ``sides``: the (``old``, ``new``) pairs of consecutive snapshots that include each unit.

    The window runs over one row per dump of a database, regardless of dump size. Records can then
    be matched in a single aggregation by snapshot pair and key, which avoids a join.
    """
    unit_struct = "struct(path, manifest, version, header)"
    with_neighbours = units.selectExpr(
        "*",
        f"lag({unit_struct}) {_SNAPSHOT_WINDOW} AS before",
        f"lead({unit_struct}) {_SNAPSHOT_WINDOW} AS after",
    )
    sides_expr = f"""array(
        named_struct('is_new', true, 'old', before, 'new', {unit_struct}),
        named_struct('is_new', false, 'old', {unit_struct}, 'new', after))"""
    return with_neighbours.selectExpr(
        "*",
        f"filter({sides_expr}, side -> side.old IS NOT NULL AND side.new IS NOT NULL) AS sides",
    )


def dump_change_capture(
    spark: SparkSession,
    data_dir: str,
    *,
    folders: Sequence[str] = (MAIN_FOLDER, LATE_FOLDER),
) -> DataFrame:
    """Capture assignment inserts, updates and deletes between each app's consecutive valid dumps."""
    table = "user_assigned_courses"
    with read_delivery(spark, data_dir, *folders, table=table) as delivery:
        return delivery.result(_diff_snapshots(delivery, table))


def _diff_snapshots(delivery: Delivery, table: str) -> DataFrame:
    key_columns = ("user_id", "course_id", "assigned_date")
    role_expr = "named_struct('is_new', s.is_new, 'path', s.new.path, 'manifest', s.new.manifest)"
    units = _with_comparison_sides(delivery.sound()).filter("size(sides) > 0")
    units = units.selectExpr("*", f"transform(sides, s -> {role_expr}) AS roles")
    rows = delivery.rows(units, delivery.rules.parents[table], ["roles"])
    last_value_template = "max_by(completed_date, if({}, record_no, NULL))"
    diff_df = (
        rows.filter(all_not_null(key_columns))
        .selectExpr("*", "inline(roles)")
        .groupBy(*UNIT_KEY, *key_columns)
        .agg(
            *aliased_columns(
                change_type="""CASE WHEN bool_and(is_new) THEN 'insert'
                    WHEN bool_or(is_new) THEN 'update' ELSE 'delete' END""",
                old_completed_date=last_value_template.format("NOT is_new"),
                new_completed_date=last_value_template.format("is_new"),
            )
        )
    )
    return diff_df.filter(
        "change_type <> 'update' OR old_completed_date IS DISTINCT FROM new_completed_date"
    )


def suggest_column_renames(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """Find renamed columns by comparing the same users' values before and after an upgrade."""
    with read_delivery(spark, data_dir, folder, table="users") as delivery:
        return delivery.result(_detect_column_renames(delivery))


def _detect_column_renames(delivery: Delivery) -> DataFrame:
    fmt = delivery.rules.format
    roles_expr = """transform(filter(sides, s -> s.old.version <> s.new.version), s -> named_struct(
        'is_new', s.is_new,
        'upgrade', array(s.new.path, s.new.manifest),
        'old_version', s.old.version,
        'new_version', s.new.version,
        'own_names', array_except(header, if(s.is_new, s.old.header, s.new.header))))"""
    units = _with_comparison_sides(delivery.sound()).selectExpr(
        "*", f"{roles_expr} AS roles"
    )
    records = split_records(
        delivery.blocks(units.filter("size(roles) > 0"), ["roles"]), fmt
    )
    field_struct = (
        f"named_struct('name', name, 'text', {get_field_by_name('name', fmt)})"
    )
    non_null_fields = f"filter(transform(own_names, name -> {field_struct}), field -> field.text IS NOT NULL)"
    user_diffs = (
        records.selectExpr(
            "*", f"{get_field_by_name(literal('user_id'), fmt)} AS user_id"
        )
        .selectExpr("*", "inline(roles)")
        .filter("user_id IS NOT NULL AND size(own_names) > 0")
        .selectExpr("*", f"{non_null_fields} AS fields")
        .groupBy("upgrade", "old_version", "new_version", "user_id")
        .agg(
            F.expr("max_by(fields, if(is_new, NULL, record_no)) AS removed"),
            F.expr("max_by(fields, if(is_new, record_no, NULL)) AS added"),
        )
    )
    return (
        user_diffs.selectExpr("*", "inline(removed) AS (old_column, old_text)")
        .selectExpr("*", "inline(added) AS (new_column, new_text)")
        .groupBy("old_version", "new_version", "old_column", "new_column")
        .agg(
            *aliased_columns(
                n_compared="count(1)", n_equal="count_if(old_text = new_text)"
            )
        )
        .selectExpr("*", "2 * n_equal > n_compared AS is_rename")
    )
