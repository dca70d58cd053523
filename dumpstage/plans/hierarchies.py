"""Graph queries: table inheritance, reporting lines, prerequisites and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpstage.frames import all_not_null, aliased_columns
from dumpstage.functions.sql import literal
from dumpstage.operators import graphs
from dumpstage.operators.chains import find_missing_ancestors
from dumpstage.operators.feeds import USER_KEY
from dumpstage.operators.skew import balanced_join
from dumpstage.plans.inputs import (
    read_current_assignments,
    read_current_courses,
    read_current_users,
)
from dumpstage.sources.tables import read_table
from dumpstage.storage.folders import ScratchSpace

# Matches plain or partitioned PostgreSQL tables, excluding system schemas and partitions.
_IS_USER_TABLE = """kind IN ('r', 'p', '') AND partition_bound IS NULL
    AND schema_name NOT IN ('pg_catalog', 'information_schema')
    AND NOT startswith(schema_name, 'pg_toast')"""


def _node_id_expr(local_id: str) -> str:
    """Return SQL for a globally unique node ID, given an ID unique only within its instance."""
    return f"named_struct('instancecode', instancecode, 'id', {local_id})"


def _find_root_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_table(spark, data_dir, "catalog_tables").filter(_IS_USER_TABLE)
    children = read_table(spark, data_dir, "catalog_inherits").selectExpr(
        "child_id AS relation_id"
    )
    return tables.join(children.distinct(), "relation_id", "left_anti")


def root_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of candidate parent tables: those that inherit from no other table."""
    return (
        _find_root_tables(spark, data_dir)
        .groupBy("table_name")
        .agg(F.count("*").alias("n_relations"))
    )


def purge_cascade_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that a cascading purge of each root table would drop, as a dry run."""
    roots = _find_root_tables(spark, data_dir).selectExpr(
        "relation_id AS root", "table_name AS root_name"
    )
    edges = read_table(spark, data_dir, "catalog_inherits").toDF("node", "parent")
    tables = read_table(spark, data_dir, "catalog_tables")
    table_names = tables.selectExpr("relation_id AS node", "table_name")
    reachable = graphs.find_descendants(roots, edges).unionByName(
        roots.selectExpr("root", "root AS node", "0L AS depth")
    )
    return balanced_join(
        balanced_join(reachable, table_names, ["node"]), roots, ["root"]
    ).selectExpr(
        "root AS root_id",
        "node AS relation_id",
        "root_name",
        "table_name",
        "int(depth) AS depth",
    )


def resolve_people(
    spark: SparkSession, data_dir: str, *, placeholder: str = "unknown@post.example"
) -> DataFrame:
    """Resolve accounts to people by linking accounts that have ever shared an email address."""
    user_changes = read_table(spark, data_dir, "source_users").filter(
        all_not_null(USER_KEY)
    )
    account_emails = (
        user_changes.selectExpr(
            f"{_node_id_expr('user_id')} AS a", "lower(trim(email)) AS address"
        )
        .filter(f"contains(address, '@') AND address <> lower({literal(placeholder)})")
        .distinct()
    )
    # Linking each account to the minimum account per address gives the same components as all pairs.
    min_accounts = account_emails.groupBy("address").agg(F.min("a").alias("b"))
    components = graphs.find_connected_components(
        balanced_join(account_emails, min_accounts, ["address"])
    )
    member_counts = components.groupBy("leader").agg(F.count("*").alias("n_followers"))
    accounts = (
        read_current_users(spark, data_dir)
        .selectExpr(*USER_KEY, f"{_node_id_expr('user_id')} AS node")
        .join(components, "node", "left")
        .selectExpr(*USER_KEY, "coalesce(leader, node) AS leader")
    )
    return balanced_join(accounts, member_counts, ["leader"]).selectExpr(
        *USER_KEY,
        "leader.instancecode AS person_instancecode",
        "leader.id AS person_user_id",
        "coalesce(n_followers, 0) + 1 AS n_accounts",
    )


def manager_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount, depth and open assignments over each manager's direct and indirect reports."""
    users = read_current_users(spark, data_dir).select(*USER_KEY, "manager_id")
    open_counts = (
        read_current_assignments(spark, data_dir)
        .filter("completed_date IS NULL")
        .groupBy(*USER_KEY)
        .agg(F.count("*").alias("n_open"))
    )
    nodes = users.join(open_counts, list(USER_KEY), "left").select(
        *aliased_columns(
            node=_node_id_expr("user_id"),
            parent=_node_id_expr("manager_id"),
            weight="coalesce(n_open, 0)",
        )
    )
    return graphs.roll_up_hierarchy(
        ScratchSpace(spark).keep(nodes, "reporting lines")
    ).selectExpr(
        "node.instancecode",
        "node.id AS user_id",
        "n_children AS n_direct",
        "n_below AS n_reports",
        "int(n_levels) AS n_levels",
        "weight_below AS n_open",
    )


def prerequisite_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each learner's open courses with missing prerequisites, and the one to take first."""
    edges = read_current_courses(spark, data_dir).select(
        *aliased_columns(
            node=_node_id_expr("course_id"), parent=_node_id_expr("prerequisite_id")
        )
    )
    progress = (
        read_current_assignments(spark, data_dir)
        .groupBy(*USER_KEY, "course_id")
        .agg(
            *aliased_columns(
                is_open="bool_or(completed_date IS NULL)",
                is_done="count(completed_date) > 0",
            )
        )
        .select(
            *aliased_columns(owner="user_id", node=_node_id_expr("course_id")),
            "is_open",
            "is_done",
        )
    )
    with ScratchSpace(spark) as scratch:
        gaps = find_missing_ancestors(
            edges, scratch.keep(progress, "progress"), scratch
        ).selectExpr(
            "node.instancecode",
            "owner AS user_id",
            "node.id AS course_id",
            "n_required",
            "n_missing",
            "farthest.id AS start_course_id",
        )
        return ScratchSpace(spark).keep(gaps, "prerequisite gaps")
