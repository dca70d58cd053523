"""Jobs that build tables from the source databases' change feeds and report on data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpstage.frames import all_not_null, aliased_columns, union_all
from dumpstage.functions.reporting import month_of, quarter_start, normalize_label
from dumpstage.functions.sql import is_one_of
from dumpstage.operators import feeds
from dumpstage.operators.feeds import ASSIGNMENT_KEY, COURSE_KEY, USER_KEY
from dumpstage.operators.ordered import aggregate_as_of, broadcast_as_of_join
from dumpstage.operators.skew import fits_broadcast
from dumpstage.plans.inputs import (
    read_assignment_events,
    read_current_assignments,
    read_current_courses,
    read_current_users,
    resolve_target_folder,
    join_dimension,
    with_region,
)
from dumpstage.sources.tables import read_table
from dumpstage.storage.keyed import KeyedTable
from dumpstage.storage.published import PublishedTable

# Valid assignment statuses.
STATUSES = ("assigned", "in progress", "paused", "completed")


def merge_current_assignments(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Upsert the change feed into a table of current assignments, batched by extraction quarter.

    Changes may be late, duplicated or out of order. Those with a null key column are written to
    ``<target>/quarantine``. A rerun on the same target merges only unfinished quarters.
    """
    target = resolve_target_folder(spark, target, "assignments")
    merge_aggs = feeds.latest_value_aggs(
        ["completed_date", "due_date", "status", "score", "app_version"]
    )
    table = KeyedTable(spark, f"{target}/current", ASSIGNMENT_KEY, merge_aggs)
    feed = read_table(spark, data_dir, "source_assignments")
    has_key = all_not_null(ASSIGNMENT_KEY)
    PublishedTable(spark, f"{target}/quarantine").replace(
        feed.filter(f"NOT ({has_key})")
    )
    batch_expr = f"string({quarter_start('extracted_at')}) AS batch"
    feeds.merge_in_batches(
        feed.filter(has_key).selectExpr(*ASSIGNMENT_KEY, *merge_aggs, batch_expr), table
    )
    return table.read()


def user_history(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 user history with validity periods, for point-in-time queries."""
    tracked_columns = ("email", "department", "manager_id", "is_active")
    periods = feeds.build_validity_periods(
        read_table(spark, data_dir, "source_users"), USER_KEY, tracked_columns
    )
    history_table = PublishedTable(
        spark, resolve_target_folder(spark, target, "user history")
    )
    return history_table.replace(
        periods.selectExpr("*", "valid_to IS NULL AS is_current")
    )


def orphan_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current assignments whose user or course does not exist in their instance."""
    users = read_current_users(spark, data_dir).selectExpr(
        *USER_KEY, "true AS has_user"
    )
    courses = read_current_courses(spark, data_dir).selectExpr(
        *COURSE_KEY, "true AS has_course"
    )
    assignments = read_current_assignments(spark, data_dir).select(
        *ASSIGNMENT_KEY, "app_version"
    )
    return (
        join_dimension(
            join_dimension(assignments, data_dir, users, USER_KEY),
            data_dir,
            courses,
            COURSE_KEY,
        )
        .selectExpr(
            *assignments.columns,
            "has_user IS NULL AS missing_user",
            "has_course IS NULL AS missing_course",
        )
        .filter("missing_user OR missing_course")
    )


def source_quality_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and invalid assignment changes by instance and the version that wrote them."""
    quality_checks = {
        "n_null_key": f"NOT ({all_not_null(ASSIGNMENT_KEY)})",
        "n_backwards": "completed_date < assigned_date",
        "n_bad_status": f"{is_one_of(normalize_label('status'), STATUSES)} IS NOT TRUE",
        "n_unscored": "completed_date IS NOT NULL AND score IS NULL",
    }
    return (
        read_table(spark, data_dir, "source_assignments")
        .groupBy(
            "change_id",
            "instancecode",
            "app_version",
            *aliased_columns(**quality_checks),
        )
        .count()
        .groupBy("instancecode", "app_version")
        .agg(
            *aliased_columns(n_rows="sum(count)", n_changes="count(1)"),
            *aliased_columns(
                **{check: f"count_if({check})" for check in quality_checks}
            ),
        )
    )


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rollout progress as each app version's monthly share of a region's feed changes."""
    changes = union_all(
        read_table(spark, data_dir, feed).select(
            "change_id",
            "instancecode",
            "app_version",
            *aliased_columns(feed_no=str(feed_no), month_start=month_of("changed_at")),
        )
        for feed_no, feed in enumerate(
            ("source_users", "source_courses", "source_assignments")
        )
    )
    by_instance = (
        changes.distinct().groupBy("instancecode", "month_start", "app_version").count()
    )
    monthly_total = F.sum("n_changes").over(Window.partitionBy("region", "month_start"))
    return (
        with_region(by_instance, data_dir)
        .groupBy("region", "month_start", "app_version")
        .agg(
            *aliased_columns(n_changes="sum(count)", n_instances="count(instancecode)")
        )
        .withColumn("change_share", F.col("n_changes") / monthly_total)
    )


def completion_by_deployed_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion rates by region and by the version deployed at assignment time."""
    deployments = read_table(spark, data_dir, "rollouts").selectExpr(
        "instancecode",
        "deployed_at AS moment",
        "app_version AS tie_break",
        "app_version AS state",
    )
    events = read_assignment_events(spark, data_dir)
    measures = ["n_assignments", "n_completed"]
    if fits_broadcast(deployments):
        events_with_version = broadcast_as_of_join(
            events, deployments, ["instancecode"]
        )
    else:
        events_with_version = aggregate_as_of(
            events, deployments, ["instancecode"], measures
        )
    sum_aggs = aliased_columns(**{name: f"sum({name})" for name in measures})
    deployed_version = F.expr("coalesce(state, 'unknown') AS deployed_version")
    by_instance = events_with_version.groupBy("instancecode", deployed_version).agg(
        *sum_aggs
    )
    return (
        with_region(by_instance, data_dir)
        .groupBy("region", "deployed_version")
        .agg(*sum_aggs)
        .selectExpr("*", "n_completed / n_assignments AS completion_rate")
    )
