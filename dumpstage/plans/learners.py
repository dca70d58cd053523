"""Reports on learner activity and course completion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpstage.frames import all_not_null, aliased_columns
from dumpstage.functions.reporting import (
    label_or_unknown,
    longest_consecutive_run,
    month_index,
    month_of,
)
from dumpstage.operators.baskets import find_frequent_pairs
from dumpstage.operators.feeds import ASSIGNMENT_KEY, COURSE_KEY, USER_KEY
from dumpstage.operators.ordered import aggregate_as_of
from dumpstage.operators.skew import balanced_join
from dumpstage.plans.inputs import (
    read_assignment_events,
    read_current_assignments,
    read_current_courses,
    read_current_users,
    join_dimension,
    with_region,
)
from dumpstage.sources.tables import read_table
from dumpstage.storage.folders import ScratchSpace


def learner_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's assignments, completions, minutes, last course and longest monthly streak."""
    assignments = read_current_assignments(spark, data_dir).select(
        *ASSIGNMENT_KEY, "completed_date"
    )
    courses = read_current_courses(spark, data_dir).select(*COURSE_KEY, "duration_min")
    metric_columns = ["n_assignments", "n_completed", "total_minutes"]
    # Partial aggregation shuffles one row per user per task, and the set of months stays small.
    transcripts = (
        join_dimension(assignments, data_dir, courses, COURSE_KEY)
        .groupBy(*USER_KEY)
        .agg(
            *aliased_columns(
                n_assignments="count(1)",
                n_completed="count(completed_date)",
                total_minutes="sum(nvl2(completed_date, duration_min, 0))",
                latest="max(nvl2(completed_date, struct(completed_date, course_id), NULL))",
                months=f"sort_array(collect_set({month_index('completed_date')}))",
            )
        )
        .withColumn("longest_streak", F.expr(longest_consecutive_run("months")))
    )
    return (
        read_current_users(spark, data_dir)
        .join(transcripts, list(USER_KEY), "left")
        .selectExpr(
            *USER_KEY,
            *metric_columns,
            "latest.course_id AS last_course_id",
            "longest_streak",
        )
        .fillna(0)
    )


def overdue_ageing(
    spark: SparkSession, data_dir: str, *, today: date = date(2025, 1, 1)
) -> DataFrame:
    """Count active users' overdue assignments by region, department and ageing bucket."""
    days_overdue = f"datediff(DATE '{today}', due_date)"
    age_band = f"""CASE WHEN {days_overdue} <= 30 THEN '1-30' WHEN {days_overdue} <= 90 THEN '31-90'
        WHEN {days_overdue} <= 365 THEN '91-365' ELSE '366+' END"""
    overdue_by_user = (
        read_current_assignments(spark, data_dir)
        .filter(f"completed_date IS NULL AND {days_overdue} > 0")
        .groupBy(*USER_KEY, *aliased_columns(age_band=age_band))
        .agg(*aliased_columns(n_overdue="count(1)", oldest_due="min(due_date)"))
    )
    active_users = (
        read_current_users(spark, data_dir)
        .filter("is_active")
        .select(*USER_KEY, "department")
    )
    return (
        with_region(overdue_by_user.join(active_users, list(USER_KEY)), data_dir)
        .groupBy(
            "region",
            *aliased_columns(department=label_or_unknown("department")),
            "age_band",
        )
        .agg(
            *aliased_columns(
                n_overdue="sum(n_overdue)",
                n_users="count(1)",
                oldest_due="min(oldest_due)",
            )
        )
    )


def department_at_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly assignments by the user's department as of the assignment date."""
    assignments = read_assignment_events(spark, data_dir)
    department_history = (
        read_table(spark, data_dir, "source_users")
        .filter(all_not_null(USER_KEY))
        .selectExpr(
            *USER_KEY,
            "changed_at AS moment",
            "change_id AS tie_break",
            "department AS state",
        )
    )
    change_feed = read_table(spark, data_dir, "source_assignments").filter(
        all_not_null(USER_KEY)
    )
    measures = ["n_assignments", "n_completed"]
    return (
        aggregate_as_of(
            assignments, department_history, USER_KEY, measures, counted_in=change_feed
        )
        .groupBy(
            *aliased_columns(
                month_start=month_of("day"), department=label_or_unknown("state")
            )
        )
        .agg(
            *aliased_columns(
                n_assignments="sum(n_assignments)", n_completed="sum(n_completed)"
            )
        )
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each monthly sign-up cohort who complete a course, by months since sign-up."""
    users = (
        read_current_users(spark, data_dir)
        .filter("created_at IS NOT NULL")
        .selectExpr(*USER_KEY, f"{month_of('created_at')} AS cohort_month")
    )
    active_months = (
        read_current_assignments(spark, data_dir)
        .filter("completed_date IS NOT NULL")
        .selectExpr(*USER_KEY, f"{month_index('completed_date')} AS month")
        .distinct()
    )
    cohort_sizes = users.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return (
        active_months.join(users, list(USER_KEY))
        .groupBy(
            "cohort_month",
            *aliased_columns(months_since=f"month - {month_index('cohort_month')}"),
        )
        .agg(F.count("*").alias("n_active"))
        .filter("months_since >= 0")
        .join(cohort_sizes, "cohort_month")
        .selectExpr("*", "n_active / cohort_size AS active_share")
    )


def courses_taken_together(
    spark: SparkSession, data_dir: str, *, min_users: int = 3
) -> DataFrame:
    """Find each instance's course pairs completed by at least ``min_users`` users, with their lift."""
    completed = (
        read_current_assignments(spark, data_dir)
        .filter("completed_date IS NOT NULL")
        .selectExpr("instancecode AS scope", "user_id AS basket", "course_id AS item")
        .distinct()
    )
    scratch = ScratchSpace(spark)
    completed = scratch.keep(completed, "completed courses")
    course_counts = scratch.keep(completed.groupBy("scope", "item").count(), "courses")
    learner_counts = completed.groupBy("scope").agg(
        F.count_distinct("basket").alias("n_learners")
    )
    learner_counts = scratch.keep(learner_counts, "learners")
    pairs = materialized_pairs = scratch.keep(
        find_frequent_pairs(completed, min_users), "pairs"
    )
    scratch.release(completed)
    for side in ("a", "b"):
        side_counts = course_counts.toDF("scope", side, f"n_{side}")
        pairs = balanced_join(
            pairs, side_counts, ["scope", side], counted_in=materialized_pairs
        )
    return balanced_join(
        pairs, learner_counts, ["scope"], counted_in=materialized_pairs
    ).selectExpr(
        "scope AS instancecode",
        "a AS course_a",
        "b AS course_b",
        "n_both",
        "n_a",
        "n_b",
        "double(n_both) * n_learners / (double(n_a) * n_b) AS lift",
    )
