"""Approximate metrics from sketches, whose size and shuffle volume do not grow with row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpstage.frames import all_not_null, collect_metadata, aliased_columns
from dumpstage.functions.reporting import hours_between, month_of
from dumpstage.functions.sql import literal
from dumpstage.operators.feeds import ASSIGNMENT_KEY, COURSE_KEY, USER_KEY
from dumpstage.plans.dashboards import CATEGORY
from dumpstage.plans.inputs import (
    MAIN_FOLDER,
    read_current_assignments,
    read_current_courses,
    read_delivery,
    resolve_target_folder,
    join_dimension,
    with_region,
)
from dumpstage.sources.tables import read_table
from dumpstage.storage.folders import ScratchSpace
from dumpstage.storage.published import PublishedTable

# 2^14 HyperLogLog registers take 16 KB and count distinct users with a standard error of 0.8%.
_USER_SKETCH = "hll_sketch_agg(xxhash64(instancecode, user_id), 14)"

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000

# Per-task top-k sketches are merged into this many groups, so no single task has to merge them all.
_N_SKETCHES = 256


def approx_active_learners(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Estimate distinct active learners per region, monthly and over the trailing three months.

    The monthly sketches are published to ``target``, so they can be merged for any longer period.
    """
    activity = (
        read_table(spark, data_dir, "source_assignments")
        .filter(all_not_null(USER_KEY))
        .selectExpr(*USER_KEY, f"{month_of('changed_at')} AS month_start")
    )
    by_region_month = with_region(activity, data_dir).groupBy("region", "month_start")
    sketch_table = PublishedTable(
        spark, resolve_target_folder(spark, target, "learner sketches")
    )
    return (
        sketch_table.replace(
            by_region_month.agg(*aliased_columns(learners=_USER_SKETCH))
        )
        .selectExpr("*", "explode(array(0, 1, 2)) AS age")
        .groupBy("region", *aliased_columns(month_start="add_months(month_start, age)"))
        .agg(
            *aliased_columns(
                approx_month="max(if(age = 0, hll_sketch_estimate(learners), NULL))",
                approx_three_months="hll_sketch_estimate(hll_union_agg(learners))",
            )
        )
        .filter("approx_month IS NOT NULL")
    )


def approx_completion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 hours to complete a course, by region and category."""
    completions = (
        read_current_assignments(spark, data_dir)
        .filter("completed_date >= assigned_date")
        .selectExpr(
            *ASSIGNMENT_KEY,
            f"{hours_between('assigned_date', 'completed_date')} AS hours",
        )
    )
    courses = read_current_courses(spark, data_dir).select(
        *COURSE_KEY, "course_category"
    )
    quantiles_expr = (
        f"percentile_approx(hours, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        with_region(
            join_dimension(completions, data_dir, courses, COURSE_KEY), data_dir
        )
        .groupBy("region", F.expr(CATEGORY))
        .agg(*aliased_columns(n_completed="count(1)", hours=quantiles_expr))
        .selectExpr(
            "* EXCEPT (hours)",
            "hours[0] AS p50_hours",
            "hours[1] AS p90_hours",
            "hours[2] AS p99_hours",
        )
    )


def approx_heavy_courses(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: courses that account for at least ``min_share`` of assignment changes.

    Each sketch's error is below ``min_share / 4`` of its own rows. Filtering the summed counts at
    ``0.75 * min_share`` therefore returns every heavy hitter, and no course below ``min_share / 2``.
    """
    max_items_tracked = math.ceil(24 / min_share)
    changes = read_table(spark, data_dir, "source_assignments").filter(
        all_not_null(COURSE_KEY)
    )
    course_keys = changes.selectExpr(
        "concat(length(instancecode), ':', instancecode, course_id) AS course",
        f"spark_partition_id() % {_N_SKETCHES} AS sketch_no",
    )
    heavy_hitters = (
        course_keys.groupBy("sketch_no")
        .agg(
            *aliased_columns(
                frequent=f"approx_top_k(course, {max_items_tracked}, {max_items_tracked})"
            )
        )
        .selectExpr("inline(frequent)")
        .groupBy("item")
        .agg(F.sum("count").alias("approx_rows"))
        .filter(
            F.col("approx_rows")
            >= changes.selectExpr("count(1)").scalar() * (0.75 * min_share)
        )
    )
    key_expr = "substr(item, instr(item, ':') + 1)"
    code_length_expr = "int(split_part(item, ':', 1))"
    return heavy_hitters.selectExpr(
        f"left({key_expr}, {code_length_expr}) AS instancecode",
        f"substr({key_expr}, {code_length_expr} + 1) AS course_id",
        "approx_rows",
    )


def approx_version_overlap(
    spark: SparkSession, data_dir: str, *, folder: str = MAIN_FOLDER
) -> DataFrame:
    """Estimate the user union and intersection (double-counted in the parent) per version pair."""
    with read_delivery(spark, data_dir, folder, table="users") as delivery:
        users = delivery.rows(
            delivery.sound(), delivery.rules.parents["users"], ["version"]
        )
        sketches = (
            users.filter(all_not_null(USER_KEY))
            .groupBy("version")
            .agg(*aliased_columns(users=_USER_SKETCH))
        )
        sketches = ScratchSpace(spark).keep(sketches, "user sketches")
    version_literals = ", ".join(
        literal(v) for (v,) in collect_metadata(sketches.drop("users"), "versions")
    )
    union_size = "hll_sketch_estimate(hll_union(a, b))"
    intersection_size = (
        f"hll_sketch_estimate(a) + hll_sketch_estimate(b) - {union_size}"
    )
    return (
        sketches.toDF("version_a", "a")
        .selectExpr(
            "*",
            f"explode(CAST(array({version_literals}) AS array<string>)) AS version_b",
        )
        .filter("version_a < version_b")
        .join(sketches.toDF("version_b", "b"), "version_b")
        .selectExpr(
            "version_a",
            "version_b",
            f"{union_size} AS approx_either",
            f"greatest(0, least({intersection_size}, {union_size})) AS approx_both",
        )
    )
