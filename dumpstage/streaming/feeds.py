"""Streaming tables built from the change data capture (CDC) feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dumpstage.frames import all_not_null, aliased_columns
from dumpstage.functions.reporting import seconds_between
from dumpstage.operators.feeds import ASSIGNMENT_KEY, USER_KEY, latest_value_aggs
from dumpstage.plans.inputs import resolve_target_folder
from dumpstage.sources.tables import read_table
from dumpstage.storage.keyed import KeyedTable
from dumpstage.storage.paths import verbatim
from dumpstage.streaming.runtime import make_upsert_writer, replay_as_stream, start

SECONDS_PER_DAY = 86_400

# Aggregate expressions that merge rows with the same key in each streaming table.
_USER_MERGES = latest_value_aggs(
    ["email", "full_name", "department", "manager_id", "is_active", "app_version"]
)
_ACTIVITY_MERGES = {
    name: f"sum({name})"
    for name in ("n_changes", "n_completions", "n_scores", "points")
}
_LATENESS_MERGES = {
    "n_rows": "sum(n_rows)",
    "n_late": "sum(n_late)",
    "max_lag_seconds": "max(max_lag_seconds)",
}


def open_users_table(spark: SparkSession, target: str) -> KeyedTable:
    """Open the table maintained by ``start_current_users``."""
    return KeyedTable(spark, f"{target}/table", USER_KEY, _USER_MERGES)


def start_current_users(
    changes_df: DataFrame, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest state of each user, even if changes arrive out of order."""
    updates_df = changes_df.filter(all_not_null(USER_KEY)).select(
        *USER_KEY, *_USER_MERGES
    )
    writer = make_upsert_writer(
        open_users_table(changes_df.sparkSession, target), updates_df, lambda df: df
    )
    return start(
        changes_df.sparkSession, writer, f"{target}/checkpoint", trigger_interval
    )


def stream_current_users(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Stream the user change feed into one table of current users across all instances."""
    target = resolve_target_folder(spark, target, "live users")
    start_current_users(
        replay_as_stream(spark, data_dir, "source_users", target), target
    ).awaitTermination()
    return open_users_table(spark, target).read()


def open_activity_table(spark: SparkSession, target: str) -> KeyedTable:
    """Open the table maintained by ``start_daily_activity``."""
    return KeyedTable(
        spark, f"{target}/table", ["region", "calendar_day"], _ACTIVITY_MERGES
    )


def start_daily_activity(
    changes_df: DataFrame,
    instances_df: DataFrame,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count changes and completions by region and day, deduplicating redelivered changes."""

    def aggregate_activity(batch_df: DataFrame) -> DataFrame:
        instance_counts_df = batch_df.groupBy("instancecode", "calendar_day").agg(
            *aliased_columns(
                n_changes="count(1)",
                n_completions="count_if(is_completion)",
                n_scores="count(points)",
                points="sum(points)",
            )
        )
        return instance_counts_df.join(instances_df, "instancecode", "left").selectExpr(
            "coalesce(region_name, 'unknown') AS region",
            "calendar_day",
            *_ACTIVITY_MERGES,
        )

    deduplicated_df = changes_df.selectExpr(
        "change_id",
        "instancecode",
        "CAST(changed_at AS date) AS calendar_day",
        "completed_date IS NOT NULL AS is_completion",
        "if(completed_date IS NOT NULL AND score BETWEEN 0 AND 100, score, NULL) AS points",
    ).dropDuplicates(["change_id"])
    writer = make_upsert_writer(
        open_activity_table(changes_df.sparkSession, target),
        deduplicated_df,
        aggregate_activity,
    )
    return start(
        changes_df.sparkSession, writer, f"{target}/checkpoint", trigger_interval
    )


def stream_daily_completions(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Stream daily assignment change counts, completion counts and average score per region."""
    target = resolve_target_folder(spark, target, "daily activity")
    changes_df = replay_as_stream(spark, data_dir, "source_assignments", target)
    instances_df = read_table(spark, data_dir, "instances")
    start_daily_activity(changes_df, instances_df, target).awaitTermination()
    activity_df = open_activity_table(spark, target).read()
    return activity_df.selectExpr(
        "* EXCEPT (points, n_scores)", "try_divide(points, n_scores) AS avg_score"
    )


def open_lateness_table(spark: SparkSession, target: str) -> KeyedTable:
    """Open the table maintained by ``start_lateness``."""
    return KeyedTable(
        spark, f"{target}/table", ["instancecode", "period_start"], _LATENESS_MERGES
    )


def start_lateness(
    changes_df: DataFrame, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track each instance's feed lag over 7-day sliding windows that start at each midnight."""

    # Pre-aggregate by day so that only the daily totals are exploded into their seven windows.
    def aggregate_into_windows(batch_df: DataFrame) -> DataFrame:
        daily_df = batch_df.groupBy("instancecode", "day").agg(
            *aliased_columns(
                n_rows="count(1)",
                n_late=f"count_if(lag > {SECONDS_PER_DAY})",
                max_lag_seconds="max(lag)",
            )
        )
        return daily_df.selectExpr(
            "* EXCEPT (day)", "explode(sequence(day - 6, day)) AS period_start"
        )

    lag_df = changes_df.filter("instancecode IS NOT NULL").selectExpr(
        "instancecode",
        "CAST(extracted_at AS date) AS day",
        f"bigint(floor({seconds_between('changed_at', 'extracted_at')})) AS lag",
    )
    writer = make_upsert_writer(
        open_lateness_table(changes_df.sparkSession, target),
        lag_df,
        aggregate_into_windows,
    )
    return start(
        changes_df.sparkSession, writer, f"{target}/checkpoint", trigger_interval
    )


def stream_feed_lateness(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Stream row counts, late row counts and maximum lag per instance and 7-day sliding window."""
    target = resolve_target_folder(spark, target, "feed lateness")
    start_lateness(
        replay_as_stream(spark, data_dir, "source_assignments", target), target
    ).awaitTermination()
    return open_lateness_table(spark, target).read()


def start_turnarounds(
    changes_df: DataFrame,
    target: str,
    max_days: int,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join each assignment's open events to its completions within ``max_days``; append the pairs.

    Time is split into buckets longer than ``max_days``, and the bucket is part of the join key.
    Each event is therefore only compared with nearby events, however often its assignment changes.
    """

    def time_bucket_expr(lookback_days: int) -> str:
        day_expr = f"unix_date(CAST(changed_at AS date)) - {lookback_days}"
        return f"floor(({day_expr}) / {4 * (max_days + 1)})"

    valid_df = changes_df.filter(all_not_null(ASSIGNMENT_KEY))
    open_events_df = valid_df.filter("completed_date IS NULL").selectExpr(
        *ASSIGNMENT_KEY,
        "change_id AS open_change_id",
        "changed_at AS opened_at",
        f"{time_bucket_expr(0)} AS period",
    )
    completions_df = valid_df.filter("completed_date IS NOT NULL").selectExpr(
        *ASSIGNMENT_KEY,
        "change_id AS done_change_id",
        "changed_at AS done_at",
        f"explode(sequence({time_bucket_expr(max_days)}, {time_bucket_expr(0)})) AS period",
    )
    turnarounds_df = (
        open_events_df.dropDuplicates(["open_change_id"])
        .join(
            completions_df.dropDuplicates(["done_change_id", "period"]),
            [*ASSIGNMENT_KEY, "period"],
        )
        .filter(f"done_at BETWEEN opened_at AND opened_at + INTERVAL {max_days:d} DAYS")
        .filter("done_change_id > open_change_id")
        .selectExpr(
            "open_change_id",
            "done_change_id",
            *USER_KEY,
            "course_id",
            f"bigint(floor({seconds_between('opened_at', 'done_at')})) AS elapsed_seconds",
        )
    )
    writer = turnarounds_df.writeStream.format("parquet").option(
        "path", f"{target}/table"
    )
    return start(
        changes_df.sparkSession, writer, f"{target}/checkpoint", trigger_interval
    )


def stream_open_to_completed(
    spark: SparkSession, data_dir: str, *, max_days: int = 30, target: str | None = None
) -> DataFrame:
    """Match assignment open events to their completions using a stream-stream join."""
    target = resolve_target_folder(spark, target, "turnarounds")
    changes_df = replay_as_stream(spark, data_dir, "source_assignments", target)
    start_turnarounds(changes_df, target, max_days).awaitTermination()
    return spark.read.parquet(verbatim(f"{target}/table"))
