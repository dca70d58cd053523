"""Change data capture (CDC) feeds: each row is a full entity snapshot, ordered by ``change_id``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpstage.frames import all_not_null, collect_metadata, aliased_columns
from dumpstage.functions.sql import literal
from dumpstage.storage.folders import ScratchSpace
from dumpstage.storage.keyed import KeyedTable

USER_KEY = ("instancecode", "user_id")
COURSE_KEY = ("instancecode", "course_id")
ASSIGNMENT_KEY = ("instancecode", "user_id", "course_id", "assigned_date")

CHANGES_PER_STRETCH = 1 << 16


def latest_value_aggs(columns: Iterable[str]) -> dict[str, str]:
    """Build aggregates for the latest ``change_id`` and each column's value at it, including nulls."""
    return {
        "change_id": "max(change_id)",
        **{c: f"max_by({c}, change_id)" for c in columns},
    }


def get_latest_rows(feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row for each fully non-null key. Unused columns are pruned, not aggregated."""
    value_cols = [name for name in feed.columns if name not in (*key, "change_id")]
    return (
        feed.filter(all_not_null(key))
        .groupBy(*key)
        .agg(*aliased_columns(**latest_value_aggs(value_cols)))
    )


def merge_in_batches(changes: DataFrame, table: KeyedTable) -> None:
    """Merge changes into a table one batch at a time, ordered by the string column ``batch``.

    The table records each merged batch's row count. Batches with an unchanged count are skipped,
    so an interrupted run resumes where it stopped, and a batch that has grown is merged again.
    """
    with ScratchSpace(changes.sparkSession) as scratch:
        folder = scratch.new("batches")
        # A batch is a contiguous range of the input, so without rebalancing it would span few files.
        changes.hint("rebalance").write.partitionBy("batch").parquet(
            scratch.uri(folder)
        )
        batches = scratch.read(changes.schema, folder, partitioned=True)
        batch_counts = sorted(
            collect_metadata(batches.groupBy("batch").count(), "batches")
        )
        merged_counts = table.marks()
        for batch_id, n_rows in batch_counts or [("", 0)]:
            if merged_counts.get(batch_id) != n_rows:
                table.merge(
                    batches.filter(f"batch = {literal(batch_id)}").drop("batch"),
                    {batch_id: n_rows},
                )


def build_validity_periods(
    feed: DataFrame, key: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history: one row per key and period in which ``tracked_cols`` are unchanged.

    Adds ``period_no``, ``valid_from`` and ``valid_to``. To avoid sorting all of a key's changes in one
    task, they are compared within change ID buckets (``stretch``), linked by one summary row per bucket.
    """
    bucket_key = [*key, "stretch"]
    bucket_window = f"OVER (PARTITION BY {', '.join(bucket_key)} ORDER BY change_id)"
    changes = (
        feed.filter(all_not_null(key))
        .selectExpr(
            *key,
            "change_id",
            "changed_at",
            f"struct({', '.join(tracked_cols)}) AS state",
        )
        .distinct()
        .selectExpr("*", f"change_id DIV {CHANGES_PER_STRETCH} AS stretch")
    )
    # Keep each bucket's first change for now: whether it starts a period depends on the previous bucket.
    period_starts = (
        changes.selectExpr("*", f"lag(state) {bucket_window} AS earlier")
        .filter("earlier IS NULL OR earlier <> state")
        .selectExpr(
            "*",
            f"row_number() {bucket_window} AS place",
            f"lead(changed_at) {bucket_window} AS next_start",
        )
    )
    summaries = period_starts.groupBy(*bucket_key).agg(
        *aliased_columns(
            first_state="min_by(state, place)",
            last_state="max_by(state, place)",
            first_at="min_by(changed_at, place)",
            second_at="min_by(next_start, place)",
            n_places="count(1)",
        )
    )
    key_window = Window.partitionBy(*key).orderBy("stretch")
    following_window = key_window.orderBy(F.desc("stretch")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = (
        F.lag("last_state").over(key_window).eqNullSafe(F.col("first_state"))
    )
    bucket_links = summaries.withColumn("goes_on", is_continuation).select(
        *bucket_key,
        "goes_on",
        (
            F.expr("sum(n_places - int(goes_on))").over(key_window) - F.col("n_places")
        ).alias("shift"),
        F.expr("last(if(goes_on, second_at, first_at), true)")
        .over(following_window)
        .alias("later_start"),
    )
    return (
        period_starts.join(bucket_links, bucket_key)
        .filter("place > 1 OR NOT goes_on")
        .selectExpr(
            *key,
            "int(shift + place) AS period_no",
            "state.*",
            "changed_at AS valid_from",
            "coalesce(next_start, later_start) AS valid_to",
        )
    )
