"""Order-dependent computations for groups that are too large for a single task.

A plain window function sends a whole group to one task. These functions split each group into
ordered ranges, process the ranges in parallel, and apply a group-wide window only to per-range
aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dumpstage.frames import aliased_columns
from dumpstage.operators.skew import balanced_join, hot_key_condition
from dumpstage.storage.folders import ScratchSpace

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def aggregate_as_of(
    events: DataFrame,
    states: DataFrame,
    key: Sequence[str],
    measures: Sequence[str],
    *,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """As-of join events to states, returning ``measures`` by key, ``day`` and effective ``state``.

    Both inputs have a timestamp column ``moment``. Each event matches the latest state at or before
    it, with ties going to the greatest ``tie_break``, or null if there is none. The result is only
    partially aggregated: a key, day and state can have several rows, which sum to its totals.

    Splitting keys by day takes three shuffles. If ``counted_in`` provides the events' source rows
    for counting keys, only hot keys are split, and all other keys take one shuffle.
    """
    state_entries = states.selectExpr(
        *key, "moment", "struct(moment, tie_break, state) AS entry"
    )
    rows = events.unionByName(state_entries, allowMissingColumns=True)
    if counted_in is None:
        return _as_of_join_by_day(rows, key, measures)
    is_hot = hot_key_condition(counted_in.select(*key).union(states.select(*key)), key)
    non_skewed = _as_of_by_key(rows.filter(f"NOT ({is_hot})"), key, measures)
    return non_skewed.unionByName(
        _as_of_join_by_day(rows.filter(is_hot), key, measures)
    )


def _as_of_by_key(
    rows: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    running_window = Window.partitionBy(*key).orderBy("moment")
    # Pre-sorted rows compress better in the shuffle and are faster to sort again afterwards.
    return (
        rows.sortWithinPartitions(*key, "moment")
        .withColumn("entry", F.max("entry").over(running_window))
        .filter(f"{measures[0]} IS NOT NULL")
        .selectExpr(*key, "CAST(moment AS date) AS day", "entry.state", *measures)
    )


def _as_of_join_by_day(
    rows: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    timeline = (
        rows.groupBy(*key, "moment")
        .agg(
            *aliased_columns(
                entry="max(entry)", **{name: f"sum({name})" for name in measures}
            )
        )
        .selectExpr("*", "CAST(moment AS date) AS day")
    )
    intraday_window = Window.partitionBy(*key, "day").orderBy("moment")
    daily_totals = (
        timeline.withColumn("entry", F.max("entry").over(intraday_window))
        .groupBy(
            *key, "day", *aliased_columns(inherits="entry IS NULL", state="entry.state")
        )
        .agg(
            *aliased_columns(
                entry="max(entry)", **{name: f"sum({name})" for name in measures}
            )
        )
    )
    prior_days_window = (
        Window.partitionBy(*key)
        .orderBy(F.unix_date("day"))
        .rangeBetween(*_PRECEDING_ROWS)
    )
    return (
        daily_totals.withColumn("inherited", F.max("entry").over(prior_days_window))
        .filter(f"{measures[0]} IS NOT NULL")
        .selectExpr(
            *key, "day", "if(inherits, inherited.state, state) AS state", *measures
        )
    )


def broadcast_as_of_join(
    events: DataFrame, states: DataFrame, key: Sequence[str]
) -> DataFrame:
    """As-of join each event to its ``state``, without aggregating.

    Intended for ``states`` small enough to broadcast, so that the events are not shuffled.
    """
    validity_intervals = (
        states.groupBy(*key, F.col("moment").alias("since"))
        .agg(*aliased_columns(state="max_by(state, tie_break)"))
        .withColumn(
            "until", F.lead("since").over(Window.partitionBy(*key).orderBy("since"))
        )
    )
    key_condition = " AND ".join(f"event.{name} = span.{name}" for name in key)
    join_condition = F.expr(
        f"{key_condition} AND since <= moment AND (until IS NULL OR moment < until)"
    )
    joined = events.alias("event").join(
        validity_intervals.alias("span"), join_condition, "left"
    )
    return joined.select("event.*", "state")


def compute_exact_medians(
    rows: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` per key of a non-null, non-negative column.

    A log-scale histogram with bins about 3% wide locates the median, so only the bins that contain
    it need to be sorted.
    """
    bin_key = [*key, "bin"]
    value_counts = (
        rows.groupBy(*key, value_col)
        .count()
        .selectExpr("*", f"floor(32 * log1p({value_col})) AS bin")
    )
    key_window = Window.partitionBy(*key)
    median_bins = (
        value_counts.groupBy(*bin_key)
        .agg(F.sum("count").alias("in_bin"))
        .withColumn("n", F.sum("in_bin").over(key_window))
        .withColumn(
            "below", F.sum("in_bin").over(key_window.orderBy("bin")) - F.col("in_bin")
        )
        .filter("2 * below <= n AND 2 * (below + in_bin) >= n")
    )
    cumulative_count = F.col("below") + F.sum("count").over(
        Window.partitionBy(*bin_key).orderBy(value_col)
    )
    return (
        value_counts.join(median_bins, bin_key)
        .withColumn("up_to", cumulative_count)
        .filter("2 * (up_to - count) <= n AND 2 * up_to >= n")
        .groupBy(*key)
        .agg(F.expr(f"(min({value_col}) + max({value_col})) / 2 AS median"))
    )


def with_row_number(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``place``, the 1-based row number within each key. ``order`` must have no ties."""
    partitioned = rows.repartitionByRange(*key, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the rows to keep both reads below consistent.
    partitioned = scratch.keep(partitioned, "ranges")
    prior_partitions_window = (
        Window.partitionBy(*key).orderBy("_slice").rowsBetween(*_PRECEDING_ROWS)
    )
    offsets = (
        partitioned.groupBy(*key, "_slice")
        .count()
        .select(
            *key,
            "_slice",
            F.sum("count").over(prior_partitions_window).alias("_offset"),
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*key, "_slice").orderBy(*order)
    )
    row_number = F.expr("coalesce(_offset, 0)") + local_row_number
    return partitioned.join(offsets, [*key, "_slice"]).select(
        *rows.columns, row_number.alias("place")
    )


def with_prefix_sums(
    rows: DataFrame,
    key: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    **value_exprs: str,
) -> DataFrame:
    """Add a column per keyword argument, summing its expression over the preceding rows per ``key``.

    Rows are ordered by ``bucket``, then by ``order``. Each bucket is summed independently, and only
    the bucket totals share a window. ``rows`` is read twice, so materialize it first.
    """
    rows = rows.withColumn("_band", bucket)
    bucket_key = [*key, "_band"]
    prior_buckets_window = (
        Window.partitionBy(*key).orderBy("_band").rowsBetween(*_PRECEDING_ROWS)
    )
    prior_rows_window = (
        Window.partitionBy(*bucket_key).orderBy(*order).rowsBetween(*_PRECEDING_ROWS)
    )

    def sum_or_zero(value: Column, window: Window) -> Column:
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    bucket_offsets = (
        rows.groupBy(*bucket_key)
        .agg(*(F.sum(F.expr(expr)).alias(name) for name, expr in value_exprs.items()))
        .withColumns(
            {
                name: sum_or_zero(F.col(name), prior_buckets_window)
                for name in value_exprs
            }
        )
    )
    sums = {
        name: F.col(name) + sum_or_zero(F.expr(expr), prior_rows_window)
        for name, expr in value_exprs.items()
    }
    return (
        balanced_join(rows, bucket_offsets, bucket_key, "inner")
        .withColumns(sums)
        .drop("_band")
    )


def with_prefix_max(
    rows: DataFrame,
    key: Sequence[str],
    position_col: str,
    value_col: str,
    stretch: int = 1 << 16,
) -> DataFrame:
    """Add ``earlier_max``, the maximum value over all lower positions within each key.

    Positions must be distinct integers within a key. They are grouped into buckets of width
    ``stretch``.
    """
    rows = rows.selectExpr("*", f"{position_col} DIV {stretch} AS _stretch")
    prior_buckets_window = (
        Window.partitionBy(*key).orderBy("_stretch").rowsBetween(*_PRECEDING_ROWS)
    )
    prior_bucket_max = (
        rows.groupBy(*key, "_stretch")
        .agg(F.max(value_col).alias("_own"))
        .select(
            *key, "_stretch", F.max("_own").over(prior_buckets_window).alias("_carried")
        )
    )
    prior_rows_window = (
        Window.partitionBy(*key, "_stretch")
        .orderBy(position_col)
        .rowsBetween(*_PRECEDING_ROWS)
    )
    return (
        rows.join(prior_bucket_max, [*key, "_stretch"])
        .withColumn(
            "earlier_max",
            F.greatest("_carried", F.max(value_col).over(prior_rows_window)),
        )
        .drop("_stretch", "_carried")
    )
