"""Detect dumps that load successfully but are outliers among the dumps of their database."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dumpstage.frames import aliased_columns
from dumpstage.operators.catalogue import UNIT_KEY
from dumpstage.operators.skew import balanced_join
from dumpstage.storage.folders import ScratchSpace

# Converts the median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_SCALE_FACTOR = 1.4826

_SERIES_KEY = ["app", "table_name", "measure"]
_DUMP_COLUMNS = (*UNIT_KEY, "app", "table_name", "modified_at", "n_records")
_RECORD_COUNT_MEASURE = "'number of records'"


def compute_dump_metrics(units: DataFrame, fields: DataFrame) -> DataFrame:
    """Return one ``value`` per unit and ``measure``.

    The metrics are the record count and each column's blank rate and mean length. Counts and
    lengths are log-transformed so that differences between them are relative.
    """
    column_stats = fields.groupBy(*UNIT_KEY, "column_name").agg(
        *aliased_columns(
            blank="avg(int(field_value IS NULL OR field_value = ''))",
            width="ln(avg(length(nullif(field_value, ''))))",
        )
    )
    column_metrics = column_stats.join(units, list(UNIT_KEY)).selectExpr(
        *_DUMP_COLUMNS,
        """stack(2,
            'share of blanks in ' || column_name, blank, double(n_records),
            'length of ' || column_name, width, (1 - blank) * n_records
        ) AS (measure, value, n_values)""",
    )
    record_counts = units.selectExpr(
        *_DUMP_COLUMNS,
        f"{_RECORD_COUNT_MEASURE} AS measure",
        "log1p(n_records) AS value",
        "n_records AS n_values",
    )
    return record_counts.unionByName(column_metrics.filter("value IS NOT NULL"))


def _approx_median(expr: str) -> str:
    """Build SQL for the median from two bounded-size sketches, exact for up to 10,000 values."""
    return f"(percentile_approx({expr}, 0.5) - percentile_approx(-({expr}), 0.5)) / 2"


def score_dumps(
    metrics: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per dump with the ``score`` of its most anomalous metric.

    The score is a robust z-score against the median of all the database's dumps, so a persistent
    fault does not become the baseline until most dumps have it. The deviation is scaled by the
    larger of the database's MAD and the median MAD across databases, plus an allowance for noise
    that is larger for small samples.
    """
    metrics = scratch.keep(metrics, "measures")
    baselines = metrics.groupBy(*_SERIES_KEY).agg(
        *aliased_columns(
            usual=_approx_median("value"), usual_values=_approx_median("n_values")
        )
    )
    deviations = balanced_join(metrics, baselines, _SERIES_KEY)
    deviations = scratch.keep(
        deviations.selectExpr("*", "abs(value - usual) AS distance"), "distances"
    )
    mads = deviations.groupBy(*_SERIES_KEY).agg(
        *aliased_columns(mad=_approx_median("distance"))
    )
    # The MAD is unreliable for a database with few dumps, so floor it at the median across databases.
    global_mads = mads.groupBy(*_SERIES_KEY[1:]).agg(
        *aliased_columns(common_mad=_approx_median("mad"))
    )
    mads = scratch.keep(balanced_join(mads, global_mads, _SERIES_KEY[1:]), "spreads")
    robust_stddev = f"{_MAD_SCALE_FACTOR} * greatest(mad, common_mad)"
    sample_size = f"if(measure = {_RECORD_COUNT_MEASURE}, usual_values, least(usual_values, n_values))"
    score = f"distance / ({robust_stddev} + 0.05 + 0.5 / sqrt({sample_size} + 1))"
    reason = (
        "concat(measure, if(value < usual, ' is unusually low', ' is unusually high'))"
    )
    return (
        balanced_join(deviations, mads, _SERIES_KEY)
        .groupBy(*_DUMP_COLUMNS)
        .agg(
            *aliased_columns(
                usual_records=f"max(if(measure = {_RECORD_COUNT_MEASURE}, usual_values, NULL))",
                worst=f"max(struct(round({score}, 6) AS score, {reason} AS finding))",
            )
        )
        .selectExpr(
            "* EXCEPT (worst)",
            "worst.score",
            f"worst.score >= {threshold} AS is_abnormal",
            f"if(worst.score >= {threshold}, worst.finding, NULL) AS reason",
        )
    )
