"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpstage.frames import estimate_size_bytes, create_metadata_df

ROWS_PER_SALT = 20_000
MAX_SALTS = 2_000
MAX_HOT_KEYS = 20_000
MAX_BUCKETS = 1 << 32

# Maps the hash of each hot key to the number of salts its rows are spread over.
HotKeys = Mapping[int, int]


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the planner puts the rows' size within ``spark.sql.autoBroadcastJoinThreshold``."""
    jvm_session = rows.sparkSession._jsparkSession
    return (
        estimate_size_bytes(rows)
        <= jvm_session.sessionState().conf().autoBroadcastJoinThreshold()
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str], weight: str = "1") -> HotKeys:
    """Collect the hot keys eagerly, so that later query plans need not rescan ``rows`` for them.

    Each row counts ``weight`` times. A key outside the top ``MAX_HOT_KEYS`` holds less than
    ``1 / MAX_HOT_KEYS`` of all rows, which is less than an even share per task on any cluster.
    """
    hot_key_counts = (
        rows.groupBy(F.xxhash64(*keys).alias("key"))
        .agg(F.expr(f"sum({weight}) AS n"))
        .filter(f"n > {ROWS_PER_SALT}")
        .orderBy(F.desc("n"), "key")
        .limit(MAX_HOT_KEYS)
    )
    return {
        key: min(-(-n // ROWS_PER_SALT), MAX_SALTS)
        for key, n in hot_key_counts.collect()
    }


def hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL predicate matching keys that are hot in ``rows`` or fall in a hot hash bucket.

    When most keys are rare, counting buckets shuffles far less data than counting keys. There is
    one bucket per ``ROWS_PER_SALT`` bytes, so a typical bucket has fewer rows than a hot key.
    """
    n_buckets = min(estimate_size_bytes(rows) // ROWS_PER_SALT + 1, MAX_BUCKETS)
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {n_buckets})"
    hot_buckets = find_hot_keys(rows.selectExpr(f"{bucket_expr} AS bucket"), ["bucket"])
    return (
        f"xxhash64({bucket_expr}) IN ({', '.join(map(str, hot_buckets))})"
        if hot_buckets
        else "false"
    )


def balanced_join(
    facts: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    counted_in: DataFrame | None = None,
    weight: str = "1",
) -> DataFrame:
    """Join ``facts``, whose join keys may be skewed, to ``details``, which has few rows per key.

    If ``details`` is small enough, Spark is left to broadcast it. Otherwise the fact rows of hot
    keys are salted across many tasks, and only the matching detail rows are replicated. All other
    keys join as usual. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``facts``
    is expensive to compute, pass its upstream DataFrame as ``counted_in`` to detect hot keys there
    instead; each of its rows represents ``weight`` fact rows.
    """
    keys = list(keys)
    key_source = facts if counted_in is None else counted_in
    if fits_broadcast(details) or not (
        hot_keys := find_hot_keys(key_source, keys, weight)
    ):
        return facts.join(details, keys, how)
    salt_counts = F.broadcast(
        create_metadata_df(
            facts.sparkSession, hot_keys.items(), "_hot_key bigint, _n_salts bigint"
        )
    )

    def add_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        joined = rows.join(salt_counts, F.xxhash64(*keys) == F.col("_hot_key"), "left")
        return joined.selectExpr(
            "* EXCEPT (_hot_key, _n_salts)", f"{salt_expr} AS _salt"
        )

    facts = add_salt(facts, "coalesce(pmod(xxhash64(*), _n_salts), 0)")
    details = add_salt(details, "explode(sequence(0, coalesce(_n_salts, 1) - 1))")
    return facts.join(details, [*keys, "_salt"], how).drop("_salt")
