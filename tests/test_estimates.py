"""Test that approximate aggregations stay within their error bounds of the exact results."""

import math
from itertools import combinations

import pytest

from dumpstage.plans import estimates
from tests.brute_force import group_by, select_columns
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["large_data_dir", "odd_dir"])
def feed_dir(request):
    return request.getfixturevalue(request.param)


def test_active_learners(spark, feed_dir):
    exact = connect_duckdb(feed_dir).sql("""
        WITH active AS (
            SELECT DISTINCT coalesce(region_name, 'unknown') AS region,
                date_trunc('month', changed_at)::DATE AS month, (instancecode, user_id) AS learner
            FROM source_assignments LEFT JOIN instances USING (instancecode)
            WHERE instancecode IS NOT NULL AND user_id IS NOT NULL)
        SELECT region, m.month, count(*) FILTER (a.month = m.month), count(DISTINCT learner)
        FROM (SELECT DISTINCT region, month FROM active) m JOIN active a USING (region)
        WHERE date_diff('month', a.month, m.month) BETWEEN 0 AND 2 GROUP BY ALL""")
    actual = sorted(
        collect_sorted_rows(estimates.approx_active_learners(spark, feed_dir))
    )
    for estimate, expected in zip(actual, sorted(exact.fetchall()), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def assert_heavy_hitter_estimates(spark, folder):
    exact = connect_duckdb(folder).sql(
        """SELECT (instancecode, course_id), count(*) FROM source_assignments
        WHERE instancecode IS NOT NULL AND course_id IS NOT NULL GROUP BY ALL"""
    )
    counts = dict(exact.fetchall())
    total = sum(counts.values())
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(estimates.approx_heavy_courses(spark, folder))
    }
    assert actual.keys() >= {
        course for course, n in counts.items() if n >= 0.001 * total
    }
    for course, estimate in actual.items():
        assert counts[course] >= 0.0005 * total
        assert abs(estimate - counts[course]) <= math.ceil(0.0005 * total)


def test_heavy_courses(spark, feed_dir):
    assert_heavy_hitter_estimates(spark, feed_dir)


def test_heavy_courses_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    course_expr = "CASE WHEN id < 8000 THEN id DIV 400 WHEN id < 12000 THEN id DIV 199 ELSE id END"
    df = spark.range(400_000).selectExpr(
        "'1:é' AS instancecode", f"':' || {course_expr} AS course_id"
    )
    df.write.parquet(f"{tmp_path}/source_assignments.parquet")
    assert_heavy_hitter_estimates(spark, str(tmp_path))


def test_version_overlap(spark, dumps):
    users = {
        version: {
            key
            for key in select_columns(rows, "instancecode user_id")
            if None not in key
        }
        for version, rows in group_by(
            dumps.rows(table="users"), lambda row: row["version"]
        ).items()
    }
    version_pairs = combinations(
        sorted(version for version in users if users[version]), 2
    )
    actual = sorted(
        collect_sorted_rows(estimates.approx_version_overlap(spark, dumps.data_dir))
    )
    for (a, b), estimate in zip(version_pairs, actual, strict=True):
        n_union = len(users[a] | users[b])
        n_intersection = len(users[a] & users[b])
        assert estimate[:2] == (a, b)
        assert estimate[2:] == pytest.approx(
            (n_union, n_intersection), abs=max(2, 0.05 * n_union)
        )
