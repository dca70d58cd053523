"""Test that jobs expressible in SQL return the same rows as their reference queries."""

import pytest

from dumpstage.plans import feeds, hierarchies, learners
from tests.support import assert_matches_sql, read_job_sql


@pytest.mark.parametrize(
    "job",
    [
        feeds.orphan_assignments,
        feeds.completion_by_deployed_version,
        learners.learner_transcripts,
        learners.department_at_assignment,
        learners.courses_taken_together,
        hierarchies.purge_cascade_plan,
        hierarchies.resolve_people,
        hierarchies.manager_rollup,
        hierarchies.prerequisite_gaps,
    ],
)
def test_job_matches_sql_with_broadcast_joins_disabled(
    spark, odd_dir, without_broadcasts, job
):
    assert_matches_sql(job(spark, odd_dir), read_job_sql(job), odd_dir)
