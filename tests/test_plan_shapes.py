"""Check physical query plans for scalability regressions."""

import re
from pathlib import Path

import pytest

from dumpstage.frames import create_metadata_df
from dumpstage.plans import audits, feeds, hierarchies, inspection, learners
from dumpstage.plans.predictions import recommend_courses
from dumpstage.sources.files import list_folder
from dumpstage.storage.folders import FolderAllocator
from dumpstage.storage.published import PublishedTable
from tests.support import assert_rows_equal, get_executed_plan, write_files


@pytest.mark.parametrize(
    "job",
    [
        feeds.orphan_assignments,
        feeds.version_adoption,
        feeds.completion_by_deployed_version,
        learners.learner_transcripts,
        learners.department_at_assignment,
        learners.cohort_retention,
        hierarchies.root_tables,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, odd_dir, without_broadcasts, job
):
    plan = get_executed_plan(job(spark, odd_dir))
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|EvalPython", plan)


@pytest.mark.parametrize(
    "job",
    [
        learners.courses_taken_together,
        feeds.orphan_assignments,
        recommend_courses,
    ],
)
def test_salted_joins_do_not_rescan_inputs(
    spark, odd_dir, without_broadcasts, monkeypatch, job
):
    plans = []

    def with_plan_capture(write_fn):
        def capture_plan_and_write(target, rows, *args, **kwargs):
            plans.append(get_executed_plan(rows))
            return write_fn(target, rows, *args, **kwargs)

        return capture_plan_and_write

    monkeypatch.setattr(
        FolderAllocator, "write", with_plan_capture(FolderAllocator.write)
    )
    monkeypatch.setattr(
        PublishedTable, "replace", with_plan_capture(PublishedTable.replace)
    )
    plans.append(get_executed_plan(job(spark, odd_dir)))
    assert max(plan.count("FileScan") for plan in plans) <= 5
    assert max(len(re.findall("FileScan.*assigned_date", plan)) for plan in plans) == 1


def test_audit_leaves_no_archive_copies_in_checkpoint_dir(spark, odd_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    archives_before = set(checkpoint_dir.rglob("*.zip"))
    assert audits.ingest_preflight(spark, odd_dir).count() > 0
    assert set(checkpoint_dir.rglob("*.zip")) == archives_before


def test_department_lookup_uses_one_shuffle_for_unskewed_users(spark, odd_dir):
    plan = get_executed_plan(learners.department_at_assignment(spark, odd_dir))
    # The other two shuffles select the current assignments and aggregate by month.
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("FileScan") == 2 and "Broadcast" not in plan


def test_transcripts_are_aggregated_in_one_shuffle(spark, odd_dir, without_broadcasts):
    plan = get_executed_plan(learners.learner_transcripts(spark, odd_dir))
    plan_after_course_join = plan[
        : re.search(r"Join \[instancecode#\d+, course_id", plan).start()
    ]
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*\n(.*)", plan_after_course_join
    )
    # One shuffle builds the user list. The other receives partial aggregates, so a hot user key
    # cannot overload a single task.
    assert len(shuffle_inputs) == 2 and "partial_count" in shuffle_inputs[1]


def test_type_translation_pushes_down_folder_filter_and_avoids_shuffle(spark, odd_dir):
    plan = get_executed_plan(inspection.translate_types(spark, odd_dir))
    assert "StringStartsWith(path,drop/)" in plan
    assert "Exchange" not in plan[: plan.index("MapInArrow")]


def test_listing_does_not_read_file_content(spark, tmp_path):
    assert "content:" not in get_executed_plan(
        list_folder(spark, write_files(tmp_path, {"a_v1.zip": b"x"}))
    )


@pytest.mark.parametrize(
    "how, name", [("left_semi", "a_v1.zip"), ("left_anti", "b_v1.zip")]
)
def test_listing_is_coalesced_before_join(spark, deliver, how, name):
    listing_df = deliver({"a_v1.zip": b"x", "b_v1.zip": b"y"})
    known_paths_df = create_metadata_df(spark, [("in/a_v1.zip",)], "path string")
    joined_df = listing_df.join(known_paths_df, "path", how).select("path")
    plan = get_executed_plan(joined_df)
    assert plan.index("Join") < plan.index("Coalesce")
    assert_rows_equal(joined_df, [(f"in/{name}",)])
