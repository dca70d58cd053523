"""Check that transcripts count consecutive-month streaks exactly, even with dirty feeds."""

from datetime import datetime

from dumpstage.frames import create_metadata_df
from dumpstage.functions.reporting import longest_consecutive_run
from dumpstage.plans.learners import learner_transcripts
from tests.support import assert_rows_equal, write_tables


def test_longest_consecutive_run_is_correct_for_all_subsets(spark):
    patterns = [f"{n:09b}" for n in range(1 << 9)]
    rows = [
        (bits, [n - 3 for n, bit in enumerate(bits) if bit == "1"]) for bits in patterns
    ]
    subsets_df = create_metadata_df(spark, rows, "bits string, numbers array<int>")
    expected = [(bits, max(map(len, bits.split("0")))) for bits in patterns]
    assert_rows_equal(
        subsets_df.selectExpr("bits", longest_consecutive_run("numbers")), expected
    )


def test_handles_nulls_duplicates_and_users_without_completions(spark, tmp_path):
    def build_duplicated_feed(columns, rows):
        common_fields = {"instancecode": "I", "assigned_date": datetime(2023, 1, 1)}
        return 2 * [
            common_fields | dict(zip(columns, row), change_id=n)
            for n, row in enumerate(rows)
        ]

    assignments = [
        ("busy", "A", datetime(2023, 11, 30)),
        ("busy", "B", datetime(2023, 12, 1)),
        ("busy", "C", datetime(2023, 12, 31)),
        ("busy", "D", datetime(2024, 1, 1)),
        ("busy", "reopened", datetime(2024, 2, 1)),
        ("busy", "reopened", None),
        ("busy", None, datetime(2024, 2, 1)),
        ("busy", "F", datetime(2024, 3, 1)),
        ("busy", "E", datetime(2024, 3, 1)),
        ("open", "A", None),
        ("unlisted", "A", datetime(2024, 1, 1)),
        (None, "A", datetime(2024, 1, 1)),
    ]
    data_dir = write_tables(
        tmp_path,
        source_users=build_duplicated_feed(
            ["user_id"], [("busy",), ("open",), ("",), (None,)]
        ),
        source_courses=build_duplicated_feed(
            ["course_id", "duration_min"], [("A", 45), ("B", None)]
        ),
        source_assignments=build_duplicated_feed(
            ["user_id", "course_id", "completed_date"], assignments
        ),
    )
    assert_rows_equal(
        learner_transcripts(spark, data_dir).drop("instancecode"),
        [
            ("busy", 7, 6, 45, "F", 3),
            ("open", 1, 0, 0, None, 0),
            ("", 0, 0, 0, None, 0),
        ],
    )
