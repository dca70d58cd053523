"""Evaluate the models on held-out data against simple baselines."""

from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
import pytest

from dumpstage.models.categories import load_category_model, with_predicted_category
from dumpstage.models.timeliness import TimelinessModel
from dumpstage.operators.feeds import ASSIGNMENT_KEY
from dumpstage.plans import feeds, predictions
from dumpstage.plans.inputs import read_current_assignments
from dumpstage.storage.published import PublishedTable
from tests.brute_force import group_by
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    collect_sorted_rows,
    read_job_sql,
    write_tables,
    build_zip,
)

CURRENT_ASSIGNMENTS_SQL = f"({read_job_sql(feeds.merge_current_assignments)})"


def read_quality_metrics(spark, target):
    return dict(PublishedTable(spark, target / "quality").read().collect())


def area_under_roc(labels, scores):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_timeliness_auc_is_at_least_historical_rate_baseline(
    spark, large_data_dir, tmp_path
):
    result = predictions.predict_timely_completion(
        spark, large_data_dir, target=str(tmp_path)
    )
    baseline = connect_duckdb(large_data_dir).sql(f"""
        WITH labelled AS (
            SELECT *, (epoch(completed_date - assigned_date) BETWEEN 0 AND 30 * 86400) IS TRUE
                AS truth FROM {CURRENT_ASSIGNMENTS_SQL}),
        past AS (SELECT *, truth::INT AS y FROM labelled WHERE assigned_date < '2024-06-01')
        SELECT instancecode, user_id, course_id, assigned_date, truth,
            coalesce(u, (SELECT avg(y) FROM past)) + coalesce(c, (SELECT avg(y) FROM past))
                AS shares
        FROM labelled
        NATURAL LEFT JOIN (SELECT instancecode, user_id, avg(y) AS u FROM past GROUP BY ALL)
        NATURAL LEFT JOIN (SELECT instancecode, course_id, avg(y) AS c FROM past GROUP BY ALL)
        WHERE assigned_date >= '2024-07-01'""")
    merged_pdf = pd.merge(
        result.toArrow().to_pandas(), baseline.df(), "outer", list(ASSIGNMENT_KEY)
    )
    assert (
        merged_pdf.is_timely == merged_pdf.truth
    ).all() and merged_pdf.probability.between(0, 1).all()
    eval_pdf = merged_pdf[merged_pdf.assigned_date < "2024-12-01"]
    auc = area_under_roc(eval_pdf.truth, eval_pdf.probability)
    assert auc >= area_under_roc(eval_pdf.truth, eval_pdf.shares)
    assert read_quality_metrics(spark, tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=0.002
    )

    holdout_df = read_current_assignments(spark, large_data_dir).where(
        "year(assigned_date) = 2024"
    )
    holdout_df = holdout_df.where("month(assigned_date) >= 7").select(
        *ASSIGNMENT_KEY, "due_date"
    )
    rescored_df = TimelinessModel.load(spark, tmp_path / "model").score(holdout_df)
    assert_rows_equal(
        rescored_df.drop("due_date"), collect_sorted_rows(result.drop("is_timely"))
    )


def test_timeliness_probabilities_are_valid_and_deterministic_on_edge_cases(
    spark, odd_dir
):
    first_run = collect_sorted_rows(
        predictions.predict_timely_completion(spark, odd_dir)
    )
    assert first_run and all(0 <= row[-1] <= 1 for row in first_run)
    assert_rows_equal(predictions.predict_timely_completion(spark, odd_dir), first_run)


@pytest.mark.parametrize("tables", ["large_data_dir", "odd_dir"])
def test_recommendations_exclude_past_courses_and_are_comparable_to_popularity_baseline(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    assignments = connect_duckdb(data_dir).sql(
        f"""SELECT DISTINCT assigned_date < '2024-07-01',
        (instancecode, user_id, course_id) FROM {CURRENT_ASSIGNMENTS_SQL}"""
    )
    train_keys, test_keys = (
        {key for is_train, key in assignments.fetchall() if is_train == flag}
        for flag in (True, False)
    )
    popularity = Counter((instance, course) for instance, _, course in train_keys)
    rankings = group_by(
        sorted(popularity, key=lambda c: (-popularity[c], c)), lambda c: c[0]
    )
    result = collect_sorted_rows(
        predictions.recommend_courses(spark, data_dir, target=str(tmp_path))
    )
    rows_by_user = group_by(sorted(result), lambda row: row[:2])
    hits = 0
    baseline_hits = 0
    for user in {key[:2] for key in train_keys}:
        candidates = [
            course
            for _, course in rankings[user[0]]
            if (*user, course) not in train_keys
        ]
        rows = rows_by_user.pop(user, [])
        courses, scores = [row[3] for row in rows], [row[4] for row in rows]
        assert [row[2] for row in rows] == list(range(1, min(len(candidates), 5) + 1))
        assert (
            len(set(courses) & set(candidates)) == len(rows)
            and scores == sorted(scores)[::-1]
        )
        hits += sum((*user, course) in test_keys for course in courses)
        baseline_hits += sum((*user, course) in test_keys for course in candidates[:5])
    assert not rows_by_user
    assert read_quality_metrics(spark, tmp_path) == {
        "model_hits": hits,
        "baseline_hits": baseline_hits,
    }
    assert hits >= 0.9 * baseline_hits or baseline_hits < 300


def test_category_accuracy_meets_threshold_and_saved_model_is_case_insensitive(
    spark, large_data_dir, tmp_path
):
    result = predictions.fill_course_category(
        spark, large_data_dir, target=str(tmp_path)
    )
    match_flags = collect_sorted_rows(
        result.where("split_name = 'test'"), "known_category = predicted_category"
    )
    accuracy = match_flags.count((True,)) / len(match_flags)
    assert accuracy >= 0.6
    assert read_quality_metrics(spark, tmp_path)["share_right"] == pytest.approx(
        accuracy
    )
    names_df = spark.sql(
        "SELECT explode(array('Fire and Hazard', 'FIRE AND HAZARD')) AS course_name"
    )
    predicted_df = with_predicted_category(
        names_df, load_category_model(spark, tmp_path / "model")
    )
    assert collect_sorted_rows(predicted_df, "predicted_category") == [("safety",)] * 2


@pytest.mark.parametrize("category, expected", [(None, None), (" Only ", "only")])
def test_category_model_handles_minimal_training_data(
    spark, tmp_path, category, expected
):
    courses = [
        {"change_id": n, "instancecode": "A", "course_id": str(n), "course_name": name}
        | {"course_category": category if n == 1 else None}
        for n, name in enumerate(["", "?", None], 1)
    ]
    result = predictions.fill_course_category(
        spark, write_tables(tmp_path, source_courses=courses)
    )
    assert collect_sorted_rows(result, "predicted_category") == [(expected,)] * 2


def test_category_model_handles_high_cardinality_labels(spark, tmp_path):
    courses = [
        {"change_id": 1, "instancecode": "A", "course_id": f"{n} {has_label}"}
        | {
            "course_name": f"Basics of topic{n}",
            "course_category": str(n) if has_label else None,
        }
        for n in range(1_001)
        for has_label in (False, True)
    ]
    result = predictions.fill_course_category(
        spark, write_tables(tmp_path, source_courses=courses)
    )
    is_correct = "predicted_category = substring_index(course_id, ' ', 1)"
    assert collect_sorted_rows(result, is_correct) == [(True,)] * len(courses)


@pytest.mark.parametrize(
    "sizes", [[1000, 1000, 1000, 10, 10, 1000, 10], [10, 1000, 1000, 1000]]
)
def test_flags_persistent_and_first_dump_anomalies(spark, tmp_path, sizes):
    files = [
        {
            "path": f"drop/app_v1_{week}.zip",
            "modified_at": datetime(2024, 1, 1) + timedelta(weeks=week),
            "content": build_zip(
                {"users.json": "[]", "users.dat": "email" + "\nx" * size}
            ),
        }
        for week, size in enumerate(sizes)
    ]
    parent_column = {
        "table_name": "users",
        "column_no": 1,
        "column_name": "email",
        "column_type": "text",
    }
    data_dir = write_tables(tmp_path, dump_files=files, parent_columns=[parent_column])
    result = predictions.detect_abnormal_dumps(spark, data_dir)
    assert_rows_equal(
        result.select("n_records", "is_abnormal"),
        [(size, size == 10) for size in sizes],
    )


def test_flags_abnormal_dumps_but_not_normal_growth(spark, tmp_path):
    # Inject one synthetic anomaly into the fifth dump of each of the first four apps.
    anomalies = {
        0: (0.1, "user{}@post.example", "number of records is unusually low"),
        1: (8, "user{}@post.example", "number of records is unusually high"),
        2: (1, "NULL", "share of blanks in email is unusually high"),
        3: (1, "us", "length of email is unusually low"),
    }
    files, expected = [], []
    for app in range(12):
        for week in range(7):
            factor = 1
            email_template = "user{}@post.example"
            reason = None
            if week == 4 and app in anomalies:
                factor, email_template, reason = anomalies[app]
            n_rows = int((40 + 15 * app) * 1.1**week * factor)
            data = "\n".join(["email", *map(email_template.format, range(n_rows))])
            files.append(
                {
                    "path": f"drop/app{app}_v1_{week}.zip",
                    "modified_at": datetime(2024, 1, 1) + timedelta(weeks=week),
                    "content": build_zip({"users.json": "[]", "users.dat": data}),
                }
            )
            expected.append((files[-1]["path"], reason is not None, reason))
    parent_column = {
        "table_name": "users",
        "column_no": 1,
        "column_name": "email",
        "column_type": "text",
    }
    data_dir = write_tables(tmp_path, dump_files=files, parent_columns=[parent_column])
    result = predictions.detect_abnormal_dumps(spark, data_dir)
    assert_rows_equal(result.select("path", "is_abnormal", "reason"), expected)
