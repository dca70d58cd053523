"""Jobs that train a model, run inference and publish evaluation metrics to ``<target>/quality``."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dumpstage.frames import create_metadata_df
from dumpstage.functions.reporting import normalize_label
from dumpstage.models.anomalies import compute_dump_metrics, score_dumps
from dumpstage.models.categories import (
    save_category_model,
    train_category_model,
    with_predicted_category,
)
from dumpstage.models.recommendations import Recommender, count_hits
from dumpstage.models.timeliness import TimelinessModel, area_under_curve
from dumpstage.operators.catalogue import UNIT_KEY
from dumpstage.operators.feeds import ASSIGNMENT_KEY, COURSE_KEY, USER_KEY
from dumpstage.operators.records import split_fields
from dumpstage.plans.inputs import (
    MAIN_FOLDER,
    read_current_assignments,
    read_current_courses,
    read_delivery,
    resolve_target_folder,
)
from dumpstage.storage.folders import ScratchSpace
from dumpstage.storage.published import PublishedTable

log = logging.getLogger(__name__)


def _publish_quality_metrics(
    spark: SparkSession, target: str, **metrics: float | None
) -> None:
    log.info("quality of the model at %s: %s", target, metrics)
    metrics_df = create_metadata_df(
        spark, metrics.items(), "figure string, value double"
    )
    PublishedTable(spark, f"{target}/quality").replace(metrics_df)


def predict_timely_completion(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: date = date(2024, 6, 1),
    predict_from: date = date(2024, 7, 1),
    measure_before: date = date(2024, 12, 1),
    days: int = 30,
    target: str | None = None,
) -> DataFrame:
    """Train on past assignments and predict the probability of completing new ones within ``days``.

    The model is evaluated on scored assignments before ``measure_before``, whose labels are final.
    """
    target = resolve_target_folder(spark, target, "timeliness")
    is_timely = f"completed_date BETWEEN assigned_date AND assigned_date + INTERVAL {days:d} DAYS"
    assignments = read_current_assignments(spark, data_dir).selectExpr(
        *ASSIGNMENT_KEY, "due_date", f"({is_timely}) IS TRUE AS is_timely"
    )
    assignments = ScratchSpace(spark).keep(assignments, "assignments")
    train_df = assignments.filter(f"assigned_date < TIMESTAMP_NTZ '{learn_before}'")
    inference_df = assignments.filter(
        f"assigned_date >= TIMESTAMP_NTZ '{predict_from}'"
    )
    predictions = (
        TimelinessModel.train(train_df, f"{target}/model")
        .score(inference_df)
        .drop("due_date")
    )
    eval_df = predictions.filter(f"assigned_date < TIMESTAMP_NTZ '{measure_before}'")
    _publish_quality_metrics(spark, target, area_under_roc=area_under_curve(eval_df))
    return predictions


def recommend_courses(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: date = date(2024, 7, 1),
    top: int = 5,
    target: str | None = None,
) -> DataFrame:
    """Publish course recommendations for each learner, based on similar learners in the instance."""
    target = resolve_target_folder(spark, target, "recommendations")
    is_past = f"assigned_date < TIMESTAMP_NTZ '{learn_before}' AS is_past"
    with ScratchSpace(spark) as scratch:
        interactions = read_current_assignments(spark, data_dir).selectExpr(
            *USER_KEY, "course_id", is_past
        )
        interactions = scratch.keep(interactions.distinct(), "given courses")
        recommender = Recommender(
            interactions.filter("is_past").drop("is_past"), scratch
        )
        recommendations = PublishedTable(spark, f"{target}/courses").replace(
            recommender.by_peers(top)
        )
        holdout_df = interactions.filter("NOT is_past")
        _publish_quality_metrics(
            spark,
            target,
            model_hits=count_hits(recommendations, holdout_df),
            baseline_hits=count_hits(recommender.by_popularity(top), holdout_df),
        )
    return recommendations


def fill_course_category(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Predict each course's category from its name, holding out 20% of labelled courses for testing."""
    target = resolve_target_folder(spark, target, "categories")
    split_name = """CASE WHEN known_category IS NULL THEN 'fill'
        WHEN change_id % 5 = 0 THEN 'test' ELSE 'train' END"""
    courses = (
        read_current_courses(spark, data_dir)
        .filter("course_name IS NOT NULL")
        .selectExpr("*", f"{normalize_label('course_category')} AS known_category")
        .selectExpr(
            *COURSE_KEY, "course_name", "known_category", f"{split_name} AS split_name"
        )
    )
    scratch = ScratchSpace(spark)
    courses = scratch.keep(courses, "courses")
    model = train_category_model(courses.filter("split_name = 'train'"))
    model = save_category_model(spark, model, f"{target}/model")
    predictions = with_predicted_category(courses, model).drop("course_name")
    predictions = scratch.keep(predictions, "categories")
    scratch.release(courses)
    test_df = predictions.filter("split_name = 'test'")
    (accuracy,) = test_df.selectExpr(
        "avg(int(predicted_category = known_category))"
    ).first()
    _publish_quality_metrics(spark, target, share_right=accuracy)
    return predictions


def detect_abnormal_dumps(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = MAIN_FOLDER,
    threshold: float = 3.0,
) -> DataFrame:
    """Score each valid unit against other dumps of the same database and explain any anomaly."""
    with read_delivery(spark, data_dir, folder) as delivery:
        units = delivery.sound()
        fields = split_fields(delivery.blocks(units), delivery.rules.format, UNIT_KEY)
        metrics = compute_dump_metrics(units, fields)
        return delivery.result(score_dumps(metrics, threshold, delivery.scratch))
