"""Predict a course's category from its name.

The model is a table of weighted word-to-category votes. Training and inference use DataFrame
aggregations and joins, so it scales to any number of words and categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpstage.frames import aliased_columns
from dumpstage.operators.skew import balanced_join
from dumpstage.storage.paths import Location
from dumpstage.storage.published import PublishedTable

# Add an empty token to every name. Its zero-weight vote is the fallback if no other word is known.
_WORDS_EXPR = (
    r"array_union(array(''), split(lower(course_name), r'[^\p{L}\p{M}\p{N}]+'))"
)


def train_category_model(courses: DataFrame) -> DataFrame:
    """Map each word in ``course_name`` to its most frequent ``known_category`` and a vote weight.

    The weight is the squared share of that category among the word's courses, smoothed to
    down-weight rare words. It is scaled to an integer so that sums do not depend on row order.
    """
    return (
        courses.selectExpr("known_category", f"explode({_WORDS_EXPR}) AS word")
        .groupBy("word", "known_category")
        .count()
        .groupBy("word")
        .agg(
            *aliased_columns(
                category="min_by(known_category, struct(-count, known_category))",
                share="max(count) / (sum(count) + 1)",
            )
        )
        .selectExpr(
            "word", "category", "if(word = '', 0, ceil(1e9 * share * share)) AS vote"
        )
    )


def save_category_model(
    spark: SparkSession, model: DataFrame, root: Location
) -> DataFrame:
    """Save the model at ``root``, overwriting any existing one, and return the stored copy."""
    return PublishedTable(spark, root).replace(model)


def load_category_model(spark: SparkSession, root: Location) -> DataFrame:
    """Load the latest model saved at ``root``."""
    return PublishedTable(spark, root).read()


def with_predicted_category(courses: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_category``, from ``course_name`` alone. It is null if nothing was learnt."""
    words = (
        courses.select("course_name")
        .distinct()
        .selectExpr("*", f"explode({_WORDS_EXPR}) AS word")
    )
    top_categories = (
        balanced_join(words, model, ["word"], "inner")
        .groupBy("course_name", "category")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("course_name")
        .agg(
            *aliased_columns(
                predicted_category="min_by(category, struct(-votes, category))"
            )
        )
    )
    predictions = balanced_join(courses, top_categories, ["course_name"])
    return predictions.select(*courses.columns, "predicted_category")
