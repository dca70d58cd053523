"""Recommend the courses a learner is likely to be assigned next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpstage.frames import aliased_columns
from dumpstage.operators.feeds import COURSE_KEY, USER_KEY
from dumpstage.operators.ordered import with_row_number
from dumpstage.operators.skew import balanced_join
from dumpstage.storage.folders import ScratchSpace

# Minimum number of learners a course needs to define a peer group.
MIN_PEERS = 20

# Smoothing prior: each peer group is blended with this many average learners from its instance.
AVERAGE_LEARNER_COUNT = 100

_ENROLLMENT_KEY = [*USER_KEY, "course_id"]
_INSTANCE_KEY = ["instancecode"]
_GROUP_KEY = ["instancecode", "signature"]


class Recommender:
    """Course recommender trained on ``taken``: materialized, distinct (instance, user, course) rows.

    A learner's signature is their rarest course with at least ``MIN_PEERS`` learners, and learners
    with the same signature form a peer group. Each learner belongs to exactly one group, so model
    size is linear in the input, whereas comparing all learners or courses would be quadratic.
    """

    def __init__(self, taken: DataFrame, scratch: ScratchSpace):
        self._taken, self._scratch = taken, scratch
        user_counts = taken.groupBy(*COURSE_KEY).agg(F.count("*").alias("n_users"))
        self._popular = self._ranked(user_counts, _INSTANCE_KEY, "n_users")
        rarity_expr = (
            f"struct(if(n_users >= {MIN_PEERS}, 1 / n_users, -1 / n_users), course_id)"
        )
        learners = (
            balanced_join(taken, self._popular, COURSE_KEY)
            .groupBy(*USER_KEY)
            .agg(
                *aliased_columns(
                    n_own="count(1)", signature=f"max_by(course_id, {rarity_expr})"
                )
            )
        )
        self._learners = scratch.keep(learners, "learners")

    def by_popularity(self, top_k: int) -> DataFrame:
        """Return each learner's ``top_k`` new courses by learner count, as a baseline."""
        ranking = self._popular.selectExpr(
            *COURSE_KEY, "place", "double(n_users) AS score"
        )
        return self._best_new(ranking, _INSTANCE_KEY, top_k)

    def by_peers(self, top_k: int) -> DataFrame:
        """Return each learner's ``top_k`` new courses by the share of peers enrolled in them."""
        groups = self._learners.groupBy(*_GROUP_KEY).agg(
            *aliased_columns(n_peers="count(1)", depth=f"max(n_own) + {top_k}")
        )
        peer_courses = balanced_join(self._taken, self._learners, USER_KEY)
        # Of the courses that no peer is enrolled in, only the most popular can reach the top k.
        ranks = groups.selectExpr(*_GROUP_KEY, "explode(sequence(1, depth)) AS place")
        popular_courses = balanced_join(
            ranks, self._popular, [*_INSTANCE_KEY, "place"], "inner"
        )
        votes = base_votes = self._scratch.keep(
            peer_courses.selectExpr(*_GROUP_KEY, "course_id", "1 AS votes")
            .unionByName(
                popular_courses.selectExpr(*_GROUP_KEY, "course_id", "0 AS votes")
            )
            .groupBy(*_GROUP_KEY, "course_id")
            .agg(F.sum("votes").alias("votes")),
            "votes",
        )
        instances = self._learners.groupBy(*_INSTANCE_KEY).agg(
            F.count("*").alias("n_learners")
        )
        for lookup, key in (
            (self._popular, COURSE_KEY),
            (groups, _GROUP_KEY),
            (instances, _INSTANCE_KEY),
        ):
            votes = balanced_join(votes, lookup, key, counted_in=base_votes)
        score_expr = f"""(votes + {AVERAGE_LEARNER_COUNT} * n_users / n_learners)
            / (n_peers + {AVERAGE_LEARNER_COUNT}) AS score"""
        scores = votes.selectExpr(*_GROUP_KEY, "course_id", score_expr)
        return self._best_new(
            self._ranked(scores, _GROUP_KEY, "score"), _GROUP_KEY, top_k
        )

    def _ranked(
        self, courses: DataFrame, key: Sequence[str], order_col: str
    ) -> DataFrame:
        ranked = with_row_number(
            courses, key, [F.desc(order_col), "course_id"], self._scratch
        )
        return self._scratch.keep(ranked, "ranking")

    def _best_new(
        self, ranking: DataFrame, key: Sequence[str], top_k: int
    ) -> DataFrame:
        """Return ``top_k`` new courses per learner. With n enrollments, n + ``top_k`` ranks suffice."""
        ranks = self._learners.selectExpr(
            *key, "user_id", f"explode(sequence(1, n_own + {top_k})) AS place"
        )
        return (
            balanced_join(ranks, ranking, [*key, "place"], "inner")
            .join(self._taken, _ENROLLMENT_KEY, "left_anti")
            .withColumn(
                "rank_no",
                F.row_number().over(Window.partitionBy(*USER_KEY).orderBy("place")),
            )
            .filter(F.col("rank_no") <= top_k)
            .select(*USER_KEY, "rank_no", "course_id", "score")
        )


def count_hits(recommendations: DataFrame, future_enrollments: DataFrame) -> int:
    """Count the recommendations whose course was later assigned to the learner."""
    return recommendations.join(
        future_enrollments, _ENROLLMENT_KEY, "left_semi"
    ).count()
