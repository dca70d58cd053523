"""Predict the probability that an assignment is completed on time."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from dumpstage.frames import collect_metadata, aliased_columns
from dumpstage.operators.feeds import COURSE_KEY, USER_KEY
from dumpstage.operators.skew import balanced_join
from dumpstage.storage.folders import FolderAllocator
from dumpstage.storage.journal import Journal
from dumpstage.storage.paths import Location, verbatim

# Per entity: the join key and the smoothing prior (number of average assignments added to its history).
_HISTORY_FEATURES = {"user": (USER_KEY, 4), "course": (COURSE_KEY, 10)}


@dataclass(frozen=True)
class TimelinessModel:
    """Logistic regression on user history, course history and the time allowed for completion."""

    records: dict[str, DataFrame]
    overall: float
    intercept: float = 0.0
    weights: tuple[float, ...] = (1.0, 0.0, 0.0, 0.0)

    @classmethod
    def train(cls, history: DataFrame, root: Location) -> TimelinessModel:
        """Train on assignments with ``due_date`` and ``is_timely``, and save the model at ``root``."""
        folders = FolderAllocator(history.sparkSession, root)
        stats_folders, entity_stats = {}, {}
        for entity, (key, _) in _HISTORY_FEATURES.items():
            count_aggs = {
                f"{entity}_n": "count(1)",
                f"{entity}_timely": "count_if(is_timely)",
            }
            stats = history.groupBy(*key).agg(*aliased_columns(**count_aggs))
            sum_aggs = {column: f"coalesce(sum({column}), 0)" for column in count_aggs}
            folder, totals = folders.write(stats, f"{entity} records", **sum_aggs)
            stats_folders[entity], entity_stats[entity] = folder, folders.read(
                stats.schema, folder
            )
        n_total = totals["course_n"]
        n_timely = totals["course_timely"]
        model = cls(entity_stats, (n_timely + 1) / (n_total + 2))
        if 0 < n_timely < n_total:
            training_data = model._features(history, own="int(is_timely)").select(
                array_to_vector("features").alias("features"),
                *aliased_columns(label="double(is_timely)"),
            )
            fitted = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=20).fit(
                training_data
            )
            weights = tuple(round(float(weight), 6) for weight in fitted.coefficients)
            model = replace(
                model, intercept=round(fitted.intercept, 6), weights=weights
            )
        journal = Journal(f"{folders.root}/journal")
        journal.commit(journal.latest()[0], {**vars(model), "records": stats_folders})
        return model

    @classmethod
    def load(cls, spark: SparkSession, root: Location) -> TimelinessModel:
        """Load the latest model saved at ``root``."""
        folders = FolderAllocator(spark, root)
        _, state = Journal(f"{folders.root}/journal").latest()
        entity_stats = {
            entity: spark.read.parquet(verbatim(folders.uri(folder)))
            for entity, folder in state["records"].items()
        }
        return cls(
            entity_stats, state["overall"], state["intercept"], tuple(state["weights"])
        )

    def score(self, assignments: DataFrame) -> DataFrame:
        """Add ``probability``, using only each assignment's key and ``due_date``."""
        terms = [f"{weight}D * features[{i}]" for i, weight in enumerate(self.weights)]
        probability_expr = f"1 / (1 + exp(-({self.intercept}D + {' + '.join(terms)})))"
        return self._features(assignments).selectExpr(
            *assignments.columns, f"{probability_expr} AS probability"
        )

    def _features(self, df: DataFrame, own: str | None = None) -> DataFrame:
        """Add ``features``. A training row's ``own`` label is left out of its history to avoid leakage."""
        features = []
        for entity, (key, prior) in _HISTORY_FEATURES.items():
            df = balanced_join(df, self.records[entity], key)
            timely_expr = (
                f"coalesce({entity}_timely, 0) - {own or 0} + {prior * self.overall}D"
            )
            total_expr = f"coalesce({entity}_n, 0) - {int(own is not None)} + {prior}"
            features.append(f"ln(({timely_expr}) / ({total_expr} - ({timely_expr})))")
        days_allowed = "datediff(due_date, CAST(assigned_date AS date))"
        features += [
            f"log1p(least(greatest({days_allowed}, 0), 365))",
            "double(due_date IS NULL)",
        ]
        return df.selectExpr("*", f"array({', '.join(features)}) AS features")


def area_under_curve(predictions: DataFrame) -> float | None:
    """Compute the ROC AUC of ``probability`` against ``is_timely``, using bins of width 0.001."""
    bins = predictions.groupBy(*aliased_columns(step="round(probability, 3)")).agg(
        *aliased_columns(timely="count_if(is_timely)", late="count_if(NOT is_timely)")
    )
    area = n_timely = n_late = 0
    for _, timely, late in sorted(collect_metadata(bins, "steps of the curve")):
        area += timely * (n_late + late / 2)
        n_timely = n_timely + timely
        n_late = n_late + late
    return area / (n_timely * n_late) if n_timely and n_late else None
