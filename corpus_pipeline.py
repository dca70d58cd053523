"""Pipeline that turns raw documents into sharded training blocks.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus
tables. Its output is materialized before the next stage reads it. Every stage except the last
preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpstage.llm.decontamination import drop_contaminated
from dumpstage.llm.jobs import quality_labels, training_mixture
from dumpstage.llm.minhash import MinHashConfig
from dumpstage.llm.near_duplicates import drop_near_duplicates
from dumpstage.llm.personal_data import mask_personal_data
from dumpstage.llm.quality import filter_by_score, train_classifier
from dumpstage.llm.tables import read_corpus_table
from dumpstage.llm.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Null text is scored as empty text, and duplicate rows are scored independently. If there are
    no labels, all rows are kept.
    """
    return filter_by_score(docs, train_classifier(docs, quality_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the lowest id of each.

    Null ids sort last. Texts that are null or have no words never match. Duplicate rows are
    reduced to one.
    """
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item.

    Null and empty texts are kept. If the benchmark is empty, all rows are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Preserves all rows and nulls."""
    return mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into blocks and assign the blocks to shards according to source weights.

    Returns each block's text and ``doc_ids``. Texts with no words are excluded, a null source is
    treated as a regular source, and duplicate rows are counted separately.
    """
    return training_mixture(docs).blocks()


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii_masking", mask),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training blocks, if any."""
    workspace = Workspace(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    with workspace.undone_on_failure():
        for name, stage in STAGES:
            previous_docs, docs = docs, workspace.keep(stage(spark, docs, sf_dir), name)
            workspace.release(previous_docs)
    return docs
