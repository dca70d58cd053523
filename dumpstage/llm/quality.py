"""A fastText-style text classifier over hashed subword embeddings.

Words, their character n-grams and word bigrams are hashed into the buckets of a single embedding
table. A text is represented by the mean of its embeddings, which a softmax layer maps to class
probabilities (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017). Both layers
are trained with stochastic gradient descent on a bounded sample. The model size is fixed by its
settings, so it is broadcast and scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpstage.llm.arrays import (
    lengths_to_offsets,
    to_bytes_list,
    combine_hashes,
    slice_by_budget,
    concat_ranges,
    mix64,
)
from dumpstage.llm.words import TokenizedTexts, split_words
from dumpstage.llm.workspace import Workspace, digest, unique_column_name

# Appended to every text so that each has at least one feature. This byte never occurs in UTF-8.
_END_TOKEN = b"\xff"
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Labelled rows are sampled by ID hash, up to ``max_rows`` rows and ``max_bytes`` of untruncated
    text. Training runs for ``epochs`` epochs, or more if needed to reach ``min_updates``.
    ``subword_lengths`` are in bytes and must not exceed seven.
    """

    max_rows: int = 4_000
    max_bytes: int = 16 << 20
    n_classes: int = 2
    buckets: int = 1 << 18
    dimensions: int = 8
    subword_lengths: tuple[int, ...] = (2, 4)
    epochs: int = 5
    min_updates: int = 8_000
    learning_rate: float = 0.05
    seed: int = 0


class _Features(NamedTuple):
    """Embedding bucket IDs: ``subwords`` per distinct word and ``pairs`` (bigrams) per token."""

    words: TokenizedTexts
    subwords: np.ndarray
    subword_bounds: np.ndarray
    pairs: np.ndarray


def _features(texts: Sequence[bytes], settings: TrainingConfig) -> _Features:
    words = split_words([text + b" " + _END_TOKEN for text in texts], lower=False)
    hashes = words.vocabulary_hashes()
    lengths = pc.binary_length(words.vocabulary).to_numpy() + 2
    delimited_words = (
        b"<" + b"><".join(to_bytes_list(words.vocabulary)) + b">" + bytes(8)
    )
    byte_windows = np.ndarray(
        len(delimited_words) - 8, "<u8", delimited_words, strides=(1,)
    )

    ngram_counts = [np.maximum(lengths - n + 1, 0) for n in settings.subword_lengths]
    bounds = lengths_to_offsets(1 + sum(ngram_counts, np.zeros_like(lengths)))
    subwords = np.empty(bounds[-1], np.uint64)
    subwords[bounds[:-1]], write_offsets = hashes, bounds[:-1] + 1
    for n, count in zip(settings.subword_lengths, ngram_counts):
        ngrams = (
            byte_windows[concat_ranges(lengths_to_offsets(lengths)[:-1], count)]
            & (1 << 8 * n) - 1
        )
        subwords[concat_ranges(write_offsets, count)] = mix64(ngrams | n << 56)
        write_offsets = write_offsets + count

    # All bigrams of a word with itself share one bucket, so repetition is recognised for any word.
    token_hashes = hashes[words.ids]
    prev_hashes = np.roll(token_hashes, 1)
    bigrams = np.where(
        prev_hashes == token_hashes, 0, combine_hashes(prev_hashes, token_hashes)
    )
    subwords, bigrams = (
        (values % settings.buckets).astype(np.int32) for values in (subwords, bigrams)
    )
    return _Features(words, subwords, bounds, bigrams)


def _iter_feature_batches(
    texts: pa.Array | pa.ChunkedArray, settings: TrainingConfig
) -> Iterator[_Features]:
    for rows in slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy(), _BATCH_BYTES
    ):
        yield _features(to_bytes_list(texts[rows]), settings)


def _iter_feature_bags(
    texts: pa.ChunkedArray, settings: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct bucket IDs and their weights in the mean embedding."""
    for words, subwords, bounds, bigrams in _iter_feature_batches(texts, settings):
        for start, end in zip(words.bounds, words.bounds[1:]):
            word_ids = words.ids[start:end]
            text_subwords = subwords[
                concat_ranges(bounds[word_ids], bounds[word_ids + 1] - bounds[word_ids])
            ]
            bucket_ids, counts = np.unique(
                np.concatenate((text_subwords, bigrams[start:end])), return_counts=True
            )
            yield bucket_ids, (counts / counts.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained model: ``embeddings`` (buckets x dimensions) and per-class ``output`` weights."""

    settings: TrainingConfig
    embeddings: np.ndarray
    output: np.ndarray

    def probability(
        self, spark: SparkSession, text: Column | str, label: int = 1
    ) -> Column:
        """Return the probability of ``label`` based only on the full text. Null is treated as empty."""
        settings = self.settings
        # Mean pooling and the output layer are both linear, so logits can be precomputed per bucket.
        broadcast_logits = spark.sparkContext.broadcast(
            (self.output @ self.embeddings.T).astype(float)
        )

        def compute_logits(
            features: _Features, bucket_logits: np.ndarray
        ) -> np.ndarray:
            words, subwords, bounds, bigrams = features
            word_logits = np.add.reduceat(bucket_logits[subwords], bounds[:-1])
            sums = np.add.reduceat(
                word_logits[words.ids] + bucket_logits[bigrams], words.bounds[:-1]
            )
            return sums / np.add.reduceat(
                np.diff(bounds)[words.ids] + 1, words.bounds[:-1]
            )

        def classify(texts: pa.Array) -> pa.Array:
            probabilities = [
                _softmax(
                    np.array(
                        [
                            compute_logits(features, logits)
                            for logits in broadcast_logits.value
                        ]
                    )
                )[label]
                for features in _iter_feature_batches(texts, settings)
            ]
            return pa.array(np.concatenate([[], *probabilities]))

        return F.arrow_udf(classify, "double")(text)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, settings: TrainingConfig
) -> pa.Table:
    """Sample training examples, selecting on size first so no task collects texts over the budget."""
    sample_order = [F.xxhash64("doc_id", F.lit(settings.seed)), "doc_id", "label"]
    sampled_labels = (
        labels.filter(F.col("label").between(0, settings.n_classes - 1))
        .select("doc_id", "label")
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*sample_order)
        .limit(settings.max_rows)
    )
    labelled_docs = (
        docs.selectExpr("doc_id", "coalesce(text, '') AS text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumns({"size": F.octet_length("text"), "content": digest("text")})
        .filter(F.col("size") <= settings.max_bytes)
        .withColumn("example", F.monotonically_increasing_id())
    )
    cumulative_window = Window.orderBy(*sample_order, "content").rowsBetween(
        Window.unboundedPreceding, 0
    )
    with Workspace(docs.sparkSession) as workspace:
        labelled_docs = workspace.keep(labelled_docs, "labelled texts")
        within_budget = (
            labelled_docs.drop("text")
            .orderBy(*sample_order, "content")
            .limit(settings.max_rows)
            .withColumns(
                {
                    "place": F.count("*").over(cumulative_window),
                    "used": F.sum("size").over(cumulative_window),
                }
            )
            .filter(F.col("used") <= settings.max_bytes)
            .select("example", "place")
        )
        sample = labelled_docs.join(F.broadcast(within_budget), "example").select(
            "text", "label", "place"
        )
        return sample.toArrow().sort_by("place")


def train_classifier(
    docs: DataFrame, labels: DataFrame, settings: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Train a classifier on the ``text`` of ``docs`` and ``labels`` (``doc_id``, zero-based ``label``).

    Labels that are null, out of range or have no matching document are ignored. Duplicate labels
    count once, and a document with two different labels is an example of both classes. With no
    examples, all classes are equally likely. Training is deterministic.
    """
    sample = _sample_training_data(docs, labels, settings)
    bags = list(_iter_feature_bags(sample["text"], settings))
    targets = sample["label"].to_pylist()
    rng = np.random.default_rng(settings.seed)
    shape = (settings.buckets, settings.dimensions)
    embeddings = (rng.uniform(-1, 1, shape) / settings.dimensions).astype(np.float32)
    output = np.zeros((settings.n_classes, settings.dimensions), np.float32)

    epochs = max(settings.epochs, -(-settings.min_updates // len(bags))) if bags else 0
    example_order = [
        example for _ in range(epochs) for example in rng.permutation(len(bags))
    ]
    for example, lr in zip(
        example_order,
        np.linspace(settings.learning_rate, 0, len(example_order)).tolist(),
    ):
        bucket_ids, weights = bags[example]
        vectors = embeddings.take(bucket_ids, axis=0)
        mean = weights @ vectors
        error = _softmax(output @ mean)
        error[targets[example]] -= 1
        # Scale the update so that the mean embedding moves equally far for long and short texts.
        embeddings[bucket_ids] = vectors - np.outer(
            weights / (weights @ weights), lr * error @ output
        )
        output -= np.outer(lr * error, mean)
    return SubwordClassifier(settings, embeddings, output)


def classify(docs: DataFrame, model: SubwordClassifier, label: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of ``label``, for every row.

    Null and empty texts get the same score. Duplicate rows and null IDs are preserved, and other
    columns are ignored.
    """
    return docs.select(
        "doc_id", model.probability(docs.sparkSession, "text", label).alias("score")
    )


def filter_by_score(
    docs: DataFrame, model: SubwordClassifier, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose probability of label 1 is at least ``min_score``, preserving all columns."""
    score_col = unique_column_name(docs, "score")
    scored_docs = docs.withColumn(
        score_col, model.probability(docs.sparkSession, "text")
    )
    return scored_docs.filter(F.col(score_col) >= min_score).drop(score_col)
