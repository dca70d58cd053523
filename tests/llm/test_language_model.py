"""Tests comparing the sharded n-gram automaton with a recursive reference for its smoothing."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dumpstage.llm import jobs
from dumpstage.llm.language_model import (
    TaskSizes,
    count_ngrams,
    score_with_ngram_counts,
    score_texts,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    random_text,
    read_stored_rows,
    words,
)
from tests.support import assert_rows_equal


def expected_scores(rows, is_training, order, discount=0.9):
    def extract_ngrams(text):
        tokens = [None, *words(text), None]
        positions = range(1, len(tokens))
        return [
            (tuple(tokens[max(0, i - order + 1) : i]), tokens[i]) for i in positions
        ]

    ngram_counts = Counter()
    history_counts = Counter()
    for history, token in (
        ngram
        for doc_id, text in rows
        if is_training(doc_id)
        for ngram in extract_ngrams(text)
    ):
        for start in range(len(history) + 1):
            ngram_counts[history[start:], token] += 1
            history_counts[history[start:]] += 1
    type_counts = Counter(history for history, _ in ngram_counts)

    def probability(history, token):
        if not history:
            return (ngram_counts[(), token] + 0.5) / (
                history_counts[()] + 0.5 * (type_counts[()] + 1)
            )
        backoff_prob = probability(history[1:], token)
        if not history_counts[history]:
            return backoff_prob
        discounted_count = max(ngram_counts[history, token] - discount, 0)
        return (
            discounted_count + discount * type_counts[history] * backoff_prob
        ) / history_counts[history]

    for doc_id, text in rows:
        ngrams = extract_ngrams(text)
        n_known = sum(ngram_counts[(), token] > 0 for _, token in ngrams)
        unigram_score = sum(math.log10(probability((), token)) for _, token in ngrams)
        score = sum(math.log10(probability(*ngram)) for ngram in ngrams)
        yield doc_id, is_training(doc_id), len(ngrams), n_known, history_counts[
            ()
        ], unigram_score, score


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_are_independent_of_block_and_shard_sizes(spark, order):
    rows = [
        *edge_case_documents(),
        *((i, random_text(i * 7, i, 40)) for i in range(60)),
    ]
    docs_df = make_documents_df(spark, rows)
    is_training = F.col("doc_id") % 3 != 0
    sizes = TaskSizes(block_bytes=3000, shard_keys=9000)
    scores_df = score_texts(docs_df, is_training, order=order, sizes=sizes)
    assert_rows_equal(
        scores_df, expected_scores(rows, lambda i: i is not None and i % 3 != 0, order)
    )


def test_batching_lookups_across_blocks_preserves_scores(spark):
    rows = [
        *edge_case_documents(),
        *((i, f"of the {random_text(i * 7, i, 40)}") for i in range(60)),
    ]
    docs_df = make_documents_df(spark, rows)
    is_training = F.col("doc_id") % 3 != 0
    sizes = TaskSizes(block_bytes=2000, shard_keys=20_000, party_blocks=4)
    scores_df = score_texts(docs_df, is_training, sizes=sizes)
    assert_rows_equal(
        scores_df, expected_scores(rows, lambda i: i is not None and i % 3 != 0, 3)
    )


@pytest.mark.parametrize(
    ("training", "order", "party_blocks"),
    [
        (
            [text for _, text in edge_case_documents()]
            + [random_text(i * 7, i, 40) for i in range(40)],
            3,
            4,
        ),
        (["a b", "w1 w2"], 1, 1000),
        ([None, ""], 3, 1000),
        ([], 3, 1000),
    ],
    ids=["odd", "unigrams", "wordless", "empty"],
)
def test_saved_model_scores_new_texts(spark, tmp_path, training, order, party_blocks):
    training_rows = [(-1, text) for text in training]
    ngrams_df = count_ngrams(
        make_documents_df(spark, training_rows),
        order=order,
        sizes=TaskSizes(3000, 9000),
    )
    ngrams_df.write.parquet(str(tmp_path / "model"))
    rows = [
        *edge_case_documents(),
        *((i, random_text(i * 9, -i - 100, 50)) for i in range(30)),
    ]
    model_df = spark.read.parquet(str(tmp_path / "model"))
    sizes = TaskSizes(2000, 50_000, party_blocks)
    expected = expected_scores(training_rows + rows, lambda i: i == -1, order)
    scores_df = score_with_ngram_counts(
        make_documents_df(spark, rows), model_df, sizes=sizes
    )
    assert_rows_equal(scores_df, [row for row in expected if row[0] != -1])


def test_text_probabilities_sum_to_one(spark):
    texts, longest_texts = [""], [""]
    for _ in range(9):
        longest_texts = [
            f"{text} {word}" for text in longest_texts for word in ("a", "b", "unknown")
        ]
        texts += longest_texts
    rows = [
        *((0, text) for text in ["a", "a b", "b", "", "b a b"] * 20),
        *((1, t) for t in texts),
    ]
    scores_df = score_texts(
        make_documents_df(spark, rows), F.col("doc_id") == 0
    ).filter("NOT trains")
    assert scores_df.selectExpr("sum(pow(10, score))").first()[0] == pytest.approx(
        1, abs=1e-4
    )


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_empty_training_set_gives_zero_scores(spark, rows):
    scores_df = score_texts(make_documents_df(spark, rows), F.lit(False))
    assert_rows_equal(
        scores_df,
        [(i, False, len(words(text)) + 1, 0, 0, 0.0, 0.0) for i, text in rows],
    )


def test_backoff_scores_job_matches_reference_and_beats_unigrams_on_holdout(
    spark, data_dir
):
    scores_df = jobs.backoff_scores(spark, data_dir)
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    expected = expected_scores(rows, lambda i: zlib.crc32(b"%d" % i) % 5 != 1, 3)
    assert_rows_equal(
        scores_df.drop("perplexity"),
        [(i, not is_training, *rest) for i, is_training, *rest in expected],
    )
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )
