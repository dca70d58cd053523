"""Test the quality classifier's accuracy on held-out labels."""

import zlib

import numpy as np
import pytest

from dumpstage.llm import jobs, quality
from dumpstage.llm.quality import (
    TrainingConfig,
    classify,
    filter_by_score,
    train_classifier,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    random_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, label int"
FAST_TRAINING = TrainingConfig(min_updates=1_500)


def make_suffixed_text(doc_id, n_classes=2):
    """Return text whose words are unique to the document, so only their suffix predicts the class."""
    suffix = ("ung", "ish", "ado")[doc_id % n_classes]
    return " ".join(
        f"{word}{doc_id}{suffix}" for word in random_text(20, doc_id).split()
    )


def test_subword_features_classify_out_of_vocabulary_words(spark):
    docs_df = make_documents_df(
        spark, [(i, make_suffixed_text(i, 3)) for i in range(300)]
    )
    labels_df = make_documents_df(
        spark, [(i, i % 3) for i in range(150)], LABELS_SCHEMA
    )
    model = train_classifier(
        docs_df, labels_df, TrainingConfig(n_classes=3, min_updates=1_500)
    )
    scores_df = classify(docs_df.filter("doc_id >= 150"), model, label=2)
    assert_rows_equal(
        scores_df.filter("score > 0.5").select("doc_id"), zip(range(152, 300, 3))
    )
    assert "Exchange" not in get_executed_plan(scores_df)


def test_handles_edge_case_documents_and_labels(spark):
    rows = [*edge_case_documents(), *((i, make_suffixed_text(i)) for i in range(60))]
    labels = [*((i, i % 2) for i in range(60)), (0, 0), (9001, 0), (9009, 0), (9009, 1)]
    labels += [(None, 1), (3, None), (5, 7), (777, 1)]
    docs_df = make_documents_df(spark, rows)
    labels_df = make_documents_df(spark, labels, LABELS_SCHEMA)
    model = train_classifier(docs_df, labels_df, FAST_TRAINING)
    scores = collect_sorted_rows(classify(docs_df, model))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9001] == dict(scores)[9002] < 0.5
    retrained_model = train_classifier(
        docs_df.repartition(5), labels_df.repartition(3), FAST_TRAINING
    )
    assert (
        collect_sorted_rows(classify(docs_df.repartition(5), retrained_model)) == scores
    )
    filtered_df = filter_by_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "score"),
        [(i, "extra") for i, p in scores if p >= 0.5],
    )


def test_training_sample_is_selected_by_size_before_collecting_text(spark, monkeypatch):
    texts = [random_text(200, i) for i in range(200)]
    docs_df = make_documents_df(spark, [*enumerate(texts), (200, "too long " * 5_000)])
    plans = []
    original_to_arrow = type(docs_df).toArrow

    def spy_to_arrow(df):
        plans.append(get_executed_plan(df))
        return original_to_arrow(df)

    monkeypatch.setattr(type(docs_df), "toArrow", spy_to_arrow)
    labels_df = make_documents_df(
        spark, [(i, i % 2) for i in range(201)], LABELS_SCHEMA
    )
    sample = quality._sample_training_data(
        docs_df, labels_df, TrainingConfig(max_bytes=20_000)
    )["text"].to_pylist()
    assert set(sample) <= set(texts) and 19_000 < sum(map(len, sample)) <= 20_000
    take_ordered_nodes = [
        node for node in plans[0].splitlines() if "TakeOrdered" in node
    ]
    assert take_ordered_nodes and not any(
        "text#" in node for node in take_ordered_nodes
    )


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, None)]])
def test_scores_are_neutral_without_labels(spark, rows):
    model = train_classifier(
        make_documents_df(spark, rows), make_documents_df(spark, [], LABELS_SCHEMA)
    )
    assert_rows_equal(
        classify(make_documents_df(spark, rows), model), [(i, 0.5) for i, _ in rows]
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    docs = [(i, make_suffixed_text(i)) for i in range(60)]
    results = []
    for flip_held_out in (False, True):
        labels = [
            (i, i % 2 ^ (flip_held_out and zlib.crc32(b"%d" % i) % 3 == 1))
            for i in range(60)
        ]
        corpus_dir = write_corpus(tmp_path, documents=docs, labels=labels)
        results.append(collect_sorted_rows(jobs.quality_scores(spark, corpus_dir)))
    assert results[0] == results[1]


def test_quality_scores_job_meets_per_class_recall_on_held_out_labels(spark, data_dir):
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "quality"))
    scores = jobs.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        held_out_rows = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall
