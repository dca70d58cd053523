"""Test repeated substring removal against a brute-force count of all sliding windows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dumpstage.errors import ConcurrentModificationError
from dumpstage.frames import union_all
from dumpstage.llm import jobs
from dumpstage.llm.repeats import SuffixIndex, remove_repeats
from dumpstage.llm.suffixes import find_anchors, find_repeated_spans
from dumpstage.llm.workspace import Workspace
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    edge_case_documents,
    random_text,
    read_stored_rows,
)
from tests.support import assert_rows_equal, get_executed_plan


def mark_repeated_bytes(texts, window):
    window_counts = Counter(
        hash(t[i : i + window]) for t in texts for i in range(len(t) - window + 1)
    )
    for text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[hash(text[i : i + window])] > 1:
                mask[i : i + window] = b"\x01" * window
        yield mask


def expected_removals(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), text, mask in zip(rows, texts, mark_repeated_bytes(texts, window)):
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"\x01+", mask)
        ], kept_bytes


def assert_removes_repeats(df, rows, window):
    actual = [
        (i, [*map(tuple, removed_spans)], bytes(kept_bytes))
        for i, removed_spans, kept_bytes in df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected_removals(rows, window), key=repr)


def random_hex(n_bytes, seed):
    return random.Random(seed).randbytes(n_bytes).hex()[:n_bytes]


PIECES = [
    b"\x00" * 25,
    b"ab" * 20,
    b"a",
    b"\x00",
    *(random_hex(30, i).encode() for i in range(4)),
]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(PIECES), max_size=9).map(b"".join)),
    st.integers(32, 70),
)
def test_anchor_contexts_cover_all_repeats(texts, window):
    texts = [text.ljust(window, b"-") for text in [*texts, b""]]
    anchors = find_anchors(texts, window)
    contexts = [texts[text_idx][start:end] for text_idx, _, start, end in zip(*anchors)]
    masks = [np.zeros(len(text), np.uint8) for text in texts]
    for i, start, end in zip(
        *find_repeated_spans(contexts, anchors.place - anchors.start, window)
    ):
        masks[anchors.text[i]][anchors.start[i] :][start:end] = 1
    assert [mask.tobytes() for mask in masks] == list(
        mark_repeated_bytes(texts, window)
    )


def test_handles_edge_cases_and_repeats_at_length_threshold(spark):
    at_threshold = random_hex(400, "just")
    too_short = random_hex(399, "short")
    self_repeat = random_hex(450, "own")
    rows = [
        *edge_case_documents(),
        *(
            (
                i,
                f"{random_hex(50 * i, i)}{'<[('[i]}{at_threshold}{'>])'[i]}{too_short}{'!?.'[i]}",
            )
            for i in range(3)
        ),
        (3, f"{self_repeat} and {self_repeat}"),
        (4, at_threshold[:250]),
        (5, at_threshold[250:]),
        (6, "y" * 400),
        (7, "q" * 401),
        (8, "é" + self_repeat[::-1] + "é"),
        (9, "ũ" + self_repeat[::-1] + "è"),
    ]
    assert_removes_repeats(
        remove_repeats(make_documents_df(spark, rows), n_batches=3), rows, 400
    )


def test_splitting_skewed_groups_across_tasks_gives_exact_results(
    spark, without_broadcasts
):
    shared_passage = random_hex(58, "shared")
    base_text = random_text(80, "story")
    rows = [
        (i, random_hex(40, i) + shared_passage + random_hex(40, -i - 1))
        for i in range(150)
    ]
    rows += [(200 + i, apply_random_edits(base_text, 3, i)) for i in range(40)]
    assert_removes_repeats(
        remove_repeats(make_documents_df(spark, rows), 60, n_batches=1, max_group=2),
        rows,
        60,
    )


def test_duplicates_in_large_group_are_resolved_without_splitting(spark, monkeypatch):
    tied_suffix_counts = []
    original_keep = Workspace.keep

    def spy_keep(workspace, df, label):
        materialized_df = original_keep(workspace, df, label)
        if label == "tied suffixes":
            tied_suffix_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(Workspace, "keep", spy_keep)
    passage = random_hex(900, "passage")
    rows = [(i, passage) for i in range(12)]
    rows.append(
        (12, f"{random_hex(80, 'before')}<{passage[200:610]}>{random_hex(80, 'after')}")
    )
    # Use one partition per document: duplicates read by the same task would be resolved before grouping.
    docs_df = make_documents_df(spark, rows).repartitionById(
        len(rows), F.col("doc_id").cast("int")
    )
    assert_removes_repeats(remove_repeats(docs_df, n_batches=1, max_group=4), rows, 400)
    assert (
        len(tied_suffix_counts) == 2 and tied_suffix_counts[1] < tied_suffix_counts[0]
    )


def test_equal_sized_levels_merge_and_tables_are_dropped_on_close(spark):
    batches = [
        make_documents_df(spark, [(i, random_hex(500, i % 4))]) for i in range(5)
    ]
    with SuffixIndex(spark, n_buckets=2) as index:
        level_sizes = []
        for batch in batches:
            index.add(batch)
            level_sizes.append([level.n_batches for level in index.levels])
        spans_by_doc = index.repeated_spans(union_all(batches)).groupBy("doc")
        assert_rows_equal(
            spans_by_doc.agg(F.min("start"), F.max("end")).drop("doc"), [(0, 500)] * 2
        )
        tables = [level.table for level in index.levels]
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert not any(map(spark.catalog.tableExists, tables))


def test_persisted_index_resumes_from_last_commit(spark, tmp_path):
    batches = [
        make_documents_df(spark, [(i, random_hex(i, "lead") + random_hex(500, i % 2))])
        for i in range(3)
    ]
    with SuffixIndex(spark, n_buckets=2, folder=tmp_path) as index:
        index.add(batches[0])
    with SuffixIndex(spark, folder=tmp_path) as index:
        index.add(batches[1])
    with SuffixIndex(spark, folder=tmp_path) as index, SuffixIndex(
        spark, folder=tmp_path
    ) as stale_index:
        index.add(batches[2])
        with pytest.raises(ConcurrentModificationError):
            stale_index.add(batches[1])
    assert (
        len([*tmp_path.glob("suffix_array-*")]) == 2
        and len([*tmp_path.glob("ties-*")]) == 3
    )
    with SuffixIndex(spark, folder=tmp_path) as index:
        assert [level.n_batches for level in index.levels] == [2, 1]
        spans_by_doc = index.repeated_spans(union_all(batches)).groupBy("doc")
        assert_rows_equal(
            spans_by_doc.agg(F.min("start"), F.max("end")).drop("doc"),
            [(0, 500), (2, 502)],
        )
    with pytest.raises(ValueError, match="400 bytes"):
        SuffixIndex(spark, 100, folder=tmp_path)
    with pytest.raises(ValueError, match="wildcards"):
        SuffixIndex(spark, folder=tmp_path / "a [b]")


def test_levels_are_sort_merge_joined_without_shuffle(spark, monkeypatch):
    plans, original_write = {}, Workspace.write

    def spy_write(workspace, df, label, **metrics):
        plans[label] = get_executed_plan(df)
        return original_write(workspace, df, label, **metrics)

    monkeypatch.setattr(Workspace, "write", spy_write)
    with SuffixIndex(spark, n_buckets=2) as index:
        for doc_id in (1, 2):
            index.add(make_documents_df(spark, [(doc_id, random_hex(500, 0))]))
    assert "SortMergeJoin" in plans["ties"] and "Exchange" not in plans["ties"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, []), n_batches=2).count() == 0


def test_rejects_repeat_length_below_minimum(spark):
    with pytest.raises(ValueError, match="at least 32"):
        SuffixIndex(spark, 31)


def test_repeated_passages_job_matches_reference(spark, data_dir):
    removals = expected_removals(
        read_stored_rows(data_dir, "documents", "doc_id", "text"), 400
    )
    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in removals
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert_rows_equal(jobs.repeated_passages(spark, data_dir), expected)
