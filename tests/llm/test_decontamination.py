"""Tests comparing phrase and proximity search with a brute-force scan of every position."""

import hashlib
import random
from collections import defaultdict

import pytest

from dumpstage.llm import jobs
from dumpstage.llm.decontamination import SearchConfig, build_index, search_index
from dumpstage.llm.workspace import Workspace
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    random_text,
    read_stored_rows,
    words,
    write_corpus,
)
from tests.support import assert_rows_equal

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def build_ngram_index(items, ngram_size):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = words(text, WORD_PATTERN)
        for i in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            ngram_index[tuple(tokens[i : i + ngram_size])].add(item_id)
    return dict(ngram_index)


def expected_overlap(docs, items):
    ngram_index = build_ngram_index(items, 10)
    for doc_id, text in docs:
        tokens = words(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for i in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tuple(tokens[i : i + length])):
                    matched_positions.update(range(i, i + length))
                    matched_ids |= item_ids - {None}
        ids_hash = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        yield doc_id, len(tokens), len(matched_positions), len(
            matched_ids
        ), ids_hash, bool(matched_positions)


def contains_subsequence(tokens, window):
    remaining = iter(tokens)
    return all(word in remaining for word in window)


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_matches_are_independent_of_segment_and_block_sizes(spark, slop):
    rng = random.Random(slop)
    docs = [
        (i, " ".join(rng.choices("aaabbcdef", k=rng.randrange(40)))) for i in range(80)
    ]
    items = [(i % 6, " ".join(rng.choices("abcdef", k=2 + i % 5))) for i in range(8)]
    expected = {
        (doc_id, str(item_id), position)
        for window, item_ids in build_ngram_index(items, 4).items()
        for doc_id, tokens in ((doc_id, text.split()) for doc_id, text in docs)
        for start in range(len(tokens))
        for end in range(start + 1, min(start + len(window) + slop, len(tokens)) + 1)
        if contains_subsequence(tokens[start:end], window)
        and not contains_subsequence(tokens[start + 1 : end], window)
        and not contains_subsequence(tokens[start : end - 1], window)
        for item_id in item_ids
        for position in range(start, end)
    }
    index_df = Workspace(spark).keep(
        build_index(make_documents_df(spark, docs), segment_bytes=300), "index"
    )
    benchmark_df = make_documents_df(spark, items, "item_id bigint, text string")
    matches_df = search_index(
        index_df, benchmark_df, SearchConfig(window=4, slop=slop, block_bytes=50)
    )
    assert matches_df.count() == len(docs)
    positions_df = matches_df.selectExpr("doc_id", "inline(matches)")
    positions_df = positions_df.selectExpr(
        "doc_id", "item_id", "explode(sequence(start, end - 1))"
    )
    assert_rows_equal(positions_df.distinct(), expected)


QUESTION = random_text(25, "question", 10**9)
DOCS = [
    *edge_case_documents(),
    (1, f"Before: {QUESTION.upper().replace(' ', ', ')}! After."),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[9:18])),
    (4, " ".join(QUESTION.split()[15:] * 2)),
]
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, QUESTION),
    (1, None),
    (2, "?!"),
    (3, "日本語 😀"),
]
BENCHMARK_ITEMS += [(None, "ONE"), (4, "a b " * 300), (5, "école")]


@pytest.mark.parametrize(
    ("docs", "items"),
    [
        (DOCS, BENCHMARK_ITEMS),
        (DOCS, []),
        ([], BENCHMARK_ITEMS),
        ([(1, None)], BENCHMARK_ITEMS),
    ],
)
def test_handles_edge_case_and_empty_tables(spark, tmp_path, docs, items):
    overlap_df = jobs.benchmark_overlap(
        spark, write_corpus(tmp_path, documents=docs, benchmark=items)
    )
    assert_rows_equal(overlap_df, expected_overlap(docs, items))


def test_benchmark_overlap_job_matches_reference(spark, data_dir):
    docs = read_stored_rows(data_dir, "documents", "doc_id", "text")
    expected = list(
        expected_overlap(
            docs, read_stored_rows(data_dir, "benchmark", "item_id", "text")
        )
    )
    assert any(row[-1] for row in expected)
    assert_rows_equal(jobs.benchmark_overlap(spark, data_dir), expected)
