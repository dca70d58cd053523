"""Tests comparing near-duplicate grouping with brute-force pairwise Jaccard similarity."""

from itertools import combinations

import numpy as np
import pytest

from dumpstage.llm import jobs
from dumpstage.llm.minhash import MinHashConfig, hash_shingles, compute_signatures
from dumpstage.llm.near_duplicates import group_near_duplicates
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    min_ids_by_component,
    edge_case_documents,
    random_text,
    read_stored_rows,
    words,
)
from tests.support import assert_rows_equal


def expected_groups(rows, shingle_size):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = []
    for tokens in (words(text) for _, text in rows):
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets.append({tuple(tokens[i : i + shingle_size]) for i in starts})

    def is_near_duplicate(a, b):
        if not a or 100 * min(len(a), len(b)) < 80 * max(len(a), len(b)):
            return False
        return 100 * (n_shared := len(a & b)) >= 80 * (len(a) + len(b) - n_shared)

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    return list(zip(ids, map(len, shingle_sets), min_ids_by_component(ids, edges)))


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_handles_edge_case_rows_transitive_matches_and_threshold_pairs(spark):
    rows = edge_case_documents()
    rows += [
        (100 + i, make_numbered_words("chain", 8 * i, 8 * i + 100)) for i in range(30)
    ]
    for i in range(40):
        # The second text shares 80 or 79 of the first's 100 shingles: at or just below the threshold.
        rows += [
            (200 + i, make_numbered_words(f"p{i}.", 0, 104)),
            (300 + i, make_numbered_words(f"p{i}.", 0, 84 - i % 2)),
        ]
    groups_df = group_near_duplicates(make_documents_df(spark, rows))
    assert_rows_equal(groups_df.drop("kept", "doc"), expected_groups(rows, 5))
    assert groups_df.filter("kept <> (doc_id <=> component_id)").count() == 0


def test_large_sparse_cluster_preserves_edges_across_blocks(spark, without_broadcasts):
    base_text = random_text(160, "story", 10**6)
    texts = [apply_random_edits(base_text, 1 + i % 6, i) for i in range(150)]
    texts += [apply_random_edits(text, 2, text) for text in texts[::3]] + [
        texts[5]
    ] * 50
    rows = list(enumerate(reversed(texts)))
    expected = expected_groups(rows, 5)
    assert 20 < len({component for *_, component in expected}) < 150
    groups_df = group_near_duplicates(
        make_documents_df(spark, rows), block_shingles=16 * 1024
    )
    assert_rows_equal(groups_df.drop("kept", "doc"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_tables_without_words(spark, rows):
    groups_df = group_near_duplicates(make_documents_df(spark, rows)).drop("doc")
    assert_rows_equal(groups_df, [(doc_id, 0, doc_id, True) for doc_id, _ in rows])


def test_minhash_collisions_have_binomial_mean_and_variance():
    texts = [
        make_numbered_words(f"{i}.", 0, n).encode()
        for i in range(2_000)
        for n in (54, 44)
    ]
    signatures = compute_signatures(*hash_shingles(texts, 5), 128)
    match_counts = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(128 * 0.8, abs=0.5)
    assert match_counts.std() == pytest.approx(np.sqrt(128 * 0.8 * 0.2), rel=0.1)
    assert match_counts.min() >= MinHashConfig().min_matches() > 64


def test_near_duplicate_texts_job_matches_reference(spark, data_dir):
    expected = expected_groups(
        read_stored_rows(data_dir, "documents", "doc_id", "text"), 4
    )
    assert_rows_equal(
        jobs.near_duplicate_texts(spark, data_dir),
        [(*r, r[0] == r[2]) for r in expected],
    )
