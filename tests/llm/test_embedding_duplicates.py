"""Tests comparing proximity graph search with brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from dumpstage.llm import embedding_duplicates, jobs
from dumpstage.llm import proximity_graph as graphs
from dumpstage.llm.embedding_duplicates import GraphIndexConfig, group_similar_vectors
from tests.llm.corpus import make_documents_df, min_ids_by_component, read_stored_rows
from tests.support import assert_rows_equal

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def expected_groups(rows):
    ids, edges, candidate_groups = [row[0] for row in rows], [], {}
    for i, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
        ):
            candidate_groups.setdefault(
                (label, len(vector), any(vector) or -1 - i), []
            ).append(i)
    for members in (
        np.array(group) for group in candidate_groups.values() if len(group) > 1
    ):
        vectors = np.array([rows[i][1] for i in members], np.float32).astype(float)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        edges += members[np.argwhere(np.triu(vectors @ vectors.T >= 0.98, 1))].tolist()
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    return [
        (i, n, min_id, i == min_id)
        for i, n, min_id in zip(ids, degrees, min_ids_by_component(ids, edges))
    ]


def make_near_duplicate_embeddings(n_pairs, cluster_size, seed):
    """Generate pairs above and below the similarity threshold, plus one near-duplicate cluster."""
    rng = np.random.default_rng(seed)
    originals = rng.normal(size=(n_pairs, 32))
    perturbed = originals + rng.normal(size=originals.shape) * rng.uniform(
        0.05, 0.25, (n_pairs, 1)
    )
    return np.vstack(
        (
            originals,
            perturbed,
            originals[0] + 0.05 * rng.normal(size=(cluster_size, 32)),
        )
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(i, [np.cos(0.19 * i), np.sin(0.19 * i)], 1) for i in range(1, 9)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.2], 2)]
    rows += [(23, [1.0, 0.2, 0.0], 1), (30, [-3e38, 0.0], 1), (31, [-1e-44, 0.0], 1)]
    rows += [
        (32, [-1.0, 0.0], 1),
        (32, [-1.0, 0.0], 1),
        (None, [-1.0, 0.0], 1),
        (None, [5.0], 1),
    ]
    rows += [(40, [0.0, -1.0], 1), (41, [np.sin(0.201), -np.cos(0.201)], 1)]
    groups_df = group_similar_vectors(make_documents_df(spark, rows, SCHEMA))
    assert_rows_equal(groups_df.drop("audited_recall"), expected_groups(rows))


def test_empty_table_returns_no_groups(spark):
    assert group_similar_vectors(make_documents_df(spark, [], SCHEMA)).count() == 0


def test_recall_with_multilevel_cells_and_cluster_larger_than_shard(
    spark, without_broadcasts
):
    vectors = make_near_duplicate_embeddings(600, 500, 0).tolist()
    rows = [(i, vector, 0) for i, vector in enumerate(vectors + vectors[5:6] * 100)]
    index_config = GraphIndexConfig(shard_size=128, fan_out=16)
    actual = sorted(
        group_similar_vectors(
            make_documents_df(spark, rows, SCHEMA), index=index_config
        ).collect()
    )
    _, expected_degrees, expected_min_ids, _ = np.array(expected_groups(rows)).T
    _, degrees, min_ids, _, audited_recall = np.array(actual).T
    assert (degrees <= expected_degrees).all() and (min_ids >= expected_min_ids).all()
    assert (
        degrees[::20].sum() >= 0.99 * expected_degrees[::20].sum()
        and audited_recall[0] >= 0.99
    )
    assert (
        degrees[expected_degrees == 1].mean() >= 0.95
        and (min_ids == expected_min_ids).mean() >= 0.98
    )


def test_dense_cluster_is_counted_exactly_without_pairwise_shard_search(
    spark, monkeypatch
):
    visit_counts = []
    original_search = embedding_duplicates._search

    def search_spy(graph_df, *args):
        visit_counts.append(
            graph_df.selectExpr("inline(seats)").selectExpr("sum(n_met)").first()[0]
        )
        return original_search(graph_df, *args)

    monkeypatch.setattr(embedding_duplicates, "_search", search_spy)
    vectors = make_near_duplicate_embeddings(10, 2_000, 3)
    boundary_vectors = vectors[0] + 0.2 * np.random.default_rng(4).normal(size=(10, 32))
    vectors = [
        *vectors.tolist(),
        *boundary_vectors.tolist(),
        *vectors[[30, 30, 31]].tolist(),
    ]
    rows = [(i, vector, 0) for i, vector in enumerate(vectors)]
    groups_df = group_similar_vectors(
        make_documents_df(spark, rows, SCHEMA), index=GraphIndexConfig(shard_size=64)
    )
    assert_rows_equal(groups_df.drop("audited_recall"), expected_groups(rows))
    assert sum(visit_counts) <= 2 * len(rows)


def test_search_is_widened_when_audited_recall_is_too_low(spark):
    rows = [
        (i, vector, 0)
        for i, vector in enumerate(make_near_duplicate_embeddings(400, 0, 1).tolist())
    ]
    index_config = GraphIndexConfig(shard_size=32, overlap=1, min_recall=0.97)
    actual = group_similar_vectors(
        make_documents_df(spark, rows, SCHEMA), index=index_config
    ).collect()
    recall = sum(row.n_links for row in actual) / sum(
        row[1] for row in expected_groups(rows)
    )
    assert actual[0].audited_recall == pytest.approx(recall) and recall >= 0.97


def test_greedy_search_from_medoids_finds_nearest_neighbor_of_unseen_query():
    points = graphs.l2_normalize(make_near_duplicate_embeddings(500, 400, 2))
    indexed_points = np.delete(points, np.s_[500:1000], axis=0)
    queries = points[501:1000]
    entry_points = graphs.find_medoids(indexed_points)
    edges = graphs.build_graph(
        indexed_points, entry_points, degree=16, width=24, alpha=1.2
    )
    beam = graphs.greedy_search(
        indexed_points, edges, np.tile(entry_points, (499, 1)), queries, 24
    )
    assert (beam[:, 0] == np.arange(1, 500)).mean() >= 0.95


def test_near_duplicate_vectors_job_matches_reference(spark, data_dir):
    rows = read_stored_rows(data_dir, "embeddings", "vec_id", "embedding", "label")
    groups_df = jobs.near_duplicate_vectors(spark, data_dir)
    assert_rows_equal(groups_df.drop("audited_recall"), expected_groups(rows))
