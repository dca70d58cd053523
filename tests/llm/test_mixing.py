"""Tests that a data mixture meets its token targets and its blocks match the reported usage."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from dumpstage.llm import jobs
from dumpstage.llm.mixing import mix_sources, permute_index, assign_round_robin_weights
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    read_stored_rows,
    words,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"


def assert_meets_targets(usage_df, rows):
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(words(text))
    weights = dict(
        zip(sorted(source_sizes, key=lambda s: (s is None, s or "")), cycle((5, 2, 1)))
    )
    targets, budget = {}, 1.5 * source_sizes.total()
    while weights:
        allocations = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped = {
            s: 2.0 * source_sizes[s]
            for s in allocations
            if allocations[s] > 2 * source_sizes[s]
        }
        targets |= capped or allocations
        budget -= sum(capped.values())
        weights = {source: w for source, w in weights.items() if source not in targets}
    expected = [
        (i, len(words(text)), source_sizes[s], targets[s], s) for i, text, s in rows
    ]
    assert_rows_equal(usage_df.drop("taken"), expected)
    sampled_tokens = Counter()
    for row in usage_df.collect():
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[row.source] += row.taken
    assert all(
        abs(sampled_tokens[source] - targets[source]) <= 0.5 for source in source_sizes
    )


def test_source_mix_job_meets_targets(spark, data_dir):
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(jobs.source_mix(spark, data_dir), rows)


def test_handles_edge_case_rows_and_sources(spark):
    sources = cycle(["", None, "b", "B", "é"])
    rows = [(*row, source) for row, source in zip(edge_case_documents(), sources)]
    rows += [(1, None, "wordless"), (2, "two words", "b"), (2, "two words", "b")]
    mixture = jobs.training_mixture(make_documents_df(spark, rows, SCHEMA))
    assert_meets_targets(mixture.usage(), rows)
    n_packed_tokens = sum(len(words(row.text)) for row in mixture.blocks().collect())
    assert n_packed_tokens == sum(row.taken for row in mixture.usage().collect())


def test_empty_table_returns_empty_mixture(spark):
    mixture = jobs.training_mixture(make_documents_df(spark, [], SCHEMA))
    assert mixture.usage().count() == mixture.blocks().count() == 0


def test_blocks_are_full_deterministic_and_built_without_python_udfs(
    spark, without_broadcasts
):
    rows = [
        (i, "\n".join(f"{i}.{n}" for n in range(i % 45)), "aabcd"[i % 5])
        for i in range(300)
    ]
    docs_df = make_documents_df(spark, rows, SCHEMA)
    weights_df = spark.createDataFrame(
        [("a", 1), ("b", 9), ("c", 1)], "source string, weight int"
    )
    settings = {
        "volume": 1.0,
        "max_epochs": 3,
        "block_tokens": 16,
        "blocks_per_shard": 40,
    }
    mixture = mix_sources(docs_df, weights_df, **settings)
    blocks = mixture.blocks().collect()
    assert "Python" not in get_executed_plan(mixture.blocks()) + get_executed_plan(
        mixture.usage()
    )

    token_doc_ids = [
        [int(word.split(".")[0]) for word in block.text.split(" ")] for block in blocks
    ]
    assert [(len(ids), [*dict.fromkeys(ids)]) for ids in token_doc_ids] == [
        b[5:7] for b in blocks
    ]
    assert sum(block.n_tokens < 16 for block in blocks) <= 5
    sampled_tokens = Counter(doc_id for ids in token_doc_ids for doc_id in ids)
    assert_rows_equal(
        mixture.usage().select("doc_id", "taken"),
        [(i, sampled_tokens[i]) for i in range(300)],
    )
    assert {block.source for block in blocks} == set("abc")
    assert all(sampled_tokens[i] == 3 * (i % 45) for i in range(2, 300, 5))
    shard_sizes = Counter(block.shard for block in blocks)
    assert len(shard_sizes) > 5 and max(shard_sizes.values()) < 70
    assert sorted(b[:2] for b in blocks) == [
        (s, p) for s in sorted(shard_sizes) for p in range(shard_sizes[s])
    ]
    repartitioned_mixture = mix_sources(docs_df.repartition(7), weights_df, **settings)
    assert collect_sorted_rows(repartitioned_mixture.slots) == collect_sorted_rows(
        mixture.slots
    )
    assert collect_sorted_rows(repartitioned_mixture.packed) == collect_sorted_rows(
        mixture.packed
    )


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permutations_are_bijective_and_differ_by_key(spark, size):
    permuted_cols = [
        permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2)
    ]
    first, second = zip(*spark.range(size).select(*permuted_cols).collect())
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 10 or sum(a == b for a, b in zip(first, second)) < 10


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = spark.createDataFrame(
        zip([None, "é", "b", "B", "b", "😀", "￿"]), "source string"
    )
    expected = zip(["B", "b", "é", "￿", "😀", None], cycle((5.0, 2.0, 1.0, 7.0)))
    assert_rows_equal(assign_round_robin_weights(docs_df, (5, 2, 1, 7)), expected)
