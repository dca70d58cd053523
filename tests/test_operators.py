"""Compare the skew-handling operators with brute-force results on random data."""

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from dumpstage.frames import create_metadata_df
from dumpstage.operators import feeds, graphs, ordered, skew
from dumpstage.operators.baskets import find_frequent_pairs
from dumpstage.operators.chains import find_missing_ancestors
from dumpstage.storage.folders import ScratchSpace
from tests.brute_force import group_by
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small shuffles use as many tasks as large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_regular_join(spark, rng, without_broadcasts, how):
    keys = [1] * 8 + [2, 3, 4, None]
    fact_df = create_metadata_df(
        spark, [(rng.choice(keys), n % 90) for n in range(99)], "k int, n int"
    )
    dim_df = create_metadata_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, d string"
    )
    expected = collect_sorted_rows(fact_df.join(dim_df, "k", how))
    assert_rows_equal(skew.balanced_join(fact_df, dim_df, ["k"], how), expected)


def test_balanced_join_spreads_hot_key_across_partitions(
    spark, without_broadcasts, uncoalesced
):
    fact_df = spark.range(3_000).selectExpr("id", "if(id < 2000, 0, id) AS k")
    joined_df = skew.balanced_join(
        fact_df, spark.range(3_000).selectExpr("id AS k", "-id AS d"), ["k"]
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_sorted_rows(
            joined_df, "spark_partition_id()", "d"
        )
    )
    assert max(partition_sizes.values()) < 600


@pytest.mark.parametrize("rows_per_salt", [1, 100, 10_000])
def test_as_of_totals_are_independent_of_hot_key_threshold(
    spark, rng, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", rows_per_salt)
    keys = [*"aaaaaaaabcd", "", None]
    timestamps = [datetime(2024, 2, 27) + timedelta(hours=7 * n) for n in range(20)] + [
        None
    ]
    events = [
        (rng.choice([*keys, "e"]), rng.choice(timestamps), 1, n % 2) for n in range(150)
    ]
    states = [
        (
            rng.choice([*keys, "s"]),
            rng.choice(timestamps),
            n % 9,
            rng.choice(["x", "y", "", None]),
        )
        for n in range(40)
    ]
    events = create_metadata_df(
        spark, events * 2, "k string, moment timestamp_ntz, n int, odd int"
    )
    schema = "k string, moment timestamp_ntz, tie_break int, state string"
    states = create_metadata_df(spark, states * 2 + [("b", None, 0, "undated")], schema)

    def compute_totals(**options):
        as_of_df = ordered.aggregate_as_of(
            events, states, ["k"], ["n", "odd"], **options
        )
        return as_of_df.groupBy("k", "day", "state").sum("n", "odd")

    assert_rows_equal(
        compute_totals(counted_in=events), collect_sorted_rows(compute_totals())
    )


@pytest.mark.parametrize("n_events, n_states", [(30_000, 1), (100, 30_000)])
def test_key_with_many_events_or_states_is_partitioned_by_day(
    spark, monkeypatch, n_events, n_states
):
    def build_skewed_df(n_hot, *columns):
        timestamp_expr = "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 MINUTE AS moment"
        return spark.range(-n_hot, 5_000).selectExpr(
            "greatest(id, -1) AS k", timestamp_expr, *columns
        )

    unsplit_keys = set()
    original_as_of_by_key = ordered._as_of_by_key

    def spy_as_of_by_key(timeline, *args):
        unsplit_keys.update(key for (key,) in collect_sorted_rows(timeline, "k"))
        return original_as_of_by_key(timeline, *args)

    monkeypatch.setattr(ordered, "_as_of_by_key", spy_as_of_by_key)
    events = build_skewed_df(n_events, "1 AS n")
    states = build_skewed_df(n_states, "id AS tie_break", "'x' AS state")
    as_of_df = ordered.aggregate_as_of(events, states, ["k"], ["n"], counted_in=events)
    assert -1 not in unsplit_keys and len(unsplit_keys) > 4_000
    assert_rows_equal(as_of_df.selectExpr("sum(n)"), [(n_events + 5_000,)])


def test_validity_periods_are_contiguous_across_buckets(spark, rng, monkeypatch):
    monkeypatch.setattr(feeds, "CHANGES_PER_STRETCH", 7)
    values = [1, 1, 1, 1, None]
    rows = [
        (rng.choice("aaab"), n, 1_000 - n, rng.choice(values)) for n in range(-40, 200)
    ]
    feed_df = create_metadata_df(
        spark, rows * 2, "k string, change_id long, changed_at int, v int"
    )
    expected = []
    for key, group in group_by(rows, lambda row: row[0]).items():
        starts = [next(run) for _, run in groupby(group, lambda row: row[3])]
        ends = [row[2] for row in starts[1:]] + [None]
        expected += [
            (key, n + 1, row[3], row[2], ends[n]) for n, row in enumerate(starts)
        ]
    assert_rows_equal(feeds.build_validity_periods(feed_df, ["k"], ["v"]), expected)


def test_medians_are_exact(spark, rng):
    values = [0.0, 0.001, 1.0, 1.0, 1.01, 1.02, 50.0, 1e9]
    rows = [(key, rng.choice(values)) for key in range(60) for _ in range(key // 4 + 1)]
    groups = group_by(rows, lambda row: row[0])
    expected = [
        (key, statistics.median(v for _, v in group)) for key, group in groups.items()
    ]
    df = create_metadata_df(spark, rows, "k int, v double")
    assert_rows_equal(ordered.compute_exact_medians(df, ["k"], "v"), expected)


def test_row_numbers_are_consecutive_across_partitions(spark, rng, uncoalesced):
    rows = [(rng.choice("aaaabc"), n) for n in range(300, 0, -1)]
    df = create_metadata_df(spark, rows, "k string, v int")
    groups = group_by(rows, lambda row: row[0]).values()
    expected = [
        (*row, row_number)
        for group in groups
        for row_number, row in enumerate(group, 1)
    ]
    assert_rows_equal(
        ordered.with_row_number(df, ["k"], [F.desc("v")], ScratchSpace(spark)), expected
    )


def test_prefix_max_carries_across_buckets(spark, rng):
    values = [rng.randrange(n + 5) for n in range(50)]
    df = create_metadata_df(
        spark, [(0, *row) for row in enumerate(values)], "k int, p int, v int"
    )
    expected = [(0, p, v, max(values[:p], default=None)) for p, v in enumerate(values)]
    assert_rows_equal(ordered.with_prefix_max(df, ["k"], "p", "v", stretch=4), expected)


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pair_counts_are_exact_for_large_baskets(spark, rng, min_baskets):
    baskets = [
        rng.sample(range(30), size) for size in (30, 30, 25, 12, 9, 9, *[3, 2, 1] * 9)
    ]
    rows = [
        ("s", basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    items_df = create_metadata_df(spark, rows, "scope string, basket int, item int")
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [("s", *pair, n) for pair, n in counts.items() if n >= min_baskets]
    assert_rows_equal(
        find_frequent_pairs(items_df, min_baskets, tile_items=4), expected
    )


def generate_cyclic_hierarchy(rng):
    """Return a child-to-parent map with shuffled node IDs.

    It contains a 70-node chain, cycles of length 2 and 19, and randomly attached subtrees.
    """
    parents = {n: n - 1 for n in range(91)} | {0: None, 70: 71, 72: 90}
    parents |= {n: rng.randrange(60, n) for n in range(91, 170)}
    shuffled_ids = dict(enumerate(rng.sample(range(170), 170)))
    return {
        shuffled_ids[node]: shuffled_ids.get(parent) for node, parent in parents.items()
    }


def iter_root_depths(parents):
    for node in parents:
        path = [node]
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
            yield node, path[-1], len(path) - 1


def test_hierarchy_rollup_handles_chains_trees_and_cycles(spark, rng):
    parents = generate_cyclic_hierarchy(rng)
    rows = [(node, parent, node * node) for node, parent in parents.items()]
    expected = []
    for node, paths in group_by(
        iter_root_depths(parents), lambda path: path[1]
    ).items():
        descendants, _, depths = zip(*paths)
        expected.append(
            (
                node,
                depths.count(1),
                len(descendants),
                sum(n * n for n in descendants),
                max(depths),
            )
        )
    nodes_df = create_metadata_df(spark, rows, "node int, parent int, weight int")
    assert_rows_equal(graphs.roll_up_hierarchy(nodes_df), expected)


def compute_prerequisite_gaps(spark, parents, progress, scratch):
    edges_df = create_metadata_df(spark, parents.items(), "node int, parent int")
    schema = "owner int, node int, is_open boolean, is_done boolean"
    gaps_df = find_missing_ancestors(
        edges_df, create_metadata_df(spark, progress, schema), scratch
    )
    return gaps_df.select("owner", "node", "n_required", "n_missing", "farthest")


def test_finds_missing_ancestors_in_chains_trees_and_cycles(spark, rng):
    parents = generate_cyclic_hierarchy(rng) | {200: 200, 201: 200, 202: None, 203: 202}
    paths_by_node = group_by(iter_root_depths(parents), lambda path: path[0])
    progress, expected = [], []
    for owner, completion_rate in enumerate([0, 0.5, 0.8, 0.9, 0.97, 0.97, 1]):
        completed = {node for node in parents if rng.random() < completion_rate}
        progress += [
            (owner, node, node % 7 != owner, node in completed) for node in parents
        ]
        for node, paths in paths_by_node.items():
            if node % 7 != owner and (
                missing := [path[1] for path in paths if path[1] not in completed]
            ):
                expected.append((owner, node, len(paths), len(missing), missing[-1]))
    unknown_node_progress = [(0, 999, True, True)]
    assert_rows_equal(
        compute_prerequisite_gaps(
            spark,
            parents | {202: 999},
            progress + unknown_node_progress,
            ScratchSpace(spark),
        ),
        expected,
    )


def test_long_chain_does_not_materialize_transitive_closure(spark):
    n, row_counts = 20_000, []

    class CountingScratchSpace(ScratchSpace):
        def write(self, rows, label, **metrics):
            name, observed_metrics = super().write(
                rows, label, **metrics, n_stored="count(1)"
            )
            row_counts.append(observed_metrics["n_stored"])
            return name, observed_metrics

    progress = [(0, node, True, node < 5) for node in range(n)]
    gaps_df = compute_prerequisite_gaps(
        spark,
        {node: node - 1 for node in range(n)},
        progress,
        CountingScratchSpace(spark),
    )
    assert_rows_equal(gaps_df, [(0, node, node, node - 5, 5) for node in range(6, n)])
    assert max(row_counts) <= 2 * n and sum(row_counts) <= 4 * n * n.bit_length()


def test_finds_connected_components_in_long_chain_and_star(spark, rng):
    chain = rng.sample(range(500), 500)
    edges = [*zip(chain, chain[1:]), *((900, n) for n in range(800, 901)), (999, 999)]
    expected = [(n, 0) for n in range(1, 500)] + [(n, 800) for n in range(801, 901)]
    assert_rows_equal(
        graphs.find_connected_components(
            create_metadata_df(spark, edges, "a int, b int")
        ),
        expected,
    )
