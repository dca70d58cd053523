"""Ancestor queries on dependency chains, without materializing the transitive closure.

Every node has at most one parent, so the edges form trees, some of them rooted in a cycle. Each
cycle is broken and unrolled by placing a copy of it above itself, which leaves a forest. An Euler
tour gives every node an entry and an exit position, and a node's ancestors are the nodes entered
before it and not yet exited. Counting ancestors then reduces to a prefix sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpstage.frames import aliased_columns
from dumpstage.operators.graphs import find_cycles, compute_suffix_sums
from dumpstage.operators.ordered import with_prefix_max, with_prefix_sums
from dumpstage.operators.skew import balanced_join
from dumpstage.storage.folders import ScratchSpace

_POSITIONS_PER_BUCKET = 1 << 16


def _unroll_cycles(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return all nodes plus copies of cycle nodes, with an ID (``number``) and parent ID (``above``)."""
    nodes = edges.join(find_cycles(edges, scratch), "node", "left").selectExpr(
        "*", "explode(if(cycle IS NULL, array(0), array(0, 1))) AS lap"
    )
    nodes = scratch.keep(
        nodes.withColumn("number", F.monotonically_increasing_id()), "seats"
    )
    parent_ids = nodes.selectExpr(
        "node AS parent", "lap AS next_lap", "number AS above"
    )
    outgoing_edges = nodes.selectExpr("*", "lap + int(node <=> cycle) AS next_lap")
    return scratch.keep(
        balanced_join(outgoing_edges, parent_ids, ["parent", "next_lap"]), "unrolled"
    )


def build_euler_tour(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute ``tree``, ``entry``, ``exit`` and ``depth`` for every ``node`` in materialized edges.

    Copies of cycle nodes have ``lap`` 1. A node's topmost ``n_repeated`` ancestors duplicate the node
    itself or nearer ancestors, so the remaining ancestors are exactly the nodes reachable from it.
    """
    nodes = _unroll_cycles(edges, scratch)
    children = nodes.filter("above IS NOT NULL")
    siblings = with_prefix_max(
        children.select("above", "number"), ["above"], "number", "number"
    )
    first_child = children.groupBy(F.col("above").alias("number")).agg(
        *aliased_columns(child="max(number)")
    )
    # Step 2n enters node n, and step 2n + 1 exits it.
    steps = (
        nodes.join(siblings.drop("above"), "number", "left")
        .join(first_child, "number", "left")
        .selectExpr("*", "bigint(lap = 0 AND cycle IS NOT NULL) AS has_copy")
        .selectExpr(
            """stack(2,
                2 * number, coalesce(2 * child, 2 * number + 1), -1L, -has_copy,
                2 * number + 1, coalesce(2 * earlier_max, 2 * above + 1), 1L, has_copy
            ) AS (step, next, levels, looped)""",
            "1L AS steps",
        )
    )
    ranked_steps = compute_suffix_sums(steps, ["steps", "levels", "looped"], scratch)
    # Suffix sums count steps from the end, giving the reverse tour, which is equally valid.
    positions = ranked_steps.groupBy(
        *aliased_columns(number="step DIV 2"), F.col("last").alias("tree")
    ).agg(
        *aliased_columns(
            entry="min(steps) - 1",
            exit="max(steps) - 1",
            depth="min(levels)",
            n_repeated="max(looped)",
        )
    )
    return scratch.keep(
        nodes.select("number", "node", "lap").join(positions, "number"), "walk"
    )


def _with_completed_ancestor_count(
    events: DataFrame, key: list[str], output_col: str
) -> DataFrame:
    bucket = F.expr(f"place DIV {_POSITIONS_PER_BUCKET}")
    return with_prefix_sums(
        events, key, bucket, ["place", F.abs("change")], **{output_col: "change"}
    )


def find_missing_ancestors(
    edges: DataFrame, progress: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Summarize the ancestors of each open ``node`` that its ``owner`` has not completed.

    ``edges`` has one row per ``node``, with its ``parent``; an unknown parent ends the chain.
    ``progress`` has one row per ``owner`` and ``node``, with ``is_open`` and ``is_done``. Open nodes
    with missing ancestors are returned with ``n_required``, ``n_missing`` and the ``farthest`` missing
    node. A node is never its own ancestor. Every step produces at most a few rows per input row.
    """
    tour = build_euler_tour(scratch.keep(edges, "links"), scratch)
    tour_progress = balanced_join(progress, tour.filter("exit > 1"), ["node"], "inner")
    tour_progress = tour_progress.selectExpr(
        "*", "is_open AND lap = 0 AND depth > n_repeated AS asks"
    )
    # A completed node adds 1 from its entry to its exit. An open node reads the count at its own entry
    # and subtracts the count just below its repeated ancestors, whose entries equal their depths.
    events = tour_progress.selectExpr(
        "owner",
        "node",
        "tree",
        """stack(4,
            is_done, entry, depth, 1, 0,
            is_done, exit, depth + 1, -1, 0,
            asks, entry, depth, 0, 1,
            asks AND n_repeated > 0, n_repeated, n_repeated, 0, -1
        ) AS (applies, place, n_above, change, sign)""",
    )
    events = scratch.keep(events.filter("applies"), "marks")
    events = _with_completed_ancestor_count(events, ["owner", "tree"], "n_done")
    events = scratch.keep(
        events.selectExpr("*", "n_above - n_done AS n_lacking"), "counted marks"
    )
    # Completed ancestors with the same missing count as the farthest required ancestor form a
    # contiguous run from it downwards.
    top_counts = events.filter("sign <> 0").groupBy("owner", "node")
    top_counts = top_counts.agg(
        *aliased_columns(lacking_at_top="sum(if(sign < 0, n_lacking, 0))")
    )
    runs = events.join(top_counts, ["owner", "node"], "left").selectExpr(
        "*", "if(sign = 0, n_lacking, lacking_at_top) AS run"
    )
    gaps = scratch.keep(
        _with_completed_ancestor_count(
            scratch.keep(runs, "runs"), ["owner", "tree", "run"], "n_in_row"
        )
        .filter("sign <> 0")
        .groupBy("owner", "node", "tree")
        .agg(
            *aliased_columns(
                n_required="sum(sign * n_above)",
                n_missing="sum(sign * n_lacking)",
                entry="max(place)",
                depth="sum(if(sign < 0, n_above, 0) + sign * n_in_row)",
            )
        )
        .filter("n_missing > 0"),
        "gaps",
    )
    # A node's ancestor at a given depth is the last node at that depth entered before it.
    lookup_key = ["tree", "depth", "entry"]
    visits = tour.selectExpr(*lookup_key, "struct(entry, node) AS visit")
    visits = visits.unionByName(
        gaps.select(*lookup_key).distinct(), allowMissingColumns=True
    )
    ancestors = with_prefix_max(visits, lookup_key[:2], "entry", "visit").filter(
        "visit IS NULL"
    )
    ancestors = ancestors.selectExpr(*lookup_key, "earlier_max.node AS farthest")
    return balanced_join(gaps, ancestors, lookup_key).drop(*lookup_key)
