"""Iterative graph algorithms for traversals of arbitrary depth.

Each iteration doubles the distance covered (pointer jumping), so a chain of a million edges takes
twenty iterations. Each iteration is checkpointed to the shared checkpoint folder and deletes the
previous checkpoint. Nodes may be of any orderable type, including structs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpstage.frames import aliased_columns
from dumpstage.operators.ordered import with_prefix_max
from dumpstage.operators.skew import balanced_join
from dumpstage.storage.folders import ScratchSpace


def _iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame, int], DataFrame],
    active_condition: Callable[[int], str],
    scratch: ScratchSpace | None = None,
) -> tuple[DataFrame, int]:
    """Apply ``step(state, hops)`` with hops 1, 2, 4... until the state converges.

    The state has converged when no row matches ``active_condition(2 * hops)``. Returns the final
    state and the number of hops it covers.
    """
    scratch = scratch or ScratchSpace(state.sparkSession)
    state, hops = scratch.keep(state, "pass"), 1
    while True:
        active_count_expr = f"count(if({active_condition(2 * hops)}, 1, NULL))"
        next_state, metrics = scratch.measure(
            step(state, hops), "pass", n_open=active_count_expr
        )
        scratch.release(state)
        state, hops = next_state, 2 * hops
        if not metrics["n_open"]:
            return state, hops


def find_descendants(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every descendant ``node`` of each ``root``, with its minimum ``depth``.

    Edges point from a ``node`` to a ``parent``, and roots have no parent. Each node tracks only the
    roots it has reached and its ancestors at exactly the current hop count, which keeps the state
    small for long chains.
    """
    root_flags = roots.selectExpr("root AS above", "true AS is_root")
    paths = edges.selectExpr("node", "parent AS above", "1L AS depth")
    paths = balanced_join(paths, root_flags, ["above"]).fillna({"is_root": False})

    def extend_paths(paths: DataFrame, hops: int) -> DataFrame:
        frontier = paths.filter("NOT is_root").selectExpr(
            "node AS start", "above AS node"
        )
        extended = balanced_join(frontier, paths, ["node"], "inner").selectExpr(
            "start AS node", "above", f"depth + {hops} AS depth", "is_root"
        )
        combined = paths.filter("is_root").unionByName(extended)
        return combined.groupBy("node", "above", "is_root").agg(
            F.min("depth").alias("depth")
        )

    paths, _ = _iterate_until_converged(
        paths, extend_paths, lambda hops: f"is_root AND depth = {hops}"
    )
    return paths.filter("is_root").selectExpr("above AS root", "node", "depth")


def find_cycles(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``node`` on a cycle, with the smallest node of that cycle as its ``cycle`` ID.

    Each node must have at most one ``parent``.
    """

    def jump_pointers(state: DataFrame, _hops: int) -> DataFrame:
        # A node that no pointer targets is not on a cycle. At convergence only cycle nodes remain.
        state = state.filter("is_reached")
        jump_lookup = state.selectExpr(
            "node AS jump", "jump AS far_jump", "cycle AS far_cycle"
        )
        jump_targets = state.selectExpr("jump AS node", "true AS is_hit").distinct()
        return (
            balanced_join(state, jump_lookup, ["jump"])
            .join(jump_targets, "node", "left")
            .selectExpr(
                "node",
                "far_jump AS jump",
                "least(cycle, far_cycle) AS cycle",
                "is_hit IS NOT NULL AND far_jump IS NOT NULL AS is_reached",
                "far_cycle < cycle AS found_less",
            )
        )

    state = edges.selectExpr(
        "node", "parent AS jump", "node AS cycle", "true AS is_reached"
    )
    state, _ = _iterate_until_converged(
        state, jump_pointers, lambda _hops: "NOT is_reached OR found_less", scratch
    )
    return state.select("node", "cycle")


def compute_suffix_sums(
    list_nodes: DataFrame, value_cols: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Sum ``value_cols`` over linked lists, following ``next`` from each ``step`` to the ``last``."""

    def jump_pointers(state: DataFrame, _hops: int) -> DataFrame:
        successors = state.selectExpr("step AS next", "struct(*) AS far")
        sum_exprs = (f"{name} + far.{name} AS {name}" for name in value_cols)
        extended = state.join(successors, "next").selectExpr(
            "step", "far.next", "far.last", *sum_exprs
        )
        return state.filter("next IS NULL").unionByName(extended)

    state = list_nodes.selectExpr("step", "next", "step AS last", *value_cols)
    return _iterate_until_converged(
        state, jump_pointers, lambda _hops: "next IS NOT NULL", scratch
    )[0]


def find_connected_components(
    edges: DataFrame, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Map each ``node`` of the (``a``, ``b``) edges to ``leader``, its component's smallest node.

    Leaders have no row of their own in the result.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which never increase the number of edges.
    """
    edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )

    def apply_star_steps(edges: DataFrame, _hops: int) -> DataFrame:
        min_neighbors = edges.groupBy(F.col("high").alias("low")).agg(
            F.min("low").alias("lowest")
        )
        large_star = balanced_join(
            edges.select("high", "low"), min_neighbors, ["low"]
        ).selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
        min_neighbors = large_star.groupBy("high").agg(F.min("low").alias("lowest"))
        small_star = balanced_join(large_star, min_neighbors, ["high"]).selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low <> lowest AS moved",
        )
        return small_star.groupBy("high", "low").agg(F.max("moved").alias("moved"))

    stars, _ = _iterate_until_converged(
        edges.distinct(), apply_star_steps, lambda _hops: "moved", scratch
    )
    return stars.selectExpr("high AS node", "low AS leader")


def roll_up_hierarchy(nodes: DataFrame) -> DataFrame:
    """Roll ``weight`` up a hierarchy given as one (``node``, ``parent``) row per node.

    Returns each non-leaf node with its ``n_children``, its number of descendants (``n_below``),
    their total weight (``weight_below``) and the distance to the farthest one (``n_levels``).
    The transitive closure is never built, so the work does not grow with the number of ancestors.
    """
    nodes = nodes.selectExpr("node", "nullif(parent, node) AS parent", "weight")
    child_totals = nodes.groupBy(F.col("parent").alias("node")).agg(
        *aliased_columns(n_children="count(1)", child_weight="sum(weight)")
    )
    internal_nodes = nodes.join(child_totals, "node")
    # Leaves contribute only through their parent's child totals. After covering a number of hops,
    # an internal node holds the totals of the internal nodes fewer than that many hops below it,
    # the ancestor that many hops away, and the smallest node on the path there with its distance.
    state = internal_nodes.selectExpr(
        "*",
        "parent AS jump",
        "named_struct('node', node, 'distance', 0L) AS least",
        "n_children AS size",
        "child_weight AS total",
        "0L AS height",
    )

    def propagate_totals(state: DataFrame, hops: int) -> DataFrame:
        descendant_totals = (
            state.filter("jump IS NOT NULL")
            .groupBy(F.col("jump").alias("node"))
            .agg(
                *aliased_columns(
                    far_size="sum(size)",
                    far_total="sum(total)",
                    far_height="max(height)",
                )
            )
        )
        jump_lookup = state.selectExpr(
            "node AS jump",
            "jump AS far_jump",
            f"named_struct('node', least.node, 'distance', least.distance + {hops}) AS far_least",
        )
        return (
            balanced_join(state, jump_lookup, ["jump"])
            .join(descendant_totals, "node", "left")
            .selectExpr(
                *internal_nodes.columns,
                "far_jump AS jump",
                "least(least, far_least) AS least",
                "size + coalesce(far_size, 0) AS size",
                "total + coalesce(far_total, 0) AS total",
                f"coalesce(far_height + {hops}, height) AS height",
                "far_least < least AS found_less",
            )
        )

    # Heights in a tree are contiguous. Once no node has height hops - 2, the nodes still at the
    # maximum height (hops - 1) are on cycles, which converge when their smallest node is stable.
    state, hops = _iterate_until_converged(
        state,
        propagate_totals,
        lambda hops: f"height = {hops - 2} OR height = {hops - 1} AND found_less",
    )
    tree_nodes = state.filter(f"height < {hops - 1}")
    cycle_nodes = state.filter(f"height = {hops - 1}")
    tree_totals = tree_nodes.selectExpr(
        "node", "n_children", "size", "total", "height + 1"
    )
    cycle_totals = _roll_up_cycles(cycle_nodes, tree_nodes).selectExpr(
        "node", "n_children", "size - 1", "total - weight", "height"
    )
    totals = tree_totals.union(cycle_totals)
    return totals.toDF("node", "n_children", "n_below", "weight_below", "n_levels")


def _roll_up_cycles(cycle_nodes: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """Compute each cycle node's totals over its whole cycle and all subtrees attached to it."""
    subtree_totals = tree_nodes.groupBy(F.col("parent").alias("node")).agg(
        *aliased_columns(
            tree_size="sum(size)",
            tree_total="sum(total)",
            tree_height="max(height) + 2",
        )
    )
    members = cycle_nodes.join(subtree_totals, "node", "left").selectExpr(
        "node",
        "weight",
        "n_children",
        "least.node AS cycle",
        "least.distance AS position",
        "n_children + coalesce(tree_size, 0) AS own_size",
        "child_weight + coalesce(tree_total, 0) AS own_total",
        "least.distance + coalesce(tree_height, int(n_children > 1)) AS farthest",
    )
    members = ScratchSpace(members.sparkSession).keep(members, "cycles")
    cycle_totals = members.groupBy("cycle").agg(
        *aliased_columns(
            n_members="count(1)",
            size="sum(own_size)",
            total="sum(own_total)",
            far="max(farthest)",
        )
    )
    # A position is the distance to the cycle's smallest node. Paths that enter the cycle at a
    # lower position have to wrap around it.
    members = with_prefix_max(members, ["cycle"], "position", "farthest")
    return balanced_join(members, cycle_totals, ["cycle"]).selectExpr(
        "*", "greatest(far, earlier_max + n_members) - position AS height"
    )
