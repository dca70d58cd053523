"""Group near-duplicate vectors using proximity graphs built over overlapping shards.

1. Deduplicate identical vectors into a single weighted node.
2. Partition each label's nodes into cells with hierarchical k-means. Nodes near a boundary are also
   assigned to the adjacent cell. Cells that remain oversized, such as dense clusters of near
   duplicates, are hash-partitioned into shards that are searched pairwise. Nodes within half the
   threshold angle of such a cell's centroid form a clique by the triangle inequality, so their
   shards only need to be compared with the shards of the remaining nodes.
3. Build a robust-pruned graph per shard, then merge each node's adjacency lists.
4. Run an expanding range search for every node, starting from the medoids, and verify the hits.
   Tasks emit counts and spanning edges, never the full set of pairs.
5. Estimate recall by comparing a sample of nodes with all nodes. If recall is too low, retry with
   more overlap and a wider beam.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpstage.frames import aliased_columns
from dumpstage.llm import proximity_graph as graphs
from dumpstage.llm.arrays import Batches, rebatch_by_rows, to_matrix
from dumpstage.llm.workspace import Workspace, digest
from dumpstage.operators.graphs import find_connected_components
from dumpstage.operators.skew import balanced_join

_SAMPLES_PER_CENTROID = 32
_BATCH_ROWS = 2048
_MAX_ATTEMPTS = 3
# Well above the rounding error of a cosine, so no pair in a clique falls below the threshold.
_EPSILON = 1e-9

# A node's cell assignment. `draw` is a hash of the vector, which makes all sampling deterministic.
_MEMBER_COLUMNS = ["node", "draw", "cell", "vector"]


@dataclass(frozen=True)
class GraphIndexConfig:
    """Index parameters and the recall check that the search must pass.

    A shard holds up to roughly ``shard_size`` nodes. Each level splits a cell into at most
    ``fan_out`` cells, using centroids fitted on 32 sampled nodes each. A node is assigned to up to
    ``overlap`` of those cells. ``degree``, ``beam`` and ``alpha`` configure the proximity graph.
    The search must reach ``min_recall`` on the true edges of ``audit_size`` sampled nodes.
    """

    shard_size: int = 1024
    fan_out: int = 256
    overlap: int = 2
    degree: int = 16
    beam: int = 24
    alpha: float = 1.2
    audit_size: int = 1024
    min_recall: float = 0.9


def _split_cells(
    members: DataFrame, sizes: DataFrame, min_cosine: float, index: GraphIndexConfig
) -> DataFrame:
    """Split each cell listed in ``sizes`` into smaller, overlapping cells."""
    radius = np.sqrt(2 - 2 * min_cosine)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        points = graphs.l2_normalize(to_matrix(sample.sort_by("draw")["vector"]))
        centroids = graphs.refine_centroids(
            points, points[: sample["n_centres"][0].as_py()], passes=4
        )
        # Centroids within the similarity threshold would split a dense cluster, so keep only the first.
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= min_cosine, -1).any(axis=1)
        ]
        return sample.select(["cell", "n_lots"])[:1].append_column(
            "centres", [[centroids.tobytes()]]
        )

    def assign_to_centroids(batch: pa.Table, models: pa.Table) -> pa.Table:
        batch = batch.select(_MEMBER_COLUMNS)
        if not len(batch) or not len(models):
            return batch
        points = graphs.l2_normalize(to_matrix(batch["vector"]))
        centroids = np.frombuffer(models["centres"][0].as_py(), np.float32)
        centroids = centroids.reshape(-1, points.shape[1])
        similarity = points @ centroids.T
        nearest = np.argsort(-similarity, kind="stable")[:, : index.overlap]
        margin = similarity.max(axis=1, keepdims=True) - np.take_along_axis(
            similarity, nearest, axis=1
        )
        centroid_dist = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))[
            nearest[:, :1], nearest
        ]
        # A node farther than `radius` from a cell boundary cannot have an edge across it.
        row, rank = np.nonzero(margin <= radius * centroid_dist)
        cell_names = pa.array(
            [f"{i}/{batch['cell'][0].as_py()}" for i in range(len(centroids))]
        )
        cells = cell_names.take(nearest[row, rank])
        return batch.take(row).set_column(
            batch.column_names.index("cell"), "cell", cells
        )

    # Cell sizes are uneven, so target two thirds of the shard size to leave headroom.
    n_cells = f"ceil(count * {3 * index.overlap} / {2 * index.shard_size})"
    plans = sizes.selectExpr(
        "cell",
        "count",
        f"least({n_cells}, {index.fan_out}) AS n_centres",
        f"ceil(count / {_BATCH_ROWS}) AS n_lots",
    )
    with_plans = balanced_join(
        members, plans, ["cell"], counted_in=sizes, weight="count"
    )
    sample = with_plans.where(
        f"pmod(xxhash64(draw, cell), count) < n_centres * {_SAMPLES_PER_CENTROID}"
    )
    models = sample.groupBy("cell").applyInArrow(
        fit_centroids, "cell string, n_lots bigint, centres binary"
    )
    models = models.selectExpr(
        "cell", "explode(sequence(0, n_lots - 1)) AS lot", "centres"
    )
    salted = with_plans.where("count IS NOT NULL").selectExpr(
        "*", "pmod(draw, n_lots) AS lot"
    )
    cogrouped = salted.groupBy("cell", "lot").cogroup(models.groupBy("cell", "lot"))
    unsplit = with_plans.where("count IS NULL").select(*_MEMBER_COLUMNS)
    return cogrouped.applyInArrow(assign_to_centroids, members.schema).unionByName(
        unsplit
    )


def _assign_cells(
    nodes: DataFrame, min_cosine: float, index: GraphIndexConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return one row per node and ``cell``, and the ``count`` of each cell that remains oversized."""
    members = nodes.select(*_MEMBER_COLUMNS)
    capacity = index.shard_size
    max_label_size = None
    while True:
        large_cells = (
            members.groupBy("cell").count().where(F.col("count") > index.shard_size)
        )
        large_cells, metrics = workspace.measure(
            large_cells, "large cells", most="coalesce(max(count), 0)"
        )
        max_label_size = max_label_size or metrics["most"]
        if not metrics["most"] or capacity >= max_label_size:
            return members, large_cells
        members = workspace.keep(
            _split_cells(members, large_cells, min_cosine, index), "cells"
        )
        capacity *= max(2, index.fan_out // (2 * index.overlap))


def _find_cliques(
    members: DataFrame,
    large_cells: DataFrame,
    nodes: DataFrame,
    min_cosine: float,
    workspace: Workspace,
) -> DataFrame:
    """Return the edges among nodes near an oversized cell's centroid, in the ``_search`` schema.

    A node belongs to at most one clique, and ``joins`` holds that clique's minimum node id.
    """

    def compute_median(sample: pa.Table) -> pa.Table:
        centroid = np.median(
            graphs.l2_normalize(to_matrix(sample["vector"])), axis=0
        ).tolist()
        return sample.select(["cell"])[:1].append_column("centre", [[centroid]])

    join_members = partial(
        balanced_join, members, keys=["cell"], counted_in=large_cells, weight="count"
    )
    sample = join_members(large_cells).where(
        f"pmod(xxhash64(draw, cell), count) < {_SAMPLES_PER_CENTROID}"
    )
    centroids = sample.groupBy("cell").applyInArrow(
        compute_median, "cell string, centre array<double>"
    )
    dot = "aggregate(zip_with({}, {}, (x, y) -> x * y), 0D, (total, term) -> total + term)".format
    norm_product = f"sqrt({dot('vector', 'vector')}) * sqrt({dot('centre', 'centre')})"
    cosine = F.expr(f"nanvl(try_divide({dot('vector', 'centre')}, {norm_product}), 0)")
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _EPSILON
    clique_nodes = workspace.keep(
        join_members(workspace.keep(centroids, "centres"), how="inner")
        .where(cosine >= half_angle_cosine)
        .groupBy("node")
        .agg(*aliased_columns(cell="min(cell)"))
        .join(nodes.select("node", "copies"), "node"),
        "close nodes",
    )
    sizes = clique_nodes.groupBy("cell").agg(
        *aliased_columns(joins="min(node)", n="count(1)", total="sum(copies)")
    )
    cliques = balanced_join(
        clique_nodes, workspace.keep(sizes, "clique sizes"), ["cell"]
    )
    edges = cliques.selectExpr(
        "node", "joins", "n - 1 AS n_nodes", "total - copies AS n_rows"
    )
    return workspace.keep(edges, "cliques")


def _assign_shards(
    members: DataFrame,
    large_cells: DataFrame,
    cliques: DataFrame,
    index: GraphIndexConfig,
    workspace: Workspace,
) -> DataFrame:
    """Assign each member a ``shard`` in its cell, to be compared with the first ``n_met`` shards.

    The largest clique in an oversized cell fills the last shards, which are not compared with
    each other.
    """
    members = members.join(cliques.select("node", "joins"), "node", "left")
    plans = (
        members.groupBy("cell", "joins")
        .agg(*aliased_columns(n="count(joins)"))
        .groupBy("cell")
        .agg(*aliased_columns(main="max(struct(n, joins))"))
        .join(large_cells, "cell")
        .selectExpr(
            "cell",
            "main.joins AS main_clique",
            f"ceil(main.n / {index.shard_size}) AS n_tight",
            f"ceil((count - main.n) / {index.shard_size}) AS n_loose",
        )
    )
    plans = workspace.keep(plans, "shard plans")
    shard_hash = "xxhash64(cell, draw)"
    return balanced_join(
        members, plans, ["cell"], counted_in=large_cells, weight="count"
    ).selectExpr(
        *_MEMBER_COLUMNS,
        "if(joins = main_clique, n_loose, coalesce(n_loose + n_tight, 1)) AS n_met",
        f"""if(joins = main_clique,
            n_loose + pmod({shard_hash}, n_tight), pmod({shard_hash}, coalesce(n_loose, 1))) AS shard""",
    )


def _build_merged_graph(shards: DataFrame, index: GraphIndexConfig) -> DataFrame:
    """Return each node's ``neighbours`` across all shards and its shard assignments (``seats``)."""

    def build_shard_graph(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("draw")
        points = graphs.l2_normalize(to_matrix(rows["vector"]))
        medoids = graphs.find_medoids(points)
        edges = graphs.build_graph(
            points, medoids, index.degree, index.beam, index.alpha
        )
        offsets = np.append(0, np.cumsum((edges >= 0).sum(axis=1))).astype(np.int32)
        neighbours = pa.ListArray.from_arrays(
            offsets, rows["node"].to_numpy()[edges[edges >= 0]]
        )
        rows = rows.select(["node", "cell", "shard", "n_met"])
        is_medoid = pa.array(np.isin(np.arange(len(points)), medoids))
        return rows.append_column("is_medoid", is_medoid).append_column(
            "neighbours", neighbours
        )

    schema = """node bigint, cell string, shard bigint, n_met bigint, is_medoid boolean,
        neighbours array<bigint>"""
    return (
        shards.groupBy("cell", "shard")
        .applyInArrow(build_shard_graph, schema)
        .groupBy("node")
        .agg(
            *aliased_columns(
                neighbours="array_distinct(flatten(collect_list(neighbours)))",
                seats="collect_list(struct(cell, shard, n_met, is_medoid))",
            )
        )
    )


def _search_shard(
    shard: pa.Table, query_nodes: pa.Table, min_cosine: float, beam: int
) -> np.ndarray:
    """Return a mask of the shard nodes that match each query node.

    A query node that belongs to the shard also uses itself as an entry point.
    """
    members = pd.Index(shard["node"].to_numpy())
    neighbours = shard["neighbours"].combine_chunks()
    targets = members.get_indexer(neighbours.flatten().to_numpy())
    sources = pc.list_parent_indices(neighbours).to_numpy()
    edges = np.sort(
        graphs.to_padded_matrix(
            sources[targets >= 0], targets[targets >= 0], len(shard)
        )
    )
    medoids = np.tile(np.flatnonzero(shard["is_medoid"]), (len(query_nodes), 1))
    entry_points = np.column_stack(
        (medoids, members.get_indexer(query_nodes["node"].to_numpy()))
    )
    vectors = to_matrix(shard["vector"])
    queries = to_matrix(query_nodes["vector"])
    return graphs.range_search(vectors, edges, entry_points, queries, beam, min_cosine)


def _shares_earlier_cell(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return a mask of the pairs that also share an earlier-sorting cell and are counted there."""
    cells = pc.unique(pc.list_flatten(left["earlier"]))
    memberships = []
    for side in (left, right):
        earlier_cells = side["earlier"].combine_chunks()
        cell_idx = pc.index_in(earlier_cells.flatten(), cells).fill_null(-1).to_numpy()
        membership = np.zeros((len(side), len(cells) + 1), np.float32)
        membership[pc.list_parent_indices(earlier_cells).to_numpy(), cell_idx] = 1
        memberships.append(membership[:, :-1])
    return memberships[0] @ memberships[1].T > 0


def _connected_components(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node in each node's component, given ``edges`` of shape (2, n_edges)."""
    parent = np.arange(n_nodes)
    while (unmerged := parent[edges[0]] != parent[edges[1]]).any():
        edges = parent[edges[:, unmerged]]
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _search(graph: DataFrame, min_cosine: float, index: GraphIndexConfig) -> DataFrame:
    """Search each shard pair, returning every matched node's counts and local root (``joins``).

    Edges within a ``clique`` are excluded.
    """

    def search_shard_pair(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("shard", "ascending"), ("draw", "ascending")])
        left, right = (rows.filter(pc.equal(rows["shard"], shard)) for shard in key[1:])
        hits = _search_shard(right, left, min_cosine, index.beam)
        if key[1] == key[2]:
            hits = np.triu(hits | hits.T, 1)
        else:
            hits |= _search_shard(left, right, min_cosine, index.beam).T
        hits &= left["clique"].to_numpy()[:, None] != right["clique"].to_numpy()
        edges = np.array(
            np.nonzero(hits & ~_shares_earlier_cell(left, right)), np.int32
        )
        edges[1] += len(rows) - len(right)
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        n_nodes = np.bincount(edges.ravel(), minlength=len(rows))
        n_rows = np.bincount(
            edges.ravel(), copies[edges[::-1]].ravel(), len(rows)
        ).astype(np.int64)
        columns = nodes, nodes[_connected_components(edges, len(rows))], n_nodes, n_rows
        return pa.table([*columns], ["node", "joins", "n_nodes", "n_rows"]).filter(
            n_nodes > 0
        )

    shard_pairs = (
        graph.selectExpr("*", "inline(seats)")
        .where("n_met > 0")
        .selectExpr("*", "explode(sequence(0, n_met - 1)) AS other")
        .selectExpr(
            "* EXCEPT (seats, other, n_met)",
            "least(shard, other) AS low",
            "greatest(shard, other) AS high",
            "filter(seats.cell, name -> name < cell) AS earlier",
        )
    )
    schema = "node bigint, joins bigint, n_nodes bigint, n_rows bigint"
    return shard_pairs.groupBy("cell", "low", "high").applyInArrow(
        search_shard_pair, schema
    )


def _find_edges(
    nodes: DataFrame, min_cosine: float, index: GraphIndexConfig, workspace: Workspace
) -> DataFrame:
    """Build the index and return the materialized edges from both the search and the cliques."""
    members, large_cells = _assign_cells(nodes, min_cosine, index, workspace)
    cliques = _find_cliques(members, large_cells, nodes, min_cosine, workspace)
    graph = (
        _build_merged_graph(
            _assign_shards(members, large_cells, cliques, index, workspace), index
        )
        .join(nodes.select("node", "draw", "copies", "vector"), "node")
        .join(cliques.select("node", "joins"), "node", "left")
        .selectExpr("* EXCEPT (joins)", "coalesce(joins, node) AS clique")
    )
    search_edges = workspace.keep(
        _search(workspace.keep(graph, "graph"), min_cosine, index), "links"
    )
    return search_edges.unionByName(cliques)


def _count_exact_edges(nodes: DataFrame, sample: pa.Table, min_cosine: float) -> int:
    """Count the true edges of the sampled nodes by brute-force comparison with all nodes."""
    sample_by_cell = {}
    for cell in pc.unique(sample["cell"]).to_pylist():
        cell_rows = sample.filter(pc.equal(sample["cell"], cell))
        sample_by_cell[cell] = cell_rows["node"].to_numpy(), to_matrix(
            cell_rows["vector"]
        )
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(sample_by_cell)

    def count_edges(batches: Batches) -> Batches:
        total = 0
        for batch in rebatch_by_rows(batches, _BATCH_ROWS):
            for cell in (
                broadcast_sample.value.keys() & pc.unique(batch["cell"]).to_pylist()
            ):
                cell_rows = batch.filter(pc.equal(batch["cell"], cell))
                vectors, (query_ids, queries) = (
                    to_matrix(cell_rows["vector"]),
                    broadcast_sample.value[cell],
                )
                norm_products = np.outer(
                    *(np.linalg.norm(side, axis=1) for side in (queries, vectors))
                )
                not_self = query_ids[:, None] != cell_rows["node"].to_numpy()
                total += int(
                    (
                        not_self & (queries @ vectors.T / norm_products >= min_cosine)
                    ).sum()
                )
        yield pa.record_batch({"n": [total]})

    counts = nodes.select("node", "cell", "vector").mapInArrow(count_edges, "n bigint")
    return counts.agg(*aliased_columns(n="coalesce(sum(n), 0)")).first().n


def _search_with_recall_check(
    nodes: DataFrame, min_cosine: float, index: GraphIndexConfig, workspace: Workspace
) -> tuple[DataFrame, float]:
    sample = (
        nodes.select(*_MEMBER_COLUMNS).orderBy("draw").limit(index.audit_size).toArrow()
    )
    n_expected = _count_exact_edges(nodes, sample, min_cosine)
    sample_ids = F.broadcast(workspace.spark.createDataFrame(sample.select(["node"])))
    for _ in range(_MAX_ATTEMPTS):
        edges = _find_edges(nodes, min_cosine, index, workspace)
        n_found = (
            edges.join(sample_ids, "node")
            .agg(*aliased_columns(n="coalesce(sum(n_nodes), 0)"))
            .first()
            .n
        )
        recall = min(n_found / n_expected, 1.0) if n_expected else 1.0
        if recall >= index.min_recall:
            return edges, recall
        retry_params = {
            "overlap": index.overlap + 1,
            "degree": 2 * index.degree,
            "beam": 2 * index.beam,
        }
        index = replace(index, **retry_params)
    raise RuntimeError(
        f"the widest search found only {recall:.0%} of the audited links"
    )


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    index: GraphIndexConfig = GraphIndexConfig(),
) -> DataFrame:
    """Group similar rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) within each label.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows found with a cosine
    similarity of at least ``min_cosine``), ``component_id`` (the minimum id in its connected
    component), ``kept`` (whether that is its own id) and the ``audited_recall`` of the whole search.
    Pairs below the threshold are never matched.

    A row has no matches if its label is null, or if its vector is null, empty, all zeros or has a
    null or non-finite element. Vectors of different dimensions never match. Duplicate rows match
    each other and get the same result. Null ids sort last, other columns are ignored, and empty
    input produces no rows.
    """
    is_valid = """label IS NOT NULL AND exists(vector, x -> x <> 0)
        AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""
    rows = vectors.selectExpr(
        "vec_id", "label", "CAST(embedding AS array<double>) AS vector"
    )
    rows = rows.select(
        "vec_id",
        "vector",
        *aliased_columns(cell="concat(size(vector), ':', label)"),
        F.when(F.expr(is_valid), digest(F.to_json(F.struct("label", "vector")))).alias(
            "content"
        ),
    )
    with Workspace(vectors.sparkSession) as workspace:
        rows = workspace.keep(rows, "vectors")
        nodes = workspace.keep(
            rows.where("content IS NOT NULL")
            .groupBy("content", "cell")
            .agg(
                *aliased_columns(
                    least_id="min(vec_id)", copies="count(1)", vector="first(vector)"
                )
            )
            .select(
                "*",
                *aliased_columns(
                    node="monotonically_increasing_id()", draw="xxhash64(content)"
                ),
            ),
            "distinct vectors",
        )
        edges, recall = _search_with_recall_check(nodes, min_cosine, index, workspace)
        components = workspace.keep(
            nodes.join(
                edges.groupBy("node").agg(*aliased_columns(n_rows="sum(n_rows)")),
                "node",
                "left",
            )
            .join(
                find_connected_components(
                    edges.selectExpr("node AS a", "joins AS b"), workspace
                ),
                "node",
                "left",
            )
            .selectExpr(
                "content",
                "least_id",
                "copies - 1 + coalesce(n_rows, 0) AS n_links",
                "coalesce(leader, node) AS leader",
            ),
            "leaders",
        )
        min_ids = components.groupBy("leader").agg(
            *aliased_columns(least_reached="min(least_id)")
        )
        groups = balanced_join(components, min_ids, ["leader"])
        result = balanced_join(
            rows.select("vec_id", "content"), groups, ["content"]
        ).select(
            "vec_id",
            *aliased_columns(
                n_links="coalesce(n_links, 0)",
                component_id="coalesce(least_reached, vec_id)",
                kept="vec_id <=> component_id",
            ),
            F.lit(recall).alias("audited_recall"),
        )
        return workspace.hand_over(result, "similar vectors")
