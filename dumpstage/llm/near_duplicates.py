"""Group near-duplicate texts with an inverted-index join on MinHash signature coordinates.

1. Exact duplicates collapse into one node, indexed under each (coordinate, value) of its signature.
2. Prefix filtering: with posting lists ordered by length, two nodes with enough matching
   coordinates must share one of their first few lists, the prefix. Most nodes share none of these
   and are pruned here.
3. The remaining candidates are grouped by hub, the most central node in their lists, and split into
   blocks of bounded size. Each block is joined with itself and its hub, which connects most of a
   large cluster.
4. Any two blocks that still share a list across components are joined. This pass is exhaustive. The
   larger block (``host``) is joined with as many smaller blocks (``guest``) as fit in one task.

Each join counts signature collisions, verifies candidates on the full shingle sets, and emits only
edges that merge components. Candidate document pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpstage.frames import aliased_columns
from dumpstage.llm.arrays import (
    Batches,
    lengths_to_offsets,
    rebatch_by_text_size,
    to_bytes_list,
    to_matrix,
)
from dumpstage.llm.minhash import MinHashConfig, Tile, hash_shingles, compute_signatures
from dumpstage.llm.workspace import Workspace, digest, document_key, unique_column_name
from dumpstage.operators.graphs import find_connected_components
from dumpstage.operators.skew import balanced_join

BLOCK_SHINGLES = 1 << 19
# Count each document as at least 1024 shingles to bound the number of documents per block.
_WEIGHT_EXPR = "sum(greatest(n_shingles, 1024))"
# Small enough for a batch's shingles to stay in the CPU cache while all coordinates are computed.
_BATCH_BYTES = 256 << 10

# The value comes first because Spark sorts fastest when the leading key has few ties.
_POSTING_KEY = ["value", "coordinate"]
_SIGNATURE_SCHEMA = "doc_id bigint, doc binary, content binary, n_shingles bigint, signature array<bigint>"


def _compute_signature_batches(batches: Batches, rule: MinHashConfig) -> Batches:
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        shingles, sizes = hash_shingles(
            to_bytes_list(batch["text"]), rule.shingle_words
        )
        values = compute_signatures(shingles, sizes, rule.coordinates).ravel()
        offsets = lengths_to_offsets((sizes > 0) * rule.coordinates).astype(np.int32)
        batch = batch.drop_columns("text").append_column("n_shingles", pa.array(sizes))
        yield batch.append_column(
            "signature", pa.ListArray.from_arrays(offsets, values)
        )


def _with_prefixes(
    nodes: DataFrame, rule: MinHashConfig, workspace: Workspace
) -> DataFrame:
    """Return the ``prefix`` and ``typicality`` of each node with a non-empty prefix.

    ``typicality`` measures centrality as the total length of the node's shared posting lists.
    """
    postings = nodes.selectExpr("node", "posexplode(signature) AS (coordinate, value)")
    shared_lists = (
        postings.groupBy(*_POSTING_KEY)
        .agg(*aliased_columns(length="count(1)"))
        .filter("length > 1")
    )
    shared_lists = workspace.keep(shared_lists, "shared lists")
    # Singleton lists sort first, so they count toward the prefix length without being indexed.
    prefix_expr = f"slice(shared, 1, size(shared) - {rule.min_matches()} + 1)"
    prefixes = (
        balanced_join(
            postings,
            shared_lists,
            _POSTING_KEY,
            "inner",
            counted_in=shared_lists,
            weight="length",
        )
        .groupBy("node")
        .agg(
            *aliased_columns(
                shared="sort_array(collect_list(struct(length, coordinate, value)))",
                typicality="sum(length)",
            )
        )
        .filter(f"size(shared) >= {rule.min_matches()}")
        .selectExpr("node", "typicality", f"{prefix_expr} AS prefix")
    )
    return workspace.keep(prefixes, "prefixes")


def _assign_hubs(prefixes: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign a ``hub`` to each node that shares a prefix list with another node.

    Each node points to the most central node in its lists. A peripheral node is in few lists and
    reaches only part of its cluster, so one pointer-jumping step brings the cluster to one hub.
    """
    postings = prefixes.selectExpr(
        "node", "struct(typicality, node) AS rank", "inline(prefix)"
    )
    list_heads = (
        postings.groupBy(*_POSTING_KEY)
        .agg(*aliased_columns(head="max(rank)", n="count(1)"))
        .filter("n > 1")
    )
    list_heads = workspace.keep(list_heads, "list heads")
    with_heads = balanced_join(
        postings, list_heads, _POSTING_KEY, "inner", counted_in=list_heads, weight="n"
    )
    parents = workspace.keep(
        with_heads.groupBy("node").agg(*aliased_columns(chosen="max(head).node")),
        "choices",
    )
    return balanced_join(parents, parents.toDF("chosen", "hub"), ["chosen"]).drop(
        "chosen"
    )


def _assign_blocks(
    members: DataFrame, group_keys: Sequence[str], block_shingles: int
) -> DataFrame:
    """Hash-partition each group's members into as many ``block`` values as its size requires."""
    block_counts = members.groupBy(*group_keys).agg(
        *aliased_columns(n_blocks=f"ceil({_WEIGHT_EXPR} / {block_shingles})")
    )
    block_id = F.xxhash64(*group_keys, F.pmod(F.xxhash64("node"), "n_blocks"))
    return (
        balanced_join(members, block_counts, group_keys)
        .withColumn("block", block_id)
        .drop("n_blocks")
    )


def _join_tiles(tiles: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Find edges (``a``, ``b``) between each ``host`` block and a batch of guests (``party``).

    A tile that contains only the host block is self-joined.
    """

    def join_tile(key: tuple[pa.Scalar, pa.Scalar], rows: pa.Table) -> pa.Table:
        prefix = rows["coordinates"].combine_chunks()
        tile = Tile(
            to_bytes_list(rows["text"]),
            to_matrix(rows["signature"]),
            pc.list_parent_indices(prefix).to_numpy(),
            prefix.flatten().to_numpy(),
            rule,
        )
        is_host = rows["block"].to_numpy() == key[0].as_py()
        join_sides = (
            [is_host] * 2 if is_host.all() else sorted((is_host, ~is_host), key=np.sum)
        )
        edges = np.array(
            [*tile.spanning_links(*join_sides, rows["component"].to_numpy())], np.int64
        )
        return pa.table([*edges.reshape(-1, 2).T], ["a", "b"])

    required_columns = ["host", "party", "block", "component", "text", "signature"]
    tiles = tiles.selectExpr(*required_columns, "prefix.coordinate AS coordinates")
    return tiles.groupBy("host", "party").applyInArrow(join_tile, "a bigint, b bigint")


def _find_edges_within_hubs(
    candidates: DataFrame, rule: MinHashConfig, block_shingles: int
) -> DataFrame:
    node_blocks = _assign_blocks(
        candidates.select("node", "hub", "n_shingles"), ["hub"], block_shingles
    )
    block_members = node_blocks.selectExpr(
        "block", "explode(array(node, hub)) AS node"
    ).distinct()
    tiles = block_members.join(candidates, "node")
    return _join_tiles(
        tiles.select("*", *aliased_columns(host="block", party="0", component="node")),
        rule,
    )


def _find_candidate_block_pairs(
    node_blocks: DataFrame, workspace: Workspace
) -> DataFrame:
    """Find block pairs that have nodes from different components in the same posting list.

    The larger block of each pair is the ``host`` and the smaller is the ``guest``.
    """
    block_sizes = node_blocks.groupBy("block").agg(*aliased_columns(size=_WEIGHT_EXPR))
    block_postings = workspace.keep(
        node_blocks.selectExpr("block", "component", "typicality", "inline(prefix)")
        .groupBy(*_POSTING_KEY, "block")
        .agg(
            *aliased_columns(
                least="min(component)", most="max(component)", weight="sum(typicality)"
            )
        )
        .join(block_sizes, "block")
        .withColumn("block", F.struct("size", "block")),
        "blocks in lists",
    )
    mixed_lists = (
        block_postings.groupBy(*_POSTING_KEY)
        .agg(
            *aliased_columns(
                main="max_by(least, struct(weight, least))",
                mixed="min(least) < max(most)",
            )
        )
        .filter("mixed")
    )
    block_postings = workspace.keep(
        balanced_join(block_postings, mixed_lists, _POSTING_KEY, "inner"),
        "blocks in mixed lists",
    )
    # Blocks holding only a list's main component need not be paired, however many there are.
    minority_postings = block_postings.filter(
        "least <> main OR most <> main"
    ).selectExpr(
        *_POSTING_KEY, "block AS other", "least AS other_least", "most AS other_most"
    )
    return (
        balanced_join(block_postings, minority_postings, _POSTING_KEY, "inner")
        .filter("least < other_most OR other_least < most")
        .selectExpr("greatest(block, other) AS host", "least(block, other) AS guest")
        .distinct()
    )


def _group_block_pairs(pairs: DataFrame, block_shingles: int) -> DataFrame:
    """Batch each ``host``'s guests by size and return every ``block`` in each batch (``party``)."""
    guest_size = F.expr("if(guest = host, 0, guest.size)")
    preceding_size = (
        F.sum(guest_size).over(Window.partitionBy("host").orderBy("guest")) - guest_size
    )
    batch_id = F.when(F.expr("guest = host"), -1).otherwise(
        F.floor(preceding_size / block_shingles)
    )
    block_id = F.explode(F.array("host.block", "guest.block"))
    return (
        pairs.withColumn("party", batch_id)
        .select(F.col("host.block").alias("host"), "party", block_id.alias("block"))
        .distinct()
    )


def _find_component_roots(
    candidates: DataFrame,
    rule: MinHashConfig,
    block_shingles: int,
    workspace: Workspace,
) -> DataFrame:
    """Map each non-root ``node`` to its ``leader``, the smallest node ID in its component."""
    # Most first-pass edges involve the hub, so smaller blocks miss few and compare far fewer pairs.
    edges = _find_edges_within_hubs(candidates, rule, block_shingles // 4)
    initial_roots = find_connected_components(workspace.keep(edges, "links"), workspace)
    members = candidates.drop("text", "signature").join(initial_roots, "node", "left")
    members = balanced_join(
        members, initial_roots.toDF("hub", "of_hub"), ["hub"], counted_in=candidates
    )
    members = members.selectExpr(
        "*",
        "coalesce(leader, node) AS component",
        "component = coalesce(of_hub, hub) AS with_hub",
    )
    node_blocks = _assign_blocks(
        workspace.keep(members, "members"), ["hub", "with_hub"], block_shingles
    )
    node_blocks = workspace.keep(node_blocks, "blocks")
    block_pairs, metrics = workspace.measure(
        _find_candidate_block_pairs(node_blocks, workspace), "tiles", n="count(1)"
    )
    if not metrics["n"]:
        return initial_roots
    tile_blocks = _group_block_pairs(block_pairs, block_shingles)
    tiles = (
        node_blocks.select("node", "block", "component")
        .join(candidates, "node")
        .join(tile_blocks, "block")
    )
    edges, metrics = workspace.measure(
        _join_tiles(tiles, rule), "more links", n="count(1)"
    )
    return (
        find_connected_components(initial_roots.toDF("a", "b").union(edges), workspace)
        if metrics["n"]
        else initial_roots
    )


def group_near_duplicates(
    docs: DataFrame,
    rule: MinHashConfig = MinHashConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign every row of ``docs`` (``doc_id``, ``text``) to a near-duplicate group.

    Texts are split on ASCII whitespace and A-Z is lowercased. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ID in the connected component), ``kept`` and the row key ``doc``.
    The document with the smallest ID is kept; if several texts share that ID, only one is kept.

    A text that is null or has no words matches nothing and is kept. Null IDs sort last. Duplicate
    rows each get the same result, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        document_key().alias("doc"),
        digest("text").alias("content"),
        "text",
    )
    with Workspace(docs.sparkSession) as workspace:
        signatures = workspace.keep(
            texts.mapInArrow(
                partial(_compute_signature_batches, rule=rule), _SIGNATURE_SCHEMA
            ),
            "signatures",
        )
        doc_metadata = workspace.keep(signatures.drop("signature"), "documents")
        nodes = workspace.keep(
            signatures.filter("n_shingles > 0")
            .groupBy("content", "n_shingles")
            .agg(
                *aliased_columns(
                    first="min(struct(doc_id IS NULL AS no_id, doc_id, doc))",
                    signature="first(signature)",
                )
            )
            .withColumn("node", F.monotonically_increasing_id()),
            "distinct texts",
        )
        workspace.release(signatures)
        prefixes = _with_prefixes(nodes, rule, workspace)
        candidates = workspace.keep(
            nodes.select("node", "first.doc", "n_shingles", "signature").join(
                _assign_hubs(prefixes, workspace).join(prefixes, "node"), "node"
            ),
            "suspects",
        )
        candidate_texts = (
            texts.select("doc", "text").dropDuplicates(["doc"]).join(candidates, "doc")
        )
        roots = _find_component_roots(
            workspace.keep(candidate_texts, "suspect texts"),
            rule,
            block_shingles,
            workspace,
        )

        node_roots = nodes.join(roots, "node", "left")
        node_roots = node_roots.selectExpr(
            "content", "first", "coalesce(leader, node) AS leader"
        )
        node_roots = workspace.keep(node_roots, "leaders")
        canonical_docs = node_roots.groupBy("leader").agg(
            *aliased_columns(keeper="min(first)")
        )
        groups = balanced_join(node_roots.drop("first"), canonical_docs, ["leader"])
        grouped_docs = balanced_join(doc_metadata, groups, ["content"]).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(keeper.doc_id, doc_id) AS component_id",
            "coalesce(keeper.doc = doc, true) AS kept",
            "doc",
        )
        return workspace.hand_over(grouped_docs, "near duplicates")


def drop_near_duplicates(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, preserving all columns.

    Repeated rows are deduplicated too, even if their text has no words.
    """
    key_column = unique_column_name(docs, "doc")
    canonical_keys = (
        group_near_duplicates(docs, rule)
        .filter("kept")
        .select(F.col("doc").alias(key_column))
    )
    distinct_docs = docs.withColumn(key_column, document_key()).dropDuplicates(
        [key_column]
    )
    return distinct_docs.join(canonical_keys.distinct(), key_column, "left_semi").drop(
        key_column
    )
