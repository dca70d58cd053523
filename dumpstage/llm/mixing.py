"""Mix sources to target weights in fixed-length token blocks, using only Spark SQL.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each block in a source's quota is assigned to a random output shard. The counts per shard and
   source are therefore multinomial, conditioned on totals that meet the targets exactly.
3. The counts give every shard a range of each source's slots. A pseudorandom permutation of the
   source's blocks, different for every epoch, maps each slot to a block.
4. Slots are joined to blocks on the block index. Earlier steps shuffle only sizes, never texts.

Tokens are delimited by ASCII whitespace.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dumpstage.frames import with_columns_evaluated_once, aliased_columns
from dumpstage.llm.workspace import Workspace, document_key
from dumpstage.operators.ordered import with_row_number, with_prefix_sums
from dumpstage.operators.skew import balanced_join

_TOKENS_EXPR = r"regexp_extract_all(coalesce(text, ''), r'[^\x20\x09-\x0D]+', 0)"
# Null-safe join key for a source. It sorts by code point, with the null source last.
_SOURCE_KEY_EXPR = "named_struct('is_null', source IS NULL, 'source', source)"
_SHUFFLE_ROUNDS = 48


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size - 1``, seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and
    works for any size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        swap_hash = F.xxhash64(key, round_number, F.greatest(position, partner))
        return F.when(swap_hash < 0, partner).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def assign_round_robin_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``.

    Sources are ordered by code point, with null last.
    """
    with Workspace(docs.sparkSession) as workspace:
        sources = workspace.keep(docs.select("source").distinct(), "sources")
        ranked_sources = with_row_number(
            sources, [], [F.asc_nulls_last("source")], workspace
        )
        weight = F.get(
            F.lit([*map(float, pattern)]), F.expr(f"int((place - 1) % {len(pattern)})")
        )
        return workspace.hand_over(
            ranked_sources.select("source", weight.alias("weight")), "weights"
        )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture.

    ``packed`` holds the offset of each document's ``first`` token in its source's token stream.
    ``slots`` holds the ``block`` assigned to each position of each ``shard``, and the number of
    tokens used from it, ``n_tokens``.
    """

    docs: DataFrame
    packed: DataFrame
    slots: DataFrame
    block_tokens: int

    def _blocks_of_document(self) -> str:
        block_size = self.block_tokens
        return f"sequence(first DIV {block_size}, (first + size - 1) DIV {block_size})"

    def usage(self) -> DataFrame:
        """Return token usage for every input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        ``taken`` counts the document's tokens in the mixture, including repeats.
        """
        doc_columns = ["doc_id", "size", "source_size", "target"]
        block_start = f"block * {self.block_tokens}"
        overlap = f"least(first + size, {block_start} + coalesce(n_tokens, 0)) - greatest(first, {block_start})"
        nonempty_docs = (
            self.packed.filter("size > 0")
            .selectExpr("*", f"explode({self._blocks_of_document()}) AS block")
            .join(self.slots, ["origin", "block"], "left")
            .groupBy("origin", "first", *doc_columns)
            .agg(*aliased_columns(taken=f"sum(greatest({overlap}, 0))"))
        )
        empty_docs = self.packed.filter("size = 0").selectExpr(
            *doc_columns, "0L AS taken", "origin.source"
        )
        return nonempty_docs.select(*doc_columns, "taken", "origin.source").unionByName(
            empty_docs
        )

    def blocks(self) -> DataFrame:
        """Return the mixed data, with one block at each ``position`` of each ``shard``.

        ``text`` holds the block's ``n_tokens`` tokens, joined by spaces. Each row also has
        ``source``, ``epoch``, ``block`` and the ordered ``doc_ids`` that make up the block.
        """
        block_start = f"block * {self.block_tokens}"
        offset_in_doc = f"greatest({block_start} - first, 0)"
        offset_in_block = f"greatest(first - {block_start}, 0)"
        token_slice = f"slice(tokens, int({offset_in_doc}) + 1, int({self.block_tokens} - {offset_in_block}))"
        segment_text = f"array_join({token_slice}, ' ')"
        texts = self.docs.select(document_key().alias("doc"), "text").dropDuplicates(
            ["doc"]
        )
        packed_texts = balanced_join(
            self.packed.filter("size > 0"), texts, ["doc"], "inner"
        )
        blocks = (
            with_columns_evaluated_once(packed_texts, tokens=_TOKENS_EXPR)
            .selectExpr("*", f"explode({self._blocks_of_document()}) AS block")
            .select(
                "origin",
                "block",
                "doc_id",
                *aliased_columns(offset=offset_in_block, text=segment_text),
            )
            .groupBy("origin", "block")
            .agg(
                *aliased_columns(
                    pieces="sort_array(collect_list(struct(offset, doc_id, text)))"
                )
            )
        )
        return self.slots.join(blocks, ["origin", "block"]).selectExpr(
            "shard",
            "position",
            "origin.source",
            "epoch",
            "block",
            "n_tokens",
            "filter(pieces, piece -> piece.offset < n_tokens).doc_id AS doc_ids",
            "substring_index(array_join(pieces.text, ' '), ' ', int(n_tokens)) AS text",
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_epochs: int = 1,
    block_tokens: int = 2048,
    blocks_per_shard: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``docs`` (``doc_id``, ``text``, ``source``) from per-source ``weights``.

    The token budget is ``volume`` times the corpus size, split across sources by ``weight``. Each
    source is capped at ``max_epochs`` times its own size, and the excess is redistributed to the
    others. Each contributes its target rounded to a whole token, so only the last block of an epoch
    or of a source can be partial.

    A null source is treated like any other. Multiple weights for a source are summed, and a source
    without a positive weight contributes nothing. Null and empty texts have size 0. Duplicate rows
    and rows with null IDs count as separate documents, other columns are ignored, and empty input
    gives an empty mixture. The result depends on the rows and the ``seed``, not on partitioning.
    """
    with Workspace(docs.sparkSession) as workspace:
        doc_sizes, metrics = workspace.measure(
            docs.select(
                "doc_id",
                document_key().alias("doc"),
                *aliased_columns(
                    origin=_SOURCE_KEY_EXPR, size=f"bigint(size({_TOKENS_EXPR}))"
                ),
            ),
            "sizes",
            n_docs="count(1)",
            n_tokens="coalesce(sum(size), 0)",
        )
        source_weights = weights.groupBy(*aliased_columns(origin=_SOURCE_KEY_EXPR)).agg(
            *aliased_columns(weight="sum(double(weight))")
        )
        sources = doc_sizes.groupBy("origin").agg(
            *aliased_columns(source_size="sum(size)")
        )
        sources = workspace.keep(
            sources.join(source_weights.filter("weight > 0"), "origin", "left"),
            "sources",
        )
        targets = _compute_token_targets(
            sources, volume * metrics["n_tokens"], max_epochs
        )

        # Use about sqrt(n_docs) buckets, so no window partition exceeds about sqrt(n_docs) rows.
        sort_key = F.xxhash64("doc", F.lit(seed))
        bucket = F.shiftrightunsigned(
            sort_key, 63 - metrics["n_docs"].bit_length() // 2
        )
        packed = with_prefix_sums(
            doc_sizes, ["origin"], bucket, [sort_key, "doc"], first="size"
        )
        packed = balanced_join(packed, targets, ["origin"], counted_in=doc_sizes)
        slots = _assign_slots(targets, block_tokens, blocks_per_shard, seed, workspace)
        return Mixture(
            docs,
            workspace.hand_over(packed, "packing"),
            workspace.hand_over(slots, "slots"),
            block_tokens,
        )


def _compute_token_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the token budget to sources by water-filling.

    Raises the tokens per unit of weight until the sources below their cap use up the budget.
    """
    capacity = F.col("source_size").cast("double") * max_epochs
    remaining_budget = 0.0
    uncapped_weight = 1.0
    n_uncapped = None
    while True:
        allocation = F.lit(remaining_budget) * F.col("weight") / uncapped_weight
        stats = sources.agg(
            F.count_if(allocation < capacity).alias("n_open"),
            F.sum(F.when(allocation < capacity, F.col("weight"))).alias("weight"),
            F.sum(F.when(allocation >= capacity, capacity)).alias("used"),
        ).first()
        if stats.n_open in (0, n_uncapped):
            target = F.least(F.coalesce(allocation, F.lit(0.0)), capacity)
            return sources.select("origin", "source_size", target.alias("target"))
        remaining_budget = budget - (stats.used or 0.0)
        uncapped_weight = stats.weight
        n_uncapped = stats.n_open


def _assign_slots(
    targets: DataFrame,
    block_tokens: int,
    blocks_per_shard: int,
    seed: int,
    workspace: Workspace,
) -> DataFrame:
    quotas, metrics = workspace.measure(
        targets.filter("target >= 0.5").selectExpr(
            "origin",
            "source_size",
            "bigint(round(target)) AS quota",
            f"ceil(source_size / {block_tokens}) AS n_blocks",
            f"quota DIV source_size * n_blocks + ceil(quota % source_size / {block_tokens}) AS n",
        ),
        "quotas",
        n_slots="coalesce(sum(n), 0)",
    )
    n_shards = max(1, math.ceil(metrics["n_slots"] / blocks_per_shard))
    # Split each source's random draws into chunks, so a large source is spread across tasks.
    chunk_size = math.isqrt(metrics["n_slots"]) + 1
    shard_counts = workspace.keep(
        quotas.selectExpr("*", f"explode(sequence(0, n - 1, {chunk_size})) AS lot")
        .repartition("origin", "lot")
        .selectExpr(
            "*", f"explode(sequence(lot, least(lot + {chunk_size}, n) - 1)) AS draw"
        )
        .groupBy(
            *quotas.columns,
            *aliased_columns(shard=f"pmod(xxhash64(origin, draw, {seed}), {n_shards})"),
        )
        .agg(*aliased_columns(drawn="count(1)")),
        "draws",
    )
    bucket = F.expr(f"shard DIV {math.isqrt(n_shards)}")
    slots = (
        with_prefix_sums(
            shard_counts, ["origin"], bucket, ["shard"], first_slot="drawn"
        )
        .selectExpr(
            "*", "explode(sequence(first_slot, first_slot + drawn - 1)) AS slot"
        )
        .repartition("shard")
        .selectExpr("*", "slot DIV n_blocks AS epoch", "slot % n_blocks AS turn")
    )
    # A source's partial block stays last in each epoch, so every slot's token offset is known.
    index_in_epoch = F.col("turn")
    n_full_blocks = F.expr(f"source_size DIV {block_tokens}")
    permuted_index = permute_index(
        index_in_epoch, n_full_blocks, F.xxhash64("origin", "epoch", F.lit(seed))
    )
    remaining_tokens = (
        f"least(source_size, quota - epoch * source_size) - turn * {block_tokens}"
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("slot", "origin", F.lit(seed)), "origin", "slot"
    )
    return slots.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("position"),
        "origin",
        "epoch",
        F.when(index_in_epoch < n_full_blocks, permuted_index)
        .otherwise(index_in_epoch)
        .alias("block"),
        F.expr(f"least({remaining_tokens}, {block_tokens}) AS n_tokens"),
    )
