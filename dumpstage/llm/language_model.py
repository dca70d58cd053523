"""Score texts with an n-gram language model trained on the whole corpus.

The model is distributed and never held on one machine. Texts are stored as blocks of token IDs.
For each order, from the highest down, n-gram counts are aggregated in shards, and each block
receives the global counts of its own n-grams. It then builds the part of the backoff automaton
that its texts can reach and uses it to score them. N-grams are sharded by their own 64-bit hash
rather than by their history, so the successors of a frequent word are spread over all shards.
The model is not pruned.

``score_texts`` trains and scores in one job. ``count_ngrams`` and ``score_with_ngram_counts``
split this into two jobs, so that one model can be reused to score other corpora.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpstage.frames import aliased_columns, union_all
from dumpstage.llm import tallies
from dumpstage.llm.arrays import (
    Batches,
    lengths_to_offsets,
    rebatch_by_rows,
    rebatch_by_text_size,
    to_bytes_list,
    combine_hashes,
    decode_varints,
    encode_varints,
)
from dumpstage.llm.automaton import (
    END_TOKEN,
    BackoffAutomaton,
    NgramTable,
    unigram_probabilities,
)
from dumpstage.llm.words import split_words, hash_words
from dumpstage.llm.workspace import Workspace

_BLOCK_SCHEMA = """doc_ids array<bigint>, trains array<boolean>, lengths array<bigint>, words binary,
    tokens binary, n_tokens bigint, train_tokens bigint"""
_SCORE_SCHEMA = """doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double"""
_NGRAM_SCHEMA = "n int, key bigint, count bigint, successors bigint"
# Sentinel block ID used to send a stored model's counts to the shards. No real block has this ID.
_MODEL_BLOCK_ID = -1


@dataclass(frozen=True)
class TaskSizes:
    """Per-task size limits. These settings do not affect the scores.

    A task scores ``block_bytes`` of text at a time, and aggregates about ``shard_keys`` n-grams
    from at most about ``party_blocks`` blocks, regardless of n-gram skew.
    """

    block_bytes: int = 5 << 20
    shard_keys: int = 1 << 20
    party_blocks: int = 1 << 20


class _ModelStats(NamedTuple):
    """Global model parameters that a block needs in addition to its own n-gram counts."""

    order: int
    discount: float
    train_tokens: int
    n_types: int


def _pack_blocks(batches: Batches, block_bytes: int) -> Batches:
    """Tokenize texts into blocks, compressed because several passes shuffle them.

    ``END_TOKEN`` is stored in the vocabulary as the empty word.
    """
    for batch in rebatch_by_text_size(batches, block_bytes):
        words = split_words(to_bytes_list(batch["text"]))
        # Give frequent words the smallest IDs, which encode as one-byte varints.
        by_frequency = np.argsort(-np.bincount(words.ids), kind="stable")
        token_ids = np.argsort(by_frequency) + 1
        tokens = np.insert(token_ids[words.ids], words.bounds[1:], END_TOKEN)
        vocabulary = to_bytes_list(words.vocabulary.take(by_frequency))
        lengths = np.diff(words.bounds) + 1
        to_single_list = partial(pa.ListArray.from_arrays, [0, len(batch)])
        yield pa.record_batch(
            {
                "doc_ids": to_single_list(batch["doc_id"]),
                "trains": to_single_list(batch["trains"]),
                "lengths": to_single_list(lengths),
                "words": [zstandard.compress(b" ".join([b"", *vocabulary]))],
                "tokens": [zstandard.compress(encode_varints(tokens)[0], 1)],
                "n_tokens": [len(tokens)],
                "train_tokens": [
                    lengths[batch["trains"].to_numpy(zero_copy_only=False)].sum()
                ],
            }
        )


class _Block:
    """A decoded token block, with the per-block steps of n-gram counting and scoring."""

    def __init__(self, row: pa.Table | pa.RecordBatch, n_shards: int):
        self.number = row["block"][0].as_py()
        self.n_shards = n_shards
        self.doc_ids = row["doc_ids"][0].values
        self.trains = row["trains"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        self.hashes = hash_words(
            zstandard.decompress(row["words"][0].as_py()).split(b" ")
        )
        self.tokens = decode_varints(
            zstandard.decompress(row["tokens"][0].as_py())
        ).astype(np.int32)

    def ngrams(self) -> Iterator[tuple[np.ndarray, NgramTable]]:
        """Yield the distinct n-gram hashes and a table of local counts for each order from 1 up."""
        train_mask = np.repeat(self.trains.to_numpy(zero_copy_only=False), self.lengths)
        vocab_size = len(self.hashes)
        is_text_start = np.roll(self.tokens, 1) == END_TOKEN
        keys = self.hashes
        ending_ngram_ids = self.tokens
        zeros = np.zeros(vocab_size, np.int32)
        count = np.bincount(ending_ngram_ids[train_mask], minlength=vocab_size)
        yield keys, NgramTable(zeros, np.arange(vocab_size), zeros, count)
        history_ids = np.roll(ending_ngram_ids, 1)
        while True:
            has_history = history_ids >= 0
            ids, pairs = pd.factorize(
                history_ids[has_history] * np.int64(vocab_size)
                + self.tokens[has_history]
            )
            history, token = (
                part.astype(np.int32) for part in np.divmod(pairs, vocab_size)
            )
            suffix_ids = np.empty(len(pairs), np.int32)
            suffix_ids[ids] = ending_ngram_ids[has_history]
            keys = combine_hashes(keys[history], self.hashes[token])
            count = np.bincount(ids[train_mask[has_history]], minlength=len(keys))
            yield keys, NgramTable(history, token, suffix_ids, count)
            ending_ngram_ids = np.full(len(has_history), -1, np.int32)
            ending_ngram_ids[has_history] = ids
            # A text's first token follows END_TOKEN; longer histories must not cross that boundary.
            history_ids = np.where(is_text_start, -1, np.roll(ending_ngram_ids, 1))

    def totals(
        self, replies: pa.Table, keys: np.ndarray, n: int, order: int
    ) -> list[np.ndarray]:
        """Return the ownership mask, global counts and any successor counts for order ``n``.

        An n-gram is owned by the first block that reports it.
        """
        order_replies = replies.filter(pc.field("n") == n)
        return tallies.totals(
            order_replies, keys, 1 if n == order else 2, self.n_shards
        )

    def requests(self, replies: pa.Table | None, n: int, order: int) -> pa.Table:
        """Build the shard requests that carry this block's local counts for order ``n``.

        Only the (n+1)-grams that this block owns count as successors, to avoid double counting.
        """
        (keys, table), *next_order = islice(self.ngrams(), n - 1, min(n + 1, order))
        local_counts = [table.count]
        for next_keys, next_table in next_order:
            is_owner, count, *_ = self.totals(replies, next_keys, n + 1, order)
            local_counts.append(
                np.bincount(
                    next_table.history[is_owner & (count > 0)], minlength=len(keys)
                )
            )
        return tallies.requests(self.number, keys, local_counts, self.n_shards)

    def first_ngrams(self, replies: pa.Table, order: int) -> pa.Table:
        """Return the n-grams this block owns, with global counts. No other block emits them."""
        tables = []
        for n, (keys, _) in zip(range(1, order + 1), self.ngrams()):
            is_owner, count, *successors = self.totals(replies, keys, n, order)
            columns = {
                "n": np.full(len(keys), n, np.int32),
                "key": keys.view(np.int64),
                "count": count,
                "successors": successors[0] if successors else np.zeros_like(count),
            }
            tables.append(pa.table(columns).filter(is_owner))
        return pa.concat_tables(tables)

    def scores(self, replies: pa.Table, model: _ModelStats) -> pa.Table:
        """Build the part of the automaton reachable from this block's texts and score them."""
        ngram_tables = [
            NgramTable(*table[:3], *self.totals(replies, keys, n, model.order)[1:])
            for n, (keys, table) in zip(range(1, model.order + 1), self.ngrams())
        ]
        unigram_probs = unigram_probabilities(
            ngram_tables[0].count, model.train_tokens, model.n_types
        )
        is_known = (ngram_tables[0].count > 0).astype(np.int64)
        automaton = BackoffAutomaton(ngram_tables, unigram_probs, model.discount)
        ngram_tables.clear()
        sum_per_text = partial(
            np.add.reduceat, indices=lengths_to_offsets(self.lengths)[:-1]
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "trains": self.trains,
                "n_tokens": self.lengths,
                "n_known": sum_per_text(is_known[self.tokens]),
                "train_tokens": np.full(len(self.lengths), model.train_tokens),
                "base_score": sum_per_text(np.log10(unigram_probs)[self.tokens]),
                "score": sum_per_text(automaton.traverse(self.tokens)),
            }
        )


class _Corpus(NamedTuple):
    """Materialized token blocks and the partitioning used to aggregate their n-grams.

    ``n_parties`` is the number of block groups that each shard's aggregation is split into.
    """

    blocks: DataFrame
    train_tokens: int
    n_shards: int
    n_parties: int

    def with_replies(
        self,
        replies: DataFrame,
        func: Callable[[_Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its replies and apply ``func`` to the pair."""
        n_shards = self.n_shards
        cogrouped = self.blocks.groupBy("block").cogroup(replies.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda row, block_replies: func(_Block(row, n_shards), block_replies),
            schema,
        )


def _materialize_corpus(
    docs: DataFrame,
    is_training: Column,
    sizes: TaskSizes,
    workspace: Workspace,
    n_model_keys: int = 0,
) -> _Corpus:
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.coalesce(is_training, F.lit(False)).alias("trains"),
    )
    blocks = texts.mapInArrow(
        partial(_pack_blocks, block_bytes=sizes.block_bytes), _BLOCK_SCHEMA
    )
    blocks, metrics = workspace.measure(
        blocks.withColumn("block", F.monotonically_increasing_id()),
        "token blocks",
        n_blocks="count(1)",
        n_tokens="coalesce(sum(n_tokens), 0)",
        train_tokens="coalesce(sum(train_tokens), 0)",
    )
    n_shards = (metrics["n_tokens"] + n_model_keys) // sizes.shard_keys + 1
    n_block_groups = metrics["n_blocks"] // sizes.party_blocks + 1
    return _Corpus(blocks, metrics["train_tokens"], n_shards, n_block_groups)


def _request_highest_order(batches: Batches, order: int, n_shards: int) -> Batches:
    for row in rebatch_by_rows(batches, 1):
        yield from _Block(row, n_shards).requests(None, order, order).to_batches()


def _count_orders(corpus: _Corpus, order: int, workspace: Workspace) -> list[DataFrame]:
    """Aggregate n-gram counts and return the materialized replies per order, highest first."""
    request_highest = partial(
        _request_highest_order, order=order, n_shards=corpus.n_shards
    )
    requests = corpus.blocks.mapInArrow(request_highest, tallies.REQUEST_SCHEMA)
    replies_by_order = []
    for n in range(order, 0, -1):
        if replies_by_order:
            build_requests = partial(_Block.requests, n=n, order=order)
            requests = corpus.with_replies(
                replies_by_order[-1], build_requests, tallies.REQUEST_SCHEMA
            )
        replies = tallies.replies(requests, corpus.n_parties)
        replies_by_order.append(
            workspace.keep(replies.withColumn("n", F.lit(n)), f"counts of order {n}")
        )
    return replies_by_order


def _lookup_ngram_counts(
    corpus: _Corpus, ngrams: DataFrame, n: int, order: int
) -> DataFrame:
    """Look up each block's n-grams of order ``n`` in a stored model and return the replies.

    The blocks send zero counts, so the aggregated totals come entirely from the model.
    """
    n_shards = corpus.n_shards
    count_columns = ["count"] if n == order else ["count", "successors"]

    def build_block_requests(batches: Batches) -> Batches:
        for row in rebatch_by_rows(batches, 1):
            block = _Block(row, n_shards)
            keys, _ = next(islice(block.ngrams(), n - 1, None))
            zeros = [np.zeros(len(keys), np.int64)] * len(count_columns)
            yield from tallies.requests(
                block.number, keys, zeros, n_shards
            ).to_batches()

    def build_model_requests(batches: Batches) -> Batches:
        for batch in batches:
            keys, *counts = (column.to_numpy() for column in batch.columns)
            yield from tallies.requests(
                _MODEL_BLOCK_ID, keys.view(np.uint64), counts, n_shards
            ).to_batches()

    model_requests = (
        ngrams.where(F.col("n") == n)
        .select("key", *count_columns)
        .mapInArrow(build_model_requests, tallies.REQUEST_SCHEMA)
    )
    requests = corpus.blocks.mapInArrow(
        build_block_requests, tallies.REQUEST_SCHEMA
    ).unionByName(model_requests)
    replies = tallies.replies(requests, corpus.n_parties).where(
        F.col("block") != _MODEL_BLOCK_ID
    )
    return replies.withColumn("n", F.lit(n))


def score_texts(
    docs: DataFrame,
    is_training: Column,
    *,
    order: int = 3,
    discount: float = 0.9,
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Train on the ``is_training`` rows of ``docs`` (``doc_id``, ``text``) and score every row.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended.
    Returns ``doc_id``, ``trains`` (the training flag), ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` (total training tokens), and the text's log10 probability under the
    unigram model (``base_score``) and under the model of the given ``order`` (``score``).

    A null or empty text consists of the end token only. A null ``is_training`` is treated as false.
    Duplicate rows are each counted and scored, null IDs are preserved, and other columns are
    ignored. With no training rows, every token is out of vocabulary and all scores are 0.
    """
    if order < 1 or not 0 < discount < 1:
        raise ValueError("order must be positive, and discount between 0 and 1")
    with Workspace(docs.sparkSession) as workspace:
        corpus = _materialize_corpus(docs, is_training, sizes, workspace)
        replies_by_order = _count_orders(corpus, order, workspace)
        n_types = (
            replies_by_order[-1]
            .agg(*aliased_columns(n="coalesce(sum(n_first), 0)"))
            .first()
            .n
        )
        score_block = partial(
            _Block.scores,
            model=_ModelStats(order, discount, corpus.train_tokens, n_types),
        )
        return workspace.hand_over(
            corpus.with_replies(
                union_all(replies_by_order), score_block, _SCORE_SCHEMA
            ),
            "scores",
        )


def count_ngrams(
    docs: DataFrame, *, order: int = 3, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Count the n-grams in ``docs``, producing a model table for ``score_with_ngram_counts``.

    Returns one row per n-gram up to ``order``: its length ``n``, its hash ``key``, its ``count``
    and its number of distinct ``successors``, which is 0 for the highest order. Tokenization and
    edge cases are handled as in ``score_texts``. Empty input returns no rows.
    """
    if order < 1:
        raise ValueError("order must be positive")
    with Workspace(docs.sparkSession) as workspace:
        corpus = _materialize_corpus(docs, F.lit(True), sizes, workspace)
        replies = union_all(_count_orders(corpus, order, workspace))
        ngrams = corpus.with_replies(
            replies, partial(_Block.first_ngrams, order=order), _NGRAM_SCHEMA
        )
        return workspace.hand_over(ngrams, "ngrams")


def score_with_ngram_counts(
    docs: DataFrame,
    ngrams: DataFrame,
    *,
    discount: float = 0.9,
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Score ``docs`` with a complete ``count_ngrams`` table, without reading the training texts.

    The result matches ``score_texts`` for non-training rows, including edge cases. The model is
    shuffled rather than broadcast, so it can be of any size. An empty model gives scores of 0.
    """
    if not 0 < discount < 1:
        raise ValueError("discount must be between 0 and 1")
    n_keys, order, train_tokens, n_types = ngrams.selectExpr(
        "count(1)",
        "coalesce(max(n), 1)",
        "coalesce(sum(count) FILTER (WHERE n = 1), 0)",
        "count_if(n = 1)",
    ).first()
    with Workspace(docs.sparkSession) as workspace:
        corpus = _materialize_corpus(docs, F.lit(False), sizes, workspace, n_keys)
        replies = union_all(
            workspace.keep(
                _lookup_ngram_counts(corpus, ngrams, n, order), f"counts of order {n}"
            )
            for n in range(1, order + 1)
        )
        score_block = partial(
            _Block.scores, model=_ModelStats(order, discount, train_tokens, n_types)
        )
        return workspace.hand_over(
            corpus.with_replies(replies, score_block, _SCORE_SCHEMA), "scores"
        )
