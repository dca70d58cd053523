"""Detect benchmark contamination in a corpus using a positional inverted index.

The index is partitioned by document. Each row is a segment that stores the terms of a few megabytes
of documents, along with their positions. Frequent terms are therefore spread across all segments,
and neither indexing nor searching shuffles postings. Phrase queries start from the rarest term:
its positions are shifted by the term's offset and intersected with those of the next rarest term.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpstage.frames import aliased_columns, union_all
from dumpstage.llm.arrays import (
    Batches,
    rebatch_by_rows,
    rebatch_by_text_size,
    to_bytes_list,
    decode_varints,
    lengths_to_segment_ids,
    slice_by_budget,
    concat_ranges,
    encode_varints,
    merge_intervals,
)
from dumpstage.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words
from dumpstage.llm.workspace import Workspace, document_key, unique_column_name
from dumpstage.operators.ordered import with_prefix_sums
from dumpstage.operators.skew import balanced_join

SEGMENT_BYTES = 4 << 20
_CANDIDATE_BATCH_SIZE = 1 << 18

_SEGMENT_SCHEMA = """doc_ids array<bigint>, docs array<binary>, bounds binary, terms binary,
    postings binary"""
_MATCH_SCHEMA = """segment bigint, place bigint, doc_id bigint, doc binary, n_words bigint,
    matches array<struct<start: bigint, end: bigint, item_id: string>>"""


@dataclass(frozen=True)
class SearchConfig:
    """Match criteria and block size for a benchmark search.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. It
    matches a document that contains those words in order, with at most ``slop`` extra words between
    them. Items are broadcast in blocks of ``block_bytes``; a block's last item may exceed the limit.
    """

    window: int = 10
    slop: int = 0
    block_bytes: int = 2 << 20


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build index segments for ``docs`` (``doc_id``, ``text``). Materialize them before searching.

    ``postings`` holds the sorted values of ``term * segment word count + position``, delta-encoded.
    """

    def build_segments(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, segment_bytes):
            words = split_words(to_bytes_list(batch["text"]), NOT_ALPHANUMERIC)
            n_words = len(words.ids)
            postings = np.sort(
                words.ids.astype(np.int64) * n_words + np.arange(n_words)
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "docs": pa.ListArray.from_arrays([0, len(batch)], batch["doc"]),
                    "bounds": [words.bounds.tobytes()],
                    "terms": [b" ".join(to_bytes_list(words.vocabulary))],
                    "postings": [
                        encode_varints(np.diff(postings, prepend=0))[0].tobytes()
                    ],
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), document_key().alias("doc"), "text"
    )
    segments = texts.mapInArrow(build_segments, _SEGMENT_SCHEMA)
    return segments.withColumn("segment", F.monotonically_increasing_id())


class _IndexSegment:
    """A single index segment, decoded for searching."""

    def __init__(self, row: pa.RecordBatch):
        self.bounds = np.frombuffer(row["bounds"][0].as_py(), np.int64)
        self.n_words = int(self.bounds[-1])
        self.terms = (
            pc.split_pattern(row["terms"], b" ").flatten().cast(pa.large_binary())
        )
        postings = np.cumsum(decode_varints(row["postings"][0].as_py()))
        # Pad with sentinels so that a lookup past either end returns a posting too distant to match.
        self.postings = np.concatenate(([-1 << 60], postings, [1 << 60]))

    def _nearest(
        self, terms: np.ndarray, positions: np.ndarray, forwards: bool = True
    ) -> np.ndarray:
        """Return each term's next (or previous) position, inclusive; out of range if there is none."""
        base = terms * self.n_words
        indices = np.searchsorted(
            self.postings, base + positions, "left" if forwards else "right"
        )
        return self.postings[indices - (not forwards)] - base

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the phrase index and first and last positions of matches of equal-length phrases."""
        term_bounds = np.searchsorted(
            self.postings, np.arange(len(self.terms) + 1) * self.n_words
        )
        by_rarity = np.argsort(np.diff(term_bounds)[phrases], axis=1)
        rarest = phrases[np.arange(len(phrases)), by_rarity[:, 0]]
        counts = term_bounds[rarest + 1] - term_bounds[rarest]
        for chunk in slice_by_budget(counts, _CANDIDATE_BATCH_SIZE):
            phrase_idx = lengths_to_segment_ids(counts[chunk]) + chunk.start
            anchor = (
                self.postings[concat_ranges(term_bounds[rarest[chunk]], counts[chunk])]
                % self.n_words
            )
            for rank in range(1, phrases.shape[1]):
                offset = by_rarity[phrase_idx, rank]
                expected = anchor + offset - by_rarity[phrase_idx, 0]
                within_slop = (
                    self._nearest(phrases[phrase_idx, offset], expected - slop)
                    <= expected + slop
                )
                phrase_idx = phrase_idx[within_slop]
                anchor = anchor[within_slop]
            first = anchor - by_rarity[phrase_idx, 0]
            last = first + phrases.shape[1] - 1
            if slop:
                first, last = self._tightest(
                    phrases[phrase_idx], by_rarity[phrase_idx, 0], anchor
                )
            first_doc, last_doc = np.searchsorted(self.bounds, (first, last), "right")
            within_doc = (first >= 0) & (last < self.n_words) & (first_doc == last_doc)
            is_match = within_doc & (last - first < phrases.shape[1] + slop)
            yield phrase_idx[is_match], first[is_match], last[is_match]

    def _tightest(
        self, phrases: np.ndarray, offset: np.ndarray, anchor: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find minimal spans: scan to the earliest end, back to the latest start, then forward again."""
        length = phrases.shape[1]

        def advance(column: int, positions: np.ndarray, direction: int) -> np.ndarray:
            nearest = self._nearest(
                phrases[:, column], positions + direction, forwards=direction > 0
            )
            return nearest.clip(-1, self.n_words)

        for column in range(length):
            anchor = np.where(column > offset, advance(column, anchor, 1), anchor)
        for column in reversed(range(length - 1)):
            anchor = advance(column, anchor, -1)
        last = anchor
        for column in range(1, length):
            last = advance(column, last, 1)
        return anchor, last


def _extract_windows(items: TokenizedTexts, window: int) -> list[np.ndarray]:
    """Return one array per window length, with distinct rows of item index followed by word ids."""
    item_lengths = np.diff(items.bounds)
    window_lengths = np.minimum(item_lengths, window)
    windows_by_length = []
    for length in np.unique(window_lengths[window_lengths > 0]):
        counts = np.where(window_lengths == length, item_lengths - length + 1, 0)
        word_ids = items.ids[
            concat_ranges(items.bounds[:-1], counts)[:, None] + np.arange(length)
        ]
        windows_by_length.append(
            np.unique(
                np.column_stack((lengths_to_segment_ids(counts), word_ids)), axis=0
            )
        )
    return windows_by_length


def _match_block(batches: Batches, block: Broadcast, search: SearchConfig) -> Batches:
    item_ids, texts = block.value
    items = split_words(texts, NOT_ALPHANUMERIC)
    windows_by_length = _extract_windows(items, search.window)
    for row in rebatch_by_rows(batches, 1):
        segment = _IndexSegment(row)
        term_ids = (
            pc.index_in(items.vocabulary, segment.terms)
            .fill_null(-1)
            .cast("int64")
            .to_numpy()
        )
        # Offset each item into a disjoint range so that matches of different items are never merged.
        stride = segment.n_words + 1
        spans = (np.empty(0, np.int64),) * 2
        for windows in windows_by_length:
            windows = windows[(term_ids[windows[:, 1:]] >= 0).all(axis=1)]
            for phrase_idx, *endpoints in segment.occurrences(
                term_ids[windows[:, 1:]], search.slop
            ):
                spans = merge_intervals(
                    *np.hstack((spans, windows[phrase_idx, 0] * stride + endpoints))
                )
        order = np.argsort(spans[0] % stride, kind="stable")
        (item_idx, first), last = (
            np.divmod(spans[0][order], stride),
            spans[1][order] % stride,
        )
        match_offsets = np.searchsorted(first, segment.bounds)
        doc_start = np.repeat(segment.bounds[:-1], np.diff(match_offsets))
        matches = pa.StructArray.from_arrays(
            [first - doc_start, last + 1 - doc_start, item_ids.take(item_idx)],
            ["start", "end", "item_id"],
        )
        n_docs = len(segment.bounds) - 1
        yield pa.record_batch(
            {
                "segment": pa.repeat(row["segment"][0], n_docs),
                "place": np.arange(n_docs),
                "doc_id": row["doc_ids"].flatten(),
                "doc": row["docs"].flatten(),
                "n_words": np.diff(segment.bounds),
                "matches": pa.ListArray.from_arrays(
                    match_offsets.astype(np.int32), matches
                ),
            }
        )


def _iter_item_blocks(
    items: DataFrame, block_bytes: int, workspace: Workspace
) -> Iterator[pa.Table]:
    """Yield the items in one or more blocks of bounded size."""
    size_expr = "octet_length(concat_ws(' ', item_id, text)) + 8"
    items = workspace.keep(
        items.selectExpr("string(item_id) AS item_id", "text"), "items"
    )
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(1024))
    items, metrics = workspace.measure(
        with_prefix_sums(items, [], bucket, ["item_id"], offset=size_expr),
        "item blocks",
        last=f"coalesce(max(offset), 0) DIV {block_bytes}",
    )
    for block_idx in range(metrics["last"] + 1):
        yield items.filter(f"offset DIV {block_bytes} = {block_idx}").toArrow()


def search_index(
    index: DataFrame, items: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Search a materialized index for the windows of ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, the document key ``doc``, ``n_words`` and ``matches`` for every indexed row.
    Each match is a zero-based word range, from ``start`` to ``end`` (exclusive), covered by
    overlapping windows of item ``item_id``. Matches are sorted and item ids are cast to strings.
    With slop, only minimal occurrences (those containing no shorter one) count.

    Null or empty documents and items have no words. Duplicate documents each get a row, duplicate
    items count once, and null ids stay null. Other columns are ignored. If ``items`` is empty, no
    document has a match.
    """
    with Workspace(index.sparkSession) as workspace:
        block_results = []
        for block in _iter_item_blocks(items, search.block_bytes, workspace):
            broadcast_block = workspace.spark.sparkContext.broadcast(
                (block["item_id"].combine_chunks(), to_bytes_list(block["text"]))
            )
            match_fn = partial(_match_block, block=broadcast_block, search=search)
            matches = index.mapInArrow(match_fn, _MATCH_SCHEMA)
            # The first block's result includes every document, so later blocks only need to add hits.
            matches = matches.filter("size(matches) > 0") if block_results else matches
            block_results.append(workspace.keep(matches, "hits"))
            broadcast_block.destroy()
        doc_matches = (
            union_all(block_results)
            .groupBy("segment", "place", "doc_id", "doc", "n_words")
            .agg(*aliased_columns(matches="sort_array(flatten(collect_list(matches)))"))
        )
        dedup_expr = "filter(matches, (match, i) -> NOT match <=> get(matches, i - 1)) AS matches"
        return workspace.hand_over(
            doc_matches.selectExpr("doc_id", "doc", "n_words", dedup_expr), "matches"
        )


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Build a temporary index of ``docs`` and run ``search_index`` on it."""
    with Workspace(docs.sparkSession) as workspace:
        return search_index(
            workspace.keep(build_index(docs), "positional index"), items, search
        )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop documents that contain a window of any benchmark item, preserving all columns."""
    join_key = unique_column_name(docs, "doc")
    doc_matches = find_benchmark_passages(docs, items, search).withColumnRenamed(
        "doc", join_key
    )
    contaminated = doc_matches.filter("size(matches) > 0").select(join_key).distinct()
    contaminated = Workspace(docs.sparkSession).keep(contaminated, "contaminated")
    keyed_docs = docs.withColumn(join_key, document_key())
    return balanced_join(
        keyed_docs, contaminated, [join_key], "left_anti", counted_in=doc_matches
    ).drop(join_key)
