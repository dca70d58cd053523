"""Exact substring deduplication using a log-structured index of suffix arrays.

Each batch of documents gets a sparse suffix array, which is merge-joined against the arrays of
earlier batches. Two arrays covering the same number of batches are merged, like a carry in a binary
counter, so each entry is rewritten only a logarithmic number of times.

Each array is a table bucketed and sorted by suffix prefix (``head``), so the merge join shuffles
neither side. Only suffixes with equal prefixes ("ties") need the document text. Their contexts are
fetched, fully sorted and compared byte by byte, so a hash collision can never cause a removal.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import permutations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpstage.frames import estimate_size_bytes, aliased_columns, union_all
from dumpstage.functions.sql import literal
from dumpstage.llm.arrays import (
    Batches,
    rebatch_by_rows,
    rebatch_by_text_size,
    to_bytes_list,
    merge_intervals,
)
from dumpstage.llm.suffixes import PREFIX_BYTES, find_anchors, find_repeated_spans
from dumpstage.llm.workspace import STEP_SETTINGS, Workspace, digest, document_key
from dumpstage.operators.skew import balanced_join
from dumpstage.session import session_defaults
from dumpstage.storage.folders import FolderAllocator
from dumpstage.storage.journal import Journal
from dumpstage.storage.paths import Location, verbatim

MAX_GROUP_SIZE = 512
_BATCH_ROWS = 2048
_BATCH_BYTES = 2 << 20
_SPLIT_FACTOR = 8
_BYTES_PER_BUCKET = 32 << 20

_ENTRY_SCHEMA = """doc binary, start int, end int, place int, head binary, is_indexed boolean,
    is_tied boolean"""
_NUMBERED_ENTRY_SCHEMA = f"{_ENTRY_SCHEMA}, batch int, entry bigint"
_SUFFIX_COLUMNS = ["doc", "start", "end", "place"]
_SPAN_SCHEMA = "doc binary, start int, end int"
_CONTEXT_SCHEMA = f"{_SPAN_SCHEMA}, place int, context binary"
# Without this setting, Spark would skip the bucketed scan when merging levels.
_BUCKETED_SCAN_CONF = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}


class IndexLevel(NamedTuple):
    """A suffix array table and the number of batches it covers."""

    table: str
    n_batches: int


def _build_suffix_entries(batches: Batches, window: int) -> Batches:
    """Yield suffixes to index or known to be tied, plus known repeated spans with a null ``head``.

    Prefixes and contexts are deduplicated locally within chunks of a few megabytes, so even a
    passage shared by all documents adds only one entry per chunk to the suffix array.
    """
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        texts = to_bytes_list(batch["text"])
        anchors = find_anchors(texts, window)
        contexts, prefixes = {}, {}
        context_ids, prefix_ids = np.empty((2, len(anchors.text)), np.int64)
        for i, (text_idx, position, start, end) in enumerate(
            zip(*map(memoryview, anchors))
        ):
            context_ids[i] = contexts.setdefault(
                texts[text_idx][start:end], len(contexts)
            )
            prefix_ids[i] = prefixes.setdefault(
                texts[text_idx][position : position + PREFIX_BYTES], len(prefixes)
            )

        is_first = ~pd.Index(context_ids).duplicated()
        text_idx, position, start, end = (
            column[is_first].astype(np.int32) for column in anchors
        )
        prefix_index = pd.Index(prefix_ids[is_first])
        suffixes = pa.record_batch(
            {
                "doc": batch["doc"].take(text_idx),
                "start": start,
                "end": end,
                "place": position,
                "head": pa.array(prefixes, pa.binary()).take(prefix_ids[is_first]),
                "is_indexed": ~prefix_index.duplicated(),
                "is_tied": prefix_index.duplicated(keep=False),
            }
        )
        yield suffixes

        is_duplicate = pd.Index(context_ids).duplicated(keep=False)
        text_idx, _, start, end = (column[is_duplicate] for column in anchors)
        start, end = merge_intervals(text_idx << 32 | start, text_idx << 32 | end)
        spans = [
            batch["doc"].take(start >> 32),
            start.astype(np.int32),
            end.astype(np.int32),
        ]
        nulls = [
            pa.nulls(len(start), dtype) for dtype in suffixes.schema.types[len(spans) :]
        ]
        yield pa.record_batch(spans + nulls, suffixes.schema)


def _extract_contexts(batches: Batches) -> Batches:
    """Extract the context of each tie. Spark's substring would copy the full text once per tie."""
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        texts, parent_indices = to_bytes_list(batch["text"]), pc.list_parent_indices(
            batch["ties"]
        )
        ties = pa.RecordBatch.from_struct_array(batch["ties"].flatten())
        spans = zip(
            parent_indices.to_numpy(), ties["start"].to_numpy(), ties["end"].to_numpy()
        )
        contexts = pa.array(
            [texts[text_idx][start:end] for text_idx, start, end in spans], pa.binary()
        )
        yield ties.add_column(
            0, "doc", batch["doc"].take(parent_indices)
        ).append_column("context", contexts)


def _rebatch_by_group(batches: Batches, n_rows: int) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``group`` into tables of about ``n_rows`` without splitting a group."""
    buffered = []
    for batch in rebatch_by_rows(batches, n_rows):
        rows = pa.Table.from_batches([*buffered, batch])
        last_group_start = rows["group"].index(rows["group"][-1]).as_py()
        buffered = rows[last_group_start:].to_batches()
        if last_group_start:
            yield rows[:last_group_start]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _compare_contexts(batches: Batches, window: int) -> Batches:
    for rows in _rebatch_by_group(batches, _BATCH_ROWS):
        context_starts = rows["start"].to_numpy()
        anchor_offsets = rows["place"].to_numpy() - context_starts
        row_indices, *span_bounds = find_repeated_spans(
            to_bytes_list(rows["context"]), anchor_offsets, window
        )
        start, end = (
            (context_starts[row_indices] + offset).astype(np.int32)
            for offset in span_bounds
        )
        docs = rows["doc"].combine_chunks().take(row_indices)
        yield pa.record_batch({"doc": docs, "start": start, "end": end})


def _select_binary_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", document_key().alias("doc"), F.col("text").cast("binary")
    )


class SuffixIndex:
    """An incremental suffix array index over document batches. Use as a context manager.

    ``min_bytes`` is the minimum length of a repeat. ``n_buckets`` is the number of buckets, and
    therefore tasks, per array; it defaults to the session's shuffle partitions. No task compares
    more than about ``max_group`` tied suffixes at once.

    Without a ``folder``, the index is deleted on exit. With one, each batch is committed there
    atomically, and a later run resumes from the last commit with the same bucket count. Arrays
    from earlier runs stay on disk after a merge replaces them; the latest state lists the live ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        min_bytes: int = 400,
        n_buckets: int | None = None,
        max_group: int = MAX_GROUP_SIZE,
        *,
        folder: Location | None = None,
    ):
        if min_bytes < PREFIX_BYTES:
            raise ValueError(f"repeats must have at least {PREFIX_BYTES} bytes")
        self.spark = spark
        self.min_bytes = min_bytes
        self.max_group = max_group
        self.n_buckets = n_buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.levels: list[IndexLevel] = []
        self._work = Workspace(spark)
        self._store = self._work if folder is None else FolderAllocator(spark, folder)
        self._journal = None if folder is None else Journal(self._store.uri("states"))
        # The folder of each suffix array table, and one folder per batch for the ties it introduced.
        self._folders: dict[str, str] = {}
        self._ties: list[str] = []
        if verbatim(self._store.root) != self._store.root:
            raise ValueError(
                f"a bucketed table cannot lie under {self._store.root}: wildcards"
            )
        if self._journal and (state := self._journal.latest()[1]):
            self._reopen(state)

    def __enter__(self) -> SuffixIndex:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._drop_replaced()
        for level in self.levels:
            self.spark.sql(f"DROP TABLE IF EXISTS {level.table}")
        self._work.clear()

    def add(self, docs: DataFrame) -> None:
        """Index a batch (``doc_id``, ``text``) and record ties within it and with existing levels."""
        with self._store.undone_on_failure():
            new_level, ties_folder = self._scanned(docs)
            levels = [*self.levels]
            levels_to_merge = [new_level]
            while levels and levels[-1].n_batches == sum(
                level.n_batches for level in levels_to_merge
            ):
                levels_to_merge.append(levels.pop())
            self._commit(
                [*levels, self._merged(levels_to_merge)], [*self._ties, ties_folder]
            )
        self._drop_replaced()

    def _scanned(self, docs: DataFrame) -> tuple[IndexLevel, str]:
        """Build a batch's suffix array and find its ties. Return the new level and the ties folder."""
        eligible_docs = (
            _select_binary_texts(docs)
            .where(F.length("text") >= self.min_bytes)
            .drop("doc_id")
        )
        entries = eligible_docs.mapInArrow(
            partial(_build_suffix_entries, window=self.min_bytes), _ENTRY_SCHEMA
        )
        id_columns = aliased_columns(
            batch=str(len(self._ties)), entry="monotonically_increasing_id()"
        )
        entries = self._work.keep(entries.select("*", *id_columns), "suffixes")
        new_level = self._sorted(entries.where("is_indexed"), 1)

        new_array = self.spark.table(new_level.table)
        has_duplicate_prefix = F.count("*").over(Window.partitionBy("head")) > 1
        tie_dfs = [entries.where("is_tied IS NOT FALSE")]
        tie_dfs.append(
            new_array.withColumn("is_tied", has_duplicate_prefix).where("is_tied")
        )
        for existing_array in (self.spark.table(level.table) for level in self.levels):
            for left, right in permutations((new_array, existing_array)):
                tie_dfs.append(left.join(right.hint("merge"), "head", "left_semi"))
        ties_folder, _ = self._store.write(union_all(tie_dfs), "ties")
        self._work.release(entries)
        return new_level, ties_folder

    def repeated_spans(self, docs: DataFrame) -> DataFrame:
        """Return byte ranges (``doc``, ``start``, ``end``) whose union covers exactly the repeats.

        ``docs`` must be the rows of all batches added so far. Ranges may overlap, and the result
        is only valid for the lifetime of the index.
        """
        workspace, window = self._work, self.min_bytes
        # Two entries for the same position come from duplicate rows, which repeat each other.
        is_duplicate_expr = "min(batch) < max(batch) OR min(entry) < max(entry)"
        entries = self._store.read(_NUMBERED_ENTRY_SCHEMA, *self._ties)
        ties = (
            entries.where("head IS NOT NULL")
            .groupBy(*_SUFFIX_COLUMNS)
            .agg(*aliased_columns(twice=is_duplicate_expr))
        )
        ties = workspace.keep(ties, "all ties")
        known_repeats = entries.where("head IS NULL"), ties.where("twice")
        spans = [df.select("doc", "start", "end") for df in known_repeats]
        texts = (
            _select_binary_texts(docs)
            .where(F.length("text") >= window)
            .dropDuplicates(["doc"])
        )
        ties_by_doc = ties.groupBy("doc").agg(
            *aliased_columns(ties="collect_list(struct(start, end, place))")
        )
        pending = ties_by_doc.join(texts, "doc").mapInArrow(
            _extract_contexts, _CONTEXT_SCHEMA
        )
        band_width = window - PREFIX_BYTES + 1
        while True:
            pending = workspace.keep(
                self._in_groups(pending, band_width), "tied suffixes"
            )
            large_groups = (
                pending.groupBy("group").count().where(F.col("count") > self.max_group)
            )
            large_groups, metrics = workspace.measure(
                large_groups, "large groups", n="count(1)"
            )
            join_large_groups = partial(
                balanced_join,
                pending,
                large_groups,
                ["group"],
                counted_in=large_groups,
                weight="count",
            )
            small_group_rows = (
                join_large_groups("left_anti")
                .repartition("group")
                .sortWithinPartitions("group")
            )
            matched_spans = small_group_rows.mapInArrow(
                partial(_compare_contexts, window=window), _SPAN_SCHEMA
            )
            spans.append(workspace.keep(matched_spans, "repeats"))
            if not metrics["n"]:
                workspace.release(pending)
                return union_all(spans)
            large_group_rows = workspace.keep(
                join_large_groups("left_semi").drop("group"), "crowded suffixes"
            )
            workspace.release(pending)
            pending, duplicate_spans = self._without_copies(large_group_rows)
            spans.append(duplicate_spans)
            if band_width == 1:
                return union_all(spans)
            band_width = -(-band_width // _SPLIT_FACTOR)

    def _without_copies(self, ties: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Deduplicate by context. Return one suffix per context and the spans of all duplicates.

        Identical contexts repeat in full, so further splitting would only multiply their rows
        without separating them. One is kept because other contexts may share some of its windows.
        """
        first_suffix_expr = f"min(struct({', '.join(_SUFFIX_COLUMNS)}))"
        deduplicated = ties.groupBy("context").agg(
            *aliased_columns(one=first_suffix_expr, is_alone="count(1) = 1")
        )
        deduplicated = self._work.keep(
            deduplicated.select("one.*", "context", "is_alone"), "contexts"
        )
        duplicates = ties.join(
            deduplicated.where("is_alone"), _SUFFIX_COLUMNS, "left_anti"
        )
        return deduplicated.drop("is_alone"), duplicates.select("doc", "start", "end")

    def _in_groups(self, ties: DataFrame, band_width: int) -> DataFrame:
        """Split contexts into bands of ``band_width`` by how far before the anchor each window starts.

        The ``group`` key hashes the band number and the bytes common to all windows in the band,
        so only segments in the same group can have equal windows. Narrower bands share more bytes
        and produce smaller groups. At a width of one, each group is a single window.
        """
        window = self.min_bytes
        bands_expr = f"sequence((place + {window} - end) DIV {band_width}, (place - start) DIV {band_width})"
        segments = ties.selectExpr("*", f"explode({bands_expr}) AS band").select(
            "*",
            *aliased_columns(
                latest=f"int(place - band * {band_width})",
                earliest=f"greatest(latest - {band_width - 1}, place - {window - PREFIX_BYTES})",
                new_start="greatest(start, earliest)",
                new_end=f"least(end, latest + {window})",
            ),
        )

        def slice_context(start: str, end: str) -> Column:
            return F.expr(f"substring(context, {start} - start + 1, {end} - {start})")

        shared_bytes = slice_context("latest", f"earliest + {window}")
        return segments.select(
            "doc",
            "place",
            slice_context("new_start", "new_end").alias("context"),
            digest(F.concat(F.expr("binary(concat(band, ':'))"), shared_bytes)).alias(
                "group"
            ),
            *aliased_columns(start="new_start", end="new_end"),
        )

    def _sorted(self, entries: DataFrame, n_batches: int) -> IndexLevel:
        table = f"suffix_array_{uuid.uuid4().hex}"
        self._folders[table] = self._store.new("suffix array")
        writer = entries.repartition(self.n_buckets, "head").write.format("parquet")
        with session_defaults(self.spark, STEP_SETTINGS | _BUCKETED_SCAN_CONF):
            writer.bucketBy(self.n_buckets, "head").sortBy("head").saveAsTable(
                table, path=self._store.uri(self._folders[table])
            )
        return IndexLevel(table, n_batches)

    def _merged(self, levels: list[IndexLevel]) -> IndexLevel:
        if len(levels) == 1:
            return levels[0]
        tables, batch_counts = zip(*levels)
        # Spark unions filtered scans bucket by bucket, but concatenates the partitions of bare scans.
        arrays = (self.spark.table(table).where("is_indexed") for table in tables)
        return self._sorted(union_all(arrays), sum(batch_counts))

    def _commit(self, levels: list[IndexLevel], ties_folders: list[str]) -> None:
        if self._journal:
            arrays = [(self._folders[table], n_batches) for table, n_batches in levels]
            index_config = {"min_bytes": self.min_bytes, "n_buckets": self.n_buckets}
            self._journal.commit(
                len(self._ties),
                {**index_config, "arrays": arrays, "ties": ties_folders},
            )
        self.levels, self._ties = levels, ties_folders

    def _reopen(self, state: dict) -> None:
        if state["min_bytes"] != self.min_bytes:
            raise ValueError(
                f"the stored index is one of repeats of {state['min_bytes']} bytes"
            )
        self.n_buckets, self._ties = state["n_buckets"], state["ties"]
        for folder, n_batches in state["arrays"]:
            table = f"suffix_array_{uuid.uuid4().hex}"
            self.spark.sql(
                f"""CREATE TABLE {table} ({_NUMBERED_ENTRY_SCHEMA}) USING parquet
                CLUSTERED BY (head) SORTED BY (head) INTO {self.n_buckets} BUCKETS
                LOCATION {literal(self._store.uri(folder))}"""
            )
            self._folders[table] = folder
            self.levels.append(IndexLevel(table, n_batches))

    def _drop_replaced(self) -> None:
        for table in self._folders.keys() - {level.table for level in self.levels}:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self._store.discard(self._folders.pop(table))


def _remove_spans(batches: Batches) -> Batches:
    span_type = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        texts, removed_spans = to_bytes_list(batch["text"]), [
            [] for _ in range(len(batch))
        ]
        for i in np.flatnonzero(batch["starts"].is_valid()):
            starts, ends = merge_intervals(
                *(batch[c][i].values.to_numpy() for c in ("starts", "ends"))
            )
            texts[i] = b"".join(
                texts[i][a:b] for a, b in zip([0, *ends], [*starts, None])
            )
            removed_spans[i] = list(zip(starts, ends))
        columns = (
            batch["doc_id"],
            pa.array(removed_spans, pa.list_(span_type)),
            pa.array(texts, pa.binary()),
        )
        yield pa.record_batch([*columns], ["doc_id", "removed", "kept"])


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    n_batches: int = 4,
    max_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Remove all occurrences of every repeated substring of at least ``min_bytes`` bytes.

    Occurrences may be in the same document and may overlap. For each row of ``docs``, returns its
    ``doc_id``, the maximal ``removed`` ranges (``start``, ``end``) as UTF-8 byte offsets, and the
    ``kept`` bytes. ``kept`` is binary because a range may end inside a multi-byte character.

    Null text is treated as empty, and duplicate rows count as repeats of each other. Null IDs are
    preserved, other columns are ignored, and empty input returns no rows. The result does not
    depend on ``n_batches``, the number of batches used to build the index.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    spark = docs.sparkSession
    # AQE cannot coalesce buckets, so use fewer buckets than shuffle partitions for a small corpus.
    target_buckets = (
        spark.sparkContext.defaultParallelism
        + estimate_size_bytes(docs) // _BYTES_PER_BUCKET
    )
    n_buckets = min(target_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    with SuffixIndex(spark, min_bytes, n_buckets, max_group) as index:
        for batch_id in range(n_batches):
            index.add(docs.where(F.pmod(F.xxhash64("doc_id"), n_batches) == batch_id))
        spans = (
            index.repeated_spans(docs)
            .groupBy("doc")
            .agg(*aliased_columns(spans="collect_set(struct(start, end))"))
            .selectExpr("doc", "spans.start AS starts", "spans.end AS ends")
        )
        spans = Workspace(spark).keep(spans, "repeated spans")
    schema = "doc_id bigint, removed array<struct<start: int, end: int>>, kept binary"
    return balanced_join(_select_binary_texts(docs), spans, ["doc"]).mapInArrow(
        _remove_spans, schema
    )
