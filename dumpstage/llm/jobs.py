"""Predefined corpus jobs. Each applies one operator to a whole table and reports on every row.

A job takes a Spark session and a directory containing the tables in ``dumpstage.llm.tables``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpstage.frames import aliased_columns
from dumpstage.llm.decontamination import SearchConfig, find_benchmark_passages
from dumpstage.llm.embedding_duplicates import group_similar_vectors
from dumpstage.llm.language_model import score_texts
from dumpstage.llm.minhash import MinHashConfig
from dumpstage.llm.mixing import Mixture, mix_sources, assign_round_robin_weights
from dumpstage.llm.near_duplicates import group_near_duplicates
from dumpstage.llm.personal_data import BASE_PII_KINDS, find_personal_data
from dumpstage.llm.quality import classify, train_classifier
from dumpstage.llm.repeats import remove_repeats
from dumpstage.llm.tables import read_corpus_table
from dumpstage.llm.token_counts import count_tokens, length_histogram
from dumpstage.llm.warc import read_warc, write_warc
from dumpstage.llm.workspace import Workspace
from dumpstage.operators.skew import balanced_join


def _is_held_out(n_folds: int) -> Column:
    """Return whether a row is in fold 1, based on the CRC32 of its id. Null ids are never held out."""
    return F.expr(f"crc32(binary(string(doc_id))) % {n_folds} <=> 1")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 80% of them.

    ``held_out`` marks the remaining 20%. ``base_score`` is the unigram model's score, and
    ``perplexity`` is the trigram model's per-token perplexity.
    """
    scores = score_texts(
        read_corpus_table(spark, data_dir, "documents"), ~_is_held_out(5)
    )
    return scores.selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        "* EXCEPT (doc_id, trains)",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with the quantile and truncated token total at each length.

    Uses the default vocabulary in the directory given by TOKENIZER_DIR.
    """
    return length_histogram(
        count_tokens(read_corpus_table(spark, data_dir, "documents"))
    )


def training_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture 1.5x the corpus size, with round-robin source weights 5, 2, 1 and up to 2 epochs."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, (5, 2, 1)), volume=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words ``training_mixture`` uses from each document, and its source's target."""
    return training_mixture(read_corpus_table(spark, data_dir, "documents")).usage()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is removed from each document when all repeated 400-byte substrings are dropped."""
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), 400
    ).selectExpr(
        "doc_id",
        "aggregate(removed, bigint(length(kept)), (n, run) -> n + run.end - run.start) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read back each page's record."""
    with Workspace(spark) as workspace:
        warc_dir = workspace.uri(workspace.new("warc"))
        write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
        records, metrics = workspace.measure(
            read_warc(spark, warc_dir).selectExpr(
                "* EXCEPT (payload, url, date)", "bigint(length(payload)) AS own_bytes"
            ),
            "records",
            n_gaps="count(gap_reason)",
        )
        if metrics["n_gaps"]:
            raise OSError(
                f"{metrics['n_gaps']} damaged stretches in archives written just now"
            )
        responses = records.filter("record_type = 'response'")
        originals = responses.selectExpr(
            "record_id AS refers_to",
            "page_id AS original",
            "own_bytes AS original_bytes",
        )
        revisits = balanced_join(
            records.filter("record_type = 'revisit'"), originals, ["refers_to"]
        )
        pages = responses.unionByName(revisits, allowMissingColumns=True).selectExpr(
            "page_id",
            "coalesce(own_bytes, original_bytes) AS payload_bytes",
            "substring_index(payload_digest, ':', -1) AS payload_digest",
            "record_type",
            "original AS refers_to",
        )
        return workspace.hand_over(pages, "archived pages")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using 80% Jaccard similarity on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(
        docs, MinHashConfig(shingle_words=4, percent=80)
    ).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word benchmark windows, and the items matched."""
    docs, items = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    coverage_expr = """aggregate(
        matches,
        named_struct('n', 0L, 'until', 0L),
        (so_far, match) -> named_struct(
            'n', so_far.n + greatest(match.end - greatest(match.start, so_far.until), 0),
            'until', greatest(match.end, so_far.until)))"""
    item_ids_expr = "array_sort(array_distinct(array_compact(matches.item_id)))"
    return find_benchmark_passages(docs, items, SearchConfig(window=10)).selectExpr(
        "doc_id",
        "n_words",
        f"{coverage_expr}.n AS n_hit",
        f"bigint(size({item_ids_expr})) AS n_items",
        f"sha2(array_join({item_ids_expr}, ','), 256) AS items_sha256",
        "size(matches) > 0 AS contaminated",
    )


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``label`` of each labelled ``doc_id``: 1 for good quality, otherwise 0."""
    return read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality. A third of the labels are ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_classifier(
        docs, quality_labels(spark, data_dir).filter(~_is_held_out(3))
    )
    return classify(docs, model).select(
        "doc_id",
        _is_held_out(3).alias("held_out"),
        "score",
        *aliased_columns(predicted="int(score >= 0.5)"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label, using a cosine threshold of 0.98."""
    return group_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"), 0.98)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts for the four base kinds."""
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    base_spans_expr = spans_template.format(
        f"filter(spans, s -> s.kind IN {BASE_PII_KINDS})"
    )
    return find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_PII_KINDS
        ),
        f"sha2({base_spans_expr}, 256) AS base_sha256",
        f"{spans_template.format('spans')} AS spans",
    )
