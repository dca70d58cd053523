"""Token budgets computed from an exact histogram of document lengths in tokens.

The corpus is tokenized once and only the counts per length are shuffled. Cumulative sums then give
totals, quantiles and the tokens retained under any context limit, without rereading the text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpstage.frames import create_metadata_df, aliased_columns
from dumpstage.llm.arrays import Batches
from dumpstage.llm.workspace import Workspace
from dumpstage.operators.ordered import with_prefix_sums

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 << 20

# GPT-2-style pre-tokenization, which splits the text before byte-level BPE merges are applied.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine overflows its stack on a piece of a million characters.
_MAX_SAFE_LENGTH = 500_000
_LENGTHS_PER_BUCKET = 128

_TokenCounter = Callable[[str], int]


def _make_tiktoken_counter(vocabulary: bytes) -> _TokenCounter:
    lines = map(bytes.split, vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    text_encoding, piece_encoding = (
        tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (_PRETOKENIZER_PATTERN, "(?s).+")
    )

    def count(text: str) -> int:
        if len(text) <= _MAX_SAFE_LENGTH:
            return len(text_encoding.encode_ordinary(text))
        return sum(
            len(piece_encoding.encode_ordinary(match[0]))
            for match in regex.finditer(_PRETOKENIZER_PATTERN, text)
        )

    return count


def _make_tokenizers_counter(vocabulary: bytes) -> _TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _make_sentencepiece_counter(vocabulary: bytes) -> _TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    return lambda text: len(processor.encode(text))


_COUNTER_FACTORIES = {
    ".tiktoken": _make_tiktoken_counter,
    ".json": _make_tokenizers_counter,
    ".model": _make_sentencepiece_counter,
}


def count_tokens(
    docs: DataFrame, vocabulary: str | os.PathLike | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row's full ``text``, without special tokens.

    ``vocabulary`` is a tiktoken, tokenizers or SentencePiece file on the driver, and defaults to
    ``DEFAULT_VOCABULARY`` in the TOKENIZER_DIR directory. Null or empty text has zero tokens.
    Duplicate rows and null IDs are preserved, and other columns are ignored.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if (
        path.suffix not in _COUNTER_FACTORIES
        or path.stat().st_size > MAX_VOCABULARY_BYTES
    ):
        raise ValueError(
            f"{path} is not a {', '.join(_COUNTER_FACTORIES)} file of a vocabulary's size"
        )
    make_counter = _COUNTER_FACTORIES[path.suffix]
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def count_batch_tokens(batches: Batches) -> Batches:
        count = make_counter(broadcast_vocabulary.value)
        for batch in batches:
            lengths = pa.array(
                [count(text.as_py() or "") for text in batch["text"]], pa.int64()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": lengths})

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
    return texts.mapInArrow(count_batch_tokens, "doc_id bigint, n_tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens`` in ``lengths``, or no rows for empty input.

    ``n_docs`` counts the documents of exactly that length. ``docs_from`` and ``tokens_from`` count
    the documents of at least that length and their tokens. ``quantile`` is the fraction of documents
    of at most that length, and ``truncated_tokens`` is the token total after truncating all
    documents to it. ``total_docs`` and ``total_tokens`` are repeated on every row.
    """
    with Workspace(lengths.sparkSession) as workspace:
        counts, totals = workspace.measure(
            lengths.groupBy("n_tokens").agg(*aliased_columns(n_docs="count(1)")),
            "lengths",
            total_docs="coalesce(sum(n_docs), 0)",
            total_tokens="coalesce(sum(n_docs * n_tokens), 0)",
        )
        cumulative = with_prefix_sums(
            counts,
            [],
            F.expr(f"-(n_tokens DIV {_LENGTHS_PER_BUCKET})"),
            [F.desc("n_tokens")],
            docs_above="n_docs",
            tokens_above="n_docs * n_tokens",
        ).withColumns(
            {name: F.lit(total).cast("bigint") for name, total in totals.items()}
        )
        histogram = cumulative.selectExpr(
            "n_tokens",
            "n_docs",
            "docs_above + n_docs AS docs_from",
            "tokens_above + n_docs * n_tokens AS tokens_from",
            "(total_docs - docs_above) / total_docs AS quantile",
            "total_tokens - tokens_above + docs_above * n_tokens AS truncated_tokens",
            "total_docs",
            "total_tokens",
        )
        return workspace.hand_over(histogram, "length histogram")


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_cut`` and ``tokens_kept`` for each ``context_limit``."""
    requested_limits = create_metadata_df(
        histogram.sparkSession, zip(set(limits)), "context_limit bigint"
    )
    over_limit_template = "coalesce(max({}) FILTER (WHERE n_tokens > context_limit), 0)"
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
        )
        .unionByName(requested_limits, allowMissingColumns=True)
        .groupBy("context_limit")
        .agg(
            *aliased_columns(
                docs_cut=over_limit_template.format("docs_from"),
                in_cut_docs=over_limit_template.format("tokens_from"),
                total="coalesce(max(total_tokens), 0)",
            )
        )
        .selectExpr(
            "context_limit",
            "docs_cut",
            "in_cut_docs - docs_cut * context_limit AS tokens_cut",
            "total - tokens_cut AS tokens_kept",
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens``, if any, whose quantile reaches each probability (``share``)."""
    return (
        histogram.withColumn(
            "share", F.explode(F.lit(list(probabilities)).cast("array<double>"))
        )
        .filter("quantile >= share")
        .groupBy("share")
        .agg(*aliased_columns(n_tokens="min(n_tokens)"))
    )
