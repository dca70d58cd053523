"""Test token length histogram statistics against values computed directly from the documents."""

import math
import os
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from dumpstage.llm import jobs, token_counts
from tests.llm.corpus import make_documents_df, edge_case_documents, read_stored_rows
from tests.support import assert_rows_equal


def vocabulary(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def length_of():
    tokenizer = Tokenizer.from_file(str(vocabulary("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def expected_histogram(lengths):
    for n in set(lengths):
        tail_lengths = [length for length in lengths if length >= n]
        cdf = sum(length <= n for length in lengths) / len(lengths)
        truncated_total = sum(min(length, n) for length in lengths)
        yield n, lengths.count(n), len(tail_lengths), sum(
            tail_lengths
        ), cdf, truncated_total, len(lengths), sum(lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_token_counts_match_full_text_encoding(spark, length_of, name):
    rows = [
        *edge_case_documents(),
        (1, "<|endoftext|>"),
        (2, "it's" + " " * 1_100_000 + "far  \n away"),
    ]
    lengths_df = token_counts.count_tokens(
        make_documents_df(spark, rows), vocabulary(name)
    )
    assert_rows_equal(lengths_df, [(doc_id, length_of(text)) for doc_id, text in rows])


def test_supports_sentencepiece_and_rejects_unknown_formats(spark):
    rows = edge_case_documents()
    model_path = vocabulary("piece_bpe_32k.model")
    encode = sentencepiece.SentencePieceProcessor(model_file=str(model_path)).encode
    lengths_df = token_counts.count_tokens(make_documents_df(spark, rows), model_path)
    assert_rows_equal(
        lengths_df, [(doc_id, len(encode(text or ""))) for doc_id, text in rows]
    )
    with pytest.raises(ValueError, match="README"):
        token_counts.count_tokens(
            make_documents_df(spark, rows), vocabulary("README.md")
        )


@pytest.mark.parametrize(
    "lengths", [[], [0, 0, 5, 5, 5, 1023, 1024, 1025, 70_000, 2**33]]
)
def test_histogram_gives_exact_truncated_totals_and_quantiles(spark, lengths):
    histogram_df = token_counts.length_histogram(
        spark.createDataFrame(zip(lengths), "n_tokens long")
    )
    assert_rows_equal(histogram_df, expected_histogram(lengths))
    limits = [0, 3, 5, 1024, 2**34]
    assert_rows_equal(
        token_counts.truncated_totals(histogram_df, limits),
        [
            (
                limit,
                sum(n > limit for n in lengths),
                sum(max(n - limit, 0) for n in lengths),
                sum(truncated_lengths),
            )
            for limit in limits
            for truncated_lengths in [[min(n, limit) for n in lengths]]
        ],
    )
    probabilities = [0.1, 0.2, 0.25, 0.5, 0.99, 1.0]
    expected = [
        (q, lengths[math.ceil(q * len(lengths)) - 1]) for q in probabilities if lengths
    ]
    assert_rows_equal(
        token_counts.length_quantiles(histogram_df, probabilities), expected
    )


def test_token_length_histogram_job_matches_reference(spark, data_dir, length_of):
    lengths = [
        length_of(text) for (text,) in read_stored_rows(data_dir, "documents", "text")
    ]
    assert_rows_equal(
        jobs.token_length_histogram(spark, data_dir), expected_histogram(lengths)
    )
