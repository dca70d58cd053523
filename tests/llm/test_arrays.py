"""Property-based tests comparing the array helpers with plain Python."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from dumpstage.llm import arrays
from dumpstage.llm.words import split_words
from tests.llm.corpus import words


@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_varints_round_trip(numbers):
    encoded, offsets = arrays.encode_varints(np.array(numbers, np.int64))
    assert arrays.decode_varints(encoded.tobytes()).tolist() == numbers
    assert np.diff(offsets).tolist() == [
        max(1, -(-n.bit_length() // 7)) for n in numbers
    ]


@given(st.lists(st.tuples(st.integers(0, 60), st.integers(1, 9))))
def test_merged_intervals_preserve_coverage_and_are_disjoint(intervals):
    starts, lengths = np.array(intervals, int).reshape(-1, 2).T
    merged_starts, merged_ends = arrays.merge_intervals(starts, starts + lengths)
    assert {*arrays.concat_ranges(merged_starts, merged_ends - merged_starts)} == {
        *arrays.concat_ranges(starts, lengths)
    }
    assert (merged_starts[1:] > merged_ends[:-1]).all()


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_items_within_budget(weights):
    chunks = [
        weights[chunk_slice]
        for chunk_slice in arrays.slice_by_budget(np.array(weights, int), 20)
    ]
    assert sum(chunks, []) == weights
    assert all(sum(chunk) <= 20 or len(chunk) == 1 for chunk in chunks)


@given(st.lists(st.text("aAÉ \t\n\x00 😀")))
def test_split_words_splits_on_ascii_whitespace(texts):
    tokenized = split_words([text.encode() for text in texts])
    tokens = [
        word.decode() for word in tokenized.vocabulary.take(tokenized.ids).to_pylist()
    ]
    tokens_per_text = [
        tokens[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]
    assert tokens_per_text == [words(text) for text in texts]
