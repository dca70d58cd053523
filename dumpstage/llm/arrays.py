"""NumPy and Arrow idioms for the work that a task does on its own rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# The multipliers of the SplitMix64 generator, and its increment.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers that spreads every bit over all bits."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hashes of pairs of hashes, in which order matters."""
    return mix64(first * _GOLDEN_GAMMA + second)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where each of consecutive stretches begins, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def slice_by_budget(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into slices within a budget. An item that exceeds it is a slice alone."""
    bounds, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Intervals in order, with each that starts at or before another's end merged into it."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    return starts[apart[:-1]], ends[apart[1:]]


def encode_varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from zero up at seven bits to a byte, and the bounds of each number's bytes."""
    lengths = np.ones(len(numbers), np.int8)
    for shift in range(7, int(numbers.max(initial=0)).bit_length(), 7):
        lengths += numbers >= 1 << shift
    bounds = lengths_to_offsets(lengths)
    packed = np.empty(bounds[-1], np.uint8)
    places = bounds[:-1]
    while len(numbers):
        more = numbers > 127
        packed[places] = numbers.astype(np.uint8) & 127 | more.view(np.uint8) << 7
        numbers = numbers[more] >> 7
        places = places[more] + 1
    return packed, bounds


def decode_varints(packed: bytes) -> np.ndarray:
    """The numbers that ``to_varints`` packed."""
    data = np.frombuffer(packed, np.uint8)
    places = np.flatnonzero(data < 128)
    numbers = data[places].astype(np.int64)
    longer = np.flatnonzero(data[places - 1] > 127)
    while len(longer):
        places[longer] -= 1
        numbers[longer] = numbers[longer] << 7 | data[places[longer]] & 127
        longer = longer[data[places[longer] - 1] > 127]
    return numbers


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An array's bytes between consecutive bounds, as a binary column."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_bytes_list(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The values of a text or binary column, with null as empty."""
    return (
        column.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists of numbers, with one row for each."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def rebatch_by_rows(batches: Iterable[pa.RecordBatch], max_rows: int) -> Batches:
    """The same rows, in batches of at most so many."""
    return (
        batch[i : i + max_rows]
        for batch in batches
        for i in range(0, len(batch), max_rows)
    )


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Batches:
    """The same rows, in batches whose ``text`` stays within a size unless one row exceeds it."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in slice_by_budget(sizes, max_bytes))
