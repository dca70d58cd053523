"""Which suffixes a sparse suffix array holds, and how tied suffixes are compared in full.

A window is a string of the least length that counts as a repeat. Its anchor is the place in it
where the head, a short string of fixed length, has the least hash. Equal windows have their anchors
at the same offset, so a suffix array of the anchors alone misses no repeat (Grabowski and
Raniszewski, "Sampled Suffix Array with Minimizers", 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from dumpstage.llm.arrays import lengths_to_offsets, mix64

PREFIX_BYTES = 32
_HASH_MULTIPLIERS = mix64(np.arange(3)) | 1
# Process windows in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class Anchors(NamedTuple):
    """Anchor positions by text. All windows from ``start`` to ``end`` share the anchor at ``place``."""

    text: np.ndarray
    place: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _compute_window_anchors(data: bytes, window: int) -> np.ndarray:
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * _HASH_MULTIPLIERS[0]
    for multiplier, shift in zip(
        _HASH_MULTIPLIERS[1:], (PREFIX_BYTES // 4, PREFIX_BYTES // 2)
    ):
        hashes = (hashes[:-shift] ^ hashes[:-shift] >> 29) * multiplier + hashes[shift:]
    # Store the position in the low bits so that ties resolve to the leftmost minimum hash.
    position_mask = np.uint64((1 << 32) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    n_candidates = window - PREFIX_BYTES + 1
    while step := min(covered, n_candidates - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & position_mask).view(np.int64)


def find_anchors(texts: Sequence[bytes], window: int) -> Anchors:
    """Return the anchors of all windows. Each text must be at least one window long."""
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    run_starts, run_anchors, prev_anchor = [], [], -1
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_SIZE):
        anchors = chunk_start + _compute_window_anchors(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window - 1], window
        )
        changes = np.flatnonzero(np.diff(anchors, prepend=prev_anchor))
        run_starts.append(chunk_start + changes)
        run_anchors.append(anchors[changes])
        prev_anchor = anchors[-1]
    run_starts = np.concatenate(run_starts)
    run_anchors = np.concatenate(run_anchors)
    # Split the runs where each text's windows begin and end, and drop runs that cross texts.
    window_stops = offsets[1:] - window + 1
    boundaries = np.union1d(run_starts, np.append(offsets[:-1], window_stops))
    text_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_text = boundaries[:-1] < window_stops[text_ids]
    text_ids = text_ids[in_text]
    starts = boundaries[:-1][in_text]
    stops = boundaries[1:][in_text]
    positions = run_anchors[np.searchsorted(run_starts, starts, "right") - 1]
    text_starts = offsets[text_ids]
    return Anchors(
        text_ids,
        positions - text_starts,
        starts - text_starts,
        stops - 1 + window - text_starts,
    )


def _prefix_group_ids(
    strings: Sequence[bytes], lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return a group ID per string and prefix length, shared by strings with equal prefixes.

    Such strings are adjacent in sorted order, and a group ends where the longest common prefix
    (LCP) of two neighbours is shorter than the prefix length.
    """
    padded = np.array(strings, f"S{width + 1}")
    order = np.argsort(padded, kind="stable")
    sorted_bytes = padded[order].view(np.uint8).reshape(len(strings), -1)
    mismatches = sorted_bytes[1:] != sorted_bytes[:-1]
    mismatches[:, -1] = True
    lcp = np.append(0, mismatches.argmax(axis=1))
    group_ids = np.empty((len(strings), len(lengths)), np.int32)
    group_ids[order] = np.cumsum(lcp[:, None] < lengths, axis=0, dtype=np.int32)
    return group_ids


def find_repeated_spans(
    contexts: Sequence[bytes], anchor_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context index, start and end of each span of windows shared with another context.

    ``anchor_offsets`` holds the byte offset of each context's anchor. Two windows are equal if they
    start the same distance before their anchors and match on both sides of them.
    """
    lookbacks = np.arange(window - PREFIX_BYTES + 1)
    pairs = list(zip(contexts, anchor_offsets.tolist()))
    right_ids = _prefix_group_ids(
        [text[offset:] for text, offset in pairs], window - lookbacks, window
    )
    left_ids = _prefix_group_ids(
        [text[:offset][::-1] for text, offset in pairs], lookbacks, window
    )
    min_lookbacks = anchor_offsets + window - np.fromiter(map(len, contexts), np.int64)
    in_bounds = (lookbacks >= min_lookbacks[:, None]) & (
        lookbacks <= anchor_offsets[:, None]
    )
    valid_lookbacks = np.broadcast_to(lookbacks, in_bounds.shape)[in_bounds]
    window_keys = (valid_lookbacks * (len(pairs) + 1) + right_ids[in_bounds]) * (
        len(pairs) + 1
    ) + left_ids[in_bounds]
    is_duplicate = np.zeros(in_bounds.shape, bool)
    is_duplicate[in_bounds] = pd.Index(window_keys).duplicated(keep=False)
    # Every window of a context contains its anchor, so the duplicates form one contiguous span.
    context_ids = np.flatnonzero(is_duplicate.any(axis=1))
    nearest = is_duplicate[context_ids].argmax(axis=1)
    farthest = lookbacks[-1] - is_duplicate[context_ids, ::-1].argmax(axis=1)
    return (
        context_ids,
        anchor_offsets[context_ids] - farthest,
        anchor_offsets[context_ids] - nearest + window,
    )
