"""Word shingling, MinHash signatures, and an inverted-index join within a tile of documents."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd

from dumpstage.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    lengths_to_segment_ids,
    concat_ranges,
    mix64,
)
from dumpstage.llm.words import split_words


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Two documents are near duplicates if the Jaccard similarity of their ``shingle_words``-word
    shingles is at least ``percent`` percent. Signatures have ``coordinates`` values. The false
    negative rate is at most ``miss_chance`` at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_chance: float = 1e-6

    def min_matches(self) -> int:
        """Return the number of matching coordinates a pair needs to qualify for exact comparison."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return max(1, sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf)))


def hash_shingles(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and per-text counts.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    text_lengths = np.repeat(n_words, counts)
    hashes = np.pad(words.vocabulary_hashes()[words.ids], (0, width))
    shingles = hashes[starts]
    for offset in range(1, width):
        shingles = combine_hashes(
            shingles, hashes[starts + offset] * (offset < text_lengths)
        )
    bounds = lengths_to_offsets(counts)
    for start, end in zip(bounds, bounds[1:]):
        shingles[start:end].sort()
    text_ids = lengths_to_segment_ids(counts)
    is_distinct = np.ones(len(shingles), bool)
    is_distinct[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
    return shingles[is_distinct], np.bincount(
        text_ids[is_distinct], minlength=len(texts)
    )


def compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return the MinHash signature of each non-empty set: its minimum under each permutation."""
    starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
    multipliers = mix64(np.arange(n_permutations)) | 1
    minima = [
        np.minimum.reduceat(shingles * multiplier, starts) for multiplier in multipliers
    ]
    return np.column_stack(minima).view(np.int64)


class Tile:
    """An inverted index over a bounded set of documents, keyed by their prefix coordinates.

    ``posting_docs`` and ``posting_coordinates`` have one entry per posting, ordered by document.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        signature: np.ndarray,
        posting_docs: np.ndarray,
        posting_coordinates: np.ndarray,
        rule: MinHashConfig,
    ):
        self.signature = signature
        self.percent = rule.percent
        self.min_matches = rule.min_matches()
        shingles, self.sizes = hash_shingles(texts, rule.shingle_words)
        self.shingles, self.sets = pd.factorize(shingles)[0], lengths_to_offsets(
            self.sizes
        )
        self.is_own = np.zeros(len(shingles), bool)

        value_ids = pd.factorize(signature[posting_docs, posting_coordinates])[0]
        self.list_no = pd.factorize(value_ids * rule.coordinates + posting_coordinates)[
            0
        ]
        self.lists = lengths_to_offsets(np.bincount(self.list_no))
        self.members = posting_docs[np.argsort(self.list_no, kind="stable")]
        self.prefixes = lengths_to_offsets(
            np.bincount(posting_docs, minlength=len(texts))
        )

    def _colliding(self, doc: int, eligible: np.ndarray) -> np.ndarray:
        """Return eligible documents that share a prefix list and enough coordinates with ``doc``.

        Only the short posting lists in the prefix are merged. The long ones are never scanned;
        their matches are counted by comparing signatures.
        """
        list_ids = self.list_no[self.prefixes[doc] : self.prefixes[doc + 1]]
        shares_list = np.zeros(len(eligible), bool)
        shares_list[
            self.members[
                concat_ranges(
                    self.lists[list_ids],
                    self.lists[list_ids + 1] - self.lists[list_ids],
                )
            ]
        ] = True
        candidates = np.flatnonzero(shares_list & eligible)
        collisions = (self.signature[candidates] == self.signature[doc]).sum(axis=1)
        return candidates[collisions >= self.min_matches]

    def _confirmed(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        doc_shingles = self.shingles[self.sets[doc] : self.sets[doc + 1]]
        sizes = self.sizes[candidates]
        self.is_own[doc_shingles] = True
        hits = self.is_own[self.shingles[concat_ranges(self.sets[candidates], sizes)]]
        self.is_own[doc_shingles] = False
        overlap = np.add.reduceat(hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64)
        return candidates[
            100 * overlap >= self.percent * (len(doc_shingles) + sizes - overlap)
        ]

    def spanning_links(
        self, query_mask: np.ndarray, target_mask: np.ndarray, component_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield pairs of components connected by a match between a query and a target document.

        Documents that are already connected are skipped, so there are fewer pairs than documents.
        """
        component_ids = component_ids.copy()
        target_mask = target_mask.copy()
        for doc in np.flatnonzero(query_mask):
            target_mask[doc], size = False, self.sizes[doc]
            passes_size_filter = 100 * np.minimum(
                self.sizes, size
            ) >= self.percent * np.maximum(self.sizes, size)
            eligible = (
                target_mask & passes_size_filter & (component_ids != component_ids[doc])
            )
            if eligible.any():
                matches = self._confirmed(doc, self._colliding(doc, eligible))
                for other_id in set(component_ids[matches].tolist()):
                    component_ids[component_ids == other_id] = component_ids[doc]
                    yield int(component_ids[doc]), other_id
