"""Vectorized word tokenization for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from dumpstage.llm.arrays import lengths_to_offsets, to_bytes_list

# Word separators: either ASCII whitespace or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return the hash of each distinct word."""
        return hash_words(to_bytes_list(self.vocabulary))


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITE_SPACE, *, lower: bool = True
) -> TokenizedTexts:
    """Split texts on ``separators``, which must include the space. ``lower`` only affects ASCII."""
    joined = b" ".join([b"", *texts, b""])
    if lower:
        joined = joined.lower()
    is_word_byte = bytes(code not in separators for code in range(256))
    in_word = np.frombuffer(joined.translate(is_word_byte), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[0::2], boundaries[1::2]
    buffers = (lengths_to_offsets(ends - starts), joined.translate(None, separators))
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    ).dictionary_encode()
    text_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), text_offsets)
