"""Vectorized word splitting for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callcycle.llm.ragged import RaggedArray, slices_by_cost

LETTERS = ascii_lowercase
LETTERS_AND_DIGITS = ascii_lowercase + digits
_BYTES_PER_BATCH = 4 << 20


def split_words(texts: pa.Array, alphabet: str) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into words with A-Z lower-cased; return the words and per-text offsets.

    A word is a run of the ASCII characters in ``alphabet`` and any non-ASCII characters.
    The words of text ``i`` are ``words[offsets[i]:offsets[i + 1]]``.
    """
    in_alphabet = np.arange(256) >= 128
    in_alphabet[list(alphabet.encode())] = True
    text_bytes = RaggedArray.from_bytes(pc.ascii_lower(texts))
    in_word = in_alphabet[text_bytes.values]
    prev_in_word = np.append(False, in_word)
    prev_in_word[text_bytes.offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = text_bytes.values[in_word]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), text_bytes.offsets)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, a few megabytes each, to bound memory use when splitting."""
    return slices_by_cost(pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH)
