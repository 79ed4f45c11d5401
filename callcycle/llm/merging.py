"""Vectorized BPE merging for a batch of pre-tokens, applied in rounds over a flat symbol array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from callcycle.llm.ragged import RaggedArray
from callcycle.llm.vocabulary import NO_RANK, Vocabulary


def apply_merges(
    pre_tokens: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, RaggedArray]:
    """Start with one symbol per byte and apply BPE merges until no ranked pair remains.

    Returns:
        The symbol at each byte position, and a per-pre-token mask of the symbols left after merging.
    """
    raw_bytes = RaggedArray.from_bytes(pre_tokens)
    first_indices = raw_bytes.offsets[:-1]
    last_indices = raw_bytes.offsets[1:] - 1
    symbols = vocabulary.byte_ids[raw_bytes.values]
    symbols[last_indices] = vocabulary.last_byte_ids[raw_bytes.values[last_indices]]

    # Also split between bytes that no merge can join, which breaks long blobs into short sequences.
    is_end = np.ones(len(symbols), bool)
    is_end[:-1] = ~vocabulary.joins_bytes[raw_bytes.values[:-1], raw_bytes.values[1:]]
    is_end[last_indices] = True

    special_ids = vocabulary.special_ids(pre_tokens)
    is_special = special_ids >= 0
    keep_mask = np.repeat(~is_special, raw_bytes.lengths)
    _merge_in_rounds(symbols, keep_mask, is_end, vocabulary)
    symbols[first_indices[is_special]] = special_ids[is_special]
    keep_mask[first_indices[is_special]] = True
    return symbols, RaggedArray(keep_mask, raw_bytes.offsets)


def _merge_in_rounds(
    symbols: np.ndarray,
    keep_mask: np.ndarray,
    is_end: np.ndarray,
    vocabulary: Vocabulary,
) -> None:
    """Update ``symbols`` and ``keep_mask`` in place until every sequence is fully merged.

    Each round merges all occurrences of the lowest-ranked pair within each sequence. Finished
    sequences are dropped from the working arrays, and only pairs next to a merge are re-ranked.
    """
    positions = np.flatnonzero(keep_mask)
    is_end = is_end[positions]
    ranks = np.full(len(positions), NO_RANK, np.int32)
    changed = np.ones(len(positions), bool)
    while len(positions):
        stale = np.flatnonzero((changed[:-1] | changed[1:]) & ~is_end[:-1])
        ranks[stale] = vocabulary.ranks(
            symbols[positions[stale]], symbols[positions[stale + 1]]
        )
        bounds = np.append(0, np.flatnonzero(is_end) + 1)
        min_ranks = np.repeat(np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds))
        is_active = min_ranks != NO_RANK
        pair_starts = _drop_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == min_ranks))
        )

        symbols[positions[pair_starts]] = vocabulary.merged_ids[ranks[pair_starts]]
        keep_mask[positions[pair_starts + 1]] = is_active[pair_starts + 1] = False
        is_end[pair_starts], ranks[pair_starts] = is_end[pair_starts + 1], NO_RANK
        changed = np.zeros(len(positions), bool)
        changed[pair_starts] = True
        remaining = np.flatnonzero(is_active)
        positions = positions[remaining]
        is_end = is_end[remaining]
        ranks = ranks[remaining]
        changed = changed[remaining]


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep the first, third and so on in each run of overlapping pairs, as in ``aaaa``."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_starts) % 2 == 0]
