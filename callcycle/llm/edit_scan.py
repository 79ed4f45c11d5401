"""Find word pairs at edit distance 1 in a sorted list, using dynamic programming.

Each query word scans the candidates after it, filling the edit distance matrix one row per letter
of the candidate. A row depends only on the candidate's prefix, so the rows for the longest common
prefix (LCP) with the previous candidate are reused. Once a row has no value below 2, all candidates
with that prefix are pruned. Only the three cells around the diagonal can be below 2, so only that
band is stored.

The scan is vectorized with numpy, processing all query words at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PADDING = -1
# Distances from an empty prefix to a word's first -1, 0 and 1 letters; 2 means over the edit limit.
_FIRST_ROW = (2, 0, 1)


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each pair of rows."""
    return np.logical_and.accumulate(left == right, axis=1).sum(axis=1)


def find_one_edit_pairs(
    code_points: np.ndarray, is_list_start: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices ``(earlier, later)`` for same-list pairs at edit distance 1.

    Args:
        code_points: One word per row, padded with ``PADDING``. The rows are a concatenation of
            several lists, each sorted and deduplicated.
        is_list_start: A boolean mask marking the first row of each list.
    """
    n_words, width = code_points.shape
    lengths = (code_points != PADDING).sum(axis=1)
    # An LCP of -1 marks a list boundary and terminates every scan in that list.
    lcp = np.concatenate(
        [[-1], common_prefix_lengths(code_points[1:], code_points[:-1]), [-1]]
    )
    lcp[:-1][is_list_start] = -1
    prefix_range_ends = _find_prefix_range_ends(lcp, width)
    padded = np.pad(code_points, ((0, 0), (1, 1)), constant_values=PADDING)
    dp_rows = np.empty((n_words, width + 1, 3), np.int8)
    dp_rows[:, 0] = _FIRST_ROW

    queries = np.flatnonzero(lcp[1:] >= 0)
    candidates = queries + 1
    depths = np.zeros_like(queries)
    while len(queries):
        query_chars = padded[queries[:, None], depths[:, None] + np.arange(3)]
        row = _next_row(
            dp_rows[queries, depths],
            query_chars != code_points[candidates, depths, None],
        )
        dp_rows[queries, depths + 1] = row

        should_prune = row.min(axis=1) > 1
        at_end = depths + 1 == lengths[candidates]
        band_index = 1 + lengths[queries] - lengths[candidates]
        completed = np.flatnonzero(at_end & (band_index >= 0) & (band_index <= 2))
        if len(matches := completed[row[completed, band_index[completed]] == 1]):
            yield queries[matches], candidates[matches]

        candidates = np.where(
            should_prune, prefix_range_ends[candidates, depths], candidates + at_end
        )
        depths = np.where(should_prune | at_end, lcp[candidates], depths + 1)
        is_active = depths >= 0
        queries = queries[is_active]
        candidates = candidates[is_active]
        depths = depths[is_active]


def _find_prefix_range_ends(lcp: np.ndarray, width: int) -> np.ndarray:
    """For each word and position, find the next word that differs at or before that position."""
    next_indices = np.arange(1, len(lcp), dtype=np.int32)[:, None]
    mismatch_indices = np.where(
        lcp[1:, None] <= np.arange(width), next_indices, len(lcp)
    )
    return np.minimum.accumulate(mismatch_indices[::-1], axis=0)[::-1]


def _next_row(above: np.ndarray, differs: np.ndarray) -> np.ndarray:
    """Compute the next DP row. The band follows the diagonal, so substitutions keep their column."""
    row = above + differs
    row[:, :2] = np.minimum(row[:, :2], above[:, 1:] + 1)
    row[:, 1:] = np.minimum(row[:, 1:], row[:, :2] + 1)
    return np.minimum(row, 2)
