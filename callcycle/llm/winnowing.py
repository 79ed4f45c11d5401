"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A fingerprint is a list of entries: the position and hash of the k-gram with the minimum hash in
each window of consecutive k-grams. Two texts that share a passage of ``gram + window - 1`` tokens
are guaranteed to share a selected hash within it, regardless of its position in each. All functions
here are per-row SQL expressions with cost proportional to the text length, so fingerprinting needs
no shuffle and does not depend on other rows or columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from callcycle.llm.text import WORD_PATTERN, count_below, let, null_to_empty

# Appending to a SQL array copies it, so the rolling hash is computed in short runs.
_GRAMS_PER_RUN = 8


def fingerprint(
    text: Column | str, gram: int = 5, window: int = 4, token: str = WORD_PATTERN
) -> Column:
    """Fingerprint the full text as ordered structs of ``position`` (0-based token) and ``hash``.

    Ties for a window's minimum hash go to the rightmost. A text shorter than a k-gram is treated as
    one k-gram, and one shorter than a window as one window. A null text, or one without tokens, has
    an empty fingerprint. Identical texts have identical fingerprints.

    Args:
        gram: Tokens per k-gram; shorter matches are ignored as noise.
        window: K-grams per window. About ``2 / (window + 1)`` of all k-grams are selected.
        token: A regular expression for one token. ``\\S`` tokenizes by character instead of word.
    """
    if not 1 <= gram < 64 or window < 1:
        raise ValueError("gram must be from 1 to 63, and window at least 1")
    tokens = regexp_extract_all(null_to_empty(text), lit(token), 0)

    def winnow(token_hashes: Column) -> Column:
        minima = let(
            _rolling_hashes(token_hashes, gram),
            lambda gram_hashes: _window_minima(gram_hashes, window),
        )
        return when(size(token_hashes) > 0, minima).otherwise(array())

    return let(transform(tokens, lambda x: xxhash64(x)), winnow)


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' hashes; 1 if both are empty."""
    left_hashes = _get_hashes(left)
    right_hashes = _get_hashes(right)
    similarity = size(array_intersect(left_hashes, right_hashes)) / size(
        array_union(left_hashes, right_hashes)
    )
    return when(size(left_hashes) + size(right_hashes) == 0, 1.0).otherwise(similarity)


def matching_positions(left: Column | str, right: Column | str) -> Column:
    """Locate shared text: return the positions in ``left`` whose hash also occurs in ``right``."""

    def find_positions(sorted_hashes: Column) -> Column:
        matches = F.filter(
            left,
            lambda x: get(sorted_hashes, count_below(sorted_hashes, x["hash"]))
            == x["hash"],
        )
        return matches["position"]

    return let(sort_array(_get_hashes(right)), find_positions)


def digest(entries: Column | str) -> Column:
    """Return a compact id for a fingerprint: the hex SHA-256 of its positions and hashes."""
    serialized = transform(
        entries, lambda entry: concat_ws(":", entry["position"], entry["hash"])
    )
    return sha2(array_join(serialized, " "), 256)


def _get_hashes(entries: Column | str) -> Column:
    return (col(entries) if isinstance(entries, str) else entries)["hash"]


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _rolling_hashes(token_hashes: Column, gram: int) -> Column:
    """Compute each k-gram's cyclic polynomial hash: rotate, drop the oldest token, add the next."""
    last_start = greatest(size(token_hashes) - gram, lit(0))

    def hash_gram(start: Column) -> Column:
        terms = (
            coalesce(
                _rotate_left(get(token_hashes, start + offset), gram - 1 - offset),
                lit(0),
            )
            for offset in range(gram)
        )
        return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

    def append_next_hash(acc: Column, prev_start: Column) -> Column:
        outgoing = _rotate_left(token_hashes[prev_start], gram)
        incoming = token_hashes[prev_start + gram]
        next_hash = (
            _rotate_left(element_at(acc, -1), 1)
            .bitwiseXOR(outgoing)
            .bitwiseXOR(incoming)
        )
        return array_append(acc, next_hash)

    def hash_run(start: Column) -> Column:
        initial = array(hash_gram(start))
        steps = sequence(start, least(start + _GRAMS_PER_RUN - 1, last_start) - 1)
        return when(
            start < last_start, aggregate(steps, initial, append_next_hash)
        ).otherwise(initial)

    return flatten(
        transform(sequence(lit(0), last_start, lit(_GRAMS_PER_RUN)), hash_run)
    )


def _window_minima(gram_hashes: Column, window: int) -> Column:
    def find_rightmost_minimum(start: Column) -> Column:
        return aggregate(
            lit(list(range(1, window))).cast("array<int>"),
            start,
            lambda min_pos, offset: when(
                get(gram_hashes, start + offset) <= gram_hashes[min_pos], start + offset
            ).otherwise(min_pos),
        )

    starts = sequence(lit(0), greatest(size(gram_hashes) - window, lit(0)))
    positions = array_distinct(transform(starts, find_rightmost_minimum))
    return transform(
        positions,
        lambda pos: struct(pos.alias("position"), gram_hashes[pos].alias("hash")),
    )
