"""Language-agnostic text statistics for separating prose from low-quality text.

Computation is vectorized across texts, using flat arrays of their words, lines and characters.
Memory use scales with ``BYTES_PER_STEP`` or the longest text, regardless of Spark's batch size.
"""

from __future__ import annotations

import unicodedata
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from callcycle.llm.ragged import slices_by_cost
from callcycle.llm.text import sanitize_utf8

STATISTICS = (
    "n_words",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_pair_share",
    "words_per_line",
    "repeated_line_share",
    "letter_share",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "stops_per_word",
)
# Punctuation common in ordinary prose; all other punctuation counts as symbols.
_PROSE_PUNCTUATION = ".,;:'\"-()?"
_MAX_SHORT_WORD_LENGTH = 3
_CHARACTER_CLASSES = _OTHER, _CAPITAL, _LETTER, _DIGIT, _SYMBOL, _STOP = range(6)

BYTES_PER_STEP = 1 << 18


def text_statistics(text: Column | str) -> Column:
    """Return a struct of all ``STATISTICS`` for the full text. All are 0 for null or empty text."""

    @arrow_udf(f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>")
    def measure_text(texts: pa.Array) -> pa.Array:
        results = np.zeros((len(STATISTICS), len(texts)))
        for batch_slice in slices_by_cost(
            pc.binary_length(texts).to_numpy(), BYTES_PER_STEP
        ):
            stats = _compute_statistics(texts[batch_slice])
            results[:, batch_slice] = [stats[name] for name in STATISTICS]
        return pa.StructArray.from_arrays(list(results), STATISTICS)

    return measure_text(sanitize_utf8(text))


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    stats = (
        _compute_word_statistics(texts)
        | _compute_line_statistics(texts)
        | _compute_character_statistics(texts)
    )
    return stats | {
        "words_per_line": _safe_divide(stats["n_words"], stats["n_lines"]),
        "stops_per_word": _safe_divide(stats["n_stops"], stats["n_words"]),
    }


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(len(denominator)), where=denominator > 0
    )


def _flatten_non_empty(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists and return the non-empty values with the index of each one's text."""
    values = lists.flatten()
    text_indices = pc.list_parent_indices(lists).to_numpy()
    non_empty = pc.binary_length(values).to_numpy() > 0
    return values.filter(non_empty), text_indices[non_empty]


def _factorize_per_text(
    values: pa.Array, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode (text, value) pairs, returning each value's id and each id's text index."""
    value_codes = values.dictionary_encode().indices.to_numpy()
    encoded = pa.array(text_indices << 32 | value_codes).dictionary_encode()
    return (
        encoded.indices.to_numpy().astype(np.int64),
        encoded.dictionary.to_numpy() >> 32,
    )


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    count_per_text = partial(np.bincount, minlength=len(texts))
    words, text_indices = _flatten_non_empty(pc.ascii_split_whitespace(texts))
    lengths = pc.utf8_length(words).to_numpy()
    ids, text_index_by_id = _factorize_per_text(words, text_indices)
    top_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_counts, text_index_by_id, np.bincount(ids))
    # Ids are not shared between texts, so a bigram that spans two texts never counts as a
    # consecutive duplicate word or a repeated bigram.
    bigrams = np.sort(ids[:-1] << 32 | ids[1:])
    repeated_bigrams = bigrams[1:][bigrams[:-1] == bigrams[1:]]
    n_words = count_per_text(text_indices)
    return {
        "n_words": n_words,
        "mean_word_length": _safe_divide(
            count_per_text(text_indices, lengths), n_words
        ),
        "short_word_share": _safe_divide(
            count_per_text(text_indices[lengths <= _MAX_SHORT_WORD_LENGTH]), n_words
        ),
        "distinct_word_share": _safe_divide(count_per_text(text_index_by_id), n_words),
        "top_word_share": _safe_divide(top_counts, n_words),
        "stutter_share": _safe_divide(
            count_per_text(text_indices[1:][ids[:-1] == ids[1:]]), n_words - 1
        ),
        "repeated_pair_share": _safe_divide(
            count_per_text(text_index_by_id[repeated_bigrams >> 32]), n_words - 1
        ),
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, text_indices = _flatten_non_empty(pc.split_pattern(texts, "\n"))
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct = np.bincount(
        _factorize_per_text(lines, text_indices)[1], minlength=len(texts)
    )
    return {
        "n_lines": n_lines,
        "repeated_line_share": _safe_divide(n_lines - n_distinct, n_lines),
    }


def _compute_character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    classes = np.zeros(distinct_code_points.max(initial=0) + 1, np.uint8)
    classes[distinct_code_points] = [
        _classify_character(chr(code_point)) for code_point in distinct_code_points
    ]
    lengths = pc.utf8_length(texts).to_numpy()
    bins = (
        np.repeat(np.arange(len(texts)) * len(_CHARACTER_CLASSES), lengths)
        + classes[code_points]
    )
    counts = (
        np.bincount(bins, minlength=len(texts) * len(_CHARACTER_CLASSES))
        .reshape(-1, len(_CHARACTER_CLASSES))
        .T
    )
    n_letters = counts[_CAPITAL] + counts[_LETTER]
    return {
        "letter_share": _safe_divide(n_letters, lengths),
        "upper_case_share": _safe_divide(counts[_CAPITAL], n_letters),
        "digit_share": _safe_divide(counts[_DIGIT], lengths),
        "symbol_share": _safe_divide(counts[_SYMBOL], lengths),
        "n_stops": counts[_STOP],
    }


def _classify_character(character: str) -> int:
    if character in _PROSE_PUNCTUATION:
        return _STOP if character == "." else _OTHER
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    return _DIGIT if category == "Nd" else _SYMBOL if category[0] in "PS" else _OTHER
