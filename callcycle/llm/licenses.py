"""Detect licenses in documents using a positional index of each template's rarest words.

A template is *anchored* at each occurrence of its first key phrase. It matches if its other key
phrases, and enough of its words weighted by inverse document frequency (IDF), occur within a few
words of their expected positions. Matching therefore tolerates differences in names, years and
minor edits, but rejects text that is missing a key phrase.

1. The first pass computes each template word's document frequency. Only counts leave the executors.
2. Each template is indexed by its highest-IDF words and their positions.
3. The second pass looks up those words and sums the weights of postings that agree on a template's
   start position. Only candidates with enough weight are verified. The bound is exact, so no match
   is missed.

No text is shuffled, and the index size depends only on the templates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from callcycle.llm.license_templates import TEMPLATES, LicenseTemplate
from callcycle.llm.ragged import RaggedArray, counts_to_offsets
from callcycle.llm.text import sanitize_utf8
from callcycle.llm.words import LETTERS_AND_DIGITS, iter_batch_slices, split_words

_MATCH_SCHEMA = (
    "struct<template: string, label: string, start: long, stop: long, score: double>"
)
_POSTING_DTYPE = np.dtype(
    [(field, np.int64) for field in ("word", "template", "position", "leads")]
)
# Store weights as integer thousandths so their sums don't depend on how texts are batched.
_WEIGHT_SCALE = 1000
_COMPARISONS_PER_BATCH = 1 << 22


def compute_idf_weights(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> dict[str, int]:
    """Return each template word's smoothed IDF over ``text``, in thousandths (at least 1000)."""
    vocabulary = _vocabulary(templates)
    vocab_size = len(vocabulary)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last entry holds the total document count.
        n_docs = np.zeros(vocab_size + 1, np.int64)
        for word_ids in (
            word_ids
            for batch in batches
            for word_ids in _encode_words(batch[0], vocabulary)
        ):
            in_vocab = word_ids.values < vocab_size
            doc_word_keys = np.unique(
                word_ids.owners[in_vocab] * vocab_size + word_ids.values[in_vocab]
            )
            n_docs += np.append(
                np.bincount(doc_word_keys % vocab_size, minlength=vocab_size),
                len(word_ids),
            )
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "n_docs": n_docs})

    counts = docs.select(sanitize_utf8("text")).mapInArrow(
        count_documents, "word long, n_docs long"
    )
    n_docs = dict(counts.groupBy("word").sum("n_docs").collect())
    inverse_freqs = (
        (1 + n_docs.get(vocab_size, 0)) / (1 + n_docs.get(word, 0))
        for word in range(vocab_size)
    )
    weights = (
        round(_WEIGHT_SCALE * (1 + math.log(inverse_freq)))
        for inverse_freq in inverse_freqs
    )
    return dict(zip(vocabulary.to_pylist(), weights))


class LicenseIndex:
    """An inverted index of license templates, keyed by their rarest words.

    Args:
        weights: The result of :func:`compute_idf_weights` for the same templates.
        min_score: The minimum fraction of a template's weight required for a match.
        slack: The maximum distance, in words, of a word or key phrase from its expected position.
    """

    def __init__(
        self,
        weights: Mapping[str, int],
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        min_score: float = 0.8,
        slack: int = 8,
    ):
        if not templates or not 0 < min_score <= 1 or slack < 0:
            raise ValueError(
                "an index needs templates, a score in (0, 1] and no negative slack"
            )
        self._templates = tuple(templates)
        self._min_score = min_score
        self._slack = slack
        self._vocabulary = _vocabulary(templates)
        word_to_id = {
            word: word_id for word_id, word in enumerate(self._vocabulary.to_pylist())
        }
        self._weights = np.array([weights[word] for word in word_to_id])
        self._wordings = [
            np.array([word_to_id[word] for word in t.words]) for t in templates
        ]
        postings, min_weights = zip(*map(self._rarest_words, range(len(templates))))
        sorted_postings = np.sort(np.concatenate(postings))
        posting_counts = np.bincount(
            sorted_postings["word"], minlength=len(word_to_id) + 1
        )
        self._postings = RaggedArray.from_lengths(sorted_postings, posting_counts)
        self._needed = np.array(min_weights)

    def scan(self, text: Column | str) -> Column:
        """Return a struct of ``n_words`` and all ``matches``, ordered by position, then template.

        Each match has a ``template``, a ``label``, a ``score`` of at most 1, and the word span that
        the template covers, from ``start`` (zero-based) to ``stop`` (exclusive). Matches may
        overlap. Null or empty text has no words or matches, and long text is scanned in full. The
        result depends only on the text and the index.
        """
        scan_udf = arrow_udf(
            self._scan, f"struct<n_words: long, matches: array<{_MATCH_SCHEMA}>>"
        )
        return scan_udf(sanitize_utf8(text))

    def _rarest_words(self, template_id: int) -> tuple[np.ndarray, int]:
        """Return a template's postings and the minimum posting weight required for a match.

        The postings cover twice the weight that a match may be missing. The anchor posting, flagged
        by ``leads``, is the rarest word of the first key phrase and must match at its exact position.
        """
        template_words = self._wordings[template_id]
        first_phrase = self._templates[template_id].key_phrases[0]
        weights = self._weights[template_words]
        max_missing_weight = math.ceil((1 - self._min_score) * weights.sum())
        rarest_first = np.argsort(-weights, kind="stable")
        prefix_length = np.searchsorted(
            counts_to_offsets(weights[rarest_first]), 2 * max_missing_weight
        )
        anchor = first_phrase[weights[first_phrase].argmax()]
        positions = np.union1d(rarest_first[:prefix_length], anchor)
        postings = [
            (template_words[pos], template_id, pos, pos == anchor) for pos in positions
        ]
        return (
            np.array(postings, _POSTING_DTYPE),
            weights[positions].sum() - max_missing_weight,
        )

    def _scan(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                self._matches(word_ids)
                for word_ids in _encode_words(texts, self._vocabulary)
            ]
        )

    def _matches(self, word_ids: RaggedArray) -> pa.Array:
        candidates = self._candidates(word_ids)
        scores = np.zeros(len(candidates))
        for template_id in np.unique(candidates[:, 2]):
            indices = np.flatnonzero(candidates[:, 2] == template_id)
            n_comparisons = (
                len(indices) * len(self._wordings[template_id]) * (2 * self._slack + 1)
            )
            for batch in np.array_split(
                indices, math.ceil(n_comparisons / _COMPARISONS_PER_BATCH)
            ):
                scores[batch] = self._scores(
                    word_ids, template_id, *candidates[batch, :2].T
                )

        is_match = scores >= self._min_score
        text_indices, starts, template_ids = candidates[is_match].T
        starts = starts - word_ids.offsets[text_indices]
        lengths = np.array([len(template_words) for template_words in self._wordings])
        fields = {
            "template": pa.array([template.name for template in self._templates]).take(
                template_ids
            ),
            "label": pa.array([template.label for template in self._templates]).take(
                template_ids
            ),
            "start": np.maximum(starts, 0),
            "stop": np.minimum(
                starts + lengths[template_ids], word_ids.lengths[text_indices]
            ),
            "score": scores[is_match],
        }
        offsets = pa.array(
            counts_to_offsets(np.bincount(text_indices, minlength=len(word_ids))),
            pa.int32(),
        )
        matches = pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )
        return pa.record_batch(
            {"n_words": word_ids.lengths, "matches": matches}
        ).to_struct_array()

    def _candidates(self, word_ids: RaggedArray) -> np.ndarray:
        """Return sorted (text index, start, template id) rows that meet the minimum weight."""
        indexed_positions = np.flatnonzero(
            (self._postings.lengths > 0)[word_ids.values]
        )
        hits = self._postings.take(word_ids.values[indexed_positions])
        postings = hits.values
        positions = indexed_positions[hits.owners]
        template_ids = postings["template"]
        starts = positions - postings["position"]

        # Pack template id and start into one sort key, spaced so windows can't span templates.
        keys = (template_ids << 40) + starts
        order = np.argsort(keys)
        sorted_keys = keys[order]
        prefix_sums = counts_to_offsets(self._weights[postings["word"][order]])
        anchors = np.flatnonzero(postings["leads"])
        lower = np.searchsorted(sorted_keys, keys[anchors] - self._slack)
        upper = np.searchsorted(sorted_keys, keys[anchors] + self._slack, "right")
        anchors = anchors[
            prefix_sums[upper] - prefix_sums[lower]
            >= self._needed[template_ids[anchors]]
        ]

        text_indices = (
            np.searchsorted(word_ids.offsets, positions[anchors], "right") - 1
        )
        candidates = np.stack([text_indices, starts[anchors], template_ids[anchors]])
        return candidates.T[np.lexsort(candidates[::-1])]

    def _scores(
        self,
        word_ids: RaggedArray,
        template_id: int,
        text_indices: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Score a template at each start position, returning 0 where a key phrase is missing."""
        template_words = self._wordings[template_id]
        slack = self._slack
        positions = starts[:, None] + np.arange(-slack, len(template_words) + slack)
        in_text = (positions >= word_ids.offsets[text_indices, None]) & (
            positions < word_ids.offsets[text_indices + 1, None]
        )
        context = np.where(in_text, word_ids.values.take(positions, mode="clip"), -1)
        # Axes: (start, shift, template position).
        word_matches = (
            sliding_window_view(context, len(template_words), axis=1) == template_words
        )
        first_phrase, *other_phrases = (
            word_matches[:, :, p].all(axis=2)
            for p in self._templates[template_id].key_phrases
        )
        has_key_phrases = np.all(
            [first_phrase[:, slack], *(shifts.any(axis=1) for shifts in other_phrases)],
            axis=0,
        )
        weights = self._weights[template_words]
        return has_key_phrases * (word_matches.any(axis=1) @ weights) / weights.sum()


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    column: str = "licenses",
) -> DataFrame:
    """Add the :meth:`LicenseIndex.scan` result for each ``text``, using IDF weights from ``docs``.

    All rows are preserved, including duplicates, and empty input returns an empty result. An
    existing column named ``column`` is replaced. No other column is changed, and only ``text`` is
    read.
    """
    index = LicenseIndex(compute_idf_weights(docs, templates), templates)
    return docs.withColumn(column, index.scan("text"))


def _vocabulary(templates: Sequence[LicenseTemplate]) -> pa.Array:
    return pa.array(
        sorted({word for t in templates for word in t.words}), pa.large_string()
    )


def _encode_words(texts: pa.Array, vocabulary: pa.Array) -> Iterator[RaggedArray]:
    """Yield batches of texts as word ids. Out-of-vocabulary words map to ``len(vocabulary)``."""
    for batch_slice in iter_batch_slices(texts):
        words, offsets = split_words(texts[batch_slice], LETTERS_AND_DIGITS)
        yield RaggedArray(
            pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy(),
            offsets,
        )
