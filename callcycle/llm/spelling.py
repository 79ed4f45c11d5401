"""Group rare spelling variants under a more frequent word at edit distance 1.

The vocabulary stays distributed. Two words at edit distance 1 share the prefix before the edit and
the suffix after it, so words are bucketed by a blocking key (the ``shelf`` column): length, window
of edit positions, and the letters outside that window. An oversized bucket has its window halved
until it fits in a task. Every neighbour pair belongs to exactly one bucket, where the sorted scan
in :mod:`callcycle.llm.edit_scan` finds it. Tasks return each word's neighbour count and best
neighbour rather than the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, length, lit, regexp_extract_all

from callcycle.llm.edit_scan import PADDING, common_prefix_lengths, find_one_edit_pairs
from callcycle.llm.text import ascii_lower
from callcycle.relational import named, union_by_name
from callcycle.session import get_shuffle_partitions
from callcycle.storage.scratch import keep

LETTER_PATTERN = r"[a-zÀ-ÿ]"
MAX_BUCKET_LETTERS = 20_000
_LETTERS_AT_ONCE = 500_000
_NEIGHBOUR_STATS_SCHEMA = "word string, n_near long, best string, best_n long"


def extract_word_occurrences(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row per word in ``text`` of at least ``min_length`` letters.

    A word is a run of ASCII letters and U+00C0 to U+00FF; only A-Z are lower-cased. Null and empty
    texts produce no rows, long texts are not truncated, and other columns are ignored.
    """
    words = regexp_extract_all(
        ascii_lower("text"), lit(f"{LETTER_PATTERN}{{{min_length},}}+"), 0
    )
    return docs.select("doc_id", explode(words).alias("word"))


def vocabulary(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Return each distinct ``word`` and its count ``n``, filtered by minimum length and count."""
    eligible_words = words.filter(length("word") >= min_length)
    return (
        eligible_words.groupBy("word")
        .agg(*named(n="count(*)"))
        .filter(col("n") >= min_count)
    )


def group_spelling_variants(
    words: DataFrame, dominance: int = 5, shelf_letters: int = MAX_BUCKET_LETTERS
) -> DataFrame:
    """Find the neighbour count, preferred form and group of each ``word`` with count ``n``.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. Null
    and empty words and those without a positive count are dropped, and the counts of duplicate
    words are summed. Words may have any length. Other columns are ignored, and empty input gives
    an empty result.

    Args:
        dominance: Minimum ratio of a form's count to the word's count; must be greater than 1.
        shelf_letters: Size in letters above which a bucket is split. Does not affect the result.

    Returns:
        ``word``; ``form``, its most frequent neighbour (ties broken by code point order) if that
        meets the dominance ratio, otherwise null; ``root``, the last word in the chain of forms;
        ``n``; ``n_near``, the neighbour count; and ``form_n``, the form's count.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be more than 1, or forms could run in a circle"
        )
    word_counts = (
        words.filter("word != '' AND n > 0")
        .groupBy("word")
        .agg(*named(n="bigint(sum(n))"))
    )
    word_counts = keep(word_counts, "vocabulary")
    neighbour_stats = (
        _assign_buckets(word_counts, shelf_letters)
        .repartition(get_shuffle_partitions(words.sparkSession), "shelf")
        .sortWithinPartitions("width", "shelf", "inner")
        .mapInArrow(_scan_buckets, _NEIGHBOUR_STATS_SCHEMA)
    )
    best_neighbour = (
        "min(struct(-best_n AS rarity, best)) FILTER (WHERE best IS NOT NULL)"
    )
    has_form = f"-best.rarity >= {dominance} * n"
    forms = (
        union_by_name([word_counts, neighbour_stats])
        .groupBy("word")
        .agg(*named(n="max(n)", n_near="coalesce(sum(n_near), 0)", best=best_neighbour))
        .select(
            "word",
            "n",
            "n_near",
            *named(
                form=f"if({has_form}, best.best, NULL)",
                form_n=f"if({has_form}, -best.rarity, NULL)",
            ),
        )
    )
    return _propagate_roots(keep(forms, "forms")).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _assign_buckets(words: DataFrame, shelf_letters: int) -> DataFrame:
    """Assign each word to its buckets, as both the shorter (or equal) and longer word of a pair.

    A bucket holds the pairs whose shorter word has ``span`` letters and whose first difference is
    at a position in ``[low, high)``.
    """
    spans = explode(expr("array(length(word), length(word) - 1)"))
    pending = words.withColumn("span", spans).select(
        "*", *named(low="0", high="span + 1")
    )
    completed = []
    while True:
        pending = _split_windows(pending)
        # Single-position buckets are already bounded by the alphabet size.
        splittable = pending.filter("high - low > 1").groupBy("shelf")
        oversized = splittable.agg(
            *named(full=f"count(*) > 1 AND sum(width) > {shelf_letters}")
        )
        oversized = keep(oversized.filter("full").select("shelf"), "crowded_shelves")
        if oversized.isEmpty():
            break
        completed.append(pending.join(oversized, "shelf", "left_anti"))
        pending = keep(pending.join(oversized, "shelf", "left_semi"), "crowded_words")
    bucketed = union_by_name([*completed, pending])
    return bucketed.selectExpr(
        "shelf", "word", "n", "inner", "width", "high - low AS positions"
    )


def _split_windows(entries: DataFrame) -> DataFrame:
    """Split each entry's window in two, with ``inner`` as the substring that may differ in each."""
    midpoint = "int((low + high) div 2)"
    halves = f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)"
    suffix_length = "greatest(span - high, 0)"
    return (
        entries.selectExpr("word", "n", "span", halves)
        .filter("low < high")
        .select(
            "*",
            *named(
                shelf=f"concat_ws(' ', span, low, high, left(word, low), right(word, {suffix_length}))",
                inner=f"substring(word, low + 1, length(word) - low - {suffix_length})",
                width=f"span + 1 - low - {suffix_length}",
            ),
        )
    )


def _scan_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_bucket(batches):
        width = batch["width"][0].as_py()
        lengths = pc.utf8_length(batch["inner"]).to_numpy()
        code_points = np.full((len(batch), width), PADDING, np.int32)
        encoded = "".join(batch["inner"].to_pylist()).encode("utf-32-le")
        code_points[np.arange(width) < lengths[:, None]] = np.frombuffer(encoded, "<i4")

        rank_order = pc.sort_indices(
            batch, [("n", "descending"), ("word", "ascending")]
        )
        ranks = np.argsort(rank_order.to_numpy())
        window_sizes = batch["positions"].to_numpy()
        n_neighbours = np.zeros(len(batch), np.int64)
        best_ranks = np.full(len(batch), len(batch))
        for left, right in find_one_edit_pairs(
            code_points, _flag_run_starts(batch["shelf"])
        ):
            in_bucket = np.minimum(lengths[left], lengths[right]) < width
            in_bucket &= (
                common_prefix_lengths(code_points[left], code_points[right])
                < window_sizes[left]
            )
            for word_idx, neighbour_idx in (
                (left[in_bucket], right[in_bucket]),
                (right[in_bucket], left[in_bucket]),
            ):
                np.add.at(n_neighbours, word_idx, 1)
                np.minimum.at(best_ranks, word_idx, ranks[neighbour_idx])

        matched_idx = np.flatnonzero(n_neighbours)
        best_neighbours = batch.take(rank_order.take(best_ranks[matched_idx]))
        stats = {
            "word": batch["word"].take(matched_idx),
            "n_near": n_neighbours[matched_idx],
        }
        yield pa.record_batch(
            stats | {"best": best_neighbours["word"], "best_n": best_neighbours["n"]}
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted entries into bounded batches of a single width, never splitting a bucket."""
    buffered, n_letters = [], 0
    for batch in batches:
        widths = batch["width"].to_numpy()
        starts = np.flatnonzero(_flag_run_starts(batch["width"]))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            if buffered and buffered[-1]["width"][0].as_py() != widths[start]:
                yield pa.concat_batches(buffered)
                buffered, n_letters = [], 0
            buffered.append(batch[start:stop])
            n_letters += widths[start:stop].sum()
        if n_letters >= _LETTERS_AT_ONCE:
            entries = pa.concat_batches(buffered)
            if last_bucket_start := np.flatnonzero(_flag_run_starts(entries["shelf"]))[
                -1
            ]:
                yield entries[:last_bucket_start]
            buffered = [entries[last_bucket_start:]]
            n_letters = 0
    if buffered:
        yield pa.concat_batches(buffered)


def _flag_run_starts(values: pa.Array) -> np.ndarray:
    """Return a mask that is true for the first value and any that differs from the previous one."""
    differs = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    return np.append(True, differs)[: len(values)]


def _propagate_roots(forms: DataFrame) -> DataFrame:
    """Propagate each root to its direct and transitive variants, one level per iteration.

    Counts shrink geometrically at each level, so few iterations are needed. Only a word's
    neighbours can have it as their form, so the joins have no hot keys, however large a group is.
    """
    variants = forms.filter("form IS NOT NULL")
    levels = [forms.filter("form IS NULL").withColumn("root", col("word"))]
    while not levels[-1].isEmpty():
        roots = levels[-1].selectExpr("word AS form", "root")
        levels.append(keep(variants.join(roots.hint("merge"), "form"), "variants"))
    return union_by_name(levels)
