"""Divergence of each source's term distribution from other sources and from its language overall.

A *group* is a source within a language. It assigns each term in the language's vocabulary a scaled,
smoothed probability (*share*) ``1 + floor(SCALE * (count + 1) / (N + V))``, where V is the
vocabulary size and N is the group's total count of those terms. The divergence of probabilities
``p`` and ``q`` is ``floor((p - q) ** 2 / q)``, as in a chi-squared test.

Within a group, the probability depends only on the count, and there are few distinct counts, so
each group stores one bitset of term ids per count. The popcount of the AND of two bitsets is the
number of terms with that pair of counts in the two groups, and is multiplied by their divergence.
A group's unused terms are the complement of its bitsets and are never listed. All sums are exact.

Bitsets are split into blocks of terms, and sources into panels. A task compares two panels on one
block, so its size is independent of both the vocabulary size and the number of sources.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
)

from callcycle.llm.text import sanitize_utf8
from callcycle.llm.words import LETTERS, iter_batch_slices, split_words
from callcycle.relational import named, union_by_name
from callcycle.session import get_shuffle_partitions
from callcycle.storage.scratch import keep

SCALE = 10**9
GROUP_KEY = ["lang", "source"]
SOURCES_PER_PANEL = 32
_WORDS_PER_BLOCK = 8
_TERMS_PER_BLOCK = 64 * _WORDS_PER_BLOCK
_CELLS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class TermProfiles:
    """Materialized term counts for a corpus.

    Attributes:
        terms: Each language's vocabulary: ``lang``, ``term``, ``term_id`` and ``lang_count``.
        counts: The same columns for each ``source`` that uses the term, plus its ``count``.
        groups: All groups, including those without terms, with the group's N + V as ``mass``, the
            language's N + V as ``lang_mass``, and the language's ``n_sources``.
    """

    terms: DataFrame
    counts: DataFrame
    groups: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, min_documents: int = 3) -> TermProfiles:
        """Count the terms that occur in at least ``min_documents`` documents of their language.

        A term is a run of ASCII letters and non-ASCII characters; only A-Z are lower-cased. A null
        ``text``, ``lang`` or ``source`` is treated as empty. Texts are never truncated and rows are
        not deduplicated. Other columns are ignored, and empty input produces no groups.
        """
        clean_docs = docs.select(
            *(sanitize_utf8(name).alias(name) for name in (*GROUP_KEY, "text"))
        )
        schema = "lang string, source string, term string, count long, n_docs long"
        count_aggs = named(count="sum(count)", n_docs="sum(n_docs)")
        partial_counts = clean_docs.mapInArrow(_count_terms, schema)
        source_counts = keep(
            partial_counts.groupBy(*GROUP_KEY, "term").agg(*count_aggs), "used_terms"
        )
        # Assign adjacent ids to terms of similar frequency, so most blocks have few distinct counts.
        terms = (
            source_counts.groupBy("lang", "term")
            .agg(*count_aggs)
            .filter(col("n_docs") >= min_documents)
            .sortWithinPartitions("lang", desc("count"), "term")
            .selectExpr(
                "lang",
                "term",
                "monotonically_increasing_id() AS term_id",
                "count AS lang_count",
            )
        )
        terms = keep(terms, "terms")
        counts = keep(
            source_counts.drop("n_docs").join(terms.hint("merge"), ["lang", "term"]),
            "counts",
        )

        grouped_counts = union_by_name(
            [clean_docs.select(GROUP_KEY), counts.select(*GROUP_KEY, "count")]
        ).groupBy(*GROUP_KEY)
        group_sizes = keep(
            grouped_counts.agg(*named(n_used="coalesce(sum(count), 0)")), "group_sizes"
        )
        lang_aggs = named(
            n_sources="count(source)",
            n_terms="count(lang_count)",
            lang_mass="sum(n_used) + count(lang_count)",
        )
        lang_stats = (
            union_by_name([group_sizes, terms.select("lang", "lang_count")])
            .groupBy("lang")
            .agg(*lang_aggs)
        )
        groups = group_sizes.join(lang_stats, "lang").selectExpr(
            *GROUP_KEY, "n_used + n_terms AS mass", "lang_mass", "n_sources"
        )
        return cls(terms, counts, keep(groups, "groups"))

    def bitsets(self) -> DataFrame:
        """Return a term bitset, ``bits``, per group, nonzero ``count`` and ``block`` of term ids."""
        return _build_bitsets(self.counts, *GROUP_KEY, "count")

    def source_pairs(self, sources_per_panel: int = SOURCES_PER_PANEL) -> DataFrame:
        """Compute each group's total divergence from every ``other`` source in its language.

        ``value`` is 0 for a language without terms. ``rank`` starts at 1 within each group, ordered
        by descending value with ties broken by name.

        Args:
            sources_per_panel: Approximate number of sources a task compares at once. Does not
                affect the result.
        """
        vocabulary_bitsets = _build_bitsets(self.terms, "lang")
        empty_bitset = array_repeat(lit(0).cast("long"), _WORDS_PER_BLOCK)
        # Placeholder rows for count 0. _Panel turns them into the complement of the other bitsets.
        zero_bitsets = self.groups.join(vocabulary_bitsets, "lang", "left").withColumns(
            {
                "count": lit(0),
                "block": coalesce("block", lit(0)),
                "bits": coalesce("bits", empty_bitset),
            }
        )
        nonzero_bitsets = keep(self.bitsets(), "bitsets").join(self.groups, GROUP_KEY)
        panel = expr(
            f"pmod(xxhash64(source), ceil(n_sources / {sources_per_panel})) AS panel"
        )
        entry_sql = f"struct(source, count, {_smoothed_probability_sql('count', 'mass')} AS share, bits)"
        panels = union_by_name([nonzero_bitsets, zero_bitsets]).groupBy(
            "lang", "block", panel
        )
        panels = keep(
            panels.agg(*named(ours=f"sort_array(collect_list({entry_sql}))")), "panels"
        )
        right_panels = panels.selectExpr(
            "lang", "block", "panel AS partner", "ours AS theirs"
        )
        tile_key = ["lang", "block", "panel", "partner"]
        divergences = (
            panels.join(right_panels.hint("merge"), ["lang", "block"])
            .repartition(get_shuffle_partitions(panels.sparkSession), *tile_key)
            .mapInArrow(
                _compare_panels, "lang string, source string, other string, value long"
            )
            .filter("source != other")
            .groupBy(*GROUP_KEY, "other")
            .agg(*named(value="sum(value)"))
        )
        return divergences.withColumn("rank", _rank("other"))

    def overused_terms(self, top_n: int) -> DataFrame:
        """Return each group's ``top_n`` most overrepresented terms relative to its language.

        ``value`` is the divergence of the two probabilities. ``rank`` starts at 1 within each
        group, ordered by descending value with ties broken by term.
        """
        probabilities = named(
            p=_smoothed_probability_sql("count", "mass"),
            q=_smoothed_probability_sql("lang_count", "lang_mass"),
        )
        return (
            self.counts.join(self.groups, GROUP_KEY)
            .select(*GROUP_KEY, "term", *probabilities)
            .filter("p > q")
            .selectExpr(*GROUP_KEY, "term", "(p - q) * (p - q) div q AS value")
            .withColumn("rank", _rank("term"))
            .filter(col("rank") <= top_n)
        )


def _smoothed_probability_sql(count_col: str, total_col: str) -> str:
    return f"1 + cast({count_col} + 1 AS decimal(20)) * {SCALE} div greatest({total_col}, 1)"


def _rank(tiebreaker: str) -> Column:
    return row_number().over(
        Window.partitionBy(*GROUP_KEY).orderBy(desc("value"), tiebreaker)
    )


def _build_bitsets(df: DataFrame, *group_cols: str) -> DataFrame:
    word_exprs = [
        f"bit_or(if(term_id % {_TERMS_PER_BLOCK} div 64 = {n}, shiftleft(1L, int(term_id % 64)), 0))"
        for n in range(_WORDS_PER_BLOCK)
    ]
    blocks = df.groupBy(*group_cols, *named(block=f"term_id div {_TERMS_PER_BLOCK}"))
    return blocks.agg(*named(bits=f"array({', '.join(word_exprs)})"))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term and document frequencies per group and term for each batch slice."""
    for docs in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch["text"])
    ):
        docs = docs.sort_by([(name, "ascending") for name in GROUP_KEY])
        langs, sources = (
            docs[name].dictionary_encode().indices.to_numpy() for name in GROUP_KEY
        )
        group_ids = np.cumsum(_flag_run_starts(langs) | _flag_run_starts(sources))
        words, offsets = split_words(docs["text"], LETTERS)
        encoded = words.dictionary_encode()
        word_doc_ids = np.repeat(np.arange(len(docs)), np.diff(offsets))
        term_doc_keys = np.sort(
            encoded.indices.to_numpy().astype(np.int64) * len(docs) + word_doc_ids
        )
        term_ids, doc_ids = np.divmod(term_doc_keys, len(docs))
        run_starts = np.flatnonzero(
            _flag_run_starts(term_ids) | _flag_run_starts(group_ids[doc_ids])
        )
        yield pa.record_batch(
            {
                **{name: docs[name].take(doc_ids[run_starts]) for name in GROUP_KEY},
                "term": encoded.dictionary.cast(pa.string()).take(term_ids[run_starts]),
                "count": np.diff(run_starts, append=len(term_doc_keys)),
                "n_docs": np.add.reduceat(
                    _flag_run_starts(term_doc_keys), run_starts, dtype=np.int64
                ),
            }
        )


def _flag_run_starts(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=-1) != 0


class _Panel:
    """The bitsets of a subset of sources for one block, sorted by source and count."""

    def __init__(self, entries: pa.StructArray):
        is_zero = entries.field("count").to_numpy() == 0
        zero_indices = np.flatnonzero(is_zero)
        self.sources = entries.field("source").take(zero_indices)
        self.owners = np.cumsum(is_zero) - 1
        self.shares = entries.field("share").to_numpy()
        bits = (
            entries.field("bits")
            .flatten()
            .to_numpy()
            .astype(np.uint64)
            .reshape(len(entries), -1)
        )
        # A source's bitsets are disjoint, so XOR subtracts them from the block's full term set.
        bits[zero_indices] = np.bitwise_xor.reduceat(bits, zero_indices)
        self.words = np.ascontiguousarray(bits.T)

    def divergences(self, other: _Panel) -> np.ndarray:
        """Compute this block's partial divergence of each source from each source in ``other``."""
        sums = np.zeros((len(self.sources), len(other.sources)), np.int64)
        batch_size = max(1, _CELLS_PER_BATCH // len(other.shares))
        for start in range(0, len(self.shares), batch_size):
            batch_words = self.words[:, start : start + batch_size, None]
            overlap_counts = np.bitwise_count(batch_words & other.words[:, None]).sum(
                axis=0, dtype=np.uint16
            )
            rows, columns = np.nonzero(overlap_counts)
            p = self.shares[start + rows]
            q = other.shares[columns]
            pairs = self.owners[start + rows], other.owners[columns]
            np.add.at(sums, pairs, overlap_counts[rows, columns] * ((p - q) ** 2 // q))
        return sums


def _compare_panels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tile in (row for batch in batches for row in batch.to_struct_array()):
        left = _Panel(tile["ours"].values)
        right = _Panel(tile["theirs"].values)
        divergences = left.divergences(right)
        left_indices, right_indices = np.indices(divergences.shape).reshape(2, -1)
        yield pa.record_batch(
            {
                "lang": pa.repeat(tile["lang"], divergences.size),
                "source": left.sources.take(left_indices),
                "other": right.sources.take(right_indices),
                "value": divergences.ravel(),
            }
        )
