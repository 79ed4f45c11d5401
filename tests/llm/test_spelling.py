"""Test spelling variant groups against brute-force pairwise comparison, using synthetic words."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from callcycle.llm import edit_scan, queries, spelling
from callcycle.relational import create_local_df
from tests.llm.support import DOCUMENT_SCHEMA, ascii_lower, read_sample_rows
from tests.support import rows, settings

WORD_COUNT_SCHEMA = "word string, n long"


def tokenize(text):
    return re.findall("[a-zÀ-ÿ]+", ascii_lower(text))


def generate_deletions(word):
    return {word[:i] + word[i + 1 :] for i in range(len(word))}


def is_one_deletion_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    return left in generate_deletions(right) or right in generate_deletions(left)


def reference_groups(counts, candidate_pairs=None):
    neighbors, corrections = defaultdict(list), {}
    for left, right in (
        combinations(counts, 2) if candidate_pairs is None else candidate_pairs
    ):
        if is_one_deletion_apart(left, right):
            neighbors[left].append(right)
            neighbors[right].append(left)
    for word, candidates in neighbors.items():
        most_frequent = min(
            candidates, key=lambda candidate: (-counts[candidate], candidate)
        )
        if counts[most_frequent] >= 5 * counts[word]:
            corrections[word] = most_frequent

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            count,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, count in sorted(counts.items())
    ]


def reference_corpus_groups(occurrences):
    """Compute reference groups for a real vocabulary, comparing only words that share a deletion variant."""
    counts = {
        word: count
        for word, count in Counter(occurrences).items()
        if len(word) >= 6 and count >= 5
    }
    words_by_variant = defaultdict(list)
    for word in counts:
        for variant in {word} | generate_deletions(word):
            words_by_variant[variant].append(word)
    return reference_groups(
        counts,
        {
            pair
            for words in words_by_variant.values()
            for pair in combinations(words, 2)
        },
    )


def scan(words):
    code_points = np.full((len(words), max(map(len, words))), edit_scan.PADDING)
    for row, word in zip(code_points, words):
        row[: len(word)] = list(map(ord, word))
    pair_batches = edit_scan.find_one_edit_pairs(
        code_points, np.arange(len(words)) == 0
    )
    return sorted(
        (words[left], words[right])
        for batch in pair_batches
        for left, right in zip(*batch)
    )


@pytest.mark.parametrize("share", [1, 0.5, 0.1])
def test_scan_of_sorted_words_matches_brute_force(share):
    all_words = [
        "".join(word) for length in range(6) for word in product("abc", repeat=length)
    ]
    words = sorted(random.Random(1).sample(all_words, int(share * len(all_words))))
    assert scan(words) == [
        pair for pair in combinations(words, 2) if is_one_deletion_apart(*pair)
    ]


def test_scan_prunes_most_comparisons(monkeypatch):
    rng = random.Random(2)
    original_next_row = edit_scan._next_row
    row_counts = []
    words = sorted({"".join(rng.choices("abcd", k=9)) for _ in range(5000)})
    monkeypatch.setattr(
        edit_scan,
        "_next_row",
        lambda *args: row_counts.append(len(args[0])) or original_next_row(*args),
    )
    assert scan(words)
    # Without pruning, every pair would need at least one row of the edit distance matrix.
    assert sum(row_counts) < 0.1 * len(words) ** 2 / 2


@pytest.mark.parametrize("shelf_letters", [spelling.MAX_BUCKET_LETTERS, 30])
def test_groups_match_brute_force_regardless_of_bucket_size(
    spark, monkeypatch, shelf_letters
):
    monkeypatch.setattr(spelling, "_LETTERS_AT_ONCE", 200)
    rng = random.Random(3)
    stems = ["".join(rng.choices("ab é𝔞", k=rng.randint(1, 6))) for _ in range(700)]
    counts = {
        word: 5 ** rng.randrange(5)
        for word in stems + [f"samestart{stem}" for stem in stems[:300]]
    }
    words_df = create_local_df(spark, counts.items(), WORD_COUNT_SCHEMA)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        groups_df = spelling.group_spelling_variants(
            words_df, shelf_letters=shelf_letters
        )
    assert rows(groups_df) == reference_groups(counts)


def test_common_prefix_does_not_skew_buckets(spark):
    words = [("x" * 12 + "".join(suffix), 1) for suffix in product("abcdef", repeat=4)]
    buckets_df = spelling._assign_buckets(
        create_local_df(spark, words, WORD_COUNT_SCHEMA), shelf_letters=200
    )
    assert max(rows(buckets_df.groupBy("shelf").count(), "count")) <= 100


def test_handles_edge_case_words_and_empty_input(spark):
    long_word = "ab" * 20_000
    counts = [
        (None, 9),
        ("", 9),
        ("x", None),
        ("y", 0),
        ("cat", 2),
        ("cat", 3),
        ("cot", 25),
    ]
    counts += [("cut", 25), ("at", 1), (long_word, 5), (long_word + "c", 1)]
    words_df = create_local_df(spark, counts, WORD_COUNT_SCHEMA).withColumns(
        {"form": lit(1), "span": lit(1)}
    )
    assert rows(spelling.group_spelling_variants(words_df)) == [
        (long_word, None, long_word, 5, 1, None),
        (long_word + "c", long_word, long_word, 1, 1, 5),
        ("at", "cat", "cot", 1, 1, 5),
        ("cat", "cot", "cot", 5, 3, 25),
        ("cot", None, "cot", 25, 2, None),
        ("cut", None, "cut", 25, 2, None),
    ]
    assert spelling.group_spelling_variants(words_df.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        spelling.group_spelling_variants(words_df, dominance=1)


def test_lowercases_only_ascii_letters(spark):
    texts = [
        None,
        "",
        "ÉCOLE Straße×2 naïve_X",
        "Déjà VU",
        "Kelvin İstanbul",
        "Ab " * 200_000,
    ]
    docs_df = create_local_df(
        spark, [(None, text, None) for text in texts], DOCUMENT_SCHEMA
    )
    vocabulary_df = spelling.vocabulary(
        spelling.extract_word_occurrences(docs_df.withColumn("word", lit(1))), 1, 1
    )
    assert dict(rows(vocabulary_df)) == Counter(
        word for text in texts for word in tokenize(text)
    )


def test_groups_match_reference_on_sample_data(spark, data_dir):
    docs_df = queries.read_table(spark, str(data_dir / "sf0.01"), "documents")
    words = (
        word
        for doc in read_sample_rows(data_dir, "documents")
        for word in tokenize(doc["text"])
    )
    assert rows(
        queries.find_spelling_groups(spelling.extract_word_occurrences(docs_df))
    ) == reference_corpus_groups(words)
