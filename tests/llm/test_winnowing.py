"""Test winnowing against a pure Python reference and verify its match detection guarantee."""

import hashlib
import random
from functools import reduce
from operator import xor

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, floor, length, lit

from callcycle.llm import queries, winnowing
from callcycle.relational import create_local_df, named
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    generate_text,
    split_words,
)


def reference_fingerprints(
    text: str | None, ngram_size: int, window_size: int
) -> list[tuple[int, int]]:
    token_hashes = [
        xxhash.xxh64_intdigest(word.encode(), 42) for word in split_words(text)
    ]
    if not token_hashes:
        return []

    def hash_ngram(start: int) -> int:
        shifted = (
            token_hash << ngram_size - 1 - i
            for i, token_hash in enumerate(token_hashes[start : start + ngram_size])
        )
        unsigned_hash = reduce(
            xor, ((value | value >> 64) % 2**64 for value in shifted)
        )
        return (unsigned_hash + 2**63) % 2**64 - 2**63

    hashes = [
        hash_ngram(start) for start in range(max(1, len(token_hashes) - ngram_size + 1))
    ]
    starts = range(max(1, len(hashes) - window_size + 1))
    windows = (range(len(hashes))[start : start + window_size] for start in starts)
    selected_positions = {
        min(positions, key=lambda pos: (hashes[pos], -pos)) for positions in windows
    }
    return [(pos, hashes[pos]) for pos in sorted(selected_positions)]


@pytest.mark.parametrize(("gram", "window"), [(5, 4), (1, 1), (2, 9), (20, 3)])
def test_fingerprints_match_reference(spark, gram, window):
    rng = random.Random(0)
    repetitive_texts = [" ".join(rng.choices("ab", k=60)), "a " * 40]
    texts = [
        None,
        "",
        " \n",
        "é\xa0x 😀",
        *repetitive_texts,
        *(generate_text(n, n) for n in [*range(1, 45), 40_000]),
    ]
    docs_df = create_local_df(spark, enumerate(texts), "doc_id long, text string")
    fingerprints_df = docs_df.withColumn(
        "marks", winnowing.fingerprint("text", gram, window)
    )
    assert_no_python_udfs(fingerprints_df)
    for doc_id, row in collect_by_id(fingerprints_df).items():
        assert row.marks == reference_fingerprints(texts[doc_id], gram, window)


def compare_pairs(spark, pairs, **options):
    pairs_df = create_local_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    fingerprints_df = pairs_df.withColumns(
        {name: winnowing.fingerprint(name, **options) for name in "ab"}
    )
    comparison_columns = named(
        likeness=winnowing.jaccard_similarity("a", "b"),
        positions=winnowing.matching_positions("a", "b"),
        same=winnowing.digest("a") == winnowing.digest("b"),
    )
    return fingerprints_df.select("n", *comparison_columns).orderBy("n").collect()


def test_shared_eight_word_passage_is_always_detected_at_its_position(spark):
    def make_numbered_words(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(count))

    passages = [make_numbered_words(f"shared{n}-", 8) for n in range(100)]
    pairs = [
        (
            f"{make_numbered_words('a', n)} {passage} {make_numbered_words('b', 9)}",
            f"{make_numbered_words('c', n % 7)} {passage}",
        )
        for n, passage in enumerate(passages)
    ]
    for row in compare_pairs(spark, pairs):
        assert row.positions and all(row.n <= pos <= row.n + 3 for pos in row.positions)


def test_similarity_of_identical_unrelated_and_overlapping_texts(spark):
    head = generate_text(1, 900)
    tail = generate_text(2, 900)
    other_tail = generate_text(3, 900)
    pairs = [
        (head, head),
        (None, ""),
        (head, None),
        (head, tail),
        (head + tail, head + other_tail),
    ]
    results = compare_pairs(spark, pairs)
    assert [row.likeness for row in results] == pytest.approx(
        [1, 1, 0, 0, 1 / 3], abs=0.04
    )
    assert [row.same for row in results] == [True, True, False, False, False]
    assert compare_pairs(spark, []) == []


def test_supports_character_level_tokens(spark):
    text = generate_text(4, 50)
    assert (
        compare_pairs(spark, [(text, text.replace(" ", ""))], gram=12, token=r"\S")[
            0
        ].likeness
        == 1
    )


def reference_jaccard(left: str, right: str) -> float:
    left_hashes, right_hashes = (
        {value for _, value in reference_fingerprints(text, 5, 4)}
        for text in (left, right)
    )
    return (
        len(left_hashes & right_hashes) / len(left_hashes | right_hashes)
        if left_hashes | right_hashes
        else 1
    )


@pytest.mark.parametrize("n_docs", [0, 1, 2, 120])
def test_similarity_to_revision_and_next_document_matches_reference_jaccard(
    spark, n_docs
):
    edge_case_texts = [generate_text(1, 5000), None, "", "é😀 " * 9, "é😀 " * 9]
    texts = [
        *edge_case_texts,
        *(generate_text(n // 2, 30) + generate_text(n, n) for n in range(n_docs)),
    ][:n_docs]
    ids = [*range(7 * n_docs, 7, -7), None][:n_docs]
    docs_df = create_local_df(
        spark, zip(ids, texts), "doc_id long, text string"
    ).repartition(3)

    def splice_texts(text, next_text):
        half_length = floor(length(text) / 2).cast("int")
        return concat(
            F.left(text, length(text) - half_length), F.left(next_text, half_length)
        )

    result_df = queries.compute_revision_similarity(
        docs_df.withColumn("guest", lit(1)), splice_texts
    )
    assert_no_python_udfs(result_df)
    rows_by_id, texts = collect_by_id(result_df), [text or "" for text in texts]
    for doc_id, text, next_text in zip(ids, texts, texts[1:] + texts[:1]):
        row, half_length = rows_by_id.pop(doc_id), len(text) // 2
        edited_text = text[: len(text) - half_length] + next_text[:half_length]
        assert row[1:3] == (len(text), hashlib.sha256(edited_text.encode()).hexdigest())
        assert row.near_edited == reference_jaccard(text, edited_text)
        assert row.near_next == reference_jaccard(text, next_text)
    assert not rows_by_id
