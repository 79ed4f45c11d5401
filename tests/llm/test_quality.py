"""Test text statistics, the rule ensemble and the quality classifier built on them."""

import random
import unicodedata
import zlib
from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import lit, struct

from callcycle.llm import quality, queries, rule_ensemble
from callcycle.llm.rule_ensemble import Condition, RuleEnsemble, fit_rules
from callcycle.llm.text_statistics import STATISTICS, text_statistics
from callcycle.relational import create_local_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_statistics_for_short_null_and_empty_text(spark):
    texts = ["Éa b b.\n\n#1 #1\n#1 #1", None, ""]
    docs_df = create_local_df(spark, enumerate(texts), "doc_id long, text string")
    rows_by_id = collect_by_id(docs_df.withColumn("measured", text_statistics("text")))
    assert rows_by_id[0].measured.asDict() == pytest.approx(
        {
            "n_words": 7,
            "mean_word_length": 13 / 7,
            "short_word_share": 1,
            "distinct_word_share": 4 / 7,
            "top_word_share": 4 / 7,
            "stutter_share": 3 / 6,
            "repeated_pair_share": 2 / 6,
            "words_per_line": 7 / 3,
            "repeated_line_share": 1 / 3,
            "letter_share": 4 / 20,
            "upper_case_share": 1 / 4,
            "digit_share": 4 / 20,
            "symbol_share": 4 / 20,
            "stops_per_word": 1 / 7,
        }
    )
    assert rows_by_id[1].measured == rows_by_id[2].measured == (0,) * len(STATISTICS)


def plain_statistics(text: str) -> list[float]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if line]
    bigrams = list(pairwise(words))
    categories = [
        unicodedata.category(char) for char in text if char not in ".,;:'\"-()?"
    ]
    n_letters = sum(category[0] in "LM" for category in categories)
    fractions = {
        "n_words": (len(words), 1),
        "mean_word_length": (sum(map(len, words)), len(words)),
        "short_word_share": (sum(len(word) <= 3 for word in words), len(words)),
        "distinct_word_share": (len(set(words)), len(words)),
        "top_word_share": (max(Counter(words).values(), default=0), len(words)),
        "stutter_share": (
            sum(first == second for first, second in bigrams),
            len(bigrams),
        ),
        "repeated_pair_share": (len(bigrams) - len(set(bigrams)), len(bigrams)),
        "words_per_line": (len(words), len(lines)),
        "repeated_line_share": (len(lines) - len(set(lines)), len(lines)),
        "letter_share": (n_letters, len(text)),
        "upper_case_share": (categories.count("Lu"), n_letters),
        "digit_share": (categories.count("Nd"), len(text)),
        "symbol_share": (
            sum(category[0] in "PS" for category in categories),
            len(text),
        ),
        "stops_per_word": (text.count("."), len(words)),
    }
    return [
        numerator / denominator if denominator else 0
        for numerator, denominator in map(fractions.get, STATISTICS)
    ]


def test_batched_statistics_match_per_document_reference(spark):
    rng, alphabet = random.Random(0), "aaB  \n\n\t.#1é\u0301\u00a0٣😀\0"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(2000)]
    texts += [
        "a a",
        "a a",
        "",
        " ",
        "a",
        generate_text(0, 200_000),
        *(generate_text(seed, 900) for seed in range(200)),
    ]
    docs_df = create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(1)
    rows_by_id = collect_by_id(
        docs_df.select("doc_id", text_statistics("text").alias("measured"))
    )
    assert [list(rows_by_id[doc_id].measured) for doc_id in range(len(texts))] == [
        *map(plain_statistics, texts)
    ]


def test_learns_and_compiles_conjunction_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 4000))))
    true_labels = (features["a"] > 0.6) & (features["b"] <= 0.5)
    model = fit_rules(
        features, (true_labels ^ (rng.random(4000) < 0.05)) * 1.0, penalty=5e-3
    )
    assert len(model.weights) <= 10
    top_rule = max(model.weights, key=model.weights.get)
    assert {condition.statistic for condition in top_rule} >= {"a", "b"}
    grid_points = [(a, b, 0.5, 0.5) for a in (0.3, 0.9) for b in (0.2, 0.8)]
    features_df = create_local_df(
        spark, grid_points, "a double, b double, c double, d double"
    )
    scored_df = features_df.withColumn(
        "likely", model.probability(struct(*"abcd")) > 0.5
    )
    assert rows(scored_df.filter("likely"), "a b") == [(0.9, 0.2)]


def test_compiled_scores_match_reference_and_weights_are_optimal(spark):
    rng, penalty = np.random.default_rng(1), 2e-3
    features = rng.random((1500, 3))
    labels = (rng.random(1500) < features[:, 0] * (features[:, 1] > 0.3)) * 1.0
    with patch.object(
        rule_ensemble, "_lasso_logistic", wraps=rule_ensemble._lasso_logistic
    ) as lasso_spy:
        model = fit_rules(
            dict(zip("abc", features.T)), labels, n_trees=10, penalty=penalty
        )

    def evaluate_rule(rule, row):
        return all(
            (row["abc".index(c.statistic)] > c.threshold) == c.above for c in rule
        )

    rule_matrix = np.array(
        [[evaluate_rule(rule, row) for rule in model.weights] for row in features]
    )
    weights = np.array(list(model.weights.values()))
    expected_scores = 1 / (1 + np.exp(-model.intercept - rule_matrix @ weights))
    features_df = create_local_df(
        spark, features.tolist(), "a double, b double, c double"
    )
    compiled_scores = (
        features_df.select(model.probability(struct(*"abc"))).toArrow()[0].to_numpy()
    )
    assert compiled_scores == pytest.approx(expected_scores)

    # At the optimum, the gradient magnitude equals the L1 penalty for selected rules and is at most that for the rest.
    scaled_residuals = (labels - expected_scores) / len(labels)
    assert scaled_residuals.sum() == pytest.approx(0, abs=penalty / 20)
    assert scaled_residuals @ rule_matrix == pytest.approx(
        penalty * np.sign(weights), rel=0.05
    )
    assert np.abs(scaled_residuals @ lasso_spy.call_args.args[0]).max() < 1.05 * penalty


def test_classifies_held_out_sample_documents_accurately(spark, data_dir):
    rows_by_id = collect_by_id(
        queries.score_document_quality(spark, str(data_dir / "sf0.01"))
    )
    assert len(rows_by_id) == len(read_sample_rows(data_dir, "documents"))
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = [
        row
        for row in read_sample_rows(data_dir, "labels")
        if rows_by_id[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [rows_by_id[row["doc_id"]].predicted == row["quality"] for row in labels]
        )
        >= 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    input_dir = data_dir / "sf0.01"
    (tmp_path / "documents.parquet").symlink_to(input_dir / "documents.parquet")
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df = spark.read.parquet(str(input_dir / "labels.parquet")).selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.repartition(3).write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.train_quality_model(
        spark, str(tmp_path)
    ) == queries.train_quality_model(spark, str(input_dir))


def test_fit_handles_edge_case_rows_with_limited_examples(spark):
    # Synthetic low-quality documents repeat a single word.
    docs = [
        (n, generate_text(n, 80) if n % 2 else f"buy{n} " * 80, None)
        for n in range(200)
    ]
    docs += [
        docs[1],
        (None, "no id", None),
        (200, None, None),
        (201, generate_text(0, 200_000), None),
    ]
    labels = [(n, n % 2) for n in range(202)] + [
        (1, 0),
        (None, 1),
        (3, None),
        (5, 7),
        (999, 0),
    ]
    docs_df = create_local_df(spark, docs, DOCUMENT_SCHEMA)
    model = quality.fit_quality_model(
        docs_df, create_local_df(spark, labels, LABEL_SCHEMA), max_examples=60
    )
    retained_ids = rows(
        quality.drop_low_quality(docs_df.filter("doc_id < 200"), model, 0.3), "doc_id"
    )
    assert retained_ids == [1, *range(1, 200, 2)]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 0.75), ([(1, 0)], 0.25)]
)
def test_falls_back_to_smoothed_label_mean_when_a_class_is_missing(
    spark, labels, score
):
    docs_df = create_local_df(spark, [(1, "a", None), (2, None, None)], DOCUMENT_SCHEMA)
    model = quality.fit_quality_model(
        docs_df, create_local_df(spark, labels, LABEL_SCHEMA)
    )
    assert rows(quality.with_quality_score(docs_df, model), "score") == pytest.approx(
        [score] * 2
    )


def test_filtering_preserves_conflicting_columns(spark):
    model = RuleEnsemble(-5.0, {(Condition("n_words", True, 1.5),): 10.0})
    docs_df = create_local_df(
        spark, [(1, "a b", None), (2, "a", None)], DOCUMENT_SCHEMA
    )
    docs_df = docs_df.withColumns({"score": lit("mine"), "score__statistics": lit(7)})
    assert quality.drop_low_quality(docs_df, model, 0.3).collect() == [
        (1, "a b", None, "mine", 7)
    ]
    assert quality.drop_low_quality(docs_df.limit(0), model, 0.3).isEmpty()
    assert str(model) == "-5.00 always\n+10.00 if n_words > 1.5"
