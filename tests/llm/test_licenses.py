"""Test license detection against a brute-force search. All license notices here are synthetic."""

import math
import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import lit

from callcycle.llm import licenses, queries
from callcycle.llm.license_templates import BASE_TEMPLATES, TEMPLATES, LicenseTemplate
from callcycle.relational import create_local_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    collect_by_id,
    generate_text,
    read_sample_rows,
)
from tests.support import rows

MIT_GRANT = """# Copyright (c) 2026 Nobody. Permission is hereby granted, free of charge, to any
# person or robot obtaining a copy of this library and associated documentation files (the
# "Software"), to deal in the Software without restriction, including without limitation the rights
# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of it."""


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_matches(text, weights, min_score=0.8, slack=8):
    words = tokenize(text)
    word_by_position = dict(enumerate(words))
    matches = []

    def matches_at(template, positions, starts):
        return any(
            all(word_by_position.get(s + p) == template.words[p] for p in positions)
            for s in starts
        )

    for start, template in product(range(-60, len(words)), TEMPLATES):
        (anchor_phrase, *other_phrases), nearby_starts = template.key_phrases, range(
            start - slack, start + slack + 1
        )
        if matches_at(template, anchor_phrase, [start]) and all(
            matches_at(template, p, nearby_starts) for p in other_phrases
        ):
            matched_words = [
                word
                for p, word in enumerate(template.words)
                if matches_at(template, [p], nearby_starts)
            ]
            score = sum(map(weights.get, matched_words)) / sum(
                map(weights.get, template.words)
            )
            span = max(start, 0), min(start + len(template.words), len(words))
            matches += [(template.name, template.label, *span, score)] * (
                score >= min_score
            )
    return matches


def make_documents_df(spark, texts):
    return create_local_df(
        spark,
        [(doc_id, text, None) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def make_noisy_license_text(rng):
    """Concatenate random templates, randomly deleting and inserting words and trimming the ends."""
    words = []
    for word in (
        word for template in rng.choices(TEMPLATES, k=4) for word in template.words
    ):
        words += rng.choices([[word], [], [word, "and"], ["x"] * 5], [40, 1, 1, 1])[0]
    return " ".join(words[rng.randrange(3) : len(words) - rng.randrange(3)])


@pytest.mark.parametrize(
    "settings", [{}, {"min_score": 0.5, "slack": 2}, {"min_score": 1}]
)
def test_index_scan_matches_brute_force_search(spark, settings):
    rng = random.Random(1)
    texts = [make_noisy_license_text(rng) for _ in range(150)]
    docs_df = make_documents_df(spark, texts)
    weights = licenses.compute_idf_weights(docs_df)
    scan_col = licenses.LicenseIndex(weights, **settings).scan("text")
    rows_by_id = collect_by_id(
        docs_df.select("doc_id", scan_col["matches"].alias("matches"))
    )
    expected = [reference_matches(text, weights, **settings) for text in texts]
    assert [
        list(map(tuple, rows_by_id[doc_id].matches)) for doc_id in range(len(texts))
    ] == expected
    assert sum(map(len, expected)) > 150


def test_idf_weights_are_computed_over_all_rows(spark):
    weights = licenses.compute_idf_weights(
        make_documents_df(spark, ["MIT mit the", "the", "the", None])
    )
    for word, doc_frequency in {"mit": 1, "the": 3, "apache": 0}.items():
        assert weights[word] == round(1000 * (1 + math.log(5 / (1 + doc_frequency))))


def test_modified_notices_match_only_with_key_phrases_intact(spark):
    expected_labels = {
        MIT_GRANT: ["mit"],
        MIT_GRANT.replace("without restriction", "with one restriction"): [],
        MIT_GRANT.replace("free of charge", "for a charge"): [],
        "GNU General Public License as published by the FSF, either version 3": [
            "gpl-3"
        ],
        "the GNU Lesser General Public License, version 3": ["lgpl"],
        "// SPDX-License-Identifier: Apache-2.0": ["apache-2"],
        "Er kam mit dem Apache under the bridge, without a license.": [],
    }
    result_df = licenses.with_licenses(make_documents_df(spark, expected_labels))
    assert (
        dict(result_df.select("text", "licenses.matches.label").collect())
        == expected_labels
    )


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    long_text = "CC BY-NC " + generate_text(1, 700_000) + " cc_by_nc" * 50_000
    texts = [
        None,
        "",
        "under the",
        "MIT License",
        "ÜNDER THE MIT LICENSE",
        "cc by ncé",
        long_text,
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        {name: lit(1) for name in ("licenses", "base")}
    )
    null_id_df = docs_df.filter("doc_id = 2").withColumn("doc_id", lit(None))
    docs_df.union(null_id_df).union(null_id_df).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    no_match_fields = (0, None, None, "", "", 0)
    assert rows(queries.scan_licenses(spark, str(tmp_path))) == [
        *(
            (doc_id, n_words, *no_match_fields)
            for doc_id, n_words in enumerate([0, 0, 2, 2, 4, 3])
        ),
        (6, 850_003, 50_001, 0, 850_000, "cc-by-nc", "cc-by-nc", 1),
        *[(None, 2, *no_match_fields)] * 2,
    ]
    assert licenses.with_licenses(docs_df.limit(0)).isEmpty()


@pytest.mark.parametrize("wording", ["no key phrase", "an [] empty one"])
def test_template_requires_key_phrase(wording):
    with pytest.raises(ValueError):
        LicenseTemplate.parse("name", "label", wording)


def test_base_templates_match_brute_force_search_on_sample_data(spark, data_dir):
    rows_by_id = collect_by_id(queries.scan_licenses(spark, str(data_dir / "sf0.01")))
    for doc in read_sample_rows(data_dir, "documents"):
        words, row = tuple(tokenize(doc["text"])), rows_by_id.pop(doc["doc_id"])
        matches = [
            (start, template.label)
            for template in BASE_TEMPLATES
            for start in range(len(words))
            if words[start : start + len(template.words)] == template.words
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (len(words), len(matches), *start_bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(","))
        assert ("gpl-3" in row.labels) == (
            "General Public License, version 3" in doc["text"]
        )
    assert not rows_by_id
