"""Test source divergences against brute-force sums over all terms, in Python integers and SQL."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from callcycle.llm import divergence, queries
from callcycle.llm.divergence import TermProfiles
from callcycle.relational import create_local_df
from tests.llm.support import ascii_lower, generate_text
from tests.support import assert_same_rows, rows, run_sql

DOCUMENT_SCHEMA = "lang string, source string, text string"
EDGE_CASE_DOCUMENTS = [
    *[("en", "a", "Same SAME É é x1y")] * 3,
    ("en", "b", "same same same once"),
    ("en", "mute", None),
    ("en", None, "É"),
    ("en", "", "x " * 2_500_000),
    (None, "a", "too rare"),
    ("", "b", ""),
    ("", "c", "123"),
    *[("fr", "alone", "seul")] * 3,
]


def shares(counts, vocabulary):
    smoothed_total = sum(counts[term] + 1 for term in vocabulary)
    return {
        term: 1 + 10**9 * (counts[term] + 1) // smoothed_total for term in vocabulary
    }


def rank_items(group_key, scores):
    ranked = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0].encode()))
    return [
        (*group_key, item, score, rank)
        for rank, (item, score) in enumerate(ranked, start=1)
    ]


def reference_audit(docs, top):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freq = defaultdict(Counter)
    for lang, source, text in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        counts[lang or ""][source or ""].update(terms)
        doc_freq[lang or ""].update(set(terms))
    pairs, overused = [], []
    for lang, sources in counts.items():
        vocabulary = [term for term, n in doc_freq[lang].items() if n >= 3]
        source_probs = {
            source: shares(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        lang_probs = shares(sum(sources.values(), Counter()), vocabulary)
        for source, p in source_probs.items():
            others = {other: q for other, q in source_probs.items() if other != source}
            divergences = {
                o: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
                for o, q in others.items()
            }
            pairs += rank_items((lang, source), divergences)
            overrepresented = {
                t: q for t, q in lang_probs.items() if sources[source][t] and p[t] > q
            }
            scores = {
                term: (p[term] - q) ** 2 // q for term, q in overrepresented.items()
            }
            overused += rank_items((lang, source), scores)[:top]
    return sorted(pairs), sorted(overused)


@pytest.mark.parametrize("panel_sources", [divergence.SOURCES_PER_PANEL, 3])
def test_bitset_divergences_match_brute_force(spark, panel_sources):
    docs = [
        ("de" if n % 5 else "en", f"s{n % 3 and n % 11}", generate_text(n, 3000))
        for n in range(90)
    ]
    docs.append(("de", "tiny", "an be"))
    profiles = TermProfiles.of(create_local_df(spark, docs, DOCUMENT_SCHEMA))
    assert profiles.bitsets().select("block").distinct().count() > 8
    actual = rows(profiles.source_pairs(panel_sources)), rows(
        profiles.overused_terms(40)
    )
    assert actual == reference_audit(docs, top=40)


def test_handles_edge_case_rows_and_empty_table(spark, tmp_path):
    conflicting_cols = {
        name: lit("clash") for name in ("term", "count", "value", "rank")
    }
    docs = create_local_df(spark, EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA).withColumns(
        conflicting_cols
    )
    profiles = TermProfiles.of(docs)
    actual = rows(profiles.source_pairs()), rows(profiles.overused_terms(2))
    assert actual == reference_audit(EDGE_CASE_DOCUMENTS, top=2)
    for name, df in {"odd": docs, "empty": docs.limit(0)}.items():
        df.write.parquet(str(tmp_path / name / "documents.parquet"))
        actual = queries.compute_source_divergence(
            spark, str(tmp_path / name)
        ).toArrow()
        assert_same_rows(
            actual, run_sql(queries.SOURCE_DIVERGENCE_SQL, tmp_path / name)
        )


def test_divergence_is_exact_for_counts_in_the_trillions(spark):
    source_counts = {"a": Counter(x=7 * 10**12), "b": Counter(y=10**13 + 1)}
    terms = [
        ("en", term, n, sum(source_counts.values(), Counter())[term])
        for n, term in enumerate("xy")
    ]
    counts = [(*term, source, term[3]) for term, source in zip(terms, source_counts)]
    groups = [
        ("en", source, counter.total() + 2, None, 2)
        for source, counter in source_counts.items()
    ]
    term_schema = "lang string, term string, term_id long, lang_count long"
    profiles = TermProfiles(
        create_local_df(spark, terms, term_schema),
        create_local_df(spark, counts, f"{term_schema}, source string, count long"),
        create_local_df(
            spark,
            groups,
            "lang string, source string, mass long, l long, n_sources long",
        ),
    )
    a, b = (shares(counter, "xy") for counter in source_counts.values())
    expected = [
        sum((p[t] - q[t]) ** 2 // q[t] for t in "xy") for p, q in ((a, b), (b, a))
    ]
    assert rows(profiles.source_pairs(), "source value") == list(zip("ab", expected))


def test_sample_data_matches_reference_sql(spark, data_dir):
    actual = queries.compute_source_divergence(
        spark, str(data_dir / "sf0.01")
    ).toArrow()
    assert_same_rows(
        actual, run_sql(queries.SOURCE_DIVERGENCE_SQL, data_dir / "sf0.01")
    )
