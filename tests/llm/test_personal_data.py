"""Tests for PII detection and redaction. All addresses, numbers and handles are synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm import identifiers, queries
from clickledger.llm.personal_data import bootstrap, find_personal_data, scan_mentions
from clickledger.llm.spans import redact
from clickledger.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    collect_sorted_rows,
)

PII_FRAGMENTS = [
    *"a@._-+ ()é19",
    "255",
    "256",
    "0001",
    "x.org",
    "4111 1111 1111 1111",
    "+1 555 0100",
]


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=30).map("".join))
def test_find_seeds_returns_leftmost_valid_matches(text):
    assert identifiers.find_seeds(text) == brute_force.personal_data(text)


def test_long_near_matches_are_scanned_in_linear_time():
    for text in (
        "a" * 10**6,
        "9" * 10**6,
        "a@" * 10**5,
        "+1" + " " * 10**6,
        "9" * 9999 + ".1.1.1",
    ):
        assert identifiers.find_seeds(text) == []
        assert list(identifiers.find_candidates(text, [])) == []


def test_candidates_are_whole_tokens_without_surrounding_punctuation():
    text = (
        "in 1999 (see AB-12345), call (020) 7946 0018. or @made_up; not kim@example.org"
    )
    candidates = identifiers.find_candidates(text, identifiers.find_seeds(text))
    tokens = [text[start:end] for _, start, end in candidates]
    assert tokens == ["AB-12345", "(020) 7946 0018", "@made_up"]


def test_personal_data_spans_match_brute_force_on_edge_cases(spark, corpus):
    rng = random.Random(1)
    random_docs = [
        (n, "🎈 " + "".join(rng.choices(PII_FRAGMENTS, k=40))) for n in range(200)
    ]
    edge_cases = [row for row in make_edge_case_documents() if row[1] != "x" * 70_000]
    documents = [
        *random_docs,
        *edge_cases,
        *[(500, "10.0.0.1 wrote to kim@example.org")] * 2,
    ]
    result_df = queries.personal_data_spans(spark, corpus(documents=documents))
    expected = brute_force.build_span_report(
        documents, brute_force.personal_data, identifiers.SEED_KINDS
    )
    assert collect_sorted_rows(result_df, 6) == sorted(expected)


def make_chained_context_documents():
    """Build documents that need two bootstrap iterations.

    Seed matches yield the "ring us on" pattern. The national numbers it matches yield the "fax"
    pattern, which matches one more number.
    """
    seed_texts = [
        f"ring us on +44 20 7946 0{n:03} {generate_text(n, 5)}" for n in range(40)
    ]
    national_texts = [
        f"{prefix} 020 7946 1{n:03}"
        for n in range(20)
        for prefix in ("ring us on", "fax")
    ]
    other_texts = [
        "fax 555-0142",
        "555-0142 was seen again",
        "order 77-123456",
        "ring us on Monday",
    ]
    return list(enumerate([*other_texts, *seed_texts, *national_texts]))


def test_each_bootstrap_iteration_expands_lexicon_by_one_hop(spark, corpus):
    mentions_df = scan_mentions(
        read_table(
            spark, corpus(documents=make_chained_context_documents()), "documents"
        )
    )
    first = bootstrap(mentions_df, turns=1)
    second = bootstrap(mentions_df, turns=2)
    patterns = [
        set(collect_sorted_rows(lexicon.patterns, 2)) for lexicon in (first, second)
    ]
    assert ("ring us on {}", "phone") in patterns[0]
    assert patterns[1] - patterns[0] == {("fax {}", "phone")}
    assert (first.instances.count(), second.instances.count()) == (20, 21)


def test_learned_values_are_redacted_everywhere_and_duplicates_add_no_patterns(
    spark, corpus
):
    duplicates = [(1000 + n, "order +1 202 555 0199") for n in range(50)]
    documents_df = read_table(
        spark,
        corpus(documents=make_chained_context_documents() + duplicates),
        "documents",
    )
    redacted = dict(
        collect_sorted_rows(
            redact(documents_df, find_personal_data(documents_df), "#"), 2
        )
    )
    assert [redacted[n] for n in (0, 1, 2, 3, 1000)] == [
        "fax #",
        "# was seen again",
        "order 77-123456",
        "ring us on Monday",
        "order #",
    ]


def test_learns_patterns_for_new_pii_kind_from_examples(spark, corpus):
    passport_texts = [
        f"her passport is ZZ{n:06} {generate_text(n, 5)}" for n in range(30)
    ]
    texts = ["ZZ000029 was lost", "shelf ZZ999999", *passport_texts]
    documents_df = read_table(
        spark, corpus(documents=list(enumerate(texts))), "documents"
    )
    known_passports = [(f"zz{n:06}", "passport") for n in range(20)]
    edge_cases = [
        (None, "passport"),
        ("ZZ999999", None),
        ("ZZ000000", "visa"),
        ("unseen-1", "passport"),
    ]
    examples_df = spark.createDataFrame(
        known_passports * 2 + edge_cases, "value string, kind string"
    )

    assert find_personal_data(documents_df).filter("size(spans) > 0").isEmpty()
    kinds = dict(
        collect_sorted_rows(
            find_personal_data(documents_df, examples_df).select("doc_id", "spans.kind")
        )
    )
    assert kinds == {n: [] if n == 1 else ["passport_like"] for n in range(len(texts))}
