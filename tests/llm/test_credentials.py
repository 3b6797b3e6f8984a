"""Tests for secret detection and credential linking. All keys, passwords and hosts are fake."""

import random

import pytest
from pyspark.sql import functions as F

from clickledger.llm import queries
from clickledger.llm.credentials import find_secrets
from clickledger.llm.spans import redact
from clickledger.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_documents, collect_sorted_rows

ACCESS_ID = "AKIA" + "MADEUP00" * 2
LONG_KEY = "NotARealKey0" * 3
COMMENTS = "; a remark on this section\n" * 400

# (input text, expected text after masking) pairs.
MASKING_CASES = [
    ("user: kim\npwd = tulip7\nhost=db.example.org", "#\n#\n#"),
    ("user: kim", "user: kim"),
    ("pwd = tulip7", "pwd = tulip7"),
    ("user: kim host=db.example.org", "user: kim host=db.example.org"),
    ("user: kim\n\npwd = tulip7", "user: kim\n\npwd = tulip7"),
    ("user: kim\n[other]\npwd = tulip7", "user: kim\n[other]\npwd = tulip7"),
    (f"user: kim{' ' * 200}pwd = tulip7", f"#{' ' * 200}#"),
    (f"user: kim{' ' * 201}pwd = tulip7", f"#{' ' * 201}#"),
    (f"🎈 {ACCESS_ID} and {LONG_KEY}.", "🎈 # and #."),
    (f"just {LONG_KEY}", f"just {LONG_KEY}"),
    ("at postgres://kim:tulip7@db.example.org/shop now", "at # now"),
    ("at postgres://db.example.org/shop now", "at postgres://db.example.org/shop now"),
    (f'é token = "{"0a" * 20}" é', 'é #" é'),
    (f"\ufeff{ACCESS_ID}\ufeff\ufffe\0 {ACCESS_ID}", "\ufeff#\ufeff\ufffe\0 #"),
    (f"[db]\nuser: kim\n{COMMENTS}pwd = tulip7", f"[db]\n#\n{COMMENTS}#"),
    (f"pwd = tulip7\n{COMMENTS}host=db.example.org", f"#\n{COMMENTS}#"),
    (
        f"user: kim\n{COMMENTS}[web]\npwd = tulip7",
        f"user: kim\n{COMMENTS}[web]\npwd = tulip7",
    ),
    ("", ""),
    (None, None),
]


def test_secret_report_matches_brute_force(spark, corpus):
    rng = random.Random(7)
    fragments = [
        *" \n\"':=é🎈",
        "ToKen",
        "secret",
        "api_key",
        "ſecret",
        "AKIA",
        "0123abcd",
        "ABCDEFG1",
    ]
    random_docs = [(n, "".join(rng.choices(fragments, k=60))) for n in range(300)]
    edge_cases = [
        "token: secret: abcdefghijklmnop",
        "token==12345678901",
        f"{'f' * 16} " * 5000,
    ]
    documents = [
        *random_docs,
        *enumerate(edge_cases, 400),
        *random_docs[:50],
        (0, "a" * 16),
        *make_edge_case_documents(),
    ]
    actual_df = queries.secret_spans(spark, corpus(documents=documents))
    expected = brute_force.build_span_report(
        documents, brute_force.secrets, ["assign", "access", "hex"]
    )
    assert all(any(row[column] for row in expected[:300]) for column in (1, 2, 3))
    assert collect_sorted_rows(actual_df, 5) == sorted(expected)


@pytest.fixture(scope="module")
def documents(spark, corpus):
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(MASKING_CASES)]
    return read_table(spark, corpus(documents=rows), "documents")


@pytest.fixture(scope="module")
def findings(documents):
    return find_secrets(documents)


def test_weak_matches_are_masked_only_with_complementary_match_in_scope(
    documents, findings
):
    input_df = documents.withColumn("n_chars", F.length("text").cast("long"))
    masked_df = redact(input_df, findings, "#")
    assert masked_df.schema == input_df.schema
    assert collect_sorted_rows(masked_df.select("doc_id", "text", "n_chars")) == [
        (n, text, None if text is None else len(text))
        for n, (_, text) in enumerate(MASKING_CASES)
    ]


def test_span_kinds_are_in_text_order(findings):
    kinds = dict(collect_sorted_rows(findings.select("doc_id", "spans.kind")))
    assert [kinds[0], kinds[8], kinds[12]] == [
        ["login", "password", "host"],
        ["access", "key"],
        ["assign", "hex"],
    ]


def test_large_key_dump_is_fully_masked(spark, corpus):
    rows = [(1, "é 0123456789abcdef word " * 40_000)]
    documents = read_table(spark, corpus(documents=rows), "documents")
    assert (
        redact(documents, find_secrets(documents), "#").first().text
        == "é # word " * 40_000
    )
