"""Tests for URL rules and the filter cascade. All hosts are synthetic."""

import pyarrow as pa
from pyspark.sql import functions as F

from clickledger.llm import queries
from clickledger.llm.cascade import build_cascade, estimate_cascade_bytes
from clickledger.llm.tables import read_table
from clickledger.llm.urls import classify_urls
from tests.llm.corpora import collect_sorted_rows

# Each case is a URL followed by its expected host, path, matching rule and verdict.
URL_VERDICT_CASES = [
    (
        "https://A.Example.NET/en/X?q=/#f",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("https://net/", "net", "/", "net/", "block"),
    ("https://example.net?to=/en/", "example.net", "", None, "allow"),
    ("https://example.net:80/en/", "example.net:80", "/en/", None, "allow"),
    ("https://internet/", "internet", "/", None, "allow"),
    (
        "x://É.example.com/de/\n://b",
        "É.example.com",
        "/de/\n://b",
        "example.com/de/",
        "block",
    ),
    ("https://example.com/de", "example.com", "/de", None, "allow"),
    (f"://{'a.' * 50_000}org/fr/", f"{'a.' * 50_000}org", "/fr/", "org/fr/", "allow"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_rules(spark, *rows):
    columns = [pa.array([row[n] for row in rows], pa.string()) for n in range(3)]
    return spark.createDataFrame(pa.table(columns, ["host", "path", "verdict"]))


def test_longest_matching_rule_determines_verdict(spark, corpus):
    cases = [*enumerate(URL_VERDICT_CASES), (0, URL_VERDICT_CASES[0])]
    result_df = queries.url_verdicts(
        spark, corpus(pages=[(n, row[0]) for n, row in cases])
    )
    assert collect_sorted_rows(result_df) == sorted((n, *row[1:]) for n, row in cases)


def test_multilevel_cascade_is_exact_and_within_size_estimate(spark):
    universe_df = spark.range(20_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    cascade = build_cascade(
        universe_df.filter("id % 100 = 0").select("key"), universe_df, 20_000
    )
    members_df = universe_df.filter(F.size(cascade.members(F.array("key"))) == 1)
    assert collect_sorted_rows(members_df, 1) == [(n,) for n in range(0, 20_000, 100)]
    levels = cascade.levels.value
    assert len(levels) > 2 and sum(
        bits.nbytes for bits, _ in levels
    ) <= estimate_cascade_bytes(200, 20_000)


def test_classify_urls_handles_oversized_rule_list_and_edge_case_rules(spark, corpus):
    pages_df = read_table(
        spark, corpus(pages=[(n, f"http://h{n}.test/a") for n in range(6)]), "pages"
    )
    rules_df = make_rules(
        spark,
        *[("H0.test", None, "block")] * 2,
        *[("h1.test", "/", verdict) for verdict in ("allow", "block")],
        *[("h2.test", "/a", "allow"), ("h2.test", "/", "block")],
        *[(None, "/", "block"), ("h3.test", "/", None), ("h4.tes", "t/", "block")],
    )
    result_df = classify_urls(pages_df, rules_df, default="review", max_bytes=8)
    assert collect_sorted_rows(result_df.select("page_id", "verdict")) == list(
        enumerate(["block", "block", "allow", "review", "review", "review"])
    )
    assert set(
        collect_sorted_rows(
            classify_urls(pages_df, make_rules(spark)).select("verdict")
        )
    ) == {("allow",)}
