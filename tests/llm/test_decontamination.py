"""Tests for benchmark decontamination, compared with a brute-force n-gram lookup."""

import random

from clickledger.llm import decontamination, joins, queries
from clickledger.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    collect_sorted_rows,
)

WORDS = [f"w{n}" for n in range(30)]


def test_overlap_matches_brute_force(spark, corpus):
    items = [
        (2, " ".join(WORDS)),
        (10, " ".join(WORDS[5:20])),
        (3, "Two wörds"),
        (4, "lonely"),
    ]
    items += [
        (5, None),
        (6, " ... "),
        (7, generate_text("long", 40)),
        (8, "x" * 70_000),
        items[0],
    ]
    texts = [
        "so: " + ", ".join(WORDS[3:18]).upper() + "!",
        " ".join(WORDS[:9]),
        " ".join(WORDS[9:18]),
        " ".join([*WORDS[:12], "gap", *WORDS[12:]]),
        "two_wörds, TWO WÖRDS and two",
        "wörds lonely",
    ]
    documents = [*enumerate(texts), (0, texts[0]), *make_edge_case_documents()]
    actual_df = queries.benchmark_overlap(
        spark, corpus(documents=documents, benchmark=items)
    )
    assert collect_sorted_rows(actual_df) == sorted(
        brute_force.benchmark_overlap(documents, items)
    )


def test_overlap_matches_brute_force_with_saturated_filter_and_no_broadcast(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 3)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    rng = random.Random(6)
    items, documents = (
        [
            (n, " ".join(rng.choices("ab", k=rng.randint(min_words, 25))))
            for n in range(count)
        ]
        for min_words, count in ((6, 30), (0, 150))
    )
    actual_df = queries.benchmark_overlap(
        spark, corpus(documents=documents, benchmark=items)
    )
    assert collect_sorted_rows(actual_df) == sorted(
        brute_force.benchmark_overlap(documents, items)
    )


def test_partial_containment_tolerates_one_replaced_word_at_any_position(spark, corpus):
    def replace_words(*positions):
        return " ".join(
            "other" if n in positions else word for n, word in enumerate(WORDS[:10])
        )

    rows = [*[(n, replace_words(n)) for n in range(10)], (10, replace_words(2, 6))]
    corpus_dir = corpus(documents=rows, benchmark=[(1, replace_words())])
    documents, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    clean_df = decontamination.drop_contaminated(
        documents, benchmark, min_containment=5 / 8
    )
    assert clean_df.columns == documents.columns
    assert collect_sorted_rows(clean_df, 1) == [(10,)]
