"""Tests for SimHash, the trie join and connected components against brute-force references."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from clickledger.llm import queries
from clickledger.llm.components import connected_components
from clickledger.llm.hamming import find_hamming_pairs
from clickledger.llm.simhash import drop_near_duplicates, compute_fingerprint
from clickledger.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    "text", ["", "One", "a\x0bB", "É b\xa0c\x1cd e", "a b c d", "w " * 70_000]
)
def test_fingerprint_matches_brute_force_on_edge_cases(text):
    assert compute_fingerprint(text.encode(), 3) % 2**64 == brute_force.simhash(text)


def make_clustered_fingerprints():
    """Return random fingerprints plus dense clusters around three centres."""
    rng = random.Random(2)
    fingerprints = {rng.getrandbits(64) for _ in range(300)}
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(200):
            flipped_bits = rng.sample(range(64), rng.randint(0, 3))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    return sorted(fingerprints)


@pytest.mark.parametrize(
    "distance, pair_rows", [(0, 10**6), (2, 10**6), (3, 10**6), (2, 110)]
)
def test_trie_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, pair_rows
):
    fingerprints = make_clustered_fingerprints()
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table({"id": range(len(fingerprints)), "fingerprint": signed})
    )
    pairs = combinations(range(len(fingerprints)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]
    assert (
        collect_sorted_rows(
            find_hamming_pairs(fingerprints_df, distance, pair_rows=pair_rows)
        )
        == expected
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(3).sample(range(40), 40)
    star = [(199, n) for n in range(100, 199)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-3, -3)]
    edges = [*pairwise(chain), *star, *cycle, *cycle]
    labels = brute_force.components({node for edge in edges for node in edge}, edges)
    edge_table = pa.table(list(zip(*edges)), ["left", "right"])
    result_df = connected_components(spark.createDataFrame(edge_table))
    assert collect_sorted_rows(result_df) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def test_simhash_groups_match_brute_force(spark, corpus):
    near_duplicates = [
        f"{generate_text(n % 5, 600)} {generate_text(n, n // 5)}" for n in range(60)
    ]
    documents = [
        *enumerate([*near_duplicates, *[generate_text("copied")] * 100]),
        *make_edge_case_documents(),
    ]
    expected = brute_force.simhash_groups(documents)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert collect_sorted_rows(
        queries.simhash_groups(spark, corpus(documents=documents))
    ) == sorted(expected)


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark, corpus):
    rows = [
        (5, generate_text(1)),
        (3, generate_text(1)),
        (3, generate_text(1)),
        (4, generate_text(2)),
        (7, None),
        (8, ""),
    ]
    documents_df = read_table(spark, corpus(documents=rows), "documents")
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, 2) == [
        (3, generate_text(1)),
        (4, generate_text(2)),
        (7, None),
    ]
